"""Apply page edits to a dump.

Each edit contains the full new page. Edits to a page are ordered by ``edited_at``, then ``edit_id``,
regardless of arrival order. Rows with the same ``edit_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.markup import link_targets, drop_blank_targets
from linkloom.operators.link_graph import build_adjacency_chunks
from linkloom.operators.parsing import explode_links, parse_corpus
from linkloom.plans.scratch import materialize, materialize_with_count
from linkloom.plans.skew import number_duplicates, skew_join
from linkloom.sources.graphs import merge_chunks

# Schema of a chunked, editable graph. It tracks each page's latest edit and keeps removed pages as
# tombstones (null outlinks), so that duplicate or stale edits can be detected and ignored.
EDITABLE_GRAPH_SCHEMA = (
    "page STRING, outlinks ARRAY<STRING>, chunk_no INT, in_dump BOOLEAN, "
    "last_edit STRUCT<edited_at: TIMESTAMP, edit_id: BIGINT>"
)


def parse_edits(edits: DataFrame) -> DataFrame:
    """Replace each edit's text with its link ``targets``. Deletes have no targets."""
    targets = link_targets(F.when(~F.col("is_delete"), F.col("line")))
    return edits.select(
        "page", "edit_id", "edited_at", "is_delete", targets.alias("targets")
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest parsed edit for each page. Supports batch and streaming input."""
    edit = F.struct("edit_id", "edited_at", "is_delete", "targets")
    latest_edit = F.max_by(edit, F.struct("edited_at", "edit_id"))
    return (
        parse_edits(edits)
        .groupBy("page")
        .agg(latest_edit.alias("last"))
        .select("page", "last.*")
    )


def apply_latest_edits(parsed: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Apply ``latest_edits`` to parsed lines. Each edit replaces or deletes all lines of its page."""
    unedited = skew_join(parsed, latest_edits.select("page"), "page", "anti").select(
        "page", "targets"
    )
    return unedited.unionByName(
        latest_edits.filter(~F.col("is_delete")).select("page", "targets")
    )


def build_editable_graph(corpus: DataFrame, links_per_chunk: int) -> DataFrame:
    """Build the initial editable link graph of a dump, with no edits applied."""
    null_edit = F.lit(None).cast("STRUCT<edited_at: TIMESTAMP, edit_id: BIGINT>")
    chunks = build_adjacency_chunks(
        materialize(parse_corpus(corpus)), links_per_chunk
    ).drop("out_degree")
    return chunks.withColumns({"in_dump": F.lit(True), "last_edit": null_edit})


def build_page_upserts(graph: DataFrame, edits: DataFrame) -> DataFrame:
    """Build one upsert row per page with a newer edit, to replace all of that page's chunks.

    Does not read the graph's outlinks.
    """
    targets = F.col("targets")
    incoming = get_latest_edits(edits).select(
        "page",
        F.when(F.size(targets) > 0, F.sort_array(drop_blank_targets(targets))).alias(
            "outlinks"
        ),
        F.lit(0).alias("chunk_no"),
        F.struct("edited_at", "edit_id").alias("last_edit"),
    )
    incoming = materialize(incoming)
    existing = graph.filter("chunk_no = 0").select(
        "page", "in_dump", F.col("last_edit").alias("applied")
    )
    return (
        incoming.join(existing.join(incoming, "page", "semi"), "page", "left")
        .filter(F.col("applied").isNull() | (F.col("applied") < F.col("last_edit")))
        .drop("applied")
        .fillna({"in_dump": False})
    )


def live_pages(graph: DataFrame) -> DataFrame:
    """Return ``(page, outlinks, change)`` for live pages, marked kept, replaced or inserted since the dump."""
    change_type = (
        F.when(F.col("last_edit").isNull(), "kept")
        .when(F.col("in_dump"), "replaced")
        .otherwise("inserted")
    )
    live_chunks = graph.filter(F.col("outlinks").isNotNull())
    return merge_chunks(
        live_chunks.select("page", "outlinks", "chunk_no", change_type.alias("change"))
    )


def links_to_deleted_pages(corpus: DataFrame, edits: DataFrame) -> DataFrame:
    """Return ``(src, dst, links, deleted_at)`` for current links whose target has been deleted."""
    latest_edits = materialize(get_latest_edits(edits))
    links = explode_links(
        apply_latest_edits(
            materialize(number_duplicates(parse_corpus(corpus))), latest_edits
        )
    )
    deleted_pages = latest_edits.filter("is_delete").select(
        F.col("page").alias("dst"), F.col("edited_at").alias("deleted_at")
    )
    pairs, pair_count = materialize_with_count(
        links.groupBy("src", "dst").agg(F.count("*").alias("links"))
    )
    broken_links = skew_join(pairs, deleted_pages, "dst", key_rows=pair_count)
    return broken_links.select("src", "dst", "links", "deleted_at")
