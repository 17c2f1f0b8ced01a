"""Ingest and validate dumps, and derive tables from dumps and crawls for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import search
from linkloom.operators import edits as editing
from linkloom.operators.dead_ends import prune_dead_ends, surviving_edges
from linkloom.operators.edition import DEFAULT_BUDGET_FRACTION, build_offline_edition
from linkloom.operators.indexing import encode_edges, build_page_dictionary
from linkloom.operators.link_graph import corpus_edges, weighted_edges
from linkloom.operators.parsing import (
    corpus_links,
    find_malformed_lines,
    file_statistics,
)
from linkloom.plans.scratch import scratch_scope
from linkloom.sources.corpus import (
    Paths,
    corpus_files,
    read_corpus,
    read_lines,
    write_corpus,
)
from linkloom.sources.filesystem import require_absent
from linkloom.sources.graphs import page_ranks, read_edges, read_graph_rows
from linkloom.sources.tables import PAGE_EDITS, WIKI_LINES, write_table
from linkloom.streaming.upserts import UpsertTable


@scratch_scope()
def ingest_dump(
    spark: SparkSession,
    inputs: Paths,
    lines: str,
    numbered: bool = False,
    report: str = "",
) -> DataFrame:
    """Load text files, directories and globs into a single table of raw lines.

    NUMBERED adds the line_id column required for validation and redirects. REPORT is the path of an
    optional second table with line and byte counts for every file.
    """
    require_absent(spark, *filter(None, [lines, report]))
    corpus = write_table(read_corpus(spark, inputs, numbered), lines)
    if report:
        write_table(file_statistics(corpus, corpus_files(spark, inputs)), report)
    return corpus


@scratch_scope()
def validate_dump(spark: SparkSession, lines: str, review: str) -> DataFrame:
    """Write a review table of malformed lines that ranking would misparse, with their text and errors."""
    require_absent(spark, review)
    corpus = WIKI_LINES.read(spark, lines, require=["line_id", "line"])
    return write_table(find_malformed_lines(corpus), review)


@scratch_scope()
def export_edges(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Write a dump's link graph as a table of distinct weighted edges."""
    require_absent(spark, output)
    return write_table(weighted_edges(corpus_edges(read_lines(spark, lines))), output)


@scratch_scope()
def export_edition(
    spark: SparkSession,
    lines: str,
    graph: str,
    output: str,
    report: str,
    share: float = DEFAULT_BUDGET_FRACTION,
    unmarked: bool = False,
) -> DataFrame:
    """Export the top-ranked pages as a self-contained dump, removing links to excluded pages.

    SHARE is the size budget as a fraction of the original dump. Text files are written to OUTPUT,
    and a table of the same lines with their ids and removed links to REPORT.
    """
    require_absent(spark, output, report)
    corpus = WIKI_LINES.read(spark, lines, require=["line_id", "line"])
    edition = write_table(
        build_offline_edition(
            corpus, page_ranks(read_graph_rows(spark, graph, unmarked)), share
        ),
        report,
    )
    write_corpus(edition.select("line"), output)
    return edition


def get_edit_table(spark: SparkSession, store: str) -> UpsertTable:
    """Return the chunked graph table maintained by :func:`apply_edits`."""
    return UpsertTable(
        spark, store, editing.EDITABLE_GRAPH_SCHEMA, key=["page"], part="chunk_no"
    )


def apply_edits(
    spark: SparkSession, lines: str, edits: str, store: str, chunk_links: int = 100_000
) -> DataFrame:
    """Upsert page edits into a dump's stored link graph, initializing the graph if needed.

    Each batch writes only the changed pages. Large pages are split into rows of about CHUNK_LINKS links.
    """
    graph = get_edit_table(spark, store)
    with scratch_scope():
        if graph.last_batch() is None:
            graph.start_from(
                editing.build_editable_graph(read_lines(spark, lines), chunk_links)
            )
        graph.merge(
            editing.build_page_upserts(graph.read(), PAGE_EDITS.read(spark, edits)),
            graph.last_batch() + 1,
        )
    return editing.live_pages(graph.read())


@scratch_scope()
def number_pages(
    spark: SparkSession, links: str, dictionary: str, output: str
) -> DataFrame:
    """Write a dictionary of dense page ids in name order, and the edges encoded with those ids."""
    require_absent(spark, dictionary, output)
    edges = read_edges(spark, links)
    page_ids = write_table(build_page_dictionary(edges), dictionary)
    return write_table(encode_edges(edges, page_ids), output)


@scratch_scope()
def prune_links(spark: SparkSession, links: str, report: str, output: str) -> DataFrame:
    """Iteratively prune all dead ends, then write a per-page report and the remaining edges."""
    require_absent(spark, report, output)
    edges = read_edges(spark, links)
    pages = write_table(prune_dead_ends(edges), report)
    write_table(surviving_edges(edges, pages), output)
    return pages


@scratch_scope()
def index_backlinks(
    spark: SparkSession, links: str, output: str, chunk_size: int = 500
) -> DataFrame:
    """Write a paginated backlink ('what links here') index."""
    require_absent(spark, output)
    edges = read_edges(spark, links)
    return write_table(search.build_backlink_index(edges, chunk_size), output)


@scratch_scope()
def index_anchors(
    spark: SparkSession, lines: str, graph: str, output: str, unmarked: bool = False
) -> DataFrame:
    """Write an index of each page's inbound anchor text, weighted by the source pages' ranks."""
    require_absent(spark, output)
    links = corpus_links(read_lines(spark, lines))
    ranks = page_ranks(read_graph_rows(spark, graph, unmarked))
    return write_table(search.build_anchor_text_index(links, ranks), output)


@scratch_scope()
def index_words(
    spark: SparkSession,
    lines: str,
    graph: str,
    output: str,
    count: int = 10,
    unmarked: bool = False,
) -> DataFrame:
    """Write an inverted index from each word in a dump to the top-ranked pages that contain it."""
    require_absent(spark, output)
    corpus = read_lines(spark, lines)
    ranks = page_ranks(read_graph_rows(spark, graph, unmarked))
    return write_table(search.build_ranked_word_index(corpus, ranks, count), output)
