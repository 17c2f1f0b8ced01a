"""Build the link graph of a corpus, and convert between edge lists and adjacency lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.markup import drop_blank_targets
from linkloom.operators.arcs import Arcs
from linkloom.operators.parsing import explode_links, parse_corpus
from linkloom.plans.scratch import materialize, materialize_with_count
from linkloom.plans.skew import number_duplicates, skew_join
from linkloom.sources.graphs import is_chunked


def non_blank_links(parsed: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for links with a non-blank target."""
    return explode_links(parsed).filter(F.col("dst") != "")


def blank_edges(parsed: DataFrame) -> DataFrame:
    """Return one ``(src, dst)`` edge to ``''`` for each page whose links are all blank."""
    return (
        parsed.groupBy(F.col("page").alias("src"))
        .agg(F.bool_and(F.array_max("targets") == "").alias("only_blank"))
        .filter("only_blank")
        .select("src", F.lit("").alias("dst"))
    )


def link_edges(parsed: DataFrame) -> DataFrame:
    """Return the edges for ranking: each page's non-blank links, or one edge to ``''`` if all are blank."""
    return non_blank_links(parsed).union(blank_edges(parsed))


def corpus_edges(corpus: DataFrame) -> DataFrame:
    """Extract the edges of a corpus in a single scan of its text."""
    return link_edges(materialize(parse_corpus(corpus)))


def graph_edges(graph: DataFrame) -> DataFrame:
    """Explode a saved graph, chunked or not, into edges with their source's ``rank`` and ``out_degree``.

    An empty outlinks array represents a page with only blank links and yields one edge to ``''``.
    """
    pages = graph.withColumn("targets", F.array_compact("outlinks"))
    if not is_chunked(graph):
        pages = pages.withColumn(
            "out_degree", F.greatest(F.size("targets"), F.lit(1)).cast("long")
        )
    return pages.select(
        F.col("page").alias("src"),
        F.explode_outer("targets").alias("dst"),
        "rank",
        "out_degree",
    ).fillna({"dst": ""})


def _filter_lines_with_links(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.size("targets") > 0).select(
        "page", drop_blank_targets(F.col("targets")).alias("outlinks")
    )


def _collect_outlinks() -> Column:
    return F.sort_array(F.flatten(F.collect_list("outlinks"))).alias("outlinks")


def build_adjacency_lists(parsed: DataFrame) -> DataFrame:
    """Return ``(page, outlinks)`` per page with links: its sorted non-blank targets, including duplicates.

    A page's links must fit in a single row. :func:`build_adjacency_chunks` has no such limit.
    """
    return _filter_lines_with_links(parsed).groupBy("page").agg(_collect_outlinks())


def build_adjacency_chunks(parsed: DataFrame, links_per_chunk: int) -> DataFrame:
    """Group materialized lines into ``(page, outlinks, chunk_no, out_degree)`` chunks.

    Chunks hold about ``links_per_chunk`` links. A large page's lines are salted across chunks before
    aggregation, so even a heavily skewed title causes no oversized row or task. Lines are never split.
    """
    lines, line_count = materialize_with_count(
        number_duplicates(_filter_lines_with_links(parsed))
    )
    page_stats = lines.groupBy("page").agg(
        F.greatest(F.sum(F.size("outlinks")), F.lit(1)).alias("out_degree"),
        F.max_by("copy_no", F.struct(F.size("outlinks"), "copy_no")).alias("longest"),
    )
    in_first_chunk = (F.col("copy_no") == F.col("longest")) | (F.size("outlinks") == 0)
    salt = F.pmod(F.xxhash64("copy_no"), F.ceil(F.col("out_degree") / links_per_chunk))
    return (
        skew_join(lines, page_stats, "page", key_rows=line_count)
        .groupBy(
            "page",
            F.when(in_first_chunk, 0).otherwise(salt).cast("int").alias("chunk_no"),
            "out_degree",
        )
        .agg(_collect_outlinks())
        .select("page", "outlinks", "chunk_no", "out_degree")
    )


def count_pairs(edges: DataFrame) -> DataFrame:
    """Return one row per distinct ``(src, dst)`` with its count in ``edges``."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("edges"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(page, out_degree)``, counting duplicates, self-loops and links to unranked pages."""
    return edges.groupBy(F.col("src").alias("page")).agg(
        F.count("*").alias("out_degree")
    )


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, edges, out_degree)`` per distinct link, whose weight is ``edges / out_degree``."""
    pairs = Arcs.stored(count_pairs(edges))
    src_degrees = pairs.rows.groupBy(F.col("src").alias("id")).agg(
        F.sum("edges").alias("out_degree")
    )
    return pairs.join("src", src_degrees)


def page_universe(parsed: DataFrame) -> DataFrame:
    """Return ``(page, title_lines, inlinks, is_ranked)`` for every title and link target."""
    names = F.posexplode(F.concat(F.array("page"), "targets")).alias("index", "page")
    mentions = parsed.withColumn("has_links", F.size("targets") > 0).select(
        names, "has_links"
    )
    is_title = F.col("index") == 0
    return mentions.groupBy("page").agg(
        F.count_if(is_title).alias("title_lines"),
        F.count_if(~is_title).alias("inlinks"),
        F.bool_or(is_title & F.col("has_links")).alias("is_ranked"),
    )


def page_count(all_pages: DataFrame) -> DataFrame:
    """Return one row with ``n_pages``. The count is exact because it determines the initial rank."""
    return all_pages.agg(F.count("*").alias("n_pages"))


def compute_initial_rank(all_pages: DataFrame) -> float:
    """Return ``1 / N``, where N counts all known pages, including unranked ones."""
    return 1.0 / max(page_count(all_pages).first()["n_pages"], 1)


def build_link_graph(
    corpus: DataFrame, links_per_chunk: int | None = None
) -> DataFrame:
    """Build the ``(page, rank, outlinks)`` graph of a corpus with initial ranks, optionally chunked."""
    parsed = materialize(parse_corpus(corpus))
    initial_rank = F.lit(compute_initial_rank(page_universe(parsed)))
    adjacency = (
        build_adjacency_chunks(parsed, links_per_chunk)
        if links_per_chunk
        else build_adjacency_lists(parsed)
    )
    return adjacency.select("page", initial_rank.alias("rank"), *adjacency.columns[1:])
