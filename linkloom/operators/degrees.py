"""Degree and corpus statistics. All counts are aggregations, so hot keys are combined before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING, apply_damping
from linkloom.operators.link_graph import count_pairs, link_edges, page_universe
from linkloom.operators.parsing import parse_corpus
from linkloom.plans.scratch import materialize


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint ``page`` in a single pass; ``outgoing`` is true for the source."""
    endpoints = edges.select(
        "*", F.posexplode(F.array("src", "dst")).alias("end", "page")
    )
    return endpoints.withColumn("outgoing", F.col("end") == 0).drop("end")


def page_degrees(edges: DataFrame) -> DataFrame:
    """Return each page's ``out_degree``, ``in_degree`` and counts of distinct ``targets`` and ``referrers``."""
    is_outgoing = F.col("outgoing")
    edge_count = F.col("edges")
    return (
        explode_endpoints(count_pairs(edges))
        .groupBy("page")
        .agg(
            F.sum(F.when(is_outgoing, edge_count).otherwise(0)).alias("out_degree"),
            F.sum(F.when(~is_outgoing, edge_count).otherwise(0)).alias("in_degree"),
            F.count_if(is_outgoing).alias("targets"),
            F.count_if(~is_outgoing).alias("referrers"),
        )
    )


def basic_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(page, out_degree, in_degree)``. Omitting the distinct counts saves a shuffle."""
    is_outgoing = F.col("outgoing")
    return (
        explode_endpoints(edges)
        .groupBy("page")
        .agg(
            F.count_if(is_outgoing).alias("out_degree"),
            F.count_if(~is_outgoing).alias("in_degree"),
        )
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return ``(direction, degree, pages, pages_at_least)`` for each observed degree."""
    degrees = basic_degrees(edges).withColumnsRenamed(
        {"in_degree": "in", "out_degree": "out"}
    )
    # Distinct degrees sum to at most the edge count m, so a window partition has at most about sqrt(2m) rows.
    cumulative_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return (
        degrees.unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("pages"))
        .withColumn("pages_at_least", F.sum("pages").over(cumulative_window))
    )


def pages_without_inlinks(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Return ``(page, out_degree, rank)`` for orphan pages, whose rank never exceeds the base rank."""
    orphans = basic_degrees(edges).filter(F.col("in_degree") == 0)
    return orphans.select(
        "page", "out_degree", apply_damping(F.lit(0.0), damping).alias("rank")
    )


def sink_pages(edges: DataFrame) -> DataFrame:
    """Return ``(page, in_degree, referrers)`` for link targets with no outgoing edges, which ranking discards."""
    sinks = page_degrees(edges).filter(F.col("out_degree") == 0)
    return sinks.select("page", "in_degree", "referrers")


def corpus_sinks(corpus: DataFrame) -> DataFrame:
    """Return the sinks of a corpus; ``has_page`` distinguishes dead ends from pages missing from the corpus."""
    parsed = materialize(parse_corpus(corpus))
    titles = parsed.select("page").distinct().withColumn("titled", F.lit(True))
    return (
        sink_pages(link_edges(parsed))
        .join(titles, "page", "left")
        .select(
            "page",
            F.col("titled").isNotNull().alias("has_page"),
            "in_degree",
            "referrers",
        )
    )


def corpus_statistics(corpus: DataFrame) -> DataFrame:
    """Return a single row with exact counts of a corpus's lines, pages and edges."""
    parsed = materialize(parse_corpus(corpus))
    page_totals = page_universe(parsed).agg(
        F.sum("title_lines").alias("lines"),
        F.count_if(F.col("title_lines") > 0).alias("titles"),
        F.count("*").alias("n_pages"),
        F.count_if("is_ranked").alias("ranked_pages"),
    )
    is_incoming = ~F.col("outgoing")
    edge_count = F.col("edges")
    inlink_stats = (
        explode_endpoints(count_pairs(link_edges(parsed)))
        .groupBy("page")
        .agg(
            F.sum(F.when(is_incoming, edge_count)).alias("in_degree"),
            F.count_if(is_incoming).alias("referrers"),
            F.sum(
                F.when(is_incoming & (F.col("src") == F.col("dst")), edge_count)
            ).alias("loops"),
            F.bool_and(is_incoming).alias("is_sink"),
        )
    )
    edge_totals = inlink_stats.agg(
        F.sum("in_degree").alias("edges"),
        F.sum("referrers").alias("distinct_edges"),
        F.sum("loops").alias("self_edges"),
        F.sum(F.when(F.col("is_sink"), F.col("in_degree"))).alias("sink_edges"),
    )
    totals = page_totals.unionByName(edge_totals, allowMissingColumns=True)
    return totals.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in totals.columns)
    )
