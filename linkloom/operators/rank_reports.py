"""Reports on rank contributions, flow and distribution in a saved graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.names import namespace
from linkloom.functions.ranks import rank_order
from linkloom.operators.link_graph import graph_edges
from linkloom.operators.rank_steps import incoming_totals, rank_shares
from linkloom.plans.ordering import number_rows, top_per_group
from linkloom.plans.scratch import materialize_with_count, scoped
from linkloom.plans.skew import HotKeys


def _aggregate_link_pairs(graph: DataFrame) -> DataFrame:
    """Return each distinct link with its number of ``edges`` and its source's rank and out-degree."""
    edges = graph_edges(graph)
    return edges.groupBy("src", "dst", "rank", "out_degree").agg(
        F.count("*").alias("edges")
    )


def top_contributors(graph: DataFrame, top_n: int = 3) -> DataFrame:
    """Return ``(page, position, src, amount, fraction)`` for each page's largest rank contributors."""
    amount = F.col("rank") * (F.col("edges") / F.col("out_degree"))
    contributions = _aggregate_link_pairs(graph).select(
        F.col("dst").alias("page"), "src", amount.alias("amount")
    )
    totals = incoming_totals(rank_shares(graph)).join(graph, "page", "semi")
    fraction = F.least(F.try_divide("amount", "total"), F.lit(1.0))
    return (
        top_per_group(contributions, "page", [F.desc("amount"), "src"], top_n)
        .join(totals, "page")
        .select("page", "position", "src", "amount", fraction.alias("fraction"))
    )


def rank_lost_to_sinks(graph: DataFrame) -> DataFrame:
    """Return ``(page, out_degree, sink_edges, lost_rank)`` for pages that link to unranked pages."""
    ranked_pages = graph.select(F.col("page").alias("dst"))
    lost_rank = F.col("rank") * F.col("sink_edges") / F.col("out_degree")
    return (
        HotKeys(graph_edges(graph), "dst")
        .join(_aggregate_link_pairs(graph), ranked_pages, "anti")
        .groupBy(F.col("src").alias("page"), "rank", "out_degree")
        .agg(F.sum("edges").alias("sink_edges"))
        .select("page", "out_degree", "sink_edges", lost_rank.alias("lost_rank"))
    )


def namespace_flow(graph: DataFrame) -> DataFrame:
    """Return the edge count, rank sent and rank lost to sinks for each pair of namespaces."""
    # Pre-aggregate to one row per target and source namespace, so popular targets don't skew the join.
    inflows = (
        rank_shares(graph)
        .groupBy(namespace(F.col("src")).alias("src_namespace"), "dst")
        .agg(F.count("*").alias("edges"), F.sum("share").alias("sent"))
    )
    ranked_pages = graph.select(F.col("page").alias("dst"), F.lit(True).alias("ranked"))
    return (
        inflows.join(ranked_pages, "dst", "left")
        .groupBy("src_namespace", namespace(F.col("dst")).alias("dst_namespace"))
        .agg(
            F.sum("edges").alias("edges"),
            F.sum("sent").alias("rank_sent"),
            F.sum(F.when(F.col("ranked"), 0.0).otherwise(F.col("sent"))).alias(
                "rank_lost"
            ),
        )
    )


@scoped
def rank_concentration(ranks: DataFrame, bands: int = 100) -> DataFrame:
    """Split the ranking into exact quantile bands and return each band's share of the total rank."""
    pages = ranks.select("page", "rank")
    band = F.expr(f"{bands:d} * (position - 1) div {max(pages.count(), 1)} + 1").cast(
        "int"
    )
    band_stats = (
        number_rows(pages, rank_order())
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("pages"),
            F.max("rank").alias("max_rank"),
            F.min("rank").alias("min_rank"),
            F.sum("rank").alias("held"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per band.
    window = Window.orderBy("band")
    total = F.sum("held").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    shares = {
        "share": F.col("held") / total,
        "cumulative_share": F.sum("held").over(window) / total,
    }
    return band_stats.withColumns(shares).drop("held")


@scoped
def inlink_agreement(graph: DataFrame, top: int = 100) -> DataFrame:
    """Compare rank with in-degree and return one ``(pages, pearson, spearman, top_overlap)`` row."""
    in_degrees = graph_edges(graph).groupBy(F.col("dst").alias("page")).count()
    pages, page_count = materialize_with_count(
        graph.join(in_degrees, "page", "left").select(
            "page", "rank", F.coalesce("count", F.lit(0)).alias("in_degree")
        )
    )

    def compute_positions(measure: str) -> DataFrame:
        """Return each page's position by ``measure`` and its fractional rank (mean position among ties)."""
        numbered = number_rows(pages.select("page", measure), [F.desc(measure), "page"])
        mean_position = (F.min("position") + F.max("position")) / 2
        fractional_ranks = numbered.groupBy(measure).agg(
            mean_position.alias(f"{measure}_place")
        )
        joined = HotKeys(pages, measure, page_count).join(numbered, fractional_ranks)
        return joined.withColumnRenamed("position", f"{measure}_position")

    in_both_top_n = F.greatest("rank_position", "in_degree_position") <= top
    return (
        compute_positions("rank")
        .join(compute_positions("in_degree"), "page")
        .agg(
            F.count("*").alias("pages"),
            _safe_correlation("rank", "in_degree").alias("pearson"),
            _safe_correlation("rank_place", "in_degree_place").alias("spearman"),
            F.count_if(in_both_top_n).alias("top_overlap"),
        )
    )


def _safe_correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null if a column is constant (``corr`` would divide by zero)."""
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    stddev_product = F.stddev_pop(x_col) * F.stddev_pop(y_col)
    return F.when(both_vary, F.try_divide(F.covar_pop(x_col, y_col), stddev_product))
