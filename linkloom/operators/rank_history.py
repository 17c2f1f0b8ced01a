"""Compute ranks for month-end snapshots of a crawl."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING, ITERATIONS
from linkloom.functions.times import utc_month
from linkloom.operators.block_ranks import iterate_ranks, build_rank_blocks
from linkloom.operators.degrees import explode_endpoints
from linkloom.operators.indexing import IndexedGraph, index_graph
from linkloom.operators.propagation import MAX_LANES, Lane, unpivot_lanes
from linkloom.plans.ordering import iter_distinct_batches
from linkloom.plans.scratch import materialize_with_metrics, scoped
from linkloom.sources.tables import empty_table


@scoped
def monthly_ranks(
    edges: DataFrame,
    months: Sequence[date] | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(month_start, page, rank)`` for each UTC month with new edges, using all edges seen so far.

    ``months`` selects a subset of those months by start date. Edges with a null ``seen_at`` are ignored.
    """
    month = utc_month(F.col("seen_at"))
    seen_edges = edges.filter(month <= max(months) if months else month.isNotNull())
    graph = index_graph(seen_edges.withColumn("month", month), by=["month"])
    selected_edges = graph.edges.rows
    if months is not None:
        selected_edges = selected_edges.filter(F.col("month").isin(list(months)))
    ranks = empty_table(
        edges.sparkSession, "page STRING, month_start DATE, rank DOUBLE"
    )
    for batch in iter_distinct_batches(selected_edges, "month", MAX_LANES):
        ranks = ranks.unionByName(
            _compute_monthly_ranks(graph, batch, iterations, damping)
        )
    return ranks.select("month_start", "page", "rank")


@scoped
def _compute_monthly_ranks(
    graph: IndexedGraph, months: list[date], iterations: int, damping: float
) -> DataFrame:
    """Rank a batch of months using a shared edge table with one weight column per month."""
    lanes = {
        month: Lane(
            f"rank_{n}", damping, weight=f"weight_{n}", out_weight=f"out_weight_{n}"
        )
        for n, month in enumerate(months)
    }

    def sum_weight_through(month: date, condition: Column) -> Column:
        return F.sum(F.when(condition & (F.col("month") <= month), F.col("weight")))

    edges = graph.edges.rows.groupBy("src", "dst").agg(
        *(
            sum_weight_through(month, F.lit(True)).alias(lane.weight)
            for month, lane in lanes.items()
        )
    )
    out_weights = [
        sum_weight_through(month, F.col("outgoing")).alias(lane.out_weight)
        for month, lane in lanes.items()
    ]
    pages, page_counts = materialize_with_metrics(
        explode_endpoints(graph.edges.rows)
        .groupBy(F.col("page").alias("id"))
        .agg(F.min("month").alias("since"), *out_weights),
        **{
            lane.rank: F.count_if(F.col("since") <= month)
            for month, lane in lanes.items()
        },
    )
    initial_ranks = pages.withColumns(
        {rank_col: F.lit(1.0 / count) for rank_col, count in page_counts.items()}
    )
    blocks = build_rank_blocks(
        pages, graph.page_count, graph.edges.with_rows(edges), lanes.values()
    )
    ranks = iterate_ranks(blocks, lanes.values(), initial_ranks, iterations)
    non_sink_ranks = {
        lane.rank: F.when(F.col(lane.out_weight) > 0, F.col(lane.rank))
        for lane in lanes.values()
    }
    named_ranks = ranks.withColumns(non_sink_ranks).join(graph.names, "id")
    return unpivot_lanes(named_ranks, "month_start", lanes, keep="page").dropna(
        subset="rank"
    )
