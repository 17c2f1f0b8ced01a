"""Approximate aggregations using fixed-size sketches, where exact results would shuffle every key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.times import utc_month
from linkloom.operators.block_sketches import estimate_harmonic_sums
from linkloom.operators.indexing import index_graph
from linkloom.plans.scratch import materialize, scoped, tidy

# HyperLogLog precisions (log2 of the bucket count). Their standard errors are 0.8%, 2.3% and 4.6%.
GRAPH_SIZE_PRECISION = 14
CENTRALITY_PRECISION = 11
SUPPORTERS_PRECISION = 9

# Approximate size of one supporters sketch, measured in plain rows.
_ROWS_PER_SKETCH = 16

# Maximum number of partial sketches that the final merge task receives.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    """Return the grouping key for a two-stage merge, so no task receives a sketch from every other task."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group")


def estimate_graph_size(edges: DataFrame) -> DataFrame:
    """Estimate ``(period, edges, pages, distinct_edges)`` per UTC month, for ``unknown`` times and for ``all``.

    Monthly sketches are built in a single pass and then merged to produce the ``all`` row.
    """

    def build_sketch(*columns: str) -> Column:
        # Hashing first also counts the empty name '', which the sketch would otherwise skip.
        return F.hll_sketch_agg(F.xxhash64(*columns), GRAPH_SIZE_PRECISION)

    month = F.col("month")
    period_label = F.when(month.isNull(), "unknown").otherwise(
        F.format_string("%04d-%02d", F.year(month), F.month(month))
    )
    pages_sketch = F.hll_union(F.hll_union_agg("sources"), F.hll_union_agg("targets"))
    return (
        edges.select(
            "src", "dst", utc_month(F.col("seen_at")).alias("month"), _merge_group()
        )
        .groupBy("month", "merge_group")
        .agg(
            F.count("*").alias("edges"),
            build_sketch("src").alias("sources"),
            build_sketch("dst").alias("targets"),
            build_sketch("src", "dst").alias("pairs"),
        )
        .withColumn("period", F.explode(F.array(period_label, F.lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("edges").alias("edges"),
            F.hll_sketch_estimate(pages_sketch).alias("pages"),
            F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("distinct_edges"),
        )
    )


def estimate_rank_quantiles(
    ranks: DataFrame, per_milles: Sequence[int], sketch_size: int = 32_768
) -> DataFrame:
    """Estimate ``(per_mille, rank)`` with KLL sketches. The quantile error is at most about ``3 / sketch_size``."""
    grouped_ranks = ranks.select("rank", _merge_group()).groupBy("merge_group")
    merged_sketch = (
        grouped_ranks.agg(F.kll_sketch_agg_double("rank", sketch_size).alias("sketch"))
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(F.lit(True)).agg(
            F.kll_merge_agg_double("sketch", sketch_size).alias("sketch")
        )
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([per_mille / 1000 for per_mille in per_milles])
    )
    quantile_arrays = merged_sketch.select(
        F.lit(list(per_milles)).alias("per_mille"), quantiles.alias("rank")
    )
    return quantile_arrays.select(F.inline(F.arrays_zip("per_mille", "rank")))


def find_heavy_hitter_targets(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Estimate ``(page, in_degree)`` for every target of more than ``share`` of the edges, in one pass.

    The frequent-items sketch is sized to keep its error below ``share / 4``. Filtering at
    ``0.75 * share`` therefore has no false negatives and returns no target below ``share / 2``.
    """
    max_items_tracked = math.ceil(16 / share)
    sketches = (
        edges.select("dst", _merge_group())
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("edges"),
            F.expr(f"approx_top_k_accumulate(dst, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant so that empty input yields no rows instead of an untyped sketch.
        .groupBy(F.lit(True))
        .agg(
            F.sum("edges").alias("edges"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_targets = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    return (
        sketches.select("edges", F.inline(top_targets).alias("page", "in_degree"))
        .filter(F.col("in_degree") >= 0.75 * share * F.col("edges"))
        .drop("edges")
    )


@scoped
def supporters(edges: DataFrame, hops: int = 3) -> DataFrame:
    """Return ``(page, within_1, ...)``, where ``within_n`` estimates how many other pages reach it within n hops.

    Each page propagates a HyperLogLog sketch of its supporters along its outgoing links (Boldi et al. 2011).
    ``within_1`` is exact.
    """
    graph = index_graph(edges)
    arcs = graph.with_loops(graph.links)
    links = arcs.pinned(load=_ROWS_PER_SKETCH)
    sketches = materialize(
        arcs.rows.groupBy(F.col("dst").alias("id")).agg(
            F.hll_sketch_agg("src", SUPPORTERS_PRECISION).alias("sketch"),
            (F.count("*") - 1).alias("within_1"),
        )
    )
    counts = graph.names.join(sketches.drop("sketch"), "id")
    for hop in range(2, hops + 1):
        sketches = materialize(
            links.join(sketches.select(F.col("id").alias("src"), "sketch"))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.hll_union_agg("sketch").alias("sketch"))
            .withColumn("others", F.hll_sketch_estimate("sketch") - 1)
        )
        counts = (
            counts.join(sketches.drop("sketch"), "id")
            .withColumn(f"within_{hop}", F.greatest("others", f"within_{hop - 1}"))
            .drop("others")
        )
    return counts.drop("id")


@tidy
@scoped
def harmonic_centrality(
    edges: DataFrame, precision: int = CENTRALITY_PRECISION
) -> DataFrame:
    """Return ``(page, centrality)``, estimating the sum of 1 / distance over all pages that reach each page.

    Iteration d adds the supporters at distance exactly d to each page's sketch (Boldi and Vigna 2013).
    Only new entries are propagated, until no sketch changes. Small sets are counted exactly.
    """
    graph = index_graph(edges)
    # Use the midpoint of the most two-hop paths as the hub to minimize shuffle volume. This doesn't affect results.
    two_hop_paths = F.col("in_weight").cast("double") * F.col("out_weight")
    hub = graph.pages.orderBy(two_hop_paths.desc(), "id").select("id").first()
    harmonic_sums = estimate_harmonic_sums(graph, hub["id"] if hub else 0, precision)
    return graph.names.join(harmonic_sums, "id").select("page", "centrality")
