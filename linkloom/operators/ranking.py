"""Compute PageRank over the link graph.

Only pages with an outgoing edge are ranked. Edges to other names count toward their source's
out-degree, but their rank contributions are dropped. Duplicate links and self-links are counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING, ITERATIONS, rank_order
from linkloom.operators.block_ranks import build_rank_blocks
from linkloom.operators.indexing import IndexedGraph, index_corpus, index_graph
from linkloom.operators.parsing import parse_corpus
from linkloom.operators.propagation import Lane, RankPropagator
from linkloom.operators.settling import compute_converged_ranks
from linkloom.plans.ordering import top_rows
from linkloom.plans.scratch import materialize, scoped, tidy


class NotConvergedError(RuntimeError):
    """Raised when ranks do not converge to the requested tolerance within the iteration limit."""


@scoped
def pagerank(
    edges: DataFrame,
    ranks: DataFrame | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    weight: Column | None = None,
    other_names: DataFrame | None = None,
) -> DataFrame:
    """Return ``(page, rank)`` after a fixed number of synchronous PageRank iterations.

    Each page is initialized from ``ranks``, defaulting to 1/N, where N is the number of distinct
    names in ``edges`` and ``other_names``. A positive ``weight`` acts as the edge's multiplicity.
    """
    graph = index_graph(edges, weight, other_names)
    return rank_indexed(graph, ranks, iterations, damping)


def rank_indexed(
    graph: IndexedGraph, ranks: DataFrame | None, iterations: int, damping: float
) -> DataFrame:
    """Build the :func:`pagerank` plan. The caller must write it within an open scratch scope."""
    return graph.sources.join(
        _rank_ids(graph, ranks, iterations, damping), "id"
    ).select("page", "rank")


def _rank_ids(
    graph: IndexedGraph, ranks: DataFrame | None, iterations: int, damping: float
) -> DataFrame:
    """Return ``(id, rank)`` for the graph's source pages."""
    pages = graph.sources
    initial_rank = F.lit(graph.even_share)
    if ranks is not None:
        pages = pages.join(ranks.select("page", "rank"), "page", "left")
        initial_rank = F.coalesce("rank", initial_rank)
    propagator = RankPropagator(
        graph.sources, graph.pin_for_ranking(), [Lane(damping=damping)]
    )
    return propagator.run(pages.withColumn("rank", initial_rank), iterations).select(
        "id", "rank"
    )


@scoped
def rank_parsed(
    parsed: DataFrame,
    ranks: DataFrame | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(page, rank)`` for parsed lines. The page count N includes all titles and targets."""
    return rank_indexed(index_corpus(parsed), ranks, iterations, damping)


def rank_corpus(
    corpus: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``(page, rank)`` for the pages of a corpus, scanning its text only once."""
    return rank_parsed(parse_corpus(corpus), None, iterations, damping)


def rerank_corpus(
    corpus: DataFrame,
    previous_ranks: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Warm-start PageRank from previous ranks; ``warm`` flags the pages that had a previous rank."""
    ranks = rank_parsed(parse_corpus(corpus), previous_ranks, iterations, damping)
    warm_pages = previous_ranks.select("page", F.lit(True).alias("warm"))
    return ranks.join(warm_pages, "page", "left").fillna({"warm": False})


@scoped
def top_ranked_pages(
    corpus: DataFrame,
    count: int,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(position, page, rank, in_degree, out_degree)`` for the top ``count`` pages."""
    graph = index_corpus(parse_corpus(corpus))
    ranks = materialize(_rank_ids(graph, None, iterations, damping))
    # Names break ties, but only need to be joined for pages at or above the cutoff rank.
    (cutoff_rank,) = (
        ranks.orderBy(F.desc("rank")).limit(count).agg(F.min("rank")).first()
    )
    candidates = materialize(ranks.filter(F.col("rank") >= F.lit(cutoff_rank)))
    return top_rows(graph.sources.join(candidates, "id"), rank_order(), count).select(
        "position",
        "page",
        "rank",
        F.col("in_weight").alias("in_degree"),
        F.col("out_weight").alias("out_degree"),
    )


@tidy
@scoped
def settled_ranks(
    edges: DataFrame,
    tolerance: float = 1e-4,
    damping: float = DAMPING,
    max_iterations: int = 500,
) -> DataFrame:
    """Return ``(page, rank)`` with every rank within a relative ``tolerance`` of its fixed point.

    Small deltas alone do not guarantee convergence, because they can accumulate. Let M be the
    operator for a block of iterations. The error is the block's delta summed over all powers of M,
    and the fixed point is the same sum applied to the baseline ranks that one block produces from
    zero. So once no page's delta exceeds ``tolerance`` times its baseline, no page's relative
    error exceeds ``tolerance``.
    """
    graph = index_graph(edges)
    blocks = build_rank_blocks(
        graph.sources,
        graph.page_count,
        graph.edges.with_rows(graph.ranking_edges()),
        [Lane()],
    )
    ranks = compute_converged_ranks(
        blocks, graph.sources, tolerance, damping, max_iterations
    )
    if ranks is None:
        raise NotConvergedError(
            f"ranks not within {tolerance} after {max_iterations} iterations"
        )
    return graph.sources.join(ranks, "id").select("page", "rank")


def estimate_top_ranks(
    edges: DataFrame, count: int, tolerance: float = 0.1
) -> DataFrame:
    """Estimate ``(position, page, rank)`` for the top pages using a loose convergence tolerance."""
    top_pages = top_rows(settled_ranks(edges, tolerance), rank_order(), count)
    return top_pages.select("position", "page", "rank")


@scoped
def trace_ranking(
    corpus: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return total rank, max rank, total change and rank lost to sinks per iteration, from 0."""
    graph = index_corpus(parse_corpus(corpus))
    propagator = RankPropagator(
        graph.sources, graph.pin_for_ranking(), [Lane(damping=damping)]
    )
    history = [
        graph.sources.select("id", "out_weight", F.lit(graph.even_share).alias("rank"))
    ]
    for _ in range(iterations):
        history.append(materialize(propagator.step(history[-1])))

    snapshots = [
        ranks.withColumn("step", F.lit(step)) for step, ranks in enumerate(history)
    ]
    sink_weights = (
        graph.edges.join("dst", graph.sources, "anti")
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum("weight").alias("leaking"))
    )
    rank = F.col("rank")
    previous_rank = F.lag("rank").over(Window.partitionBy("id").orderBy("step"))
    return (
        reduce(DataFrame.unionByName, snapshots)
        .withColumn("change", F.abs(rank - previous_rank))
        .join(sink_weights, "id", "left")
        .groupBy(F.col("step").alias("round_no"))
        .agg(
            F.sum(rank).alias("total_rank"),
            F.max(rank).alias("max_rank"),
            F.sum("change").alias("total_change"),
            F.sum(rank * F.coalesce("leaking", F.lit(0)) / F.col("out_weight")).alias(
                "sink_share"
            ),
        )
    )
