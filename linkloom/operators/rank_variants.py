"""PageRank variants that use a modified graph or scoring formula."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.markup import drop_blank_targets
from linkloom.functions.names import canonical_name
from linkloom.functions.ranks import DAMPING, ITERATIONS
from linkloom.operators.indexing import index_graph
from linkloom.operators.parsing import explode_links, parse_corpus
from linkloom.operators.propagation import (
    EdgeAggregator,
    Lane,
    RankPropagator,
    unpivot_lanes,
)
from linkloom.operators.ranking import pagerank
from linkloom.plans.scratch import (
    LoopState,
    cached,
    materialize,
    materialize_with_metrics,
    scoped,
)

# Each HITS iteration traverses the edges twice, so its lineage is truncated more often.
_HUB_ITERATIONS_PER_CHECKPOINT = 2


def rank_by_follows(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank with edge weights of ``1 + follows``.

    Null or negative counts mean unknown and are treated as zero.
    """
    weight = 1.0 + F.greatest(F.col("follows").cast("double"), F.lit(0.0))
    return pagerank(edges, None, iterations, damping, weight=weight)


@scoped
def rank_canonical_links(
    corpus: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank on canonical names, so labelled and inconsistently formatted links resolve."""
    canonical = materialize(
        parse_corpus(corpus).select(
            canonical_name(F.col("page")).alias("page"),
            F.transform("targets", canonical_name).alias("targets"),
        )
    )
    edges = explode_links(canonical).filter((F.col("src") != "") & (F.col("dst") != ""))
    # A name missing from the edges can only be a title or a target of a line with a blank title.
    extra_names = F.when(F.col("page") == "", F.col("targets")).otherwise(
        F.array("page")
    )
    names = canonical.select(F.explode(drop_blank_targets(extra_names)).alias("page"))
    return pagerank(edges, None, iterations, damping, other_names=names)


@scoped
def damping_sweep(
    edges: DataFrame, percents: Sequence[int], iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``(damping_percent, page, rank)`` for each damping factor, computed in a single run."""
    graph = index_graph(edges)
    lanes = {percent: Lane(f"rank_{percent}", percent / 100) for percent in percents}
    propagator = RankPropagator(graph.sources, graph.pin_for_ranking(), lanes.values())
    initial_rank_cols = {lane.rank: F.lit(graph.even_share) for lane in lanes.values()}
    ranks = propagator.run(
        graph.sources.withColumns(initial_rank_cols), iterations
    ).join(graph.names, "id")
    unpivoted = unpivot_lanes(ranks, "damping_percent", lanes, keep="page")
    return unpivoted.select("damping_percent", "page", "rank")


@scoped
def normalized_ranks(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return ``(page, rank)`` for all names, with ranks normalized to probabilities.

    The rank of sinks (dangling nodes) is redistributed uniformly across all pages.
    """
    graph = index_graph(edges)
    links = graph.edges.pinned()
    propagate = EdgeAggregator(links, {"received": "weight"})
    sources = cached(
        graph.sources.select("id", "out_weight").repartition(links.tasks, "id")
    )
    state = LoopState(sources.select("id", F.lit(0.0).alias("received")))
    base_rank = graph.even_share
    link_rank = damping * F.coalesce("received", F.lit(0.0))
    for _ in range(iterations):
        contributions = sources.join(state.rows, "id", "left").select(
            "id", ((base_rank + link_rank) / F.col("out_weight")).alias("received")
        )
        metrics = state.advance(propagate(contributions), sum=F.sum("received"))
        # Ranks sum to one, so any mass not received through links is distributed uniformly.
        base_rank = (1.0 - damping * (metrics["sum"] or 0.0)) * graph.even_share
    ranked = graph.pages.join(state.rows, "id", "left")
    return ranked.select("page", (base_rank + link_rank).alias("rank"))


@scoped
def hubs_and_authorities(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return HITS scores (Kleinberg 1999) as ``(page, hub, authority)``, each summing to one.

    Both updates are linear, so normalizing once per checkpoint is equivalent to normalizing after
    every update.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be positive, not {iterations}")
    graph = index_graph(edges)
    propagate_forward = EdgeAggregator(graph.edges.pinned(), {"score": "weight"})
    propagate_backward = EdgeAggregator(
        graph.edges.reversed().pinned(), {"score": "weight"}
    )

    def normalize(scores: DataFrame) -> DataFrame:
        materialized, metrics = materialize_with_metrics(scores, sum=F.sum("score"))
        return materialized.withColumn(
            "score", F.col("score") / (metrics["sum"] or 1.0)
        )

    hubs = graph.sources.select("id", F.lit(1.0).alias("score"))
    for remaining in reversed(range(iterations)):
        authorities = propagate_forward(hubs)
        if remaining % _HUB_ITERATIONS_PER_CHECKPOINT == 0:
            authorities = normalize(authorities)
        hubs = propagate_backward(authorities)
    return (
        graph.pages.join(
            normalize(hubs).withColumnRenamed("score", "hub"), "id", "left"
        )
        .join(authorities.withColumnRenamed("score", "authority"), "id", "left")
        .select("page", "hub", "authority")
        .fillna(0.0)
    )
