"""Personalized PageRank that teleports only to seed pages: topic entry pages or trusted pages."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING, ITERATIONS
from linkloom.operators.block_ranks import iterate_ranks, build_rank_blocks
from linkloom.operators.blocks import BlockGraph
from linkloom.operators.indexing import IndexedGraph, index_graph
from linkloom.operators.propagation import (
    MAX_LANES,
    Lane,
    RankPropagator,
    unpivot_lanes,
)
from linkloom.plans.ordering import iter_distinct_batches
from linkloom.plans.scratch import materialize, materialize_with_count, scoped
from linkloom.plans.skew import skew_join
from linkloom.sources.tables import empty_table


def compute_personalized_ranks(
    graph: IndexedGraph,
    seeds: DataFrame,
    iterations: int,
    damping: float,
    blocks: BlockGraph | None = None,
    precision: type = np.float64,
    near_best: float = 0.0,
) -> DataFrame:
    """Return positive personalized ranks as ``(id, topic, rank)`` for ``(id, topic, mass)`` seeds.

    Rank propagates along the graph's edges, or along the arcs of prebuilt ``blocks`` if provided.
    Ranks below ``near_best`` times the page's maximum rank may be omitted.
    """
    ranks = empty_table(seeds.sparkSession, "id BIGINT, topic STRING, rank DOUBLE")
    for topics in iter_distinct_batches(seeds, "topic", MAX_LANES):
        ranks = ranks.unionByName(
            _rank_topics(
                graph, seeds, topics, iterations, damping, blocks, precision, near_best
            )
        )
    return ranks


@scoped
def _rank_topics(
    graph: IndexedGraph,
    seeds: DataFrame,
    topics: list[str],
    iterations: int,
    damping: float,
    blocks: BlockGraph | None,
    precision: type,
    near_best: float,
) -> DataFrame:
    lanes = {
        topic: Lane(f"rank_{n}", damping, f"mass_{n}") for n, topic in enumerate(topics)
    }
    teleport_cols = [
        F.sum(F.when(F.col("topic") == topic, F.col("mass"))).alias(lane.teleport)
        for topic, lane in lanes.items()
    ]
    pages = graph.sources.join(
        seeds.groupBy("id").agg(*teleport_cols), "id", "left"
    ).fillna(0.0, [lane.teleport for lane in lanes.values()])
    if blocks is None:
        edges = graph.edges.with_rows(graph.ranking_edges())
        blocks = build_rank_blocks(
            graph.sources, graph.page_count, edges, lanes.values(), precision
        )
    initial_rank_cols = {lane.rank: F.col(lane.teleport) for lane in lanes.values()}
    ranks = iterate_ranks(
        blocks,
        lanes.values(),
        pages.withColumns(initial_rank_cols),
        iterations,
        precision,
    )
    if near_best:
        ranks = ranks.withColumn(
            "bar", near_best * F.array_max(F.array(*initial_rank_cols))
        )
        ranks = ranks.withColumns(
            {
                name: F.when(F.col(name) >= F.col("bar"), F.col(name))
                for name in initial_rank_cols
            }
        )
    return unpivot_lanes(ranks, "topic", lanes, keep="id").filter(F.col("rank") > 0)


@scoped
def rank_by_topic(
    edges: DataFrame,
    topic_pages: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(topic, page, rank)``, using each topic's entry pages as seeds.

    Implements topic-sensitive PageRank (Haveliwala 2002). Pages a topic never reaches are omitted.
    """
    graph = index_graph(edges)
    distinct_topic_pages = topic_pages.select("topic", "page").dropna().distinct()
    entries, entry_count = materialize_with_count(
        distinct_topic_pages.join(graph.sources, "page").select("id", "topic")
    )
    seed_masses = entries.groupBy("topic").agg((1.0 / F.count("*")).alias("mass"))
    seeds = materialize(skew_join(entries, seed_masses, "topic", key_rows=entry_count))
    ranks = compute_personalized_ranks(graph, seeds, iterations, damping)
    return ranks.join(graph.names, "id").select("topic", "page", "rank")


def select_trusted_pages(topic_pages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return topic entry pages and pages whose latest non-null review verdict is not spam."""
    latest_verdict = F.max_by("is_spam", F.struct("reviewed_at", "review_id"))
    non_spam_pages = (
        reviews.filter(F.col("is_spam").isNotNull())
        .groupBy("page")
        .agg(latest_verdict.alias("is_spam"))
        .filter(~F.col("is_spam"))
    )
    return non_spam_pages.select("page").union(topic_pages.select("page"))


@scoped
def trusted_rank_share(
    edges: DataFrame,
    trusted: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute how much of each page's rank originates from trusted pages.

    Returns ``(page, rank, trusted_rank, trusted_share)``. A high rank with a low trusted share
    indicates a link farm (Gyöngyi et al. 2006).
    """
    graph = index_graph(edges)
    trust_weights = trusted.select("page").distinct().withColumn("trust", F.lit(1.0))
    pages = materialize(
        graph.sources.join(trust_weights, "page", "left").fillna({"trust": 0.0})
    )
    lanes = [Lane("rank", damping), Lane("trusted_rank", damping, teleport="trust")]
    initial_rank = F.lit(graph.even_share)
    initial_state = pages.withColumns(
        {"rank": initial_rank, "trusted_rank": initial_rank * F.col("trust")}
    )
    ranks = RankPropagator(pages, graph.pin_for_ranking(), lanes).run(
        initial_state, iterations
    )
    trusted_share = F.try_divide("trusted_rank", "rank").alias("trusted_share")
    return ranks.join(graph.names, "id").select(
        "page", "rank", "trusted_rank", trusted_share
    )
