"""Propagate topic labels from reviewed pages to all other pages in the link graph."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.arcs import Arcs
from linkloom.operators.blocks import BlockGraph
from linkloom.operators.indexing import IndexedGraph, index_graph
from linkloom.operators.propagation import MAX_LANES
from linkloom.operators.reachability import search
from linkloom.operators.seeded_ranking import compute_personalized_ranks
from linkloom.plans.ordering import number_rows
from linkloom.plans.scratch import materialize, materialize_with_count, scoped, tidy
from linkloom.plans.skew import skew_join

PROPAGATION_ITERATIONS = 5
PROPAGATION_DAMPING = 0.8

# Tolerance for tied scores, which are shuffled as float32 and rounded three times per iteration.
_TIE_RATIO = 1 - 3 * PROPAGATION_ITERATIONS * float(np.finfo(np.float32).eps)

# Links are prefiltered on id modulo this value before the shuffle. It bounds the broadcast size.
_PREFILTER_MODULUS = 1 << 20


@tidy
@scoped
def page_topics(edges: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``(page, topic)`` for every page, using label spreading (Zhou et al. 2004).

    Links are treated as undirected. Reviews within a few hops of a page vote on its topic. Pages
    further out inherit the topic of the nearest labeled page, at any distance. Only connected
    components without a review fall back to the most common topic, which is null only if no review
    has a topic.
    """
    graph, blocks = _build_undirected_blocks(index_graph(edges))
    votes = materialize(reviews.dropna(subset="topic").groupBy("page", "topic").count())
    most_common = (
        votes.groupBy("topic")
        .agg(F.sum("count").alias("votes"))
        .orderBy(F.desc("votes"), "topic")
    ).first()

    # Weighting seeds by sqrt(degree) converts the random walk to the paper's symmetric normalization.
    mass = F.col("count") / F.col("all_votes") * F.sqrt("out_weight")
    seeds = materialize(
        votes.join(votes.groupBy("page").agg(F.sum("count").alias("all_votes")), "page")
        .join(graph.pages, "page")
        .select("id", "topic", mass.alias("mass"))
    )
    scores = compute_personalized_ranks(
        graph,
        seeds,
        PROPAGATION_ITERATIONS,
        PROPAGATION_DAMPING,
        blocks,
        np.float32,
        near_best=_TIE_RATIO,
    )
    labeled = materialize(
        scores.withColumn("best", F.max("rank").over(Window.partitionBy("id")))
        .filter(F.col("rank") >= _TIE_RATIO * F.col("best"))
        .groupBy("id")
        .agg(F.min("topic").alias("topic"))
    )
    topic = F.coalesce("topic", F.lit(most_common["topic"] if most_common else None))
    assignments = labeled.union(_find_nearest_topics(graph, labeled))
    return graph.pages.join(assignments, "id", "left").select(
        "page", topic.alias("topic")
    )


def _build_undirected_blocks(graph: IndexedGraph) -> tuple[IndexedGraph, BlockGraph]:
    """Build blocks with one arc per neighbour plus a self-loop, and set ``out_weight`` to the resulting degree."""
    arcs = graph.with_loops(graph.links)
    arcs = arcs.with_rows(arcs.rows.withColumn("weight", F.lit(1)))
    arc_bytes = MAX_LANES * np.dtype(np.float32).itemsize
    blocks = BlockGraph(
        graph.pages, graph.page_count, arcs, arc_bytes, ["weight"], both_ways=True
    )
    degrees = blocks.finish(
        blocks.start(
            graph.pages.select("id"),
            lambda block, _: block.send(np.ones((1, len(block.ids))), [0]),
        ),
        lambda block: {"id": block.ids, "out_weight": block.received([0])[0]},
        "id BIGINT, out_weight DOUBLE",
    )
    return replace(graph, pages=materialize(graph.names.join(degrees, "id"))), blocks


def _get_incoming_arcs(graph: IndexedGraph, pages: DataFrame) -> Arcs:
    """Return one arc into each of ``pages`` per neighbour. A prefilter keeps the shuffle small for few pages."""
    links = graph.links.both_ways()
    prefilter = F.broadcast(
        pages.select(
            F.pmod("id", F.lit(_PREFILTER_MODULUS)).alias("residue")
        ).distinct()
    )
    candidates = links.rows.join(
        prefilter, F.pmod("dst", F.lit(_PREFILTER_MODULUS)) == F.col("residue"), "semi"
    )
    return Arcs.stored(
        links.with_rows(candidates).join("dst", pages, "semi").distinct(),
        links.max_degree,
    )


def _find_nearest_topics(graph: IndexedGraph, labeled: DataFrame) -> DataFrame:
    """Return ``(id, topic)`` with the nearest topic of each reachable unlabeled page, breaking ties by topic name."""
    unlabeled_arcs = _get_incoming_arcs(
        graph, materialize(graph.pages.select("id").join(labeled, "id", "anti"))
    )
    frontier, frontier_size = materialize_with_count(
        labeled.join(unlabeled_arcs.rows.select("src").distinct().toDF("id"), "id")
    )
    if not frontier_size:
        return frontier
    topic_index = number_rows(frontier.select("topic").distinct(), ["topic"]).select(
        "topic", (F.col("position") - 1).alias("label")
    )
    seeds = skew_join(frontier, topic_index, "topic", key_rows=frontier_size).select(
        "id", "label"
    )
    reached = search(unlabeled_arcs, materialize(seeds), toll=frontier_size).filter(
        F.col("label") >= frontier_size
    )
    nearest_labels = reached.withColumn("label", F.col("label") % frontier_size)
    return skew_join(
        nearest_labels, topic_index, "label", key_rows=graph.page_count
    ).select("id", "topic")
