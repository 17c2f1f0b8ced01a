"""Predict the links that each page is most likely to add.

Links are modelled as a mixture of four components: the target is popular in the source's community,
is globally popular, links back to the source, or is chosen at random. The mixture weights are
estimated from the existing links by expectation maximization (EM).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.learning.fitting import MAX_FITTING_STEPS, warn_not_converged
from linkloom.operators.arcs import Arcs
from linkloom.operators.communities import community_labels
from linkloom.operators.degrees import basic_degrees
from linkloom.operators.indexing import IndexedGraph, index_graph
from linkloom.plans.ordering import (
    explode_positions,
    number_rows,
    number_within_groups,
    top_per_group,
)
from linkloom.plans.scratch import materialize, scoped
from linkloom.plans.skew import skew_join

MIXTURE_COMPONENTS = ("community", "popular", "returned", "random")


@scoped
def link_suggestions(
    edges: DataFrame, count: int = 10, tolerance: float = 1e-3
) -> DataFrame:
    """Return each source page's most likely new targets as ``(page, position, suggested)`` rows.

    Training stops when no mixture weight changes by more than ``tolerance`` in an iteration.
    """
    graph = index_graph(edges.filter(F.col("src") != F.col("dst")))
    profiles = _build_page_profiles(graph)
    links = materialize(graph.links.join_both_ends(profiles))
    target_counts = materialize(
        links.groupBy(F.col("src_community").alias("community"), "dst").agg(
            F.count("*").alias("votes"),
            F.max("src_community_links").alias("community_links"),
            F.max("dst_referrers").alias("referrers"),
        )
    )
    weights = _fit_mixture_weights(graph, links, target_counts, tolerance)
    candidates = _generate_candidates(
        graph, profiles, links, target_counts, weights, count
    )
    top_candidates = Arcs.stored(
        top_per_group(candidates, "src", [F.desc("chance"), "dst"], count)
    )
    return top_candidates.join_both_ends(graph.names).select(
        F.col("src_page").alias("page"),
        "position",
        F.col("dst_page").alias("suggested"),
    )


def _build_page_profiles(graph: IndexedGraph) -> DataFrame:
    """Return each id's out-degree (``targets``), in-degree (``referrers``), community and community link count."""
    degrees = basic_degrees(graph.links.rows).toDF("id", "targets", "referrers")
    pages = materialize(
        degrees.join(community_labels(graph).toDF("id", "community"), "id")
    )
    community_totals = pages.groupBy("community").agg(
        F.sum("targets").alias("community_links")
    )
    return materialize(
        skew_join(pages, community_totals, "community", key_rows=graph.page_count)
    )


def _fit_mixture_weights(
    graph: IndexedGraph, links: DataFrame, target_counts: DataFrame, tolerance: float
) -> dict[str, float]:
    """Estimate the mixture weights with EM, using leave-one-out counts for each link's likelihood."""
    weights = dict.fromkeys(MIXTURE_COMPONENTS, 1.0 / len(MIXTURE_COMPONENTS))
    if not graph.edges.count:
        return weights
    reversed_links = graph.links.reversed().rows.withColumn("is_answer", F.lit(True))
    links_by_community = links.withColumnRenamed("src_community", "community")
    likelihoods = materialize(
        skew_join(
            links_by_community,
            target_counts,
            ["community", "dst"],
            key_rows=graph.edges.max_degree,
        )
        .join(reversed_links, ["src", "dst"], "left")
        .select(
            F.try_divide(F.col("votes") - 1, F.col("community_links") - 1).alias(
                "community"
            ),
            ((F.col("referrers") - 1) / graph.edges.count).alias("popular"),
            F.when(F.col("is_answer"), 1 / F.col("src_referrers")).alias("returned"),
            F.lit(graph.even_share).alias("random"),
        )
        .fillna(0.0)
    )
    for _ in range(MAX_FITTING_STEPS):
        total_likelihood = sum(
            F.col(component) * weight for component, weight in weights.items()
        )
        weight_exprs = [
            F.avg(F.col(component) * weight / total_likelihood)
            for component, weight in weights.items()
        ]
        # Round away floating-point differences from summation order to keep the suggestions deterministic.
        prev_weights, weights = weights, {
            c: round(w, 6)
            for c, w in zip(MIXTURE_COMPONENTS, likelihoods.agg(*weight_exprs).first())
        }
        if all(
            abs(weights[component] - prev_weights[component]) <= tolerance
            for component in MIXTURE_COMPONENTS
        ):
            return weights
    warn_not_converged("the link model", tolerance, MAX_FITTING_STEPS)
    return weights


def _generate_candidates(
    graph: IndexedGraph,
    profiles: DataFrame,
    links: DataFrame,
    target_counts: DataFrame,
    weights: dict[str, float],
    count: int,
) -> DataFrame:
    """Return ``(src, dst, chance)`` candidates guaranteed to include each page's top ``count`` new targets.

    All pages in a community score targets identically, except for their own referrers. It is therefore
    enough to take the top of the community and global rankings, with enough extra entries to skip
    the page itself and its existing targets. Any candidate that scores below the last entry taken
    from the community ranking cannot reach the top ``count`` and can be pruned.
    """
    global_score = weights["popular"] * F.col("referrers") / max(graph.edges.count, 1)
    community_score = weights["community"] * F.col("votes") / F.col("community_links")
    sort_keys = [F.desc("chance"), "dst"]
    depth = F.col("targets") + count + 1
    within_max_depth = F.col("position") <= (profiles.agg(F.max(depth)).first()[0] or 0)
    global_targets = profiles.select(
        F.col("id").alias("dst"), global_score.alias("chance")
    )
    global_ranking = materialize(
        number_rows(global_targets, sort_keys).filter(within_max_depth)
    )
    community_targets = target_counts.select(
        "community", "dst", (community_score + global_score).alias("chance")
    )
    community_rankings = materialize(
        number_within_groups(
            community_targets, "community", sort_keys, graph.edges.count
        ).filter(within_max_depth)
    )
    sources = profiles.filter(F.col("targets") > 0).select(
        F.col("id").alias("src"), "community", depth.alias("depth")
    )
    thresholds = community_rankings.select(
        "community", F.col("position").alias("depth"), F.col("chance").alias("floor")
    )
    sources_with_threshold = materialize(
        skew_join(sources, thresholds, ["community", "depth"], "left", graph.page_count)
    )
    positions = explode_positions(sources_with_threshold, F.col("depth"))
    reversed_links = links.filter(F.col("dst_targets") > 0).select(
        F.col("dst").alias("src"),
        F.col("src").alias("dst"),
        F.col("dst_community").alias("community"),
        F.col("src_referrers").alias("referrers"),
        (weights["returned"] / F.col("dst_referrers")).alias("returned"),
    )
    reciprocal_candidates = skew_join(
        reversed_links,
        target_counts.drop("referrers"),
        ["community", "dst"],
        "left",
        graph.edges.max_degree,
    ).withColumn(
        "chance",
        F.coalesce(community_score, F.lit(0.0)) + global_score + F.col("returned"),
    )

    page_count = graph.page_count
    columns = ["src", "dst", "chance"]
    community_candidates = skew_join(
        positions, community_rankings, ["community", "position"], key_rows=page_count
    )
    meets_threshold = F.col("chance") >= F.coalesce("floor", F.lit(0.0))
    global_candidates = skew_join(
        positions, global_ranking, "position", key_rows=page_count
    ).filter(meets_threshold)
    return (
        reciprocal_candidates.select(columns)
        .union(community_candidates.select(columns))
        .union(global_candidates.select(columns))
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.max("chance").alias("chance"))
        .join(graph.edges.rows, ["src", "dst"], "anti")
    )
