"""Aggregate page ranks by category. A page is a member of each category that it links to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.names import CATEGORY_PREFIX, extract_categories
from linkloom.operators.components import strong_labels
from linkloom.operators.indexing import index_graph
from linkloom.operators.search import top_pages_per_key
from linkloom.plans.scratch import (
    LoopState,
    materialize,
    materialize_with_count,
    scoped,
)
from linkloom.plans.skew import skew_join, tiled_join


def get_category_memberships(graph: DataFrame) -> DataFrame:
    """Return one ``(category, page, rank)`` row per member of each category."""
    return graph.select(
        F.explode(extract_categories(F.col("outlinks"))).alias("category"),
        "page",
        "rank",
    )


def category_top_pages(graph: DataFrame, count: int = 10) -> DataFrame:
    """Return ``(category, position, page, rank, members)`` for the top-ranked members of each category."""
    return top_pages_per_key(
        get_category_memberships(graph), "category", count
    ).withColumnRenamed("pages", "members")


@scoped
def ancestors(parents: DataFrame) -> DataFrame:
    """Compute the transitive closure of the ``(category, ancestor)`` pairs in ``parents``.

    Uses path doubling: each iteration extends the paths of length ``span`` with all known paths,
    doubling the distance covered. Each pair keeps only its shortest distance, so the loop
    terminates even if the hierarchy has cycles.
    """
    initial_paths, frontier_count = materialize_with_count(
        parents.withColumn("steps", F.lit(1))
    )
    state, span = LoopState(initial_paths), 1
    while frontier_count:
        known_paths = state.rows
        frontier = known_paths.filter(F.col("steps") == span).select(
            "category", F.col("ancestor").alias("via")
        )
        suffix_paths = known_paths.withColumnRenamed("category", "via")
        extended_paths = tiled_join(frontier, suffix_paths, "via").select(
            "category", "ancestor", (F.col("steps") + span).alias("steps")
        )
        span *= 2
        shortest_paths = (
            known_paths.unionByName(extended_paths)
            .groupBy("category", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        frontier_count = state.advance(
            shortest_paths, found=F.count_if(F.col("steps") == span)
        )["found"]
    return state.rows.drop("steps")


@scoped
def category_tree_rank(graph: DataFrame) -> DataFrame:
    """Return ``(category, direct_members, pages, total_rank)``, rolled up over each category's descendants.

    Categories in a cycle share the same descendants, so each strongly connected component of the
    hierarchy is rolled up as a single node. Pages that belong to the same set of components are
    pre-aggregated into one row before the join with their ancestors.
    """
    members = materialize(get_category_memberships(graph))
    direct_counts = materialize(
        members.groupBy("category").agg(F.count("*").alias("direct_members"))
    )
    subcategories = members.filter(F.col("page").startswith(CATEGORY_PREFIX)).select(
        "page", "category"
    )
    hierarchy = index_graph(
        subcategories.toDF("src", "dst"),
        other_names=direct_counts.toDF("page", "members"),
    )
    labels = strong_labels(hierarchy)
    components = materialize(
        hierarchy.names.join(labels, "id").select(
            F.col("page").alias("category"), "label"
        )
    )
    parents = hierarchy.links.join_both_ends(labels).filter(
        F.col("src_label") != F.col("dst_label")
    )
    closure = ancestors(
        parents.select("src_label", "dst_label").distinct().toDF("category", "ancestor")
    )

    page_groups = materialize(
        skew_join(members, components, "category")
        .groupBy("page", "rank")
        .agg(F.sort_array(F.collect_set("label")).alias("labels"))
        .groupBy("labels")
        .agg(
            F.min("page").alias("pool"),
            F.count("*").alias("pages"),
            F.sum("rank").alias("rank"),
        )
        .select("pool", "pages", "rank", F.explode("labels").alias("label"))
    )
    inherited = tiled_join(
        page_groups, closure.toDF("label", "ancestor"), "label"
    ).select("pool", "pages", "rank", "ancestor")
    totals = (
        page_groups.union(inherited)
        .distinct()
        .groupBy("label")
        .agg(F.sum("pages").alias("pages"), F.sum("rank").alias("total_rank"))
    )
    rolled_up = skew_join(components, totals, "label", key_rows=hierarchy.page_count)
    return direct_counts.join(rolled_up.drop("label"), "category")
