"""Graph cohesion metrics. Two distinct pages are neighbours if either one links to the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.arcs import Arcs
from linkloom.operators.indexing import index_graph
from linkloom.plans.scratch import materialize, scoped
from linkloom.plans.skew import HotKeys


def mutual_links(edges: DataFrame) -> DataFrame:
    """Return ``(page_a, page_b, edges_ab, edges_ba, mutual_since)`` for pages that link to each other."""
    is_forward = F.col("src") < F.col("dst")
    is_backward = F.col("src") > F.col("dst")
    first_seen = [
        F.min(F.when(direction, F.col("seen_at")))
        for direction in (is_forward, is_backward)
    ]
    has_both_timestamps = first_seen[0].isNotNull() & first_seen[1].isNotNull()
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .groupBy(
            F.least("src", "dst").alias("page_a"),
            F.greatest("src", "dst").alias("page_b"),
        )
        .agg(
            F.count_if(is_forward).alias("edges_ab"),
            F.count_if(is_backward).alias("edges_ba"),
            F.when(has_both_timestamps, F.greatest(*first_seen)).alias("mutual_since"),
        )
        .filter((F.col("edges_ab") > 0) & (F.col("edges_ba") > 0))
    )


def count_neighbours(pairs: Arcs) -> DataFrame:
    """Return ``(id, neighbours)`` for each page with at least one neighbour."""
    edges_by_node = pairs.both_ways().rows.groupBy(F.col("src").alias("id"))
    return materialize(edges_by_node.agg(F.count("*").alias("neighbours")))


@scoped
def triangle_clustering(edges: DataFrame) -> DataFrame:
    """Return ``(page, neighbours, triangles, clustering)`` for every page.

    Each edge is oriented from its lower-degree to its higher-degree endpoint. With m neighbour
    pairs, an adjacency list then has at most sqrt(2m) entries, and hubs have the shortest lists
    (Schank and Wagner 2005). Intersecting the lists of two neighbours finds each triangle exactly once.
    """
    graph = index_graph(edges)
    pairs = graph.neighbour_pairs()
    degrees = count_neighbours(pairs)
    src_has_lower_degree = F.col("src_neighbours") <= F.col("dst_neighbours")
    adjacency_lists = materialize(
        pairs.join_both_ends(degrees)
        .groupBy(
            F.when(src_has_lower_degree, F.col("src"))
            .otherwise(F.col("dst"))
            .alias("low")
        )
        .agg(
            F.collect_list(
                F.when(src_has_lower_degree, F.col("dst")).otherwise(F.col("src"))
            ).alias("above_low")
        )
    )
    candidate_edges = adjacency_lists.filter(F.size("above_low") > 1).withColumn(
        "mid", F.explode("above_low")
    )
    triangles = (
        HotKeys(candidate_edges, "mid", pairs.max_degree)
        .join(candidate_edges, adjacency_lists.toDF("mid", "above_mid"))
        .withColumn("high", F.explode(F.array_intersect("above_low", "above_mid")))
    )
    triangle_counts = (
        triangles.select(F.explode(F.array("low", "mid", "high")).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("triangles"))
    )
    possible_triangles = F.col("neighbours") * (F.col("neighbours") - 1.0) / 2
    return (
        graph.pages.join(degrees, "id", "left")
        .join(triangle_counts, "id", "left")
        .select(
            "page",
            "neighbours",
            "triangles",
            F.try_divide("triangles", possible_triangles).alias("clustering"),
        )
        .fillna(0)
    )
