"""Iteratively prune dead ends (pages without outlinks), so the remaining graph leaks no rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.arcs import Arcs
from linkloom.operators.components import strong_labels
from linkloom.operators.indexing import IndexedGraph, index_graph
from linkloom.operators.link_graph import count_pairs
from linkloom.operators.reachability import least_arriving, search
from linkloom.plans.scratch import (
    LoopState,
    materialize,
    materialize_with_count,
    scoped,
)
from linkloom.plans.skew import HotKeys

# Beyond this many layers, deriving the remaining ones from the graph's cycles is faster than peeling them.
MAX_PEELED_LAYERS = 32


@scoped
def prune_dead_ends(
    edges: DataFrame, peeled_layers: int = MAX_PEELED_LAYERS
) -> DataFrame:
    """Return ``(page, removed_in, out_degree)`` for every page.

    ``removed_in`` is the 1-based layer in which the page is pruned, or null if it survives.
    ``out_degree`` counts its edges to surviving pages.
    """
    graph = index_graph(edges)
    result, is_finished = _peel_layers(graph, peeled_layers)
    if not is_finished:
        peeled = result.filter(F.col("removed_in") <= peeled_layers)
        pages, count = materialize_with_count(graph.pages.join(peeled, "id", "anti"))
        subgraph = IndexedGraph(
            pages,
            count,
            Arcs.stored(graph.edges.join("dst", pages, "semi"), graph.edges.max_degree),
        )
        result = peeled.unionByName(
            _compute_heights(subgraph).withColumn(
                "removed_in", F.col("removed_in") + peeled_layers
            )
        )
    return graph.pages.join(result, "id").select("page", "removed_in", "out_degree")


def _peel_layers(graph: IndexedGraph, max_layers: int) -> tuple[DataFrame, bool]:
    """Peel up to ``max_layers`` layers of dead ends, and return the page states and whether pruning finished.

    Each iteration processes only the edges into the most recently removed layer.
    """
    reversed_edges = graph.edges.reversed().pinned()
    state = LoopState(
        graph.pages.select(
            "id",
            F.col("out_weight").alias("out_degree"),
            F.when(F.col("out_weight") == 0, 1).alias("removed_in"),
        )
    )
    for layer in range(1, max_layers + 1):
        removed = state.rows.filter(F.col("removed_in") == layer).select(
            F.col("id").alias("src")
        )
        degree_deltas = reversed_edges.join(removed).select(
            F.col("dst").alias("id"), (-F.col("weight")).alias("out_degree")
        )
        removal_layer = F.when(F.col("out_degree") == 0, layer + 1)
        updated = (
            state.rows.unionByName(degree_deltas, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.sum("out_degree").alias("out_degree"),
                F.max("removed_in").alias("removed_in"),
            )
            .withColumn("removed_in", F.coalesce("removed_in", removal_layer))
        )
        if not state.advance(updated, new=F.count_if(F.col("removed_in") > layer))[
            "new"
        ]:
            return state.rows, True
    return state.rows, False


def _compute_heights(graph: IndexedGraph) -> DataFrame:
    """Compute the same page states as :func:`_peel_layers` in few passes, regardless of depth.

    A page survives if it can reach a cycle. Any other page's layer is the number of pages on its
    longest path, computed as a shortest path with negative edge costs.
    """
    cycle_seeds = (
        graph.edges.join_both_ends(strong_labels(graph))
        .filter(F.col("src_label") == F.col("dst_label"))
        .select(F.col("src").alias("id"), F.lit(0).cast("long").alias("label"))
        .distinct()
    )
    reversed_links = graph.links.reversed()
    surviving_pages = search(reversed_links, materialize(cycle_seeds))
    dead_ends = materialize(
        graph.pages.select("id").join(surviving_pages, "id", "anti")
    )
    dead_end_arcs = Arcs.stored(reversed_links.join("dst", dead_ends, "semi"))
    heights = least_arriving(
        dead_end_arcs, dead_ends.withColumn("label", F.lit(-1)), toll=-1
    )
    removal_layers = heights.select(
        "id", (-F.col("label")).cast("int").alias("removed_in")
    )
    surviving_degrees = (
        graph.edges.join("dst", surviving_pages, "semi")
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum("weight").alias("out_degree"))
    )
    return removal_layers.unionByName(
        surviving_degrees, allowMissingColumns=True
    ).fillna({"out_degree": 0})


def surviving_edges(edges: DataFrame, pruning_result: DataFrame) -> DataFrame:
    """Return ``(src, dst, edges)`` for the edges between surviving pages.

    Filtering on ``dst`` is sufficient, because a page that links to a surviving page also survives.
    """
    surviving_pages = pruning_result.filter(F.col("removed_in").isNull()).select(
        F.col("page").alias("dst")
    )
    surviving_pairs = HotKeys(edges, "dst").join(
        count_pairs(edges), surviving_pages, "semi"
    )
    return surviving_pairs.select("src", "dst", "edges")
