"""Graph reachability over paths of any length.

Labels propagate along the edges, one hop per iteration, and each vertex keeps the minimum it has
seen. Only vertices whose label just decreased send messages. Link graphs are shallow except for
long chains, such as calendars and paginated lists, so a search that has not converged after a few
hops adds shortcut edges, which traverse a chain of length n in O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.arcs import Arcs
from linkloom.operators.degrees import basic_degrees
from linkloom.operators.indexing import index_graph
from linkloom.plans.ordering import number_rows
from linkloom.plans.scratch import materialize_with_count, scoped
from linkloom.plans.skew import skew_join, tiled_join
from linkloom.plans.sparse import SparseState

SHALLOW_HOPS = 16


class _LabelPropagation:
    """Minimum-label propagation in which each arc adds a cost of ``toll`` to the label."""

    def __init__(self, arcs: Arcs, labels: DataFrame, toll: int = 0) -> None:
        self._arcs = arcs.with_rows(
            arcs.rows.select("src", "dst", F.lit(toll).cast("long").alias("toll"))
        )
        self._links = self._arcs.pinned()
        self._state = SparseState(labels.withColumn("former", F.lit(None).cast("long")))
        self._fell = ~F.col("label").eqNullSafe(F.col("former"))
        self.moving = True

    @property
    def labels(self) -> DataFrame:
        return self._state.rows.select("id", "label")

    @property
    def frontier(self) -> DataFrame:
        """The labels that decreased in the last iteration, with the previous value in ``former``."""
        return self._state.awake.filter(self._fell)

    def hop(self, extra_messages: DataFrame | None = None) -> None:
        """Run one iteration, also delivering any ``(id, offer)`` rows in ``extra_messages``."""
        messages = _offers(
            self._links.join(self.frontier.withColumnRenamed("id", "src"))
        )
        if extra_messages is not None:
            messages = messages.unionByName(extra_messages)
        self.moving = (
            self._state.deliver(messages, _aggregate_min_labels, self._fell) > 0
        )

    def walk(self, max_hops: int) -> None:
        """Run up to ``max_hops`` iterations without shortcuts, stopping at convergence."""
        for _ in range(max_hops):
            if self.moving:
                self.hop()

    def leap(self) -> None:
        """Iterate to convergence with path doubling, adding shortcuts twice as long each time.

        Each shortcut represents an existing path and its total cost, so it never changes the result.
        """
        longest_arcs, path_length = self._arcs, 1
        shortcuts = Arcs(self._arcs.rows.limit(0), 0, 0)
        while self.moving:
            if longest_arcs.count and path_length < self._arcs.count:
                longest_arcs = _build_two_hop_arcs(longest_arcs)
                path_length = 2 * path_length
                shortcuts = shortcuts.union(longest_arcs)
            self.hop(_offers(shortcuts.join("src", self.frontier)))


def _aggregate_min_labels(offered: DataFrame) -> DataFrame:
    return offered.groupBy("id").agg(
        F.min(F.coalesce("label", "offer")).alias("label"),
        F.min("label").alias("former"),
    )


def _offers(frontier_edges: DataFrame) -> DataFrame:
    return frontier_edges.select(
        F.col("dst").alias("id"), (F.col("label") + F.col("toll")).alias("offer")
    )


def _build_two_hop_arcs(arcs: Arcs) -> Arcs:
    """Build two-hop shortcuts through vertices that have no more two-hop paths than incident edges."""
    in_degree = F.col("in_degree").cast("double")
    out_degree = F.col("out_degree")
    eligible_vertices = basic_degrees(arcs.rows).filter(
        in_degree * out_degree <= in_degree + out_degree
    )
    incoming_edges = arcs.rows.withColumnsRenamed({"dst": "page", "toll": "first_toll"})
    first_hops = skew_join(
        incoming_edges, eligible_vertices, "page", "semi", arcs.max_degree
    )
    return Arcs.stored(
        tiled_join(
            first_hops,
            arcs.rows.withColumnRenamed("src", "page"),
            "page",
            2 * arcs.count,
        )
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.min(F.col("first_toll") + F.col("toll")).alias("toll"))
    )


@scoped
def least_connected(arcs: Arcs, labels: DataFrame, id_count: int) -> DataFrame:
    """Return ``(id, label)`` with the minimum label in each vertex's weakly connected component.

    Each initial label must be the vertex's own id or a number that is not a vertex id. To speed up
    convergence, a vertex whose label decreases notifies the vertex its previous label came from,
    and all vertices that still have that label adopt the new one (Shiloach and Vishkin 1982).
    """
    propagation = _LabelPropagation(arcs.both_ways(), labels)
    propagation.walk(SHALLOW_HOPS // 2)
    while propagation.moving:
        hook_messages = propagation.frontier.select(
            F.col("former").alias("id"), F.col("label").alias("offer")
        )
        jump_messages = skew_join(
            propagation.labels,
            propagation.labels.toDF("label", "offer"),
            "label",
            key_rows=id_count,
        )
        propagation.hop(hook_messages.unionByName(jump_messages.drop("label")))
    return propagation.labels


@scoped
def least_arriving(
    arcs: Arcs, labels: DataFrame, toll: int = 0, plain_hops: int = 2
) -> DataFrame:
    """Return ``(id, label)`` with the minimum sum of initial label and path cost at each vertex.

    Each arc costs ``toll``, which may be negative if the graph is acyclic. Shortcuts are added
    after ``plain_hops`` iterations.
    """
    propagation = _LabelPropagation(arcs, labels, toll)
    propagation.walk(plain_hops)
    propagation.leap()
    return propagation.labels


@scoped
def search(arcs: Arcs, seeds: DataFrame, toll: int = 0) -> DataFrame:
    """Compute :func:`least_arriving` for seed labels that are equal or differ by less than ``toll``.

    The first label to reach a vertex is then final, as in breadth-first search, so a long search
    can prune the part of the graph it has already visited.
    """
    propagation = _LabelPropagation(arcs, seeds, toll)
    propagation.walk(SHALLOW_HOPS)
    if not propagation.moving:
        return propagation.labels
    unvisited_arcs = Arcs.stored(
        arcs.join("dst", propagation.labels, "anti"), arcs.max_degree
    )
    remaining_labels = least_arriving(unvisited_arcs, propagation.frontier, toll)
    return propagation.labels.unionByName(
        remaining_labels.join(propagation.frontier, "id", "anti")
    )


@scoped
def link_depth(edges: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``(page, depth, nearest_entry)`` with the shortest distance from any entry page.

    Unreachable pages get nulls, and ties between entries are broken by name. Labels are encoded as
    ``depth * entry_count + entry``, with entries numbered by name, so the minimum label gives both.
    """
    graph = index_graph(edges)
    known_entries, entry_count = materialize_with_count(
        graph.pages.join(entries, "page", "semi")
    )
    numbered_entries = number_rows(known_entries, ["page"]).withColumn(
        "entry", F.col("position") - 1
    )
    stride = max(entry_count, 1)
    seeds = numbered_entries.select("id", F.col("entry").alias("label"))
    depths = search(graph.links, seeds, toll=stride).select(
        "id",
        F.expr(f"label div {stride}").cast("int").alias("depth"),
        F.pmod("label", F.lit(stride)).alias("entry"),
    )
    entry_names = numbered_entries.select("entry", F.col("page").alias("nearest_entry"))
    depths_with_entry = skew_join(
        depths, entry_names, "entry", key_rows=graph.page_count
    )
    return graph.pages.join(depths_with_entry, "id", "left").select(
        "page", "depth", "nearest_entry"
    )
