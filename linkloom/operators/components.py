"""Find the weakly connected components and strongly connected components (SCCs) of a link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.arcs import Arcs, mirror_id
from linkloom.operators.degrees import basic_degrees
from linkloom.operators.indexing import IndexedGraph, index_graph
from linkloom.operators.reachability import (
    SHALLOW_HOPS,
    least_arriving,
    least_connected,
    search,
)
from linkloom.plans.scratch import materialize, materialize_with_metrics, scoped
from linkloom.plans.skew import HotKeys, skew_join

# Label of the pivot page in a search. Ids are positive, so this is always the minimum label.
_PIVOT_LABEL = 0

# Trimming continues while each pass removes at least this fraction of the edges.
_MIN_TRIM_FRACTION = 0.1


def name_components(graph: IndexedGraph, labels: DataFrame) -> DataFrame:
    """Return ``(label, page, component, pages)``: each page with its component's minimum page name and size."""
    members = materialize(graph.pages.join(labels, "id").select("label", "page"))
    components = members.groupBy("label").agg(
        F.min("page").alias("component"), F.count("*").alias("pages")
    )
    return skew_join(members, components, "label", key_rows=graph.page_count)


def _select_pivot(graph: IndexedGraph) -> int | None:
    """Return the id with the highest in-weight times out-weight, as it is likely central to the largest component."""
    degree_product = F.col("in_weight").cast("double") * F.col("out_weight")
    pivot_row = graph.pages.orderBy(degree_product.desc(), "id").select("id").first()
    return pivot_row["id"] if pivot_row else None


def _init_labels(ids: DataFrame, pivot: int | None = None) -> DataFrame:
    label = F.when(F.col("id") == F.lit(pivot), _PIVOT_LABEL).otherwise(F.col("id"))
    return ids.select("id", label.alias("label"))


@scoped
def weak_components(edges: DataFrame) -> DataFrame:
    """Return ``(page, component, pages)``, naming each weakly connected component by its minimum page name."""
    graph = index_graph(edges)
    seeds = _init_labels(graph.pages, _select_pivot(graph))
    labels = least_connected(graph.links, seeds, graph.page_count)
    return name_components(graph, labels).select("page", "component", "pages")


def _add_mirror_seeds(seeds: DataFrame) -> DataFrame:
    return seeds.union(seeds.select(mirror_id("id"), mirror_id("label")))


def _to_reachability_labels(labels: DataFrame) -> DataFrame:
    """Convert the result of a search over a graph and its reversed mirror to ``(id, above, below)``.

    ``above`` is the minimum label that reaches the id, and ``below`` is the minimum label reachable from it.
    """
    is_mirror = F.col("id") < 0
    return labels.groupBy(F.greatest("id", mirror_id("id")).alias("id")).agg(
        F.min(F.when(~is_mirror, F.col("label"))).alias("above"),
        F.min(F.when(is_mirror, mirror_id("label"))).alias("below"),
    )


def _search_from_pivot(
    graph: IndexedGraph, pivot: int | None
) -> tuple[DataFrame, bool]:
    """Run a forward-backward search from ``pivot``.

    Return the reachability labels of all pages, and whether the pivot's SCC is guaranteed to be the largest.
    """
    seeds = _init_labels(graph.pages, pivot).filter(F.col("label") == _PIVOT_LABEL)
    reached = _to_reachability_labels(
        search(graph.links.with_reversed_twin(), _add_mirror_seeds(seeds))
    )
    in_forward = F.col("above").isNotNull()
    in_backward = F.col("below").isNotNull()
    marks, sizes = materialize_with_metrics(
        graph.pages.select("id").join(reached, "id", "left"),
        component=F.count_if(in_forward & in_backward),
        # All pages in an SCC share the same reachability labels, which bounds the size of any other SCC.
        rival=F.greatest(
            *map(
                F.count_if,
                (
                    in_forward & ~in_backward,
                    in_backward & ~in_forward,
                    ~in_forward & ~in_backward,
                ),
            )
        ),
    )
    return marks, sizes["component"] > sizes["rival"]


@scoped
def strong_labels(graph: IndexedGraph, marks: DataFrame | None = None) -> DataFrame:
    """Return ``(id, label)`` with one label per SCC.

    ``marks`` optionally supplies the reachability labels from an initial search.

    A page that both reaches and is reachable from a seed belongs to that seed's SCC. Pages with
    different reachability labels cannot share an SCC, so the edges between them are dropped. The
    remaining subgraph is searched again with every page as a seed, until no edges remain.
    """
    if marks is None:
        marks, _ = _search_from_pivot(graph, _select_pivot(graph))
    is_assigned = F.coalesce(F.col("above") == F.col("below"), F.lit(False))
    has_same_labels = F.struct("src_above", "src_below") == F.struct(
        "dst_above", "dst_below"
    )
    assigned = marks.filter(is_assigned)
    arcs = graph.links
    while True:
        remaining_edges = arcs.join_both_ends(marks.filter(~is_assigned)).filter(
            has_same_labels
        )
        arcs = _trim(Arcs.stored(remaining_edges.select("src", "dst")))
        if not arcs.count:
            break
        seeds = _init_labels(basic_degrees(arcs.rows).withColumnRenamed("page", "id"))
        labels = least_arriving(
            arcs.with_reversed_twin(),
            _add_mirror_seeds(seeds),
            plain_hops=SHALLOW_HOPS // 2,
        )
        marks = materialize(_to_reachability_labels(labels))
        assigned = assigned.unionByName(marks.filter(is_assigned))
    labelled_pages = graph.pages.join(assigned, "id", "left")
    return labelled_pages.select("id", F.coalesce("above", "id").alias("label"))


def _trim(arcs: Arcs) -> Arcs:
    """Iteratively drop pages with zero in-degree or out-degree, since they cannot be part of a cycle."""
    while arcs.count:
        degrees = basic_degrees(arcs.rows).withColumnRenamed("page", "id")
        cycle_candidates = degrees.filter(F.least("in_degree", "out_degree") > 0)
        previous_count = arcs.count
        arcs = Arcs.stored(arcs.join_both_ends(cycle_candidates).select("src", "dst"))
        if previous_count - arcs.count < _MIN_TRIM_FRACTION * previous_count:
            break
    return arcs


@scoped
def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(page, component, pages, is_trap)``, assigning each page to its SCC.

    A trap is an SCC with internal edges but no outgoing ones, so rank that flows in never flows out.
    """
    graph = index_graph(edges)
    labels = strong_labels(graph)
    trap_flags = (
        graph.edges.join_both_ends(labels)
        .groupBy(F.col("src_label").alias("label"))
        .agg(F.bool_and(F.col("src_label") == F.col("dst_label")).alias("is_trap"))
    )
    return (
        HotKeys(labels, "label", graph.page_count)
        .join(name_components(graph, labels), trap_flags, "left")
        .select("page", "component", "pages", "is_trap")
        .fillna({"is_trap": False})
    )


def _search_from_largest_scc(graph: IndexedGraph) -> DataFrame:
    """Return the reachability labels of a forward-backward search from the largest SCC."""
    marks, is_largest = _search_from_pivot(graph, _select_pivot(graph))
    if is_largest or not graph.page_count:
        return marks
    components = name_components(graph, strong_labels(graph, marks))
    largest_scc_label = components.orderBy(F.desc("pages"), "component").first()[
        "label"
    ]
    return (
        marks
        if largest_scc_label == _PIVOT_LABEL
        else _search_from_pivot(graph, largest_scc_label)[0]
    )


@scoped
def bow_tie_regions(edges: DataFrame) -> DataFrame:
    """Return ``(page, region)`` for the bow-tie decomposition around the largest SCC (Broder et al. 2000).

    A page is in the ``core``, reaches it (``in``), is reachable from it (``out``), is only weakly
    connected to it (``attached``), or is disconnected from it (``detached``).
    """
    graph = index_graph(edges)
    marks = _search_from_largest_scc(graph)
    # Contract the core, in and out regions to a single node, so the remaining search runs on a small graph.
    node_mapping = marks.select("id", F.coalesce("above", "below", "id").alias("node"))
    contracted_arcs = Arcs.stored(
        graph.links.join_both_ends(node_mapping)
        .select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    attached = search(
        contracted_arcs.both_ways(),
        _init_labels(edges.sparkSession.range(_PIVOT_LABEL, _PIVOT_LABEL + 1)),
    )
    reachable_from_core = F.col("above").isNotNull()
    reaches_core = F.col("below").isNotNull()
    region = (
        F.when(reaches_core & reachable_from_core, "core")
        .when(reaches_core, "in")
        .when(reachable_from_core, "out")
        .when(F.col("label").isNotNull(), "attached")
        .otherwise("detached")
    )
    labelled_pages = graph.pages.join(marks, "id").join(attached, "id", "left")
    return labelled_pages.select("page", region.alias("region"))
