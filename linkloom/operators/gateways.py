"""Find the pages that lie on every path from the entry pages to some other page.

These are the dominators of the graph under a virtual root that links to all entries. A page's dominators
are among its ancestors in any spanning tree, so each page is reparented to the lowest common ancestor
(LCA) of its predecessors until the tree converges (Cooper, Harvey and Kennedy 2001).

LCAs are computed from compressed tree paths (the ``address`` column). As in heavy-light decomposition,
a path records only light edges, which lead to a child other than the largest. It therefore has at most
log n entries regardless of tree depth, and paths sort in depth-first order.

Paths are large, and most pages do not need one: predecessors in different branches of the root have the
root as their LCA. Such pages are attached to the root first and pruned along with their incoming arcs.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.arcs import Arcs
from linkloom.operators.indexing import index_graph
from linkloom.operators.reachability import least_arriving, search
from linkloom.plans.ordering import number_rows
from linkloom.plans.scratch import (
    LoopState,
    materialize,
    materialize_with_metrics,
    scoped,
)
from linkloom.plans.skew import skew_join

# Page ids are positive, so 0 is free for the virtual root.
_ROOT_ID = 0

# Most graphs converge within this many passes. Later passes propagate updates along whole chains at once.
_PLAIN_REFINEMENT_PASSES = 3

# After that many pruning passes, another only pays off if the last retained at most this fraction of the arcs.
_PRUNING_THRESHOLD = 0.75


@scoped
def gateway_pages(edges: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``(page, gateway, cut_off)`` for each page reachable from an entry page.

    ``gateway`` is the immediate dominator (the nearest page on all paths from the entries), or null.
    ``cut_off`` counts the pages that are reachable only through ``page``.
    """
    graph = index_graph(edges)
    seeds = materialize(
        graph.pages.join(entries, "page", "semi").select(
            "id", F.lit(1).cast("long").alias("label")
        )
    )
    reachable_links = graph.links.join(
        "src", search(graph.links, seeds, toll=1)
    ).select("src", "dst", "label")
    root = F.lit(_ROOT_ID).cast("long")
    arcs = Arcs.stored(reachable_links.union(seeds.select(root, "id", F.lit(0))))
    bfs_parent = F.min_by("src", F.struct("label", "src")).alias("parent")
    tree = materialize(arcs.rows.groupBy(F.col("dst").alias("id")).agg(bfs_parent))

    deep_nodes, arcs = _prune_to_deep_nodes(
        tree.filter(F.col("parent") != _ROOT_ID), arcs, graph.page_count
    )
    root_arcs = Arcs.stored(
        deep_nodes.select("parent")
        .subtract(deep_nodes.select("id"))
        .select(root, "parent")
        .toDF("src", "dst")
    )
    parents = LoopState(deep_nodes.union(root_arcs.rows.select("dst", "src")))
    arcs = arcs.union(root_arcs)

    for pass_no in count(1):
        refined = _refine_parents(
            parents.rows.select("id", "parent"),
            arcs,
            arcs.count,
            pass_no > _PLAIN_REFINEMENT_PASSES,
        )
        if not parents.advance(refined, moved=F.count_if("has_moved"))["moved"]:
            break

    dominator_tree = materialize(
        tree.select("id")
        .join(parents.rows, "id", "left")
        .fillna({"parent": _ROOT_ID, "size": 1})
    )
    with_gateways = skew_join(
        dominator_tree,
        graph.names.toDF("parent", "gateway"),
        "parent",
        "left",
        graph.page_count,
    )
    return graph.names.join(with_gateways, "id").select(
        "page", "gateway", (F.col("size") - 1).alias("cut_off")
    )


def _prune_to_deep_nodes(
    lower: DataFrame, arcs: Arcs, node_count: int
) -> tuple[DataFrame, Arcs]:
    """Prune nodes reached from multiple root branches; return the remaining ``(id, parent)`` rows and their in-arcs."""
    state = LoopState(lower)
    for pass_no in count(1):
        branch = F.coalesce("branch", "src")
        single_branch_nodes = (
            arcs.join("src", _find_root_branches(state.rows, node_count), "left")
            .groupBy(F.col("dst").alias("id"))
            .agg((F.min(branch) == F.max(branch)).alias("stays"))
            .filter("stays")
        )
        node_count = state.advance(
            state.rows.join(single_branch_nodes, "id", "semi"), nodes=F.count("*")
        )["nodes"]
        prev_count = arcs.count
        arcs = Arcs.stored(arcs.join("dst", state.rows, "semi").select("src", "dst"))
        if arcs.count == prev_count or (
            pass_no >= _PLAIN_REFINEMENT_PASSES
            and arcs.count > _PRUNING_THRESHOLD * prev_count
        ):
            return state.rows, arcs


@scoped
def _find_root_branches(lower: DataFrame, node_count: int) -> DataFrame:
    """Return ``(id, branch)`` with each node's ancestor directly below the root, using pointer doubling."""
    state = LoopState(lower.toDF("id", "branch"))
    has_pending = True
    while has_pending:
        ancestors = state.rows.select("id", "branch").toDF("branch", "up")
        joined = skew_join(state.rows, ancestors, "branch", "left", node_count)
        doubled = joined.select(
            "id",
            F.coalesce("up", "branch").alias("branch"),
            F.isnotnull("up").alias("has_moved"),
        )
        has_pending = state.advance(doubled, moved=F.count_if("has_moved"))["moved"] > 0
    return state.rows.select("id", "branch")


@scoped
def _refine_parents(
    parents: DataFrame, arcs: Arcs, node_count: int, along_chains: bool
) -> DataFrame:
    """Run one refinement pass and return ``(id, parent, has_moved, size)``. Subtree sizes predate the pass."""
    tree = _add_tree_paths(parents, node_count)
    common_ancestors = (
        arcs.join("src", tree.select("id", "address"), "left")
        .select(
            F.col("dst").alias("id"), F.coalesce("address", F.array()).alias("address")
        )
        .groupBy("id")
        .agg(
            _lowest_common_ancestor(F.min("address"), F.max("address")).alias("meeting")
        )
    )
    refined = tree.join(common_ancestors, "id").select(
        "id", "parent", "size", F.least("meeting", "above").alias("above")
    )
    if along_chains:
        refined = _propagate_along_backlinks(materialize(refined), arcs)
    new_parent = F.col("above.node")
    return refined.select(
        "id",
        new_parent.alias("parent"),
        (new_parent != F.col("parent")).alias("has_moved"),
        "size",
    )


def _tree_node_key(subtree_size: Column, node: Column) -> Column:
    """Build a tree node's sort key. Among a page's ancestors, those closer to the root sort first."""
    height = F.when(node == _ROOT_ID, -(1 << 62)).otherwise(-subtree_size)
    return F.struct(height.alias("height"), node.cast("long").alias("node"))


def _path_entry(node_key: Column, child: Column) -> Column:
    """Build a tree path entry, which marks either a light edge or the end of the path."""
    return F.struct(node_key.alias("place"), child.cast("long").alias("child"))


def _lowest_common_ancestor(min_path: Column, max_path: Column) -> Column:
    """Return the key of the node where two tree paths diverge. Requires ``min_path <= max_path``."""
    mismatches = F.array_compact(
        F.zip_with(min_path, max_path, lambda left, right: F.when(left != right, left))
    )
    lca_entry = F.coalesce(F.get(mismatches, 0), F.try_element_at(min_path, F.lit(-1)))
    return F.coalesce(lca_entry["place"], _tree_node_key(F.lit(0), F.lit(_ROOT_ID)))


def _add_tree_paths(parents: DataFrame, node_count: int) -> DataFrame:
    """Add each node's subtree ``size``, tree path (``address``) and parent key (``above``) by pointer doubling."""
    ancestor = F.nullif("parent", F.lit(_ROOT_ID)).alias("up")
    jumps = [parents.select("id", ancestor, F.lit(1).cast("long").alias("size"))]
    has_pending = True
    while has_pending:
        next_ancestors = skew_join(
            jumps[-1],
            jumps[-1].select("id", "up").toDF("up", "further"),
            "up",
            "left",
            node_count,
        )
        size_contributions = jumps[-1].dropna().select("up", F.lit(None), "size")
        by_node = (
            next_ancestors.select("id", "further", "size")
            .union(size_contributions)
            .groupBy("id")
        )
        doubled = by_node.agg(F.max("further").alias("up"), F.sum("size").alias("size"))
        jump, metrics = materialize_with_metrics(doubled, open=F.count("up"))
        jumps = [*jumps, jump]
        has_pending = metrics["open"] > 0

    with_sizes = materialize(parents.join(jumps.pop().drop("up"), "id"))
    parent_stats = with_sizes.groupBy("parent").agg(
        _tree_node_key(F.sum("size") + 1, F.col("parent")).alias("above"),
        F.max_by("id", F.struct("size", "id")).alias("largest"),
    )
    nodes = materialize(
        skew_join(with_sizes, parent_stats, "parent", key_rows=node_count)
    )
    is_light_edge = (F.col("id") != F.col("largest")) | (F.col("parent") == _ROOT_ID)
    initial_path = F.when(
        is_light_edge, F.array(_path_entry(F.col("above"), F.col("id")))
    ).otherwise(F.array())
    paths = LoopState(nodes.select("id", initial_path.alias("turns")))
    for jump in jumps:
        prefixes = skew_join(
            jump.select("id", "up"),
            paths.rows.toDF("up", "earlier"),
            "up",
            key_rows=node_count,
        )
        extended_path = F.concat(F.coalesce("earlier", F.array()), "turns")
        paths.advance(
            paths.rows.join(prefixes, "id", "left").select(
                "id", extended_path.alias("turns")
            )
        )
    last_entry = _path_entry(
        _tree_node_key(F.col("size"), F.col("id")), F.lit(_ROOT_ID)
    )
    return materialize(
        nodes.join(paths.rows, "id").withColumn(
            "address", F.concat("turns", F.array(last_entry))
        )
    )


def _propagate_along_backlinks(refined: DataFrame, arcs: Arcs) -> DataFrame:
    """Propagate the highest candidate parent up chains of child-to-parent links, as in paginated lists."""
    key_labels = materialize(
        number_rows(materialize(refined.select("above").distinct()), ["above"]).toDF(
            "above", "label"
        )
    )
    backlinks = Arcs.stored(
        refined.select("id", "parent")
        .toDF("src", "dst")
        .join(arcs.rows, ["src", "dst"], "semi")
    )
    min_labels = least_arriving(
        backlinks,
        materialize(skew_join(refined, key_labels, "above").select("id", "label")),
    )
    return refined.drop("above").join(skew_join(min_labels, key_labels, "label"), "id")
