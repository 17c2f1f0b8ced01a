"""Group pages into communities by raising modularity (Blondel et al. 2008).

Nodes move to the neighbouring community that suits them best. Each community then shrinks to one
node and the smaller graph is treated alike, for as long as that pays.
"""

from __future__ import annotations

from functools import partial
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.arcs import Arcs
from linkloom.operators.block_lists import (
    MIN_POOLED_LISTS,
    Lists,
    arrived_lists,
    send_lists,
    summed_lists,
)
from linkloom.operators.blocks import Block, BlockGraph, Columns
from linkloom.operators.components import name_components
from linkloom.operators.indexing import IndexedGraph, index_graph
from linkloom.plans.scratch import (
    LoopState,
    materialize,
    materialize_with_count,
    scoped,
)
from linkloom.plans.skew import HotKeys, PinnedTable, skew_join

Numbers = TypeVar("Numbers", Column, np.ndarray)

MODULARITY_TOLERANCE = 0.005

# Nodes that all move at once keep swapping places, so in each sweep one in four sits still.
_SKIP_MOVE_MODULUS = 4

_BYTES_PER_MESSAGE = 96

_CHOICES_SCHEMA = "id BIGINT, volume BIGINT, community BIGINT, fit DOUBLE"

_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


@scoped
def link_communities(
    edges: DataFrame, tolerance: float = MODULARITY_TOLERANCE
) -> DataFrame:
    """``(page, community)``, each community named after its first page.

    Nodes move until two sweeps together raise the modularity by less than ``tolerance``, and
    communities are merged until a whole level does.
    """
    graph = index_graph(edges)
    groups = name_components(graph, community_labels(graph, tolerance))
    return groups.select("page", F.col("component").alias("community"))


@scoped
def community_labels(
    graph: IndexedGraph, tolerance: float = MODULARITY_TOLERANCE
) -> DataFrame:
    """``(id, label)`` for all pages. The result depends on neither row order nor partitioning."""
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    pairs = graph.neighbour_pairs()
    arcs = pairs.with_rows(
        pairs.rows.withColumn("weight", F.lit(1).cast("long"))
    ).both_ways()
    labels = LoopState(graph.pages.select("id", F.col("id").alias("label")))
    total, modularity = arcs.count, -1.0
    while arcs.count:
        moves = _move_nodes(arcs, total, tolerance)
        arcs = Arcs.stored(
            arcs.join_both_ends(moves)
            .groupBy(
                F.col("src_community").alias("src"), F.col("dst_community").alias("dst")
            )
            .agg(F.sum("weight").alias("weight"))
        )
        gain = _modularity(arcs.rows, total) - modularity
        if gain > 0:
            moved = skew_join(
                labels.rows,
                moves.toDF("label", "community"),
                "label",
                "left",
                graph.page_count,
            )
            labels.advance(
                moved.select("id", F.coalesce("community", "label").alias("label"))
            )
        if gain < tolerance:
            break
        modularity += gain
    return labels.rows


def _modularity(arcs: DataFrame, total: int) -> float:
    """The modularity of a grouping, from the arcs between and within its groups."""
    inside = F.sum(F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0))
    terms = arcs.groupBy("src").agg(
        (inside / total - (F.sum("weight") / total) ** 2).alias("term")
    )
    return round(terms.agg(F.sum("term")).first()[0], 9)


@scoped
def _move_nodes(arcs: Arcs, total: int, tolerance: float) -> DataFrame:
    """``(id, community)`` after as many sweeps as pay, over weighted arcs that are listed both ways.

    A node chooses within its block, unless it is a hub, whose options might not fit one task.
    """
    volumes, node_count = materialize_with_count(
        arcs.rows.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("volume"))
    )
    between = arcs.rows.filter(F.col("src") != F.col("dst")).withColumnRenamed(
        "dst", "id"
    )
    if hubs := HotKeys(between, "id", min(arcs.max_degree, node_count)):
        to_hubs, between = hubs.separate(between)
        hub_volumes = materialize(hubs.separate(volumes)[0])
        hub_links = Arcs.stored(
            hubs.join(to_hubs, hub_volumes), arcs.max_degree
        ).pinned()
    others = arcs.with_rows(between.withColumnRenamed("id", "dst"))
    blocks = BlockGraph(
        volumes, node_count, others, _BYTES_PER_MESSAGE, ["weight"], MIN_POOLED_LISTS
    )

    state = LoopState(volumes.withColumn("community", F.col("id")))
    modularities: list[float] = []
    while len(modularities) < 3 or modularities[-1] - modularities[-3] >= tolerance:
        sweep = len(modularities)
        sizes = state.rows.groupBy("community").agg(F.sum("volume").alias("size"))
        members = skew_join(
            state.rows.drop("fit"), sizes, "community", key_rows=node_count
        )
        members = materialize(members) if hubs else members
        may_move = (
            F.pmod(F.xxhash64("id", "volume", F.lit(sweep)), F.lit(_SKIP_MOVE_MODULUS))
            != 0
        )
        invitations = blocks.start(
            members.withColumn("may_move", may_move), _send_community_info
        )
        chosen = blocks.finish(
            invitations, partial(_choose_block_communities, total), _CHOICES_SCHEMA
        )
        if hubs:
            chosen = hubs.separate(chosen)[1].unionByName(
                _choose_hub_communities(hubs, hub_links, members, may_move, total)
            )
        # Up to a constant, the nodes' fit where they were is the modularity before this sweep.
        modularities.append(
            round(
                state.advance(chosen, modularity=F.sum("fit") / total)["modularity"], 9
            )
        )
    return state.rows.select("id", "community")


def _modularity_gain(
    weight: Numbers, volume: Numbers, others: Numbers, total: int
) -> Numbers:
    """Joining a community is worth a node's links into it, less those that chance would give it."""
    return weight - volume * (others / total)


def _choose_hub_communities(
    hubs: HotKeys, links: PinnedTable, members: DataFrame, may_move: Column, total: int
) -> DataFrame:
    """Each hub's best community, and its fit where it was. Of equal ones its own wins, and then the highest lot."""
    invitations = links.join(
        members.select(F.col("id").alias("src"), "community", "size")
    )
    staying = hubs.separate(members)[0].withColumns(
        {"weight": F.lit(0), "is_own": F.lit(1)}
    )
    options = (
        invitations.filter(may_move)
        .select("community", "id", "volume", "size", "weight", F.lit(0).alias("is_own"))
        .unionByName(staying)
        .groupBy("id", "volume", "community", "size")
        .agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
    )
    fit = _modularity_gain(
        F.col("weight"),
        F.col("volume"),
        F.col("size") - F.col("is_own") * F.col("volume"),
        total,
    )
    best = F.max_by("community", F.struct(fit, "is_own", F.xxhash64("id", "community")))
    return options.groupBy("id", "volume").agg(
        best.alias("community"), F.sum(fit * F.col("is_own")).alias("fit")
    )


def _send_community_info(block: Block, members: Columns) -> None:
    communities, firsts, numbers = np.unique(
        members["community"], return_index=True, return_inverse=True
    )
    send_lists(block, Lists.votes(numbers), communities, members["size"][firsts])
    block.keep(*(members[name] for name in ("volume", "community", "size", "may_move")))


def _choose_block_communities(total: int, block: Block) -> Columns:
    """The choice of :func:`_choose_for_hubs`, for the nodes of one block."""
    volume, own, own_size, may_move = block.kept()
    chosen = own.copy()
    own_fit = _modularity_gain(np.zeros(len(own)), volume, own_size - volume, total)
    if block.senders:
        incoming, (counts, offered, offered_sizes, weights) = arrived_lists(block)
        communities, numbers = np.unique(offered, return_inverse=True)
        sizes = np.empty_like(communities)
        sizes[numbers] = offered_sizes
        for nodes, keys, weight in summed_lists(
            incoming, Lists(counts, numbers, weights)
        ):
            is_own = communities[keys] == own[nodes]
            fit = _modularity_gain(
                weight * may_move[nodes],
                volume[nodes],
                sizes[keys] - is_own * volume[nodes],
                total,
            )
            own_fit[nodes[is_own]] = fit[is_own]
            best = (
                may_move[nodes] & (fit > own_fit[nodes]) & _is_max_per_node(nodes, fit)
            )
            movers = nodes[best]
            options = communities[keys[best]]
            drawn = _is_max_per_node(movers, _xxhash64(block.ids[movers], options))
            chosen[movers[drawn]] = options[drawn]
    return {"id": block.ids, "volume": volume, "community": chosen, "fit": own_fit}


def _is_max_per_node(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For values in the order of their nodes: whether no other of the same node is higher."""
    firsts = np.flatnonzero(np.diff(nodes, prepend=-1))
    return values == np.repeat(
        np.maximum.reduceat(values, firsts), np.diff(firsts, append=len(nodes))
    )


def _xxhash64(*columns: np.ndarray) -> np.ndarray:
    """What ``xxhash64`` gives for columns of BIGINT, so that a node draws the same lots as it would as a hub."""

    def rotated(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (64 - bits)

    first, second, third, fourth, fifth = _XXH64_PRIMES
    lots = np.full(len(columns[0]), 42, np.uint64)
    for column in columns:
        lots = (
            rotated(
                (lots + fifth + 8)
                ^ rotated(column.view(np.uint64) * second, 31) * first,
                27,
            )
            * first
            + fourth
        )
        lots = (lots ^ lots >> 33) * second
        lots = (lots ^ lots >> 29) * third
        lots ^= lots >> 32
    return lots.view(np.int64)
