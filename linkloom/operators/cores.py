"""Compute the k-core decomposition of a link graph.

Each page holds an upper bound on its core number. The bound starts at the page's neighbour count and
is repeatedly lowered to the largest k for which k neighbours have a bound of at least k. The bounds
converge to exactly the core numbers (Montresor et al. 2013).

In the first phase, every page sends its bound in every pass, batched by block. Most graphs converge here.

If bounds keep decreasing, as they do along chains, an incremental phase follows. Each page keeps a
histogram of its neighbours' bounds (``tallies``) as ``(id, level, votes, bound, old_bound)`` rows, so
only pages whose bound has just decreased send messages. Levels at or above the page's own bound are
merged into its top row.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.arcs import Arcs
from linkloom.operators.block_lists import (
    MIN_POOLED_LISTS,
    Lists,
    received_lists,
    send_lists,
)
from linkloom.operators.blocks import Block, BlockGraph, on_shelf
from linkloom.operators.cohesion import count_neighbours
from linkloom.operators.indexing import index_graph
from linkloom.operators.reachability import least_arriving
from linkloom.plans.scratch import LoopState, materialize, scoped
from linkloom.plans.skew import PinnedTable
from linkloom.plans.sparse import SparseState

# A decrease propagates one hop per pass. At this interval it is cascaded along entire chains at once.
PASSES_PER_CASCADE = 32

_PASSES_PER_CHECKPOINT = 4
_BYTES_PER_VOTE = 96


@scoped
def core_numbers(
    edges: DataFrame, passes_per_toppling: int = PASSES_PER_CASCADE
) -> DataFrame:
    """Return ``(page, neighbours, core_number)``, with the largest k whose k-core contains each page."""
    graph = index_graph(edges)
    pairs = graph.neighbour_pairs()
    degrees = count_neighbours(pairs)
    arcs = pairs.both_ways()
    bounds, has_converged = _lower_bounds_in_blocks(
        degrees, graph.page_count, arcs, 2 * passes_per_toppling
    )
    if not has_converged:
        bounds = _lower_bounds_by_vote_counts(bounds, arcs, passes_per_toppling)
    return (
        graph.pages.join(degrees, "id", "left")
        .join(bounds, "id", "left")
        .select("page", "neighbours", F.col("bound").cast("int").alias("core_number"))
        .fillna(0)
    )


def _lower_bounds_in_blocks(
    degrees: DataFrame, page_count: int, arcs: Arcs, max_passes: int
) -> tuple[DataFrame, bool]:
    """Return ``(id, bound)`` after at most ``max_passes`` passes, and whether the bounds have converged."""
    blocks = BlockGraph(
        degrees, page_count, arcs, _BYTES_PER_VOTE, min_pooled=MIN_POOLED_LISTS
    )
    messages = blocks.start(
        degrees, lambda block, pages: _send_bounds(block, pages["neighbours"], 0)
    )
    state, has_converged = LoopState(messages), False
    for pass_number in range(1, max_passes + 1):
        messages = blocks.step(messages, _update_block_bounds)
        if pass_number % _PASSES_PER_CHECKPOINT == 0 or pass_number == max_passes:
            has_converged = not state.advance(messages, fallen=F.sum("tally"))["fallen"]
            messages = state.rows
            if has_converged:
                break
    bounds = blocks.finish(
        messages.filter(on_shelf(0)),
        lambda block: {"id": block.ids, "bound": block.kept()[0]},
        "id BIGINT, bound BIGINT",
    )
    return materialize(bounds), has_converged


def _send_bounds(block: Block, bounds: np.ndarray, decreased_count: int) -> None:
    block.keep(bounds, tally=decreased_count)
    send_lists(block, Lists.votes(bounds))


def _update_block_bounds(block: Block) -> None:
    (old_bounds,) = block.kept()
    bounds = old_bounds.copy()
    for pages, levels, votes in received_lists(block):
        group_starts = np.flatnonzero(np.diff(pages, prepend=-1))
        group_sizes = np.diff(group_starts, append=len(pages))
        cumulative_votes = np.cumsum(votes)
        support = (
            np.repeat(cumulative_votes[group_starts + group_sizes - 1], group_sizes)
            - cumulative_votes
            + votes
        )
        bounds[pages[group_starts]] = np.maximum.reduceat(
            np.minimum(levels, support), group_starts
        )
    _send_bounds(block, bounds, int(np.count_nonzero(bounds < old_bounds)))


def _lower_bounds_by_vote_counts(
    bounds: DataFrame, arcs: Arcs, passes_per_toppling: int
) -> DataFrame:
    """Lower the bounds incrementally until they converge, and return ``(id, bound)``."""
    links = arcs.pinned()
    state = SparseState(bounds, old_bound=F.col("bound"))
    votes = _send_votes(links, state.rows, bound=1)
    for pass_number in count(1):
        if not state.deliver(votes, _lower_bounds, _has_bound_decreased()):
            break
        if pass_number % passes_per_toppling == 0:
            state.replace(_cascade_decrements(arcs, state.rows))
        votes = _send_votes(
            links,
            _filter_rows_at_bound(state.awake).filter(_has_bound_decreased()),
            old_bound=-1,
            bound=1,
        )
    return _filter_rows_at_bound(state.rows).select("id", "bound")


def _has_bound_decreased() -> Column:
    return F.col("bound") < F.col("old_bound")


def _filter_rows_at_bound(tallies: DataFrame) -> DataFrame:
    return tallies.filter(F.col("level") == F.col("bound"))


def _send_votes(
    links: PinnedTable, senders: DataFrame, **vote_deltas: int
) -> DataFrame:
    """Build ``(id, level, votes)`` messages from each sender to all its neighbours.

    ``vote_deltas`` maps the name of a column holding a level to the change in votes at that level.
    """
    vote_structs = [
        F.struct(F.col(column).alias("level"), F.lit(n).alias("votes"))
        for column, n in vote_deltas.items()
    ]
    messages = links.join(senders.select(F.col("id").alias("src"), *vote_deltas))
    return messages.select(F.col("dst").alias("id"), F.inline(F.array(*vote_structs)))


def _pool(tallies: DataFrame) -> DataFrame:
    return (
        tallies.groupBy(
            "id", "old_bound", "bound", F.least("level", "bound").alias("level")
        )
        .agg(F.sum("votes").alias("votes"))
        .filter(F.col("votes") != 0)
    )


def _lower_bounds(tallies: DataFrame) -> DataFrame:
    """Merge new votes into the histograms, and lower each bound to the highest value its votes support.

    With m neighbour pairs there are only about 2 * sqrt(m) levels, so even a hub's window partition stays small.
    """
    page_window = Window.partitionBy("id")
    support = F.sum("votes").over(page_window.orderBy(F.desc("level")))
    return _pool(
        tallies.groupBy("id", F.coalesce("level", "bound").alias("level"))
        .agg(
            F.sum(F.coalesce("votes", F.lit(0))).alias("votes"),
            F.max("bound").alias("bound"),
        )
        .withColumn("supported", F.least("level", support))
        .withColumns(
            {
                "old_bound": F.max("bound").over(page_window),
                "bound": F.max("supported").over(page_window),
            }
        )
    )


def _cascade_decrements(arcs: Arcs, tallies: DataFrame) -> DataFrame:
    """Decrement every bound that the latest decreases are guaranteed to invalidate.

    A page with exactly as many votes as its bound must be decremented if it loses any supporting
    neighbour. This cascades to neighbours at the same level that also have no surplus votes.
    """
    rows_at_bound = _filter_rows_at_bound(tallies).withColumn(
        "has_fallen", _has_bound_decreased()
    )
    candidates = rows_at_bound.filter(
        F.col("has_fallen") | (F.col("votes") == F.col("bound"))
    )
    new_src_bound = F.when(F.col("src_has_fallen"), F.col("src_bound")).otherwise(
        F.col("src_bound") - 1
    )
    loses_vote = (new_src_bound < F.col("dst_bound")) & (
        F.col("dst_bound") <= F.col("src_old_bound")
    )
    cascade_edges = arcs.join_both_ends(candidates).filter(
        loses_vote & ~F.col("dst_has_fallen")
    )
    seeds = rows_at_bound.filter("has_fallen").select("id", F.lit(0).alias("label"))
    reached = least_arriving(Arcs.stored(cascade_edges.select("src", "dst")), seeds)
    should_decrement = F.col("label").isNotNull() & ~_has_bound_decreased()
    decremented = tallies.join(reached, "id", "left").withColumn(
        "bound", F.col("bound") - should_decrement.cast("int")
    )
    return _pool(decremented)
