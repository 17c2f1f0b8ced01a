"""Find related pages from the expected visit counts of random walks."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING, ITERATIONS
from linkloom.operators.arcs import Arcs
from linkloom.operators.block_lists import (
    MIN_POOLED_LISTS,
    Lists,
    received_lists,
    send_lists,
    summed_lists,
)
from linkloom.operators.blocks import Block, BlockGraph, Columns, Wiring
from linkloom.operators.indexing import IndexedGraph, index_graph
from linkloom.plans.scratch import LoopState, materialize, scoped, tidy
from linkloom.plans.skew import skew_join, slice_size

# Typical number of related pages tracked per page during the computation, used to size tasks.
_RELATED_PER_PAGE = 16
_BYTES_PER_RELATED = 12

# The visit lists of a page's targets are summed in one task if the targets fit in this many slices.
_MAX_SLICES_OF_TARGETS = 20

_STEPS_PER_CHECKPOINT = 3


@tidy
@scoped
def related_pages(
    edges: DataFrame,
    min_visits: float = 0.2,
    steps: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``(page, related, visits)``: the expected visits to ``related`` on a random walk from ``page``.

    A walk follows up to ``steps`` links and continues with probability ``damping``. A page's visits
    are the damped mean of its targets' visits, so they are propagated backwards for all pages at once.
    Negligible values are pruned at each step (Sarlos et al. 2006), which keeps each page's list
    short with a total error below ``min_visits / 2``. Every pair with at least ``min_visits`` is
    therefore returned, and every reported value is between 50% and 100% of the exact value.
    """
    graph = index_graph(edges)
    transition_probability = damping * F.col("weight") / F.col("out_weight")
    transitions = materialize(
        graph.edges.join("src", graph.sources).select(
            "src", "dst", transition_probability.alias("chance")
        )
    )
    referrers = graph.edges.with_rows(transitions).reversed()
    # A value pruned k steps before the end would have been damped k times in the result.
    negligible = (
        min_visits / 2 / max(sum(damping**step for step in range(1, steps)), 1.0)
    )

    max_targets = _MAX_SLICES_OF_TARGETS * slice_size(edges.sparkSession)
    fits_in_task = (
        graph.edges.max_degree <= max_targets
        or transitions.groupBy("src")
        .count()
        .filter(F.col("count") > max_targets)
        .isEmpty()
    )
    visits, names = (
        _compute_visits_by_block if fits_in_task else _compute_visits_by_row
    )(graph, referrers, steps, negligible)
    filtered_visits = visits.filter(F.col("visits") >= min_visits / 2)
    named_visits = skew_join(
        filtered_visits, names.toDF("related", "name"), "related"
    ).join(graph.pages, "id")
    return named_visits.select("page", F.col("name").alias("related"), "visits")


def _compute_visits_by_row(
    graph: IndexedGraph, referrers: Arcs, steps: int, negligible: float
) -> tuple[DataFrame, DataFrame]:
    """Return ``(id, related, visits)`` without self-pairs, and a name lookup table for ``related``.

    Aggregating each pair separately is shuffle-heavy but distributes even the largest hub across tasks.
    """
    links = referrers.pinned(load=_RELATED_PER_PAGE)
    first_step = referrers.rows.select("dst", "src", "chance").toDF(
        "id", "related", "visits"
    )
    state = LoopState(first_step.filter(F.col("visits") >= negligible))
    for _ in range(steps - 1):
        propagated_visits = links.join(
            state.rows.withColumnRenamed("id", "src")
        ).select(
            F.col("dst").alias("id"),
            "related",
            (F.col("chance") * F.col("visits")).alias("visits"),
        )
        state.advance(
            first_step.unionByName(propagated_visits)
            .groupBy("id", "related")
            .agg(F.sum("visits").alias("visits"))
            .filter(F.col("visits") >= negligible)
        )
    return state.rows.filter(F.col("id") != F.col("related")), graph.names


def _compute_visits_by_block(
    graph: IndexedGraph, referrers: Arcs, steps: int, negligible: float
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`_compute_visits_by_row`, but send each page's packed visit list once per referrer block."""
    arc_bytes = _RELATED_PER_PAGE * _BYTES_PER_RELATED
    blocks = BlockGraph(
        graph.pages,
        graph.page_count,
        referrers,
        arc_bytes,
        ["chance"],
        MIN_POOLED_LISTS,
    )
    compute_visits = partial(_accumulate_visits, negligible)
    messages = blocks.start(
        graph.pages.select("id"),
        lambda block, _: send_lists(block, Lists.votes(_compact_ids(block))),
    )
    state = LoopState(messages)
    for step in range(1, steps):
        if step % _STEPS_PER_CHECKPOINT or step == steps - 1:
            messages = blocks.step(
                messages,
                lambda block: _send_visits_to_referrers(block, compute_visits(block)),
            )
        else:
            state.advance(
                blocks.step(messages, lambda block: block.keep(*compute_visits(block)))
            )
            messages = blocks.step(
                state.rows,
                lambda block: _send_visits_to_referrers(block, Lists(*block.kept())),
            )
    state.advance(
        blocks.step(messages, lambda block: block.keep(*compute_visits(block)))
    )
    compact_id_map = blocks.finish(
        state.rows.limit(0), _build_compact_id_map, "id BIGINT, related BIGINT"
    )
    names = materialize(
        compact_id_map.join(graph.names, "id").select("related", "page")
    )
    return (
        blocks.finish(
            state.rows, _extract_visit_pairs, "id BIGINT, related BIGINT, visits DOUBLE"
        ),
        names,
    )


def _compact_ids(block: Block) -> np.ndarray:
    """Return a unique compact id for each page, which needs far fewer bits than its full id."""
    ids = np.arange(len(block.ids)) * block.block_count + block.number
    return ids.astype(np.uint32) if ids.max(initial=0) < 1 << 32 else ids


def _build_compact_id_map(block: Block) -> Columns:
    return {"id": block.ids, "related": _compact_ids(block).astype(np.int64)}


def _accumulate_visits(negligible: float, block: Block) -> Lists:
    pruned_chunks = (
        tuple(column[chunk[2] >= negligible] for column in chunk)
        for chunk in received_lists(block)
    )
    return Lists.of(pruned_chunks, len(block.ids))


def _send_visits_to_referrers(block: Block, visits: Lists) -> None:
    """Send each page's visit list to its referrers, adding one visit for the step onto the page itself."""
    page_count = len(block.ids)
    combined_lists = Lists(
        *map(np.concatenate, zip(visits, Lists.votes(_compact_ids(block))))
    )
    merge_wiring = Wiring(
        np.full(page_count, 2),
        np.arange(2 * page_count).reshape(2, page_count).T.ravel(),
        np.empty((0, 2 * page_count)),
        [],
    )
    send_lists(block, Lists.of(summed_lists(merge_wiring, combined_lists), page_count))


def _extract_visit_pairs(block: Block) -> Columns:
    visits = Lists(*block.kept())
    row_indices = visits.rows
    non_self_mask = visits.keys != _compact_ids(block)[row_indices]
    related = visits.keys[non_self_mask].astype(np.int64)
    return {
        "id": block.ids[row_indices[non_self_mask]],
        "related": related,
        "visits": visits.values[non_self_mask],
    }
