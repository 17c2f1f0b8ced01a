"""Damped rank iteration on a block-partitioned graph, for runs with enough lanes or iterations to amortize packing."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame

from linkloom.functions.ranks import validate_damping
from linkloom.operators.arcs import Arcs
from linkloom.operators.blocks import Block, BlockGraph, Columns
from linkloom.operators.propagation import ITERATIONS_PER_CHECKPOINT, Lane
from linkloom.plans.scratch import LoopState

# Upper bound on the shuffle bytes kept on disk per edge. Runs with more lane data are checkpointed more often.
_BYTES_PER_CHECKPOINT = 384


def build_rank_blocks(
    pages: DataFrame,
    page_count: int,
    edges: Arcs,
    lanes: Collection[Lane],
    precision: type = np.float64,
) -> BlockGraph:
    """Pack edges into blocks for :func:`iterate_ranks`. Contributions to ids outside ``pages`` are dropped."""
    weights = sorted({lane.weight for lane in lanes})
    arc_bytes = len(lanes) * np.dtype(precision).itemsize + 8 * (len(weights) - 1)
    return BlockGraph(pages, page_count, edges, arc_bytes, weights)


def iterate_ranks(
    blocks: BlockGraph,
    lanes: Collection[Lane],
    ranks: DataFrame,
    iterations: int,
    precision: type = np.float64,
) -> DataFrame:
    """Return the ranks after ``iterations`` synchronous updates, sending contributions with dtype ``precision``.

    The input and output have one row per page, with ``id`` and the columns referenced by the lanes.
    """
    if iterations < 0:
        raise ValueError(f"iterations must not be negative, not {iterations}")
    lanes = list(lanes)
    dampings = [validate_damping(lane.damping) for lane in lanes]
    if not iterations:
        return ranks
    weight_indices = [blocks.weights.index(lane.weight) for lane in lanes]
    static_cols = sorted(
        {name for lane in lanes for name in (lane.out_weight, lane.teleport) if name}
    )
    state_cols = [*static_cols, *(lane.rank for lane in lanes)]

    def send_contributions(block: Block, columns: Columns) -> None:
        contributions = np.zeros((len(lanes), len(block.ids)), precision)
        for lane, row in zip(lanes, contributions):
            np.divide(
                columns[lane.rank],
                columns[lane.out_weight],
                out=row,
                where=columns[lane.out_weight] != 0,
            )
        block.send(contributions, weight_indices)
        block.keep(*(columns[name].astype(float) for name in static_cols))

    def compute_ranks(block: Block) -> Columns:
        columns = dict(zip(static_cols, block.kept()))
        for lane, damping, received in zip(
            lanes, dampings, block.received(weight_indices)
        ):
            columns[lane.rank] = (1.0 - damping) * columns.get(
                lane.teleport, 1.0
            ) + damping * received.astype(float)
        return columns

    def save_state(block: Block) -> None:
        block.keep(
            *(
                values if name in static_cols else values.astype(precision)
                for name, values in compute_ranks(block).items()
            )
        )

    checkpoint_interval = min(
        max(_BYTES_PER_CHECKPOINT // (len(lanes) * np.dtype(precision).itemsize), 1),
        ITERATIONS_PER_CHECKPOINT,
    )
    messages = blocks.start(ranks.select("id", *state_cols), send_contributions)
    state = LoopState(messages)
    for iteration in range(1, iterations):
        if iteration % checkpoint_interval:
            messages = blocks.step(
                messages, lambda block: send_contributions(block, compute_ranks(block))
            )
        else:
            state.advance(blocks.step(messages, save_state))
            messages = blocks.step(
                state.rows,
                lambda block: send_contributions(
                    block, dict(zip(state_cols, block.kept()))
                ),
            )
    schema = ", ".join(["id BIGINT", *(f"{name} DOUBLE" for name in state_cols)])
    return blocks.finish(
        messages, lambda block: {"id": block.ids, **compute_ranks(block)}, schema
    )
