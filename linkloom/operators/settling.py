"""Compute PageRank to convergence on a block-partitioned graph by propagating rank deltas.

A page's next delta is the damped sum of its incoming deltas. Deltas shrink over time, so quantizing them
to a fixed step makes them increasingly compressible, and a converged page sends only zeros.
A long run, which a few closed cycles are enough to cause, therefore costs little more than a short one.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.ranks import validate_damping
from linkloom.operators.blocks import Block, BlockGraph, Columns, on_shelf
from linkloom.operators.propagation import ITERATIONS_PER_CHECKPOINT
from linkloom.plans.packing import unpack_joined
from linkloom.plans.scratch import materialize_with_metrics

# Upper bounds on a rank's total rounding error, as fractions of the rank and of the tolerance.
_RANK_ROUNDING_FACTOR = 1e-7
_TOLERANCE_ROUNDING_FACTOR = 1e-3

# Deltas below this would not change a rank in double precision.
_MIN_QUANTIZATION_STEP = 2.0**-56

# Shelf ids for block state. Each checkpoint stores its summed incoming deltas under its own id, from _ARRIVALS up.
_DEGREES, _YARDSTICK, _ARRIVALS = range(3)


def compute_converged_ranks(
    blocks: BlockGraph,
    pages: DataFrame,
    tolerance: float,
    damping: float,
    max_iterations: int,
) -> DataFrame | None:
    """Return ``(id, rank)``, or ``None`` if the ranks do not converge within ``max_iterations``.

    ``pages`` must have an ``out_weight`` column. Ranks start at one and have converged when no rank changes
    over a checkpoint interval by more than ``tolerance``, less the rounding budget, relative to its
    reference rank: the rank reached in one such interval when starting from zero.
    """
    damping = validate_damping(damping)
    rounding_budget = min(_RANK_ROUNDING_FACTOR, _TOLERANCE_ROUNDING_FACTOR * tolerance)
    # Ranks scale with the base rank, so total error relative to the base rank bounds each rank's relative error.
    quantization_step = max(
        rounding_budget * (1.0 - damping) / max(max_iterations, 1),
        _MIN_QUANTIZATION_STEP,
    )

    def propagate_deltas(block: Block, deltas: np.ndarray, degrees: np.ndarray) -> None:
        rounding_unit = np.ldexp(0.5, np.frexp(quantization_step / degrees)[1])
        # Adding zero normalizes -0.0 to 0.0.
        _send(block, np.rint(deltas / degrees / rounding_unit) * rounding_unit + 0.0)
        block.keep(degrees, shelf=_DEGREES)

    def initialize_block(block: Block, columns: Columns) -> None:
        propagate_deltas(block, np.ones(len(block.ids)), columns["out_weight"])
        block.keep(
            np.full(len(block.ids), 1.0 - damping**ITERATIONS_PER_CHECKPOINT),
            shelf=_YARDSTICK,
        )

    def run_iteration(iteration: int, shelf: int, block: Block) -> None:
        # The first iteration also replaces the initial rank with the base rank.
        incoming = _sum_incoming(block) - (iteration == 1)
        propagate_deltas(block, damping * incoming, *block.kept(_DEGREES))
        total = sum(map(_from_byte_planes, block.kept(shelf)), incoming)
        unconverged_count = 0
        if iteration <= ITERATIONS_PER_CHECKPOINT:
            # Ranks initialized to zero equal those initialized to one, minus the initial value's residual contribution.
            reference_ranks = (
                block.kept(_YARDSTICK)[0]
                + (1.0 - damping ** (ITERATIONS_PER_CHECKPOINT - iteration))
                * damping
                * incoming
            )
            block.keep(
                (
                    reference_ranks
                    if iteration < ITERATIONS_PER_CHECKPOINT
                    else reference_ranks.astype(np.float32)
                ),
                shelf=_YARDSTICK,
            )
        elif iteration % ITERATIONS_PER_CHECKPOINT == 0:
            unconverged_count = np.count_nonzero(
                abs(damping * total)
                > (tolerance - rounding_budget) * block.kept(_YARDSTICK)[0]
            )
        block.keep(_to_byte_planes(total), shelf=shelf, tally=int(unconverged_count))

    messages = blocks.start(pages.select("id", "out_weight"), initialize_block)
    checkpoints = []
    for checkpoint_index in range(max_iterations // ITERATIONS_PER_CHECKPOINT):
        shelf = _ARRIVALS + checkpoint_index
        for iteration in range(
            checkpoint_index * ITERATIONS_PER_CHECKPOINT + 1,
            (checkpoint_index + 1) * ITERATIONS_PER_CHECKPOINT + 1,
        ):
            if checkpoint_index and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                messages = messages.union(checkpoints[0].filter(on_shelf(_YARDSTICK)))
            messages = blocks.step(messages, partial(run_iteration, iteration, shelf))
        checkpoint, metrics = materialize_with_metrics(messages, moving=F.sum("tally"))
        checkpoints.append(checkpoint)
        if checkpoint_index and not metrics["moving"]:
            return _sum_checkpoints(blocks, checkpoints, damping)
        messages = checkpoint.filter(~on_shelf(shelf) & ~on_shelf(_YARDSTICK))
    return None


def _sum_checkpoints(
    blocks: BlockGraph, checkpoints: list[DataFrame], damping: float
) -> DataFrame:
    shelves = range(_ARRIVALS, _ARRIVALS + len(checkpoints))

    def compute_ranks(block: Block) -> Columns:
        return {
            "id": block.ids,
            "rank": 1.0
            + damping * sum(_from_byte_planes(*block.kept(shelf)) for shelf in shelves),
        }

    delta_sums = reduce(
        DataFrame.union,
        (
            checkpoint.filter(on_shelf(shelf))
            for shelf, checkpoint in zip(shelves, checkpoints)
        ),
    )
    return blocks.finish(delta_sums, compute_ranks, "id BIGINT, rank DOUBLE")


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split values into one row per byte position, so bytes zeroed by quantization are contiguous and compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    return planes.T.ravel().view(np.float64)


def _send(block: Block, contributions: np.ndarray) -> None:
    outgoing = block.wiring("outgoing")
    planes = _to_byte_planes(outgoing.sums(contributions[np.newaxis], [0])[0])
    for peer, (start, end) in enumerate(pairwise(outgoing.bounds)):
        if start < end:
            block.post(peer, planes[:, start:end])


def _sum_incoming(block: Block) -> np.ndarray:
    if not block.senders:
        return np.zeros(len(block.ids))
    contributions = _from_byte_planes(
        *unpack_joined(map(block.arrived.get, block.senders))
    )
    return block.wiring("incoming").sums(contributions[np.newaxis], [0])[0]
