"""Iteratively propagate rank along the edges of an indexed graph.

The edges are partitioned by source and cached once. Each iteration joins the ranks to them without
reshuffling the edges, and shuffles only the partial sums per target. Multiple rankings of one graph
are computed as separate columns (lanes), so they share that join and shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING, apply_damping
from linkloom.plans.scratch import LoopState, cached
from linkloom.plans.skew import PinnedTable

# Iterations between checkpoints to a scratch table. Bounds plan size and recomputation after a failure.
ITERATIONS_PER_CHECKPOINT = 5

# Maximum rankings computed together. Much wider rows would disable Spark's whole-stage codegen.
MAX_LANES = 16


@dataclass(frozen=True)
class Lane:
    """Column names and damping factor for one of several rankings computed together.

    ``rank`` holds the rank values. ``teleport`` scales each page's base rank, which is uniform by
    default. An edge contributes the fraction ``weight / out_weight`` of its source's rank.
    """

    rank: str = "rank"
    damping: float = DAMPING
    teleport: str | None = None
    weight: str = "weight"
    out_weight: str = "out_weight"

    def damped(self) -> Column:
        """Return the lane's next rank. Its rank column must hold the summed incoming contributions."""
        teleport = F.col(self.teleport) if self.teleport else 1.0
        return apply_damping(F.col(self.rank), self.damping, teleport).alias(self.rank)


def unpivot_lanes(
    ranks: DataFrame, label_col: str, lanes: Mapping[Any, Lane], keep: str
) -> DataFrame:
    """Unpivot the per-lane rank columns into ``(keep, label_col, rank)`` rows."""
    lane_structs = [
        F.struct(F.lit(label).alias(label_col), F.col(lane.rank).alias("rank"))
        for label, lane in lanes.items()
    ]
    return ranks.select(keep, F.inline(F.array(*lane_structs)))


class EdgeAggregator:
    """Sums source value columns per edge target, multiplying each by its weight column, if any.

    The ``by`` columns are additional grouping keys.
    """

    def __init__(
        self,
        edges: PinnedTable,
        weights: Mapping[str, str | None],
        by: Iterable[str] = (),
    ) -> None:
        self._edges = edges
        self._target = [F.col("dst").alias("id"), *by]
        self._sums = [
            F.sum(
                F.col(value_col) * F.col(weight_col) if weight_col else value_col
            ).alias(value_col)
            for value_col, weight_col in weights.items()
        ]

    def __call__(self, values: DataFrame) -> DataFrame:
        """Aggregate ``values`` along the edges. Both the input and the result are keyed by ``id``."""
        messages = self._edges.join(values.withColumnRenamed("id", "src"))
        return messages.groupBy(self._target).agg(*self._sums)


class RankPropagator:
    """Runs damped rank iterations over ``pages``. Contributions to other ids are dropped.

    A ranks DataFrame has ``id``, one column per lane, and the columns of ``pages`` that the lanes
    reference or that ``keep`` lists. Requires an active scratch scope.
    """

    def __init__(
        self,
        pages: DataFrame,
        edges: PinnedTable,
        lanes: Iterable[Lane],
        keep: Iterable[str] = (),
    ) -> None:
        lanes = list(lanes)
        required_cols = {
            name for lane in lanes for name in (lane.out_weight, lane.teleport) if name
        }
        self._id, self._tasks = F.col("id"), edges.tasks
        static_cols = [self._id, *map(F.col, sorted(required_cols.union(keep)))]
        self._pages = cached(
            pages.select(static_cols).repartition(self._tasks, self._id)
        )
        self._shares = [
            F.try_divide(lane.rank, lane.out_weight).alias(lane.rank) for lane in lanes
        ]
        self._send = EdgeAggregator(edges, {lane.rank: lane.weight for lane in lanes})
        self._next = [*static_cols, *(lane.damped() for lane in lanes)]

    def step(self, ranks: DataFrame) -> DataFrame:
        """Return the ranks after one iteration."""
        contributions = self._send(ranks.select(self._id, *self._shares))
        copartitioned = contributions.repartition(self._tasks, self._id).hint(
            "shuffle_hash"
        )
        return self._pages.join(copartitioned, "id", "left").select(self._next)

    def run(self, ranks: DataFrame, iterations: int) -> DataFrame:
        """Return the ranks after the given number of synchronous iterations."""
        if iterations < 0:
            raise ValueError(f"iterations must not be negative, not {iterations}")
        state = LoopState(ranks)
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                state.advance(ranks)
                ranks = state.rows
            ranks = self.step(ranks)
        return ranks
