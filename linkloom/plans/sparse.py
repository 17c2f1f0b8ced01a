"""Loop state for graph searches whose later iterations update only a few rows of a large table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.plans.scratch import LoopState
from linkloom.plans.skew import slice_size

# Switch to incremental updates once an iteration changes fewer than one in this many rows.
_SPARSE_UPDATE_RATIO = 32


class SparseState:
    """State keyed by ``id``, where each iteration recomputes the rows that receive messages.

    While many rows change, every iteration rewrites the table. Once updates to a large table become
    sparse, it is snapshotted, and iterations shuffle and write only the active ids: those that have
    received messages since the snapshot. Snapshot timing does not affect the result. ``reset_columns``
    resets the columns whose values must not carry over from that iteration into the snapshot.
    """

    def __init__(self, rows: DataFrame, **reset_columns: Column) -> None:
        self._at_rest = reset_columns
        self._awake = LoopState(rows)
        self._messages = LoopState(rows)
        self._resting: LoopState | None = None
        self._may_rest = False
        self._size = self._written = 0

    @property
    def awake(self) -> DataFrame:
        """The active rows, a superset of those changed by the last iteration."""
        return self._awake.rows

    @property
    def rows(self) -> DataFrame:
        """The full state table."""
        return (
            self.awake
            if self._resting is None
            else self._with_awake(self._resting.rows)
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the full state table with ``rows``."""
        self._awake.advance(rows)
        self._resting, self._may_rest = None, False

    def deliver(
        self,
        messages: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        is_changed: Column,
    ) -> int:
        """Run one iteration: apply ``update_fn`` to rows and their messages, and return the changed row count."""
        rows = self.awake
        if self._may_rest or self._resting is not None:
            # Materialize the messages so Spark knows they are small enough to broadcast to the snapshot.
            self._messages.advance(messages)
            messages = self._messages.rows
            recipient_ids = messages.select("id").distinct()
            if self._may_rest:
                full_state, self._resting = self.rows, self._resting or LoopState(rows)
                self._resting.advance(full_state.withColumns(self._at_rest))
                rows = self._resting.rows.join(recipient_ids, "id", "semi")
            else:
                rows = self._with_awake(
                    self._resting.rows.join(recipient_ids, "id", "semi")
                )
        updated = update_fn(rows.unionByName(messages, allowMissingColumns=True))
        counts = self._awake.advance(
            updated, awake=F.count("*"), changed=F.count_if(is_changed)
        )
        self._may_rest = counts["awake"] > max(
            slice_size(rows.sparkSession), _SPARSE_UPDATE_RATIO * counts["changed"]
        )
        if self._resting is not None:
            # A new snapshot rewrites the table, which only pays off once incremental writes exceed its size.
            self._written += counts["awake"]
            self._may_rest &= self._written > self._size
        else:
            self._size = counts["awake"]
        if self._may_rest:
            self._written = 0
        return counts["changed"]

    def _with_awake(self, snapshot: DataFrame) -> DataFrame:
        return snapshot.join(self.awake.select("id"), "id", "anti").unionByName(
            self.awake
        )
