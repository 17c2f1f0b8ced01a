"""Edge tables (``src``, ``dst``) with size statistics that determine the join strategy."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.plans.scratch import materialize_with_count
from linkloom.plans.skew import HotKeys, PinnedTable


def mirror_id(column: str) -> Column:
    """Flip the sign bit to map an id to its negative counterpart, or back. Mirrored ids keep their relative order."""
    return F.col(column).bitwiseXOR(F.lit(-(1 << 63)))


@dataclass(frozen=True)
class Arcs:
    """A DataFrame with ``src`` and ``dst`` columns, plus upper bounds on its row count and on the degree of any id."""

    rows: DataFrame
    count: int
    max_degree: int

    @classmethod
    def stored(cls, rows: DataFrame, max_degree: int | None = None) -> Arcs:
        """Materialize the rows and record their count."""
        table, count = materialize_with_count(rows)
        return cls(
            table, count, count if max_degree is None else min(count, max_degree)
        )

    def with_rows(self, rows: DataFrame) -> Arcs:
        """Replace the rows, keeping the size bounds. ``rows`` must hold the same arcs or a subset; columns may differ."""
        return replace(self, rows=rows)

    def union(self, other: Arcs) -> Arcs:
        rows = self.rows.unionByName(other.rows)
        return Arcs(rows, self.count + other.count, self.max_degree + other.max_degree)

    def reversed(self) -> Arcs:
        return self.with_rows(
            self.rows.withColumns({"src": F.col("dst"), "dst": F.col("src")})
        )

    def both_ways(self) -> Arcs:
        """Return every arc in both directions."""
        return Arcs(
            self.rows.unionByName(self.reversed().rows), 2 * self.count, self.max_degree
        )

    def with_reversed_twin(self) -> Arcs:
        """Add a reversed copy of the arcs with mirrored ids, so that one traversal covers both directions."""
        mirrored = self.rows.withColumns(
            {"src": mirror_id("dst"), "dst": mirror_id("src")}
        )
        return Arcs(self.rows.unionByName(mirrored), 2 * self.count, self.max_degree)

    def pinned(self, load: int = 1) -> PinnedTable:
        """Cache the arcs by ``src`` for repeated joins, each sending about ``load`` regular-sized rows per arc."""
        return PinnedTable(self.rows, "src", load * self.count, self.max_degree)

    def join(self, join_key: str, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join a table keyed by ``id`` on ``join_key``, which is either ``src`` or ``dst``."""
        hot_keys = HotKeys(self.rows, join_key, self.max_degree)
        return hot_keys.join(self.rows, values.withColumnRenamed("id", join_key), how)

    def join_both_ends(self, values: DataFrame) -> DataFrame:
        """Inner-join a table keyed by ``id`` on both endpoints, adding its columns as ``src_*`` and ``dst_*``."""
        joined = self.rows
        for join_key in ("src", "dst"):
            names = [
                join_key if name == "id" else f"{join_key}_{name}"
                for name in values.columns
            ]
            joined = HotKeys(self.rows, join_key, self.max_degree).join(
                joined, values.toDF(*names)
            )
        return joined
