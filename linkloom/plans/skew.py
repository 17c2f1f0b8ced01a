"""Skew-resistant joins that spread frequent join keys across multiple tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
rules out joins with an aggregate or a cached table. Link graphs need both, so hot keys are detected
and salted here. A table without hot keys gets a plain join. Hot key detection only affects
partitioning, never the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.scratch import (
    cached,
    materialize_with_count,
    materialize_with_metrics,
)

Key = str | Sequence[str]

SLICE_ROWS_SETTING = "spark.linkloom.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Bounds on the capacity of the broadcast hot key list, which scales with the join's task count.
MIN_HOT_KEYS = 10_000
MAX_HOT_KEYS = 1_000_000
# Using more slices than the cluster has tasks adds no parallelism.
MAX_SLICES = 100_000

MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 4_000_000
PINNED_ROWS_PER_TASK = 2_000_000

# Rows sampled per slice, enough to estimate a key's row count to within about 10%.
_PROBES_PER_SLICE = 100


def slice_size(spark: SparkSession) -> int:
    """Return the hot key row threshold, which is also the target size of a slice (salt bucket)."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the session's shuffle partition count, clamped to a range that suits the row count."""
    max_tasks = max(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(
        min(_shuffle_partitions(spark), max_tasks), math.ceil(rows / MAX_ROWS_PER_TASK)
    )


def _hot_key_limit(num_tasks: int) -> int:
    """Return how many top keys to track so that any other has under a quarter of an average task's rows."""
    return min(max(4 * num_tasks, MIN_HOT_KEYS), MAX_HOT_KEYS)


def _slice_count(rows: Column, rows_per_slice: float) -> Column:
    return F.least(F.ceil(rows / rows_per_slice), F.lit(MAX_SLICES))


def _deterministic_salt(rows: DataFrame, slice_count_col: str) -> Column:
    """Derive a salt from a hash of the row, so that task retries assign it to the same slice.

    Floating-point columns are excluded because a recomputed sum may differ in its last digit.
    Columns containing maps or variants are excluded because they cannot be hashed.
    """
    hash_cols = [
        name
        for name, dtype in rows.dtypes
        if not re.search("^float$|^double$|map<|variant", dtype)
    ]
    return F.when(
        F.col(slice_count_col) > 1, F.pmod(F.xxhash64(*hash_cols), slice_count_col)
    ).otherwise(0)


def _explode_salts(slice_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(slice_count_col, F.lit(1)) - 1))


def _join_hot_keys(
    rows: DataFrame, key: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Left join a broadcast table of at most ``MAX_HOT_KEYS`` hashed keys. Other keys get nulls."""
    return rows.join(F.broadcast(hot_keys), F.xxhash64(*key) == F.col("_key"), "left")


class HotKeys:
    """Detects and salts the keys whose row count exceeds the slice size.

    Detection scans the key columns but shuffles very little. The scan is skipped if ``key_rows``,
    a known upper bound on the row count per key, does not exceed the slice size.
    """

    def __init__(self, rows: DataFrame, key: Key, key_rows: int | None = None) -> None:
        self.key = [key] if isinstance(key, str) else list(key)
        self._list: DataFrame | None = None
        rows_per_slice = slice_size(rows.sparkSession)
        if key_rows is not None and key_rows <= rows_per_slice:
            return
        samples_per_slice = min(_PROBES_PER_SLICE, rows_per_slice)
        hot_keys_df, hot_key_count = materialize_with_count(
            rows.select(F.xxhash64(*self.key).alias("_key"))
            .sample(fraction=samples_per_slice / rows_per_slice, seed=0)
            .groupBy("_key")
            .agg(_slice_count(F.count("*"), samples_per_slice).alias("_slices"))
            .filter(F.col("_slices") > 1)
            .orderBy(F.desc("_slices"))
            .limit(_hot_key_limit(_shuffle_partitions(rows.sparkSession)))
        )
        if hot_key_count:
            self._list = hot_keys_df

    @classmethod
    def from_counts(
        cls, counts: DataFrame, key: Key, rows: Column, key_rows: float
    ) -> HotKeys:
        """Detect hot keys from precomputed counts. ``rows`` is the count per key, at most ``key_rows``."""
        hot_keys = cls(counts, key, key_rows=0)
        rows_per_slice = slice_size(counts.sparkSession)
        if key_rows > rows_per_slice:
            hot_keys_df, hot_key_count = materialize_with_count(
                counts.filter(rows > rows_per_slice)
                .groupBy(F.xxhash64(*hot_keys.key).alias("_key"))
                .agg(_slice_count(F.sum(rows), rows_per_slice).alias("_slices"))
                .orderBy(F.desc("_slices"))
                .limit(_hot_key_limit(_shuffle_partitions(counts.sparkSession)))
            )
            hot_keys._list = hot_keys_df if hot_key_count else None
        return hot_keys

    def __bool__(self) -> bool:
        return self._list is not None

    @property
    def join_key(self) -> list[str]:
        return [*self.key, "_slice"] if self else self.key

    def split(self, rows: DataFrame) -> DataFrame:
        """Salt the rows of each hot key to distribute them across its slices."""
        if not self:
            return rows
        salt = _deterministic_salt(rows, "_slices").alias("_slice")
        return _join_hot_keys(rows, self.key, self._list).select(*rows.columns, salt)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate the lookup-side rows of each hot key once per salt value."""
        if not self:
            return rows
        salts = _explode_salts("_slices").alias("_slice")
        return _join_hot_keys(rows, self.key, self._list).select(*rows.columns, salts)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to ``lookup`` on the key, salting the hot keys of ``rows``."""
        return (
            self.split(rows)
            .join(self.replicate(lookup), self.join_key, how)
            .drop("_slice")
        )

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with a hot key and the remaining rows as separate DataFrames."""
        flagged = _join_hot_keys(rows, self.key, self._list)
        is_hot = F.col("_key").isNotNull()
        return flagged.filter(is_hot).select(rows.columns), flagged.filter(
            ~is_hot
        ).select(rows.columns)


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add a unique ``copy_no`` so that duplicate rows can get different salts once materialized."""
    return rows.withColumn("copy_no", F.monotonically_increasing_id())


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Key,
    how: str = "inner",
    key_rows: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with an inner, left, semi or anti join.

    ``rows`` is read twice, so materialize it if it is expensive to compute. Duplicate rows get the
    same salt; aggregate them or apply :func:`number_duplicates` first.
    """
    return HotKeys(rows, on, key_rows).join(rows, lookup, how)


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, result_rows: int | None = None
) -> DataFrame:
    """Run a many-to-many inner join in which both sides may be skewed. Both are read twice.

    Hot keys are salted on both sides, splitting their output into tiles of about one slice each.
    The task count is based on the output size rather than the input size. Both steps are skipped
    if ``result_rows``, a known upper bound on the output size, fits in one slice.
    """
    join_keys = [on]
    rows_per_slice = slice_size(left.sparkSession)
    if result_rows is not None and result_rows <= rows_per_slice:
        return left.join(right, on)
    is_left = F.col("is_left")
    pair_count = F.col("_rows").cast("double") * F.col("_columns")
    key_counts, metrics = materialize_with_metrics(
        left.select(on, F.lit(True).alias("is_left"))
        .union(right.select(on, F.lit(False)))
        .groupBy(F.xxhash64(on).alias("_key"))
        .agg(
            F.count_if(is_left).alias("_rows"), F.count_if(~is_left).alias("_columns")
        ),
        work=F.sum(pair_count + F.col("_rows") + F.col("_columns")),
        largest=F.max(pair_count),
    )
    num_tasks = task_count(left.sparkSession, int(metrics["work"] or 0))
    if (metrics["largest"] or 0) > rows_per_slice:
        slice_counts = {
            side: _slice_count(F.col(side), math.sqrt(rows_per_slice))
            for side in ("_rows", "_columns")
        }
        hot_keys = (
            key_counts.filter(pair_count > rows_per_slice)
            .orderBy(pair_count.desc(), "_key")
            .limit(_hot_key_limit(num_tasks))
        )
        tiles = hot_keys.withColumns(slice_counts)

        def add_tile_salts(
            rows: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salts = [
                _deterministic_salt(rows, salt_col).alias(salt_col),
                _explode_salts(replica_col).alias(replica_col),
            ]
            return _join_hot_keys(rows, [on], tiles).select(*rows.columns, *salts)

        left = add_tile_salts(left, "_rows", "_columns")
        right = add_tile_salts(right, "_columns", "_rows")
        join_keys += ["_rows", "_columns"]
    joined = left.repartition(num_tasks, *join_keys).join(
        right.repartition(num_tasks, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_rows", "_columns")


class PinnedTable:
    """A table that is salted, partitioned by key and cached once for repeated joins.

    Only the other side of each join is shuffled. ``work_rows`` is the expected size of one join and
    determines the task count. The count is kept just high enough to use all cores, since each extra
    task shuffles its own partial sums. Requires an active scratch scope.
    """

    def __init__(
        self, rows: DataFrame, key: str, work_rows: int, key_rows: int | None = None
    ) -> None:
        self.tasks = max(
            task_count(rows.sparkSession, 0),
            math.ceil(work_rows / PINNED_ROWS_PER_TASK),
        )
        self._hot = HotKeys(rows, key, work_rows if key_rows is None else key_rows)
        self._key = [F.col(name) for name in self._hot.join_key]
        self._rows = cached(self._hot.split(rows).repartition(self.tasks, *self._key))

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join the cached table to ``lookup`` on the key."""
        copartitioned = self._hot.replicate(lookup).repartition(self.tasks, *self._key)
        joined = self._rows.join(copartitioned.hint("shuffle_hash"), self._hot.join_key)
        return joined.drop("_slice") if self._hot else joined
