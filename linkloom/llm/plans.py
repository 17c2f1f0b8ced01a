"""Query plan helpers for tables that are as large as the corpus or scale with it."""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextlib import ExitStack
from typing import ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from linkloom.plans.scratch import materialize_with_metrics
from linkloom.plans.skew import Key, skew_join, slice_size
from linkloom.session import default_setting

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

BROADCAST_BYTES_SETTING = "spark.linkloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_LOW_FOOTPRINT_SETTINGS = {
    # Keep batches small: both the executor and its Python worker hold several copies of each text batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_HASH_ENTRY_BYTES = 32


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in a Spark row, in bytes."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(16),
        )
    if isinstance(data_type, ArrayType):
        overhead = F.lit(24).cast("long")
        total = F.aggregate(
            value,
            overhead,
            lambda acc, item: acc + _estimate_size_bytes(item, data_type.elementType),
        )
        return F.coalesce(total, overhead)
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    return F.lit(8)


class LookupTable:
    """A materialized table with a size estimate, for joining to DataFrames that are expensive to shuffle.

    It is broadcast if its estimated size is at most ``spark.linkloom.broadcastBytes``. Otherwise both
    sides are shuffled, with the same result.
    """

    def __init__(self, rows: DataFrame) -> None:
        row_bytes = (
            _estimate_size_bytes(F.struct(*rows.columns), rows.schema)
            + _HASH_ENTRY_BYTES
        )
        self.rows, totals = materialize_with_metrics(
            rows, row_count=F.count("*"), weight=F.sum(row_bytes)
        )
        self.count: int = totals["row_count"]
        max_bytes = int(
            rows.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self._is_small = (totals["weight"] or 0) <= max_bytes
        # A shuffle hash join avoids sorting the other side, provided each partition of this table fits in memory.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._shuffled = self.rows.hint(
            "shuffle_hash"
            if (totals["weight"] or 0) <= max_bytes * num_partitions
            else "merge"
        )

    def join(
        self, rows: DataFrame, on: Key, how: str = "inner", hot_keys: bool = False
    ) -> DataFrame:
        """Join ``rows`` to the table. If a shuffle is needed, ``hot_keys`` splits the skewed keys of ``rows``."""
        if self._is_small:
            return rows.join(F.broadcast(self.rows), on, how)
        if hot_keys:
            return skew_join(rows, self._shuffled, on, how)
        return self.shuffle_join(rows, on, how)

    def shuffle_join(self, rows: DataFrame, on: Key, how: str = "inner") -> DataFrame:
        """Use a shuffle join regardless of size. Intended for tables that have a row for most documents."""
        return rows.join(self._shuffled, on, how)


def lean(operator: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Wrap an operator, whose first argument is a DataFrame, in settings that reduce memory and disk usage."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> Result:
        with ExitStack() as stack:
            for name, value in _LOW_FOOTPRINT_SETTINGS.items():
                stack.enter_context(default_setting(rows.sparkSession, name, value))
            return operator(rows, *args, **kwargs)

    return wrapper


def add_cumulative_offsets(
    rows: DataFrame, group_col: str, order_cols: list[str], row_count: int
) -> DataFrame:
    """Add ``offset``: the cumulative ``size`` of the preceding rows in the same non-null group.

    The first of ``order_cols`` must be a 64-bit hash. Its leading bits split each group into buckets of
    at most about ``slice_size`` rows, with at least one bucket per task. Buckets are summed independently,
    so the group-level window sees only one row per bucket. ``rows`` is read twice.
    """
    spark = rows.sparkSession
    prefix_bits = max(
        row_count // slice_size(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ).bit_length()
    bucketed = rows.withColumn(
        "_stretch", F.shiftright(order_cols[0], 64 - prefix_bits)
    )

    def sum_preceding_sizes(partition_cols: list[str], sort_cols: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    bucket_sizes = bucketed.groupBy(group_col, "_stretch").agg(
        F.sum("size").alias("size")
    )
    bucket_offsets = bucket_sizes.select(
        group_col,
        "_stretch",
        sum_preceding_sizes([group_col], ["_stretch"]).alias("_start"),
    )
    offset = F.col("_start") + sum_preceding_sizes([group_col, "_stretch"], order_cols)
    return bucketed.join(bucket_offsets, [group_col, "_stretch"]).select(
        *rows.columns, offset.alias("offset")
    )
