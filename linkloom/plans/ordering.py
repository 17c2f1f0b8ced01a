"""Row numbering and top-N selection without sending a whole table or skewed group through one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.plans.scratch import materialize, materialize_with_count
from linkloom.plans.skew import HotKeys, slice_size

Order = Sequence[Column | str]

MAX_BROADCAST_RUNS = 100_000

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 256


def number_runs(df: DataFrame, run_cols: Sequence[str]) -> DataFrame:
    """Add a 1-based ``position`` to rows that are already sorted within runs.

    A run is a contiguous range of rows that one task reads sequentially, such as a partition or a
    file split; ``run_cols`` identify and order the runs. Only one summary row per run is shuffled
    to a single partition to compute the run offsets.
    """
    indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    run_stats = indexed.groupBy(*run_cols).agg(
        F.count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    last_position = F.sum("_rows").over(Window.orderBy(*run_cols))
    offset = last_position - F.col("_last")
    offsets, run_count = materialize_with_count(
        run_stats.select(*run_cols, offset.alias("_offset"))
    )
    if run_count <= MAX_BROADCAST_RUNS:
        offsets = F.broadcast(offsets)
    position = F.col("_row") + F.col("_offset")
    return indexed.join(offsets, list(run_cols)).select(
        *df.columns, position.alias("position")
    )


def number_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a 1-based ``position`` in a total order. Sampling the range bounds scans the input twice."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return number_runs(
        partitioned.withColumn("_range", F.spark_partition_id()), ["_range"]
    ).drop("_range")


def running_total(df: DataFrame, order_by: Order, column: str) -> DataFrame:
    """Add ``total``, the cumulative sum of ``column`` in a total order. Scans the input twice."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    # This unpartitioned window processes only one row per range partition.
    preceding_sum = F.sum(F.sum(column)).over(Window.orderBy("_range")) - F.sum(column)
    offsets = partitioned.groupBy("_range").agg(preceding_sum.alias("_before"))
    total = F.col("_before") + F.sum(column).over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned.join(offsets, "_range").select(*df.columns, total.alias("total"))


def number_within_groups(
    df: DataFrame, group_col: str, order_by: Order, key_rows: int | None = None
) -> DataFrame:
    """Add a 1-based ``position`` within each non-null group.

    Regular groups use a window function. Groups with hot keys are range-partitioned across tasks.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(group_col).orderBy(*order_by))
        .cast("long")
    )
    hot_keys = HotKeys(df, group_col, key_rows)
    if not hot_keys:
        return df.withColumn("position", row_number)
    skewed_rows, regular_rows = hot_keys.separate(df)
    numbered = number_rows(skewed_rows, [group_col, *order_by])
    # One row per hot key, so at most MAX_HOT_KEYS rows are broadcast.
    group_starts = numbered.groupBy(group_col).agg(F.min("position").alias("_start"))
    renumbered = numbered.join(F.broadcast(group_starts), group_col).select(
        *df.columns, (F.col("position") - F.col("_start") + 1).alias("position")
    )
    return regular_rows.withColumn("position", row_number).unionByName(renumbered)


def explode_positions(df: DataFrame, last_position: Column) -> DataFrame:
    """Repeat each row with ``position`` from 1 to ``last_position``, splitting long sequences across tasks."""
    chunk_size = slice_size(df.sparkSession)
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), last_position, F.lit(chunk_size)))
    )
    positions = F.sequence(
        "_first", F.least(last_position, F.col("_first") + chunk_size - 1)
    )
    repartitioned = chunks.repartition(*chunks.columns)
    # Hint a sort-merge join: Spark estimates the output as no larger than the input and might broadcast it.
    return repartitioned.select(
        *df.columns, F.explode(positions).alias("position")
    ).hint("merge")


def top_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``. Each task emits only its local top rows."""
    top_n = df.orderBy(*order_by).limit(limit)
    return top_n.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, group_col: str, order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``position``.

    Spark pushes small limits below the shuffle, so a skewed group shuffles at most ``limit`` rows
    per task. Above the pushdown threshold, groups are salted and each bucket is limited first.
    """

    def select_top_n(candidates: DataFrame, *partition_keys: Column | str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= limit
        )

    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = select_top_n(
            df, group_col, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        )
    return select_top_n(df, group_col)


def iter_distinct_batches(
    df: DataFrame, column: str, batch_size: int
) -> Iterator[list[Any]]:
    """Yield a column's distinct non-null values in ascending order, fetching ``batch_size`` at a time."""
    values = df.select(column).dropna().distinct()
    remaining = values
    while batch := [row[0] for row in remaining.orderBy(column).take(batch_size)]:
        yield batch
        if len(batch) < batch_size:
            return
        remaining = values.filter(F.col(column) > F.lit(batch[-1]))
