"""Append-only stream history, partitioned so that each batch reads only the partitions it affects."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.sources import filesystem
from linkloom.sources.tables import empty_table
from linkloom.sources.versioned import VersionedTable

RUNS_PER_MERGE = 4


def get_affected_partitions(df: DataFrame) -> set[int]:
    """Collect the distinct values of the ``part`` column, each identifying a day or bucket."""
    return {row["part"] for row in df.select("part").distinct().collect()}


class PartitionedLog:
    """An append-only log partitioned by an integer ``part`` column, with LSM-style tiered compaction.

    Each batch adds a run at level 0, and every ``RUNS_PER_MERGE`` runs are compacted into one at the next level.
    After n batches, a partition spans O(log n) runs and each row has been rewritten O(log n) times.
    Runs are versioned by their last batch ID, so replaying a batch after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch atomically."""
        self._merge(before=batch_id)
        self._write(df, 0, batch_id)

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions, or all. Pass a batch ID as ``before`` to read only earlier batches on replay."""
        runs = [folder for level in self._runs(before) for folder in level.values()]
        if partitions is None:
            return self._read_runs(runs).drop("part")
        dir_names = {f"part={partition}" for partition in partitions}
        folders = (
            folder
            for run in runs
            for folder in filesystem.glob(
                self._spark, f"{run}/{{{','.join(dir_names)}}}"
            )
        )
        return self._level(0).read_folders(folders if dir_names else ())

    def _level(self, level: int) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._path}/level-{level}", self._schema)

    def _runs(self, before: int | None) -> list[dict[int, str]]:
        """Return each level's runs that have not yet been compacted into a higher level."""
        levels, last_compacted_batch = [], None
        for level in reversed(
            range(len(filesystem.glob(self._spark, f"{self._path}/level-*")))
        ):
            levels.insert(
                0,
                self._level(level).versions(after=last_compacted_batch, before=before),
            )
            last_compacted_batch = max(levels[0], default=last_compacted_batch)
        return levels

    def _read_runs(self, runs: Collection[str]) -> DataFrame:
        schema = f"{self._schema}, part BIGINT"
        df = empty_table(self._spark, schema)
        for run in runs:
            df = df.union(self._spark.read.schema(schema).parquet(run))
        return df

    def _write(self, df: DataFrame, level: int, last_batch_id: int) -> None:
        self._level(level).publish(
            df.hint("rebalance", F.col("part")), last_batch_id, ["part"]
        )

    def _merge(self, before: int) -> None:
        level = 0
        while (
            level < len(levels := self._runs(before))
            and len(runs := levels[level]) >= RUNS_PER_MERGE
        ):
            self._write(self._read_runs(runs.values()), level + 1, max(runs))
            # Retain the runs that were just compacted for in-flight readers.
            self._level(level).retire(before=min(runs))
            level += 1
