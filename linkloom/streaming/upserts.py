"""A persistent table that supports batched upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.scratch import scratch_scope
from linkloom.plans.skew import skew_join
from linkloom.sources.versioned import VersionedTable

BATCHES_PER_SNAPSHOT = 16


class UpsertTable:
    """A merge-on-read table stored as a snapshot plus a change log, so each batch writes only changed rows.

    A batch's rows for a key replace all earlier rows with that key. A row whose ``deleted``
    column is true is a tombstone that removes them. Changes are versioned by batch ID,
    so replaying a batch after a restart is idempotent.
    Set ``large_keys`` if the number of rows per key is unbounded. If a key has a few very large rows,
    set ``part`` to the column that distinguishes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        large_keys: bool = False,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        part: str | None = None,
    ) -> None:
        self._key, self._part = list(key), part
        self._join = skew_join if large_keys else DataFrame.join
        self._batches_per_snapshot = batches_per_snapshot
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", schema)
        self._changes = VersionedTable(
            spark, f"{path}/changes", f"{schema}, deleted BOOLEAN, batch_id BIGINT"
        )

    def last_batch(self) -> int | None:
        """Return the ID of the last stored batch, or ``None`` if there is none."""
        return max(
            [*self._snapshots.versions(), *self._changes.versions()], default=None
        )

    def start_from(self, df: DataFrame) -> None:
        """Initialize an empty table with a snapshot, stored as batch 0."""
        self._snapshots.publish(df, 0)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one batch of changes atomically."""
        self._compact(before=batch_id)
        self._changes.publish(
            changes.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows. Pass a batch ID as ``before`` to read the state preceding it on replay."""
        snapshots = self._snapshots.versions(before=before)
        snapshot_version = max(snapshots, default=None)
        snapshot = self._snapshots.read_folders(list(snapshots.values())[-1:])
        pending_versions = self._changes.versions(after=snapshot_version, before=before)
        if not pending_versions:
            return snapshot
        changes = self._changes.read_folders(pending_versions.values())
        last_batch_per_key = changes.groupBy(*self._key).agg(
            F.max("batch_id").alias("last_batch")
        )
        combined_df = snapshot.unionByName(changes, allowMissingColumns=True)
        join_keys = [*self._key, self._part] if self._part else self._key
        if self._part:
            last_batch_per_key = (
                combined_df.select(join_keys)
                .join(last_batch_per_key, self._key)
                .distinct()
            )
        return (
            self._join(combined_df, last_batch_per_key, join_keys, "left")
            .filter(F.col("batch_id").eqNullSafe(F.col("last_batch")))
            .filter(~F.col("deleted").eqNullSafe(True))
            .select(*snapshot.columns)
        )

    def _compact(self, before: int) -> None:
        """Compact completed batches into a new snapshot once ``batches_per_snapshot`` have accumulated."""
        snapshot_version = self._snapshots.latest()
        pending_versions = self._changes.versions(after=snapshot_version, before=before)
        if len(pending_versions) < self._batches_per_snapshot:
            return
        with scratch_scope():
            self._snapshots.publish(self.read(before), max(pending_versions))
        if snapshot_version is not None:
            # Retain the previous snapshot and its subsequent changes for in-flight readers.
            self._snapshots.retire(before=snapshot_version)
            self._changes.retire(before=snapshot_version + 1)
