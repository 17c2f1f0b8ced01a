"""Base class for streaming jobs, covering output location, checkpointing and query execution."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.plans.scratch import scratch_path, scratch_scope
from linkloom.session import default_setting
from linkloom.sources.tables import write_table

# Streams keep one state row per page or link. Use RocksDB so state need not fit in the executor heap.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables are stored in one folder.

    A job started on the folder of an earlier run resumes from its checkpoint. Spark then
    replays the last uncommitted batch, so :meth:`store` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Transform the input stream. Aggregations run in update mode and emit only changed groups."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of transformed rows to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last stored batch."""

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``; without one, stop once caught up.

        State is stored in RocksDB unless the session configures its own state store provider.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with default_setting(
            feed.sparkSession, STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER
        ):
            return (
                self.transform(feed)
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._run_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, feed: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(feed).awaitTermination()

    def detach(self, batch: DataFrame) -> DataFrame:
        """Materialize a batch and read it back outside the stream, where adaptive query execution applies."""
        path = scratch_path(self.spark, "batch")
        write_table(batch, path)
        return self.spark.read.schema(batch.schema).parquet(path)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store(batch, batch_id)
