"""Streaming file sources and helpers for replaying stored data through a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from linkloom.plans.scratch import scratch_path
from linkloom.sources.corpus import write_corpus
from linkloom.sources.tables import write_table
from linkloom.streaming.job import StreamJob

# Maximum files per micro-batch, which limits batch size when processing a backlog.
FILES_PER_BATCH = 10_000

REPLAY_DELIVERIES = 3


def _stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # Override maxFileAge: by default Spark ignores files more than a week older than the newest one.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxFilesPerTrigger=files_per_batch,
    )


def read_corpus_stream(
    spark: SparkSession, input_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the text files under ``input_path`` as a stream with a single ``line`` column."""
    return _stream_reader(spark, files_per_batch).text(input_path).toDF("line")


def read_table_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files under ``input_path`` as a stream with the given schema."""
    return _stream_reader(spark, files_per_batch).schema(schema).parquet(input_path)


def replay_table(
    job: StreamJob,
    df: DataFrame,
    arrival_order: Column,
    num_chunks: int = REPLAY_DELIVERIES,
) -> DataFrame:
    """Backfill a job from a table, in chunks ordered by the integer ``arrival_order``, and return its result.

    The job is stopped after each chunk and restarted for the next.
    """
    input_path = scratch_path(job.spark, "inbox")
    for index, chunk in enumerate(_split_by_arrival(df, arrival_order, num_chunks)):
        write_table(chunk, f"{input_path}/delivery-{index}")
        job.catch_up(read_table_stream(job.spark, input_path, df.schema))
    return job.result()


def replay_corpus(
    job: StreamJob,
    lines: DataFrame,
    arrival_order: Column,
    num_chunks: int = REPLAY_DELIVERIES,
) -> DataFrame:
    """Backfill a job like :func:`replay_table`, but write the input lines as text files."""
    input_path = scratch_path(job.spark, "inbox")
    for index, chunk in enumerate(_split_by_arrival(lines, arrival_order, num_chunks)):
        write_corpus(chunk.select("line"), f"{input_path}/delivery-{index}")
        job.catch_up(read_corpus_stream(job.spark, input_path))
    return job.result()


def _split_by_arrival(
    df: DataFrame, arrival_order: Column, num_chunks: int
) -> list[DataFrame]:
    """Split rows into equal-width ranges of ``arrival_order``, which must be non-null."""
    first, last = df.agg(F.min(arrival_order), F.max(arrival_order)).first()
    if first is None:
        return [df]
    starts = sorted(
        {
            first + (last - first + 1) * index // num_chunks
            for index in range(num_chunks)
        }
    )
    ends = [start - 1 for start in starts[1:]] + [last]
    return [
        df.filter(arrival_order.between(start, end)) for start, end in zip(starts, ends)
    ]
