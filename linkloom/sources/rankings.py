"""Read and write published rankings: ``page TAB rank`` text lines in descending rank order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.ranks import rank_order
from linkloom.plans.ordering import number_runs
from linkloom.sources.versioned import VersionedTable

RANKS_SCHEMA = "page STRING, rank DOUBLE"


def write_ranking(ranks: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a ranking without a header or quoting. Fails if the path already exists.

    Part files are sorted in parallel and are globally ordered when read by part number.
    ``single_file`` writes everything in one task, so use it only for rankings of moderate size.
    """
    if single_file:
        sorted_df = (
            ranks.select("page", "rank")
            .repartition(1)
            .sortWithinPartitions(*rank_order())
        )
    else:
        sorted_df = ranks.orderBy(*rank_order())
    lines = sorted_df.select(F.concat_ws("\t", "page", F.col("rank").cast("string")))
    lines.write.mode("errorifexists").text(path)


def read_ranking(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read a text ranking as ``(page, rank)``. ``numbered`` adds a leading ``position`` column."""
    lines = spark.read.text(path, lineSep="\n")
    # Page names may contain tabs, so split on the last tab only.
    rank = F.substring_index("value", "\t", -1)
    page = F.left("value", F.length("value") - F.length(rank) - 1)
    columns = [page.alias("page"), rank.cast("double").alias("rank")]
    if not numbered:
        return lines.select(*columns)
    part_number = F.regexp_extract("_metadata.file_name", r"\d+", 0).cast("long")
    with_metadata = lines.select(
        "value",
        part_number.alias("part"),
        "_metadata.file_name",
        "_metadata.file_block_start",
    )
    return number_runs(with_metadata, ["part", "file_name", "file_block_start"]).select(
        "position", *columns
    )


def rank_history(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of monthly rankings. Each version replaces only the months it contains."""
    return VersionedTable(spark, path, f"month_start DATE, {RANKS_SCHEMA}")


def read_rank_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest ranking for each month as ``(month_start, page, rank)``."""
    return rank_history(spark, path).read_partitions("month_start")
