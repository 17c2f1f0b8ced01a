"""Parquet tables with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources import filesystem

SUCCESS_MARKER = "_SUCCESS"

# Staging directory that exists during a write and is left behind if the write crashes.
_UNFINISHED_MARKER = "_temporary"


@dataclass(frozen=True)
class Table:
    """An input table definition: its default name and the schema that jobs read it with."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, path: str, require: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table. Missing columns are read as null, or raise an error if listed in ``require``.

        Requiring any column also rejects a directory with no data files, as left by a failed write.
        """
        if require and (
            missing_columns := set(require) - set(spark.read.parquet(path).columns)
        ):
            raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))


WIKI_LINES = Table("wiki_lines", "line_id BIGINT, dump_file STRING, line STRING")
SAVED_GRAPH = Table("saved_graph", "page STRING, rank DOUBLE, outlinks ARRAY<STRING>")
RANK_UPDATES = Table("rank_updates", "page STRING, new_rank DOUBLE")
PAGE_EDITS = Table(
    "page_edits",
    "edit_id BIGINT, page STRING, is_delete BOOLEAN, edited_at TIMESTAMP, "
    "received_at TIMESTAMP, line STRING",
)
CRAWL_LINKS = Table(
    "crawl_links",
    "src STRING, dst STRING, follows BIGINT, seen_at TIMESTAMP, loaded_on DATE",
)
TOPIC_PAGES = Table("topic_pages", "topic STRING, page STRING")
PAGE_REVIEWS = Table(
    "page_reviews",
    "review_id BIGINT, page STRING, is_spam BOOLEAN, topic STRING, reviewed_at TIMESTAMP",
)
WEB_PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING")


def require_complete(spark: SparkSession, path: str, unmarked: bool = False) -> None:
    """Raise if a directory is partially written or has no ``_SUCCESS`` marker. Single files are exempt.

    ``unmarked`` allows output from tools that write no marker, unless ``_temporary`` is present.
    """
    for directory in filesystem.list_folders(spark, path):
        if filesystem.exists(spark, f"{directory}/{_UNFINISHED_MARKER}"):
            raise ValueError(f"{directory} is only partly written")
        if not unmarked and not filesystem.exists(
            spark, f"{directory}/{SUCCESS_MARKER}"
        ):
            raise ValueError(
                f"{directory} has no {SUCCESS_MARKER} and may be only partly written"
            )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer detect it and prune it from any plan."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    (
        rows.write.mode("errorifexists")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
