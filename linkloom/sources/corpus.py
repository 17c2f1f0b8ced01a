"""Read and write dumps as text files with one page per line."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.ordering import number_runs
from linkloom.sources.tables import WIKI_LINES

# A list of paths, or one string of comma-separated paths.
Paths = str | Sequence[str]

# Spark's directory name for an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

BYTE_ORDER_MARK = "\ufeff"

# monotonically_increasing_id() starts at a multiple of this value in each task.
_IDS_PER_TASK = 1 << 33


def split_paths(paths: Paths) -> list[str]:
    """Split a comma-separated list of paths, preserving commas inside glob braces."""
    if isinstance(paths, str):
        path_list: list[str] = []
        for token in paths.split(","):
            if path_list and path_list[-1].count("{") > path_list[-1].count("}"):
                path_list[-1] += f",{token}"
            else:
                path_list.append(token)
    else:
        path_list = list(paths)
    if not path_list or not all(path_list):
        raise ValueError(f"empty input path in {paths!r}")
    return path_list


def _read_text(spark: SparkSession, paths: Paths) -> tuple[DataFrame, int]:
    """Return the lines under ``paths`` and the number of segments in the files' common path prefix."""
    text_df = spark.read.text(split_paths(paths), recursiveFileLookup=True)
    dir_segments = [
        [segment for segment in file.split("/")[:-1] if segment]
        for file in text_df.inputFiles()
    ]
    return text_df, len(os.path.commonprefix(dir_segments))


def read_corpus(spark: SparkSession, paths: Paths, numbered: bool = False) -> DataFrame:
    """Read files, directories and globs as ``(dump_file, line)``.

    Directories are read recursively, and compressed files are decompressed. A path that matches
    nothing raises an error. A byte order mark at the start of a file is stripped.
    ``dump_file`` is the path relative to the files' common parent directory, or ``NAME`` for part
    files that :func:`write_corpus` wrote to a ``dump_file=NAME`` partition.

    ``numbered`` adds a sequential ``line_id``, ordered by file path and position in the file. This
    requires a scratch copy of the text.
    """
    text_df, prefix_depth = _read_text(spark, paths)
    lines = text_df.select("value", "_metadata.file_path", "_metadata.file_block_start")
    columns = [
        _dump_file(F.col("file_path"), prefix_depth),
        F.col("value").alias("line"),
    ]
    if not numbered:
        return lines.select(*columns)
    numbered_lines = number_runs(lines, ["file_path", "file_block_start"])
    return numbered_lines.select(F.col("position").alias("line_id"), *columns)


def corpus_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return ``dump_file`` for each file that :func:`read_corpus` would read, including empty files."""
    text_df, prefix_depth = _read_text(spark, paths)
    uris = F.regexp_extract_all(
        F.lit(" ".join(text_df.inputFiles())), F.lit("[^ ]+"), 0
    )
    files_df = spark.range(1).select(F.explode(uris).alias("uri"))
    return files_df.select(_dump_file(F.col("uri"), prefix_depth))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump that has been loaded into a table of lines."""
    return WIKI_LINES.read(spark, path, require=["line"])


def write_corpus(lines: DataFrame, path: str) -> None:
    """Write a stored table of lines as text, partitioned by ``dump_file`` if that column exists.

    Readers strip a byte order mark (BOM) from the start of a file. If a part file's first line
    begins with that character, an extra BOM is prepended so the line round-trips unchanged.
    """
    line = F.coalesce("line", F.lit(""))
    row_id = F.monotonically_increasing_id()
    if "dump_file" not in lines.columns:
        needs_bom = (row_id % _IDS_PER_TASK == 0) & line.startswith(BYTE_ORDER_MARK)
        lines.select(_prepend_bom(line, needs_bom)).write.mode("errorifexists").text(
            path
        )
        return
    partition_value = F.coalesce(
        F.nullif("dump_file", F.lit("")), F.lit(_EMPTY_PARTITION)
    )
    indexed_df = lines.select(
        partition_value.alias("dump_file"), line.alias("line"), row_id.alias("row")
    )
    first_row = F.min(
        F.struct("row", F.col("line").startswith(BYTE_ORDER_MARK).alias("needs_mark"))
    )
    parts = indexed_df.groupBy("dump_file", F.expr(f"row div {_IDS_PER_TASK}")).agg(
        first_row.alias("first")
    )
    # Collects at most one row ID per output file.
    bom_row_ids = [
        part["row"] for part in parts.select("first.*").filter("needs_mark").collect()
    ]
    text_df = indexed_df.withColumn(
        "line", _prepend_bom(F.col("line"), F.col("row").isin(bom_row_ids))
    )
    sorted_df = text_df.sortWithinPartitions("dump_file", "row").drop("row")
    sorted_df.write.mode("errorifexists").partitionBy("dump_file").text(path)


def _prepend_bom(line: Column, needs_bom: Column) -> Column:
    return F.when(needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)


def _dump_file(file_uri: Column, prefix_depth: int) -> Column:
    parent_dir = F.substring_index(F.substring_index(file_uri, "/", -2), "/", 1)
    # Partition values are escaped twice: once in the directory name and again in the URI.
    partition_value = _unescape(_unescape(F.substring_index(parent_dir, "=", -1)))
    return (
        F.when(parent_dir == f"dump_file={_EMPTY_PARTITION}", "")
        .when(parent_dir.startswith("dump_file="), partition_value)
        .otherwise(
            _unescape(F.regexp_replace(file_uri, f"^([^/]+/+){{{prefix_depth}}}", ""))
        )
        .alias("dump_file")
    )


def _unescape(text: Column) -> Column:
    """Decode percent escapes, preserving ``+``, which is literal in paths but not in form data."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
