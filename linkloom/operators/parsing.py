"""Parse lines of markup into pages and links."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.plans.scratch import materialize, materialize_with_count
from linkloom.plans.skew import HotKeys


def extract_tags(
    df: DataFrame, column: str, tags: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Add each tag's first value in ``column``, or ``''``. Pass a mapping to name the output columns."""
    output_names = tags if isinstance(tags, Mapping) else {tag: tag for tag in tags}
    tag_columns = {
        name: markup.extract_tag_value(F.col(column), tag)
        for tag, name in output_names.items()
    }
    return df.withColumns(tag_columns)


def add_page_titles(corpus: DataFrame) -> DataFrame:
    """Add ``page``, the name of the page that each line belongs to."""
    return corpus.withColumn("page", markup.page_title(F.col("line")))


def extract_links(titled_lines: DataFrame) -> DataFrame:
    """Return one row per ``[[...]]`` match, with a 1-based ``link_no``, ``src`` and ``raw_link``."""
    passthrough_cols = [
        column for column in titled_lines.columns if column not in ("page", "line")
    ]
    matches = F.posexplode(markup.extract_link_matches(F.col("line"))).alias(
        "index", "raw_link"
    )
    return titled_lines.select(*passthrough_cols, "page", matches).select(
        *passthrough_cols,
        (F.col("index") + 1).alias("link_no"),
        F.col("page").alias("src"),
        "raw_link",
    )


def clean_links(raw_links: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Add each match's target as ``dst``. ``[[]]`` has a null ``dst`` and is dropped unless ``keep_empty``."""
    links = raw_links.withColumn("dst", markup.extract_link_target(F.col("raw_link")))
    return links if keep_empty else links.filter(F.col("dst").isNotNull())


def corpus_links(corpus: DataFrame) -> DataFrame:
    """Return the ``(src, dst)`` links of a corpus. Intended for single-pass jobs."""
    return clean_links(extract_links(add_page_titles(corpus))).select("src", "dst")


def parse_corpus(corpus: DataFrame) -> DataFrame:
    """Parse each line into ``(page, targets)``.

    The result is all a link graph needs and is far smaller than the text, so multi-pass jobs
    materialize it to read the dump only once.
    """
    return add_page_titles(corpus).select(
        "page", markup.link_targets(F.col("line")).alias("targets")
    )


def explode_links(parsed: DataFrame) -> DataFrame:
    """Explode parsed lines into one ``(src, dst)`` row per link."""
    # With a plain explode, Spark infers a filter on the array, which would parse each line again.
    links = parsed.select(
        F.col("page").alias("src"), F.explode_outer("targets").alias("dst")
    )
    return links.filter(F.col("dst").isNotNull())


def file_statistics(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file's line count, empty line count, and total and maximum line size in bytes."""
    byte_length = F.octet_length(F.coalesce("line", F.lit(""))).cast("long")
    size = F.col("size")
    return (
        lines.select("dump_file", byte_length.alias("size"))
        .unionByName(files.select("dump_file"), allowMissingColumns=True)
        .groupBy("dump_file")
        .agg(
            F.count(size).alias("lines"),
            F.count_if(size == 0).alias("empty_lines"),
            F.sum(size).alias("total_bytes"),
            F.max(size).alias("longest_bytes"),
        )
        .fillna(0)
    )


def find_malformed_lines(corpus: DataFrame) -> DataFrame:
    """Return the numbered lines that ranking would silently misparse, with ``page`` and ``defects``."""
    titled_lines = add_page_titles(corpus)
    titles, line_count = materialize_with_count(titled_lines.select("line_id", "page"))
    duplicate_titles = materialize(
        titles.groupBy("page")
        .agg(F.min("line_id").alias("first_line"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    line = F.coalesce("line", F.lit(""))
    page = F.col("page")
    matches = markup.extract_link_matches(line)
    checks = {
        "untitled": page == "",
        "several_titles": F.regexp_count(line, F.lit("<title>")) > 1,
        "repeated_title": (page != "") & (F.col("line_id") > F.col("first_line")),
        "open_link": markup.has_unclosed_link(line),
        "nested_link": F.exists(
            matches, lambda match: F.substr(match, F.lit(3)).contains("[[")
        ),
        "blank_link": F.exists(
            matches,
            lambda match: F.coalesce(markup.extract_link_target(match), F.lit(""))
            == "",
        ),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    defects = F.when(markup.trim(line) == "", F.array(F.lit("empty_line"))).otherwise(
        failed_checks
    )
    return (
        HotKeys(titles, "page", line_count)
        .join(titled_lines, duplicate_titles, "left")
        # The explode blocks predicate pushdown, so the checks are evaluated only once.
        .select(*corpus.columns, "page", F.explode(F.array(defects)).alias("defects"))
        .filter(F.size("defects") > 0)
    )
