"""Queries over a dump's lines, fields, links and pages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs import tables as jobs
from linkloom.operators import degrees, link_graph, parsing
from linkloom.plans.scratch import scratch_path, scratch_scope
from linkloom.queries import sql_parts as sql
from linkloom.sources.corpus import corpus_files, write_corpus
from linkloom.sources.tables import WEB_PAGES, WIKI_LINES

# Maps page tags in the dump to output column names.
PAGE_FIELDS = {
    "title": "title",
    "timestamp": "revised",
    "contributor": "contributor",
    "text": "body",
}


def ingest_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump's text files into a table of lines and return statistics for every file."""
    table_path = scratch_path(spark, "lines")
    with scratch_scope():
        dump_path = scratch_path(spark, "dump")
        write_corpus(WIKI_LINES.load(spark, data_dir), dump_path)
        lines = jobs.ingest_dump(spark, [dump_path], table_path)
        return parsing.file_statistics(lines, corpus_files(spark, [dump_path]))


FILE_STATISTICS_SQL = """
SELECT dump_file, count(*) AS lines, count(*) FILTER (size = 0) AS empty_lines,
       sum(size)::BIGINT AS total_bytes, max(size) AS longest_bytes
FROM (SELECT dump_file, strlen(coalesce(line, '')) AS size FROM wiki_lines) GROUP BY dump_file
"""


def validate_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report defects that would cause a line to be misparsed during ranking, one row per line and defect type."""
    validation_report = jobs.validate_dump(
        spark, WIKI_LINES.path_in(data_dir), scratch_path(spark, "review")
    )
    return validation_report.select(
        "line_id", F.explode("defects").alias("defect"), "page"
    )


LINE_DEFECTS_SQL = sql.statement(
    sql.DUMP,
    f"""
    checked AS (
        SELECT line_id, page, CASE
            WHEN {sql.trimmed("coalesce(line, '')")} = '' THEN ['empty_line']
            ELSE [
                if(page = '', 'untitled', NULL),
                if(len(string_split(line, '<title>')) > 2, 'several_titles', NULL),
                if(page <> '' AND line_id > min(line_id) OVER (PARTITION BY page),
                   'repeated_title', NULL),
                if(contains(regexp_replace(line, '{sql.LINK}', ' ', 'g'), '[['), 'open_link', NULL),
                if(len([m FOR m IN {sql.link_matches("line")} IF contains(m[3:], '[[')]) > 0,
                   'nested_link', NULL),
                if(len([m FOR m IN {sql.link_matches("line")} IF coalesce({sql.target("m")}, '') = '']) > 0,
                   'blank_link', NULL)]
            END AS defects
        FROM dump)
    """,
    "FROM (SELECT line_id, unnest(defects) AS defect, page FROM checked) WHERE defect IS NOT NULL",
)


def extract_page_fields(
    spark: SparkSession, data_dir: str, tags: Mapping[str, str] = PAGE_FIELDS
) -> DataFrame:
    """Parse each line into its page name and one column per tag."""
    titled_lines = parsing.add_page_titles(WIKI_LINES.load(spark, data_dir))
    return parsing.extract_tags(titled_lines, "line", tags).drop("dump_file", "line")


PAGE_FIELDS_SQL = f"""
SELECT line_id, {sql.title("line")} AS page, {sql.tag("line", "title")} AS title,
       {sql.tag("line", "timestamp")} AS revised, {sql.tag("line", "contributor")} AS contributor,
       {sql.tag("line", "text")} AS body
FROM wiki_lines
"""


def extract_html_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and main heading from raw web pages."""
    parsed_pages = parsing.extract_tags(
        WEB_PAGES.load(spark, data_dir), "html", ["title", "h1"]
    )
    return parsed_pages.select("page_id", "title", "h1")


HTML_TAGS_SQL = f"""
SELECT page_id, {sql.tag("html", "title")} AS title, {sql.tag("html", "h1")} AS h1 FROM pages
"""


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page title for each line of the dump."""
    return parsing.add_page_titles(WIKI_LINES.load(spark, data_dir)).select(
        "line_id", "page"
    )


PAGE_TITLES_SQL = f"SELECT line_id, {sql.title('line')} AS page FROM wiki_lines"


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link match in the dump with its line id, raw text and cleaned target."""
    raw_links = parsing.extract_links(
        parsing.add_page_titles(WIKI_LINES.load(spark, data_dir))
    )
    return parsing.clean_links(raw_links, keep_empty=True).drop("dump_file")


LINK_MATCHES_SQL = f"""
SELECT line_id, link_no::INT AS link_no, src, raw_link, {sql.target("raw_link")} AS dst
FROM (SELECT line_id, src, generate_subscripts(found, 1) AS link_no, unnest(found) AS raw_link
      FROM (SELECT line_id, {sql.title("line")} AS src, {sql.link_matches("line")} AS found
            FROM wiki_lines))
"""


def clean_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's links as source-target pairs, keeping duplicates and blank targets."""
    return parsing.corpus_links(WIKI_LINES.load(spark, data_dir))


CLEAN_LINKS_SQL = sql.statement(sql.DUMP_GRAPH, "SELECT src, dst FROM links")


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dump's link graph as a weighted edge table."""
    return jobs.export_edges(
        spark, WIKI_LINES.path_in(data_dir), scratch_path(spark, "edges")
    )


WEIGHTED_EDGES_SQL = sql.statement(
    sql.DUMP_GRAPH,
    """
    SELECT src, dst, count(*) AS edges, (sum(count(*)) OVER (PARTITION BY src))::BIGINT AS out_degree
    FROM edges GROUP BY src, dst
    """,
)


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree of each page in the dump: the number of edges its rank is split across."""
    return link_graph.out_degrees(
        link_graph.corpus_edges(WIKI_LINES.load(spark, data_dir))
    )


OUT_DEGREES_SQL = sql.statement(
    sql.DUMP_GRAPH, "SELECT src AS page, count(*) AS out_degree FROM edges GROUP BY src"
)


def page_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page name that appears in the dump as a title or link target, and whether it is ranked."""
    return link_graph.page_universe(
        parsing.parse_corpus(WIKI_LINES.load(spark, data_dir))
    )


PAGE_UNIVERSE_SQL = sql.statement(
    sql.DUMP_GRAPH,
    """
    SELECT page, (SELECT count(*) FROM dump WHERE dump.page = names.page) AS title_lines,
           (SELECT count(*) FROM links WHERE dst = page) AS inlinks,
           page IN (SELECT src FROM links) AS is_ranked
    FROM names
    """,
)


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct page names in the dump, which determines the initial rank."""
    return link_graph.page_count(page_universe(spark, data_dir))


PAGE_COUNT_SQL = sql.statement(sql.DUMP_GRAPH, "SELECT count(*) AS n_pages FROM names")


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of exact counts for the dump and its link graph."""
    return degrees.corpus_statistics(WIKI_LINES.load(spark, data_dir))


CORPUS_STATISTICS_SQL = sql.statement(
    sql.DUMP_GRAPH,
    """
    SELECT (SELECT count(*) FROM dump) AS lines, (SELECT count(DISTINCT page) FROM dump) AS titles,
           (SELECT count(*) FROM names) AS n_pages, count(DISTINCT src) AS ranked_pages,
           count(*) AS edges, count(DISTINCT (src, dst)) AS distinct_edges,
           count(*) FILTER (src = dst) AS self_edges,
           count(*) FILTER (dst NOT IN (SELECT src FROM edges)) AS sink_edges
    FROM edges
    """,
)


def pages_without_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's orphan pages: ranked pages with no incoming links."""
    return degrees.pages_without_inlinks(
        link_graph.corpus_edges(WIKI_LINES.load(spark, data_dir))
    )


ORPHANS_SQL = sql.statement(
    sql.DUMP_GRAPH,
    """
    SELECT src AS page, count(*) AS out_degree, 0.15::DOUBLE AS rank
    FROM edges WHERE src NOT IN (SELECT dst FROM edges) GROUP BY src
    """,
)


def sink_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link targets excluded from ranking: pages that have no outgoing links or do not exist."""
    return degrees.corpus_sinks(WIKI_LINES.load(spark, data_dir))


SINKS_SQL = sql.statement(
    sql.DUMP_GRAPH,
    """
    SELECT dst AS page, dst IN (SELECT page FROM dump) AS has_page, count(*) AS in_degree,
           count(DISTINCT src) AS referrers
    FROM edges WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst
    """,
)
