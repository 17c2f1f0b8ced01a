"""Degree statistics, integer ids and indexes for a crawl's link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import tables as jobs
from linkloom.operators import cohesion, degrees
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.sources.graphs import load_edges
from linkloom.sources.tables import CRAWL_LINKS


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's outgoing and incoming links, both total and distinct."""
    return degrees.page_degrees(load_edges(spark, data_dir))


PAGE_DEGREES_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    """
    SELECT page, (SELECT count(*) FROM edges WHERE src = page) AS out_degree,
           (SELECT count(*) FROM edges WHERE dst = page) AS in_degree,
           (SELECT count(DISTINCT dst) FROM edges WHERE src = page) AS targets,
           (SELECT count(DISTINCT src) FROM edges WHERE dst = page) AS referrers
    FROM names
    """,
)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each in-degree and out-degree, count the pages with exactly and with at least that degree."""
    return degrees.degree_distribution(load_edges(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
SELECT direction, degree, count(*) AS pages,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS pages_at_least
FROM (SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree
      FROM ({PAGE_DEGREES_SQL}))
GROUP BY direction, degree
"""


def number_graph_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the crawl's distinct links with dense integer ids and write them with the id dictionary."""
    dictionary_path = scratch_path(spark, "dictionary")
    output_path = scratch_path(spark, "edges")
    return jobs.number_pages(
        spark, CRAWL_LINKS.path_in(data_dir), dictionary_path, output_path
    )


NUMBERED_EDGES_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    "ids AS (SELECT page, row_number() OVER (ORDER BY page) - 1 AS id FROM names)",
    """
    SELECT s.id AS src_id, d.id AS dst_id, count(*) AS edges
    FROM edges JOIN ids s ON s.page = src JOIN ids d ON d.page = dst GROUP BY ALL
    """,
)


def backlink_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a backlink ('what links here') index, in chunks of 500 referrers."""
    return jobs.index_backlinks(
        spark, CRAWL_LINKS.path_in(data_dir), scratch_path(spark, "index")
    )


BACKLINK_CHUNKS_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    """
    SELECT dst AS page, chunk_no, list(src ORDER BY src) AS referrers, total_referrers
    FROM (SELECT src, dst, count(*) OVER (PARTITION BY dst) AS total_referrers,
                 ((row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 500 + 1)::INT AS chunk_no
          FROM (SELECT DISTINCT src, dst FROM edges))
    GROUP BY ALL
    """,
)


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of pages that link to each other, with the time the link became mutual."""
    return cohesion.mutual_links(load_edges(spark, data_dir))


MUTUAL_LINKS_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    "pairs AS (SELECT src, dst, count(*) AS n, min(seen_at) AS since FROM edges GROUP BY ALL)",
    """
    SELECT ab.src AS page_a, ab.dst AS page_b, ab.n AS edges_ab, ba.n AS edges_ba,
           CASE WHEN ab.since >= ba.since THEN ab.since WHEN ab.since < ba.since THEN ba.since
           END AS mutual_since
    FROM pairs ab JOIN pairs ba ON ab.src = ba.dst AND ab.dst = ba.src WHERE ab.src < ab.dst
    """,
)
