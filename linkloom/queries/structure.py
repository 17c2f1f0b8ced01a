"""Structural analysis of a crawl's link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import tables as jobs
from linkloom.operators import (
    cohesion,
    communities,
    components,
    cores,
    gateways,
    reachability,
    similarity,
)
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.sources.graphs import load_edges
from linkloom.sources.tables import CRAWL_LINKS, TOPIC_PAGES


def prune_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively prune dead ends, store the remaining edges and report when each page was removed."""
    report_path = scratch_path(spark, "report")
    output_path = scratch_path(spark, "edges")
    return jobs.prune_links(
        spark, CRAWL_LINKS.path_in(data_dir), report_path, output_path
    )


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the crawl graph."""
    return components.weak_components(load_edges(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank traps."""
    return components.strong_components(load_edges(spark, data_dir))


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its bow-tie region relative to the crawl's main core."""
    return components.bow_tie_regions(load_edges(spark, data_dir))


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance, in hops, from an entry page to each page."""
    return reachability.link_depth(
        load_edges(spark, data_dir), TOPIC_PAGES.load(spark, data_dir)
    )


def gateway_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose removal makes others unreachable from all entry pages, and count those affected."""
    return gateways.gateway_pages(
        load_edges(spark, data_dir), TOPIC_PAGES.load(spark, data_dir)
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's core number in the k-core decomposition of the crawl graph."""
    return cores.core_numbers(load_edges(spark, data_dir))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of pages that link mostly to each other."""
    return communities.link_communities(load_edges(spark, data_dir))


def triangle_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return cohesion.triangle_clustering(load_edges(spark, data_dir))


TRIANGLES_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    """
    pairs AS MATERIALIZED (
        SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
    ends AS (SELECT unnest([a, b]) AS name FROM pairs),
    corners AS (
        SELECT unnest([x.a, x.b, y.b]) AS name
        FROM pairs x JOIN pairs y ON x.b = y.a JOIN pairs z ON z.a = x.a AND z.b = y.b),
    counted AS (
        SELECT page, (SELECT count(*) FROM ends WHERE name = page) AS neighbours,
               (SELECT count(*) FROM corners WHERE name = page) AS triangles
        FROM names)
    """,
    """
    SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
    FROM counted
    """,
)


def cocited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page pairs that are co-cited by at least three pages."""
    return similarity.cocited_pages(load_edges(spark, data_dir))


COCITATIONS_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    """
    cites AS MATERIALIZED (
        SELECT src, dst, count(*) OVER (PARTITION BY dst) AS referrers
        FROM (SELECT DISTINCT src, dst FROM edges WHERE src <> dst))
    """,
    """
    SELECT a.dst AS page_a, b.dst AS page_b, count(*) AS shared,
           count(*) / (a.referrers + b.referrers - count(*)) AS jaccard
    FROM cites a JOIN cites b ON a.src = b.src AND a.dst < b.dst
    GROUP BY a.dst, b.dst, a.referrers, b.referrers HAVING count(*) >= 3
    """,
)
