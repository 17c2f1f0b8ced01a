"""PageRank variants and HITS scores for a crawl."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.ranking import backfill_history
from linkloom.operators import rank_variants, seeded_ranking
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.sources.graphs import load_edges
from linkloom.sources.rankings import read_rank_history
from linkloom.sources.tables import CRAWL_LINKS, PAGE_REVIEWS, TOPIC_PAGES

_EDGES_OF_EVERY_LANE = "SELECT lane, src, dst FROM edges JOIN starts ON src = page"


def rank_damping_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 70, 85, 95)
) -> DataFrame:
    """Run PageRank on the crawl for each damping factor, given as a percentage."""
    return rank_variants.damping_sweep(load_edges(spark, data_dir), percents)


DAMPING_SWEEP_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    sql.pagerank_ctes_by_lane(
        f"""
        SELECT percent, src, percent / 100, 1::DOUBLE, {sql.UNIFORM_INITIAL_RANK}
        FROM (SELECT DISTINCT src, unnest([50, 70, 85, 95]) AS percent FROM edges)
        """,
        _EDGES_OF_EVERY_LANE,
    ),
    "SELECT lane AS damping_percent, page, rank FROM ranks",
)


def rank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranks for all pages in the crawl, including sinks, as probabilities that sum to one."""
    return rank_variants.normalized_ranks(load_edges(spark, data_dir))


NORMALIZED_RANKS_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    f"""
    steps(step, page, out_degree, rank) AS (
        SELECT 0, page, count(src), {sql.UNIFORM_INITIAL_RANK}
        FROM names LEFT JOIN edges ON src = page GROUP BY page
        UNION ALL
        SELECT step + 1, page, out_degree, 0.15 / count(*) OVER () + 0.85 * (
            coalesce(total, 0) + sum(if(out_degree = 0, rank, 0)) OVER () / count(*) OVER ())
        FROM steps LEFT JOIN (
            SELECT dst, sum(rank / out_degree) AS total
            FROM edges JOIN steps ON src = page GROUP BY dst) ON dst = page
        WHERE step < 10)
    """,
    "SELECT page, rank FROM steps WHERE step = 10",
)


def rank_weighted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the crawl, weighting each link by how often readers follow it."""
    return rank_variants.rank_by_follows(load_edges(spark, data_dir))


WEIGHTED_RANKS_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    sql.pagerank_ctes(weight="if(follows >= 0, 1 + follows::DOUBLE, 1)"),
    "SELECT page, rank FROM ranks",
)


def rank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run personalized PageRank for each topic from its seed pages."""
    return seeded_ranking.rank_by_topic(
        load_edges(spark, data_dir), TOPIC_PAGES.load(spark, data_dir)
    )


TOPIC_RANKS_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    """
    entries AS (
        SELECT topic, page, 1 / count(*) OVER (PARTITION BY topic) AS mass
        FROM (SELECT DISTINCT topic, page FROM topic_pages)
        WHERE topic IS NOT NULL AND page IN (SELECT src FROM edges))
    """,
    sql.pagerank_ctes_by_lane(
        """
        SELECT topic, page, 0.85::DOUBLE, coalesce(mass, 0), coalesce(mass, 0)
        FROM (SELECT DISTINCT src AS page, unnest((SELECT list(DISTINCT topic) FROM entries)) AS topic
              FROM edges)
        LEFT JOIN entries USING (topic, page)
        """,
        _EDGES_OF_EVERY_LANE,
    ),
    "SELECT lane AS topic, page, rank FROM ranks WHERE rank > 0",
)


def trusted_rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each page's rank that comes from topic seed pages or pages reviewed as not spam."""
    trusted_pages = seeded_ranking.select_trusted_pages(
        TOPIC_PAGES.load(spark, data_dir), PAGE_REVIEWS.load(spark, data_dir)
    )
    return seeded_ranking.trusted_rank_share(load_edges(spark, data_dir), trusted_pages)


TRUSTED_SHARES_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    """
    trusted AS (
        SELECT page FROM topic_pages WHERE page IS NOT NULL
        UNION ALL
        SELECT page FROM page_reviews WHERE is_spam IS NOT NULL
        GROUP BY page HAVING NOT last(is_spam ORDER BY reviewed_at, review_id))
    """,
    sql.pagerank_ctes_by_lane(
        f"""
        SELECT lane, src, 0.85::DOUBLE, (lane = 'all' OR src IN (FROM trusted))::DOUBLE AS counted,
               (lane = 'all' OR src IN (FROM trusted))::DOUBLE * {sql.UNIFORM_INITIAL_RANK}
        FROM (SELECT DISTINCT src, unnest(['all', 'trusted']) AS lane FROM edges)
        """,
        _EDGES_OF_EVERY_LANE,
    ),
    """
    SELECT page, a.rank, t.rank AS trusted_rank, t.rank / a.rank AS trusted_share
    FROM ranks a JOIN ranks t USING (page) WHERE a.lane = 'all' AND t.lane = 'trusted'
    """,
)


def rank_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the crawl's month-end ranks into a history table partitioned by month, and return it."""
    history_path = scratch_path(spark, "history")
    backfill_history(spark, CRAWL_LINKS.path_in(data_dir), history_path)
    return read_rank_history(spark, history_path)


MONTHLY_RANKS_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    """
    dated AS (
        SELECT src, dst, date_trunc('month', make_timestamp(epoch_us(seen_at)))::DATE AS month
        FROM edges WHERE seen_at IS NOT NULL),
    graphs AS MATERIALIZED (
        SELECT lane, src, dst FROM dated JOIN (SELECT DISTINCT month AS lane FROM dated) ON month <= lane),
    sizes AS (
        SELECT lane, count(DISTINCT page) AS n
        FROM (SELECT lane, unnest([src, dst]) AS page FROM graphs) GROUP BY lane)
    """,
    sql.pagerank_ctes_by_lane(
        "SELECT DISTINCT lane, src, 0.85::DOUBLE, 1::DOUBLE, 1 / n FROM graphs JOIN sizes USING (lane)",
        "FROM graphs",
    ),
    "SELECT lane AS month_start, page, rank FROM ranks",
)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each page in the crawl."""
    return rank_variants.hubs_and_authorities(load_edges(spark, data_dir))


# Odd steps compute authority scores and even steps compute hub scores.
HUB_AND_AUTHORITY_SQL = sql.statement(
    sql.CRAWL_GRAPH,
    """
    arcs(from_hubs, sender, receiver) AS MATERIALIZED (
        SELECT true, src, dst FROM edges UNION ALL SELECT false, dst, src FROM edges),
    steps(step, is_hub, page, score) AS (
        SELECT 0, true, page, 1::DOUBLE FROM names
        UNION ALL
        SELECT step + 1, NOT is_hub, receiver, sum(score) / sum(sum(score)) OVER ()
        FROM steps JOIN arcs ON sender = page AND from_hubs = is_hub
        WHERE step < 20 GROUP BY step, is_hub, receiver)
    """,
    """
    SELECT page, coalesce(sum(score) FILTER (step = 20), 0) AS hub,
           coalesce(sum(score) FILTER (step = 19), 0) AS authority
    FROM steps GROUP BY page
    """,
)
