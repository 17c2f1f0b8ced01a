"""Backfill each streaming job from a stored table, in arrival order, and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.sources.graphs import load_graph
from linkloom.sources.tables import CRAWL_LINKS, PAGE_EDITS, WIKI_LINES
from linkloom.streaming.crawl import CrawlFrontier, LinkBursts, TrendingTargets
from linkloom.streaming.dumps import CorpusEdges
from linkloom.streaming.edits import EditAlerts, LatestPages, LinkChanges, RankRefresh
from linkloom.streaming.feeds import replay_corpus, replay_table
from linkloom.streaming.job import StreamJob


def _replay_edits(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_table(
        job, PAGE_EDITS.load(job.spark, data_dir), F.unix_seconds("received_at")
    )


def _replay_crawl(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_table(
        job, CRAWL_LINKS.load(job.spark, data_dir), F.unix_date("loaded_on")
    )


def stream_corpus_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge table by streaming the dump file by file."""
    job = CorpusEdges(spark, scratch_path(spark, "stream"))
    return replay_corpus(job, WIKI_LINES.load(spark, data_dir), F.col("line_id"))


COUNTED_EDGES_SQL = sql.statement(
    sql.DUMP_GRAPH, "SELECT src, dst, count(*) AS edges FROM edges GROUP BY ALL"
)


def stream_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state and outlinks of each edited page."""
    return _replay_edits(LatestPages(spark, scratch_path(spark, "stream")), data_dir)


LATEST_PAGES_SQL = sql.statement(
    sql.EDITS,
    f"""
    SELECT page, edit_id, edited_at, is_delete, {sql.sorted_outlinks("targets")} AS outlinks
    FROM last_edits
    """,
)


def stream_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added and removed by each edit."""
    job = LinkChanges(
        spark, scratch_path(spark, "stream"), WIKI_LINES.load(spark, data_dir)
    )
    return _replay_edits(job, data_dir)


EDIT_LINK_CHANGES_SQL = sql.statement(
    sql.DUMP,
    sql.EDITS,
    """
    sides AS (
        SELECT edit_id, page, edited_at, targets AS after, coalesce(
            lag(targets) OVER (PARTITION BY page ORDER BY edited_at, edit_id), dumped, []) AS before
        FROM edits
        LEFT JOIN (SELECT page, flatten(list(targets)) AS dumped FROM dump GROUP BY page) USING (page)),
    links_after AS (SELECT edit_id, unnest(after) AS dst, page, edited_at FROM sides),
    links_before AS (SELECT edit_id, unnest(before) AS dst, page, edited_at FROM sides)
    """,
    """
    SELECT *, 'added' AS change FROM (FROM links_after EXCEPT FROM links_before) WHERE dst <> ''
    UNION ALL
    SELECT *, 'removed' FROM (FROM links_before EXCEPT FROM links_after) WHERE dst <> ''
    """,
)


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking published after all edits have been applied to the dump."""
    job = RankRefresh(
        spark, scratch_path(spark, "stream"), WIKI_LINES.load(spark, data_dir)
    )
    return _replay_edits(job, data_dir)


EDITED_RANKS_SQL = sql.statement(
    sql.EDITED_DUMP,
    sql.graph_ctes("edited_dump"),
    sql.pagerank_ctes(),
    "SELECT page, rank FROM ranks",
)


def stream_edit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits that delete a highly ranked page or remove most of its links."""
    job = EditAlerts(spark, scratch_path(spark, "stream"), load_graph(spark, data_dir))
    return _replay_edits(job, data_dir)


EDIT_ALERTS_SQL = sql.statement(
    sql.EDITS,
    """
    SELECT edit_id, page, rank,
           len(list_distinct([t FOR t IN outlinks IF t <> ''])) AS old_targets,
           len(list_distinct([t FOR t IN targets IF t <> ''])) AS new_targets,
           if(is_delete, 'deleted', 'links_lost') AS reason
    FROM edits JOIN saved_graph USING (page)
    WHERE rank >= 0.3::DOUBLE AND (is_delete OR 2 * new_targets < old_targets)
    """,
)


def stream_trending_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by distinct referrer count for each day of the crawl."""
    return _replay_crawl(
        TrendingTargets(spark, scratch_path(spark, "stream")), data_dir
    )


DAILY_LEADERS_SQL = """
SELECT seen_on,
       (row_number() OVER (PARTITION BY seen_on ORDER BY referrers DESC, page))::INT AS position,
       page, referrers
FROM (SELECT make_timestamp(epoch_us(seen_at))::DATE AS seen_on, dst AS page,
             count(DISTINCT src) AS referrers
      FROM crawl_links WHERE src <> dst AND seen_at IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
"""


def stream_link_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of links to a single page, which can indicate a link farm."""
    return _replay_crawl(LinkBursts(spark, scratch_path(spark, "stream")), data_dir)


LINK_BURSTS_SQL = sql.statement(
    """
    paused AS (
        SELECT src, dst, seen_at,
               epoch_us(seen_at) - lag(epoch_us(seen_at)) OVER (PARTITION BY dst ORDER BY seen_at) AS pause
        FROM crawl_links WHERE src <> dst AND seen_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 30 * 60e6) OVER (PARTITION BY dst ORDER BY seen_at) AS burst
        FROM paused)
    """,
    """
    SELECT dst AS page, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS links,
           count(DISTINCT src) AS referrers
    FROM numbered GROUP BY dst, burst HAVING referrers >= 5
    """,
)


def stream_crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link targets that have not been crawled yet, with their inlink counts."""
    return _replay_crawl(CrawlFrontier(spark, scratch_path(spark, "stream")), data_dir)


FRONTIER_SQL = """
SELECT dst AS page, count(*) AS inlinks, min(seen_at) AS first_seen
FROM crawl_links found ANTI JOIN crawl_links fetched ON found.dst = fetched.src
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY dst
"""
