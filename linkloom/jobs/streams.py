"""Streaming jobs that process files as they arrive in an input directory.

Each job stores its checkpoint and tables in FOLDER. With a trigger interval EVERY (e.g. '5 minutes'),
it runs until stopped; otherwise it processes the available files and exits.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from linkloom.sources.corpus import read_lines
from linkloom.sources.graphs import read_graph
from linkloom.sources.tables import CRAWL_LINKS, PAGE_EDITS, Table
from linkloom.streaming.crawl import CrawlFrontier, LinkBursts, TrendingTargets
from linkloom.streaming.dumps import CorpusEdges
from linkloom.streaming.edits import (
    PAGE_BUCKETS,
    EditAlerts,
    LatestPages,
    LinkChanges,
    RankRefresh,
)
from linkloom.streaming.feeds import read_corpus_stream, read_table_stream
from linkloom.streaming.job import StreamJob


def _run_stream(job: StreamJob, source_table: Table, inbox: str, every: str) -> None:
    job.start(
        read_table_stream(job.spark, inbox, source_table.schema), every
    ).awaitTermination()


def follow_dump(spark: SparkSession, inbox: str, folder: str, every: str = "") -> None:
    """Incrementally update an edge table as dump files arrive."""
    CorpusEdges(spark, folder).start(
        read_corpus_stream(spark, inbox), every
    ).awaitTermination()


def follow_pages(spark: SparkSession, inbox: str, folder: str, every: str = "") -> None:
    """Maintain the latest state and outlinks of every page in an edit stream."""
    _run_stream(LatestPages(spark, folder), PAGE_EDITS, inbox, every)


def follow_link_changes(
    spark: SparkSession,
    inbox: str,
    lines: str,
    folder: str,
    every: str = "",
    buckets: int = PAGE_BUCKETS,
) -> None:
    """Derive link additions and removals from an edit stream, using a dump as the initial snapshot.

    The history is split by page into BUCKETS buckets, and each micro-batch reads only the affected ones.
    """
    _run_stream(
        LinkChanges(spark, folder, read_lines(spark, lines), buckets),
        PAGE_EDITS,
        inbox,
        every,
    )


def follow_ranking(
    spark: SparkSession, inbox: str, lines: str, folder: str, every: str = ""
) -> None:
    """Refresh and publish a dump's ranking as edits arrive."""
    _run_stream(
        RankRefresh(spark, folder, read_lines(spark, lines)), PAGE_EDITS, inbox, every
    )


def follow_alerts(
    spark: SparkSession,
    inbox: str,
    graph: str,
    folder: str,
    every: str = "",
    unmarked: bool = False,
) -> None:
    """Raise alerts for edits that delete highly ranked pages or strip their links."""
    _run_stream(
        EditAlerts(spark, folder, read_graph(spark, graph, unmarked)),
        PAGE_EDITS,
        inbox,
        every,
    )


def follow_trends(
    spark: SparkSession, inbox: str, folder: str, every: str = ""
) -> None:
    """Track each day's most widely linked pages in a crawl stream."""
    _run_stream(TrendingTargets(spark, folder), CRAWL_LINKS, inbox, every)


def follow_bursts(
    spark: SparkSession, inbox: str, folder: str, every: str = ""
) -> None:
    """Detect bursts of links to a single page in a crawl stream."""
    _run_stream(LinkBursts(spark, folder), CRAWL_LINKS, inbox, every)


def follow_frontier(
    spark: SparkSession, inbox: str, folder: str, every: str = ""
) -> None:
    """Maintain the crawl frontier: link targets that have not been fetched yet."""
    _run_stream(CrawlFrontier(spark, folder), CRAWL_LINKS, inbox, every)
