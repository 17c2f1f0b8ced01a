"""Tests for streaming jobs under crashes, restarts and out-of-order data."""

import os
import random
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from linkloom import cli
from linkloom.queries import stages, streams
from linkloom.sources.tables import (
    CRAWL_LINKS,
    PAGE_EDITS,
    SAVED_GRAPH,
    WIKI_LINES,
    Table,
)
from linkloom.streaming.crawl import CrawlFrontier, LinkBursts, TrendingTargets
from linkloom.streaming.dumps import CorpusEdges
from linkloom.streaming.edits import EditAlerts, LatestPages, LinkChanges, RankRefresh
from linkloom.streaming.feeds import read_corpus_stream, replay_table, read_table_stream
from linkloom.streaming.job import STATE_STORE_SETTING
from linkloom.streaming.logs import PartitionedLog
from linkloom.streaming.upserts import UpsertTable
from tests import odd_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_rows,
    run_sql,
    create_df,
)


class StreamingCase(NamedTuple):
    command: str
    feed: Table
    basis: list[Table]
    statement: str


JOBS = {
    CorpusEdges: StreamingCase(
        "follow-dump", WIKI_LINES, [], streams.COUNTED_EDGES_SQL
    ),
    LatestPages: StreamingCase(
        "follow-pages", PAGE_EDITS, [], streams.LATEST_PAGES_SQL
    ),
    LinkChanges: StreamingCase(
        "follow-link-changes", PAGE_EDITS, [WIKI_LINES], streams.EDIT_LINK_CHANGES_SQL
    ),
    RankRefresh: StreamingCase(
        "follow-ranking", PAGE_EDITS, [WIKI_LINES], streams.EDITED_RANKS_SQL
    ),
    EditAlerts: StreamingCase(
        "follow-alerts", PAGE_EDITS, [SAVED_GRAPH], streams.EDIT_ALERTS_SQL
    ),
    TrendingTargets: StreamingCase(
        "follow-trends", CRAWL_LINKS, [], streams.DAILY_LEADERS_SQL
    ),
    LinkBursts: StreamingCase(
        "follow-bursts", CRAWL_LINKS, [], streams.LINK_BURSTS_SQL
    ),
    CrawlFrontier: StreamingCase(
        "follow-frontier", CRAWL_LINKS, [], streams.FRONTIER_SQL
    ),
}


def deliver(spark, table, rows, path):
    """Write the rows to a single file and return a streaming DataFrame over its directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    if table is WIKI_LINES:
        path.write_text("".join(f"{line or ''}\n" for _, _, line in rows))
        return read_corpus_stream(spark, str(path.parent))
    pq.write_table(create_arrow_table(rows, table.schema), path)
    return read_table_stream(spark, str(path.parent), table.schema)


def crash_and_restart(spark, data_dir, parent, job_class):
    class CrashingJob(job_class):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise RuntimeError("power cut")

    case = JOBS[job_class]
    work_dir = parent / job_class.__name__
    rows = random.Random(3).sample(
        odd_tables.ROWS[case.feed], len(odd_tables.ROWS[case.feed])
    )
    job_args = [
        spark,
        str(work_dir / "job"),
        *(table.load(spark, data_dir) for table in case.basis),
    ]

    job_class(*job_args).catch_up(
        deliver(spark, case.feed, rows[0::3], work_dir / "in/first")
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingJob(*job_args).catch_up(
            deliver(spark, case.feed, rows[1::3], work_dir / "in/second")
        )
    job_class(*job_args).catch_up(
        deliver(spark, case.feed, rows[2::3], work_dir / "in/third")
    )

    assert_same_rows(
        collect_rows(job_class(*job_args).result()),
        collect_rows(run_sql(case.statement, data_dir)),
    )


@pytest.mark.parametrize("job_class", JOBS)
def test_recovers_from_crash_between_batch_write_and_commit(
    spark, odd_dir, tmp_path, side_by_side, job_class
):
    side_by_side(partial(crash_and_restart, spark, odd_dir, tmp_path))


def follow_by_command(spark, data_dir, parent, job_class):
    case = JOBS[job_class]
    work_dir = parent / job_class.__name__
    deliver(spark, case.feed, odd_tables.ROWS[case.feed], work_dir / "in/all")
    static_paths = [table.path_in(data_dir) for table in case.basis]
    assert (
        cli.main(
            [case.command, str(work_dir / "in"), *static_paths, str(work_dir / "job")]
        )
        == 0
    )
    job = job_class(
        spark,
        str(work_dir / "job"),
        *(table.load(spark, data_dir) for table in case.basis),
    )
    assert_same_rows(
        collect_rows(job.result()), collect_rows(run_sql(case.statement, data_dir))
    )


@pytest.mark.parametrize("job_class", JOBS)
def test_cli_streams_from_input_directory(
    spark, odd_dir, tmp_path, side_by_side, job_class
):
    side_by_side(partial(follow_by_command, spark, odd_dir, tmp_path))


def test_running_job_ingests_new_files(spark, tmp_path):
    def make_rows(text):
        return [(0, "", odd_tables.page("A", text))]

    job = CorpusEdges(spark, str(tmp_path / "job"))
    query = job.start(
        deliver(spark, WIKI_LINES, make_rows("[[ ]]"), tmp_path / "in/a"), "1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_rows(job.result()) == [("A", "", 1)]
        # Spark ignores files with a leading underscore, so the rename publishes this one atomically.
        # Backdate its modification time by years to simulate a file copied from an archive.
        deliver(spark, WIKI_LINES, make_rows("[[B]] [[B]]"), tmp_path / "in/_b")
        os.utime(tmp_path / "in/_b", (1e9, 1e9))
        (tmp_path / "in/_b").rename(tmp_path / "in/b")
        # The first call may return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_rows(job.result()) == [("A", "B", 2)]
    finally:
        query.stop()


def test_upserts_are_idempotent_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key INT, value INT", ["key"], batches_per_snapshot=2
    )
    rng, expected = random.Random(1), []
    for batch_id in range(9):
        values_by_key = {
            key: rng.sample(range(99), rng.randint(0, 2))
            for key in rng.sample(range(6), 3)
        }
        rows = [
            (key, value, False)
            for key, values in values_by_key.items()
            for value in values
        ]
        rows += [
            (key, None, True) for key, values in values_by_key.items() if not values
        ]
        for _ in range(2):
            table.merge(
                create_df(spark, rows, "key INT, value INT, deleted BOOLEAN"), batch_id
            )
        assert_same_rows(collect_rows(table.read(before=batch_id)), expected)
        expected = [row for row in expected if row[0] not in values_by_key]
        expected += [(key, value) for key, value, deleted in rows if not deleted]
    assert_same_rows(collect_rows(table.read()), expected)
    assert len(list((tmp_path / "snapshots").iterdir())) == 2


def test_default_session_uses_rocksdb_state_store_and_conf_is_unchanged(
    spark, tmp_path
):
    default_session = spark.newSession()
    stream_df = deliver(
        default_session,
        WIKI_LINES,
        [(0, "", odd_tables.page("A", "[[B]]"))],
        tmp_path / "in/a",
    )
    query = CorpusEdges(default_session, str(tmp_path / "job")).start(stream_df)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics
    assert default_session.conf.get(STATE_STORE_SETTING, None) is None


def test_log_compaction_limits_files_read_per_batch(spark, tmp_path):
    log = PartitionedLog(spark, str(tmp_path), "batch INT")
    file_counts = []
    for batch_id in range(40):
        # Each batch has one row for its own day and one late row for day 0. Some batches are replayed.
        batch_df = create_df(
            spark, [(batch_id, batch_id + 1), (batch_id, 0)], "batch INT, part BIGINT"
        )
        for _ in range(2 if batch_id % 16 == 0 else 1):
            log.append(batch_df, batch_id)
        assert len(log.read([batch_id + 1]).inputFiles()) == 1
        file_counts.append(len(log.read([0]).inputFiles()))
    assert max(file_counts) <= 8
    assert sorted(collect_rows(log.read([0], before=39))) == [
        (batch_id,) for batch_id in range(39)
    ]
    assert log.read().count() == 80
    assert len(list((tmp_path / "level-0").iterdir())) <= 9


def test_late_link_merges_two_multi_day_bursts(spark, tmp_path):
    links = [
        (f"s{n % 9}", "Home", 0, odd_tables.at(1, 30 * n), date(2025, 7, 1))
        for n in range(1000)
    ]
    job = LinkBursts(spark, str(tmp_path / "job"))
    job.catch_up(
        deliver(spark, CRAWL_LINKS, links[:500] + links[501:], tmp_path / "in/first")
    )
    assert job.result().count() == 2
    job.catch_up(deliver(spark, CRAWL_LINKS, [links[500]], tmp_path / "in/late"))
    assert collect_rows(job.result()) == [("Home", links[0][3], links[-1][3], 1000, 9)]


def test_long_burst_does_not_reprocess_history_of_other_pages(
    spark, tmp_path, monkeypatch
):
    day = date(2025, 7, 1)
    links = [
        (f"s{n % 9}", "Home", 0, odd_tables.at(1, 30 * n), day) for n in range(300)
    ]
    sparse_links = [
        ("s", f"quiet{page}", 0, odd_tables.at(1, 300 * n), day)
        for n in range(30)
        for page in range(40)
    ]
    job = LinkBursts(spark, str(tmp_path / "job"))
    job.catch_up(
        deliver(
            spark, CRAWL_LINKS, links[:-1] + sparse_links[:-40], tmp_path / "in/first"
        )
    )
    original_changed_slots = job._changed_slots
    unrelated_row_counts = []

    def changed_slots_spy(events_df, *days):
        unrelated_row_counts.append(events_df.filter("page != 'Home'").count())
        return original_changed_slots(events_df, *days)

    monkeypatch.setattr(job, "_changed_slots", changed_slots_spy)
    job.catch_up(
        deliver(
            spark, CRAWL_LINKS, links[-1:] + sparse_links[-40:], tmp_path / "in/last"
        )
    )
    assert collect_rows(job.result()) == [("Home", links[0][3], links[-1][3], 300, 9)]
    assert len(unrelated_row_counts) > 1 and not any(unrelated_row_counts[1:])


def test_batch_reads_each_day_partition_once(spark, tmp_path, monkeypatch):
    links = [
        (f"s{n % 9}", "Home", 0, odd_tables.at(1, 30 * n), date(2025, 7, 1))
        for n in range(300)
    ]
    job = LinkBursts(spark, str(tmp_path / "job"))
    job.catch_up(deliver(spark, CRAWL_LINKS, links[:-1], tmp_path / "in/first"))
    original_read, days_read = job._sightings.read, []

    def read_spy(days, before):
        days_read.extend(days)
        return original_read(days, before)

    monkeypatch.setattr(job._sightings, "read", read_spy)
    job.catch_up(deliver(spark, CRAWL_LINKS, links[-1:], tmp_path / "in/last"))
    assert collect_rows(job.result()) == [("Home", links[0][3], links[-1][3], 300, 9)]
    assert len(days_read) == len(set(days_read))


def test_bursts_span_unread_day_partitions_with_dirty_data(
    spark, tmp_path, monkeypatch
):
    def make_link(src, dst, minutes):
        return (
            src,
            dst,
            0,
            None if minutes is None else odd_tables.at(1, minutes),
            date(2025, 7, 1),
        )

    # One source sustains a four-day burst. The other sources link on its last day or arrive late for its first day.
    initial_rows = [make_link("s", "", 30 * n) for n in range(190)] + [
        make_link(f"t{n}", "", 5600) for n in range(3)
    ]
    # This burst spans midnight, and neither day has enough links to qualify on its own.
    initial_rows += [
        make_link(f"s{n}", "Night", 1440 + minutes)
        for n, minutes in enumerate((-20, -5, 5, 30))
    ]
    late_rows = [
        make_link("late", "", 100),
        make_link("late", "", 100),
        make_link("late", "", 101),
        make_link("late", "Night", 1440 + 55),
    ]
    late_rows += [make_link("s", "Other", 5000)]
    invalid_rows = [
        make_link(None, "", 100),
        make_link("s", None, 100),
        make_link("Night", "Night", 1440),
        make_link("u", "", None),
    ]
    monkeypatch.setattr("linkloom.streaming.crawl.MAX_BROADCAST_PAGES", 1)
    job = LinkBursts(spark, str(tmp_path / "job"))
    # The second batch does not read the first day, and the third leaves an unread gap within the long burst.
    for i, rows in enumerate(
        [
            initial_rows,
            late_rows[3:4] + invalid_rows,
            late_rows[:3] + late_rows[4:],
            invalid_rows,
        ]
    ):
        job.catch_up(deliver(spark, CRAWL_LINKS, rows, tmp_path / f"in/{i}"))
    at_minute = partial(odd_tables.at, 1)
    assert sorted(collect_rows(job.result())) == [
        ("", at_minute(0), at_minute(5670), 196, 5),
        ("Night", at_minute(1420), at_minute(1495), 5, 5),
    ]


def test_rank_refresh_publishes_dump_ranks_when_there_are_no_edits(
    spark, odd_dir, empty_dir, tmp_path
):
    job = RankRefresh(spark, str(tmp_path), WIKI_LINES.load(spark, odd_dir))
    ranks_df = replay_table(job, PAGE_EDITS.load(spark, empty_dir), F.col("edit_id"))
    assert_same_rows(
        collect_rows(ranks_df), collect_rows(run_sql(stages.CORPUS_RANKS_SQL, odd_dir))
    )
