"""Streaming jobs that process page edits, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.markup import drop_blank_targets
from linkloom.functions.times import utc_date
from linkloom.operators.edits import apply_latest_edits, get_latest_edits, parse_edits
from linkloom.operators.parsing import parse_corpus
from linkloom.operators.ranking import rank_parsed
from linkloom.plans.ordering import number_within_groups
from linkloom.plans.scratch import materialize, materialize_with_count
from linkloom.plans.skew import number_duplicates, skew_join
from linkloom.sources import filesystem
from linkloom.sources.rankings import RANKS_SCHEMA
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.job import StreamJob
from linkloom.streaming.logs import PartitionedLog, get_affected_partitions
from linkloom.streaming.upserts import UpsertTable

PAGE_BUCKETS = 32

_PARSED_SCHEMA = "page STRING, targets ARRAY<STRING>, copy_no BIGINT"
_LAST_EDIT_SCHEMA = (
    "page STRING, edit_id BIGINT, edited_at TIMESTAMP, is_delete BOOLEAN"
)


def _distinct_targets(column: str) -> Column:
    return F.array_distinct(drop_blank_targets(F.col(column)))


def _load_or_parse_dump(corpus: DataFrame, folder: str) -> DataFrame:
    """Return the parsed dump, cached in the job's folder so later batches and restarts do not reparse it."""
    dump_table = VersionedTable(corpus.sparkSession, f"{folder}/dump", _PARSED_SCHEMA)
    if dump_table.latest() is None:
        dump_table.publish(number_duplicates(parse_corpus(corpus)))
    return dump_table.read()


class LatestPages(StreamJob):
    """Maintains ``(page, edit_id, edited_at, is_delete, outlinks)`` for each edited page's latest edit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{_LAST_EDIT_SCHEMA}, outlinks ARRAY<STRING>"
        self._pages = UpsertTable(spark, f"{folder}/pages", schema, key=["page"])

    def transform(self, feed: DataFrame) -> DataFrame:
        outlinks = F.sort_array(drop_blank_targets(F.col("targets")))
        return get_latest_edits(feed).withColumn("outlinks", outlinks).drop("targets")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._pages.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self._pages.read()


class RankRefresh(StreamJob):
    """Applies all edits so far to a dump and publishes a new version of its ranking after each batch.

    Every batch recomputes ranks for the whole graph, so choose a long enough trigger interval.
    """

    def __init__(self, spark: SparkSession, folder: str, corpus: DataFrame) -> None:
        super().__init__(spark, folder)
        self._corpus = corpus
        schema = f"{_LAST_EDIT_SCHEMA}, targets ARRAY<STRING>"
        self._edited = UpsertTable(spark, f"{folder}/edited", schema, key=["page"])
        self._rankings = VersionedTable(spark, f"{folder}/rankings", RANKS_SCHEMA)

    def transform(self, feed: DataFrame) -> DataFrame:
        return get_latest_edits(feed)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._edited.merge(batch, batch_id)
        dump = _load_or_parse_dump(self._corpus, self.folder)
        ranks = rank_parsed(apply_latest_edits(dump, materialize(self._edited.read())))
        self._rankings.publish(ranks, batch_id)
        # Retain the previous ranking for in-flight readers.
        self._rankings.retire(before=batch_id - 1)

    def result(self) -> DataFrame:
        return self._rankings.read()


class EditAlerts(StreamJob):
    """Appends an alert for each edit that deletes a highly ranked page or removes most of its links."""

    _SCHEMA = (
        "edit_id BIGINT, page STRING, rank DOUBLE, old_targets BIGINT, new_targets BIGINT, "
        "reason STRING"
    )

    def __init__(
        self, spark: SparkSession, folder: str, graph: DataFrame, min_rank: float = 0.3
    ) -> None:
        super().__init__(spark, folder)
        old_target_count = F.size(_distinct_targets("outlinks")).cast("long")
        self._watched = graph.filter(F.col("rank") >= min_rank).select(
            "page", "rank", old_target_count.alias("old_targets")
        )
        self._alerts = PartitionedLog(spark, f"{folder}/alerts", self._SCHEMA)

    def transform(self, feed: DataFrame) -> DataFrame:
        new_target_count = F.size(_distinct_targets("targets")).cast("long")
        # Duplicate edits share a timestamp, so alerts only need deduplicating within a day partition.
        day = F.unix_date(utc_date(F.col("edited_at"))).alias("part")
        return parse_edits(feed).select(
            "edit_id", "page", "is_delete", new_target_count.alias("new_targets"), day
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        lost_most_links = 2 * F.col("new_targets") < F.col("old_targets")
        reason = F.when(F.col("is_delete"), "deleted").when(
            lost_most_links, "links_lost"
        )
        alerts = materialize(
            skew_join(self.detach(batch.distinct()), self._watched, "page")
            .select(
                "edit_id",
                "page",
                "rank",
                "old_targets",
                "new_targets",
                reason.alias("reason"),
                "part",
            )
            .dropna(subset="reason")
        )
        existing_alerts = self._alerts.read(
            get_affected_partitions(alerts), before=batch_id
        )
        self._alerts.append(alerts.join(existing_alerts, "edit_id", "anti"), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


class LinkChanges(StreamJob):
    """Maintains ``(edit_id, dst, page, edited_at, change)`` for each link that an edit adds or removes.

    Each edit is diffed against the page's previous edit, or against the dump if there is none. A batch
    computes diffs for its own edits and recomputes them for any stored edit that directly follows one.

    Edits and the dump are hash-partitioned by page, and a batch reads only the buckets of its own pages.
    Set ``num_buckets`` to several times the number of pages per batch. It cannot change after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        corpus: DataFrame,
        num_buckets: int = PAGE_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        logs_path = f"{folder}/buckets-{num_buckets}"
        if filesystem.glob(spark, f"{folder}/buckets-*") and not filesystem.exists(
            spark, logs_path
        ):
            raise ValueError(
                f"the job in {folder} was not begun with {num_buckets} buckets"
            )
        self._corpus = corpus
        self._bucket = F.pmod(F.xxhash64("page"), F.lit(num_buckets)).alias("part")
        self._dump = PartitionedLog(spark, f"{logs_path}/dump", _PARSED_SCHEMA)
        self._history = PartitionedLog(
            spark,
            f"{logs_path}/history",
            "edit_id BIGINT, page STRING, edited_at TIMESTAMP, targets ARRAY<STRING>",
        )
        self._changes = UpsertTable(
            spark,
            f"{folder}/link_changes",
            "edit_id BIGINT, dst STRING, page STRING, edited_at TIMESTAMP, change STRING",
            key=["edit_id"],
            large_keys=True,
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        targets = _distinct_targets("targets").alias("targets")
        return parse_edits(feed).select(
            "edit_id", "page", "edited_at", targets, self._bucket
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        incoming_edits = self.detach(batch.dropDuplicates(["edit_id"]))
        if batch_id == 0:
            self._dump.append(
                number_duplicates(parse_corpus(self._corpus)).select("*", self._bucket),
                batch_id,
            )
        buckets = get_affected_partitions(incoming_edits)
        existing_edits = self._history.read(buckets, before=batch_id)
        self._history.append(
            incoming_edits.join(existing_edits, "edit_id", "anti"), batch_id
        )
        history = self._history.read(buckets, before=batch_id + 1)

        affected_edits = materialize(self._edits_to_compare(history, incoming_edits))
        # Write a tombstone for every affected edit, so stale rows are removed even if its diff is now empty.
        tombstones = affected_edits.select("edit_id", F.lit(True).alias("deleted"))
        changes = self._differences(affected_edits, history, self._dump.read(buckets))
        self._changes.merge(
            changes.unionByName(tombstones, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        return self._changes.read()

    @staticmethod
    def _edits_to_compare(history: DataFrame, incoming_edits: DataFrame) -> DataFrame:
        """Return the incoming edits and their direct successors, each with the ``previous`` edit's ID."""
        affected_pages = incoming_edits.select("page").distinct()
        edits, edit_count = materialize_with_count(
            skew_join(history.drop("targets"), affected_pages, "page", "semi").join(
                incoming_edits.select("edit_id", F.lit(True).alias("arrived")),
                "edit_id",
                "left",
            )
        )
        numbered_edits = number_within_groups(
            edits, "page", ["edited_at", "edit_id"], edit_count
        )
        predecessors = numbered_edits.select(
            "page",
            (F.col("position") + 1).alias("position"),
            F.col("edit_id").alias("previous"),
            F.col("arrived").alias("previous_arrived"),
        )
        return (
            numbered_edits.join(predecessors, ["page", "position"], "left")
            .filter(F.col("arrived") | F.col("previous_arrived"))
            .select("edit_id", "page", "edited_at", "previous")
        )

    @staticmethod
    def _differences(
        affected_edits: DataFrame, history: DataFrame, dump: DataFrame
    ) -> DataFrame:
        """Return the link targets added or removed by each affected edit."""
        edit_cols = ["edit_id", "page", "edited_at"]

        def explode_targets(df: DataFrame, after: bool) -> DataFrame:
            targets = F.explode(drop_blank_targets(F.col("targets")))
            return df.select(
                *edit_cols, targets.alias("dst"), F.lit(after).alias("after")
            )

        versions = history.select("edit_id", "targets")
        first_edits = affected_edits.filter(F.col("previous").isNull())
        change_type = F.when(F.bool_and("after"), "added").when(
            ~F.bool_or("after"), "removed"
        )
        return (
            explode_targets(affected_edits.join(versions, "edit_id"), after=True)
            .union(
                explode_targets(
                    affected_edits.join(
                        versions.toDF("previous", "targets"), "previous"
                    ),
                    after=False,
                )
            )
            .union(explode_targets(skew_join(dump, first_edits, "page"), after=False))
            .groupBy(*edit_cols, "dst")
            .agg(change_type.alias("change"))
            .dropna(subset="change")
        )
