"""Streaming jobs that process link events from a running crawl."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.functions.times import time_bucket, utc_date
from linkloom.operators.degrees import explode_endpoints
from linkloom.plans.ordering import top_per_group
from linkloom.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from linkloom.plans.skew import skew_join
from linkloom.streaming.job import StreamJob
from linkloom.streaming.logs import PartitionedLog, get_affected_partitions
from linkloom.streaming.upserts import UpsertTable

_DAY_SECONDS = 24 * 60 * 60

# Broadcast up to this many page names when filtering stored links, to avoid a shuffle and hot-key detection.
MAX_BROADCAST_PAGES = 10_000


def _filter_timestamped_links(feed: DataFrame) -> DataFrame:
    """Keep links that have a timestamp and two distinct, non-null endpoints."""
    return feed.filter((F.col("src") != F.col("dst")) & F.col("seen_at").isNotNull())


class CrawlFrontier(StreamJob):
    """Maintains ``(page, inlinks, first_seen)`` for link targets that have not been fetched yet."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "page STRING, inlinks BIGINT, first_seen TIMESTAMP"
        self._frontier = UpsertTable(spark, f"{folder}/frontier", schema, key=["page"])

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            explode_endpoints(feed.dropna(subset="src"))
            .dropna(subset="page")
            .groupBy("page")
            .agg(
                F.count_if(~F.col("outgoing")).alias("inlinks"),
                F.min("seen_at").alias("first_seen"),
                F.bool_or("outgoing").alias("deleted"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._frontier.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self._frontier.read()


class TrendingTargets(StreamJob):
    """Maintains ``(seen_on, position, page, referrers)``: the top pages by distinct referrers per UTC day.

    Each batch recomputes counts only for the (day, page) pairs it contains. Counts never decrease,
    so the only candidates for a day are those pages and its previous top pages.
    """

    def __init__(self, spark: SparkSession, folder: str, count: int = 10) -> None:
        super().__init__(spark, folder)
        self._count = count
        self._sightings = PartitionedLog(
            spark, f"{folder}/sightings", "seen_on DATE, page STRING, src STRING"
        )
        schema = "seen_on DATE, position INT, page STRING, referrers BIGINT"
        self._leaders = UpsertTable(
            spark, f"{folder}/trending", schema, key=["seen_on"]
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        seen_on = utc_date(F.col("seen_at")).alias("seen_on")
        return _filter_timestamped_links(feed).select(
            seen_on, F.col("dst").alias("page"), "src"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        incoming_links = self.detach(
            batch.distinct().withColumn("part", F.unix_date("seen_on"))
        )
        self._sightings.append(incoming_links, batch_id)
        key_cols = ["seen_on", "page"]
        days = get_affected_partitions(incoming_links)
        batch_keys = incoming_links.select(key_cols).distinct()
        links = self._sightings.read(days, before=batch_id + 1)
        previous_top_pages = self._leaders.read(before=batch_id).filter(
            F.unix_date("seen_on").isin(days)
        )
        candidates = (
            skew_join(links, batch_keys, key_cols, "semi")
            .groupBy(key_cols)
            .agg(F.count_distinct("src").alias("referrers"))
            .unionByName(previous_top_pages.drop("position"))
            .groupBy(key_cols)
            .agg(F.max("referrers").alias("referrers"))
        )
        order_by = [F.desc("referrers"), "page"]
        self._leaders.merge(
            top_per_group(candidates, "seen_on", order_by, self._count), batch_id
        )

    def result(self) -> DataFrame:
        return self._leaders.read()


class LinkBursts(StreamJob):
    """Sessionizes each page's inlinks into bursts of ``(page, first_seen, last_seen, links, referrers)``.

    A burst ends at a gap longer than ``gap_minutes`` and is reported once it has ``min_referrers``
    distinct sources. Each batch recomputes the bursts it affects, reading stored links only for
    the days those bursts span, so a late link can extend or merge any earlier bursts.
    Each day partition is read once, and sources are counted once, after all bursts are resolved.

    Links are bucketed into time slots as long as the gap. A page's links within a slot all belong to one
    burst, so sessionization runs on slots: at most one row per page and interval, even for hot pages.
    """

    _SPAN = "page STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, links BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 30,
        min_referrers: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self._gap_seconds = 60 * gap_minutes
        self._min_referrers = min_referrers
        self._sightings = PartitionedLog(
            spark, f"{folder}/sightings", f"{self._SPAN}, slot BIGINT, src STRING"
        )
        self._bursts = UpsertTable(
            spark,
            f"{folder}/bursts",
            f"{self._SPAN}, referrers BIGINT",
            key=["page", "first_seen"],
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return _filter_timestamped_links(feed).select(
            F.col("dst").alias("page"),
            time_bucket(F.col("seen_at"), self._gap_seconds).alias("slot"),
            "src",
            F.col("seen_at").alias("first_seen"),
            F.col("seen_at").alias("last_seen"),
            F.lit(1).alias("links"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        incoming_links, days = self._arrivals(batch)
        self._sightings.append(
            incoming_links.withColumn("part", self._day_of(F.col("slot"))), batch_id
        )
        stored_links = self._stored_links(incoming_links, days, batch_id)
        links = incoming_links.withColumn("is_new", F.lit(True)).unionByName(
            stored_links, allowMissingColumns=True
        )

        # Slots dropped by _changed_slots have fewer than min_referrers links, so that is a safe initial bound.
        candidates, day_radius, resolved_slots, max_slot_links = (
            links,
            1,
            [],
            self._min_referrers,
        )
        while True:
            slots, metrics = materialize_with_metrics(
                self._changed_slots(candidates, days), links=F.max("links")
            )
            max_slot_links = max(max_slot_links, metrics["links"] or 0)
            resolved_slots.append(slots.filter("is_changed AND NOT is_open"))
            open_slots = slots.filter("is_changed AND is_open")
            if not (unread_days := self._days_around(open_slots) - days):
                break
            # Reprocess only the open bursts, together with links from days that have not been read yet.
            next_days = {
                day + offset
                for day in unread_days
                for offset in range(1 - day_radius, day_radius)
            } - days
            stored_links = self._stored_links(open_slots, next_days, batch_id)
            links = links.unionByName(stored_links)
            candidates = slots.filter("is_open").unionByName(
                stored_links, allowMissingColumns=True
            )
            days, day_radius = days | next_days, 8 * day_radius

        reported_slots = self._reported_slots(
            links, reduce(DataFrame.unionByName, resolved_slots), max_slot_links
        )
        bursts = (
            reported_slots.groupBy("page", "burst", "referrers")
            .agg(*_span_aggregates())
            .drop("burst")
        )
        # Delete superseded bursts. Each one started at the first stored link of one of these slots.
        tombstones = reported_slots.filter(
            F.col("stored_since") > F.col("burst")
        ).select(
            "page",
            F.col("stored_since").alias("first_seen"),
            F.lit(True).alias("deleted"),
        )
        self._bursts.merge(
            bursts.unionByName(tombstones, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        return self._bursts.read()

    def _day_of(self, slot: Column) -> Column:
        return F.floor(slot * self._gap_seconds / _DAY_SECONDS)

    def _nearby_days(self) -> list[Column]:
        """Return the day partitions of the previous, current and next slot."""
        return [self._day_of(F.col("slot") + offset) for offset in (-1, 0, 1)]

    def _days_around(self, slots: DataFrame) -> set[int]:
        """Collect the day partitions of the given slots and their adjacent slots."""
        return get_affected_partitions(
            slots.select(F.explode(F.array(*self._nearby_days())).alias("part"))
        )

    def _is_at_edge(self, days: set[int]) -> Column:
        """Return whether the previous or next slot falls outside ``days``."""
        previous_slot_day, _, next_slot_day = self._nearby_days()
        return ~(
            previous_slot_day.isin(sorted(days)) & next_slot_day.isin(sorted(days))
        )

    def _arrivals(self, batch: DataFrame) -> tuple[DataFrame, set[int]]:
        """Aggregate a batch by page, slot and source, collecting nearby day partitions in the same pass."""
        observation = Observation()
        days = F.concat(*map(F.collect_set, self._nearby_days()))
        spans = batch.groupBy("page", "slot", "src").agg(*_span_aggregates())
        return self.detach(spans.observe(observation, days.alias("days"))), set(
            observation.get["days"]
        )

    def _stored_links(
        self, slots: DataFrame, days: set[int], batch_id: int
    ) -> DataFrame:
        """Read links from earlier batches for the given days, filtered to the pages in ``slots``."""
        stored_links = self._sightings.read(days, before=batch_id)
        if stored_links.inputFiles():
            pages, page_count = materialize_with_count(slots.select("page").distinct())
            if page_count <= MAX_BROADCAST_PAGES:
                stored_links = materialize(
                    stored_links.join(F.broadcast(pages), "page", "semi")
                )
            else:
                stored_links = materialize(
                    skew_join(stored_links, pages, "page", "semi")
                )
        return stored_links.withColumns(
            {"is_new": F.lit(False), "stored_since": F.col("first_seen")}
        )

    def _reported_slots(
        self, links: DataFrame, slots: DataFrame, max_slot_links: int
    ) -> DataFrame:
        """Return the slots of bursts that meet ``min_referrers``, with each burst's ``referrers`` count."""
        bursts = materialize(slots.select("page", "slot", "burst"))
        referrer_counts = (
            skew_join(
                links.select("page", "slot", "src"),
                bursts,
                ["page", "slot"],
                key_rows=max_slot_links,
            )
            .groupBy("page", "burst")
            .agg(F.count_distinct("src").alias("referrers"))
            .filter(F.col("referrers") >= self._min_referrers)
        )
        spans = slots.select(
            "page", "burst", "first_seen", "last_seen", "links", "stored_since"
        )
        return materialize(spans.join(referrer_counts, ["page", "burst"]))

    def _changed_slots(self, links: DataFrame, days: set[int]) -> DataFrame:
        """Sessionize links and return the slots of bursts that are open or have at least ``min_referrers`` links.

        ``burst`` is the start time, ``is_changed`` flags bursts with new links, and ``is_open`` those that may
        extend beyond ``days``. Unchanged open bursts are kept because they may still merge with a changed one.
        """
        slots = links.groupBy("page", "slot").agg(
            *_span_aggregates(),
            F.min("stored_since").alias("stored_since"),
            F.bool_or("is_new").alias("is_new"),
        )
        page_window = Window.partitionBy("page").orderBy("slot")
        burst_window = Window.partitionBy("page", "burst")
        gap_micros = F.unix_micros("first_seen") - F.unix_micros(
            F.lag("last_seen").over(page_window)
        )
        burst_start = F.when(
            gap_micros <= self._gap_seconds * 1_000_000, None
        ).otherwise(F.col("first_seen"))
        flags = {
            "is_changed": F.bool_or("is_new").over(burst_window),
            "is_open": F.bool_or(self._is_at_edge(days)).over(burst_window),
            "is_large": F.sum("links").over(burst_window) >= self._min_referrers,
        }
        return (
            slots.withColumn("opening", burst_start)
            .withColumn("burst", F.max("opening").over(page_window))
            .withColumns(flags)
            .filter("is_open OR is_large")
            .drop("opening", "is_large")
        )


def _span_aggregates() -> list[Column]:
    """Return aggregate expressions that merge time spans and sum their link counts."""
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("links").alias("links"),
    ]
