"""Suggest the most likely intended title for each broken link.

The edit-distance search is exact and avoids a cross join of names and titles. Two edits leave two quarters of a
title intact, so short names use pairs of quarters as blocking keys. If a key matches too many titles, or quarters
are too short to be selective, names are instead joined on variants with up to two characters deleted (Bocek et al.
2007), which generates far more keys. Long names are joined on an intact third of the title, shifted by at most one
position.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.names import base_name
from linkloom.operators.link_graph import page_universe
from linkloom.operators.parsing import parse_corpus
from linkloom.plans.ordering import number_rows
from linkloom.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scoped,
)
from linkloom.plans.skew import HotKeys, skew_join, task_count, tiled_join

MAX_DISTANCE = 2

# Broken names up to this length have fewer deletion variants than quarter keys to look up.
TINY_NAME_LENGTH = 7
# Broken names up to this length are matched on quarter keys or deletion variants.
SHORT_NAME_LENGTH = 32

# A quarter key shared by more titles than this is hot: comparing them all costs more than using deletion variants.
HOT_KEY_TITLES = 128

# For partition sizing, a key in a task's hash table, or one stored with a name, counts as this many plain rows.
_ROWS_PER_KEY = 4


@scoped
def link_repairs(corpus: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(target, links, suggested, distance)`` per broken name, with nulls if no title is close enough.

    A broken name is a link target, stripped of its section and label, that is neither blank nor a title.
    Ties in edit distance are broken by highest rank, then by name.
    """
    names = materialize(page_universe(parse_corpus(corpus)))
    titles = names.filter((F.col("title_lines") > 0) & (F.col("page") != "")).join(
        ranks, "page", "left"
    )
    sort_key = F.struct(
        (0.0 - F.coalesce("rank", F.lit(0.0))).alias("lowness"),
        F.col("page").alias("title"),
    )
    titles, title_count = materialize_with_count(
        titles.select(F.col("page").alias("name"), sort_key.alias("merit"))
    )
    broken, broken_count = materialize_with_count(
        names.filter(F.col("title_lines") == 0)
        .groupBy(base_name(F.col("page")).alias("name"))
        .agg(F.sum("inlinks").alias("links"))
        .filter(F.col("name") != "")
        .join(titles, "name", "anti")
    )
    length = F.length("name")
    quarter_matches, hot_key_names, hot_key_titles = _match_by_quarters(
        broken.filter(length.between(TINY_NAME_LENGTH + 1, SHORT_NAME_LENGTH)).select(
            "name"
        ),
        titles.filter(
            length.between(
                TINY_NAME_LENGTH + 1 - MAX_DISTANCE, SHORT_NAME_LENGTH + MAX_DISTANCE
            )
        ),
        broken_count,
        title_count,
    )
    deletion_matches = _match_by_deletions(
        broken.filter(length <= TINY_NAME_LENGTH).select("name").union(hot_key_names),
        titles.filter(length <= TINY_NAME_LENGTH + MAX_DISTANCE).union(hot_key_titles),
    )
    thirds_matches = _match_by_thirds(
        broken.filter(length > SHORT_NAME_LENGTH),
        titles.filter(length > SHORT_NAME_LENGTH - MAX_DISTANCE),
    )
    best_matches = (
        quarter_matches.union(deletion_matches)
        .union(thirds_matches)
        .withColumn("distance", F.levenshtein("name", "merit.title", MAX_DISTANCE))
        .filter(F.col("distance") >= 0)
        .groupBy("name")
        .agg(F.min(F.struct("distance", "merit")).alias("best"))
    )
    return broken.join(best_matches, "name", "left").select(
        F.col("name").alias("target"),
        "links",
        F.col("best.merit.title").alias("suggested"),
        "best.distance",
    )


def _list_edit_patterns(
    length_deltas: Sequence[int],
) -> list[tuple[int, int, int, int]]:
    """List edit patterns as ``(first, second, growth, shift)`` tuples.

    Each holds the indexes of two edited quarters, their combined length change and the offset of the text between
    them. Each quarter's length changes by one of ``length_deltas``. Two edits in the same quarter are equivalent to
    one edit in that quarter and one in an adjacent quarter.
    """
    return sorted(
        {
            (
                first,
                second,
                first_delta + second_delta,
                first_delta if second > first + 1 else 0,
            )
            for first, second in combinations(range(4), 2)
            for first_delta, second_delta in product(length_deltas, repeat=2)
        }
    )


def _add_quarter_keys(
    names: DataFrame, edit_patterns: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Emit one row per name and edit pattern, with a ``key`` hashing the implied title length and unedited quarters."""
    fields = ("first", "second", "growth", "shift")
    pattern_array = F.array(
        *(F.struct(*map(F.lit, pattern)) for pattern in edit_patterns)
    )
    first, second, length_delta, shift = map(F.col, fields)
    title_length = F.length("name") - length_delta

    def get_offset(quarter: Column) -> Column:
        return (title_length * quarter / 4).cast("int")

    prefix = F.left("name", get_offset(first))
    suffix = F.right("name", title_length - get_offset(second + 1))
    middle = F.substr(
        "name",
        get_offset(first + 1) + 1 + shift,
        get_offset(second) - get_offset(first + 1),
    )
    key = F.xxhash64(title_length, first, second, prefix, middle, suffix)
    return names.select("*", F.inline(pattern_array).alias(*fields)).select(
        key.alias("key"), *names.columns
    )


def _match_by_quarters(
    broken: DataFrame, titles: DataFrame, broken_count: int, title_count: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``(name, merit)`` candidates that share two quarters, plus the names and titles with hot keys.

    Hot keys produce no candidates, so the caller must match those names and titles separately.
    ``broken_count`` and ``title_count`` are upper bounds on the input row counts.
    """
    index_patterns = _list_edit_patterns([0])
    probe_patterns = _list_edit_patterns([-1, 0, 1])
    index = _add_quarter_keys(titles, index_patterns)
    probes = _add_quarter_keys(broken, probe_patterns)
    hot_index_keys, hot_key_count = materialize_with_count(
        index.groupBy("key")
        .count()
        .filter(F.col("count") > HOT_KEY_TITLES)
        .select("key")
    )
    hot_key_names = broken.limit(0)
    hot_key_titles = titles.limit(0)
    if hot_key_count:
        hot_key_names = materialize(
            probes.join(hot_index_keys, "key", "semi").drop("key").distinct()
        )
        hot_key_titles = materialize(
            index.join(hot_index_keys, "key", "semi").drop("key").distinct()
        )
        index = index.join(hot_index_keys, "key", "anti")

    tasks = task_count(
        titles.sparkSession,
        _ROWS_PER_KEY
        * (len(index_patterns) * title_count + len(probe_patterns) * broken_count),
    )
    hot_keys = HotKeys(probes, "key", broken_count)
    lookup = hot_keys.replicate(index.select("key", "merit")).repartition(
        tasks, *hot_keys.join_key
    )
    candidates = (
        hot_keys.split(probes)
        .repartition(tasks, *hot_keys.join_key)
        .join(lookup.hint("merge"), hot_keys.join_key)
    )
    return candidates.select("name", "merit"), hot_key_names, hot_key_titles


def _deletions(names: DataFrame, tasks: int) -> DataFrame:
    """Return ``(key, mark, position)`` for every variant of a numbered name with up to two characters deleted.

    A variant is identified by a 96-bit fingerprint: ``key`` plus the high bits of ``mark``. The two low bytes
    of ``mark`` hold the 1-based positions of the deletions in the variant, in order, or 0 for no deletion.
    """
    variants = names.repartition(tasks, "name").withColumns(
        {"key": F.col("name"), "place": F.lit(1), "gaps": F.lit(0)}
    )
    gaps = F.col("gaps")
    for _ in range(MAX_DISTANCE):
        # The position past the end of the string means no deletion.
        variants = variants.withColumn(
            "place", F.explode(F.sequence("place", F.length("key") + 1))
        )
        gap = F.col("place") % (F.length("key") + 1)
        variants = variants.withColumns(
            {"key": F.overlay("key", F.lit(""), "place", 1), "gaps": gaps * 256 + gap}
        )
    signature = F.shiftleft(F.hash("key").cast("long"), 16) + gaps
    return variants.select(
        F.xxhash64("key").alias("key"), signature.alias("mark"), "position"
    )


def _count_edits(left_col: str, right_col: str) -> Column:
    """Count the edits between two names that share a deletion variant.

    A deletion from both names at the same position counts as a single edit.
    """
    (a, b), (c, d) = (
        [F.shiftright(name, bits).bitwiseAND(255) for bits in (8, 0)]
        for name in (left_col, right_col)
    )
    has_shared_gap = (a > 0) & ((a == c) | (a == d)) | (b > 0) & ((b == c) | (b == d))
    shared_gap_count = (
        F.when((b > 0) & (a == c) & (b == d), 2).when(has_shared_gap, 1).otherwise(0)
    )
    return sum((gap > 0).cast("int") for gap in (a, b, c, d)) - shared_gap_count


def _match_by_deletions(broken: DataFrame, titles: DataFrame) -> DataFrame:
    """Return ``(name, merit)`` for each name's best title, matched on deletion variants.

    Each name has many variants, so variant rows carry a numeric id instead of the name.
    """

    def deduplicate_index(index: DataFrame) -> DataFrame:
        """Keep the top-ranked title among those that differ only at the deleted positions."""
        return index.groupBy("key", "mark").agg(F.min("position").alias("position"))

    estimated_keys = F.coalesce(F.sum((F.length("name") + 1) ** 2 / 2), F.lit(0.0))
    titles, title_metrics = materialize_with_metrics(
        number_rows(titles, ["merit"]), keys=estimated_keys, count=F.count("*")
    )
    broken, broken_metrics = materialize_with_metrics(
        broken.withColumn("position", F.monotonically_increasing_id()),
        keys=estimated_keys,
    )
    tasks = task_count(
        titles.sparkSession,
        _ROWS_PER_KEY * int(title_metrics["keys"] + broken_metrics["keys"]),
    )
    index, probes = _deletions(titles, tasks), _deletions(broken, tasks).toDF(
        "key", "probe_mark", "probe"
    )

    hot_candidates = None
    if hot_keys := HotKeys(index.union(probes), "key"):
        (hot_index, index), (hot_probes, probes) = hot_keys.separate(
            index
        ), hot_keys.separate(probes)
        hot_candidates = tiled_join(
            materialize(hot_probes), materialize(deduplicate_index(hot_index)), "key"
        )
    lookup = deduplicate_index(index.repartition(tasks, "key")).hint("shuffle_hash")
    candidates = probes.repartition(tasks, "key").join(lookup, "key")
    if hot_candidates is not None:
        candidates = candidates.unionByName(hot_candidates)

    edits = _count_edits("mark", "probe_mark")
    stride = title_metrics["count"] + 1
    best_matches = materialize(
        candidates.filter(
            (F.shiftright("mark", 16) == F.shiftright("probe_mark", 16))
            & (edits <= MAX_DISTANCE)
        )
        .groupBy("probe")
        .agg(
            (F.min(edits.cast("long") * stride + F.col("position")) % stride).alias(
                "position"
            )
        )
    )
    matched_titles = skew_join(
        best_matches, titles.select("position", "merit"), "position"
    )
    return (
        broken.withColumnRenamed("position", "probe")
        .join(matched_titles, "probe")
        .select("name", "merit")
    )


def _match_by_thirds(broken: DataFrame, titles: DataFrame) -> DataFrame:
    """Return ``(name, merit)`` candidates that share a title's first, middle or last third."""

    def explode_thirds(title_length: Column, shifts: list[int]) -> Column:
        width = F.floor(title_length / 3).cast("int")
        middle_segments = [
            F.substr("name", width + 1 + shift, width) for shift in shifts
        ]
        return F.explode(
            F.array(F.left("name", width), *middle_segments, F.right("name", width))
        )

    def add_join_keys(
        names: DataFrame, length_deltas: list[int], shifts: list[int]
    ) -> DataFrame:
        with_lengths = names.withColumn(
            "size",
            F.explode(F.array(*(F.length("name") + delta for delta in length_deltas))),
        )
        return with_lengths.withColumn(
            "third", explode_thirds(F.col("size"), shifts)
        ).withColumn("key", F.xxhash64("size", "third"))

    index = add_join_keys(titles, [0], [0]).select("key", "merit")
    probes = add_join_keys(
        broken, list(range(-MAX_DISTANCE, MAX_DISTANCE + 1)), [-1, 0, 1]
    ).select("key", "name")
    return tiled_join(probes, index, "key").select("name", "merit")
