"""Exact similarity joins for pages that share referrers or targets.

Both joins use prefix filtering (Bayardo et al. 2007): under a global element ordering, two sets
with enough overlap must share an element in their prefixes. The most frequent elements sort
last, so hubs and home pages count toward the overlap but don't generate candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.arcs import Arcs
from linkloom.operators.degrees import basic_degrees
from linkloom.operators.indexing import IndexedGraph, index_graph
from linkloom.plans.ordering import number_within_groups, top_per_group
from linkloom.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scoped,
)
from linkloom.plans.skew import HotKeys, skew_join, slice_size, task_count, tiled_join

# A referrer with more targets than this is a hub, excluded from candidate generation where possible.
HUB_TARGETS = 128

# Maximum in-degree for enumerating a page's referrer subsets (8 referrers give 56 subsets of size 3).
FEW_REFERRERS = 8


def _resolve_pair_names(
    graph: IndexedGraph, pairs: DataFrame, *value_cols: str
) -> DataFrame:
    """Resolve ``(src, dst)`` ids to ``page_a`` and ``page_b``, ordering each pair by name."""
    named_pairs = Arcs.stored(pairs.select("src", "dst", *value_cols)).join_both_ends(
        graph.names
    )
    page_a = F.least("src_page", "dst_page")
    page_b = F.greatest("src_page", "dst_page")
    return named_pairs.select(
        page_a.alias("page_a"), page_b.alias("page_b"), *value_cols
    )


@scoped
def cocited_pages(
    edges: DataFrame,
    min_shared: int = 3,
    hub_targets: int = HUB_TARGETS,
    few_referrers: int = FEW_REFERRERS,
) -> DataFrame:
    """Return ``(page_a, page_b, shared, jaccard)`` for pages with at least ``min_shared`` common referrers.

    Pairs of low in-degree pages are joined on referrer subsets of size ``min_shared``, which yields no
    false positives. All other pairs are joined on single referrers, with each page deferring its
    ``min_shared - 1`` largest hubs. A qualifying pair still matches on a referrer that neither page
    defers, and the deferred hubs are counted by a later lookup.
    """
    graph = index_graph(edges)
    links = graph.links.rows
    rows_per_slice = slice_size(edges.sparkSession)
    is_hub = F.col("out_degree") > hub_targets
    target_pairs = F.col("out_degree") ** 2
    degrees, metrics = materialize_with_metrics(
        basic_degrees(links).withColumnRenamed("page", "id"),
        most_targets=F.max("out_degree"),
        most_referrers=F.max("in_degree"),
        work=F.sum(
            F.when(
                target_pairs <= rows_per_slice, target_pairs + 2 * F.col("out_degree")
            )
        ),
    )
    max_out_degree, max_in_degree, join_cost = (
        int(metrics[name] or 0) for name in ("most_targets", "most_referrers", "work")
    )
    # Derive hot keys from the degrees to avoid another scan of the links.
    hot_targets = HotKeys.from_counts(
        degrees.withColumnRenamed("id", "dst"), "dst", F.col("in_degree"), max_in_degree
    )
    high_degree_sources = materialize(
        degrees.filter(is_hub | (target_pairs > rows_per_slice)).select(
            "id", "out_degree"
        )
    )
    hot_sources = HotKeys.from_counts(
        high_degree_sources.withColumnRenamed("id", "src"),
        "src",
        target_pairs,
        max_out_degree**2,
    )
    high_degree_links = materialize(
        Arcs(links, graph.links.count, max_out_degree).join("src", high_degree_sources)
    )
    hub_links = high_degree_links.filter(is_hub)
    # The "cut" column is the page's prefix boundary: the sort key of its first deferred referrer.
    deferred_hubs = (
        top_per_group(
            hub_links, "dst", [F.desc("out_degree"), F.desc("src")], min_shared - 1
        )
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.collect_list("src").alias("held"),
            F.min(F.struct("out_degree", "src")).alias("cut"),
        )
    )
    pages = materialize(
        degrees.filter(F.col("in_degree") >= min_shared)
        .join(deferred_hubs, "id", "left")
        .select("id", "in_degree", "cut", F.coalesce("held", F.array()).alias("held"))
        .withColumn("has_few", F.col("in_degree") <= few_referrers)
    )
    targets = pages.withColumnRenamed("id", "dst")

    def select_prefix_links(input_links: DataFrame) -> DataFrame:
        prefix_links = hot_targets.join(input_links, targets).filter(
            ~F.array_contains("held", F.col("src"))
        )
        return prefix_links.select(
            "src", "dst", F.size("held").alias("spare"), "has_few"
        )

    # Use a tiled join for referrers whose pairs exceed one slice. Every other referrer is joined within one task.
    num_partitions = task_count(edges.sparkSession, join_cost)
    if hot_sources:
        matches = _self_join_copartitioned(
            select_prefix_links(hot_sources.separate(links)[1]), num_partitions
        )
        matches = matches.unionByName(
            _self_join_tiled(
                select_prefix_links(hot_sources.separate(high_degree_links)[0])
            )
        )
    else:
        matches = _self_join_copartitioned(select_prefix_links(links), num_partitions)
    pairs = (
        _add_deferred_hub_counts(
            _find_cocitation_candidates(matches, min_shared), pages, hub_links
        )
        .unionByName(
            _pair_by_subsets(
                hot_targets.join(links, targets.filter("has_few"), "semi"), min_shared
            )
        )
        .filter(F.col("shared") >= min_shared)
        .withColumn("jaccard", F.col("shared") / (F.col("together") - F.col("shared")))
    )
    return _resolve_pair_names(graph, pairs, "shared", "jaccard")


def _pair_by_subsets(links: DataFrame, min_shared: int) -> DataFrame:
    """Return ``(src, dst, together, shared)`` for target pairs with at least ``min_shared`` common sources."""
    referrers = F.col("referrers")
    subset = F.col("subset")

    def explode_subsets(pages: DataFrame) -> DataFrame:
        subsets = pages.withColumn("subset", F.array().cast("array<long>"))
        for _ in range(min_shared):
            remaining = F.filter(
                referrers,
                lambda referrer: F.forall(subset, lambda member: member < referrer),
            )
            subsets = subsets.withColumn("next", F.explode(remaining))
            subsets = subsets.withColumn(
                "subset", F.array_append(subset, F.col("next"))
            )
        return subsets

    pages = materialize(
        links.groupBy("dst").agg(F.sort_array(F.collect_list("src")).alias("referrers"))
    )
    # Nearly all subsets are unique to one page. Prune those by hash before shuffling full subsets.
    hashes = explode_subsets(pages).select(F.xxhash64(subset).alias("hash"), "dst")
    # The n pages sharing a subset go to one task, which is cheap compared with the n^2/2 result rows they produce.
    duplicate_hashes = hashes.withColumn(
        "holders", F.count("*").over(Window.partitionBy("hash"))
    ).filter(F.col("holders") > 1)
    candidate_hashes = duplicate_hashes.groupBy("dst").agg(
        F.collect_set("hash").alias("hashes")
    )
    shared_subsets = explode_subsets(pages.join(candidate_hashes, "dst")).filter(
        F.array_contains("hashes", F.xxhash64(subset))
    )
    subset_index = materialize(shared_subsets.select("subset", "dst", "referrers"))
    left, right = (
        subset_index.toDF("subset", side, f"{side}_referrers")
        for side in ("src", "dst")
    )
    common_referrers = F.array_intersect("src_referrers", "dst_referrers")
    size_sum = F.size("src_referrers") + F.size("dst_referrers")
    # A pair matches on every subset of its common referrers. Deduplicate by keeping only the first.
    return (
        tiled_join(left, right, "subset")
        .filter(
            (F.col("src") < F.col("dst"))
            & (F.slice(common_referrers, 1, min_shared) == subset)
        )
        .select(
            "src",
            "dst",
            size_sum.alias("together"),
            F.size(common_referrers).alias("shared"),
        )
    )


def _split_self_join_sides(prefix_links: DataFrame) -> list[DataFrame]:
    return [
        prefix_links.toDF("referrer", side, f"{side}_spare", f"{side}_has_few")
        for side in ("src", "dst")
    ]


def _self_join_copartitioned(prefix_links: DataFrame, num_partitions: int) -> DataFrame:
    """Self-join on referrer, excluding pairs of two low in-degree pages. Both sides share one scan and shuffle."""
    left, right = _split_self_join_sides(
        prefix_links.repartition(num_partitions, "src")
    )
    matches = left.join(right.hint("shuffle_hash"), "referrer")
    return matches.filter(
        (F.col("src") < F.col("dst")) & ~(F.col("src_has_few") & F.col("dst_has_few"))
    )


def _self_join_tiled(prefix_links: DataFrame) -> DataFrame:
    """Self-join on skewed referrers using tiles. Pairs of two low in-degree pages are never generated."""
    left, right = _split_self_join_sides(materialize(prefix_links))
    matches = tiled_join(left.filter("NOT src_has_few"), right, "referrer")
    return matches.filter((F.col("src") < F.col("dst")) | F.col("dst_has_few"))


def _find_cocitation_candidates(matches: DataFrame, min_shared: int) -> Arcs:
    """Count ``shared`` prefix referrers per pair, keeping pairs that could reach ``min_shared`` with deferred hubs."""
    return Arcs.stored(
        matches.groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(
            F.count("*").alias("shared"),
            F.max(F.least("src_spare", "dst_spare")).alias("spare"),
        )
        .filter(F.col("shared") + F.col("spare") >= min_shared)
    )


def _add_deferred_hub_counts(
    candidates: Arcs, pages: DataFrame, hub_links: DataFrame
) -> DataFrame:
    """Add common deferred hubs to ``shared``. Only those of the page with the lower ``cut`` need checking."""
    src_cut_first = F.col("src_cut") <= F.col("dst_cut")
    dst_cut_first = F.col("src_cut") > F.col("dst_cut")
    deferred_hubs = F.when(src_cut_first, F.col("src_held")).when(
        dst_cut_first, F.col("dst_held")
    )
    lookups, lookup_count = materialize_with_count(
        candidates.join_both_ends(pages).select(
            "src",
            "dst",
            "shared",
            (F.col("src_in_degree") + F.col("dst_in_degree")).alias("together"),
            F.when(src_cut_first, F.col("dst"))
            .otherwise(F.col("src"))
            .alias("partner"),
            F.explode_outer(deferred_hubs).alias("hub"),
        )
    )
    hub_citations = hub_links.select(
        F.col("src").alias("hub"),
        F.col("dst").alias("partner"),
        F.lit(True).alias("cited"),
    )
    return (
        skew_join(lookups, hub_citations, ["hub", "partner"], "left", lookup_count)
        .groupBy("src", "dst", "together")
        .agg((F.max("shared") + F.count("cited")).alias("shared"))
    )


@scoped
def mirror_pages(
    edges: DataFrame, threshold: float = 0.8, min_targets: int = 5
) -> DataFrame:
    """Return ``(page_a, page_b, jaccard)`` for all pages whose target sets meet the Jaccard ``threshold``.

    Pages with identical target sets are deduplicated by a 128-bit fingerprint before the similarity
    join, and expanded back into individual pairs only in the result.
    """
    graph = index_graph(edges)
    fingerprint = [
        F.bit_xor(F.xxhash64("dst", F.lit(seed))).alias(f"hash_{seed}")
        for seed in (0, 1)
    ]
    target_sets = materialize(
        graph.edges.rows.groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("size"), *fingerprint)
        .filter(F.col("size") >= min_targets)
    )
    dedup_keys = ["size", "hash_0", "hash_1"]
    canonical_sets = materialize(
        target_sets.groupBy(*dedup_keys).agg(F.min("id").alias("original"))
    )
    canonical_id_map = materialize(
        skew_join(
            target_sets, canonical_sets, dedup_keys, key_rows=graph.page_count
        ).select("original", "id")
    )
    members = graph.edges.join(
        "src", canonical_sets.withColumnRenamed("original", "id")
    ).select(F.col("src").alias("id"), "size", F.col("dst").alias("element"))

    self_pairs = canonical_sets.select(
        "original", F.col("original").alias("other"), F.lit(1.0).alias("jaccard")
    )
    similar_pairs = similar_sets(members, threshold).toDF(
        "original", "other", "jaccard"
    )
    src_expanded = materialize(
        tiled_join(
            canonical_id_map.toDF("original", "src"),
            similar_pairs.unionByName(self_pairs),
            "original",
        )
    )
    pairs = tiled_join(
        src_expanded, canonical_id_map.toDF("other", "dst"), "other"
    ).filter((F.col("original") != F.col("other")) | (F.col("src") < F.col("dst")))
    return _resolve_pair_names(graph, pairs, "jaccard")


@scoped
def similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``(small, large, jaccard)`` for pairs of sets that meet the Jaccard ``threshold``.

    Sets are given as ``(id, size, element)`` rows and are never collected into one row. Size and
    positional filters prune most candidates (Xiao et al. 2008), and a join counts the overlap of the rest.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    members, member_count = materialize_with_count(members)
    frequencies = members.groupBy("element").agg(F.count("*").alias("frequency"))
    members_with_frequency = materialize(
        skew_join(members, frequencies, "element", key_rows=member_count)
    )
    ranked_members = materialize(
        number_within_groups(
            members_with_frequency, "id", ["frequency", "element"], member_count
        )
        .filter(F.col("frequency") > 1)
        .select(
            "element",
            "id",
            "size",
            (F.col("size") - F.col("position") + 1).alias("left"),
        )
    )

    elements = ranked_members.select("id", "element")
    overlap = F.col("count")
    size_sum = F.col("together")
    return (
        tiled_join(
            elements.toDF("small", "element"),
            _find_similarity_candidates(ranked_members, min_jaccard),
            "small",
        )
        .join(elements.toDF("large", "element"), ["large", "element"], "semi")
        .groupBy("small", "large", "together")
        .count()
        .filter(_meets_jaccard_threshold(overlap, size_sum - overlap, min_jaccard))
        .select("small", "large", (overlap / (size_sum - overlap)).alias("jaccard"))
    )


def _find_similarity_candidates(
    ranked_members: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return ``(small, large, together)`` for pairs that pass the prefix and positional filters.

    ``together`` is the sum of both set sizes. The overlap is bounded by ``left``, the number of
    elements remaining in each set from their first common element onward.
    """
    remaining, size = F.col("left"), F.col("size")
    small_prefixes = ranked_members.filter(
        _meets_jaccard_threshold(remaining, 2 * size - remaining, min_jaccard)
    )
    large_prefixes = ranked_members.filter(
        _meets_jaccard_threshold(remaining, size, min_jaccard)
    )
    max_overlap = F.least("small_left", "large_left")
    size_sum = F.col("small_size") + F.col("large_size")
    return materialize(
        tiled_join(
            large_prefixes.toDF("element", "large", "large_size", "large_left"),
            small_prefixes.toDF("element", "small", "small_size", "small_left"),
            "element",
        )
        .filter(F.array("small_size", "small") < F.array("large_size", "large"))
        .filter(
            _meets_jaccard_threshold(max_overlap, size_sum - max_overlap, min_jaccard)
        )
        .select("small", "large", size_sum.alias("together"))
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: Column, union_size: Column, min_jaccard: Fraction
) -> Column:
    """Check the threshold using integer arithmetic, so pairs exactly at the threshold are included."""
    return overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
