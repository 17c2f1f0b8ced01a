"""Indexes for search and navigation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.markup import extract_tag_value, words
from linkloom.functions.names import base_name, link_label
from linkloom.functions.ranks import rank_order
from linkloom.operators.parsing import add_page_titles
from linkloom.plans.ordering import number_within_groups, top_per_group
from linkloom.plans.scratch import materialize, materialize_with_count
from linkloom.plans.skew import number_duplicates, skew_join


def top_pages_per_key(entries: DataFrame, key: str, count: int) -> DataFrame:
    """Return each key's top pages and total page count as ``(key, position, page, rank, pages)``."""
    totals = entries.groupBy(key).agg(F.count("*").alias("pages"))
    top_pages = top_per_group(entries, key, rank_order(), count)
    return top_pages.join(totals, key).select(key, "position", "page", "rank", "pages")


def build_backlink_index(edges: DataFrame, chunk_size: int = 500) -> DataFrame:
    """Return ``(page, chunk_no, referrers, total_referrers)`` with all referrers sorted by name.

    Referrer lists are chunked to keep row and task sizes bounded, even for the most linked page.
    """
    pairs, pair_count = materialize_with_count(
        edges.select(F.col("dst").alias("page"), "src").distinct()
    )
    chunk_no = F.ceil(F.col("position") / chunk_size).cast("int")
    chunks, chunk_count = materialize_with_count(
        number_within_groups(pairs, "page", ["src"], pair_count)
        .groupBy("page", chunk_no.alias("chunk_no"))
        .agg(
            F.sort_array(F.collect_list("src")).alias("referrers"),
            F.count("*").alias("size"),
        )
    )
    totals = chunks.groupBy("page").agg(F.sum("size").alias("total_referrers"))
    return skew_join(chunks.drop("size"), totals, "page", key_rows=chunk_count)


def build_anchor_text_index(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(target, label, uses, sources, source_rank)`` for each link target and anchor text."""
    labelled_links = links.select(
        F.col("src").alias("page"),
        base_name(F.col("dst")).alias("target"),
        link_label(F.col("dst")).alias("label"),
    )
    counts_per_source, row_count = materialize_with_count(
        labelled_links.filter(F.col("target") != "")
        .groupBy("page", "target", "label")
        .count()
    )
    return (
        skew_join(
            counts_per_source, ranks.select("page", "rank"), "page", "left", row_count
        )
        .groupBy("target", "label")
        .agg(
            F.sum("count").alias("uses"),
            F.count("*").alias("sources"),
            F.sum(F.coalesce("rank", F.lit(0.0))).alias("source_rank"),
        )
    )


def build_ranked_word_index(
    corpus: DataFrame, ranks: DataFrame, count: int = 10
) -> DataFrame:
    """Build an inverted index of each word's top pages as ``(word, position, page, rank, pages)``."""
    line_words = words(extract_tag_value(F.col("line"), "text"))
    lines, line_count = materialize_with_count(
        number_duplicates(
            add_page_titles(corpus).select("page", line_words.alias("words"))
        )
    )
    pages = lines.groupBy("page").agg((F.count("*") > 1).alias("has_more_lines"))
    pages = pages.join(ranks.select("page", "rank"), "page")
    entries = materialize(skew_join(lines, pages, "page", key_rows=line_count)).select(
        F.explode("words").alias("word"), "page", "rank", "has_more_lines"
    )
    # Words are distinct within a line, so only the few multi-line pages need a shuffle to deduplicate.
    deduplicated = materialize(entries.filter("has_more_lines").distinct())
    return top_pages_per_key(
        entries.filter("NOT has_more_lines").unionByName(deduplicated), "word", count
    )
