"""Test line deduplication against an all-pairs edit distance reference, using synthetic typos."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkloom.llm import queries
from linkloom.llm.line_dedup import (
    banded_levenshtein,
    remove_repeated_lines,
    repeated_lines,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, find_components, random_text
from tests.support import assert_same_rows, collect_rows, read_rows


def within_edit_distance(left, right, edits):
    """Return whether the edit distance is at most ``edits``, trying each edit operation at the first mismatch."""
    if abs(len(left) - len(right)) > edits:
        return False
    mismatch = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    steps = [(1, 1), (0, 1), (1, 0)]
    return mismatch is None or any(
        within_edit_distance(left[mismatch + a :], right[mismatch + b :], edits - 1)
        for a, b in steps
    )


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.text("abé", max_size=9),
    st.text("abé", max_size=9),
    st.integers(0, 4),
    st.sampled_from(["", "ab" * 40]),
)
def test_banded_levenshtein_matches_reference(left, right, limit, padding):
    left, right = padding + left + padding, padding + right + padding
    expected = next(
        (
            edits
            for edits in range(limit + 1)
            if within_edit_distance(left, right, edits)
        ),
        None,
    )
    assert banded_levenshtein(left, right, limit) == expected


def reference_dedup(rows, edits=2, min_length=24):
    """Yield each document's ID, removed line count, total near-duplicate link count and remaining text."""
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    first_seen = {}
    for doc_id, lines in sorted(row for row in doc_lines if row[0] is not None):
        for line_no, line in enumerate(lines):
            if line.strip(" \t\v\f\r"):
                first_seen.setdefault(line, (doc_id, line_no))
    long_lines = [line for line in first_seen if len(line) >= min_length]
    links = [
        pair
        for pair in combinations(long_lines, 2)
        if within_edit_distance(*pair, edits)
    ]
    components = find_components(first_seen, links)
    degrees = Counter(line for pair in links for line in pair)
    for doc_id, lines in doc_lines:
        representatives = {
            line: min(map(first_seen.get, components[line]))
            for line in lines
            if line in first_seen and doc_id is not None
        }
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if representatives.get(line, (doc_id, line_no)) == (doc_id, line_no)
        ]
        yield doc_id, len(lines) - len(retained_lines), sum(
            degrees[line] for line in lines if line in representatives
        ), "\n".join(retained_lines)


def make_corpus_with_typos():
    rng, lines = random.Random(2), []
    for length in [*range(20, 52), 300]:
        for _ in range(8):
            line = random_text(length, 60)[:length]
            for _ in range(rng.randint(0, 3)):
                pos = rng.choice(
                    [
                        0,
                        len(line) - 1,
                        rng.randrange(len(line)),
                        rng.randrange(len(line)),
                    ]
                )
                line = (
                    line[:pos]
                    + rng.choice(["", "x", "\U0001f33f"])
                    + line[pos + rng.randint(0, 1) :]
                )
            lines.append(line)
    lines += [
        f"Posted in the forum by user {rng.randrange(20_000)}" for _ in range(80)
    ] + ["", " ", "ok", "oh"] * 9
    lines += [
        f"Log entry {rng.randrange(300)} was written at {rng.randrange(300)}"
        for _ in range(80)
    ]
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::50])) for doc_id in range(50)]


def check_dedup(spark, edits, crowd_size):
    rows = make_corpus_with_typos() + EDGE_CASE_TEXTS
    deduped_df = remove_repeated_lines(
        documents(spark, rows), edits, crowd_size=crowd_size
    )
    actual = [
        (i, num_removed, sum(r["n_links"] for r in repeats), text)
        for i, _, num_removed, repeats, text in collect_rows(deduped_df)
    ]
    assert_same_rows(actual, reference_dedup(rows, edits))


@pytest.mark.parametrize(
    ("edits", "crowd_size"), [(0, 999), (1, 1), (2, 1), (2, 6), (3, 999)]
)
def test_dedup_matches_reference_across_edit_and_bucket_size_thresholds(
    spark, side_by_side, edits, crowd_size
):
    side_by_side(lambda **params: check_dedup(spark, **params))


def test_dedup_handles_skewed_lines_without_broadcast(spark, as_if_huge):
    check_dedup(spark, edits=2, crowd_size=999)


def test_templated_lines_do_not_cause_candidate_pair_explosion(
    spark, largest_scratch_table
):
    def make_line(request_id):
        return F.concat(
            F.lit("This page was served under the request number "),
            F.substring(F.md5(request_id), 1, 20),
        )

    lines_df = spark.range(100_000).select(
        F.col("id").alias("doc_id"), make_line(F.col("id").cast("string")).alias("text")
    )
    typo_df = spark.range(1).select(
        F.lit(100_000), F.overlay(make_line(F.lit("7")), F.lit("x"), 55, 2)
    )
    assert sorted(collect_rows(repeated_lines(lines_df.union(typo_df)))) == [
        (7, 0, 7, 0, 1),
        (100_000, 0, 7, 0, 1),
    ]
    assert largest_scratch_table() <= 3 * 100_001


def test_deduplicated_lines_query_on_sample_corpus(spark, small_dir):
    actual_df = queries.deduplicated_lines(spark, small_dir).select(
        "doc_id", "n_removed", "n_links", "text"
    )
    assert_same_rows(
        collect_rows(actual_df),
        reference_dedup(read_rows(small_dir, "documents", "doc_id", "text")),
    )
