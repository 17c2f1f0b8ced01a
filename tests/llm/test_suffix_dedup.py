"""Test substring deduplication against a reference that indexes every sliding window."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.string_sort import multikey_quicksort
from linkloom.llm.suffix_dedup import remove_repeated_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows, collect_by_key, collect_rows, read_rows


def reference_dedup(rows, window):
    """Yield each document's ID, size in bytes, removed span count and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), (b"\0" + removal_mask).count(b"\0\1"), retained_bytes


def check_dedup(spark, rows, window, **kwargs):
    actual = collect_rows(
        remove_repeated_spans(documents(spark, rows), window, **kwargs)
    )
    assert_same_rows(
        [
            (i, size, len(spans), retained_bytes)
            for i, size, spans, retained_bytes, _ in actual
        ],
        reference_dedup(rows, window),
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 255, 256, 2**63, 2**64 - 1])] * 3),
        max_size=60,
    )
)
def test_multikey_quicksort_returns_sort_order_and_common_prefix_lengths(rows):
    order, prefix_lengths = multikey_quicksort(
        np.array(rows, ">u8").reshape(-1, 3).view(np.uint8)
    )
    assert sorted(order) == list(range(len(rows)))
    assert [rows[i] for i in order] == sorted(rows)
    for i, (prev_row, row) in enumerate(zip(sorted(rows), sorted(rows)[1:]), 1):
        assert prefix_lengths[i] == max(
            length for length in range(4) if prev_row[:length] == row[:length]
        )


def random_two_char_texts(count, max_length):
    rng = random.Random(5)
    return [
        (doc_id, "".join(rng.choices("a\0", k=rng.randint(0, max_length))))
        for doc_id in range(count)
    ]


PASSAGE = random_text(1, 25)

CORPORA = {
    "odd rows": (
        EDGE_CASE_TEXTS + [(2**41, random_text(903, 12_000)[5:] + " " + "ab " * 30)],
        50,
        2000,
    ),
    "a passage in every text, cut by many splitters": (
        [
            (n, f"{random_text(n, n % 3)}{PASSAGE[n % 40 :]}{random_text(-n, n % 5)}")
            for n in range(300)
        ],
        50,
        64,
    ),
    "short windows full of ties": (random_two_char_texts(120, 60), 13, 50),
    "windows as short as their anchors": (random_two_char_texts(30, 20), 8, 20),
    "no rows": ([], 50, 100),
}


@pytest.mark.parametrize("corpus", CORPORA)
def test_dedup_matches_reference_regardless_of_suffix_bucketing(
    spark, as_if_huge, side_by_side, corpus
):
    side_by_side(
        lambda corpus: check_dedup(
            spark, *CORPORA[corpus][:2], bucket_suffixes=CORPORA[corpus][2], passes=3
        )
    )


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    letters = "".join(random.Random(1).choices("abcdefghijklmnop", k=200))
    rows = [
        (1, letters[:60]),
        (2, letters[60:120]),
        (3, letters[30:90]),
        (4, f"({letters[:49]})"),
        (5, f"<{letters[:50]}|{letters[65:120]}>"),
        (6, letters[120:] * 2),
        (7, letters[:60] + "é"),
        (8, letters[:60] + "è"),
    ]
    actual = collect_by_key(
        remove_repeated_spans(documents(spark, rows).coalesce(1)).select(
            "doc_id", "text"
        )
    )
    assert actual == {**dict(rows), 5: "<|>", 7: "é", 8: "\N{REPLACEMENT CHARACTER}"}


def test_repeated_passages_query_on_sample_corpus(spark, small_dir):
    reference_rows = reference_dedup(
        read_rows(small_dir, "documents", "doc_id", "text"), 50
    )
    expected = [
        (
            i,
            size,
            size - len(retained_bytes),
            num_spans,
            sha256(retained_bytes).hexdigest(),
        )
        for i, size, num_spans, retained_bytes in reference_rows
    ]
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, small_dir)), expected
    )
