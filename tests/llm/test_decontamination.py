"""Test leak detection against brute-force tiling of every document-item pair, using synthetic benchmark items."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    greedy_string_tiling,
)
from linkloom.llm.documents import BENCHMARK
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_rows,
    create_df,
)


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, min_match - 1)
        for item_start, doc_start in (
            (i, j)
            for i, word in enumerate(item)
            for j, other in enumerate(doc)
            if word == other
        ):
            pairs = list(zip(item[item_start:], doc[doc_start : doc_start + len(item)]))
            length = next((n for n, (a, b) in enumerate(pairs) if a != b), len(pairs))
            best = (item_start, doc_start, length) if length > best[2] else best
        item_start, doc_start, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[item_start : item_start + length], doc[doc_start : doc_start + length] = [
            "<item>"
        ] * length, ["<doc>"] * length


RUNS = st.lists(
    st.sampled_from([[0], [1], [2], [0, 1] * 5, list(range(3, 22))]), max_size=8
).map(lambda r: sum(r, []))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(RUNS, RUNS, st.integers(1, 4))
def test_greedy_string_tiling_matches_reference(item, doc, min_match):
    assert greedy_string_tiling(
        dict(enumerate(item)), dict(enumerate(doc)), min_match
    ) == reference_tiles(item, doc, min_match)


SENTENCES = [random_text(i, 8) for i in range(4)]
QUESTION_PREFIX = "Which of the following is true of"
ITEMS = [
    (1, ". ".join(SENTENCES)),
    (1, ". ".join(SENTENCES)),
    (2, "! ".join(SENTENCES).upper()),
    (3, "too short"),
    (4, None),
    (None, random_text(50, 10)),
    (5, QUESTION_PREFIX),
    (6, "ab " * 9),
    *((10 + i, f"{QUESTION_PREFIX} {random_text(60 + i, 6)}?") for i in range(6)),
]
ROWS = [
    (
        1,
        f"{random_text(20, 30)}\n{', '.join(reversed(SENTENCES)).title()} {random_text(21, 30)}",
    ),
    (2, " and so ".join(SENTENCES[:3])),
    (3, " ".join(SENTENCES[:2] * 5)),
    (4, " ".join(sorted(tokenize(ITEMS[0][1])))),
    (5, f"too short {QUESTION_PREFIX} {random_text(60, 4)}"),
    (6, f"{random_text(22, 9000)} {random_text(50, 10)}"),
    (None, random_text(50, 6)),
    (7, random_text(50, 5)),
    *EDGE_CASE_TEXTS,
]


def reference_leaks():
    pairs = {
        (row, item_id, tuple(tokenize(text)))
        for row in ROWS
        for item_id, text in ITEMS
        if tokenize(text)
    }
    tiled = [
        (row[0], item_id, len(item), reference_tiles(item, tokenize(row[1]), 4))
        for row, item_id, item in pairs
    ]
    leaks = [
        (i, item_id, sum(tile[2] for tile in tiles) / size, tiles)
        for i, item_id, size, tiles in tiled
    ]
    return [leak for leak in leaks if leak[2] >= 0.6]


def check_leaks(spark, stock_items):
    leaks_df = find_leaks(
        documents(spark, ROWS),
        create_df(spark, ITEMS, BENCHMARK.schema),
        stock_items=stock_items,
    )
    actual = [
        (doc["doc_id"], i, coverage, [tuple(t.values()) for t in tiles])
        for doc, i, coverage, tiles in collect_rows(leaks_df)
    ]
    assert_same_rows(actual, reference_leaks())


@pytest.mark.parametrize("stock_items", [2, 99])
def test_leaks_match_reference_regardless_of_common_phrase_threshold(
    spark, as_if_huge, side_by_side, stock_items
):
    side_by_side(lambda stock_items: check_leaks(spark, stock_items))


@pytest.mark.parametrize(("items", "leaking"), [(ITEMS, [0, 1, 4, 5, 6, 16]), ([], [])])
def test_drops_reordered_items_but_keeps_fragments_and_shuffled_words(
    spark, items, leaking
):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, create_df(spark, items, BENCHMARK.schema))
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_rows(clean_df.select("doc_id", "text")),
        [row for n, row in enumerate(ROWS) if n not in leaking],
    )


def test_benchmark_leaks_query_finds_quoted_items_in_sample_corpus(spark, medium_dir):
    items = [
        (i, " ".join(tokenize(text)))
        for i, text in read_rows(medium_dir, "benchmark", "item_id", "text")
    ]
    texts = {
        i: " ".join(tokenize(text))
        for i, text in read_rows(medium_dir, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_key(
            queries.benchmark_leaks(spark, medium_dir).select("doc_id", "item_ids")
        )
        == expected
    )
