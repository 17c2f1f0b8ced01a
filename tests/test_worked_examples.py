"""Test queries on small tables against results computed by hand or with matrix arithmetic."""

import math
from datetime import date
from functools import partial
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkloom.queries import crawl, crawl_rankings, dump, reports, stages, structure
from linkloom.sources import tables
from tests.odd_tables import at, page
from tests.support import create_arrow_table, assert_same_rows, collect_rows

LINES = [
    page("A", "Red fox [[B]] [[B|bee]] [[A]] [[Stub]]"),
    page("B", "red [[A]] [[Stub]] [[Stub]]"),
    page("Orphan", "[[B#top|bee]] [[B]]"),
    page("Stub", "red"),
    None,
]

# a and b link to each other, a, b and c form a triangle, and d is a sink.
LINKS = [
    ("a", "b", 3),
    ("a", "b", 1),
    ("b", "a", 2),
    ("b", "c", 4),
    ("c", "a", 5),
    ("c", "c", 5),
    ("c", "d", 6),
]

ROWS = {
    tables.WIKI_LINES: [
        (line_number, "dump", line) for line_number, line in enumerate(LINES)
    ],
    tables.SAVED_GRAPH: [
        ("A", 4.0, ["B", "B", "Category:X", "Lost"]),
        ("B", 3.0, ["A", "Category:X", "Category:Y"]),
        ("Category:X", 1.0, ["Category:Y", "B"]),
    ],
    tables.CRAWL_LINKS: [
        (src, dst, 0, at(day), date(2025, 7, 1))
        for src, dst, day in [*LINKS, ("a", None, 1)]
    ],
    tables.TOPIC_PAGES: [("t", "a"), ("t", "a"), ("t", "d"), ("none", "d")],
    tables.PAGE_REVIEWS: [
        (1, "b", False, None, at(1)),
        (2, "b", True, None, at(2)),
        (3, "c", False, None, at(1)),
        (4, "c", None, None, at(2)),
    ],
}

EDGE_COUNTS = np.array(
    [
        [sum(link[:2] == (src, dst) for link in LINKS) for dst in "abcd"]
        for src in "abcd"
    ]
)
TRANSITION_MATRIX = EDGE_COUNTS / np.maximum(EDGE_COUNTS.sum(axis=1, keepdims=True), 1)


def run_power_iteration(
    initial_ranks, teleport_weights, transition_matrix=TRANSITION_MATRIX
):
    ranks = np.array(initial_ranks)
    for _ in range(10):
        ranks = 0.15 * np.array(teleport_weights) + 0.85 * ranks @ transition_matrix
    return ranks.tolist()


def reference_hits_scores():
    authorities = np.linalg.matrix_power(
        EDGE_COUNTS.T @ EDGE_COUNTS, 9
    ) @ EDGE_COUNTS.sum(axis=0)
    hubs = EDGE_COUNTS @ authorities
    return list(
        zip(
            "abcd",
            (hubs / hubs.sum()).tolist(),
            (authorities / authorities.sum()).tolist(),
        )
    )


RANKS = run_power_iteration([0.25] * 4, [1] * 4)
TRUSTED_RANKS = run_power_iteration([0.25, 0, 0.25, 0], [1, 0, 1, 0])

EXPECTED = {
    # The seven distinct page names are A, B, Orphan, Stub, '', B|bee and B#top|bee.
    stages.initial_ranks: [("A", 1 / 7), ("B", 1 / 7), ("Orphan", 1 / 7)],
    dump.out_degrees: [("A", 4), ("B", 3), ("Orphan", 2)],
    dump.pages_without_inlinks: [("Orphan", 2, 0.15)],
    dump.sink_pages: [
        ("Stub", True, 3, 2),
        ("B|bee", False, 1, 1),
        ("B#top|bee", False, 1, 1),
    ],
    dump.corpus_statistics: [(5, 5, 7, 3, 9, 8, 1, 5)],
    crawl.page_degrees: [
        ("a", 2, 2, 1, 2),
        ("b", 2, 2, 2, 1),
        ("c", 3, 2, 3, 2),
        ("d", 0, 1, 0, 1),
    ],
    crawl.backlink_index: [
        ("a", 1, ["b", "c"], 2),
        ("b", 1, ["a"], 1),
        ("c", 1, ["b", "c"], 2),
        ("d", 1, ["c"], 1),
    ],
    crawl.mutual_links: [("a", "b", 2, 1, at(2).astimezone(ZoneInfo("UTC")))],
    structure.triangle_clustering: [
        ("a", 2, 1, 1.0),
        ("b", 2, 1, 1.0),
        ("c", 3, 1, 1 / 3),
        ("d", 1, 0, 0.0),
    ],
    crawl_rankings.rank_normalized: list(
        zip(
            "abcd",
            run_power_iteration(
                [0.25] * 4, 0.25, np.vstack([TRANSITION_MATRIX[:3], [0.25] * 4])
            ),
        )
    ),
    crawl_rankings.rank_by_topic: list(
        zip("ttt", "abc", run_power_iteration([1, 0, 0, 0], [1, 0, 0, 0]))
    ),
    crawl_rankings.trusted_rank_share: [
        (name, rank, trusted, trusted / rank)
        for name, rank, trusted in zip("abc", RANKS, TRUSTED_RANKS)
    ],
    crawl_rankings.hubs_and_authorities: reference_hits_scores(),
    # The rank contribution per outgoing edge is 1 for A and B, and 0.5 for Category:X.
    reports.top_rank_contributors: [
        ("A", 1, "B", 1.0, 1.0),
        ("B", 1, "A", 2.0, 0.8),
        ("B", 2, "Category:X", 0.5, 0.2),
        ("Category:X", 1, "A", 1.0, 0.5),
        ("Category:X", 2, "B", 1.0, 0.5),
    ],
    reports.rank_lost_to_sinks: [
        ("A", 4, 1, 1.0),
        ("B", 3, 1, 1.0),
        ("Category:X", 2, 1, 0.5),
    ],
    reports.namespace_rank_flow: [
        ("Main", "Main", 4, 4.0, 1.0),
        ("Main", "Category", 3, 3.0, 1.0),
        ("Category", "Category", 1, 0.5, 0.5),
        ("Category", "Main", 1, 0.5, 0.0),
    ],
    reports.rank_concentration: [
        (1, 1, 4.0, 4.0, 0.5, 0.5),
        (34, 1, 3.0, 3.0, 0.375, 0.875),
        (67, 1, 1.0, 1.0, 0.125, 1.0),
    ],
    # Correlation between ranks (4, 3, 1) and in-degrees (1, 3, 2).
    reports.rank_inlink_agreement: [(3, -1 / math.sqrt(14 / 3 * 2), -0.5, 3)],
    reports.category_top_pages: [
        ("Category:X", 1, "A", 4.0, 2),
        ("Category:X", 2, "B", 3.0, 2),
        ("Category:Y", 1, "B", 3.0, 2),
        ("Category:Y", 2, "Category:X", 1.0, 2),
    ],
    reports.category_tree_rank: [("Category:X", 2, 2, 7.0), ("Category:Y", 2, 3, 8.0)],
    reports.anchor_text_index: [
        ("A", "A", 2, 2, 7.0),
        ("B", "B", 2, 2, 4.0),
        ("B", "bee", 2, 2, 4.0),
        ("Stub", "Stub", 3, 2, 7.0),
    ],
    reports.ranked_word_index: [
        *((word, 1, "A", 4.0, 1) for word in ("fox", "b", "bee")),
        *((word, 1, "A", 4.0, 2) for word in ("red", "a", "stub")),
        *((word, 2, "B", 3.0, 2) for word in ("red", "a", "stub")),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("examples"))
    for table, rows in ROWS.items():
        pq.write_table(create_arrow_table(rows, table.schema), table.path_in(data_dir))
    return data_dir


def result_rows(spark, data_dir, query):
    return collect_rows(query(spark, data_dir))


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, side_by_side, query):
    assert_same_rows(
        side_by_side(partial(result_rows, spark, example_dir)), EXPECTED[query]
    )
