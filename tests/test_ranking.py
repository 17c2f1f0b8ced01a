"""Tests for PageRank: general properties and examples small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from linkloom.operators import indexing, rank_history, rank_steps, ranking
from linkloom.operators.link_graph import build_link_graph
from linkloom.queries import sql_parts as sql
from linkloom.queries.dump_rankings import rank_until_converged
from tests import brute_force
from tests.brute_force import chain, random_edges
from tests.odd_tables import at, page
from tests.support import (
    create_corpus_df,
    create_edges_df,
    collect_by_key,
    collect_rows,
    run_sql,
    create_df,
)

# Input lines and the expected rank of each ranked page after 0, 1 and 10 iterations.
WORKED_EXAMPLES = {
    "orphan and sinks": (
        [
            page("A", "[[B]] [[C]]"),
            page("B", "[[C]]"),
            page("C", "[[A]]"),
            page("D", "[[C]] [[E]] [[X]]"),
            page("E", "no links"),
        ],
        {
            "A": (1 / 6, 0.291666666667, 1.054022351568),
            "B": (1 / 6, 0.220833333333, 0.581083329774),
            "C": (1 / 6, 0.409722222222, 1.101354306600),
            "D": (1 / 6, 0.15, 0.15),
        },
    ),
    "cycle": (
        [page("A", "[[B]]"), page("B", "[[A]]")],
        dict.fromkeys("AB", (0.5, 0.575, 1 - 0.5 * 0.85**10)),
    ),
    "repeats and a self-link": (
        [
            page("A", "[[B]] [[B]] [[A]]"),
            page("A", "[[C]]"),
            page("B", "[[A]]"),
            page("C", "[[A]]"),
        ],
        {
            "A": (1 / 3, 0.7875, 1.421941365017),
            "B": (1 / 3, 0.291666666667, 0.739539884201),
            "C": (1 / 3, 0.220833333333, 0.444769942100),
        },
    ),
    "chain into a sink": (
        [page("A", "[[B]]"), page("B", "[[C]]"), page("C", "[[D]]")],
        {
            "A": (0.25, 0.15, 0.15),
            "B": (0.25, 0.3625, 0.2775),
            "C": (0.25, 0.3625, 0.385875),
        },
    ),
    "blank names": (
        [
            page("A", "[[ ]]"),
            "no title [[B]]",
            page("B", "[[A]] [[ ]] [[]]"),
            page("C", "[[]]"),
        ],
        dict.fromkeys(["", "A", "B"], (0.25, 0.3625, 0.852344196744)),
    ),
    "a blank link that is no edge": (
        [page("A", "[[A]] [[ ]]")],
        {"A": (0.5, 0.575, 1 - 0.5 * 0.85**10)},
    ),
}


@pytest.mark.parametrize("example", WORKED_EXAMPLES)
def test_worked_examples(spark, example):
    lines, expected = WORKED_EXAMPLES[example]
    corpus_df = create_corpus_df(spark, lines)
    graph_df = build_link_graph(corpus_df)
    updates_df = rank_steps.damped_ranks(
        rank_steps.incoming_totals(rank_steps.rank_shares(graph_df))
    )
    stages = [
        graph_df,
        rank_steps.merge_ranks(graph_df, updates_df),
        ranking.rank_corpus(corpus_df),
    ]
    for stage, ranks_df in enumerate(stages):
        expected_ranks = {name: values[stage] for name, values in expected.items()}
        assert collect_by_key(ranks_df.select("page", "rank")) == pytest.approx(
            expected_ranks, abs=1e-9
        )


@pytest.mark.parametrize(
    ("iterations", "damping"), [(0, 0.85), (1, 0.0), (7, 0.5), (12, 1.0)]
)
def test_iterations_and_damping_are_configurable(spark, iterations, damping):
    edges = random_edges(seed=iterations, pages=20, edges=45)
    ranks_df = ranking.pagerank(
        create_edges_df(spark, edges).repartition(3), None, iterations, damping
    )
    assert collect_by_key(ranks_df) == pytest.approx(
        brute_force.ranks(edges, iterations, damping), rel=1e-12
    )


@pytest.mark.parametrize("parameters", [{"iterations": -1}, {"damping": 1.5}])
def test_rejects_invalid_parameters(spark, parameters):
    with pytest.raises(ValueError, match=next(iter(parameters))):
        ranking.pagerank(create_edges_df(spark, [("a", "b")]), **parameters)


def test_total_rank_without_sinks(spark):
    edges = [*chain("p", 9), ("p9", "p0"), ("p3", "p7"), ("p3", "p3")]
    total = sum(
        collect_by_key(ranking.pagerank(create_edges_df(spark, edges))).values()
    )
    assert total == pytest.approx(10 - 9 * 0.85**10)


def test_resumed_run_matches_uninterrupted_run(spark):
    edges = random_edges(seed=4, pages=20, edges=45)
    intermediate_df = ranking.pagerank(create_edges_df(spark, edges), iterations=4)
    final_df = ranking.pagerank(
        create_edges_df(spark, edges), intermediate_df, iterations=6
    )
    assert collect_by_key(final_df) == pytest.approx(
        brute_force.ranks(edges), rel=1e-12
    )


def test_hash_collisions_do_not_merge_pages(spark, monkeypatch):
    monkeypatch.setattr(indexing, "HASH_BITS", 6)
    edges = random_edges(seed=9, pages=50, edges=150)
    names_by_id = collect_by_key(
        indexing.index_graph(create_edges_df(spark, edges)).names
    )
    assert min(names_by_id) < 2**6 <= max(names_by_id)
    ranks_df = ranking.pagerank(create_edges_df(spark, edges))
    assert collect_by_key(ranks_df) == pytest.approx(
        brute_force.ranks(edges), rel=1e-12
    )


def test_converged_ranks_match_reference_sql_on_sample_dump(spark, small_dir):
    reference_sql = sql.statement(
        sql.DUMP_GRAPH, sql.pagerank_ctes(iterations=200), "FROM ranks"
    )
    expected = dict(collect_rows(run_sql(reference_sql, small_dir)))
    assert collect_by_key(rank_until_converged(spark, small_dir)) == pytest.approx(
        expected, rel=1e-4
    )


def test_raises_when_ranks_do_not_converge(spark):
    oscillating_graph = [
        ("up", "down"),
        ("down", "up"),
        *((f"p{i}", "up") for i in range(50)),
    ]
    with pytest.raises(ranking.NotConvergedError):
        ranking.settled_ranks(
            create_edges_df(spark, oscillating_graph), max_iterations=15
        )


def test_monthly_ranks_when_months_exceed_batch_size(spark):
    edges = random_edges(seed=6, pages=8, edges=18)
    months = [date(2023 + i // 12, i % 12 + 1, 1) for i in range(len(edges))]
    timestamped_edges = [
        (*edge, at(2, month=m.month).replace(year=m.year))
        for edge, m in zip(edges, months)
    ]
    links_df = create_df(
        spark, timestamped_edges, "src STRING, dst STRING, seen_at TIMESTAMP"
    )
    actual = {
        row[:2]: row[2]
        for row in collect_rows(rank_history.monthly_ranks(links_df, iterations=3))
    }
    expected = {
        (month, name): rank
        for edge_count, month in enumerate(months, 1)
        for name, rank in brute_force.ranks(edges[:edge_count], iterations=3).items()
    }
    assert actual == pytest.approx(expected)


def test_sorting_is_numeric_and_breaks_ties_by_code_point(spark):
    expected = [
        ("b", 10.0),
        ("a", 9.0),
        ("", 0.5),
        ("Ａ", 0.5),
        ("\U0001f33f", 0.5),
        ("c", -1.0),
    ]
    ranks_df = create_df(
        spark, reversed(expected), "page STRING, rank DOUBLE"
    ).withColumn("more", F.lit(1))
    assert collect_rows(rank_steps.sort_ranks(ranks_df)) == expected
    assert collect_rows(rank_steps.sort_ranks(ranks_df, limit=3)) == expected[:3]
