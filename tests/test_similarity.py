"""Test similarity joins against a brute-force, all-pairs reference."""

import random
from functools import partial

import pytest

from linkloom.operators import similarity
from linkloom.plans import scratch
from linkloom.plans.skew import SLICE_ROWS_SETTING
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_edges_df,
    executed_plan_nodes,
    collect_rows,
    setting,
)


def reference_similar_pairs(edges, threshold=0.8):
    pairs = brute_force.overlaps(edges, min_targets=5)
    return [(a, b, jaccard) for a, b, _, jaccard in pairs if jaccard >= threshold]


@pytest.mark.parametrize(
    ("min_shared", "hub_targets"), [(3, 0), (3, 7), (2, 7), (1, 7)]
)
def test_cocitation_is_exact_for_any_hub_threshold(
    spark, hot_keys, side_by_side, min_shared, hub_targets
):
    edges = brute_force.random_edges(seed=5, pages=30, edges=220)
    edges += [
        (f"hub{hub}", f"p{page}") for hub in range(3) for page in range(1, 30, hub + 1)
    ]
    pairs = brute_force.overlaps([(dst, src) for src, dst in edges if src != dst])
    actual_df = side_by_side(
        partial(similarity.cocited_pages, create_edges_df(spark, edges))
    )
    assert_same_rows(
        collect_rows(actual_df), [pair for pair in pairs if pair[2] >= min_shared]
    )


def test_cocitation_on_dirty_data_scans_edges_at_most_four_times(spark, monkeypatch):
    # These page pairs are co-cited by a mix of tiled and untiled referrers.
    edges = brute_force.random_edges(seed=2, pages=40, edges=260)
    edges += [
        (f"hub{hub}", f"p{page}") for hub in range(4) for page in range(1, 40, hub + 1)
    ]
    edges += [(f"reader{i}", name) for i in range(70) for name in ("", "p1")]
    edges += [("", "p1"), ("", "p2"), ("", ""), ("p1", "p1"), *edges[:50]]
    expected = brute_force.overlaps([(dst, src) for src, dst in edges if src != dst])
    index_graph = similarity.index_graph
    write_table = scratch.write_table
    edge_files = set()
    edge_scan_flags = []

    def index_and_record_files(df):
        graph = index_graph(df)
        edge_files.update(graph.edges.rows.inputFiles())
        return graph

    def record_scan_and_write(df, path):
        edge_scan_flags.append(not edge_files.isdisjoint(df.inputFiles()))
        return write_table(df, path)

    monkeypatch.setattr(similarity, "index_graph", index_and_record_files)
    monkeypatch.setattr(scratch, "write_table", record_scan_and_write)
    with setting(spark, SLICE_ROWS_SETTING, "60"):
        actual_df = similarity.cocited_pages(
            create_edges_df(spark, [*edges, (None, "p1"), ("p1", None), (None, None)])
        )
    assert_same_rows(
        collect_rows(actual_df), [pair for pair in expected if pair[2] >= 3]
    )
    assert 0 < sum(edge_scan_flags) <= 4


def test_copartitioned_self_join_reuses_single_shuffle(spark):
    edges_df = spark.range(60).selectExpr(
        "id % 5 AS src", "id AS dst", "0 AS spare", "id < 30 AS has_few"
    )
    plan_nodes = executed_plan_nodes(similarity._self_join_copartitioned(edges_df, 4))
    assert plan_nodes.count("Exchange") == plan_nodes.count("ReusedExchange") == 1


def test_hub_grid_scratch_tables_do_not_exceed_edge_count(spark, largest_scratch_table):
    cells = [(row, column) for row in range(130) for column in range(130)]
    edges = [
        (hub, f"{r}/{c}")
        for r, c in cells
        for hub in (f"row{r}", f"column{c}", f"diagonal{(r + c) % 130}")
    ]
    assert similarity.cocited_pages(create_edges_df(spark, edges)).isEmpty()
    assert largest_scratch_table() <= len(edges)


def test_two_large_hubs_do_not_cause_pair_explosion(spark):
    edges = [
        (hub, f"p{page}") for hub in ("index", "sitemap") for page in range(60_000)
    ]
    edges += [("reader", "p1"), ("reader", "p2")]
    assert collect_rows(similarity.cocited_pages(create_edges_df(spark, edges))) == [
        ("p1", "p2", 3, 1.0)
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_mirror_pages_finds_exact_and_near_duplicates(spark, hot_keys, threshold):
    rng = random.Random(11)
    cluster_targets = [rng.sample(range(40), size) for size in (4, 5, 8, 9, 10, 20)]
    edges = [
        (f"page {cluster_id}.{copy_id}", f"t{target}")
        for cluster_id, targets in enumerate(cluster_targets)
        for copy_id in range(8)
        for target in [*targets[rng.randint(0, 2) :], *range(50, rng.randint(50, 52))]
    ]
    edges += [
        (f"first {size}", f"u{target}") for size in (5, 8, 10) for target in range(size)
    ]
    actual_df = similarity.mirror_pages(
        create_edges_df(spark, edges + edges[:9]), threshold
    )
    expected = reference_similar_pairs(edges, threshold)
    assert {threshold, 1.0} <= {jaccard for _, _, jaccard in expected}
    assert_same_rows(collect_rows(actual_df), expected)


def test_mirror_pages_returns_all_pairs_in_large_duplicate_cluster(spark):
    edges = [
        (f"farm{page}", f"t{target}") for page in range(600) for target in range(5)
    ]
    actual_df = similarity.mirror_pages(create_edges_df(spark, edges))
    assert actual_df.count() == actual_df.distinct().count() == 600 * 599 // 2
