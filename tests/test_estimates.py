"""Tests that estimates match exact results within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest

from linkloom.operators import sketches
from tests import brute_force
from tests.support import create_edges_df, collect_by_key


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(request.param)


def check_heavy_hitters(estimates, edges, share):
    counts = Counter(dst for _, dst in edges)
    threshold = share * len(edges)
    assert {
        page for page, count in counts.items() if count > threshold
    } <= estimates.keys()
    for page, estimate in estimates.items():
        assert counts[page] >= threshold / 2
        assert abs(estimate - counts[page]) <= threshold / 2


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    edges = [("s", f"rare{i}") for i in range(30_000)]
    edges += [
        ("s", f"heavy{frequency}")
        for frequency in range(100, 900, 50)
        for _ in range(frequency)
    ]
    estimates = collect_by_key(
        sketches.find_heavy_hitter_targets(
            create_edges_df(spark, edges).repartition(5), share=0.01
        )
    )
    check_heavy_hitters(estimates, edges, 0.01)


def check_harmonic_centrality(estimates, edges):
    in_neighbors = brute_force.targets_of(brute_force.reverse_edges(edges))
    assert sorted(estimates) == brute_force.names_of(edges)
    exact_scores = np.array(
        [
            sum(1 / d for d in brute_force.distances(in_neighbors, page).values() if d)
            for page in estimates
        ]
    )
    estimated_scores = np.array(list(estimates.values()))
    assert np.mean(abs(estimated_scores - exact_scores) <= 0.1 * exact_scores) >= 0.99
    assert not estimated_scores[exact_scores == 0].any()
