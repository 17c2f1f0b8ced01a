"""Tests comparing incrementally updated sketches with sketches built from the exact sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.operators.block_sketches import SketchLayout, estimate_harmonic_sums
from linkloom.operators.indexing import index_graph
from linkloom.plans.scratch import scratch_scope
from tests import brute_force
from tests.support import create_edges_df, collect_by_key


def estimate_cardinality(layout, codes):
    if len(codes) <= layout.max_members:
        return len(codes)
    sketch = np.zeros((1, layout.width), np.uint8)
    np.maximum.at(sketch[0], layout.register(codes), layout.value(codes))
    return layout.estimate(sketch)[0]


@pytest.mark.parametrize("size", [193, 1_000, 5_000, 20_000, 1_000_000])
def test_estimates_are_within_three_standard_errors(size):
    layout = SketchLayout(11)
    hashes = np.random.default_rng(size).integers(-(2**63), 2**63, size)
    assert estimate_cardinality(layout, layout.member(hashes)) == pytest.approx(
        size, rel=3 * 1.04 / layout.width**0.5
    )


@pytest.mark.parametrize("hub", ["home", "tail8"])
def test_harmonic_sums_match_full_sketches_regardless_of_hub(spark, side_by_side, hub):
    edges = brute_force.random_edges(seed=3, pages=500, edges=2000) + brute_force.chain(
        "tail", 8
    )
    edges += [(f"p{i}", "home") for i in range(1, 400)] + [
        ("home", f"p{i}") for i in range(1, 9)
    ]
    edges += [("p1", "tail0"), ("alone", "alone"), ("left", "right")]
    layout = SketchLayout(9)
    in_neighbors = brute_force.targets_of(brute_force.reverse_edges(edges))

    def compute_estimates(hub):
        with scratch_scope():
            graph = index_graph(create_edges_df(spark, edges))
            pages = collect_by_key(graph.pages.select("page", "id", F.xxhash64("id")))
            return pages, collect_by_key(
                estimate_harmonic_sums(graph, pages[hub][0], precision=9)
            )

    pages, actual = side_by_side(compute_estimates)
    assert len(actual) == len(pages)
    for page, (page_id, _) in pages.items():
        distance_by_source = brute_force.distances(in_neighbors, page)
        codes = layout.member(np.array([pages[name][1] for name in distance_by_source]))
        distances = np.array(list(distance_by_source.values()))
        cardinalities = [
            estimate_cardinality(layout, codes[distances <= radius])
            for radius in range(distances.max() + 1)
        ]
        assert actual[page_id] == pytest.approx(
            sum(np.diff(cardinalities) / np.arange(1, len(cardinalities))), rel=1e-9
        )
