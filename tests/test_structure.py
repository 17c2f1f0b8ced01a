"""Test graph structure algorithms against brute-force reference implementations."""

from functools import partial

import pytest

from linkloom.operators import (
    categories,
    communities,
    components,
    cores,
    dead_ends,
    reachability,
)
from linkloom.operators.gateways import gateway_pages
from linkloom.operators.redirects import follow_chains
from linkloom.plans.skew import SLICE_ROWS_SETTING
from linkloom.queries import structure
from linkloom.sources.tables import SAVED_GRAPH
from tests import brute_force
from tests.brute_force import chain, random_edges
from tests.support import (
    create_edges_df,
    collect_by_key,
    collect_rows,
    setting,
    read_edges,
    read_rows,
    create_df,
)

# The highest-degree page is in no cycle, two cycles tie for the largest, and one page has only a self-loop.
MIXED_EDGES = [
    *((f"fan{i}", "busy") for i in range(6)),
    *(("busy", f"leaf{i}") for i in range(6)),
    *[("busy", "m0"), *chain("m", 2), ("m2", "m0"), ("m1", "\U0001f33f")],
    *[("m2", "k1"), *chain("k", 2), ("k2", "k0"), ("k2", "k0")],
    *[
        ("\U0001f33f", "Ａ"),
        ("Ａ", "\U0001f33f"),
        ("side", "leaf0"),
        ("", ""),
        ("x", "y"),
    ],
]

RANDOM_COMPONENT_EDGES = [
    (f"{seed}/{src}", f"{seed}/{dst}")
    for seed in range(150)
    for src, dst in random_edges(seed, pages=4 + seed % 17, edges=5 + seed // 4)
]

# A long cycle with long inbound and outbound paths, plus a long bidirectional pagination chain.
LONG_PATH_EDGES = [
    *[*chain("in", 150), ("in150", "ring0"), *chain("ring", 200), ("ring200", "ring0")],
    *[("ring90", "out0"), *chain("out", 250), ("out3", "out120"), ("out40", "leaf")],
    *[
        *chain("list", 180),
        *brute_force.reverse_edges(chain("list", 180)),
        ("list0", "out200"),
    ],
]

GRAPHS = {
    "many random islands": RANDOM_COMPONENT_EDGES,
    "paths hundreds of links long": LONG_PATH_EDGES,
    "self-links only": [("b", "b"), ("b", "b"), ("a", "a")],
}

# Algorithm name -> (operator, query, brute-force reference).
ALGORITHMS = {
    "weak": (
        components.weak_components,
        structure.weak_components,
        brute_force.weak_components,
    ),
    "strong": (
        components.strong_components,
        structure.strong_components,
        brute_force.strong_components,
    ),
    "bow tie": (
        components.bow_tie_regions,
        structure.bow_tie_regions,
        brute_force.bow_tie,
    ),
    "dead ends": (
        dead_ends.prune_dead_ends,
        structure.prune_dead_ends,
        brute_force.dead_ends,
    ),
    "cores": (cores.core_numbers, structure.core_numbers, brute_force.core_numbers),
}


def check_operator(spark, edges, algorithm):
    operator, _, reference = ALGORITHMS[algorithm]
    assert collect_by_key(operator(create_edges_df(spark, edges))) == reference(edges)


def check_query(spark, data_dir, algorithm):
    _, query, reference = ALGORITHMS[algorithm]
    assert collect_by_key(query(spark, data_dir)) == reference(read_edges(data_dir))


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_query_matches_reference_on_sample_crawl(
    spark, small_dir, side_by_side, algorithm
):
    side_by_side(partial(check_query, spark, small_dir))


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_operator_matches_reference_with_hot_keys(
    spark, hot_keys, side_by_side, algorithm
):
    side_by_side(partial(check_operator, spark, MIXED_EDGES))


@pytest.mark.parametrize("algorithm", ALGORITHMS)
@pytest.mark.parametrize("graph", GRAPHS)
def test_operator_matches_reference_on_edge_cases(
    spark, side_by_side, graph, algorithm
):
    side_by_side(
        lambda graph, algorithm: check_operator(spark, GRAPHS[graph], algorithm)
    )


def test_peeling_after_every_pass_preserves_core_numbers(spark):
    edges = RANDOM_COMPONENT_EDGES + random_edges(seed=1, pages=300, edges=1500)
    cores_df = cores.core_numbers(create_edges_df(spark, edges), passes_per_toppling=1)
    assert collect_by_key(cores_df) == brute_force.core_numbers(edges)


def test_peeling_does_not_double_count_decrements_for_inactive_pages(spark):
    edges = [
        *chain("ring", 900),
        ("ring900", "ring0"),
        ("ring0", "long0"),
        *chain("long", 8),
    ]
    edges += [
        edge
        for size in (1, 2, 3)
        for edge in [(f"ring{size}00", f"t{size}-0"), *chain(f"t{size}-", size)]
    ]
    with setting(spark, SLICE_ROWS_SETTING, "500"):
        cores_df = cores.core_numbers(
            create_edges_df(spark, edges), passes_per_toppling=5
        )
    assert collect_by_key(cores_df) == brute_force.core_numbers(edges)


def test_link_depth_matches_reference_on_sample_crawl(spark, small_dir):
    entries = [page for (page,) in read_rows(small_dir, "topic_pages", "page")]
    expected = brute_force.link_depth(read_edges(small_dir), entries)
    assert collect_by_key(structure.link_depth(spark, small_dir)) == expected


@pytest.mark.parametrize(
    "entries", [["fan3", "fan1", "fan1", "m1", None, "absent"], ["absent"]]
)
def test_link_depth_breaks_distance_ties_by_first_entry_page(spark, hot_keys, entries):
    entries_df = create_df(spark, [(entry,) for entry in entries], "page STRING")
    depths_df = reachability.link_depth(create_edges_df(spark, MIXED_EDGES), entries_df)
    assert collect_by_key(depths_df) == brute_force.link_depth(MIXED_EDGES, entries)


def test_follow_chains_resolves_long_chains_and_detects_cycles(spark):
    redirects = [*chain("a", 300), *chain("b", 70), ("b70", "b35")]
    actual = collect_by_key(
        follow_chains(create_df(spark, redirects, "page STRING, leads_to STRING"))
    )
    assert actual == {
        **{f"a{i}": ("a300", 300 - i) for i in range(300)},
        **{f"b{i}": (None, None) for i in range(71)},
    }


def test_ancestors_handles_deep_hierarchy_with_cycle(spark):
    parents = [*chain("c", 37), ("c37", "c30"), ("c2", "c20")]
    adjacency = brute_force.targets_of(parents)
    expected = {
        (category, ancestor)
        for category, parent in parents
        for ancestor in brute_force.distances(adjacency, parent)
    }
    ancestors_df = categories.ancestors(
        create_df(spark, parents, "category STRING, ancestor STRING")
    )
    assert sorted(collect_rows(ancestors_df)) == sorted(expected)


def test_category_rollup_collapses_large_cycle(spark, largest_scratch_table):
    size = 20_000
    graph = [
        (f"Category:{n}", 0.5, [f"Category:{(n + step) % size}" for step in (1, n * n)])
        for n in range(size)
    ]
    graph += [("Page", 2.0, ["Category:7", "Category:8", "Category:Other"])]
    actual = collect_by_key(
        categories.category_tree_rank(create_df(spark, graph, SAVED_GRAPH.schema)).drop(
            "direct_members"
        )
    )
    assert actual == {
        "Category:Other": (1, 2.0),
        **{f"Category:{n}": (size + 1, size / 2 + 2) for n in range(size)},
    }
    assert largest_scratch_table() <= 5 * size


GRAPHS_WITH_SEEDS = {
    "a tangle": (MIXED_EDGES, ["fan3", "fan1", "fan1", "m1", "", None, "absent"]),
    "many random islands": (
        RANDOM_COMPONENT_EDGES,
        [f"{seed}/p{1 + seed % 3}" for seed in range(150)] + ["149/p5", "90/p3"],
    ),
    "a long list entered from both ends": (
        [
            *chain("list", 60),
            *brute_force.reverse_edges(chain("list", 60)),
            ("door", "list0"),
            ("door", "list60"),
        ]
        + [("list9", "out0"), *chain("out", 40), ("out3", "out20")],
        ["door"],
    ),
}


@pytest.mark.parametrize("graph", GRAPHS_WITH_SEEDS)
def test_gateway_pages_finds_dominators(spark, side_by_side, graph):
    def check_gateways(graph):
        edges, entries = GRAPHS_WITH_SEEDS[graph]
        entries_df = create_df(spark, [(entry,) for entry in entries], "page STRING")
        assert collect_by_key(
            gateway_pages(create_edges_df(spark, edges), entries_df)
        ) == brute_force.gateways(edges, entries)

    side_by_side(check_gateways)


def check_communities(edges, community_by_page):
    component_by_page = brute_force.weak_components(edges)
    assert community_by_page.keys() == component_by_page.keys()
    for page, label in community_by_page.items():
        assert community_by_page[label] == label <= page
        assert component_by_page[page] == component_by_page[label]


def test_sample_crawl_communities_have_high_modularity(spark, small_dir):
    edges = read_edges(small_dir)
    community_by_page = collect_by_key(structure.link_communities(spark, small_dir))
    check_communities(edges, community_by_page)
    assert brute_force.modularity(edges, community_by_page) >= 0.45


def test_communities_separate_two_cliques(spark, hot_keys):
    clique_edges = [
        (f"{side}{a}", f"{side}{b}")
        for side in "lr"
        for a in range(5)
        for b in range(a)
    ]
    edges = [*clique_edges, ("l0", "r0"), ("alone", "alone"), ("x", "y")]
    community_by_page = collect_by_key(
        communities.link_communities(create_edges_df(spark, edges))
    )
    check_communities(edges, community_by_page)
    assert set(community_by_page.values()) == {"l0", "r0", "alone", "x"}


def test_link_depth_has_no_limit(spark):
    entries = ["in0", "list180", "out7"]
    entries_df = create_df(spark, [(entry,) for entry in entries], "page STRING")
    depths_df = reachability.link_depth(
        create_edges_df(spark, LONG_PATH_EDGES), entries_df
    )
    assert collect_by_key(depths_df) == brute_force.link_depth(LONG_PATH_EDGES, entries)
