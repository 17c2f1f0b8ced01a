"""Brute-force reference implementations of the graph algorithms, for small edge lists."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

Edges = list[tuple[str, str]]


def random_edges(seed: int, pages: int, edges: int) -> Edges:
    """Generate a random multigraph that may include self-loops, duplicate edges and an empty page name."""
    rng = random.Random(seed)
    names = ["", *(f"p{i}" for i in range(1, pages))]
    return [(rng.choice(names), rng.choice(names)) for _ in range(edges)]


def chain(prefix: str, length: int) -> Edges:
    return [(f"{prefix}{i}", f"{prefix}{i + 1}") for i in range(length)]


def names_of(edges: Edges) -> list[str]:
    return sorted({name for edge in edges for name in edge})


def targets_of(edges: Edges) -> defaultdict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def reverse_edges(edges: Edges) -> Edges:
    return [(dst, src) for src, dst in edges]


def neighbours_of(edges: Edges) -> defaultdict[str, set[str]]:
    return targets_of(
        [(src, dst) for src, dst in edges + reverse_edges(edges) if src != dst]
    )


def distances(adjacency: defaultdict[str, set[str]], source: str) -> dict[str, int]:
    depths, queue = {source: 0}, [source]
    for page in queue:
        for target in adjacency[page]:
            if target not in depths:
                depths[target] = depths[page] + 1
                queue.append(target)
    return depths


def ranks(
    edges: Edges, iterations: int = 10, damping: float = 0.85
) -> dict[str, float]:
    out_degrees = Counter(src for src, _ in edges)
    scores = dict.fromkeys(out_degrees, 1 / len(names_of(edges)))
    for _ in range(iterations):
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degrees[src]
        scores = {
            page: 1 - damping + damping * contributions[page] for page in out_degrees
        }
    return scores


def weak_components(edges: Edges) -> dict[str, tuple[str, int]]:
    neighbours = neighbours_of(edges)
    components = {page: distances(neighbours, page) for page in names_of(edges)}
    return {
        page: (min(component), len(component)) for page, component in components.items()
    }


def strong_components(edges: Edges) -> dict[str, tuple[str, int, bool]]:
    adjacency = targets_of(edges)
    reachable = {page: set(distances(adjacency, page)) for page in names_of(edges)}
    components = {
        page: {other for other in reachable[page] if page in reachable[other]}
        for page in reachable
    }
    return {
        page: (
            min(component),
            len(component),
            bool(adjacency[page]) and reachable[page] == component,
        )
        for page, component in components.items()
    }


def bow_tie(edges: Edges) -> dict[str, str]:
    core_page = min(
        strong_components(edges).values(),
        key=lambda component: (-component[1], component[0]),
    )[0]
    descendants = distances(targets_of(edges), core_page)
    ancestors = distances(targets_of(reverse_edges(edges)), core_page)
    regions = {
        "core": descendants.keys() & ancestors.keys(),
        "in": ancestors,
        "out": descendants,
        "attached": distances(neighbours_of(edges), core_page),
        "detached": names_of(edges),
    }
    return {
        page: next(region for region, pages in regions.items() if page in pages)
        for page in names_of(edges)
    }


def link_depth(edges: Edges, entry_pages: list[str | None]) -> dict[str, tuple]:
    adjacency = targets_of(edges)
    names = names_of(edges)
    depths_by_entry = {
        entry: distances(adjacency, entry) for entry in entry_pages if entry in names
    }
    return {
        page: min(
            (
                (depths[page], entry)
                for entry, depths in depths_by_entry.items()
                if page in depths
            ),
            default=(None, None),
        )
        for page in names
    }


def dead_ends(edges: Edges) -> dict[str, tuple[int | None, int]]:
    adjacency, remaining, removal_iteration = (
        targets_of(edges),
        set(names_of(edges)),
        {},
    )
    iteration = 0
    while sinks := {page for page in remaining if not adjacency[page] & remaining}:
        iteration += 1
        removal_iteration.update(dict.fromkeys(sinks, iteration))
        remaining -= sinks
    out_degrees = Counter(src for src, dst in edges if dst in remaining)
    return {
        page: (removal_iteration.get(page), out_degrees[page])
        for page in names_of(edges)
    }


def core_numbers(edges: Edges) -> dict[str, tuple[int, int]]:
    neighbours, k_core, coreness = neighbours_of(edges), set(names_of(edges)), {}
    k = 0
    while k_core:
        coreness.update(dict.fromkeys(k_core, k))
        k += 1
        while low_degree_pages := {
            page for page in k_core if len(neighbours[page] & k_core) < k
        }:
            k_core -= low_degree_pages
    return {page: (len(neighbours[page]), k) for page, k in coreness.items()}


def modularity(edges: Edges, community: dict[str, str]) -> float:
    arcs = [
        (page, neighbour)
        for page, neighbours in neighbours_of(edges).items()
        for neighbour in neighbours
    ]
    internal_arc_count = sum(
        community[page] == community[neighbour] for page, neighbour in arcs
    )
    volumes = Counter(community[page] for page, _ in arcs)
    return internal_arc_count / len(arcs) - sum(
        (volume / len(arcs)) ** 2 for volume in volumes.values()
    )


def overlaps(edges: Edges, min_targets: int = 1) -> list[tuple[str, str, int, float]]:
    """Return each pair of pages with overlapping targets, with its shared target count and Jaccard similarity."""
    adjacency = {
        page: targets
        for page, targets in targets_of(edges).items()
        if len(targets) >= min_targets
    }
    pairs = (
        (a, b, len(adjacency[a] & adjacency[b]))
        for a, b in combinations(sorted(adjacency), 2)
    )
    return [
        (a, b, shared, shared / len(adjacency[a] | adjacency[b]))
        for a, b, shared in pairs
        if shared
    ]


def visits(edges: Edges, steps: int = 10) -> dict[tuple[str, str], float]:
    names = names_of(edges)
    index = {name: i for i, name in enumerate(names)}
    out_degrees = Counter(src for src, _ in edges)
    transition_matrix = np.zeros((len(names), len(names)))
    for src, dst in edges:
        transition_matrix[index[src], index[dst]] += 0.85 / out_degrees[src]
    expected_visits = sum(
        np.linalg.matrix_power(transition_matrix, power)
        for power in range(1, steps + 1)
    )
    return {
        (a, b): expected_visits[index[a], index[b]]
        for a in names
        for b in names
        if a != b
    }


def betweenness(edges: Edges) -> dict[str, float]:
    adjacency = targets_of(edges)
    scores = dict.fromkeys(names_of(edges), 0.0)
    for source in scores:
        depths, path_counts, dependencies = (
            distances(adjacency, source),
            Counter({source: 1}),
            Counter(),
        )
        dag_edges = [
            (page, target)
            for page in depths
            for target in adjacency[page]
            if depths[target] > depths[page]
        ]
        for page, target in dag_edges:
            path_counts[target] += path_counts[page]
        for page, target in reversed(dag_edges):
            dependencies[page] += (
                path_counts[page] / path_counts[target] * (1 + dependencies[target])
            )
        for page in dependencies.keys() - {source}:
            scores[page] += dependencies[page]
    return scores


def gateways(
    edges: Edges, entry_pages: list[str | None]
) -> dict[str, tuple[str | None, int]]:
    """Find dominators by removing each page's outlinks in turn and checking which pages become unreachable."""
    rooted_edges = edges + [
        (None, entry) for entry in set(entry_pages) & set(names_of(edges))
    ]
    reachable = distances(targets_of(rooted_edges), None).keys() - {None}
    dominated = {
        page: reachable
        - distances(
            targets_of([edge for edge in rooted_edges if edge[0] != page]), None
        ).keys()
        for page in reachable
    }
    nearest_first = sorted(reachable, key=lambda page: len(dominated[page]))
    return {
        page: (
            next(
                (
                    dominator
                    for dominator in nearest_first
                    if page in dominated[dominator]
                ),
                None,
            ),
            len(dominated[page]),
        )
        for page in reachable
    }
