"""Tests for link repairs and offline editions. Misspelled names and malformed markup are synthetic test data."""

import random
from itertools import combinations_with_replacement, product

import pytest

from linkloom.jobs.tables import export_edition
from linkloom.operators import repairs
from linkloom.operators.repairs import link_repairs
from linkloom.sources.corpus import read_corpus
from linkloom.sources.tables import SAVED_GRAPH
from tests.odd_tables import page
from tests.support import create_corpus_df, collect_by_key, collect_rows, create_df


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_repairs_select_nearest_title_across_title_lengths(spark, hot_keys):
    rng = random.Random(4)

    def add_typos(name):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "B", "\U0001f33f"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    base_titles = [
        "".join(rng.choices("abé", k=length))
        for length in (1, 2, 3, 8, *range(30, 37), 70)
    ]
    titles = {*base_titles, *(add_typos(base) for base in base_titles * 3)} - {""}
    broken_targets = (
        {add_typos(rng.choice([base, add_typos(base)])) for base in base_titles * 12}
        - titles
        - {""}
    )
    ranks = {title: rng.choice([0.5, 2.0]) for title in sorted(titles)[::2]}
    lines = [page(title, "") for title in titles] + [
        f"[[{name}]] [[{name} #part]]" for name in broken_targets
    ]
    lines += [
        page("Whole|title", "[[Whole|title]] [[#top]] [[ ]]"),
        f"[[{base_titles[3]}|label]]",
    ]

    expected = {}
    for name in broken_targets:
        candidates = [
            (edit_distance(name, t), -ranks.get(t, 0), t)
            for t in titles
            if abs(len(t) - len(name)) <= 2
        ]
        distance, _, title = min(
            [entry for entry in candidates if entry[0] <= 2], default=(None, 0, None)
        )
        expected[name] = (2, title, distance)
    assert {distance for _, _, distance in expected.values()} == {1, 2, None}
    result_df = link_repairs(
        create_corpus_df(spark, lines),
        create_df(spark, ranks.items(), "page STRING, rank DOUBLE"),
    )
    assert collect_by_key(result_df) == expected


@pytest.fixture
def searched_by_deletions(monkeypatch):
    """Record the link targets and titles for which deletion variants are generated."""
    original_deletions = repairs._deletions
    names = set()

    def deletions_spy(df, num_partitions):
        names.update(name for (name,) in collect_rows(df.select("name")))
        return original_deletions(df, num_partitions)

    monkeypatch.setattr(repairs, "_deletions", deletions_spy)
    return names


def test_matches_within_two_edits_without_generating_deletion_variants(
    spark, searched_by_deletions
):
    def apply_edit(name, pos, operation):
        char = {"insert": "+", "replace": "\U0001f33f", "delete": ""}[operation]
        return name[:pos] + char + name[pos + (operation != "insert") :]

    titles = ["abcdefghij", "KLMNOPQRSTU", "абвгдежзийкл", "0123456789vwx"]
    expected = {}
    for title, (left_op, right_op) in product(
        titles, product(["insert", "replace", "delete"], repeat=2)
    ):
        for left_pos, right_pos in combinations_with_replacement(
            range(len(title) + 1), 2
        ):
            name = apply_edit(apply_edit(title, right_pos, right_op), left_pos, left_op)
            if name != title:
                expected[name] = (1, title, edit_distance(name, title))
    lines = [page(title, "") for title in titles] + [f"[[{name}]]" for name in expected]
    assert (
        collect_by_key(
            link_repairs(
                create_corpus_df(spark, lines),
                create_df(spark, [], "page STRING, rank DOUBLE"),
            )
        )
        == expected
    )
    assert not searched_by_deletions


def test_repairs_are_exact_with_hot_keys_and_edge_case_lines(
    spark, searched_by_deletions
):
    hot_key_titles = [f"Timetable {i:03}" for i in range(repairs.HOT_KEY_TITLES + 20)]
    titles = [*hot_key_titles, "Tomotable x07", "Lone heron", "Ox"]
    broken_targets = [
        "Timetable 7",
        "Timetable x07",
        "Tomotable x08",
        "Timetable xyz",
        "Timetble 14",
        "Lone herons",
        "Fox",
    ]
    ranks = [
        ("Timetable 107", 2.0),
        ("Timetable 107", 2.0),
        ("Timetable 007", None),
        (None, 9.0),
    ]
    lines = 2 * [
        None,
        "",
        "[[ ]]",
        *(page(title, "") for title in titles),
        *(f"[[{name}]]" for name in broken_targets),
    ]

    expected = {}
    for name in broken_targets:
        distance, _, title = min(
            (edit_distance(name, title), title != "Timetable 107", title)
            for title in titles
        )
        expected[name] = (2, title, distance) if distance <= 2 else (2, None, None)
    assert (
        collect_by_key(
            link_repairs(
                create_corpus_df(spark, lines),
                create_df(spark, ranks, "page STRING, rank DOUBLE"),
            )
        )
        == expected
    )
    assert searched_by_deletions >= {*hot_key_titles, "Timetable x07", "Fox"}
    assert searched_by_deletions.isdisjoint({"Lone heron", "Lone herons"})


def test_edition_respects_size_budget_and_links_only_to_included_pages(spark, tmp_path):
    lines = [
        page(
            "Best", "[[C#]] [[ Best #top|x]] [[Big]] [[]] [[ ]] [[a[[Best]] [x] [[open"
        ),
        page("C#", " [[Small|s]]]"),
        page("Big", "word " * 100),
        page("Small", "[[Best]]"),
        page("Unranked", "word " * 1000),
        "[[Best]]",
        page("C#", "no links"),
    ]
    graph = [
        ("", 9.0, []),
        ("Best", 3.0, []),
        ("C#", 2.0, []),
        ("Big", 1.0, []),
        ("Small", 1.0, []),
    ]
    paths = [str(tmp_path / name) for name in ("lines", "graph", "text", "report")]
    create_corpus_df(spark, lines).write.parquet(paths[0])
    create_df(spark, graph, SAVED_GRAPH.schema).write.parquet(paths[1])
    edition = collect_by_key(export_edition(spark, *paths, share=0.5))
    assert edition == {
        1: ("Best", page("Best", "[[C#]] [[ Best #top|x]] Big    aBest [x] [[open"), 4),
        2: ("C#", page("C#", " Small|s]"), 1),
        7: ("C#", lines[6], 0),
    }
    assert sorted(collect_rows(read_corpus(spark, paths[2]).select("line"))) == sorted(
        row[1:2] for row in edition.values()
    )
