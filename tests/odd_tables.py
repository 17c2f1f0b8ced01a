"""A small synthetic version of every table, populated with edge-case rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from linkloom.sources import tables
from tests.support import create_arrow_table

# U+FF21 sorts before U+1F33F by code point, but after it in UTF-16.
NAMES = [
    "",
    " ",
    "A",
    "a",
    "A ",
    "C#",
    "a####b",
    "x#!#!#y",
    'say "\\"',
    "t\tab",
    "Ａ",
    "\U0001f33f",
]


def page(title: str, text: str) -> str:
    return f"<page><title>{title}</title><text>{text}</text></page>"


def at(day: int, minutes: float = 0, month: int = 6) -> datetime:
    return datetime(2025, month, day, tzinfo=timezone.utc) + timedelta(minutes=minutes)


LINES = [
    None,
    "",
    " \t",
    page(
        "A",
        "Alpha beta [[B]] [[B]] [[A]] [[ ]] [[]] [[C#]] [[a####b]] [[Gone]] [[Hop]]",
    ),
    page(
        " A\t",
        "ÄÖ beta [[b|a label]] [[B#part]] [[B| ]] [[#top]] [[long_name]] [[Loop 1]]",
    ),
    page("B", "[[A]] [[File:x|see [[A]] end]] [[[A]]] [[open"),
    page("B", "[[A]] [[File:x|see [[A]] end]] [[[A]]] [[open"),
    page(
        "Long name", "[[A\N{LINE SEPARATOR}B]] [[A]] [[x#!#!#y]] [[Category:Top|key]]"
    ),
    page("Blank", "[[ ]] [[\t]]"),
    page("Blank at first", "[[ ]]"),
    page("Empty", "[[]] [[[[]]"),
    page("No links", "only words\u0085 here"),
    page("x#!#!#y", "[[t\tab]] [[No links]]"),
    page("t\tab", "[[\U0001f33f]] [[Ａ]] [[Blank]]"),
    page("\N{NO-BREAK SPACE}A", "[[A]]"),
    page("Gone", "[[A]]"),
    page("Hop", "#redirect  [[Skip#part]]"),
    page("Skip", "#REDIRECT[[ B |label]]"),
    page("Loop 1", "#REDIRECT [[Loop 2]]"),
    page("Loop 2", "#REDIRECT [[Loop 1]]"),
    page("Into loop", "#REDIRECT [[Loop 1]]"),
    page("Self", "#REDIRECT [[Self]]"),
    page("Nowhere", "#REDIRECT [[Missing]]"),
    page("To blank", "#REDIRECT [[#part]]"),
    page("Unclosed", "#REDIRECT [[A"),
    page("Was redirect", "#REDIRECT [[A]]"),
    page("Was redirect", "[[To blank]] [[Nowhere]]"),
    page("Blank at first", "[[A]]"),
    "no title [[B]]",
    "<title></title><title>B</title>[[A]]",
    '<TITLE>A</TITLE><title lang="en">A</title>[[Gone]]',
    "<title>[[A]]</title><timestamp></timestamp><contributor> me </contributor>",
]

GRAPH = [
    (
        "A",
        2.5,
        ["B", "B", "A", "C#", "Category:Top |key", "Category:Top", "Category:Left"],
    ),
    (
        "B",
        0.3,
        ["Talk:A", "A", "File:x", "Category:Left", "Category:Right", "Template:T"],
    ),
    ("", 0.15, ["A"]),
    ("Blank", 0.15, []),
    ("Gone", 12345678.9, ["A", ""]),
    ("t\tab", 1e-7, ["Ａ", "\U0001f33f", "Category:"]),
    ('say "\\"', 0.15, ["A", "category:lower"]),
    ("Ａ", 0.15, ["A", "Category:Left", "Category:Right"]),
    ("\U0001f33f", 0.15, ["A", "Category:Right", "Category:Left"]),
    ("Category:Left", 0.5, ["Category:Top"]),
    ("Category:Right", 0.5, ["Category:Top", "Category:Unwritten"]),
    ("Category:Top", 0.7, ["Category:Left"]),
    ("Talk:A", 0.2999, ["A"]),
]

UPDATES = [("A", 1.25), ("", 0.4), ("a", 9.0), ("Unknown", 3.0)]

# Fields: edit ID, page, delete flag, event time, arrival day, line.
EDITS = [
    (1, "A", False, at(3), 3, page("Other title", "[[B]] [[New]] [[B]] [[Gone]]")),
    (2, "New", False, at(3), 3, page("New", "[[A]] [[ ]]")),
    (3, "Gone", True, at(4), 4, page("Gone", "[[A]]")),
    (4, "B", False, at(5), 5, page("B", "[[A]] [[File:x]] [[Gone]]")),
    (5, "B", False, at(5), 6, page("B", "[[A]] [[Gone]]")),
    (6, "Blank", True, at(6), 6, None),
    (7, "Long name", False, at(6), 6, None),
    (3, "Gone", True, at(4), 4, page("Gone", "[[A]]")),
    (8, "A", False, at(2), 9, page("A", "[[B]] [[New]] [[Gone]]")),
    (9, "Gone", False, at(1), 9, page("Gone", "[[B]]")),
    (10, "Blank", False, at(8), 9, page("Blank", "[[ ]]")),
    (11, "No links", False, at(8), 9, page("No links", "[[A]]")),
    (12, "", True, at(8), 9, None),
]


def _make_crawl_rows() -> list[tuple]:
    rng = random.Random(7)
    endpoints = [*NAMES, None]
    follow_counts = [None, -1, 0, 3, 2**63 - 1]
    timestamps = [
        None,
        at(31, 1439.99, month=1),
        at(1, month=2),
        at(30, 700, month=4),
        at(1, month=5),
    ]
    links = [
        (
            rng.choice(endpoints[1:]),
            rng.choice(endpoints),
            rng.choice(follow_counts),
            rng.choice(timestamps),
        )
        for _ in range(70)
    ]
    # Events exactly 30 minutes apart still form one burst. The middle event arrives last.
    burst = [
        (name, "Farm", 0, at(9, 30 * i, month=3)) for i, name in enumerate(NAMES[:6])
    ]
    links += [
        *burst[:3],
        *burst[4:],
        ("A", "Farm", 0, at(9, 180.001, month=3)),
        *links[:5],
    ]
    rng.shuffle(links)
    links.append(burst[3])
    return [
        (*link, date(2025, 5, 1) + timedelta(days=day_offset))
        for day_offset, link in enumerate(links)
    ]


ROWS = {
    tables.WIKI_LINES: [
        (3 * i, ["part 1.txt", "_a,{b}/c%20+=", ""][i // 11], line)
        for i, line in enumerate(LINES)
    ],
    tables.SAVED_GRAPH: GRAPH,
    tables.RANK_UPDATES: UPDATES,
    tables.PAGE_EDITS: [(*edit[:4], at(edit[4]), edit[5]) for edit in EDITS],
    tables.CRAWL_LINKS: _make_crawl_rows(),
    tables.TOPIC_PAGES: [
        ("x", "A"),
        ("x", "A"),
        ("x", "C#"),
        ("X", "A"),
        ("", ""),
        (None, "a"),
        ("y", None),
        ("only a sink", "Farm"),
        ("uncrawled", "Missing"),
    ],
    tables.PAGE_REVIEWS: [
        (1, "t\tab", True, "x", at(1, month=2)),
        (2, "t\tab", False, "y", at(1, month=2)),
        (3, "t\tab", None, None, at(1, month=3)),
        (4, "Ａ", False, "x", at(1, month=1)),
        (5, "Ａ", True, None, at(2, month=1)),
        (6, "Missing", False, "z", at(2, month=1)),
        (7, " ", False, "late", at(1, month=5)),
    ],
    tables.WEB_PAGES: [
        (1, None, None),
        (
            2,
            "u",
            "<title>two\nlines</title><title> T &amp; <b>U</b> </title><h1>H</h1><h1>I</h1>",
        ),
        (3, "u", '<TITLE>T</TITLE><h1 id="a">H</h1><h1></h1>'),
    ],
}


def write(output_dir: Path, empty: bool = False) -> str:
    for table, rows in ROWS.items():
        pq.write_table(
            create_arrow_table([] if empty else rows, table.schema),
            table.path_in(str(output_dir)),
        )
    return str(output_dir)
