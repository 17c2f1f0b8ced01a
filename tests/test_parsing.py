"""Tests for markup parsing. The malformed lines are synthetic test data."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkloom.functions import markup, names
from linkloom.operators import parsing
from tests.support import create_corpus_df, collect_by_key, collect_rows, create_df


def apply_to_texts(spark, column_func, texts):
    results = collect_by_key(
        create_corpus_df(spark, texts).select("line_id", column_func(F.col("line")))
    )
    return {text: results[line_id] for line_id, text in enumerate(texts, 1)}


CASES = {
    markup.page_title: {
        "<title> A </title><title>B</title>": "A",
        "<title>\t\x00A\x1f</title>": "A",
        "<title>\N{NO-BREAK SPACE}A</title>": "\N{NO-BREAK SPACE}A",
        "none": "",
        None: "",
        "<title></title>": "",
        "<TITLE>A</TITLE>": "",
        '<title lang="en">A</title>': "",
        "<title></title><title>B</title>": "</title><title>B",
        "<title>A\N{LINE SEPARATOR}</title><title>B</title>": "B",
        "<title>a#!#!#b</title>": "a#!#!#b",
    },
    markup.link_targets: {
        "[[A]] [[a]] [[A]]": ["A", "a", "A"],
        "[[ A ]]": ["A"],
        "[[A|b]] [[A#s]]": ["A|b", "A#s"],
        "[[File:x|see [[B]] end]]": ["File:x|see B"],
        "[[[A]]]": ["[A"],
        "<title>[[A]]</title>": ["A"],
        "[[]] [[[[]] [[open": [],
        "[[ ]]": [""],
        "[[A\N{LINE SEPARATOR}B]] [[C]]": ["C"],
        "[[C#]] [[a####b]]": ["C#", "a####b"],
        None: [],
    },
    markup.words: {
        "Ab ab AB c1d e_f": ["ab", "c", "d", "e", "f"],
        "e\N{COMBINING ACUTE ACCENT}a Ж カ・キ": ["e", "a", "ж", "カ", "キ"],
    },
    names.canonical_name: {
        "_long_name_#part|label": "Long name",
        "a|b#c": "A",
        "ßeta": "SSeta",
        "\U00010428x": "\U00010400x",
        "#part": "",
    },
    names.link_label: {"A#s": "A", "A| ": "A", "A| b|c ": "b|c", "A#s|b#c": "b#c"},
    names.namespace: {"Talk:A": "Talk", "talk:A": "Main", "Talk": "Main", "": "Main"},
}


@pytest.mark.parametrize("function", CASES)
def test_column_functions(spark, function):
    assert apply_to_texts(spark, function, CASES[function]) == CASES[function]


UNICODE_LINE_SEPARATORS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
LINK_FRAGMENTS = ["[", "]", "[[", "]]", " ", "\t", "a", "b", *UNICODE_LINE_SEPARATORS]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(LINK_FRAGMENTS), min_size=4).map("".join), min_size=30
    )
)
def test_linear_link_scan_matches_reference_regex(spark, lines):
    reference_regex = re.compile(rf"\[\[[^{UNICODE_LINE_SEPARATORS}]*?\]\]")

    def scan_links(line):
        return F.struct(
            markup.extract_link_matches(line).alias("a"),
            markup.has_unclosed_link(line).alias("b"),
        )

    expected = {
        line: {
            "a": reference_regex.findall(line),
            "b": "[[" in reference_regex.sub(" ", line),
        }
        for line in lines
    }
    assert apply_to_texts(spark, scan_links, lines) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(LINK_FRAGMENTS), min_size=4).map("".join), min_size=30
    )
)
def test_link_targets_equal_regex_matches_without_brackets(spark, lines):
    def extract_expected_targets(line):
        matches = re.findall(rf"\[\[[^{UNICODE_LINE_SEPARATORS}]*?\]\]", line)
        return [
            name.strip(" \t")
            for match in matches
            if (name := match.replace("[[", "").replace("]]", ""))
        ]

    assert apply_to_texts(spark, markup.link_targets, lines) == {
        line: extract_expected_targets(line) for line in lines
    }


def test_very_long_line_is_fully_parsed_within_time_limit(spark):
    line = "[[a]]" * 100_000 + "<title>Last</title>" + "[[ " * 300_000
    start_time = time.monotonic()
    parsed = collect_by_key(parsing.parse_corpus(create_corpus_df(spark, [line])))
    assert parsed == {"Last": ["a"] * 100_000}
    assert time.monotonic() - start_time < 60


TAG_FRAGMENTS = [
    "<t>",
    "</t>",
    "<t></t>",
    "<",
    "t>",
    "a",
    "\n",
    "\r",
    "\r\n",
    *UNICODE_LINE_SEPARATORS,
]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TAG_FRAGMENTS), min_size=4).map("".join), min_size=40
    )
)
def test_linear_tag_scan_matches_reference_regex(spark, lines):
    reference_regex = re.compile(rf"<t>([^\n\r{UNICODE_LINE_SEPARATORS}]+?)</t>")
    expected = {line: [*reference_regex.findall(line), ""][0] for line in lines}
    assert (
        apply_to_texts(spark, lambda line: markup.extract_tag_value(line, "t"), lines)
        == expected
    )


def test_line_of_unclosed_tags_is_fully_parsed_within_time_limit(spark):
    line = "<title>" * 300_000 + "\N{LINE SEPARATOR}<title>Last</title>"
    start_time = time.monotonic()
    assert apply_to_texts(spark, markup.page_title, [line]) == {line: "Last"}
    assert time.monotonic() - start_time < 30


def test_tag_names_are_matched_literally(spark):
    markup_df = create_df(
        spark, [("<aXb>no</aXb><a.b>yes</a.b><dc:id>7</dc:id>",)], "markup STRING"
    )
    tags_df = parsing.extract_tags(markup_df, "markup", ["a.b", "dc:id", "absent"])
    assert tags_df.columns == ["markup", "a.b", "dc:id", "absent"]
    assert collect_rows(tags_df)[0][1:] == ("yes", "7", "")
