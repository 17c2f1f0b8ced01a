"""Test the secret scan's trigram queries against plain regex matching. All credentials here are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.trigram_index import build_trigram_query
from tests.llm.corpus import documents

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}

SECRETS = [
    "\U0001f33f é \"API_KEY\" : 'example-example' and apikey=short",
    "token=secret: hidden-by-the-failing-match",
    "Passwd=0123456789abcdef, secret=AKIA" + "EXAMPLE" * 2,
    "AKIA" + "X" * 13 + " akia" + "X" * 20 + " " + "a" * 15 + " " + "A" * 16,
    "to\N{KELVIN SIGN}en=example-example pa\N{LATIN SMALL LETTER LONG S}sword=example-example",
    "-----BEGIN TEST PRIVATE KEY-----\nZXhhbXBsZQ==\n- ghp_"
    + "x" * 36
    + " xoxb-example-example",
    "Bearer eyJexample00.eyJexample00.example00 at https://user:example@host.invalid",
    "filler " * 50_000 + "password = at-the-very-end",
    "a text that ends in tok",
    "en=example-example",
]


def reference_spans(text):
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def matches_query(query, text):
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "abc",
            "cab",
            "é",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            r"\b",
            "(?=a)",
            "(?!b)",
        ]
    ),
    lambda parts: st.one_of(
        st.lists(parts, min_size=2, max_size=4).map("".join),
        st.lists(parts, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.tuples(parts, st.sampled_from(["?", "{0,2}", "{2}", "{1,2}?"])).map(
            lambda p: f"(?i:{p[0]}){p[1]}"
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "b", "B", "c", "abc", "CAB", "é", " "])).map(
            "".join
        )
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, match[0])
        for text in texts
        for match in re.finditer(pattern, text, re.ASCII)
    )
