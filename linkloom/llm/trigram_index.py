"""Prefilter a regular-expression search with an inverted trigram index (Cox 2012).

A trigram is three bytes of UTF-8 with A to Z lowercased. Its postings are bitmaps of 64 consecutive
document ids, so a Boolean query takes a few bitwise operations per block of ids, and even a very
common trigram does not skew its documents into a single task.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import Batches, flatten_bytes, iter_text_chunks
from linkloom.llm.documents import doc_id, text_bytes

# A subpattern that matches more strings than this is treated as matching anything.
_MAX_EXACT_STRINGS = 32
_BLOCK_BITS = 6


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and subqueries: AND if ``needs_all`` is set, otherwise OR."""

    needs_all: bool
    parts: frozenset[bytes | TrigramQuery]

    @property
    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {part} if isinstance(part, bytes) else part.trigrams
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, frozenset().union(*(q.parts if q.needs_all else {q} for q in queries))
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    clauses = {_all_of([query]) for query in queries}
    minimal = [
        clause
        for clause in clauses
        if not any(other.parts < clause.parts for other in clauses)
    ]
    return minimal[0] if len(minimal) == 1 else TrigramQuery(False, frozenset(minimal))


def _contains_any_query(strings: set[bytes]) -> TrigramQuery:
    return _any_of(
        TrigramQuery(True, frozenset(s[i : i + 3] for i in range(len(s) - 2)))
        for s in strings
    )


def _analyze_regex_node(
    opcode: str, args: object
) -> tuple[set[bytes] | None, TrigramQuery]:
    """Return the exact strings a regex node can match (None if too many) and a query that every match satisfies."""
    if opcode == "LITERAL":
        return {chr(args).encode(errors="surrogatepass").lower()}, MATCH_ALL
    if (
        opcode == "IN"
        and len(args) <= _MAX_EXACT_STRINGS
        and all(member.name == "LITERAL" for member, _ in args)
    ):
        return (
            set().union(*(_analyze_regex_node("LITERAL", code)[0] for _, code in args)),
            MATCH_ALL,
        )
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {b""}, MATCH_ALL
    if opcode == "SUBPATTERN":
        return _analyze_regex_sequence(args[-1])
    if opcode == "BRANCH":
        exact_strings, queries = zip(*map(_analyze_regex_sequence, args[1]))
        return None if None in exact_strings else set().union(*exact_strings), _any_of(
            queries
        )
    if opcode.endswith("_REPEAT"):
        min_repeats, max_repeats, subpattern = args
        exact_strings, query = _analyze_regex_sequence(subpattern)
        if min_repeats:
            return None, query
        return (
            exact_strings | {b""} if exact_strings and max_repeats == 1 else None
        ), MATCH_ALL
    return None, MATCH_ALL


def _analyze_regex_sequence(steps: Iterable) -> tuple[set[bytes] | None, TrigramQuery]:
    """Like :func:`_analyze_regex_node`, but for a sequence of nodes, where trigrams may span node boundaries."""
    prefixes, required = {b""}, []
    for opcode, args in steps:
        exact_strings, query = _analyze_regex_node(opcode.name, args)
        if exact_strings and len(prefixes) * len(exact_strings) <= _MAX_EXACT_STRINGS:
            prefixes = {
                prefix + suffix for prefix in prefixes for suffix in exact_strings
            }
        else:
            required += [_contains_any_query(prefixes), query]
            prefixes = exact_strings or {b""}
    return None if required else prefixes, _all_of(
        [*required, _contains_any_query(prefixes)]
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text containing an ASCII-mode match of the pattern. May return ``MATCH_ALL``."""
    return _analyze_regex_sequence(regex_parser.parse(pattern, re.ASCII))[1]


def build_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Return ``(trigram, block, docs)``, where bit i of ``docs`` is set if document ``64 * block + i`` has the trigram.

    A full index can be persisted and reused for any pattern. An index restricted to the given
    ``trigrams`` is much smaller. Documents with a null id are not indexed.
    """
    selected_codes = (
        None if trigrams is None else [int.from_bytes(trigram) for trigram in trigrams]
    )

    def extract_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        is_selected = np.zeros(1 << 24, bool)
        is_selected[slice(None) if selected_codes is None else selected_codes] = True
        for chunk in iter_text_chunks(batches):
            data, offsets = flatten_bytes(chunk["text"])
            lower = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.int32)
            codes = lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:]
            positions = np.flatnonzero(is_selected[codes])
            rows = np.searchsorted(offsets, positions, "right") - 1
            postings = np.unique(
                (rows << 24 | codes[positions])[positions + 3 <= offsets[rows + 1]]
            )
            ids = chunk["doc_id"].take(postings >> 24)
            yield pa.record_batch(
                {"trigram": (postings & 0xFFFFFF).astype(np.int32), "doc_id": ids}
            )

    return (
        docs.select(doc_id(), text_bytes())
        .filter(F.col("doc_id").isNotNull())
        .mapInArrow(extract_postings, "trigram INT, doc_id BIGINT")
        .groupBy("trigram", F.shiftright("doc_id", _BLOCK_BITS).alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(doc_id & 63))")).alias("docs"))
    )


def _match_bitmap(query: bytes | TrigramQuery) -> Column:
    """Aggregate a block's postings into a bitmap of the documents that satisfy the query."""
    if isinstance(query, bytes):
        return F.bit_or(
            F.when(F.col("trigram") == int.from_bytes(query), F.col("docs")).otherwise(
                0
            )
        )
    combine = Column.bitwiseAND if query.needs_all else Column.bitwiseOR
    return reduce(combine, map(_match_bitmap, query.parts))


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return ``(doc_id, names)`` for documents matching at least one named query. No query may be ``MATCH_ALL``."""
    trigrams = reduce(operator.or_, (query.trigrams for query in queries.values()))
    bitmaps = F.array(
        *(
            F.struct(F.lit(name).alias("name"), _match_bitmap(q).alias("docs"))
            for name, q in queries.items()
        )
    )
    blocks = (
        index.filter(F.col("trigram").isin(sorted(map(int.from_bytes, trigrams))))
        .groupBy("block")
        .agg(F.filter(bitmaps, lambda hit: hit["docs"] != 0).alias("hits"))
        .filter(F.size("hits") > 0)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
    )
    names = F.filter("hits", lambda hit: F.bit_get(hit["docs"], "bit") == 1)["name"]
    matches = blocks.select(
        (F.shiftleft("block", _BLOCK_BITS) + F.col("bit")).alias("doc_id"),
        names.alias("names"),
    )
    return matches.filter(F.size("names") > 0)
