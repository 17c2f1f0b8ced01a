"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.documents import DOCUMENTS
from tests.support import create_df

# Column names that the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "doc row size key lot count shard slot score label spans start end bucket block seed item first digest "
    "names lines kept id group home file origin offset entry takes threshold fingerprint _metadata"
).split()

_SYLLABLES = ["ka", "lo", "mi", "ré", "sü", "to", "ven", "zu", "ñi", "pa", "qua", "xo"]


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


# Null, empty, blank, tiny, duplicate, periodic and very long texts, with IDs covering nulls and the BIGINT bounds.
EDGE_CASE_TEXTS = [
    (-(2**63), random_text(901, 40)),
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\x0b\x0c"),
    (-4, "a"),
    (-3, "\U0001f33f\x00 \N{NO-BREAK SPACE}İß\N{LINE SEPARATOR}カ"),
    (-2, random_text(902, 30)),
    (-2, random_text(902, 30)),
    (-1, "ab " * 400),
    (2**40, random_text(903, 12_000)),
    (2**63 - 1, random_text(901, 40)),
    (None, random_text(902, 30)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add ``CLASHING_COLUMNS``."""
    padded = [(*row, None, None, None)[:5] for row in rows]
    return create_df(spark, padded, DOCUMENTS.schema).withColumns(
        {name: F.lit(name) for name in CLASHING_COLUMNS}
    )


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
