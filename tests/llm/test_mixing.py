"""Test that source mixing meets its token targets exactly and that blocks contain the sampled text."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkloom.llm import queries
from linkloom.llm.mixing import TOKEN_PATTERN, mix_sources, permute_index
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import (
    collect_by_key,
    physical_plan,
    collect_rows,
    read_rows,
    create_df,
)

WEIGHTS = {
    "big": 1.0,
    "middle": 2.0,
    "tiny": 3.0,
    None: 0.5,
    "empty": 4.0,
    "unwanted": 0.0,
}
SOURCES = (
    ["big"] * 40
    + ["middle"] * 20
    + ["tiny"] * 2
    + [None] * 8
    + ["unwanted", "unlisted"] * 3
)

# Every token is unique, so the output text shows how many times each was sampled.
ROWS = [
    (
        doc_id,
        " ".join(f"{doc_id}.{pos}" for pos in range(doc_id * 7 % 45)),
        "en",
        source,
    )
    for doc_id, source in enumerate(SOURCES)
] + [(100, " ", "en", "empty")]


def reference_targets(sizes, weights):
    capped = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        allocations = {
            s: remaining * weights.get(s, 0) / sum(weights.get(o, 0) for o in uncapped)
            for s in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in allocations
                if allocations[source] > 3 * sizes[source]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def check_usage(usage_df, rows, weights):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(re.findall(TOKEN_PATTERN, text or ""))
    targets = reference_targets(sizes, weights)
    actual = collect_rows(
        usage_df.select("doc_id", "source", "size", "source_size", "target", "taken")
    )
    assert Counter(row[:3] for row in actual) == Counter(
        (i, s, len(re.findall(TOKEN_PATTERN, t or ""))) for i, t, _, s in rows
    )
    for _, source, size, source_size, target, num_sampled in actual:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert round(target) // max(source_size, 1) * size <= num_sampled <= 3 * size
        sampled_counts[source] += num_sampled
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def run_small_mix(spark, docs_df, seed=0):
    weights_df = create_df(spark, WEIGHTS.items(), "source STRING, weight DOUBLE")
    return mix_sources(docs_df, weights_df, block_tokens=16, shard_blocks=20, seed=seed)


def test_permute_index_is_bijective_and_varies_by_key(spark):
    indices_df = spark.range(1, 40).select(
        F.col("id").alias("size"), F.sequence(F.lit(0), F.col("id") - 1).alias("all")
    )
    permutations = [
        F.transform(
            "all", lambda index: permute_index(index, F.col("size"), F.lit(key))
        )
        for key in (1, 2)
    ]
    for size, (first, second) in collect_by_key(
        indices_df.select("size", *permutations).toDF("size", "first", "second")
    ).items():
        assert sorted(first) == sorted(second) == list(range(size))
        assert size < 10 or sorted(first) != first != second


def test_blocks_and_documents_contain_sampled_tokens(spark, as_if_huge):
    docs_df = documents(spark, ROWS)
    mix = run_small_mix(spark, docs_df)
    check_usage(mix.usage(), ROWS, WEIGHTS)
    blocks = sorted(collect_rows(mix.blocks()), key=lambda block: block[:2])
    mixed_df = mix.documents()
    assert [block[:2] for block in blocks] == [
        divmod(i, 20) for i in range(len(blocks))
    ]
    assert all(len(text.split()) == count <= 16 for _, _, _, count, _, text in blocks)
    assert (
        max(
            Counter(
                source for _, _, source, count, _, _ in blocks if count < 16
            ).values()
        )
        <= 3
    )
    assert all(
        len({block[2] for block in blocks[start : start + 20]}) > 1
        for start in range(0, len(blocks) - 20, 20)
    )

    token_counts = Counter(token for block in blocks for token in block[-1].split())
    assert token_counts == Counter(
        token
        for (text,) in collect_rows(mixed_df.select("text"))
        for token in text.split()
    )
    assert mixed_df.dtypes == docs_df.dtypes
    sampled_counts = collect_by_key(mix.usage().select("doc_id", "taken"))
    assert sampled_counts == {
        doc_id: sum(token_counts[token] for token in text.split())
        for doc_id, text, _, _ in ROWS
    }
    repeat_counts = defaultdict(set)
    for _, text, _, source in ROWS:
        repeat_counts[source].update(token_counts[token] for token in text.split())
    assert all(
        max(counts) - min(counts) <= 1 for counts in repeat_counts.values() if counts
    )


def test_mix_handles_edge_case_rows(spark):
    rows = ROWS + [(doc_id, text, None, "big") for doc_id, text in EDGE_CASE_TEXTS]
    mix = run_small_mix(spark, documents(spark, rows))
    check_usage(mix.usage(), rows, WEIGHTS)
    num_tokens = sum(
        len(re.findall(TOKEN_PATTERN, text))
        for (text,) in collect_rows(mix.documents().select("text"))
    )
    assert num_tokens == mix.usage().agg(F.sum("taken")).first()[0]
    assert not re.search("Python|Arrow|Pandas", physical_plan(mix.pieces))


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_pieces(num_partitions, seed):
        mix = run_small_mix(
            spark, documents(spark, ROWS).repartition(num_partitions), seed
        )
        return sorted(
            collect_rows(
                mix.pieces.select(
                    "shard", "slot", "place", "doc.doc_id", "first_token", "n_tokens"
                )
            )
        )

    assert (
        collect_pieces(1, seed=0)
        == collect_pieces(5, seed=0)
        != collect_pieces(5, seed=1)
    )


def test_source_mix_query_on_sample_corpus(spark, small_dir):
    rows = read_rows(small_dir, "documents", "doc_id", "text", "lang", "source")
    weights = {
        source: i % 3 + 1 for i, source in enumerate(sorted({row[3] for row in rows}))
    }
    check_usage(queries.source_mix(spark, small_dir), rows, weights)
