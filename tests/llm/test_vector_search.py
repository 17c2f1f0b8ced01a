"""Tests comparing pruned vector search with brute-force scoring of all pairs."""

import random
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkloom.llm import queries, vector_search
from linkloom.llm.vector_search import quantize, top_k
from tests.support import assert_same_rows, collect_rows, run_sql, create_df

SCORE_FUNCTIONS = {
    "inner_product": lambda pairs: sum(a * b for a, b in pairs),
    "euclidean": lambda pairs: -sum((a - b) ** 2 for a, b in pairs),
}


def create_vectors_df(spark, rows):
    conflicting_columns = {
        name: F.lit(name)
        for name in ("score", "rank", "tile", "row", "column", "query_id")
    }
    return create_df(spark, rows, "vec_id BIGINT, vector ARRAY<BIGINT>").withColumns(
        conflicting_columns
    )


def check_search(spark, metric, k, count):
    rng = random.Random(count)
    valid_rows = [
        (n - 9, [rng.randint(-3, 3) for _ in range(rng.choice([3, 40, 40]))])
        for n in range(count)
    ]
    valid_rows += [(1000 + n, [2] * 40) for n in range(count // 2)] + [
        (2000, []),
        (2001, [0]),
        valid_rows[1],
    ]
    # Scores this large are indistinguishable in double precision.
    valid_rows += [(3000 + n, [2**29, n]) for n in range(3)]
    vectors_df = create_vectors_df(
        spark,
        [*valid_rows, (None, [9]), (4002, None), (4005, [1, None]), (4008, [2**62])],
    )
    expected = []
    for query_id, query in {
        i: vector for i, vector in valid_rows if i % 3 == 0
    }.items():
        scored = [
            (-SCORE_FUNCTIONS[metric](zip_longest(query, v, fillvalue=0)), i)
            for i, v in valid_rows
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    result_df = top_k(
        vectors_df.filter("vec_id % 3 = 0"),
        vectors_df,
        k,
        metric,
        query_block=50,
        candidate_block=200,
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize(("k", "count"), [(1, 400), (5, 400), (20, 4)])
@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_search_is_exact_with_ties_duplicates_and_invalid_vectors(
    spark, side_by_side, metric, k, count
):
    side_by_side(lambda **params: check_search(spark, **params))


def test_heavily_duplicated_row_is_distributed_across_blocks(spark, monkeypatch):
    original_search_block = vector_search._search_block

    def search_with_size_limit(query_block, candidates, k, metric):
        if len(candidates.ids) > 200:
            raise MemoryError(f"a block of {len(candidates.ids)} candidates")
        return original_search_block(query_block, candidates, k, metric)

    monkeypatch.setattr(vector_search, "_search_block", search_with_size_limit)
    vectors_df = create_vectors_df(
        spark, [(n, [n % 50]) for n in range(2000)] + [(-1, [60])] * 1000
    )
    result_df = top_k(
        vectors_df.filter("vec_id = 2"), vectors_df, 3, candidate_block=100
    )
    assert_same_rows(
        collect_rows(result_df), [(2, rank, -1, 120) for rank in (1, 2, 3)]
    )


def test_bounds_prune_most_pairs_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(0)
    exact_pair_counts = []
    original_products = vector_search._products
    vectors = rng.integers(-99, 99, (20, 64)).repeat(100, axis=0) + rng.integers(
        -9, 9, (2000, 64)
    )
    arrow_table = pa.table(
        {"vec_id": rng.permutation(2000), "vector": vectors.tolist()}
    )
    block = vector_search._VectorBlock.of(arrow_table, 64, (32, 8, 2))

    def products_spy(left, right, rows, columns):
        exact_pair_counts.append(len(rows) * (left.dtype == np.int64))
        return original_products(left, right, rows, columns)

    monkeypatch.setattr(vector_search, "_products", products_spy)
    vector_search._search_block(block.part(slice(40)), block, 5, "inner_product")
    assert sum(exact_pair_counts) < 0.15 * 40 * 2000


def test_quantize_returns_null_for_unrepresentable_components(spark):
    embeddings_df = create_df(
        spark,
        [([0.5, -0.001, None, float("nan"), float("-inf"), 3e38],)],
        "embedding ARRAY<FLOAT>",
    )
    assert collect_rows(embeddings_df.select(quantize(F.col("embedding"), 256))) == [
        ([128, -1, None, None, None, None],)
    ]


def test_top_inner_products_matches_reference_sql(spark, medium_dir):
    expected = collect_rows(run_sql(queries.TOP_INNER_PRODUCTS_SQL, medium_dir))
    assert expected
    assert_same_rows(
        collect_rows(queries.top_inner_products(spark, medium_dir)), expected
    )
