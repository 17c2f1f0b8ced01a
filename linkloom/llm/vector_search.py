"""Exact top-k search over integer vectors, pruned by segment statistics at several resolutions.

If two vectors are split into segments of length w, their squared distance is at least the sum over segments of
``w * ((mean - mean')**2 + (std - std')**2)`` (Hwang, Han and Ahn 2012). Since the norms are known, this
also gives an upper bound on the inner product. Shorter segments cost more but give tighter bounds, so
pairs are pruned from coarse to fine, and only the remaining pairs are scored exactly.

Queries and candidates are compared in blocks of bounded size, regardless of duplicate ids or vectors.
Nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import concat_ranges
from linkloom.plans.ordering import top_per_group
from linkloom.plans.scratch import materialize_with_count
from linkloom.plans.skew import number_duplicates

# If both squared norms are below this limit, the score fits in 64 bits under either metric.
MAX_SQUARED_NORM = 2.0**60

_METRICS = ("inner_product", "euclidean")
# Scaled by both norms and added to every bound. It exceeds any double-precision rounding error.
_ROUNDING_MARGIN = 1e-9
_CANDIDATE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 4096
# Above this fraction of all pairs, a full matrix multiplication is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 1 / 16


def quantize(vector: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or could overflow 64 bits."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**62, F.floor(x)))


class _VectorBlock(NamedTuple):
    """Vectors sorted by ascending id, with their squared norms and segment statistics for each resolution."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    summaries: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, dimensions: int, widths: Sequence[int]) -> _VectorBlock:
        rows = rows.sort_by("vec_id")
        lists = rows["vector"].combine_chunks()
        vectors = np.zeros((len(lists), dimensions), np.int64)
        vectors.ravel()[
            concat_ranges(
                np.arange(len(lists)) * dimensions, lists.value_lengths().to_numpy()
            )
        ] = lists.flatten()
        norms = np.einsum("ij,ij->i", vectors, vectors)
        margin = np.sqrt(_ROUNDING_MARGIN * norms)[:, None]
        summaries = []
        for width in widths:
            segments = vectors.reshape(len(vectors), -1, width) * math.sqrt(width)
            summaries.append(
                np.hstack([segments.mean(axis=2), segments.std(axis=2), margin])
            )
        return cls(rows["vec_id"].to_numpy(), vectors, norms, summaries)

    def part(self, rows: slice) -> _VectorBlock:
        return _VectorBlock(
            self.ids[rows],
            self.vectors[rows],
            self.norms[rows],
            [s[rows] for s in self.summaries],
        )


def _products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the inner product of ``left[rows[i]]`` and ``right[columns[i]]`` for each i."""
    if left.dtype == float and len(rows) > _DENSITY_THRESHOLD * len(left) * len(right):
        return (left @ right.T)[rows, columns]
    products = np.empty(len(rows), left.dtype)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _search_block(
    queries: _VectorBlock, candidates: _VectorBlock, k: int, metric: str
) -> np.ndarray:
    """Return each query's top ``k`` candidates in a block as three rows: query ids, candidate ids and scores."""
    best = np.empty((3, 0), np.int64)
    # Candidates are scanned by ascending id, so a later one must strictly beat the query's k-th best score.
    thresholds = np.full(len(queries.ids), np.iinfo(np.int64).min)
    start = 0
    while start < len(candidates.ids):
        # Start with small batches to establish pruning thresholds for the later ones.
        batch = candidates.part(
            slice(start, start + min(max(start, k + 1), _CANDIDATE_BATCH_SIZE))
        )
        start += len(batch.ids)
        rows, columns = np.nonzero(queries.ids[:, None] != batch.ids)
        if metric == "euclidean":
            min_products = (
                thresholds[rows] + queries.norms[rows] + batch.norms[columns]
            ) / 2
        else:
            min_products = thresholds[rows]
        for query_summary, batch_summary in zip(queries.summaries, batch.summaries):
            unpruned = np.flatnonzero(
                _products(query_summary, batch_summary, rows, columns) >= min_products
            )
            rows = rows[unpruned]
            columns = columns[unpruned]
            min_products = min_products[unpruned]
        scores = _products(queries.vectors, batch.vectors, rows, columns)
        if metric == "euclidean":
            scores = 2 * scores - queries.norms[rows] - batch.norms[columns]

        best = np.hstack(
            [
                best,
                np.stack([rows, batch.ids[columns], scores])[
                    :, scores >= thresholds[rows]
                ],
            ]
        )
        best = best[:, np.lexsort([best[1], -best[2], best[0]])]
        rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        thresholds[best[0, rank == k - 1]] = best[2, rank == k - 1] + 1
        best = best[:, rank < k]
    return np.stack([queries.ids[best[0]], best[1], best[2]])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.filter(F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    segment_widths: Sequence[int] = (32, 8, 2),
    query_block: int = 1024,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs have ``vec_id`` and an integer ``vector``. The score is the ``inner_product`` or, for
    ``euclidean``, the negative squared distance. Ties go to the smaller id, and a query never matches its
    own id. Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped, as
    are vectors whose norm could overflow a score. Duplicate candidates are matched once per
    occurrence, while queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if metric not in _METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {_METRICS}")
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df, query_count = materialize_with_count(number_duplicates(unique_queries))
    candidate_df, candidate_count = materialize_with_count(
        number_duplicates(_filter_valid_vectors(candidates))
    )
    block_counts = {
        "row": query_count // query_block + 1,
        "column": candidate_count // candidate_block + 1,
    }

    def to_tiles(vectors: DataFrame, axis: str, other_axis: str) -> DataFrame:
        bucketed = vectors.withColumn(
            axis, F.pmod(F.xxhash64("copy_no"), F.lit(block_counts[axis]))
        )
        replicated = bucketed.withColumn(
            other_axis,
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_axis] - 1))),
        )
        tiled = replicated.select(
            (F.col("row") * block_counts["column"] + F.col("column")).alias("tile"),
            "vec_id",
            "vector",
        )
        return tiled.repartition(num_partitions, "tile")

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        matches = np.empty((3, 0), np.int64)
        tables = (query_rows, candidate_rows)
        if query_rows.num_rows and candidate_rows.num_rows:
            max_length = max(
                table["vector"].combine_chunks().value_lengths().to_numpy().max()
                for table in tables
            )
            alignment = math.lcm(*segment_widths)
            dimensions = alignment * max(1, math.ceil(max_length / alignment))
            matches = _search_block(
                *(
                    _VectorBlock.of(table, dimensions, segment_widths)
                    for table in tables
                ),
                k,
                metric,
            )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    num_partitions = min(
        2 * math.prod(block_counts.values()),
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    tiles = (
        to_tiles(query_df, "row", "column")
        .groupBy("tile")
        .cogroup(to_tiles(candidate_df, "column", "row").groupBy("tile"))
    )
    matches = tiles.applyInArrow(
        search_tile, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    top_matches = top_per_group(matches, "query_id", [F.desc("score"), "vec_id"], k)
    return top_matches.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )
