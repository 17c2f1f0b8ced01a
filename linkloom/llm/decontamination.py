"""Find documents that contain benchmark test items, even with their sentences reordered.

A *seed* is an n-gram of ``min_match`` words. Documents and items are joined on shared seeds, and each
candidate pair is compared by greedy string tiling: the longest matches are marked first, and no word
is marked twice (Wise 1993). An item has leaked if tiles cover enough of it, in any order.

Words are lowercase alphanumeric tokens, compared by 64-bit hash. The corpus is scanned once, and the
scan emits only the seeds that pass a fixed-size bitmap filter built from the benchmark's seeds.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    SubstringHasher,
    WordTokenizer,
    concat_ranges,
    mix64,
    iter_text_chunks,
)
from linkloom.llm.documents import DOC_KEY_TYPE, doc_key, text_bytes, exclude_docs
from linkloom.llm.plans import LookupTable, lean
from linkloom.plans.scratch import materialize, materialize_with_count, scoped
from linkloom.plans.skew import skew_join

# Cap the filter at 2 ** 28 bits (32 MB). Larger benchmarks send more false positives to the join.
MAX_FILTER_BITS = 28

_INITIAL_SEARCH_LENGTH = 16
_KARP_RABIN_BASE = 1_000_003
_KARP_RABIN_PRIME = (1 << 61) - 1

_TILES_TYPE = pa.list_(
    pa.struct(
        [("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]
    )
)

Tile = tuple[int, int, int]


def _rolling_hashes(words: Mapping[int, int], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and Karp-Rabin hash of every window of ``length`` consecutive words."""
    outgoing_weight = pow(_KARP_RABIN_BASE, length, _KARP_RABIN_PRIME)
    hash_value = run_length = 0
    for pos, word in words.items():
        hash_value, run_length = (
            (hash_value * _KARP_RABIN_BASE + word, run_length + 1)
            if pos - 1 in words
            else (word, 1)
        )
        if run_length > length:
            hash_value -= words[pos - length] * outgoing_weight
        hash_value %= _KARP_RABIN_PRIME
        if run_length >= length:
            yield pos - length + 1, hash_value


def greedy_string_tiling(
    item: Mapping[int, int], doc: Mapping[int, int], min_match: int
) -> list[Tile]:
    """Return ``(item_start, doc_start, length)`` tiles, longest first, using running Karp-Rabin matching.

    Both inputs map positions to words in ascending order; words that cannot match may be omitted.
    Ties in length are broken by earliest position in the item, then in the document.
    """
    item, doc, tiles = dict(item), dict(doc), []

    def words_match(item_pos: int, doc_pos: int) -> bool:
        return item_pos in item and item[item_pos] == doc.get(doc_pos)

    def enqueue_match(item_start: int, doc_start: int) -> None:
        if not words_match(item_start - 1, doc_start - 1):
            length = 0
            while words_match(item_start + length, doc_start + length):
                length += 1
            if length >= search_length:
                heapq.heappush(matches, (-length, item_start, doc_start))

    search_length = 2 * max(_INITIAL_SEARCH_LENGTH, min_match)
    while search_length > min_match and item:
        search_length, matches, starts_by_hash = (
            max(search_length // 2, min_match),
            [],
            defaultdict(list),
        )
        for item_start, hash_value in _rolling_hashes(item, search_length):
            starts_by_hash[hash_value].append(item_start)
        for doc_start, hash_value in _rolling_hashes(doc, search_length):
            for item_start in starts_by_hash.get(hash_value, ()):
                enqueue_match(item_start, doc_start)
        while matches and item:
            neg_length, item_start, doc_start = heapq.heappop(matches)
            offsets = range(-neg_length)
            if all(
                words_match(item_start + offset, doc_start + offset)
                for offset in offsets
            ):
                tiles.append((item_start, doc_start, len(offsets)))
                for offset in offsets:
                    del item[item_start + offset], doc[doc_start + offset]
            else:
                # This match overlaps a longer tile, so requeue its unmarked parts.
                for offset in offsets:
                    enqueue_match(item_start + offset, doc_start + offset)
    return tiles


class _SeedHasher:
    """Hashes the words and seeds of texts."""

    def __init__(self, min_match: int) -> None:
        self._find = WordTokenizer()
        self._hash = SubstringHasher()
        self._length = min_match

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the word hashes and seed hashes of each text."""
        codes, starts, ends, bounds = self._find(texts)
        words = self._hash(codes, starts, ends)
        seeds = np.zeros(max(len(words) - self._length + 1, 0), np.uint64)
        for offset in range(self._length):
            seeds = seeds * GOLDEN_RATIO_64 + words[offset : offset + len(seeds)]
        counts = np.maximum(np.diff(bounds) - self._length + 1, 0)
        seeds = mix64(seeds[concat_ranges(bounds[:-1], counts)])
        return (
            pa.ListArray.from_arrays(bounds.astype(np.int32), words.view(np.int64)),
            pa.ListArray.from_arrays(
                np.append(0, np.cumsum(counts)).astype(np.int32), seeds.view(np.int64)
            ),
        )


def _hash_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return ``(item_id, words, seeds, item)``, where ``item`` is a hash shared by items with identical words."""

    def hash_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = _SeedHasher(min_match)
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                [chunk["item_id"], *hasher(chunk["text"])],
                ["item_id", "words", "seeds"],
            )

    texts = benchmark.select(F.col("item_id").cast("long"), text_bytes())
    items = texts.mapInArrow(
        hash_batches, "item_id BIGINT, words ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
    )
    return items.filter(F.size("seeds") > 0).withColumn("item", F.xxhash64("words"))


def _find_candidate_seeds(
    docs: DataFrame, seeds: DataFrame, seed_count: int, min_match: int
) -> DataFrame:
    """Return ``(doc, seed, doc_starts)`` for every document seed in the benchmark, plus a few false positives."""
    hash_bits = min(MAX_FILTER_BITS, seed_count.bit_length() + 11)
    cell = F.shiftright(F.col("seed").bitwiseAND((1 << hash_bits) - 1), 6)
    cells = seeds.groupBy(cell.alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits")
    )
    nonzero_cells = cells.toArrow()
    bitmap = np.zeros(1 << hash_bits - 6, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def filter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = _SeedHasher(min_match)

        def filter_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            _, seed_lists = hasher(chunk["text"])
            hashes = seed_lists.values.to_numpy()
            bounds = seed_lists.offsets.to_numpy()
            hit_indices = np.flatnonzero(
                broadcast_bitmap.value[hashes >> 6 & len(broadcast_bitmap.value) - 1]
                >> (hashes & 63)
                & 1
            )
            row_indices = np.searchsorted(bounds, hit_indices, "right") - 1
            starts = (hit_indices - bounds[row_indices]).astype(np.int32)
            return pa.record_batch(
                {
                    "doc": chunk["doc"].take(row_indices),
                    "seed": hashes[hit_indices],
                    "start": starts,
                }
            )

        for batch in batches:
            yield pa.concat_batches(
                [filter_chunk(chunk) for chunk in iter_text_chunks([batch])]
            )

    hits = docs.select(doc_key(), text_bytes()).mapInArrow(
        filter_batches, f"doc {DOC_KEY_TYPE}, seed BIGINT, start INT"
    )
    return hits.groupBy("doc", "seed").agg(F.collect_set("start").alias("doc_starts"))


def _compute_tiles(pairs: DataFrame, min_match: int) -> DataFrame:
    """Compute ``(doc, item, tiles)`` from each pair's item ``words`` and ``shared`` seeds."""

    def tile_pair(words: list[int], shared_seeds: list[dict]) -> list[Tile]:
        # Every word of a tile lies in a shared seed, so the rest of the document can be omitted.
        start_pairs = (
            (seed["item_starts"][0], doc_start)
            for seed in shared_seeds
            for doc_start in seed["doc_starts"]
        )
        doc = {
            doc_start + offset: words[item_start + offset]
            for item_start, doc_start in start_pairs
            for offset in range(min_match)
        }
        return greedy_string_tiling(
            dict(enumerate(words)), dict(sorted(doc.items())), min_match
        )

    def tile_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = [
                tile_pair(words.as_py(), shared_seeds.as_py())
                for words, shared_seeds in zip(batch["words"], batch["shared"])
            ]
            yield batch.select(["doc", "item"]).append_column(
                "tiles", pa.array(tiles, _TILES_TYPE)
            )

    tiles_type = "ARRAY<STRUCT<item_start: INT, doc_start: INT, length: INT>>"
    return pairs.mapInArrow(
        tile_batches, f"doc {DOC_KEY_TYPE}, item BIGINT, tiles {tiles_type}"
    )


@lean
@scoped
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.6,
    stock_items: int = 16,
) -> DataFrame:
    """Return ``(doc, item_id, coverage, tiles)`` where tiles cover at least ``min_coverage`` of an item's words.

    Tiles span at least ``min_match`` words, so shorter or null items are never reported. Documents
    and items with a null id are compared normally, and duplicate rows produce a single result.

    A seed found in more than ``stock_items`` items, such as a common question prefix, is a stock phrase.
    It does not generate candidate pairs unless stock phrases alone could reach ``min_coverage`` for the
    item, but it is still used for tiling. ``stock_items`` does not affect the result.
    """
    hashed_items = materialize(_hash_benchmark_items(benchmark, min_match))
    unique_items = materialize(hashed_items.drop("item_id").dropDuplicates(["item"]))
    seed_positions = unique_items.select(
        "item",
        F.size("words").alias("n_words"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    seeds, seed_count = materialize_with_count(
        seed_positions.groupBy("item", "n_words", "seed").agg(
            F.collect_list("start").alias("item_starts")
        )
    )
    hits = materialize(_find_candidate_seeds(docs, seeds, seed_count, min_match))

    covered_positions = F.flatten(
        F.transform(
            "item_starts", lambda start: F.sequence(start, start + min_match - 1)
        )
    )
    is_stock = F.col("count") > stock_items
    seeds_with_counts = materialize(
        skew_join(seeds, seeds.groupBy("seed").count(), "seed", key_rows=seed_count)
    )
    stock_word_count = F.size(
        F.array_distinct(F.flatten(F.collect_list(F.when(is_stock, covered_positions))))
    )
    stock_coverage = seeds_with_counts.groupBy("item").agg(
        stock_word_count.alias("stock_words")
    )
    blocking_seeds = seeds_with_counts.join(stock_coverage, "item").filter(
        ~is_stock | (F.col("stock_words") / F.col("n_words") >= min_coverage)
    )
    candidates = materialize(
        LookupTable(
            blocking_seeds.select(
                "seed",
                "item",
                "n_words",
                "stock_words",
                F.size(covered_positions).alias("words"),
            )
        )
        .join(hits.select("doc", "seed"), "seed", hot_keys=True)
        .groupBy("doc", "item", "n_words", "stock_words")
        .agg(F.sum("words").alias("words"))
        .filter(
            (F.col("words") + F.col("stock_words")) / F.col("n_words") >= min_coverage
        )
        .select("doc", "item")
    )

    pairs = materialize(
        LookupTable(seeds.drop("n_words"))
        .join(candidates, "item", hot_keys=True)
        .join(hits, ["doc", "seed"])
        .groupBy("doc", "item")
        .agg(F.collect_list(F.struct("item_starts", "doc_starts")).alias("shared"))
    )
    tiled_pairs = materialize(
        _compute_tiles(
            LookupTable(unique_items.select("item", "words")).join(
                pairs, "item", hot_keys=True
            ),
            min_match,
        )
    )
    item_lookup = LookupTable(
        hashed_items.select(
            "item", "item_id", F.size("words").alias("n_words")
        ).distinct()
    )
    coverage = F.aggregate(
        "tiles", F.lit(0), lambda acc, tile: acc + tile["length"]
    ) / F.col("n_words")
    leaks = item_lookup.join(tiled_pairs, "item", hot_keys=True).select(
        "doc", "item_id", coverage.alias("coverage"), "tiles"
    )
    return leaks.filter(F.col("coverage") >= min_coverage)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.6
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`."""
    return exclude_docs(docs, find_leaks(docs, benchmark, min_match, min_coverage))
