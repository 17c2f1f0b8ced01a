"""Deduplicate substrings across documents with a distributed suffix array, keeping the earliest document's copy.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is its minimizer: the substring of about
half that length with the smallest hash, so equal windows have equal anchors. Only suffixes that start
at anchors are shuffled (Grabowski and Raniszewski 2015), one in fourteen by default. Each suffix record
includes the bytes of every window anchored there, which keeps the result exact.

1. Splitters sampled from the suffixes range-partition them into evenly sized buckets. The sort key is
   the leading tokens plus a salt, so a very frequent passage is spread over buckets without causing skew.
2. Each bucket is sorted with multikey quicksort, which makes equal windows adjacent.
3. Suffixes that share an anchor with a splitter may have duplicates in the next bucket. A join compares
   their windows across the boundary, with each bucket contributing only its earliest document per window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    to_binary_array,
    flatten_bytes,
    reduce_over_runs,
    concat_ranges,
    mix64,
)
from linkloom.llm.documents import doc_id, text_bytes
from linkloom.llm.plans import LookupTable, lean
from linkloom.llm.string_sort import TOKEN_BYTES, multikey_quicksort
from linkloom.plans.ordering import number_rows
from linkloom.plans.scratch import materialize, materialize_with_count, scoped
from linkloom.plans.skew import skew_join

# Limits how many splitters are collected and broadcast at once. More buckets require more passes.
MAX_BUCKETS_PER_PASS = 1_000_000

_SAMPLES_PER_BUCKET = 32
_BUCKETS_PER_TASK = 4
_POSITION_BITS = 16
_WINDOWS_PER_CHUNK = 1 << (_POSITION_BITS - 1)
_SUFFIXES_PER_FLUSH = 250_000


class _Suffixes(NamedTuple):
    """A columnar batch of anchored suffixes: :class:`_SuffixLayout` records, document ids and byte offsets."""

    records: np.ndarray
    docs: np.ndarray
    places: np.ndarray

    def take(self, selection: np.ndarray | slice) -> _Suffixes:
        return _Suffixes(*(column[selection] for column in self))

    @staticmethod
    def join(parts: list[_Suffixes]) -> _Suffixes:
        return _Suffixes(*map(np.concatenate, zip(*parts)))

    def lots(self) -> np.ndarray:
        """Return a pseudorandom salt for each suffix, deterministic across task retries."""
        return mix64(
            self.docs.view(np.uint64) * GOLDEN_RATIO_64 + self.places.astype(np.uint64)
        )

    def packed(self) -> bytes:
        return pa.compress(
            b"".join(column.tobytes() for column in self), "zstd", asbytes=True
        )

    @staticmethod
    def unpacked(block: bytes, count: int, width: int) -> _Suffixes:
        data = pa.decompress(block, count * (width + 12), "zstd", asbytes=True)
        records = np.frombuffer(data, np.uint8, count * width).reshape(count, width)
        doc_ids = np.frombuffer(data, np.int64, count, count * width)
        return _Suffixes(
            records, doc_ids, np.frombuffer(data, np.int32, count, count * (width + 8))
        )


@dataclass(frozen=True)
class _SuffixLayout:
    """Binary layout of a suffix record: ``window`` bytes starting at the anchor, then the ``reach`` bytes before it.

    Bytes outside the suffix's windows are zeroed. The record ends with two 16-bit integers: the
    distances from the anchor back to the start of its first and last window.
    """

    window: int

    @property
    def anchor(self) -> int:
        return TOKEN_BYTES * max(1, self.window // (2 * TOKEN_BYTES))

    @property
    def reach(self) -> int:
        return self.window - self.anchor

    @property
    def width(self) -> int:
        return _align_to_token_size(self.window + self.reach + 4)

    def suffixes(self, batches: Batches) -> Iterator[_Suffixes]:
        """Yield anchored suffixes, processing the text in bounded chunks regardless of document length."""
        for batch in batches:
            data, doc_offsets = flatten_bytes(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            for base in range(0, len(data) - self.window + 1, _WINDOWS_PER_CHUNK):
                chunk = data[base : base + _WINDOWS_PER_CHUNK + self.window - 1]
                window_anchors = self._anchors(chunk)
                first_starts = np.flatnonzero(np.diff(window_anchors, prepend=-1) != 0)
                anchors = window_anchors[first_starts]
                last_starts = np.append(first_starts[1:], len(window_anchors)) - 1
                # Keep only windows that lie entirely within the anchor's document.
                doc_idx = np.searchsorted(doc_offsets, base + anchors, "right") - 1
                first_starts = np.maximum(first_starts, doc_offsets[doc_idx] - base)
                last_starts = np.minimum(
                    last_starts, doc_offsets[doc_idx + 1] - base - self.window
                )
                is_valid = first_starts <= last_starts
                anchors = anchors[is_valid]
                doc_idx = doc_idx[is_valid]
                records = self._records(
                    chunk,
                    anchors,
                    anchors - first_starts[is_valid],
                    anchors - last_starts[is_valid],
                )
                yield _Suffixes(
                    records,
                    doc_ids[doc_idx],
                    (base + anchors - doc_offsets[doc_idx]).astype(np.int32),
                )

    def _anchors(self, chunk: np.ndarray) -> np.ndarray:
        """Return the position of each window's anchor, breaking hash ties by leftmost position."""
        count = len(chunk) - self.anchor + 1
        tokens = sliding_window_view(chunk, TOKEN_BYTES).view("<u8")[:, 0].copy()
        hashes = np.zeros(count, np.uint64)
        for offset in range(0, self.anchor, TOKEN_BYTES):
            hashes += tokens[offset : offset + count]
            hashes *= GOLDEN_RATIO_64
        position_mask = np.uint64((1 << _POSITION_BITS) - 1)
        hashes = (hashes & ~position_mask) | np.arange(count, dtype=np.uint64)
        n_covered = 1
        while n_covered <= self.reach:
            step = min(n_covered, self.reach + 1 - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        return (hashes & position_mask).view(np.int64)

    def _records(
        self,
        chunk: np.ndarray,
        anchors: np.ndarray,
        max_lookback: np.ndarray,
        min_lookback: np.ndarray,
    ) -> np.ndarray:
        """Build records for anchors whose windows start ``min_lookback`` to ``max_lookback`` bytes before them."""
        span = self.reach + self.window
        context = sliding_window_view(np.pad(chunk, self.reach), span)[anchors]
        lookbacks = np.arange(self.reach + 1)[:, None]
        columns = np.arange(span)
        context *= (columns >= self.reach - lookbacks).take(max_lookback, 0) & (
            columns < span - lookbacks
        ).take(min_lookback, 0)
        records = np.zeros((len(anchors), self.width), np.uint8)
        records[:, : self.window], records[:, self.window : span] = (
            context[:, self.reach :],
            context[:, : self.reach],
        )
        records.view("<u2")[:, -2], records.view("<u2")[:, -1] = (
            max_lookback,
            min_lookback,
        )
        return records

    def leads(self, suffixes: _Suffixes) -> np.ndarray:
        """Return the ``max_lookback`` and ``min_lookback`` stored in each record."""
        return suffixes.records.view("<u2")[:, -2:].T.astype(np.int64)

    def sort_keys(self, suffixes: _Suffixes) -> np.ndarray:
        """Return the range-partitioning keys: the anchor bytes followed by the salt."""
        salts = suffixes.lots().astype(">u8")[:, None].view(np.uint8)
        return np.hstack([suffixes.records[:, : self.anchor], salts])

    def windows(self, suffixes: _Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every window of the suffixes, padded to whole tokens, with its suffix index and start offset."""
        max_lookback, min_lookback = self.leads(suffixes)
        suffix_idx = np.repeat(
            np.arange(len(max_lookback)), max_lookback - min_lookback + 1
        )
        lookbacks = concat_ranges(min_lookback, max_lookback - min_lookback + 1)
        context = np.roll(
            suffixes.records[:, : self.window + self.reach], self.reach, axis=1
        )
        windows = np.zeros(
            (len(suffix_idx), _align_to_token_size(self.window)), np.uint8
        )
        windows[:, : self.window] = sliding_window_view(context, self.window, axis=1)[
            suffix_idx, self.reach - lookbacks
        ]
        return windows, suffix_idx, suffixes.places[suffix_idx] - lookbacks


def _align_to_token_size(size: int) -> int:
    return TOKEN_BYTES * math.ceil(size / TOKEN_BYTES)


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def _sample_splitters(
    texts: DataFrame, layout: _SuffixLayout, bucket_suffixes: int
) -> tuple[DataFrame, int]:
    """Return ``(bucket, key)`` with the lower bound of every bucket except the first, and the bucket count."""
    samples_per_bucket = min(_SAMPLES_PER_BUCKET, bucket_suffixes)
    sample_modulus = np.uint64(bucket_suffixes // samples_per_bucket)

    def sample_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = [
                part.take(part.lots() % sample_modulus == 0)
                for part in layout.suffixes([batch])
            ]
            yield pa.record_batch(
                {"key": to_binary_array(layout.sort_keys(_Suffixes.join(samples)))}
            )

    keys, n_keys = materialize_with_count(texts.mapInArrow(sample_keys, "key BINARY"))
    splitters = number_rows(keys, ["key"]).filter(
        F.col("position") % samples_per_bucket == 0
    )
    return (
        splitters.select(
            F.expr(f"position div {samples_per_bucket}").alias("bucket"), "key"
        ),
        n_keys // samples_per_bucket + 1,
    )


def _partition_suffixes(
    suffixes: Iterator[_Suffixes], layout: _SuffixLayout, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Range-partition suffixes into compressed blocks per bucket, skipping those outside ``bounds``."""

    def flush() -> pa.RecordBatch:
        buckets = np.concatenate([bucket for bucket, _ in buffer])
        bucketed = _Suffixes.join([part for _, part in buffer]).take(
            np.argsort(buckets, kind="stable")
        )
        bucket_ids, counts = np.unique(buckets, return_counts=True)
        blocks = [
            bucketed.take(slice(end - count, end)).packed()
            for count, end in zip(counts, np.cumsum(counts))
        ]
        return pa.record_batch(
            {
                "bucket": bucket_ids,
                "count": counts,
                "block": pa.array(blocks, pa.binary()),
            }
        )

    buffer, n_buffered = [], 0
    for part in suffixes:
        bucket = (
            np.searchsorted(
                _as_byte_strings(bounds),
                _as_byte_strings(layout.sort_keys(part)),
                "right",
            )
            - 1
        )
        in_range = np.flatnonzero((bucket >= 0) & (bucket < len(bounds) - 1))
        buffer.append((bucket[in_range].astype(np.int32), part.take(in_range)))
        n_buffered += len(in_range)
        if n_buffered >= _SUFFIXES_PER_FLUSH:
            yield flush()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield flush()


def _build_span_table(
    docs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    windows: pa.Array | None = None,
) -> pa.Table:
    if windows is None:
        windows = pa.nulls(len(docs), pa.binary())
    return pa.table(
        {
            "doc_id": docs,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "open": windows,
        }
    )


def _find_bucket_repeats(
    suffixes: _Suffixes, layout: _SuffixLayout, bounds: np.ndarray
) -> pa.Table:
    """Return the duplicate spans within a bucket, plus the ``open`` windows that need a cross-bucket check."""
    order, lcp = multikey_quicksort(suffixes.records)
    doc_ids = suffixes.docs[order]
    # Within a long duplicate span entire records match, which resolves all their windows at once.
    is_duplicate = doc_ids > reduce_over_runs(
        np.minimum, doc_ids, lcp < layout.width // TOKEN_BYTES
    )
    duplicates = suffixes.take(np.sort(order[is_duplicate]))
    candidates = suffixes.take(order[~is_duplicate])
    max_lookback, min_lookback = layout.leads(duplicates)
    tables = [
        _build_span_table(
            duplicates.docs,
            duplicates.places - max_lookback,
            duplicates.places - min_lookback + layout.window,
        )
    ]

    is_new_anchor = (
        np.diff(
            np.cumsum(lcp < layout.anchor // TOKEN_BYTES)[~is_duplicate], prepend=-1
        )
        > 0
    )
    is_shared = reduce_over_runs(
        np.minimum, candidates.docs, is_new_anchor
    ) < reduce_over_runs(np.maximum, candidates.docs, is_new_anchor)
    at_boundary = np.isin(
        _as_byte_strings(candidates.records[:, : layout.anchor]),
        _as_byte_strings(bounds[:, : layout.anchor]),
    )
    candidates = candidates.take(is_shared | at_boundary)
    at_boundary = at_boundary[is_shared | at_boundary]

    windows, suffix_idx, starts = layout.windows(candidates)
    order, lcp = multikey_quicksort(windows)
    doc_ids = candidates.docs[suffix_idx[order]]
    starts = starts[order]
    is_duplicate = doc_ids > reduce_over_runs(
        np.minimum, doc_ids, lcp < windows.shape[1] // TOKEN_BYTES
    )
    tables.append(
        _build_span_table(
            doc_ids[is_duplicate],
            starts[is_duplicate],
            starts[is_duplicate] + layout.window,
        )
    )
    is_unresolved = ~is_duplicate & at_boundary[suffix_idx[order]]
    join_keys = to_binary_array(windows[order[is_unresolved]])
    tables.append(
        _build_span_table(
            doc_ids[is_unresolved],
            starts[is_unresolved],
            starts[is_unresolved] + layout.window,
            join_keys,
        )
    )
    return pa.concat_tables(tables)


def _find_repeats_in_buckets(
    texts: DataFrame, layout: _SuffixLayout, splitters: DataFrame, buckets: range
) -> DataFrame:
    """Return the duplicate spans and unresolved boundary windows for a contiguous range of buckets."""
    sc = texts.sparkSession.sparkContext
    # The extra byte makes the last bucket's upper bound greater than every key.
    bounds = np.zeros((len(buckets) + 1, layout.anchor + TOKEN_BYTES + 1), np.uint8)
    bounds[-1] = 0xFF
    pass_splitters = splitters.filter(
        F.col("bucket").between(buckets.start, buckets.stop)
    ).toArrow()
    for bucket, key in zip(
        pass_splitters["bucket"].to_pylist(), pass_splitters["key"].to_pylist()
    ):
        bounds[bucket - buckets.start] = np.frombuffer(key + b"\0", np.uint8)
    broadcast_bounds = sc.broadcast(bounds)

    def partition_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _partition_suffixes(
            layout.suffixes(batches), layout, broadcast_bounds.value
        )

    def find_repeats(blocks: pa.Table) -> pa.Table:
        bucket = blocks["bucket"][0].as_py()
        compressed = zip(blocks["block"].to_pylist(), blocks["count"].to_pylist())
        suffixes = _Suffixes.join(
            [
                _Suffixes.unpacked(block, count, layout.width)
                for block, count in compressed
            ]
        )
        return _find_bucket_repeats(
            suffixes, layout, broadcast_bounds.value[bucket : bucket + 2]
        )

    n_partitions = max(
        min(len(buckets), sc.defaultParallelism), len(buckets) // _BUCKETS_PER_TASK
    )
    blocks = texts.mapInArrow(
        partition_batches, "bucket INT, count BIGINT, block BINARY"
    ).repartitionById(n_partitions, "bucket")
    return blocks.groupBy("bucket").applyInArrow(
        find_repeats, "doc_id BIGINT, start INT, end INT, open BINARY"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return ``(doc_id, spans)``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    run_start = F.max("opening").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = spans.withColumn("opening", new_run_start).withColumn("start", run_start)
    merged = runs.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


@lean
@scoped
def repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_suffixes: int = 100_000,
    passes: int = 2,
) -> DataFrame:
    """Return ``(doc_id, spans)``: maximal byte ranges covered by windows that also occur in a lower-id document.

    Ranges are sorted ``(start, end)`` pairs, zero-based and end-exclusive. Documents with no such
    ranges are omitted. ``bucket_suffixes`` controls task memory, typically about 500 bytes per suffix.
    Buckets are sorted in ``passes`` passes; each rescans the text but keeps only its own share of the
    shuffle data on disk. Neither setting affects the result.
    """
    if not TOKEN_BYTES <= min_bytes <= 4096:
        raise ValueError(f"min_bytes must be between {TOKEN_BYTES} and 4096")
    layout = _SuffixLayout(min_bytes)
    texts = docs.select(doc_id(), text_bytes()).filter(
        F.col("doc_id").isNotNull() & (F.length("text") >= min_bytes)
    )
    splitters, n_buckets = _sample_splitters(texts, layout, bucket_suffixes)
    buckets_per_pass = min(math.ceil(n_buckets / passes), MAX_BUCKETS_PER_PASS)
    pass_results = [
        materialize(
            _find_repeats_in_buckets(
                texts,
                layout,
                splitters,
                range(start, min(start + buckets_per_pass, n_buckets)),
            )
        )
        for start in range(0, n_buckets, buckets_per_pass)
    ]
    spans = reduce(DataFrame.union, pass_results)
    unresolved = spans.filter(F.col("open").isNotNull())
    first_doc_ids = unresolved.groupBy("open").agg(
        F.min("doc_id").alias("first_doc_id")
    )
    cross_bucket_spans = skew_join(unresolved, first_doc_ids, "open").filter(
        F.col("doc_id") > F.col("first_doc_id")
    )
    return _merge_spans(
        spans.filter(F.col("open").isNull())
        .unionByName(cross_bucket_spans.select(spans.columns))
        .drop("open")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the given byte ranges removed. ``spans`` must be sorted."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, **tuning: int
) -> DataFrame:
    """Remove each document's :func:`repeated_spans` and return ``(doc_id, n_bytes, spans, kept, text)``.

    Windows are matched against the original input and never cross document boundaries. Repeats within
    a single document are preserved. ``kept`` holds the exact remaining bytes. ``text`` decodes them as
    valid UTF-8, with a replacement character wherever a removal split a character. Documents with a
    null id have no ordering, so they are left intact and cause no removals from other documents.
    """
    span_lookup = LookupTable(repeated_spans(docs, min_bytes, **tuning))
    docs_with_spans = span_lookup.shuffle_join(
        docs.select(doc_id(), text_bytes()), "doc_id", "left"
    )
    deduplicated = docs_with_spans.withColumn(
        "spans", F.coalesce("spans", F.array())
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(F.col("text"), F.col("spans")).alias("kept"),
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )
