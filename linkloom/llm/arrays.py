"""Array helpers for executor tasks, which process text in bounded chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 128 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_BMP_SIZE = 0x10000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def reduce_over_runs(
    reducer: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce each run of consecutive values and repeat the result for every element of the run."""
    run_starts = np.flatnonzero(is_run_start)
    return np.repeat(
        reducer.reduceat(values, run_starts), np.diff(run_starts, append=len(values))
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(rows: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    data = pa.py_buffer(rows.tobytes())
    return pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, data]
    ).cast(pa.binary())


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values to strings, using the replacement character for malformed bytes."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def flatten_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets as in :func:`flatten_bytes`, with a line feed after each text."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, np.cumsum([0, *(len(text) + 1 for text in texts)])


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows whose ``text`` totals at most ``chunk_bytes`` plus one text."""
    for batch in batches:
        _, bounds = flatten_bytes(batch["text"])
        chunk_starts = np.flatnonzero(
            np.diff(bounds[:-1] // chunk_bytes, prepend=-1)
        ).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


class SubstringHasher:
    """Computes Karp-Rabin hashes of any number of substrings, in constant time per substring."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if len(self._powers) <= len(codes):
            size = len(codes) + CHUNK_BYTES
            self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64))
            self._inverses = np.cumprod(
                np.full(size, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[: len(codes)], out=prefix_sums[1:])
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts as spans of ``codes``. ``bounds[i]`` indexes the first word of text i."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class WordTokenizer:
    """Splits texts into lowercase alphanumeric tokens."""

    def __init__(self) -> None:
        characters = map(chr, range(_BMP_SIZE))
        self._folded = np.array(
            [ord(c.lower()[0]) if c.isalnum() else 0 for c in characters], np.uint32
        )

    def __call__(self, texts: pa.Array) -> TokenizedTexts:
        codes, bounds = flatten_code_points(decode_utf8(texts))
        normalized = np.where(
            codes < _BMP_SIZE, self._folded.take(codes, mode="clip"), codes
        )
        starts, ends = (
            np.flatnonzero(np.diff(normalized > 0, prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        return TokenizedTexts(normalized, starts, ends, np.searchsorted(starts, bounds))
