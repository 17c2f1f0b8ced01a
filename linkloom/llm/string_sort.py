"""Vectorized multikey quicksort (Bentley and Sedgewick 1997) that splits all partitions of a level at once."""

from __future__ import annotations

import numpy as np

from linkloom.llm.arrays import concat_ranges

TOKEN_BYTES = 8


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix lexicographically, comparing one 8-byte token at a time.

    Returns the sort indices and the longest common prefix (LCP) array: the number of leading tokens
    each sorted row shares with the previous one. Each partition is split three ways on one token, and
    only rows equal to the pivot advance to the next token, so no common prefix is compared twice.
    """
    tokens = strings.view(">u8")
    n_rows, n_tokens = tokens.shape
    order = np.arange(n_rows)
    lcp = np.full(n_rows, n_tokens)
    lcp[:1] = 0
    if n_rows < 2:
        return order, lcp
    rng = np.random.default_rng(0)
    rows = np.arange(n_rows)
    keys = tokens[:, 0].astype(np.uint64)
    start = np.array([0])
    size = np.array([n_rows])
    depth = np.array([0])
    while len(rows):
        offsets = np.cumsum(size) - size
        pivot = np.repeat(
            keys[offsets + (rng.random(len(size)) * size).astype(np.int64)], size
        )
        is_less, is_greater = keys < pivot, keys > pivot
        n_less, n_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int32)
            for mask in (is_less, is_greater)
        )
        equal_start = start + n_less
        greater_start = start + size - n_greater
        lcp[equal_start[n_less > 0]] = depth[n_less > 0]
        lcp[greater_start[n_greater > 0]] = depth[n_greater > 0]

        # Stably reorder the rows as less, greater, equal so that each new partition stays contiguous.
        permutation = np.concatenate(
            [
                np.flatnonzero(mask)
                for mask in (is_less, is_greater, ~(is_less | is_greater))
            ]
        )
        rows, keys = rows[permutation], keys[permutation]
        n_equal = size - n_less - n_greater
        equal_slice = slice(len(rows) - n_equal.sum(), None)
        keys[equal_slice] = tokens[
            rows[equal_slice], np.repeat(np.minimum(depth + 1, n_tokens - 1), n_equal)
        ]
        start = np.concatenate([start, greater_start, equal_start])
        size = np.concatenate([n_less, n_greater, n_equal])
        depth = np.concatenate([depth, depth, depth + 1])

        is_sorted = (size < 2) | (depth == n_tokens)
        if is_sorted.any():
            is_row_sorted = np.repeat(is_sorted, size)
            order[concat_ranges(start[is_sorted], size[is_sorted])] = rows[
                is_row_sorted
            ]
            active_rows = np.flatnonzero(~is_row_sorted)
            active_partitions = np.flatnonzero(~is_sorted)
            rows, keys = rows[active_rows], keys[active_rows]
            start = start[active_partitions]
            size = size[active_partitions]
            depth = depth[active_partitions]
    return order, lcp
