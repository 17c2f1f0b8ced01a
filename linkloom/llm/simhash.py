"""Group near-duplicate documents by their SimHash fingerprints (Charikar 2002).

Two fingerprints within a given Hamming distance share a variant that is at most half that distance
(rounded up) from each. Every distinct fingerprint therefore emits all its variants within that radius,
and a shuffle brings matching variants together.

The shuffle key is a variant's byte prefix. All variants of a fingerprint with the same prefix are
shuffled as one row, and the receiving task enumerates the suffixes: with a one-byte prefix, 37 rows
represent the 2,081 variants needed for distance 3. Oversized buckets, caused by a large corpus or a
large cluster of near-duplicates, are split by the next byte until they fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkloom.llm.arrays import GOLDEN_RATIO_64, Batches, iter_text_chunks
from linkloom.llm.documents import DOC_KEY_TYPE, deduplicate_by_key, doc_key, text_bytes
from linkloom.llm.groups import find_connected_components, star_links
from linkloom.llm.plans import LookupTable, lean
from linkloom.plans.scratch import materialize, materialize_with_count, scoped
from linkloom.plans.skew import skew_join

SEED = 42
BITS = 64

_SHINGLE_BATCH_SIZE = 60_000
_PREFILTER_BITS = 22


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in the XXH64 of more than half of the shingles, including duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc, fingerprint)`` for every row, with the fingerprint as a signed 64-bit integer."""

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 1 << 20):
            fingerprints = [
                compute_fingerprint(text, shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc": chunk["doc"],
                    "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
                }
            )

    return docs.select(doc_key(), text_bytes()).mapInArrow(
        fingerprint_batches, f"doc {DOC_KEY_TYPE}, fingerprint BIGINT"
    )


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return the XOR masks that flip up to ``radius`` of the lowest ``bits`` bits, fewest flips first."""
    return [
        sum(1 << bit for bit in positions)
        for flips in range(radius + 1)
        for positions in combinations(range(bits), flips)
    ]


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))


def _flipped_bit_count() -> Column:
    return F.bit_count(F.col("variant").bitwiseXOR(F.col("fingerprint")))


def _count_remaining_variants(bits: int, radius: int) -> Column:
    """Count the variants reachable by applying a variant's remaining flips to ``bits`` more bits."""
    return F.lit(
        [
            _hamming_ball_size(bits, radius - used_flips)
            for used_flips in range(radius + 1)
        ]
    )[_flipped_bit_count()]


def _expand_byte_variants(
    variants: DataFrame, lowest_bit: int, radius: int
) -> DataFrame:
    masks = F.slice(
        F.lit(_hamming_ball_masks(8, radius)).cast("array<long>"),
        1,
        _count_remaining_variants(8, radius),
    )
    variant = F.col("variant").bitwiseXOR(F.shiftleft("mask", lowest_bit))
    return variants.select(
        "fingerprint", "variant", F.explode(masks).alias("mask")
    ).select(
        "fingerprint",
        variant.alias("variant"),
        F.shiftright(variant, lowest_bit).alias("bucket"),
    )


def _enumerate_variants(
    bucket: pa.Table, masks: np.ndarray, suffix_bits: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(fingerprints, variants)`` arrays, with one row of in-bucket variants within ``radius`` per fingerprint."""
    fingerprints, base_variants, flips = (
        bucket[name].to_numpy() for name in ("fingerprint", "variant", "flips")
    )
    for used_flips in range(radius + 1):
        yield fingerprints[flips == used_flips], base_variants[
            flips == used_flips, None
        ] ^ masks[: _hamming_ball_size(suffix_bits, radius - used_flips)]


def _prefilter_slot(variants: np.ndarray) -> np.ndarray:
    return (
        (variants.view(np.uint64) * GOLDEN_RATIO_64)
        >> np.uint64(BITS - _PREFILTER_BITS)
    ).view(np.int64)


def _link_colliding_fingerprints(
    bucket: pa.Table, suffix_bits: int, max_distance: int
) -> pa.Table:
    """Link fingerprints whose variants collide in a bucket with ``suffix_bits`` bits left to enumerate.

    A fingerprint within ``max_distance // 2`` of a variant is within ``max_distance`` of all that emit it.
    One such fingerprint is the variant's representative, and the others link to it instead of pairwise.
    """
    inner_radius = max_distance // 2
    outer_radius = math.ceil(max_distance / 2)
    masks = np.array(_hamming_ball_masks(suffix_bits, outer_radius), np.int64)
    inner_variants = list(_enumerate_variants(bucket, masks, suffix_bits, inner_radius))
    unique_variants, first_indices = np.unique(
        np.concatenate([rows.ravel() for _, rows in inner_variants]), return_index=True
    )
    representatives = np.concatenate(
        [
            np.repeat(fingerprints, rows.shape[1])
            for fingerprints, rows in inner_variants
        ]
    )[first_indices]
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_prefilter_slot(unique_variants)] = True

    pairs = []
    for fingerprints, variants in _enumerate_variants(
        bucket, masks, suffix_bits, outer_radius
    ):
        rows, columns = np.divmod(
            np.flatnonzero(prefilter[_prefilter_slot(variants)]), variants.shape[1]
        )
        indices = np.searchsorted(unique_variants, variants[rows, columns], "right") - 1
        is_match = unique_variants[indices] == variants[rows, columns]
        pairs.append(
            np.stack([fingerprints[rows[is_match]], representatives[indices[is_match]]])
        )
    src, dst = np.concatenate(pairs, axis=1)
    distance = np.bitwise_count((src ^ dst).view(np.uint64))
    verified = (distance > 0) & (distance <= max_distance)
    return star_links(src[verified], dst[verified])


def _find_links_per_bucket(
    variants: DataFrame, suffix_bits: int, max_distance: int
) -> DataFrame:
    def link_bucket(bucket: pa.Table) -> pa.Table:
        return _link_colliding_fingerprints(bucket, suffix_bits, max_distance)

    return (
        variants.withColumn("flips", _flipped_bit_count())
        .groupBy("bucket")
        .applyInArrow(link_bucket, "src BIGINT, dst BIGINT")
    )


def find_fingerprint_links(
    distinct_fingerprints: DataFrame,
    max_distance: int = 3,
    bucket_variants: int = 4_000_000,
) -> DataFrame:
    """Return ``(src, dst)`` links that give the same connected components as all pairs within ``max_distance``.

    ``bucket_variants`` limits how many variants a task enumerates at a time, and does not affect the components.
    """
    radius = math.ceil(max_distance / 2)
    variants = distinct_fingerprints.select(
        "fingerprint", F.col("fingerprint").alias("variant")
    )
    links = []
    for suffix_bits in range(BITS - 8, -1, -8):
        variants = _expand_byte_variants(variants, suffix_bits, radius)
        bucket_sizes = variants.groupBy("bucket").agg(
            F.sum(_count_remaining_variants(suffix_bits, radius)).alias("load")
        )
        # A bucket with no suffix bits is a single variant, so its size is bounded by that variant's Hamming ball.
        oversized = LookupTable(
            bucket_sizes.filter(
                (F.col("load") > bucket_variants) & F.lit(suffix_bits > 0)
            ).select("bucket")
        )
        if not oversized.count:
            links.append(_find_links_per_bucket(variants, suffix_bits, max_distance))
            break
        links.append(
            _find_links_per_bucket(
                oversized.join(variants, "bucket", "anti", hot_keys=True),
                suffix_bits,
                max_distance,
            )
        )
        variants = oversized.join(variants, "bucket", "semi", hot_keys=True)
    return reduce(DataFrame.union, links).distinct()


@lean
@scoped
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **tuning: int
) -> DataFrame:
    """Return ``(doc, fingerprint, leader)`` for every row; ``doc`` and ``leader`` are document keys.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each group is a
    connected component, and its leader is the document with the smallest id. Documents with a null id
    are linked normally, but can be the leader only if every id in the group is null.
    """
    fingerprints, doc_count = materialize_with_count(
        fingerprint_documents(docs, shingle_words)
    )
    sort_key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = find_connected_components(
        find_fingerprint_links(distinct_fingerprints, max_distance, **tuning)
    )
    linked = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("id", "fingerprint"), "fingerprint"
        )
    )
    leaders = linked.groupBy("label").agg(F.min("first").alias("leading"))
    with_leaders = skew_join(linked, leaders, "label", key_rows=doc_count).select(
        "fingerprint", "leading"
    )
    leader = F.coalesce("leading", "first")["doc"].alias("leader")
    leader_by_fingerprint = distinct_fingerprints.join(
        with_leaders, "fingerprint", "left"
    ).select("fingerprint", leader)
    return skew_join(
        fingerprints, leader_by_fingerprint, "fingerprint", key_rows=doc_count
    ).select("doc", "fingerprint", "leader")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the leader of each group from :func:`near_duplicate_groups`, deduplicating repeated leader rows."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_leader = F.col("doc") == F.col("leader")
    duplicates = LookupTable(groups.filter(~is_leader).select("doc").distinct())
    return duplicates.join(
        deduplicate_by_key(docs, groups.filter(is_leader)), "doc", "anti"
    ).select("row.*")
