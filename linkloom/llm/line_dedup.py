"""Remove exact and near-duplicate lines from the corpus, keeping the first occurrence.

Identical lines are grouped by digest, and the distinct lines go through a segment-partition join (Li,
Deng, Wang and Feng 2011). Each line is split into ``max_edits + 1`` segments, so any line within the
edit distance threshold contains one of them unchanged, at a nearby position. Each line is indexed by
its segments and probes the index with its substrings at those positions. Candidates are verified exactly.

Digests and hashes are shuffled instead of the text, which is fetched only for candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    SubstringHasher,
    flatten_code_points,
    decode_utf8,
    iter_text_chunks,
)
from linkloom.llm.documents import doc_id, text_or_empty
from linkloom.llm.groups import find_connected_components
from linkloom.llm.plans import LookupTable, lean
from linkloom.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scoped,
)
from linkloom.plans.skew import skew_join, tiled_join

# Segment lengths are multiples of this value, so that lines of similar length share an index.
_LENGTH_STEP = 4
# An edit removes at most two character bigrams and adds at most two.
_PAIRS_PER_EDIT = 4


def banded_levenshtein(first: str, second: str, limit: int) -> int | None:
    """Return the Levenshtein distance if it is at most ``limit``, otherwise None.

    Uses Myers' bit-parallel algorithm on a diagonal band (Hyyrö 2003). Bit b of a vector represents
    row ``column - limit + b``, so the vectors have ``2 * limit + 1`` bits regardless of line length.
    """
    rows, columns = (first, second) if len(first) >= len(second) else (second, first)
    distance = len(rows) - len(columns)
    if distance > limit:
        return None
    band_mask = (2 << 2 * limit) - 1
    bottom_row_bit = 1 << 2 * limit
    last_diagonal_bit = 1 << limit + distance
    vert_pos = band_mask & ~((1 << limit) - 1)
    vert_neg = 0
    char_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(character: str, column: int) -> int:
        mask, last_column = char_masks.get(character, (0, column))
        return mask >> column - last_column

    for column in range(-limit, len(columns)):
        if column + limit < len(rows):
            next_char = rows[column + limit]
            char_masks[next_char] = (
                get_match_mask(next_char, column) | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        match_mask = get_match_mask(columns[column], column)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance += not diag_zero & last_diagonal_bit
        if distance > limit:
            return None
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance


def _compute_segment_keys(
    codes: np.ndarray,
    bounds: np.ndarray,
    hasher: SubstringHasher,
    max_edits: int,
    min_length: int,
    step: int,
) -> pa.Array:
    """Return each line's index keys, followed by its probe keys for lines of equal or shorter length.

    For some i, segment i is unchanged with at most i edits before it and ``max_edits - i`` after it.
    Segments are therefore anchored to the nearer end of the line, which minimizes their possible shift.
    """
    lengths = np.diff(bounds) - 1
    is_long = lengths >= min_length
    line_starts = bounds[:-1][is_long, None]
    lengths = lengths[is_long, None]
    max_shifts = [
        min(segment_no, max_edits - segment_no) for segment_no in range(max_edits + 1)
    ]
    probes = [
        (segment_no, shift)
        for segment_no, max_shift in enumerate(max_shifts)
        for shift in range(-max_shift, max_shift + 1)
    ]
    segment_no, shift = np.array(sorted(probes, key=lambda probe: abs(probe[1]))).T

    def get_segment_width(length: np.ndarray) -> np.ndarray:
        return length // ((max_edits + 1) * step) * step

    widths = np.stack(
        [
            get_segment_width(lengths),
            get_segment_width(np.maximum(lengths - max_edits, min_length)),
        ],
        axis=1,
    )
    right_aligned_starts = lengths[:, None] - (max_edits + 1 - segment_no) * widths
    starts = (
        line_starts[:, None]
        + np.where(
            2 * segment_no <= max_edits, segment_no * widths, right_aligned_starts
        )
        + shift
    )
    keys = (hasher(codes, starts, starts + widths) + segment_no.astype(np.uint64)).view(
        np.int64
    )
    is_distinct_width = np.diff(widths[:, :, 0], prepend=0) != 0
    counts = np.zeros(len(bounds), np.int32)
    counts[1:][is_long] = is_distinct_width.sum(axis=1) * len(probes)
    return pa.ListArray.from_arrays(
        np.cumsum(counts, dtype=np.int32), keys[is_distinct_width].ravel()
    )


def _compute_bigram_parities(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash each line's character bigrams into 64 buckets and return a bitmask of the buckets with odd counts."""
    buckets = (codes[:-1] * GOLDEN_RATIO_64 + codes[1:]) * GOLDEN_RATIO_64 >> np.uint64(
        58
    )
    prefix_xor = np.zeros(len(codes), np.uint64)
    np.bitwise_xor.accumulate(np.uint64(1) << buckets, out=prefix_xor[1:])
    return (prefix_xor[bounds[1:] - 1] ^ prefix_xor[bounds[:-1]]).view(np.int64)


def split_lines(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, line_no, text)`` for non-blank lines. ``line_no`` is zero-based and counts blank lines."""
    docs_with_id = docs.select(doc_id(), text_or_empty()).filter(
        F.col("doc_id").isNotNull()
    )
    lines = docs_with_id.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    return lines.filter(F.ltrim("text", F.lit(" \t\v\f\r")) != "")


def _compute_line_signatures(
    lines: DataFrame, max_edits: int, min_length: int, step: int = _LENGTH_STEP
) -> DataFrame:
    """Replace ``text`` with the signature columns used by the join: ``length``, ``parities`` and ``keys``."""

    def compute_batch_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHasher()

        def compute_chunk_signatures(chunk: pa.RecordBatch) -> pa.RecordBatch:
            codes, bounds = flatten_code_points(decode_utf8(chunk["text"]))
            return (
                chunk.drop_columns("text")
                .append_column("length", pa.array(np.diff(bounds) - 1, pa.int32()))
                .append_column(
                    "parities", pa.array(_compute_bigram_parities(codes, bounds))
                )
                .append_column(
                    "keys",
                    _compute_segment_keys(
                        codes, bounds, hasher, max_edits, min_length, step
                    ),
                )
            )

        for batch in batches:
            yield pa.concat_batches(
                [compute_chunk_signatures(chunk) for chunk in iter_text_chunks([batch])]
            )

    schema = f"{lines.drop('text').schema.toDDL()}, length INT, parities BIGINT, keys ARRAY<BIGINT>"
    return lines.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        compute_batch_signatures, schema
    )


def _lookup_line_texts(
    lines: DataFrame, distinct_lines: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return ``(id, text)`` for the distinct lines listed in ``ids``."""
    locations = LookupTable(
        LookupTable(ids.select("id").distinct()).join(
            distinct_lines.select("id", "doc_id", "line_no"), "id", "semi"
        )
    )
    matched_lines = locations.join(lines, ["doc_id", "line_no"])
    return materialize(
        matched_lines.groupBy("id").agg(F.make_valid_utf8(F.min("text")).alias("text"))
    )


def _build_segment_postings(
    signatures: DataFrame, max_edits: int, bucket: Column
) -> DataFrame:
    """Return ``(id, length, parities, key, own)`` for each index key (``own``) or probe key of a line in a bucket."""
    keys = signatures.select("*", F.posexplode("keys").alias("number", "segment"))
    key = F.xxhash64(bucket, "segment")
    is_index_key = F.col("number") <= max_edits
    return keys.select(
        "id", "length", "parities", key.alias("key"), is_index_key.alias("own")
    )


def _build_deletion_postings(stripped_lines: DataFrame, max_edits: int) -> DataFrame:
    """Build postings for every variant of each text with up to ``max_edits`` characters deleted."""
    variants = stripped_lines.withColumns(
        {"place": F.lit(1), "length": F.length("text")}
    )
    for _ in range(max_edits):
        # The position past the end of the text represents no deletion.
        variants = variants.withColumn(
            "place", F.explode(F.sequence("place", F.length("text") + 1))
        )
        variants = variants.withColumn("text", F.overlay("text", F.lit(""), "place", 1))
    posting_columns = {
        "parities": F.lit(0),
        "key": F.xxhash64("bucket", "text"),
        "own": F.lit(True),
    }
    return (
        variants.withColumns(posting_columns)
        .select("id", "length", *posting_columns)
        .distinct()
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that can match another posting, adding the number of lines indexed by the key as ``owning``."""
    key_counts = postings.groupBy("key").agg(
        F.count("*").alias("probing"), F.count_if("own").alias("owning")
    )
    shared_keys = LookupTable(
        key_counts.filter((F.col("probing") > 1) & (F.col("owning") > 0)).drop(
            "probing"
        )
    )
    return shared_keys.join(postings, "key", hot_keys=True)


def _common_prefix_length(texts: Column) -> Column:
    """Return an aggregate expression for the length of the longest common prefix of ``texts``."""
    char_matches = F.zip_with(
        F.split(F.min(texts), ""),
        F.split(F.max(texts), ""),
        lambda a, b: a.eqNullSafe(b),
    )
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )


def _strip_common_affixes(bucketed_lines: DataFrame) -> DataFrame:
    """Return ``(bucket, id, text)`` without each bucket's common prefix and suffix. Edit distances are unchanged."""
    text = F.col("text")
    affix_lengths = bucketed_lines.groupBy("bucket").agg(
        _common_prefix_length(text).alias("head"),
        F.least(
            _common_prefix_length(F.reverse(text)),
            F.min(F.length(text)) - _common_prefix_length(text),
        ).alias("tail"),
    )
    stripped_text = F.substr(
        text, F.col("head") + 1, F.length(text) - F.col("head") - F.col("tail")
    )
    return (
        LookupTable(affix_lengths)
        .join(bucketed_lines, "bucket", hot_keys=True)
        .select("bucket", "id", stripped_text.alias("text"))
    )


def _split_skewed_buckets(
    stripped_lines: DataFrame, max_edits: int, crowd_size: int
) -> DataFrame:
    """Build finer-grained postings for lines that share a hot segment key, such as templated lines.

    The variable part of each line is segmented again. If it is too short, or its keys are still so
    skewed that pairing would cost more, lines are keyed by their deletion variants instead. Lines
    within ``max_edits`` of each other always share such a variant.
    """
    min_length = (max_edits + 1) * _LENGTH_STEP
    signatures = materialize(
        _compute_line_signatures(stripped_lines, max_edits, min_length, step=1)
    )
    postings = materialize(
        _filter_shared_postings(
            _build_segment_postings(signatures, max_edits, F.col("bucket"))
        )
    )
    deletion_cost = F.pow(F.max("length") / min_length, max_edits)
    key_skew = postings.groupBy("key").agg(
        (F.max("owning") > crowd_size * deletion_cost).alias("is_crowded")
    )
    skewed_keys = LookupTable(key_skew.filter("is_crowded").select("key"))
    keys = signatures.withColumn("segment", F.explode("keys")).withColumn(
        "key", F.xxhash64("bucket", "segment")
    )
    skewed_lines = stripped_lines.join(
        skewed_keys.join(keys, "key", "semi", hot_keys=True), ["bucket", "id"], "semi"
    )
    fallback_lines = materialize(
        stripped_lines.filter(F.length("text") < min_length + max_edits)
        .union(skewed_lines)
        .distinct()
    )
    unskewed_postings = skewed_keys.join(
        postings.drop("owning"), "key", "anti", hot_keys=True
    )
    return unskewed_postings.unionByName(
        _build_deletion_postings(fallback_lines, max_edits)
    )


def _find_candidate_pairs(
    lines: DataFrame, distinct_lines: DataFrame, max_edits: int, crowd_size: int
) -> DataFrame:
    """Return ``(src, dst)`` id pairs that share a key and pass the cheap length and bigram parity filters."""
    is_skewed = F.col("owning") > crowd_size
    postings, metrics = materialize_with_metrics(
        _filter_shared_postings(
            _build_segment_postings(distinct_lines, max_edits, F.lit(0))
        ),
        crowded=F.count_if(is_skewed),
        pairs=F.sum("owning"),
    )
    pair_count = metrics["pairs"] or 0
    if metrics["crowded"]:
        skewed_buckets = (
            postings.filter(is_skewed)
            .select(F.col("key").alias("bucket"), "id")
            .distinct()
        )
        stripped_lines = materialize(
            _strip_common_affixes(
                materialize(
                    skewed_buckets.join(
                        _lookup_line_texts(lines, distinct_lines, skewed_buckets), "id"
                    )
                )
            )
        )
        unskewed_postings = postings.filter(~is_skewed).drop("owning")
        postings = materialize(
            unskewed_postings.unionByName(
                _split_skewed_buckets(stripped_lines, max_edits, crowd_size)
            )
        )
        pair_count = None

    line = F.struct("length", "id", "parities")
    index = postings.filter("own").select("key", line.alias("a"))
    probes = postings.select("key", line.alias("b"))
    return (
        tiled_join(index, probes, "key", pair_count)
        .filter(
            F.bit_count(F.col("a.parities").bitwiseXOR(F.col("b.parities")))
            <= _PAIRS_PER_EDIT * max_edits
        )
        .filter(
            (F.col("a") < F.col("b"))
            & (F.col("b.length") - F.col("a.length") <= max_edits)
        )
        .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))
        .distinct()
    )


def _links(
    lines: DataFrame, distinct_lines: DataFrame, max_edits: int, crowd_size: int
) -> DataFrame:
    """Return one ``(src, dst)`` row per pair of distinct, sufficiently long lines within ``max_edits``."""

    def verify_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(decode_utf8(batch["src_text"]), decode_utf8(batch["dst_text"]))
            is_match = [
                banded_levenshtein(first, second, max_edits) is not None
                for first, second in pairs
            ]
            yield batch.select(["src", "dst"]).filter(pa.array(is_match, pa.bool_()))

    candidates, candidate_count = materialize_with_count(
        _find_candidate_pairs(lines, distinct_lines, max_edits, crowd_size)
    )
    texts = _lookup_line_texts(
        lines,
        distinct_lines,
        candidates.select(F.explode(F.array("src", "dst")).alias("id")),
    )
    for endpoint in ("src", "dst"):
        endpoint_texts = texts.select(
            F.col("id").alias(endpoint),
            F.col("text").cast("binary").alias(f"{endpoint}_text"),
        )
        candidates = skew_join(
            candidates, endpoint_texts, endpoint, key_rows=candidate_count
        )
    return materialize(
        candidates.mapInArrow(verify_candidates, "src BIGINT, dst BIGINT")
    )


@lean
@scoped
def repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 24, crowd_size: int = 2000
) -> DataFrame:
    """Return ``(doc_id, line_no, first_doc_id, first_line_no, n_links)`` for each line in a duplicate cluster.

    Lines are split on line feeds and numbered from 0. A cluster contains identical lines, as well as
    transitively linked lines of at least ``min_length`` characters. Two lines are linked if their
    Levenshtein distance is at most ``max_edits``. Shorter lines must match exactly, since even a few
    edits would make them a different line. A cluster is identified by its first line, and ``n_links``
    counts the distinct lines that a line links to. Blank lines and documents with a null id are ignored.

    When more than ``crowd_size`` lines are indexed by one segment, they are split by finer-grained keys
    instead of being compared pairwise. This does not affect the result.
    """
    if max_edits < 0 or min_length < (max_edits + 1) * _LENGTH_STEP:
        raise ValueError(
            f"min_length must leave {_LENGTH_STEP} characters for each of max_edits + 1 segments"
        )
    lines = split_lines(docs)
    digest = F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    signatures = materialize(
        _compute_line_signatures(
            lines.withColumn("digest", digest), max_edits, min_length
        )
    )
    first_occurrence = F.min(
        F.struct("doc_id", "line_no", "length", "parities", "keys")
    ).alias("first")
    grouped = signatures.groupBy("digest").agg(
        first_occurrence, F.count("*").alias("copies")
    )
    distinct_lines, distinct_count = materialize_with_count(
        grouped.select(
            F.monotonically_increasing_id().alias("id"), "digest", "copies", "first.*"
        )
    )
    links = _links(lines, distinct_lines, max_edits, crowd_size)
    degrees = (
        links.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").count()
    )
    members = materialize(
        LookupTable(find_connected_components(links).join(degrees, "id"))
        .join(distinct_lines, "id", "left")
        .filter((F.col("copies") > 1) | F.col("label").isNotNull())
        .select(
            "digest",
            F.coalesce("label", "id").alias("label"),
            F.struct(
                F.col("doc_id").alias("first_doc_id"),
                F.col("line_no").alias("first_line_no"),
            ).alias("place"),
            F.coalesce("count", F.lit(0)).alias("n_links"),
        )
    )
    representatives = members.groupBy("label").agg(F.min("place").alias("head"))
    clusters = skew_join(
        members, representatives, "label", key_rows=distinct_count
    ).select("digest", "head.*", "n_links")
    return (
        LookupTable(clusters)
        .join(signatures.select("doc_id", "line_no", "digest"), "digest", hot_keys=True)
        .drop("digest")
    )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 24, **tuning: int
) -> DataFrame:
    """Return ``(doc_id, n_lines, n_removed, repeats, text)``, keeping only the first line of each duplicate cluster.

    ``repeats`` lists the document's :func:`repeated_lines` in order, including retained lines. Blank
    lines are preserved, empty text counts as one blank line, and documents with a null id are unchanged.
    """
    duplicates = repeated_lines(docs, max_edits, min_length, **tuning)
    duplicate_entry = F.struct("line_no", "first_doc_id", "first_line_no", "n_links")
    duplicates_by_doc = LookupTable(
        duplicates.groupBy("doc_id").agg(
            F.sort_array(F.collect_set(duplicate_entry)).alias("repeats")
        )
    )
    annotated_docs = duplicates_by_doc.shuffle_join(
        docs.select(doc_id(), text_or_empty()), "doc_id", "left"
    ).select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("repeats", F.array()).alias("repeats"),
    )
    lines_to_remove = F.filter(
        "repeats",
        lambda r: (r["first_doc_id"] != F.col("doc_id"))
        | (r["first_line_no"] != r["line_no"]),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), lines_to_remove["line_no"]
    )
    return annotated_docs.withColumn("kept", retained_line_nos).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
        "repeats",
        F.array_join(
            F.transform("kept", lambda line_no: F.col("lines")[line_no]), "\n"
        ).alias("text"),
    )
