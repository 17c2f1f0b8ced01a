"""Count tokens once per distinct text and tokenizer, and cache the counts across runs."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.arrays import Batches, decode_utf8, flatten_bytes, iter_text_chunks
from linkloom.llm.documents import deduplicate_by_key, doc_id, doc_key, text_or_empty
from linkloom.llm.plans import LookupTable, lean
from linkloom.plans.scratch import materialize, materialize_with_count, scoped
from linkloom.plans.skew import skew_join
from linkloom.sources.versioned import VersionedTable

# Limits the size of the vocabulary file because it is broadcast.
MAX_VOCABULARY_BYTES = 128 * 1024 * 1024

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_WORD_CACHE_SIZE = 1_000_000
_TEXT_BATCH_SIZE = 4096

# UTF-8 lead bytes of the two- and three-byte characters that may be whitespace.
_TWO_BYTE_SPACE_PREFIXES = (0xC2,)
_THREE_BYTE_SPACE_PREFIXES = (0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file, and the library that reads it."""

    library: str
    content: bytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a ``.json`` or ``.model`` file. Relative paths resolve against ``$TOKENIZER_DIR`` if it is set."""
        file = Path(os.environ.get("TOKENIZER_DIR", "")) / path
        if file.suffix not in _LIBRARIES or file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{file} is no {' or '.join(_LIBRARIES)} file of up to {MAX_VOCABULARY_BYTES} bytes"
            )
        return cls(_LIBRARIES[file.suffix], file.read_bytes())

    @property
    def version(self) -> str:
        """The tokenizer's cache key: a digest of the library name, library version and file content."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[pa.Array], np.ndarray | list[int]]:
        """Return a function that counts tokens in UTF-8 texts, without added special tokens, padding or truncation."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                len(processor.encode(text)) for text in decode_utf8(texts)
            ]
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _splits_before_spaces(tokenizer):
            return _CachingTokenCounter(tokenizer)
        return lambda texts: [
            _count(tokenizer, [text])[0] for text in decode_utf8(texts)
        ]


def _count(tokenizer: tokenizers.Tokenizer, texts: list[str]) -> list[int]:
    batches = (
        texts[start : start + _TEXT_BATCH_SIZE]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE)
    )
    return [
        len(tokens)
        for batch in batches
        for tokens in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def _splits_before_spaces(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether the tokenizer always splits before a space that follows a visible character."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


class _CachingTokenCounter:
    """Counts tokens per word and caches the counts to avoid re-encoding the same word within a task."""

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._known: dict[bytes, int] = {}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[3:-1] = (data[3:] == ord(" ")) & (data[2:-1] > ord(" "))
        is_boundary[3:-1] &= ~np.isin(data[1:-2], _TWO_BYTE_SPACE_PREFIXES, kind="sort")
        is_boundary[3:-1] &= ~np.isin(
            data[:-3], _THREE_BYTE_SPACE_PREFIXES, kind="sort"
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [self._known.get(word, -1) for word in distinct_words], np.int64
        )
        misses = np.flatnonzero(counts < 0)
        counts[misses] = _count(
            self._tokenizer,
            [word.decode(errors="replace") for word in distinct_words[misses]],
        )
        self._known.update(zip(distinct_words[misses], counts[misses].tolist()))
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(counts[words.indices.to_numpy()])]
        )
        return np.diff(cumulative_counts[np.searchsorted(word_offsets, text_offsets)])


def get_token_count_cache(spark: SparkSession, path: str) -> VersionedTable:
    """Return the token count cache table. Each write adds a version that is visible only once complete."""
    return VersionedTable(
        spark, path, "tokenizer STRING, digest BINARY, n_tokens BIGINT"
    )


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(text_col, 256)).alias("digest")


def _count_text_tokens(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(digest, n_tokens)`` for each ``text``."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(
        (vocabulary.library, vocabulary.content)
    )

    def count_batch_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = None
        for chunk in iter_text_chunks(batches, 4 << 20):
            counter = counter or Vocabulary(*broadcast_vocabulary.value).counter()
            yield pa.record_batch(
                {
                    "digest": chunk["digest"],
                    "n_tokens": pa.array(counter(chunk["text"]), pa.int64()),
                }
            )

    texts_with_digest = texts.select(_digest("text"), F.col("text").cast("binary"))
    return texts_with_digest.mapInArrow(
        count_batch_tokens, "digest BINARY, n_tokens BIGINT"
    )


@lean
@scoped
def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    normalise: Callable[[Column], Column] = F.make_valid_utf8,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, was_cached)`` for every row, including rows with a null id.

    Texts are normalised and then keyed by their SHA-256 digest. By default, normalisation only treats
    null as empty and repairs malformed UTF-8. Each distinct text missing from the cache for this
    tokenizer version is encoded once, and its count is appended to the cache. ``n_bytes`` is the size
    of the normalised text.
    """
    vocabulary = Vocabulary.load(tokenizer_path)
    cache = get_token_count_cache(docs.sparkSession, cache_path)
    texts = docs.select(doc_id(), normalise(text_or_empty()).alias("text"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests, row_count = materialize_with_count(
        texts.select(doc_key(), _digest("text"), n_bytes)
    )

    cached_counts = cache.read_all().filter(F.col("tokenizer") == vocabulary.version)
    distinct_digests = (
        digests.groupBy("digest")
        .agg(F.min("doc").alias("doc"))
        .join(cached_counts, "digest", "left")
    )
    # Deduplicate cache entries, since concurrent runs may have written the same digest.
    distinct_digests = materialize(
        distinct_digests.groupBy("digest", "doc").agg(
            F.min("n_tokens").alias("n_tokens")
        )
    )
    counts = distinct_digests.filter(F.col("n_tokens").isNotNull()).select(
        "digest", "n_tokens", F.lit(True).alias("was_cached")
    )
    cache_misses = LookupTable(
        distinct_digests.filter(F.col("n_tokens").isNull()).select("doc")
    )
    if cache_misses.count:
        uncached_texts = cache_misses.join(
            deduplicate_by_key(texts, digests), "doc", "semi"
        ).select("row.text")
        new_counts = materialize(
            _count_text_tokens(uncached_texts, vocabulary).distinct()
        )
        cache.publish(
            new_counts.select(
                F.lit(vocabulary.version).alias("tokenizer"), "digest", "n_tokens"
            )
        )
        counts = counts.union(new_counts.withColumn("was_cached", F.lit(False)))
    docs_with_counts = skew_join(digests, counts, "digest", key_rows=row_count)
    return docs_with_counts.select("doc.doc_id", "n_bytes", "n_tokens", "was_cached")
