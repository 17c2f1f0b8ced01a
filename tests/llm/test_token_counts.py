"""Test cached token counts against tokenizing each full text directly."""

import os
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.token_counts import Vocabulary, get_token_count_cache, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, collect_by_key, collect_rows, read_rows

TOKENIZER_FILES = [queries.TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]


@cache
def plain_counter(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def word_counter():
    return Vocabulary.load(queries.TOKENIZER).counter()


WHITESPACE_CHARS = [
    character for character in map(chr, range(0x3001)) if character.isspace()
]
TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "the",
    "'s",
    "'",
    "7",
    ".",
    "é",
    "カ",
    "\U0001f33f",
    "<|endoftext|>",
    "\x00",
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.sampled_from(WHITESPACE_CHARS),
            max_size=30,
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_counting_matches_full_text_tokenization(word_counter, texts):
    counts = word_counter(pa.array([text.encode() for text in texts], pa.binary()))
    assert list(counts) == list(map(plain_counter(queries.TOKENIZER), texts))


def check_counts(spark, cache_dir, name):
    actual_df = count_tokens(
        documents(spark, EDGE_CASE_TEXTS), name, str(cache_dir / name)
    )
    expected = [
        (i, len((text or "").encode()), plain_counter(name)(text), False)
        for i, text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(collect_rows(actual_df), expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_count_tokens_handles_edge_case_rows_with_each_tokenizer(
    spark, as_if_huge, tmp_path, side_by_side, name
):
    side_by_side(lambda name: check_counts(spark, tmp_path, name))


def test_only_distinct_cache_misses_are_tokenized_and_stored(spark, tmp_path):
    def count_and_get_cache_hits(texts, name=TOKENIZER_FILES[0]):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), name, str(tmp_path)
        )
        assert collect_by_key(counts_df.select("doc_id", "n_tokens")) == dict(
            enumerate(map(plain_counter(name), texts))
        )
        return [
            was_cached
            for _, was_cached in sorted(
                collect_rows(counts_df.select("doc_id", "was_cached"))
            )
        ]

    count_cache = get_token_count_cache(spark, str(tmp_path))
    assert count_and_get_cache_hits(["one", "two words", "one", None]) == [False] * 4
    assert count_and_get_cache_hits(["", "three more words", "one"]) == [
        True,
        False,
        True,
    ]
    assert count_and_get_cache_hits(["three more words"]) == [True]
    assert (len(count_cache.versions()), count_cache.read_all().count()) == (2, 4)
    assert count_and_get_cache_hits(["one"], TOKENIZER_FILES[2]) == [False]


def test_token_counts_query_on_sample_corpus(spark, small_dir):
    count = plain_counter(queries.TOKENIZER)
    rows = read_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 512)
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(queries.token_counts(spark, small_dir)), expected)
