"""Test the toxicity classifier on held-out labels. The insults are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkloom.llm import queries
from linkloom.llm.documents import DOC_KEY_TYPE
from linkloom.llm.text_network import NetworkSettings, TextNetwork, WordHasher
from linkloom.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    judge_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_rows,
    create_df,
)

INSULTS = ["grobnik", "snarfle", "wretchid"]
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def make_toxic_text(seed):
    return (
        f"{random_text(seed, 15)} {INSULTS[seed % 3].title()}, {random_text(-seed, 15)}"
    )


ROWS = [
    (doc_id, random_text(doc_id, 30) if doc_id % 5 else make_toxic_text(doc_id))
    for doc_id in range(400)
]
LABEL_ROWS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]


def hash_words(texts):
    return WordHasher()(pa.array([text.encode() for text in texts], pa.binary()))


def test_wide_filters_learn_word_order():
    rng = random.Random(1)
    labels = np.arange(1200) % 2
    fillers = [
        " ".join(rng.choices(random_text(1, 30).split(), k=6)) for _ in range(1201)
    ]
    phrases = ["mud you", "you mud"]
    texts = [
        f"{fillers[n]} {phrases[label]} {fillers[n + 1]}"
        for n, label in enumerate(labels)
    ]
    network = TextNetwork.fit(
        hash_words(texts[:1000]).split(),
        labels[:1000],
        np.ones(1000),
        NetworkSettings(),
    )
    assert (
        np.mean(
            (network.probabilities(hash_words(texts[1000:])) >= 0.7) == labels[1000:]
        )
        >= 0.98
    )


def test_distinct_mildly_toxic_words_accumulate_at_any_distance_but_repeats_do_not():
    rng = random.Random(2)
    mild_words = [f"{letter}rumpish" for letter in "bcdfghjk"]
    neutral_words = random_text(1, 40).split()

    def interleave_neutral_words(words, gap):
        return " ".join(
            f"{word} {' '.join(rng.choices(neutral_words, k=gap))}" for word in words
        )

    labels = np.arange(900) % 3 // 2
    texts = [
        interleave_neutral_words(
            rng.sample(mild_words, 4) if label else [rng.choice(mild_words)] * 4, 6
        )
        for label in labels
    ]
    network = TextNetwork.fit(
        hash_words(texts).split(), labels, np.ones(900), NetworkSettings()
    )
    held_out_texts = [
        interleave_neutral_words(words, gap)
        for gap in (6, 10_000)
        for words in (mild_words[:4], mild_words[:1] * 4)
    ]
    assert list(network.probabilities(hash_words(held_out_texts)) >= 0.7) == [
        True,
        False,
        True,
        False,
    ]


def test_score_uses_full_text_and_is_independent_of_batching():
    labels = np.array([label for _, label in LABEL_ROWS])
    examples = hash_words([text for _, text in ROWS[:300]]).split()
    network = TextNetwork.fit(examples, labels, np.ones(300), NetworkSettings())
    long_text = "kalo " * 150_000
    texts = ["", long_text, "snarfle", long_text + "snarfle", "", ROWS[301][1]]
    batch_scores = network.probabilities(hash_words(texts))
    assert list(batch_scores) == [
        network.probabilities(hash_words([text]))[0] for text in texts
    ]
    assert list(batch_scores >= 0.7) == [False, False, True, True, False, False]


def test_drop_toxic_handles_unlabelled_and_edge_case_documents(spark, as_if_huge):
    docs_df = documents(
        spark,
        [*ROWS, *EDGE_CASE_TEXTS, (None, make_toxic_text(1)), (5, make_toxic_text(5))],
    )
    labels_df = create_df(
        spark,
        [*LABEL_ROWS, (None, 1), (301, None), (5, 0), (-2, 0), (-7, 0), (999, 1)],
        LABEL_SCHEMA,
    )
    clean_df = drop_toxic(docs_df, labels_df)
    assert clean_df.dtypes == docs_df.dtypes
    expected = [row for row in ROWS if row[0] % 5] + EDGE_CASE_TEXTS
    assert_same_rows(collect_rows(clean_df.select("doc_id", "text")), expected)


def test_model_is_bounded_by_sample_size_and_independent_of_partitioning(spark):
    docs_df = documents(spark, ROWS)
    labels_df = create_df(spark, LABEL_ROWS, LABEL_SCHEMA)
    first_model, second_model = (
        fit_toxicity(docs_df.repartition(num_partitions), labels_df, sample_docs=20)
        for num_partitions in (1, 5)
    )
    assert len(first_model.hashes) <= 20 * 31
    assert np.array_equal(first_model.embeddings, second_model.embeddings)


@pytest.mark.parametrize("verdicts", [[], [(doc_id, 0) for doc_id in range(20)]])
def test_rejects_nothing_without_toxic_training_examples(spark, verdicts):
    predictions = collect_rows(
        judge_toxicity(
            documents(spark, ROWS[:20]), create_df(spark, verdicts, LABEL_SCHEMA)
        )
    )
    assert [(0 < score <= 0.5, rejected) for _, score, _, rejected in predictions] == [
        (True, False)
    ] * 20


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {
        "shy": (0.1, 0.3),
        "bold": (0.85, 1.0),
        "plain": (0.0, 0.9),
        None: (0.1, 0.3),
    }
    examples = [
        (lang, score, label)
        for lang, scores in scores_by_lang.items()
        for label, score in enumerate(scores)
    ] * 10
    examples += [("rare", 0.2, 1), ("rare", 0.1, 0)]
    score_rows = [
        ((doc_id, 0), lang, score) for doc_id, (lang, score, _) in enumerate(examples)
    ]
    scores_df = create_df(
        spark, score_rows, f"doc {DOC_KEY_TYPE}, lang STRING, score DOUBLE"
    )
    labels_df = create_df(
        spark, enumerate(label for _, _, label in examples), LABEL_SCHEMA
    )
    assert collect_by_key(calibrate_thresholds(scores_df, labels_df)) == {
        "shy": 0.3,
        "bold": 0.86,
        "plain": 0.7,
    }


def test_toxicity_scores_query_ranks_held_out_documents(spark, medium_dir):
    scores = collect_by_key(
        queries.toxicity_scores(spark, medium_dir).filter(F.col("held_out"))
    )
    examples = [
        (scores[i][1], toxic)
        for i, toxic in read_rows(medium_dir, "labels", "doc_id", "toxic")
        if i in scores
    ]
    toxic_scores, clean_scores = (
        np.array([score for score, label in examples if label == target_label])
        for target_label in (1, 0)
    )
    assert np.mean(np.subtract.outer(toxic_scores, clean_scores) > 0) >= 0.8
    assert np.mean(clean_scores >= 0.7) <= 0.02
