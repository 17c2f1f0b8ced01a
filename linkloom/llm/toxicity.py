"""Score documents for toxicity with a convolutional classifier and filter them with per-language thresholds.

The network is fitted on a bounded sample of the labelled documents and then broadcast. Scoring is one
scan of the text without a shuffle. Thresholds are calibrated on all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.arrays import GOLDEN_RATIO_64, Batches, mix64, iter_text_chunks
from linkloom.llm.documents import (
    DOC_KEY_TYPE,
    deduplicate_by_key,
    doc_id,
    doc_key,
    text_bytes,
    exclude_docs,
)
from linkloom.llm.plans import LookupTable, lean
from linkloom.llm.text_network import (
    HASHES_PER_WORD,
    NetworkSettings,
    TextNetwork,
    WordHasher,
)
from linkloom.plans.scratch import (
    materialize,
    materialize_with_metrics,
    scoped,
    scratch_scope,
)

DEFAULT_THRESHOLD = 0.7

_THRESHOLD_STEPS = 100


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per labelled document: 1 if any of its rows is marked toxic, otherwise 0."""
    valid_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") != 0).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def _hash_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for chunk in iter_text_chunks(batches):
        words, bounds = hasher(chunk["text"])
        serialized = [
            words[start:end].tobytes() for start, end in zip(bounds, bounds[1:])
        ]
        yield chunk.drop_columns("text").append_column(
            "words", pa.array(serialized, pa.binary())
        )


def _deduplicate_by_minhash(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> list[int]:
    """Return the index of the first text per label and MinHash, so near-duplicates do not inflate word counts."""
    first_index_by_key = {}
    for i, hashes in enumerate(texts):
        shingles = hashes[:, 0].astype(np.uint64)
        for shift in (1, 2, 4):
            shingles = mix64(shingles[:-shift] * GOLDEN_RATIO_64 + shingles[shift:])
        first_index_by_key.setdefault(
            (labels[i], shingles.min() if len(shingles) else i), i
        )
    return list(first_index_by_key.values())


@lean
@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 12_000,
    sample_bytes: int = 32_000_000,
    settings: NetworkSettings = NetworkSettings(),
) -> TextNetwork:
    """Fit the classifier to the ``toxic`` column of ``labels``, using only the text as input.

    The training sample has at most ``sample_docs`` whole documents and ``sample_bytes`` of text, half
    per label, which also limits the model size. Documents are sampled by hash and reweighted to the
    original class distribution. Null labels are ignored. Unless both classes are present, every text
    scores close to the base rate of toxic labels.
    """
    doc_sizes = docs.select(doc_id(), doc_key(), F.length(text_bytes()).alias("size"))
    labelled, class_counts = materialize_with_metrics(
        doc_sizes.join(_aggregate_labels(labels), "doc_id").withColumn(
            "lot", F.xxhash64("doc")
        ),
        clean=F.count_if(F.col("label") == 0),
        toxic=F.count_if(F.col("label") == 1),
    )
    eligible = labelled.filter(F.col("size") <= sample_bytes // 2).distinct()
    clean, toxic = (
        eligible.filter(F.col("label") == label).orderBy("lot").limit(sample_docs // 2)
        for label in (0, 1)
    )
    candidates = clean.union(toxic).withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("label").orderBy("lot"))
    )
    sampled_keys = materialize(
        candidates.filter(F.col("so_far") <= sample_bytes // 2).select(
            "doc", "label", "lot"
        )
    )
    unique_docs = deduplicate_by_key(
        docs.select(doc_id(), text_bytes()),
        labelled.join(F.broadcast(sampled_keys), "doc", "semi"),
    )
    sample = (
        unique_docs.join(F.broadcast(sampled_keys), "doc")
        .select("label", "lot", "row.text")
        .mapInArrow(_hash_words, "label INT, lot BIGINT, words BINARY")
        .toArrow()
    )

    order = np.argsort(sample["lot"].to_numpy())
    buffers = (sample["words"][row].as_buffer() for row in order.tolist())
    texts = [
        np.frombuffer(buffer, np.uint32).reshape(-1, HASHES_PER_WORD)
        for buffer in buffers
    ]
    unique_idx = _deduplicate_by_minhash(texts, sample["label"].to_numpy()[order])
    targets = sample["label"].to_numpy()[order[unique_idx]]
    sample_weights = (
        np.array([class_counts["clean"], class_counts["toxic"]])[targets]
        / np.bincount(targets)[targets]
    )
    return TextNetwork.fit(
        [texts[i] for i in unique_idx], targets, sample_weights, settings
    )


def score_toxicity(docs: DataFrame, network: TextNetwork) -> DataFrame:
    """Return ``(doc, lang, score)`` for every row. Scores range from 0 to 1 and depend only on the row's full text."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(network)
    )

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        model = cloudpickle.loads(broadcast_model.value)
        for batch in batches:
            scores = [
                model.probabilities(hasher(chunk["text"]))
                for chunk in iter_text_chunks([batch])
            ]
            yield batch.drop_columns("text").append_column(
                "score", pa.array(np.concatenate(scores))
            )

    texts = docs.select(doc_key(), F.col("lang").cast("string"), text_bytes())
    return texts.mapInArrow(
        score_batches, f"doc {DOC_KEY_TYPE}, lang STRING, score DOUBLE"
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return ``(lang, threshold)`` with the threshold that maximises F1 per language, searched in steps of 0.01.

    Ties go to the threshold closest to the default. Null languages and languages with fewer than
    ``min_examples`` of either label are omitted.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = (
        scores.filter(F.col("lang").isNotNull())
        .join(_aggregate_labels(labels), F.col("doc.doc_id") == F.col("doc_id"))
        .groupBy("lang", score_bin.alias("step"))
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("judged"))
    )
    is_rejected = F.col("step") >= F.col("cut")
    threshold_counts = (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.sum(F.when(is_rejected, F.col("toxic")).otherwise(0)).alias("caught"),
            F.sum(F.when(is_rejected, F.col("judged")).otherwise(0)).alias("rejected"),
            F.sum("toxic").alias("toxic"),
            F.sum(F.col("judged") - F.col("toxic")).alias("clean"),
        )
        .filter(F.least("toxic", "clean") >= max(min_examples, 1))
    )
    f1 = 2 * F.col("caught") / (F.col("rejected") + F.col("toxic"))
    ranking_key = F.struct(
        f1, -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return threshold_counts.groupBy("lang").agg(
        F.max_by("threshold", ranking_key).alias("threshold")
    )


@lean
@scoped
def judge_toxicity(
    docs: DataFrame, labels: DataFrame, network: TextNetwork | None = None
) -> DataFrame:
    """Return ``(doc, score, threshold, rejected)`` for every row, including rows with a null id.

    If ``network`` is not given, one is fitted first. A document is rejected when its score is at or
    above its language's threshold. Languages with too few labels to calibrate use the default.
    """
    scores = materialize(score_toxicity(docs, network or fit_toxicity(docs, labels)))
    with_thresholds = LookupTable(calibrate_thresholds(scores, labels)).join(
        scores, "lang", "left", hot_keys=True
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return with_thresholds.select(
        "doc",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, network: TextNetwork | None = None
) -> DataFrame:
    """Filter out the documents that :func:`judge_toxicity` rejects."""
    return exclude_docs(docs, judge_toxicity(docs, labels, network).filter("rejected"))
