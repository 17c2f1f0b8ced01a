"""Predefined corpus queries that run each operator with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.decontamination import find_leaks
from linkloom.llm.documents import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, doc_key
from linkloom.llm.line_dedup import remove_repeated_lines
from linkloom.llm.mixing import Mix, mix_sources
from linkloom.llm.plans import LookupTable
from linkloom.llm.resharding import read_shards, reshard, row_size
from linkloom.llm.simhash import near_duplicate_groups
from linkloom.llm.suffix_dedup import remove_repeated_spans
from linkloom.llm.token_counts import count_tokens
from linkloom.llm.toxicity import DEFAULT_THRESHOLD, judge_toxicity
from linkloom.llm.vector_search import quantize, top_k
from linkloom.plans.ordering import number_rows
from linkloom.plans.scratch import materialize, scratch_path

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SHARDS = 8


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used to test the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return LABELS.load(spark, data_dir).filter(~is_held_out(F.col("doc_id")))


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix with the corpus's word count, weighting sources 1, 2, 3, 1, ... in name order, nulls last."""
    sources = number_rows(
        materialize(docs.select("source").distinct()),
        [F.col("source").asc_nulls_last()],
    )
    return mix_sources(
        docs,
        sources.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight")),
    )


def write_standard_shards(docs: DataFrame, path: str) -> DataFrame:
    """Write equal-sized shards with duplicate texts co-located, then read back a listing of their rows."""
    reshard(docs, path, SHARDS, keep_copies_together=True)
    return read_shards(docs.sparkSession, path).select(
        "row.doc_id",
        row_size(F.col("row.text")).alias("size"),
        F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_spans(DOCUMENTS.load(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it with both the default and per-language thresholds."""
    return judge_toxicity(
        DOCUMENTS.load(spark, data_dir), read_training_labels(spark, data_dir)
    ).select(
        "doc.doc_id",
        is_held_out(F.col("doc.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "rejected",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at a Hamming distance of up to 3."""
    return near_duplicate_groups(
        DOCUMENTS.load(spark, data_dir), shingle_words=3, max_distance=3
    ).select(
        "doc.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and report their duplicate clusters per document."""
    n_links = F.aggregate(
        "repeats", F.lit(0).cast("long"), lambda total, line: total + line["n_links"]
    )
    cleaned = remove_repeated_lines(DOCUMENTS.load(spark, data_dir), max_edits=2)
    return cleaned.select(
        "doc_id", "n_lines", "n_removed", n_links.alias("n_links"), "repeats", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that the standard mix samples from each document, including repeats."""
    usage = build_standard_mix(DOCUMENTS.load(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents over the limit. By default the cache starts empty."""
    counts = count_tokens(
        DOCUMENTS.load(spark, data_dir),
        TOKENIZER,
        cache_path or scratch_path(spark, "token-counts"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their maximum coverage."""
    docs = DOCUMENTS.load(spark, data_dir)
    leaks_by_doc = find_leaks(docs, BENCHMARK.load(spark, data_dir)).groupBy("doc")
    contaminated = leaks_by_doc.agg(
        F.max("coverage").alias("coverage"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        LookupTable(contaminated)
        .join(docs.select(doc_key()), "doc", "left")
        .select(
            "doc.doc_id",
            F.col("coverage").isNotNull().alias("contaminated"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every 50th embedding, quantized to steps of 1/256."""
    vectors = EMBEDDINGS.load(spark, data_dir).select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into eight shards of equal byte size, and return each document's shard and slot."""
    return write_standard_shards(
        DOCUMENTS.load(spark, data_dir), scratch_path(spark, "shards")
    )
