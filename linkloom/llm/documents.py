"""Table schemas and shared column expressions for the training corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.plans import LookupTable
from linkloom.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
LABELS = Table("labels", "doc_id BIGINT, quality INT, toxic INT")
BENCHMARK = Table("benchmark", "item_id BIGINT, text STRING")
EMBEDDINGS = Table("embeddings", "vec_id BIGINT, embedding ARRAY<FLOAT>")

DOC_KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, the format that executor tasks expect."""
    return text_or_empty().cast("binary").alias("text")


def doc_key() -> Column:
    """Return a join key that identifies a document even if its id is null or shared with a different text."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(doc, row)``, wrapping each row in a struct to avoid name collisions with intermediate columns."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``doc`` column of ``excluded``."""
    return (
        LookupTable(excluded.select("doc").distinct())
        .join(to_keyed_rows(docs), "doc", "anti")
        .select("row.*")
    )


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return :func:`to_keyed_rows` output with one row per key, shuffling only the rows with duplicate keys.

    ``keys`` must contain the ``doc`` key of every input row.
    """
    rows = to_keyed_rows(docs)
    duplicate_keys = LookupTable(
        keys.groupBy("doc").count().filter("count > 1").select("doc")
    )
    if not duplicate_keys.count:
        return rows
    deduplicated = duplicate_keys.join(rows, "doc", "semi").dropDuplicates(["doc"])
    return duplicate_keys.join(rows, "doc", "anti").union(deduplicated)
