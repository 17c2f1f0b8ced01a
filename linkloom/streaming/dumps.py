"""Incrementally ingest dump files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.markup import drop_blank_targets
from linkloom.operators.parsing import parse_corpus
from linkloom.streaming.job import StreamJob
from linkloom.streaming.upserts import UpsertTable


class CorpusEdges(StreamJob):
    """Maintains ``(src, dst, edges)`` for all lines ingested so far."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "src STRING, dst STRING, edges BIGINT"
        self._edges = UpsertTable(spark, f"{folder}/edges", schema, key=["src", "dst"])

    def transform(self, feed: DataFrame) -> DataFrame:
        # Every line with links also emits a placeholder edge from its page to ''. The placeholder
        # is deleted once any line for that page has a non-blank target.
        targets = F.col("targets")
        is_placeholder = F.col("dst") == ""
        targets_with_placeholder = F.when(
            F.size(targets) > 0, F.array_append(drop_blank_targets(targets), "")
        )
        return (
            parse_corpus(feed)
            .withColumn("is_named", F.array_max(targets) != "")
            .select(
                F.col("page").alias("src"),
                F.explode(targets_with_placeholder).alias("dst"),
                "is_named",
            )
            .groupBy("src", "dst")
            .agg(
                F.when(is_placeholder, 1).otherwise(F.count("*")).alias("edges"),
                (is_placeholder & F.bool_or("is_named")).alias("deleted"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._edges.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self._edges.read()
