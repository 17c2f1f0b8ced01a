"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard tables. Its
output is materialized as Parquet and read back as the next stage's ``docs``, so losing an executor
recomputes at most part of one stage. All stages but the last preserve their input columns. See the
operators in ``linkloom.llm`` for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.documents import BENCHMARK, DOCUMENTS
from linkloom.llm.queries import (
    build_standard_mix,
    write_standard_shards,
    read_training_labels,
)
from linkloom.llm.simhash import drop_near_duplicates
from linkloom.llm.toxicity import drop_toxic
from linkloom.plans.scratch import materialize, scoped, scratch_path, scratch_scope
from linkloom.sources.filesystem import require_absent
from linkloom.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain most of a benchmark item."""
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate and drop documents to meet each source's target word count."""
    return build_standard_mix(docs).documents()


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write eight byte-balanced shards (to scratch space by default) and return each row's shard assignment."""
    return write_standard_shards(docs, path or scratch_path(spark, "shards"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all pipeline stages and return the output of the last one.

    If ``output`` is set, the mixed corpus and its shards are persisted in its ``mixed`` and ``shards``
    subdirectories. The shards may still reference files in ``mixed``. Without it, both are scratch tables.
    """
    *cleaning_stages, (_, mix_stage), (_, shard_stage) = STAGES
    output = output or scratch_path(spark, "corpus")
    require_absent(spark, output)
    docs = DOCUMENTS.load(spark, sf_dir)
    with scratch_scope():
        for _, stage in cleaning_stages:
            docs = scoped(stage)(spark, docs, sf_dir)
        docs = write_table(mix_stage(spark, docs, sf_dir), f"{output}/mixed")
    return materialize(shard_stage(spark, docs, sf_dir, f"{output}/shards"))
