"""Mix sources to target weights in fixed-length token blocks, using only built-in Spark functions.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. Randomly assign the slots of the output shards to sources. Each shard's source counts are thus a
   multinomial sample, conditioned on every source getting exactly its quota across all shards.
3. Fill a source's slots with its blocks epoch by epoch, using a different permutation per epoch, so
   no block repeats until all the others have been used.
4. Join slots to blocks on source and block index.

No per-source sort is needed, and text is not shuffled until it is requested. A token is a run of
characters other than ASCII whitespace.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.documents import deduplicate_by_key, doc_id, doc_key, text_or_empty
from linkloom.llm.plans import LookupTable, add_cumulative_offsets
from linkloom.plans.ordering import explode_positions
from linkloom.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"
_SHUFFLE_ROUNDS = 32


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a keyed pseudorandom permutation of 0 to ``size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), which is exact for any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _int_divide(dividend: Column | str, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _attach_span_text(text: Column, samples: Column) -> Column:
    """Add to each sample the ``text`` of its ``(first_token, n_tokens)`` spans, or the full text if they are null."""

    def extract_spans(tokens: Column, spans: Column) -> Column:
        slices = F.transform(
            spans,
            lambda span: F.slice(tokens, span["first_token"] + 1, span["n_tokens"]),
        )
        return F.coalesce(
            F.rtrim(F.array_join(F.flatten(slices), ""), F.lit(" \t\n\v\f\r")), text
        )

    def add_text_to_samples(tokens: Column) -> Column:
        return F.transform(
            samples,
            lambda sample: sample.withField(
                "text", extract_spans(tokens, sample["spans"])
            ),
        )

    has_spans = F.exists(samples, lambda sample: sample["spans"].isNotNull())
    tokens_with_whitespace = F.when(
        has_spans,
        F.regexp_extract_all(text, F.lit(TOKEN_PATTERN + _WHITESPACE_PATTERN), 0),
    )
    # Bind the tokens to a lambda argument so the text is tokenized once rather than once per span.
    return F.transform(F.array(tokens_with_whitespace), add_text_to_samples)[0]


@dataclass(frozen=True)
class Mix:
    """An assignment of document token spans to output slots.

    ``pieces`` has one row per document span in a slot: ``shard``, ``slot``, ``place`` (its offset in
    the block), ``origin``, ``epoch``, ``block``, ``doc``, ``first_token`` and ``n_tokens``.
    """

    docs: DataFrame
    entries: DataFrame
    sources: LookupTable
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, taken)``, in tokens, for every input row."""
        entry_cols = ["entry", "doc", "origin", "size"]
        token_counts = self.pieces.select(*entry_cols, "n_tokens").union(
            self.entries.select(*entry_cols, F.lit(0))
        )
        entry_totals = token_counts.groupBy(*entry_cols).agg(
            F.sum("n_tokens").alias("taken")
        )
        joined = self.sources.join(entry_totals, "origin", hot_keys=True)
        return joined.select(
            "doc.doc_id", "origin.source", "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document per epoch that samples it.

        A partially sampled document is trimmed to the sampled spans, and ``n_chars`` is updated if present.
        """
        spans = F.sort_array(F.collect_list(F.struct("first_token", "n_tokens")))
        samples = self.pieces.groupBy("doc", "origin", "entry", "size", "epoch").agg(
            F.struct(
                "origin.source",
                F.when(F.sum("n_tokens") < F.col("size"), spans).alias("spans"),
            ).alias("take")
        )
        row = (
            F.col("row")
            .withField("text", F.col("text"))
            .withField("source", F.col("source"))
        )
        if dict(self.docs.dtypes).get("n_chars") in ("int", "bigint"):
            n_chars = F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(
                F.length("text")
            )
            row = row.withField("n_chars", n_chars)
        return (
            self._fetched(self.docs, samples).select(row.alias("row")).select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return packed blocks as ``(shard, slot, source, n_tokens, doc_ids, text)``, joining documents with newlines."""
        spans = F.array(F.struct("first_token", "n_tokens")).alias("spans")
        samples = self.pieces.select(
            "doc",
            F.struct("shard", "slot", "origin.source", "place", spans).alias("take"),
        )
        parts = F.sort_array(F.collect_list(F.struct("place", "row.doc_id", "text")))
        packed = (
            self._fetched(self.docs.select(doc_id(), text_or_empty()), samples)
            .groupBy("shard", "slot", "source")
            .agg(
                F.sum(F.col("spans")[0]["n_tokens"]).alias("n_tokens"),
                parts.alias("parts"),
            )
        )
        output_cols = {
            "doc_ids": F.col("parts.doc_id"),
            "text": F.array_join("parts.text", "\n"),
        }
        return packed.withColumns(output_cols).drop("parts")

    def _fetched(self, docs: DataFrame, samples: DataFrame) -> DataFrame:
        """Return each sample's fields and text with its document ``row``, which is duplicated only after the join."""
        samples_by_doc = LookupTable(
            samples.groupBy("doc").agg(F.collect_list("take").alias("takes"))
        )
        joined = samples_by_doc.shuffle_join(
            deduplicate_by_key(docs, self.entries), "doc"
        )
        return joined.select(
            "row", F.inline_outer(_attach_span_text(F.col("row.text"), F.col("takes")))
        )


def _allocate_token_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    max_tokens = F.col("source_size") * max_epochs
    weight = F.col("weight")
    tokens_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = max_tokens <= weight * tokens_per_weight
        capped_count, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_tokens)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(max_tokens.cast("double"), weight * tokens_per_weight)
            )
        tokens_per_weight = (budget - (capped_tokens or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _assign_blocks_to_slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return ``(shard, slot, origin, epoch, block, length)``: each slot's block and the number of tokens used."""
    size, quota = F.col("source_size"), F.col("quota")

    def count_blocks(tokens: Column) -> Column:
        return _int_divide(tokens + block_tokens - 1, block_tokens)

    quotas = sources.select(
        "origin", "source_size", F.round("target").cast("long").alias("quota")
    ).filter(quota > 0)
    slot_count = _int_divide(quota, size) * count_blocks(size) + count_blocks(
        quota % size
    )
    allocations, totals = materialize_with_metrics(
        quotas.withColumns(
            {"size": slot_count, "raffle": F.lit(0), "lot": F.xxhash64("origin")}
        ),
        sources=F.count("*"),
        tickets=F.sum("size"),
    )
    exploded = explode_positions(
        add_cumulative_offsets(
            allocations, "raffle", ["lot", "origin"], totals["sources"]
        ),
        F.col("size"),
    )
    global_slot = permute_index(
        F.col("offset") + F.col("position") - 1,
        F.lit(totals["tickets"] or 1),
        F.lit(seed),
    )
    shard = _int_divide("won", shard_blocks).alias("shard")
    slot = (F.col("won") % shard_blocks).alias("slot")
    slots = materialize(
        exploded.withColumn("won", global_slot).select(
            shard, slot, "origin", "source_size", "quota"
        )
    )

    counts = slots.groupBy("shard", "origin").count()
    shard_offset = F.sum("count").over(
        Window.partitionBy("origin").orderBy("shard")
    ) - F.col("count")
    sample_index = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("shard", "origin").orderBy("slot"))
        - 1
    )
    indexed = slots.join(
        counts.withColumn("earlier", shard_offset), ["shard", "origin"]
    ).withColumn("draw", sample_index)
    indexed = indexed.withColumns(
        {
            "epoch": _int_divide("draw", count_blocks(size)),
            "turn": F.col("draw") % count_blocks(size),
        }
    )
    # A source's partial block comes last in every epoch, so the token count before any step is known.
    step = F.col("turn")
    full_blocks = _int_divide(size, block_tokens)
    indexed = indexed.withColumn("key", F.xxhash64(F.lit(seed), "origin", "epoch"))
    block = F.when(
        step < full_blocks, permute_index(step, full_blocks, F.col("key"))
    ).otherwise(step)
    length = F.least(
        F.lit(block_tokens),
        F.least(size, quota - F.col("epoch") * size) - step * block_tokens,
    )
    return indexed.select(
        "shard", "slot", "origin", "epoch", block.alias("block"), length.alias("length")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample ``volume`` times the corpus token count, according to the ``weight`` of each ``source``.

    No token is sampled more than ``max_epochs`` times, and each source meets its target to the nearest
    token. Only the last block of an epoch or quota can be partial. A null source is treated like any
    other. Sources without a positive weight are not sampled, and duplicate weights are summed. Empty
    texts are never sampled. Rows with null or duplicate ids are mixed normally. The result is
    deterministic for the same rows and ``seed``, regardless of partitioning.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(TOKEN_PATTERN)).cast("long").alias("size")
    )
    doc_sizes, doc_count = materialize_with_count(
        docs.select(doc_key(), _source_key(), size).withColumn(
            "lot", F.xxhash64(F.lit(seed), "doc")
        )
    )
    with_offsets = add_cumulative_offsets(
        doc_sizes, "origin", ["lot", "doc"], doc_count
    ).drop("lot")
    entries = materialize(
        with_offsets.withColumn("entry", F.monotonically_increasing_id())
    )

    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted, totals = materialize_with_metrics(
        source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0}),
        size=F.sum("source_size"),
    )
    sources = LookupTable(
        _allocate_token_budget(weighted, volume * (totals["size"] or 0), max_epochs)
    )

    start = F.col("offset")
    end = F.col("offset") + F.col("size")
    block_indices = F.sequence(
        _int_divide(start, block_tokens), _int_divide(end - 1, block_tokens)
    )
    blocks = entries.filter(F.col("size") > 0).withColumn(
        "block", F.explode(block_indices)
    )
    block_start = F.col("block") * block_tokens
    span_start = F.greatest(start, block_start)
    span_cols = {
        "place": (span_start - block_start).cast("int"),
        "first_token": (span_start - start).cast("int"),
        "n_tokens": (F.least(end, block_start + F.col("length")) - span_start).cast(
            "int"
        ),
    }
    # Force a sort-merge join: both sides grow with the corpus, but compress so well that Spark might broadcast one.
    slots = materialize(
        _assign_blocks_to_slots(sources.rows, block_tokens, shard_blocks, seed)
    ).hint("merge")
    pieces = (
        slots.join(blocks, ["origin", "block"])
        .withColumns(span_cols)
        .filter(F.col("n_tokens") > 0)
    )
    return Mix(docs, entries, sources, pieces.drop("offset", "length"))
