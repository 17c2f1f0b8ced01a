"""Reshard a table's files to target sizes while minimizing data movement.

Each input file is an old shard. A minimum-cost flow over the shard sizes determines the bytes to
transfer between shards. The rows of an old shard are ordered by hash, so each transfer is a contiguous
key range and a row's shard can be looked up in a short list of split points. A range needs no shuffle,
because the task that reads it writes it to its new shard. Only shards that gain or lose rows are
rewritten, and a manifest lists the files of all shards.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.llm.documents import doc_id, text_or_empty
from linkloom.llm.plans import LookupTable, add_cumulative_offsets
from linkloom.llm.transfers import Transfer, plan_min_cost_transfers
from linkloom.plans.scratch import materialize, materialize_with_count, scratch_scope
from linkloom.sources.filesystem import require_absent
from linkloom.sources.tables import write_table

# Duplicate groups above this fraction of an average shard are assigned individually, so no split point falls in them.
LARGE_GROUP_FRACTION = 1 / 16


@dataclass(frozen=True)
class ReshardingResult:
    """The plan and outcome of a resharding run. ``old_files`` is indexed by old shard number."""

    old_files: list[str]
    transfers: list[Transfer]
    moved_bytes: int
    rewritten: list[int]


def row_size(text: Column) -> Column:
    """Return a document's size: its length in bytes plus one for a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _create_bigint_df(spark: SparkSession, **columns: list[int]) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )


def _uri_to_escaped_path(file_uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark reads only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_uri))


def _is_plain_parquet_scan(docs: DataFrame) -> bool:
    """Return whether ``docs`` is an untransformed Parquet scan, whose files can be reused as shards."""
    files = docs.inputFiles()
    is_plain_read = docs._jdf.queryExecution().analyzed().children().isEmpty()
    if not (is_plain_read and files and files[0].endswith(".parquet")):
        return False
    return (
        docs.sparkSession.read.parquet(_uri_to_escaped_path(files[0])).dtypes
        == docs.dtypes
    )


def _add_row_metadata(docs: DataFrame, keep_copies_together: bool) -> DataFrame:
    """Return each ``row`` with its file, size, row hash (``lot``) and group hash (``group``)."""
    metadata = docs.metadataColumn("_metadata")
    row_hash = F.xxhash64(F.xxhash64(text_or_empty()), doc_id(), metadata["row_index"])
    return docs.select(
        metadata["file_path"].alias("file"),
        F.xxhash64(metadata["file_path"]).alias("file_key"),
        row_hash.alias("lot"),
        F.xxhash64(
            *(
                [text_or_empty()]
                if keep_copies_together
                else [row_hash, metadata["file_path"]]
            )
        ).alias("group"),
        row_size(text_or_empty()).alias("size"),
        F.struct("*").alias("row"),
    )


def _number_files(files: list[Row], shard_count: int) -> list[Row]:
    """Order files by old shard number. The largest come first, sorted by name, and become the new shards."""
    files_by_size = sorted(files, key=lambda file: (-file["size"], file["file"]))
    return (
        sorted(files_by_size[:shard_count], key=lambda file: file["file"])
        + files_by_size[shard_count:]
    )


def _assign_large_groups(
    groups: list[Row], shard_by_file: dict[int, int], free_bytes: list[int]
) -> dict[int, int]:
    """Assign groups to shards, updating ``free_bytes`` in place. Groups that fit in no shard stay unassigned."""
    shard_by_group = {}
    for group in sorted(groups, key=lambda group: (-group["size"], group["group"])):
        shard = shard_by_file[group["home"]]
        if shard >= len(free_bytes) or free_bytes[shard] < group["size"]:
            shard = free_bytes.index(max(free_bytes))
        if free_bytes[shard] >= group["size"]:
            shard_by_group[group["group"]] = shard
            free_bytes[shard] -= group["size"]
    return shard_by_group


def _compute_split_points(
    key_sizes: DataFrame, key_count: int, files: list[Row], transfers: list[Transfer]
) -> DataFrame:
    """Return ``(home, key, shard)`` for the first key of each range. Keys are assigned by their byte midpoint."""
    cumulative_bytes = defaultdict(int)
    end_offsets = []
    for transfer in transfers:
        cumulative_bytes[transfer.old] += transfer.size
        end_offsets.append(cumulative_bytes[transfer.old])
    file_keys = [files[t.old]["file_key"] for t in transfers]
    shards = [t.new for t in transfers]
    ranges = _create_bigint_df(
        key_sizes.sparkSession, home=file_keys, end=end_offsets, shard=shards
    )
    ranges_by_file = LookupTable(
        ranges.groupBy("home").agg(
            F.sort_array(F.collect_list(F.struct("end", "shard"))).alias("blocks")
        )
    )
    with_offsets = ranges_by_file.join(
        add_cumulative_offsets(key_sizes, "home", ["key"], key_count),
        "home",
        hot_keys=True,
    )
    shard = F.filter(
        "blocks",
        lambda byte_range: 2 * byte_range["end"] > 2 * F.col("offset") + F.col("size"),
    )[0]["shard"]
    return with_offsets.groupBy("home", shard.alias("shard")).agg(
        F.min("key").alias("key")
    )


@dataclass(frozen=True)
class _ShardPlan:
    """A mapping of rows to shards. ``homes`` holds overrides for groups not simply routed by source file."""

    files: list[Row]
    transfers: list[Transfer]
    numbers: LookupTable
    homes: LookupTable
    cuts: LookupTable

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``old_shard``, ``shard`` and ``strays`` (``home`` is not the source file) to rows with file metadata."""
        keyed = _add_placement_keys(
            self.numbers.join(rows, "file_key", hot_keys=True), self.homes
        )
        shard = F.element_at(
            F.filter("cuts", lambda split_point: split_point["key"] <= F.col("key")), -1
        )["shard"]
        joined = self.cuts.join(keyed, "home", hot_keys=True)
        is_rerouted = (F.col("home") != F.col("file_key")).alias("strays")
        return joined.select(
            *rows.columns, "old_shard", shard.cast("int").alias("shard"), is_rerouted
        )


def _add_placement_keys(rows: DataFrame, overrides: LookupTable) -> DataFrame:
    """Add ``home``, which selects a row's split points, and the sort ``key`` to compare against them."""
    key = F.when(F.col("is_split"), F.col("lot")).otherwise(F.col("group"))
    joined = overrides.join(rows, "group", "left", hot_keys=True)
    return joined.withColumns({"home": F.coalesce("home", "file_key"), "key": key})


def _plan_shards(
    row_metadata: DataFrame, shares: Sequence[float], tolerance: float
) -> _ShardPlan:
    spark = row_metadata.sparkSession
    total_size = F.sum("size").alias("size")
    files = _number_files(
        row_metadata.groupBy("file", "file_key").agg(total_size).collect(), len(shares)
    )
    shard_by_file = {file["file_key"]: index for index, file in enumerate(files)}
    total_bytes = sum(file["size"] for file in files)
    total_shares = sum(map(Fraction, shares))
    free_bytes = [
        math.ceil(total_bytes * Fraction(share) / total_shares) for share in shares
    ]
    margins = [int(tolerance * capacity) for capacity in free_bytes]

    # A group's primary file (the "home" column) is the one that holds the largest share of its bytes.
    group_file_stats = row_metadata.groupBy("group", "file_key").agg(
        total_size, F.count("*").alias("rows")
    )
    primary_file = F.max_by(
        "file_key", F.struct("size", F.xxhash64("group", "file_key"))
    ).alias("home")
    groups = group_file_stats.groupBy("group").agg(
        total_size,
        primary_file,
        F.sum("rows").alias("rows"),
        F.count("*").alias("files"),
    )
    duplicate_groups = materialize(groups.filter("rows > 1"))
    is_large = F.col("size") > LARGE_GROUP_FRACTION * total_bytes / len(shares)
    large_groups = duplicate_groups.filter(is_large).collect()
    shard_by_group = _assign_large_groups(large_groups, shard_by_file, free_bytes)
    # An assigned group uses its own hash as "home", with a single split point.
    group_split_points = _create_bigint_df(
        spark,
        home=list(shard_by_group),
        key=list(shard_by_group),
        shard=list(shard_by_group.values()),
    )
    oversized_groups = _create_bigint_df(
        spark,
        group=[
            group["group"]
            for group in large_groups
            if group["group"] not in shard_by_group
        ],
    )
    overrides = LookupTable(
        duplicate_groups.filter(~is_large & (F.col("files") > 1))
        .select("group", "home")
        .union(group_split_points.select("key", "home"))
        .unionByName(
            oversized_groups.withColumn("is_split", F.lit(True)),
            allowMissingColumns=True,
        )
    )

    unassigned = _add_placement_keys(row_metadata, overrides).filter(
        F.col("home") != F.col("group")
    )
    key_sizes, key_count = materialize_with_count(
        unassigned.groupBy("home", "key").agg(total_size)
    )
    size_by_file = dict(key_sizes.groupBy("home").agg(total_size).collect())
    capacities = [
        (max(0, remaining - margin), remaining + margin)
        for remaining, margin in zip(free_bytes, margins)
    ]
    transfers = plan_min_cost_transfers(
        [size_by_file.get(file["file_key"], 0) for file in files], capacities
    )
    split_points = _compute_split_points(
        key_sizes, key_count, files, transfers
    ).unionByName(group_split_points)
    split_point_lists = split_points.groupBy("home").agg(
        F.sort_array(F.collect_list(F.struct("key", "shard"))).alias("cuts")
    )
    old_shards = _create_bigint_df(
        spark, file_key=list(shard_by_file), old_shard=list(shard_by_file.values())
    )
    return _ShardPlan(
        files,
        transfers,
        LookupTable(old_shards),
        overrides,
        LookupTable(split_point_lists),
    )


def _write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write rows partitioned by shard, and return ``(shard, file, count)``."""
    # Duplicates moved to their group's shard fan out to all shards. Rebalance them to avoid many small files.
    needs_rebalance = F.col("strays") & (F.col("old_shard") != F.col("shard"))
    rows = assigned.filter(~needs_rebalance).union(
        assigned.filter(needs_rebalance).hint("rebalance", "shard")
    )
    partition_col = "shard"
    existing_cols = {name.lower() for name in assigned.select("row.*").columns}
    while partition_col in existing_cols:
        partition_col += "_"
    ordered = rows.sortWithinPartitions("shard", "lot").select(
        "row.*", F.col("shard").alias(partition_col)
    )
    written = write_table(ordered, path, [partition_col])
    file = written.metadataColumn("_metadata")["file_path"].alias("file")
    return written.groupBy(F.col(partition_col).alias("shard"), file).count()


@scratch_scope()
def reshard(
    docs: DataFrame,
    path: str,
    shares: int | Sequence[float],
    tolerance: float = 0.0,
    keep_copies_together: bool = False,
) -> ReshardingResult:
    """Distribute documents across shards by :func:`row_size`. Read the result with :func:`read_shards`.

    ``shares`` is the shards' relative capacities, or the number of equal shards. A shard may deviate from
    its capacity by the fraction ``tolerance`` to reduce data movement, and by half a row or group at each
    split point. ``keep_copies_together`` co-locates duplicate texts in one shard, unless they would overflow it.

    ``path`` must not exist. Input files are never modified, and the manifest still references those that
    need no rewrite. If ``docs`` is not a plain Parquet scan, all rows are written. Ids are not used as
    keys, so rows with null or duplicate ids are preserved.
    """
    spark = docs.sparkSession
    shares = [1] * shares if isinstance(shares, int) else list(shares)
    if not shares or min(shares) <= 0:
        raise ValueError("there must be shards, each with a positive share")
    require_absent(spark, path)
    can_reuse_files = _is_plain_parquet_scan(docs)
    rows = _add_row_metadata(
        docs if can_reuse_files else materialize(docs), keep_copies_together
    )
    row_metadata = materialize(rows.drop("row"))
    plan = _plan_shards(row_metadata, shares, tolerance)

    routes = plan.apply(row_metadata).groupBy("file", "old_shard", "shard")
    route_stats = materialize(
        routes.agg(F.sum("size").alias("size"), F.count("*").alias("count"))
    )
    moved = route_stats.filter(F.col("old_shard") != F.col("shard"))
    affected_shards = (moved if can_reuse_files else route_stats).select(
        F.explode(F.array("old_shard", "shard")).alias("shard")
    )
    shards_to_write = LookupTable(
        affected_shards.filter(F.col("shard") < len(shares))
        .select(F.col("shard").cast("int"))
        .distinct()
    )
    written = _write_shards(
        shards_to_write.join(plan.apply(rows), "shard", "semi"), f"{path}/data"
    )
    files = written.unionByName(
        shards_to_write.join(route_stats, "shard", "anti").select(
            "shard", "file", "count"
        )
    )
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("file")
    ) - F.col("count")
    write_table(docs.limit(0), f"{path}/columns")
    write_table(files.withColumn("first_slot", first_slot), f"{path}/manifest")
    return ReshardingResult(
        old_files=[file["file"] for file in plan.files],
        transfers=plan.transfers,
        moved_bytes=moved.agg(F.sum("size")).first()[0] or 0,
        rewritten=sorted(row["shard"] for row in shards_to_write.rows.collect()),
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(shard, slot, row)``: each document as a struct, with its zero-based position in its shard."""
    manifest = spark.read.parquet(f"{path}/manifest")
    rows = spark.read.parquet(f"{path}/columns")
    if files := [entry["file"] for entry in manifest.select("file").collect()]:
        rows = spark.read.schema(rows.schema).parquet(*map(_uri_to_escaped_path, files))
    metadata = rows.metadataColumn("_metadata")
    location_cols = [
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
    ]
    joined = LookupTable(manifest).join(
        rows.select(*location_cols, F.struct("*").alias("row")), "file"
    )
    return joined.select(
        "shard", (F.col("first_slot") + F.col("index")).alias("slot"), "row"
    )
