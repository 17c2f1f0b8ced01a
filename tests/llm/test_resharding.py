"""Test that resharding stores each row exactly once, meets target shard sizes and minimizes data movement."""

from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.resharding import read_shards, reshard
from linkloom.llm.transfers import plan_min_cost_transfers
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import create_arrow_table, assert_same_rows, collect_rows, read_rows


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 30), max_size=6),
    st.lists(st.tuples(st.integers(0, 15), st.integers(0, 40)), max_size=6),
)
def test_transfer_plan_minimizes_data_movement(sizes, ranges):
    capacities = [(min_size, min_size + slack) for min_size, slack in ranges]
    assume(
        sum(min_size for min_size, _ in capacities)
        <= sum(sizes)
        <= sum(max_size for _, max_size in capacities)
    )
    transfers = plan_min_cost_transfers(sizes, capacities)
    assert [
        sum(t.size for t in transfers if t.old == old) for old in range(len(sizes))
    ] == sizes
    for new, (min_size, max_size) in enumerate(capacities):
        assert min_size <= sum(t.size for t in transfers if t.new == new) <= max_size
    shards = list(zip([*sizes, *[0] * 6], [*capacities, *[(0, 0)] * 6]))
    surplus = sum(max(0, size - max_size) for size, (_, max_size) in shards)
    shortfall = sum(max(0, min_size - size) for size, (min_size, _) in shards)
    assert sum(t.size for t in transfers if t.old != t.new) == max(surplus, shortfall)


def test_transfer_plan_bounds_transfer_count_and_rejects_insufficient_capacity():
    assert (
        len(
            plan_min_cost_transfers(
                [90 + n % 21 for n in range(10_500)], [(70, 70)] * 15_000
            )
        )
        < 2 * 25_500
    )
    with pytest.raises(ValueError, match="cannot hold"):
        plan_min_cost_transfers([5], [(0, 4)])


def stored_shards(spark, path):
    """Return each shard's rows in slot order, asserting that the slots are contiguous."""
    shards = defaultdict(list)
    for shard, slot, row in sorted(
        collect_rows(read_shards(spark, str(path))), key=lambda record: record[:2]
    ):
        assert slot == len(shards[shard])
        shards[shard].append(tuple(row.values()))
    return shards


def weight(rows):
    return sum(len((row[1] or "").encode()) + 1 for row in rows)


def write_initial_shards(spark, shard_dir, counts):
    """Write one Parquet file per row count and read them back. Each row has a weight of ten bytes."""
    shard_dir.mkdir()
    for shard, count in enumerate(counts):
        rows = [(1000 * shard + i, f"{shard}:{i:07}") for i in range(count)]
        pq.write_table(
            create_arrow_table(rows, "doc_id BIGINT, text STRING"),
            shard_dir / f"part {shard}.parquet",
        )
    return spark.read.parquet(str(shard_dir))


def check_moves(spark, parent, counts, shares, tolerance, sizes, moved, rewritten):
    shard_dir = parent / f"{counts}{tolerance}".replace(", ", "-").replace(
        "[", ""
    ).replace("]", "")
    docs_df = write_initial_shards(spark, shard_dir, counts)
    original_files = {file: file.read_bytes() for file in shard_dir.iterdir()}
    result = reshard(docs_df, f"{shard_dir}-new", shares, tolerance)
    shards = stored_shards(spark, f"{shard_dir}-new")
    assert_same_rows(sum(shards.values(), []), collect_rows(docs_df))
    assert (
        [weight(rows) for rows in shards.values()],
        result.moved_bytes,
        result.rewritten,
    ) == (sizes, moved, rewritten)
    assert sorted(
        path.name for path in Path(f"{shard_dir}-new/data").glob("shard=*")
    ) == [f"shard={n}" for n in rewritten]
    assert {file: file.read_bytes() for file in shard_dir.iterdir()} == original_files


@pytest.mark.parametrize(
    ("counts", "shares", "tolerance", "sizes", "moved", "rewritten"),
    [
        ([30, 60, 30], 4, 0, [300] * 4, 300, [1, 3]),
        ([10, 50, 20, 40], 2, 0, [600] * 2, 300, [0, 1]),
        ([40, 40], [1, 3], 0, [200, 600], 200, [0, 1]),
        ([38, 42], 2, 0.1, [380, 420], 0, []),
    ],
)
def test_only_affected_shards_are_written(
    spark, tmp_path, side_by_side, counts, shares, tolerance, sizes, moved, rewritten
):
    side_by_side(lambda **params: check_moves(spark, tmp_path, **params))


def test_reshard_respects_input_filter_and_rejects_existing_output(spark, tmp_path):
    docs_df = write_initial_shards(spark, tmp_path / "old", [20, 20]).filter(
        "doc_id % 1000 < 10"
    )
    reshard(docs_df, str(tmp_path / "new"), 2)
    assert_same_rows(
        sum(stored_shards(spark, tmp_path / "new").values(), []), collect_rows(docs_df)
    )
    with pytest.raises(FileExistsError):
        reshard(docs_df, str(tmp_path / "new"), 2)


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(
    spark, as_if_huge, tmp_path
):
    texts = (
        [random_text(i % 700, 20) for i in range(1400)]
        + [random_text(-1, 21)] * 150
        + [random_text(-2, 22)] * 1100
    )
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, *enumerate(texts)]).repartition(5)
    reshard(docs_df, str(tmp_path / "new"), 4, keep_copies_together=True)
    shards = stored_shards(spark, tmp_path / "new")
    shards_by_text = defaultdict(set)
    assert_same_rows(sum(shards.values(), []), collect_rows(docs_df))
    for shard, rows in shards.items():
        assert weight(rows) == pytest.approx(
            weight(collect_rows(docs_df)) / 4, rel=0.02
        )
        for row in rows:
            shards_by_text[row[1]].add(shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == [random_text(-2, 22)]


def test_balanced_shards_query_on_sample_corpus(spark, medium_dir):
    actual = collect_rows(queries.balanced_shards(spark, medium_dir))
    sizes = Counter()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        [row[:4] for row in actual],
        [(i, len(data) + 1, crc32(data), "bytes") for i, data in texts],
    )
    for _, size, _, _, shard, _, _ in actual:
        sizes[shard] += size
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= max(row[1] for row in actual)
