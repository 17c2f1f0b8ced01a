"""Scalability tests: balanced partitions, compact query plans and durable intermediate results."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linkloom.jobs.ranking import rank_links
from linkloom.operators import ranking
from linkloom.operators.indexing import index_graph
from linkloom.operators.propagation import Lane, RankPropagator
from linkloom.plans import ordering, scratch, skew
from linkloom.plans.sparse import SparseState
from linkloom.queries import crawl, dump, stages
from linkloom.sources import filesystem
from linkloom.sources.tables import write_table
from tests import brute_force
from tests.support import (
    create_corpus_df,
    create_edges_df,
    executed_plan_nodes,
    collect_by_key,
    physical_plan,
    collect_rows,
    setting,
    create_df,
)

NUM_ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """Yield a ``(key, id)`` DataFrame with key 0 in a third of its rows, with Spark set to join it as a large table."""
    with (
        setting(spark, skew.SLICE_ROWS_SETTING, "500"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        scratch.scratch_scope(),
    ):
        key = F.when(F.col("id") < NUM_ROWS // 3, 0).otherwise(F.col("id"))
        yield spark.range(NUM_ROWS).select(key.alias("key"), "id")


def assert_balanced_partitions(df, expected_count):
    partition_sizes = collect_by_key(
        df.groupBy(F.spark_partition_id()).count()
    ).values()
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < 0.2 * expected_count


def test_skew_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(NUM_ROWS).toDF("key")
    assert_balanced_partitions(skew.skew_join(skewed, lookup_df, "key"), NUM_ROWS)
    assert_balanced_partitions(
        skew.PinnedTable(skewed, "key", NUM_ROWS).join(lookup_df), NUM_ROWS
    )


def test_more_shuffle_partitions_salt_more_hot_keys(spark, hot_keys):
    df = spark.range(60_000).select((F.col("id") % 12_000).alias("key"), "id")
    with setting(spark, "spark.sql.shuffle.partitions", "3000"):
        _, unsalted_df = skew.HotKeys(df, "key").separate(df)
    assert unsalted_df.isEmpty()


def test_more_shuffle_partitions_do_not_overpartition_pinned_table(spark):
    cores = spark.sparkContext.defaultParallelism
    with setting(
        spark, "spark.sql.shuffle.partitions", "3000"
    ), scratch.scratch_scope():
        task_counts = [
            skew.PinnedTable(
                spark.range(9), "id", cores * rows_per_core, key_rows=1
            ).tasks
            for rows_per_core in (10**6, 10**7)
        ]
    assert task_counts == [cores, 5 * cores]


def test_tiled_join_balances_key_skewed_on_both_sides(spark, skewed):
    left_df = skewed.filter(F.col("id").between(NUM_ROWS // 3 - 400, NUM_ROWS // 3 + 9))
    pairs_df = skew.tiled_join(left_df, left_df.toDF("key", "other"), "key")
    assert_balanced_partitions(pairs_df, 400 * 400 + 10)
    assert pairs_df.distinct().count() == 400 * 400 + 10


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(spark, hot_keys, how):
    keys = (
        ["hot"] * 20 + ["hot and unknown"] * 20 + [None] * 20 + ["", "cold", "unknown"]
    )
    df = create_df(spark, enumerate(keys), "id INT, key STRING")
    lookup_df = create_df(
        spark, enumerate(["hot", "hot", "cold", "", None]), "value INT, key STRING"
    )
    actual_df = skew.skew_join(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert sorted(collect_rows(actual_df), key=repr) == sorted(
        collect_rows(expected_df), key=repr
    )


def test_row_numbers_are_contiguous_across_partitions(skewed):
    numbered_df = ordering.number_rows(skewed, [F.desc("key"), F.desc("id")])
    assert (
        numbered_df.filter(F.col("position") == NUM_ROWS - F.col("id")).count()
        == NUM_ROWS
    )


def test_row_numbers_are_correct_within_skewed_groups(skewed):
    numbered_df = ordering.number_within_groups(skewed, "key", ["id"])
    assert (
        numbered_df.filter(F.col("position") == F.col("id") - F.col("key") + 1).count()
        == NUM_ROWS
    )


def test_exploded_positions_are_complete_and_not_broadcast(spark):
    with setting(spark, skew.SLICE_ROWS_SETTING, "4"):
        exploded_df = ordering.explode_positions(spark.range(1, 10), F.col("id"))
    assert sorted(collect_rows(exploded_df)) == [
        (count, n) for count in range(1, 10) for n in range(1, count + 1)
    ]
    assert "Broadcast" not in physical_plan(
        exploded_df.join(spark.range(10**9).toDF("position"), "position")
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_handles_hot_key(skewed, count):
    top_df = ordering.top_per_group(skewed, "key", ["id"], count).filter("key = 0")
    assert sorted(collect_rows(top_df)) == [(0, i, i + 1) for i in range(count)]


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = physical_plan(ordering.top_per_group(skewed, "key", ["id"], 10))
    assert "row_number(), 10, Partial" in plan.partition("Exchange")[2]


def test_each_iteration_shuffles_once_without_shuffling_edges(spark):
    edges = brute_force.random_edges(seed=1, pages=30, edges=90)
    with scratch.scratch_scope():
        graph = index_graph(create_edges_df(spark, edges))
        propagator = RankPropagator(graph.sources, graph.edges.pinned(), [Lane()])
        initial_ranks_df = graph.sources.withColumn("rank", F.lit(graph.even_share))
        node_counts = Counter(executed_plan_nodes(propagator.run(initial_ranks_df, 4)))
    # One extra shuffle co-partitions the initial ranks with the edges.
    assert node_counts["Exchange"] == 4 + 1
    assert node_counts["InMemoryTableScan"] == node_counts["ShuffledHashJoin"] == 2 * 4


def test_ranking_recovers_from_loss_of_all_cache_and_shuffle_data(spark):
    edges = brute_force.random_edges(seed=1, pages=30, edges=90)
    with scratch.scratch_scope():
        graph = index_graph(create_edges_df(spark, edges))
        propagator = RankPropagator(
            graph.sources, graph.edges.pinned(), [Lane()], keep=["page"]
        )
        ranks_df = propagator.run(
            graph.sources.withColumn("rank", F.lit(graph.even_share)), 10
        )

        jsc = spark.sparkContext._jsc
        spark_env = jsc.sc().env()
        cached_rdd_ids = list(jsc.getPersistentRDDs())
        assert cached_rdd_ids
        for rdd_id in cached_rdd_ids:
            spark_env.blockManager().removeRdd(rdd_id)
            first_block = spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
            assert spark_env.blockManager().getStatus(first_block).isEmpty()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

        assert collect_by_key(ranks_df.select("page", "rank")) == pytest.approx(
            brute_force.ranks(edges)
        )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (crawl.page_degrees, "src:string,dst:string"),
        (stages.sort_ranks, "page:string,rank:double"),
        (dump.extract_html_tags, "page_id:bigint,html:string"),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, query, columns):
    assert f"ReadSchema: struct<{columns}>" in physical_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query", [dump.extract_links, dump.clean_links, dump.page_universe]
)
def test_link_regex_is_evaluated_once_per_line(spark, small_dir, query):
    assert physical_plan(query(spark, small_dir)).count("regexp_extract_all") == 1


@pytest.fixture
def scratch_writes(monkeypatch):
    """Record the physical plan, columns and row count of each scratch table the test writes."""
    writes = []

    def write_and_record(df, path):
        written_df = write_table(df, path)
        writes.append(
            SimpleNamespace(
                plan=physical_plan(df), columns=df.columns, rows=written_df.count()
            )
        )
        return written_df

    monkeypatch.setattr(scratch, "write_table", write_and_record)
    return writes


def test_ranking_parses_lines_and_detects_blank_pages_once(spark, scratch_writes):
    # Materialize the input; otherwise the optimizer evaluates the literal rows and parsing never appears in the plan.
    corpus_df = scratch.materialize(
        create_corpus_df(spark, ["<title>A</title>[[B]]", "<title>B</title>[[ ]]"])
    )
    ranking.rank_corpus(corpus_df, iterations=1)
    for plan_fragment in ("regexp_extract_all", "only_blank"):
        assert sum(plan_fragment in write.plan for write in scratch_writes) == 1


def test_only_top_ranked_pages_are_joined_to_names(spark, scratch_writes):
    lines = [f"<title>P{i}</title>[[P0]] [[P0]] [[P1]]" for i in range(30)]
    top_df = ranking.top_ranked_pages(
        create_corpus_df(spark, lines), count=2, iterations=1
    )
    assert collect_by_key(top_df.select("position", "page")) == {1: "P0", 2: "P1"}
    assert [write.rows for write in scratch_writes if "rank" in write.columns] == [
        30,
        2,
        2,
    ]


def test_rank_links_writes_ranks_directly_to_output(spark, scratch_writes, tmp_path):
    write_table(create_edges_df(spark, [("A", "B"), ("B", "A")]), f"{tmp_path}/links")
    rank_links(spark, f"{tmp_path}/links", f"{tmp_path}/ranks", iterations=1)
    assert spark.read.parquet(f"{tmp_path}/ranks").count() == 2
    assert scratch_writes and not any(
        "rank" in write.columns for write in scratch_writes
    )


def test_loop_state_retains_only_latest_checkpoint(spark):
    with scratch.scratch_scope():
        state = scratch.LoopState(spark.range(3))
        files = []
        for expected in (6, 9):
            incremented_df = state.rows.select((F.col("id") + 1).alias("id"))
            assert state.advance(incremented_df, total=F.sum("id")) == {
                "total": expected
            }
            files.append(state.rows.inputFiles()[0])
        assert [filesystem.exists(spark, path) for path in files] == [False, True]
    assert not filesystem.exists(spark, files[1])


def test_sparse_updates_write_only_active_rows(spark, hot_keys):
    def sum_by_id(df):
        return df.groupBy("id").agg(
            F.sum("value").alias("value"), (F.count("*") > 1).alias("changed")
        )

    with scratch.scratch_scope():
        state = SparseState(spark.range(1000).withColumn("value", F.lit(0)))
        written_counts = []
        for row_id in (5, 6, 5, 7):
            assert (
                state.deliver(
                    create_df(spark, [(row_id, 1)], "id BIGINT, value INT"),
                    sum_by_id,
                    F.col("changed"),
                )
                == 1
            )
            written_counts.append(state.awake.count())
        assert written_counts == [1000, 1, 2, 3]
        assert collect_by_key(state.rows.drop("changed")) == {
            **dict.fromkeys(range(1000), 0),
            5: 2,
            6: 1,
            7: 1,
        }


@pytest.mark.parametrize(
    ("master", "local_folder"),
    [("yarn", "/here"), ("local-cluster[2,1,1024]", "/here"), ("local[2]", None)],
)
def test_session_requires_shared_checkpoint_dir(monkeypatch, master, local_folder):
    monkeypatch.setattr(scratch, "_local_folder", local_folder)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: "hdfs:///cp/"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///cp"
