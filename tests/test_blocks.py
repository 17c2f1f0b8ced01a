"""Tests comparing block-partitioned graph iteration with a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.operators.block_ranks import iterate_ranks, build_rank_blocks
from linkloom.operators.indexing import index_graph
from linkloom.operators.propagation import Lane
from linkloom.plans.scratch import scratch_scope
from tests import brute_force
from tests.support import create_edges_df, collect_by_key, collect_rows


def test_multi_block_ranks_match_brute_force(spark, hot_keys):
    edges = [*brute_force.random_edges(seed=1, pages=30, edges=90), ("p1", "sink")]
    with scratch_scope():
        graph = index_graph(create_edges_df(spark, edges))
        blocks = build_rank_blocks(
            graph.sources, graph.page_count, graph.edges, [Lane()]
        )
        ranks_df = iterate_ranks(
            blocks,
            [Lane()],
            graph.sources.withColumn("rank", F.lit(graph.even_share)),
            10,
        )
        assert collect_by_key(
            graph.names.join(ranks_df, "id").select("page", "rank")
        ) == pytest.approx(brute_force.ranks(edges))


def test_hub_edges_are_distributed_across_blocks(spark, hot_keys):
    hub_edges = [("hub", f"p{i}") for i in range(4000)]
    with scratch_scope():
        graph = index_graph(
            create_edges_df(spark, hub_edges + [(dst, src) for src, dst in hub_edges])
        )
        blocks = build_rank_blocks(graph.pages, graph.page_count, graph.edges, [Lane()])
        edge_counts_df = blocks.finish(
            blocks.start(graph.pages.select("id"), lambda block, pages: None),
            lambda block: {
                "arcs": [
                    len(block.wiring(direction).inputs)
                    for direction in ("outgoing", "incoming")
                ]
            },
            "arcs BIGINT",
        )
        assert (
            max(collect_rows(edge_counts_df))[0]
            < 2 * len(hub_edges) / blocks.block_count + blocks.block_count
        )
