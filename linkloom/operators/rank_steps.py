"""The steps of one ranking iteration, keyed by page name, for jobs that store or inspect each step.

:mod:`linkloom.operators.ranking` computes the same ranks faster when only the final result is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING, apply_damping, rank_order
from linkloom.operators.link_graph import graph_edges, compute_initial_rank
from linkloom.sources.graphs import is_chunked


def initial_ranks(all_pages: DataFrame) -> DataFrame:
    """Return ``(page, rank)`` with the initial rank for each page that has outgoing links."""
    return all_pages.filter("is_ranked").select(
        "page", F.lit(compute_initial_rank(all_pages)).alias("rank")
    )


def rank_shares(graph: DataFrame) -> DataFrame:
    """Return ``(src, dst, share)`` per edge, splitting each source's rank evenly across its edges."""
    share = F.col("rank") / F.col("out_degree")
    return graph_edges(graph).select("src", "dst", share.alias("share"))


def incoming_totals(shares: DataFrame) -> DataFrame:
    """Return ``(page, total)`` with the sum of incoming shares for each target."""
    return shares.groupBy(F.col("dst").alias("page")).agg(F.sum("share").alias("total"))


def damped_ranks(totals: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Apply damping and return ``(page, new_rank)`` for every target, including sinks."""
    return totals.select(
        "page", apply_damping(F.col("total"), damping).alias("new_rank")
    )


def merge_ranks(
    pages: DataFrame, updates: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Set each page's ``rank`` from ``updates``, defaulting to the base rank if it has no update.

    Unmatched updates are dropped, and all other columns pass through.
    """
    rank = F.coalesce("new_rank", apply_damping(F.lit(0.0), damping))
    join_keys = ["page"]
    updates = updates.select("page", "new_rank")
    if is_chunked(pages):
        # Replicate the update per chunk to avoid shuffling all chunks of a large page to one partition.
        join_keys = ["page", "chunk_no"]
        updates = pages.select("page", "chunk_no").join(updates, "page")
    return (
        pages.join(updates, join_keys, "left").withColumn("rank", rank).drop("new_rank")
    )


def sort_ranks(ranks: DataFrame, limit: int | None = None) -> DataFrame:
    """Return ``(page, rank)`` sorted by descending rank, optionally capped at ``limit`` rows."""
    ordered = ranks.select("page", "rank").orderBy(*rank_order())
    return ordered if limit is None else ordered.limit(limit)
