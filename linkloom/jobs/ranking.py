"""Rank a dump end to end, or in separate stages with the graph persisted between them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from linkloom.functions.ranks import DAMPING, ITERATIONS
from linkloom.operators import rank_steps
from linkloom.operators.indexing import index_graph
from linkloom.operators.link_graph import build_link_graph
from linkloom.operators.rank_history import monthly_ranks
from linkloom.operators.ranking import rank_corpus, rank_indexed
from linkloom.plans.scratch import scratch_scope
from linkloom.sources.corpus import Paths, read_corpus
from linkloom.sources.filesystem import require_absent
from linkloom.sources.graphs import (
    graph_store,
    page_ranks,
    read_edges,
    read_graph_rows,
    read_updates,
    write_graph,
)
from linkloom.sources.rankings import rank_history, write_ranking
from linkloom.sources.tables import write_table


@scratch_scope()
def rank_dump(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    single_file: bool = False,
) -> None:
    """Rank the pages of a dump and write 'page TAB rank' lines in descending rank order.

    INPUTS is a comma-separated list of text files, directories and globs with one page per line.
    """
    require_absent(spark, output)
    ranks = rank_corpus(read_corpus(spark, inputs), iterations, damping)
    write_ranking(ranks, output, single_file)


@scratch_scope()
def build_graph(
    spark: SparkSession, inputs: Paths, graph: str, chunk_links: int = 0
) -> None:
    """Build and save a dump's link graph: each source page with its initial rank and outlinks.

    CHUNK_LINKS (e.g. 100000) splits large pages into rows of about that many links each.
    """
    require_absent(spark, graph)
    write_graph(build_link_graph(read_corpus(spark, inputs), chunk_links), graph)


def compute_updates(
    spark: SparkSession,
    graph: str,
    updates: str,
    damping: float = DAMPING,
    unmarked: bool = False,
) -> None:
    """Propagate a saved graph's ranks along its links and write each target's new rank.

    UNMARKED accepts a directory without a _SUCCESS marker, such as one written by another tool.
    """
    totals = rank_steps.incoming_totals(
        rank_steps.rank_shares(read_graph_rows(spark, graph, unmarked))
    )
    write_table(rank_steps.damped_ranks(totals, damping), updates)


@scratch_scope()
def merge_updates(
    spark: SparkSession,
    graph: str,
    updates: str,
    store: str,
    damping: float = DAMPING,
    unmarked: bool = False,
    keep: int = 2,
) -> None:
    """Merge new ranks into a saved graph and publish the result as a store's current version.

    The store can be passed wherever a saved graph is expected, including as GRAPH in the next merge.
    UNMARKED accepts directories without a _SUCCESS marker. Versions older than the last KEEP are
    deleted if this process wrote them; use list-superseded to find the rest.
    """
    pages = read_graph_rows(spark, graph, unmarked)
    new_ranks = read_updates(spark, updates, unmarked)
    graph_table = graph_store(spark, store)
    current_version = graph_table.publish(
        rank_steps.merge_ranks(pages, new_ranks, damping)
    )
    graph_table.retire(before=current_version + 1 - max(keep, 1))


def list_superseded(spark: SparkSession, store: str, keep: int = 2) -> None:
    """Print the obsolete directories in a graph store or in a run's rank checkpoints."""
    for path in graph_store(spark, store).superseded(keep):
        print(path)


def export_ranking(
    spark: SparkSession,
    graph: str,
    output: str,
    single_file: bool = False,
    unmarked: bool = False,
) -> None:
    """Write a saved graph's ranks as 'page TAB rank' lines in descending rank order.

    UNMARKED accepts a directory without a _SUCCESS marker, such as one written by another tool.
    """
    require_absent(spark, output)
    write_ranking(
        page_ranks(read_graph_rows(spark, graph, unmarked)), output, single_file
    )


@scratch_scope()
def rank_links(
    spark: SparkSession,
    links: str,
    output: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> None:
    """Run PageRank on a (src, dst) edge table and write a (page, rank) table."""
    require_absent(spark, output)
    write_table(
        rank_indexed(index_graph(read_edges(spark, links)), None, iterations, damping),
        output,
    )


@scratch_scope()
def backfill_history(
    spark: SparkSession, links: str, history: str, months: str = ""
) -> None:
    """Rank each month-end snapshot of a crawl and write a history table partitioned by month.

    MONTHS (e.g. 2025-03,2025-04) recomputes only those partitions and leaves the rest unchanged.
    """
    selected_months = (
        [date.fromisoformat(f"{month}-01") for month in months.split(",")]
        if months
        else None
    )
    ranks = monthly_ranks(read_edges(spark, links), selected_months)
    rank_history(spark, history).publish(ranks, partition_by=["month_start"])
