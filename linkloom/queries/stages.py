"""Queries that run the standard PageRank pipeline, end to end or one stage at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import ranking as jobs
from linkloom.jobs.resumable import ResumableRanking, resume_ranking
from linkloom.operators import rank_steps
from linkloom.operators.link_graph import page_universe
from linkloom.operators.parsing import parse_corpus
from linkloom.plans.scratch import materialize, scratch_path, scratch_scope
from linkloom.queries import sql_parts as sql
from linkloom.sources.corpus import write_corpus
from linkloom.sources.graphs import load_graph, read_graph, read_updates
from linkloom.sources.rankings import RANKS_SCHEMA, read_ranking
from linkloom.sources.tables import CRAWL_LINKS, RANK_UPDATES, SAVED_GRAPH, WIKI_LINES


def _write_dump_as_text(spark: SparkSession, data_dir: str) -> list[str]:
    dump_dir = scratch_path(spark, "dump")
    write_corpus(WIKI_LINES.load(spark, data_dir).select("line"), dump_dir)
    return [dump_dir]


def rank_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the dump's text files, write the sorted ranking as text and read it back."""
    output_path = scratch_path(spark, "ranking")
    with scratch_scope():
        jobs.rank_dump(spark, _write_dump_as_text(spark, data_dir), output_path)
    return read_ranking(spark, output_path)


CORPUS_RANKS_SQL = sql.statement(
    sql.DUMP_GRAPH, sql.pagerank_ctes(), "SELECT page, rank FROM ranks"
)


def build_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link graph from the dump's text files, save it and read it back."""
    graph_path = scratch_path(spark, "graph")
    with scratch_scope():
        jobs.build_graph(spark, _write_dump_as_text(spark, data_dir), graph_path)
    return read_graph(spark, graph_path)


LINK_GRAPH_SQL = sql.statement(
    sql.DUMP_GRAPH,
    f"""
    SELECT src AS page, {sql.UNIFORM_INITIAL_RANK} AS rank, {sql.sorted_outlinks("list(dst)")} AS outlinks
    FROM links GROUP BY src
    """,
)


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the initial rank of each page in the dump that has outlinks."""
    all_pages = page_universe(parse_corpus(WIKI_LINES.load(spark, data_dir)))
    return rank_steps.initial_ranks(materialize(all_pages))


INITIAL_RANKS_SQL = sql.statement(
    sql.DUMP_GRAPH,
    f"SELECT DISTINCT src AS page, {sql.UNIFORM_INITIAL_RANK} AS rank FROM edges",
)


def rank_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank contribution of each edge in the saved graph."""
    return rank_steps.rank_shares(load_graph(spark, data_dir))


RANK_SHARES_SQL = sql.statement(
    sql.SAVED_EDGES, "SELECT src, dst, src_rank / out_degree AS share FROM edges"
)


def incoming_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the incoming rank contributions for each target in the saved graph, before damping."""
    return rank_steps.incoming_totals(rank_shares(spark, data_dir))


INCOMING_TOTALS_SQL = sql.statement(
    sql.SAVED_EDGES,
    "SELECT dst AS page, sum(src_rank / out_degree) AS total FROM edges GROUP BY dst",
)


def compute_rank_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first half of an iteration: write each target's new rank to a table and read it back."""
    updates_path = scratch_path(spark, "updates")
    jobs.compute_updates(
        spark, SAVED_GRAPH.path_in(data_dir), updates_path, unmarked=True
    )
    return read_updates(spark, updates_path)


RANK_UPDATES_SQL = (
    f"SELECT page, 0.15 + 0.85 * total AS new_rank FROM ({INCOMING_TOTALS_SQL})"
)


def merge_rank_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second half of an iteration: merge the saved graph with the pending rank updates."""
    store_path = scratch_path(spark, "graph")
    graph_path = SAVED_GRAPH.path_in(data_dir)
    updates_path = RANK_UPDATES.path_in(data_dir)
    jobs.merge_updates(spark, graph_path, updates_path, store_path, unmarked=True)
    return read_graph(spark, store_path)


MERGED_GRAPH_SQL = """
SELECT page, coalesce(new_rank, 0.15) AS rank, outlinks
FROM saved_graph LEFT JOIN rank_updates USING (page)
"""


def sort_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved ranks in descending order."""
    return rank_steps.sort_ranks(load_graph(spark, data_dir))


SORTED_RANKS_SQL = "SELECT page, rank FROM saved_graph ORDER BY rank DESC, page"


def export_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved ranks as sorted text and read the lines back with their positions."""
    output_path = scratch_path(spark, "ranking")
    jobs.export_ranking(
        spark, SAVED_GRAPH.path_in(data_dir), output_path, unmarked=True
    )
    return read_ranking(spark, output_path, numbered=True)


NUMBERED_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY rank DESC, page) AS position, page, rank FROM saved_graph
"""


def resume_saved_ranking(
    spark: SparkSession, data_dir: str, pause_after: int = 4
) -> DataFrame:
    """Run ten more iterations on the saved graph, pausing once and resuming from the checkpoint."""
    graph_path = SAVED_GRAPH.path_in(data_dir)
    run_dir = scratch_path(spark, "run")
    ResumableRanking(spark, graph_path, run_dir, unmarked=True).advance_to(pause_after)
    resume_ranking(spark, graph_path, run_dir, unmarked=True)
    return read_graph(spark, f"{run_dir}/graph")


RESUMED_GRAPH_SQL = sql.statement(
    sql.SAVED_EDGES,
    sql.pagerank_ctes(start="(SELECT rank FROM saved_graph WHERE page = src)"),
    "SELECT page, ranks.rank, outlinks FROM saved_graph JOIN ranks USING (page)",
)


def rank_link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the crawl's link table and store the ranks."""
    output_path = scratch_path(spark, "ranks")
    jobs.rank_links(spark, CRAWL_LINKS.path_in(data_dir), output_path)
    return spark.read.schema(RANKS_SCHEMA).parquet(output_path)


LINK_TABLE_RANKS_SQL = sql.statement(
    sql.CRAWL_GRAPH, sql.pagerank_ctes(), "SELECT page, rank FROM ranks"
)
