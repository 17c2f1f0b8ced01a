"""Queries for wiki changes: edits made since the dump, and differences between the dump and the saved run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import tables as jobs
from linkloom.operators import comparison, edits, ranking
from linkloom.operators.parsing import corpus_links
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.sources.graphs import load_graph
from linkloom.sources.tables import PAGE_EDITS, WIKI_LINES


def apply_page_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump's link graph, merge the edits into it, and return the new version."""
    graph_path = scratch_path(spark, "graph")
    return jobs.apply_edits(
        spark, WIKI_LINES.path_in(data_dir), PAGE_EDITS.path_in(data_dir), graph_path
    )


EDITED_GRAPH_SQL = sql.statement(
    sql.EDITED_DUMP,
    sql.graph_ctes("edited_dump"),
    f"""
    SELECT src AS page, {sql.sorted_outlinks("list(dst)")} AS outlinks, CASE
        WHEN src NOT IN (SELECT page FROM last_edits) THEN 'kept'
        WHEN src IN (SELECT page FROM dump WHERE len(targets) > 0) THEN 'replaced'
        ELSE 'inserted' END AS change
    FROM links GROUP BY src
    """,
)


def links_broken_by_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that still point to pages deleted since the dump."""
    corpus = WIKI_LINES.load(spark, data_dir)
    return edits.links_to_deleted_pages(corpus, PAGE_EDITS.load(spark, data_dir))


BROKEN_LINKS_SQL = sql.statement(
    sql.EDITED_DUMP,
    sql.graph_ctes("edited_dump"),
    """
    SELECT src, dst, count(*) AS links, edited_at AS deleted_at
    FROM links JOIN last_edits ON dst = page WHERE is_delete GROUP BY ALL
    """,
)


def link_changes_since_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that were added, removed or changed in count between the saved graph and the dump."""
    links = corpus_links(WIKI_LINES.load(spark, data_dir))
    return comparison.find_link_changes(load_graph(spark, data_dir), links)


LINK_CHANGES_SQL = sql.statement(
    sql.DUMP_GRAPH,
    """
    compared AS (
        SELECT src, dst, coalesce(saved.n, 0) AS old_links, coalesce(dumped.n, 0) AS new_links
        FROM (SELECT src, dst, count(*) AS n
              FROM (SELECT page AS src, unnest(outlinks) AS dst FROM saved_graph) GROUP BY ALL) saved
        FULL JOIN (SELECT src, dst, count(*) AS n FROM links GROUP BY ALL) dumped USING (src, dst))
    """,
    """
    SELECT *, CASE WHEN old_links = 0 THEN 'added' WHEN new_links = 0 THEN 'removed'
                   ELSE 'recounted' END AS change
    FROM compared WHERE dst <> '' AND old_links <> new_links
    """,
)


def rerank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the dump, warm-starting from the saved ranks."""
    return ranking.rerank_corpus(
        WIKI_LINES.load(spark, data_dir), load_graph(spark, data_dir)
    )


WARM_RANKS_SQL = sql.statement(
    sql.DUMP_GRAPH,
    sql.pagerank_ctes(
        start=f"coalesce((SELECT rank FROM saved_graph WHERE page = src), {sql.UNIFORM_INITIAL_RANK})"
    ),
    "SELECT page, rank, page IN (SELECT page FROM saved_graph) AS warm FROM ranks",
)


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's rank change between the saved run and a new ranking of the dump."""
    new_ranks = ranking.rank_corpus(WIKI_LINES.load(spark, data_dir))
    return comparison.compute_rank_changes(load_graph(spark, data_dir), new_ranks)


RANK_MOVES_SQL = sql.statement(
    sql.DUMP_GRAPH,
    sql.pagerank_ctes(),
    """
    SELECT page, saved_graph.rank AS old_rank, ranks.rank AS new_rank, new_rank / old_rank AS ratio,
           CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                ELSE 'stayed' END AS status
    FROM saved_graph FULL JOIN ranks USING (page)
    """,
)
