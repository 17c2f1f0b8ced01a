"""PageRank variants and ranking diagnostics for a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import rank_variants, ranking, redirects
from linkloom.operators.link_graph import corpus_edges
from linkloom.queries import sql_parts as sql
from linkloom.sources.tables import WIKI_LINES


def top_ranked_pages(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the dump's highest-ranked pages with their in-degree and out-degree."""
    return ranking.top_ranked_pages(WIKI_LINES.load(spark, data_dir), count)


TOP_PAGES_SQL = sql.statement(
    sql.DUMP_GRAPH,
    sql.pagerank_ctes(),
    """
    SELECT (row_number() OVER (ORDER BY rank DESC, page))::INT AS position, page, rank,
           (SELECT count(*) FROM edges WHERE dst = page) AS in_degree,
           (SELECT count(*) FROM edges WHERE src = page) AS out_degree
    FROM (FROM ranks ORDER BY rank DESC, page LIMIT 100)
    """,
)


def rank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the dump until every rank is guaranteed to be within 0.01% of its converged value."""
    return ranking.settled_ranks(
        corpus_edges(WIKI_LINES.load(spark, data_dir)), tolerance=1e-4
    )


def rank_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return convergence metrics and the rank lost to sinks for each PageRank iteration on the dump."""
    return ranking.trace_ranking(WIKI_LINES.load(spark, data_dir))


RANKING_TRACE_SQL = sql.statement(
    sql.DUMP_GRAPH,
    sql.pagerank_ctes(),
    """
    leaks AS (
        SELECT src AS page, count(*) AS leaking
        FROM edges WHERE dst NOT IN (SELECT src FROM edges) GROUP BY src)
    """,
    """
    SELECT s.step AS round_no, sum(s.rank) AS total_rank, max(s.rank) AS max_rank,
           sum(abs(s.rank - earlier.rank)) AS total_change,
           sum(s.rank * coalesce(leaking, 0) / s.out_weight) AS sink_share
    FROM steps s
    LEFT JOIN steps earlier ON earlier.page = s.page AND earlier.step = s.step - 1
    LEFT JOIN leaks ON leaks.page = s.page
    GROUP BY s.step
    """,
)


def rank_canonical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dump after canonicalizing its titles and link targets."""
    return rank_variants.rank_canonical_links(WIKI_LINES.load(spark, data_dir))


# DuckDB uppercases code points one-to-one, so results differ for names starting with e.g. 'ß' or 'ﬁ'.
CANONICAL_RANKS_SQL = sql.statement(
    sql.DUMP_GRAPH,
    f"""
    spellings AS (
        SELECT page, upper(plain[1]) || plain[2:] AS name
        FROM (SELECT page, {sql.trimmed("replace(cut, '_', ' ')")} AS plain
              FROM (SELECT page, {sql.base_name("page")} AS cut FROM names))
        WHERE plain <> ''),
    unified AS (
        SELECT s.name AS src, d.name AS dst
        FROM links JOIN spellings s ON s.page = links.src JOIN spellings d ON d.page = links.dst)
    """,
    sql.pagerank_ctes(
        "unified", start="1::DOUBLE / (SELECT count(DISTINCT name) FROM spellings)"
    ),
    "SELECT page, rank FROM ranks",
)


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect in the dump to its final target, flagging broken and circular redirects."""
    return redirects.resolve_redirects(WIKI_LINES.load(spark, data_dir))


_REDIRECT_RESOLUTION_CTES = rf"""
redirects AS MATERIALIZED (
    SELECT page, {sql.trimmed(sql.base_name("targets[1]"))} AS leads_to
    FROM (FROM dump WHERE page <> '' QUALIFY line_id = max(line_id) OVER (PARTITION BY page))
    WHERE len(targets) > 0 AND regexp_matches(line, '(?i)#redirect *\[\[')),
ways(page, reached, passed) AS (
    SELECT page, leads_to, [page] FROM redirects
    UNION ALL
    SELECT ways.page, leads_to, list_append(passed, reached)
    FROM ways JOIN redirects ON redirects.page = reached WHERE NOT list_contains(passed, reached)),
ends AS (
    SELECT page, reached AS final_page, len(passed)::INT AS hops
    FROM redirects LEFT JOIN (FROM ways WHERE reached NOT IN (SELECT page FROM redirects)) USING (page))
"""

RESOLVED_REDIRECTS_SQL = sql.statement(
    sql.DUMP,
    _REDIRECT_RESOLUTION_CTES,
    """
    SELECT *, CASE WHEN hops IS NULL THEN 'loop'
                   WHEN final_page IN (SELECT page FROM dump WHERE page <> '') THEN 'ok'
                   ELSE 'broken' END AS status
    FROM ends
    """,
)


def rank_through_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dump after replacing redirects with their final targets."""
    return redirects.rank_through_redirects(WIKI_LINES.load(spark, data_dir))


REDIRECTED_RANKS_SQL = sql.statement(
    sql.DUMP_GRAPH,
    _REDIRECT_RESOLUTION_CTES,
    """
    folded AS (
        SELECT src, coalesce(final_page, dst) AS dst
        FROM edges LEFT JOIN ends ON dst = page WHERE src NOT IN (SELECT page FROM redirects))
    """,
    sql.pagerank_ctes("folded"),
    "SELECT page, rank FROM ranks",
)
