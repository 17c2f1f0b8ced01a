"""Reports and search indexes built on the ranks of a saved graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import tables as jobs
from linkloom.operators import categories, rank_reports
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.sources.graphs import load_graph
from linkloom.sources.tables import SAVED_GRAPH, WIKI_LINES


def top_rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top three referrers by rank contribution."""
    return rank_reports.top_contributors(load_graph(spark, data_dir))


TOP_CONTRIBUTORS_SQL = sql.statement(
    sql.SAVED_EDGES,
    """
    passed AS (
        SELECT dst AS page, src, src_rank * (count(*) / out_degree) AS amount
        FROM edges GROUP BY src, dst, src_rank, out_degree)
    """,
    """
    SELECT page, (row_number() OVER (PARTITION BY page ORDER BY amount DESC, src))::INT AS position,
           src, amount, amount / sum(amount) OVER (PARTITION BY page) AS fraction
    FROM passed SEMI JOIN saved_graph USING (page) QUALIFY position <= 3
    """,
)


def rank_lost_to_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that lose rank to sinks, which are excluded from the ranking."""
    return rank_reports.rank_lost_to_sinks(load_graph(spark, data_dir))


LOST_RANK_SQL = sql.statement(
    sql.SAVED_EDGES,
    """
    SELECT src AS page, out_degree, count(*) AS sink_edges,
           src_rank * count(*) / out_degree AS lost_rank
    FROM edges WHERE dst NOT IN (SELECT page FROM saved_graph) GROUP BY src, src_rank, out_degree
    """,
)


def namespace_rank_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rank flow between the article, category, file, template and talk namespaces."""
    return rank_reports.namespace_flow(load_graph(spark, data_dir))


_NAMESPACE = "coalesce(nullif(regexp_extract({}, '^(Category|File|Template|Talk):', 1), ''), 'Main')"

NAMESPACE_FLOW_SQL = sql.statement(
    sql.SAVED_EDGES,
    f"""
    SELECT {_NAMESPACE.format("src")} AS src_namespace, {_NAMESPACE.format("dst")} AS dst_namespace,
           count(*) AS edges, sum(src_rank / out_degree) AS rank_sent,
           sum(if(page IS NULL, src_rank / out_degree, 0)) AS rank_lost
    FROM edges LEFT JOIN saved_graph ON dst = page GROUP BY ALL
    """,
)


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each percentile band's share of total rank, starting with the highest-ranked pages."""
    return rank_reports.rank_concentration(load_graph(spark, data_dir))


RANK_BANDS_SQL = """
SELECT band::INT AS band, count(*) AS pages, max(rank) AS max_rank, min(rank) AS min_rank,
       sum(rank) / sum(sum(rank)) OVER () AS share,
       sum(sum(rank)) OVER (ORDER BY band) / sum(sum(rank)) OVER () AS cumulative_share
FROM (SELECT rank, 100 * (row_number() OVER (ORDER BY rank DESC) - 1) // count(*) OVER () + 1 AS band
      FROM saved_graph)
GROUP BY band
"""


def rank_inlink_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation and top-page overlap between PageRank and inlink count."""
    return rank_reports.inlink_agreement(load_graph(spark, data_dir))


INLINK_AGREEMENT_SQL = sql.statement(
    sql.SAVED_EDGES,
    """
    measured AS (
        SELECT page, rank AS x, (SELECT count(*) FROM edges WHERE dst = page) AS y FROM saved_graph),
    numbered AS (
        SELECT x, y, row_number() OVER (ORDER BY x DESC, page) AS x_no,
               row_number() OVER (ORDER BY y DESC, page) AS y_no
        FROM measured),
    placed AS (
        SELECT *, avg(x_no) OVER (PARTITION BY x) AS x_place,
               avg(y_no) OVER (PARTITION BY y) AS y_place
        FROM numbered)
    """,
    """
    SELECT count(*) AS pages, nullif(corr(x, y), 'NaN') AS pearson,
           nullif(corr(x_place, y_place), 'NaN') AS spearman,
           count(*) FILTER (x_no <= 100 AND y_no <= 100) AS top_overlap
    FROM placed
    """,
)


def category_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked pages in each category."""
    return categories.category_top_pages(load_graph(spark, data_dir))


_CATEGORY_MEMBERS_CTE = f"""
members AS MATERIALIZED (
    SELECT DISTINCT {sql.trimmed("split_part(dst, '|', 1)")} AS category, src AS page, src_rank AS rank
    FROM edges WHERE starts_with(dst, 'Category:'))
"""

CATEGORY_LEADERS_SQL = sql.statement(
    sql.SAVED_EDGES,
    _CATEGORY_MEMBERS_CTE,
    """
    SELECT category,
           (row_number() OVER (PARTITION BY category ORDER BY rank DESC, page))::INT AS position,
           page, rank, count(*) OVER (PARTITION BY category) AS members
    FROM members QUALIFY position <= 10
    """,
)


def category_tree_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up page count and total rank for each category, including all nested subcategories."""
    return categories.category_tree_rank(load_graph(spark, data_dir))


CATEGORY_TOTALS_SQL = sql.statement(
    sql.SAVED_EDGES,
    _CATEGORY_MEMBERS_CTE,
    """
    under AS (
        FROM members
        UNION
        SELECT members.category, under.page, under.rank
        FROM under JOIN members ON members.page = under.category)
    """,
    """
    SELECT category, (SELECT count(*) FROM members m WHERE m.category = under.category) AS direct_members,
           count(*) AS pages, sum(rank) AS total_rank
    FROM under GROUP BY category
    """,
)


def anchor_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an index of the anchor texts used to link to each page."""
    lines_path = WIKI_LINES.path_in(data_dir)
    graph_path = SAVED_GRAPH.path_in(data_dir)
    return jobs.index_anchors(
        spark, lines_path, graph_path, scratch_path(spark, "index"), unmarked=True
    )


ANCHOR_TEXTS_SQL = sql.statement(
    sql.DUMP_GRAPH,
    f"""
    labelled AS (
        SELECT src, target, if(shown = '', target, shown) AS label, count(*) AS uses
        FROM (SELECT src, {sql.trimmed(sql.base_name("dst"))} AS target,
                     {sql.trimmed("regexp_extract(dst, '[|](.*)', 1)")} AS shown
              FROM links)
        WHERE target <> '' GROUP BY ALL)
    """,
    """
    SELECT target, label, sum(uses)::BIGINT AS uses, count(*) AS sources,
           sum(coalesce(rank, 0)) AS source_rank
    FROM labelled LEFT JOIN saved_graph ON src = page GROUP BY ALL
    """,
)


def ranked_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index of the ten highest-ranked pages for each word."""
    lines_path = WIKI_LINES.path_in(data_dir)
    graph_path = SAVED_GRAPH.path_in(data_dir)
    return jobs.index_words(
        spark, lines_path, graph_path, scratch_path(spark, "index"), unmarked=True
    )


WORD_LEADERS_SQL = sql.statement(
    sql.DUMP,
    rf"""
    entries AS (
        SELECT DISTINCT lower(unnest(regexp_extract_all({sql.tag("line", "text")}, '\pL+'))) AS word,
               page, rank
        FROM dump JOIN saved_graph USING (page))
    """,
    """
    SELECT word, (row_number() OVER (PARTITION BY word ORDER BY rank DESC, page))::INT AS position,
           page, rank, count(*) OVER (PARTITION BY word) AS pages
    FROM entries QUALIFY position <= 10
    """,
)
