"""Queries for wiki editors and publishers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import tables as jobs
from linkloom.operators.edition import DEFAULT_BUDGET_FRACTION
from linkloom.operators.repairs import link_repairs
from linkloom.plans.scratch import scratch_path
from linkloom.queries import sql_parts as sql
from linkloom.sources.graphs import load_graph
from linkloom.sources.tables import SAVED_GRAPH, WIKI_LINES


def export_offline_edition(
    spark: SparkSession, data_dir: str, share: float = DEFAULT_BUDGET_FRACTION
) -> DataFrame:
    """Export a new dump of the top-ranked pages that fit in ``share`` of the size, unlinking excluded targets."""
    input_paths = WIKI_LINES.path_in(data_dir), SAVED_GRAPH.path_in(data_dir)
    output_paths = scratch_path(spark, "edition"), scratch_path(spark, "report")
    return jobs.export_edition(spark, *input_paths, *output_paths, share, unmarked=True)


OFFLINE_EDITION_SQL = sql.statement(
    sql.DUMP,
    f"""
    kept AS MATERIALIZED (
        SELECT page
        FROM (SELECT page, rank, sum(strlen(line)) AS size FROM dump JOIN saved_graph USING (page)
              WHERE page <> '' GROUP BY ALL)
        QUALIFY 4 * sum(size) OVER (ORDER BY rank DESC, page) <= sum(size) OVER ()),
    matches AS (
        SELECT line_id, unnest(found) AS link, generate_subscripts(found, 1) AS place, unnest(gaps[2:]) AS gap
        FROM (SELECT line_id, {sql.link_matches("line")} AS found, regexp_split_to_array(line, '{sql.LINK}') AS gaps
              FROM dump SEMI JOIN kept USING (page))),
    judged AS (
        SELECT *, coalesce({sql.target("link")} IN (FROM kept)
                           OR {sql.trimmed(sql.base_name(sql.target("link")))} IN (FROM kept), false) AS stays
        FROM matches),
    rewritten AS (
        SELECT line_id, count(*) FILTER (NOT stays) AS unlinked,
               string_agg(if(stays, link, replace(replace(link, '[[', ''), ']]', '')) || gap, '' ORDER BY place) AS rest
        FROM judged GROUP BY line_id)
    """,
    f"""
    SELECT line_id, page, regexp_split_to_array(line, '{sql.LINK}')[1] || coalesce(rest, '') AS line,
           coalesce(unlinked, 0) AS unlinked
    FROM dump SEMI JOIN kept USING (page) LEFT JOIN rewritten USING (line_id)
    """,
)


def suggest_link_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely title within edit distance 2 for each link target that has no page."""
    return link_repairs(WIKI_LINES.load(spark, data_dir), load_graph(spark, data_dir))
