"""SQL fragments shared across queries."""

from __future__ import annotations

# DuckDB's regex dot excludes only line feeds; the markup parser's also excludes other line separators.
DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
LINK = rf"\[\[{DOT}*?\]\]"


def statement(*parts: str) -> str:
    """Build a statement from common table expressions (CTEs) followed by a final ``SELECT``."""
    return (
        "WITH RECURSIVE "
        + ",\n".join(part.strip() for part in parts[:-1])
        + "\n"
        + parts[-1]
    )


def trimmed(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')"


def tag(markup: str, name: str) -> str:
    return f"regexp_extract(coalesce({markup}, ''), '<{name}>({DOT}+?)</{name}>', 1)"


def title(line: str) -> str:
    return trimmed(tag(line, "title"))


def link_matches(line: str) -> str:
    return f"regexp_extract_all(coalesce({line}, ''), '{LINK}')"


def target(match: str) -> str:
    return trimmed(f"nullif(replace(replace({match}, '[[', ''), ']]', ''), '')")


def targets(line: str) -> str:
    return (
        f"[t FOR t IN [{target('m')} FOR m IN {link_matches(line)}] IF t IS NOT NULL]"
    )


def base_name(text: str) -> str:
    return f"regexp_extract({text}, '^[^#|]*')"


def sorted_outlinks(target_list: str) -> str:
    return f"list_sort([t FOR t IN {target_list} IF t <> ''])"


DUMP = f"""
dump AS MATERIALIZED (
    SELECT line_id, line, {title("line")} AS page, {targets("line")} AS targets FROM wiki_lines)
"""


def graph_ctes(parsed_table: str) -> str:
    """Build the ``links``, ``edges`` and ``names`` CTEs from a ``(page, targets)`` table."""
    return f"""
    links AS MATERIALIZED (SELECT page AS src, unnest(targets) AS dst FROM {parsed_table}),
    edges AS MATERIALIZED (
        SELECT src, dst FROM links WHERE dst <> ''
        UNION ALL SELECT src, '' FROM links GROUP BY src HAVING max(dst) = ''),
    names AS (SELECT DISTINCT page FROM (SELECT page FROM {parsed_table} UNION ALL SELECT dst FROM links))
    """


DUMP_GRAPH = f"{DUMP}, {graph_ctes('dump')}"

CRAWL_GRAPH = """
edges AS MATERIALIZED (SELECT * FROM crawl_links WHERE src IS NOT NULL AND dst IS NOT NULL),
names AS MATERIALIZED (SELECT DISTINCT unnest([src, dst]) AS page FROM edges)
"""

SAVED_EDGES = """
edges AS MATERIALIZED (
    SELECT page AS src, unnest(if(len(kept) = 0, [''], kept)) AS dst, rank AS src_rank,
           greatest(len(kept), 1) AS out_degree
    FROM (SELECT page, rank, [t FOR t IN outlinks IF t IS NOT NULL] AS kept FROM saved_graph))
"""

EDITS = f"""
edits AS MATERIALIZED (
    SELECT DISTINCT edit_id, page, edited_at, is_delete,
           {targets("if(is_delete, NULL, line)")} AS targets
    FROM page_edits),
last_edits AS (
    FROM edits QUALIFY row_number() OVER (PARTITION BY page ORDER BY edited_at DESC, edit_id DESC) = 1)
"""

EDITED_DUMP = f"""
{DUMP}, {EDITS},
edited_dump AS (
    SELECT page, targets FROM dump ANTI JOIN last_edits USING (page)
    UNION ALL SELECT page, targets FROM last_edits WHERE NOT is_delete)
"""

UNIFORM_INITIAL_RANK = "1::DOUBLE / (SELECT count(*) FROM names)"


def pagerank_ctes(
    edges_table: str = "edges",
    start: str = UNIFORM_INITIAL_RANK,
    weight: str = "1",
    iterations: int = 10,
) -> str:
    """Build the PageRank CTEs: ``steps`` for per-iteration ranks and ``ranks`` for the final ranks."""
    return f"""
    weighted AS MATERIALIZED (SELECT src, dst, sum(({weight})::DOUBLE) AS w FROM {edges_table} GROUP BY ALL),
    steps(step, page, out_weight, rank) AS (
        SELECT 0, src, sum(w), {start} FROM weighted GROUP BY src
        UNION ALL
        SELECT step + 1, page, out_weight, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(total, 0)
        FROM steps LEFT JOIN (
            SELECT dst, sum(rank * w / out_weight) AS total
            FROM weighted JOIN steps ON src = page GROUP BY dst) ON dst = page
        WHERE step < {iterations}),
    ranks AS (SELECT page, rank FROM steps WHERE step = {iterations})
    """


def pagerank_ctes_by_lane(initial_state_sql: str, edges_sql: str) -> str:
    """Build CTEs that run PageRank independently for each ``lane``, with the results in ``ranks``.

    ``initial_state_sql`` selects ``lane, page, damping, teleport, rank`` and ``edges_sql`` selects
    ``lane, src, dst``.
    """
    return f"""
    starts(lane, page, damping, teleport, rank) AS MATERIALIZED ({initial_state_sql}),
    fractions AS MATERIALIZED (
        SELECT lane, src, dst, count(*) / sum(count(*)) OVER (PARTITION BY lane, src) AS fraction
        FROM ({edges_sql}) GROUP BY lane, src, dst),
    steps AS (
        SELECT 0 AS step, * FROM starts
        UNION ALL
        SELECT step + 1, lane, page, damping, teleport,
               (1 - damping) * teleport + damping * coalesce(total, 0)
        FROM steps LEFT JOIN (
            SELECT f.lane, dst AS page, sum(rank * fraction) AS total
            FROM fractions f JOIN steps s ON f.lane = s.lane AND src = s.page
            GROUP BY f.lane, dst) USING (lane, page)
        WHERE step < 10),
    ranks AS (SELECT lane, page, rank FROM steps WHERE step = 10)
    """
