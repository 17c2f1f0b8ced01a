"""Resolve redirect pages to their final targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.markup import REDIRECT_PATTERN, link_targets
from linkloom.functions.names import base_name
from linkloom.functions.ranks import DAMPING, ITERATIONS
from linkloom.operators.arcs import Arcs
from linkloom.operators.link_graph import count_pairs, link_edges, page_universe
from linkloom.operators.parsing import add_page_titles
from linkloom.operators.ranking import pagerank
from linkloom.plans.scratch import (
    LoopState,
    materialize,
    materialize_with_count,
    scoped,
)
from linkloom.plans.skew import skew_join


def _parse_with_redirects(corpus: DataFrame) -> DataFrame:
    """Parse corpus lines, keeping ``line_id`` and adding any redirect target as ``leads_to``."""
    targets = link_targets(F.col("line"))
    redirect_target = F.when(
        F.col("line").rlike(REDIRECT_PATTERN), base_name(F.get(targets, 0))
    )
    return add_page_titles(corpus).select(
        "line_id", "page", targets.alias("targets"), redirect_target.alias("leads_to")
    )


def _get_last_line_per_page(parsed: DataFrame) -> DataFrame:
    """Return ``(page, leads_to)`` per non-blank title. Its last line determines if it is a redirect."""
    titled_lines = parsed.filter(F.col("page") != "")
    return titled_lines.groupBy("page").agg(
        F.max_by("leads_to", "line_id").alias("leads_to")
    )


@scoped
def follow_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``(page, leads_to)`` rows to ``(page, final_page, hops)``, with nulls for cycles.

    Uses pointer jumping: each iteration advances every unresolved chain to its target's target, so
    a chain of n hops takes about log2(n) iterations. If an iteration resolves no chains, the
    remaining ones all lead into cycles.
    """
    initial_chains, chain_count = materialize_with_count(
        pointers.filter(F.col("leads_to").isNotNull()).select(
            "page",
            "leads_to",
            F.lit(1).cast("long").alias("hops"),
            F.lit(True).alias("open"),
        )
    )
    state = LoopState(initial_chains)
    unresolved_count = chain_count
    while unresolved_count:
        successors = state.rows.toDF("leads_to", "next_end", "next_hops", "next_open")
        advanced = skew_join(
            state.rows.filter("open"), successors, "leads_to", "left", unresolved_count
        ).select(
            "page",
            F.coalesce("next_end", "leads_to").alias("leads_to"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_open", F.lit(False)).alias("open"),
        )
        resolved = state.rows.filter(~F.col("open"))
        new_unresolved_count = state.advance(
            resolved.unionByName(advanced), open=F.count_if("open")
        )["open"]
        if new_unresolved_count == unresolved_count:
            break
        unresolved_count = new_unresolved_count
    is_resolved = ~F.col("open")
    return state.rows.select(
        "page",
        F.when(is_resolved, F.col("leads_to")).alias("final_page"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )


@scoped
def resolve_redirects(corpus: DataFrame) -> DataFrame:
    """Return ``(page, final_page, hops, status)`` per redirect; the status is ok, broken or loop."""
    titles, title_count = materialize_with_count(
        _get_last_line_per_page(_parse_with_redirects(corpus))
    )
    existing_pages = titles.select(
        F.col("page").alias("final_page"), F.lit(True).alias("written")
    )
    status = (
        F.when(F.col("hops").isNull(), "loop")
        .when(F.col("written"), "ok")
        .otherwise("broken")
    )
    resolved = skew_join(
        follow_chains(titles), existing_pages, "final_page", "left", title_count
    )
    return resolved.select("page", "final_page", "hops", status.alias("status"))


@scoped
def rank_through_redirects(
    corpus: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank without redirect pages, attributing links to them to their final targets."""
    parsed = materialize(_parse_with_redirects(corpus))
    redirects = follow_chains(_get_last_line_per_page(parsed)).select(
        F.col("page").alias("id"), "final_page"
    )
    pairs = Arcs.stored(count_pairs(link_edges(parsed)))
    non_redirect_edges = Arcs.stored(pairs.join("src", redirects, "anti"))
    resolved_edges = materialize(
        non_redirect_edges.join("dst", redirects, "left").withColumn(
            "dst", F.coalesce("final_page", "dst")
        )
    )
    names = page_universe(parsed)
    return pagerank(
        resolved_edges,
        None,
        iterations,
        damping,
        weight=F.col("edges"),
        other_names=names,
    )
