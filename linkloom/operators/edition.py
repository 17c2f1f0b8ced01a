"""Build a self-contained offline edition from the top-ranked pages of a dump."""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.functions.names import base_name
from linkloom.functions.ranks import rank_order
from linkloom.operators.parsing import add_page_titles
from linkloom.plans.ordering import running_total
from linkloom.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from linkloom.plans.skew import HotKeys, skew_join

DEFAULT_BUDGET_FRACTION = 0.25


def build_offline_edition(
    corpus: DataFrame, ranks: DataFrame, fraction: float = DEFAULT_BUDGET_FRACTION
) -> DataFrame:
    """Return ``(line_id, page, line, unlinked)`` for the lines of the top-ranked pages that fit a size budget.

    The budget is a ``fraction`` of the total bytes of all titled, ranked pages. Pages are selected in
    rank order until the next would exceed it. A link is retained if its target, with or without its
    section and label, is a page in the edition. All other links have their brackets stripped and are
    counted in ``unlinked``.
    """
    titled = add_page_titles(corpus).select("line_id", "page", "line")
    lines, line_count = materialize_with_count(
        titled.select("line_id", "page", F.octet_length("line").alias("size"))
    )
    sizes = (
        lines.filter(F.col("page") != "")
        .groupBy("page")
        .agg(F.sum("size").alias("size"))
    )
    candidates, totals = materialize_with_metrics(
        sizes.join(ranks.select("page", "rank"), "page"), size=F.sum("size")
    )
    budget = math.floor((totals["size"] or 0) * Fraction(str(fraction)))
    pages = materialize(
        running_total(candidates, rank_order(), "size")
        .filter(F.col("total") <= budget)
        .select("page")
    )
    selected_lines = materialize(
        HotKeys(lines, "page", line_count).join(titled, pages, "semi")
    )

    tokens = markup.split_on_links(F.col("line"))
    links = selected_lines.select(
        "line_id", F.posexplode(tokens).alias("place", "text")
    ).filter(markup.is_link(F.col("text")))
    target = markup.extract_link_target(F.col("text"))
    name_variants = F.explode(F.array_distinct(F.array(target, base_name(target))))
    link_targets, target_count = materialize_with_count(
        links.select("line_id", "place", name_variants.alias("page"))
    )
    retained_links = skew_join(
        link_targets, pages, "page", "semi", target_count
    ).groupBy("line_id")
    annotated = selected_lines.join(
        retained_links.agg(F.collect_set("place").alias("staying")), "line_id", "left"
    )

    def map_tokens_at(positions: Column, func: Callable[[Column], Column]) -> Column:
        return F.transform(
            positions,
            lambda pos: F.struct(
                pos.alias("place"), func(F.col("pieces")[pos]).alias("text")
            ),
        )

    def unlink(token: Column) -> Column:
        return F.when(markup.is_link(token), markup.without_brackets(token)).otherwise(
            token
        )

    tokenized = annotated.withColumns(
        {"pieces": tokens, "staying": F.coalesce("staying", F.array())}
    )
    other_positions = F.array_except(
        F.sequence(F.lit(0), F.size("pieces") - 1), "staying"
    )
    rewritten = F.sort_array(
        F.concat(
            map_tokens_at(F.col("staying"), lambda token: token),
            map_tokens_at(other_positions, unlink),
        )
    )
    unlinked_count = (
        F.size(F.filter("pieces", markup.is_link)) - F.size("staying")
    ).cast("long")
    line = F.array_join(rewritten["text"], "")
    return tokenized.select(
        "line_id", "page", line.alias("line"), unlinked_count.alias("unlinked")
    )
