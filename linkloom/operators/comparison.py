"""Compare a saved run with a newer dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_link_changes(graph: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(src, dst, old_links, new_links, change)`` for pairs whose link count differs from the saved graph."""
    saved_links = graph.select(
        F.col("page").alias("src"),
        F.explode("outlinks").alias("dst"),
        F.lit(True).alias("saved"),
    )
    old_count = F.col("old_links")
    new_count = F.col("new_links")
    change_type = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("recounted")
    )
    return (
        saved_links.unionByName(links.select("src", "dst", F.lit(False).alias("saved")))
        .filter(F.col("dst") != "")
        .groupBy("src", "dst")
        .agg(
            F.count_if("saved").alias("old_links"),
            F.count_if(~F.col("saved")).alias("new_links"),
        )
        .filter(old_count != new_count)
        .withColumn("change", change_type)
    )


def compute_rank_changes(old_ranks: DataFrame, new_ranks: DataFrame) -> DataFrame:
    """Return ``(page, old_rank, new_rank, ratio, status)`` for every page in either ranking."""
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    status = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .otherwise("stayed")
    )
    return (
        old_ranks.select("page", F.col("rank").alias("old_rank"))
        .join(new_ranks.select("page", F.col("rank").alias("new_rank")), "page", "full")
        .withColumns({"ratio": F.try_divide(new_rank, old_rank), "status": status})
    )
