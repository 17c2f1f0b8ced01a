"""Cluster near-duplicate pairs into connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import Batches
from linkloom.operators.arcs import Arcs
from linkloom.operators.reachability import least_connected
from linkloom.plans.scratch import materialize_with_count, materialize_with_metrics

LINKS_PER_TASK = 500_000


def star_links(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce links to star graphs, where each non-root node links only to the minimum id in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[root]
    return pa.table({"src": nodes[is_leaf], "dst": nodes[root][is_leaf]})


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(id, label)`` for each endpoint of the ``(src, dst)`` links, labeled with its component's minimum id.

    Tasks first reduce bounded batches of links to star graphs. If the stars overlap, labels are
    propagated over them until convergence, which takes far fewer iterations than on the original links.
    """

    def reduce_to_stars(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [batch["src"].to_numpy(), batch["dst"].to_numpy()]]
            )
            if buffer.shape[1] >= links_per_task:
                yield from star_links(*buffer).to_batches()
                buffer = buffer[:, :0]
        yield from star_links(*buffer).to_batches()

    materialized_links, link_count = materialize_with_count(links.select("src", "dst"))
    stars = Arcs.stored(
        materialized_links.coalesce(link_count // links_per_task + 1).mapInArrow(
            reduce_to_stars, materialized_links.schema
        )
    )
    endpoints = stars.rows.select(
        F.explode(F.array("src", "dst")).alias("id"), "dst"
    ).groupBy("id")
    labels, metrics = materialize_with_metrics(
        endpoints.agg(F.min("dst").alias("label"), F.max("dst").alias("other")),
        overlaps=F.count_if(F.col("label") != F.col("other")),
    )
    if not metrics["overlaps"]:
        return labels.drop("other")
    return least_connected(
        stars, labels.select("id", F.col("id").alias("label")), 2 * stars.count
    )
