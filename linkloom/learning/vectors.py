"""Compute page embeddings that preserve proximity in the link graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.block_ranks import iterate_ranks, build_rank_blocks
from linkloom.operators.indexing import index_graph
from linkloom.operators.propagation import Lane
from linkloom.plans.scratch import scoped, tidy

DIMENSIONS = 32
SMOOTHING_ITERATIONS = 5


@tidy
@scoped
def page_vectors(
    edges: DataFrame,
    dimensions: int = DIMENSIONS,
    iterations: int = SMOOTHING_ITERATIONS,
) -> DataFrame:
    """Return ``(page, embedding)`` with L2-normalized vectors for cosine similarity.

    Each page is initialized with a random vector that is iteratively propagated to its neighbours.
    This is a random projection of the endpoint distribution of short random walks from the page
    (Chen et al. 2019), and it tends towards the graph's leading eigenvectors. Initialization depends
    only on the page name. Vectors are shuffled as float32, matching the output precision.
    """
    graph = index_graph(edges).undirected()
    lanes = [Lane(f"x{n}", damping=1.0) for n in range(dimensions)]
    scale = F.sqrt("out_weight") / float(1 << 63)
    initial_values = {
        lane.rank: (F.xxhash64("id", F.lit(n)) * scale).cast("float")
        for n, lane in enumerate(lanes)
    }
    blocks = build_rank_blocks(
        graph.pages, graph.page_count, graph.edges, lanes, np.float32
    )
    smoothed = iterate_ranks(
        blocks, lanes, graph.pages.withColumns(initial_values), iterations, np.float32
    )

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    normalized = F.transform("vector", lambda x: (x / F.col("length")).cast("float"))
    return (
        smoothed.select("id", F.array(*initial_values).alias("vector"))
        .withColumn("length", norm)
        .join(graph.pages, "id")
        .select("page", normalized.alias("embedding"))
    )
