"""A checkpointed PageRank run that can be interrupted at any time and resumed."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING, ITERATIONS, validate_damping
from linkloom.operators.arcs import Arcs
from linkloom.operators.indexing import index_graph
from linkloom.operators.link_graph import graph_edges
from linkloom.operators.propagation import Lane, RankPropagator
from linkloom.operators.rank_steps import merge_ranks
from linkloom.plans.scratch import scratch_scope
from linkloom.sources import filesystem
from linkloom.sources.graphs import graph_store, page_ranks, read_graph_rows
from linkloom.sources.versioned import VersionedTable


class ResumableRanking:
    """Runs PageRank on a saved graph, checkpointing the ranks by iteration number.

    ``folder`` holds the integer-indexed graph (computed once), the ids and ranks of the last completed
    iteration and, on completion, the final graph. The input is never modified. The directory also
    records the graph checksum and damping factor, and resuming fails if either differs.
    """

    def __init__(
        self,
        spark: SparkSession,
        graph: str,
        folder: str,
        damping: float = DAMPING,
        unmarked: bool = False,
    ) -> None:
        self._graph = read_graph_rows(spark, graph, unmarked)
        self._damping = validate_damping(damping)
        rank_schema = "id BIGINT, out_weight BIGINT, rank DOUBLE"
        self._pages = VersionedTable(
            spark, f"{folder}/pages", f"{rank_schema}, page STRING"
        )
        self._edges = VersionedTable(
            spark, f"{folder}/edges", "src BIGINT, dst BIGINT, weight BIGINT"
        )
        self._progress = VersionedTable(spark, f"{folder}/ranks", rank_schema)
        self.final_graph = graph_store(spark, f"{folder}/graph")
        self._claim(spark, folder)

    def finished_iterations(self) -> int:
        """Return the number of committed iterations, ignoring partial writes."""
        return self._progress.latest() or 0

    @scratch_scope()
    def advance_to(self, iterations: int) -> None:
        """Run and checkpoint any remaining iterations up to ``iterations``."""
        completed = self.finished_iterations()
        if completed >= iterations:
            return
        edges = self._indexed_edges()
        pages = self._pages.read()
        propagator = RankPropagator(
            pages, edges.pinned(), [Lane(damping=self._damping)]
        )
        for iteration in range(completed + 1, iterations + 1):
            self._progress.publish(
                propagator.step(self._progress.read() if iteration > 1 else pages),
                iteration,
            )
            self._progress.retire(before=iteration)

    @scratch_scope()
    def finish(self, iterations: int = ITERATIONS) -> None:
        """Complete the run and publish the final graph. No-op if the run is already complete."""
        if self.finished_iterations() > iterations:
            raise ValueError(f"the run is already past iteration {iterations}")
        self.advance_to(iterations)
        if self.final_graph.latest() != iterations:
            named_ranks = (
                self._pages.read()
                .select("id", "page")
                .join(self._progress.read(), "id")
            )
            updates = named_ranks.select("page", F.col("rank").alias("new_rank"))
            self.final_graph.publish(
                merge_ranks(self._graph, updates) if iterations else self._graph,
                iterations,
            )

    def _claim(self, spark: SparkSession, folder: str) -> None:
        """Write this run's marker, failing if the directory was used with another graph or damping factor."""
        (checksum,) = self._graph.agg(
            F.hex(F.bit_xor(F.xxhash64(*self._graph.columns)))
        ).first()
        marker = f"run-graph-{checksum or 'empty'}-damping-{self._damping}"
        if conflicts := [
            path
            for path in filesystem.list_folders(spark, f"{folder}/run-*")
            if not path.endswith(marker)
        ]:
            raise ValueError(
                f"{folder} was begun with another graph or damping: {conflicts[0]}, not {marker}"
            )
        filesystem.make_folder(spark, f"{folder}/{marker}")

    def _indexed_edges(self) -> Arcs:
        """Load the indexed edges, first building and persisting the edge and page tables if needed."""
        if self._edges.latest() is not None:
            edge_count, max_degree = (
                self._pages.read().agg(F.sum("out_weight"), F.max("out_weight")).first()
            )
            return Arcs(self._edges.read(), edge_count or 0, max_degree or 0)
        with scratch_scope():
            graph = index_graph(graph_edges(self._graph))
            self._pages.publish(
                graph.sources.join(page_ranks(self._graph), "page").drop("in_weight")
            )
            self._edges.publish(graph.ranking_edges())
        return graph.edges.with_rows(self._edges.read())


def resume_ranking(
    spark: SparkSession,
    graph: str,
    folder: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    unmarked: bool = False,
) -> None:
    """Run PageRank on a saved graph, resuming from the latest checkpoint in FOLDER.

    The result is written to FOLDER/graph, which can be passed wherever a saved graph is expected. UNMARKED
    accepts an input directory without a _SUCCESS marker, such as one written by another tool.
    """
    ResumableRanking(spark, graph, folder, damping, unmarked).finish(iterations)
