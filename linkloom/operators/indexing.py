"""Assign integer ids to pages, so that iterations shuffle eight bytes per page instead of a name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.arcs import Arcs
from linkloom.operators.degrees import explode_endpoints
from linkloom.operators.link_graph import blank_edges, count_pairs, non_blank_links
from linkloom.plans.ordering import number_rows
from linkloom.plans.scratch import materialize, materialize_with_metrics
from linkloom.plans.skew import PinnedTable

# Hashed ids lie in [2**HASH_BITS, 2**(HASH_BITS + 1)). Lower ids are reserved for hash collisions.
HASH_BITS = 62

# Dropping edges into sinks costs about two iterations, so it only pays off from this fraction of edges.
_MIN_SINK_FRACTION_FOR_JOIN = 0.25


@dataclass(frozen=True)
class IndexedGraph:
    """A graph with positive integer ids, stored in scratch tables.

    ``pages`` has ``id, page, out_weight, in_weight`` for every name, and ``edges`` has one
    ``src, dst, weight`` row per distinct link. Weights default to edge counts.
    ``sink_share`` is the fraction of edges that point to pages with no outgoing edges.
    """

    pages: DataFrame
    page_count: int
    edges: Arcs
    sink_share: float = 0.0

    @property
    def even_share(self) -> float:
        """The uniform share per page, ``1 / page_count``."""
        return 1.0 / max(self.page_count, 1)

    @property
    def sources(self) -> DataFrame:
        """The pages with an outgoing edge."""
        return self.pages.filter(F.col("out_weight") > 0)

    @property
    def names(self) -> DataFrame:
        """The ``(id, page)`` lookup table."""
        return self.pages.select("id", "page")

    @property
    def links(self) -> Arcs:
        """The unweighted edges, excluding self-loops."""
        rows = self.edges.rows.filter(F.col("src") != F.col("dst"))
        return self.edges.with_rows(rows.select("src", "dst"))

    def ranking_edges(self) -> DataFrame:
        """Return the edges for ranking. Edges into sinks affect no rank, so they are dropped if numerous."""
        if self.sink_share < _MIN_SINK_FRACTION_FOR_JOIN:
            return self.edges.rows
        return self.edges.join("dst", self.sources, "semi")

    def pin_for_ranking(self) -> PinnedTable:
        """Cache the :meth:`ranking_edges`."""
        rows = self.ranking_edges()
        return self.edges.with_rows(
            rows if rows is self.edges.rows else materialize(rows)
        ).pinned()

    def neighbour_pairs(self) -> Arcs:
        """Return one arc, with ``src < dst``, per pair of distinct pages linked in either direction."""
        min_id = F.least("src", "dst")
        max_id = F.greatest("src", "dst")
        pairs = self.links.rows.select(
            min_id.alias("src"), max_id.alias("dst")
        ).distinct()
        return Arcs.stored(pairs, self.edges.max_degree)

    def with_loops(self, arcs: Arcs) -> Arcs:
        """Add a self-loop for every page to the ``(src, dst)`` arcs."""
        self_loops = self.pages.select(
            F.col("id").alias("src"), F.col("id").alias("dst")
        )
        return arcs.union(Arcs(self_loops, self.page_count, 1))

    def undirected(self) -> IndexedGraph:
        """Return the undirected graph, in which each page has one edge per neighbour and a self-loop."""
        arcs = self.with_loops(self.neighbour_pairs().both_ways())
        degrees = arcs.rows.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("out_weight"), F.count("*").alias("in_weight")
        )
        edges = arcs.with_rows(arcs.rows.withColumn("weight", F.lit(1)))
        return IndexedGraph(
            materialize(self.names.join(degrees, "id")), self.page_count, edges
        )


def index_graph(
    edges: DataFrame,
    weight: Column | None = None,
    other_names: DataFrame | None = None,
    by: Sequence[str] = (),
) -> IndexedGraph:
    """Build an indexed graph from edges between page names, dropping rows with a null endpoint.

    ``other_names`` lists additional pages, which may have no edges. Links that differ in the
    ``by`` columns are aggregated separately.

    Ids are hashes of the names, which avoids joining the edges to a dictionary. Hash collisions
    are detected and the colliding names get fallback ids, so every page's id is unique.
    """
    weight = F.lit(1) if weight is None else weight
    weighted = edges.select("src", "dst", *by, weight.alias("weight")).dropna(
        subset=["src", "dst"]
    )
    endpoints = explode_endpoints(weighted)
    if other_names is not None:
        endpoints = endpoints.unionByName(
            other_names.select("page"), allowMissingColumns=True
        )
    is_outgoing = F.col("outgoing")
    is_sink = F.col("out_weight") == 0
    pages, metrics = materialize_with_metrics(
        endpoints.groupBy("page")
        .agg(
            F.sum(F.when(is_outgoing, F.col("weight")).otherwise(0)).alias(
                "out_weight"
            ),
            F.sum(F.when(~is_outgoing, F.col("weight")).otherwise(0)).alias(
                "in_weight"
            ),
            F.count(is_outgoing).alias("degree"),
        )
        .withColumn("id", _hashed_id("page")),
        pages=F.count("*"),
        max_degree=F.max("degree"),
        sink_share=F.try_divide(
            2 * F.sum(F.when(is_sink, F.col("degree"))), F.sum("degree")
        ),
    )
    fallback_ids = _resolve_hash_collisions(pages)
    if fallback_ids is not None:
        pages = materialize(
            _encode_page_ids(pages.withColumn("id", F.col("page")), "id", fallback_ids)
        )
    encoded = _encode_page_ids(
        _encode_page_ids(weighted, "src", fallback_ids), "dst", fallback_ids
    )
    pairs = encoded.groupBy("src", "dst", *by).agg(F.sum("weight").alias("weight"))
    arcs = Arcs.stored(pairs, metrics["max_degree"])
    return IndexedGraph(
        pages.drop("degree"), metrics["pages"], arcs, metrics["sink_share"] or 0.0
    )


def index_corpus(parsed: DataFrame) -> IndexedGraph:
    """Build an indexed graph from parsed lines. Every title and target is a page, even without edges."""
    materialized, blank_flags = materialize_with_metrics(
        parsed,
        in_any_line=F.bool_or(F.array_contains("targets", "")),
        fill_a_line=F.bool_or(F.array_max("targets") == ""),
    )
    edges = non_blank_links(materialized)
    names = materialized.select("page")
    if blank_flags["in_any_line"]:
        names = names.union(
            materialized.sparkSession.range(1, numPartitions=1).select(F.lit(""))
        )
    if blank_flags["fill_a_line"]:
        edges = edges.union(materialize(blank_edges(materialized)))
    return index_graph(edges, other_names=names)


def _hashed_id(column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - HASH_BITS) + F.lit(
        1 << HASH_BITS
    )


def _resolve_hash_collisions(pages: DataFrame) -> DataFrame | None:
    """Return ``(page, spare_id)`` for colliding names, or None. Expect collisions with billions of pages."""
    duplicate_ids = pages.groupBy("id").count().filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return None
    colliding = materialize(pages.join(duplicate_ids, "id", "semi").select("page"))
    return materialize(
        number_rows(colliding, ["page"]).withColumnRenamed("position", "spare_id")
    )


def _encode_page_ids(
    rows: DataFrame, column: str, fallback_ids: DataFrame | None
) -> DataFrame:
    if fallback_ids is None:
        return rows.withColumn(column, _hashed_id(column))
    # Spark knows this table's size on disk and broadcasts it automatically if it is small.
    joined = rows.join(fallback_ids.withColumnRenamed("page", column), column, "left")
    return joined.withColumn(column, F.coalesce("spare_id", _hashed_id(column))).drop(
        "spare_id"
    )


def build_page_dictionary(edges: DataFrame) -> DataFrame:
    """Return ``(id, page)`` with dense zero-based ids in name order, as numeric graph tools expect."""
    names = materialize(explode_endpoints(edges).select("page").distinct())
    return number_rows(names, ["page"]).select(
        (F.col("position") - 1).alias("id"), "page"
    )


def encode_edges(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Encode the distinct links as ``(src_id, dst_id, edges)`` using the dictionary's ids."""
    id_lookup = dictionary.select(
        F.col("page").alias("id"), F.col("id").alias("number")
    )
    encoded = Arcs.stored(count_pairs(edges)).join_both_ends(id_lookup)
    return encoded.select(
        F.col("src_number").alias("src_id"),
        F.col("dst_number").alias("dst_id"),
        "edges",
    )
