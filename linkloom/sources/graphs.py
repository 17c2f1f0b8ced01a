"""Graph storage as an edge table, or an adjacency list of ``(page, rank, outlinks)`` per source page.

Typed columns need no delimiters, so any string is a valid page name.

Adjacency lists may also be chunked to limit row size. Each page then has one or more rows with the
same ``rank`` and ``out_degree`` and a distinct ``chunk_no``. Every page has a chunk 0, which is the
only chunk that may be empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.sources.tables import (
    CRAWL_LINKS,
    RANK_UPDATES,
    SAVED_GRAPH,
    require_complete,
    write_table,
)
from linkloom.sources.versioned import VersionedTable

_CHUNK_SCHEMA = "chunk_no INT, out_degree BIGINT"


def is_chunked(graph: DataFrame) -> bool:
    return "chunk_no" in graph.columns


def page_ranks(graph: DataFrame) -> DataFrame:
    """Return ``(page, rank)`` from a chunked or unchunked graph."""
    return (graph.filter("chunk_no = 0") if is_chunked(graph) else graph).select(
        "page", "rank"
    )


def merge_chunks(graph: DataFrame) -> DataFrame:
    """Merge each page's chunks into one row, with outlinks sorted in code point order."""
    if not is_chunked(graph):
        return graph
    pages = graph.drop("chunk_no", "out_degree")
    outlinks = F.sort_array(F.flatten(F.collect_list("outlinks"))).alias("outlinks")
    return (
        pages.groupBy(pages.drop("outlinks").columns)
        .agg(outlinks)
        .select(pages.columns)
    )


def write_graph(graph: DataFrame, path: str) -> None:
    """Write a graph in its current layout. Fails if the path already exists."""
    chunk_columns = ["chunk_no", "out_degree"] if is_chunked(graph) else []
    write_table(
        graph.select("page", F.col("rank").cast("double"), "outlinks", *chunk_columns),
        path,
    )


def graph_store(spark: SparkSession, path: str) -> VersionedTable:
    """Return a versioned graph table that stays readable while new versions are written."""
    return VersionedTable(spark, path, SAVED_GRAPH.schema)


def read_graph_rows(
    spark: SparkSession, path: str, unmarked: bool = False
) -> DataFrame:
    """Read a saved graph, or the latest version of a graph store, in its stored layout.

    Partially written directories are rejected. A null or non-finite rank fails the job that uses it.
    """
    path = [path, *graph_store(spark, path).versions().values()][-1]
    require_complete(spark, path, unmarked)
    raw_df = spark.read.parquet(path)
    if missing_columns := {"page", "rank", "outlinks"} - set(raw_df.columns):
        raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")
    schema = (
        f"{SAVED_GRAPH.schema}, {_CHUNK_SCHEMA}"
        if is_chunked(raw_df)
        else SAVED_GRAPH.schema
    )
    return _require_finite(spark.read.schema(schema).parquet(path), "rank")


def read_graph(spark: SparkSession, path: str, unmarked: bool = False) -> DataFrame:
    """Read a graph with :func:`read_graph_rows` and merge any chunks into one row per page."""
    return merge_chunks(read_graph_rows(spark, path, unmarked))


def load_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved graph from ``data_dir``. Any tool may have written it, so ``_SUCCESS`` is optional."""
    return read_graph(spark, SAVED_GRAPH.path_in(data_dir), unmarked=True)


def read_updates(spark: SparkSession, path: str, unmarked: bool = False) -> DataFrame:
    """Read ``(page, new_rank)`` rows, with the same validation as for a graph."""
    require_complete(spark, path, unmarked)
    return _require_finite(
        RANK_UPDATES.read(spark, path, require=["page", "new_rank"]), "new_rank"
    )


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read a link table, dropping rows with a null ``src`` or ``dst``. Other columns are optional."""
    links = CRAWL_LINKS.read(spark, path, require=["src", "dst"])
    return links.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawl's edges from their default path under ``data_dir``."""
    return read_edges(spark, CRAWL_LINKS.path_in(data_dir))


def _require_finite(df: DataFrame, column: str) -> DataFrame:
    # Spark orders NaN above infinity, so one comparison rules out null, NaN and both infinities.
    is_finite = F.abs(column) < float("inf")
    error_expr = F.raise_error(
        F.format_string(f"page '%s' has no readable {column}", "page")
    )
    return df.withColumn(column, F.when(is_finite, F.col(column)).otherwise(error_expr))
