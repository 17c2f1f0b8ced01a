"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_corpus_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(lines, 1), "line_id BIGINT, line STRING")


def create_edges_df(spark: SparkSession, edges: Iterable[Sequence[str]]) -> DataFrame:
    return create_df(spark, edges, "src STRING, dst STRING")


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique. A single value column is unwrapped."""
    rows = collect_rows(df)
    values_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), "the first column is not unique"
    return values_by_key


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
        return left == right

    actual_rows = sorted(actual, key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        )
        assert matches, f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    )


def read_edges(data_dir: str) -> list[tuple[str, str]]:
    return [
        edge
        for edge in read_rows(data_dir, "crawl_links", "src", "dst")
        if None not in edge
    ]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def executed_plan_nodes(df: DataFrame) -> list[str]:
    """Execute a query and return the node names of its final adaptive physical plan."""
    df.collect()
    names = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        names.append(node.nodeName())
        if names[-1].endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return names
