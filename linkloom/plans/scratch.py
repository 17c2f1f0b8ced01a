"""Truncate lineage by writing intermediate results to the cluster's shared checkpoint directory.

Scratch tables are stored as Parquet. They survive executor loss and, unlike a checkpointed plan,
give Spark accurate size statistics, support column pruning, and can be deleted when superseded.
"""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkloom.session import default_setting
from linkloom.sources import filesystem
from linkloom.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Arguments = ParamSpec("Arguments")


@dataclass
class _ScratchScope:
    """Resources owned by a scope: a unique, lazily created directory and any cached DataFrames."""

    spark: SparkSession | None = None
    folder: str | None = None
    cached: list[DataFrame] = field(default_factory=list)


_active_scope: ContextVar[_ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)
_local_folder: str | None = None


def allow_local_scratch(folder: str) -> None:
    """Set a local fallback directory for local-mode sessions that have no checkpoint directory."""
    global _local_folder
    _local_folder = Path(folder).absolute().as_posix()


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch root directory shared by all executors, without modifying the session."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if _local_folder and re.fullmatch(r"local(\[.*\])?", spark_context.master):
        return f"file:{_local_folder}"
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def _unique_path(parent: str, label: str) -> str:
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@functools.cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    folder = _unique_path(parent, "linkloom")
    filesystem.make_temp_folder(spark, folder)
    return folder


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique path that is cleaned up with the active scope, or at application exit if there is none."""
    scope = _active_scope.get()
    if scope is None:
        return _unique_path(_application_folder(spark, shared_folder(spark)), label)
    if scope.folder is None:
        scope.spark, scope.folder = spark, _unique_path(
            shared_folder(spark), "linkloom"
        )
    return _unique_path(scope.folder, label)


@contextmanager
def _enter_scope(scope: _ScratchScope | None) -> Iterator[None]:
    token = _active_scope.set(scope)
    try:
        yield
    finally:
        _active_scope.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch tables and caches created inside the block on exit, even if it raises."""
    scope = _ScratchScope()
    try:
        with _enter_scope(scope):
            yield
    finally:
        for df in scope.cached:
            df.unpersist()
        if scope.folder is not None:
            filesystem.remove_folder(scope.spark, scope.folder)


def scoped(operator: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Run an operator in its own scratch scope and materialize only its result in the caller's scope."""

    @functools.wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_scope = _active_scope.get()
        with scratch_scope():
            result = operator(*args, **kwargs)
            with _enter_scope(caller_scope):
                return materialize(result)

    return wrapper


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Enable eager shuffle cleanup, so Spark deletes an operator's shuffle files after each table write."""

    @functools.wraps(operator)
    def wrapper(edges: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with default_setting(edges.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            return operator(edges, *args, **kwargs)

    return wrapper


def cached(rows: DataFrame) -> DataFrame:
    """Persist ``rows`` on the executors, preserving partitioning, until the active scope exits."""
    scope = _active_scope.get()
    if scope is None:
        raise RuntimeError(
            "caching needs an open scratch scope to release the rows again"
        )
    scope.cached.append(rows.persist())
    return rows


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return write_table(rows, scratch_path(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and compute aggregate metrics in the same pass."""
    return _write_with_metrics(rows, scratch_path(rows.sparkSession), metric_exprs)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and count them in the same pass."""
    table, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return table, metrics["rows_written"]


def _write_with_metrics(
    rows: DataFrame, path: str, metric_exprs: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    if not metric_exprs:
        return write_table(rows, path), {}
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    return write_table(observed, path), observation.get


class LoopState:
    """State table for an iterative algorithm. Each iteration's scratch table replaces the previous one."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._path: str | None = None

    def advance(self, rows: DataFrame, **metric_exprs: Column) -> dict[str, Any]:
        """Materialize ``rows`` as the new state, delete the previous table, and return the requested metrics."""
        spark = rows.sparkSession
        previous_path = self._path
        self._path = scratch_path(spark, "state")
        self.rows, metrics = _write_with_metrics(rows, self._path, metric_exprs)
        if previous_path is not None:
            filesystem.remove_folder(spark, previous_path)
        return metrics
