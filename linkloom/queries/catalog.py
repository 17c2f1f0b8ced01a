"""Look up and run the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.scratch import scratch_scope
from linkloom.queries import (
    changes,
    crawl,
    crawl_rankings,
    dump,
    dump_rankings,
    editorial,
    estimates,
    models,
    reports,
    stages,
    streams,
    structure,
)
from linkloom.sources.filesystem import require_absent
from linkloom.sources.tables import write_table

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    stages,
    dump,
    dump_rankings,
    changes,
    reports,
    editorial,
    crawl,
    crawl_rankings,
    structure,
    estimates,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@scratch_scope()
def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a built-in query over a directory of the standard tables and write its result."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    require_absent(spark, output)
    write_table(queries[name](spark, data_dir), output)
