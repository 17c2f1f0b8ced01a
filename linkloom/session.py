"""Spark session setup for the CLI, and temporary configuration defaults."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only speed up iterative jobs; correctness does not depend on them.
ITERATION_SETTINGS = {
    # Iterations generate the same code, so stable class names let Spark compile it only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression dominates build time for large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
# Maps (session, config key) to (number of active contexts, value before the first was entered).
_settings_in_use: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def get_or_create_session(
    name: str = "linkloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Master, memory and shared directories come from ``spark-submit``."""
    options = {**ITERATION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless the caller has already set it. Contexts may overlap."""
    with _settings_lock:
        ref_count, original_value = _settings_in_use.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        _settings_in_use[spark, name] = ref_count + 1, original_value
        if original_value is None:
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, _ = _settings_in_use.pop((spark, name))
            if ref_count > 1:
                _settings_in_use[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
