from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from linkloom.llm.plans import BROADCAST_BYTES_SETTING
from tests.support import setting


@pytest.fixture
def as_if_huge(spark: SparkSession, hot_keys: None) -> Iterator[None]:
    """Force the large-corpus code paths: disable lookup broadcasts and give each task many small Arrow batches."""
    with setting(spark, BROADCAST_BYTES_SETTING, "-1"):
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
            yield
