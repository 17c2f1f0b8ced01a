from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

import pyarrow.dataset
import pytest
from pyspark.sql import DataFrame, SparkSession

from linkloom.plans import scratch
from linkloom.plans.skew import SLICE_ROWS_SETTING
from linkloom.session import get_or_create_session
from linkloom.sources.tables import write_table
from tests import odd_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_or_create_session(
        "linkloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # On tables this small, the JVM's optimizing compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_tables(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def hot_keys(spark: SparkSession) -> Iterator[None]:
    """Force skew handling on small tables by lowering the hot key threshold and disabling auto-broadcast joins."""
    with setting(spark, SLICE_ROWS_SETTING, "3"):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield


@pytest.fixture
def largest_scratch_table(monkeypatch: pytest.MonkeyPatch) -> Callable[[], int]:
    """Return a function that reports the maximum row count of the scratch tables written by this test."""
    row_counts = []

    def write_and_count(df: DataFrame, path: str) -> DataFrame:
        written_df = write_table(df, path)
        row_counts.append(pyarrow.dataset.dataset(path).count_rows())
        return written_df

    monkeypatch.setattr(scratch, "write_table", write_and_count)
    return lambda: max(row_counts)


_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture
def side_by_side(request: pytest.FixtureRequest) -> Callable[[Callable], Any]:
    """Run a function concurrently for all parametrized cases of a test and return the current case's result.

    Jobs on small tables leave most cores idle, so running the cases in a thread pool
    is several times faster. Each case still passes or fails independently.
    """

    def run(function: Callable) -> Any:
        if _OUTCOME not in request.node.stash:
            with ThreadPoolExecutor(max_workers=5) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        case.stash[_OUTCOME] = pool.submit(
                            function, **case.callspec.params
                        )
        return request.node.stash[_OUTCOME].result()

    return run
