"""Tests for building search indexes from tables written outside Spark."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkloom.queries import reports
from tests.support import collect_rows


@pytest.fixture
def unmarked_dir(tmp_path):
    """Write tables as directories of Parquet part files, without Spark's ``_SUCCESS`` marker."""
    tables = {
        "wiki_lines": {
            "line_id": [1],
            "dump_file": ["dump"],
            "line": ["<title>A</title><text>[[B|b]]</text>"],
        },
        "saved_graph": {"page": ["A"], "rank": [0.5], "outlinks": [["B"]]},
    }
    for name, columns in tables.items():
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(
            pa.table(columns), tmp_path / f"{name}.parquet" / "part-0.parquet"
        )
    return str(tmp_path)


def test_anchor_text_index_reads_tables_without_success_marker(spark, unmarked_dir):
    assert collect_rows(reports.anchor_text_index(spark, unmarked_dir)) == [
        ("B", "b", 1, 1, 0.5)
    ]


def test_ranked_word_index_reads_tables_without_success_marker(spark, unmarked_dir):
    assert collect_rows(reports.ranked_word_index(spark, unmarked_dir)) == [
        ("b", 1, "A", 0.5, 1)
    ]
