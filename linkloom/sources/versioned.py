"""Versioned Parquet tables that are updated without overwriting existing data."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources import filesystem
from linkloom.sources.tables import SUCCESS_MARKER, empty_table, write_table

_VERSION = re.compile(r"(?P<folder>.*/v(?P<version>\d+)-[0-9a-f]{32})")
_COMPLETE_VERSION = re.compile(f"{_VERSION.pattern}/{SUCCESS_MARKER}")

# Version folders written by this process, keyed by table path. Only these are ever deleted.
_written: defaultdict[str, dict[str, int]] = defaultdict(dict)


class VersionedTable:
    """A Parquet table with numbered versions, supporting one writer and concurrent readers.

    Each write goes to a unique folder and is committed once Spark writes the success marker.
    Partial writes are therefore invisible to readers and can be retried with the same version number.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(
        self, after: int | None = None, before: int | None = None
    ) -> dict[int, str]:
        """Map committed versions to their folders, oldest first. Both bounds are exclusive."""
        markers = filesystem.glob(self.spark, f"{self.path}/v*/{SUCCESS_MARKER}")
        matches = filter(None, map(_COMPLETE_VERSION.fullmatch, markers))
        folders = {int(match["version"]): match["folder"] for match in matches}
        return {
            version: folder
            for version, folder in sorted(folders.items())
            if (after is None or version > after)
            and (before is None or version < before)
        }

    def latest(self) -> int | None:
        """Return the latest committed version number, or ``None`` if there is none."""
        return max(self.versions(), default=None)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest version, optionally at or before ``as_of``. The result is empty if none exists."""
        versions = self.versions(before=None if as_of is None else as_of + 1)
        return self.read_folders(list(versions.values())[-1:])

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read the union of all versions, for append-only tables that store one version per batch."""
        return self.read_folders(self.versions(before=before).values())

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given folders, as listed by :meth:`versions`, into a single DataFrame."""
        paths = list(folders)
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_partitions(self, column: str) -> DataFrame:
        """Read the latest version of each partition of a table partitioned by ``column``."""
        df = empty_table(self.spark, self.schema)
        seen_partitions = set()
        for folder in reversed(self.versions().values()):
            paths = filesystem.glob(self.spark, f"{folder}/{column}=*")
            latest_paths = [
                path
                for path in paths
                if path.removeprefix(folder) not in seen_partitions
            ]
            seen_partitions.update(path.removeprefix(folder) for path in latest_paths)
            if latest_paths:
                reader = self.spark.read.schema(self.schema).option("basePath", folder)
                df = df.unionByName(reader.parquet(*latest_paths))
        return df

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write a version, by default the next one, and return its number."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        folder = f"{self.path}/v{version:08d}-{uuid.uuid4().hex}"
        _written[self.path][folder] = version
        write_table(df, folder, partition_by)
        return version

    def retire(self, before: int) -> None:
        """Delete versions older than ``before``, but only those written by this process."""
        for folder, version in list(_written[self.path].items()):
            if version < before:
                filesystem.remove_folder(self.spark, folder)
                del _written[self.path][folder]

    def superseded(self, keep: int = 1) -> list[str]:
        """List the folders, committed or not, that are older than the last ``keep`` committed versions."""
        oldest_retained = min(list(self.versions())[-max(keep, 1) :], default=0)
        matches = map(
            _VERSION.fullmatch, filesystem.list_folders(self.spark, f"{self.path}/v*")
        )
        return [
            match["folder"]
            for match in matches
            if match and int(match["version"]) < oldest_retained
        ]
