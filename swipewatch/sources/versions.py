"""Versioned Parquet tables that support one writer at a time.

Each version is written to its own folder and committed by a marker file with its version number.
Commits are atomic: readers never see a partial write, and a failed job leaves the table unchanged.
Folders are reused in rotation to bound storage, but only after ``retention`` further commits, so a
DataFrame read from the table stays valid for that long.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipewatch.sources import datasets, storage
from swipewatch.sources.tables import to_struct_type, create_small_df

RETAINED_VERSIONS = 8


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        retention: int = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.retention = retention

    def last_change(self) -> str | None:
        """Return the latest change ID, so a retried batch can tell it was already committed."""
        return self._latest()[1]

    def _latest(self) -> tuple[int, str | None]:
        markers = storage.glob_paths(self.spark, f"{self.path}/*/_change.*")
        parsed_markers = [marker.rpartition("/")[2].split(".", 2) for marker in markers]
        return max(
            ((int(version), change_id) for _, version, change_id in parsed_markers),
            default=(0, None),
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(
        self, rows: DataFrame, folder: str, version: int, change_id: str
    ) -> None:
        datasets.replace_dataset(rows, folder)
        storage.write_json(self.spark, f"{folder}/_change.{version}.{change_id}", {})


class SnapshotTable(_VersionedTable):
    """A small table that stores a full snapshot for each version."""

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame before the first update."""
        version, _ = self._latest()
        return self._read([self._folder(version)] if version else [])

    def update(self, rows: DataFrame, change_id: str) -> None:
        """Commit ``rows`` as the new snapshot. They may be derived from :meth:`read`."""
        version = self._latest()[0] + 1
        self._write(rows, self._folder(version), version, change_id)

    def _folder(self, version: int) -> str:
        return f"{self.path}/copy-{version % (self.retention + 1)}"


class DeltaTable(_VersionedTable):
    """A merge-on-read table of any size, where each commit appends only its own rows.

    ``combine`` reduces rows to one per key and must accept its own output as input. To limit the
    number of parts, every 8th commit compacts the previous 7, every 64th the previous 63, and so on
    for the powers of ``retention``. Each row is thus rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        retention: int = RETAINED_VERSIONS,
    ):
        if retention < 2:
            raise ValueError("Changes cannot be combined fewer than two at a time")
        super().__init__(spark, path, schema, retention)
        self._combine = combine

    def read(self) -> DataFrame:
        """Merge all committed changes and return one row per key."""
        return self._combine(self._read(self._parts(0, self._latest()[0])))

    def add(self, rows: DataFrame, change_id: str) -> None:
        """Commit ``rows`` as a new version, unless ``change_id`` matches the latest commit."""
        latest_version, latest_change_id = self._latest()
        if change_id == latest_change_id:
            return
        version = latest_version + 1
        if folders_to_compact := self._parts(
            version - self._span(version), latest_version
        ):
            rows = self._combine(rows.unionByName(self._read(folders_to_compact)))
        self._write(rows, self._folder(version), version, change_id)

    def _parts(self, start_version: int, end_version: int) -> list[str]:
        """Return the folders that cover the range ``(start_version, end_version]``."""
        folders = []
        while end_version > start_version:
            folders.append(self._folder(end_version))
            end_version -= self._span(end_version)
        return folders

    def _span(self, version: int) -> int:
        """Return the number of commits stored in the folder for ``version``."""
        span = 1
        while version % (span * self.retention) == 0:
            span *= self.retention
        return span

    def _folder(self, version: int) -> str:
        span = self._span(version)
        return f"{self.path}/span-{span}-part-{version // span % (2 * self.retention)}"
