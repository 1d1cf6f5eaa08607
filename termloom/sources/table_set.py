"""Versioned Parquet tables with atomic multi-table commits.

Data is always written to new folders, called segments. A versioned JSON manifest lists the
segments of each table, and a commit consists of publishing the next manifest. A job that
fails midway therefore leaves the previous version readable, and readers need no locks.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.filesystem import SharedPath
from termloom.plans.scratch import COMPACT_OPTIONS

MergeFn = Callable[[DataFrame], DataFrame]

SEGMENTS_PER_FOLD = 8


class Snapshot:
    """One version of a table set. Version 0 has no tables."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self._spark = spark
        self._root = root
        self._manifest = manifest

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """Small metadata values committed atomically with the tables."""
        return self._manifest["notes"]

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def read(self, table: str) -> DataFrame:
        return self._read(table, self._segments(table))

    def read_appended(self, table: str) -> DataFrame:
        """Return the rows appended since the table was last replaced."""
        appended = [
            segment for segment in self._segments(table) if segment["level"] is not None
        ]
        return self._read(table, appended) if appended else self.read(table).limit(0)

    def folders(self) -> list[str]:
        """Return the segment folders this version references. Retention may delete the others."""
        tables = self._manifest["tables"]
        return [
            self._folder(table, segment)
            for table in tables
            for segment in self._segments(table)
        ]

    def _segments(self, table: str) -> list[dict[str, Any]]:
        if table not in self:
            raise FileNotFoundError(
                f"no table {table!r} has been committed in {self._root}"
            )
        return self._manifest["tables"][table]["segments"]

    def _folder(self, table: str, segment: dict[str, Any]) -> str:
        return f"{self._root}/{table}/{segment['name']}"

    def _read(self, table: str, segments: list[dict[str, Any]]) -> DataFrame:
        schema = StructType.fromJson(self._manifest["tables"][table]["schema"])
        return self._spark.read.schema(schema).parquet(
            *(self._folder(table, s) for s in segments)
        )


class Update(Snapshot):
    """An open transaction for the next version. Reads include its uncommitted writes."""

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them read back from storage."""
        segment = self._write(table, rows, level=None)
        self._manifest["tables"][table] = {
            "schema": rows.schema.jsonValue(),
            "segments": [segment],
        }
        return self.read(table)

    def append(
        self, table: str, rows: DataFrame, merge_fn: MergeFn = lambda df: df
    ) -> DataFrame:
        """Append ``rows`` to the table and return only those rows, read back from storage.

        Uses tiered compaction: once a level has ``SEGMENTS_PER_FOLD`` segments, ``merge_fn``
        merges them into one segment at the next level. The segment count and write
        amplification therefore grow only logarithmically with the number of appends.
        """
        empty_table = {"schema": rows.schema.jsonValue(), "segments": []}
        segments = self._manifest["tables"].setdefault(table, empty_table)["segments"]
        new_segment = self._write(table, rows, level=0)
        segments.append(new_segment)
        level = 0
        while (
            sum(segment["level"] == level for segment in segments) == SEGMENTS_PER_FOLD
        ):
            merged = merge_fn(self._read(table, segments[-SEGMENTS_PER_FOLD:]))
            level += 1
            segments[-SEGMENTS_PER_FOLD:] = [self._write(table, merged, level)]
        return self._read(table, [new_segment])

    def drop(self, table: str) -> None:
        """Remove the table from this and later versions."""
        self._manifest["tables"].pop(table, None)

    def _write(self, table: str, rows: DataFrame, level: int | None) -> dict[str, Any]:
        segment = {"name": f"{self.version:08d}-{uuid.uuid4().hex}", "level": level}
        rows.write.options(**COMPACT_OPTIONS).parquet(self._folder(table, segment))
        return segment


class TableSet:
    """A set of versioned tables under one root folder. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def latest(self) -> Snapshot:
        """Return a snapshot of the latest committed version, isolated from later commits."""
        return Snapshot(self.spark, self.path, self._latest_manifest())

    def read(self, table: str) -> DataFrame:
        return self.latest().read(table)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Commit the block's writes on exit, unless it raises or another writer committed first.

        On an object store, two simultaneous commits may both succeed.
        """
        previous = self._latest_manifest()
        manifest = {**deepcopy(previous), "version": previous["version"] + 1}
        yield Update(self.spark, self.path, manifest)
        if (manifest["tables"], manifest["notes"]) != (
            previous["tables"],
            previous["notes"],
        ):
            self._manifest_file(manifest["version"]).publish_json(manifest)

    @contextmanager
    def create(self) -> Iterator[Update]:
        """Like ``update``, but raise ``FileExistsError`` if a version is already committed."""
        with self.update() as update:
            if update.version > 1:
                raise FileExistsError(f"{self.path} already holds tables")
            yield update

    def _latest_manifest(self) -> dict[str, Any]:
        """Load the latest manifest. Versions are contiguous, so binary search avoids a listing."""

        def is_unused(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
        if not version:
            return {"version": 0, "tables": {}, "notes": {}}
        return self._manifest_file(version).read_json()

    def _manifest_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_versions/{version:08d}.json")


def merge_by_sum(*sum_columns: str) -> MergeFn:
    """Return a merge function that sums the signed ``sum_columns``, grouped by all other columns.

    Groups whose sums are all zero are dropped.
    """

    def merge(df: DataFrame) -> DataFrame:
        keys = [column for column in df.columns if column not in sum_columns]
        sums = df.groupBy(keys).agg(
            *(F.sum(column).alias(column) for column in sum_columns)
        )
        return sums.where(" OR ".join(f"{column} != 0" for column in sum_columns))

    return merge
