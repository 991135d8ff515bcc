"""A Parquet-backed table for streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from gutlake.storage import list_folder, exists, delete_folder, write_marker

CHANGES = "changes"
SNAPSHOTS = "snapshots"
COMMITTED = "_COMMITTED"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that returns the latest version of each key.

    A batch's keys are spread across the table, so copy-on-write would rewrite the whole table every
    time. Instead, each upsert writes only its own rows under its version, and changes are compacted
    into a snapshot every ``compact_every`` upserts. Upserts are idempotent, so replaying a batch is
    safe.

    Compaction deletes only folders that were created by this run and superseded by the previous
    snapshot. This gives readers one compaction interval to finish.
    """

    spark: SparkSession
    folder: str
    columns: str
    keys: Sequence[str]
    compact_every: int = 32
    _made: set[str] = field(default_factory=set, init=False, repr=False, compare=False)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have one row per key. Versions must not decrease."""
        versioned = df.select(
            *self._names(), lit(version).cast("long").alias("Version")
        )
        self._commit(versioned, CHANGES, version)
        live_folders = self._live_folders()
        if len(live_folders) > self.compact_every:
            expired_folders = self._made.intersection(self.superseded_folders())
            self._commit(self._latest(live_folders), SNAPSHOTS, version)
            for folder in expired_folders:
                delete_folder(self.spark, folder)
                self._made.discard(folder)

    def read(self) -> DataFrame:
        live_folders = self._live_folders()
        if not live_folders:
            return self.spark.createDataFrame([], self.columns)
        return self._latest(live_folders).select(*self._names())

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by the latest snapshot, for use by a retention job."""
        snapshot_version = self._snapshot()
        if snapshot_version is None:
            return []
        return [
            self._path(kind, version)
            for kind in (CHANGES, SNAPSHOTS)
            for version in self._versions(kind)
            if version < snapshot_version
        ]

    def _latest(self, folders: list[str]) -> DataFrame:
        versioned = self.spark.read.schema(f"{self.columns}, Version bigint").parquet(
            *folders
        )
        values = struct(*(name for name in versioned.columns if name not in self.keys))
        # Keys are unique within a version, so sorting for map-side aggregation saves nothing.
        by_key = versioned.repartition(*self.keys).groupBy(*self.keys)
        latest = by_key.agg(max_by(values, "Version").alias("latest"))
        return latest.select(*self.keys, "latest.*")

    def _live_folders(self) -> list[str]:
        snapshot_version = self._snapshot()
        newer_versions = [
            v
            for v in self._versions(CHANGES)
            if snapshot_version is None or v > snapshot_version
        ]
        folders = [
            self._path(CHANGES, v)
            for v in newer_versions
            if self._is_committed(CHANGES, v)
        ]
        return (
            folders
            if snapshot_version is None
            else [self._path(SNAPSHOTS, snapshot_version), *folders]
        )

    def _snapshot(self) -> int | None:
        versions_desc = reversed(self._versions(SNAPSHOTS))
        return next(
            (v for v in versions_desc if self._is_committed(SNAPSHOTS, v)), None
        )

    def _commit(self, df: DataFrame, kind: str, version: int) -> None:
        folder = self._path(kind, version)
        if not exists(self.spark, folder):
            self._made.add(folder)
        df.write.mode("overwrite").parquet(folder)
        write_marker(self.spark, f"{folder}/{COMMITTED}")

    def _is_committed(self, kind: str, version: int) -> bool:
        return exists(self.spark, f"{self._path(kind, version)}/{COMMITTED}")

    def _versions(self, kind: str) -> list[int]:
        return sorted(map(int, list_folder(self.spark, f"{self.folder}/{kind}")))

    def _path(self, kind: str, version: int) -> str:
        return f"{self.folder}/{kind}/{version}"

    def _names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names
