"""Write the wide OTU matrix of every project in a single resumable job.

The cells of all pending projects are staged once, hash-partitioned by project into waves. A project
is added to the manifest only after all files in its wave are written. An interruption therefore
loses at most one wave, and the next run resumes from staging without rescanning the counts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat_ws, expr, lit, pmod, xxhash64

from gutlake.functions.names import folder_name
from gutlake.operators.joins import broadcast_if_small, fits_broadcast
from gutlake.plans.cohorts import PETS, PROD, Kind
from gutlake.plans.otu_tables import build_project_cells
from gutlake.publishing.project import MATRIX_FOLDER
from gutlake.sinks.matrix_files import (
    CELLS_PER_FILE,
    MATRIX_SUMMARY_SCHEMA,
    compute_matrix_digests,
    write_matrices,
)
from gutlake.sinks.tables import Destination
from gutlake.sources.warehouse import Source, Warehouse, open_warehouse
from gutlake.storage import list_folder, exists, write_marker

MANIFEST_FOLDER = "projects/otu-manifest"
STAGING_FOLDER = "projects/otu-staging"
STAGED_SCHEMA = (
    "ProjectID string, Folder string, SampleID string, OTU string, Value double"
)


@dataclass(frozen=True)
class Backfill:
    """A resumable backfill for one study kind. All progress is stored in the destination."""

    warehouse: Warehouse
    destination: Destination
    kind: Kind = PROD
    waves: int = 8
    cells_per_file: int = CELLS_PER_FILE

    def run(
        self, stop_after: int | None = None, redo: DataFrame | None = None
    ) -> DataFrame:
        """Resume the staged projects or, if there are none, backfill all not in the manifest.

        ``stop_after`` limits the number of waves written, for example to fit a maintenance window.
        ``redo`` holds the ``ProjectID`` of completed projects to reprocess. Each project's folder
        is overwritten, even if it was published individually. Returns the manifest.
        """
        if redo is not None or not self._open_waves():
            self._stage(build_project_cells(self.warehouse, self.kind), redo)
        return self._write_waves(stop_after)

    def refresh(self) -> DataFrame:
        """Write only the matrices that are missing or no longer match the warehouse."""
        warehouse = self.warehouse
        root = self.destination.path(MATRIX_FOLDER)
        cells = build_project_cells(warehouse, self.kind)
        expected_digests = compute_matrix_digests(cells, warehouse.table("taxonomy"))
        folders = warehouse.spark.createDataFrame(
            list_folder(warehouse.spark, root), "string"
        )
        existing_projects = assign_matrix_folders(warehouse, self.kind).join(
            folders.toDF("Folder"), "Folder"
        )
        published = self._records().join(existing_projects, "ProjectID", "left_semi")
        self._stage(
            cells,
            redo=expected_digests.join(published, ["ProjectID", "Digest"], "left_anti"),
        )
        return self._write_waves()

    def manifest(self) -> DataFrame:
        """Return one summary row for each project whose matrix is complete."""
        return self._records().drop("Digest", "Staging")

    def _write_waves(self, stop_after: int | None = None) -> DataFrame:
        spark = self.warehouse.spark
        staging_id = self._latest_staging()
        taxonomy = broadcast_if_small(self.warehouse.table("taxonomy"))
        root = self.destination.path(MATRIX_FOLDER)
        for wave_path in self._open_waves()[:stop_after]:
            cells = spark.read.schema(STAGED_SCHEMA).parquet(wave_path)
            summaries = write_matrices(cells, taxonomy, root, self.cells_per_file)
            manifest_rows = summaries.withColumn("Staging", lit(staging_id))
            manifest_rows.write.mode("append").parquet(self._own(MANIFEST_FOLDER))
            write_marker(spark, f"{wave_path}/_WRITTEN")
        return self.manifest()

    def _records(self) -> DataFrame:
        spark = self.warehouse.spark
        path = self._own(MANIFEST_FOLDER)
        if not exists(spark, path):
            return spark.createDataFrame([], MATRIX_SUMMARY_SCHEMA).limit(0)
        records = spark.read.schema(f"{MATRIX_SUMMARY_SCHEMA}, Staging int").parquet(
            path
        )
        latest = records.groupBy("ProjectID").agg(
            expr("max_by(struct(*), Staging) AS Latest")
        )
        return latest.select("Latest.*")

    def _stage(self, cells: DataFrame, redo: DataFrame | None) -> None:
        completed = self.manifest().select("ProjectID")
        if redo is not None:
            completed = completed.join(
                redo.select("ProjectID"), "ProjectID", "left_anti"
            )
        folders = assign_matrix_folders(self.warehouse, self.kind)
        pending = folders.join(completed, "ProjectID", "left_anti")
        # Checking the size of ``pending`` would evaluate ``redo`` in a separate query. Within the
        # staging query, it shares the scan and shuffle of the counts with ``cells``.
        pending_lookup = (
            broadcast(pending)
            if fits_broadcast(folders)
            else broadcast_if_small(pending)
        )
        wave = pmod(xxhash64("ProjectID"), self.waves).alias("Wave")
        staged = cells.join(pending_lookup, "ProjectID").select(
            "ProjectID", "Folder", "SampleID", "OTU", "Value", wave
        )
        path = f"{self._own(STAGING_FOLDER)}/{self._latest_staging() + 1}"
        staged.write.partitionBy("Wave").parquet(path)
        write_marker(self.warehouse.spark, f"{path}/_STAGED")

    def _open_waves(self) -> list[str]:
        """Return the paths of waves that are staged but not yet written."""
        spark = self.warehouse.spark
        path = f"{self._own(STAGING_FOLDER)}/{self._latest_staging()}"
        names = list_folder(spark, path) if exists(spark, f"{path}/_STAGED") else []
        wave_paths = sorted(
            f"{path}/{name}" for name in names if name.startswith("Wave=")
        )
        return [
            wave_path
            for wave_path in wave_paths
            if not exists(spark, f"{wave_path}/_WRITTEN")
        ]

    def _latest_staging(self) -> int:
        """Return the latest staging ID, or 0 if none. Each staging run has a numbered folder."""
        return max(
            map(int, list_folder(self.warehouse.spark, self._own(STAGING_FOLDER))),
            default=0,
        )

    def _own(self, folder: str) -> str:
        return self.destination.path(f"{folder}/{self.kind.name}")


def assign_matrix_folders(warehouse: Warehouse, kind: Kind) -> DataFrame:
    """Map each ``ProjectID`` of a study kind to its matrix ``Folder``.

    If a pet project also has production kits, its folder gets a suffix to avoid a collision.
    """
    projects = warehouse.rows(kind.kits).select("ProjectID").dropna().distinct()
    if kind is PROD:
        return projects.withColumn("Folder", folder_name("ProjectID"))
    suffixes = (
        warehouse.rows(PROD.kits)
        .selectExpr("ProjectID", f"'{kind.name}' AS Ending")
        .distinct()
    )
    folder = concat_ws(".", folder_name("ProjectID"), "Ending").alias("Folder")
    return projects.join(suffixes, "ProjectID", "left").select("ProjectID", folder)


def backfill_otu_matrices(
    spark: SparkSession,
    source: Source,
    destination: Destination | None = None,
    sittings: int = 2,
) -> DataFrame:
    """Backfill all production matrices over ``sittings`` runs, each resuming from the manifest."""
    warehouse = open_warehouse(spark, source)
    destination = destination or Destination.scratch(spark, "backfill")
    backfill = Backfill(warehouse, destination, PROD, waves=sittings)
    for _ in range(sittings - 1):
        backfill.run(stop_after=1)
    return backfill.run()


def backfill_pets_otu_matrices(
    spark: SparkSession,
    source: Source,
    destination: Destination | None = None,
    waves: int = 1,
) -> DataFrame:
    """Backfill all pet matrices. A pet's samples go into the matrix of each of its projects."""
    destination = destination or Destination.scratch(spark, "backfill")
    return Backfill(open_warehouse(spark, source), destination, PETS, waves).run()
