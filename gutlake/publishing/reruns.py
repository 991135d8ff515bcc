"""Upsert late-arriving counts into a stored abundance table without a full rebuild."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from gutlake.functions.names import folder_name, is_table_name
from gutlake.operators.filters import filter_by_keys
from gutlake.plans.otu_tables import CELL_COLUMNS
from gutlake.sinks.tables import (
    PROJECT_PARTITION_COLUMN,
    read_by_project,
    write_by_project,
)
from gutlake.storage import list_folder, exists, swap_in, write_marker

STORED_SCHEMA = (
    "ProjectID string, SampleID string, OTU string, Value double, Readings bigint, "
    "Sum double, InsertedBy string, ChangedBy string"
)


@dataclass(frozen=True)
class CellStore:
    """A cell table partitioned by project. Each cell stores its ``Sum`` so merged means are exact.

    Replacing multiple partitions is not atomic, so a merge stages its batch, writes the affected
    partitions next to the table and then renames them into place. An interrupted merge is completed
    by the next one. Replaced partitions stay in ``cells/_superseded`` for a retention job.
    """

    spark: SparkSession
    folder: str

    def create(self, cells: DataFrame) -> None:
        """Write the initial cells from :func:`gutlake.plans.otu_tables.build_project_cells`."""
        if exists(self.spark, f"{self.folder}/staged"):
            raise FileExistsError(f"{self.folder} already has batches merged into it")
        null_batch = lit(None).cast("string")
        initial_cells = cells.withColumns(
            {"InsertedBy": null_batch, "ChangedBy": null_batch}
        )
        write_by_project(initial_cells, f"{self.folder}/cells")

    def merge(self, batch: str, late_cells: DataFrame) -> None:
        """Upsert the cells of a named batch. Idempotent: an already merged batch is skipped."""
        if not is_table_name(batch):
            raise ValueError(
                f"{batch!r} is not a name of ASCII letters, digits and underscores"
            )
        self._apply_staged()
        if not exists(self.spark, f"{self.folder}/applied/{batch}"):
            late_cells.write.mode("overwrite").parquet(self._late(batch))
            write_marker(self.spark, f"{self.folder}/staged/{batch}")
            self._apply_staged()

    def read(self, batch: str) -> DataFrame:
        """Return all cells with the ``Action`` taken on each by ``batch``, the latest merge."""
        action = (
            when(col("InsertedBy") == batch, "inserted")
            .when(col("ChangedBy") == batch, "updated")
            .otherwise("kept")
        )
        return self._stored().select(*CELL_COLUMNS, action.alias("Action"))

    def _apply_staged(self) -> None:
        applied_batches = list_folder(self.spark, f"{self.folder}/applied")
        for batch in set(list_folder(self.spark, f"{self.folder}/staged")) - set(
            applied_batches
        ):
            merged_path = f"{self.folder}/merged/batch-{batch}"
            # Once a partition has been swapped in, merging again would double-count the batch.
            if not exists(self.spark, f"{self.folder}/written/{batch}"):
                write_by_project(
                    self._pooled(batch), merged_path, combine=partial(_merged, batch)
                )
                write_marker(self.spark, f"{self.folder}/written/{batch}")
            pending = (
                name
                for name in list_folder(self.spark, merged_path)
                if name.startswith(PROJECT_PARTITION_COLUMN)
            )
            swap_in(self.spark, merged_path, f"{self.folder}/cells", pending)
            write_marker(self.spark, f"{self.folder}/applied/{batch}")

    def _pooled(self, batch: str) -> DataFrame:
        """Union a staged batch with the stored cells of the projects it affects."""
        late_cells = self.spark.read.schema(STORED_SCHEMA).parquet(self._late(batch))
        affected_partitions = late_cells.select(
            folder_name("ProjectID").alias(PROJECT_PARTITION_COLUMN)
        )
        stored_cells = filter_by_keys(self._stored(), affected_partitions).drop(
            PROJECT_PARTITION_COLUMN
        )
        flagged_cells = stored_cells.withColumn("Late", lit(False))
        return flagged_cells.unionByName(late_cells.withColumn("Late", lit(True))).drop(
            "Value"
        )

    def _late(self, batch: str) -> str:
        return f"{self.folder}/late/batch-{batch}"

    def _stored(self) -> DataFrame:
        schema = StructType.fromDDL(STORED_SCHEMA)
        return read_by_project(self.spark, f"{self.folder}/cells", schema)


def _merged(batch: str, pooled: DataFrame) -> DataFrame:
    return pooled.groupBy(PROJECT_PARTITION_COLUMN, "SampleID", "OTU", "ProjectID").agg(
        expr("sum(Sum) / sum(Readings) AS Value"),
        expr("sum(Readings) AS Readings"),
        expr("sum(Sum) AS Sum"),
        expr(f"if(every(Late), '{batch}', max(InsertedBy)) AS InsertedBy"),
        expr(f"if(any(Late), '{batch}', max(ChangedBy)) AS ChangedBy"),
    )
