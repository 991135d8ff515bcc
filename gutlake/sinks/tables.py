"""Write Parquet datasets and register them as external tables.

A dataset is staged next to its target folder and swapped in once complete, so a failed write leaves
the previous version readable. Registration is a separate step that also replaces the existing
table, so rerunning a job recovers from a failure at any point.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from gutlake.functions.names import (
    folder_name,
    split_table_name,
    quoted,
    to_sql_literal,
)
from gutlake.session import default_partition_count
from gutlake.storage import (
    unique_scratch_path,
    listing_in_bulk,
    qualify_path,
    staging,
    swap_in,
)

# Column types supported by every consumer of a project's table.
PORTABLE_TYPES = ("string", "int", "double")

# Partition column for datasets partitioned by project. For ordinary IDs its value equals the ID.
PROJECT_PARTITION_COLUMN = "ProjectFolder"

# Table property that stores the exact published name, since the catalog is case-insensitive.
EXACT_NAME_PROPERTY = "published_as"


class TableConflict(ValueError):
    """Raised when a table name conflicts with an existing object that must not be replaced."""


@dataclass(frozen=True)
class Destination:
    """A job's output location: a root folder and a database (by default, the current one)."""

    root: str
    database: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Destination":
        """Return a unique destination in shared scratch storage, for jobs not given one."""
        return cls(unique_scratch_path(spark, purpose))

    def path(self, folder: str) -> str:
        return f"{self.root.rstrip('/')}/{folder}"

    def table(self, name: str) -> str:
        return (
            f"{quoted(self.database)}.{quoted(name)}" if self.database else quoted(name)
        )


def validate_portable_types(frame: DataFrame) -> None:
    unsupported = [
        f"{name} ({dtype})"
        for name, dtype in frame.dtypes
        if dtype not in PORTABLE_TYPES
    ]
    if unsupported:
        raise TypeError(
            f"only {', '.join(PORTABLE_TYPES)} can be published: {', '.join(unsupported)}"
        )


def replace_folder(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write Parquet to a staging directory, then replace ``path`` with the completed output."""
    spark = frame.sparkSession
    parent, name = posixpath.split(qualify_path(spark, path))
    with staging(spark, parent) as staging_dir:
        frame.write.parquet(f"{staging_dir}/{name}", partitionBy=partition_by)
        swap_in(spark, staging_dir, parent, [name])


def write_dataset(frame: DataFrame, path: str) -> None:
    """Validate the column types, then overwrite the Parquet dataset at ``path``."""
    validate_portable_types(frame)
    replace_folder(frame, path)


def prepare_table_target(spark: SparkSession, table: str) -> None:
    """Create the table's database if needed and check for name conflicts. Call before writing."""
    *database, name = split_table_name(table)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {'.'.join(map(quoted, database))}")
    if not spark.catalog.tableExists(table):
        return
    # Dropping a managed table would also delete its data files.
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise TableConflict(f"{table} already exists and is not an external table")
    existing_name = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
        EXACT_NAME_PROPERTY, name
    )
    if existing_name != name:
        raise TableConflict(
            f"{name} would replace {existing_name}, as the catalog ignores case"
        )


def register(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partition_by: str | None = None,
) -> DataFrame:
    """Register ``path`` as an external Parquet table with exactly ``schema`` and return its rows.

    ``table`` must already have been checked by :func:`prepare_table_target`.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if partition_by:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING PARQUET "
            f"PARTITIONED BY ({partition_by}) LOCATION {to_sql_literal(qualify_path(spark, path))}"
        )
        spark.catalog.recoverPartitions(table)
    else:
        spark.catalog.createTable(table, qualify_path(spark, path), "parquet", schema)
    properties = f"classification = 'parquet', {EXACT_NAME_PROPERTY} = {to_sql_literal(split_table_name(table)[-1])}"
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({properties})")
    return spark.table(table)


def publish(frame: DataFrame, path: str, table: str) -> DataFrame:
    prepare_table_target(frame.sparkSession, table)
    write_dataset(frame, path)
    return register(frame.sparkSession, table, path, frame.schema)


def write_partitioned(
    frame: DataFrame, path: str, column: str, dynamic_overwrite: bool = False
) -> None:
    """Overwrite a Parquet dataset partitioned by ``column``.

    With ``dynamic_overwrite``, only the partitions present in ``frame`` are replaced.
    """
    mode = "dynamic" if dynamic_overwrite else "static"
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.partitionBy(column).parquet(path)


def repartition_by_project(frame: DataFrame, project: str = "ProjectID") -> DataFrame:
    """Add the project partition column, then range-partition by it and ``SampleID`` for writing.

    Range partitioning gives a small project one or two files and spreads a large one over many
    tasks. Rebalancing would split every project in an oversized partition, multiplying their files.
    """
    with_folder = frame.withColumn(PROJECT_PARTITION_COLUMN, folder_name(project))
    return with_folder.repartitionByRange(
        default_partition_count(frame.sparkSession),
        PROJECT_PARTITION_COLUMN,
        "SampleID",
    )


def write_by_project(
    frame: DataFrame,
    path: str,
    dynamic_overwrite: bool = False,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write a partition per project. ``combine`` may group by folder and sample with no shuffle."""
    partitioned = repartition_by_project(frame)
    write_partitioned(
        combine(partitioned) if combine else partitioned,
        path,
        PROJECT_PARTITION_COLUMN,
        dynamic_overwrite,
    )


def read_by_project(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    read_schema = StructType(
        [*schema.fields, StructField(PROJECT_PARTITION_COLUMN, StringType())]
    )
    with listing_in_bulk(spark):
        return spark.read.schema(read_schema).parquet(path)


def publish_by_project(frame: DataFrame, path: str, table: str) -> DataFrame:
    """Write and register the output of :func:`repartition_by_project`; return the stored rows."""
    prepare_table_target(frame.sparkSession, table)
    replace_folder(frame, path, PROJECT_PARTITION_COLUMN)
    registered = register(
        frame.sparkSession, table, path, frame.schema, PROJECT_PARTITION_COLUMN
    )
    return registered.drop(PROJECT_PARTITION_COLUMN)
