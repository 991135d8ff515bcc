"""Read published OTU matrices, which have a different schema per project, into one DataFrame.

Merging the schemas would produce a column for every sample in the warehouse. Instead, Spark lists
the files and distributes their row groups across tasks, which convert them to a fixed schema.
"""

import json
import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gutlake.session import default_partition_count
from gutlake.sources.schemas import matrix_samples
from gutlake.storage import listing_in_bulk

MATRIX_ROW_SCHEMA = (
    "ProjectID string, Folder string, File string, Row bigint, OTU string, "
    "Cells array<struct<SampleID:string,Value:double>>"
)
CELLS_PER_READ = 4_000_000

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Parquet footer metadata keys for the Spark schema and the project ID. The ID is stored because a
# folder name can't always represent it.
SCHEMA_ENTRY = b"org.apache.spark.sql.parquet.row.metadata"
PROJECT_ENTRY = b"project"


def read_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``Row`` of each matrix file under ``root``, with its non-zero ``Cells``."""
    reader = spark.read.options(pathGlobFilter="*.parquet", recursiveFileLookup=True)
    with listing_in_bulk(spark):
        paths = (
            reader.load(root, "binaryFile")
            .select("path")
            .coalesce(default_partition_count(spark))
        )
    row_groups = paths.mapInArrow(
        _list_row_groups, "path string, group bigint, first_row bigint"
    )
    return row_groups.repartition(default_partition_count(spark)).mapInArrow(
        _read_row_groups, MATRIX_ROW_SCHEMA
    )


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def explode_non_zero_cells(matrix_rows: DataFrame) -> DataFrame:
    """Explode the output of :func:`read_matrices` into long format."""
    cells = matrix_rows.selectExpr("ProjectID", "OTU", "inline(Cells)")
    return cells.select("ProjectID", "SampleID", "OTU", "Value")


def _open(uri: str) -> pq.ParquetFile:
    file_system, path = resolve_arrow_path(uri)
    return pq.ParquetFile(path, filesystem=file_system)


def _list_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open(path) as matrix_file:
            groups = np.arange(matrix_file.num_row_groups)
            sizes = np.array(
                [matrix_file.metadata.row_group(i).num_rows for i in groups], np.int64
            )
        paths = pa.repeat(path, len(groups))
        row_offsets = np.cumsum(sizes) - sizes
        yield pa.record_batch(
            {"path": paths, "group": groups, "first_row": row_offsets}
        )


def _read_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row_group in (
        row_group for batch in batches for row_group in batch.to_pylist()
    ):
        with _open(row_group["path"]) as matrix_file:
            yield from _read_matrix_rows(matrix_file, **row_group)


def _read_matrix_rows(
    matrix_file: pq.ParquetFile, path: str, group: int, first_row: int
) -> Iterator[pa.RecordBatch]:
    *_, folder, file_name = path.split("/")
    footer = matrix_file.metadata.metadata or {}
    project_id = footer[PROJECT_ENTRY].decode() if PROJECT_ENTRY in footer else folder
    if SCHEMA_ENTRY in footer:
        sample_columns = matrix_samples(
            StructType.fromJson(json.loads(footer[SCHEMA_ENTRY]))
        )
    else:
        sample_columns = matrix_samples(from_arrow_schema(matrix_file.schema_arrow))
    samples = pa.array(list(sample_columns), pa.string())
    batch_size = 1 + CELLS_PER_READ // (len(sample_columns) + 1)
    for batch in matrix_file.iter_batches(batch_size, [group], use_threads=False):
        values = np.empty((batch.num_rows, len(sample_columns)), order="F")
        for i, name in enumerate(sample_columns.values()):
            values[:, i] = batch[name].to_numpy()
        row_idx, sample_idx = np.nonzero(values)
        offsets = np.searchsorted(row_idx, np.arange(batch.num_rows + 1)).astype(
            np.int32
        )
        cells = pa.record_batch(
            {"SampleID": samples.take(sample_idx), "Value": values[row_idx, sample_idx]}
        )
        yield pa.record_batch(
            {
                "ProjectID": pa.repeat(project_id, batch.num_rows),
                "Folder": pa.repeat(folder, batch.num_rows),
                "File": pa.repeat(file_name, batch.num_rows),
                "Row": first_row + np.arange(batch.num_rows),
                "OTU": batch["OTU"],
                "Cells": pa.ListArray.from_arrays(offsets, cells.to_struct_array()),
            }
        )
        first_row += batch.num_rows
