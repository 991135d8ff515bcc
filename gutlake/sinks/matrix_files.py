"""Write the OTU matrices of many projects, each with its own schema, in one Spark job.

A DataFrame has one schema, so Spark's writer would need a job per project. Instead, Spark groups
the cells by output file, and each task pivots and writes its files with Arrow. Large projects are
split into one file per OTU range, which bounds task memory and keeps the rows in OTU order.
"""

import uuid
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, to_json, xxhash64

from gutlake.operators.arrow import first, with_group_keys
from gutlake.operators.joins import broadcast_if_small, prepare_for_skew_join
from gutlake.operators.ranking import with_row_number
from gutlake.session import partition_count_for_rows
from gutlake.sources.matrix_files import PROJECT_ENTRY, SCHEMA_ENTRY, resolve_arrow_path
from gutlake.sources.schemas import RANKS, matrix_schema
from gutlake.storage import list_folder, materialize, qualify_path, staging, swap_in

FILE_SUMMARY_SCHEMA = (
    "ProjectID string, Otus bigint, Samples bigint, NonZeroCells bigint, Total double"
)
MATRIX_SUMMARY_SCHEMA = f"{FILE_SUMMARY_SCHEMA}, Digest bigint"
CELLS_PER_FILE = 16_000_000


def write_matrices(
    cells: DataFrame,
    taxonomy: DataFrame,
    root: str,
    cells_per_file: int = CELLS_PER_FILE,
) -> DataFrame:
    """Overwrite each ``Folder`` under ``root`` with its matrix and return a summary per project.

    ``cells`` also has ``ProjectID, SampleID, OTU, Value`` and is read more than once. All matrices
    are staged before any is swapped in, so a failed write leaves the existing matrices intact.
    """
    spark = cells.sparkSession
    file_keys = ["ProjectID", "File"]
    cells = cells.select("ProjectID", "Folder", "SampleID", "OTU", "Value")
    sample_digests = materialize(
        compute_matrix_digests(cells, taxonomy, parts=["Folder", "SampleID"])
    )
    samples = sample_digests.drop("Digest")
    num_partitions = partition_count_for_rows(
        spark, samples.agg(F.sum("count")).first()[0] or 0
    )
    classified_cells = cells.drop("Folder").join(
        taxonomy.select("OTU"), "OTU", "left_semi"
    )
    rows = _assign_cells_to_files(
        classified_cells, samples, taxonomy.count(), cells_per_file
    )
    # Taxonomic ranks account for most of a matrix's size, so join them after the only shuffle.
    otus = (
        rows.select(*file_keys, "OTU")
        .dropna()
        .repartition(num_partitions, *file_keys)
        .distinct()
    )
    taxa, rows = (
        df.toDF(*df.columns).groupBy(*file_keys)
        for df in (
            otus.join(taxonomy, "OTU"),
            rows.repartition(num_partitions, *file_keys),
        )
    )
    with staging(spark, root) as staging_dir:
        write_file = partial(_write_file, qualify_path(spark, staging_dir))
        file_stats = materialize(
            taxa.cogroup(rows).applyInArrow(write_file, FILE_SUMMARY_SCHEMA)
        )
        swap_in(spark, staging_dir, root, list_folder(spark, staging_dir))
    matrix_stats = file_stats.groupBy("ProjectID").agg(
        expr("sum(Otus) AS Otus"),
        expr("max(Samples) AS Samples"),
        expr("sum(NonZeroCells) AS NonZeroCells"),
        expr("sum(Total) AS Total"),
    )
    matrix_digests = sample_digests.groupBy("ProjectID").agg(
        expr("bit_xor(Digest) AS Digest")
    )
    return matrix_stats.join(matrix_digests, "ProjectID")


def compute_matrix_digests(
    cells: DataFrame, taxonomy: DataFrame, parts: Sequence[str] = ()
) -> DataFrame:
    """Compute the summary ``Digest`` of each project's matrix without writing the matrix.

    Cells are hashed independently, so they need not be co-located. ``parts`` lists extra grouping
    columns, whose partial digests XOR to the matrix digest. Each such group also has a ``count``
    of all its cells, and a null digest if none of its OTUs is in the taxonomy.
    """
    lineages = taxonomy.select(
        "OTU", xxhash64(to_json(struct(*RANKS))).alias("Lineage")
    )
    digest_expr = "bit_xor(xxhash64(OTU, SampleID, Value, Lineage)) FILTER (WHERE Lineage IS NOT NULL)"
    digests = (
        cells.join(broadcast_if_small(lineages), "OTU", "left")
        .groupBy("ProjectID", *parts)
        .agg(expr(f"{digest_expr} AS Digest"), expr("count(*) AS count"))
    )
    return digests if parts else digests.filter("Digest IS NOT NULL").drop("count")


def _assign_cells_to_files(
    cells: DataFrame, samples: DataFrame, otus: int, cells_per_file: int
) -> DataFrame:
    """Assign each cell a ``File`` index and add a null-OTU row per sample column to each file.

    OTU row numbers are computed only for projects that could exceed one file.
    """
    sizes = samples.groupBy("ProjectID").agg(
        expr(f"greatest({cells_per_file} div count(*), 1) AS OtusPerFile"),
        expr(f"least(sum(count), {otus}) AS MostOtus"),
    )
    large_projects = broadcast_if_small(
        sizes.filter("MostOtus > OtusPerFile").drop("MostOtus")
    )
    header_rows = samples.drop("count")
    if large_projects.isEmpty():
        return cells.unionByName(header_rows, True).withColumn("File", lit(0))
    otus_to_split = (
        cells.join(large_projects, "ProjectID")
        .select("ProjectID", "OTU", "OtusPerFile")
        .distinct()
    )
    otu_files = broadcast_if_small(
        with_row_number(otus_to_split, ["ProjectID"], ["OTU"]).selectExpr(
            "ProjectID", "OTU", "(Position - 1) div OtusPerFile AS File"
        )
    )
    header_rows = header_rows.join(
        prepare_for_skew_join(otu_files.drop("OTU").distinct()), "ProjectID", "left"
    )
    assigned_cells = cells.join(otu_files, ["ProjectID", "OTU"], "left")
    return assigned_cells.unionByName(header_rows, True).fillna({"File": 0})


def _write_file(root: str, taxa: pa.Table, rows: pa.Table) -> pa.Table:
    header_rows = rows.filter(rows["OTU"].is_null())
    cells = rows.filter(rows["OTU"].is_valid())
    samples = sorted(header_rows["SampleID"].to_pylist())
    values = cells["Value"].to_numpy()
    summary = with_group_keys(
        rows,
        ["ProjectID"],
        Otus=[taxa.num_rows],
        Samples=[len(samples)],
        NonZeroCells=[np.count_nonzero(values)],
        Total=[values.sum()],
    )
    if not taxa.num_rows:
        return summary[:0]
    taxa, schema = taxa.sort_by("OTU"), matrix_schema(samples)
    dense = np.zeros((len(samples), taxa.num_rows))
    sample_idx = pc.index_in(
        cells["SampleID"], pa.array(samples, pa.string())
    ).to_numpy()
    dense[
        sample_idx, pc.index_in(cells["OTU"], taxa["OTU"].combine_chunks()).to_numpy()
    ] = values
    footer = {SCHEMA_ENTRY: schema.json(), PROJECT_ENTRY: first(rows, "ProjectID")}
    rank_columns = (taxa[rank] for rank in RANKS)
    matrix = pa.table(
        [taxa["OTU"], *dense, *rank_columns], schema.names, metadata=footer
    )

    # Write a temp file and rename it to a fixed name, so retried or duplicate tasks are idempotent.
    file_system, folder = resolve_arrow_path(f"{root}/{first(header_rows, 'Folder')}")
    file_system.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}.tmp"
    pq.write_table(matrix, temp_path, filesystem=file_system)
    file_system.move(temp_path, f"{folder}/part-{first(rows, 'File'):08d}.parquet")
    return summary
