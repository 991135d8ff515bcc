"""Find published matrices that are out of date with the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gutlake.operators.joins import broadcast_if_small
from gutlake.plans.cohorts import PROD, Kind
from gutlake.plans.otu_tables import build_project_cells
from gutlake.publishing.backfill import assign_matrix_folders
from gutlake.publishing.project import MATRIX_FOLDER
from gutlake.sinks.tables import Destination
from gutlake.sources.matrix_files import explode_non_zero_cells, read_matrices
from gutlake.sources.warehouse import Warehouse

# Relative tolerance: means of the same counts can differ with floating-point summation order.
TOLERANCE = 1e-9


def audit_matrices(
    warehouse: Warehouse, destination: Destination, kind: Kind = PROD
) -> DataFrame:
    """Reconcile each project's published non-zero cells against the current warehouse data.

    ``Missing`` cells are only in the warehouse, ``Surplus`` cells are only in the files, and
    ``Changed`` cells differ in value. ``Status`` is unpublished, stale or current.
    """
    cell_keys = ["ProjectID", "SampleID", "OTU"]
    matrix_rows = read_matrices(warehouse.spark, destination.path(MATRIX_FOLDER))
    # Both study kinds share the root folder, so filter to the requested kind.
    kind_folders = broadcast_if_small(
        assign_matrix_folders(warehouse, kind).select("Folder")
    )
    matrix_rows = matrix_rows.join(kind_folders, "Folder", "left_semi")
    published = explode_non_zero_cells(matrix_rows).selectExpr(
        *cell_keys, "Value AS Old"
    )
    current = (
        build_project_cells(warehouse, kind)
        .filter("Value != 0")
        .selectExpr(*cell_keys, "Value AS New")
    )
    is_changed = (
        f"Old != New AND abs(Old - New) > {TOLERANCE} * least(abs(Old), abs(New))"
    )
    # Lead the join key with a hash so the sort rarely has to compare the three string columns.
    published, current = (
        df.withColumn("Hash", F.hash(*cell_keys)) for df in (published, current)
    )
    project_counts = (
        published.join(current, ["Hash", *cell_keys], "full")
        .groupBy("ProjectID")
        .agg(
            expr("count(Old) AS Published"),
            expr("count_if(Old IS NULL) AS Missing"),
            expr("count_if(New IS NULL) AS Surplus"),
            expr(f"count_if({is_changed}) AS Changed"),
        )
    )
    status = """CASE
        WHEN Published = 0 THEN 'unpublished'
        WHEN Missing + Surplus + Changed > 0 THEN 'stale'
        ELSE 'current'
    END AS Status"""
    return project_counts.selectExpr("*", status)
