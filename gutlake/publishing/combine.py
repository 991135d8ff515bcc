"""Combine the published matrices of all projects for cross-study analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gutlake.operators.ranking import with_row_number
from gutlake.publishing.project import MATRIX_FOLDER
from gutlake.sinks.tables import Destination, write_dataset
from gutlake.sources.matrix_files import explode_non_zero_cells, read_matrices
from gutlake.storage import materialize

COMBINED_FOLDER = "datasets/combined_otu_cells"


def combine_matrices(spark: SparkSession, destination: Destination) -> DataFrame:
    """Write the non-zero cells of all matrices to one long-format table and return OTU totals.

    ``Projects`` counts the matrices with a row for the OTU, including all-zero rows. ``FoundIn``
    and ``Total`` are the count and sum of its positive cells.
    """
    matrix_rows = materialize(read_matrices(spark, destination.path(MATRIX_FOLDER)))
    write_dataset(
        explode_non_zero_cells(matrix_rows), destination.path(COMBINED_FOLDER)
    )
    positive_values = matrix_rows.selectExpr(
        "OTU", "filter(Cells.Value, value -> value > 0) AS Values"
    )
    return positive_values.groupBy("OTU").agg(
        expr("count(*) AS Projects"),
        expr("sum(size(Values)) AS FoundIn"),
        expr("sum(aggregate(Values, 0D, (total, value) -> total + value)) AS Total"),
    )


def compute_row_totals(spark: SparkSession, destination: Destination) -> DataFrame:
    """Return the 1-based ``Position`` and cell ``Total`` of each matrix row as currently stored."""
    matrix_rows = read_matrices(spark, destination.path(MATRIX_FOLDER))
    total = expr("aggregate(Cells.Value, 0D, (total, value) -> total + value)")
    numbered = with_row_number(
        matrix_rows.withColumn("Sum", total).drop("Cells"), ["Folder"], ["File", "Row"]
    )
    return numbered.selectExpr("ProjectID", "OTU", "Position", "Sum AS Total")
