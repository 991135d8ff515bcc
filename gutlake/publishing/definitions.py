"""OTU matrix schemas, both as derived from the counts and as registered in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, element_at, expr, inline, lit, when

from gutlake.functions.literals import text_array
from gutlake.functions.names import TABLE_NAME_PATTERN
from gutlake.operators.ranking import with_row_number
from gutlake.operators.reshape import unpivot_entries
from gutlake.plans.otu_tables import get_project_samples
from gutlake.publishing.project import MATRIX_TABLE_ENDING
from gutlake.sources.schemas import RANKS
from gutlake.sources.warehouse import Source, open_warehouse


def otu_matrix_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per column of each project's matrix. ``TableName`` is null if invalid."""
    samples = get_project_samples(open_warehouse(spark, source))
    # Emit one column per sample. A project's first sample also emits the OTU and rank columns.
    sample_column = "(Position + 1, SampleID AS col2, 'double')"
    rank_columns = ", ".join(
        f"(Total + {offset}, '{rank}', 'string')"
        for offset, rank in enumerate(RANKS, 2)
    )
    columns = f"if(Position = 1, array((1L, 'OTU', 'string'), {sample_column}, {rank_columns}), array({sample_column}))"
    is_valid_name = col("ProjectID").rlike(rf"\A{TABLE_NAME_PATTERN}\z")
    return (
        with_row_number(samples, ["Kind", "ProjectID"], ["SampleID"])
        .select(
            "Kind",
            "ProjectID",
            when(is_valid_name, concat("ProjectID", lit(MATRIX_TABLE_ENDING))).alias(
                "TableName"
            ),
            inline(expr(columns)).alias("Position", "ColumnName", "DataType"),
        )
        .withColumn("Position", col("Position").cast("int"))
    )


def describe_matrix(matrix: DataFrame) -> DataFrame:
    """Return one row per column of a published matrix, with a ``Total`` for each sample column."""
    sample_columns = {name: name for name, dtype in matrix.dtypes if dtype == "double"}
    cells = matrix.select(
        inline(unpivot_entries(sample_columns)).alias("ColumnName", "Value")
    )
    totals = cells.groupBy("ColumnName").agg(expr("sum(Value) AS Total"))
    names, types = map(text_array, zip(*matrix.dtypes))
    position = col("id").cast("int")
    columns = matrix.sparkSession.range(
        1, len(matrix.columns) + 1, numPartitions=1
    ).select(
        position.alias("Position"),
        element_at(names, position).alias("ColumnName"),
        element_at(types, position).alias("DataType"),
    )
    return columns.join(totals, "ColumnName", "left").select(*columns.columns, "Total")
