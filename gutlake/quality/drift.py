"""Detect sequencing drift using a reference sample that is included in every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract

from gutlake.operators.joins import with_group_totals
from gutlake.operators.ranking import with_row_number
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize

REFERENCE_SAMPLE = "A1C-M"


def reference_sample_drift(
    spark: SparkSession, source: Source, reference: str = REFERENCE_SAMPLE
) -> DataFrame:
    """Compare each run's reference sample with the previous run, first run and overall mean.

    The run ID is the part of ``UniqueKey`` before the first underscore, and runs are ordered by ID.
    Distances are Bray-Curtis. A run is flagged as ``Drifted`` if its distance from the mean is more
    than three standard deviations above the average distance.
    """
    counts = open_warehouse(spark, source).rows("otucount", finite=True)
    cells = materialize(
        counts.filter(col("SampleID") == reference)
        .withColumn("RunID", regexp_extract("UniqueKey", r"\A([^_]+)_", 1))
        .filter("RunID != '' AND OTU IS NOT NULL")
        .groupBy("RunID", "OTU")
        .agg(expr("avg(Value) AS Value"))
        .filter("Value > 0")
    )
    totals = cells.groupBy("RunID").agg(
        expr("sum(Value) AS Depth"), expr("count(*) AS Otus")
    )
    runs = materialize(with_row_number(totals, [], ["RunID"]))
    abundances = cells.join(runs, "RunID").withColumn("Share", expr("Value / Depth"))
    previous_abundances = abundances.selectExpr(
        "Position + 1 AS Position", "OTU", "Share AS Previous"
    )
    first_expr = "sum(if(Position = 1, Share, 0)) AS First"
    mean_expr = "sum(Share / Total) AS Mean"
    # For relative abundances, half the L1 distance equals the sum of the positive differences.
    distance_template = "sum(greatest(Share - zeroifnull({0}), 0)) AS From{0}"
    distances = materialize(
        with_group_totals(abundances, ["OTU"], expr(first_expr), expr(mean_expr))
        .join(previous_abundances, ["Position", "OTU"], "left")
        .groupBy("Position", "RunID", "Depth", "Otus")
        .agg(
            *(
                expr(distance_template.format(baseline))
                for baseline in ("Previous", "First", "Mean")
            )
        )
    )
    threshold = distances.selectExpr(
        "avg(FromMean) + 3 * stddev_pop(FromMean) + 1e-9"
    ).scalar()
    previous_runs = runs.selectExpr(
        "Position + 1 AS Position", "RunID AS PreviousRunID"
    )
    return distances.join(previous_runs, "Position", "left").select(
        *("RunID", "PreviousRunID", "Depth", "Otus"),
        expr("if(Position > 1, FromPrevious, NULL) AS FromPrevious"),
        *("FromFirst", "FromMean"),
        (col("FromMean") > threshold).alias("Drifted"),
    )
