"""Sequencing quality checks: invalid counts, rerun concordance, run quality and contamination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from gutlake.functions.ids import is_control, is_well_formed, extract_sample_id
from gutlake.operators.joins import salted_join
from gutlake.operators.ranking import median_from_ranks, with_running_totals
from gutlake.operators.sets import union_all
from gutlake.plans.abundance import get_present_otus
from gutlake.plans.cohorts import KINDS, explode_by_kind
from gutlake.sinks.tables import Destination, write_partitioned
from gutlake.sources.warehouse import Source, Warehouse, open_warehouse
from gutlake.storage import materialize

LOW_DEPTH_THRESHOLD = 1000


def flag_invalid_counts(warehouse: Warehouse) -> DataFrame:
    """Flag each count row with the first ``Reason`` it is excluded from matrices, or null if valid.

    IDs are validated once per sample, so the count table is joined only to the invalid samples.
    """
    counts = warehouse.rows("otucount").withColumnRenamed("SampleID", "RawSampleID")
    known_otus = warehouse.table("taxonomy", "OTU").withColumn("Classified", lit(True))
    flagged = salted_join(
        counts, _find_invalid_samples(warehouse, counts), ["RawSampleID"], "left"
    )
    reason_expr = """CASE
        WHEN Fault IS NOT NULL THEN Fault
        WHEN Classified IS NULL THEN 'unknown_otu'
        WHEN Value IS NULL THEN 'no_value'
    END AS Reason"""
    return flagged.join(known_otus, "OTU", "left").selectExpr(
        *counts.columns, reason_expr
    )


def quarantine_otu_counts(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Write count rows to accepted and quarantine partitions, and return the quarantined rows.

    Both partitions come from a single write, so together they always contain exactly the input.
    """
    path = (destination or Destination.scratch(spark, "quarantine")).path(
        "screened_counts"
    )
    screened = flag_invalid_counts(open_warehouse(spark, source)).selectExpr(
        "*", "if(Reason IS NULL, 'accepted', 'quarantine') AS Outcome"
    )
    write_partitioned(screened, path, "Outcome")
    stored = spark.read.schema(screened.schema).parquet(path)
    return stored.filter("Outcome = 'quarantine'").drop("Outcome")


def rerun_concordance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute concordance metrics between each resequenced sample's original run and its rerun."""
    counts = open_warehouse(spark, source).rows("otucount", finite=True)
    run_counts = counts.filter(
        "OTU IS NOT NULL AND right(SampleID, 2) IN ('-M', '-R')"
    ).select(
        extract_sample_id("SampleID").alias("SampleID"),
        expr("endswith(SampleID, '-R') AS IsRerun"),
        "OTU",
        "Value",
    )
    rerun_samples = run_counts.filter("IsRerun").select("SampleID").distinct()
    paired_counts = (
        salted_join(run_counts, rerun_samples, ["SampleID"])
        .groupBy("SampleID", "OTU")
        .agg(
            expr(
                "nullif(greatest(avg(Value) FILTER (WHERE NOT IsRerun), 0), 0) AS First"
            ),
            expr("nullif(greatest(avg(Value) FILTER (WHERE IsRerun), 0), 0) AS Rerun"),
        )
    )
    first_abundance, rerun_abundance = (
        expr(f"zeroifnull({column} / sum({column}) OVER (PARTITION BY SampleID))")
        for column in ("First", "Rerun")
    )
    return (
        paired_counts.withColumn("Shift", first_abundance - rerun_abundance)
        .groupBy("SampleID")
        .agg(
            expr("count(First, Rerun) AS Shared"),
            expr("count(First) - count(First, Rerun) AS OnlyFirst"),
            expr("count(Rerun) - count(First, Rerun) AS OnlyRerun"),
            expr("sum(Rerun) / sum(First) AS DepthRatio"),
            expr("sum(abs(Shift)) / 2 AS Distance"),
        )
        .filter("DepthRatio IS NOT NULL")
    )


def sequencing_run_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sequencing depth and richness per run.

    A run is suspect if its median depth is below half the median depth of all samples.
    """
    warehouse = open_warehouse(spark, source)
    present_otus = get_present_otus(
        warehouse.rows("otucount", finite=True).filter("OTU IS NOT NULL")
    )
    sample_stats = present_otus.groupBy("SampleID").agg(
        expr("sum(Value) AS Depth"), expr("count(*) AS Otus")
    )
    sample_runs = warehouse.table("microbiome", "SampleID", "RunID").filter(
        "RunID IS NOT NULL"
    )
    # Emit each sample for its own run and again with a null RunID, which is the overall rollup.
    samples = sample_runs.join(sample_stats, "SampleID", "left").selectExpr(
        "explode(array(RunID, NULL)) AS RunID", "zeroifnull(Depth) AS Depth", "Otus"
    )
    depth_counts = samples.groupBy("RunID", "Depth").agg(
        expr("count(*) AS Ties"), expr("zeroifnull(sum(Otus)) AS Otus")
    )
    ranked = with_running_totals(depth_counts, ["RunID"], ["Depth"], col("Ties"))
    runs = ranked.groupBy("RunID").agg(
        expr("sum(Ties) AS Samples"),
        expr("sum(if(Depth = 0, Ties, 0)) AS WithoutReads"),
        expr(f"sum(if(Depth < {LOW_DEPTH_THRESHOLD}, Ties, 0)) AS LowDepth"),
        median_from_ranks("Depth").alias("MedianDepth"),
        expr("sum(Otus) / sum(Ties) AS MeanOtus"),
    )
    overall_median = runs.filter("RunID IS NULL").select("MedianDepth").scalar()
    return runs.filter("RunID IS NOT NULL").withColumn(
        "Suspect", col("MedianDepth") < overall_median / 2
    )


def reagent_contaminants(spark: SparkSession, source: Source) -> DataFrame:
    """Return the OTUs detected in negative controls, with a contaminant flag.

    A contaminant occurs in at least two controls and is more prevalent there than in real samples.
    """
    return find_contaminants_from_sums(
        aggregate_raw_counts(open_warehouse(spark, source))
    )


def aggregate_raw_counts(warehouse: Warehouse) -> DataFrame:
    """Compute ``Sum``, ``Readings`` and ``Found`` (any count > 0) per raw sample ID and OTU."""
    counts = warehouse.rows("otucount", finite=True).dropna(subset=["OTU", "Value"])
    agg_exprs = "sum(Value) AS Sum", "count(*) AS Readings", "max(Value) > 0 AS Found"
    return materialize(counts.groupBy("SampleID", "OTU").agg(*map(expr, agg_exprs)))


def find_contaminants_from_sums(sums: DataFrame) -> DataFrame:
    """Compute :func:`reagent_contaminants` from the output of :func:`aggregate_raw_counts`."""
    detected = sums.filter("Found")
    control = is_control("SampleID")
    count_exprs = count_if(control).alias("InControls"), count_if(~control).alias(
        "InSamples"
    )
    num_controls, num_samples = (
        detected.select("SampleID").distinct().agg(*count_exprs).first()
    )
    more_prevalent = f"InControls::DECIMAL(19) * {num_samples} > InSamples::DECIMAL(19) * {num_controls}"
    return (
        detected.groupBy("OTU")
        .agg(*count_exprs)
        .filter("InControls > 0")
        .selectExpr(
            "OTU",
            "InControls",
            f"{num_controls}L AS Controls",
            "InSamples",
            f"{num_samples}L AS Samples",
            f"InControls >= 2 AND {more_prevalent} AS Contaminant",
        )
    )


def _find_invalid_samples(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    animals = union_all(
        warehouse.table(kind.members, "AnimalID", "KitID")
        .join(warehouse.table(kind.kits, "KitID", "ProjectID"), "KitID", "left")
        .selectExpr(f"'{name}' AS Kind", "AnimalID", "ProjectID")
        for name, kind in KINDS.items()
    )
    membership = animals.groupBy("Kind", "AnimalID").agg(
        expr("count(ProjectID) > 0 AS InProject")
    )
    in_project = F.max("InProject")
    failure_reason = (
        when(~is_well_formed("RawSampleID"), "bad_id")
        .when(in_project.isNull(), "unknown_animal")
        .when(~in_project, "no_project")
    )
    return (
        counts.select("RawSampleID")
        .distinct()
        .select("RawSampleID", explode_by_kind(extract_sample_id("RawSampleID")))
        .join(membership, ["Kind", "AnimalID"], "left")
        .groupBy("RawSampleID")
        .agg(failure_reason.alias("Fault"))
        .filter("Fault IS NOT NULL")
    )
