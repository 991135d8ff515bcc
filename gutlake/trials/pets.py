"""Longitudinal analyses of repeated samples from the same pet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gutlake.functions.ids import sampling_of, stem
from gutlake.operators.joins import salted_join
from gutlake.operators.ranking import with_row_number
from gutlake.plans.abundance import build_sample_vectors
from gutlake.plans.cohorts import PETS, members
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize


def pet_community_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute OTU gains, losses and Bray-Curtis distance between a pet's consecutive samples."""
    warehouse = open_warehouse(spark, source)
    visits = warehouse.table(
        PETS.members, "AnimalSampleID", "AnimalID", "SampleTime"
    ).dropna()
    samples = build_sample_vectors(warehouse).join(
        visits, sampling_of("SampleID") == col("AnimalSampleID")
    )
    sample_expr = """struct(
        SampleID, bigint(SampleTime) AS Visit, map_from_arrays(Otus, Values) AS Cells,
        aggregate(Values, 0D, (total, value) -> total + value) AS Depth)"""
    ranked_df = with_row_number(samples, ["AnimalID"], ["SampleTime", "SampleID"])
    current_df = ranked_df.selectExpr("AnimalID", "Position", f"{sample_expr} AS Now")
    previous_df = ranked_df.selectExpr(
        "AnimalID", "Position + 1 AS Position", f"{sample_expr} AS Previous"
    )
    sample_pairs = current_df.join(previous_df.hint("merge"), ["AnimalID", "Position"])
    overlap_expr = """array_compact(map_values(map_zip_with(Now.Cells, Previous.Cells,
        (otu, a, b) -> if(a + b IS NULL, NULL, least(a / Now.Depth, b / Previous.Depth)))))"""
    return sample_pairs.selectExpr("*", f"{overlap_expr} AS Common").selectExpr(
        "AnimalID",
        "Now.SampleID",
        "Previous.SampleID AS PreviousSampleID",
        "Now.Visit - Previous.Visit AS TimeGap",
        "bigint(size(Now.Cells) - size(Common)) AS Gained",
        "bigint(size(Previous.Cells) - size(Common)) AS Lost",
        "bigint(size(Common)) AS Kept",
        "greatest(aggregate(Common, 1D, (rest, share) -> rest - share), 0) AS Distance",
    )


def pet_diversity_over_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean reported diversity and mean change from baseline, by group and visit.

    The baseline is each pet's first visit in the project.
    """
    warehouse = open_warehouse(spark, source)
    diversity = (
        warehouse.table("microbiome", "SampleID", "AlphaShannon", finite=True)
        .groupBy(sampling_of(stem("SampleID", "M")).alias("AnimalSampleID"))
        .agg(expr("avg(AlphaShannon) AS Shannon"))
    )
    visit_cols = (
        "AnimalSampleID",
        "AnimalID",
        "SampleTime",
        "GroupingVariable",
        "Value",
    )
    visits = materialize(
        members(warehouse, PETS, *visit_cols, finite=True)
        .join(diversity, "AnimalSampleID")
        .dropna(subset=["AnimalID", "SampleTime", "Shannon"])
    )
    baselines = visits.groupBy("ProjectID", "AnimalID").agg(
        expr("min(struct(SampleTime, AnimalSampleID, Shannon)).Shannon AS Baseline")
    )
    return (
        salted_join(visits, baselines, ["ProjectID", "AnimalID"])
        .groupBy("ProjectID", "GroupingVariable", "Value", "SampleTime")
        .agg(
            expr("count(*) AS Samplings"),
            expr("avg(Shannon) AS MeanShannon"),
            expr("avg(Shannon - Baseline) AS MeanChange"),
        )
    )
