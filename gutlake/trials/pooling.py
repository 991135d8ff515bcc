"""Meta-analysis of treatment effects across studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gutlake.operators.joins import prepare_for_skew_join, with_group_totals
from gutlake.plans.abundance import (
    SITE_GROUP_KEYS,
    compute_genus_abundance,
    join_production_samples,
)
from gutlake.sources.warehouse import Source, Warehouse, open_warehouse
from gutlake.storage import materialize
from gutlake.trials.treatments import CONTROL

POOLING_KEYS = ["Treatment", "Site", "Genus"]


def treatment_meta_analysis(
    spark: SparkSession, source: Source, min_samples: int = 3
) -> DataFrame:
    """Pool each treatment's effect on each genus across projects with a random-effects model.

    A study compares square-root relative abundance between treated and control samples within one
    project and site. ``Tau2`` is the between-study variance (DerSimonian and Laird 1986).
    """
    studies = materialize(
        _compute_study_effects(open_warehouse(spark, source), min_samples)
    )
    fixed_effect = expr("sum(Effect / Variance) / sum(1 / Variance) AS Fixed")
    excess_q = "sum(pow(Effect - Fixed, 2) / Variance) - (count(*) - 1)"
    scale = "sum(1 / Variance) - sum(pow(Variance, -2)) / sum(1 / Variance)"
    tau2 = expr(
        f"if(count(*) > 1, greatest(try_divide({excess_q}, {scale}), 0), 0) AS Tau2"
    )
    tau2_df = (
        with_group_totals(studies, POOLING_KEYS, fixed_effect)
        .groupBy(*POOLING_KEYS)
        .agg(tau2)
    )
    weighted_df = studies.join(prepare_for_skew_join(tau2_df), POOLING_KEYS).withColumn(
        "W", expr("1 / (Variance + Tau2)")
    )
    return weighted_df.groupBy(*POOLING_KEYS).agg(
        expr("count(*) AS Studies"),
        expr("sum(W * Effect) / sum(W) AS Effect"),
        expr("sqrt(1 / sum(W)) AS StandardError"),
        expr("max(Tau2) AS Tau2"),
    )


def _compute_study_effects(warehouse: Warehouse, min_samples: int) -> DataFrame:
    """Compute the effect size and its variance per study and genus.

    Samples that lack a genus have no row for it and are treated as implicit zeros.
    """
    arm_keys = [*SITE_GROUP_KEYS, "Arm"]
    is_treated = f"TreatmentNumber > {CONTROL}"
    genus_stats = materialize(
        join_production_samples(
            warehouse,
            compute_genus_abundance(warehouse),
            "Treatment",
            "TreatmentNumber",
        )
        .filter(
            f"TreatmentNumber = {CONTROL} OR {is_treated} AND Treatment IS NOT NULL"
        )
        .withColumn("Arm", expr(f"struct(if({is_treated}, Treatment, NULL) AS Name)"))
        .groupBy(*arm_keys, "Genus")
        .agg(
            expr("sum(Counted) AS Counted"),
            expr("count(*) AS Found"),
            expr("avg(sqrt(Share)) AS Mean"),
            expr("var_pop(sqrt(Share)) AS Spread"),
        )
    )
    arm_sizes = (
        genus_stats.groupBy(*arm_keys)
        .agg(expr("sum(Counted) AS N"))
        .filter(col("N") >= min_samples)
    )
    controls = arm_sizes.filter("Arm.Name IS NULL").toDF(
        *SITE_GROUP_KEYS, "ControlArm", "Controls"
    )
    contrasts = arm_sizes.filter("Arm.Name IS NOT NULL").join(
        controls, list(SITE_GROUP_KEYS)
    )
    contrasts = contrasts.selectExpr(
        *SITE_GROUP_KEYS,
        "Arm.Name AS Treatment",
        "stack(2, Arm, N, 1, ControlArm, Controls, -1) AS (Side, Size, Sign)",
    )
    sum_of_squares = "Found * (Spread + Mean * Mean * (1 - Found / Size))"
    return (
        genus_stats.filter("Genus IS NOT NULL")
        .join(contrasts.withColumnRenamed("Side", "Arm"), arm_keys)
        .groupBy("ProjectID", *POOLING_KEYS)
        .agg(
            expr("sum(Sign * Found * Mean / Size) AS Effect"),
            expr(f"sum({sum_of_squares} / (Size - 1) / Size) AS Variance"),
        )
        .filter("Variance > 1e-12")
    )
