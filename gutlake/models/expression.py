"""Gene expression models: plate effect correction and imputation of failed readings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    trim,
    try_divide,
    zeroifnull,
)

from gutlake.models.low_rank import FactorAnalysis
from gutlake.operators import krylov
from gutlake.operators.arrow import flatten, offsets_to_row_indices
from gutlake.operators.features import (
    apply_model,
    to_dense,
    collect_features,
    sum_statistics,
    with_slots,
)
from gutlake.operators.joins import broadcast_if_small
from gutlake.operators.keys import first_non_null
from gutlake.plans.assays import GENE, load_readings
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize

# Shrinkage pseudo-count: extra zero-effect readings assumed for each gut location or plate.
PRIOR_READINGS = 5
GENE_FACTORS = 6


def plate_effects(
    spark: SparkSession, source: Source, penalty: float = 1.0
) -> DataFrame:
    """Estimate plate effects jointly with per-gene levels by penalised least squares.

    Given the gene levels, each plate effect has a closed form. Substituting it leaves one equation
    per gene, whose terms are sums over plates. That system is solved in passes over the plates.
    """
    readings = load_readings(open_warehouse(spark, source), GENE, finite=True)
    plate_gene_stats = materialize(
        readings.dropna(subset=["PlateCode", "Label", "Value"])
        .groupBy("PlateCode", "Label")
        .agg(
            expr("avg(Value) AS Value"),
            expr("double(count(*)) AS Readings"),
            expr("var_pop(Value) AS Spread"),
        )
    )
    indexed_df, genes = with_slots(plate_gene_stats, "Label")
    plates = materialize(
        indexed_df.groupBy("PlateCode").agg(collect_features("Readings", "Spread"))
    )
    width = len(genes)

    def get_counts_and_weights(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        counts = to_dense(batch, width, field="Readings")
        return counts, counts / (counts.sum(axis=1, keepdims=True) + penalty)

    def compute_rhs(batch: pa.RecordBatch) -> tuple:
        counts, weights = get_counts_and_weights(batch)
        sums = counts * to_dense(batch, width)
        return sums.sum(axis=0) - weights.T @ sums.sum(axis=1), counts.sum(axis=0)

    # Precondition by 1 / sqrt(reading count) so that rare genes converge as fast as common ones.
    rhs, gene_counts = sum_statistics(
        plates, compute_rhs, (width, 1), (width, 1), width=width
    )
    scale = 1 / np.sqrt(gene_counts)

    def apply_lhs(vectors: np.ndarray) -> np.ndarray:
        def compute_plate_term(batch: pa.RecordBatch) -> list:
            counts, weights = get_counts_and_weights(batch)
            return [weights.T @ (counts @ (scale * vectors))]

        return (
            vectors
            - scale
            * sum_statistics(plates, compute_plate_term, vectors.shape, width=width)[0]
        )

    gene_levels = (scale * krylov.solve(apply_lhs, scale * rhs))[:, 0]

    def compute_effects(batch: pa.RecordBatch) -> dict:
        counts = to_dense(batch, width, field="Readings")
        residuals = to_dense(batch, width) - gene_levels
        plate_counts = counts.sum(axis=1)
        effect = (counts * residuals).sum(axis=1) / (plate_counts + penalty)
        mse = (
            to_dense(batch, width, field="Spread") + (residuals - effect[:, None]) ** 2
        )
        return {
            "Readings": plate_counts.astype(np.int64),
            "PlateEffect": effect,
            "ResidualRms": np.sqrt((counts * mse).sum(axis=1) / plate_counts),
        }

    schema = "Readings bigint, PlateEffect double, ResidualRms double"
    return apply_model(plates, ["PlateCode"], compute_effects, schema, width)


def plate_corrected_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Subtract the plate effect from each successful gene reading to make plates comparable.

    A reading with an unknown plate has a null ``PlateEffect`` and is left uncorrected.
    """
    warehouse = open_warehouse(spark, source)
    effects = broadcast_if_small(
        plate_effects(spark, warehouse).select("PlateCode", "PlateEffect")
    )
    readings = load_readings(warehouse, GENE, finite=True).dropna(
        subset=["Label", "Value"]
    )
    return readings.join(effects, "PlateCode", "left").selectExpr(
        "RawSampleID",
        "PlateCode",
        "Label AS TargetGene",
        "UniqueKey",
        "Value AS DeltaCq",
        "PlateEffect",
        "Value - zeroifnull(PlateEffect) AS CorrectedDeltaCq",
    )


def impute_gene_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each sample-gene reading, whether it failed, succeeded or is held out.

    The baseline is the gene's level at the gut location plus the plate effect. Because genes are
    correlated, it is refined using the residuals of the sample's other genes.
    Held-out readings are masked before any fitting.
    """
    readings = load_readings(open_warehouse(spark, source), GENE, finite=True)
    sample_genes = materialize(
        readings.dropna(subset=["RawSampleID", "Label"])
        .groupBy("RawSampleID", "Label")
        .agg(
            first_non_null("Value").alias("DeltaCq"),
            expr("endswith(min(UniqueKey), '0') AS HeldOut"),
            first_non_null("PlateCode"),
            lower(trim(coalesce(first_non_null("SampleLocation"), lit("")))).alias(
                "Site"
            ),
        )
        .withColumn("Known", expr("if(HeldOut, NULL, DeltaCq)"))
    )
    indexed_df, genes = with_slots(sample_genes, "Label")
    width = len(genes)
    samples = materialize(
        _with_baseline(indexed_df)
        .withColumn("Value", expr("Known - Baseline"))
        .groupBy("RawSampleID")
        .agg(collect_features("Label", "DeltaCq", "HeldOut", "Baseline"))
    )

    def get_residuals(batch: pa.RecordBatch) -> np.ndarray:
        return to_dense(batch, width, absent=np.nan)

    model = FactorAnalysis.fit(samples, get_residuals, width, GENE_FACTORS)

    def predict_residuals(batch: pa.RecordBatch) -> dict:
        offsets, features = flatten(batch["Features"])
        indices = offsets_to_row_indices(offsets), features.field("Slot").to_numpy()
        predictions = model.from_the_others(get_residuals(batch))[indices]
        return {
            "Departures": pa.ListArray.from_arrays(
                offsets.astype(np.int32), predictions
            )
        }

    passthrough_cols = ["RawSampleID", "Features"]
    predicted_df = apply_model(
        samples, passthrough_cols, predict_residuals, "Departures array<double>", width
    )
    return predicted_df.selectExpr(
        "*", "posexplode(Features) AS (Place, Gene)"
    ).selectExpr(
        "RawSampleID",
        "Gene.Label AS TargetGene",
        "Gene.DeltaCq",
        "Gene.HeldOut",
        "Gene.Baseline + Departures[Place] AS Predicted",
    )


def _with_baseline(sample_genes: DataFrame) -> DataFrame:
    total = F.sum("Known")
    count = F.count("Known")
    gene_window = Window.partitionBy("Label")
    gene_mean = zeroifnull(
        try_divide(F.sum(total).over(gene_window), F.sum(count).over(gene_window))
    )
    level = (zeroifnull(total) + PRIOR_READINGS * gene_mean) / (count + PRIOR_READINGS)
    levels = sample_genes.groupBy("Label", "Site").agg(level.alias("Level"))
    with_levels = sample_genes.join(broadcast_if_small(levels), ["Label", "Site"])
    effects = with_levels.groupBy("PlateCode").agg(
        expr(f"sum(Known - Level) / (count(Known) + {PRIOR_READINGS}) AS Shift")
    )
    with_effects = with_levels.join(broadcast_if_small(effects), "PlateCode", "left")
    return with_effects.withColumn("Baseline", expr("Level + zeroifnull(Shift)"))
