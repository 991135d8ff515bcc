"""Prediction of a sample's gut site and its host's age from the microbiome.

Both models are ridge regressions, solved in a few passes over the samples. All samples from a
fifth of the animals are held out, so that accuracy is evaluated on unseen animals.
"""

from collections.abc import Sequence
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from gutlake.models.low_rank import Encoder, multiply_gram_matrix, compute_moments
from gutlake.models.profiles import GenusProfiles, log_relative_abundance
from gutlake.operators import krylov
from gutlake.operators.features import apply_model, to_dense, sum_statistics
from gutlake.plans.abundance import join_production_samples
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize

GUT_SITES = ("Cecum", "Ileum", "Jejunum", "Feces")
HELD_OUT_EXPR = "coalesce(right(AnimalID, 1) IN ('0', '5'), false) AS HeldOut"
RIDGE_PENALTIES = np.geomspace(0.1, 1e5, 25)


def predict_sample_location(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each sample's gut site from its genus profile and return it with the true label."""
    warehouse = open_warehouse(spark, source)
    profiles = GenusProfiles.of(warehouse)
    width = profiles.width
    labels = warehouse.table(
        "microbiome", "SampleID", "AnimalID", "SampleLocation"
    ).select(
        col("SampleID").alias("RawSampleID"),
        when(col("SampleLocation").isin(*GUT_SITES), col("SampleLocation")).alias(
            "Label"
        ),
        expr(HELD_OUT_EXPR),
    )
    samples = materialize(
        profiles.rows.join(labels, expr("RawSampleID = concat(SampleID, '-M')"))
    )
    predict = fit_ridge(
        samples.filter("Label IS NOT NULL AND NOT HeldOut"),
        features=lambda batch: log_relative_abundance(to_dense(batch, width)),
        targets=lambda batch: _one_hot(batch["Label"], GUT_SITES),
        shape=(width, len(GUT_SITES)),
    )
    return apply_model(
        samples,
        ["SampleID", "Label", "HeldOut"],
        lambda batch: {
            "Predicted": pa.array(GUT_SITES).take(predict(batch).argmax(axis=1))
        },
        "Predicted string",
        width,
    )


def predict_microbiome_age(spark: SparkSession, source: Source) -> DataFrame:
    """Predict host age for each farm sample. An overestimate means the microbiome matured early."""
    warehouse = open_warehouse(spark, source)
    profiles = GenusProfiles.of(warehouse)
    width = profiles.width
    age_days = when(col("Age").rlike(r"\A[0-9]{1,4}\z"), col("Age").try_cast("int"))
    samples = materialize(
        join_production_samples(warehouse, profiles.rows, "Age").select(
            "SampleID",
            "Site",
            "Features",
            age_days.alias("AgeDays"),
            expr(HELD_OUT_EXPR),
        )
    )

    def encode_features(batch: pa.RecordBatch) -> np.ndarray:
        # Scale up the site indicators so that a penalty suited to the genera barely shrinks them.
        site_features = 30 * _one_hot(batch["Site"], ascii_uppercase)
        return np.hstack(
            [log_relative_abundance(to_dense(batch, width)), site_features]
        )

    predict = fit_ridge(
        samples.filter("AgeDays IS NOT NULL AND NOT HeldOut"),
        features=encode_features,
        targets=lambda batch: batch["AgeDays"].to_numpy()[:, None],
        shape=(width + len(ascii_uppercase), 1),
    )
    return apply_model(
        samples,
        ["SampleID", "AgeDays", "HeldOut"],
        lambda batch: {"PredictedDays": np.maximum(predict(batch)[:, 0], 0)},
        "PredictedDays double",
        width,
    )


def fit_ridge(
    train_df: DataFrame, features: Encoder, targets: Encoder, shape: tuple[int, int]
) -> Encoder:
    """Fit a ridge regression of ``shape`` (features, targets) and return its prediction function.

    The penalty is chosen by generalised cross-validation (Golub, Heath and Wahba 1979), reusing the
    eigenvalues computed by the solver. With no training rows, the model predicts 0.
    """
    width = shape[0]
    counts, means, variances = compute_moments(
        train_df, lambda batch: np.hstack([features(batch), targets(batch)]), sum(shape)
    )
    num_rows, (x_mean, y_mean) = counts[0], np.split(means, [width])
    x_sum_squares, y_sum_squares = (
        num_rows * part.sum() for part in np.split(variances, [width])
    )

    def centre_features(batch: pa.RecordBatch) -> np.ndarray:
        return features(batch) - x_mean

    def select_penalty(eigenvalues: np.ndarray, projected_rhs: np.ndarray) -> float:
        eigenvalues = np.maximum(eigenvalues, 0)
        penalties = RIDGE_PENALTIES[:, None]
        gains = (eigenvalues + 2 * penalties) / (eigenvalues + penalties) ** 2
        explained = gains @ (projected_rhs**2).sum(axis=1)
        # Split the remaining variance evenly across the dimensions outside the Krylov subspace.
        remaining_dims = max(min(width, num_rows - 1) - len(eigenvalues), 1)
        remaining_trace = max(x_sum_squares - eigenvalues.sum(), 0)
        effective_dof = (eigenvalues / (eigenvalues + penalties)).sum(
            axis=1
        ) + remaining_trace / (remaining_trace / remaining_dims + RIDGE_PENALTIES)
        gcv_errors = (y_sum_squares - explained) / np.maximum(
            num_rows - 1 - effective_dof, 1e-9
        ) ** 2
        return RIDGE_PENALTIES[gcv_errors.argmin()]

    (rhs,) = sum_statistics(
        train_df,
        lambda batch: [centre_features(batch).T @ (targets(batch) - y_mean)],
        shape,
        width=width,
    )
    weights = krylov.solve(
        lambda vectors: multiply_gram_matrix(train_df, centre_features, vectors),
        rhs,
        select_penalty,
        1e-6,
    )
    return lambda batch: centre_features(batch) @ weights + y_mean


def _one_hot(values: pa.Array, categories: Sequence[str]) -> np.ndarray:
    return np.eye(len(categories))[
        pc.index_in(values, pa.array(list(categories))).to_numpy()
    ]
