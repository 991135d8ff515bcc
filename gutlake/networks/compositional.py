"""SparCC correlations between the absolute abundances of OTUs (Friedman and Alm 2012).

Relative abundances sum to one, which produces spurious correlations. The log-ratio variance of two
OTUs is independent of the total: it equals the sum of their log variances minus twice their
covariance. If most pairs are uncorrelated, the log ratios determine the variances and therefore
the correlations. Strongly correlated pairs are then excluded and the variances refitted.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log1p

from gutlake.networks.cooccurrence import pair_sums
from gutlake.operators.features import apply_model, sum_statistics
from gutlake.operators.joins import broadcast_if_small, with_group_totals
from gutlake.operators.krylov import NotConverged
from gutlake.operators.ranking import with_row_number
from gutlake.plans.abundance import get_sample_cells
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize, materialize_as_parquet

MIN_VARIANCE = 1e-15
# Number of iterations that recompute the excluded pairs; later ones only refine the variances.
EXCLUSION_PASSES = 8
TOLERANCE, MAX_PASSES = 0.005, 200


def compositional_correlation_network(
    spark: SparkSession,
    source: Source,
    exclude_from: float = 0.2,
    report_from: float = 0.2,
) -> DataFrame:
    """Return OTU pairs whose absolute inferred correlation is at least ``report_from``.

    Uses all samples and OTUs; ``Shared`` is the number of samples containing both OTUs. A pair is
    treated as uncorrelated if it never co-occurs and its expected co-occurrence count is below one.
    """
    cells = materialize(
        get_sample_cells(open_warehouse(spark, source)).withColumn(
            "Value", log1p("Value")
        )
    )
    num_samples = max(cells.select("SampleID").distinct().count(), 1)
    otus = broadcast_if_small(_compute_otu_moments(cells, num_samples))
    pairs = materialize_as_parquet(
        _compute_log_ratio_variances(cells, otus, num_samples), "otu-pairs"
    )
    variances = _fit_variances(otus, pairs, exclude_from)
    edges = apply_model(
        pairs,
        ["A", "B", "Shared"],
        lambda batch: {
            "Correlation": _compute_covariance_and_correlation(variances, batch)[1]
        },
        "Correlation double",
    )
    otu_names = otus.select("Position", "OTU")
    return (
        edges.filter(F.abs("Correlation") >= report_from)
        .join(otu_names.toDF("A", "OtuA"), "A")
        .join(otu_names.toDF("B", "OtuB"), "B")
        .select("OtuA", "OtuB", "Shared", "Correlation")
    )


def _compute_otu_moments(cells: DataFrame, num_samples: int) -> DataFrame:
    """Compute each OTU's 0-based ``Position``, mean, variance and cross moment with sample sums."""
    moments = (
        with_group_totals(cells, ["SampleID"], expr("sum(Value) AS Sum"))
        .groupBy("OTU")
        .agg(
            expr("count(*) AS FoundIn"),
            expr(f"sum(Value) / {num_samples} AS Mean"),
            expr(
                f"sum(Value * Value) / {num_samples} - pow(sum(Value) / {num_samples}, 2) AS Spread"
            ),
            expr(f"sum(Value * Sum) / {num_samples} AS WithSum"),
        )
    )
    return with_row_number(moments, [], ["OTU"]).withColumn(
        "Position", col("Position") - 1
    )


def _compute_log_ratio_variances(
    cells: DataFrame, otus: DataFrame, num_samples: int
) -> DataFrame:
    """Compute the log-ratio variance of pairs that co-occur or are expected to by chance."""
    indexed_cells = cells.join(otus.select("OTU", "Position"), "OTU")
    # Bucket by log2 prevalence to find the expected pairs without a cross join.
    band_expr = "floor(log2(FoundIn))"
    candidate_bands_expr = (
        f"sequence(floor(log2({num_samples} / FoundIn)), floor(log2({num_samples})))"
    )
    expected_pairs = (
        otus.selectExpr(
            "Position AS A",
            "FoundIn AS InA",
            f"explode({candidate_bands_expr}) AS Band",
        )
        .join(
            otus.selectExpr("Position AS B", "FoundIn AS InB", f"{band_expr} AS Band"),
            "Band",
        )
        .filter(f"A < B AND double(InA) * InB >= {num_samples}")
    )
    moments = otus.select("Position", "Mean", "Spread")
    covariance_expr = f"Product / {num_samples} - MeanA * MeanB"
    return (
        pair_sums(indexed_cells, num_samples, products=True)
        .join(expected_pairs.select("A", "B"), ["A", "B"], "full")
        .fillna(0)
        .join(moments.toDF("A", "MeanA", "SpreadA"), "A")
        .join(moments.toDF("B", "MeanB", "SpreadB"), "B")
        .selectExpr(
            "A",
            "B",
            "Shared",
            f"SpreadA + SpreadB - 2 * ({covariance_expr}) AS Variation",
        )
    )


def _fit_variances(
    otus: DataFrame, pairs: DataFrame, exclude_from: float
) -> np.ndarray:
    """Fit each OTU's log variance so that its non-excluded pairs have zero mean covariance.

    The sum of an OTU's covariances has a closed form, from which each iteration subtracts the
    excluded pairs. The update step uses the all-pairs solution, so it never overshoots.
    """
    moments = (
        otus.select("Position", "Mean", "Spread", "WithSum")
        .toArrow()
        .sort_by("Position")
    )
    means, observed_variances, cross_moments = (
        column.to_numpy() for column in moments.columns[1:]
    )
    num_otus = len(means)
    variation_sums = (
        num_otus * observed_variances
        + observed_variances.sum()
        - 2 * (cross_moments - means * means.sum())
    )
    variances, excluded_cov_sums = np.zeros((2, num_otus))
    for iteration in range(MAX_PASSES):
        residual = (
            variation_sums
            - (num_otus - 2) * variances
            - variances.sum()
            + 2 * excluded_cov_sums
        )
        step = (residual - residual.sum() / max(2 * num_otus - 2, 1)) / max(
            num_otus - 2, 1
        )
        previous = variances
        variances = np.maximum(variances + step, MIN_VARIANCE)
        if (
            np.abs(variances - previous)
            <= TOLERANCE * np.maximum(variances, observed_variances)
        ).all():
            return variances
        if iteration < EXCLUSION_PASSES:
            judged_by = variances
        sum_covariances = partial(
            _sum_correlated_covariances, variances, judged_by, exclude_from
        )
        (excluded_cov_sums,) = sum_statistics(pairs, sum_covariances, (num_otus,))
    raise NotConverged(f"the variances did not settle in {MAX_PASSES} passes")


def _sum_correlated_covariances(
    variances: np.ndarray,
    judged_by: np.ndarray,
    exclude_from: float,
    pairs: pa.RecordBatch,
) -> list[np.ndarray]:
    is_correlated = (
        np.abs(_compute_covariance_and_correlation(judged_by, pairs)[1]) >= exclude_from
    )
    covariances = (
        _compute_covariance_and_correlation(variances, pairs)[0] * is_correlated
    )
    return [
        sum(
            np.bincount(pairs[side].to_numpy(), covariances, len(variances))
            for side in "AB"
        )
    ]


def _compute_covariance_and_correlation(
    variances: np.ndarray, pairs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the covariance and correlation of each pair."""
    var_a, var_b = (variances[pairs[side].to_numpy()] for side in "AB")
    covariance = (var_a + var_b - pairs["Variation"].to_numpy()) / 2
    both_vary = np.minimum(var_a, var_b) > MIN_VARIANCE
    return covariance, (covariance / np.sqrt(var_a * var_b)).clip(-1, 1) * both_vary
