"""A multivariate normal model that is fitted on incomplete rows and imputes missing values."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gutlake.operators.features import sum_statistics

# Shrinkage pseudo-count: extra uncorrelated rows assumed when estimating each correlation.
PRIOR_ROWS = 20
# Pairwise correlations come from different rows, so floor the eigenvalues to keep them positive.
MIN_EIGENVALUE = 0.05
# A value beyond this many standard deviations is more likely mislabelled than real.
OUTLIER_THRESHOLD = 4


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal. Input matrices have one row per observation, with NaN for missing."""

    rows: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    correlation: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        encode: Callable[[pa.RecordBatch], np.ndarray],
        num_features: int,
        width: int,
    ) -> "Gaussian":
        """Estimate correlations from pairwise-complete observations in a single pass.

        ``encode`` reduces each row from ``num_features`` features to ``width`` measures.
        """

        def compute_pairwise_stats(batch: pa.RecordBatch) -> list:
            values = encode(batch)
            observed = np.isfinite(values).astype(float)
            values = np.nan_to_num(values)
            return [observed.T @ observed, values.T @ observed, values.T @ values]

        pair_counts, sums, products = sum_statistics(
            df, compute_pairwise_stats, *[(width, width)] * 3, width=num_features
        )
        means = sums / np.maximum(pair_counts, 1)
        covariance = products / np.maximum(pair_counts, 1) - means * means.T
        scale = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
        correlation = (
            covariance
            / np.outer(scale, scale)
            * pair_counts
            / (pair_counts + PRIOR_ROWS)
        )
        np.fill_diagonal(correlation, 1)
        eigenvalues, axes = np.linalg.eigh(correlation.clip(-1, 1))
        eigenvalues = np.maximum(eigenvalues, MIN_EIGENVALUE)
        regularised_corr = axes * eigenvalues @ axes.T
        precision = axes / eigenvalues @ axes.T
        return cls(
            np.diag(pair_counts), np.diag(means), scale, regularised_corr, precision
        )

    def completed(self, values: np.ndarray) -> np.ndarray:
        """Return z-scores, imputing missing ones with their mean given the observed measures."""
        z_scores = ((values - self.mean) / self.scale).clip(
            -OUTLIER_THRESHOLD, OUTLIER_THRESHOLD
        )
        for row_indices, observed, missing in _iter_missingness_patterns(values):
            # The two forms are equivalent, so solve the smaller linear system.
            if len(observed) <= len(missing):
                submatrix = self.correlation[observed]
                weights = np.linalg.solve(submatrix[:, observed], submatrix[:, missing])
            else:
                submatrix = self.precision[missing]
                weights = -np.linalg.solve(
                    submatrix[:, missing], submatrix[:, observed]
                ).T
            z_scores[np.ix_(row_indices, missing)] = (
                z_scores[np.ix_(row_indices, observed)] @ weights
            )
        return z_scores


def _iter_missingness_patterns(
    values: np.ndarray,
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield the row, observed column and missing column indices of each missingness pattern."""
    is_missing, rows_by_pattern = np.isnan(values), {}
    for row_index, pattern in enumerate(is_missing):
        rows_by_pattern.setdefault(pattern.tobytes(), []).append(row_index)
    for row_indices in rows_by_pattern.values():
        yield row_indices, np.flatnonzero(~is_missing[row_indices[0]]), np.flatnonzero(
            is_missing[row_indices[0]]
        )
