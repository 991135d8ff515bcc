"""PCA and factor analysis for any number of measures, fitted in passes over the data."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gutlake.models.gaussian import OUTLIER_THRESHOLD, PRIOR_ROWS
from gutlake.operators.features import sum_statistics
from gutlake.operators.krylov import NotConverged, leading_eigenpairs

MAX_ITERATIONS = 300
# Factor analysis stops when an iteration's mean relative change in noise variance is at most this.
CONVERGENCE_TOLERANCE = 0.005

Encoder = Callable[[pa.RecordBatch], np.ndarray]


def compute_moments(
    df: DataFrame, encode: Encoder, width: int
) -> tuple[np.ndarray, ...]:
    """Return the count, mean and variance of each measure, treating NaN as missing."""

    def compute_power_sums(batch: pa.RecordBatch) -> list:
        values = encode(batch)
        return [
            np.nansum(term, axis=0) for term in (np.isfinite(values), values, values**2)
        ]

    counts, sums, sum_squares = sum_statistics(
        df, compute_power_sums, *[(width,)] * 3, width=width
    )
    means = sums / np.maximum(counts, 1)
    return counts, means, np.maximum(sum_squares / np.maximum(counts, 1) - means**2, 0)


def multiply_gram_matrix(
    df: DataFrame, encode: Encoder, vectors: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ vectors``, where ``X`` is the matrix of all encoded rows."""

    def multiply_batch(batch: pa.RecordBatch) -> list:
        values = encode(batch)
        return [values.T @ (values @ vectors)]

    return sum_statistics(df, multiply_batch, vectors.shape, width=len(vectors))[0]


def fit_principal_axes(
    df: DataFrame,
    encode_centred: Encoder,
    width: int,
    num_axes: int,
    tolerance: float = 1e-9,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``num_axes`` Gram matrix eigenvalues and their axes, minus near-zero ones."""
    eigenvalues, axes = leading_eigenpairs(
        lambda vectors: multiply_gram_matrix(df, encode_centred, vectors),
        width,
        num_axes,
        tolerance,
    )
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max(initial=1)
    return eigenvalues[is_nonzero], axes[:, is_nonzero]


@dataclass(frozen=True)
class FactorAnalysis:
    """A model of zero-mean measures as ``loadings`` on common factors plus independent noise."""

    loadings: np.ndarray
    noise: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, encode: Encoder, width: int, factors: int
    ) -> "FactorAnalysis":
        """Fit by expectation-maximisation, allowing missing values (Rubin and Thayer 1982)."""
        counts, means, variances = compute_moments(df, encode, width)
        scale = np.sqrt(np.maximum(variances + means**2, 1e-9))
        weights = 1 / scale / np.sqrt(counts + PRIOR_ROWS)
        eigenvalues, axes = fit_principal_axes(
            df,
            lambda batch: np.nan_to_num(encode(batch)) * weights,
            width,
            factors,
            1e-3,
        )
        model = cls(axes * np.sqrt(eigenvalues / 2), np.full(width, 0.5), scale)
        shapes = (*axes.shape, len(eigenvalues)), axes.shape, (width,)
        for _ in range(MAX_ITERATIONS):
            sufficient_stats = sum_statistics(
                df, lambda batch: model._expected(encode(batch)), *shapes, width=width
            )
            previous_model, model = model, model._refitted(counts, *sufficient_stats)
            if (
                counts @ np.abs(np.log(model.noise / previous_model.noise))
                <= CONVERGENCE_TOLERANCE * counts.sum()
            ):
                return model
        raise NotConverged(f"the factors did not settle in {MAX_ITERATIONS} passes")

    def from_the_others(self, values: np.ndarray) -> np.ndarray:
        """Predict each entry, observed or not, from the row's other measures (leave-one-out)."""
        observed, z_scores, means, covariances = self._posterior(values)
        leverage = observed * np.tensordot(
            covariances, self._information(), ((1, 2), (1, 2))
        )
        return (
            self.scale
            * (means @ self.loadings.T - leverage * z_scores)
            / (1 - leverage)
        )

    def _information(self) -> np.ndarray:
        return (
            self.loadings[:, :, None] * (self.loadings / self.noise[:, None])[:, None]
        )

    def _posterior(self, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each row's observed mask, z-scores, and posterior factor mean and covariance."""
        observed = np.isfinite(values).astype(float)
        z_scores = np.nan_to_num(values / self.scale).clip(
            -OUTLIER_THRESHOLD, OUTLIER_THRESHOLD
        )
        prior = np.eye(self.loadings.shape[1])
        covariances = np.linalg.inv(
            prior + np.tensordot(observed, self._information(), 1)
        )
        means = np.einsum(
            "rij,rj->ri", covariances, z_scores / self.noise @ self.loadings
        )
        return observed, z_scores, means, covariances

    def _expected(self, values: np.ndarray) -> tuple[np.ndarray, ...]:
        observed, z_scores, means, covariances = self._posterior(values)
        second_moments = covariances + means[:, :, None] * means[:, None]
        return (
            np.tensordot(observed.T, second_moments, 1),
            z_scores.T @ means,
            (z_scores**2).sum(axis=0),
        )

    def _refitted(
        self,
        counts: np.ndarray,
        second_moments: np.ndarray,
        cross_products: np.ndarray,
        sum_squares: np.ndarray,
    ) -> "FactorAnalysis":
        regularised_moments = second_moments + PRIOR_ROWS * np.eye(
            cross_products.shape[1]
        )
        loadings = np.linalg.solve(regularised_moments, cross_products[:, :, None])[
            :, :, 0
        ]
        noise = (sum_squares - (loadings * cross_products).sum(axis=1) + PRIOR_ROWS) / (
            counts + PRIOR_ROWS
        )
        return FactorAnalysis(loadings, noise, self.scale)
