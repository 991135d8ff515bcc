"""Latent gut-health factors shared by the microbiome, gene expression and tissue scores.

Plain PCA would be dominated by the hundreds of genera and ignore the few host measures. These
factors instead maximise the correlation between the three assays, using regularised multi-set
canonical correlation analysis (Kettenring 1971) on each assay's leading components. If a specimen
is missing entire assays, its scores are the conditional expectation given the remaining ones.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, asinh, col, expr, lit, struct

from gutlake.models.gaussian import Gaussian
from gutlake.models.low_rank import compute_moments, fit_principal_axes
from gutlake.models.profiles import GenusProfiles, log_relative_abundance
from gutlake.operators.features import apply_model, to_dense, with_slots
from gutlake.operators.sets import union_all
from gutlake.plans.assays import ASSAYS, HISTO, get_specimen_readings
from gutlake.sources.warehouse import Source, Warehouse, open_warehouse
from gutlake.storage import materialize

COMPONENTS_PER_ASSAY = 32
MIN_RIDGE = 0.1


@dataclass(frozen=True)
class AssayComponents:
    """The principal ``axes`` of each assay. The other fields have one entry per measure."""

    assays: np.ndarray
    specimens: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    axes: dict[str, np.ndarray]

    @classmethod
    def fit(cls, specimens: DataFrame, assays: np.ndarray) -> "AssayComponents":
        counts, mean, variance = compute_moments(
            specimens, partial(_to_measurement_matrix, assays), len(assays)
        )
        scaler = cls(assays, counts, mean, np.sqrt(np.maximum(variance, 1e-9)), {})
        axes = {}
        for assay_code, width in zip(*np.unique(assays, return_counts=True)):
            encode = partial(scaler.filled, assay_code)
            _, axes[assay_code] = fit_principal_axes(
                specimens, encode, width, COMPONENTS_PER_ASSAY, 1e-3
            )
        return replace(scaler, axes=axes)

    @property
    def unit(self) -> np.ndarray:
        """Scale per measure: 1 for genera, so rare ones keep a low variance, else the std dev."""
        return np.where(self.assays == "M", 1, self.spread)

    @property
    def letters(self) -> np.ndarray:
        """The assay code of each component."""
        return np.repeat(
            list(self.axes), [axes.shape[1] for axes in self.axes.values()]
        )

    def filled(self, assay_code: str, slab: pa.RecordBatch) -> np.ndarray:
        return np.nan_to_num(self._centred(slab)[:, self.assays == assay_code])

    def __call__(self, slab: pa.RecordBatch) -> np.ndarray:
        """Return component scores. Missing values are mean-imputed; a missing assay gives NaN."""
        centred, scores = self._centred(slab), []
        for assay_code, axes in self.axes.items():
            assay_values = centred[:, self.assays == assay_code]
            is_missing = np.isnan(assay_values).all(axis=1, keepdims=True)
            scores.append(
                np.where(is_missing, np.nan, np.nan_to_num(assay_values) @ axes)
            )
        return np.hstack(scores)

    def correlations(self, covariances: np.ndarray) -> np.ndarray:
        """Convert component covariances with unit-variance factors to per-measure correlations."""
        measure_covariances = np.zeros((len(self.assays), covariances.shape[1]))
        for assay_code, axes in self.axes.items():
            measure_covariances[self.assays == assay_code] = (
                axes @ covariances[self.letters == assay_code]
            )
        return measure_covariances * (self.unit / self.spread)[:, None]

    def _centred(self, slab: pa.RecordBatch) -> np.ndarray:
        return (_to_measurement_matrix(self.assays, slab) - self.mean) / self.unit


@dataclass(frozen=True)
class FactorModel:
    """A fitted factor model. ``measures`` holds each measure's assay code and label."""

    specimens: DataFrame
    measures: list[tuple[str, str | None]]
    components: AssayComponents
    gaussian: Gaussian
    weights: np.ndarray

    @classmethod
    def fit(cls, warehouse: Warehouse, factors: int) -> "FactorModel":
        specimens, measures = _build_specimen_features(warehouse)
        components = AssayComponents.fit(
            specimens, np.array([assay_code for assay_code, _ in measures])
        )
        gaussian = Gaussian.fit(
            specimens, components, len(measures), len(components.letters)
        )
        weights = _fit_shared_directions(gaussian, components.letters, factors)
        return cls(specimens, measures, components, gaussian, weights)

    def scores(self) -> DataFrame:
        """Score each specimen. Factors have mean 0 and variance 1 over fully measured specimens."""
        components = self.components
        gaussian = self.gaussian
        weights = self.weights
        names = self._factor_names()

        def score_batch(slab: pa.RecordBatch) -> dict:
            return dict(zip(names, (gaussian.completed(components(slab)) @ weights).T))

        schema = ", ".join(f"{name} double" for name in names)
        return apply_model(
            self.specimens,
            ["SampleID", "Assays"],
            score_batch,
            schema,
            len(self.measures),
        )

    def loadings(self) -> DataFrame:
        """Return one row per measure with its factor correlations, for interpreting the factors."""
        covariances = self.gaussian.scale[:, None] * (
            self.gaussian.correlation @ self.weights
        )
        loadings = self.components.correlations(covariances).tolist()
        rows = [
            (*measure, int(num_specimens), *row)
            for measure, num_specimens, row in zip(
                self.measures, self.components.specimens, loadings
            )
        ]
        factor_schema = ", ".join(f"{name} double" for name in self._factor_names())
        schema = f"Assay string, Label string, Specimens bigint, {factor_schema}"
        return self.specimens.sparkSession.createDataFrame(rows, schema).filter(
            "Specimens > 0"
        )

    def _factor_names(self) -> list[str]:
        return [f"Factor{i + 1}" for i in range(self.weights.shape[1])]


def joint_assay_factors(
    spark: SparkSession, source: Source, factors: int = 3
) -> DataFrame:
    """Return each specimen's factor scores. ``Assays`` lists the codes of the assays used."""
    return FactorModel.fit(open_warehouse(spark, source), factors).scores()


def _build_specimen_features(
    warehouse: Warehouse,
) -> tuple[DataFrame, list[tuple[str, str | None]]]:
    profiles = GenusProfiles.of(warehouse)
    assay_dfs = [profiles.rows.selectExpr("SampleID", "Features", "'M' AS Assay")]
    measures = [("M", genus) for genus in (*profiles.genera, None)]
    for assay in ASSAYS:
        readings, labels = with_slots(get_specimen_readings(warehouse, assay), "Label")
        # Tissue scores are skewed and range from small grades to sizes in the hundreds.
        value = asinh("Value") if assay is HISTO else col("Value")
        slot = col("Slot") + len(measures)
        feature = array(struct(slot.alias("Slot"), value.alias("Value"))).alias(
            "Features"
        )
        assay_dfs.append(
            readings.select("SampleID", feature, lit(assay.letter).alias("Assay"))
        )
        measures += [(assay.letter, label) for label in labels]
    assays_expr = "concat_ws('', array_intersect(array('M', 'G', 'H'), collect_set(Assay))) AS Assays"
    features_expr = "flatten(collect_list(Features)) AS Features"
    specimens = (
        union_all(assay_dfs)
        .groupBy("SampleID")
        .agg(expr(features_expr), expr(assays_expr))
    )
    return materialize(specimens), measures


def _to_measurement_matrix(assays: np.ndarray, slab: pa.RecordBatch) -> np.ndarray:
    """Densify a batch. Genera absent from a sequenced specimen are 0; missing readings are NaN."""
    values = to_dense(slab, len(assays), absent=np.nan)
    is_genus = assays == "M"
    sequenced = np.ix_(np.isfinite(values[:, is_genus]).any(axis=1), is_genus)
    values[sequenced] = log_relative_abundance(np.nan_to_num(values[sequenced]))
    return values


def _fit_shared_directions(
    gaussian: Gaussian, assays: np.ndarray, factors: int
) -> np.ndarray:
    """Find weights that maximise between-assay covariance relative to within-assay variance."""
    same_assay = assays[:, None] == assays
    # Regularise assays with fewer specimens per measure more, to suppress spurious correlations.
    ridge = MIN_RIDGE + 10 * same_assay.sum(axis=1) / np.maximum(gaussian.rows, 1)
    within = gaussian.correlation * same_assay
    between = gaussian.correlation * ~same_assay
    whitening = np.linalg.inv(np.linalg.cholesky(within + np.diag(ridge)))
    eigenvalues, eigenvectors = np.linalg.eigh(whitening @ between @ whitening.T)
    weights = (whitening.T @ eigenvectors[:, eigenvalues > 1e-9])[:, ::-1][:, :factors]
    loadings = gaussian.correlation @ weights
    signs = np.where(
        loadings.max(axis=0, initial=0) >= -loadings.min(axis=0, initial=0), 1, -1
    )
    weights = weights * signs / np.sqrt((weights * loadings).sum(axis=0))
    return np.pad(weights, [(0, 0), (0, factors - weights.shape[1])])
