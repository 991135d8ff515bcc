"""Principal component analysis and k-means community typing of genus profiles."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, log, pmod, xxhash64

from gutlake.functions.literals import double_array
from gutlake.models.low_rank import compute_moments, fit_principal_axes
from gutlake.models.profiles import GenusProfiles, hellinger_transform
from gutlake.operators.arrow import matrix_to_lists
from gutlake.operators.features import apply_model, to_dense, sum_statistics
from gutlake.operators.krylov import NotConverged
from gutlake.operators.resampling import generator
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize

SEEDING_PASSES, DRAWS_PER_PASS = 3, 128
NUM_INITS = 32
MAX_ITERATIONS = 300
# Clustering stops when an iteration would reassign at most this fraction of the samples.
CONVERGENCE_TOLERANCE = 0.01


def genus_principal_components(
    spark: SparkSession, source: Source, components: int = 3
) -> DataFrame:
    """Return each sample's scores on the leading principal components of the genus profiles."""
    profiles = GenusProfiles.of(open_warehouse(spark, source))
    df = materialize(profiles.rows)
    width = profiles.width
    counts, mean, _ = compute_moments(df, partial(_to_hellinger_points, width), width)

    def centre_points(slab: pa.RecordBatch) -> np.ndarray:
        return _to_hellinger_points(width, slab) - mean

    eigenvalues, axes = fit_principal_axes(df, centre_points, width, components)
    padding = 0, components - len(eigenvalues)
    variances = np.pad(eigenvalues / max(counts[0] - 1, 1), padding)
    axes = np.pad(axes, [(0, 0), padding])
    # Axis signs are arbitrary; make the largest-magnitude loading positive for reproducibility.
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(components)])

    def project(slab: pa.RecordBatch) -> dict:
        return {"Scores": matrix_to_lists(centre_points(slab) @ axes)}

    scores = apply_model(df, ["SampleID"], project, "Scores array<double>", width)
    return scores.selectExpr("SampleID", "posexplode(Scores) AS (Slot, Score)").select(
        "SampleID",
        expr("Slot + 1 AS Component"),
        double_array(variances)[col("Slot")].alias("Variance"),
        "Score",
    )


def community_types(
    spark: SparkSession, source: Source, types: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster the genus profiles with k-means. ``Distance`` is measured to the cluster mean.

    Multiple initialisations are fitted on a weighted coreset and then refined together on the full
    dataset, so they all share the same passes over the data.
    """
    profiles = GenusProfiles.of(open_warehouse(spark, source))
    df = materialize(profiles.rows)
    width = profiles.width
    points, weights = _build_coreset(df, width, seed)
    if not len(points):
        return spark.createDataFrame(
            [], "SampleID string, CommunityType int, Distance double"
        )
    initial_centres = [
        _fit_weighted_kmeans(points, weights, types, generator(seed, i))
        for i in range(NUM_INITS)
    ]
    centres, means = _run_lloyd(df, np.array(initial_centres))

    def assign_clusters(slab: pa.RecordBatch) -> dict:
        points = _to_hellinger_points(width, slab)
        assignments = _find_nearest_centres(points, centres)
        distances = np.linalg.norm(points - means[assignments], axis=1)
        return {"CommunityType": assignments.astype(np.int32), "Distance": distances}

    return apply_model(
        df, ["SampleID"], assign_clusters, "CommunityType int, Distance double", width
    )


def _to_hellinger_points(width: int, slab: pa.RecordBatch) -> np.ndarray:
    return hellinger_transform(to_dense(slab, width))


def _build_coreset(
    df: DataFrame, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and sizes of many small clusters seeded by k-means|| (Bahmani et al. 2012).

    Each pass samples from the full dataset, weighted by squared distance to the nearest seed.
    """
    seeds = np.zeros((1, width))
    for iteration in range(SEEDING_PASSES):
        distances = apply_model(
            df,
            df.columns,
            partial(_squared_distance_to_seeds, seeds),
            "Gap double",
            width,
        )
        uniform = (
            pmod(xxhash64(lit(seed), lit(iteration), "SampleID"), 2**52) + 0.5
        ) / 2**52
        candidates = distances.filter("Gap > 1e-12").orderBy(-log(uniform) / col("Gap"))
        seeds = np.vstack(
            [
                seeds,
                _to_hellinger_points(width, candidates.limit(DRAWS_PER_PASS).toArrow()),
            ]
        )
    compute_stats = partial(_compute_cluster_stats, seeds[None], seeds[None])
    counts, sums, _ = sum_statistics(
        df, compute_stats, (len(seeds),), seeds.shape, (), width=width
    )
    return _update_centres(counts, sums, seeds)[counts > 0], counts[counts > 0]


def _squared_distance_to_seeds(seeds: np.ndarray, slab: pa.RecordBatch) -> dict:
    dot_products = _to_hellinger_points(seeds.shape[1], slab) @ seeds.T
    return {"Gap": (1 + (seeds**2).sum(axis=1) - 2 * dot_products).min(axis=1)}


def _run_lloyd(df: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until the best run converges; return its centres and cluster means."""
    num_inits, types, width = centres.shape
    earlier = centres
    shapes = ((num_inits, types), centres.shape, (num_inits,))
    for iteration in range(MAX_ITERATIONS):
        counts, sums, num_reassigned = sum_statistics(
            df, partial(_compute_cluster_stats, earlier, centres), *shapes, width=width
        )
        means = _update_centres(counts, sums, centres)
        best_init = (means * sums).sum(axis=(1, 2)).argmax()
        if (
            iteration
            and num_reassigned[best_init]
            <= CONVERGENCE_TOLERANCE * counts[best_init].sum()
        ):
            return earlier[best_init], centres[best_init]
        earlier, centres = centres, means
    raise NotConverged(f"the community types did not settle in {MAX_ITERATIONS} passes")


def _compute_cluster_stats(
    earlier: np.ndarray, centres: np.ndarray, slab: pa.RecordBatch
) -> tuple:
    points = _to_hellinger_points(centres.shape[-1], slab)
    assignments = _find_nearest_centres(points, centres)
    membership = np.eye(centres.shape[1])[assignments].reshape(len(points), -1)
    num_reassigned = (assignments != _find_nearest_centres(points, earlier)).sum(axis=0)
    return membership.sum(axis=0), membership.T @ points, num_reassigned


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's nearest centre index, for one set of centres or each set in a stack."""
    relative_distances = (centres**2).sum(axis=-1) - 2 * np.tensordot(
        points, centres, axes=(1, -1)
    )
    return relative_distances.round(12).argmin(axis=-1)


def _update_centres(
    counts: np.ndarray, sums: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the mean of each cluster. An empty cluster keeps its current centre."""
    return np.divide(
        sums, counts[..., None], out=centres.copy(), where=counts[..., None] > 0
    )


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, types: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster weighted points with k-means++ initialisation (Arthur and Vassilvitskii 2007)."""
    sq_distances = np.full(len(points), 2.0)
    seed_indices = []
    for _ in range(types):
        seed_indices.append(
            rng.choice(len(points), p=weights * sq_distances / (weights @ sq_distances))
        )
        sq_distances = np.clip(
            ((points - points[seed_indices[-1]]) ** 2).sum(axis=1), 1e-300, sq_distances
        )
    centres, objective = points[seed_indices], 0.0
    while True:
        membership = (
            np.eye(types)[_find_nearest_centres(points, centres)] * weights[:, None]
        )
        sums = membership.T @ points
        centres = _update_centres(membership.sum(axis=0), sums, centres)
        previous_objective = objective
        objective = (centres * sums).sum()
        if objective <= previous_objective:
            return centres
