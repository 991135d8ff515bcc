"""Principal coordinates analysis (PCoA; Gower 1966): a 2D embedding of sample dissimilarities.

Groups that fit in one task are decomposed directly. Larger groups use subspace iteration, where the
distances are computed once and stored as tiles, and each sample stores its own row of the basis
matrix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gutlake.ecology.distances import (
    BLOCK_SIZE,
    SAMPLES_PER_TASK,
    Tile,
    in_blocks,
    per_tile,
    site_samples,
)
from gutlake.operators.arrow import (
    to_schema_string,
    first,
    apply_per_group,
    sum_arrays,
    matrix_to_lists,
    lists_to_matrix,
    with_group_keys,
)
from gutlake.operators.joins import broadcast_if_small, prepare_for_skew_join
from gutlake.operators.resampling import generator
from gutlake.plans.abundance import SITE_GROUP_KEYS
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize, materialize_as_parquet

COORDINATES_SCHEMA = "SampleID string, Axis1 double, Axis2 double, Eigenvalue1 double, Eigenvalue2 double"
# Tiles are keyed by their first row and column positions, and blocks by their first sample position.
TILES_SCHEMA = "FirstRow bigint, FirstColumn bigint, Matrix binary"

# Extra dimensions beyond the two output axes are cheap and speed up convergence.
SUBSPACE_DIM = 32
# Maximum eigenvector residual allowed for any sample on either axis.
TOLERANCE = 1e-7
MAX_ITERATIONS = 500


def principal_coordinates(
    spark: SparkSession,
    source: Source,
    samples_per_task: int = SAMPLES_PER_TASK,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute 2D sample coordinates per production project and site with at least four samples."""
    samples = site_samples(open_warehouse(spark, source)).filter("Total >= 4")
    fits_in_task = col("Total") <= samples_per_task
    coordinates = apply_per_group(
        samples.filter(fits_in_task), SITE_GROUP_KEYS, _decompose, COORDINATES_SCHEMA
    )
    large_groups = samples.filter(~fits_in_task)
    if large_groups.isEmpty():
        return coordinates
    return coordinates.unionByName(
        _run_subspace_iteration(large_groups, block_size).select(*coordinates.columns)
    )


def _decompose(samples: pa.Table) -> dict:
    tile = Tile.square(samples)
    centred = -0.5 * tile.distances() ** 2
    centred -= centred.mean(axis=0)
    centred -= centred.mean(axis=1, keepdims=True)
    return _compute_coordinates(tile.samples, *_leading_eigenpairs(centred))


def _leading_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the two largest eigenvalues and their eigenvectors using a block Krylov method.

    The subspace expands until convergence or until it spans the full space, which happens on the
    first iteration for small groups.
    """
    basis = generator(0).standard_normal((len(matrix), SUBSPACE_DIM))
    while True:
        basis, _ = np.linalg.qr(basis)
        image = matrix @ basis
        eigenvalues, rotation = np.linalg.eigh(basis.T @ image)
        eigenvalues = eigenvalues[:-3:-1]
        rotation = rotation[:, :-3:-1]
        residual = np.abs(image @ rotation - basis @ rotation * eigenvalues).max()
        if basis.shape[1] == len(matrix) or residual <= 1e-12 * eigenvalues[0]:
            return eigenvalues, basis @ rotation
        basis = np.hstack([basis, image[:, -SUBSPACE_DIM:]])


def _compute_coordinates(
    samples: pa.Table, eigenvalues: np.ndarray, unit_vectors: np.ndarray
) -> dict:
    coordinates = unit_vectors[:, :2] * np.sqrt(np.maximum(eigenvalues[:2], 0))
    return {
        "SampleID": samples["SampleID"],
        "Axis1": coordinates[:, 0],
        "Axis2": coordinates[:, 1],
        "Eigenvalue1": np.full(len(coordinates), eigenvalues[0]),
        "Eigenvalue2": np.full(len(coordinates), eigenvalues[1]),
    }


def _run_subspace_iteration(samples: DataFrame, block_size: int) -> DataFrame:
    """Run subspace iteration on all large groups together until every group converges."""
    tiles = materialize(per_tile(samples, _serialize_tile, TILES_SCHEMA, block_size))
    samples = materialize(in_blocks(samples.drop("Otus", "Values"), block_size))
    random_basis_sql = ", ".join(
        f"xxhash64(SampleID, {k}) / 9e18" for k in range(SUBSPACE_DIM)
    )
    # With Image equal to Basis, the first step only centres and normalises the random basis.
    initial = samples.selectExpr("*", f"array({random_basis_sql}) AS Basis").withColumn(
        "Image", col("Basis")
    )
    estimate = _rayleigh_ritz_step(initial, block_size)
    block_keys = [*SITE_GROUP_KEYS, "Block"]
    for _ in range(MAX_ITERATIONS):
        current = samples.join(estimate.select("SampleID", "Basis"), "SampleID")
        bases = apply_per_group(
            current, block_keys, _serialize_basis, "First bigint, Basis binary"
        ).drop("Block")
        images = _multiply_by_basis(tiles, broadcast_if_small(bases))
        estimate = _rayleigh_ritz_step(
            current.join(images, [*SITE_GROUP_KEYS, "Position"]), block_size
        )
        if estimate.filter("NOT Converged").isEmpty():
            return estimate
    raise ArithmeticError(
        f"the principal coordinates didn't converge in {MAX_ITERATIONS} passes"
    )


def _serialize_tile(tile: Tile) -> dict:
    positions = tile.samples["Position"]
    return {
        "FirstRow": positions[tile.rows][:1],
        "FirstColumn": positions[tile.columns][:1],
        "Matrix": [(-0.5 * tile.distances() ** 2).tobytes()],
    }


def _serialize_basis(block: pa.Table) -> dict:
    block = block.sort_by("Position")
    return {
        "First": block["Position"][:1],
        "Basis": [lists_to_matrix(block["Basis"]).tobytes()],
    }


def _multiply_by_basis(tiles: DataFrame, bases: DataFrame) -> DataFrame:
    """Compute ``(-0.5 * distances ** 2) @ basis``, returning one row per sample."""
    for side in "Row", "Column":
        block_keys = [*SITE_GROUP_KEYS, f"First{side}"]
        tiles = tiles.join(bases.toDF(*block_keys, f"{side}Basis"), block_keys)
    schema = f"{to_schema_string(tiles, SITE_GROUP_KEYS)}, Position bigint, Image array<double>"
    elementwise_sum = expr(
        f"array({', '.join(f'sum(Image[{k}])' for k in range(SUBSPACE_DIM))}) AS Image"
    )
    return (
        tiles.mapInArrow(_multiply_tiles, schema)
        .groupBy(*SITE_GROUP_KEYS, "Position")
        .agg(elementwise_sum)
    )


def _multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        row_basis, column_basis = (
            np.frombuffer(first(tile, name)).reshape(-1, SUBSPACE_DIM)
            for name in ("RowBasis", "ColumnBasis")
        )
        matrix = np.frombuffer(first(tile, "Matrix")).reshape(len(row_basis), -1)
        # For a diagonal tile the two dict keys are equal, so it is only counted once.
        row_start = first(tile, "FirstRow")
        column_start = first(tile, "FirstColumn")
        for start, image in {
            row_start: matrix @ column_basis,
            column_start: matrix.T @ row_basis,
        }.items():
            partial_product = {
                "Position": start + np.arange(len(image)),
                "Image": matrix_to_lists(image),
            }
            yield from with_group_keys(
                tile, SITE_GROUP_KEYS, **partial_product
            ).to_batches()


def _rayleigh_ritz_step(samples: DataFrame, block_size: int) -> DataFrame:
    """Run one Rayleigh-Ritz step: sum small cross products per group, then rotate every block."""
    block_keys = [*SITE_GROUP_KEYS, "Block"]
    rows = materialize(samples)
    block_products = apply_per_group(
        rows, block_keys, _compute_cross_products, "Products array<double>"
    )
    group_products = sum_arrays(block_products, SITE_GROUP_KEYS, "Products")
    first_row_products = expr(f"if((Position - 1) % {block_size} = 0, Products, NULL)")
    joined = rows.join(
        prepare_for_skew_join(group_products), list(SITE_GROUP_KEYS)
    ).withColumn("Products", first_row_products)
    schema = f"{COORDINATES_SCHEMA}, Basis array<double>, Converged boolean"
    return materialize_as_parquet(
        apply_per_group(joined, block_keys, _rotate_basis, schema), "coordinates"
    )


def _compute_cross_products(block: pa.Table) -> dict:
    matrices = (
        lists_to_matrix(block["Basis"]),
        lists_to_matrix(block["Image"]),
        np.ones((block.num_rows, 1)),
    )
    stacked = np.hstack(matrices)
    return {"Products": matrix_to_lists((stacked.T @ stacked).reshape(1, -1))}


def _rotate_basis(block: pa.Table) -> dict:
    block = block.sort_by("Position")
    products = np.reshape(first(block, "Products"), (2 * SUBSPACE_DIM + 1, -1))
    means = products[-1] / products[-1, -1]
    centred = products - np.outer(means, products[-1])
    basis_slice = slice(SUBSPACE_DIM)
    image_slice = slice(SUBSPACE_DIM, -1)

    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(
        centred[basis_slice, basis_slice]
    )
    whitening = gram_eigenvectors * np.sqrt(
        _safe_reciprocal(gram_eigenvalues, floor=1e-10 * gram_eigenvalues[-1])
    )
    eigenvalues, rotation = np.linalg.eigh(
        whitening.T @ centred[basis_slice, image_slice] @ whitening
    )
    eigenvalues = eigenvalues[::-1]
    ritz_coeffs = whitening @ rotation[:, ::-1]
    norms = np.sqrt(
        np.maximum(
            np.diag(ritz_coeffs.T @ centred[image_slice, image_slice] @ ritz_coeffs), 0
        )
    )

    scales = _safe_reciprocal(norms, floor=1e-7 * norms.max())
    images = (lists_to_matrix(block["Image"]) - means[image_slice]) @ ritz_coeffs
    residuals = (
        images
        - (lists_to_matrix(block["Basis"]) - means[basis_slice])
        @ ritz_coeffs
        * eigenvalues
    )
    converged = (
        np.abs(residuals * np.sqrt(np.maximum(eigenvalues, 1)))[:, :2].max()
        <= TOLERANCE
    )
    next_basis = images * scales
    return _compute_coordinates(block, eigenvalues, next_basis) | {
        "Basis": matrix_to_lists(next_basis),
        "Converged": np.full(block.num_rows, converged),
    }


def _safe_reciprocal(values: np.ndarray, floor: float) -> np.ndarray:
    """Return 1 / value, or 0 for values at or below ``floor`` (directions the data doesn't span)."""
    return np.divide(1, values, out=np.zeros_like(values), where=values > floor)
