"""Resampling-based inference for treatment effects: a permutation test and a bootstrap interval.

Both statistics are sums over blocks of samples, so resampling a large study is distributed across
tasks and is exactly equivalent to resampling the full dataset. Seeds are derived from the data, so
reruns are reproducible.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, sort_array, xxhash64, zip_with

from gutlake.ecology.distances import (
    BLOCK_SIZE,
    Tile,
    in_blocks,
    per_tile,
    site_samples,
)
from gutlake.operators.arrow import first, apply_per_group, sum_arrays, matrix_to_lists
from gutlake.operators.joins import prepare_for_skew_join
from gutlake.operators.ranking import with_row_number
from gutlake.operators.resampling import (
    block_share,
    generator,
    with_replacement,
    without_replacement,
)
from gutlake.plans.abundance import SITE_GROUP_KEYS
from gutlake.plans.cohorts import PROD, members
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize
from gutlake.trials.treatments import CONTROL


def permanova_treatment(
    spark: SparkSession,
    source: Source,
    permutations: int = 999,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Run PERMANOVA (Anderson 2001) on community composition by treatment, per project and site."""
    samples = site_samples(open_warehouse(spark, source), "TreatmentNumber")
    arms = samples.groupBy(*SITE_GROUP_KEYS, "TreatmentNumber").count()
    designs = arms.groupBy(*SITE_GROUP_KEYS).agg(
        expr("sort_array(collect_list(array(TreatmentNumber, count))) AS Arms"),
        xxhash64(lit(seed), *SITE_GROUP_KEYS).alias("Seed"),
    )
    tile_sums = per_tile(
        samples.join(
            prepare_for_skew_join(designs.filter("size(Arms) > 1")),
            list(SITE_GROUP_KEYS),
        ),
        partial(_sums_of_squares, permutations, block_size),
        "Samples bigint, Groups bigint, Sums array<double>",
        block_size,
    )
    site_sums = sum_arrays(
        tile_sums, [*SITE_GROUP_KEYS, "Samples", "Groups"], "Sums"
    ).selectExpr(
        "*",
        "Sums[0] Overall",
        "Sums[1] Within",
        f"slice(Sums, 3, {permutations}) Shuffled",
    )
    # The total sum of squares is permutation-invariant, so a lower within-group sum is equivalent
    # to a higher pseudo-F.
    extreme_count_sql = "size(filter(Shuffled, sum -> sum <= Within * (1 + 1e-12)))"
    return site_sums.filter("Within > 0").selectExpr(
        *SITE_GROUP_KEYS,
        "Samples",
        "Groups",
        "(Overall - Within) / (Groups - 1) / (Within / (Samples - Groups)) AS PseudoF",
        f"(1 + {extreme_count_sql}) / {permutations + 1} AS PValue",
    )


def bootstrap_diversity_effect(
    spark: SparkSession,
    source: Source,
    resamples: int = 2000,
    min_samples: int = 5,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Estimate each treatment's effect on reported diversity, with a 95% percentile interval."""
    warehouse = open_warehouse(spark, source)
    site_keys = ["ProjectID", "SampleLocation"]
    arm_keys = ["ProjectID", "SampleLocation", "TreatmentNumber"]
    diversity_columns = ("SampleID", "AnimalID", "SampleLocation", "AlphaShannon")
    samples = (
        warehouse.table("microbiome", *diversity_columns, finite=True)
        .dropna()
        .join(members(warehouse, PROD, "AnimalID", "TreatmentNumber"), "AnimalID")
        .filter(f"TreatmentNumber >= {CONTROL}")
    )
    blocks = (
        in_blocks(with_row_number(samples, arm_keys, ["SampleID"]), block_size)
        .filter(f"Total >= {min_samples}")
        .withColumn("Seed", xxhash64(lit(seed), *arm_keys))
    )
    kernel = partial(_resampled_means, resamples, block_size)
    partial_means = apply_per_group(
        blocks, [*arm_keys, "Total", "Block"], kernel, "Means array<double>"
    )
    arm_means = materialize(sum_arrays(partial_means, [*arm_keys, "Total"], "Means"))
    controls = arm_means.filter(f"TreatmentNumber = {CONTROL}").selectExpr(
        *site_keys, "Total AS Controls", "Means AS ControlMeans"
    )
    tail_size = int(0.025 * resamples)
    return (
        arm_means.filter(f"TreatmentNumber > {CONTROL}")
        .join(controls.hint("merge"), site_keys)
        .withColumn(
            "Effects",
            zip_with(
                "Means", "ControlMeans", lambda treated, control: treated - control
            ),
        )
        .withColumn("Resampled", sort_array(F.slice("Effects", 2, resamples)))
        .selectExpr(
            *arm_keys,
            "Total AS Treated",
            "Controls",
            "Effects[0] AS Effect",
            f"Resampled[{tail_size}] AS LowerBound",
            f"Resampled[{resamples - 1 - tail_size}] AS UpperBound",
        )
    )


def _sums_of_squares(permutations: int, block_size: int, tile: Tile) -> dict:
    """Compute a tile's partial sums of squares: total, within-arm and permuted within-arm."""
    treatments, arm_sizes = np.array(first(tile.samples, "Arms")).T
    seed = first(tile.samples, "Seed")
    total = first(tile.samples, "Total")

    def build_label_matrix(sample_slice: slice) -> np.ndarray:
        samples = tile.samples[sample_slice]
        block = first(samples, "Block")
        arm_totals = np.tile(arm_sizes, (permutations, 1))
        counts = block_share(
            arm_totals, without_replacement, seed, block, block_size, total
        )
        labels = np.repeat(
            np.tile(np.arange(len(arm_sizes)), permutations), counts.ravel()
        )
        shuffled = generator(seed, block, block).permuted(
            labels.reshape(permutations, -1), axis=1
        )
        return np.vstack(
            [np.searchsorted(treatments, samples["TreatmentNumber"]), shuffled]
        )

    squared_distances = tile.distances() ** 2 / (2 if tile.on_diagonal else 1)
    row_labels = build_label_matrix(tile.rows)
    col_labels = row_labels if tile.on_diagonal else build_label_matrix(tile.columns)
    ss_within = sum(
        (
            (row_labels == arm).astype(float) @ squared_distances * (col_labels == arm)
        ).sum(axis=1)
        / size
        for arm, size in enumerate(arm_sizes)
    )
    sums = np.concatenate([[squared_distances.sum() / total], ss_within])
    return {
        "Samples": [total],
        "Groups": [len(arm_sizes)],
        "Sums": matrix_to_lists(sums[None]),
    }


def _resampled_means(resamples: int, block_size: int, samples: pa.Table) -> dict:
    """Compute a block's contribution to its arm's observed mean and to each bootstrap mean."""
    values = samples.sort_by("Position")["AlphaShannon"].to_numpy()
    seed, block, total = (first(samples, name) for name in ("Seed", "Block", "Total"))
    draw_counts = block_share(
        np.full(resamples, total), with_replacement, seed, block, block_size, total
    )
    draws = generator(seed, block, block).choice(values, draw_counts.sum())
    sums = np.bincount(
        np.repeat(np.arange(resamples), draw_counts), draws, minlength=resamples
    )
    return {
        "Means": matrix_to_lists(np.concatenate([[values.sum()], sums])[None] / total)
    }
