"""Average-linkage hierarchical clustering of samples per project and gut site.

Under average linkage, reciprocal nearest neighbours can be merged at any time without changing the
dendrogram. Groups that fit in one task use the nearest-neighbour chain algorithm to find these
pairs. Larger groups are first reduced by distributed merging in :mod:`gutlake.ecology.linkage`.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gutlake.ecology.distances import BLOCK_SIZE, SAMPLES_PER_TASK, Tile, site_samples
from gutlake.ecology.linkage import Forest, assemble_distance_matrix, compute_linkage
from gutlake.operators.arrow import to_schema_string, apply_per_group, with_group_keys
from gutlake.operators.ranking import with_row_number
from gutlake.operators.sets import union_all
from gutlake.plans.abundance import SITE_GROUP_KEYS
from gutlake.sources.warehouse import Source, open_warehouse

MERGES_SCHEMA = (
    "Step int, SampleA string, SampleB string, Height double, ClusterSize bigint"
)


def sample_dendrogram(
    spark: SparkSession,
    source: Source,
    samples_per_task: int = SAMPLES_PER_TASK,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row per merge in height order, labelling clusters by their smallest sample ID."""
    samples = site_samples(open_warehouse(spark, source)).filter("Total >= 2")
    samples = samples.selectExpr("*", "1L AS ClusterSize", "0D AS Height")
    fits_in_task = col("Total") <= samples_per_task
    merges = apply_per_group(
        samples.filter(fits_in_task), SITE_GROUP_KEYS, _cluster_samples, MERGES_SCHEMA
    )
    large_groups = samples.filter(~fits_in_task)
    if large_groups.isEmpty():
        return merges
    return merges.unionByName(
        _cluster_iteratively(large_groups, samples_per_task, block_size)
    )


def _cluster_samples(samples: pa.Table) -> dict:
    tile = Tile.square(samples)
    return compute_linkage(tile.samples, tile.distances())


def _cluster_iteratively(
    samples: DataFrame, samples_per_task: int, block_size: int
) -> DataFrame:
    forest = Forest.of_samples(samples, block_size)
    merges_per_pass = []
    while not forest.clusters.filter(col("Total") > samples_per_task).isEmpty():
        forest, merges = forest.merge_nearest(samples_per_task)
        merges_per_pass.append(merges)
    cogrouped = forest.clusters.groupBy(*SITE_GROUP_KEYS).cogroup(
        forest.strips.groupBy(*SITE_GROUP_KEYS)
    )
    final_merges = cogrouped.applyInArrow(
        _merge_remaining_clusters,
        f"{to_schema_string(samples, SITE_GROUP_KEYS)}, {MERGES_SCHEMA}",
    )
    merges = union_all([final_merges.drop("Step"), *merges_per_pass])
    ranked_merges = with_row_number(
        merges, SITE_GROUP_KEYS, ["Height", "ClusterSize", "SampleA"]
    )
    return ranked_merges.select(*merges.columns, expr("int(Position) AS Step"))


def _merge_remaining_clusters(clusters: pa.Table, strips: pa.Table) -> pa.Table:
    if clusters.num_rows == 1:
        return pa.table({})
    merges = compute_linkage(
        clusters.sort_by("Position"),
        assemble_distance_matrix(strips, clusters.num_rows),
    )
    return with_group_keys(clusters, SITE_GROUP_KEYS, **merges)
