"""Average linkage for groups whose distance matrix is too large for one task.

Each pass merges all reciprocal nearest-neighbour pairs (Sumengen et al. 2021). A chain has only one
such pair, so each pass also sends the clusters with the smallest nearest-neighbour distances to a
single task, which merges them as long as no other cluster can be closer.

The matrix is stored as a table of strips: row segments holding the distances from one cluster to
one block of clusters. Merging averages the rows, transposes the matrix and averages the rows again,
with one tile per task.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from gutlake.ecology.distances import Tile, per_tile
from gutlake.operators.arrow import (
    to_schema_string,
    first,
    flatten,
    apply_per_group,
    matrix_to_lists,
    lists_to_matrix,
    with_group_keys,
)
from gutlake.operators.joins import broadcast_if_small
from gutlake.operators.ranking import with_row_number, with_running_totals
from gutlake.plans.abundance import SITE_GROUP_KEYS
from gutlake.storage import materialize, materialize_as_parquet

CLUSTER_COLUMNS = (
    *SITE_GROUP_KEYS,
    "Position",
    "Total",
    "SampleID",
    "ClusterSize",
    "Height",
)

# ``Start`` is the position of the strip's first column; ``Nearest`` is the position of its minimum.
STRIPS_SCHEMA = "Position bigint, Start bigint, Distances array<double>, Nearest bigint, Least double"
CLOSE_MERGES_SCHEMA = (
    "SampleA string, SampleB string, Height double, ClusterSize bigint, Position bigint, "
    "Target bigint"
)

# Splits a distance tile into strips, given its row and column positions.
TileSplitter = Callable[[np.ndarray, np.ndarray, np.ndarray], dict]


@dataclass(frozen=True)
class Forest:
    """Clustering state: clusters numbered within each group and their mean pairwise distances."""

    clusters: DataFrame
    strips: DataFrame
    block_size: int

    @classmethod
    def of_samples(cls, samples: DataFrame, block_size: int) -> "Forest":
        def split_tile(tile: Tile) -> dict:
            positions = tile.samples["Position"].to_numpy()
            return _tile_to_symmetric_strips(
                tile.distances(), positions[tile.rows], positions[tile.columns]
            )

        strips = materialize(per_tile(samples, split_tile, STRIPS_SCHEMA, block_size))
        return cls(materialize(samples.select(*CLUSTER_COLUMNS)), strips, block_size)

    def merge_nearest(self, clusters_per_task: int) -> tuple["Forest", DataFrame]:
        """Run one merge pass and return the updated forest and the merges performed."""
        neighbours = materialize(self._choices(clusters_per_task))
        close_merges = materialize(
            self._merge_close(neighbours.filter("Least < Limit"))
        )
        assignments = materialize_as_parquet(
            self._moves(neighbours.filter("Least >= Limit"), close_merges), "moves"
        )
        merged = assignments.groupBy(*SITE_GROUP_KEYS, "Target").agg(
            expr("min(SampleID) AS SampleID"),
            expr("max(if(Paired, SampleID, NULL)) AS SampleB"),
            expr("max(greatest(Height, Least)) AS Height"),
            expr("sum(ClusterSize) AS ClusterSize"),
        )
        clusters = materialize(with_row_number(merged, SITE_GROUP_KEYS, ["Target"]))
        targets = clusters.selectExpr(
            *SITE_GROUP_KEYS, "Target", "Position Row", "ClusterSize NewSize"
        )
        weights = broadcast_if_small(
            assignments.join(targets, [*SITE_GROUP_KEYS, "Target"]).selectExpr(
                *SITE_GROUP_KEYS,
                "Position",
                "Row",
                f"Row - (Row - 1) % {self.block_size} AS RowStart",
                "ClusterSize / NewSize AS Weight",
            )
        )
        cluster_keys = [*SITE_GROUP_KEYS, "Position"]
        transposed_strips = _average_rows(
            self.strips.join(weights, cluster_keys), _tile_to_transposed_strips
        )
        upper_tiles = transposed_strips.join(weights, cluster_keys).filter(
            "RowStart <= Start"
        )
        strips = materialize(_average_rows(upper_tiles, _tile_to_symmetric_strips))
        merges = clusters.filter("SampleID < SampleB").selectExpr(
            *SITE_GROUP_KEYS, "SampleID AS SampleA", "SampleB", "Height", "ClusterSize"
        )
        merges = merges.unionByName(close_merges.select(*merges.columns))
        return (
            Forest(clusters.select(*CLUSTER_COLUMNS), strips, self.block_size),
            merges,
        )

    def _choices(self, clusters_per_task: int) -> DataFrame:
        """Find each cluster's nearest neighbour and a per-group distance threshold, ``Limit``.

        At most ``clusters_per_task`` clusters in a group have a neighbour closer than ``Limit``.
        """
        neighbours = self.strips.groupBy(*SITE_GROUP_KEYS, "Position").agg(
            expr("min(Least) AS Least"),
            expr("min_by(Nearest, struct(Least, Position ^ Nearest)) AS Nearest"),
        )
        ranked = with_running_totals(
            neighbours, SITE_GROUP_KEYS, ["Least", "Position"], lit(1)
        )
        cutoff_rows = ranked.filter(col("Before") == clusters_per_task)
        thresholds = cutoff_rows.selectExpr(*SITE_GROUP_KEYS, "Least AS Limit")
        return (
            ranked.drop("Total")
            .join(thresholds, list(SITE_GROUP_KEYS), "left")
            .fillna({"Limit": 0.0})
        )

    def _merge_close(self, neighbours: DataFrame) -> DataFrame:
        """Compute the merges below ``Limit``, which can only involve clusters in ``neighbours``."""
        cluster_keys = [*SITE_GROUP_KEYS, "Position"]
        offset_expr = f"(Position - 1) % {self.block_size}"
        column_offsets = neighbours.groupBy(
            *SITE_GROUP_KEYS, expr(f"Position - {offset_expr} AS Start")
        ).agg(expr(f"sort_array(collect_list(int({offset_expr}))) AS Places"))
        strips = (
            self.strips.join(
                broadcast_if_small(neighbours.select(*cluster_keys)), cluster_keys
            )
            .join(column_offsets, [*SITE_GROUP_KEYS, "Start"])
            .selectExpr(
                *cluster_keys,
                "Start",
                "transform(Places, at -> Distances[at]) AS Distances",
            )
        )
        candidates = materialize(self.clusters.join(neighbours, cluster_keys))
        cogrouped = candidates.groupBy(*SITE_GROUP_KEYS).cogroup(
            strips.toDF(*strips.columns).groupBy(*SITE_GROUP_KEYS)
        )
        return cogrouped.applyInArrow(
            _merge_close_clusters,
            f"{to_schema_string(candidates, SITE_GROUP_KEYS)}, {CLOSE_MERGES_SCHEMA}",
        )

    def _moves(self, neighbours: DataFrame, close_merges: DataFrame) -> DataFrame:
        """Assign each cluster a merge ``Target``: its own position or a lower one."""
        pairs = neighbours.selectExpr(
            *SITE_GROUP_KEYS,
            "greatest(Position, Nearest) AS Position",
            "least(Position, Nearest) AS Target",
            "Least",
        )
        reciprocal_pairs = (
            pairs.groupBy(*pairs.columns).count().filter("count = 2").drop("count")
        )
        assignments = reciprocal_pairs.withColumn("Paired", lit(True)).unionByName(
            close_merges.selectExpr(
                *SITE_GROUP_KEYS, "Position", "Target", "Height Least", "false Paired"
            )
        )
        joined = self.clusters.join(assignments, [*SITE_GROUP_KEYS, "Position"], "left")
        return joined.withColumn("Target", coalesce("Target", "Position"))


def compute_linkage(clusters: pa.Table, distances: np.ndarray) -> dict:
    """Compute all average-linkage merges using the nearest-neighbour chain algorithm.

    ``clusters`` must be sorted by ID. ``distances`` is overwritten in place.
    """
    sizes, heights = (
        clusters[name].to_numpy().copy() for name in ("ClusterSize", "Height")
    )
    np.fill_diagonal(distances, np.inf)
    chain, merges = [], []
    while len(merges) < len(sizes) - 1:
        chain = chain or [0]
        tail_distances = distances[chain[-1]]
        nearest = int(tail_distances.argmin())
        if len(chain) == 1 or tail_distances[nearest] < tail_distances[chain[-2]]:
            chain.append(nearest)
            continue
        target, source = sorted((chain.pop(), chain.pop()))
        size = sizes[target] + sizes[source]
        # Keep heights monotonic: floating-point error must not put a merge below its children.
        heights[target] = max(
            distances[target, source], heights[target], heights[source]
        )
        mean = (
            sizes[target] * distances[target] + sizes[source] * distances[source]
        ) / size
        distances[target], distances[:, target], sizes[target] = mean, mean, size
        distances[source] = distances[:, source] = np.inf
        merges.append((heights[target], size, target, source))
    height, size, target, source = map(np.array, zip(*sorted(merges)))
    return {
        "Step": np.arange(1, len(merges) + 1, dtype=np.int32),
        "SampleA": clusters["SampleID"].take(target),
        "SampleB": clusters["SampleID"].take(source),
        "Height": height,
        "ClusterSize": size,
    }


def _merge_close_clusters(clusters: pa.Table, strips: pa.Table) -> pa.Table:
    clusters = clusters.sort_by("Position")
    strips = strips.sort_by([("Position", "ascending"), ("Start", "ascending")])
    distances = flatten(strips["Distances"])[1].to_numpy().reshape(len(clusters), -1)
    merges = pa.table(compute_linkage(clusters, distances.copy())).drop_columns("Step")
    merges = merges.filter(pc.field("Height") < first(clusters, "Limit"))
    target_indices, source_indices = (
        pc.index_in(merges[f"Sample{side}"], clusters["SampleID"]) for side in "AB"
    )
    parents = np.arange(len(clusters))
    parents[source_indices] = target_indices
    while (parents != parents[parents]).any():
        parents = parents[parents]
    positions = clusters["Position"].to_numpy()
    assignments = {
        "Position": positions[source_indices],
        "Target": positions[parents[source_indices]],
    }
    return with_group_keys(
        clusters,
        SITE_GROUP_KEYS,
        **dict(zip(merges.column_names, merges)),
        **assignments,
    )


def assemble_distance_matrix(strips: pa.Table, clusters: int) -> np.ndarray:
    """Assemble the full distance matrix for a group that now fits in one task."""
    matrix = np.empty((clusters, clusters))
    offsets, distances = flatten(strips["Distances"])
    rows, starts = (strips[name].to_numpy() - 1 for name in ("Position", "Start"))
    for row, start, strip in zip(
        rows, starts, np.split(distances.to_numpy(), offsets[1:])
    ):
        matrix[row, start : start + len(strip)] = strip
    return matrix


def _average_rows(weighted_strips: DataFrame, split_tile: TileSplitter) -> DataFrame:
    def average_tile(strips: pa.Table) -> dict:
        strips = strips.sort_by("Row")
        rows, start_indices = np.unique(strips["Row"].to_numpy(), return_index=True)
        weighted_distances = (
            lists_to_matrix(strips["Distances"]) * strips["Weight"].to_numpy()[:, None]
        )
        columns = first(strips, "ColumnStart") + np.arange(weighted_distances.shape[1])
        return split_tile(
            np.add.reduceat(weighted_distances, start_indices), rows, columns
        )

    tile_keys = ["RowStart", "ColumnStart"]
    strips = weighted_strips.withColumnRenamed("Start", "ColumnStart")
    return apply_per_group(
        strips, [*SITE_GROUP_KEYS, *tile_keys], average_tile, STRIPS_SCHEMA
    ).drop(*tile_keys)


def _tile_to_strips(tile: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> dict:
    """Split a tile into one strip per row.

    Nearest-neighbour ties are broken by the smallest XOR of the two positions. This lets duplicate
    samples form reciprocal pairs instead of all selecting the first duplicate.
    """
    min_distances = tile.min(axis=1)
    tie_breakers = np.where(
        tile == min_distances[:, None], rows[:, None] ^ columns, np.iinfo(np.int64).max
    )
    return {
        "Position": pa.array(rows),
        "Start": pa.repeat(columns[0], len(rows)),
        "Distances": matrix_to_lists(tile),
        "Nearest": pa.array(columns[tie_breakers.argmin(axis=1)]),
        "Least": pa.array(min_distances),
    }


def _tile_to_transposed_strips(
    tile: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> dict:
    return _tile_to_strips(tile.T, columns, rows)


def _tile_to_symmetric_strips(
    tile: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> dict:
    """Return the strips of a tile and its transpose, so the matrix is exactly symmetric."""
    if rows[0] == columns[0]:
        tile = np.minimum(tile, tile.T)
        np.fill_diagonal(tile, np.inf)
        return _tile_to_strips(tile, rows, columns)
    upper = _tile_to_strips(tile, rows, columns)
    lower = _tile_to_transposed_strips(tile, rows, columns)
    return {name: pa.concat_arrays([upper[name], lower[name]]) for name in upper}
