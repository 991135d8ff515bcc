"""Exact row numbers, ranks and medians within groups of any size.

A window sorts each group in a single task, so it is used only for groups measured to be small.
The remaining rows are range-partitioned evenly, regardless of group boundaries. Each partition is
ranked independently and then offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from gutlake.operators.joins import broadcast_if_small
from gutlake.storage import materialize

ROWS_PER_WINDOW = 20_000


def with_running_totals(
    df: DataFrame, group: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add per-group sums of ``weight``: ``Before`` over preceding rows and ``Total`` over all rows.

    ``order`` must be unique within each group. Null is treated as a regular group value.
    """
    materialized = materialize(df)
    if not group:
        return _partitioned_running_totals(materialized, group, order, weight)
    total = F.sum(weight).over(Window.partitionBy(*group))
    window_cols = {"Before": _before(weight, group, order), "Total": total}
    if estimate_max_group_size(materialized, group) <= ROWS_PER_WINDOW:
        return materialized.withColumns(window_cols)
    group_sizes = materialized.groupBy(xxhash64(*group).alias("_digest")).count()
    large_groups = broadcast_if_small(
        group_sizes.filter(col("count") > ROWS_PER_WINDOW).select("_digest")
    )
    is_large = xxhash64(*group) == col("_digest")
    small_group_totals = materialized.join(
        large_groups, is_large, "left_anti"
    ).withColumns(window_cols)
    large_group_totals = _partitioned_running_totals(
        materialized.join(large_groups, is_large, "left_semi"), group, order, weight
    )
    return small_group_totals.unionByName(large_group_totals)


def _partitioned_running_totals(
    df: DataFrame, group: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn("_slice", spark_partition_id())
    ).withColumn("_part", struct("_slice", struct(*group).alias("group")))
    offsets = (
        partitioned.groupBy("_part")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_part",
            _before(col("_weight"), ["_part.group"], ["_part._slice"]).alias("_offset"),
            F.sum("_weight").over(Window.partitionBy("_part.group")).alias("Total"),
        )
    )
    prefix_sum = col("_offset") + _before(weight, ["_part"], order)
    return partitioned.join(offsets, "_part").select(
        *df.columns, prefix_sum.alias("Before"), "Total"
    )


def estimate_max_group_size(df: DataFrame, group: Sequence[str]) -> int:
    """Return an upper bound on the largest group's row count, exact unless hashes collide."""
    return df.groupBy(xxhash64(*group)).count().agg(F.max("count")).first()[0] or 0


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``Position``, the 1-based row number within the group, and ``Total``, the group size."""
    totals = with_running_totals(df, group, order, lit(1))
    return totals.withColumn("Position", col("Before") + 1).drop("Before")


def compute_value_ranks(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Count equal (``Ties``), smaller (``Before``) and total rows per group and non-null value."""
    non_null_df = df.filter(col(value).isNotNull())
    value_counts = non_null_df.groupBy(*group, value).agg(count("*").alias("Ties"))
    return with_running_totals(value_counts, group, [value], col("Ties"))


def median_from_ranks(value: str) -> Column:
    """Aggregate a :func:`compute_value_ranks` group to its median, averaging the middle values."""
    return expr(
        f"avg({value}) FILTER (WHERE Total BETWEEN 2 * Before AND 2 * (Before + Ties))"
    )


def mean_from_ranks(value: str) -> Column:
    """Aggregate a :func:`compute_value_ranks` group to the mean of its original rows."""
    return expr(f"sum({value} * Ties) / sum(Ties)")


def _before(weight: Column, group: Sequence[str], order: Sequence[str]) -> Column:
    running_window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(running_window) - weight
