"""Join helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gutlake.functions.names import quoted
from gutlake.session import default_partition_count
from gutlake.storage import materialize

HOT_KEY_ROWS = 10_000
# No key outside the 256 most frequent can account for more than 1/256 of the rows.
MAX_HOT_KEYS = 256
BROADCAST_BYTES = 32 << 20
# Hash table overhead per field, excluding string and binary contents.
BYTES_PER_FIELD = 24


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Make an aggregated DataFrame eligible for AQE skew join optimization.

    Spark splits a skewed join only if both sides come directly from a shuffle, and an aggregate
    already partitioned by the join key is not reshuffled. Coalescing to a higher partition count
    moves no data, but discards the known output partitioning.
    """
    return aggregated.coalesce(1 << 20)


def with_group_totals(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Add per-group aggregates to each row, dropping rows with null keys.

    Uses a join because a window would process each entire group in a single task.
    """
    return df.join(prepare_for_skew_join(df.groupBy(*keys).agg(*aggs)), list(keys))


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Perform a null-safe inner or left join, salting the hot keys of ``df``.

    If ``other`` is small, it is broadcast. Otherwise hot-key rows are salted by a hash of their
    content and partition ID, which distributes exact duplicates too and is deterministic on task
    retry. Only the rows of ``other`` that match a hot key are replicated for every salt.
    """
    other = materialize(other)
    join_key = struct(*keys)
    left = df.withColumn("_key", join_key)
    right = other.withColumn("_key", join_key).drop(*keys)
    if fits_broadcast(other):
        return left.join(broadcast(right), "_key", how).drop("_key")
    key_counts = left.groupBy(xxhash64("_key").alias("digest")).count()
    hot_keys = key_counts.filter(col("count") > (hot_key_rows or HOT_KEY_ROWS))
    hot_digests = [
        row.digest
        for row in hot_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
    num_salts = when(
        xxhash64("_key").isin(hot_digests), default_partition_count(df.sparkSession)
    ).otherwise(1)
    left = left.withColumn(
        "_salt", pmod(F.hash(*df.columns, spark_partition_id()), num_salts)
    )
    right = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return left.join(right.hint("merge"), ["_key", "_salt"], how).drop("_key", "_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast; always false if it has nested columns."""
    if any(dtype.startswith(("array", "map", "struct")) for _, dtype in df.dtypes):
        return False
    varlen_cols = (
        quoted(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    fixed_bytes = lit(BYTES_PER_FIELD * len(df.columns))
    row_bytes = sum(
        (zeroifnull(octet_length(column)) for column in varlen_cols), fixed_bytes
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input and add a broadcast hint if its measured size is small enough.

    Spark can't estimate sizes after filters and joins, and would shuffle the other side first.
    """
    materialized = materialize(df)
    return broadcast(materialized) if fits_broadcast(materialized) else materialized
