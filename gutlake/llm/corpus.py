"""Shared helpers for reading, deduplicating, labelling and ranking documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    max_by,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from gutlake.functions.names import quoted
from gutlake.storage import materialize

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
ROW_BITS = 33


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, key: str, priority: Column) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the highest ``priority`` for each key.

    The other columns break ties. Full rows are shuffled only if there are duplicate keys.
    """
    keyed_df = df.withColumn(key, col(key).cast("long")).filter(col(key).isNotNull())
    if not keyed_df.groupBy(key).count().filter("count > 1").count():
        return keyed_df
    row = struct(*map(quoted, keyed_df.columns))
    top_row = max_by(row, struct(priority, to_json(row)))
    return keyed_df.groupBy(key).agg(top_row.alias("chosen")).select("chosen.*")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose output references documents by ID.

    Rows with a null ID are dropped. Among duplicates, the row with the longest text is kept.
    """
    return deduplicate_by_id(docs, "doc_id", octet_length("text"))


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold; false if ``doc_id`` is null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        1
    )


def with_labels(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_labels: int
) -> DataFrame:
    """Return each row's ``text`` and ``label``, labelling a sample of at most ``max_labels`` IDs.

    Rows outside the sample get a null label. The sample is selected by hashing the ID and is
    broadcast to avoid shuffling the text. Null input labels are ignored, and an ID labelled both
    0 and 1 resolves to 1.
    """
    doc_labels_df = materialize(
        labels_df.select("doc_id", col(quoted(label_col)).cast("int").alias("label"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_key = uniform(col("doc_id"))
    candidates_df = doc_labels_df.filter(
        sample_key * doc_labels_df.count() <= 2 * max_labels + 100
    )
    sample_df = materialize(
        candidates_df.orderBy(sample_key, "doc_id").limit(max_labels)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id", "left")
        .drop("doc_id")
    )


def uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1), stable across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def with_global_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based global ``rank`` using a range-partitioned sort, which scans ``df`` twice.

    Only the per-partition row counts are collected and broadcast.
    """
    sorted_df = df.orderBy(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("rank", monotonically_increasing_id())
    )
    partition_id = shiftright("rank", ROW_BITS)
    partition_sizes = (
        indexed_df.groupBy(partition_id.alias("part")).count().toArrow().sort_by("part")
    )
    partition_ids = partition_sizes["part"].to_numpy()
    counts = partition_sizes["count"].to_numpy()
    offsets = pa.table(
        {
            "part": partition_ids,
            "shift": np.cumsum(counts) - counts - (partition_ids << ROW_BITS),
        }
    )
    offsets = df.sparkSession.createDataFrame(offsets)
    other_cols = [
        indexed_df[quoted(name)] for name in indexed_df.columns if name != "rank"
    ]
    joined_df = indexed_df.join(broadcast(offsets), partition_id == offsets["part"])
    return joined_df.select(
        *other_cols, (indexed_df["rank"] + offsets["shift"]).alias("rank")
    )
