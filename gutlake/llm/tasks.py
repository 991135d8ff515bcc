"""Helpers for running kernels over a task's rows in size-bounded blocks."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from gutlake.functions.names import quoted

BLOCK_BYTES = 1 << 20
BYTES_PER_ROW = 256


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into batches that exceed ``size`` bytes by at most one row."""
    buffered, remaining_bytes = [], size
    for batch in batches:
        release_memory()
        cumulative_bytes = np.cumsum(_estimate_row_bytes(batch))
        start = 0
        while start < len(batch):
            consumed_bytes = cumulative_bytes[start - 1] if start else 0
            stop = min(
                np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes) + 1,
                len(batch),
            )
            buffered.append(batch[start:stop])
            start = stop
            remaining_bytes = remaining_bytes - (
                cumulative_bytes[stop - 1] - consumed_bytes
            )
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], size
    if buffered:
        yield pa.concat_batches(buffered)
    batch = buffered = None
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS so that a worker doesn't stay at its peak memory usage.

    Arrow has its own allocator; NumPy and the tokenizers use the C library's.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def ensure_deterministic_order(df: DataFrame, key: str) -> DataFrame:
    """Make the row order within each partition deterministic across task retries.

    File scans have a stable order, but shuffle output depends on arrival order. Partitions are
    sorted by ``key``, which must be unique, only if the plan contains a shuffle.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    return df.sortWithinPartitions(key) if re.search(r"\bExchange\b", plan) else df


def map_blocks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each block. It must return a dict of arrays matching ``schema``."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, size):
            yield pa.record_batch(kernel(block))

    return df.mapInArrow(apply_kernel, schema)


def with_columns(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    inputs: Sequence[str] = ("text",),
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``kernel``, replacing any with the same name.

    Only the ``inputs`` columns are sent to Python.
    """

    def apply_kernel(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in rebatch_by_bytes(
            map(pa.RecordBatch.from_struct_array, struct_arrays), size
        ):
            yield pa.record_batch(kernel(block)).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for every filter on its result.
    kernel_udf = arrow_udf(apply_kernel, f"struct<{schema}>").asNondeterministic()
    result_col = unused_column_name(df)
    computed = df.withColumn(result_col, kernel_udf(struct(*map(quoted, inputs))))
    output_names = computed.schema[result_col].dataType.names
    return computed.drop(*output_names).select("*", f"{result_col}.*").drop(result_col)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that can't collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter for ``factory(*args)``, built once per Python worker and reused across tasks.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
            release_memory()
        return cache["built"]

    return get_or_create


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), BYTES_PER_ROW, dtype=np.int64)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes
