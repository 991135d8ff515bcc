"""Distributed operations on sparse feature rows, the only data access the models need.

Each row has a ``Features`` column, an array of ``(Slot, Value)``. Fitting sums a few vectors over
the rows, and applying a model adds columns; the rows are never collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_list, struct

from gutlake.operators.arrow import to_schema_string, flatten, offsets_to_row_indices
from gutlake.operators.joins import BROADCAST_BYTES, BYTES_PER_FIELD

CELLS_PER_CHUNK = 1 << 19
BYTES_PER_REDUCER = 256 << 20


def with_slots(df: DataFrame, label: str) -> tuple[DataFrame, list[str]]:
    """Return the labeled rows with a 0-based label index ``Slot``, and the sorted labels."""
    labels = df.select(label).dropna().distinct().toArrow().sort_by(label)
    indices = pa.array(np.arange(len(labels), dtype=np.int32))
    slot_lookup = df.sparkSession.createDataFrame(labels.append_column("Slot", indices))
    if labels.nbytes + 2 * BYTES_PER_FIELD * len(labels) <= BROADCAST_BYTES:
        slot_lookup = broadcast(slot_lookup)
    return df.join(slot_lookup, label), labels[label].to_pylist()


def collect_features(*extra_cols: str) -> Column:
    """Collect ``Slot``, ``Value`` and ``extra_cols`` (one row per slot) into ``Features``."""
    return collect_list(struct("Slot", "Value", *extra_cols)).alias("Features")


def to_dense(
    batch: pa.RecordBatch, width: int, absent: float = 0.0, field: str = "Value"
) -> np.ndarray:
    """Convert a batch's sparse features to a dense matrix. Null values become NaN."""
    offsets, features = flatten(batch["Features"])
    matrix = np.full((batch.num_rows, width), absent)
    values = features.field(field).to_numpy(zero_copy_only=False)
    matrix[offsets_to_row_indices(offsets), features.field("Slot").to_numpy()] = values
    return matrix


def iter_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks small enough to densify with ``width`` features."""
    rows_per_chunk = 1 + CELLS_PER_CHUNK // (width + 1)
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_chunk):
            yield batch.slice(start, rows_per_chunk)


def sum_statistics(
    df: DataFrame,
    compute_stats: Callable[[pa.RecordBatch], Sequence],
    *shapes: tuple[int, ...],
    width: int = 0,
) -> list[np.ndarray]:
    """Sum per-chunk statistics of the given shapes over a materialized DataFrame.

    Each task computes a partial sum. With many partitions, these are merged by tree aggregation.
    """
    sizes = [math.prod(shape) for shape in shapes]

    def sum_and_serialize(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"Sum": [sum(arrays, np.zeros(sum(sizes))).tobytes()]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_and_serialize(
            np.concatenate(compute_stats(chunk), axis=None)
            for chunk in iter_chunks(batches, width)
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_and_serialize(
            np.frombuffer(part.as_py()) for batch in batches for part in batch["Sum"]
        )

    partials, num_partitions = (
        df.mapInArrow(sum_partition, "Sum binary"),
        df.rdd.getNumPartitions(),
    )
    fan_in = int(np.clip(BYTES_PER_REDUCER // (8 * sum(sizes) + 1), 2, 256))
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        partials = partials.repartition(num_partitions).mapInArrow(
            merge_partials, "Sum binary"
        )
    total = sum(
        (np.frombuffer(row.Sum) for row in partials.collect()), np.zeros(sum(sizes))
    )
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(total, np.cumsum(sizes)), shapes)
    ]


def apply_model(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    model: Callable[[pa.RecordBatch], dict],
    columns: str,
    width: int = 0,
) -> DataFrame:
    """Apply ``model`` to each chunk, returning ``passthrough_cols`` and its output ``columns``."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, width):
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough_cols} | model(chunk)
            )

    return df.mapInArrow(
        transform_partition, f"{to_schema_string(df, passthrough_cols)}, {columns}"
    )
