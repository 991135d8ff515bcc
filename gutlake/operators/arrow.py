"""Helpers for running NumPy on bounded groups and converting between Arrow and NumPy."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gutlake.session import default_partition_count


def apply_per_group(
    df: DataFrame, keys: Sequence[str], kernel: Callable[[pa.Table], dict], columns: str
) -> DataFrame:
    """Apply ``kernel`` to each group across the whole cluster. The caller must bound group sizes.

    The kernel returns the arrays declared in the ``columns`` schema; the group keys are prepended.
    """

    def apply_kernel(group: pa.Table) -> pa.Table:
        return with_group_keys(group, keys, **kernel(group))

    grouped = df.repartition(default_partition_count(df.sparkSession), *keys).groupBy(
        *keys
    )
    return grouped.applyInArrow(
        apply_kernel, f"{to_schema_string(df, keys)}, {columns}"
    )


def sum_arrays(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sum each group's equal-length arrays element-wise, one batch at a time."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + lists_to_matrix(batch[column]).sum(axis=0, keepdims=True)
        yield from with_group_keys(
            batch, keys, **{column: matrix_to_lists(total)}
        ).to_batches()

    grouped = df.select(*keys, column).groupBy(*keys)
    return grouped.applyInArrow(sum_batches, to_schema_string(df, [*keys, column]))


def to_schema_string(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the DDL schema string for the given columns."""
    types = dict(df.dtypes)
    return ", ".join(f"{column} {types[column]}" for column in columns)


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return the 0-based row offsets and flattened values of a list column."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths)]), lists.flatten()


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a flattened list column."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, np.ravel(matrix))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix; the inverse of :func:`matrix_to_lists`."""
    return flatten(lists)[1].to_numpy().reshape(len(lists), -1)


def spread(lists: pa.Array | pa.ChunkedArray, labels: list[str]) -> np.ndarray:
    """Pivot a ``(label, value)`` list column into one array per label, using 0 where absent."""
    offsets, entries = flatten(lists)
    label_indices = pc.index_in(
        entries.field("label"), pa.array(labels, pa.string())
    ).to_numpy()
    columns = np.zeros((len(labels), len(lists)))
    columns[label_indices, offsets_to_row_indices(offsets)] = entries.field(
        "value"
    ).to_numpy()
    return columns


def first(table: pa.Table | pa.RecordBatch, column: str):
    """Return the first value of a column that is constant within a group."""
    return table[column][0].as_py()


def with_group_keys(
    group: pa.Table | pa.RecordBatch, keys: Sequence[str], **columns
) -> pa.Table:
    """Build a table from ``columns`` with the keys of ``group`` prepended to every row."""
    first_row = np.zeros(len(next(iter(columns.values()))), dtype=np.int64)
    return pa.table({key: group[key].take(first_row) for key in keys} | columns)
