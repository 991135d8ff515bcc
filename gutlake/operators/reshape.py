"""Pivot and unpivot helpers for converting between long and wide formats."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    lit,
    map_from_entries,
    try_element_at,
)

from gutlake.functions.literals import text_array
from gutlake.functions.names import quoted


class TooManyLabels(ValueError):
    """Raised when the number of distinct labels exceeds the pivot column limit."""


def collect_pivot_labels(
    df: DataFrame, column: str, limit: float | None = None
) -> list:
    """Collect the sorted, distinct non-null values of a column for use as pivot labels.

    Raises ``TooManyLabels`` above ``limit``, which defaults to ``spark.sql.pivotMaxValues``.
    """
    limit = limit or int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = df.select(column).dropna().distinct()
    if math.isinf(limit):
        return sorted(row[0] for row in labels.collect())
    label_rows = labels.orderBy(column).limit(limit + 1).collect()
    if len(label_rows) > limit:
        raise TooManyLabels(
            f"{column} has more than the {limit} distinct values that can be held"
        )
    return [row[0] for row in label_rows]


def pivot_entries(entries_col: str, label_to_column: Mapping[str, str]) -> list[Column]:
    """Pivot a ``(label, value)`` array into one column per label, named by ``label_to_column``."""
    values_by_label = map_from_entries(entries_col)
    return [
        try_element_at(values_by_label, lit(label)).alias(name)
        for label, name in label_to_column.items()
    ]


def unpivot_entries(label_to_column: Mapping[str, str]) -> Column:
    """Invert :func:`pivot_entries`, returning a ``(label, value)`` array that includes nulls."""
    zipped = arrays_zip(
        text_array(label_to_column), array(*map(quoted, label_to_column.values()))
    )
    return zipped.cast("array<struct<label:string,value:double>>")
