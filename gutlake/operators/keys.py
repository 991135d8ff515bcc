"""Deterministic deduplication by key, independent of input row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gutlake.functions.names import quoted
from gutlake.operators.joins import prepare_for_skew_join


def smallest_row_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row ordered by ``columns`` ascending, nulls first.

    Using an aggregate reduces hot keys before the shuffle and tells the optimizer that the key is
    unique. Otherwise it would estimate a join with the result to be as large as a cross join.
    """
    value_cols = [quoted(column) for column in columns if column != key]
    if not value_cols:
        return prepare_for_skew_join(df.select(key).distinct())
    deduplicated = df.groupBy(key).agg(
        expr(f"min(struct({', '.join(value_cols)})) AS chosen")
    )
    return prepare_for_skew_join(deduplicated.select(key, "chosen.*"))


def first_non_null_by(column: str, order: str = "UniqueKey") -> Column:
    """Aggregate to ``(key, value)`` for the first non-null value by ``order``, then by value."""
    struct_expr = f"named_struct('key', {order}, 'value', {quoted(column)})"
    return expr(f"min(CASE WHEN {quoted(column)} IS NOT NULL THEN {struct_expr} END)")


def first_non_null(column: str, order: str = "UniqueKey") -> Column:
    """Return the value field of :func:`first_non_null_by`, aliased to the column name."""
    return first_non_null_by(column, order)["value"].alias(column)
