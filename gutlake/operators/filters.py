"""Filters on small key sets that, unlike joins, support predicate pushdown.

Parquet sources use them to prune row groups and partitions, and SQL databases evaluate them
server-side.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
)

from gutlake.functions.literals import to_sql_string_list
from gutlake.functions.names import quoted
from gutlake.operators.joins import salted_join
from gutlake.storage import materialize

LISTED_KEYS = 10_000
MAX_FILTER_PREFIXES = 32
BLOOM_FILTER_BITS = 1 << 26


class TooManyKeys(ValueError):
    """Raised when there are too many keys for an ``IN`` filter."""


def collect_distinct_keys(df: DataFrame, *columns: str) -> list[set]:
    """Collect each column's values, including null; raise above ``LISTED_KEYS`` distinct rows."""
    distinct_rows = df.select(*columns).distinct().limit(LISTED_KEYS + 1).collect()
    if len(distinct_rows) > LISTED_KEYS:
        raise TooManyKeys(f"more than {LISTED_KEYS} values of {', '.join(columns)}")
    return [{row[i] for row in distinct_rows} for i in range(len(columns))]


def null_safe_isin(column: str, values: set[str | None]) -> Column:
    """Build an ``IN`` predicate on a string column. Unlike in SQL, ``None`` matches null."""
    non_null_values = sorted(values - {None})
    in_list = (
        expr(f"{quoted(column)} IN ({to_sql_string_list(non_null_values)})")
        if non_null_values
        else lit(False)
    )
    return in_list | isnull(column) if None in values else in_list


def may_start_with(column: str, values: set[str | None]) -> Column:
    """Build a bounded prefix filter for ``values``, allowing false positives but no false negatives.

    Prefixes contain only letters and digits, which no SQL dialect treats specially in a pattern.
    """
    prefixes = {re.match("[A-Za-z0-9]*", value)[0] for value in values - {None}}
    while len(prefixes) > MAX_FILTER_PREFIXES:
        length = max(map(len, prefixes)) - 1
        prefixes = {prefix[:length] for prefix in prefixes}
    return reduce(or_, map(col(column).startswith, sorted(prefixes)), lit(False))


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join with the single-column ``keys_df``, using an ``IN`` filter if it has few values."""
    (column,) = keys_df.columns
    try:
        (values,) = collect_distinct_keys(keys_df.dropna(), column)
    except TooManyKeys:
        return salted_join(df, keys_df.dropna().distinct(), [column])
    return df.filter(null_safe_isin(column, values))


def apply_bloom_filter(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` may be in the single-column ``keys_df``, without shuffling ``df``.

    A few false positives can pass. Each key sets one of ``BLOOM_FILTER_BITS`` bits, so the
    broadcast size is bounded regardless of the number of keys.
    """

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        bit_index = pmod(F.hash(value), BLOOM_FILTER_BITS)
        return shiftright(bit_index, 6), call_function(
            "shiftleft", expr("1L"), bit_index % 64
        )

    word_index, mask = hash_to_word_and_mask(keys_df[0])
    bitmap = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = hash_to_word_and_mask(key)
    is_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")
