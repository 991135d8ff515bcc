"""Partitioned JDBC reads from a SQL database whose tables have only string keys."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from gutlake.sources.schemas import Table, source_name

FETCH_SIZE = 10_000
SAMPLED_KEYS_PER_PARTITION = 50

# Only matching keys become partition boundaries: their literals are the same in every SQL dialect.
PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.:/-]{0,200}")

PartitionBoundary = tuple[str | None, ...]


@dataclass(frozen=True)
class Database:
    """A JDBC source. ``properties`` holds the user, password and any other connection options.

    ``slices`` is the number of parallel connections used to read a table, and ``random``
    is the SQL dialect's expression for a uniform random number between 0 and 1.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    slices: int = 8
    random: str = "RANDOM()"

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a table in disjoint partitions, returning each row exactly once."""
        table_name = f"{self.schema}.{table.name}" if self.schema else table.name
        options = {"fetchsize": str(FETCH_SIZE), **self.properties}
        if self.slices == 1:
            return spark.read.jdbc(self.url, table_name, properties=options)
        # Keys can be null or duplicated, so use the leading columns as tiebreakers.
        columns = list(dict.fromkeys(map(source_name, (table.key, *table.columns[:2]))))
        predicates = build_partition_predicates(
            columns, self._boundaries(spark, table_name, columns)
        )
        return spark.read.jdbc(
            self.url, table_name, predicates=predicates, properties=options
        )

    def _boundaries(
        self, spark: SparkSession, table_name: str, columns: list[str]
    ) -> list[PartitionBoundary]:
        """Return boundary keys that split the table into partitions of similar size.

        Sampling and sorting run in the database, so the keys follow its collation order.
        """
        sample_size = self.slices * SAMPLED_KEYS_PER_PARTITION
        count_query = f"SELECT SUM(CAST(1 AS BIGINT)) AS n FROM {table_name}"
        row_count = int(self._query(spark, count_query).first()[0] or 1)
        order_by = ", ".join(
            f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END, {c}" for c in columns
        )
        sample = self._query(
            spark,
            f"SELECT {', '.join(columns)} FROM {table_name} "
            f"WHERE {self.random} < {sample_size / row_count:e} ORDER BY {order_by}",
        )
        keys = [
            tuple(key)
            for key in sample.limit(2 * sample_size).collect()
            if all(value is None or PLAIN_TEXT.fullmatch(value) for value in key)
        ]
        boundaries = (keys[len(keys) * i // self.slices] for i in range(1, self.slices))
        return list(dict.fromkeys(boundaries)) if keys else []

    def _query(self, spark: SparkSession, query: str) -> DataFrame:
        return spark.read.jdbc(
            self.url, f"({query}) q", properties=dict(self.properties)
        )


def build_partition_predicates(
    columns: Sequence[str], boundaries: Sequence[PartitionBoundary]
) -> list[str]:
    """Build WHERE predicates such that every row, even one with nulls, matches exactly one."""
    upper_bounds = [_less_than_predicate(columns, boundary) for boundary in boundaries]
    return [
        f"NOT {lower} AND {upper}"
        for lower, upper in pairwise(["(1=0)", *upper_bounds, "(1=1)"])
    ]


def _less_than_predicate(columns: Sequence[str], boundary: PartitionBoundary) -> str:
    """Build a null-safe predicate for rows that sort before ``boundary``, with nulls first."""
    if not columns:
        return "(1=0)"
    column, value = columns[0], boundary[0]
    tiebreaker = _less_than_predicate(columns[1:], boundary[1:])
    if value is None:
        return f"({column} IS NULL AND {tiebreaker})"
    return f"({column} IS NULL OR {column} < '{value}' OR ({column} = '{value}' AND {tiebreaker}))"
