"""Helpers for building small test warehouses and comparing results against DuckDB."""

import math
import os
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame

from gutlake.crosscheck import DEFINITIONS_PATH
from gutlake.sources.schemas import TABLES, source_name

ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **options):
    raise SimulatedCrash


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def dataset_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_raw_table(name: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts keyed by lowercase column name or tuples in column order.

    Omitted columns are null.
    """
    table = TABLES[name]
    schema = pa.schema(
        {source_name(c): ARROW_TYPES[table.type_of(c)] for c in table.columns}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: list[dict | tuple]) -> str:
    """Write a Parquet warehouse and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_raw_table(name, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(folder: str, query: str) -> list[dict]:
    """Run a DuckDB query with the shared cross-check definitions in scope and return its rows."""
    return run_sql(folder, f"{DEFINITIONS_PATH.read_text()} {query}").to_pylist()


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_exact_values_key)


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the DataFrame's largest output partition."""
    return df.rdd.glom().map(len).max()


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once the DataFrame is collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows Spark reads from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order.

    Doubles are compared with a tolerance because summation order may differ.
    """
    names = sorted(actual.column_names)
    assert names == sorted(expected.column_names)
    for name in names:
        if not pa.types.is_nested(actual[name].type):
            assert actual[name].type == expected[name].type, name
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in names)), key=_row_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{dict(zip(names, actual_row))} != {dict(zip(names, expected_row))}"


def _exact_values_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _row_sort_key(row: tuple) -> tuple:
    doubles = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    return repr([0 if isinstance(value, float) else value for value in row]), doubles


def _is_close(our, their) -> bool:
    if isinstance(our, float) and isinstance(their, float):
        both_nan = math.isnan(our) and math.isnan(their)
        return both_nan or math.isclose(our, their, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(our, tuple):
        return our == their or all(map(_is_close, our, their))
    return our == their
