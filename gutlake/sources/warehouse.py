"""A common interface for reading the ten warehouse tables from any supported source."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from gutlake.operators.keys import smallest_row_per_key
from gutlake.sources.database import Database
from gutlake.sources.schemas import TABLES, Table, source_name

# Source types that can be cast losslessly to each declared type.
COMPATIBLE_TYPES = {
    "string": {"string"},
    "int": {"int", "smallint", "tinyint"},
    "double": {"double", "float"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


class Warehouse:
    """Reads warehouse tables, validating their schemas and applying published column names."""

    def __init__(self, spark: SparkSession, loader: Callable[[Table], DataFrame]):
        self.spark = spark
        self._load = loader
        self._scans: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Read tables from ``<folder>/<table>.parquet``, each a file or a folder of files."""
        return cls(
            spark, lambda table: spark.read.parquet(f"{folder}/{table.name}.parquet")
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Warehouse":
        return cls(spark, lambda table: spark.table(f"{database}.{table.name}"))

    @classmethod
    def from_database(cls, spark: SparkSession, database: Database) -> "Warehouse":
        return cls(spark, lambda table: database.read(spark, table))

    @classmethod
    def from_frames(
        cls, spark: SparkSession, dataframes: Mapping[str, DataFrame]
    ) -> "Warehouse":
        return cls(spark, lambda table: dataframes[table.name])

    def replacing(self, overrides: Mapping[str, DataFrame]) -> "Warehouse":
        """Return a new warehouse with the given tables overridden."""

        def load_table(table: Table) -> DataFrame:
            return (
                overrides[table.name]
                if table.name in overrides
                else self.scan(table.name)
            )

        return Warehouse(self.spark, load_table)

    def rows(self, name: str, finite: bool = False) -> DataFrame:
        """Return all rows of a table, replacing NaN (and infinities, if ``finite``) with null."""
        return conform_to_schema(self.scan(name), TABLES[name], finite)

    def table(self, name: str, *columns: str, finite: bool = False) -> DataFrame:
        """Return the requested columns, deduplicating entity tables to the smallest row per key.

        Rows are compared in column order, so columns after the last requested one cannot affect
        the result and are pruned.
        """
        table_def = TABLES[name]
        selected_cols = columns or table_def.columns
        df = self.rows(name, finite)
        if table_def.entity:
            sort_cols = table_def.columns[
                : max(map(table_def.columns.index, selected_cols)) + 1
            ]
            df = smallest_row_per_key(df, table_def.key, sort_cols)
        return df.select(*selected_cols)

    def scan(self, name: str) -> DataFrame:
        """Return the raw table, memoized so that all steps of a job see the same files."""
        if name not in self._scans:
            self._scans[name] = self._load(TABLES[name])
        return self._scans[name]


Source = Warehouse | str


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Return ``source`` if it is a warehouse; otherwise open it as a folder of Parquet tables."""
    return (
        source
        if isinstance(source, Warehouse)
        else Warehouse.from_parquet(spark, str(source))
    )


def conform_to_schema(df: DataFrame, table: Table, finite: bool = False) -> DataFrame:
    """Validate the schema of a batch or streaming DataFrame and apply published column names.

    Columns are matched case-insensitively by source name or published name.
    """
    source_fields = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    select_exprs = []
    for column in table.columns:
        declared_type = table.type_of(column)
        source_field = source_fields.get(source_name(column)) or source_fields.get(
            column.lower()
        )
        if source_field is None:
            raise SchemaError(f"{table.name} has no column {source_name(column)}")
        name, dtype = source_field
        if dtype not in COMPATIBLE_TYPES[declared_type]:
            raise SchemaError(
                f"{table.name}.{name} is {dtype}, but {declared_type} is declared"
            )
        # Even a cast to the same type can prevent predicate pushdown.
        expr = (
            f"`{name}`"
            if dtype == declared_type
            else f"CAST(`{name}` AS {declared_type})"
        )
        if declared_type == "double":
            is_valid = (
                f"abs({expr}) < double('inf')" if finite else f"NOT isnan({expr})"
            )
            expr = f"CASE WHEN {is_valid} THEN {expr} END"
        select_exprs.append(f"{expr} AS `{column}`")
    return df.selectExpr(*select_exprs)
