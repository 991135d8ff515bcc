import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from gutlake.operators.filters import null_safe_isin
from gutlake.publishing.project import publish_project
from gutlake.sinks.tables import publish
from gutlake.sources.database import Database, build_partition_predicates
from gutlake.sources.warehouse import SchemaError, Warehouse
from tests.helpers import executed_plan, make_raw_table, sorted_tuples

NAN, INF = float("nan"), float("inf")
SQL_TYPES = {"string": "VARCHAR(20)", "int32": "INT", "double": "DOUBLE"}


def test_column_resolution_ignores_case_and_order(spark):
    schema = (
        "VALUE string, extra int, kitId string, groupingVar string, PROJECTID string"
    )
    raw_df = spark.createDataFrame([("Raw", 7, "G1", "Diet", "P1")], schema)
    kits_df = Warehouse.from_frames(spark, {"kits_pets": raw_df}).table("kits_pets")
    assert kits_df.columns == ["KitID", "ProjectID", "GroupingVariable", "Value"]
    assert sorted_tuples(kits_df) == [("G1", "P1", "Diet", "Raw")]


def test_rank_column_name_can_be_a_sql_keyword(spark, tables):
    folder = tables()
    taxonomy = make_raw_table("taxonomy", [{"otu": "o1", "torder": "Ales"}])
    pq.write_table(
        taxonomy.rename_columns({"torder": "order"}), f"{folder}/taxonomy.parquet"
    )
    assert sorted_tuples(
        Warehouse.from_parquet(spark, folder).table("taxonomy", "Order")
    ) == [("Ales",)]


@pytest.mark.parametrize(
    "schema",
    [
        "sampleid string, otu string, value double",
        "sampleid string, otu string, value string, uniquekey string",
    ],
)
def test_missing_column_or_wrong_type_raises_schema_error(spark, schema):
    warehouse = Warehouse.from_frames(
        spark, {"otucount": spark.createDataFrame([], schema)}
    )
    with pytest.raises(SchemaError):
        warehouse.rows("otucount")


def test_missing_table_raises_analysis_exception(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Warehouse.from_parquet(spark, str(tmp_path)).rows("projects")


def test_deduplication_keeps_smallest_row_per_key_after_numeric_cleaning(spark, tables):
    rows = [
        ("S1", "A1", "R1", "Cecum", 1.0, 10.0),
        ("S1", "A1", "R1", "Cecum", NAN, 20.0),
        ("S2", "A2", "R1", "Cecum", 1.0, 30.0),
        ("S2", "A2", "R1", "Cecum", INF, 40.0),
    ]
    warehouse = Warehouse.from_parquet(spark, tables(microbiome=rows))
    assert sorted_tuples(warehouse.table("microbiome", "AlphaObserved")) == [
        (20.0,),
        (30.0,),
    ]
    assert sorted_tuples(
        warehouse.table("microbiome", "AlphaObserved", finite=True)
    ) == [(20.0,), (40.0,)]


def test_columns_not_needed_for_deduplication_are_pruned(spark, odd):
    kits_df = Warehouse.from_parquet(spark, odd).table(
        "kits_prod", "KitID", "ProjectID"
    )
    assert "ReadSchema: struct<kitid:string,projectid:string>" in executed_plan(kits_df)


def test_warehouse_reads_tables_from_catalog(spark, odd, destination):
    spark.sql("CREATE DATABASE IF NOT EXISTS laboratory")
    projects_df = spark.read.parquet(f"{odd}/projects.parquet")
    publish(projects_df, destination.path("projects"), "laboratory.projects")

    catalog_df = Warehouse.from_catalog(spark, "laboratory").table("projects")

    assert sorted_tuples(catalog_df) == sorted_tuples(
        Warehouse.from_parquet(spark, odd).table("projects")
    )


def test_every_row_matches_exactly_one_partition_predicate(spark):
    values = [None, "", "a", "b", "b ", "c"]
    df = spark.createDataFrame(
        [(x, y) for x in values for y in values], "x string, y string"
    )
    boundaries = [(None, None), (None, "b"), ("a", None), ("b", ""), ("b", "c")]
    match_count_expr = " + ".join(
        f"int({p})" for p in build_partition_predicates(["x", "y"], boundaries)
    )
    assert set(sorted_tuples(df.selectExpr(match_count_expr))) == {(1,)}


def test_database_repr_hides_connection_settings():
    # The host and the password are made up for the test.
    database = Database(
        "jdbc:postgresql://db.invalid/lab", {"password": "not-a-real-password"}
    )
    assert "not-a-real-password" not in repr(database)
    assert "db.invalid" not in repr(database)


def create_in_memory_database(spark, **tables: list[tuple]) -> str:
    """Load rows into the ``lab`` schema of a new in-memory Derby database and return its URL."""

    def to_sql_literal(value) -> str:
        if isinstance(value, str):
            return "'" + value.replace("'", "''") + "'"
        return "NULL" if value is None else str(value)

    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    java = spark._jvm.java
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    java.lang.System.setProperty("derby.stream.error.method", null_stream_method)
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    statement = connection.createStatement()
    for name, rows in tables.items():
        table = make_raw_table(name, rows)
        columns = ", ".join(
            f"{field.name} {SQL_TYPES[str(field.type)]}" for field in table.schema
        )
        statement.execute(f"CREATE TABLE lab.{name} ({columns})")
        for row in table.to_pylist():
            statement.execute(
                f"INSERT INTO lab.{name} VALUES ({', '.join(map(to_sql_literal, row.values()))})"
            )
    connection.close()
    return url


@pytest.fixture(scope="module")
def derby(spark) -> tuple[str, list[tuple]]:
    """Create a database of skewed counts: a third have a null key and a third share one key."""
    rows = [
        (
            ["A1C-M", "A1C-M ", "a1c-m", "it's"][n % 4],
            f"o{n}",
            n / 2,
            [None, "k", f"k{n}"][n % 3],
        )
        for n in range(600)
    ]
    rows += [("A2C-M", None, None, None)] * 2
    return create_in_memory_database(spark, otucount=rows), rows


def test_project_is_published_from_jdbc_source(spark, destination):
    url = create_in_memory_database(
        spark,
        kits_prod=[("K1", "P1"), ("K2", "P2")],
        animals_prod=[("A1", "1", "K1"), ("A2", "2", "K1"), ("A2", "1", "K2")],
        otucount=[("A1C-M", "o1", 10), ("A1C-R", "o1", 20), ("A2C-M", "o1", 7)],
        taxonomy=[("o1", None, "Genus one")],
    )
    warehouse = Warehouse.from_database(spark, Database(url, schema="lab"))

    matrix = publish_project(warehouse, destination, "P1", "prod", otu=True)

    assert sorted_tuples(matrix) == [
        ("o1", 15.0, None, None, None, None, None, "Genus one", None)
    ]


def test_jdbc_read_returns_all_rows_in_balanced_partitions(spark, derby):
    url, rows = derby
    counts_df = Warehouse.from_database(spark, Database(url, schema="lab")).rows(
        "otucount"
    )

    assert sorted(map(repr, sorted_tuples(counts_df))) == sorted(map(repr, rows))
    partition_sizes = [
        size for _, size in counts_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < len(rows) / 4


def test_key_filter_is_pushed_down_to_database(spark, derby):
    url, _ = derby
    counts_df = Warehouse.from_database(spark, Database(url, schema="lab")).rows(
        "otucount"
    )

    filtered_df = counts_df.filter(null_safe_isin("SampleID", {"A2C-M", "it's"}))

    assert "PushedFilters: [*In(SAMPLEID," in executed_plan(filtered_df)
    assert filtered_df.count() == 152
