"""Check the primary and foreign key constraints that the warehouse declares but doesn't enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from gutlake.operators.joins import broadcast_if_small
from gutlake.operators.sets import union_all
from gutlake.session import run_concurrently
from gutlake.sources.schemas import TABLES, Table, source_name
from gutlake.sources.warehouse import Source, open_warehouse

# (child table, foreign key column, parent tables). The column has the same name in the parents.
FOREIGN_KEYS = (
    ("kits_prod", "ProjectID", ("projects",)),
    ("kits_pets", "ProjectID", ("projects",)),
    ("animals_prod", "KitID", ("kits_prod",)),
    ("animals_pets", "KitID", ("kits_pets",)),
    ("microbiome", "AnimalID", ("animals_prod", "animals_pets")),
    ("histo", "AnimalID", ("animals_prod",)),
    ("geneexpression", "AnimalID", ("animals_prod",)),
    ("otucount", "OTU", ("taxonomy",)),
)


def conflicting_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report the duplicate keys in each table and the columns in which their rows differ."""
    warehouse = open_warehouse(spark, source)
    reports = run_concurrently(
        spark,
        lambda table: _find_duplicate_keys(warehouse.rows(table.name), table),
        TABLES.values(),
    )
    return union_all(reports)


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Report referenced projects, kits, animals and OTUs that have no matching parent row."""
    warehouse = open_warehouse(spark, source)
    tables = dict(zip(TABLES, run_concurrently(spark, warehouse.rows, TABLES)))

    def select_keys(table: str, column: str, source_table: str) -> DataFrame:
        labels = f"'{table}' AS TableName", f"'{source_name(column)}' AS ColumnName"
        return tables[source_table].selectExpr(*labels, f"{column} AS MissingValue")

    child_keys = union_all(
        select_keys(table, column, table) for table, column, _ in FOREIGN_KEYS
    )
    parent_keys = union_all(
        select_keys(table, column, parent)
        for table, column, parents in FOREIGN_KEYS
        for parent in parents
    )
    reference_counts = (
        child_keys.dropna()
        .groupBy(*parent_keys.columns)
        .agg(expr("count(*) AS RowCount"))
    )
    return reference_counts.join(parent_keys, parent_keys.columns, "left_anti")


def _find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Find duplicate keys. They are rare, so prefilter by 8-byte key hash before comparing rows."""
    hashed = df.filter(f"{table.key} IS NOT NULL").withColumn(
        "Digest", xxhash64(table.key)
    )
    duplicate_hashes = broadcast_if_small(
        hashed.groupBy("Digest").count().filter("count > 1").drop("count")
    )
    versions = (
        hashed.join(duplicate_hashes, "Digest", "left_semi")
        .groupBy(*table.columns)
        .count()
    )
    conflict_exprs = ", ".join(
        f"""if(min(`{name}`) < max(`{name}`) OR count(`{name}`) NOT IN (0, count(*)),
               '{source_name(name)}', NULL)"""
        for name in table.columns
        if name != table.key
    )
    report = versions.groupBy(col(table.key).alias("KeyValue")).agg(
        expr("sum(count) AS RowCount"),
        expr("count(*) AS Versions"),
        expr(f"concat_ws(',', {conflict_exprs}) AS Conflicts"),
    )
    return report.filter("RowCount > 1").selectExpr(f"'{table.name}' AS TableName", "*")
