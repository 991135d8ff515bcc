"""Publish warehouse datasets to a persistent metastore and build an inventory of its tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gutlake.functions.names import quoted
from gutlake.operators.sets import union_all
from gutlake.plans.cohorts import PETS, PROD
from gutlake.plans.sample_tables import build_pet_samples_by_project, build_prod_samples
from gutlake.publishing.all_projects import build_annotated_cells
from gutlake.session import run_concurrently, metastore_session
from gutlake.sinks.tables import (
    PROJECT_PARTITION_COLUMN,
    Destination,
    prepare_table_target,
    register,
    replace_folder,
)
from gutlake.sources.warehouse import Source, Warehouse, open_warehouse

DATABASE = "published"


def publish_lasting_catalog(
    spark: SparkSession,
    source: Source,
    destination: Destination | None = None,
    metastore: str | None = None,
) -> DataFrame:
    """Publish four datasets to an embedded metastore and count their rows from a new session.

    ``metastore`` is a mounted folder and defaults to ``metastore`` under the destination.
    """
    destination = destination or Destination.scratch(spark, "lasting")
    destination = Destination(destination.root, destination.database or DATABASE)
    metastore = metastore or destination.path("metastore")
    with metastore_session(spark, metastore) as catalog_session:
        publish_datasets(open_warehouse(spark, source), catalog_session, destination)
    with metastore_session(spark, metastore) as reader_session:
        replace_folder(
            build_inventory(reader_session, destination.database),
            destination.path("inventory"),
        )
    return spark.read.parquet(destination.path("inventory"))


def publish_datasets(
    warehouse: Warehouse, catalog_session: SparkSession, destination: Destination
) -> None:
    """Write both study kinds' samples and abundances, and register them in ``catalog_session``."""
    datasets = {
        "prod_full_data_all_projects": build_prod_samples(warehouse),
        "pets_full_data_all_projects": build_pet_samples_by_project(warehouse),
        "prod_otu_cells_all_projects": build_annotated_cells(warehouse, PROD).drop(
            PROJECT_PARTITION_COLUMN
        ),
        "pets_otu_cells_all_projects": build_annotated_cells(warehouse, PETS).drop(
            PROJECT_PARTITION_COLUMN
        ),
    }
    paths = {name: destination.path(f"datasets/{name}") for name in datasets}
    for name in datasets:
        prepare_table_target(catalog_session, destination.table(name))
    run_concurrently(
        warehouse.spark, lambda name: replace_folder(datasets[name], paths[name]), paths
    )
    for name, dataset in datasets.items():
        register(catalog_session, destination.table(name), paths[name], dataset.schema)


def build_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Count rows and samples per project in each table of a database, resolving tables by name."""

    def summarize_table(name: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {quoted(database)}.{quoted(name)}")
        project_column = "PublishedFor" if "PublishedFor" in df.columns else "ProjectID"
        return df.groupBy(
            lit(name).alias("TableName"), col(project_column).alias("ProjectID")
        ).agg(
            expr("count(*) AS RowCount"),
            expr("count(DISTINCT SampleID) AS Samples"),
            lit(len(df.columns)).alias("ColumnCount"),
        )

    tables = (
        spark.sql(f"SHOW TABLES IN {quoted(database)}")
        .filter("NOT isTemporary")
        .collect()
    )
    return union_all(summarize_table(table.tableName) for table in tables)
