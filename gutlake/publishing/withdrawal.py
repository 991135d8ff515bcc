"""Export a departing client's data and write a copy of the warehouse without it."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    expr,
    isnull,
    lit,
    regexp_substr,
    translate,
    when,
)

from gutlake.operators.joins import broadcast_if_small
from gutlake.operators.sets import union_all
from gutlake.plans.cohorts import KINDS, PROD
from gutlake.session import run_concurrently
from gutlake.sinks.tables import Destination, replace_folder
from gutlake.sources.schemas import TABLES
from gutlake.sources.warehouse import Source, Warehouse, open_warehouse

HANDOVER_FOLDER = "withdrawal/handover"
REMAINING_FOLDER = "withdrawal/warehouse"
RECORD_FOLDER = "withdrawal/record"
SAMPLE_TABLES = ("microbiome", "histo", "geneexpression", "otucount")


def withdraw_client_data(
    spark: SparkSession,
    source: Source,
    destination: Destination | None = None,
    client: str | None = None,
) -> DataFrame:
    """Split each table into a client's rows and the rest; count withdrawn rows by table and key.

    The withdrawal cascades from projects through kits and animals to sample IDs, matched by prefix.
    All rows with the same key are withdrawn together. Both outputs preserve the raw rows, and the
    source is not modified. ``client`` defaults to the client with the most projects.
    """
    warehouse = open_warehouse(spark, source)
    destination = destination or Destination.scratch(spark, "withdrawal")
    keys_by_table = _build_withdrawal_keys(
        warehouse, _find_largest_client(warehouse) if client is None else client
    )

    def write_and_reload(df: DataFrame, folder: str) -> DataFrame:
        replace_folder(df, destination.path(folder))
        return spark.read.schema(df.schema).parquet(destination.path(folder))

    def split_table(name: str) -> DataFrame:
        df, (key, withdrawn_keys) = warehouse.scan(name), keys_by_table[name]
        condition = key == col("Withdrawn")
        write_and_reload(
            df.join(withdrawn_keys, condition, "left_anti"),
            f"{REMAINING_FOLDER}/{name}.parquet",
        )
        exported = write_and_reload(
            df.join(withdrawn_keys, condition, "left_semi"),
            f"{HANDOVER_FOLDER}/{name}.parquet",
        )
        group_keys = lit(name).alias("TableName"), col(TABLES[name].columns[0]).alias(
            "KeyValue"
        )
        return exported.groupBy(*group_keys).agg(expr("count(*) AS RowCount"))

    return write_and_reload(
        union_all(run_concurrently(spark, split_table, keys_by_table)), RECORD_FOLDER
    )


def _find_largest_client(warehouse: Warehouse) -> str | None:
    projects = (
        warehouse.rows("projects").select("Client", "ProjectID").dropna().distinct()
    )
    largest = (
        projects.groupBy("Client").count().orderBy(desc("count"), "Client").first()
    )
    return largest and largest.Client


def _build_withdrawal_keys(
    warehouse: Warehouse, client: str | None
) -> dict[str, tuple[Column, DataFrame]]:
    """Map each table to its join key expression and the ``Withdrawn`` values to match."""
    keys_by_table = {}

    def register_keys(name: str, df: DataFrame) -> DataFrame:
        key = col(TABLES[name].key)
        keys_by_table[name] = key, broadcast_if_small(
            df.select(key.alias("Withdrawn")).distinct()
        )
        return keys_by_table[name][1]

    def register_child_keys(
        name: str, foreign_key: str, parent_keys: DataFrame
    ) -> DataFrame:
        condition = col(foreign_key) == col("Withdrawn")
        return register_keys(
            name, warehouse.rows(name).join(parent_keys, condition, "left_semi")
        )

    project_keys = register_keys(
        "projects", warehouse.rows("projects").filter(col("Client") == client)
    )
    member_keys = {
        kind: register_child_keys(
            kind.members,
            "KitID",
            register_child_keys(kind.kits, "ProjectID", project_keys),
        )
        for kind in KINDS.values()
    }
    owner_keys = union_all(member_keys.values()).select(
        _sample_owner_key(col("Withdrawn"))
    )
    owner_keys = owner_keys.union(
        member_keys[PROD].select(_animal_owner_key(col("Withdrawn")))
    )
    owner_keys = broadcast_if_small(owner_keys.toDF("Withdrawn"))
    prefix = regexp_substr("SampleID", lit(r"(?s)\A.*[0-9]"))
    for name in SAMPLE_TABLES:
        animal_id = col("AnimalID") if "AnimalID" in TABLES[name].columns else lit(None)
        join_key = when(isnull("SampleID"), _animal_owner_key(animal_id)).otherwise(
            _sample_owner_key(prefix)
        )
        keys_by_table[name] = join_key, owner_keys
    return keys_by_table


def _sample_owner_key(prefix: Column) -> Column:
    """Build an owner join key from a sample ID prefix, ignoring ASCII case."""
    return concat(lit("sample:"), translate(prefix, ascii_uppercase, ascii_lowercase))


def _animal_owner_key(animal_id: Column) -> Column:
    """Build an owner join key from an animal ID, for rows without a sample ID."""
    return concat(lit("animal:"), animal_id)
