"""Check that a project's two datasets are consistent, since analysts join them by sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, lit, some, when

from gutlake.operators.sets import union_all
from gutlake.plans.cohorts import PETS, PROD, get_cohort
from gutlake.plans.otu_tables import get_project_samples
from gutlake.plans.sample_tables import (
    build_pet_samples_by_project,
    get_sequenced_samples,
)
from gutlake.sources.warehouse import Source, open_warehouse


def dataset_sample_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return samples that are in a project's sample table or its OTU matrix, but not both.

    The table gets a sample's animal from the sequencing record, while the matrix parses it from the
    sample ID. A wrong animal, a malformed ID or a missing record drops the sample from one side.
    """
    warehouse = open_warehouse(spark, source)
    prod_samples = get_sequenced_samples(warehouse).join(
        get_cohort(warehouse, PROD), "AnimalID"
    )
    pet_samples = build_pet_samples_by_project(warehouse).withColumn(
        "ProjectID", col("PublishedFor")
    )
    table_samples = [
        df.selectExpr(
            f"'{kind.name}' AS Kind", "ProjectID", "SampleID", "true AS IsRow"
        )
        for kind, df in ((PROD, prod_samples), (PETS, pet_samples))
    ]
    matrix_samples = get_project_samples(warehouse).withColumn("IsRow", lit(False))
    missing_from = when(every("IsRow"), "otu_matrix").when(
        ~some("IsRow"), "sample_table"
    )
    return (
        union_all([*table_samples, matrix_samples])
        .groupBy("Kind", "ProjectID", "SampleID")
        .agg(missing_from.alias("MissingFrom"))
        .filter("MissingFrom IS NOT NULL")
    )
