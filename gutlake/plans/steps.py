"""The intermediate steps of the published datasets, for tracing where a row came from or was lost.

Each covers the whole warehouse unless it is given a list of projects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gutlake.functions.ids import (
    is_well_formed,
    extract_sample_id,
    sampling_of,
    build_specimen_location_id,
    stem,
)
from gutlake.operators.joins import salted_join
from gutlake.operators.sets import union_all
from gutlake.plans.assays import (
    ASSAY_LETTERS,
    ASSAYS,
    load_readings,
    get_sample_attributes,
)
from gutlake.plans.cohorts import (
    KINDS,
    PETS,
    PROD,
    ProjectIds,
    get_cohort,
    project_filter,
    members,
    join_animals_to_kits,
)
from gutlake.plans.otu_tables import filter_valid_counts
from gutlake.plans.sample_tables import PET_COLUMNS, get_pet_visits
from gutlake.sources.schemas import RANKS, TABLES
from gutlake.sources.warehouse import Source, open_warehouse


def project_kits(
    spark: SparkSession, source: Source, projects: ProjectIds = None
) -> DataFrame:
    """Return the production and pet kits that belong to a project."""
    warehouse = open_warehouse(spark, source)
    kits = union_all(
        warehouse.table(kind.kits, "ProjectID", "KitID").selectExpr(
            f"'{name}' AS Kind", "*"
        )
        for name, kind in KINDS.items()
    )
    return kits.filter(project_filter(projects))


def project_animals(
    spark: SparkSession, source: Source, projects: ProjectIds = None
) -> DataFrame:
    """Return the farm animals whose kit belongs to a project."""
    columns = TABLES[PROD.members].columns
    return members(open_warehouse(spark, source), PROD, *columns, projects=projects)


def project_pets(
    spark: SparkSession, source: Source, projects: ProjectIds = None
) -> DataFrame:
    """Return each project's pets, deduplicated across visits."""
    return get_cohort(open_warehouse(spark, source), PETS, projects)


def animals_with_kits(spark: SparkSession, source: Source) -> DataFrame:
    """Return all farm animals with their kit columns, which are null if no kit matches."""
    return join_animals_to_kits(open_warehouse(spark, source), PROD)


def cohort_assay_rows(
    spark: SparkSession, source: Source, projects: ProjectIds = None
) -> DataFrame:
    """Return the rows from all three assays that reference a farm animal in a project."""
    warehouse = open_warehouse(spark, source)
    id_cols = ("SampleID", "AnimalID", "SampleLocation")
    assay_rows = union_all(
        warehouse.table(table, *id_cols).withColumn("Assay", lit(letter))
        for table, letter in ASSAY_LETTERS.items()
    )
    cohort_rows = assay_rows.join(
        get_cohort(warehouse, PROD, projects), "AnimalID", "left_semi"
    )
    return cohort_rows.select("Assay", *id_cols)


def agreed_sample_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the resolved batch, animal and location published for each gene and tissue sample."""
    warehouse = open_warehouse(spark, source)
    return union_all(
        get_sample_attributes(load_readings(warehouse, assay), assay)
        .withColumnRenamed(assay.batch, "Batch")
        .selectExpr(f"'{assay.name}' AS Assay", "*")
        for assay in ASSAYS
    )


def sample_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return all keys that the datasets derive from a sequenced sample's ID."""
    sequenced = open_warehouse(spark, source).table(
        "microbiome", "SampleID", "SampleLocation"
    )
    sample_id = when(is_well_formed("SampleID"), extract_sample_id("SampleID"))
    return sequenced.select(
        col("SampleID").alias("RawSampleID"),
        stem("SampleID", "M").alias("Specimen"),
        build_specimen_location_id("SampleID", "M", "SampleLocation").alias("MatchKey"),
        sampling_of(stem("SampleID", "M")).alias("PetVisit"),
        sample_id.alias("MatrixColumn"),
        PROD.animal_of(sample_id).alias("FarmAnimal"),
        PETS.animal_of(sample_id).alias("Pet"),
    )


def sequenced_pet_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return sequenced samples that match a pet visit, including visits without a project."""
    return get_pet_visits(open_warehouse(spark, source)).select(
        "AnimalSampleID", *PET_COLUMNS
    )


def well_formed_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the counts whose sample ID has the suffix required for the OTU matrix."""
    return (
        open_warehouse(spark, source)
        .rows("otucount")
        .filter(is_well_formed("SampleID"))
    )


def cohort_counts(
    spark: SparkSession, source: Source, projects: ProjectIds = None
) -> DataFrame:
    """Return the valid counts for the projects' farm animals, before averaging."""
    warehouse = open_warehouse(spark, source)
    counts = filter_valid_counts(warehouse.rows("otucount"))
    keyed_counts = counts.withColumn("AnimalID", PROD.animal_of("SampleID"))
    joined = salted_join(
        keyed_counts, get_cohort(warehouse, PROD, projects), ["AnimalID"]
    )
    return joined.select("ProjectID", "AnimalID", *counts.columns)


def counts_with_taxonomy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the counts of classified OTUs with their seven taxonomic ranks."""
    warehouse = open_warehouse(spark, source)
    counts = warehouse.rows("otucount")
    return counts.join(warehouse.table("taxonomy"), "OTU").select(
        *counts.columns, *RANKS
    )
