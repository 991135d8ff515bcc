"""Read warehouse tables with their published column names, deduplicating entity tables by key."""

from pyspark.sql import DataFrame, SparkSession

from gutlake.sources.schemas import RANKS
from gutlake.sources.warehouse import Source, open_warehouse


def scan_projects(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per study."""
    return open_warehouse(spark, source).table("projects")


def scan_kits_prod(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per farm animal group, in published column order (treatment before age)."""
    columns = (
        "KitID",
        "ProjectID",
        "Treatment",
        "TreatmentNumber",
        "Age",
        "Farm",
        "FarmLocation",
    )
    return open_warehouse(spark, source).table("kits_prod", *columns)


def scan_kits_pets(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per group of pets."""
    return open_warehouse(spark, source).table("kits_pets")


def scan_animals_prod(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per farm animal."""
    return open_warehouse(spark, source).table("animals_prod")


def scan_animals_pets(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per pet sampling event."""
    return open_warehouse(spark, source).table("animals_pets")


def scan_microbiome(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per sequenced sample."""
    return open_warehouse(spark, source).table("microbiome")


def scan_histo(spark: SparkSession, source: Source) -> DataFrame:
    """Return all histology score readings."""
    return open_warehouse(spark, source).table("histo")


def scan_geneexpression(spark: SparkSession, source: Source) -> DataFrame:
    """Return all gene expression readings."""
    return open_warehouse(spark, source).table("geneexpression")


def scan_otucount(spark: SparkSession, source: Source) -> DataFrame:
    """Return all OTU counts. The sample ID is the declared key, but a sample has a row per OTU."""
    return open_warehouse(spark, source).table("otucount")


def scan_taxonomy(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per known OTU, with its taxonomic ranks from kingdom to species."""
    return open_warehouse(spark, source).table("taxonomy", "OTU", *RANKS)
