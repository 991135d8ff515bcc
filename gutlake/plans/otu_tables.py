"""Build the published abundance tables in long format.

A cell is the mean of all counts of one OTU in one sample, including reruns and duplicate loads.
Counts are aggregated to cells before any join, so even a sample that is sequenced in every run
contributes only a few hundred rows to the joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gutlake.functions.ids import is_well_formed, extract_sample_id, sampling_of
from gutlake.operators.joins import broadcast_if_small
from gutlake.operators.sets import union_all
from gutlake.plans.cohorts import (
    KINDS,
    PETS,
    Kind,
    explode_by_kind,
    get_cohort,
    members,
)
from gutlake.sources.warehouse import Warehouse

CELL_COLUMNS = ("ProjectID", "SampleID", "OTU", "Value", "Readings")


def filter_valid_counts(counts: DataFrame) -> DataFrame:
    """Keep counts with a well-formed ID and non-null OTU and value, and normalize ``SampleID``."""
    valid_counts = counts.filter(is_well_formed("SampleID")).filter(
        "OTU IS NOT NULL AND Value IS NOT NULL"
    )
    return valid_counts.select(
        extract_sample_id("SampleID").alias("SampleID"), "OTU", "Value"
    )


def tally(counts: DataFrame) -> DataFrame:
    """Aggregate valid counts to cells. ``Sum`` and ``Readings`` support incremental updates."""
    totals = counts.groupBy("SampleID", "OTU").agg(
        expr("sum(Value) AS Sum"), expr("count(*) AS Readings")
    )
    return totals.withColumn("Value", expr("Sum / Readings"))


def assign_projects(cells: DataFrame, animals: DataFrame, kind: Kind) -> DataFrame:
    """Derive ``AnimalID`` from ``SampleID`` and join each row to its projects in ``animals``."""
    return cells.withColumn("AnimalID", kind.animal_of("SampleID")).join(
        animals, "AnimalID"
    )


def filter_classified_otus(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Keep rows whose OTU exists in the taxonomy table."""
    return df.join(warehouse.rows("taxonomy").select("OTU"), "OTU", "left_semi")


def build_project_cells(
    warehouse: Warehouse, kind: Kind, counts: DataFrame | None = None
) -> DataFrame:
    """Build classified OTU cells for all projects of a kind. ``counts`` defaults to all counts."""
    counts = warehouse.rows("otucount") if counts is None else counts
    cells = filter_classified_otus(warehouse, tally(filter_valid_counts(counts)))
    animals = broadcast_if_small(get_cohort(warehouse, kind))
    return assign_projects(cells, animals, kind).select(*CELL_COLUMNS, "Sum")


def get_project_samples(warehouse: Warehouse) -> DataFrame:
    """Return ``Kind``, ``ProjectID`` and ``SampleID`` for every sample with a published cell."""
    counts = filter_classified_otus(
        warehouse, filter_valid_counts(warehouse.rows("otucount"))
    )
    samples = (
        counts.select("SampleID")
        .distinct()
        .select("SampleID", explode_by_kind("SampleID"))
    )
    animals = union_all(
        get_cohort(warehouse, kind).withColumn("Kind", lit(name))
        for name, kind in KINDS.items()
    )
    return samples.join(animals, ["Kind", "AnimalID"]).select(
        "Kind", "ProjectID", "SampleID"
    )


def build_visit_cells(warehouse: Warehouse) -> DataFrame:
    """Build pet cells, assigning each sample only to the project of the visit that produced it."""
    cells = filter_classified_otus(
        warehouse, tally(filter_valid_counts(warehouse.rows("otucount")))
    )
    visits = broadcast_if_small(members(warehouse, PETS, "AnimalSampleID", "AnimalID"))
    return (
        cells.withColumn("AnimalSampleID", sampling_of("SampleID"))
        .join(visits, "AnimalSampleID")
        .select("ProjectID", "AnimalSampleID", "AnimalID", "SampleID", "OTU", "Value")
    )
