"""Build the denormalized sample tables, with one row per sequenced sample."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr

from gutlake.functions.ids import sampling_of, stem
from gutlake.functions.names import deduplicate_column_names
from gutlake.operators.joins import salted_join
from gutlake.operators.reshape import unpivot_entries, pivot_entries
from gutlake.plans import scope
from gutlake.plans.assays import (
    GENE,
    HISTO,
    Assay,
    get_complete_samples,
    get_published_labels,
    load_readings,
)
from gutlake.plans.cohorts import (
    PETS,
    PROD,
    ProjectIds,
    get_cohort,
    project_filter,
    join_animals_to_kits,
)
from gutlake.sources.schemas import TABLES
from gutlake.sources.warehouse import Warehouse

PROJECT_COLUMNS = TABLES["projects"].columns[1:]

# The columns of the two sample tables, in published order.
PROD_COLUMNS = (
    *("SampleID", "AnimalID", "Identifier", "KitID", "Sex", "House", "Pen", "Panels"),
    *("ProjectID", "Treatment", "TreatmentNumber", "Age", "Farm", "FarmLocation"),
    *("RunID", "AlphaShannon", "AlphaObserved"),
    *("PlateCode", "Genes", "SampleLocation", "ResearchNumber", "UniqueKey", "Scores"),
    *PROJECT_COLUMNS,
)
PET_COLUMNS = (
    *("SampleID", "KitID", "Name", "LocationCity", "Breed", "Species"),
    *("AgeYears", "SampleTime", "Sex", "ProjectID", "GroupingVariable", "Value"),
    *("RunID", "SampleLocation", "AlphaShannon", "AlphaObserved", "AnimalID"),
    *PROJECT_COLUMNS,
)


def build_prod_samples(warehouse: Warehouse, projects: ProjectIds = None) -> DataFrame:
    """Build the production sample table, with ``Genes`` and ``Scores`` as measurement arrays.

    Sequenced samples are left joined to gene and tissue samples on the ID stem. The gene or tissue
    sample's animal must also be in scope: in the same project or, if ``projects`` is given, in any
    of those projects.
    """
    warehouse = scope.scope_to_sample_table(warehouse, PROD, projects)
    animals = (
        join_animals_to_kits(warehouse, PROD)
        .filter(project_filter(projects))
        .join(warehouse.table("projects"), "ProjectID", "left")
    )
    sequenced = get_sequenced_samples(warehouse).join(animals, "AnimalID")
    cohort = get_cohort(warehouse, PROD, projects)
    join_keys = ["SampleID", "ProjectID"] if projects is None else ["SampleID"]

    def get_assay_samples(assay: Assay, *columns: str) -> DataFrame:
        samples = get_complete_samples(load_readings(warehouse, assay), assay).join(
            cohort, "AnimalID"
        )
        specimen_id = stem("RawSampleID", assay.letter)
        return samples.withColumn("SampleID", specimen_id).selectExpr(
            *join_keys, *columns
        )

    genes = get_assay_samples(
        GENE, "PlateCode", "SampleLocation AS GeneLocation", "Measurements AS Genes"
    )
    scores = get_assay_samples(
        HISTO, "ResearchNumber", "UniqueKey", "Measurements AS Scores"
    )
    defaults = {
        "SampleLocation": coalesce("SampleLocation", "GeneLocation"),
        "Genes": coalesce("Genes", array()),
        "Scores": coalesce("Scores", array()),
    }
    joined = sequenced.join(genes, join_keys, "left").join(scores, join_keys, "left")
    return joined.withColumns(defaults).select(*PROD_COLUMNS)


@dataclass(frozen=True)
class MeasureColumns:
    """Mapping from gene and score labels to column names in the wide production table."""

    genes: dict[str, str]
    scores: dict[str, str]

    @classmethod
    def of(cls, genes: list[str], scores: list[str]) -> "MeasureColumns":
        """Build column names, removing spaces and adding ``_x``/``_y`` to labels in both assays."""
        shared_labels = set(genes) & set(scores)
        candidate_names = [
            label.replace(" ", "") + (suffix if label in shared_labels else "")
            for labels, suffix in ((genes, "_x"), (scores, "_y"))
            for label in labels
        ]
        names = deduplicate_column_names(
            candidate_names, set(PROD_COLUMNS) - {"Genes", "Scores"}
        )
        return cls(dict(zip(genes, names)), dict(zip(scores, names[len(genes) :])))

    @classmethod
    def discover(cls, warehouse: Warehouse) -> "MeasureColumns":
        """Collect labels across all projects so that every project's table has the same columns."""
        return cls.of(*get_published_labels(warehouse, GENE, HISTO))

    def widen(self, samples: DataFrame) -> DataFrame:
        """Pivot the two arrays from :func:`build_prod_samples` into one column per label."""
        pivoted_cols = {
            name: pivot_entries(name, mapping)
            for name, mapping in self._lists().items()
        }
        return samples.select(
            *(c for name in PROD_COLUMNS for c in pivoted_cols.get(name, [name]))
        )

    def nest(self, wide_df: DataFrame) -> DataFrame:
        """Reverse :meth:`widen`, unpivoting the label columns into arrays with a fixed schema."""
        array_cols = {
            name: F.filter(
                unpivot_entries(mapping), lambda entry: entry.value.isNotNull()
            ).alias(name)
            for name, mapping in self._lists().items()
        }
        return wide_df.select(*(array_cols.get(name, name) for name in PROD_COLUMNS))

    def _lists(self) -> dict[str, dict[str, str]]:
        return {"Genes": self.genes, "Scores": self.scores}


def build_pet_samples(
    warehouse: Warehouse, projects: ProjectIds = None, strict: bool = False
) -> DataFrame:
    """Build the pet sample table for the given projects.

    By default, samples are selected by pet, which includes the pets' visits for other projects.
    ``strict`` keeps only the projects' own visits.
    """
    warehouse = scope.scope_to_sample_table(warehouse, PETS, projects)
    samples = get_pet_visits(warehouse)
    if strict:
        return samples.filter(project_filter(projects)).select(*PET_COLUMNS)
    pets = get_cohort(warehouse, PETS, projects).selectExpr("AnimalID AS CohortAnimal")
    in_cohort = expr("SequencedAnimal <=> CohortAnimal")
    return samples.join(pets, in_cohort, "left_semi").select(*PET_COLUMNS)


def build_pet_samples_by_project(warehouse: Warehouse) -> DataFrame:
    """Build every project's default :func:`build_pet_samples` table, keyed by ``PublishedFor``."""
    pets = get_cohort(warehouse, PETS).toDF("PublishedFor", "SequencedAnimal")
    joined = salted_join(get_pet_visits(warehouse), pets, ["SequencedAnimal"])
    return joined.select("PublishedFor", *PET_COLUMNS)


def get_sequenced_samples(warehouse: Warehouse) -> DataFrame:
    """Return the sequencing records with ``SampleID`` normalized to the specimen ID."""
    return warehouse.table("microbiome").withColumn("SampleID", stem("SampleID", "M"))


def get_pet_visits(warehouse: Warehouse) -> DataFrame:
    """Return sequenced samples whose ID matches a visit, with its kit and project if available."""
    return (
        get_sequenced_samples(warehouse)
        .withColumnRenamed("AnimalID", "SequencedAnimal")
        .withColumn("AnimalSampleID", sampling_of("SampleID"))
        .join(join_animals_to_kits(warehouse, PETS), "AnimalSampleID")
        .withColumn("AnimalID", coalesce("AnimalID", "SequencedAnimal"))
        .join(warehouse.table("projects"), "ProjectID", "left")
    )
