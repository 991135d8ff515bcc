"""Schemas and keys for the ten warehouse tables, plus the OTU matrix schema."""

from dataclasses import dataclass, field

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gutlake.functions.names import deduplicate_column_names

# Source column names match the published names case-insensitively, except for these.
SOURCE_COLUMN_NAMES = {
    "GroupingVariable": "groupingvar",
    "Class": "tclass",
    "Order": "torder",
}

# Taxonomic ranks, from broadest to most specific.
RANKS = ("Kingdom", "Phylum", "Class", "Order", "Family", "Genus", "Species")


@dataclass(frozen=True)
class Table:
    """Schema definition for a warehouse table.

    An ``entity`` table is referenced by other rows, so it is deduplicated by key on read. The
    other tables hold measurements and retain every row.
    """

    name: str
    columns: tuple[str, ...]
    numbers: dict[str, str] = field(default_factory=dict)
    entity: bool = True

    @property
    def key(self) -> str:
        return self.columns[0] if self.entity else "UniqueKey"

    def type_of(self, column: str) -> str:
        return self.numbers.get(column, "string")


def source_name(column: str) -> str:
    return SOURCE_COLUMN_NAMES.get(column, column.lower())


TABLES = {
    table.name: table
    for table in (
        Table(
            "projects",
            (
                "ProjectID",
                "AnimalType",
                "GeneticLine",
                "Client",
                "ExternalClient",
                "Country",
                "SamplingDate",
            ),
        ),
        Table(
            "kits_prod",
            (
                "KitID",
                "ProjectID",
                "Age",
                "Treatment",
                "TreatmentNumber",
                "Farm",
                "FarmLocation",
            ),
            {"TreatmentNumber": "int"},
        ),
        Table("kits_pets", ("KitID", "ProjectID", "GroupingVariable", "Value")),
        Table(
            "animals_prod",
            ("AnimalID", "Identifier", "KitID", "Sex", "House", "Pen", "Panels"),
            {"Pen": "int"},
        ),
        Table(
            "animals_pets",
            (
                "AnimalSampleID",
                "AnimalID",
                "KitID",
                "Name",
                "LocationCity",
                "Breed",
                "Species",
                "AgeYears",
                "SampleTime",
                "Sex",
            ),
            {"AgeYears": "double", "SampleTime": "int"},
        ),
        Table(
            "microbiome",
            (
                "SampleID",
                "AnimalID",
                "RunID",
                "SampleLocation",
                "AlphaShannon",
                "AlphaObserved",
            ),
            {"AlphaShannon": "double", "AlphaObserved": "double"},
        ),
        Table(
            "histo",
            (
                "SampleID",
                "Score",
                "AnimalID",
                "SampleLocation",
                "ResearchNumber",
                "Value",
                "UniqueKey",
            ),
            {"Value": "double"},
            entity=False,
        ),
        Table(
            "geneexpression",
            (
                "SampleID",
                "PlateCode",
                "AnimalID",
                "SampleLocation",
                "TargetGene",
                "DeltaCq",
                "UniqueKey",
            ),
            {"DeltaCq": "double"},
            entity=False,
        ),
        Table(
            "otucount",
            ("SampleID", "OTU", "Value", "UniqueKey"),
            {"Value": "double"},
            entity=False,
        ),
        Table("taxonomy", ("OTU", *reversed(RANKS))),
    )
}


def matrix_schema(sample_ids: list[str]) -> StructType:
    """Build the OTU matrix schema: ``OTU``, one column per sample, and the taxonomic ranks.

    Sample columns are named by sample ID. On a name collision, the column name is numbered and
    the original ID is stored in the column metadata.
    """
    sample_fields = [
        StructField(
            name, DoubleType(), metadata={} if name == sample else {"sample": sample}
        )
        for sample, name in zip(
            sample_ids, deduplicate_column_names(sample_ids, ("OTU", *RANKS))
        )
    ]
    rank_fields = [StructField(rank, StringType()) for rank in RANKS]
    return StructType([StructField("OTU", StringType()), *sample_fields, *rank_fields])


def matrix_samples(schema: StructType) -> dict[str, str]:
    """Map each sample ID in a matrix schema to its column name, in column order."""
    sample_fields = (column for column in schema if column.name not in ("OTU", *RANKS))
    return {
        column.metadata.get("sample", column.name): column.name
        for column in sample_fields
    }
