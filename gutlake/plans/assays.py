"""Deduplicate gene expression and tissue score readings into one record per sample.

Conflicts between a sample's rows are resolved by taking the first non-null value in each column.
The warehouse has no load order, so rows are ordered by ``UniqueKey`` and then by value, ascending.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, least

from gutlake.functions.ids import extract_sample_id
from gutlake.operators.keys import first_non_null
from gutlake.operators.reshape import collect_pivot_labels
from gutlake.operators.sets import union_all
from gutlake.sources.warehouse import Warehouse

# Sample ID suffix letter for each assay table.
ASSAY_LETTERS = {"microbiome": "M", "geneexpression": "G", "histo": "H"}


@dataclass(frozen=True)
class Assay:
    """An assay's source table and its label, numeric value and laboratory batch columns."""

    name: str
    table: str
    label: str
    number: str
    batch: str

    @property
    def letter(self) -> str:
        return ASSAY_LETTERS[self.table]

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.batch, "AnimalID", "SampleLocation"


GENE = Assay("gene", "geneexpression", "TargetGene", "DeltaCq", "PlateCode")
HISTO = Assay("histo", "histo", "Score", "Value", "ResearchNumber")
ASSAYS = (GENE, HISTO)


def load_readings(
    warehouse: Warehouse, assay: Assay, finite: bool = False
) -> DataFrame:
    """Load all rows of an assay with standardized label and value column names."""
    return warehouse.rows(assay.table, finite).selectExpr(
        f"'{assay.name}' AS Assay",
        "SampleID AS RawSampleID",
        *assay.attributes,
        f"{assay.label} AS Label",
        f"{assay.number} AS Value",
        "UniqueKey",
    )


def get_sample_attributes(
    readings: DataFrame, assay: Assay, *extra_aggs: Column
) -> DataFrame:
    """Return one row per sample with its first non-null attributes and ``extra_aggs``."""
    per_sample = readings.filter("RawSampleID IS NOT NULL").groupBy("RawSampleID")
    return per_sample.agg(*map(first_non_null, assay.attributes), *extra_aggs)


def get_first_readings(readings: DataFrame) -> DataFrame:
    """Return the first non-null ``Value`` for each ``RawSampleID`` and ``Label`` that has one."""
    valid_readings = readings.dropna(subset=["RawSampleID", "Label", "Value"])
    return valid_readings.groupBy("RawSampleID", "Label").agg(first_non_null("Value"))


def get_specimen_readings(warehouse: Warehouse, assay: Assay) -> DataFrame:
    """Return the first finite ``Value`` per sample and label, for IDs with the assay's suffix."""
    readings = load_readings(warehouse, assay, finite=True)
    deduplicated = get_first_readings(
        readings.filter(col("RawSampleID").endswith(f"-{assay.letter}"))
    )
    return deduplicated.select(
        extract_sample_id("RawSampleID").alias("SampleID"), "Label", "Value"
    )


def aggregate_sample_measurements(readings: DataFrame, assay: Assay) -> DataFrame:
    """Return each measured sample's attributes, minimum ``UniqueKey`` and sorted ``Measurements``.

    Readings are deduplicated per label first, so the array size is bounded by the number of labels
    regardless of how many rows a sample has.
    """
    measurements_expr = (
        "sort_array(collect_list(named_struct('label', Label, 'value', Value)))"
    )
    # Partial aggregation doesn't reduce shuffle size for collect_list, so repartition first.
    per_sample = (
        get_first_readings(readings).repartition("RawSampleID").groupBy("RawSampleID")
    )
    attributes = get_sample_attributes(
        readings, assay, expr("min(UniqueKey) AS UniqueKey")
    )
    return attributes.join(
        per_sample.agg(expr(f"{measurements_expr} AS Measurements")), "RawSampleID"
    )


def get_complete_samples(readings: DataFrame, assay: Assay) -> DataFrame:
    """Return the samples to publish: those with all attributes and at least one measurement."""
    return aggregate_sample_measurements(readings, assay).dropna(
        subset=list(assay.attributes)
    )


def get_published_labels(warehouse: Warehouse, *assays: Assay) -> list[list[str]]:
    """Return, for each assay, the sorted labels measured in at least one complete sample.

    A single reading with all attributes is enough to include its label, so readings are grouped by
    sample only if some label has no such reading.
    """
    attributes = ("Batch", "AnimalID", "SampleLocation")
    readings = union_all(
        load_readings(warehouse, assay).withColumnRenamed(assay.batch, "Batch")
        for assay in assays
    ).filter("RawSampleID IS NOT NULL")
    candidates = (
        readings.dropna(subset=["Label", "Value"])
        .groupBy("Assay", "Label")
        .agg(
            expr(
                f"struct(Assay, Label, count({', '.join(attributes)}) > 0 AS Proven) Measure"
            )
        )
    )
    measures = collect_pivot_labels(candidates, "Measure")
    if not all(measure.Proven for measure in measures):
        samples = readings.groupBy("Assay", "RawSampleID").agg(
            least(*map(count, attributes)).alias("Described"),
            expr("collect_set(Label) FILTER (WHERE Value IS NOT NULL) AS Labels"),
        )
        labels = samples.filter("Described > 0").selectExpr(
            "Assay", "explode(Labels) AS Label"
        )
        measures = collect_pivot_labels(
            labels.selectExpr("struct(*) AS Measure"), "Measure"
        )
    return [
        [measure.Label for measure in measures if measure.Assay == assay.name]
        for assay in assays
    ]
