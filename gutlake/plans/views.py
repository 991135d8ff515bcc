"""Assay and cohort views for laboratory staff that supplement the published tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from gutlake.functions.ids import is_control, extract_site, build_specimen_location_id
from gutlake.functions.names import deduplicate_column_names
from gutlake.operators.joins import salted_join
from gutlake.operators.ranking import with_row_number
from gutlake.operators.reshape import pivot_entries
from gutlake.operators.sets import union_all
from gutlake.plans.assays import (
    GENE,
    HISTO,
    Assay,
    get_complete_samples,
    get_published_labels,
    load_readings,
    get_sample_attributes,
)
from gutlake.plans.cohorts import KINDS, PROD, ProjectIds, get_cohort, members
from gutlake.plans.otu_matrix import pivot_cells
from gutlake.plans.otu_tables import filter_classified_otus, tally, filter_valid_counts
from gutlake.plans.sample_tables import (
    MeasureColumns,
    build_pet_samples,
    build_prod_samples,
)
from gutlake.sources.warehouse import Source, Warehouse, open_warehouse
from gutlake.storage import materialize

STANDARD_PANEL = ("IL10", "IL1B", "MUC2", "NTR 5A", "TJX1", "ZQ11")


def prod_full_data(
    spark: SparkSession, source: Source, projects: ProjectIds = None
) -> DataFrame:
    """Return the production sample table with a column per gene and score, without publishing."""
    warehouse = open_warehouse(spark, source)
    return MeasureColumns.discover(warehouse).widen(
        build_prod_samples(warehouse, projects)
    )


def pets_full_data(
    spark: SparkSession, source: Source, projects: ProjectIds = None
) -> DataFrame:
    """Return the pet sample table without publishing it."""
    return build_pet_samples(open_warehouse(spark, source), projects)


def otu_site_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return a warehouse-wide matrix of mean counts by OTU and gut site.

    Each mean covers only the samples with a count for that OTU. Samples are weighted equally
    regardless of reruns, and negative controls are excluded.
    """
    warehouse = open_warehouse(spark, source)
    sample_means = tally(
        filter_valid_counts(warehouse.rows("otucount").filter(~is_control("SampleID")))
    )
    site_means = tally(sample_means.withColumn("SampleID", extract_site("SampleID")))
    cells = materialize(filter_classified_otus(warehouse, site_means))
    return pivot_cells(cells, warehouse.table("taxonomy"))


def build_assay_panel(
    warehouse: Warehouse, assay: Assay, labels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot an assay to one row per complete sample and one column per label (default: all)."""
    if labels is None:
        (labels,) = get_published_labels(warehouse, assay)
    id_cols = ("RawSampleID", *assay.attributes)
    names = deduplicate_column_names(
        [label.replace(" ", "") for label in labels], id_cols
    )
    pivoted_cols = pivot_entries("Measurements", dict(zip(labels, names)))
    return get_complete_samples(load_readings(warehouse, assay), assay).select(
        *id_cols, *pivoted_cols
    )


def gene_panel_wide(
    spark: SparkSession, source: Source, genes: Sequence[str] = STANDARD_PANEL
) -> DataFrame:
    """Return one row per gene sample, sequenced or not, with a column for each of ``genes``."""
    return build_assay_panel(open_warehouse(spark, source), GENE, genes)


def all_genes_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per gene sample, sequenced or not, with a column per measured gene."""
    return build_assay_panel(open_warehouse(spark, source), GENE)


def all_scores_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per tissue sample, sequenced or not, with a column per recorded score."""
    return build_assay_panel(open_warehouse(spark, source), HISTO)


def histo_measurement_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Collect each tissue sample's readings into an array, including failed and duplicate ones."""
    samples = get_sample_attributes(
        load_readings(open_warehouse(spark, source), HISTO),
        HISTO,
        expr("sort_array(collect_list(struct(UniqueKey, Label, Value))) AS Entries"),
    )
    return samples.selectExpr(
        "RawSampleID",
        "AnimalID",
        "SampleLocation",
        "ResearchNumber",
        "Entries[0].UniqueKey AS UniqueKey",
        "transform(Entries, e -> named_struct('label', e.Label, 'value', e.Value)) AS Readings",
    )


def gene_rows_backfilled(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill gene readings with resolved sample attributes; ``Changed`` flags corrected rows."""
    readings = load_readings(open_warehouse(spark, source), GENE).filter(
        "RawSampleID IS NOT NULL"
    )
    attributes = struct(*GENE.attributes)
    original = readings.select(
        "RawSampleID", "Label", "Value", "UniqueKey", attributes.alias("Own")
    )
    return salted_join(
        original, get_sample_attributes(readings, GENE), ["RawSampleID"]
    ).select(
        "RawSampleID",
        *GENE.attributes,
        col("Label").alias("TargetGene"),
        col("Value").alias("DeltaCq"),
        "UniqueKey",
        (col("Own") != attributes).alias("Changed"),
    )


def match_microbiome_genes_by_site(spark: SparkSession, source: Source) -> DataFrame:
    """Join sequenced samples to gene readings on project, specimen and location.

    Rows whose specimen or location is unknown match each other within their project.
    """
    warehouse = open_warehouse(spark, source)
    animals = get_cohort(warehouse, PROD)

    def with_join_keys(df: DataFrame, assay_letter: str, *columns: str) -> DataFrame:
        match_key = build_specimen_location_id(
            "SampleID", assay_letter, "SampleLocation"
        )
        joined = df.join(animals, "AnimalID").withColumn("MatchKey", match_key)
        return joined.selectExpr("ProjectID", "MatchKey", *columns)

    sequenced = with_join_keys(
        warehouse.table("microbiome"),
        "M",
        "SampleID AS MicrobiomeSampleID",
        "AlphaShannon",
    )
    gene_cols = ("TargetGene", "DeltaCq", "UniqueKey")
    genes = with_join_keys(
        warehouse.rows(GENE.table), GENE.letter, "SampleID AS GeneSampleID", *gene_cols
    )
    return salted_join(genes, sequenced, ["ProjectID", "MatchKey"]).select(
        "ProjectID",
        "MatchKey",
        "MicrobiomeSampleID",
        "GeneSampleID",
        "AlphaShannon",
        *gene_cols,
    )


def cohort_roster_by_kit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's farm animals or pet visits, numbered in kit order."""
    warehouse = open_warehouse(spark, source)
    roster = union_all(
        members(
            warehouse, kind, *dict.fromkeys(["KitID", kind.member_key, "AnimalID"])
        ).selectExpr(
            f"'{name}' AS Kind",
            "ProjectID",
            "KitID",
            f"{kind.member_key} AS MemberID",
            "AnimalID",
        )
        for name, kind in KINDS.items()
    )
    return with_row_number(
        roster, ["Kind", "ProjectID"], ["KitID", "MemberID"]
    ).selectExpr(
        "Kind",
        "ProjectID",
        "int(Position) AS Position",
        "KitID",
        "MemberID",
        "AnimalID",
    )
