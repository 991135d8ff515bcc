"""Community composition: relative abundance, taxonomic rollups, and dominant genera and OTUs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from gutlake.functions.ids import is_well_formed, extract_sample_id
from gutlake.operators.joins import broadcast_if_small, with_group_totals
from gutlake.plans.abundance import (
    SITE_GROUP_KEYS,
    repartition_by_sample,
    compute_genus_abundance,
    join_farm_animals,
    join_production_samples,
    get_sample_cells,
    with_relative_abundance,
)
from gutlake.plans.cohorts import PROD, get_cohort
from gutlake.plans.otu_tables import filter_classified_otus
from gutlake.quality.sequencing import find_contaminants_from_sums, aggregate_raw_counts
from gutlake.session import partition_count_for_rows
from gutlake.sources.schemas import RANKS
from gutlake.sources.warehouse import Source, Warehouse, open_warehouse
from gutlake.storage import materialize


def relative_abundance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the relative abundance and centred log-ratio of each OTU in each sample."""
    return get_sample_cells(open_warehouse(spark, source)).selectExpr(
        "*",
        "Value / sum(Value) OVER (PARTITION BY SampleID) AS Share",
        "ln(Value) - avg(ln(Value)) OVER (PARTITION BY SampleID) AS LogRatio",
    )


def decontaminated_abundance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute relative abundance per sample after removing reagent contaminants.

    ``RemovedShare`` is the fraction of the sample's reads that came from contaminants. It is high
    for low-biomass samples.
    """
    aggregated_counts = aggregate_raw_counts(open_warehouse(spark, source))
    contaminants = find_contaminants_from_sums(aggregated_counts).filter("Contaminant")
    contaminant_flags = broadcast_if_small(contaminants.select("OTU", "Contaminant"))
    sample_window = Window.partitionBy("SampleID")
    retained_reads = expr("sum(if(Contaminant, 0, Value))").over(sample_window)
    removed_reads = expr("sum(if(Contaminant, Value, 0))").over(sample_window)
    return (
        aggregated_counts.filter(is_well_formed("SampleID"))
        .groupBy(extract_sample_id("SampleID").alias("SampleID"), "OTU")
        .agg(expr("sum(Sum) / sum(Readings) AS Value"))
        .filter("Value > 0")
        .join(contaminant_flags, "OTU", "left")
        .withColumns(
            {
                "Kept": retained_reads,
                "RemovedShare": removed_reads / (retained_reads + removed_reads),
            }
        )
        .filter("Contaminant IS NULL")
        .selectExpr("SampleID", "OTU", "Value", "Value / Kept AS Share", "RemovedShare")
    )


def taxon_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each sample's classified abundances at all seven taxonomic ranks.

    Taxa are keyed by full lineage because the same genus name can appear in several families.
    """
    warehouse = open_warehouse(spark, source)
    lineages = _explode_lineages(warehouse)
    # Lineage strings are long, so aggregate on a numeric surrogate key.
    taxa = broadcast_if_small(
        lineages.drop("OTU")
        .distinct()
        .withColumn("Taxon", monotonically_increasing_id())
    )
    otu_taxa = lineages.join(taxa, ["TaxonRank", "Lineage"]).select("OTU", "Taxon")
    row_count = warehouse.rows("otucount").count()
    # No shuffle follows the sevenfold join fan-out, so size the partitions for it up front.
    return (
        filter_classified_otus(
            warehouse,
            get_sample_cells(warehouse, partition_count_for_rows(spark, row_count)),
        )
        .repartition(
            partition_count_for_rows(spark, row_count * len(RANKS)), "SampleID"
        )
        .withColumn("Depth", expr("sum(Value) OVER (PARTITION BY SampleID)"))
        .join(broadcast_if_small(otu_taxa), "OTU")
        .groupBy("SampleID", "Taxon")
        .agg(
            expr("count(*) AS Otus"),
            expr("sum(Value) AS Total"),
            expr("sum(Value) / max(Depth) AS Share"),
        )
        .join(taxa, "Taxon")
        .select("SampleID", "TaxonRank", "Lineage", "Otus", "Total", "Share")
    )


def top_genera_by_project(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the top genera by mean relative abundance per production project and gut site."""
    warehouse = open_warehouse(spark, source)
    site_window = Window.partitionBy(*SITE_GROUP_KEYS)
    genera = (
        join_production_samples(warehouse, compute_genus_abundance(warehouse))
        .groupBy(*SITE_GROUP_KEYS, "Genus")
        .agg(
            (F.sum("Share") / F.sum(F.sum("Counted")).over(site_window)).alias(
                "MeanShare"
            ),
            expr("count(*) AS FoundIn"),
        )
    )
    position = row_number().over(
        site_window.orderBy(F.round("MeanShare", 12).desc(), "Genus")
    )
    return (
        genera.filter("Genus IS NOT NULL")
        .select(
            *SITE_GROUP_KEYS,
            position.alias("Position"),
            "Genus",
            "MeanShare",
            "FoundIn"
        )
        .filter(col("Position") <= top)
    )


def core_otus(
    spark: SparkSession, source: Source, prevalence: float = 0.25
) -> DataFrame:
    """Return OTUs meeting a minimum prevalence (default 25%) per animal type and gut site."""
    warehouse = open_warehouse(spark, source)
    abundances = with_relative_abundance(
        repartition_by_sample(get_sample_cells(warehouse)), "OTU"
    )
    animal_types = warehouse.table("projects", "ProjectID", "AnimalType").dropna()
    habitat_keys = ["AnimalType", "Site"]
    otu_stats = materialize(
        join_farm_animals(
            abundances, get_cohort(warehouse, PROD).join(animal_types, "ProjectID")
        )
        .groupBy(*habitat_keys, "OTU")
        .agg(
            expr("sum(Counted) AS Counted"),
            expr("count(*) AS FoundIn"),
            expr("count(DISTINCT ProjectID) AS Projects"),
            expr("sum(Share) AS Shares"),
        )
    )
    stats_with_totals = with_group_totals(
        otu_stats, habitat_keys, expr("sum(Counted) AS Samples")
    )
    core = stats_with_totals.filter(col("FoundIn") >= col("Samples") * prevalence)
    return core.selectExpr(
        *habitat_keys,
        "OTU",
        "Samples",
        "FoundIn",
        "Projects",
        "Shares / Samples AS MeanShare"
    )


def _explode_lineages(warehouse: Warehouse) -> DataFrame:
    """Return seven rows per known OTU, one per rank, with the lineage from kingdom to that rank."""
    taxon_names = [coalesce(rank, lit("")) for rank in RANKS]
    lineage_columns = (
        concat_ws(";", *taxon_names[:depth]).alias(rank.lower())
        for depth, rank in enumerate(RANKS, start=1)
    )
    wide_lineages = warehouse.table("taxonomy").select("OTU", *lineage_columns)
    return wide_lineages.unpivot("OTU", None, "TaxonRank", "Lineage")
