"""Cross-assay correlations of gene expression with tissue scores and microbial abundance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gutlake.functions.ids import extract_site
from gutlake.operators.ranking import compute_value_ranks
from gutlake.plans.abundance import compute_genus_abundance
from gutlake.plans.assays import GENE, HISTO, get_specimen_readings
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize


def gene_histo_correlation(
    spark: SparkSession, source: Source, min_specimens: int = 3
) -> DataFrame:
    """Compute the Spearman correlation of each gene and tissue score over specimens with both.

    The whole warehouse has only about a hundred gene-score pairs, so each group is split into
    value ranges for ranking.
    """
    warehouse = open_warehouse(spark, source)
    genes = get_specimen_readings(warehouse, GENE).toDF("SampleID", "TargetGene", "X")
    scores = get_specimen_readings(warehouse, HISTO).toDF("SampleID", "Score", "Y")
    group_keys = ["TargetGene", "Score"]
    pairs = materialize(genes.join(scores, "SampleID").drop("SampleID"))
    unpivoted_df = pairs.selectExpr(
        *group_keys, "stack(2, 'X', X, 'Y', Y) AS (Axis, Value)"
    )
    ranks = materialize(
        compute_value_ranks(unpivoted_df, [*group_keys, "Axis"], "Value")
    )
    for axis in ("X", "Y"):
        centred_ranks = ranks.filter(f"Axis = '{axis}'").selectExpr(
            *group_keys,
            f"Value AS {axis}",
            f"Before + Ties / 2 - Total / 2 AS Centred{axis}",
        )
        pairs = pairs.join(centred_ranks, [*group_keys, axis])
    denominator = "sqrt(sum(CentredX * CentredX) * sum(CentredY * CentredY))"
    return (
        pairs.groupBy(*group_keys)
        .agg(
            expr("count(*) AS Specimens"),
            expr(f"try_divide(sum(CentredX * CentredY), {denominator}) AS Spearman"),
        )
        .filter(col("Specimens") >= min_specimens)
    )


def genus_gene_correlation(
    spark: SparkSession, source: Source, min_found: int = 5
) -> DataFrame:
    """Compute Pearson correlations between genus relative abundance and gene readings by gut site.

    Samples without a genus count as zero abundance, but those rows are never materialized: the
    moments of samples containing the genus are combined with the moments of all samples.
    """
    warehouse = open_warehouse(spark, source)
    abundance = compute_genus_abundance(warehouse)
    # Use the null genus as an all-samples group (one row each) instead of unclassified abundance.
    expanded_df = abundance.selectExpr(
        "SampleID",
        "Share",
        "stack(2, Genus, Genus IS NOT NULL, NULL, Counted = 1) (Genus, Listed)",
    ).filter("Listed")
    genes = get_specimen_readings(warehouse, GENE).toDF(
        "SampleID", "TargetGene", "Reading"
    )
    moments = materialize(
        expanded_df.join(genes, "SampleID")
        .groupBy(extract_site("SampleID").alias("Site"), "TargetGene", "Genus")
        .agg(
            expr("count(*) AS FoundIn"),
            expr("avg(Share) AS MeanShare"),
            expr("avg(Reading) AS MeanReading"),
            expr(
                "if(max(Share) - min(Share) > 1e-14 * max(Share), var_pop(Share), 0) AS Spread"
            ),
            expr(
                "if(max(Reading) > min(Reading), var_pop(Reading), 0) AS ReadingSpread"
            ),
            expr("covar_pop(Share, Reading) AS Covariance"),
        )
    )
    overall_moments = moments.filter("Genus IS NULL").selectExpr(
        "Site",
        "TargetGene",
        "FoundIn Samples",
        "MeanReading Centre",
        "ReadingSpread Variance",
    )
    prevalence = "FoundIn / Samples"
    covariance = f"{prevalence} * (Covariance + MeanShare * (MeanReading - Centre))"
    abundance_variance = (
        f"{prevalence} * (Spread + (1 - {prevalence}) * MeanShare * MeanShare)"
    )
    return (
        moments.filter(f"Genus IS NOT NULL AND FoundIn >= {min_found}")
        .join(overall_moments, ["Site", "TargetGene"])
        .selectExpr(
            *("Site", "TargetGene", "Genus", "Samples", "FoundIn"),
            f"try_divide({covariance}, sqrt({abundance_variance} * Variance)) AS Pearson",
        )
    )
