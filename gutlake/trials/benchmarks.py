"""Cross-study benchmarks: reference ranges, percentile ranks and sample volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx, year

from gutlake.functions.dates import typed_date
from gutlake.operators.joins import salted_join
from gutlake.operators.ranking import compute_value_ranks
from gutlake.operators.sets import union_all
from gutlake.plans.assays import ASSAYS, load_readings
from gutlake.plans.cohorts import KINDS, PROD, get_cohort, members
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def diversity_percentile_benchmark(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each farm sample's exact diversity percentile within its animal type and location."""
    warehouse = open_warehouse(spark, source)
    group_keys = ["AnimalType", "SampleLocation"]
    sample_cols = ("SampleID", "AnimalID", "SampleLocation", "AlphaShannon")
    samples = materialize(
        warehouse.table("microbiome", *sample_cols, finite=True)
        .join(get_cohort(warehouse, PROD), "AnimalID")
        .join(warehouse.table("projects", "ProjectID", "AnimalType"), "ProjectID")
        .selectExpr("SampleID AS RawSampleID", "ProjectID", *group_keys, "AlphaShannon")
        .dropna()
    )
    ranks = compute_value_ranks(samples, group_keys, "AlphaShannon")
    return salted_join(samples, ranks, [*group_keys, "AlphaShannon"]).selectExpr(
        *samples.columns,
        "Total AS Peers",
        "100 * (Before + Ties / 2) / Total AS Percentile",
    )


def approx_reference_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate the median and central 95% range of each gene and tissue score by location."""
    warehouse = open_warehouse(spark, source)
    group_keys = ["Assay", "Label", "SampleLocation"]
    readings = union_all(
        load_readings(warehouse, assay, finite=True).select(*group_keys, "Value")
        for assay in ASSAYS
    )
    quantiles = percentile_approx("Value", [0.025, 0.5, 0.975], QUANTILE_ACCURACY)
    return (
        readings.dropna(subset=["Label", "Value"])
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS Readings"),
            quantiles[0].alias("RangeLow"),
            quantiles[1].alias("RangeMedian"),
            quantiles[2].alias("RangeHigh"),
        )
    )


def client_sample_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct projects, animals and sequenced samples by client-year, client and overall."""
    warehouse = open_warehouse(spark, source)
    # Each sample belongs to one animal, so sample counts can be summed over distinct animals.
    sample_counts = (
        warehouse.table("microbiome", "AnimalID").groupBy("AnimalID").count()
    )
    projects = warehouse.table("projects").select(
        "ProjectID", "Client", year(typed_date("SamplingDate")).alias("SamplingYear")
    )
    animals = union_all(members(warehouse, kind, "AnimalID") for kind in KINDS.values())
    unpivot_expr = "stack(2, ProjectID, NULL, 0L, NULL, AnimalID, count)"
    rollup = "stack(3, 'year', Client, SamplingYear, 'client', Client, NULL, 'all', NULL, NULL)"
    expanded_df = (
        animals.join(sample_counts, "AnimalID")
        .join(projects, "ProjectID")
        .selectExpr(
            "Client", "SamplingYear", f"{unpivot_expr} AS (Project, Animal, Samples)"
        )
        .selectExpr(
            f"{rollup} AS (Level, Client, SamplingYear)", "Project", "Animal", "Samples"
        )
    )
    default_total = spark.sql("SELECT 'all' AS Level, 0L AS Samples")
    return (
        expanded_df.unionByName(default_total, allowMissingColumns=True)
        .distinct()
        .groupBy("Level", "Client", "SamplingYear")
        .agg(
            expr("count(Project) AS Projects"),
            expr("count(Animal) AS Animals"),
            expr("sum(Samples) AS Samples"),
        )
    )
