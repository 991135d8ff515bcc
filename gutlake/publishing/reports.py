"""SQL reports that query registered tables the same way downstream consumers do."""

from pyspark.sql import DataFrame, SparkSession

from gutlake.plans.cohorts import PROD, members
from gutlake.sinks.tables import Destination, publish
from gutlake.sources.warehouse import Source, open_warehouse

# Spark's median() buffers all values of a group in one task. This query instead bins the values
# into narrow bands, finds the band containing the median, and ranks only the values within it.
DIVERSITY_BY_TREATMENT_SQL = """
WITH samples AS (
    SELECT struct(ProjectID, TreatmentNumber, Age, SampleLocation) AS Arm, AnimalID,
           AlphaShannon, AlphaObserved
    FROM IDENTIFIER(:published)
),
tallies AS (
    SELECT Arm, AlphaShannon, rint(AlphaShannon * 4096) AS Band, count(*) AS Ties
    FROM samples
    WHERE AlphaShannon IS NOT NULL
    GROUP BY Arm, AlphaShannon
),
bands AS (
    SELECT Arm, Band, sum(Ties) AS Inside,
           sum(sum(Ties)) OVER (PARTITION BY Arm ORDER BY Band) - sum(Ties) AS Below,
           sum(sum(Ties)) OVER (PARTITION BY Arm) AS Total
    FROM tallies
    GROUP BY Arm, Band
),
near_middle AS (
    SELECT Arm, AlphaShannon, Total, Ties,
           Below + sum(Ties) OVER (PARTITION BY Arm, Band ORDER BY AlphaShannon) AS Through
    FROM tallies JOIN bands USING (Arm, Band)
    WHERE Total BETWEEN 2 * Below AND 2 * (Below + Inside)
),
medians AS (
    SELECT Arm, avg(AlphaShannon) AS MedianShannon
    FROM near_middle
    WHERE Total BETWEEN 2 * (Through - Ties) AND 2 * Through
    GROUP BY Arm
),
summaries AS (
    SELECT Arm, count(*) AS Samples, count(DISTINCT AnimalID) AS Animals,
           avg(AlphaShannon) AS MeanShannon, stddev_samp(AlphaShannon) AS SdShannon,
           avg(AlphaObserved) AS MeanObserved
    FROM samples
    GROUP BY Arm
)
SELECT Arm.*, Samples, Animals, MeanShannon, MedianShannon, SdShannon, MeanObserved
FROM summaries LEFT JOIN medians USING (Arm)
"""


def diversity_by_treatment(spark: SparkSession, table: str) -> DataFrame:
    """Summarize reported diversity by project, treatment, age and site.

    ``table`` can be any production sample table.
    """
    return spark.sql(DIVERSITY_BY_TREATMENT_SQL, args={"published": table})


def query_published_treatments(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Publish all sequenced farm samples with their kits, and compare treatments on that table."""
    warehouse = open_warehouse(spark, source)
    destination = destination or Destination.scratch(spark, "treatments")
    kit_columns = (
        "KitID",
        "Treatment",
        "TreatmentNumber",
        "Age",
        "Farm",
        "FarmLocation",
    )
    animals = members(warehouse, PROD, "AnimalID", *kit_columns)
    samples = warehouse.table("microbiome", finite=True).join(animals, "AnimalID")
    table = destination.table("sequenced_samples")
    publish(samples, destination.path("datasets/sequenced_samples"), table)
    return diversity_by_treatment(spark, table)
