"""Abundance data used as input to the analyses.

Unlike the published cells, this data includes OTUs without taxonomy and samples without an animal.
Each value is the mean of the finite counts, and only positive means are kept. All per-sample steps
run after this aggregation, when a sample has at most one row per OTU regardless of how often it
was sequenced.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gutlake.functions.ids import extract_site
from gutlake.plans.cohorts import PROD, members
from gutlake.plans.otu_tables import filter_valid_counts
from gutlake.sources.warehouse import Warehouse

# Samples are compared within the same project and gut site.
SITE_GROUP_KEYS = ("ProjectID", "Site")
SAMPLE_KEYS = ("Donor", "SampleID")


def get_present_otus(counts: DataFrame) -> DataFrame:
    """Average ``Value`` per ``SampleID`` and ``OTU``, keeping only positive means."""
    return (
        counts.groupBy("SampleID", "OTU")
        .agg(expr("avg(Value) AS Value"))
        .filter("Value > 0")
    )


def get_sample_cells(
    warehouse: Warehouse, num_partitions: int | None = None
) -> DataFrame:
    """Return ``SampleID``, ``OTU`` and ``Value`` for all samples, averaged across reruns.

    Set ``num_partitions`` to repartition before aggregating, so that no task holds the cells of an
    entire input split.
    """
    counts = filter_valid_counts(warehouse.rows("otucount", finite=True))
    return get_present_otus(
        counts.repartition(num_partitions, "SampleID", "OTU")
        if num_partitions
        else counts
    )


def repartition_by_sample(
    cells: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Colocate each sample's cells for windows and aggregations over ``SAMPLE_KEYS``.

    The partition key is ``Donor``, the sample ID without its site letter. For farm samples this is
    the animal ID, so :func:`join_production_samples` reuses the same shuffle.
    """
    cells = cells.withColumn("Donor", PROD.animal_of("SampleID"))
    return (
        cells.repartition(num_partitions, "Donor")
        if num_partitions
        else cells.repartition("Donor")
    )


def with_relative_abundance(cells: DataFrame, taxon_col: str) -> DataFrame:
    """Add ``Share`` (relative abundance in the sample) and ``Counted`` (1 on one row per sample).

    Summing ``Counted`` gives the sample count in the same pass that aggregates the cells.
    """
    ordered_window = f"PARTITION BY {', '.join(SAMPLE_KEYS)} ORDER BY {taxon_col}"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return cells.selectExpr(
        "*",
        f"Value / sum(Value) OVER ({unbounded_window}) AS Share",
        f"int(row_number() OVER ({ordered_window}) = 1) AS Counted",
    )


def compute_genus_abundance(
    warehouse: Warehouse, num_partitions: int | None = None
) -> DataFrame:
    """Sum values per sample and ``Genus``, then apply :func:`with_relative_abundance`.

    Unclassified OTUs are grouped under a null genus. ``num_partitions`` sets the parallelism of
    each stage that holds the cells.
    """
    taxonomy = warehouse.table("taxonomy", "OTU", "Genus")
    cells = get_sample_cells(warehouse, num_partitions).join(taxonomy, "OTU", "left")
    # Relative abundance needs this sort anyway. A groupBy would build two hash tables before it.
    genus_window = f"PARTITION BY {', '.join(SAMPLE_KEYS)} ORDER BY Genus"
    genera = repartition_by_sample(cells, num_partitions).selectExpr(
        *SAMPLE_KEYS,
        "Genus",
        f"sum(Value) OVER ({genus_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS Value",
        f"row_number() OVER ({genus_window}) = rank() OVER ({genus_window}) AS FirstOfGenus",
    )
    return with_relative_abundance(
        genera.filter("FirstOfGenus").drop("FirstOfGenus"), "Genus"
    )


def build_sample_vectors(warehouse: Warehouse) -> DataFrame:
    """Return one row per sample with its ``Otus`` in ascending order and the matching ``Values``."""
    return (
        repartition_by_sample(get_sample_cells(warehouse))
        .groupBy(*SAMPLE_KEYS)
        .agg(expr("sort_array(collect_list(struct(OTU, Value))) AS Cells"))
        .selectExpr(*SAMPLE_KEYS, "Cells.OTU AS Otus", "Cells.Value AS Values")
    )


def join_production_samples(
    warehouse: Warehouse, samples: DataFrame, *columns: str
) -> DataFrame:
    """Keep production samples and add ``Site``, ``AnimalID``, ``ProjectID`` and ``columns``."""
    return join_farm_animals(samples, members(warehouse, PROD, "AnimalID", *columns))


def join_farm_animals(samples: DataFrame, animals: DataFrame) -> DataFrame:
    """Inner join samples to the given farm animals and add ``Site``."""
    # The samples are already partitioned by animal, so a broadcast join would not save a shuffle.
    joined = samples.withColumnRenamed("Donor", "AnimalID").join(
        animals.hint("merge"), "AnimalID"
    )
    return joined.withColumn("Site", extract_site("SampleID"))
