"""Publish all projects in one pass, as a single registered dataset partitioned by project.

The warehouse isn't partitioned by project, so publishing even one project scans all warehouse
files. These jobs share a single scan across all projects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from gutlake.functions.names import folder_name
from gutlake.operators.joins import broadcast_if_small, fits_broadcast
from gutlake.plans.cohorts import PETS, PROD, Kind, members
from gutlake.plans.otu_tables import (
    CELL_COLUMNS,
    build_project_cells,
    build_visit_cells,
)
from gutlake.plans.sample_tables import (
    build_pet_samples,
    build_pet_samples_by_project,
    build_prod_samples,
)
from gutlake.session import partition_count_for_rows
from gutlake.sinks.tables import (
    PROJECT_PARTITION_COLUMN,
    Destination,
    repartition_by_project,
    publish_by_project,
)
from gutlake.sources.schemas import RANKS
from gutlake.sources.warehouse import Source, Warehouse, open_warehouse
from gutlake.storage import materialize

MEMBERS_PER_FILE = 2000


def prod_full_data_all_projects(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Publish all production sample tables, with genes and scores as arrays."""
    samples = build_prod_samples(open_warehouse(spark, source))
    return _publish(repartition_by_project(samples), destination, "prod_samples")


def pets_full_data_all_projects(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Publish all pet sample tables.

    Rows where ``PublishedFor`` differs from ``ProjectID`` leak a shared pet's data across projects.
    """
    samples = build_pet_samples_by_project(open_warehouse(spark, source))
    return _publish(
        repartition_by_project(samples, "PublishedFor"), destination, "pet_samples"
    )


def pets_full_data_strict(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Publish all pet sample tables without exposing other projects' visits to a client."""
    samples = build_pet_samples(open_warehouse(spark, source), strict=True)
    return _publish(repartition_by_project(samples), destination, "pet_samples_strict")


def prod_otu_cells_all_projects(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Publish all production abundances in long format, which supports any number of samples."""
    cells = build_annotated_cells(open_warehouse(spark, source), PROD)
    return _publish(cells, destination, "prod_otu_cells")


def pets_otu_cells_all_projects(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Publish all pet abundances in long format, with a pet's samples in each of its projects."""
    cells = build_annotated_cells(open_warehouse(spark, source), PETS)
    return _publish(cells, destination, "pet_otu_cells")


def pets_otu_cells_strict(
    spark: SparkSession, source: Source, destination: Destination | None = None
) -> DataFrame:
    """Publish all pet abundances in long format, with each sample only in its visit's project."""
    cells = build_visit_cells(open_warehouse(spark, source))
    return _publish(repartition_by_project(cells), destination, "pet_otu_cells_strict")


def build_annotated_cells(warehouse: Warehouse, kind: Kind) -> DataFrame:
    """Build cells partitioned by project and annotated with taxonomic ranks.

    The ranks dominate row size, so they are joined after the last shuffle if the taxonomy is small
    enough to broadcast.
    """
    cells = build_project_cells(warehouse, kind)
    taxonomy = materialize(warehouse.table("taxonomy"))
    if fits_broadcast(taxonomy):
        annotated = _repartition_by_enrolment(warehouse, kind, cells).join(
            broadcast(taxonomy), "OTU"
        )
    else:
        annotated = _repartition_by_enrolment(
            warehouse, kind, cells.join(taxonomy, "OTU")
        )
    return annotated.select(*CELL_COLUMNS, *RANKS, PROJECT_PARTITION_COLUMN)


def _repartition_by_enrolment(
    warehouse: Warehouse, kind: Kind, cells: DataFrame
) -> DataFrame:
    """Hash-partition cells by project, salting large projects according to their member count.

    ``repartition_by_project`` would compute the cells twice in order to sample range boundaries.
    A sample has at most one cell per OTU, so the number of animals or visits estimates a project's
    size well enough to choose its partition count.
    """
    members_by_project = members(warehouse, kind).groupBy("ProjectID")
    file_counts = members_by_project.agg(
        expr(f"ceil(count(*) / {MEMBERS_PER_FILE}) AS Files")
    )
    num_partitions = partition_count_for_rows(
        warehouse.spark, warehouse.rows("otucount").count()
    )
    return (
        cells.join(
            broadcast_if_small(file_counts.filter("Files > 1")), "ProjectID", "left"
        )
        .repartition(
            num_partitions, "ProjectID", expr("pmod(xxhash64(SampleID), Files)")
        )
        .withColumn(PROJECT_PARTITION_COLUMN, folder_name("ProjectID"))
    )


def _publish(
    dataset: DataFrame, destination: Destination | None, name: str
) -> DataFrame:
    destination = destination or Destination.scratch(dataset.sparkSession, name)
    path = destination.path(f"datasets/{name}")
    return publish_by_project(dataset, path, destination.table(name))
