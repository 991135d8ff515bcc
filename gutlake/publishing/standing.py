"""Predefined publishing jobs, each with a default list of projects that can be overridden.

The published tables have data-dependent columns. These jobs return the registered data with a
fixed schema that downstream steps can rely on.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gutlake.plans.otu_matrix import unpivot_matrix
from gutlake.plans.sample_tables import MeasureColumns
from gutlake.publishing.project import Request, publish_request
from gutlake.sinks.tables import Destination
from gutlake.sources.warehouse import Source, open_warehouse


def publish_prod_full_data(
    spark: SparkSession,
    source: Source,
    destination: Destination | None = None,
    projects: Sequence[str] = ("P000001", "P000003"),
) -> DataFrame:
    """Publish a production sample table and return it with genes and scores nested in arrays."""
    warehouse = open_warehouse(spark, source)
    request = Request(projects, "prod")
    measures = MeasureColumns.discover(warehouse)
    destination = destination or Destination.scratch(spark, request.table)
    return measures.nest(publish_request(warehouse, destination, request, measures))


def publish_pets_full_data(
    spark: SparkSession,
    source: Source,
    destination: Destination | None = None,
    projects: Sequence[str] = ("P000002",),
) -> DataFrame:
    """Publish a pet sample table and return its rows."""
    return _publish(spark, source, destination, Request(projects, "pets"))


def publish_prod_otu_matrix(
    spark: SparkSession,
    source: Source,
    destination: Destination | None = None,
    projects: Sequence[str] = ("P000001",),
) -> DataFrame:
    """Publish a production OTU matrix and return it unpivoted to one row per cell."""
    return unpivot_matrix(
        _publish(spark, source, destination, Request(projects, "prod", otu=True))
    )


def publish_pets_otu_matrix(
    spark: SparkSession,
    source: Source,
    destination: Destination | None = None,
    projects: Sequence[str] = ("P000002",),
) -> DataFrame:
    """Publish a pet OTU matrix and return it unpivoted to one row per cell."""
    return unpivot_matrix(
        _publish(spark, source, destination, Request(projects, "pets", otu=True))
    )


def _publish(
    spark: SparkSession,
    source: Source,
    destination: Destination | None,
    request: Request,
) -> DataFrame:
    destination = destination or Destination.scratch(spark, request.table)
    return publish_request(open_warehouse(spark, source), destination, request)
