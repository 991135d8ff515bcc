"""Publish a single request: the sample table or OTU matrix for one or more projects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gutlake.functions.names import is_table_name
from gutlake.plans.cohorts import KINDS, PETS
from gutlake.plans.otu_matrix import otu_matrix
from gutlake.plans.sample_tables import (
    MeasureColumns,
    build_pet_samples,
    build_prod_samples,
)
from gutlake.sinks.tables import Destination, publish
from gutlake.sources.warehouse import Warehouse

# Folders and table name suffixes that downstream consumers of the two datasets depend on.
SAMPLE_FOLDER = "projects/full-data"
SAMPLE_TABLE_ENDING = "_full_data"
MATRIX_FOLDER = "projects/otu-data"
MATRIX_TABLE_ENDING = "_otu_count"


class InvalidRequest(ValueError):
    """Raised when a request has an invalid study kind, project list or output name."""


@dataclass(frozen=True)
class Request:
    """A publishing request, validated on construction so that it fails before any I/O.

    ``name`` is the output name and defaults to the first project. ``strict`` excludes visits that
    the projects' pets made for other projects. ``by_otu`` sorts a matrix by OTU, and
    ``max_samples`` rejects a matrix with more sample columns than its consumers can handle.
    """

    projects: Sequence[str]
    kind: str
    otu: bool = False
    name: str | None = None
    strict: bool = False
    by_otu: bool = False
    max_samples: int | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise InvalidRequest(
                f"the type must be one of {', '.join(KINDS)}, not {self.kind!r}"
            )
        if isinstance(self.projects, str) or not self.projects:
            raise InvalidRequest("a request needs a list of at least one project")
        if not is_table_name(self.output_name):
            raise InvalidRequest(
                f"{self.output_name!r} can't name a table; give a name of ASCII letters, "
                "digits and underscores"
            )

    @property
    def output_name(self) -> str:
        return self.projects[0] if self.name is None else self.name

    @property
    def folder(self) -> str:
        return f"{MATRIX_FOLDER if self.otu else SAMPLE_FOLDER}/{self.output_name}"

    @property
    def table(self) -> str:
        return self.output_name + (
            MATRIX_TABLE_ENDING if self.otu else SAMPLE_TABLE_ENDING
        )


def build_dataset(
    warehouse: Warehouse, request: Request, measures: MeasureColumns | None = None
) -> DataFrame:
    """Build the dataset for a request.

    Pass ``measures`` to specify the gene and score columns and skip the scan that discovers them.
    """
    kind = KINDS[request.kind]
    if request.otu:
        layout_options = request.by_otu, request.max_samples
        return otu_matrix(
            warehouse, kind, request.projects, request.strict, *layout_options
        )
    if kind is PETS:
        return build_pet_samples(warehouse, request.projects, request.strict)
    measures = measures or MeasureColumns.discover(warehouse)
    return measures.widen(build_prod_samples(warehouse, request.projects))


def publish_request(
    warehouse: Warehouse,
    destination: Destination,
    request: Request,
    measures: MeasureColumns | None = None,
) -> DataFrame:
    """Build, write and register the dataset for a request, and return the registered table."""
    dataset = build_dataset(warehouse, request, measures)
    return publish(
        dataset, destination.path(request.folder), destination.table(request.table)
    )


def publish_project(
    warehouse: Warehouse,
    destination: Destination,
    project: str,
    kind: str,
    otu: bool = False,
) -> DataFrame:
    """Publish a project's sample table or, with ``otu``, its matrix. ``kind`` is prod or pets."""
    return publish_request(warehouse, destination, Request([project], kind, otu))
