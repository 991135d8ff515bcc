"""Registry of streaming jobs and their source tables."""

from gutlake.plans.assays import ASSAY_LETTERS
from gutlake.sources.warehouse import Warehouse
from gutlake.streaming.assays import (
    start_gene_reading_upserts,
    pair_assays,
    track_project_progress,
)
from gutlake.streaming.counts import start_cell_upserts, ingest_counts
from gutlake.streaming.running import RunningJob, read_landing_stream

# Source tables that each job streams from the landing zone.
STREAMS = {
    "otu_cells": ("otucount",),
    "count_intake": ("otucount",),
    "gene_readings": ("geneexpression",),
    "assay_pairing": tuple(ASSAY_LETTERS),
    "project_progress": ("microbiome",),
}


def start_stream(
    name: str, warehouse: Warehouse, landing_path: str, folder: str
) -> RunningJob:
    """Start or resume a job that reads ``<landing_path>/<table>`` and writes to ``folder``."""
    streams = {
        table: read_landing_stream(warehouse.spark, table, f"{landing_path}/{table}")
        for table in STREAMS[name]
    }
    match name:
        case "otu_cells":
            return start_cell_upserts(streams["otucount"], warehouse, folder)
        case "count_intake":
            return ingest_counts(streams["otucount"], folder)
        case "gene_readings":
            return start_gene_reading_upserts(streams["geneexpression"], folder)
        case "assay_pairing":
            return pair_assays(streams, folder)
        case "project_progress":
            return track_project_progress(streams["microbiome"], warehouse, folder)
