"""Tests for auditing an output root that contains many matrices."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gutlake.publishing.audit import audit_matrices
from gutlake.publishing.project import MATRIX_FOLDER
from gutlake.sources.warehouse import Warehouse
from tests.helpers import sorted_tuples


def test_file_listing_uses_fewer_tasks_than_folders(spark, tables, destination):
    projects = [f"P{n}" for n in range(200)]
    for project in projects:
        folder = Path(destination.path(f"{MATRIX_FOLDER}/{project}"))
        folder.mkdir(parents=True)
        pq.write_table(
            pa.table({"OTU": ["o1"], "A1C": [1.0]}), folder / "matrix.parquet"
        )
    warehouse = Warehouse.from_parquet(
        spark, tables(kits_prod=list(zip(projects, projects)))
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    sc.setLocalProperty("spark.jobGroup.id", "audit")
    try:
        report = sorted_tuples(audit_matrices(warehouse, destination))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert report == [(project, 1, 0, 1, 0, "stale") for project in sorted(projects)]
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("audit"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < len(projects)
