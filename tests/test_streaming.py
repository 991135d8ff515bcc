"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gutlake.plans.assays import ASSAY_LETTERS
from gutlake.sinks.upserts import UpsertTable
from gutlake.sources.warehouse import Warehouse
from gutlake.streaming import counts as count_streams
from gutlake.streaming.assays import (
    start_gene_reading_upserts,
    pair_assays,
    track_project_progress,
)
from gutlake.streaming.counts import start_cell_upserts, ingest_counts
from gutlake.streaming.running import STATE_SETTINGS, read_landing_stream
from tests.helpers import (
    SimulatedCrash,
    run_reference_query,
    assert_same_rows,
    executed_plan,
    make_raw_table,
    sorted_tuples,
)

NAN = float("nan")


class LandingZone:
    """A landing zone with one folder per table, where files are delivered atomically."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.job = str(folder / "job")

    def stream(self, table: str):
        (self.folder / table).mkdir(exist_ok=True)
        return read_landing_stream(self.spark, table, str(self.folder / table))

    def deliver(self, table: str, rows: list[tuple] | pa.Table) -> None:
        staging_path = self.folder / "staged.parquet"
        pq.write_table(
            make_raw_table(table, rows) if isinstance(rows, list) else rows,
            staging_path,
        )
        staging_path.rename(
            self.folder
            / table
            / f"{len(list(self.folder.glob('*/*.parquet')))}.parquet"
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


def test_upserts_replace_rows_across_replays_and_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key long, value long", ["key"], compact_every=2
    )
    assert table.read().isEmpty()

    for version in (0, 1, 2, 2, 3, 3):
        updates_df = spark.range(version, version + 2)
        table.upsert(
            updates_df.selectExpr("id AS key", f"{version}L AS value"), version
        )

    assert sorted_tuples(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    active_folders = {
        str(Path(path).parent).removeprefix("file:")
        for path in table.read().inputFiles()
    }
    assert active_folders == {f"{tmp_path}/snapshots/2", f"{tmp_path}/changes/3"}
    assert table.superseded_folders() == [
        f"{tmp_path}/changes/0",
        f"{tmp_path}/changes/1",
    ]


def test_upsert_deletes_only_expired_versions_from_current_run(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), "key long", ["key"]).upsert(
        spark.range(1).toDF("key"), 0
    )
    table = UpsertTable(spark, str(tmp_path), "key long", ["key"], compact_every=1)
    for version in 1, 2, 3:
        table.upsert(spark.range(version, version + 1).toDF("key"), version)

    retained_folders = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")
    )
    assert retained_folders == [
        "changes/0",
        "changes/2",
        "changes/3",
        "snapshots/2",
        "snapshots/3",
    ]
    assert table.read().count() == 4


def test_read_ignores_uncommitted_upsert(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key long", ["key"])
    table.upsert(spark.range(1).toDF("key"), version=0)
    (tmp_path / "changes" / "1").mkdir()
    (tmp_path / "changes" / "1" / "part-0.parquet").write_bytes(b"torn")
    assert sorted_tuples(table.read()) == [(0,)]


def test_cell_stream_recovers_from_crash_between_upsert_and_checkpoint(
    spark, odd, landing, monkeypatch
):
    warehouse = Warehouse.from_parquet(spark, odd)
    counts = pq.read_table(f"{odd}/otucount.parquet")
    original_upsert = UpsertTable.upsert

    def upsert_and_crash(table, df, version):
        original_upsert(table, df, version)
        raise SimulatedCrash

    with start_cell_upserts(landing.stream("otucount"), warehouse, landing.job) as job:
        landing.deliver("otucount", counts[:1000])
        job.catch_up()
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(UpsertTable, "upsert", upsert_and_crash)
            landing.deliver("otucount", counts[1000:3000])
            job.catch_up()
    landing.deliver("otucount", counts[3000:])
    with start_cell_upserts(landing.stream("otucount"), warehouse, landing.job) as job:
        job.catch_up()

    assert_same_rows(
        job.table.read().toArrow(),
        pa.Table.from_pylist(run_reference_query(odd, "FROM farm_cells")),
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_cell_state_store_excludes_pet_and_unclassified_counts(spark, tables, landing):
    folder = tables(
        kits_prod=[("K1", "P1")], animals_prod=[("A1", None, "K1")], taxonomy=[("o1",)]
    )
    warehouse = Warehouse.from_parquet(spark, folder)
    with start_cell_upserts(landing.stream("otucount"), warehouse, landing.job) as job:
        landing.deliver(
            "otucount", [("A1C-M", "o1", 1), ("A1C-M", "o9", 2), ("D1_01F-M", "o1", 3)]
        )
        job.catch_up()

    state_df = spark.read.load(f"{landing.job}/cells-progress", "statestore")
    assert sorted_tuples(state_df, "key.*") == [("A1C", "o1")]


def test_ingest_routes_each_row_once_and_detects_duplicates_across_restarts(
    spark, landing
):
    valid_rows = [("A1C-M", "o1", 5.0, None), ("A1C-M", "o2", 0.0, "k")]
    invalid_rows = [
        ("A1C-M", "o1", NAN, "k"),
        ("A1C-M", None, 1.0, "k"),
        ("BLANK", "o1", 1.0, "k"),
    ]
    for rows in (valid_rows + invalid_rows, valid_rows[:1] * 2 + invalid_rows[:1]):
        with ingest_counts(landing.stream("otucount"), landing.job) as job:
            landing.deliver("otucount", rows)
            job.catch_up()
        sources = [
            source
            for q in job.queries
            for progress in q.recentProgress
            for source in progress.sources
        ]
        rows_read = sum(
            source.numInputRows
            for source in sources
            if "/otucount" in source.description
        )
        assert rows_read == len(rows)

    assert sorted_tuples(job.table.read()) == [
        ("A1C-M", 7, 3, 2, 15.0),
        ("BLANK", 1, 1, 0, 0.0),
    ]
    accepted_df = spark.read.parquet(f"{landing.job}/accepted").drop("Batch")
    assert sorted_tuples(accepted_df) == valid_rows[:1] * 3 + valid_rows[1:]
    assert spark.read.parquet(f"{landing.job}/quarantine").count() == 4


def test_ingest_keeps_state_per_sample_and_detects_duplicates_in_long_history(
    spark, landing
):
    history = [("A1C-M", f"o{n}", 1.0, f"k{n}") for n in range(100)] + [
        ("A1C-M", "o", 0.0, None)
    ]
    late_rows = [history[7], ("A1C-M", "o8", 2.0, "k8"), ("A1C-M", "o", -0.0, None)]
    with ingest_counts(landing.stream("otucount"), landing.job) as job:
        for rows in (
            history,
            late_rows + [("A2C-M", "o7", 1.0, "k7")] * 2,
            history[-1:],
        ):
            landing.deliver("otucount", rows)
            job.catch_up()

    assert sorted_tuples(job.table.read()) == [
        ("A1C-M", 105, 0, 3, 103.0),
        ("A2C-M", 2, 0, 1, 2.0),
    ]
    state_operators = [
        op
        for q in job.queries
        for progress in q.recentProgress
        for op in progress.stateOperators
    ]
    assert max(op.numRowsUpdated for op in state_operators) == 2


def test_ingest_scans_accepted_rows_once_per_batch(spark, landing, monkeypatch):
    plans = []

    def capture_plans(target, name: str) -> None:
        original_action = getattr(target, name)

        def wrapper(df, *args):
            plans.append(executed_plan(df))
            return original_action(df, *args)

        monkeypatch.setattr(target, name, wrapper)

    capture_plans(count_streams, "replace_folder")
    for name in "count", "collect":
        capture_plans(type(spark.range(0)), name)
    with ingest_counts(landing.stream("otucount"), landing.job) as job:
        for _ in range(2):
            landing.deliver("otucount", [("A1C-M", "o1", 1.0, "k")])
            job.catch_up()

    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("UniqueKey#" in scan and "Batch#" in scan for scan in scans) == 2
    assert sorted_tuples(job.table.read()) == [("A1C-M", 2, 0, 1, 2.0)]


def test_ingest_detects_duplicates_after_edge_case_batches_and_deleted_extents(landing):
    null_key_row = ("A1C-M", "o1", 1.0, None)
    empty_key_row = ("A1C-M", "o1", 1.0, "")
    with ingest_counts(landing.stream("otucount"), landing.job) as job:
        for rows in (
            [],
            [(None, "o1", 1.0, "k")],
            [null_key_row],
            [empty_key_row],
            [null_key_row, empty_key_row],
        ):
            landing.deliver("otucount", rows)
            job.catch_up()
        shutil.rmtree(f"{landing.job}/extents", ignore_errors=True)
        landing.deliver("otucount", [null_key_row, empty_key_row])
        job.catch_up()

    assert sorted_tuples(job.table.read()) == [
        (None, 1, 1, 0, 0.0),
        ("A1C-M", 6, 0, 4, 6.0),
    ]


def test_ingest_recovers_from_crash_after_writing_accepted_rows(landing, monkeypatch):
    original_replace_folder = count_streams.replace_folder

    def write_and_crash(df, path):
        original_replace_folder(df, path)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(count_streams, "replace_folder", write_and_crash)
        with ingest_counts(landing.stream("otucount"), landing.job) as job:
            landing.deliver("otucount", [("A1C-M", "o1", 1.0, "k")] * 2)
            job.catch_up()
    with ingest_counts(landing.stream("otucount"), landing.job) as job:
        job.catch_up()

    assert sorted_tuples(job.table.read()) == [("A1C-M", 2, 0, 1, 2.0)]


def test_late_gene_reading_with_lower_key_replaces_selected_reading(landing):
    def make_reading(value: float, key: str) -> tuple:
        return "A1C-G", None, None, None, "IL10", value, key

    results = []
    for rows in (
        [make_reading(4, "k5")],
        [make_reading(9, "k2"), make_reading(7, "k2"), make_reading(NAN, "k1")],
    ):
        with start_gene_reading_upserts(
            landing.stream("geneexpression"), landing.job
        ) as job:
            landing.deliver("geneexpression", rows)
            job.catch_up()
            results += sorted_tuples(job.table.read().drop("RawSampleID", "TargetGene"))

    assert results == [(4.0, "k5", 1, 4.0, 4.0), (7.0, "k2", 3, 4.0, 9.0)]


def test_pair_assays_reports_pending_assays_per_specimen(landing):
    with pair_assays(
        {name: landing.stream(name) for name in ASSAY_LETTERS}, landing.job
    ) as job:
        landing.deliver("histo", [("A1C-H",), ("A1C",), (None,), ("A2C-G",)])
        job.catch_up()
        assert sorted_tuples(job.table.read()) == [
            ("A1C", 0, 0, 2, "MG"),
            ("A2C-G", 0, 0, 1, "MG"),
        ]

        landing.deliver("microbiome", [("A1C-M",)])
        landing.deliver("geneexpression", [("A1C-G",)])
        job.catch_up()
        assert sorted_tuples(job.table.read())[0] == ("A1C", 1, 1, 2, "")


def test_progress_initializes_all_projects_and_ignores_duplicates(
    spark, tables, landing
):
    folder = tables(
        kits_prod=[("K1", "P1"), ("K2", "P2")],
        animals_prod=[("A1", None, "K1"), ("A2", None, "K1"), ("A3", None, "K2")],
    )
    warehouse = Warehouse.from_parquet(spark, folder)
    startup_snapshots = []
    first_batch = [("A1C-M", "A1", "R9"), ("X", "unknown", "R99")]
    for rows in (
        first_batch,
        first_batch + [("A1I-M", "A1", "R10"), ("A1J-M", "A1", None)],
    ):
        with track_project_progress(
            landing.stream("microbiome"), warehouse, landing.job
        ) as job:
            startup_snapshots.append(sorted_tuples(job.table.read()))
            landing.deliver("microbiome", rows)
            job.catch_up()

    p2_initial_row = ("P2", 1, 0, 0, 0, None)
    assert startup_snapshots == [
        [("P1", 2, 0, 0, 0, None), p2_initial_row],
        [("P1", 2, 1, 1, 1, "R9"), p2_initial_row],
    ]
    assert sorted_tuples(job.table.read()) == [("P1", 2, 1, 3, 2, "R9"), p2_initial_row]
