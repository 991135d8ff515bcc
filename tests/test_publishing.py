"""Tests for published files and catalog tables, including recovery after a crash."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from gutlake.crosscheck import load_statement
from gutlake.operators import joins
from gutlake.plans import otu_matrix
from gutlake.plans.cohorts import PETS, PROD
from gutlake.plans.otu_tables import build_project_cells
from gutlake.publishing import reruns
from gutlake.publishing.all_projects import prod_otu_cells_all_projects
from gutlake.publishing.audit import audit_matrices
from gutlake.publishing.backfill import Backfill, assign_matrix_folders
from gutlake.publishing.combine import COMBINED_FOLDER, combine_matrices
from gutlake.publishing.definitions import describe_matrix
from gutlake.publishing.project import (
    MATRIX_FOLDER,
    InvalidRequest,
    Request,
    publish_project,
    publish_request,
)
from gutlake.publishing.queue import publish_queue
from gutlake.publishing.withdrawal import withdraw_client_data
from gutlake.sinks import matrix_files
from gutlake.sinks import tables as table_sink
from gutlake.sinks.matrix_files import write_matrices
from gutlake.sinks.tables import Destination, TableConflict, publish
from gutlake.sources.schemas import RANKS, TABLES
from gutlake.sources.warehouse import Warehouse
from tests.helpers import (
    SimulatedCrash,
    run_reference_query,
    assert_same_rows,
    with_row_counter,
    run_sql,
    settings,
    stop,
    sorted_tuples,
)
from tests.studies import make_farm_study, make_sparse_reads

STUDIES = {
    "kits_prod": [("K1", "P1"), ("K2", "P2")],
    "animals_prod": [("A1", None, "K1"), ("A2", None, "K2")],
    "taxonomy": [("o1",), ("o2",)],
}
COUNTS = [("A1C-M", "o1", 10), ("A1C-M", "o1", 20), ("A2C-M", "o2", 7)]


@pytest.fixture
def studies(spark, tables):
    return lambda counts: Warehouse.from_parquet(
        spark, tables(**STUDIES, otucount=counts)
    )


def data_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each Parquet data file under a folder."""
    return {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.parquet")
    }


@pytest.mark.parametrize(
    ("project", "kind"),
    [
        ("P1", "Prod"),
        ("P1", ""),
        *((project, "pets") for project in ("P1/..", "P1-B", "P1\n", "")),
    ],
)
def test_invalid_request_is_rejected_before_reading(spark, destination, project, kind):
    with pytest.raises(InvalidRequest):
        publish_project(Warehouse(spark, stop), destination, project, kind)


def test_request_supports_custom_output_name_and_database(spark, studies, destination):
    request = Request(["P0-B", "P1", "P2"], "prod", otu=True, name="Both")

    publish_request(studies(COUNTS), Destination(destination.root, "clients"), request)

    assert spark.catalog.getTable("clients.Both_otu_count").tableType == "EXTERNAL"
    assert sorted_tuples(
        spark.sql("SELECT OTU, A1C, A2C FROM clients.Both_otu_count")
    ) == [
        ("o1", 15.0, 0.0),
        ("o2", 0.0, 7.0),
    ]
    assert ("classification", "parquet") in sorted_tuples(
        spark.sql("SHOW TBLPROPERTIES clients.Both_otu_count")
    )
    assert pq.read_table(destination.path("projects/otu-data/Both")).num_rows == 2


def test_queue_reports_rejections_but_raises_failures(spark, studies, destination):
    queue = [
        ("P1", "prod", True),
        ("P1", "Prod", True),
        ("P1", "pets", True),
        ("P2", "prod", True),
    ]

    assert sorted_tuples(publish_queue(studies(COUNTS), destination, queue)) == [
        (1, "published", "projects/otu-data/P1", "P1_otu_count", 1),
        (2, "rejected", None, None, None),
        (3, "published", "projects/otu-data/P1", "P1_otu_count", 0),
        (4, "published", "projects/otu-data/P2", "P2_otu_count", 1),
    ]
    with pytest.raises(SimulatedCrash):
        publish_queue(Warehouse(spark, stop), destination, queue)


def test_unsupported_column_type_is_rejected_before_writing(spark, destination):
    with pytest.raises(TypeError, match="bigint"):
        publish(spark.range(3), destination.path("numbers"), "numbers")
    assert not Path(destination.root).exists()


def test_publish_does_not_overwrite_managed_table(spark, destination):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        publish(spark.sql("SELECT 'x' AS text"), destination.path("text"), "precious")
    assert spark.table("precious").count() == 3


def test_project_ids_differing_only_in_case_raise_table_conflict(
    spark, studies, destination
):
    publish_project(studies(COUNTS), destination, "P1", "prod", otu=True)
    mtimes_before = data_file_mtimes(destination.root)

    with pytest.raises(TableConflict, match="would replace P1_otu_count"):
        publish_project(studies(COUNTS), destination, "p1", "prod", otu=True)

    assert (
        spark.table("P1_otu_count").count() == 1
        and data_file_mtimes(destination.root) == mtimes_before
    )


def test_failed_write_preserves_previously_published_table(spark, destination):
    numbers_df = spark.range(8, numPartitions=4)
    path = destination.path("numbers")
    publish(numbers_df.selectExpr("string(id) AS text"), path, "kept_numbers")
    mtimes_before = data_file_mtimes(destination.root)

    failing_df = numbers_df.selectExpr("if(id = 7, raise_error('torn'), 'new') AS text")
    with pytest.raises(Exception, match="torn"):
        publish(failing_df.coalesce(1), path, "kept_numbers")

    assert sorted_tuples(spark.table("kept_numbers")) == [(str(n),) for n in range(8)]
    assert data_file_mtimes(destination.root) == mtimes_before


@pytest.mark.parametrize("pivoted", [300, 1])
def test_matrix_is_sorted_by_otu_when_requested(
    spark, tables, destination, monkeypatch, pivoted
):
    monkeypatch.setattr(otu_matrix, "PIVOTED_SAMPLES", pivoted)
    monkeypatch.setattr(otu_matrix, "CELLS_PER_TASK", 50)
    otus = [f"OTU{n:04d}" for n in range(40)]
    folder = tables(
        **make_farm_study(make_sparse_reads(0, 5, density=1)),
        taxonomy=[(otu,) for otu in otus],
    )
    request = Request(["P1"], "prod", otu=True, by_otu=True)

    publish_request(Warehouse.from_parquet(spark, folder), destination, request)

    otus_per_file = [
        pq.read_table(path)["OTU"].to_pylist()
        for path in sorted(data_file_mtimes(destination.root))
    ]
    assert len(otus_per_file) > 1 and sum(otus_per_file, []) == otus


def test_rerun_recovers_from_crash_between_write_and_registration(
    spark, studies, destination, monkeypatch
):
    publish_project(studies(COUNTS), destination, "P1", "prod", otu=True)
    publish_project(studies(COUNTS), destination, "P2", "prod", otu=True)
    p1_mtimes, p2_mtimes = (
        data_file_mtimes(destination.path(f"{MATRIX_FOLDER}/{p}")) for p in ("P1", "P2")
    )
    updated_warehouse = studies([("A1I-M", "o1", 3), ("A1J-M", "o2", 4)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table_sink, "register", stop)
        publish_project(updated_warehouse, destination, "P1", "prod", otu=True)

    publish_project(updated_warehouse, destination, "P1", "prod", otu=True)

    assert sorted_tuples(describe_matrix(spark.table("P1_otu_count")))[:4] == [
        (1, "OTU", "string", None),
        (2, "A1I", "double", 3.0),
        (3, "A1J", "double", 4.0),
        (4, "Kingdom", "string", None),
    ]
    assert not any(path.exists() for path in p1_mtimes)
    assert data_file_mtimes(destination.path(f"{MATRIX_FOLDER}/P2")) == p2_mtimes


def test_all_projects_rerun_overwrites_rows_and_partitions(spark, studies, destination):
    prod_otu_cells_all_projects(spark, studies(COUNTS), destination)
    prod_otu_cells_all_projects(spark, studies(COUNTS[:2]), destination)

    assert sorted_tuples(spark.table("prod_otu_cells"), "ProjectID", "Value") == [
        ("P1", 15.0)
    ]
    dataset_mtimes = data_file_mtimes(destination.path("datasets/prod_otu_cells"))
    assert [path.parent.name for path in dataset_mtimes] == ["ProjectFolder=P1"]


def test_output_file_count_scales_with_project_size(spark, destination):
    project_expr = "if(id % 2 = 0, 'Large', concat('Small', id % 20)) AS ProjectID"
    skewed_df = spark.range(20_000, numPartitions=16).selectExpr(
        project_expr, "string(id) AS SampleID"
    )

    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        table_sink.write_by_project(skewed_df, destination.root)

    files_per_partition = Counter(
        path.parent.name for path in data_file_mtimes(destination.root)
    )
    assert files_per_partition.pop("ProjectFolder=Large") >= 3
    assert len(files_per_partition) == 10 and max(files_per_partition.values()) <= 2


def test_ranks_are_joined_when_taxonomy_exceeds_broadcast_threshold(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    actual = prod_otu_cells_all_projects(spark, odd).toArrow()
    assert_same_rows(
        actual, run_sql(odd, load_statement("prod_otu_cells_all_projects"))
    )


def test_backfill_resumes_without_rewriting_completed_projects(spark, odd, destination):
    warehouse = Warehouse.from_parquet(spark, odd)
    root = destination.path(MATRIX_FOLDER)
    expected = run_sql(odd, load_statement("backfill_otu_matrices"))
    # Simulate a run that wrote smaller files, corrupted one and crashed before saving progress.
    cells_df = build_project_cells(warehouse, PROD).join(
        assign_matrix_folders(warehouse, PROD), "ProjectID"
    )
    write_matrices(
        cells_df.checkpoint(), warehouse.table("taxonomy"), root, cells_per_file=500
    )
    min(data_file_mtimes(root)).write_bytes(b"torn")
    failed_run_mtimes = data_file_mtimes(root)

    backfill = Backfill(warehouse, destination, waves=3, cells_per_file=2000)
    completed_count = backfill.run(stop_after=1).count()
    rewritten_files = data_file_mtimes(root).items() - failed_run_mtimes.items()
    manifest = Backfill(warehouse, destination, waves=1, cells_per_file=2000).run()

    assert 0 < completed_count < expected.num_rows
    assert rewritten_files and rewritten_files <= data_file_mtimes(root).items()
    assert_same_rows(manifest.toArrow(), expected)
    for folder in Path(root).glob("[!_]*"):
        matrix = pq.read_table(folder)
        project = matrix.schema.metadata[b"project"].decode()
        (summary,) = (
            row for row in expected.to_pylist() if row["ProjectID"] == project
        )
        assert matrix.shape == (summary["Otus"], summary["Samples"] + 8)
        assert [matrix.column_names[0], *matrix.column_names[-7:]] == ["OTU", *RANKS]
        assert matrix["OTU"].to_pylist() == sorted(matrix["OTU"].to_pylist())


def test_resumed_backfill_skips_counts_scan_and_next_run_discovers_new_projects(
    spark, odd, studies, destination
):
    warehouse = Warehouse.from_parquet(spark, odd)
    Backfill(warehouse, destination, waves=2).run(stop_after=1)
    only_taxonomy = Warehouse.from_frames(
        spark, {"taxonomy": warehouse.rows("taxonomy")}
    )

    resumed_projects = set(
        sorted_tuples(Backfill(only_taxonomy, destination).run(), "ProjectID")
    )
    next_run_projects = set(
        sorted_tuples(
            Backfill(studies(COUNTS), destination, waves=1).run(), "ProjectID"
        )
    )

    assert resumed_projects == {
        (row["ProjectID"],) for row in run_reference_query(odd, "FROM farm_cells")
    }
    assert next_run_projects == resumed_projects | {("P1",), ("P2",)}


def test_backfill_overwrites_individually_published_matrix(studies, destination):
    publish_project(studies([("A1I-M", "o2", 1)]), destination, "P1", "prod", otu=True)

    Backfill(studies(COUNTS), destination, waves=1).run()

    matrix = pq.read_table(destination.path(f"{MATRIX_FOLDER}/P1"))
    assert matrix.drop_columns(list(RANKS)).to_pylist() == [{"OTU": "o1", "A1C": 15.0}]


def test_refresh_rewrites_only_stale_matrices_and_recovers_from_failure(
    studies, destination, monkeypatch
):
    root = destination.path(MATRIX_FOLDER)
    Backfill(studies(COUNTS), destination, waves=1).run()
    mtimes_before = data_file_mtimes(root)
    backfill = Backfill(studies([*COUNTS, ("A1C-R", "o2", 0)]), destination, waves=1)
    with monkeypatch.context() as patch, pytest.raises(PythonException):
        patch.setattr(matrix_files, "_write_file", lambda root, header, rows: 1 / 0)
        backfill.refresh()
    assert data_file_mtimes(root) == mtimes_before

    assert sorted_tuples(backfill.run(), "ProjectID", "Otus") == [("P1", 2), ("P2", 1)]
    assert data_file_mtimes(f"{root}/P2").items() <= mtimes_before.items()
    assert pq.read_table(f"{root}/P1")["A1C"].to_pylist() == [15, 0]


def test_refresh_scans_counts_once_and_ignores_invalid_rows(studies, destination):
    root = destination.path(MATRIX_FOLDER)
    Backfill(studies(COUNTS), destination, waves=1).refresh()
    p2_mtimes = data_file_mtimes(f"{root}/P2")
    invalid_rows = [
        (None, "o1", 1),
        ("A2C-M", None, 1),
        ("A2C-M", "o1", None),
        ("A2C-M", "o9", 1),
    ]
    counts = [*COUNTS, *invalid_rows, ("A1C-R", "o2", 4)] * 2
    warehouse = studies(counts)
    counts_df, rows_read = with_row_counter(warehouse.rows("otucount"))

    manifest = Backfill(
        warehouse.replacing({"otucount": counts_df}), destination, waves=1
    ).refresh()

    assert rows_read.value == len(counts)
    assert sorted_tuples(manifest, "ProjectID", "Total") == [("P1", 19.0), ("P2", 7.0)]
    assert p2_mtimes and data_file_mtimes(f"{root}/P2") == p2_mtimes


def test_project_with_prod_and_pet_kits_gets_both_matrices(spark, tables, destination):
    pets = {"kits_pets": [("Q1", "P1")], "animals_pets": [("D1_01", "D1", "Q1")]}
    folder = tables(**STUDIES, **pets, otucount=[*COUNTS, ("D1_01F-M", "o2", 3)])
    warehouse = Warehouse.from_parquet(spark, folder)

    manifests = [
        Backfill(warehouse, destination, kind, waves=1).run() for kind in (PROD, PETS)
    ]

    assert [sorted_tuples(df, "Total") for df in manifests] == [
        [(7.0,), (15.0,)],
        [(3.0,)],
    ]
    for kind in PROD, PETS:
        assert set(
            sorted_tuples(audit_matrices(warehouse, destination, kind), "Status")
        ) == {("current",)}


def test_audit_classifies_matrices_as_current_stale_or_unpublished(
    studies, destination
):
    original_warehouse = studies([*COUNTS, ("A1I-M", "o1", 1)])
    publish_project(original_warehouse, destination, "P1", "prod", otu=True)
    updated_warehouse = studies(
        [*COUNTS, ("A1C-R", "o1", 60), ("A1C-R", "o2", 5), ("A1J-M", "o2", 5)]
    )

    assert sorted_tuples(audit_matrices(original_warehouse, destination)) == [
        ("P1", 2, 0, 0, 0, "current"),
        ("P2", 0, 1, 0, 0, "unpublished"),
    ]
    assert sorted_tuples(audit_matrices(updated_warehouse, destination))[0] == (
        "P1",
        2,
        2,
        1,
        1,
        "stale",
    )


def test_combine_uses_folder_name_as_project_id_for_third_party_matrix(
    spark, destination
):
    folder = Path(destination.path(f"{MATRIX_FOLDER}/P8"))
    folder.mkdir(parents=True)
    matrix = pa.table({"OTU": ["o1", "o2"], "A8C": [0.0, 3.0], "Genus": ["One", None]})
    pq.write_table(matrix, folder / "P8.parquet", row_group_size=1)

    assert sorted_tuples(combine_matrices(spark, destination)) == [
        ("o1", 1, 0, 0.0),
        ("o2", 1, 1, 3.0),
    ]
    assert sorted_tuples(spark.read.parquet(destination.path(COMBINED_FOLDER))) == [
        ("P8", "A8C", "o2", 3)
    ]


def test_backfilled_matrix_matches_individually_published_matrix(
    spark, studies, destination, tmp_path
):
    warehouse = studies([*COUNTS, ("A1I-M", "o2", 0), ("A1A-M", "o1", -1)])
    expected_df = publish_project(
        warehouse, Destination(str(tmp_path)), "P1", "prod", otu=True
    )

    Backfill(warehouse, destination, waves=1).run()

    backfilled_df = spark.read.parquet(destination.path(f"{MATRIX_FOLDER}/P1"))
    assert backfilled_df.dtypes == expected_df.dtypes
    assert sorted_tuples(backfilled_df) == sorted_tuples(expected_df)


def test_combined_matrices_contain_every_non_zero_cell(spark, odd, destination):
    warehouse = Warehouse.from_parquet(spark, odd)
    Backfill(warehouse, destination, waves=1, cells_per_file=2000).run()
    publish_project(warehouse, destination, "P000001", "prod", otu=True)

    totals_df = combine_matrices(spark, destination)

    non_zero_sql = "SELECT * EXCLUDE (Readings) FROM farm_cells WHERE Value != 0"
    combined = pq.read_table(destination.path(COMBINED_FOLDER))
    assert_same_rows(
        combined, combined.from_pylist(run_reference_query(odd, non_zero_sql))
    )
    totals_sql = """SELECT OTU, count(DISTINCT ProjectID), count_if(Value > 0)
        FROM farm_cells GROUP BY OTU"""
    assert sorted_tuples(totals_df, "OTU", "Projects", "FoundIn") == sorted(
        tuple(row.values()) for row in run_reference_query(odd, totals_sql)
    )


@pytest.fixture
def store(spark, studies, tmp_path) -> reruns.CellStore:
    store = reruns.CellStore(spark, str(tmp_path / "store"))
    store.create(build_project_cells(studies(COUNTS), PROD))
    return store


def test_merge_is_idempotent_and_updates_only_affected_partitions(store, studies):
    late_df = build_project_cells(
        studies([("A1C-R", "o1", 60), ("A1C-R", "o2", 5)]), PROD
    )
    p2_mtimes = data_file_mtimes(f"{store.folder}/cells/ProjectFolder=P2")

    store.merge("week1", late_df)
    merged_mtimes = data_file_mtimes(store.folder)
    store.merge("week1", late_df)

    assert sorted_tuples(store.read("week1")) == [
        ("P1", "A1C", "o1", 30.0, 3, "updated"),
        ("P1", "A1C", "o2", 5.0, 1, "inserted"),
        ("P2", "A2C", "o2", 7.0, 1, "kept"),
    ]
    assert p2_mtimes and p2_mtimes.items() <= merged_mtimes.items()
    assert data_file_mtimes(store.folder) == merged_mtimes


@pytest.mark.parametrize("swapped", [False, True])
def test_next_merge_completes_interrupted_merge(store, studies, monkeypatch, swapped):
    def interrupted_swap(*args, **kwargs):
        if swapped:
            table_sink.write_by_project(*args, **kwargs)
        raise SimulatedCrash

    week1_df, week2_df = (
        build_project_cells(studies([("A1C-R", "o1", n)]), PROD) for n in (60, 110)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(reruns, "write_by_project", interrupted_swap)
        store.merge("week1", week1_df)

    store.merge("week2", week2_df)
    store.merge("week1", week1_df)

    assert sorted_tuples(store.read("week2"))[0] == (
        "P1",
        "A1C",
        "o1",
        50.0,
        4,
        "updated",
    )


def test_merge_writes_affected_project_cells_once(store, studies):
    existing_names = {path.name for path in data_file_mtimes(store.folder)}

    store.merge("week1", build_project_cells(studies([("A1C-R", "o2", 5)]), PROD))

    written_tables = [
        pq.read_table(path)
        for path in data_file_mtimes(store.folder)
        if path.name not in existing_names
    ]
    assert sum(table["OTU"].to_pylist().count("o1") for table in written_tables) == 1


def test_merge_interrupted_between_partition_swaps_applies_exactly_once(
    store, studies, monkeypatch
):
    original_swap_in = reruns.swap_in

    def swap_first_and_crash(spark, staged, parent, names):
        original_swap_in(spark, staged, parent, sorted(names)[:1])
        raise SimulatedCrash

    late_df = build_project_cells(
        studies([("A1C-R", "o1", 60), ("A2C-R", "o2", 9)]), PROD
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(reruns, "swap_in", swap_first_and_crash)
        store.merge("week1", late_df)
    store.merge("week1", late_df)

    assert sorted_tuples(store.read("week1")) == [
        ("P1", "A1C", "o1", 30.0, 3, "updated"),
        ("P2", "A2C", "o2", 8.0, 2, "updated"),
    ]


def test_withdrawal_splits_tables_without_modifying_rows(spark, tables, destination):
    folder = tables(
        **STUDIES,
        projects=[
            {"projectid": "P1", "client": "Leaving"},
            {"projectid": "P2", "client": "Loyal"},
        ],
        otucount=[
            *COUNTS,
            ("a1i-m ", None, float("nan")),
            ("A11C-M", "o1", 1),
            ("NTC-M", "o1", 1),
        ],
        histo=[
            {"animalid": "A1"},
            {"animalid": "a1"},
            {"sampleid": "A2C-H", "animalid": "A1"},
        ],
    )

    report_df = withdraw_client_data(spark, folder, destination, client="Leaving")

    assert sorted_tuples(report_df) == [
        ("animals_prod", "A1", 1),
        ("histo", None, 1),
        ("kits_prod", "K1", 1),
        ("otucount", "A1C-M", 2),
        ("otucount", "a1i-m ", 1),
        ("projects", "P1", 1),
    ]
    for name in set(TABLES) - {"taxonomy"}:
        split_paths = (
            f"withdrawal/{split}/{name}.parquet" for split in ("handover", "warehouse")
        )
        recombined = pa.concat_tables(
            pq.read_table(destination.path(path)) for path in split_paths
        )
        assert_same_rows(recombined, pq.read_table(f"{folder}/{name}.parquet"))
