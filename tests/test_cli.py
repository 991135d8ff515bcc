import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gutlake.cli import main
from gutlake.jobs import JOBS
from tests.helpers import dataset_path, make_raw_table


def test_publish_command_writes_and_registers_a_project(spark, tmp_path, capsys):
    path_args = ["--parquet", dataset_path("sf0.001"), "--output", str(tmp_path)]

    main(["publish", "P000004", "--type", "pets", "--otu", *path_args])

    row_count = pq.read_table(tmp_path / "projects/otu-data/P000004").num_rows
    assert row_count == spark.table("P000004_otu_count").count() > 0
    captured = capsys.readouterr()
    assert "P000004_otu_count" in captured.out and "see --metastore" in captured.err


def test_metastore_table_persists_across_processes(tmp_path):
    def run_python(*args: str) -> str:
        env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
        command = [sys.executable, *args]
        return subprocess.check_output(
            command, cwd=tmp_path, env=env, text=True, timeout=300
        )

    publish_command = (
        "-m gutlake publish P000004 --type pets --database lab --metastore catalog"
    )
    path_args = "--parquet", dataset_path("sf0.001"), "--output", "out"
    run_python(*publish_command.split(), *path_args, "--conf", "spark.master=local[2]")
    stdout = run_python(
        "-c",
        "from gutlake.session import metastore_settings, start_session\n"
        "spark = start_session('reader', metastore_settings('catalog'))\n"
        "print(spark.sql('SELECT count(*) FROM lab.P000004_full_data').first()[0])",
    )

    assert (
        int(stdout)
        == pq.read_table(tmp_path / "out/projects/full-data/P000004").num_rows
        > 0
    )


def test_publish_command_reports_invalid_project_id(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "publish",
                "P1/x",
                "--type",
                "pets",
                "--parquet",
                "none",
                "--output",
                str(tmp_path),
            ]
        )
    assert "can't name a table" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "folder"),
    [("pets_full_data_strict", "datasets")],
)
def test_run_command_writes_under_output_root(spark, tmp_path, job, folder):
    main(["run", job, "--parquet", dataset_path("sf0.001"), "--output", str(tmp_path)])
    assert pq.read_table(tmp_path / folder).num_rows > 0


def test_run_command_accepts_project_filter_only_for_supported_jobs(
    spark, tmp_path, capsys
):
    path_args = ["--parquet", dataset_path("sf0.001"), "--output", str(tmp_path)]

    main(["run", "project_kits", "--projects", "P000002", *path_args])
    with pytest.raises(SystemExit):
        main(["run", "core_otus", "--projects", "P000002", *path_args])

    kits = pq.read_table(tmp_path / "results/project_kits")
    assert set(kits["ProjectID"].to_pylist()) == {"P000002"}
    assert "always covers all projects" in capsys.readouterr().err


def test_stream_command_resumes_from_checkpoint(spark, tmp_path, capsys):
    landing = tmp_path / "landing" / "geneexpression"
    landing.mkdir(parents=True)
    path_args = [
        "--parquet",
        "none",
        "--landing",
        str(landing.parent),
        "--output",
        str(tmp_path),
    ]
    for row_count, gene in enumerate(["IL10", "MUC2"], start=1):
        reading = ("A1C-G", None, None, None, gene, 1.0, "k")
        pq.write_table(
            make_raw_table("geneexpression", [reading]), landing / f"{gene}.parquet"
        )

        main(["stream", "gene_readings", "--once", *path_args])

        assert f"caught up, {row_count} rows" in capsys.readouterr().out


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    descriptions = dict(
        line.split(maxsplit=1) for line in lines if line.startswith(" ")
    )
    assert list(descriptions) == list(JOBS)
