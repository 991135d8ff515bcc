"""Tests for partitioning the cells of all projects before writing."""

from pyspark.sql.functions import spark_partition_id

from gutlake.plans.cohorts import PROD
from gutlake.publishing import all_projects
from gutlake.sources.warehouse import Warehouse
from tests.helpers import executed_plan, sorted_tuples


def test_splits_only_large_projects_and_avoids_range_partitioning(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(all_projects, "MEMBERS_PER_FILE", 10, raising=False)
    folder = tables(
        kits_prod=[("K1", "Small"), ("K2", "Large")],
        animals_prod=[(f"A{n}", None, "K1" if n < 10 else "K2") for n in range(200)],
        otucount=[(f"A{n}C-M", "o1", n) for n in range(200)],
        taxonomy=[("o1",)],
    )

    cells = all_projects.build_annotated_cells(
        Warehouse.from_parquet(spark, folder), PROD
    )

    assignments = sorted_tuples(cells.select("ProjectFolder", spark_partition_id()))
    files = [project for project, _ in set(assignments)]
    assert (
        len(assignments) == 200
        and files.count("Small") == 1
        and files.count("Large") > 3
    )
    assert "rangepartitioning" not in executed_plan(cells)
