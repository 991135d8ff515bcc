"""Test the OTU matrices against hand-computed expected values."""

import pandas as pd
import pytest

from gutlake.operators.reshape import TooManyLabels
from gutlake.plans import otu_matrix as matrices
from gutlake.plans.cohorts import PETS, PROD
from gutlake.plans.otu_matrix import otu_matrix, unpivot_matrix
from gutlake.plans.views import otu_site_matrix
from gutlake.sources.schemas import RANKS
from gutlake.sources.warehouse import Warehouse
from tests.helpers import run_reference_query, sorted_tuples
from tests.studies import make_farm_study, make_sparse_reads

TAXONOMY = [("o1", None, "Genus one"), ("o2",), ("o3",)]


@pytest.fixture(params=["pivoted", "laid out in tasks"])
def farm(spark, tables, request, monkeypatch):
    if request.param == "laid out in tasks":
        monkeypatch.setattr(matrices, "PIVOTED_SAMPLES", 1)
        monkeypatch.setattr(matrices, "CELLS_PER_TASK", 2)

    def make_warehouse(*counts: tuple) -> Warehouse:
        animals = [(animal, None, "K1") for animal in ("A1", "A2", "a1", "OT")]
        folder = tables(
            kits_prod=[("K1", "P1"), ("K2", "P2")],
            animals_prod=[*animals, ("A3", None, "K2")],
            taxonomy=TAXONOMY,
            otucount=list(counts),
        )
        return Warehouse.from_parquet(spark, folder)

    return make_warehouse


def test_matrix_averages_reruns_and_zero_fills_only_sample_columns(farm):
    warehouse = farm(
        ("A1I-M", "o2", 5),
        ("A1C-M", "o1", 10),
        ("A1C-R", "o1", 20),
        ("A1C-M", "o1", float("nan")),
        ("A2C-M", "o9", 3),
        ("A2I-M", "o1", None),
        ("A3C-M", "o3", 8),
        ("A11-M", "o1", 99),
    )
    matrix = otu_matrix(warehouse, PROD, ["P1"])

    assert matrix.columns == ["OTU", "A1C", "A1I", *RANKS]
    assert sorted_tuples(matrix, "OTU", "A1C", "A1I", "Genus", "Species") == [
        ("o1", 15.0, 0.0, "Genus one", None),
        ("o2", 0.0, 5.0, None, None),
    ]


def test_unknown_project_returns_empty_matrix(farm):
    matrix = otu_matrix(farm(("A1C-M", "o1", 10)), PROD, ["Nowhere"])
    assert matrix.columns == ["OTU", *RANKS]
    assert matrix.isEmpty()


def test_colliding_sample_names_get_distinct_columns(farm):
    warehouse = farm(("A1C-M", "o1", 1), ("a1C-M", "o1", 2), ("OTU-M", "o1", 3))
    matrix = otu_matrix(warehouse, PROD, ["P1"])

    assert matrix.columns[:4] == ["OTU", "A1C", "OTU_2", "a1C_2"]
    cells = sorted_tuples(unpivot_matrix(matrix), "SampleID", "Value")
    assert cells == [("A1C", 1.0), ("OTU", 3.0), ("a1C", 2.0)]


def test_matrix_exceeding_max_samples_raises_instead_of_truncating(farm):
    warehouse = farm(("A1C-M", "o1", 1), ("A1I-M", "o1", 2), ("A2C-M", "o1", 3))
    with pytest.raises(TooManyLabels):
        otu_matrix(warehouse, PROD, ["P1"], max_samples=2)


def test_wide_matrix_preserves_all_values(spark, tables):
    reads = make_sparse_reads(0, samples=matrices.PIVOTED_SAMPLES + 50)
    taxonomy = [(f"OTU{otu:04d}",) for otu in range(reads.shape[1])]
    warehouse = Warehouse.from_parquet(
        spark, tables(**make_farm_study(reads), taxonomy=taxonomy)
    )

    matrix = (
        otu_matrix(warehouse, PROD, ["P1"]).toPandas().set_index("OTU").sort_index()
    )

    assert (matrix.drop(columns=list(RANKS)).to_numpy() == reads.T).all()


@pytest.mark.parametrize(
    ("strict", "cells"),
    [(False, {"D1_01F": 4.0, "D1_02F": 6.0}), (True, {"D1_01F": 4.0, "D1_01FF": 1.0})],
)
def test_pet_matrix_selects_samples_by_pet_or_by_visit_when_strict(
    spark, tables, strict, cells
):
    reads = {"D1_01F-M": 4, "D1_02F-M": 6, "D1_01FF-M": 1, "D2_01F-M": 2}
    folder = tables(
        kits_pets=[("G1", "P5"), ("G2", "P6")],
        animals_pets=[
            ("D1_01", "D1", "G1"),
            ("D1_02", "D1", "G2"),
            ("D2_01", "D2", "G2"),
        ],
        otucount=[(sample, "o1", value) for sample, value in reads.items()],
        taxonomy=TAXONOMY,
    )
    matrix = otu_matrix(Warehouse.from_parquet(spark, folder), PETS, ["P5"], strict)
    assert [row.asDict() for row in matrix.drop("OTU", *RANKS).collect()] == [cells]


def test_site_matrix_matches_pandas_pivot(spark, odd):
    means_sql = """SELECT OTU, right(SampleID, 1) Site, avg(cell) Mean
        FROM (SELECT OTU, SampleID, avg(Value) AS cell FROM kept_counts GROUP BY ALL)
        WHERE NOT regexp_matches(SampleID, '^(BLANK|NTC)') GROUP BY ALL"""
    expected = (
        pd.DataFrame(run_reference_query(odd, means_sql))
        .set_index(["OTU", "Site"])
        .Mean.unstack(fill_value=0)
    )

    matrix = (
        otu_site_matrix(spark, odd)
        .drop(*RANKS)
        .toPandas()
        .set_index("OTU")
        .sort_index()
    )

    pd.testing.assert_frame_equal(matrix, expected, check_names=False)


def test_site_means_exclude_controls_and_count_rerun_samples_once(spark, farm):
    rerun_rows = [("A1C-M", "o1", 10)] * 8 + [("A1C-R", "o1", 100)]
    warehouse = farm(
        *rerun_rows, ("A2C-M", "o1", 40), ("NTC-M", "o1", 999), ("A1I-M", "o1", 7)
    )
    assert sorted_tuples(otu_site_matrix(spark, warehouse), "OTU", "C", "I") == [
        ("o1", 30.0, 7.0)
    ]
