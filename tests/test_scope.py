"""Tests that scoping the warehouse by project pushes down filters without changing results."""

import pytest

from gutlake.operators import filters
from gutlake.plans import scope
from gutlake.plans.cohorts import PETS, PROD
from gutlake.publishing.project import Request, build_dataset
from gutlake.session import run_concurrently
from gutlake.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, executed_plan, sorted_tuples

REQUESTS = [
    Request(projects, kind, otu, "Output", strict)
    for projects, kind, strict in [
        (["P000003", "", "a/b=c %41"], "prod", False),
        (["P000002", "P9\n"], "pets", False),
        (["P000002", "P9\n"], "pets", True),
    ]
    for otu in (False, True)
]


def test_datasets_are_unchanged_when_key_limit_is_exceeded(spark, odd, monkeypatch):
    warehouse = Warehouse.from_parquet(spark, odd)

    def build_all_datasets() -> list:
        return run_concurrently(
            spark, lambda request: build_dataset(warehouse, request).toArrow(), REQUESTS
        )

    scoped_datasets = build_all_datasets()
    monkeypatch.setattr(filters, "LISTED_KEYS", 1)

    assert scope.scope_to_matrix(warehouse, PROD, ["P000003"]) is warehouse
    for scoped, unscoped in zip(scoped_datasets, build_all_datasets()):
        assert scoped.num_rows > 0
        assert_same_rows(scoped, unscoped)


def test_all_rows_for_key_are_retained_if_any_is_in_scope(spark, tables):
    folder = tables(
        kits_prod=[("K1", "P1"), ("K2", "P2")],
        animals_prod=[("A1", "2", "K1"), ("A1", "1", "K2"), ("A2", None, "K2")],
        microbiome=[("A1C-M", "A1"), ("A1C-M", None), ("A2C-M", "A2")],
    )
    scoped = scope.scope_to_sample_table(
        Warehouse.from_parquet(spark, folder), PROD, ["P1"]
    )

    animals_df = scoped.rows("animals_prod")
    microbiome_df = scoped.rows("microbiome")
    assert sorted_tuples(animals_df, "AnimalID", "KitID") == [
        ("A1", "K1"),
        ("A1", "K2"),
    ]
    assert sorted_tuples(microbiome_df, "SampleID", "AnimalID") == [
        ("A1C-M", None),
        ("A1C-M", "A1"),
    ]


@pytest.mark.parametrize(
    ("kind", "table", "key"),
    [
        (PROD, "animals_prod", "animalid"),
        (PROD, "histo", "sampleid"),
        (PETS, "microbiome", "sampleid"),
    ],
)
def test_key_filter_is_pushed_down_to_scan(spark, odd, kind, table, key):
    scoped = scope.scope_to_sample_table(
        Warehouse.from_parquet(spark, odd), kind, ["P000003"]
    )
    assert f"PushedFilters: [In({key}," in executed_plan(scoped.table(table))


def test_sample_id_prefix_filter_is_pushed_down_to_counts_scan(spark, tables):
    folder = tables(kits_prod=[("K1", "P1")], animals_prod=[("A17", None, "K1")])
    counts_df = scope.scope_to_matrix(
        Warehouse.from_parquet(spark, folder), PROD, ["P1"]
    ).rows("otucount")
    assert "StringStartsWith(sampleid,A17)" in executed_plan(counts_df)
