"""Tests for the sample tables, using hand-computed expected results."""

import pytest

from gutlake.crosscheck import load_statement
from gutlake.plans.sample_tables import MeasureColumns, build_pet_samples
from gutlake.plans.views import (
    all_genes_wide,
    all_scores_wide,
    pets_full_data,
    prod_full_data,
)
from gutlake.sources.warehouse import Warehouse
from tests.helpers import run_reference_query, assert_same_rows, run_sql, sorted_tuples

FARM = {
    "kits_prod": [("K1", "P1"), ("K2", "P2")],
    "animals_prod": [("A1", None, "K1"), ("A2", None, "K1"), ("A3", None, "K2")],
    "microbiome": [
        ("A1C-M", "A1", "R1", "Cecum"),
        ("A1I-M", "A1", "R1", None),
        ("A2C-M", "A2", "R1", None),
        ("A3C-M", "A3", "R1", "Cecum"),
    ],
}
GENES = [
    ("A1C-G", "PL1", "A1", "Cecum", "IL10", None, "g1"),
    ("A1C-G", "PL2", "A1", "Cecum", "IL10", 2.5, "g2"),
    ("A1C-G", "PL2", "A1", "Cecum", "IL10", 9.0, "g3"),
    ("A1I-G", "PL1", "A1", "Ileum", "IL10", 1.0, "g4"),
    ("A2C-G", None, "A2", "Cecum", "IL10", 4.0, "g5"),
    ("A3C-G", "PL1", "A3", "Cecum", "MUC2", 7.0, "g6"),
]
SCORES = [
    ("A2C-H", "Villus Height", "A2", "Cecum", "N1", 3.0, "h1"),
    ("A2I-H", "Villus Height", "A2", "Ileum", "N1", 5.0, "h2"),
]
PETS = {
    "kits_pets": [("G1", "P5"), ("G2", "P6")],
    "animals_pets": [
        ("D1_01", "D1", "G1"),
        ("D1_02", "D1", "G2"),
        ("D2_01", "D2", "G2"),
    ],
    "microbiome": [
        ("D1_01F-M", "D1"),
        ("D1_01FF-M", "D1"),
        ("D1_02F-M", "D1"),
        ("D2_01F-M", "D2"),
    ],
}


def test_production_table_joins_first_non_null_values_to_sequenced_samples(
    spark, tables
):
    df = prod_full_data(
        spark, tables(**FARM, geneexpression=GENES, histo=SCORES), ["P1"]
    )

    assert (
        df.columns
        == (
            "SampleID AnimalID Identifier KitID Sex House Pen Panels ProjectID Treatment "
            "TreatmentNumber Age Farm FarmLocation RunID AlphaShannon AlphaObserved PlateCode IL10 "
            "MUC2 SampleLocation ResearchNumber UniqueKey VillusHeight AnimalType GeneticLine Client "
            "ExternalClient Country SamplingDate"
        ).split()
    )
    columns = "SampleID PlateCode IL10 MUC2 SampleLocation ResearchNumber UniqueKey VillusHeight"
    assert sorted_tuples(df, *columns.split()) == [
        ("A1C", "PL1", 2.5, None, "Cecum", None, None, None),
        ("A1I", "PL1", 1.0, None, "Ileum", None, None, None),
        ("A2C", None, None, None, None, "N1", "h1", 3.0),
    ]


@pytest.mark.parametrize(
    ("projects", "reading"), [(["P1"], None), (None, None), (["P1", "P2"], 6.0)]
)
def test_gene_sample_is_assigned_to_project_of_first_animal(
    spark, tables, projects, reading
):
    genes = [
        ("A1C-G", "PL1", "A3", "Cecum", "IL10", None, "g1"),
        ("A1C-G", "PL1", "A1", "Cecum", "IL10", 6.0, "g2"),
    ]
    df = prod_full_data(spark, tables(**FARM, geneexpression=genes), projects)
    assert sorted_tuples(df.filter("SampleID = 'A1C'"), "IL10") == [(reading,)]


def test_gene_sample_with_and_without_suffix_produces_two_rows(spark, tables):
    genes = [GENES[1], ("A1C", "PL9", "A1", "Cecum", "IL10", 8.0, "g9")]
    df = prod_full_data(spark, tables(**FARM, geneexpression=genes), ["P1"])
    assert sorted_tuples(df.filter("SampleID = 'A1C'"), "IL10") == [(2.5,), (8.0,)]


def test_measure_columns_are_discovered_from_complete_samples_only(spark, tables):
    genes = [
        ("A1C-G", "PL1", None, "Cecum", "Split", 1.0, "g1"),
        ("A1C-G", None, "A1", None, "Failed", None, "g2"),
        ("A2C-G", None, "A2", "Cecum", "Unplated", 2.0, "g3"),
    ]
    warehouse = Warehouse.from_parquet(
        spark, tables(geneexpression=genes, histo=SCORES)
    )
    assert MeasureColumns.discover(warehouse) == MeasureColumns.of(
        ["Split"], ["Villus Height"]
    )


def test_colliding_labels_get_unique_column_names():
    columns = MeasureColumns.of(
        ["Age", "IL 10", "IL10", "MUC2", "il10"], [" ", "IL10_2", "MUC2"]
    )
    assert list(columns.genes.values()) == [
        "Age_2",
        "IL10",
        "IL10_3",
        "MUC2_x",
        "il10_4",
    ]
    assert list(columns.scores.values()) == ["_2", "IL10_2", "MUC2_y"]


@pytest.mark.parametrize(
    ("view", "assay"), [(all_genes_wide, "gene"), (all_scores_wide, "histo")]
)
def test_wide_assay_view_contains_all_measurements_in_label_order(
    spark, odd, view, assay
):
    samples = run_reference_query(odd, f"FROM complete WHERE assay = '{assay}'")
    measurements = {
        s["sampleid"]: {m["label"]: m["value"] for m in s["measured"]} for s in samples
    }
    labels = sorted({label for values in measurements.values() for label in values})

    actual = {row[0]: row[4:] for row in view(spark, odd).collect()}

    assert actual == {
        sample: tuple(map(values.get, labels))
        for sample, values in measurements.items()
    }


def test_all_projects_wide_table_preserves_all_measurements(spark, odd):
    measures = MeasureColumns.discover(Warehouse.from_parquet(spark, odd))
    nested_df = measures.nest(prod_full_data(spark, odd))
    assert_same_rows(
        nested_df.toArrow(), run_sql(odd, load_statement("prod_full_data_all_projects"))
    )


def test_pet_table_includes_same_pet_visits_from_other_projects(spark, tables):
    df = pets_full_data(spark, tables(**PETS), ["P5"])

    assert (
        df.columns
        == (
            "SampleID KitID Name LocationCity Breed Species AgeYears SampleTime Sex ProjectID "
            "GroupingVariable Value RunID SampleLocation AlphaShannon AlphaObserved AnimalID "
            "AnimalType GeneticLine Client ExternalClient Country SamplingDate"
        ).split()
    )
    assert sorted_tuples(df, "SampleID", "ProjectID") == [
        ("D1_01F", "P5"),
        ("D1_01FF", "P5"),
        ("D1_02F", "P6"),
    ]


def test_strict_pet_table_excludes_other_projects(spark, tables):
    df = build_pet_samples(
        Warehouse.from_parquet(spark, tables(**PETS)), ["P5"], strict=True
    )
    assert sorted_tuples(df, "SampleID") == [("D1_01F",), ("D1_01FF",)]


def test_visit_to_sample_match_on_animal_id_is_null_safe(spark, tables):
    folder = tables(
        kits_pets=PETS["kits_pets"],
        animals_pets=[("D1_01", None, "G1"), ("D2_01", "D2", "G2")],
        microbiome=[("D2_01F-M", None)],
    )
    assert sorted_tuples(
        pets_full_data(spark, folder, ["P5"]), "SampleID", "AnimalID"
    ) == [("D2_01F", "D2")]
