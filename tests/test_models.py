"""Test models against exact solutions, synthetic data with known structure and held-out rows."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr
from gutlake.models.communities import community_types, genus_principal_components
from gutlake.models.expression import (
    impute_gene_readings,
    plate_corrected_readings,
    plate_effects,
)
from gutlake.models.factors import FactorModel, joint_assay_factors
from gutlake.models.prediction import (
    GUT_SITES,
    predict_microbiome_age,
    predict_sample_location,
)
from gutlake.sources.warehouse import Warehouse
from tests.helpers import run_reference_query, dataset_path, sorted_tuples, write_tables
from tests.studies import make_farm_study, genus_profiles

WIDE = 5000


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, odd) -> str:
    return odd if request.param == "odd" else dataset_path(request.param)


def with_replaced_column(
    spark, folder: str, table: str, column: str, expression: str
) -> Warehouse:
    """Load the warehouse and replace one column of a table with a SQL expression."""
    warehouse = Warehouse.from_parquet(spark, folder)
    df = warehouse.rows(table).withColumn(column, expr(expression))
    return warehouse.replacing({table: df})


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_pca_matches_dense_covariance_eigendecomposition(spark, folder):
    profiles = genus_profiles(folder)
    eigenvalues, eigenvectors = np.linalg.eigh(profiles.cov())

    actual = genus_principal_components(spark, folder).toPandas()

    assert len(actual) == 3 * len(profiles)
    for component, rows in actual.set_index("SampleID").groupby("Component"):
        expected = (profiles - profiles.mean()) @ eigenvectors[:, -component]
        scores = rows.Score[profiles.index]
        assert np.allclose(rows.Variance, eigenvalues[-component])
        assert np.allclose(scores * np.sign(scores @ expected), expected)


def test_two_samples_yield_one_nonzero_component_and_separate_clusters(spark, tables):
    folder = tables(**make_farm_study(np.eye(2)), taxonomy=[("OTU0000", None, "Only")])
    components = genus_principal_components(spark, folder)
    assert set(
        sorted_tuples(
            components.selectExpr("Component", "round(Variance, 9)", "Score != 0")
        )
    ) == {
        (1, 1.0, True),
        (2, 0.0, False),
        (3, 0.0, False),
    }
    assert sorted_tuples(community_types(spark, folder), "Distance") == [(0.0,), (0.0,)]


def reference_k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(60):
        sq_distances = (
            (points**2).sum(axis=1)[:, None]
            - 2 * points @ centroids.T
            + (centroids**2).sum(axis=1)
        )
        labels = sq_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
    return sq_distances.min(axis=1).sum()


def test_community_types_cost_is_close_to_best_of_ten_k_means_runs(spark, folder):
    profiles = genus_profiles(folder)

    actual = (
        community_types(spark, folder)
        .toPandas()
        .set_index("SampleID")
        .loc[profiles.index]
    )

    centroids = profiles.groupby(actual.CommunityType).mean()
    points = profiles.to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == list(range(6))
    assert np.allclose(
        actual.Distance, distances[np.arange(len(points)), actual.CommunityType]
    )
    assert (distances.argmin(axis=1) == actual.CommunityType).mean() >= 0.99
    assert (actual.Distance**2).sum() <= 1.02 * min(
        reference_k_means_cost(points, s) for s in range(10)
    )


def test_plate_effects_match_penalised_least_squares_solution(spark, folder):
    valid_filter = (
        "assay = 'gene' AND batch IS NOT NULL AND label IS NOT NULL AND isfinite(value)"
    )
    readings = pd.DataFrame(
        run_reference_query(folder, f"FROM readings WHERE {valid_filter}")
    )
    plates = pd.get_dummies(readings.batch, dtype=float)
    design = np.hstack([plates, pd.get_dummies(readings.label, dtype=float)])
    penalty = np.diag(np.arange(design.shape[1]) < plates.shape[1])
    coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ readings.value
    )
    residuals = (readings.value - design @ coefficients).groupby(readings.batch)

    actual = plate_effects(spark, folder).toPandas().set_index("PlateCode").sort_index()

    assert actual.Readings.to_dict() == residuals.size().to_dict()
    assert np.allclose(actual.PlateEffect, coefficients[: plates.shape[1]])
    assert np.allclose(actual.ResidualRms, residuals.agg(rms))


def test_plate_correction_removes_batch_offsets(spark, tables):
    offsets = {"Low": -2.0, "High": 2.0, None: 5.0}
    valid_rows = [
        (f"A{n}C-G", plate, None, None, gene, level + offset, "k")
        for plate, offset in offsets.items()
        for gene, level in (("IL10", 3.0), ("MUC2", 8.0))
        for n in range(50)
    ]
    invalid_rows = [
        ("A0C-G", "Low", None, None, "IL10", value, "k")
        for value in (None, np.nan, np.inf)
    ]

    corrected_df = plate_corrected_readings(
        spark, tables(geneexpression=valid_rows + invalid_rows)
    )

    assert corrected_df.count() == len(valid_rows)
    il10_rows = sorted_tuples(
        corrected_df.where("TargetGene = 'IL10'"), "PlateCode", "CorrectedDeltaCq"
    )
    assert dict(il10_rows) == pytest.approx(
        {"Low": 3 - 2 / 101, "High": 3 + 2 / 101, None: 8}
    )


def test_location_model_beats_majority_baseline_without_label_leakage(spark):
    folder = dataset_path("sf0.01")
    actual = predict_sample_location(spark, folder).toPandas().sort_values("SampleID")

    held_out = actual[actual.HeldOut].dropna()
    baseline = actual[~actual.HeldOut].Label.mode()[0]
    assert len(held_out) >= 200 and set(actual.Predicted) <= set(GUT_SITES)
    assert (held_out.Predicted == held_out.Label).mean() > (
        held_out.Label == baseline
    ).mean() + 0.25
    relabel_expr = "if(right(AnimalID, 1) IN ('0', '5'), 'Jejunum', SampleLocation)"
    rerun_df = predict_sample_location(
        spark,
        with_replaced_column(
            spark, folder, "microbiome", "SampleLocation", relabel_expr
        ),
    )
    assert sorted_tuples(rerun_df, "SampleID", "Predicted") == list(
        zip(actual.SampleID, actual.Predicted)
    )


def test_age_model_beats_mean_baseline(spark):
    actual = predict_microbiome_age(spark, dataset_path("sf0.01")).toPandas().dropna()
    held_out = actual[actual.HeldOut]
    baseline = actual[~actual.HeldOut].AgeDays.mean()
    assert len(held_out) >= 150
    assert rms(held_out.PredictedDays - held_out.AgeDays) < 0.85 * rms(
        baseline - held_out.AgeDays
    )


def test_age_model_excludes_held_out_animals_from_training(spark, tables):
    study = make_farm_study(np.ones((20, 2)), treatments=[2, 1, 1, 1, 1] * 4)
    study["kits_prod"] = [("P1K1", "P1", "7"), ("P1K2", "P1", "999")]
    predicted = sorted_tuples(
        predict_microbiome_age(spark, tables(**study)), "PredictedDays"
    )
    assert predicted == [(pytest.approx(7),)] * 20


def test_predictions_cover_every_edge_case_sample(spark, odd):
    held_out_expr = "coalesce(right(animalid, 1) IN ('0', '5'), false)"
    locations_sql = f"""SELECT DISTINCT c.SampleID,
        if(samplelocation IN {GUT_SITES}, samplelocation, NULL), {held_out_expr}
        FROM cells c JOIN clean_microbiome m ON m.sampleid = c.SampleID || '-M'"""
    ages_sql = f"""SELECT SampleID,
        if(regexp_full_match(age, '[0-9]{{1,4}}'), try_cast(age AS INT), NULL), {held_out_expr}
        FROM placed JOIN farm ON animalid = left(SampleID, -1)"""
    for job, query in (
        (predict_sample_location, locations_sql),
        (predict_microbiome_age, ages_sql),
    ):
        rows = sorted_tuples(job(spark, odd))
        assert [row[:3] for row in rows] == sorted(
            tuple(r.values()) for r in run_reference_query(odd, query)
        )
        assert all(row[3] in GUT_SITES or np.isfinite(row[3]) for row in rows)


def test_imputation_beats_gene_mean_baseline(spark):
    actual = impute_gene_readings(spark, dataset_path("sf0.01")).toPandas().dropna()
    held_out = actual[actual.HeldOut]
    training = actual[~actual.HeldOut]
    baseline = held_out.TargetGene.map(training.groupby("TargetGene").DeltaCq.mean())
    assert len(held_out) >= 200
    assert rms(held_out.Predicted - held_out.DeltaCq) < 0.75 * rms(
        baseline - held_out.DeltaCq
    )


def test_imputation_covers_every_pair_and_ignores_held_out_readings(spark, odd):
    pairs_sql = """SELECT sampleid, label, any_value(m.value), min(uniquekey) LIKE '%0'
        FROM readings LEFT JOIN finite_measurements m USING (assay, sampleid, label)
        WHERE assay = 'gene' AND sampleid IS NOT NULL AND label IS NOT NULL GROUP BY ALL"""
    actual = sorted_tuples(impute_gene_readings(spark, odd))

    assert [row[:4] for row in actual] == sorted(
        tuple(row.values()) for row in run_reference_query(odd, pairs_sql)
    )
    assert np.isfinite([row[4] for row in actual]).all()
    mask_expr = "if(min(UniqueKey) OVER (PARTITION BY SampleID, TargetGene) LIKE '%0', 99, DeltaCq)"
    rerun_df = impute_gene_readings(
        spark, with_replaced_column(spark, odd, "geneexpression", "DeltaCq", mask_expr)
    )
    assert [row[4] for row in sorted_tuples(rerun_df)] == pytest.approx(
        [row[4] for row in actual], abs=1e-9
    )


def make_trial_tables(trial: pd.DataFrame) -> dict[str, list]:
    rows = list(trial.itertuples())
    return {
        "kits_prod": [(f"K{r.Index}", "P1", r.age, None, r.treatment) for r in rows],
        "animals_prod": [
            (f"A{r.Index}", None, f"K{r.Index}", None, r.house, r.pen) for r in rows
        ],
        "microbiome": [
            (f"A{r.Index}C-M", f"A{r.Index}", None, "Cecum", r.value) for r in rows
        ],
    }


def test_recovers_shared_factor_despite_stronger_assay_specific_factor(spark, tables):
    rng = np.random.default_rng(0)
    health, diet = rng.normal(size=(2, 600))
    log_abundances = 0.3 * rng.normal(size=(600, 12)) + np.outer(
        diet, [0] * 4 + [1, -1] * 4
    )
    log_abundances += np.outer(health, [0.5, -0.5] * 2 + [0] * 8)
    study = make_farm_study(np.rint(1000 * np.exp(log_abundances))[:500])
    specimens = [f"P1A{number:04d}C" for number in range(600)]
    folder = tables(
        **study,
        taxonomy=[(f"OTU{n:04d}", None, f"Genus{n:02d}") for n in range(12)],
        geneexpression=[
            (
                f"{specimens[n]}-G",
                None,
                None,
                None,
                gene,
                rng.normal(loading * health[n], 0.5),
                "k",
            )
            for n in range(100, 600)
            for gene, loading in (("Up", 1), ("Down", -1), ("Idle", 0))
        ],
        histo=[
            (f"{specimens[n]}-H", "Height", None, None, None, 900 + 80 * health[n], "k")
            for n in range(200, 550)
        ],
    )
    model = FactorModel.fit(Warehouse.from_parquet(spark, folder), factors=2)

    scores = model.scores().toPandas().sort_values("SampleID").assign(Health=health)
    assert Counter(scores.Assays) == {
        "MGH": 300,
        "M": 100,
        "MG": 100,
        "GH": 50,
        "G": 50,
    }
    for _, group in scores.groupby("Assays"):
        assert abs(group.Factor1.corr(group.Health)) > 0.85
    loadings = model.loadings().toPandas().set_index("Label").Factor1
    assert loadings["Up"] * loadings["Down"] < -0.6
    assert loadings[["Idle", "Genus08"]].abs().max() < 0.2


def test_every_edge_case_specimen_has_finite_factor_scores(spark, odd):
    actual = joint_assay_factors(spark, odd).toPandas()
    assert actual.SampleID.is_unique and set(genus_profiles(odd).index) <= set(
        actual.SampleID
    )
    assert np.isfinite(actual[["Factor1", "Factor2", "Factor3"]]).all(axis=None)


@pytest.fixture(scope="module")
def wide(tmp_path_factory) -> tuple[str, np.ndarray, pd.DataFrame]:
    """Generate thousands of genera and genes, with four sample clusters and one latent gene factor."""
    rng = np.random.default_rng(0)
    clusters = np.arange(600) // 7 % 4
    reads = rng.integers(1, 50, (600, WIDE)) * (rng.random((600, WIDE)) < 0.008)
    reads[np.arange(600), WIDE - 1 - clusters] = 300 * (1 + clusters)
    study = make_farm_study(reads, treatments=clusters)
    study["kits_prod"] = [(f"P1K{k}", "P1", str(7 + 7 * k)) for k in range(4)]
    panel = np.tile(WIDE - 1 - np.arange(8), (600, 1))
    gene = np.column_stack([panel, np.arange(6000).reshape(600, 10)])
    sample = np.repeat(np.arange(600), 18)
    gene = gene.ravel() % WIDE
    value = gene % 5 + rng.normal(size=12)[sample % 12] + rng.normal(size=600)[sample]
    readings = pd.DataFrame(
        {"sample": sample, "gene": gene, "value": rng.normal(value, 0.3)}
    )
    folder = write_tables(
        tmp_path_factory.mktemp("wide"),
        **study,
        taxonomy=[(f"OTU{n:04d}", None, f"Genus{n:04d}") for n in range(WIDE)],
        microbiome=[
            (f"P1A{n:04d}C-M", f"P1A{n:04d}", None, GUT_SITES[k])
            for n, k in enumerate(clusters)
        ],
        geneexpression=[
            (
                f"P1A{s:04d}C-G",
                f"{s % 12:02d}",
                None,
                None,
                f"G{g:04d}",
                v,
                str(rng.integers(10)),
            )
            for s, g, v in readings.itertuples(index=False)
        ],
    )
    return folder, np.sqrt(reads / reads.sum(axis=1, keepdims=True)), readings


def test_pca_and_clustering_scale_to_thousands_of_genera(spark, wide):
    folder, points, _ = wide
    left_vectors, singular_values, _ = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    actual = genus_principal_components(spark, folder).toPandas()
    scores = actual.pivot(index="SampleID", columns="Component", values="Score")
    assert np.allclose(
        scores.abs(), np.abs(left_vectors * singular_values)[:, :3], atol=1e-6
    )
    cost = (community_types(spark, folder).toPandas().Distance ** 2).sum()
    assert cost <= 1.02 * min(reference_k_means_cost(points, seed) for seed in range(2))


def test_predictions_scale_to_thousands_of_genera(spark, wide):
    sites = predict_sample_location(spark, wide[0]).where("HeldOut").toPandas()
    ages = predict_microbiome_age(spark, wide[0]).where("HeldOut").toPandas()
    assert (sites.Predicted == sites.Label).mean() > 0.95
    assert rms(ages.PredictedDays - ages.AgeDays) < 0.5 * ages.AgeDays.std()


def test_plate_effects_scale_to_thousands_of_genes(spark, wide):
    folder, _, readings = wide
    terms = pd.get_dummies(readings["sample"] % 12, dtype=float).assign(
        value=readings.value
    )
    centred = (terms - terms.groupby(readings.gene).transform("mean")).to_numpy()
    gram_matrix = centred.T @ centred
    expected = np.linalg.solve(gram_matrix[:-1, :-1] + np.eye(12), gram_matrix[:-1, -1])
    actual = plate_effects(spark, folder).toPandas().sort_values("PlateCode")
    assert np.allclose(actual.PlateEffect, expected, atol=1e-6)


def test_imputation_and_factors_scale_to_thousands_of_genes(spark, wide):
    imputed_df = impute_gene_readings(spark, wide[0]).where(
        f"HeldOut AND TargetGene >= 'G{WIDE - 8}'"
    )
    errors = imputed_df.selectExpr("Predicted - DeltaCq").toPandas()
    assert len(errors) > 300 and rms(errors) < 0.5
    factors = joint_assay_factors(spark, wide[0]).toPandas()
    assert len(factors) == 600 and factors.Factor1.std() == pytest.approx(1, abs=0.1)
