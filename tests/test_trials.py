"""Check statistical tests, confidence intervals and reference ranges against brute force."""

import math

import numpy as np
import pandas as pd
import pytest
from gutlake.trials.benchmarks import approx_reference_ranges
from gutlake.trials.correlation import gene_histo_correlation, genus_gene_correlation
from gutlake.trials.resampled import bootstrap_diversity_effect, permanova_treatment
from tests.helpers import run_reference_query, dataset_path, sorted_tuples
from tests.studies import make_farm_study, site_groups, make_sparse_reads, merge_studies


def pseudo_f(sq_distances: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute pseudo-F for each row of ``labels``; NaN where within-arm variance is zero."""
    arm_masks = [labels == arm for arm in np.unique(labels)]
    ss_within = (
        sum(
            (mask @ sq_distances * mask).sum(axis=1) / mask[0].sum()
            for mask in arm_masks
        )
        / 2
    )
    ss_within = np.where(ss_within > 1e-20, ss_within, np.nan)
    ss_between = sq_distances.sum() / 2 / len(sq_distances) - ss_within
    return (
        ss_between
        / (len(arm_masks) - 1)
        / (ss_within / (len(sq_distances) - len(arm_masks)))
    )


@pytest.mark.parametrize("block_size", [1024, 9])
def test_permanova_matches_numpy_reference(spark, odd, block_size):
    rng, expected = np.random.default_rng(0), {}
    for key, samples, distances in site_groups(odd):
        has_arm = samples.TreatmentNumber.notna().to_numpy()
        labels = samples.TreatmentNumber[has_arm].to_numpy()
        sq_distances = distances[has_arm][:, has_arm] ** 2
        if len(set(labels)) > 1 and np.isfinite(
            observed_f := pseudo_f(sq_distances, labels[None])[0]
        ):
            permuted_f = pseudo_f(
                sq_distances, rng.permuted(np.tile(labels, (20_000, 1)), axis=1)
            )
            p_value = 1 - (permuted_f < observed_f - 1e-9).mean()
            expected[key] = len(labels), len(set(labels)), observed_f, p_value

    actual = sorted_tuples(permanova_treatment(spark, odd, block_size=block_size))

    assert [row[:2] for row in actual] == sorted(expected)
    for row in actual:
        assert row[2:5] == pytest.approx(expected[row[:2]][:3])
        assert row[5] == pytest.approx(expected[row[:2]][3], abs=0.06)


def test_permanova_detects_shift_and_skips_zero_within_arm_variance(spark, tables):
    arms = np.repeat([1, 2], 10)
    shifted_reads = (
        make_sparse_reads(1, 20) + (arms == 2)[:, None] * make_sparse_reads(2, 1) * 3
    )
    duplicate_reads = np.repeat(make_sparse_reads(3, 2), 10, axis=0)
    data_dir = tables(
        **merge_studies(
            make_farm_study(shifted_reads, arms),
            make_farm_study(duplicate_reads, arms, "P2"),
        )
    )
    assert sorted_tuples(
        permanova_treatment(spark, data_dir), "ProjectID", "PValue"
    ) == [("P1", 0.001)]


@pytest.mark.parametrize("block_size", [1024, 3])
def test_bootstrap_intervals_match_numpy_reference(spark, odd, block_size):
    samples_pdf = pd.DataFrame(
        run_reference_query(odd, "FROM finite_microbiome JOIN farm USING (animalid)")
    )
    arms = samples_pdf.dropna(subset="shannon").groupby(
        ["projectid", "samplelocation", "treatmentnumber"]
    )
    arms = {key: arm.shannon.to_numpy() for key, arm in arms if len(arm) >= 5}
    rng = np.random.default_rng(0)

    actual = sorted_tuples(
        bootstrap_diversity_effect(spark, odd, block_size=block_size)
    )

    assert actual
    assert [row[:3] for row in actual] == [
        k for k in arms if k[2] > 1 and (*k[:2], 1) in arms
    ]
    for *key, n_treated, n_control, effect, lower, upper in actual:
        treated, control = arms[tuple(key)], arms[(*key[:2], 1)]
        means = [
            rng.choice(arm, (50_000, len(arm))).mean(axis=1)
            for arm in (treated, control)
        ]
        quantiles = np.quantile(means[0] - means[1], [0.01, 0.045, 0.955, 0.99])
        assert (n_treated, n_control) == (len(treated), len(control))
        assert effect == pytest.approx(treated.mean() - control.mean())
        assert (
            quantiles[0] <= lower <= quantiles[1]
            and quantiles[2] <= upper <= quantiles[3]
        )


def test_bootstrap_is_deterministic(spark, odd):
    runs = [sorted_tuples(bootstrap_diversity_effect(spark, odd)) for _ in range(2)]
    assert runs[0] == runs[1]


def test_correlation_with_a_constant_is_null(spark, tables):
    study = make_farm_study(np.array([[n, 9 - n, 1] for n in range(1, 7)]))
    sample_ids = [f"{animal_id}C" for animal_id, *_ in study["animals_prod"]]
    data_dir = tables(
        **study,
        taxonomy=[("OTU0000", None, "Rising"), ("OTU0002", None, "Steady")],
        geneexpression=[
            (f"{sample_id}-G", None, None, None, gene, value, "k")
            for n, sample_id in enumerate(sample_ids)
            for gene, value in (("Falling", -n), ("Flat", 0.1))
        ],
        histo=[
            (f"{s}-H", "Cubed", None, None, None, n**3, "k")
            for n, s in enumerate(sample_ids)
        ],
    )
    assert sorted_tuples(
        genus_gene_correlation(spark, data_dir), "TargetGene", "Genus", "Pearson"
    ) == [
        ("Falling", "Rising", pytest.approx(-1)),
        ("Falling", "Steady", None),
        ("Flat", "Rising", None),
        ("Flat", "Steady", None),
    ]
    assert sorted_tuples(
        gene_histo_correlation(spark, data_dir), "TargetGene", "Spearman"
    ) == [
        ("Falling", pytest.approx(-1)),
        ("Flat", None),
    ]


@pytest.mark.parametrize("scale", ["sf0.1", None])
def test_approx_reference_ranges_are_within_rank_error_tolerance(spark, odd, scale):
    data_dir = dataset_path(scale) if scale else odd
    query = """SELECT assay, label, samplelocation, list(value ORDER BY value) FROM readings
        WHERE label IS NOT NULL AND isfinite(value) GROUP BY ALL"""
    groups = {
        (*key,): values
        for *key, values in map(dict.values, run_reference_query(data_dir, query))
    }

    ranges = approx_reference_ranges(spark, data_dir).collect()

    assert {row[:3]: row.Readings for row in ranges} == {
        k: len(v) for k, v in groups.items()
    }
    for row in ranges:
        values = np.array(groups[row[:3]])
        for quantile, estimate in zip((0.025, 0.5, 0.975), row[4:]):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )
