"""Test similarity searches and networks against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gutlake.crosscheck import load_statement
from gutlake.networks import cooccurrence
from gutlake.networks.compositional import compositional_correlation_network
from gutlake.networks.duplicates import (
    FALSE_NEGATIVE_RATE,
    choose_lsh_bands,
    near_duplicate_samples,
)
from gutlake.plans.abundance import get_sample_cells
from gutlake.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, run_sql, sorted_tuples
from tests.studies import cell_matrix, make_farm_study, make_sparse_reads


def test_pair_counts_are_independent_of_block_shard_and_step_sizes(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "INCREMENTS_PER_STEP", 50)
    cells = get_sample_cells(Warehouse.from_parquet(spark, odd))

    pairs = cooccurrence.count_shared_samples(
        cells, min_shared=5, width=16, samples_per_shard=100
    )

    expected = run_sql(odd, load_statement("otu_cooccurrence")).drop_columns(
        ["Jaccard", "Lift"]
    )
    assert_same_rows(pairs.drop("AllSamples").toArrow(), expected)


@pytest.mark.parametrize("block_size", [256, 4])
def test_near_duplicates_match_brute_force_search(spark, tables, block_size):
    originals = make_sparse_reads(0, 60, otus=300, density=0.1)
    rng = np.random.default_rng(1)
    perturbed = originals * (rng.random(originals.shape) < 0.85)
    duplicate_groups = np.repeat(np.tri(2, 300, 24), 11, axis=0)
    study = make_farm_study(
        np.vstack([originals, perturbed, duplicate_groups, np.tri(2, 300, 17)])
    )
    study["otucount"] += [("P1A0000C-M", otu, -1.0) for otu in ("negative", None)]
    folder = tables(**study)
    otu_sets = {
        sample_id: set(row.index[row > 0])
        for sample_id, row in cell_matrix(folder).iterrows()
    }
    expected = [
        {
            "SampleA": a,
            "SampleB": b,
            "Shared": len(x & y),
            "Jaccard": len(x & y) / len(x | y),
        }
        for (a, x), (b, y) in combinations(otu_sets.items(), 2)
        if min(len(x), len(y)) >= 20 and 5 * len(x & y) >= 4 * len(x | y)
    ]

    duplicates_df = near_duplicate_samples(spark, folder, block_size=block_size)

    assert len(expected) > 231
    assert_same_rows(duplicates_df.toArrow(), pa.Table.from_pylist(expected))


@pytest.mark.parametrize("sets", [0, 10, 10**4, 10**10])
def test_lsh_banding_bounds_false_negative_rate_at_any_size(sets):
    hashes_per_band, bands = choose_lsh_bands(sets, threshold=0.8)
    assert (1 - 0.8**hashes_per_band) ** bands <= FALSE_NEGATIVE_RATE


def test_recovers_true_correlations_despite_compositional_bias(spark, tables):
    rng = np.random.default_rng(0)
    true_corr = np.eye(16)
    true_corr[1:5, 1:5] = 0.8 + 0.2 * np.eye(4)
    true_corr[5, 6] = true_corr[6, 5] = -0.7
    log_abundances = rng.multivariate_normal(np.zeros(16), true_corr, 1500)
    # One high-variance OTU induces spurious correlations among the proportions of all other OTUs.
    log_abundances[:, 0] = 3 + 2 * log_abundances[:, 0]
    proportions = np.exp(log_abundances) / np.exp(log_abundances).sum(
        axis=1, keepdims=True
    )
    reads = np.rint(proportions * rng.uniform(1e6, 1e7, (1500, 1)))
    assert np.corrcoef(np.log(proportions).T)[10, 11] > 0.4

    edges = compositional_correlation_network(spark, tables(**make_farm_study(reads)))

    assert sorted_tuples(edges, "OtuA", "OtuB", "Correlation") == [
        (f"OTU{a:04d}", f"OTU{b:04d}", pytest.approx(true_corr[a, b], abs=0.04))
        for a, b in combinations(range(16), 2)
        if true_corr[a, b]
    ]


def test_network_includes_rare_and_mutually_exclusive_pairs(spark, tables):
    reads = make_sparse_reads(0, samples=2000, otus=64)
    reads[:, 60:] = 0
    reads[::200, 60:62] = 300
    reads[::2, 62] = reads[1::2, 63] = 300

    edges = compositional_correlation_network(spark, tables(**make_farm_study(reads)))

    assert sorted_tuples(edges) == [
        ("OTU0060", "OTU0061", 10, pytest.approx(1, abs=0.01)),
        ("OTU0062", "OTU0063", 0, pytest.approx(-1, abs=0.01)),
    ]


def test_otus_are_indexed_by_frequency_and_pairs_are_ordered_by_name(
    spark, monkeypatch
):
    rows = [
        (str(n), otu)
        for otu, sample_count in zip("abcd", (3, 1, 2, 4))
        for n in range(sample_count)
    ]
    original_pair_sums = cooccurrence.pair_sums
    otu_positions = []

    def spy_pair_sums(cells, *args, **kwargs):
        otu_positions.extend(sorted_tuples(cells.select("Position", "OTU").distinct()))
        return original_pair_sums(cells, *args, **kwargs)

    monkeypatch.setattr(cooccurrence, "pair_sums", spy_pair_sums)
    pairs = cooccurrence.count_shared_samples(
        spark.createDataFrame(rows, ["SampleID", "OTU"]), 2
    )

    assert otu_positions == [(1, "d"), (2, "a"), (3, "c")]
    assert sorted_tuples(pairs) == [
        ("a", "c", 2, 3, 2, 4),
        ("a", "d", 3, 3, 4, 4),
        ("c", "d", 2, 2, 4, 4),
    ]
