"""Check distances, PCoA, dendrograms and rarefaction against brute force, in one task or many."""

import numpy as np
import pytest

from gutlake import session
from gutlake.crosscheck import load_statement
from gutlake.ecology.dendrogram import sample_dendrogram
from gutlake.ecology.diversity import (
    approx_otu_richness,
    rarefaction_curves,
    rarefy_counts,
)
from gutlake.ecology.linkage import Forest
from gutlake.ecology.ordination import principal_coordinates
from tests.helpers import (
    run_reference_query,
    assert_same_rows,
    dataset_path,
    max_partition_rows,
    run_sql,
    sorted_tuples,
    write_tables,
)
from tests.odd_tables import make_edge_case_tables
from tests.studies import (
    make_count_rows,
    make_farm_study,
    site_groups,
    make_sparse_reads,
    merge_studies,
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    """Write studies with varied samples, duplicates of one or two samples, and disjoint samples."""
    clustered_reads = make_sparse_reads(1, 60) + np.repeat(
        make_sparse_reads(2, 3) * 2, 20, axis=0
    )
    studies = merge_studies(
        make_farm_study(clustered_reads, project="Varied"),
        make_farm_study(np.tile(make_sparse_reads(3, 1), (12, 1)), project="Copies"),
        make_farm_study(np.tile(make_sparse_reads(4, 2), (6, 1)), project="Twins"),
        make_farm_study(np.eye(11), project="Disjoint"),
        make_farm_study(make_sparse_reads(5, 4), project="Small"),
    )
    return write_tables(tmp_path_factory.mktemp("awkward"), **studies)


@pytest.mark.parametrize(
    ("warehouse", "samples_per_task"),
    [("odd", 4096), ("awkward", 4096), ("awkward", 10)],
)
def test_coordinates_are_the_leading_eigenvectors(
    spark, request, warehouse, samples_per_task
):
    folder = request.getfixturevalue(warehouse)
    coords = principal_coordinates(
        spark, folder, samples_per_task, block_size=25
    ).toPandas()

    groups = [group for group in site_groups(folder) if len(group[1]) >= 4]
    assert sorted(coords.SampleID) == sorted(
        s for _, samples, _ in groups for s in samples.SampleID
    )
    for _, samples, distances in groups:
        centring = np.eye(len(distances)) - 1 / len(distances)
        centred = centring @ (-0.5 * distances**2) @ centring
        eigenvalues = np.linalg.eigvalsh(centred)[:-3:-1]
        group_coords = coords.set_index("SampleID").loc[samples.SampleID]
        axes = group_coords[["Axis1", "Axis2"]].to_numpy()
        assert np.allclose(
            group_coords[["Eigenvalue1", "Eigenvalue2"]], eigenvalues, atol=1e-7, rtol=0
        )
        assert np.allclose(centred @ axes, axes * eigenvalues, atol=5e-7, rtol=0)
        assert np.allclose(
            axes.T @ axes, np.diag(eigenvalues.clip(0)), atol=5e-7, rtol=0
        )


@pytest.mark.parametrize(
    ("warehouse", "samples_per_task"),
    [("odd", 4096), ("awkward", 4096), ("awkward", 10)],
)
def test_every_merge_joins_the_two_closest_clusters(
    spark, request, warehouse, samples_per_task
):
    folder = request.getfixturevalue(warehouse)
    merges = sorted_tuples(
        sample_dendrogram(spark, folder, samples_per_task, block_size=25)
    )

    for key, samples, distances in site_groups(folder):
        clusters = {sample: [row] for row, sample in enumerate(samples.SampleID)}
        steps = [merge[2:] for merge in merges if merge[:2] == key]
        assert [step[0] for step in steps] == list(range(1, len(samples)))
        for _, left, right, height, size in steps:
            mean_distances = {
                (a, b): distances[np.ix_(clusters[a], clusters[b])].mean()
                for a in clusters
                for b in clusters
                if a < b
            }
            assert height == pytest.approx(mean_distances[left, right], abs=1e-10)
            assert height == pytest.approx(min(mean_distances.values()), abs=1e-10)
            clusters[left] += clusters.pop(right)
            assert size == len(clusters[left])


def test_rarefied_reads_sum_to_depth_and_ignore_input_order(spark, odd, tables):
    rarefied = rarefy_counts(spark, odd).toPandas()

    eligible_counts_sql = """SELECT SampleID, OTU, floor(reads)::BIGINT AS n FROM cells
        QUALIFY n > 0 AND sum(n) OVER (PARTITION BY SampleID) >= 1000"""
    assert set(zip(rarefied.SampleID, rarefied.OTU, rarefied.Reads)) == {
        tuple(row.values()) for row in run_reference_query(odd, eligible_counts_sql)
    }
    assert rarefied.Drawn.between(0, rarefied.Reads).all()
    assert set(rarefied.groupby("SampleID").Drawn.sum()) == {1000}
    reversed_folder = tables(otucount=make_edge_case_tables(seed=1)["otucount"][::-1])
    assert sorted_tuples(rarefy_counts(spark, reversed_folder)) == sorted(
        rarefied.itertuples(index=False)
    )


def test_rarefied_reads_are_hypergeometric_and_independent_across_samples(
    spark, tables
):
    reads = {"a": 600, "b": 900.9, "c": 0.5}
    rows = [row for n in range(1500) for row in make_count_rows(f"S{n}C-M", reads)]
    high_depth_rows = make_count_rows("HugeC-M", {"b": 3e12, "d": 1e12})

    rarefied = (
        rarefy_counts(spark, tables(otucount=rows + high_depth_rows))
        .toPandas()
        .set_index("OTU")
        .Drawn
    )

    variance = 1000 * 0.4 * 0.6 * 500 / 1499
    assert rarefied["a"].mean() == pytest.approx(400, abs=1)
    assert rarefied["a"].var() == pytest.approx(variance, rel=0.15)
    assert 190 < rarefied["d"] < 310


def test_expected_richness_is_non_decreasing_with_depth(spark):
    curves = (
        rarefaction_curves(spark, dataset_path("sf0.01"))
        .toPandas()
        .sort_values("Depth")
    )
    assert (curves.groupby("SampleID").ExpectedOtus.diff().dropna() >= 0).all()


@pytest.mark.parametrize("scale", ["sf0.01", None])
def test_approx_richness_is_within_tolerance_at_every_rollup_level(spark, odd, scale):
    folder = dataset_path(scale) if scale else odd
    exact_sql = """SELECT ['project', 'client', NULL, 'all'][1 + grouping(client, projectid)], client,
                      projectid, count(*), count(DISTINCT otu)
        FROM otucount JOIN farm ON animalid = left(sampleid, -3)
        LEFT JOIN clean_projects USING (projectid)
        WHERE regexp_matches(sampleid, '[A-Z]-[A-Z]$') AND otu IS NOT NULL
          AND isfinite(value) AND value > 0
        GROUP BY ROLLUP (client, projectid)"""
    expected = {
        (*key,): otus
        for *key, otus in map(dict.values, run_reference_query(folder, exact_sql))
    }

    estimates = {
        (*key,): otus for *key, otus in approx_otu_richness(spark, folder).collect()
    }

    assert estimates == pytest.approx(expected, rel=0.03)


def test_chained_clusters_merge_in_few_passes(spark, tables, monkeypatch):
    # Each sample is further from all others than the previous one, so there is only ever one pair of
    # mutual nearest neighbours.
    unique_otu_reads = np.arange(1.0, 41)
    folder = tables(
        **make_farm_study(
            np.column_stack([100 - unique_otu_reads, np.diag(unique_otu_reads)])
        )
    )
    passes, merge = [], Forest.merge_nearest
    monkeypatch.setattr(
        Forest, "merge_nearest", lambda *args: passes.append(1) or merge(*args)
    )

    merges = sample_dendrogram(spark, folder, samples_per_task=16, block_size=25)

    assert len(passes) == 2
    assert_same_rows(merges.toArrow(), sample_dendrogram(spark, folder).toArrow())


def test_rarefaction_curves_keep_partition_size_bounded(spark, tables, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 250, raising=False)
    folder = tables(otucount=[(f"A{n}C-M", "o1", 10_000 + n) for n in range(1200)])

    curves = rarefaction_curves(spark, folder)

    assert max_partition_rows(curves) < 2 * 250
    assert_same_rows(
        curves.toArrow(), run_sql(folder, load_statement("rarefaction_curves"))
    )
