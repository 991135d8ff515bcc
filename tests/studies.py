"""Synthetic studies with a known structure, and in-memory reference versions of basic metrics."""

import numpy as np
import pandas as pd

from tests.helpers import run_reference_query


def make_count_rows(sample: str, reads: dict[str, float]) -> list[tuple]:
    return [(sample, otu, float(value), None) for otu, value in reads.items()]


def make_farm_study(
    reads: np.ndarray, treatments=None, project: str = "P1"
) -> dict[str, list]:
    """Build a project with one cecum sample per row of ``reads`` and one kit per treatment."""
    treatments = [1] * len(reads) if treatments is None else treatments
    animals = [f"{project}A{number:04d}" for number in range(len(reads))]
    return {
        "kits_prod": [
            (f"{project}K{t}", project, "21", "Feed", int(t)) for t in set(treatments)
        ],
        "animals_prod": [
            (a, None, f"{project}K{t}") for a, t in zip(animals, treatments)
        ],
        "otucount": [
            (f"{animal}C-M", f"OTU{otu:04d}", float(row[otu]), None)
            for animal, row in zip(animals, reads)
            for otu in np.flatnonzero(row)
        ],
    }


def merge_studies(*studies: dict[str, list]) -> dict[str, list]:
    return {
        name: [row for study in studies for row in study[name]] for name in studies[0]
    }


def make_sparse_reads(
    seed: int, samples: int, otus: int = 40, density: float = 0.4
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.integers(1, 500, (samples, otus)) * (
        rng.random((samples, otus)) < density
    )


def cell_matrix(folder: str, value_col: str = "Share") -> pd.DataFrame:
    """Return a zero-filled sample-by-OTU matrix with both axes in ascending order."""
    cells = pd.DataFrame(run_reference_query(folder, "FROM cells"))
    return cells.pivot(index="SampleID", columns="OTU", values=value_col).fillna(0)


def genus_profiles(folder: str) -> pd.DataFrame:
    cells = pd.DataFrame(run_reference_query(folder, "FROM genus_cells")).fillna(
        {"Genus": "<unclassified>"}
    )
    return (
        cells.pivot(index="SampleID", columns="Genus", values="Share").fillna(0) ** 0.5
    )


def site_groups(folder: str):
    """Yield each (project, site) key with its sorted samples and Bray-Curtis distance matrix."""
    abundances = cell_matrix(folder)
    metadata = pd.DataFrame(
        run_reference_query(folder, "FROM placed ORDER BY SampleID")
    )
    for key, samples in metadata.groupby(["ProjectID", "Site"]):
        rows = abundances.loc[samples.SampleID].to_numpy()
        yield key, samples, np.abs(rows[:, None] - rows).sum(axis=2) / 2
