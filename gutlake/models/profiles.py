"""Per-sample genus abundance vectors, used as model features."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gutlake.operators.features import collect_features, with_slots
from gutlake.plans.abundance import SAMPLE_KEYS, repartition_by_sample, get_sample_cells
from gutlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class GenusProfiles:
    """Genus read counts (``Features``) per ``SampleID``. The last slot holds unclassified reads."""

    rows: DataFrame
    genera: list[str]

    @classmethod
    def of(cls, warehouse: Warehouse) -> "GenusProfiles":
        taxonomy, genera = with_slots(
            warehouse.table("taxonomy", "OTU", "Genus"), "Genus"
        )
        otu_counts = (
            get_sample_cells(warehouse)
            .join(taxonomy.select("OTU", "Slot"), "OTU", "left")
            .fillna({"Slot": len(genera)})
        )
        profiles_df = (
            repartition_by_sample(otu_counts)
            .groupBy(*SAMPLE_KEYS, "Slot")
            .agg(expr("sum(Value) AS Value"))
            .groupBy(*SAMPLE_KEYS)
            .agg(collect_features())
        )
        return cls(profiles_df, genera)

    @property
    def width(self) -> int:
        return len(self.genera) + 1


def hellinger_transform(reads: np.ndarray) -> np.ndarray:
    """Apply the Hellinger transform, which makes Euclidean distance suitable for community data."""
    return np.sqrt(reads / reads.sum(axis=1, keepdims=True))


def log_relative_abundance(reads: np.ndarray) -> np.ndarray:
    """Return ``log1p`` of the abundance per thousand reads, so that rare genera also contribute."""
    return np.log1p(1000 * reads / reads.sum(axis=1, keepdims=True))
