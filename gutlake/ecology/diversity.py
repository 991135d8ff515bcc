"""Diversity and richness, and how they depend on sequencing depth."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from gutlake.functions.probability import probability_at_least_one
from gutlake.operators.arrow import flatten, offsets_to_row_indices
from gutlake.operators.resampling import generator
from gutlake.plans.abundance import get_sample_cells, build_sample_vectors
from gutlake.plans.cohorts import PROD, get_cohort
from gutlake.plans.otu_tables import filter_valid_counts
from gutlake.session import partition_count_for_rows
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize

RAREFACTION_DEPTHS = (100, 500, 1000, 5000, 10000)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def alpha_diversity_from_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Shannon, Simpson and Chao1 per sample, alongside the service-reported Shannon."""
    warehouse = open_warehouse(spark, source)
    singletons = "count_if(Value = 1)"
    doubletons = "count_if(Value = 2)"
    computed = (
        get_sample_cells(warehouse)
        .groupBy("SampleID")
        .agg(
            expr("sum(Value) AS Depth"),
            expr("count(*) AS Observed"),
            expr(
                "greatest(ln(sum(Value)) - sum(Value * ln(Value)) / sum(Value), 0) AS Shannon"
            ),
            expr("1 - sum(Value * Value) / (sum(Value) * sum(Value)) AS Simpson"),
            expr(
                f"count(*) + {singletons} * ({singletons} - 1) / (2 * ({doubletons} + 1)) AS Chao1"
            ),
        )
    )
    reported = warehouse.table("microbiome", "SampleID", "AlphaShannon")
    return computed.join(
        reported.toDF("RawSampleID", "ReportedShannon"),
        expr("RawSampleID = concat(SampleID, '-M')"),
        "left",
    ).drop("RawSampleID")


def rarefaction_curves(
    spark: SparkSession, source: Source, depths: Sequence[int] = RAREFACTION_DEPTHS
) -> DataFrame:
    """Compute each sample's expected OTU richness at lower sequencing depths (Hurlbert 1971).

    A curve that hasn't plateaued indicates that the sample wasn't sequenced deeply enough.
    """
    warehouse = open_warehouse(spark, source)
    row_count = warehouse.rows("otucount").count()
    cells = get_sample_cells(
        warehouse, partition_count_for_rows(spark, row_count)
    ).filter("Value >= 1")
    # OTUs with the same read count share a detection probability, so compute it once per count.
    frequency_spectrum = (
        cells.selectExpr("SampleID", "floor(Value) AS OwnReads")
        .repartition(
            partition_count_for_rows(spark, row_count * len(depths)), "SampleID"
        )
        .groupBy("SampleID", "OwnReads")
        .agg(expr("count(*) AS Otus"))
        .withColumn("Reads", expr("sum(OwnReads * Otus) OVER (PARTITION BY SampleID)"))
    )
    detection_probability = probability_at_least_one(
        col("OwnReads"), col("Reads"), col("Depth")
    )
    return (
        frequency_spectrum.withColumn("Depth", explode(lit(list(depths))))
        .filter("Depth <= Reads")
        .groupBy("SampleID", "Depth", "Reads")
        .agg(F.sum(col("Otus") * detection_probability).alias("ExpectedOtus"))
    )


def rarefy_counts(
    spark: SparkSession, source: Source, depth: int = 1000, seed: int = 0
) -> DataFrame:
    """Subsample each sample to ``depth`` reads without replacement, dropping those with fewer.

    A sample's result depends only on its ID, its OTU counts and ``seed``.
    """
    samples = build_sample_vectors(open_warehouse(spark, source))
    return samples.withColumn("Seed", xxhash64(lit(seed), "SampleID")).mapInArrow(
        partial(_subsample_reads, depth),
        "SampleID string, OTU string, Reads bigint, Drawn bigint",
    )


def approx_otu_richness(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct OTU counts per production project, per client and overall.

    Counts are reduced to one HyperLogLog sketch per animal during the scan, and only the sketches
    are merged.
    """
    warehouse = open_warehouse(spark, source)
    positive_counts = filter_valid_counts(
        warehouse.rows("otucount", finite=True)
    ).filter("Value > 0")
    # Hash the OTU names because the sketch ignores empty strings.
    animal_sketches = positive_counts.groupBy(
        PROD.animal_of("SampleID").alias("AnimalID")
    ).agg(
        expr("count(*) AS RowCount"),
        expr(f"hll_sketch_agg(xxhash64(OTU), {SKETCH_PRECISION}) AS Sketch"),
    )

    def build_rollup_aggs(level: str) -> tuple:
        return (
            lit(level).alias("Level"),
            expr("zeroifnull(sum(RowCount)) AS RowCount"),
            expr("hll_union_agg(Sketch) AS Sketch"),
        )

    project_sketches = materialize(
        animal_sketches.join(get_cohort(warehouse, PROD), "AnimalID")
        .groupBy("ProjectID")
        .agg(*build_rollup_aggs("project"))
        .join(warehouse.table("projects", "ProjectID", "Client"), "ProjectID", "left")
    )
    client_sketches = project_sketches.groupBy("Client").agg(
        *build_rollup_aggs("client")
    )
    totals = client_sketches.unionByName(
        project_sketches.agg(*build_rollup_aggs("all")), allowMissingColumns=True
    )
    all_levels = project_sketches.unionByName(totals, allowMissingColumns=True)
    return all_levels.selectExpr(
        "Level",
        "Client",
        "ProjectID",
        "RowCount",
        "hll_sketch_estimate(Sketch) AS Otus",
    )


def _subsample_reads(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Draw read indices without replacement for each sample and count the draws per OTU."""
    for batch in batches:
        offsets, values = flatten(batch["Values"])
        reads = values.to_numpy().astype(np.int64)
        rarefied_counts = np.zeros_like(reads)
        has_min_depth = np.zeros(len(reads), dtype=bool)
        for seed, start, end in zip(batch["Seed"].to_pylist(), offsets, offsets[1:]):
            cumulative_reads = np.cumsum(reads[start:end])
            if cumulative_reads[-1] >= depth:
                read_indices = generator(seed).choice(
                    cumulative_reads[-1], depth, replace=False, shuffle=False
                )
                rarefied_counts[start:end] = np.diff(
                    np.searchsorted(np.sort(read_indices), cumulative_reads), prepend=0
                )
                has_min_depth[start:end] = True
        columns = {
            "SampleID": batch["SampleID"].take(offsets_to_row_indices(offsets)),
            "OTU": flatten(batch["Otus"])[1],
            "Reads": reads,
            "Drawn": rarefied_counts,
        }
        yield pa.record_batch(columns).filter(has_min_depth & (reads > 0))
