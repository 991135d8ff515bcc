"""The OTU co-occurrence network and its modules."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, pmod, struct, xxhash64

from gutlake.operators.arrow import first, flatten, offsets_to_row_indices
from gutlake.operators.graph import connected_components
from gutlake.operators.joins import broadcast_if_small, with_group_totals
from gutlake.operators.ranking import with_row_number
from gutlake.plans.abundance import get_sample_cells
from gutlake.session import default_partition_count
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize

OTUS_PER_BLOCK = 1024
SAMPLES_PER_SHARD = 200_000
INCREMENTS_PER_STEP = 1_000_000


def pair_sums(
    cells: DataFrame,
    samples: int,
    min_shared: int = 1,
    products: bool = False,
    width: int = OTUS_PER_BLOCK,
    samples_per_shard: int = SAMPLES_PER_SHARD,
) -> DataFrame:
    """Return exact ``Shared`` sample counts of at least ``min_shared`` for OTU positions ``A < B``.

    ``cells`` must have ``SampleID`` and ``Position``. If ``products`` is set, it also needs
    ``Value``, and ``Product`` holds each pair's dot product. The sparse Gram matrix is computed in
    blocks of ``width`` OTUs: a task accumulates one shard of samples for one pair of blocks. This
    avoids materializing a row per sample and pair, and distributes even a sample that contains
    every OTU across tasks.
    """
    num_partitions = default_partition_count(cells.sparkSession)
    num_shards = min(num_partitions, 1 + samples // samples_per_shard)
    sum_cols = ["Shared", "Product"] if products else ["Shared"]
    entry = struct(expr(f"int(Position % {width}) AS Slot"), *["Value"] * products)
    block_vector = struct("Entries.Slot", *["Entries.Value"] * products)
    sample_blocks = (
        cells.repartition(num_partitions, "SampleID")
        .groupBy("SampleID", expr(f"Position div {width} AS Block"))
        .agg(collect_list(entry).alias("Entries"))
        .groupBy("SampleID")
        .agg(collect_list(struct("Block", block_vector)).alias("Strips"))
    )

    def aggregate_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((len(sum_cols), width * width))
        for batch in batches:
            _accumulate_pair_counts(counters, width, batch)
        # With a single shard the counts are final, so min_shared can be applied within the task.
        (flat_indices,) = np.nonzero(
            counters[0] >= (min_shared if num_shards == 1 else 1)
        )
        positions_a = first(batch, "BlockA") * width + flat_indices // width
        positions_b = first(batch, "BlockB") * width + flat_indices % width
        columns = {"A": positions_a, "B": positions_b} | dict(
            zip(sum_cols, counters[:, flat_indices])
        )
        yield pa.record_batch(columns).filter(positions_a < positions_b)

    tile_keys = ["BlockA", "BlockB", "Shard"]
    return (
        sample_blocks.selectExpr("*", "inline(Strips) AS (BlockA, StripA)")
        .selectExpr(
            "SampleID", "BlockA", "StripA", "inline(Strips) AS (BlockB, StripB)"
        )
        .filter("BlockA <= BlockB")
        .withColumn("Shard", pmod(xxhash64("SampleID"), num_shards))
        .drop("SampleID")
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            aggregate_tile,
            "A bigint, B bigint" + "".join(f", {name} double" for name in sum_cols),
        )
        .groupBy("A", "B")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumn("Shared", col("Shared").cast("long"))
        .filter(col("Shared") >= min_shared)
    )


def count_shared_samples(
    cells: DataFrame, min_shared: int, **block_options: int
) -> DataFrame:
    """Run :func:`pair_sums` for ``OtuA < OtuB``; add ``SamplesA``, ``SamplesB``, ``AllSamples``."""
    occurrences = materialize(cells.select("SampleID", "OTU"))
    num_samples = occurrences.select("SampleID").distinct().count()
    frequent_otus = (
        occurrences.groupBy("OTU").count().filter(col("count") >= min_shared)
    )
    # Order OTUs by descending frequency so that each sample spans few blocks.
    ranked = with_row_number(
        frequent_otus.withColumn("Rarity", -col("count")), [], ["Rarity", "OTU"]
    )
    otus = broadcast_if_small(ranked.select("OTU", "Position", "count"))
    return (
        pair_sums(
            occurrences.join(otus, "OTU"), num_samples, min_shared, **block_options
        )
        .join(otus.toDF("OtuA", "A", "SamplesA"), "A")
        .join(otus.toDF("OtuB", "B", "SamplesB"), "B")
        .selectExpr(
            "least(OtuA, OtuB) AS OtuA",
            "greatest(OtuA, OtuB) AS OtuB",
            "Shared",
            "if(OtuA < OtuB, SamplesA, SamplesB) AS SamplesA",
            "if(OtuA < OtuB, SamplesB, SamplesA) AS SamplesB",
            f"{num_samples}L AS AllSamples",
        )
    )


def otu_cooccurrence(
    spark: SparkSession, source: Source, min_shared: int = 5
) -> DataFrame:
    """Return the edges of the co-occurrence network with their Jaccard index and lift."""
    return count_shared_samples(
        get_sample_cells(open_warehouse(spark, source)), min_shared
    ).selectExpr(
        *("OtuA", "OtuB", "Shared", "SamplesA", "SamplesB"),
        "Shared / (SamplesA + SamplesB - Shared) AS Jaccard",
        "double(Shared) * AllSamples / (double(SamplesA) * SamplesB) AS Lift",
    )


def cooccurrence_modules(
    spark: SparkSession, source: Source, min_shared: int = 5
) -> DataFrame:
    """Group OTUs into connected components over edges with Jaccard >= 0.1 and lift >= 3."""
    edges = materialize(
        count_shared_samples(
            get_sample_cells(open_warehouse(spark, source)), min_shared
        )
        .filter("10 * Shared >= SamplesA + SamplesB - Shared")
        .filter(
            "Shared::DECIMAL(18) * AllSamples >= (3 * SamplesA)::DECIMAL(18) * SamplesB"
        )
        .select("OtuA", "OtuB")
    )
    endpoints = edges.selectExpr("explode(array(OtuA, OtuB)) AS OTU")
    degrees = endpoints.groupBy("OTU").agg(expr("count(*) AS Degree"))
    modules = connected_components(edges).toDF("OTU", "Module")
    modules_with_size = with_group_totals(
        modules, ["Module"], expr("count(*) AS ModuleSize")
    )
    return degrees.join(modules_with_size, "OTU").select(
        "OTU", "Degree", "Module", "ModuleSize"
    )


def _accumulate_pair_counts(
    counters: np.ndarray, width: int, batch: pa.RecordBatch
) -> None:
    """Add the outer product of each sample's two blocks to ``counters``, in bounded chunks."""
    (offsets_a, slots_a), *values_a = map(flatten, batch["StripA"].flatten())
    (offsets_b, slots_b), *values_b = map(flatten, batch["StripB"].flatten())
    sample_indices = offsets_to_row_indices(offsets_a)
    row_offsets = slots_a.to_numpy() * width
    col_indices = slots_b.to_numpy()
    pair_counts = np.diff(offsets_b)[sample_indices]
    ends = np.cumsum(pair_counts)
    starts = ends - pair_counts
    chunk_starts = np.searchsorted(ends, np.arange(0, ends[-1], INCREMENTS_PER_STEP))
    for low, high in pairwise([*chunk_starts, len(ends)]):
        shifts = np.repeat(
            offsets_b[sample_indices[low:high]] - starts[low:high],
            pair_counts[low:high],
        )
        indices_b = np.arange(starts[low], ends[high - 1]) + shifts
        indices_a = np.repeat(np.arange(low, high), pair_counts[low:high])
        flat_indices = row_offsets[indices_a] + col_indices[indices_b]
        np.add.at(counters[0], flat_indices, 1.0)
        for (_, array_a), (_, array_b) in zip(values_a, values_b):
            np.add.at(
                counters[1],
                flat_indices,
                array_a.to_numpy()[indices_a] * array_b.to_numpy()[indices_b],
            )
