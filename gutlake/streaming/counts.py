"""Streaming jobs for OTU counts."""

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when, xxhash64

from gutlake.functions.ids import is_well_formed
from gutlake.operators.filters import BLOOM_FILTER_BITS, apply_bloom_filter
from gutlake.operators.joins import broadcast_if_small
from gutlake.plans.cohorts import PROD, get_cohort
from gutlake.plans.otu_tables import (
    assign_projects,
    filter_classified_otus,
    tally,
    filter_valid_counts,
)
from gutlake.session import partition_count_for_rows
from gutlake.sinks.tables import replace_folder
from gutlake.sinks.upserts import UpsertTable
from gutlake.sources.warehouse import Warehouse
from gutlake.storage import exists, listing_in_bulk, write_marker
from gutlake.streaming.running import RunningJob, upsert_stream

TOTALS_SCHEMA = (
    "RawSampleID string, RowCount bigint, Rejected bigint, Repeats bigint, Total double"
)
KEY_RANGE_AGGREGATES = (
    "count(*) AS Size",
    "count(*) - count(UniqueKey) AS Unkeyed",
    "min(UniqueKey) AS Lowest",
    "max(UniqueKey) AS Highest",
)
# Above this ratio of historical rows to batch rows, a Bloom filter is cheaper than shuffling them.
PREFILTER_THRESHOLD = 4


def start_cell_upserts(
    counts: DataFrame, warehouse: Warehouse, folder: str
) -> RunningJob:
    """Maintain the abundance table for all production projects as counts and reruns arrive.

    Bloom filters drop counts for non-production animals and unknown OTUs first to limit state
    size. The remaining rows are aggregated to updated cells before any shuffle join. The animal
    and taxonomy tables are read at job startup.
    """
    schema = (
        "ProjectID string, SampleID string, OTU string, Value double, Readings bigint"
    )
    table = UpsertTable(
        counts.sparkSession, f"{folder}/cells", schema, ["SampleID", "OTU"]
    )
    animals = broadcast_if_small(get_cohort(warehouse, PROD))

    def enrich_cells(cells: DataFrame) -> DataFrame:
        return assign_projects(filter_classified_otus(warehouse, cells), animals, PROD)

    filtered_df = apply_bloom_filter(
        filter_valid_counts(counts),
        col("OTU"),
        warehouse.rows("taxonomy").select("OTU"),
    )
    filtered_df = apply_bloom_filter(
        filtered_df, PROD.animal_of("SampleID"), animals.select("AnimalID")
    )
    return RunningJob(table, [upsert_stream(tally(filtered_df), table, enrich_cells)])


def ingest_counts(counts: DataFrame, folder: str) -> RunningJob:
    """Append incoming counts to ``accepted`` or ``quarantine`` and maintain per-sample totals.

    ``Repeats`` counts valid rows that duplicate an earlier row, revealing data loaded twice. Each
    batch is read once and checked against ``accepted``, which must therefore be retained in full.
    State holds one row per sample. ``extents`` stores each batch's row count and key range.
    """
    spark = counts.sparkSession
    table = UpsertTable(spark, f"{folder}/samples", TOTALS_SCHEMA, ["RawSampleID"])
    write_marker(spark, f"{folder}/subtotals/_OPEN")
    reader = spark.readStream.schema(TOTALS_SCHEMA).option("recursiveFileLookup", True)
    totals = _sum_by_sample(reader.parquet(f"{folder}/subtotals"))
    writer = counts.writeStream.foreachBatch(
        lambda df, batch_id: _route_batch(df, batch_id, folder)
    )
    queries = [
        writer.start(checkpointLocation=f"{folder}/progress"),
        upsert_stream(totals, table),
    ]
    return RunningJob(table, queries)


def _route_batch(batch_df: DataFrame, batch_id: int, folder: str) -> None:
    """Write this batch's partition of each output atomically and idempotently."""
    is_valid = is_well_formed("SampleID") & expr(
        "OTU IS NOT NULL AND Value IS NOT NULL"
    )
    is_valid = is_valid.eqNullSafe(True)
    spark = batch_df.sparkSession

    def write_if_absent(name: str, df: DataFrame) -> bool:
        if is_missing := not exists(spark, f"{folder}/{name}/Batch={batch_id}"):
            replace_folder(df, f"{folder}/{name}/Batch={batch_id}")
        return is_missing

    row_metrics = batch_df.select(
        col("SampleID").alias("RawSampleID"),
        lit(1).alias("RowCount"),
        (~is_valid).cast("int").alias("Rejected"),
        lit(0).alias("Repeats"),
        when(is_valid, col("Value")).otherwise(0).alias("Total"),
    )
    valid_df = batch_df.filter(is_valid)
    observation = Observation()
    batch_df.persist()
    try:
        # Batch statistics need a separate pass only if a previous attempt already wrote the rows.
        stats_df = valid_df.selectExpr(*KEY_RANGE_AGGREGATES)
        if write_if_absent(
            "accepted", valid_df.observe(observation, *map(expr, KEY_RANGE_AGGREGATES))
        ):
            stats_cols = (
                lit(observation.get[name]).cast(dtype).alias(name)
                for name, dtype in stats_df.dtypes
            )
            stats_df = spark.range(1, numPartitions=1).select(*stats_cols)
        write_if_absent("extents", stats_df)
        write_if_absent("quarantine", batch_df.filter(~is_valid))
        with listing_in_bulk(spark):
            reader = spark.read.schema(f"{batch_df.schema.toDDL()}, Batch bigint")
            accepted_df = reader.parquet(f"{folder}/accepted")
            reader = spark.read.schema(f"{stats_df.schema.toDDL()}, Batch bigint")
            stats_rows = reader.parquet(f"{folder}/extents").collect()
        duplicate_counts = _count_duplicates(
            valid_df, batch_id, accepted_df, {row.Batch: row for row in stats_rows}
        )
        write_if_absent(
            "subtotals", _sum_by_sample(row_metrics.unionByName(duplicate_counts, True))
        )
    finally:
        batch_df.unpersist()


def _max_overlapping_rows(previous: Row, current: Row) -> int:
    """Return an upper bound on a previous batch's rows within the current batch's key range."""
    have_keys = previous.Lowest is not None and current.Lowest is not None
    overlaps = (
        have_keys
        and previous.Lowest <= current.Highest
        and current.Lowest <= previous.Highest
    )
    null_key_count = previous.Unkeyed if current.Unkeyed else 0
    return null_key_count + (previous.Size - previous.Unkeyed if overlaps else 0)


def _count_duplicates(
    batch_df: DataFrame,
    batch_id: int,
    accepted_df: DataFrame,
    stats_by_batch: dict[int, Row],
) -> DataFrame:
    """Count ``Repeats`` per ``RawSampleID``: batch rows duplicating this or an earlier batch's."""
    stats = stats_by_batch[batch_id]
    keys = ("SampleID", "OTU", "UniqueKey")
    # Parquet skips row groups outside the batch's key range; the Bloom filter prunes the rest.
    in_key_range = col("UniqueKey").between(stats.Lowest, stats.Highest)
    in_key_range = in_key_range | isnull("UniqueKey") if stats.Unkeyed else in_key_range
    history_df = accepted_df.filter((col("Batch") < batch_id) & in_key_range)
    if all(i in stats_by_batch for i in range(batch_id)):
        candidate_count = sum(
            _max_overlapping_rows(stats_by_batch[i], stats) for i in range(batch_id)
        )
    else:
        candidate_count = history_df.count()
    if candidate_count > PREFILTER_THRESHOLD * stats.Size:
        history_df = apply_bloom_filter(
            history_df, xxhash64(*keys), batch_df.select(xxhash64(*keys))
        )
        candidate_count = (
            candidate_count * min(stats.Size, BLOOM_FILTER_BITS) // BLOOM_FILTER_BITS
        )
    return (
        batch_df.withColumn("Batch", lit(batch_id))
        .unionByName(history_df)
        .repartition(
            partition_count_for_rows(
                accepted_df.sparkSession, stats.Size + candidate_count
            ),
            *keys,
        )
        .groupBy(*keys, "Value")
        .agg(
            expr(
                f"count_if(Batch = {batch_id}) - int(min(Batch) = {batch_id}) AS Repeats"
            )
        )
        .filter("Repeats > 0")
        .selectExpr("SampleID AS RawSampleID", "Repeats")
    )


def _sum_by_sample(parts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in parts.columns if name != "RawSampleID"
    )
    return parts.groupBy("RawSampleID").agg(*sum_exprs)
