"""Streaming jobs for gene readings, specimens with pending assays, and project progress."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from gutlake.functions.ids import stem
from gutlake.operators.joins import broadcast_if_small
from gutlake.operators.keys import first_non_null_by
from gutlake.operators.sets import union_all
from gutlake.plans.assays import ASSAY_LETTERS
from gutlake.plans.cohorts import PROD, get_cohort
from gutlake.sinks.upserts import UpsertTable
from gutlake.sources.warehouse import Warehouse
from gutlake.storage import materialize, write_marker
from gutlake.streaming.running import RunningJob, upsert_stream


def start_gene_reading_upserts(readings: DataFrame, folder: str) -> RunningJob:
    """Upsert the canonical reading per sample and gene. Late-arriving data can replace it."""
    schema = (
        "RawSampleID string, TargetGene string, DeltaCq double, UniqueKey string, "
        "Readings bigint, MinDeltaCq double, MaxDeltaCq double"
    )
    keys = ["RawSampleID", "TargetGene"]
    table = UpsertTable(readings.sparkSession, f"{folder}/gene_readings", schema, keys)
    canonical_readings = (
        readings.withColumnRenamed("SampleID", "RawSampleID")
        .dropna(subset=[*keys, "DeltaCq"])
        .groupBy(*keys)
        .agg(
            first_non_null_by("DeltaCq")["value"].alias("DeltaCq"),
            first_non_null_by("DeltaCq")["key"].alias("UniqueKey"),
            expr("count(*) AS Readings"),
            expr("min(DeltaCq) AS MinDeltaCq"),
            expr("max(DeltaCq) AS MaxDeltaCq"),
        )
    )
    return RunningJob(table, [upsert_stream(canonical_readings, table)])


def pair_assays(streams: Mapping[str, DataFrame], folder: str) -> RunningJob:
    """Track each specimen's row count per assay and its pending assays (``Awaited``).

    ``streams`` maps the three assay table names to their streams. Aggregating their union stores
    three counters per specimen, whereas a stream-stream join would keep every row in state forever.
    """
    results = union_all(
        streams[name]
        .select(stem("SampleID", letter), lit(letter))
        .toDF("SampleID", "Assay")
        for name, letter in ASSAY_LETTERS.items()
    )
    schema = "SampleID string, MicrobiomeRows bigint, GeneRows bigint, HistoRows bigint, Awaited string"
    table = UpsertTable(
        results.sparkSession, f"{folder}/specimens", schema, ["SampleID"]
    )
    counts = {
        letter: expr(f"count_if(Assay = '{letter}')")
        for letter in ASSAY_LETTERS.values()
    }
    pending = concat_ws(
        "", *(when(count == 0, letter) for letter, count in counts.items())
    )
    specimens = (
        results.dropna()
        .groupBy("SampleID")
        .agg(
            counts["M"].alias("MicrobiomeRows"),
            counts["G"].alias("GeneRows"),
            counts["H"].alias("HistoRows"),
            pending.alias("Awaited"),
        )
    )
    return RunningJob(table, [upsert_stream(specimens, table)])


def track_project_progress(
    samples: DataFrame, warehouse: Warehouse, folder: str
) -> RunningJob:
    """Maintain exact distinct counts of animals, samples and runs per production project.

    Streaming queries don't support distinct aggregations, so deduplicate before counting.
    """
    schema = (
        "ProjectID string, Registered bigint, Sequenced bigint, Samples bigint, Runs bigint, "
        "LatestRun string"
    )
    table = UpsertTable(
        samples.sparkSession, f"{folder}/projects", schema, ["ProjectID"]
    )
    animals = broadcast_if_small(get_cohort(warehouse, PROD))
    registered = materialize(
        animals.groupBy("ProjectID").agg(expr("count(*) AS Registered"))
    )
    initial_values = "0L Sequenced", "0L Samples", "0L Runs", "string(NULL) LatestRun"
    table.upsert(registered.selectExpr("*", *initial_values), version=0)
    entity_query, entities = _start_distinct_entity_stream(
        samples, animals, f"{folder}/sightings"
    )
    progress = (
        entities.dropDuplicates()
        .groupBy("ProjectID")
        .agg(
            expr("count_if(Thing = 'animal') AS Sequenced"),
            expr("count_if(Thing = 'sample') AS Samples"),
            expr("count_if(Thing = 'run') AS Runs"),
            expr("max(if(Thing = 'run', Name, NULL)) AS LatestRun"),
        )
    )
    progress_query = upsert_stream(
        progress, table, lambda df: df.join(registered, "ProjectID")
    )
    return RunningJob(table, [entity_query, progress_query])


def _start_distinct_entity_stream(
    samples: DataFrame, animals: DataFrame, folder: str
) -> tuple[StreamingQuery, DataFrame]:
    """Start writing each batch's distinct animals, samples and runs per project.

    Return the query and a stream over its output. Only a stateless query can split a join skewed
    on ``AnimalID`` and deduplicate before the shuffle. A replayed batch is written twice, which is
    harmless because the rows are deduplicated downstream.
    """
    spark = samples.sparkSession
    unpivot_expr = "stack(3, 'animal', AnimalID, 'sample', SampleID, 'run', RunID) AS (Thing, Name)"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        entities = batch_df.join(animals, "AnimalID").selectExpr(
            "ProjectID", unpivot_expr
        )
        entities.dropna().distinct().write.mode("append").parquet(folder)

    # The source folder must exist before the stream starts.
    write_marker(spark, f"{folder}/_OPEN")
    writer = samples.writeStream.foreachBatch(append_batch)
    stream = spark.readStream.schema(
        "ProjectID string, Thing string, Name string"
    ).parquet(folder)
    return writer.start(checkpointLocation=f"{folder}-progress"), stream
