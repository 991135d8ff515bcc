"""The file source, upsert sink and query handle shared by the streaming jobs.

Results have no event time and late data is always accepted, so state is kept without a watermark.
Restarting a job with the same folder resumes it from its checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gutlake.session import default_settings
from gutlake.sinks.upserts import UpsertTable
from gutlake.sources.schemas import TABLES, source_name
from gutlake.sources.warehouse import conform_to_schema

# State grows with the warehouse, so keep it off-heap in RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BYTES_PER_BATCH = 8 << 30


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries and target table. As a context manager, stops them on exit."""

    table: UpsertTable
    queries: Sequence[StreamingQuery]

    def catch_up(self) -> None:
        """Block until all available input is in the table.

        Queries are awaited in order because earlier ones may feed later ones.
        """
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> "RunningJob":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()


def read_landing_stream(
    spark: SparkSession,
    table_name: str,
    folder: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a warehouse table from Parquet files that land under ``folder``."""
    table = TABLES[table_name]
    schema = ", ".join(
        f"{source_name(name)} {table.type_of(name)}" for name in table.columns
    )
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return conform_to_schema(reader.parquet(folder, recursiveFileLookup=True), table)


def upsert_stream(
    updates: DataFrame,
    table: UpsertTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start upserting each micro-batch's updated groups, applying ``transform`` first if given.

    Table version 0 is reserved for seed rows written before the first batch.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            transform(batch_df) if transform else batch_df, version=batch_id + 1
        )

    writer = updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    # A query copies the session configuration at startup.
    with default_settings(updates.sparkSession, STATE_SETTINGS):
        return writer.start(checkpointLocation=f"{table.folder}-progress")
