"""SparkSession helpers and defaults tuned for these jobs, which also run on any other session."""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8
# A hash table with this many narrow rows takes about 200 MB.
ROWS_PER_TASK = 2_000_000

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Counts take ten bytes per row in Parquet; larger splits would spill in the first aggregation.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid recompiling the same generated code in iterative or batched jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session; ``settings`` extend and override the defaults."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SPARK_CONFIG | (settings or {}))
        .getOrCreate()
    )


def metastore_settings(folder: str) -> dict[str, str]:
    """Return the config for a persistent embedded Hive metastore in a mounted folder.

    Only one process can use the metastore at a time.
    """
    path = re.sub(r"^file:(//)?", "", folder)
    if re.match(r"\w+:/", path):
        raise ValueError(f"an embedded metastore needs a mounted folder, not {folder}")
    path = os.path.abspath(path)
    return {
        "spark.sql.catalogImplementation": "hive",
        "spark.sql.warehouse.dir": f"{path}/databases",
        "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:{path}/catalog;create=true",
    }


@contextmanager
def metastore_session(spark: SparkSession, folder: str) -> Iterator[SparkSession]:
    """Yield an isolated session on the same SparkContext, using the metastore in ``folder``."""
    settings = {
        k.removeprefix("spark.hadoop."): v
        for k, v in metastore_settings(folder).items()
    }
    session_class = SparkSession._get_j_spark_session_class(spark._jvm)
    # Stop Derby from writing a log to the working directory.
    derby_log_property = (
        "derby.stream.error.method",
        "java.io.OutputStream.nullOutputStream",
    )
    spark._jvm.java.lang.System.setProperty(*derby_log_property)
    try:
        yield SparkSession(spark.sparkContext, session_class(spark._jsc.sc(), settings))
    finally:
        session_class.setActiveSession(spark._jsparkSession)


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def default_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size.

    Adaptive execution would coalesce such a stage into a few tasks unless the count is explicit.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def partition_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a partition count that bounds per-task memory for a stage buffering ``rows`` rows."""
    return max(default_partition_count(spark), math.ceil(rows / ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run independent Spark jobs concurrently, preserving input order and propagating errors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
