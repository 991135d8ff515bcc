"""Utilities for shared cluster storage, reliable checkpoints and file system operations."""

import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gutlake.session import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    default_partition_count,
)

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SUPERSEDED = "_superseded"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="gutlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/gutlake/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet, for large results that benefit from column pruning.

    Also use this instead of :func:`materialize` for iterative joins. A checkpoint propagates
    Spark's size estimate, whose digit count would multiply each iteration until planning stalls.
    """
    return _write_and_read(df, unique_scratch_path(df.sparkSession, prefix))


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_as_parquet` whose output is deleted on exit."""
    with staging(spark, f"{get_shared_folder(spark)}/gutlake") as folder:
        yield lambda df: _write_and_read(df, f"{folder}/{uuid.uuid4().hex[:12]}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Cap partition discovery parallelism, unless already set, to avoid one task per folder."""
    was_unset = spark.conf.get(LISTING_PARALLELISM_KEY, None) is None
    if was_unset:
        spark.conf.set(LISTING_PARALLELISM_KEY, default_partition_count(spark))
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(LISTING_PARALLELISM_KEY)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as one string to avoid several JVM round trips per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has finished."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path under ``parent`` that is hidden from readers and deleted on exit."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        delete_folder(spark, folder)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def swap_in(
    spark: SparkSession, staged: str, parent: str, names: Iterable[str]
) -> None:
    """Move fully written folders from ``staged`` into ``parent``, each with a single rename.

    Existing destination folders are archived under ``parent/_superseded``, where they remain
    available for rollback until a retention job removes them.
    """
    archive = (
        f"{parent}/{SUPERSEDED}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    )
    fs, archive_path = _resolve_hadoop_path(spark, archive)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path

    def swap_folders(folder_names: list[str]) -> None:
        for name in folder_names:
            source_path = path_cls(f"{staged}/{name}")
            target_path = path_cls(f"{parent}/{name}")
            if target_exists := fs.exists(target_path):
                backup_path = path_cls(f"{archive}/{name}")
                if not (ensure_archive() and fs.rename(target_path, backup_path)):
                    raise OSError(f"could not set {target_path} aside")
            if not fs.rename(source_path, target_path):
                if target_exists:
                    fs.rename(backup_path, target_path)
                raise OSError(f"could not move {source_path} to {target_path}")

    ensure_archive, names = cache(lambda: fs.mkdirs(archive_path)), list(names)
    if len(names) <= MAX_CONCURRENT_JOBS:
        swap_folders(names)
    else:
        run_concurrently(
            spark,
            swap_folders,
            (names[i::MAX_CONCURRENT_JOBS] for i in range(MAX_CONCURRENT_JOBS)),
        )


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
