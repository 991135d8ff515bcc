"""A lookup table from 64-bit hashes to rows of counts, stored as sorted, memory-mapped arrays.

Hashes are sharded by their top bits. Each shard is one file of 64-bit integers: a header, the
sorted entries, and a dictionary of distinct rows. An entry packs the rest of the hash with its row
index, in as few low bits as the shard needs. A hash therefore takes eight bytes, counts included.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from gutlake.llm.arrays import to_binary_array, hash_to_bucket, to_ragged_bytes
from gutlake.llm.exchange import apply_per_bucket
from gutlake.llm.tasks import cache_per_worker
from gutlake.storage import qualify_path, releasing_shuffles

HEADER_LENGTH = 3


@dataclass(frozen=True)
class ShardedHashTable:
    """Handle to a stored table with ``width`` counts per row. ``shards`` must be a power of two."""

    folder: str
    shards: int
    width: int

    def write(self, df: DataFrame, reduce_fn: Callable[[pa.Table], tuple]) -> None:
        """Write one shard per ``bucket``. ``reduce_fn`` returns its sorted hashes and counts."""

        def build_shard(bucket: pa.Table) -> dict:
            content = _serialize_shard(*reduce_fn(bucket), self.shards).view(np.uint8)
            payload = to_binary_array(np.array([0, len(content)]), content)
            return {"shard": bucket["bucket"].chunk(0)[:1], "file": payload}

        # The text writer copies bytes verbatim, so Spark commits the raw arrays.
        files = apply_per_bucket(df, self.shards, build_shard, "shard int, file binary")
        writer = files.selectExpr("shard", "string(file)").write.partitionBy("shard")
        with releasing_shuffles(df.sparkSession):
            writer.text(self.folder, compression="none")

    def mapped(self, spark: SparkSession) -> Callable[[], "MappedArrays"]:
        """Return a getter for use in tasks. Non-mounted folders are copied to each executor."""
        location = qualify_path(spark, self.folder)
        if location.startswith("file:"):
            path = location.removeprefix("file:")
        else:
            spark.sparkContext.addFile(location, recursive=True)
            path = posixpath.basename(location)
        return cache_per_worker(spark, MappedArrays, path, self.shards, self.width)


class MappedArrays:
    """A worker's memory-mapped view of a table. Workers on the same host share its pages."""

    def __init__(self, path: str, num_shards: int, width: int):
        self._folder = Path(path if posixpath.isabs(path) else SparkFiles.get(path))
        if not self._folder.is_dir():
            raise FileNotFoundError(f"this executor can't reach {self._folder}")
        self._shards = num_shards
        self._width = width
        self._open = {}

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's counts, or zeros if missing. ``hashes`` must be sorted ascending."""
        bounds = np.searchsorted(
            hash_to_bucket(hashes, self._shards), np.arange(self._shards + 1)
        )
        counts = np.empty((len(hashes), self._width), dtype=np.int64)
        for shard in np.flatnonzero(np.diff(bounds)).tolist():
            entries, row_bits, rows = self._shard(shard)
            shard_slice = slice(bounds[shard], bounds[shard + 1])
            keys = _key_bits(hashes[shard_slice], self._shards, row_bits)
            # A key mismatch leaves high bits set, so the index is clamped to the last, all-zero row.
            row_idx = entries.take(np.searchsorted(entries, keys), mode="clip") ^ keys
            counts[shard_slice] = rows.take(
                np.minimum(row_idx, len(rows) - 1).view(np.int64), axis=0
            )
        return counts

    def tally(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows and the number of hashes that map to each."""
        entries, row_bits, rows = self._shard(shard)
        row_idx = (entries & np.uint64((1 << row_bits) - 1)).view(np.int64)
        return rows, np.bincount(row_idx, minlength=len(rows))

    def _shard(self, shard: int) -> tuple[np.ndarray, int, np.ndarray]:
        if shard not in self._open:
            if path := next(self._folder.glob(f"shard={shard}/part-*"), None):
                # Drop the trailing newline added by the text writer.
                content = np.asarray(np.memmap(path, mode="r"))[:-1].view(np.uint64)
            else:
                content = _serialize_shard(
                    np.zeros(1, np.uint64), np.zeros((1, self._width)), 1
                )
            size, row_bits, width = content[:HEADER_LENGTH].tolist()
            rows = content[HEADER_LENGTH + size :].view(np.int64).reshape(-1, width)
            self._open[shard] = (
                content[HEADER_LENGTH : HEADER_LENGTH + size],
                row_bits,
                rows,
            )
        return self._open[shard]


def _key_bits(hashes: np.ndarray, num_shards: int, row_bits: int) -> np.ndarray:
    return hashes * np.uint64(num_shards) >> np.uint64(row_bits) << np.uint64(row_bits)


def _serialize_shard(
    hashes: np.ndarray, counts: np.ndarray, num_shards: int
) -> np.ndarray:
    size, width = counts.shape
    data = np.ascontiguousarray(counts, dtype=np.int64).reshape(-1).view(np.uint8)
    rows = to_binary_array(8 * width * np.arange(size + 1), data).dictionary_encode()
    row_bits = len(rows.dictionary).bit_length()
    entries = _key_bits(hashes, num_shards, row_bits) | rows.indices.to_numpy().astype(
        np.uint64
    )
    header = np.array([size, row_bits, width], np.uint64)
    zero_row = np.zeros(width, np.uint64)
    return np.concatenate(
        [header, entries, to_ragged_bytes(rows.dictionary)[1].view(np.uint64), zero_row]
    )
