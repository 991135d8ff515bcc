"""Read and write token ids as ORC files sorted by document id.

ORC stores the ids with integer run-length encoding, in stripes that tasks can read in parallel.
Each file holds a range of documents, with a row index and Bloom filters on ``doc_id``, so a filter
on that column skips files, stripes and row groups using only their metadata.

Token offsets are relative to each file. A manifest with one row per file records its global start
offset, so the texts are shuffled once and the token ids are never shuffled.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from gutlake.llm.arrays import to_list_array
from gutlake.llm.corpus import deduplicate_by_doc_id
from gutlake.llm.lexicon import BLOCK_BYTES, broadcast_tokenizer, append_end_token
from gutlake.llm.tasks import rebatch_by_bytes, with_columns
from gutlake.operators.arrow import flatten
from gutlake.operators.joins import broadcast_if_small
from gutlake.operators.ranking import with_running_totals
from gutlake.session import default_partition_count

ORC_OPTIONS = {
    "compression": "zstd",
    # Format version 0.12 uses the more compact RLE v2 encoding.
    "orc.write.format": "0.12",
    "orc.stripe.size": 16 << 20,
    "orc.create.index": True,
    "orc.row.index.stride": 1000,
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": 0.01,
}
DOCUMENTS_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"
MANIFEST_SCHEMA = "shard int, shard_start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    options: dict | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids under ``path``.

    ``path`` must not already contain token files. Input rows are deduplicated with
    :func:`deduplicate_by_doc_id`, and other columns are ignored. A null or empty text produces only
    the end token. ``options`` extends and overrides ``ORC_OPTIONS``.
    """
    spark = docs.sparkSession
    tokenize = broadcast_tokenizer(spark, tokenizer_path)

    def encode(batches):
        token_offset = 0
        for block in rebatch_by_bytes(batches, BLOCK_BYTES):
            offsets, ids = append_end_token(tokenize(block["text"]), end_id)
            positions = {
                "start_in_shard": token_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            ids_by_row = to_list_array(offsets, ids)
            yield pa.record_batch(
                {"doc_id": block["doc_id"], **positions, "ids": ids_by_row}
            )
            token_offset += len(ids)

    texts = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    ordered = texts.repartitionByRange(
        default_partition_count(spark), "doc_id"
    ).sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, DOCUMENTS_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    encoded.write.options(**ORC_OPTIONS | (options or {})).orc(f"{path}/documents")

    shard_sizes = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    manifest = with_running_totals(shard_sizes, [], ["shard"], col("tokens"))
    manifest.selectExpr("shard", "Before AS shard_start").hint("rebalance").write.orc(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    manifest = broadcast_if_small(
        spark.read.schema(MANIFEST_SCHEMA).orc(f"{path}/manifest")
    )
    joined = _read_documents(spark, path).join(manifest, "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def with_checksums(encoded: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum of each row's ``ids``."""

    def checksum_block(block: pa.RecordBatch) -> dict:
        offsets, ids = flatten(block["ids"])
        return {"ids_crc32": compute_checksums(offsets, ids.to_numpy())}

    return with_columns(encoded, checksum_block, "ids_crc32 long", inputs=["ids"])


def compute_checksums(offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each row's ids, encoded as little-endian unsigned 32-bit integers."""
    ids, bounds = ids.astype("<u4"), offsets.tolist()
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])],
        dtype=np.int64,
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{DOCUMENTS_SCHEMA}, shard int").orc(f"{path}/documents")
