"""Bucketed shuffles for entries that are too small and numerous to store as individual rows.

A corpus has one hashed n-gram per six bytes of text, so a Spark row per n-gram would take several
times the size of the text. Instead, each row packs all of one block's entries for one bucket as
serialized numpy arrays, and Spark shuffles each bucket to its own partition.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from zstandard import ZstdCompressor, ZstdDecompressor

from gutlake.llm.arrays import to_list_array, hash_to_bucket, mix64, is_run_start
from gutlake.llm.tasks import ensure_deterministic_order, map_blocks
from gutlake.session import default_partition_count

ENTRIES_PER_BUCKET = 1 << 20
BLOCK_BYTES = 4 << 20


def choose_bucket_count(
    spark: SparkSession,
    num_entries: float,
    entries_per_bucket: int = ENTRIES_PER_BUCKET,
) -> int:
    """Return a bucket count large enough to bound per-task memory and keep the cluster busy."""
    return max(
        default_partition_count(spark), math.ceil(num_entries / entries_per_bucket)
    )


def scatter(bucket_ids: np.ndarray, **columns: np.ndarray) -> dict:
    """Pack entries into one compressed row per ``bucket``, preserving their order in each column.

    Entries are byte-shuffled: the first byte of every entry, then the second, and so on. Grouping
    similar bytes, such as the high bytes of small numbers or the hash prefix that determines the
    bucket, improves compression.
    """
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    packed = {"bucket": bucket_ids[order[starts]].astype(np.int32)}
    bounds = list(pairwise([*starts, len(order)]))
    compress = ZstdCompressor(level=1).compress
    for name, values in columns.items():
        width = values.itemsize * math.prod(values.shape[1:])
        entries = (
            values.take(order, axis=0).reshape(-1).view(np.uint8).reshape(-1, width)
        )
        packed[name] = pa.array(
            [compress(entries[start:end].T.tobytes()) for start, end in bounds],
            pa.binary(),
        )
    return packed


def gather(rows: pa.Table, column: str, dtype: DTypeLike) -> np.ndarray:
    """Unpack the entries that :func:`scatter` packed into one column of a bucket's rows."""
    chunks = map(ZstdDecompressor().decompress, rows[column].to_pylist())
    width = np.dtype(dtype).itemsize
    entries = (
        np.frombuffer(chunk, np.uint8).reshape(width, -1).T.tobytes()
        for chunk in chunks
    )
    return np.frombuffer(b"".join(entries), dtype)


def apply_per_bucket(
    df: DataFrame, num_buckets: int, kernel: Callable[[pa.Table], dict], columns: str
) -> DataFrame:
    """Repartition by ``bucket`` and apply ``kernel`` to each bucket's rows.

    ``kernel`` must return a dict of arrays matching the output schema given by ``columns``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield pa.record_batch(kernel(pa.Table.from_batches(batches)))

    return df.repartitionById(num_buckets, "bucket").mapInArrow(
        process_partition, columns
    )


def find_duplicate_entries(
    docs: DataFrame,
    extract_entries: Callable[[pa.Array], tuple],
    estimated_entries: float,
    items: bool = False,
) -> DataFrame:
    """Return, for each ``doc_id``, the ``items`` whose key occurs more than once in the corpus.

    ``extract_entries`` maps texts to ``(offsets, keys)``, producing about ``estimated_entries``
    hashes in total. The keys are used as the items unless ``items`` is true, in which case it must
    also return a third array of 64-bit integers. Documents without duplicate keys are omitted.

    Each block sends a key to its hash bucket only once. Further occurrences are already known to
    be duplicates and are salted across buckets, so hot keys don't cause skew. A task retried after
    executor loss must assign the same buckets, or some buckets would miss entries and others would
    receive them twice. Document IDs must therefore be unique.
    """
    num_buckets = choose_bucket_count(docs.sparkSession, estimated_entries)
    payload_cols = ["key", "item"] if items else ["key"]

    def partition_entries(block: pa.RecordBatch) -> dict:
        offsets, keys, *item_arrays = extract_entries(block["text"])
        is_duplicate, repeat_indices = _find_duplicate_keys(keys)
        bucket_ids = hash_to_bucket(keys, num_buckets)
        bucket_ids[repeat_indices] = hash_to_bucket(
            mix64(keys[repeat_indices] + repeat_indices.view(np.uint64)), num_buckets
        )
        doc_ids = np.repeat(block["doc_id"].to_numpy(), np.diff(offsets))
        return scatter(
            bucket_ids,
            owner=doc_ids,
            known=is_duplicate,
            **dict(zip(payload_cols, [keys, *item_arrays])),
        )

    def select_duplicates(rows: pa.Table) -> dict:
        is_duplicate = (
            gather(rows, "known", np.bool_)
            | _find_duplicate_keys(gather(rows, "key", np.uint64))[0]
        )
        doc_ids, duplicate_items = (
            gather(rows, name, np.int64)[is_duplicate]
            for name in ("owner", payload_cols[-1])
        )
        return scatter(
            hash_to_bucket(mix64(doc_ids), num_buckets),
            owner=doc_ids,
            item=duplicate_items,
        )

    def group_by_doc(rows: pa.Table) -> dict:
        doc_ids = gather(rows, "owner", np.int64)
        order = np.argsort(doc_ids)
        starts = np.flatnonzero(is_run_start(doc_ids[order]))
        duplicate_items = to_list_array(
            np.append(starts, len(order)), gather(rows, "item", np.int64)[order]
        )
        return {"doc_id": doc_ids[order[starts]], "items": duplicate_items}

    columns = ", ".join(f"{name} binary" for name in ["owner", "known", *payload_cols])
    texts_df = ensure_deterministic_order(docs.select("doc_id", "text"), "doc_id")
    bucketed_df = map_blocks(
        texts_df, partition_entries, f"bucket int, {columns}", BLOCK_BYTES
    )
    duplicates_df = apply_per_bucket(
        bucketed_df,
        num_buckets,
        select_duplicates,
        "bucket int, owner binary, item binary",
    )
    return apply_per_bucket(
        duplicates_df, num_buckets, group_by_doc, "doc_id long, items array<long>"
    )


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicated keys and the indices of all but each key's first occurrence."""
    order = np.argsort(keys)
    is_first = is_run_start(keys[order])
    tie_indices = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    is_duplicate = np.zeros(len(keys), dtype=bool)
    is_duplicate[order[tie_indices]] = True
    # The sort's tie order is CPU-dependent, so take the lowest index as the first occurrence.
    is_repeat = is_duplicate.copy()
    is_repeat[
        np.minimum.reduceat(order[tie_indices], np.flatnonzero(is_first[tie_indices]))
    ] = False
    return is_duplicate, np.flatnonzero(is_repeat)
