"""Exact substring deduplication using a sparse suffix array.

A *window* is a substring of the minimum match length, and is removed if it also occurs earlier in
the corpus. Its *anchor* (minimizer) is its 32-byte substring with the smallest hash, so identical
windows have the same anchor at the same offset. A *run* is a series of consecutive windows sharing
an anchor. Only suffixes that start at a duplicated anchor need sorting:

1. A single shuffle of hashes finds the runs whose anchor occurs more than once.
2. The bytes of those runs are shuffled by anchor. Each task sorts the suffixes from the anchors both
   forwards and backwards. Two windows are equal if the two LCP arrays show a match on both sides of
   the anchor, which identifies the first occurrence of every window.
3. All other windows in those runs are removed from their documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, pmod, struct, xxhash64

from gutlake.functions.names import quoted
from gutlake.llm.arrays import (
    MIX_MULTIPLIERS,
    to_binary_array,
    to_list_array,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    to_ragged_bytes,
)
from gutlake.llm.corpus import deduplicate_by_doc_id, count_text_bytes
from gutlake.llm.exchange import (
    choose_bucket_count,
    apply_per_bucket,
    find_duplicate_entries,
)
from gutlake.llm.suffix_sort import sort_suffixes
from gutlake.llm.tasks import rebatch_by_bytes, unused_column_name, with_columns
from gutlake.operators.arrow import flatten, offsets_to_row_indices
from gutlake.operators.joins import broadcast_if_small
from gutlake.storage import Materializer, materialize_as_parquet, temporary_store

MIN_LENGTH = 100
MAX_MIN_LENGTH = 1000
ANCHOR_BYTES = 32
# Sized so positions in a chunk fit in the 16 bits below a hash and its arrays fit in the CPU cache.
WINDOWS_PER_CHUNK = (1 << 16) - MAX_MIN_LENGTH
RUNS_PER_TASK = 1 << 15
RUNS_PER_ANCHOR = 1 << 13
MIN_RUNS_TO_SPLIT = 1 << 9

FIRST_OCCURRENCES_SCHEMA = "doc_id long, start int, windows int"


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, whole_characters: bool = False
) -> DataFrame:
    """Add ``removed`` (duplicate ``(start, end)`` byte spans) and ``kept`` (the remaining bytes).

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs earlier: in
    a document with a smaller id, or earlier in the same one. Substrings may overlap, never cross
    document boundaries, and are matched against the original input. With ``whole_characters``,
    spans shrink to character boundaries so that ``kept`` is valid UTF-8.

    Input rows are deduplicated with :func:`deduplicate_by_doc_id`. Both outputs are empty for a
    null or empty text. Other columns are preserved unless they share a name with an output column.
    """
    if not ANCHOR_BYTES <= min_length <= MAX_MIN_LENGTH:
        raise ValueError(f"min_length must be from {ANCHOR_BYTES} to {MAX_MIN_LENGTH}")
    docs = deduplicate_by_doc_id(docs)
    candidates_col = unused_column_name(docs)
    candidates = _find_candidate_windows(
        docs.select("doc_id", "text"), min_length
    ).toDF("doc_id", candidates_col)

    def remove_block_repeats(block: pa.RecordBatch) -> dict:
        offsets, data = to_ragged_bytes(block["text"])
        starts, ends = _find_repeated_spans(
            offsets, *block[candidates_col].flatten(), min_length
        )
        if whole_characters:
            char_boundaries = np.flatnonzero(np.append(data, 0) & 0xC0 != 0x80)
            starts = char_boundaries[np.searchsorted(char_boundaries, starts)]
            ends = char_boundaries[np.searchsorted(char_boundaries, ends, "right") - 1]
        return _remove_spans(offsets, data, starts, ends)

    joined = docs.join(candidates, "doc_id", "left").select(
        *map(quoted, docs.columns), candidates_col
    )
    schema = "removed array<struct<start long, end long>>, kept binary"
    return with_columns(
        joined, remove_block_repeats, schema, inputs=["text", candidates_col]
    ).drop(candidates_col)


def _find_candidate_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's runs with a duplicated anchor, and their first-occurrence windows."""
    expected_runs = 2 * count_text_bytes(texts) / (length - ANCHOR_BYTES + 2)
    with temporary_store(texts.sparkSession) as store:
        runs = store(
            find_duplicate_entries(
                texts,
                partial(_build_anchor_runs, length=length),
                expected_runs,
                items=True,
            )
        )
        run_bytes = store(_extract_run_bytes(texts.join(runs, "doc_id"), length))
        first_ranges = collect_list(struct("start", "windows")).alias("first")
        first_occurrences = (
            _find_first_occurrences(run_bytes, length, store)
            .groupBy("doc_id")
            .agg(first_ranges)
        )
        joined = runs.join(first_occurrences, "doc_id", "left")
        return materialize_as_parquet(
            joined.select("doc_id", struct("items", "first").alias("both")), "windows"
        )


def _build_anchor_runs(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group windows into runs by anchor. Return row offsets, anchor hashes and bit-packed runs."""
    offsets, data = to_ragged_bytes(texts)
    # Runs are also split where their windows start or stop crossing a document boundary.
    boundaries = np.sort(np.concatenate([offsets, offsets[1:] - length + 1]))
    run_fields = [np.zeros((4, 0), dtype=np.int64)]
    for chunk_start in range(0, len(data) - length + 1, WINDOWS_PER_CHUNK):
        hashes, anchors = _find_anchors(
            data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + length - 1], length
        )
        is_new_run = is_run_start(anchors)
        low, high = np.searchsorted(
            boundaries, [chunk_start, chunk_start + len(anchors)]
        )
        is_new_run[boundaries[low:high] - chunk_start] = True
        starts = np.flatnonzero(is_new_run)
        keys = mix64(hashes[anchors[starts]])
        window_counts = np.diff(starts, append=len(anchors))
        run_fields.append(
            [
                chunk_start + starts,
                window_counts,
                anchors[starts] - starts,
                keys.view(np.int64),
            ]
        )
    run_fields = np.hstack(run_fields)
    row_indices = np.searchsorted(offsets, run_fields[0], "right") - 1
    within_doc = run_fields[0] + length <= offsets[row_indices + 1]
    starts, window_counts, anchor_offsets, keys = run_fields[:, within_doc]
    runs = (
        (starts - offsets[row_indices[within_doc]]) << 32
        | window_counts << 16
        | anchor_offsets
    )
    return np.searchsorted(starts, offsets), keys.view(np.uint64), runs


def _unpack_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start, window count, and anchor offset in bytes from its start."""
    runs = runs.to_numpy()
    return runs >> 32, runs >> 16 & 0xFFFF, runs & 0xFFFF


def _find_anchors(chunk: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all 32-byte substring hashes and the position of each window's leftmost minimum."""
    hashes = sliding_uint64(chunk)[:-7] * MIX_MULTIPLIERS[0]
    for width in (8, 16):
        hashes ^= hashes >> np.uint64(29)
        hashes = (
            hashes[:-width] * MIX_MULTIPLIERS[0] + hashes[width:]
        ) * MIX_MULTIPLIERS[1]
    minima = (hashes >> np.uint64(48)).astype(np.uint32) << 16
    minima |= np.arange(len(hashes), dtype=np.uint32)
    width = 1
    hashes_per_window = length - ANCHOR_BYTES + 1
    while step := min(width, hashes_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return hashes, minima & 0xFFFF


def _extract_run_bytes(docs: DataFrame, length: int) -> DataFrame:
    """Return one row per run with its bytes.

    Identical runs in a batch are deduplicated, as only the earliest can contain a first occurrence.
    """

    def extract(batches):
        for block in rebatch_by_bytes(batches, 4 << 20):
            offsets, data = to_ragged_bytes(block["text"])
            run_offsets, all_runs = flatten(block["items"])
            all_row_indices, doc_ids = (
                offsets_to_row_indices(run_offsets),
                block["doc_id"].to_numpy(),
            )
            for low in range(0, len(all_runs), RUNS_PER_TASK):
                runs, row_indices = (
                    array[low : low + RUNS_PER_TASK]
                    for array in (all_runs, all_row_indices)
                )
                order = np.lexsort((runs.to_numpy(), doc_ids[row_indices]))
                runs = runs.take(order)
                row_indices = row_indices[order]
                starts, window_counts, _ = _unpack_runs(runs)
                sizes = window_counts - 1 + length
                run_bytes = to_binary_array(
                    lengths_to_offsets(sizes),
                    data[concat_ranges(offsets[row_indices] + starts, sizes)],
                )
                _, first_indices = np.unique(
                    run_bytes.dictionary_encode().indices, return_index=True
                )
                run_batch = pa.record_batch(
                    {"doc_id": doc_ids[row_indices], "run": runs, "bytes": run_bytes}
                )
                yield run_batch.take(first_indices)

    anchor_hash = expr(
        f"xxhash64(substring(bytes, int(run & 65535) + 1, {ANCHOR_BYTES}))"
    )
    return docs.mapInArrow(extract, "doc_id long, run long, bytes binary").withColumn(
        "key", anchor_hash
    )


def _find_first_occurrences(
    runs: DataFrame, length: int, store: Materializer
) -> DataFrame:
    """Return the first occurrence of every window in the runs, as ranges of window starts.

    To handle skew, an anchor is split if it has more runs than fit in a task's memory or more than
    an average task processes.
    """
    num_runs = runs.count()
    num_buckets = choose_bucket_count(runs.sparkSession, num_runs, RUNS_PER_TASK)
    skew_threshold = min(
        max(num_runs // num_buckets, MIN_RUNS_TO_SPLIT), RUNS_PER_ANCHOR
    )
    hot_keys = runs.groupBy("key").count().filter(col("count") > skew_threshold)
    hot_keys = broadcast_if_small(hot_keys.select("key"))
    if not hot_keys.isEmpty():
        split_runs = store(
            _single_windows(runs.join(hot_keys, "key", "left_semi"), length)
        )
        num_buckets += split_runs.count() // RUNS_PER_TASK
        runs = runs.join(hot_keys, "key", "left_anti").unionByName(split_runs)
    bucketed = runs.withColumn("bucket", pmod("key", lit(num_buckets)).cast("int"))
    return apply_per_bucket(
        bucketed,
        num_buckets,
        lambda rows: _find_firsts_by_suffix_sort(rows, length),
        FIRST_OCCURRENCES_SCHEMA,
    )


def _single_windows(runs: DataFrame, length: int) -> DataFrame:
    """Split the runs of skewed anchors into single windows, keyed by a hash of the whole window."""

    def deduplicate_by_bytes(df: DataFrame) -> DataFrame:
        first = F.min(struct("doc_id", "run")).alias("first")
        return df.groupBy("bytes").agg(first).select("first.*", "bytes")

    exploded = deduplicate_by_bytes(runs).selectExpr(
        "*", "explode(sequence(0, (run >> 16 & 65535) - 1)) AS step"
    )
    windows = exploded.selectExpr(
        "doc_id",
        "((run >> 32) + step << 32) + (1 << 16) + (run & 65535) - step AS run",
        f"substring(bytes, int(step) + 1, {length}) AS bytes",
    )
    return deduplicate_by_bytes(windows).withColumn("key", xxhash64("bytes"))


def _find_firsts_by_suffix_sort(rows: pa.Table, length: int) -> dict:
    rows = rows.sort_by([(name, "ascending") for name in ("key", "doc_id", "run")])
    offsets, data = to_ragged_bytes(rows["bytes"])
    starts, window_counts, anchor_offsets = _unpack_runs(rows["run"])
    anchors = offsets[:-1] + anchor_offsets
    group_starts = is_run_start(rows["key"].to_numpy())
    forward_sort = sort_suffixes(data, anchors, offsets[1:] - anchors, group_starts)
    backward_sort = sort_suffixes(
        data[::-1], len(data) - anchors, anchor_offsets, group_starts
    )
    ranks = np.argsort(forward_sort[0]), np.argsort(backward_sort[0])

    # Column 1 + i flags whether a run's i-th window is a first occurrence.
    is_first = np.zeros((len(rows), length - ANCHOR_BYTES + 3), dtype=np.int8)
    for left_length in range(length - ANCHOR_BYTES + 1):
        active_runs = np.flatnonzero(
            (left_length <= anchor_offsets)
            & (left_length > anchor_offsets - window_counts)
        )
        right_groups = np.cumsum(forward_sort[1] < length - left_length)[
            ranks[0][active_runs]
        ]
        left_groups = np.cumsum(backward_sort[1] < left_length)[ranks[1][active_runs]]
        earliest_runs = active_runs[
            np.unique(right_groups << 32 | left_groups, return_index=True)[1]
        ]
        is_first[earliest_runs, 1 + anchor_offsets[earliest_runs] - left_length] = 1
    run_indices, boundaries = np.nonzero(np.diff(is_first))
    return {
        "doc_id": rows["doc_id"].to_numpy()[run_indices[::2]],
        "start": (starts[run_indices[::2]] + boundaries[::2]).astype(np.int32),
        "windows": (boundaries[1::2] - boundaries[::2]).astype(np.int32),
    }


def _find_repeated_spans(
    offsets: np.ndarray,
    runs: pa.ListArray,
    first_occurrences: pa.ListArray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's maximal byte spans covered by run windows that aren't first occurrences."""
    (run_offsets, runs), (first_offsets, first_occurrences) = flatten(runs), flatten(
        first_occurrences
    )
    starts, window_counts, _ = _unpack_runs(runs)
    starts = starts + offsets[offsets_to_row_indices(run_offsets)]
    first_starts = (
        first_occurrences.field("start").to_numpy()
        + offsets[offsets_to_row_indices(first_offsets)]
    )
    # First occurrences are contained in the runs, so the sorted boundaries alternate between the
    # starts and ends of the duplicate ranges.
    boundaries = [
        starts,
        starts + window_counts,
        first_starts,
        first_starts + first_occurrences.field("windows").to_numpy(),
    ]
    starts, ends = np.sort(np.concatenate(boundaries)).reshape(-1, 2).T
    starts, ends = starts[starts < ends], ends[starts < ends] - 1 + length
    is_new_span = is_run_start(np.searchsorted(offsets, starts, "right"))
    is_new_span[1:] |= starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _remove_spans(
    offsets: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[offsets_to_row_indices(span_offsets)]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    return {
        "removed": to_list_array(span_offsets, removed_spans),
        "kept": to_binary_array(
            offsets - lengths_to_offsets(ends - starts)[span_offsets], kept_bytes
        ),
    }
