"""Flat numpy representations of text and ragged arrays, used by executor-side kernels.

A ragged array is a pair ``(offsets, values)``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers bijectively, so any subset of the output bits can be used as a hash."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to one of ``num_buckets`` equal-width ranges, preserving sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), dtype=bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices that map each input key to them."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_first = is_run_start(sorted_keys)
    inverse = np.empty(len(keys), dtype=np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def sorted_unique_per_row(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row of a ragged array. ``values`` is sorted in place."""
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = is_run_start(values)
    is_first[offsets[offsets < len(values)]] = True
    return lengths_to_offsets(is_first)[offsets], values[is_first]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Wrap a ragged byte array as an Arrow binary array without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_ragged_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged byte array. Nulls become empty rows."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    if not len(texts):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, or tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26


def lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | is_letter(data).view(np.uint8) * np.uint8(0x20)


def find_spans(
    offsets: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's maximal runs of the same nonzero class as ``(offsets, starts, ends)``."""
    boundaries = np.append(is_run_start(classes), True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[nonzero_runs]
    return np.searchsorted(starts, offsets), starts, boundaries[nonzero_runs + 1]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte chunks."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, chunk_counts)
    chunk_idx = concat_ranges(1, chunk_counts)
    chunks = (
        windows[starts[span_idx] + 8 * chunk_idx]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - 8 * chunk_idx, 8)]
    )
    hashes[long_spans] += row_sums(
        lengths_to_offsets(chunk_counts),
        mix64(chunks + chunk_idx.view(np.uint64) * GOLDEN_GAMMA),
    )
    return mix64(hashes + lengths.view(np.uint64) * MIX_MULTIPLIERS[0])


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text on whitespace and hash the words after lowercasing ASCII letters."""
    offsets, data = to_ragged_bytes(texts)
    offsets, starts, ends = find_spans(offsets, ~is_space(data))
    return offsets, hash_spans(lower(data), starts, ends)


def find_term_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize each text into terms and return ``(offsets, lowercased bytes, starts, ends)``.

    A term is a run of ASCII punctuation or a run of other non-whitespace characters.
    """
    offsets, data = to_ragged_bytes(texts)
    is_word_byte = is_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    offsets, starts, ends = find_spans(
        offsets, (~is_space(data)).view(np.uint8) + is_word_byte
    )
    return offsets, lower(data), starts, ends


def extend(ngram_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n+1)-gram hash."""
    return mix64(ngram_hashes * MIX_MULTIPLIERS[1] + next_hashes)
