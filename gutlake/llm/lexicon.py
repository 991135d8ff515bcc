"""Cached tokenization, which exploits a corpus having far fewer distinct words than total words.

Tokenizers pre-tokenize a text by a pattern and then encode each piece independently. Splitting the
text at pre-tokenizer boundaries gives segments that can be encoded once and cached.
"""

import os
from array import array
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gutlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    hash_to_bucket,
    is_letter,
    is_space,
    lengths_to_offsets,
    hash_spans,
    to_ragged_bytes,
)
from gutlake.llm.tasks import cache_per_worker
from gutlake.operators.arrow import flatten

BLOCK_BYTES = 2 << 20
LEXICON_BYTES = 32 << 20
SEGMENTS_PER_CALL = 500
SEPARATOR = b" \x01 "
# Covers every boundary type, to check that encoding by segment matches encoding the whole text.
PROBE_TEXT = "One, two.\nIt's  3 a.m.,\tdéjà... vu, 文字 (x) \n\n é.\r\nEnd. "


class _RaggedBuffer:
    """A ragged array that starts with one empty row and is resized in place."""

    def __init__(self, typecode: str):
        self._offsets = array("i", [0, 0])
        self._values = array(typecode)

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return sum(part.nbytes for part in self.view())

    def view(self) -> tuple[np.ndarray, np.ndarray]:
        """Return zero-copy views of the offsets and values. Resizing fails while they are held."""
        return np.asarray(self._offsets), np.asarray(self._values)

    def extend(self, offsets: np.ndarray, values: np.ndarray) -> None:
        self._offsets.frombytes((offsets[1:] + len(self._values)).astype("i").tobytes())
        self._values.frombytes(
            values.astype(self._values.typecode, copy=False).tobytes()
        )

    def truncate(self, num_rows: int) -> None:
        del self._values[self._offsets[num_rows] :], self._offsets[num_rows + 1 :]


class SegmentCache:
    """Caches token ids per segment and passes cache misses to ``encode`` in one batch."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = LEXICON_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._segments = _RaggedBuffer("B")
        self._ids = _RaggedBuffer("i")
        # Maps each hash slot to the index of the latest segment inserted there.
        self._places = np.zeros(max_bytes // 4, dtype=np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        offsets, data = to_ragged_bytes(texts)
        boundaries = _find_segment_boundaries(offsets, data)
        segments = to_binary_array(boundaries, data).dictionary_encode()
        ids = self._look_up(segments.dictionary).take(segments.indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)], ids.values
        )

    def _look_up(self, segments: pa.Array) -> pa.ListArray:
        offsets, data = to_ragged_bytes(segments)
        slots = hash_to_bucket(
            hash_spans(data, offsets[:-1], offsets[1:]), len(self._places)
        )
        entry_idx = np.minimum(self._places[slots], len(self._segments) - 1)
        cached = to_binary_array(*self._segments.view()).take(entry_idx)
        miss_idx = np.flatnonzero(pc.not_equal(cached, segments))
        misses = segments.take(miss_idx)
        self._ids.extend(*map(np.asarray, flatten(self._encode(misses))))
        entry_idx[miss_idx] = self._places[slots[miss_idx]] = len(
            self._segments
        ) + np.arange(len(miss_idx))
        self._segments.extend(*to_ragged_bytes(misses))
        ids = to_list_array(*self._ids.view()).take(entry_idx)
        # Frequent segments tend to be cached early, so evict the newest entries first.
        while (
            len(self._ids) > 1
            and self._segments.nbytes + self._ids.nbytes > self._max_bytes
        ):
            num_retained = len(self._ids) * 3 // 4
            self._segments.truncate(num_retained)
            self._ids.truncate(num_retained)
        return ids


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts to token ids in tasks, using a ``tokenizers`` file.

    No special tokens are added, and nulls are treated as empty. Only the driver needs the file.
    """
    get_encoder = cache_per_worker(
        spark, _build_encoder, Path(path).read_text(encoding="utf-8")
    )
    return lambda texts: get_encoder()(texts)


def append_end_token(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids as a ragged array with ``end_id`` appended to each row."""
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    values = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
    return offsets + np.arange(len(offsets)), values


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_each(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            to_python_strings(texts), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return to_list_array(
            lengths_to_offsets(list(map(len, ids))), np.fromiter(chain(*ids), np.int32)
        )

    separator_ids = encode_each(pa.array([SEPARATOR])).values.to_numpy()

    def encode_joined(segments: pa.Array) -> pa.ListArray:
        """Encode segments as one text. Much faster, but the tokenizer must drop whitespace."""
        text = pc.binary_join(to_list_array([0, len(segments)], segments), SEPARATOR)
        ids = encode_each(text).values.to_numpy()
        boundaries = np.flatnonzero(ids == separator_ids[0])
        if len(boundaries) != len(segments) - 1:
            return encode_each(segments)
        content_ids = np.delete(ids, boundaries)
        return to_list_array(
            np.r_[0, boundaries - np.arange(len(boundaries)), len(content_ids)],
            content_ids,
        )

    probe = pa.array([PROBE_TEXT])
    uncached_encoder = partial(_encode_in_batches, encode_each)
    cached_encoder = SegmentCache(
        partial(_encode_in_batches, encode_joined)
        if len(separator_ids) == 1
        else uncached_encoder
    )
    return (
        cached_encoder
        if cached_encoder(probe).equals(uncached_encoder(probe))
        else uncached_encoder
    )


def _encode_in_batches(
    encode: Callable[[pa.Array], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    starts = range(0, len(texts), SEGMENTS_PER_CALL)
    chunks = [encode(texts[start : start + SEGMENTS_PER_CALL]) for start in starts]
    return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()


def _find_segment_boundaries(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Find where whitespace follows a visible character, or a comma or period a Latin letter."""
    after_visible = data[:-1] - np.uint8(0x21) < 0x5E
    # No two-byte UTF-8 character from U+00C0 upwards is whitespace.
    after_visible[1:] |= data[:-2] - np.uint8(0xC3) < 0x1D
    after_letter = is_letter(data[:-1])
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    after_letter[1:] |= (data[:-2] == 0xC3) & (data[1:-1] & 0x1F != 0x17)
    is_punctuation = (data[1:] == ord(",")) | (data[1:] == ord("."))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = (
        after_visible & is_space(data[1:]) | after_letter & is_punctuation
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
