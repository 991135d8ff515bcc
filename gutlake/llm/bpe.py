"""Byte-level BPE tokenization that applies the vocabulary's merges in bulk.

Instead of searching each word for its next merge, a task stores all distinct words in its
partition as linked lists of byte tokens. An inverted index maps each adjacent pair to its
positions. Merges are applied in rank order, each to all of its positions at once, and only the
pairs next to a merged position are reindexed. Words are encoded independently, so no shuffle is
needed.
"""

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from gutlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    to_ragged_bytes,
)
from gutlake.llm.lexicon import SegmentCache, to_python_strings
from gutlake.llm.tasks import cache_per_worker, with_columns
from gutlake.operators.arrow import flatten

# Pre-tokenization regex that GPT-2-style vocabularies use to split text into words.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging has a fixed cost per rank, which larger blocks amortize over more words.
BLOCK_BYTES = 8 << 20
NO_MERGE = np.iinfo(np.int32).max
# Sentinel tokens for a word separator and for a position merged into its predecessor.
GAP, MERGED = -1, -2


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column using a tiktoken rank file, without special tokens.

    All rows are kept, including duplicates and rows without a document ID. An existing ``ids``
    column is overwritten. Null or empty text produces an empty array.
    """
    get_codec = _broadcast_codec(docs, ranks_path)

    def encode_block(block: pa.RecordBatch) -> dict:
        return {"ids": get_codec().encode(block["text"])}

    return with_columns(docs, encode_block, "ids array<int>", size=BLOCK_BYTES)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Nulls become empty; unknown IDs raise."""
    get_codec = _broadcast_codec(encoded_df, ranks_path)

    def decode_block(block: pa.RecordBatch) -> dict:
        return {"decoded": get_codec().decode(block["ids"])}

    return with_columns(encoded_df, decode_block, "decoded binary", inputs=["ids"])


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply :func:`encode` then :func:`decode` without sending the IDs to the JVM in between."""
    get_codec = _broadcast_codec(docs, ranks_path)

    def round_trip_block(block: pa.RecordBatch) -> dict:
        ids = get_codec().encode(block["text"])
        return {"ids": ids, "decoded": get_codec().decode(ids)}

    return with_columns(
        docs, round_trip_block, "ids array<int>, decoded binary", size=BLOCK_BYTES
    )


def read_tokens(ranks_path: str) -> list[bytes]:
    """Read the tokens from a tiktoken rank file, in rank order."""
    lines = (
        line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if not {bytes([byte]) for byte in range(256)} <= set(tokens.values()):
        raise ValueError(f"{ranks_path} lacks a token for some byte")
    return [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]


def _broadcast_codec(df: DataFrame, ranks_path: str):
    return cache_per_worker(df.sparkSession, BpeCodec, read_tokens(ranks_path))


class BpeCodec:
    """BPE encoder and decoder. Two tokens merge if their concatenation is in the vocabulary."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (1 << 62, NO_MERGE)]).T.copy()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._tokens = pa.array(tokens, pa.binary())
        self._split = regex.compile(PRETOKENIZE_PATTERN).findall
        self.encode = SegmentCache(self._encode_segments)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets, values = flatten(ids)
        token_bytes = self._tokens.take(values)
        return pc.binary_join(to_list_array(offsets, token_bytes), pa.scalar(b""))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token that each pair merges into, or ``NO_MERGE``."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NO_MERGE)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        pieces = pa.array(
            map(self._split, to_python_strings(segments)), pa.list_(pa.string())
        )
        words = pieces.values.cast(pa.binary()).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.offsets.to_numpy()[pieces.offsets.to_numpy()], ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets, data = to_ragged_bytes(words)
        # A word in the vocabulary maps directly to its token, even if no merges would produce it.
        vocab_ids = pc.index_in(words, self._tokens).fill_null(GAP).to_numpy()
        lengths = np.where(vocab_ids == GAP, np.diff(offsets), 1)
        gaps = lengths_to_offsets(lengths + 1)
        tokens = np.full(gaps[-1] + 1, GAP)
        tokens[concat_ranges(gaps[:-1] + 1, lengths)] = self._byte_ids[
            data[concat_ranges(offsets[:-1], lengths)]
        ]
        tokens[gaps[:-1][vocab_ids != GAP] + 1] = vocab_ids[vocab_ids != GAP]
        _WordMerger(self, tokens).run()
        return to_list_array(
            lengths_to_offsets(tokens >= 0)[gaps], tokens[tokens >= 0].astype(np.int32)
        )


class _WordMerger:
    """Applies BPE merges in place to ``tokens``, a flat array of words delimited by ``GAP``."""

    def __init__(self, codec: BpeCodec, tokens: np.ndarray):
        self.rank_of, self.tokens = codec.rank_of, tokens
        positions = np.arange(len(tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.word = np.cumsum(tokens == GAP, dtype=np.int32)
        # Rank of the pending merge at each position. Index entries with another rank are stale.
        self.waiting = np.full(len(tokens), NO_MERGE, dtype=np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self.index_pairs(positions[:-1])

    def run(self) -> None:
        while self.due:
            rank = heapq.heappop(self.due)
            positions = np.sort(np.concatenate(self.index.pop(rank)))
            positions = positions[
                (self.waiting[positions] == rank) & is_run_start(positions)
            ]
            if not is_run_start(self.word[positions]).all():
                can_merge = self.leftmost(positions, rank)
                self.enter(rank, positions[~can_merge])
                positions = positions[can_merge]
            if len(positions):
                self.merge(positions, rank)

    def merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        (
            self.tokens[positions],
            self.tokens[right_positions],
            self.waiting[right_positions],
        ) = (rank, MERGED, NO_MERGE)
        self.after[positions], self.before[next_positions] = next_positions, positions
        self.index_pairs(np.concatenate([self.before[positions], positions]))

    def index_pairs(self, positions: np.ndarray) -> None:
        self.waiting[positions] = ranks = self.rank_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != NO_MERGE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(is_run_start(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            self.enter(rank, positions[start:end])

    def enter(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self.index:
            heapq.heappush(self.due, rank)
        self.index.setdefault(rank, []).append(positions)

    def leftmost(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return a mask of the positions to merge in this pass, scanning each word left to right.

        In a run of overlapping pairs, every other pair merges. If a merge creates a lower-rank
        pair, the word's remaining merges are deferred because that pair takes priority.
        """
        indices = np.arange(len(positions))
        right_positions = self.after[positions]
        overlaps = np.append(False, right_positions[:-1] == positions[1:])
        can_merge = (
            indices - np.maximum.accumulate(np.where(overlaps, 0, indices))
        ) % 2 == 0
        positions = positions[can_merge]
        right_positions = right_positions[can_merge]
        is_adjacent = np.append(
            False, right_positions[:-1] == self.before[positions[1:]]
        )
        prev_tokens = np.where(is_adjacent, rank, self.tokens[self.before[positions]])
        next_tokens = self.tokens[self.after[right_positions]]
        creates_lower_rank = (
            np.minimum(self.rank_of(prev_tokens, rank), self.rank_of(rank, next_tokens))
            < rank
        )
        deferred_words = np.maximum.accumulate(
            np.where(creates_lower_rank, self.word[positions], 0)
        )
        can_merge[can_merge] = np.append(0, deferred_words[:-1]) != self.word[positions]
        return can_merge
