"""Text fingerprints for computing the paragraph-level diff between two versions of a text.

A fingerprint is an invertible Bloom lookup table (IBLT) over paragraph digests (Eppstein, Goodrich,
Uyeda and Varghese 2011): each digest is added to one cell in each of four rows. Subtracting two
tables cancels all common paragraphs. A pure cell, which holds a single digest, can be decoded, and
peeling that digest from its other cells exposes more pure cells. If the difference is too large to
decode, both sketches are rebuilt with twice as many cells.
"""

import base64
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gutlake.llm.arrays import (
    to_list_array,
    hash_to_bucket,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    hash_spans,
    find_spans,
    to_ragged_bytes,
)
from gutlake.llm.tasks import with_columns
from gutlake.operators.arrow import offsets_to_row_indices

SKETCH_ROWS = 4
CELLS_PER_ROW = 6
PIECE_BYTES = 256

Digests = tuple[np.ndarray, np.ndarray]


def fingerprint(docs: DataFrame, version_cols: Sequence[str] = ()) -> DataFrame:
    """Add a ``fingerprint`` column and diff ``text`` against each version column.

    Each column ``v`` in ``version_cols`` adds ``v_fingerprint``, ``v_removed`` (digests only in the
    text), ``v_added`` (digests only in the version) and ``v_likeness`` (Jaccard similarity of the
    digests). Two texts with no paragraphs, such as null or empty ones, have similarity 1.

    A paragraph is a non-empty line. Duplicates are counted and order is ignored. Long paragraphs
    get one digest per ``PIECE_BYTES`` chunk, so earlier chunks still match if the ending changes.
    All rows are kept, including duplicates and null ids. Existing output columns are overwritten.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        old = paragraph_digests(batch["text"])
        columns = {"fingerprint": _serialize_sketches(old)}
        for name in version_cols:
            new = paragraph_digests(batch[name])
            removed, added = diff_digests(old, new)
            overlap = np.diff(old[0] - removed[0])
            union_size = np.diff(old[0] + added[0])
            columns |= {
                f"{name}_fingerprint": _serialize_sketches(new),
                f"{name}_removed": to_list_array(removed[0], removed[1].view(np.int64)),
                f"{name}_added": to_list_array(added[0], added[1].view(np.int64)),
                f"{name}_likeness": np.where(
                    union_size > 0, overlap / np.maximum(union_size, 1), 1.0
                ),
            }
        return columns

    suffixes = (
        "fingerprint` string",
        "removed` array<long>",
        "added` array<long>",
        "likeness` double",
    )
    fields = [
        "fingerprint string",
        *(f"`{name}_{suffix}" for name in version_cols for suffix in suffixes),
    ]
    return with_columns(
        docs, fingerprint_batch, ", ".join(fields), inputs=["text", *version_cols]
    )


def paragraph_digests(texts: pa.Array) -> Digests:
    """Return each text's digests as a ragged array. Repeated paragraphs get distinct digests."""
    offsets, data = to_ragged_bytes(texts)
    offsets, starts, ends = find_spans(offsets, data != ord("\n"))
    num_chunks = -((starts - ends) // PIECE_BYTES)
    starts = np.repeat(starts, num_chunks) + PIECE_BYTES * concat_ranges(0, num_chunks)
    hashes = hash_spans(
        data, starts, np.minimum(starts + PIECE_BYTES, np.repeat(ends, num_chunks))
    )
    offsets = lengths_to_offsets(num_chunks)[offsets]
    rows = offsets_to_row_indices(offsets)
    hashes = hashes[np.lexsort((hashes, rows))]
    run_lengths = np.diff(
        np.flatnonzero(is_run_start(rows, hashes)), append=len(hashes)
    )
    return offsets, mix64(hashes + concat_ranges(0, run_lengths).view(np.uint64))


def diff_digests(old: Digests, new: Digests) -> tuple[Digests, Digests]:
    """Return the removed and added digests for each pair of versions."""
    num_pairs = len(old[0]) - 1
    width = CELLS_PER_ROW
    results = []
    pending = np.arange(num_pairs)
    while len(pending):
        tables = build_sketches(old, pending, width) - build_sketches(
            new, pending, width
        )
        table_idx, digests, signs = peel_sketches(tables)
        decode_failed = tables.any(axis=(0, 2, 3))
        is_decoded = ~decode_failed[table_idx]
        results.append(
            (pending[table_idx[is_decoded]], digests[is_decoded], signs[is_decoded])
        )
        pending, width = pending[decode_failed], 2 * width
    rows, digests, signs = map(np.concatenate, zip(*results))
    order = np.lexsort((digests, rows))
    removed = order[signs[order] == 1]
    added = order[signs[order] != 1]
    return tuple(
        (np.searchsorted(rows[side], np.arange(num_pairs + 1)), digests[side])
        for side in (removed, added)
    )


def build_sketches(digests: Digests, text_idx: np.ndarray, width: int) -> np.ndarray:
    """Build IBLTs for the given texts: counts, digest sums and checksums by text, row and cell."""
    offsets, values = digests
    counts = offsets[text_idx + 1] - offsets[text_idx]
    values = values[concat_ranges(offsets[text_idx], counts)]
    tables = np.zeros((3, len(text_idx), SKETCH_ROWS, width), dtype=np.uint64)
    _update_sketches(
        tables,
        offsets_to_row_indices(lengths_to_offsets(counts)),
        values,
        np.ones_like(values),
    )
    return tables


def peel_sketches(tables: np.ndarray) -> tuple[np.ndarray, ...]:
    """Peel pure cells in place until none remain. Return table indices, digests and signs."""
    counts, sums, checksums = tables
    decoded = []
    while True:
        is_pure = (np.abs(counts.view(np.int64)) == 1) & (
            checksums == counts * mix64(counts * sums)
        )
        table_idx = np.nonzero(is_pure)[0]
        signs = counts[is_pure]
        digests = signs * sums[is_pure]
        order = np.lexsort((digests, table_idx))
        unique_idx = order[is_run_start(table_idx[order], digests[order])]
        decoded.append((table_idx[unique_idx], digests[unique_idx], signs[unique_idx]))
        if not len(unique_idx):
            return tuple(map(np.concatenate, zip(*decoded)))
        _update_sketches(
            tables, table_idx[unique_idx], digests[unique_idx], -signs[unique_idx]
        )


def _update_sketches(
    tables: np.ndarray, table_idx: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    width = tables.shape[-1]
    deltas = (signs, signs * digests, signs * mix64(digests))
    for row in range(SKETCH_ROWS):
        cells = (table_idx * SKETCH_ROWS + row) * width + hash_to_bucket(
            mix64(digests + np.uint64(row + 1)), width
        )
        for field, delta in zip(tables, deltas):
            np.add.at(field.reshape(-1), cells, delta)


def _serialize_sketches(digests: Digests) -> pa.Array:
    tables = build_sketches(
        digests, np.arange(len(digests[0]) - 1), CELLS_PER_ROW
    ).swapaxes(0, 1)
    return pa.array(
        [base64.b64encode(table.tobytes()) for table in tables], pa.string()
    )
