"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

A document is split only if it is longer than a sequence (Ding et al. 2024). A *gap* is the unused
capacity at the end of an open sequence. Each round:

1. Ranks the unplaced pieces and the gaps together with a range sort, largest first.
2. Routes gaps to the later ranges whose pieces they fit best. When pieces compete for a gap size,
   the longer piece takes priority by rank. This only requires the row count for each size.
3. Packs each range in one task: a piece takes the smallest gap that fits it, and the remaining
   capacity becomes a new gap.
4. Materializes the updated gaps and the pieces waiting for a gap just created in another range.
"""

from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, desc, expr

from gutlake.llm.arrays import to_list_array, concat_ranges
from gutlake.llm.corpus import deduplicate_by_doc_id, with_global_rank
from gutlake.llm.lexicon import BLOCK_BYTES, broadcast_tokenizer, append_end_token
from gutlake.llm.tasks import map_blocks
from gutlake.llm.token_files import compute_checksums
from gutlake.operators.arrow import apply_per_group
from gutlake.session import default_settings
from gutlake.storage import materialize, materialize_as_parquet

SEQUENCE_CAPACITY = 2048
ROWS_PER_RANGE = 1 << 13
# Keep Arrow batches small: each is held twice in JVM off-heap memory and once in the Python worker,
# which only needs one block at a time.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
# `id` is the document id for a piece and the sequence id for a gap. `sequence_id` and `offset` are
# set only for placed pieces.
BEST_FIT_SCHEMA = (
    "gap boolean, size long, id long, piece int, sequence_id long, offset long"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    A document's last piece may be shorter. Each output row has ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, if requested, ``ids``. Input rows are deduplicated with
    :func:`deduplicate_by_doc_id`, and other columns are ignored. A null or empty text produces only
    the end token.
    """
    tokenize = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_block(block: pa.RecordBatch) -> dict:
        offsets, tokens = append_end_token(tokenize(block["text"]), end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        piece_indices = concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            np.repeat(offsets[:-1], piece_counts) + capacity * piece_indices,
            len(tokens),
        )
        return {
            "doc_id": np.repeat(block["doc_id"].to_numpy(), piece_counts),
            "piece": piece_indices.astype(np.int32),
            "start": capacity * piece_indices,
            "length": np.diff(piece_offsets),
            "ids_crc32": compute_checksums(piece_offsets, tokens),
        } | ({"ids": to_list_array(piece_offsets, tokens)} if ids else {})

    schema = f"{PIECES_SCHEMA}, ids array<int>" if ids else PIECES_SCHEMA
    return map_blocks(
        deduplicate_by_doc_id(docs.select("doc_id", "text")),
        split_block,
        schema,
        BLOCK_BYTES,
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`tokenize_and_split`.

    The pieces in a sequence are contiguous from offset 0. Pieces of equal length are ordered by
    ``doc_id`` and ``piece``, so the result doesn't depend on how the input is partitioned.
    """
    with default_settings(pieces.sparkSession, SMALL_BATCH_CONF):
        pieces = materialize_as_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    pending = pieces.selectExpr(
        "false AS gap", "bigint(length) AS size", "doc_id AS id", "piece"
    )
    rounds = [pieces.sparkSession.createDataFrame([], BEST_FIT_SCHEMA)]
    next_sequence_id = 0
    while True:
        size_counts = sorted(
            pending.groupBy("size", "gap").count().collect(), reverse=True
        )
        lengths = [row.size for row in size_counts if not row.gap]
        if not lengths:
            break
        if lengths[0] > capacity or lengths[-1] < 1:
            raise ValueError(f"pieces must have from 1 to {capacity} tokens")
        usable = pending.filter(col("size") >= lengths[-1])
        rounds.append(
            materialize(
                _run_packing_round(
                    usable, size_counts, capacity, rows_per_range, next_sequence_id
                )
            )
        )
        pending = (
            rounds[-1]
            .filter("sequence_id IS NULL")
            .select("gap", "size", "id", "piece")
        )
        next_sequence_id += sum(row["count"] for row in size_counts)
    placed = reduce(DataFrame.unionByName, rounds).filter("sequence_id IS NOT NULL")
    placements = placed.selectExpr("id AS doc_id", "piece", "sequence_id", "offset")
    return pieces.join(placements, ["doc_id", "piece"])


def _run_packing_round(
    pending: DataFrame,
    size_counts: list[Row],
    capacity: int,
    rows_per_range: int,
    first_sequence_id: int,
) -> DataFrame:
    ranked = with_global_rank(pending, desc("size"), desc("gap"), "id", "piece")
    assignments = pending.sparkSession.createDataFrame(
        _plan_gap_assignments(size_counts, capacity)
    )
    join_condition = expr(
        "size = claimed_size AND rank >= first AND rank < first + count"
    )
    routed = ranked.join(broadcast(assignments), join_condition, "left").selectExpr(
        f"if(gap, nvl(target + (rank - first) * stride, rank), rank) div {rows_per_range} AS range",
        f"if(NOT gap AND (rank - first) % stride = 0, rank + {first_sequence_id}, NULL) AS opens",
        *ranked.columns,
    )
    return apply_per_group(
        routed,
        ["range"],
        lambda group: _pack_best_fit(group, capacity),
        BEST_FIT_SCHEMA,
    ).drop("range")


def _plan_gap_assignments(size_counts: list[Row], capacity: int) -> pa.Table:
    """Assign gaps to pieces by rank, and determine which pieces may open a new sequence.

    ``size_counts`` holds the piece and gap counts per size in rank order, so it has at most
    ``2 * capacity`` entries. Each assignment routes ``count`` gaps starting at rank ``first`` to
    every ``stride``-th piece starting at rank ``target``. If some pieces fit no gap, including the
    gaps that longer pieces will create, every ``stride``-th of them may open a sequence.
    """
    existing_gaps, projected_gaps, next_rank = np.zeros(
        (3, capacity + 1), dtype=np.int64
    )
    projected_gaps[capacity] = sum(row["count"] for row in size_counts)
    assignments, rank = [], 0
    for size, is_gap, count in size_counts:
        if is_gap:
            existing_gaps[size], next_rank[size], rank = count, rank, rank + count
            continue
        while count:
            gap_size = size + np.argmax(
                existing_gaps[size:] + projected_gaps[size:] > 0
            )
            pool = existing_gaps if existing_gaps[gap_size] else projected_gaps
            stride = gap_size // size
            num_placed = min(count, pool[gap_size] * stride)
            gaps_filled, remainder = divmod(num_placed, stride)
            gaps_used = gaps_filled + (remainder > 0)
            if pool is existing_gaps:
                assignments.append(
                    (gap_size, next_rank[gap_size], gaps_used, rank, stride)
                )
                next_rank[gap_size] += gaps_used
            elif gap_size == capacity:
                assignments.append((size, rank, num_placed, rank, stride))
            pool[gap_size] -= gaps_used
            projected_gaps[gap_size - stride * size] += gaps_filled
            projected_gaps[gap_size - remainder * size] += remainder > 0
            count = count - num_placed
            rank = rank + num_placed
    names = "claimed_size", "first", "count", "target", "stride"
    return pa.table(
        dict(
            zip(names, np.array(assignments, dtype=np.int64).reshape(-1, len(names)).T)
        )
    )


def _pack_best_fit(rows: pa.Table, capacity: int) -> dict:
    """Run best-fit packing on one range, where every gap ranks before the pieces that fit in it."""
    rows = rows.sort_by("rank")
    gaps: list[tuple[int, int]] = []
    output_rows = []
    columns = (
        rows[name].to_pylist() for name in ("gap", "size", "id", "piece", "opens")
    )
    for is_gap, size, owner_id, piece, new_sequence_id in zip(*columns):
        if is_gap:
            insort(gaps, (size, owner_id))
            continue
        gap_index = bisect_left(gaps, (size,))
        gap_size, sequence_id = (
            gaps.pop(gap_index)
            if gap_index < len(gaps)
            else (capacity, new_sequence_id)
        )
        if sequence_id is None:
            output_rows.append((False, size, owner_id, piece, None, None))
            continue
        output_rows.append(
            (False, size, owner_id, piece, sequence_id, capacity - gap_size)
        )
        if gap_size > size:
            insort(gaps, (gap_size - size, sequence_id))
    output_rows += [
        (True, gap_size, sequence_id, 0, None, None) for gap_size, sequence_id in gaps
    ]
    names = "gap", "size", "id", "piece", "sequence_id", "offset"
    dtypes = pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()
    return {
        name: pa.array(values, dtype)
        for name, dtype, values in zip(names, dtypes, zip(*output_rows))
    }
