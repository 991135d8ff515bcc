import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gutlake.llm.fingerprints import (
    CELLS_PER_ROW,
    PIECE_BYTES,
    fingerprint,
    paragraph_digests,
    peel_sketches,
    build_sketches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_dirty_documents,
)


def count_pieces(text):
    lines = (text or "").encode().split(b"\n")
    starts = (
        (line, offset) for line in lines for offset in range(0, len(line), PIECE_BYTES)
    )
    return Counter(line[offset : offset + PIECE_BYTES] for line, offset in starts)


def digests(text):
    return set(
        paragraph_digests(pa.array([text], pa.string()))[1].view(np.int64).tolist()
    )


def test_diffs_match_paragraph_set_differences(spark):
    rng = random.Random(0)
    pairs = [
        (old_text, new_text)
        for old_text in EDGE_CASE_TEXTS
        for new_text in EDGE_CASE_TEXTS
    ]
    pairs += [
        ("x\nx\nx\ny", "y\nx"),
        (generate_text(1, 200_000), generate_text(2, 200_000)),
    ]
    for seed in range(60):
        lines = generate_text(seed, rng.randint(10, 3000)).split("\n")
        changed = [line + "!" * (rng.random() < seed / 60) for line in lines]
        pairs.append(("\n".join(lines), "\n".join(changed)))
    rows = fingerprint(
        spark.createDataFrame(pairs, "text string, new string"), ["new"]
    ).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old = count_pieces(row.text)
        new = count_pieces(row.new)
        assert set(row.new_removed) == digests(row.text) - digests(row.new)
        assert set(row.new_added) == digests(row.new) - digests(row.text)
        similarity = (old & new).total() / (old | new).total() if old or new else 1
        assert row.new_likeness == pytest.approx(similarity)
        assert (row.fingerprint == row.new_fingerprint) == (old == new)


def test_small_sketch_decodes_small_diffs_but_not_large_diffs():
    lines = [f"line {n}" for n in range(5000)]
    row_indices = np.array([0])
    original, similar, dissimilar = (
        build_sketches(
            paragraph_digests(pa.array(["\n".join(lines[start:])])),
            row_indices,
            CELLS_PER_ROW,
        )
        for start in (0, 5, 500)
    )
    small_diff = original - similar
    large_diff = original - dissimilar
    assert len(peel_sketches(small_diff)[1]) == 5 and not small_diff.any()
    assert len(peel_sketches(large_diff)[1]) == 0 and large_diff.any()


def test_handles_dirty_and_empty_input(spark):
    rows = fingerprint(make_dirty_documents(spark)).collect()
    assert len(rows) == 7 and len({row.fingerprint for row in rows}) == 5
    assert fingerprint(make_documents(spark, [])).collect() == []
