import random
import struct
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from gutlake.llm.lexicon import get_tokenizer_path
from gutlake.llm.packing import tokenize_and_split, pack
from gutlake.llm.queries import WORD_TOKENIZER_FILE
from tests.llm.corpora import (
    EXPECTED_TEXT_BY_ID,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_dirty_documents,
)

TOKENIZER = get_tokenizer_path(WORD_TOKENIZER_FILE)
LENGTH_DISTRIBUTIONS = {
    "like documents": lambda rng: int(rng.lognormvariate(6.3, 1)) % 2048 + 1,
    "uniform": lambda rng: rng.randint(1, 2048),
    "short": lambda rng: rng.randint(1, 60),
    "one hot length": lambda rng: rng.choice(
        [300, rng.randint(1, 900), rng.randint(1, 2048)]
    ),
}


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_pieces(spark, lengths):
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


@pytest.mark.parametrize("kind", LENGTH_DISTRIBUTIONS)
def test_distributed_packing_is_as_efficient_as_sequential_best_fit(spark, kind):
    rng = random.Random(0)
    lengths = [LENGTH_DISTRIBUTIONS[kind](rng) for _ in range(20_000)]
    rows = pack(make_pieces(spark, lengths), rows_per_range=1000).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(lengths)))
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.001 * best_fit_decreasing(lengths, 2048) + 1
    )


def test_packing_is_independent_of_partitioning(spark):
    pieces = make_pieces(spark, [n * n % 61 + 1 for n in range(300)])
    original, repartitioned = (
        sorted(pack(df, 100, 64).collect()) for df in (pieces, pieces.repartition(5))
    )
    assert original == repartitioned


def test_splits_only_long_documents_and_preserves_all_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(1, 30_000),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = pack(
        tokenize_and_split(make_documents(spark, texts), TOKENIZER, 0, capacity=64), 64
    ).collect()
    validate_and_count_sequences(rows, 64)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 64):
            chunk = ids[start : start + 64]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start // 64, start, len(chunk), checksum, chunk))
    assert sorted(row[:6] for row in rows) == expected


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 10 tokens"):
        pack(make_pieces(spark, [3, 11]), capacity=10)


def test_handles_dirty_and_empty_input(spark):
    rows = pack(tokenize_and_split(make_dirty_documents(spark), TOKENIZER, 0)).collect()
    assert (
        sorted(row.doc_id for row in rows) == sorted(EXPECTED_TEXT_BY_ID)
        and validate_and_count_sequences(rows, 2048) == 1
    )
    assert (
        pack(tokenize_and_split(make_documents(spark, []), TOKENIZER, 0)).collect()
        == []
    )
