import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gutlake.llm.bpe import (
    PRETOKENIZE_PATTERN,
    BpeCodec,
    decode,
    encode,
    read_tokens,
    round_trip,
)
from gutlake.llm.corpus import table
from gutlake.llm.lexicon import get_tokenizer_path
from gutlake.llm.queries import BYTE_RANKS_FILE, byte_bpe_digests
from tests.helpers import dataset_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    make_dirty_documents,
)

RANKS = get_tokenizer_path(BYTE_RANKS_FILE)
TOKENS = read_tokens(RANKS)


def make_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected():
    return make_reference_encoder(TOKENS).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(TOKENS)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, expected):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "z" * 100_000]
    rows = collect_by_id(decode(encode(make_documents(spark, texts), RANKS), RANKS))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].ids == expected(text or "")
        assert rows[doc_id].decoded == (text or "").encode()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(" \n\t.,'stae1é×   \x85\x1f文🙂", max_size=30), min_size=1))
def test_segment_boundaries_match_pretokenize_pattern(codec, expected, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    merged = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)})
    rng.shuffle(merged)
    tokens = [bytes([byte]) for byte in range(256)] + merged
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 60))) for _ in range(200)]
    expected_ids = [
        make_reference_encoder(tokens).encode_ordinary(text) for text in texts
    ]
    assert BpeCodec(tokens).encode(pa.array(texts)).to_pylist() == expected_ids


def test_corpus_digests_match_reference(spark, expected):
    folder = dataset_path("sf0.001")
    rows = collect_by_id(byte_bpe_digests(spark, folder))
    for doc in table(spark, folder, "documents").collect():
        ids = expected(doc.text)
        ids_csv = ",".join(map(str, ids))
        digests = (
            hashlib.sha256(text.encode()).hexdigest() for text in (ids_csv, doc.text)
        )
        assert rows[doc.doc_id] == (doc.doc_id, len(ids), *digests)


def test_handles_dirty_and_empty_input(spark):
    rows = round_trip(make_dirty_documents(spark), RANKS).collect()
    assert len(rows) == 7 and all(
        row.decoded.decode() == (row.text or "") for row in rows
    )
    assert round_trip(make_documents(spark, []), RANKS).collect() == []
    assert (
        decode(spark.sql("SELECT cast(NULL AS array<int>) AS ids"), RANKS)
        .first()
        .decoded
        == b""
    )
