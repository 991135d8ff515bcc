import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from gutlake.llm.lexicon import SegmentCache, broadcast_tokenizer, get_tokenizer_path
from gutlake.llm.queries import WORD_TOKENIZER_FILE
from gutlake.llm.token_files import read_token_files, with_checksums, write_token_files
from tests.llm.corpora import (
    EXPECTED_TEXT_BY_ID,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_dirty_documents,
)

TOKENIZER = get_tokenizer_path(WORD_TOKENIZER_FILE)


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_rows(texts: dict):
    encode = make_reference_encoder(TOKENIZER)
    offset = 0
    for doc_id, text in sorted(texts.items()):
        ids = [*encode(text), 2]
        yield doc_id, offset, len(ids), ids, zlib.crc32(
            struct.pack(f"<{len(ids)}I", *ids)
        )
        offset += len(ids)


def round_trip_token_files(docs, folder, **options):
    write_token_files(docs, str(folder), TOKENIZER, end_id=2, options=options)
    return read_token_files(docs.sparkSession, str(folder))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizers(spark, request):
    path = get_tokenizer_path(request.param)
    return broadcast_tokenizer(spark, path), make_reference_encoder(path)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(" \n\t.,'stAΣİ1é×́  \x85\x01\x1f文", max_size=30), min_size=1))
def test_segmented_tokenization_matches_full_text_tokenization(tokenizers, texts):
    tokenize, reference_encode = tokenizers
    assert tokenize(pa.array(texts)).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_cache_eviction_does_not_change_results():
    cache = SegmentCache(
        lambda misses: pa.array(map(list, misses.to_pylist()), pa.list_(pa.int32())),
        900,
    )
    for text in (generate_text(seed, 300) for seed in range(5)):
        assert cache(pa.array([text])).to_pylist() == [list(text.encode())]


def test_round_trip_preserves_token_ids_in_document_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *(generate_text(n, n) for n in range(60)),
    ]
    texts = {(n * 37) % 101 - 50: text for n, text in enumerate(texts)}
    tokens_df = with_checksums(
        round_trip_token_files(make_documents(spark, list(texts.items())), tmp_path)
    )
    assert sorted(tokens_df.collect()) == list(expected_rows(texts))
    files = sorted((tmp_path / "documents").glob("part-*"))
    stored_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert stored_ids == sorted(texts)


def test_indexes_and_bloom_filters_skip_most_rows_on_lookup(spark, tmp_path):
    docs = spark.range(24_000).selectExpr(
        "2 * id AS doc_id", "md5(string(id % 500)) AS text"
    )
    small_stripes = {"orc.stripe.size": 1024, "orc.rows.between.memory.checks": 1000}
    assert (
        round_trip_token_files(docs, tmp_path, **small_stripes)
        .filter("doc_id = 9000")
        .count()
        == 1
    )
    file = orc.ORCFile(next((tmp_path / "documents").glob("part-*")))
    assert (file.file_version, file.row_index_stride) == (
        "0.12",
        1000,
    ) and file.nstripes > 1

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "documents")).filter(
            f"doc_id = {doc_id}"
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(9000) <= 1000
    assert [
        count_scanned_rows(missing_id) for missing_id in (9001, 20_001, 30_003, 40_005)
    ].count(0) >= 3


def test_handles_dirty_rows_and_empty_input(spark, tmp_path):
    tokens_df = with_checksums(
        round_trip_token_files(make_dirty_documents(spark), tmp_path / "untidy")
    )
    assert sorted(tokens_df.collect()) == list(expected_rows(EXPECTED_TEXT_BY_ID))
    assert (
        round_trip_token_files(make_documents(spark, []), tmp_path / "empty").collect()
        == []
    )
