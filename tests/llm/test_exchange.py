"""Tests for shuffling hashed entries, including determinism under task retries."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from gutlake.llm import exchange
from gutlake.llm.arrays import words
from gutlake.llm.corpus import table
from gutlake.llm.tasks import ensure_deterministic_order
from tests.helpers import dataset_path
from tests.llm.corpora import make_documents


@given(st.lists(st.integers(0, 30), max_size=300))
def test_flags_duplicate_keys_and_keeps_first_occurrence(keys):
    is_duplicate, is_redundant = exchange._find_duplicate_keys(
        np.array(keys, dtype=np.uint64)
    )
    assert list(is_duplicate) == [keys.count(key) > 1 for key in keys]
    assert list(is_redundant) == [
        i for i, key in enumerate(keys) if keys.index(key) < i
    ]


def test_shuffled_row_order_is_independent_of_input_order(spark):
    def collect_with_partition_ids(ids):
        shuffled = make_documents(spark, [(n, "text") for n in ids]).repartition(
            3, "doc_id"
        )
        ordered = ensure_deterministic_order(shuffled, "doc_id")
        return ordered.select(spark_partition_id(), "doc_id").collect()

    assert collect_with_partition_ids(range(50)) == collect_with_partition_ids(
        reversed(range(50))
    )


def test_skips_sort_for_file_scans(spark):
    docs = table(spark, dataset_path("sf0.001"), "documents").filter("text IS NOT NULL")
    assert ensure_deterministic_order(docs, "doc_id") is docs


def test_finds_duplicate_words_in_shuffled_documents(spark):
    texts = [f"everywhere own{n} pair{n // 2} twice{n} twice{n}" for n in range(41)]
    texts += [None, "", "alone"]
    offsets, hashes = words(pa.array(texts))
    doc_hashes = [
        row.tolist() for row in np.split(hashes.view(np.int64), offsets[1:-1])
    ]
    counts = Counter(word for row in doc_hashes for word in row)
    expected = [sorted(word for word in row if counts[word] > 1) for row in doc_hashes]

    duplicates = exchange.find_duplicate_entries(
        make_documents(spark, texts).repartition(5), words, len(hashes)
    )

    assert {row.doc_id: sorted(row["items"]) for row in duplicates.collect()} == {
        n: row for n, row in enumerate(expected) if row
    }
