"""Tests for each corpus pipeline stage on known cases, and for the pipeline end to end."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from gutlake.llm.corpus import table
from tests.helpers import dataset_path
from tests.llm.corpora import (
    EXPECTED_TEXT_BY_ID,
    collect_by_id,
    make_documents,
    replace_random_words,
    generate_text,
    make_dirty_documents,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder() -> str:
    return dataset_path("sf0.001")


@pytest.mark.parametrize(
    "stage, wanted", [("quality", "quality = 1"), ("toxicity", "toxic = 0")]
)
def test_classifier_stage_output_matches_labels(spark, folder, stage, wanted):
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels")
    result_df = STAGES[stage](spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    assert set(collect_by_id(result_df.join(labels, "doc_id"))) == set(
        collect_by_id(labels.filter(wanted))
    )


def test_keeps_one_document_per_near_duplicate_group(spark, folder):
    text = generate_text(1, 200)
    docs = make_documents(
        spark,
        [
            generate_text(2, 200),
            replace_random_words(text, 0, 2),
            text,
            text,
            None,
            None,
        ],
    )
    assert sorted(collect_by_id(STAGES["near_duplicates"](spark, docs, folder))) == [
        0,
        1,
        4,
        5,
    ]


def test_removes_repeated_passages_after_first_occurrence(spark, folder):
    passage = generate_text(1, 60)
    docs = make_documents(
        spark, [f"first({passage})", f"déjà[{passage}]vu", passage, "", None]
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    result_df = STAGES["repeated_passages"](spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    assert sorted(result_df.collect()) == [
        docs.first(),
        (1, "déjà[]vu", 8),
        (3, "", 0),
        (4, None, None),
    ]


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_dirty_and_empty_input(spark, folder, stage):
    docs = make_dirty_documents(spark)
    result_df = STAGES[stage](spark, docs, folder)
    rows = result_df.collect()
    if stage in ("quality", "toxicity"):
        assert rows == docs.collect()
    else:
        assert sorted(row.doc_id for row in rows) == sorted(EXPECTED_TEXT_BY_ID)
    assert stage == "packing" or result_df.dtypes == docs.dtypes
    assert STAGES[stage](spark, docs.limit(0), folder).collect() == []


def test_pipeline_packs_only_high_quality_non_toxic_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    labelled_pieces = pieces.join(table(spark, folder, "labels"), "doc_id")
    assert labelled_pieces.select("quality", "toxic").distinct().collect() == [(1, 0)]
    assert pieces.select("doc_id").distinct().count() > 120
    assert pieces.filter("size(ids) != length OR offset + length > 2048").isEmpty()
