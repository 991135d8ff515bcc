import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from gutlake.llm.corpus import held_out, table, with_labels
from gutlake.llm.quality import NEUTRAL_TERMS, STANDARD_TERMS, fit_log_ratios, resample
from gutlake.llm.queries import toxicity_scores
from gutlake.llm.toxicity import FactorizationMachine, fit_toxicity, score_toxicity
from tests.helpers import dataset_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_dirty_documents,
)


def make_labels(spark, rows):
    label_rows = [(doc_id, label, label) for doc_id, label in rows]
    return spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")


def test_label_sample_is_bounded_and_resolves_conflicts(spark):
    docs = make_documents(spark, [str(n) for n in range(400)])
    labels = make_labels(
        spark, [*((n, 0) for n in range(900)), (7, 1), (8, None), (None, 1)]
    )
    sampled = with_labels(docs, labels, "toxic", 25)
    assert sampled.selectExpr("count(*)", "count(label)").first() == (400, 25)
    label_by_text = dict(with_labels(docs, labels, "toxic", 1000).collect())
    assert (label_by_text["7"], label_by_text["8"], len(label_by_text)) == (1, 0, 400)


def test_resampling_agrees_with_held_out_quality_labels(spark):
    docs, labels = (
        table(spark, dataset_path("sf0.01"), name) for name in ("documents", "labels")
    )
    resampled = resample(docs, fit_log_ratios(docs, labels.filter(~held_out(3))))
    by_quality = resampled.join(labels.filter(held_out(3)), "doc_id").groupBy("quality")
    selection_rates = dict(by_quality.agg(avg(col("selected").cast("int"))).collect())
    assert selection_rates[1] > 0.99 and selection_rates[0] < 0.05


@pytest.mark.parametrize("k", [0, 7, 99])
def test_selects_top_k_by_sample_key(spark, k):
    docs = make_documents(spark, [generate_text(n, 20) for n in range(40)])
    rows = resample(docs, np.random.default_rng(0).normal(0, 0.01, 64), k).collect()
    rows.sort(key=lambda row: -row.sample_key)
    assert [row.selected for row in rows] == [rank < k for rank in range(40)]


def test_documents_are_sampled_in_proportion_to_weight(spark):
    log_ratio_3x = np.log(3) / 2 * (1 + NEUTRAL_TERMS) / STANDARD_TERMS
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'word', '') AS text"
    )
    selected = resample(docs, np.full(8, log_ratio_3x), k=800).filter("selected")
    assert selected.filter("text = 'word'").count() == pytest.approx(600, abs=45)


def test_toxicity_model_generalizes_to_held_out_documents(spark):
    folder = dataset_path("sf0.1")
    rows = (
        toxicity_scores(spark, folder)
        .join(table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    rates = [
        np.mean([r.predicted for r in rows if r.held_out and r.toxic == y])
        for y in (0, 1)
    ]
    assert rates[0] < 0.005 and rates[1] > 0.8


def test_factors_learn_interactions_that_linear_weights_cannot(spark):
    # Synthetic vocabulary: each insult is toxic with one target group and benign with the other.
    rng = random.Random(0)
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(1500)]
    texts = [
        f"{['grob', 'snarf', ''][a]} {generate_text(n, 8)} {['elves', 'trolls', ''][b]}"
        for n, (a, b) in enumerate(pairs)
    ]
    docs = make_documents(spark, texts)
    toxic = [int(a == b < 2) for a, b in pairs]

    def compute_accuracy(rank):
        model = fit_toxicity(
            docs, make_labels(spark, enumerate(toxic[:1000])), rank=rank
        )
        rows = score_toxicity(docs.filter("doc_id >= 1000"), model).collect()
        return np.mean([row.predicted == toxic[row.doc_id] for row in rows])

    assert compute_accuracy(rank=8) > 0.99 and compute_accuracy(rank=0) < 0.9


def test_logit_sums_bias_linear_and_pairwise_terms():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=4)
    factors = rng.normal(size=(4, 3))
    model = FactorizationMachine(np.arange(4), np.array([0.5]), weights, factors)
    logits, _ = model.logits(np.array([0, 0, 3]), np.array([0, 1, 3]))
    interactions = (
        factors[0] @ factors[1] + factors[0] @ factors[3] + factors[1] @ factors[3]
    )
    assert logits == pytest.approx([0.5, 0.5 + weights[[0, 1, 3]].sum() + interactions])


def test_detects_toxic_term_at_end_of_long_text(spark):
    docs = make_documents(
        spark, [generate_text(n, 30) + " grob" * (n % 2) for n in range(200)]
    )
    model = fit_toxicity(docs, make_labels(spark, [(n, n % 2) for n in range(200)]))
    long_text = "lorem " * 400_000
    rows = score_toxicity(
        make_documents(spark, [long_text + "GROB!", long_text, *EDGE_CASE_TEXTS]), model
    ).collect()
    assert [row.predicted for row in rows] == [1] + [0] * (1 + len(EDGE_CASE_TEXTS))
    assert rows[2].score == rows[3].score


@pytest.mark.parametrize("given", [[], [(1, 1), (1, 1), (2, 0), (None, 1), (-3, None)]])
def test_classifiers_preserve_dirty_rows(spark, given):
    docs = make_dirty_documents(spark)
    labels = make_labels(spark, given)
    resampled = resample(docs, fit_log_ratios(docs, labels)).collect()
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert [row.selected for row in resampled] == [True] * 7
    assert {row.log_weight for row in resampled if row.text is None} == {0}
    assert len(scored) == 7 and all(
        0 < row.score < 1 and row.label == "extra" for row in scored
    )


def test_classifiers_handle_empty_input(spark):
    docs = make_documents(spark, [])
    labels = make_labels(spark, [(1, 1)])
    assert resample(docs, fit_log_ratios(docs, labels)).collect() == []
    assert score_toxicity(docs, fit_toxicity(docs, labels)).collect() == []
