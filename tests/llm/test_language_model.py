import math
from collections import Counter, defaultdict

import pytest

from gutlake.llm.language_model import fit_kneser_ney, score_texts
from gutlake.llm.queries import language_model_scores
from tests.helpers import dataset_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_dirty_documents,
    words_of,
)


def ngrams(text, order):
    tokens = ["start"] * (order - 1) + words_of(text) + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def fit_reference_model(texts, order):
    """Fit a pure-Python Kneser-Ney model and return a function for P(last token | context)."""
    counts, levels = Counter(gram for text in texts for gram in ngrams(text, order)), {}
    for n in range(order, 0, -1):
        t, discounts = Counter(counts.values()), [0, 0.5, 1, 1.5]
        if all(t[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
            ]
            discounts = [0, *estimates] if min(estimates) > 0 else discounts
        totals, backoff_mass = Counter(), defaultdict(float)
        for gram, count in counts.items():
            totals[gram[:-1]] += count
            backoff_mass[gram[:-1]] += discounts[min(count, 3)]
        levels[n] = counts, discounts, totals, backoff_mass
        counts = Counter(gram[1:] for gram in counts)

    def probability(gram):
        if not gram:
            return 1 / (len(levels[1][0]) + 1)
        (counts, discounts, totals, backoff_mass), backoff_prob = levels[
            len(gram)
        ], probability(gram[1:])
        discounted = counts[gram] - discounts[min(counts[gram], 3)]
        return (
            (discounted + backoff_mass[gram[:-1]] * backoff_prob) / totals[gram[:-1]]
            if totals[gram[:-1]]
            else backoff_prob
        )

    return probability


TRAINING_TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(n % 70, 150) for n in range(100))]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    probability = fit_reference_model(TRAINING_TEXTS, order)
    vocab = Counter(
        token for text in TRAINING_TEXTS for token in [*words_of(text), "end"]
    )
    context = ngrams(TRAINING_TEXTS[-1], order)[5][:-1]
    assert sum(
        probability((*context, token)) for token in [*vocab, "new"]
    ) == pytest.approx(1)

    model = fit_kneser_ney(make_documents(spark, TRAINING_TEXTS), order)
    texts = [*TRAINING_TEXTS[:15], generate_text(500, 40_000), "never seen words"]
    for row in score_texts(make_documents(spark, texts), model).collect():
        grams = ngrams(row.text, order)
        counts = [vocab[gram[-1]] for gram in grams]
        baseline = sum(
            math.log10((c + 0.5) / (vocab.total() + 0.5 * (len(vocab) + 1)))
            for c in counts
        )
        assert (row.n_tokens, row.n_known) == (len(grams), sum(c > 0 for c in counts))
        assert row.base_score == pytest.approx(baseline, rel=1e-9)
        assert row.score == pytest.approx(
            sum(math.log10(probability(g)) for g in grams), rel=1e-9
        )


def test_model_can_be_stored_on_non_local_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.models.link./shared"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    spark.sparkContext._jsc.sc().conf().set(
        f"spark.hadoop.{mount_key}", tmp_path.as_uri()
    )
    docs = make_documents(spark, TRAINING_TEXTS)
    remote_scores = score_texts(
        docs, fit_kneser_ney(docs, 2, "viewfs://models/shared/model")
    )
    assert (
        remote_scores.collect() == score_texts(docs, fit_kneser_ney(docs, 2)).collect()
    )


def test_model_beats_unigram_baseline_on_held_out_text(spark):
    rows = language_model_scores(spark, dataset_path("sf0.01")).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_documents(spark)
    empty_df = make_documents(spark, [])
    model = fit_kneser_ney(docs)
    rows = score_texts(docs, model).collect()
    assert (
        len(rows) == 7
        and model[0].occurrences == sum(row.n_known for row in rows) == 17
    )
    assert score_texts(empty_df, model).collect() == []
    assert {
        row.score for row in score_texts(docs, fit_kneser_ney(empty_df)).collect()
    } == {0}
