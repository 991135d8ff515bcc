"""Toxicity scoring with a factorization machine over hashed terms (Rendle 2010).

Each term has a linear weight and a short latent factor vector. A text's logit sums the weights of
its distinct terms and the pairwise inner products of their factors, so two terms that are harmless
on their own, such as a harsh word and the name of a group, can be toxic together.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, when, xxhash64

from gutlake.llm.arrays import (
    LOW_BYTE_MASKS,
    to_list_array,
    distinct,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    sorted_unique_per_row,
    row_sums,
    hash_spans,
    find_term_spans,
)
from gutlake.llm.corpus import with_labels
from gutlake.llm.tasks import map_blocks, with_columns
from gutlake.operators.arrow import flatten, offsets_to_row_indices
from gutlake.storage import materialize

TOXICITY_THRESHOLD = 0.7
STEM_BYTES = 4, 5, 6, 7
# Critical value of the likelihood-ratio test (G-test) at p = 0.01.
MIN_G_STATISTIC = 6.63

TRAINING_STEPS = 1500
BATCH_SIZE = 256
# Learning rates for the bias, the weights and the factors.
LEARNING_RATES = 0.5, 0.5, 0.1
INIT_SCALE = 0.05
# Dropping terms at random makes the model learn a weight for each of several co-occurring insults.
DROPOUT = 0.25
# Regularisation in nats: L1 on the weights, and group lasso on each term's factor vector.
WEIGHT_PENALTY = 0.1
FACTOR_PENALTY = 0.5


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a bias, and a weight and factor vector for each of the sorted ``terms``."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(
        self, offsets: np.ndarray, term_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logit and the summed factor vectors for each row of term indices."""
        adjusted_weights = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        factor_sums = row_sums(offsets, self.factors[term_indices])
        interactions = 0.5 * np.square(factor_sums).sum(axis=1)
        return (
            self.bias
            + row_sums(offsets, adjusted_weights[term_indices])
            + interactions,
            factor_sums,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    rank: int = 8,
    max_labels: int = 50_000,
    max_terms: int = 2048,
) -> FactorizationMachine:
    """Fit a model with ``rank`` factors on a sample of at most ``max_labels`` labelled documents.

    Terms in the deduplicated sample are counted on the cluster, and the ``max_terms`` most
    informative are selected. Only labels and term indices are collected for training, so the two
    limits bound driver memory. If either class is missing, all texts get the same score.
    """
    examples = (
        with_labels(docs, labels, label_col, max_labels)
        .dropna(subset="label")
        .distinct()
    )
    examples = materialize(examples)
    terms = _select_informative_terms(examples, max_terms)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        offsets, term_indices = _lookup_term_indices(batch["text"], terms)
        return {
            "label": batch["label"],
            "present": to_list_array(offsets, term_indices.astype(np.int32)),
        }

    encoded = materialize(
        map_blocks(examples, encode_batch, "label int, present array<int>")
    )
    sample = (
        encoded.withColumn("draw", xxhash64("label", "present"))
        .toArrow()
        .sort_by("draw")
    )
    offsets, term_indices = flatten(sample["present"])
    return _train_adagrad(
        terms, offsets, term_indices.to_numpy(), sample["label"].to_numpy(), rank
    )


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``).

    The score depends only on the text, which is not truncated. All rows are preserved, including
    duplicates and rows without an id, and existing columns with these names are overwritten. A
    null or empty text gets the same score as a text with no known terms.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        logits, _ = model.logits(*_lookup_term_indices(batch["text"], model.terms))
        return {"score": _sigmoid(logits)}

    scored = with_columns(docs, score_batch, "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _extract_term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term and stem hashes. Stems generalise to unseen inflections."""
    offsets, data, starts, ends = find_term_spans(texts)
    prefixes = (
        sliding_uint64(data)[starts] & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
    )
    hashes = [
        hash_spans(data, starts, ends),
        *(mix64(prefixes & LOW_BYTE_MASKS[n]) for n in STEM_BYTES),
    ]
    return sorted_unique_per_row(
        len(hashes) * offsets, np.stack(hashes, axis=1, dtype=np.uint32).ravel()
    )


def _lookup_term_indices(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row offsets and each text's indices into ``terms``, skipping unknown terms."""
    offsets, hashes = _extract_term_sets(texts)
    indices = np.searchsorted(terms, hashes)
    in_vocabulary = np.append(terms, -1)[indices] == hashes
    return lengths_to_offsets(in_vocabulary)[offsets], indices[in_vocabulary]


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    def count_terms(batch: pa.RecordBatch) -> dict:
        offsets, hashes = _extract_term_sets(batch["text"])
        terms, indices = distinct(hashes.astype(np.int64))
        is_toxic = np.repeat(batch["label"].to_numpy() == 1, np.diff(offsets))
        counts = (
            np.bincount(indices[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        )
        return dict(zip(("term", "toxic", "clean"), (terms, *counts)))

    num_toxic, num_clean = examples.selectExpr(
        "count_if(label = 1)", "count_if(label != 1)"
    ).first()
    partial_counts = map_blocks(
        examples, count_terms, "term long, toxic long, clean long", 4 << 20
    )
    toxic_freq = F.sum("toxic")
    clean_freq = F.sum("clean")
    split_loglik = _log_likelihood(toxic_freq, clean_freq) + _log_likelihood(
        num_toxic - toxic_freq, num_clean - clean_freq
    )
    g_statistic = 2 * (split_loglik - _log_likelihood(lit(num_toxic), lit(num_clean)))
    term_stats = partial_counts.groupBy("term").agg(g_statistic.alias("evidence"))
    ranked_terms = term_stats.filter(col("evidence") >= MIN_G_STATISTIC).orderBy(
        desc("evidence"), "term"
    )
    return np.sort(
        np.array(
            [row.term for row in ranked_terms.limit(max_terms).collect()],
            dtype=np.int64,
        )
    )


def _log_likelihood(positives: Column, negatives: Column) -> Column:
    """Return the Bernoulli log-likelihood of the class counts at their empirical rate."""
    return sum(
        when(n > 0, n * log(n / (positives + negatives))).otherwise(0.0)
        for n in (positives, negatives)
    )


def _train_adagrad(
    terms: np.ndarray,
    offsets: np.ndarray,
    term_indices: np.ndarray,
    labels: np.ndarray,
    rank: int,
) -> FactorizationMachine:
    """Minimise the logistic loss with AdaGrad. Regularisation zeroes out unneeded parameters."""
    rng = np.random.default_rng(0)
    is_toxic = labels == 1
    model = FactorizationMachine(
        terms,
        bias=np.log([(is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)]),
        weights=np.zeros(len(terms)),
        factors=rng.normal(0, INIT_SCALE, (len(terms), rank)),
    )
    parameters = model.bias[:, None], model.weights[:, None], model.factors
    accumulators = [np.full((len(values), 1), 1e-8) for values in parameters]
    penalties = 0.0, WEIGHT_PENALTY, FACTOR_PENALTY
    for _ in range(TRAINING_STEPS if len(terms) else 0):
        row_indices = rng.integers(len(is_toxic), size=BATCH_SIZE)
        lengths = offsets[row_indices + 1] - offsets[row_indices]
        keep_mask = rng.random(lengths.sum()) >= DROPOUT
        batch = term_indices[concat_ranges(offsets[row_indices], lengths)[keep_mask]]
        gradients = _compute_gradients(
            model,
            lengths_to_offsets(keep_mask)[lengths_to_offsets(lengths)],
            batch,
            is_toxic[row_indices],
        )
        for values, gradient, accumulator, penalty, learning_rate in zip(
            parameters, gradients, accumulators, penalties, LEARNING_RATES
        ):
            accumulator += np.square(gradient).sum(axis=1, keepdims=True)
            step_size = learning_rate / np.sqrt(accumulator)
            values -= step_size * gradient
            norm = np.linalg.norm(values, axis=1, keepdims=True)
            values *= np.maximum(
                0, 1 - step_size * penalty / len(is_toxic) / np.maximum(norm, 1e-12)
            )
    return model


def _compute_gradients(
    model: FactorizationMachine,
    offsets: np.ndarray,
    term_indices: np.ndarray,
    is_toxic: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean batch loss gradients for the bias, weights and factors, as 2-D arrays."""
    logits, factor_sums = model.logits(offsets, term_indices)
    errors = (_sigmoid(logits) - is_toxic) / len(is_toxic)
    row_indices = offsets_to_row_indices(offsets)
    row_grads = errors, *(errors * factor_sums.T)
    term_grads = np.column_stack(
        [
            np.bincount(term_indices, grad[row_indices], len(model.terms))
            for grad in row_grads
        ]
    )
    weight_grads = term_grads[:, :1]
    return (
        errors.sum().reshape(1, 1),
        weight_grads,
        term_grads[:, 1:] - weight_grads * model.factors,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
