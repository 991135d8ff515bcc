"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang 2023).

Two hashed bag-of-n-grams models are fitted: one on the target text (the documents labelled as high
quality) and one on the whole raw corpus. A document's importance weight is the ratio of its
probabilities under the two models, normalized to a standard length so that long and short texts are
comparable. Adding Gumbel noise to the log weights and keeping the top k samples k documents without
replacement, in proportion to their weights.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, log

from gutlake.llm.arrays import (
    GOLDEN_GAMMA,
    hash_to_bucket,
    extend,
    row_sums,
    is_run_start,
    hash_spans,
    find_term_spans,
)
from gutlake.llm.corpus import with_global_rank, uniform, with_labels
from gutlake.llm.tasks import rebatch_by_bytes, with_columns
from gutlake.storage import materialize

NUM_BUCKETS = 1 << 14
PSEUDOCOUNT = 20.0
STANDARD_TERMS = 256
# Smooth each text with this many extra terms of ratio 1, so short texts don't get extreme weights.
NEUTRAL_TERMS = 16
# A text is off-target if its average term is 25% less likely under the target model.
MIN_LOG_WEIGHT = STANDARD_TERMS * math.log(0.75)


def fit_log_ratios(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    num_buckets: int = NUM_BUCKETS,
    max_labels: int = 200_000,
) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each unigram and bigram hash bucket.

    The raw model uses every row of ``docs``. The target model uses the rows labelled 1 in a sample
    of at most ``max_labels`` labelled ids. If there is no target text, all log ratios are 0.
    """

    def count_ngrams(batches):
        raw_counts, target_counts = np.zeros((2, num_buckets), dtype=np.int64)
        for block in rebatch_by_bytes(batches):
            offsets, ngrams = _hash_ngrams(block["text"], num_buckets)
            is_target = np.repeat(
                block["label"].fill_null(0).to_numpy() == 1, np.diff(offsets)
            )
            for bucket_ids in ngrams:
                raw_counts += np.bincount(bucket_ids, minlength=num_buckets)
                target_counts += np.bincount(
                    bucket_ids[is_target], minlength=num_buckets
                )
        yield pa.record_batch(
            {
                "bucket": np.arange(num_buckets),
                "raw": raw_counts,
                "target": target_counts,
            }
        )

    partial_counts = with_labels(docs, labels, label_column, max_labels).mapInArrow(
        count_ngrams, "bucket long, raw long, target long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .sum("raw", "target")
        .toArrow()
        .sort_by("bucket")
    )
    raw_counts, target_counts = (
        totals[name].to_numpy() for name in ("sum(raw)", "sum(target)")
    )
    if not target_counts.any():
        return np.zeros(num_buckets)
    # Scale the counts to the same total so the pseudocount shrinks rare buckets' ratios towards 1.
    return np.log(
        (target_counts + PSEUDOCOUNT)
        / (raw_counts * (target_counts.sum() / raw_counts.sum()) + PSEUDOCOUNT)
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Add ``log_weight``, ``sample_key`` (with Gumbel noise) and ``selected`` (true for the top k).

    By default, k is the number of rows with a log weight of at least ``MIN_LOG_WEIGHT``, so the
    number rejected equals the number that are clearly off-target. The texts are scored twice to
    avoid shuffling them: once to find the exact k-th key, and once for the result.

    All rows are retained, and existing columns with the output names are replaced. A null or empty
    text has weight 1. The noise is derived from ``doc_id`` and ``text``, so duplicate rows tie, and
    all rows tied with the k-th are selected.
    """

    def compute_log_weights(block: pa.RecordBatch) -> dict:
        offsets, (unigrams, bigrams) = _hash_ngrams(block["text"], len(log_ratios))
        total = row_sums(offsets, log_ratios[unigrams] + log_ratios[bigrams])
        return {
            "log_weight": total * STANDARD_TERMS / (np.diff(offsets) + NEUTRAL_TERMS)
        }

    gumbel_noise = -log(-log(uniform(lit(seed), col("doc_id"), col("text"))))
    weighted = with_columns(docs, compute_log_weights, "log_weight double")
    keyed = weighted.withColumn("sample_key", col("log_weight") + gumbel_noise)
    keys = materialize(keyed.select("log_weight", "sample_key"))
    if k is None:
        k = keys.filter(col("log_weight") >= MIN_LOG_WEIGHT).count()
    top_k = with_global_rank(keys.select("sample_key"), desc("sample_key")).filter(
        col("rank") < k
    )
    cutoff = top_k.agg(coalesce(F.min("sample_key"), lit(math.inf))).first()[0]
    return keyed.withColumn("selected", col("sample_key") >= cutoff)


def _hash_ngrams(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return row offsets and the hash buckets of the unigram and bigram ending at each term.

    A term equal to the previous one is replaced with a sentinel. Consecutive repeats then get their
    own n-grams instead of being spread over the buckets of the repeated terms.
    """
    offsets, data, starts, ends = find_term_spans(texts)
    terms = hash_spans(data, starts, ends)
    doc_starts = offsets[offsets < len(terms)]
    is_new_term = is_run_start(terms)
    is_new_term[doc_starts] = True
    terms = np.where(is_new_term, terms, GOLDEN_GAMMA)
    previous = np.roll(terms, 1)
    previous[doc_starts] = 0
    return offsets, [
        hash_to_bucket(ngrams, num_buckets)
        for ngrams in (terms, extend(previous, terms))
    ]
