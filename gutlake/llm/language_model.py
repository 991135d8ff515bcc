"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman 1998).

Each order is counted with one pass over the texts and one shuffle of hashes, from the highest order
down, and stored as :mod:`hash arrays <gutlake.llm.hash_arrays>`. No n-gram is pruned.

Lower orders need continuation counts, i.e. counts of *distinct* higher-order n-grams. Each
occurrence of such an n-gram is weighted by the inverse of its frequency, so no words are shuffled,
and a frequent context is pre-aggregated per batch instead of sending all its successors to one task.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gutlake.llm.arrays import (
    hash_to_bucket,
    distinct,
    extend,
    mix64,
    concat_ranges,
    row_sums,
    words,
)
from gutlake.llm.corpus import count_text_bytes
from gutlake.llm.exchange import choose_bucket_count, gather, scatter
from gutlake.llm.hash_arrays import ShardedHashTable, MappedArrays
from gutlake.llm.tasks import map_blocks, with_columns
from gutlake.storage import unique_scratch_path

NGRAM_ORDER = 3
BYTES_PER_WORD = 6
BLOCK_BYTES = 4 << 20
START, END = mix64(np.arange(2))
# Used when an order has too few n-grams to estimate the discounts for counts 1, 2 and 3+.
FALLBACK_DISCOUNTS = 0.5, 1.0, 1.5

# Statistics stored per n-gram. COUNT is the raw count at the highest order, and the continuation
# count (distinct preceding words) at lower orders. The rest describe the n-gram as a context: the
# TOTAL count of its successors, and how many of them have a count of ONE, TWO or MORE.
OCCURRENCES, COUNT, TOTAL, ONE, TWO, MORE = COLUMNS = range(6)

SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class Level:
    """The count table and aggregate statistics for one n-gram order."""

    table: ShardedHashTable
    occurrences: int
    total: int
    types: int
    with_count: tuple[int, int, int, int]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts 0, 1, 2 and 3+."""
        n = self.with_count
        if all(n):
            estimates = [
                k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array([0.0, *FALLBACK_DISCOUNTS])


def fit_kneser_ney(
    docs: DataFrame, order: int = NGRAM_ORDER, folder: str | None = None
) -> list[Level]:
    """Fit a model under ``folder`` (default: shared scratch) and return its levels, unigrams first.

    Each text is tokenized into words, with A-Z lowercased, plus one end token. All rows are
    counted, including duplicates and null ids. Null texts are treated as empty.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = folder or unique_scratch_path(spark, "language-model")
    num_shards = 1 << round(
        math.log2(choose_bucket_count(spark, count_text_bytes(texts) / BYTES_PER_WORD))
    )
    levels: list[Level] = []
    for n in range(order, 0, -1):
        width = len(COLUMNS) if levels else COUNT + 1
        table = ShardedHashTable(
            f"{folder}/{n}-grams-{uuid.uuid4().hex[:12]}", num_shards, width
        )
        _write_ngram_counts(texts, table, n, order, levels[0].table if levels else None)
        levels.insert(0, _summarize_level(spark, table))
    return levels


def score_texts(docs: DataFrame, model: list[Level]) -> DataFrame:
    """Add each text's ``score`` (log10 probability) and per-token ``perplexity``.

    ``n_tokens`` includes the end token, ``n_known`` counts the tokens seen in training, and
    ``base_score`` is the score under a unigram model with add-0.5 smoothing. Out-of-vocabulary words
    share one token. All rows are kept, including duplicates and null ids. Existing output columns
    are overwritten. Null texts are treated as empty. A model fit on no rows scores every text 0.
    """
    table_getters = [level.table.mapped(docs.sparkSession) for level in model]
    unigrams = model[0]
    n1, n2 = unigrams.with_count[:2]
    root_backoff_mass = unigrams.discounts[1:] @ [n1, n2, unigrams.types - n1 - n2]

    def score_batch(batch: pa.RecordBatch) -> dict:
        offsets, target_idx, tokens = _tokenize_and_pad(batch["text"], len(model))
        probability = 1 / (unigrams.types + 1)
        total = unigrams.total
        backoff_mass = root_backoff_mass
        for level, get_table, ngrams in zip(
            model, table_getters, _iter_ngram_hashes(tokens)
        ):
            hashes, inverse = distinct(ngrams)
            stats = get_table().lookup(hashes)
            ngram_idx = inverse[target_idx]
            context_idx = inverse[target_idx - 1]
            discounted = (
                stats[:, COUNT] - level.discounts[np.minimum(stats[:, COUNT], 3)]
            )
            interpolated = (
                discounted[ngram_idx] + backoff_mass * probability
            ) / np.maximum(total, 1)
            probability = np.where(total > 0, interpolated, probability)
            if level is unigrams:
                unigram_counts = stats[ngram_idx, OCCURRENCES]
            if level is not model[-1]:
                next_level = model[model.index(level) + 1]
                total = stats[context_idx, TOTAL]
                backoff_mass = (stats[:, ONE:] @ next_level.discounts[1:])[context_idx]
        base_probability = (unigram_counts + 0.5) / (
            unigrams.occurrences + 0.5 * (unigrams.types + 1)
        )
        scores = row_sums(offsets, np.log10(probability))
        return {
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(offsets, np.minimum(unigram_counts, 1)),
            "base_score": row_sums(offsets, np.log10(base_probability)),
            "score": scores,
            "perplexity": 10 ** (-scores / np.diff(offsets)),
        }

    return with_columns(docs, score_batch, SCORES_SCHEMA, size=BLOCK_BYTES)


def _tokenize_and_pad(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's target positions as a ragged array, and the START/END-padded tokens."""
    offsets, word_hashes = words(texts)
    word_counts = np.diff(offsets)
    rows = np.arange(len(offsets))
    starts = offsets[:-1] + order * rows[1:] - 1
    tokens = np.full(len(word_hashes) + order * len(word_counts), START)
    tokens[concat_ranges(starts, word_counts)], tokens[starts + word_counts] = (
        word_hashes,
        END,
    )
    return offsets + rows, concat_ranges(starts, word_counts + 1), tokens


def _iter_ngram_hashes(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each position, for n = 1, 2, and so on."""
    ngrams = tokens
    while True:
        yield ngrams
        ngrams = extend(np.roll(ngrams, 1), tokens)


def _write_ngram_counts(
    texts: DataFrame,
    table: ShardedHashTable,
    n: int,
    order: int,
    higher_table: ShardedHashTable | None,
):
    get_higher_table = higher_table and higher_table.mapped(texts.sparkSession)

    def count_batch(batch: pa.RecordBatch) -> dict:
        _, target_idx, tokens = _tokenize_and_pad(batch["text"], order)
        ngrams = islice(_iter_ngram_hashes(tokens), n - 1, None)
        if get_higher_table:
            hashes, counts = _compute_partial_counts(
                next(ngrams), next(ngrams), target_idx, get_higher_table()
            )
        else:
            hashes, counts = np.unique(next(ngrams)[target_idx], return_counts=True)
        return scatter(
            hash_to_bucket(hashes, table.shards),
            hash=hashes,
            counts=counts.astype("f4"),
        )

    def merge_counts(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, inverse = distinct(gather(bucket, "hash", np.uint64))
        # At the highest order, a single column supplies both OCCURRENCES and COUNT.
        partial_counts = gather(
            bucket, "counts", (np.float32, (table.width if higher_table else 1,))
        )
        counts = np.empty((len(hashes), table.width), dtype=np.int64)
        for column, weights in enumerate(
            np.broadcast_to(partial_counts, (len(inverse), table.width)).T
        ):
            counts[:, column] = np.rint(np.bincount(inverse, weights))
        return hashes, counts

    batch_counts = map_blocks(
        texts, count_batch, "bucket int, hash binary, counts binary", BLOCK_BYTES
    )
    table.write(batch_counts, merge_counts)


def _compute_partial_counts(
    ngrams: np.ndarray,
    higher_ngrams: np.ndarray,
    target_idx: np.ndarray,
    higher_table: MappedArrays,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's distinct n-gram hashes and its contribution to their stored statistics."""
    hashes, inverse = distinct(higher_ngrams[target_idx])
    stats = higher_table.lookup(hashes)
    batch_occurrences = np.bincount(inverse)
    count = stats[:, COUNT].copy()
    weights = batch_occurrences / stats[:, OCCURRENCES]
    positions = np.empty(len(hashes), dtype=np.int64)
    positions[inverse] = target_idx
    hashes, inverse = distinct(ngrams)
    suffix_idx = inverse[positions]
    context_idx = inverse[positions - 1]
    partial_counts = np.empty((len(hashes), len(COLUMNS)), dtype=np.float32)
    partial_counts[:, OCCURRENCES] = np.bincount(
        suffix_idx, batch_occurrences, len(hashes)
    )
    partial_counts[:, COUNT] = np.bincount(suffix_idx, weights, len(hashes))
    for column, value in (
        (TOTAL, count),
        (ONE, count == 1),
        (TWO, count == 2),
        (MORE, count > 2),
    ):
        partial_counts[:, column] = np.bincount(
            context_idx, weights * value, len(hashes)
        )
    has_counts = partial_counts[:, OCCURRENCES] + partial_counts[:, TOTAL] > 0
    return hashes[has_counts], partial_counts[has_counts]


def _summarize_level(spark: SparkSession, table: ShardedHashTable) -> Level:
    get_table = table.mapped(spark)

    def summarize_shards(batch: pa.RecordBatch) -> dict:
        stats, num_ngrams = map(
            np.concatenate, zip(*map(get_table().tally, batch["id"].to_pylist()))
        )
        return {
            "occurrences": stats[:, OCCURRENCES],
            "count": stats[:, COUNT],
            "grams": num_ngrams,
        }

    histogram = map_blocks(
        spark.range(table.shards),
        summarize_shards,
        "occurrences long, count long, grams long",
    )
    terms = "occurrences", "count", "count > 0", *(f"count = {k}" for k in (1, 2, 3, 4))
    sums = histogram.selectExpr(
        *(f"sum(grams * bigint({term}))" for term in terms)
    ).first()
    return Level(table, *sums[:3], with_count=sums[3:])
