import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from gutlake.llm import jaccard
from gutlake.llm.corpus import table
from gutlake.llm.divide_skip import InvertedIndex, divide_skip
from gutlake.llm.queries import jaccard_components
from tests.helpers import dataset_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    make_dirty_documents,
    words_of,
)


def brute_force(texts, shingle_size=5, threshold=Fraction(3, 4)):
    """Compare all pairs and return the connected-component rows and each edge's overlap."""
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges, component = {}, list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(set_a & set_b)) and overlap >= threshold * (
            len(set_a) + len(set_b) - overlap
        ):
            edges[a, b] = overlap
            low, high = sorted((component[a], component[b]))
            component = [low if label == high else label for label in component]
    return [(n, len(shingle_sets[n]), component[n]) for n in range(len(texts))], edges


def make_overlapping_texts():
    """Generate duplicates, a large cluster near the threshold, a chain and a shared passage."""
    rng = random.Random(0)
    base = generate_text(1, 150)
    passage = generate_text(2, 80)
    chain = generate_text(3, 600).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "a b c",
        base,
        base.upper(),
        base,
    ]
    texts += [replace_random_words(base, n, rng.randint(1, 6)) for n in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 500, 13)]
    texts += [passage + generate_text(100 + n, rng.randint(5, 40)) for n in range(80)]
    texts += [
        replace_random_words(generate_text(n // 2 + 500, 60), n, n % 3)
        for n in range(100)
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_cells(monkeypatch):
    for name, size in ("POSTINGS_PER_CELL", 300), ("POSTINGS_PER_TILE", 200):
        monkeypatch.setattr(jaccard, name, size)
    monkeypatch.setattr(jaccard, "VISITING_POSTINGS", 4000)


@pytest.mark.parametrize("seed", range(10))
def test_divide_skip_finds_all_sets_meeting_min_overlap(seed):
    rng = random.Random(seed)
    sets = [
        {int(40 ** rng.random()) for _ in range(rng.randint(1, 30))} for _ in range(80)
    ]
    offsets = np.cumsum([0, *map(len, sets)])
    index = InvertedIndex(
        offsets, np.array([token for token_set in sets for token in token_set])
    )
    for query in sets:
        min_overlap, start = rng.randint(1, len(query)), rng.randrange(10)
        matches = divide_skip(
            *index.divide(np.array(list(query)), min_overlap), min_overlap, start
        )
        overlaps = [(n, len(query & token_set)) for n, token_set in enumerate(sets)][
            start:
        ]
        assert list(matches) == [pair for pair in overlaps if pair[1] >= min_overlap]


def test_groups_match_brute_force_across_many_cells(spark, small_cells):
    texts = make_overlapping_texts()
    rows = jaccard.find_near_duplicate_groups(make_documents(spark, texts)).collect()
    assert sorted(rows) == brute_force(texts)[0]
    assert max(Counter(row.component_id for row in rows).values()) > 50


def test_pairs_match_brute_force_with_custom_settings(spark, small_cells):
    texts = make_overlapping_texts()
    settings = (3, Fraction(4, 5))
    members, pairs = jaccard.find_similar_pairs(make_documents(spark, texts), *settings)
    class_ids = {row.class_id for row in members.collect()}
    edges = brute_force(texts, *settings)[1]
    expected = [
        (*pair, overlap) for pair, overlap in edges.items() if class_ids >= {*pair}
    ]
    assert sorted(pairs.collect()) == expected


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(16)]
    long_text = generate_text(9, 200_000)
    texts = [" ".join(words), " ".join(words[:13]), " ".join(words[4:])]
    texts += [
        long_text,
        long_text + " end",
        long_text[: len(long_text) // 2] + generate_text(10, 100_000),
    ]
    rows = sorted(
        jaccard.find_near_duplicate_groups(make_documents(spark, texts)).collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 3, 5]


def test_corpus_groups_match_brute_force(spark):
    folder = dataset_path("sf0.001")
    texts = [
        row.text
        for row in table(spark, folder, "documents").orderBy("doc_id").collect()
    ]
    assert sorted(jaccard_components(spark, folder).collect()) == brute_force(texts)[0]


def test_handles_dirty_and_empty_input(spark):
    rows = jaccard.find_near_duplicate_groups(make_dirty_documents(spark)).collect()
    assert sorted(rows) == [(-3, 0, -3), (1, 1, 1), (2, 1, 2)]
    assert jaccard.find_near_duplicate_groups(make_documents(spark, [])).collect() == []
