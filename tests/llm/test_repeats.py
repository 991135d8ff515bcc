import hashlib
import os
import random
import re
from unittest.mock import Mock

import numpy as np
import pytest

from gutlake.llm import repeats
from gutlake.llm.corpus import table
from gutlake.llm.queries import repeated_passages
from gutlake.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.helpers import dataset_path
from tests.llm.corpora import (
    EXPECTED_TEXT_BY_ID,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_random_words,
    generate_text,
    make_dirty_documents,
)


def brute_force(texts, length=100):
    """Yield the removed spans and remaining bytes of each text after naive deduplication."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                duplicate_mask[i : i + length] = b"x" * length
            seen.add(data[i : i + length])
        kept = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)], kept


def make_overlapping_texts():
    rng = random.Random(0)
    base = generate_text(1, 300)
    passage = generate_text(2, 40)
    boundary_text = "".join(rng.choices("abcdefgh", k=101))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base,
        base + base,
        boundary_text[:99],
        boundary_text[:99],
        boundary_text[:100],
    ]
    texts += [
        boundary_text[:100],
        boundary_text,
        boundary_text[:50],
        boundary_text[50:],
        "é" * 80,
        "è" + "é" * 70 + "ê",
    ]
    texts += [replace_random_words(base, n, rng.randint(1, 20)) for n in range(30)]
    texts += [
        generate_text(n + 10, n) + passage[: rng.randint(60, 200)] + generate_text(n, 9)
        for n in range(60)
    ]
    texts += ["".join(rng.choices(["ab" * 20, "a" * 37, "b"], k=40)) for _ in range(20)]
    return [
        *texts,
        generate_text(5, 30_000) + passage,
        generate_text(5, 30_000)[::-1],
        generate_text(5, 15_000),
    ]


@pytest.mark.parametrize(
    "bases", [HASH_BASES, [1, *HASH_BASES]], ids=["good base", "colliding base first"]
)
def test_suffixes_are_sorted_within_groups(bases):
    text = bytes(random.Random(0).choices(b"aab", k=500))
    starts = np.arange(500)
    lengths = np.minimum(starts % 50, 500 - starts)
    groups = np.isin(starts, [0, 1, 3, 130])
    order, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, lengths, groups, bases
    )
    suffixes = [
        (group, text[i : i + n])
        for group, i, n in zip(np.cumsum(groups), starts, lengths)
    ]
    expected = sorted(suffixes)
    assert [suffixes[i] for i in order] == expected
    assert list(lcp[1:]) == [
        len(os.path.commonprefix([a[1], b[1]])) if a[0] == b[0] else -1
        for a, b in zip(expected, expected[1:])
    ]


def test_sort_suffixes_raises_when_all_hash_bases_collide():
    data = np.frombuffer(b"abba", np.uint8)
    groups = np.array([True, False])
    with pytest.raises(RuntimeError, match="collided"):
        sort_suffixes(data, np.array([0, 2]), np.array([2, 2]), groups, bases=[1])


@pytest.mark.parametrize(
    "length, runs_per_anchor", [(100, None), (100, 3), (32, None), (41, 5)]
)
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, length, runs_per_anchor
):
    if runs_per_anchor:
        monkeypatch.setattr(repeats, "RUNS_PER_ANCHOR", runs_per_anchor)
    texts = make_overlapping_texts()
    rows = [(7 * n - 300, text) for n, text in enumerate(texts)]
    random.Random(1).shuffle(rows)
    actual = sorted(
        repeats.remove_repeats(make_documents(spark, rows), length).collect()
    )
    assert [(row.removed, row.kept) for row in actual] == list(
        brute_force(texts, length)
    )


def test_skewed_anchor_is_split(spark, monkeypatch):
    split_spy = Mock(wraps=repeats._single_windows)
    monkeypatch.setattr(repeats, "_single_windows", split_spy)
    passage = generate_text(0, 60)
    texts = [f"{n:0>9} {passage} {n}" for n in range(3 * repeats.MIN_RUNS_TO_SPLIT)]
    actual = sorted(repeats.remove_repeats(make_documents(spark, texts)).collect())
    assert split_spy.called
    assert [(row.removed, row.kept) for row in actual] == list(brute_force(texts))


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    docs = make_documents(
        spark, ["ũ" + generate_text(1, 40) + "é", "é" + generate_text(1, 40) + "è"]
    )
    assert (
        collect_by_id(repeats.remove_repeats(docs))[1].kept
        == "é".encode()[:1] + "è".encode()[1:]
    )
    assert (
        collect_by_id(repeats.remove_repeats(docs, whole_characters=True))[
            1
        ].kept.decode()
        == "éè"
    )


def test_repeated_passages_digests_match_brute_force(spark):
    folder = dataset_path("sf0.001")
    texts = [
        row.text
        for row in table(spark, folder, "documents").orderBy("doc_id").collect()
    ]
    sizes = [len(text.encode()) for text in texts]
    assert sorted(repeated_passages(spark, folder).collect()) == [
        (
            n,
            sizes[n],
            sizes[n] - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for n, (spans, kept) in enumerate(brute_force(texts))
    ]


def test_handles_dirty_rows_and_empty_input(spark):
    rows = collect_by_id(repeats.remove_repeats(make_dirty_documents(spark)))
    assert {
        doc_id: (row.removed, row.kept.decode(), row.key)
        for doc_id, row in rows.items()
    } == {
        doc_id: ([], text or "", "extra")
        for doc_id, text in EXPECTED_TEXT_BY_ID.items()
    }
    assert repeats.remove_repeats(make_documents(spark, [])).collect() == []
