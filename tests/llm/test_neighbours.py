import numpy as np
import pytest

from gutlake.llm.corpus import table
from gutlake.llm.neighbours import nearest_neighbours
from gutlake.llm.queries import embedding_neighbours
from tests.helpers import dataset_path


def make_embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def recall(rows, vectors, query_ids, k):
    """Validate every score and rank, then return recall@k against the exact neighbours."""
    hits = 0
    for query_id in query_ids:
        neighbours = sorted(row for row in rows if row.query_id == query_id)
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[row.vec_id for row in neighbours]]
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        hits += len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:k]))
    return hits / (k * len(query_ids))


def test_recall_on_corpus(spark):
    folder = dataset_path("sf0.1")
    rows = table(spark, folder, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    neighbours = embedding_neighbours(spark, folder).collect()
    assert recall(neighbours, vectors, range(0, len(rows), 20), 20) > 0.95


def test_recall_with_varying_norms_across_many_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 24)) * rng.lognormal(0, 1, (1500, 1))
    embeddings = make_embeddings(spark, list(enumerate(vectors.tolist())))
    neighbours = nearest_neighbours(
        embeddings.filter("vec_id < 60"), embeddings, 10, 400, 25
    ).collect()
    assert recall(neighbours, vectors, range(60), 10) > 0.95


def test_ties_are_broken_by_smallest_id(spark):
    embeddings = make_embeddings(
        spark, [(n, [0.1, 0.7, 0.3]) for n in range(200, 0, -1)]
    )
    neighbours = nearest_neighbours(
        embeddings.filter("vec_id = 2"), embeddings, 3, vectors_per_shard=50
    )
    assert [row.vec_id for row in sorted(neighbours.collect())] == [1, 3, 4]


def test_handles_dirty_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-3.0]),
        (1, [-3.0]),
        (2, [0.0, 1.0]),
        (2, [1.0, 1.0, 5.0]),
    ]
    embeddings = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    embeddings = embeddings.selectExpr("*", "1 AS score", "2 AS rank", "3 AS bucket")
    neighbours = nearest_neighbours(
        embeddings.filter("vec_id NOT IN (1, 2)"), embeddings, 5
    )
    assert sorted(neighbours.collect()) == [(0, 1, 2, 3.0), (0, 2, 1, -3.0)]
    empty_df = make_embeddings(spark, [])
    for queries, candidates in (
        (embeddings, empty_df),
        (empty_df, embeddings),
        (empty_df, empty_df),
    ):
        assert nearest_neighbours(queries, candidates, 5).collect() == []
