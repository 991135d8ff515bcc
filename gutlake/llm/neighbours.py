"""Maximum inner product search using query-aware LSH with collision counting (Huang et al. 2015).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller
distance. Each hash function is a random projection, stored as a sorted array. A query centres a
window on its own projection in each array, and vectors that fall in enough windows are scored
exactly. Virtual rehashing widens the windows until they cover the k-th nearest distance.

All vectors are indexed in shards of bounded size, and each block of queries searches every shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from gutlake.llm.arrays import concat_ranges
from gutlake.llm.corpus import deduplicate_by_id
from gutlake.llm.exchange import apply_per_bucket
from gutlake.operators.arrow import flatten, offsets_to_row_indices
from gutlake.storage import materialize

NUM_PROJECTIONS = 128
NUM_PAGES = 128
# Window half-width in units of the search radius, and the collision probability at that radius.
HALF_WIDTH = 1.0
COLLISION_RATE = math.erf(HALF_WIDTH / math.sqrt(2))
# The collision threshold is two standard deviations below the mean at the search radius.
MEAN_COLLISIONS = NUM_PROJECTIONS * COLLISION_RATE
COLLISION_THRESHOLD = math.floor(
    MEAN_COLLISIONS - 2 * math.sqrt(MEAN_COLLISIONS * (1 - COLLISION_RATE))
)
INITIAL_RADIUS = 0.25
RADIUS_GROWTH_FACTOR = 2.0

VECTORS_PER_SHARD = 1 << 14
QUERIES_PER_BLOCK = 1 << 10
RESULT_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    vectors_per_shard: int = VECTORS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product in double precision, ties go to the smaller id, and self-matches are excluded by
    id. Rows are dropped if the id is null, or if the vector is null, zero, or has a null or
    non-finite component. Duplicate ids keep the lexicographically largest vector. Shorter vectors
    are zero-padded.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    num_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    num_shards = max(1, math.ceil(candidates.count() / vectors_per_shard))

    def replicate_to_tiles(
        df: DataFrame,
        num_splits: int,
        num_replicas: int,
        bucket_expr: str,
        is_query: bool,
    ) -> DataFrame:
        replicated = df.selectExpr(
            "*",
            f"pmod(hash(vec_id), {num_splits}) AS own",
            f"explode(sequence(0, {num_replicas - 1})) AS other",
        )
        return replicated.selectExpr(
            f"{bucket_expr} AS bucket", f"{is_query} AS asks", "vec_id", "embedding"
        )

    tiles = replicate_to_tiles(
        candidates, num_shards, num_blocks, f"other * {num_shards} + own", False
    ).unionByName(
        replicate_to_tiles(
            queries, num_blocks, num_shards, f"own * {num_shards} + other", True
        )
    )
    matches = apply_per_bucket(
        tiles,
        num_shards * num_blocks,
        lambda tile: _search_tile(tile, k),
        RESULT_SCHEMA,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    df = materialize(df.select("vec_id", "embedding").filter(is_valid))
    return deduplicate_by_id(df, "vec_id", col("embedding"))


def _search_tile(tile: pa.Table, k: int) -> dict:
    tile = tile.sort_by("vec_id")
    offsets, values = flatten(tile["embedding"])
    vectors = np.zeros((len(tile), np.diff(offsets).max()))
    vectors[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
        values.to_numpy()
    )
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    results = [(ids[:0], ids[:0], np.zeros(0))]
    if not is_query.all():
        index = CollisionIndex(ids[~is_query], vectors[~is_query])
        for query_id, query in zip(ids[is_query], vectors[is_query]):
            neighbour_ids, scores = index.search(query, query_id, k)
            results.append(
                (np.full(len(neighbour_ids), query_id), neighbour_ids, scores)
            )
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


class CollisionIndex:
    """An LSH index over the sorted random projections of one shard.

    Each sorted array is read in whole pages. Every page stores a bitmap of the vectors in earlier
    pages, so the vectors in a window are the difference of two bitmaps.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        norms = np.linalg.norm(vectors, axis=1)
        self._longest = norms.max()
        extra_coord = np.sqrt(1 - np.square(norms / self._longest))
        self._lines = np.random.default_rng(0).standard_normal(
            (NUM_PROJECTIONS, vectors.shape[1] + 1)
        )
        projected = (
            self._lines @ np.column_stack([vectors / self._longest, extra_coord]).T
        )
        order = np.argsort(projected, axis=1)
        page_bounds = np.unique(np.linspace(0, len(ids), NUM_PAGES + 1).astype(int))
        self._firsts = np.take_along_axis(projected, order[:, page_bounds[:-1]], axis=1)
        self._lasts = np.take_along_axis(
            projected, order[:, page_bounds[1:] - 1], axis=1
        )
        page_ids = np.arange(len(page_bounds), dtype=np.uint8)
        vector_pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            vector_pages, order, np.repeat(page_ids[:-1], np.diff(page_bounds)), axis=1
        )
        self._before = np.stack(
            [np.packbits(pages < page_ids[:, None], axis=1) for pages in vector_pages]
        )

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors above the collision threshold."""
        query_norm = np.linalg.norm(query)
        centres = self._lines[:, :-1] @ (query / query_norm)
        unverified = self._ids != query_id
        num_results = min(k, np.count_nonzero(unverified))
        ids = self._ids[:0]
        scores = np.zeros(0)
        radius = INITIAL_RADIUS
        while num_results:
            candidate_idx = np.flatnonzero(
                (self._collisions(centres, radius) > COLLISION_THRESHOLD) & unverified
            )
            unverified[candidate_idx] = False
            exact_scores = np.einsum(
                "ij,j->i", self._vectors.take(candidate_idx, axis=0), query
            )
            ids, scores = _top_k(
                np.append(ids, self._ids[candidate_idx]),
                np.append(scores, exact_scores),
                k,
            )
            kth_distance = math.inf
            if len(ids) == num_results:
                kth_distance = math.sqrt(
                    max(0, 2 - 2 * scores[-1] / (query_norm * self._longest))
                )
            if kth_distance <= radius:
                break
            radius = min(kth_distance, RADIUS_GROWTH_FACTOR * radius)
        return ids, scores

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count how many of the windows around ``centres`` contain each vector."""
        projection_idx = np.arange(NUM_PROJECTIONS)
        half_width = HALF_WIDTH * radius
        low = np.count_nonzero(self._lasts < centres[:, None] - half_width, axis=1)
        high = -1 - np.count_nonzero(
            self._firsts > centres[:, None] + half_width, axis=1
        )
        window_bitmaps = (
            self._before[projection_idx, high] ^ self._before[projection_idx, low]
        )
        return np.unpackbits(window_bitmaps, axis=1).sum(axis=0, dtype=np.uint8)[
            : len(self._ids)
        ]


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
