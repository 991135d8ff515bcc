"""T-occurrence search within one cell of the Jaccard join, using DivideSkip (Li, Lu and Lu 2008).

The posting lists of a query's shingles are split by length. The short lists are merged with a
heap, skipping documents that can't reach the overlap threshold, and the resulting candidates are
looked up in the long lists by binary search. Duplicated text produces identical posting lists for
many shingles, so each distinct list is processed once and weighted by its multiplicity.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

from gutlake.llm.arrays import to_binary_array, is_run_start
from gutlake.operators.arrow import flatten, offsets_to_row_indices

# The paper's coefficient for the cost of a binary search relative to merging.
MU = 0.0085

WeightedLists = list[tuple[list[int], int]]


class InvertedIndex:
    """Maps each shingle to its posting list: the sorted indices of the sets that contain it."""

    def __init__(self, offsets: np.ndarray, shingles: np.ndarray):
        order = np.argsort(shingles, kind="stable")
        starts = np.flatnonzero(is_run_start(shingles[order]))
        postings = offsets_to_row_indices(offsets)[order].astype(np.int32)
        posting_lists = to_binary_array(
            4 * np.append(starts, len(order)), postings.view(np.uint8)
        )
        encoded = posting_lists.dictionary_encode()
        self._shingles = shingles[order[starts]]
        self._list_of = encoded.indices.to_numpy()
        self._lists = [
            memoryview(packed.as_py()).cast("i").tolist()
            for packed in encoded.dictionary
        ]

    def divide(
        self, query: np.ndarray, min_overlap: int
    ) -> tuple[WeightedLists, WeightedLists]:
        """Split a query's posting lists into short and long lists.

        The total weight of the long lists is less than ``min_overlap``.
        """
        indices = np.minimum(
            np.searchsorted(self._shingles, query), len(self._shingles) - 1
        )
        indices = indices[self._shingles[indices] == query]
        if len(indices) < min_overlap:
            return [], []
        list_ids, weights = np.unique(self._list_of[indices], return_counts=True)
        short_lists = [
            (self._lists[i], weight)
            for i, weight in zip(list_ids.tolist(), weights.tolist())
        ]
        short_lists.sort(key=lambda entry: len(entry[0]))
        long_lists = []
        weight_budget = min(
            min_overlap / (MU * math.log2(len(short_lists[-1][0])) + 1), min_overlap - 1
        )
        while short_lists[-1][1] <= weight_budget:
            weight_budget -= short_lists[-1][1]
            long_lists.append(short_lists.pop())
        return short_lists, long_lists


def divide_skip(
    short_lists: WeightedLists,
    long_lists: WeightedLists,
    min_overlap: int,
    start: int = 0,
) -> Iterator[tuple[int, int]]:
    """Yield ``(set index, overlap)`` for each set from ``start`` on that meets ``min_overlap``."""
    for set_idx, overlap in _merge_skip(
        short_lists, min_overlap - sum(weight for _, weight in long_lists), start
    ):
        for postings, weight in long_lists:
            position = bisect_left(postings, set_idx)
            if position < len(postings) and postings[position] == set_idx:
                overlap += weight
        if overlap >= min_overlap:
            yield set_idx, overlap


def _merge_skip(
    posting_lists: WeightedLists, min_overlap: int, start: int
) -> Iterator[tuple[int, int]]:
    heap = [
        (postings[bisect_left(postings, start)], list_idx)
        for list_idx, (postings, _) in enumerate(posting_lists)
        if postings[-1] >= start
    ]
    heapify(heap)
    while heap:
        set_idx, overlap, popped = heap[0][0], 0, []
        while heap and heap[0][0] == set_idx:
            popped.append(heappop(heap)[1])
            overlap += posting_lists[popped[-1]][1]
        if overlap >= min_overlap:
            yield set_idx, overlap
            target = set_idx + 1
        else:
            # Any set before the new top of the heap can only appear in the lists popped so far.
            while heap and overlap + posting_lists[heap[0][1]][1] < min_overlap:
                popped.append(heappop(heap)[1])
                overlap += posting_lists[popped[-1]][1]
            if not heap:
                return
            target = heap[0][0]
        for list_idx in popped:
            postings = posting_lists[list_idx][0]
            if postings[-1] >= target:
                heappush(heap, (postings[bisect_left(postings, target)], list_idx))


def find_cell_links(
    cell: pa.Table, threshold: Fraction, spanning_only: bool
) -> pa.Table:
    """Return links between a cell's query rows (``asks``) and similar indexed rows (``resident``).

    If ``spanning_only`` is set, each search skips sets already in the query's connected component.
    """
    cell = cell.sort_by([("resident", "descending"), ("doc_id", "ascending")])
    doc_ids = cell["doc_id"].to_pylist()
    sizes = cell["size"].to_pylist()
    num_indexed = int(cell["resident"].to_numpy().sum())
    offsets, shingles = flatten(cell["shingles"])
    shingles = shingles.to_numpy()
    index = InvertedIndex(offsets[: num_indexed + 1], shingles[: offsets[num_indexed]])
    numerator, denominator = threshold.as_integer_ratio()
    components, links = np.arange(num_indexed), []
    for row in np.flatnonzero(cell["asks"].to_numpy()).tolist():
        min_overlap = -(-sizes[row] * numerator // denominator)
        posting_lists = index.divide(
            shingles[offsets[row] : offsets[row + 1]], min_overlap
        )
        component, start = (components[row], row + 1) if row < num_indexed else (row, 0)
        candidates = divide_skip(*posting_lists, min_overlap, start)
        while candidate := next(candidates, None):
            other_row, overlap = candidate
            if spanning_only and components[other_row] == component:
                candidates = divide_skip(
                    *posting_lists,
                    min_overlap,
                    _next_unconnected_set(posting_lists[0], components, other_row),
                )
            elif overlap * denominator >= numerator * (
                sizes[row] + sizes[other_row] - overlap
            ):
                links.append((*sorted((doc_ids[row], doc_ids[other_row])), overlap))
                components[components == components[other_row]] = component
    columns = np.array(links, dtype=np.int64).reshape(-1, 3).T
    return pa.table(dict(zip(("doc_id", "other_id", "overlap"), columns)))


def _next_unconnected_set(
    short_lists: WeightedLists, components: np.ndarray, set_idx: int
) -> int:
    """Return the first set after ``set_idx`` in the short lists that is in another component."""
    candidates = np.fromiter(
        set().union(*(postings for postings, _ in short_lists)), np.int64
    )
    unconnected = candidates[
        (candidates > set_idx) & (components[candidates] != components[set_idx])
    ]
    return int(unconnected.min(initial=len(components)))
