"""Suffix sorting with logarithmic-time comparisons.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. The merge
sort vectorizes the comparisons at each level. Hashes can collide, so adjacent suffixes in the result
are verified byte by byte, and the sort is retried with another base if verification fails.
"""

from collections.abc import Iterable

import numpy as np

from gutlake.llm.arrays import mix64, concat_ranges

HASH_BASES = mix64(np.arange(8)) | np.uint64(1)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_starts: np.ndarray,
    bases: Iterable[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and LCP arrays for the given suffixes, each truncated to its length.

    ``group_starts`` marks the first suffix of each group, and groups are sorted independently. Each
    LCP value is relative to the previous suffix, or -1 at the start of a group.
    """
    non_first = np.flatnonzero(~group_starts)
    for base in bases:
        comparator = _SuffixComparator(data, starts, lengths, base)
        order = _merge_sort(comparator, group_starts)
        lcp = np.full(len(order), -1)
        lcp[non_first] = comparator.extension(order[non_first - 1], order[non_first])
        if comparator.verified(order[non_first - 1], order[non_first], lcp[non_first]):
            return order, lcp
    raise RuntimeError("the suffix hashes collided under every base")


class _SuffixComparator:
    """Vectorized comparison of suffix pairs, identified by index. Hashes are modulo 2^64."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self.data = np.append(data, np.uint8(0))
        self.starts = starts
        self.lengths = lengths
        powers = np.full(len(self.data), base, dtype=np.uint64)
        np.cumprod(powers, out=powers)
        self.scales = powers[starts]
        powers *= self.data
        self.prefixes = np.zeros(len(self.data), dtype=np.uint64)
        np.cumsum(powers[:-1], out=self.prefixes[1:])

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix of each pair."""
        limits = np.minimum(self.lengths[left], self.lengths[right])
        mismatched = np.flatnonzero(~self._comparer(left, right)(limits))
        prefixes_match = self._comparer(left[mismatched], right[mismatched])
        limit = limits[mismatched]
        lcp = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), limit)
            lcp = np.where(prefixes_match(candidate_lcp), candidate_lcp, lcp)
        limits[mismatched] = lcp
        return limits

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.extension(left, right)
        return self._byte(left, lcp) <= self._byte(right, lcp)

    def verified(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has the given LCP length."""
        left_prefix, right_prefix = (
            self.data[concat_ranges(self.starts[side], lcp)] for side in (left, right)
        )
        left_byte = self._byte(left, lcp)
        right_byte = self._byte(right, lcp)
        return np.array_equal(left_prefix, right_prefix) and bool(
            ((left_byte < 0) | (left_byte < right_byte)).all()
        )

    def _byte(self, suffixes: np.ndarray, offset: np.ndarray) -> np.ndarray:
        values = self.data[self.starts[suffixes] + offset]
        return np.where(offset < self.lengths[suffixes], values, np.int16(-1))

    def _comparer(self, left: np.ndarray, right: np.ndarray):
        """Return a predicate for whether the first ``n`` bytes of each pair have the same hash."""
        prefixes = self.prefixes
        start_a = self.starts[left]
        start_b = self.starts[right]
        prefix_a = prefixes[start_a]
        prefix_b = prefixes[start_b]
        scale_a = self.scales[left]
        scale_b = self.scales[right]
        return lambda n: (
            (prefixes[start_a + n] - prefix_a) * scale_b
            == (prefixes[start_b + n] - prefix_b) * scale_a
        )


def _merge_sort(comparator: _SuffixComparator, group_starts: np.ndarray) -> np.ndarray:
    """Merge sort bottom-up, binary searching for each right-run suffix's rank in the left run."""
    sizes = np.diff(np.flatnonzero(group_starts), append=len(group_starts))
    order = np.arange(len(group_starts))
    index_in_group = concat_ranges(0, sizes)
    width = 1
    while width < sizes.max(initial=0):
        right = np.flatnonzero(index_in_group & width)
        index_in_run = index_in_group[right] % width
        right_suffixes = order[right]
        low = right - index_in_run - width
        high = right - index_in_run
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_after = comparator.in_order(order[middle], right_suffixes[active])
            low[active[is_after]], high[active[~is_after]] = (
                middle[is_after] + 1,
                middle[~is_after],
            )
        merged = np.full(len(order), -1)
        # Ranks are non-decreasing unless hashes collided. The running maximum keeps the result a
        # valid permutation even then.
        merged[np.maximum.accumulate(low) + index_in_run] = right_suffixes
        merged[merged < 0] = np.delete(order, right)
        order, width = merged, 2 * width
    return order
