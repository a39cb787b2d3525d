"""Suffix merge sort that compares by prefix hash and then verifies the result.

Two suffixes are compared by finding their longest common extension with a binary search over
polynomial hashes, then comparing the bytes that follow it. This takes logarithmic time even for
long common prefixes. All merges at the same level are vectorised and run together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tillhouse.llm.text_arrays import (
    GOLDEN_RATIO_64,
    offsets_to_segment_ids,
    pack_uint64_prefixes,
    find_run_offsets,
)

# Takes two arrays of suffix indices and returns -1, 0 or 1 for each pair.
_Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """Suffixes of ``data`` beginning at ``starts``, truncated to ``lengths`` (each at least eight bytes)."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = GOLDEN_RATIO_64,
    ) -> None:
        self._starts = starts
        self._lengths = lengths
        self._eights = pack_uint64_prefixes(data).astype(np.uint64)
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._prefix_hashes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers, out=self._prefix_hashes[1:])

    def distinct(self, groups: np.ndarray) -> np.ndarray:
        """Return the concatenated per-group suffix arrays, keeping only the lowest index among equal suffixes.

        A hash collision appears as a dropped suffix that differs from its match, or as adjacent suffixes
        out of order. Both are checked bytewise, and the sort is rerun without hashes if either is found.
        """
        prefixes = self._eights[self._starts]
        by_prefix = np.lexsort((prefixes, groups))
        buckets = np.zeros(len(by_prefix), np.int64)
        buckets[by_prefix[1:]] = np.cumsum(
            (np.diff(groups[by_prefix]) != 0) | (np.diff(prefixes[by_prefix]) != 0)
        )

        order, duplicate_of = _merge_sort(by_prefix, buckets, self._compare_by_hash)
        duplicates = np.flatnonzero(duplicate_of >= 0)
        pairs = np.flatnonzero(np.diff(buckets[order]) == 0)
        duplicates_match = not self._compare_by_bytes(
            duplicates, duplicate_of[duplicates]
        ).any()
        if (
            duplicates_match
            and (self._compare_by_bytes(order[pairs], order[pairs + 1]) < 0).all()
        ):
            return order
        return _merge_sort(by_prefix, buckets, self._compare_by_bytes)[0]

    def _compare_by_hash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b = self._starts[left], self._starts[right]
        limit = np.minimum(self._lengths[left], self._lengths[right]) & ~7
        hashes = self._prefix_hashes
        hash_a = hashes[a]
        hash_b = hashes[b]
        power_a = self._powers[a]
        power_b = self._powers[b]
        common_length = np.zeros(len(a), np.int64)
        for bit in reversed(range(3, int(limit.max(initial=0)).bit_length())):
            probe_length = np.minimum(common_length + (1 << bit), limit)
            is_match = (hashes[a + probe_length] - hash_a) * power_b == (
                hashes[b + probe_length] - hash_b
            ) * power_a
            common_length = np.where(is_match, probe_length, common_length)
        return self._compare_after(left, right, common_length)

    def _compare_by_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b = self._starts[left], self._starts[right]
        limit = np.minimum(self._lengths[left], self._lengths[right]) & ~7
        common_length = np.zeros(len(a), np.int64)
        tied = np.arange(len(a))
        for offset in range(0, limit.max(initial=0), 8):
            tied = tied[
                (limit[tied] > offset)
                & (self._eights[a[tied] + offset] == self._eights[b[tied] + offset])
            ]
            common_length[tied] = offset + 8
        return self._compare_after(left, right, common_length)

    def _compare_after(
        self, left: np.ndarray, right: np.ndarray, common_length: np.ndarray
    ) -> np.ndarray:
        """Compare suffixes that differ or end within eight bytes after a shared prefix of ``common_length``."""
        left_length = self._lengths[left]
        right_length = self._lengths[right]
        unused_bits = 64 - 8 * np.minimum(
            np.minimum(left_length, right_length) - common_length, 8
        ).astype(np.uint64)
        x, y = (
            self._eights[self._starts[side] + common_length] >> unused_bits
            for side in (left, right)
        )
        return np.where(
            x == y, np.sign(left_length - right_length), np.where(x < y, -1, 1)
        )


def _merge_sort(
    order: np.ndarray, buckets: np.ndarray, compare: _Comparator
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket bottom-up, dropping duplicate suffixes.

    Returns the sorted indices and an array mapping each dropped suffix to the earlier one it duplicates
    (-1 for retained suffixes).
    """
    duplicate_of = np.full(len(order), -1)
    finished = [order[:0]]
    offsets = find_run_offsets(buckets[order])
    run_ids = np.arange(len(order)) - offsets[offsets_to_segment_ids(offsets)]
    while len(order):
        offsets = find_run_offsets(buckets[order])
        has_more_runs = np.repeat(run_ids[offsets[1:] - 1] > 0, np.diff(offsets))
        finished.append(order[~has_more_runs])
        order = order[has_more_runs]
        run_ids = run_ids[has_more_runs]
        merged = _merge_adjacent_runs(order, run_ids, duplicate_of, compare)
        order = order[merged]
        run_ids = run_ids[merged] >> 1
    order = np.concatenate(finished)
    return order[np.argsort(buckets[order], kind="stable")], duplicate_of


def _merge_adjacent_runs(
    order: np.ndarray,
    run_ids: np.ndarray,
    duplicate_of: np.ndarray,
    compare: _Comparator,
) -> np.ndarray:
    """Return the permutation that merges each odd-numbered run into the preceding run.

    Duplicates are dropped and recorded in ``duplicate_of`` in place.
    """
    offsets = find_run_offsets(run_ids)
    pending = np.flatnonzero(run_ids & 1)
    pending_runs = offsets_to_segment_ids(offsets)[pending]
    low = offsets[pending_runs - 1]
    high = offsets[pending_runs]
    ranks = 2 * np.arange(len(order)) + 1
    while len(pending):
        middle = (low + high) >> 1
        sign = compare(order[pending], order[middle])
        duplicate_of[order[pending[sign == 0]]] = order[middle[sign == 0]]
        low = np.where(sign > 0, middle + 1, low)
        high = np.where(sign < 0, middle, high)
        ranks[pending] = 2 * low
        is_pending = (sign != 0) & (low < high)
        pending = pending[is_pending]
        low = low[is_pending]
        high = high[is_pending]
    merged = np.argsort(ranks, kind="stable")
    return merged[duplicate_of[order[merged]] < 0]
