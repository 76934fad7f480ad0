"""Suffix sorting using a mergesort with polynomial hash comparisons.

Prefix hashes give the hash of any substring in constant time, so a binary search finds the longest common prefix
(LCP) of two suffixes, and the next byte determines their order. Each step is vectorized over all pending comparisons.
"""

import itertools
import random
from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gripewatch.llm.batches import expand_counts, find_runs

MODULUS = 2**31 - 1


class Suffixes:
    """Strings of `length` bytes that start at `column` in the given `row` of a byte matrix."""

    def __init__(
        self, data: np.ndarray, row: np.ndarray, column: np.ndarray, length: np.ndarray
    ) -> None:
        self.data = data
        self.column = column
        self.length = length.astype(np.int64)
        self.start = row * data.shape[1] + column
        self.bytes = np.append(data.ravel(), np.zeros(data.shape[1] + 1, np.uint8))

    def in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether each suffix `a` sorts before `b`, given their LCP length. Ties keep their input order."""
        next_a, next_b = (self._byte_or_end(suffix, lcp) for suffix in (a, b))
        return np.where((next_a < 0) & (next_b < 0), a < b, next_a < next_b)

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each pair in `a` and `b` by comparing bytes directly."""
        windows = sliding_window_view(self.bytes, self.length.max(initial=0) + 1)
        is_mismatch = windows[self.start[a]] != windows[self.start[b]]
        is_mismatch[np.arange(len(a)), np.minimum(self.length[a], self.length[b])] = (
            True
        )
        return is_mismatch.argmax(axis=1)

    def _byte_or_end(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return np.where(
            offset < self.length[suffix],
            self.bytes[self.start[suffix] + offset].astype(np.int16),
            -1,
        )


def sort_suffixes(
    suffixes: Suffixes, group: np.ndarray, bases: Iterable[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of each run of equal `group` values, and each entry's LCP with its predecessor.

    The order is verified against the raw bytes. If a hash collision corrupted it, the sort is retried with
    another base, so the result never depends on the hashes. `bases` are tried before random ones.
    """
    rng = random.Random(0)
    successor_idx = np.flatnonzero(group[1:] == group[:-1]) + 1
    for base in itertools.chain(bases, iter(lambda: rng.randrange(256, MODULUS), None)):
        order = _mergesort(_HashedSuffixes(suffixes, base), group)
        lcp = np.zeros(len(order), np.int64)
        lcp[successor_idx] = suffixes.common_prefix(
            order[successor_idx - 1], order[successor_idx]
        )
        if suffixes.in_order(
            order[successor_idx - 1], order[successor_idx], lcp[successor_idx]
        ).all():
            break
    return order, lcp


class _HashedSuffixes:
    def __init__(self, suffixes: Suffixes, base: int) -> None:
        powers = np.array(
            [pow(base, column, MODULUS) for column in range(suffixes.data.shape[1])],
            np.uint64,
        )
        self._suffixes = suffixes
        self._scale = powers[suffixes.column]
        self._prefix = np.zeros(suffixes.data.size + 1, np.uint64)
        np.cumsum((suffixes.data * powers).ravel(), out=self._prefix[1:])

    def in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._suffixes.in_order(a, b, self._common_extension(a, b))

    def _common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = np.minimum(self._suffixes.length[a], self._suffixes.length[b])
        operands = (
            self._suffixes.start[a],
            self._scale[a],
            self._suffixes.start[b],
            self._scale[b],
        )
        # Most compared suffixes are duplicates, so check the full length before the binary search.
        mismatch_idx = np.flatnonzero(~self._agree(*operands, lcp))
        operands = tuple(values[mismatch_idx] for values in operands)
        low = np.zeros(len(mismatch_idx), np.int64)
        high = lcp[mismatch_idx]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            is_match = self._agree(*operands, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lcp[mismatch_idx] = low
        return lcp

    def _agree(
        self,
        start_a: np.ndarray,
        scale_a: np.ndarray,
        start_b: np.ndarray,
        scale_b: np.ndarray,
        n: np.ndarray,
    ) -> np.ndarray:
        """Return whether the `n` bytes at `start_a` and `start_b` have equal hashes once scaled to the same power."""
        hash_a, hash_b = (
            _reduce_modulo(self._prefix[start + n] - self._prefix[start])
            for start in (start_a, start_b)
        )
        return _reduce_modulo(hash_a * scale_b) == _reduce_modulo(hash_b * scale_a)


def _mergesort(suffixes: _HashedSuffixes, group: np.ndarray) -> np.ndarray:
    """Sort all groups at once with a bottom-up mergesort, merging runs of 1, 2, 4, ... suffixes."""
    order = np.arange(len(group))
    starts, sizes = find_runs(group)
    width = 1
    while (is_unsorted := sizes > width).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        group_idx, pair_idx = expand_counts((sizes + width - 1) // (2 * width))
        middle = starts[group_idx] + (2 * pair_idx + 1) * width
        end = np.minimum(middle + width, (starts + sizes)[group_idx])
        needs_merge = ~suffixes.in_order(order[middle - 1], order[middle])
        _merge(
            suffixes,
            order,
            middle[needs_merge] - width,
            middle[needs_merge],
            end[needs_merge],
        )
        width *= 2
    return order


def _merge(
    suffixes: _HashedSuffixes,
    order: np.ndarray,
    start: np.ndarray,
    middle: np.ndarray,
    end: np.ndarray,
) -> None:
    """Merge pairs of adjacent sorted runs of `order` in place.

    Binary search the left run for the insertion point of each right-run entry, then fill the remaining slots from
    the left run.
    """
    pair_idx, offset = expand_counts(end - middle)
    right_entries = order[middle[pair_idx] + offset]
    low, high = start[pair_idx], middle[pair_idx]
    while len(active_idx := np.flatnonzero(low < high)):
        probe = (low[active_idx] + high[active_idx]) >> 1
        is_after_probe = suffixes.in_order(order[probe], right_entries[active_idx])
        low[active_idx[is_after_probe]] = probe[is_after_probe] + 1
        high[active_idx[~is_after_probe]] = probe[~is_after_probe]
    # A hash collision can leave the insertion points out of order, but the target positions must still be distinct.
    right_positions = np.maximum.accumulate(low) + offset

    pair_idx, offset = expand_counts(middle - start)
    left_entries = order[start[pair_idx] + offset]
    pair_idx, offset = expand_counts(end - start)
    is_free = np.zeros(len(order), bool)
    is_free[start[pair_idx] + offset] = True
    is_free[right_positions] = False
    order[right_positions], order[is_free] = right_entries, left_entries


def _reduce_modulo(values: np.ndarray) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than the modulo operator.
    return values - values // MODULUS * MODULUS
