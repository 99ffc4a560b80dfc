"""Hash-based suffix sorting, run within each task in `repeats`.

Polynomial prefix hashes allow any two substrings to be compared in constant time. Binary search
then finds the longest common prefix (LCP) of two suffixes, so each merge sort comparison takes
logarithmic time. The result is verified against the bytes, and the sort is retried with a new base
after a hash collision.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterline.llm.arrays import counts_to_run_ids

MODULUS = 2**31 - 1

_POWERS_PER_ROW = 2048


class SuffixArray(NamedTuple):
    """Suffix indices in sorted `order`, with each one's LCP length with its predecessor in `common`.

    Groups are sorted separately, and `common` is -1 for the first suffix of each group.
    """

    order: np.ndarray
    common: np.ndarray

    def classes(self, prefix_len: int) -> np.ndarray:
        """Return class ids, shared by suffixes in a group whose first `prefix_len` bytes match."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < prefix_len)
        return class_ids


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    modulus: int = MODULUS,
) -> SuffixArray:
    """Sort the suffixes of `data` at `starts`, truncated to `lengths`, within each group.

    `group_offsets` delimits contiguous groups of suffixes. `data` must be under 2**24 bytes so that
    hash sums fit in 64 bits, and `modulus` must be a prime below 2**31.
    """
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        suffixes = _HashedSuffixes(data, starts, lengths, base, modulus)
        order = _merge_sort(suffixes, group_offsets)
        lcp = suffixes.common_extension(np.roll(order, 1), order)
        lcp[group_offsets[:-1]] = -1
        if suffixes.confirm(result := SuffixArray(order, lcp)):
            return result


class _HashedSuffixes:
    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ):
        self.starts = starts
        self.lengths = lengths
        self.modulus = modulus
        self.longest = int(lengths.max())
        self.data = np.append(data, np.zeros(self.longest + 1, np.uint8))
        num_rows = len(self.data) // _POWERS_PER_ROW + 1
        row_powers = self._powers(pow(base, _POWERS_PER_ROW, modulus), num_rows)
        self.powers = self._reduced(
            np.outer(row_powers, self._powers(base, _POWERS_PER_ROW)).ravel()
        )
        self.prefixes = np.zeros(len(data) + 1, np.int64)
        np.cumsum(data * self.powers[: len(data)], out=self.prefixes[1:])

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        # NumPy vectorises division by a constant, but not the modulo operation.
        return values - values // self.modulus * self.modulus

    def _powers(self, base: int, num_powers: int) -> np.ndarray:
        powers = np.ones(1, np.int64)
        while len(powers) < num_powers:
            powers = np.append(
                powers, self._reduced(powers * pow(base, len(powers), self.modulus))
            )
        return powers[:num_powers]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, based on hash equality."""
        left_start = self.starts[left]
        right_start = self.starts[right]
        left_prefix = self.prefixes[left_start]
        right_prefix = self.prefixes[right_start]
        left_scale = self.powers[right_start]
        right_scale = self.powers[left_start]
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self.longest.bit_length())):
            trial_len = np.minimum(lcp + (1 << bit), max_lcp)
            left_hash = (
                self._reduced(self.prefixes[left_start + trial_len] - left_prefix)
                * left_scale
            )
            right_hash = (
                self._reduced(self.prefixes[right_start + trial_len] - right_prefix)
                * right_scale
            )
            lcp = np.where(self._reduced(left_hash - right_hash) == 0, trial_len, lcp)
        return lcp

    def byte_at(self, suffixes: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return each suffix's byte at `offset`, or -1 if that is past its end."""
        values = self.data[self.starts[suffixes] + offset].astype(np.int16)
        return np.where(offset < self.lengths[suffixes], values, -1)

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return negative, zero or positive where `left` sorts before, equal to or after `right`."""
        lcp = self.common_extension(left, right)
        return self.byte_at(left, lcp) - self.byte_at(right, lcp)

    def confirm(self, result: SuffixArray) -> bool:
        """Check the LCP lengths and ordering of adjacent suffixes against the actual bytes."""
        positions = np.flatnonzero(result.common >= 0)
        left = result.order[positions - 1]
        right = result.order[positions]
        lcp = result.common[positions]
        windows = sliding_window_view(self.data, self.longest + 1)
        mismatches = windows[self.starts[left]] != windows[self.starts[right]]
        mismatches[:, -1] = True
        left_byte = self.byte_at(left, lcp)
        right_byte = self.byte_at(right, lcp)
        is_ordered = (mismatches.argmax(axis=1) >= lcp) & (
            (left_byte < right_byte) | (left_byte < 0)
        )
        return is_ordered.all() and np.bincount(result.order).max() == 1


def _merge_sort(suffixes: _HashedSuffixes, group_offsets: np.ndarray) -> np.ndarray:
    """Merge sort bottom-up, placing suffixes by a vectorised binary search of the other run."""
    group_sizes = np.diff(group_offsets)
    group_ids = counts_to_run_ids(group_sizes)
    order = np.arange(group_offsets[-1])
    group_start = group_offsets[group_ids]
    group_end = group_offsets[group_ids + 1]
    index_in_group = order - group_start
    for level in range(int(group_sizes.max() - 1).bit_length()):
        run = index_in_group >> level
        other_run_start = np.minimum(group_start + ((run ^ 1) << level), group_end)
        low = other_run_start.copy()
        high = np.minimum(other_run_start + (1 << level), group_end)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            # Keep the sort stable: on ties, suffixes from the even run come first.
            search_right = (
                suffixes.compare(order[middle], order[active]) < run[active] % 2
            )
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
        order[
            group_start + index_in_group - (run % 2 << level) + low - other_run_start
        ] = order.copy()
    return order
