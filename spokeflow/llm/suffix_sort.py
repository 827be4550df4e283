"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). The sample
suffixes, whose positions modulo the period are in the cover, are ranked first. For any two suffixes,
a common shift of less than one period maps both to sample positions, so no comparison reads more
than one period of text.
"""

from collections.abc import Iterator

import numpy as np

from spokeflow.llm.arrays import run_start_mask

# Every residue modulo the period is the difference of two elements of the cover.
PERIOD = 64
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

# Approximate number of suffixes whose prefixes (the first PERIOD bytes) are in memory at once.
BUCKET_SUFFIXES = 1 << 14


def _is_tied(is_start: np.ndarray) -> np.ndarray:
    return ~(is_start & np.append(is_start[1:], True))


class SuffixSorter:
    """Sorts and compares suffixes of one block of bytes."""

    def __init__(self, data: np.ndarray):
        num_periods = len(data) // PERIOD + 2
        self._padded = np.zeros((num_periods + 1) * PERIOD, np.uint8)
        self._padded[: len(data)] = data

        is_covered = np.isin(np.arange(PERIOD), COVER)
        shift_mask = is_covered[
            np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
        ]
        self._shifts = (shift_mask[:, None] & shift_mask[None]).argmax(axis=2).ravel()
        self._sample_numbers = (
            np.cumsum(np.tile(is_covered, num_periods), dtype=np.int32) - 1
        )
        self._ranks = self._rank_sample(
            np.add.outer(PERIOD * np.arange(num_periods), COVER).ravel()
        )

    def sorted_buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array for the given start positions, one bucket at a time."""
        rng = np.random.default_rng(0)
        for bucket, is_start in self._by_head(starts):
            yield self._break_ties(bucket, is_start, rng)

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether each pair of suffixes has a common prefix of ``length`` bytes.

        Every suffix must be at least ``length`` bytes long. Both ends of the prefix are compared
        bytewise, and the middle is compared using two sample ranks.
        """
        width = min(length, PERIOD)
        candidates = np.arange(len(left))
        if length > 2 * PERIOD:
            level = ((length + 1) // PERIOD - 1).bit_length() - 1
            ranks = self._ranks[min(level, len(self._ranks) - 1)]
            first = self._shifts_to_sample(left, right)
            last = first + ((length - (PERIOD << level) - first) & -PERIOD)
            diffs = [
                self._rank_gaps(ranks, left + shift, right + shift)
                for shift in (first, last)
            ]
            candidates = candidates[(diffs[0] | diffs[1]) == 0]
        windows = self._windows(f"S{width}")
        for shift in (0, length - width):
            candidates = candidates[
                windows[left[candidates] + shift] == windows[right[candidates] + shift]
            ]
        is_match = np.zeros(len(left), bool)
        is_match[candidates] = True
        return is_match

    def _windows(self, kind: str) -> np.ndarray:
        """Return a sliding-window view with one value of dtype ``kind`` at each byte offset."""
        return np.ndarray(len(self._padded) - PERIOD, kind, self._padded, strides=(1,))

    def _shifts_to_sample(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the shift that maps both positions of each pair to sample positions."""
        return self._shifts[(left & (PERIOD - 1)) * PERIOD + (right & (PERIOD - 1))]

    def _rank_gaps(
        self, ranks: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return ranks[self._sample_numbers[left]] - ranks[self._sample_numbers[right]]

    def _by_head(self, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Partition on 8-byte splitters and yield each prefix-sorted bucket with its run-start mask."""
        keys = self._windows(">u8")[starts].astype(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        splits = np.searchsorted(keys, keys[BUCKET_SUFFIXES::BUCKET_SUFFIXES])
        for bucket in filter(len, np.split(starts[order], splits)):
            prefixes = self._windows(f"S{PERIOD}")[bucket]
            order = np.argsort(prefixes, kind="stable")
            yield bucket[order], run_start_mask(prefixes[order])

    def _rank_sample(self, sample: np.ndarray) -> list[np.ndarray]:
        """Rank sample suffixes by prefix doubling (1, 2, 4, ... periods) until no ties remain."""
        order, is_start = map(np.concatenate, zip(*self._by_head(sample)))
        order = self._sample_numbers[order].astype(np.int64)
        positions = np.arange(len(sample))
        ranks = np.zeros(len(sample) + 1, np.int32)
        levels = []
        stride = len(COVER)
        while True:
            ranks[order] = 1 + np.maximum.accumulate(positions * is_start)
            levels.append(ranks.copy())
            is_tied = _is_tied(is_start)
            order = order[is_tied]
            positions = positions[is_tied]
            if not len(order) or stride >= len(sample):
                return levels
            keys = ranks[order].astype(np.int64) << 32 | ranks.take(
                order + stride, mode="clip"
            )
            sort_idx = np.argsort(keys, kind="stable")
            order = order[sort_idx]
            is_start = run_start_mask(keys[sort_idx])
            stride = 2 * stride

    def _break_ties(
        self, bucket: np.ndarray, is_start: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Quicksort all groups of equal prefixes at once, comparing only sample ranks."""
        positions = np.arange(len(bucket))
        while (is_tied := _is_tied(is_start)).any():
            positions = positions[is_tied]
            is_start = is_start[is_tied]
            suffixes = bucket[positions]
            group_ids = np.cumsum(is_start) - 1
            bounds = np.append(np.flatnonzero(is_start), len(suffixes))
            pivots = suffixes[rng.integers(bounds[:-1], bounds[1:])][group_ids]
            shifts = self._shifts_to_sample(suffixes, pivots)
            diffs = self._rank_gaps(self._ranks[-1], suffixes + shifts, pivots + shifts)
            # Ranks tie only in the padding, where the shorter suffix sorts first.
            keys = 3 * group_ids + np.sign(
                np.where(diffs == 0, pivots - suffixes, diffs)
            )
            sort_idx = np.argsort(keys, kind="stable")
            bucket[positions], is_start = suffixes[sort_idx], run_start_mask(
                keys[sort_idx]
            )
        return bucket
