"""Multi-pattern byte string matching (Wu and Manber, 1994).

A cursor hashes the block of bytes ending at its position. The shift table gives how far it can
advance before the first ``span`` bytes of any pattern could end there. When the shift is zero, the
hashes of that suffix block and of the prefix select the candidate patterns to verify against the text.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator

import numpy as np

from holdfast.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, expand_ranges

# Split the text into stripes with one cursor each, so NumPy can vectorize the scan across cursors.
_STRIPE_BYTES = 512
# Shorter patterns use separate tables so they do not reduce the shifts for long patterns.
_LONG_PATTERN_LENGTH = 32
_MAX_SPAN = 255
_MAX_TABLE_BITS = 26


class Matcher:
    """Searches text for non-empty patterns, given as a set or as dictionary keys."""

    def __init__(self, patterns: Collection[bytes]) -> None:
        self.patterns = patterns
        length_buckets = defaultdict(list)
        for pattern in patterns:
            length_buckets[min(len(pattern), _LONG_PATTERN_LENGTH).bit_length()].append(
                pattern
            )
        self._tables = [_ShiftTable(bucket) for bucket in length_buckets.values()]

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield ``(start, pattern)`` for every match, including overlapping matches."""
        windows = sliding_uint64(text)
        for table in self._tables:
            for start, end in table.candidates(windows):
                if end <= len(text) and text[start:end] in self.patterns:
                    yield start, text[start:end]


class _ShiftTable:
    def __init__(self, patterns: list[bytes]) -> None:
        self._span = min(_MAX_SPAN, *map(len, patterns))
        self._block = min(8, (self._span + 1) // 2)
        max_shift = self._span - self._block + 1
        self._bits = min((16 * max_shift * len(patterns)).bit_length(), _MAX_TABLE_BITS)

        prefix_windows = sliding_uint64(
            b"".join(pattern[: self._span] for pattern in patterns)
        )
        ends = self._span * np.arange(1, len(patterns) + 1)
        self._shifts = np.full(2**self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(prefix_windows, ends - shift)] = shift
        entries = np.column_stack(
            [
                self._bucket_keys(prefix_windows, ends),
                [len(pattern) for pattern in patterns],
            ]
        )
        self._keys, self._lengths = np.ascontiguousarray(np.unique(entries, axis=0).T)

    def candidates(self, windows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return ``(start, end)`` for each text range whose bucket key and length match a pattern."""
        hit_positions = self._stops(windows)
        keys = self._bucket_keys(windows, hit_positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        hit_indices, entry_indices = expand_ranges(
            bucket_starts, np.searchsorted(self._keys, keys, "right") - bucket_starts
        )
        starts = hit_positions[hit_indices] - self._span
        return zip(starts.tolist(), (starts + self._lengths[entry_indices]).tolist())

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        cursors = np.arange(self._span, len(windows) + 1, _STRIPE_BYTES)
        stripe_ends = np.minimum(cursors + _STRIPE_BYTES, len(windows) + 1)
        hit_positions = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(windows, cursors)]
            hit_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stripe_ends
            cursors = cursors[is_active]
            stripe_ends = stripe_ends[is_active]
        return np.concatenate(hit_positions)

    def _bucket_keys(self, windows: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hashes = self._block_hashes(windows, ends - self._span + self._block)
        return self._block_hashes(windows, ends) << self._bits | prefix_hashes

    def _block_hashes(self, windows: np.ndarray, ends: np.ndarray) -> np.ndarray:
        blocks = windows[ends - self._block] & np.uint64(256**self._block - 1)
        return (blocks * GOLDEN_RATIO_64 >> 64 - self._bits).view(np.int64)
