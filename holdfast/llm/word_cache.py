"""Cache each word's token ids in flat arrays, which use a fifth of the memory of a dictionary."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import Words, unpack_binary_array

# Holds about a million words per Python worker.
DEFAULT_CACHE_BYTES = 32 * 1024 * 1024

_MAX_CACHED_WORD_BYTES = 48
# Each key packs the word's hash into the high bits and its cache position into these low bits.
_POSITION_MASK = np.uint64(2**26 - 1)


class WordCache:
    """Memoizes ``encode``, which maps a binary array of words to a binary array of their token ids.

    The word found by a hash lookup is checked for equality, so a collision only causes a cache miss.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.Array],
        max_bytes: int = DEFAULT_CACHE_BYTES,
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        # Keep the empty word at position 0 as a sentinel, so every lookup returns a candidate.
        self._words = self._ids = pa.array([b""])
        self._sorted_keys = np.zeros(1, np.uint64)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the token ids for ``words``, which must be distinct and non-empty."""
        positions = self._proposed_places(_keys(words))
        is_miss = pc.not_equal(self._words.take(positions), words)
        ids = self._ids.take(positions)
        if not is_miss.true_count:
            return ids
        new_words = words.filter(is_miss)
        new_ids = self._encode(new_words)
        is_cacheable = pc.less_equal(
            pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
        )
        self._add(new_words.filter(is_cacheable), new_ids.filter(is_cacheable))
        return pc.replace_with_mask(ids, is_miss, new_ids)

    @property
    def n_bytes(self) -> int:
        """Total size in bytes of the cached words, token ids and keys."""
        return self._words.nbytes + self._ids.nbytes + self._sorted_keys.nbytes

    def _proposed_places(self, keys: np.ndarray) -> np.ndarray:
        # Search in ascending key order for CPU cache locality.
        sort_order = np.argsort(keys)
        nearest_keys = np.empty_like(keys)
        nearest_keys[sort_order] = self._sorted_keys.take(
            np.searchsorted(self._sorted_keys, keys[sort_order]), mode="clip"
        )
        return nearest_keys & _POSITION_MASK

    def _add(self, words: pa.Array, ids: pa.Array) -> None:
        keys = np.sort(
            _keys(words) | len(self._words) + np.arange(len(words), dtype=np.uint64)
        )
        self._sorted_keys = np.insert(
            self._sorted_keys, np.searchsorted(self._sorted_keys, keys), keys
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])
        while self.n_bytes > self._max_bytes and len(self._words) > 1:
            # Frequent words tend to be cached first, so evict the newest entries.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
            self._sorted_keys = self._sorted_keys[
                self._sorted_keys & _POSITION_MASK < n_retained
            ]
        # Arrow would otherwise retain the memory of the replaced arrays, which exceeds the size of the cache.
        pa.default_memory_pool().release_unused()


def _keys(words: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary_array(words)
    return (
        Words(data, offsets[:-1], offsets[1:], np.arange(len(offsets))).hashes()
        & ~_POSITION_MASK
    )
