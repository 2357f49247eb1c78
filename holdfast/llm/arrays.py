"""NumPy utilities for text batches: byte buffer views, word splitting and hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and the ``len(values) + 1`` offsets of a binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive offsets, without copying ``data``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and value of each element."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


def sliding_uint64(data: np.ndarray | bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", b"".join([data, bytes(8)]), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers so that every output bit depends on all input bits."""
    values = (values ^ values >> 32) * GOLDEN_RATIO_64
    return (values ^ values >> 29) * GOLDEN_RATIO_64


def hash_ngrams(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Hash each n-gram of ``n_words`` words, indexed by the position of its first word."""
    n_ngrams = max(len(word_hashes) - n_words + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(n_words):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + n_ngrams]
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts, split on ASCII whitespace and indexed across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split a binary array of texts into words."""
        data, offsets = unpack_binary_array(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Hash each word's length and first and last 8 bytes; words differing only in between collide."""
        lengths = self.ends - self.starts
        n_bytes = np.minimum(lengths, 8)
        unused_bits = (64 - 8 * n_bytes).astype(np.uint64)
        windows = sliding_uint64(self.data)
        prefixes = windows[self.starts] << unused_bits
        suffixes = windows[self.ends - n_bytes] << unused_bits
        return mix64(mix64(prefixes + lengths.astype(np.uint64)) + suffixes)
