"""Statistical tests of whether a token's characters were drawn independently and uniformly from an alphabet.

Web text is full of long tokens, such as URLs and inline images, so each test is vectorized over a batch of tokens.
"""

import math
import string
from collections.abc import Callable, Hashable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import unpack_binary_array

# Alphabets commonly used to encode keys, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}

_CHAR_CLASSES = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
# Limits memory use: each token needs a counter for every character in its alphabet.
_BLOCK_TOKENS = 4096


@dataclass(frozen=True)
class Tokens:
    """A batch of tokens of at least two characters, stored as indices into ``alphabet`` plus token offsets.

    Each test returns a p-value per token: the probability that a random token of the same length is at least as extreme.
    """

    alphabet: str
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, alphabet: str) -> "Tokens":
        """Build a batch from an array of tokens that contain only characters from ``alphabet``."""
        data, offsets = unpack_binary_array(tokens)
        return cls(
            alphabet,
            np.array([alphabet.find(chr(byte)) for byte in range(256)], np.int8)[data],
            offsets,
        )

    def p_values(self) -> np.ndarray:
        """Combine the p-values of all tests using Fisher's method."""
        p_values = [
            self.uniformity_test(str),
            # A short token leaves most characters unused, but coarser bins still distinguish it from natural language.
            self.uniformity_test(
                lambda character: (
                    _get_char_class(character),
                    character in "aeiouAEIOU",
                )
            ),
            self.runs_test(),
            self.serial_correlation_test(),
        ]
        return chi_squared_tail(
            -2 * _safe_log(np.stack(p_values)).sum(axis=0), 2 * len(p_values)
        )

    def uniformity_test(self, bin_key: Callable[[str], Hashable]) -> np.ndarray:
        """Run Pearson's chi-squared test of each token's bin frequencies against those of the alphabet."""
        (bin_ids, bin_probs), lengths = self._cells(bin_key), np.diff(self.offsets)
        expected = np.outer(lengths, bin_probs)
        flat_indices = (
            np.repeat(np.arange(0, expected.size, len(bin_probs)), lengths) + bin_ids
        )
        observed = np.bincount(flat_indices, minlength=expected.size).reshape(
            expected.shape
        )
        return chi_squared_tail(
            ((observed - expected) ** 2 / expected).sum(axis=1), len(bin_probs) - 1
        )

    def runs_test(self) -> np.ndarray:
        """Run a two-sided test on the number of runs of digits, uppercase letters, lowercase letters and symbols."""
        (class_ids, class_probs), n_pairs = (
            self._cells(_get_char_class),
            np.diff(self.offsets) - 1,
        )
        p_two_same = np.sum(class_probs**2)
        p_three_same = np.sum(class_probs**3)
        n_same = self._sum_over_pairs(class_ids[1:] == class_ids[:-1])
        variance = n_pairs * p_two_same * (1 - p_two_same) + 2 * (n_pairs - 1) * (
            p_three_same - p_two_same**2
        )
        return chi_squared_tail((n_same - n_pairs * p_two_same) ** 2 / variance, 1)

    def serial_correlation_test(self) -> np.ndarray:
        """Run a two-sided test for correlation between the values of adjacent characters."""
        centred = self.values - (len(self.alphabet) - 1) / 2
        variance = (len(self.alphabet) ** 2 - 1) / 12
        products = self._sum_over_pairs(centred[1:] * centred[:-1])
        return chi_squared_tail(
            (products / variance) ** 2 / (np.diff(self.offsets) - 1), 1
        )

    def _cells(
        self, bin_key: Callable[[str], Hashable]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's bin id and the fraction of the alphabet in each bin."""
        key_to_id = {}
        bin_ids = np.array(
            [
                key_to_id.setdefault(key, len(key_to_id))
                for key in map(bin_key, self.alphabet)
            ],
            np.int8,
        )
        return bin_ids[self.values], np.bincount(bin_ids) / len(bin_ids)

    def _sum_over_pairs(self, pair_values: np.ndarray) -> np.ndarray:
        """Sum the values of adjacent character pairs per token, excluding pairs that cross a token boundary."""
        padded = np.append(pair_values, 0)
        padded[self.offsets[1:] - 1] = 0
        return np.add.reduceat(padded, self.offsets[:-1])


def judge(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's encoding (see :func:`infer_encodings`) and p-value, which is 0 if it has no encoding."""
    encodings = infer_encodings(tokens)
    p_values = np.zeros(len(tokens))
    for name, alphabet in ENCODINGS.items():
        indices = np.flatnonzero(encodings == name)
        for start in range(0, len(indices), _BLOCK_TOKENS):
            block = indices[start : start + _BLOCK_TOKENS]
            p_values[block] = Tokens.of(tokens.take(block), alphabet).p_values()
    return encodings, p_values


def infer_encodings(tokens: pa.Array) -> np.ndarray:
    """Return the smallest encoding that fits each token, or "" for words and numbers (a single character class)."""
    data, offsets = unpack_binary_array(tokens)
    starts = offsets[:-1]
    class_masks = _build_alphabet_bitmasks(*_CHAR_CLASSES)[data]
    # Ignore the first character so that a capitalized word is not mistaken for a key.
    class_masks[starts] = 0
    is_mixed = np.bitwise_count(np.bitwise_or.reduceat(class_masks, starts)) > 1
    encoding_masks = (
        np.bitwise_and.reduceat(
            _build_alphabet_bitmasks(*ENCODINGS.values())[data], starts
        )
        * is_mixed
    )
    return np.select(
        [encoding_masks >> bit & 1 == 1 for bit in range(len(ENCODINGS))],
        list(ENCODINGS),
        "",
    )


def chi_squared_tail(statistics: np.ndarray | float, dof: int) -> np.ndarray:
    """Return the chi-squared upper-tail probability of each statistic, with ``dof`` degrees of freedom."""
    half = statistics / 2
    powers = (step + dof % 2 / 2 for step in range(dof // 2))
    log_half = _safe_log(half)
    series = sum(
        np.exp(power * log_half - half - math.lgamma(power + 1)) for power in powers
    )
    if dof % 2:
        series += np.vectorize(math.erfc, otypes=[float])(np.sqrt(half))
    return np.minimum(series, 1.0)


def _safe_log(values: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(values, np.finfo(float).tiny))


def _build_alphabet_bitmasks(*alphabets: str) -> np.ndarray:
    """Build a lookup table from each byte to a bitmask of the alphabets that contain it."""
    masks = [
        sum((chr(byte) in alphabet) << bit for bit, alphabet in enumerate(alphabets))
        for byte in range(256)
    ]
    return np.array(masks, np.uint16)


def _get_char_class(character: str) -> str | None:
    return next(
        (char_class for char_class in _CHAR_CLASSES if character in char_class), None
    )
