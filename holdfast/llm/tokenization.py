"""Encode text with a ``tokenizers`` file, several times faster than calling the library on whole texts.

Most tokenizers never merge across a space, so texts can be split into words and the library is
called only for words that are not already cached. The resulting token ids are identical.
"""

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from holdfast.errors import InvalidInputError
from holdfast.llm.arrays import pack_binary_array, unpack_binary_array
from holdfast.llm.word_cache import WordCache

# Per-call overhead exceeds the cost of encoding a word, so uncached words are joined with a separator token.
# No word can contain the separator, because texts are split at the space inside it.
_WORDS_PER_CALL = 512
_SEPARATOR = "\x01 \x7f"

# Normalizers and pre-tokenizers for which splitting at a word's leading space does not change the tokens.
_SPACE_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_SAFE_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Encodes batches of texts. Special-token strings are treated as plain text, so documents cannot inject them."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        self._cache = WordCache(self._encode_words)
        self._cuts_words = _is_space_safe(json.loads(definition))
        if self._cuts_words:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, offsets = unpack_binary_array(texts)
        is_boundary = (
            _find_word_boundaries(data, offsets)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary_array(data, boundaries).dictionary_encode()
        encoded = (
            self._cache(words.dictionary)
            if self._cuts_words
            else self._encode_texts(words.dictionary)
        )
        id_bytes, word_offsets = unpack_binary_array(
            encoded.cast(pa.large_binary()).take(words.indices)
        )
        ids = id_bytes.view(self._id_type)
        token_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)] // ids.itemsize
        )
        if end_id is None:
            return ids, token_offsets
        return np.insert(ids, token_offsets[1:], end_id), token_offsets + np.arange(
            len(token_offsets)
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._ids(text).astype(self._id_type).tobytes()
                for text in texts.to_pylist()
            ],
            pa.binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = np.concatenate(
            [
                self._ids(_SEPARATOR.encode().join([*batch, b""]))
                for batch in word_batches
            ]
        )
        sep_indices = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return pack_binary_array(
            np.delete(ids, sep_indices).astype(self._id_type),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int64)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition broadcast to the executors. ``version`` combines the file name and a content hash."""

    version: str
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | os.PathLike) -> "SharedTokenizer":
        """Load and broadcast a local tokenizer file. Relative paths resolve against ``TOKENIZER_DIR``, if set."""
        file_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        definition = file_path.read_text("utf-8")
        if json.loads(definition)["model"].get("dropout"):
            raise InvalidInputError(
                f"{file_path} uses dropout, so a task that is run again would give other ids."
            )
        digest = hashlib.sha256(definition.encode()).hexdigest()[:12]
        return cls(
            f"{file_path.stem}@{digest}", spark.sparkContext.broadcast(definition)
        )

    def encoder(self) -> Encoder:
        """Return the per-process encoder, whose word cache is reused across tasks."""
        return _get_encoder(self.definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _is_space_safe(definition: dict) -> bool:
    normalizer = definition.get("normalizer")
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _SPACE_SAFE_NORMALIZERS for step in normalizers)
        and any(
            first_step | safe_config == first_step
            for safe_config in _SPACE_SAFE_SPLITTERS
        )
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark splits before a word's leading space, around its leading newline, and between a letter and "." or ","."""
    can_start_word = np.append(~_MAY_BEGIN_SPACE[data], False)
    # Trailing whitespace in one text must not attach to the first word of the next.
    can_start_word[offsets] = False
    precedes_word = can_start_word[1:-1]
    is_line_break = precedes_word & (data[:-1] == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_line_break | precedes_word & (data[:-1] == ord(" "))
    is_boundary[1:-1] |= is_line_break
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[1 + before_punctuation[_IS_LETTER[data[before_punctuation]]]] = True
    return is_boundary
