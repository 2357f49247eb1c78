"""A k-nearest-neighbours document quality classifier using latent semantic analysis.

Each text is represented as a bag of terms: bytes, hashed words, word shapes, and repeat distances of
words and n-grams. The TF-IDF matrix of a bounded sample of labelled texts is centred and reduced
by singular value decomposition. The sample's vectors are broadcast and multiplied with blocks of
documents in each task, so the neighbour search is exact and scoring needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from holdfast.llm.arrays import Words, hash_ngrams, unpack_binary_array
from holdfast.llm.documents import doc_id
from holdfast.llm.tasks import map_texts

_BLOCK_TEXTS = 256
_WORD_BITS = 9
_NGRAM_SIZE = 3
_N_GAP_BUCKETS = 16
# A word's shape combines the character classes of its first and last bytes with its length bin.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?:;",
    "\"#$%&'()*+-/<=>@[\\]^_`{|}~",
)
_LENGTH_BIN_EDGES = (2, 3, 4, 6, 9, 14, 24)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(n * (chr(byte) in chars) for n, chars in enumerate(_CHAR_CLASSES, 1))
        for byte in range(256)
    ]
)
# Dot products of vectors quantized to this step are exact, so scores do not depend on how texts are batched.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class LatentSpace:
    """An LSA projection: IDF weights (``rarity``), mean TF-IDF vector (``centre``) and principal ``axes``."""

    rarity: np.ndarray
    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, weights: np.ndarray, dimensions: int) -> "LatentSpace":
        """Fit the projection to the examples' term weights. Centring stops common terms making all texts similar."""
        idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
        tfidf = _normalize_rows(weights * idf)
        mean = tfidf.mean(axis=0)
        tfidf -= mean
        # The right singular vectors of a matrix are the eigenvectors of its Gram matrix.
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        return cls(
            idf,
            mean,
            eigenvectors[:, eigenvalues > _QUANTIZATION_STEP][:, -dimensions:],
        )

    def embed(self, weights: np.ndarray) -> np.ndarray:
        """Embed each row of term weights as a unit vector, or a zero vector if its projection is negligible."""
        vectors = _normalize_rows(
            (_normalize_rows(weights * self.rarity) - self.centre) @ self.axes
        )
        return np.round(vectors / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model of training ``vectors`` and ``labels`` in a latent ``space`` (``None`` if there are no examples)."""

    space: LatentSpace | None
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 4096,
        dimensions: int = 48,
        n_neighbours: int = 15,
    ) -> "QualityModel":
        """Fit the model on the documents whose id has a ``quality`` of 0 or 1 in ``labels``.

        The ``max_examples`` ids with the smallest hashes are sampled, which bounds the data collected and
        broadcast. Null ids and other label values are ignored. Multiple labels for an id are averaged,
        and if an id has multiple texts, the first in sort order is used.
        """
        mean_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        matched_labels = mean_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        terms = map_texts(
            docs.sparkSession,
            lambda batch: list(_compute_term_weights(batch).astype("f4")),
            "array<float>",
        )
        examples = (
            texts.select("doc_id", "label", terms.alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
        if not len(examples):
            return cls(None, np.empty((0, 0)), np.empty(0), n_neighbours)

        weights = np.stack(examples["terms"].to_numpy(), dtype=float)
        space = LatentSpace.fit(weights, dimensions)
        return cls(
            space, space.embed(weights), examples["label"].to_numpy(), n_neighbours
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity.

        Examples tied with the k-th neighbour are included. A text with no similar examples gets the
        mean of all labels. If the model has no examples, every text scores 0.5.
        """
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = np.full(len(texts), self.labels.mean())
        kth_idx = max(len(self.labels) - self.n_neighbours, 0)
        for start in range(0, len(texts), _BLOCK_TEXTS):
            block = slice(start, start + _BLOCK_TEXTS)
            similarities = (
                self.space.embed(_compute_term_weights(texts[block])) @ self.vectors.T
            )
            cutoffs = np.maximum(
                np.partition(similarities, kth_idx)[:, kth_idx], _QUANTIZATION_STEP
            )
            rows, neighbours = np.nonzero(similarities >= cutoffs[:, None])
            weights = similarities[rows, neighbours]
            weighted_sum, total_weight = (
                np.bincount(rows, values, len(cutoffs))
                for values in (weights * self.labels[neighbours], weights)
            )
            np.divide(
                weighted_sum, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores

    def column(self, spark: SparkSession) -> Column:
        """Broadcast the model and return an expression that scores the ``text`` column."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return map_texts(
            spark, lambda texts: broadcast_model.value.scores(texts), "double"
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row; see :meth:`QualityModel.scores`.

    The score depends only on the full text, so ids may be null or duplicated and other
    columns are ignored. Null text is treated as empty, and empty input produces no rows.
    """
    return docs.select(doc_id(), model.column(docs.sparkSession).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`score_quality` score is at least ``threshold``."""
    return docs.filter(model.column(docs.sparkSession) >= threshold)


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text: square roots of relative term frequencies per feature group, plus a no-words flag."""
    words, (_, offsets) = Words.of(texts), unpack_binary_array(texts)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    doc_indices = np.repeat(np.arange(len(texts)), n_words)
    ngram_hashes = hash_ngrams(hashes, _NGRAM_SIZE)
    within_doc = np.flatnonzero(
        doc_indices[: len(ngram_hashes)] == doc_indices[_NGRAM_SIZE - 1 :]
    )

    shape_dims = (
        len(_CHAR_CLASSES) + 1,
        len(_CHAR_CLASSES) + 1,
        len(_LENGTH_BIN_EDGES) + 1,
    )
    char_classes = (
        _CHAR_CLASS_BY_BYTE[words.data[words.starts]],
        _CHAR_CLASS_BY_BYTE[words.data[words.ends - 1]],
    )
    shapes = np.ravel_multi_index(
        (*char_classes, np.digitize(words.ends - words.starts, _LENGTH_BIN_EDGES)),
        shape_dims,
    )

    def count_terms(rows: np.ndarray, terms: np.ndarray, n_terms: int) -> np.ndarray:
        return np.bincount(
            rows * n_terms + terms, minlength=len(texts) * n_terms
        ).reshape(-1, n_terms)

    feature_groups = [
        np.array(
            [
                np.bincount(text, minlength=256)
                for text in np.split(words.data, offsets[1:-1])
            ]
        ),
        count_terms(
            doc_indices, (hashes >> 64 - _WORD_BITS).view(np.int64), 2**_WORD_BITS
        ),
        count_terms(doc_indices, shapes, np.prod(shape_dims)),
        count_terms(
            doc_indices, _bucket_repeat_distances(hashes, doc_indices), _N_GAP_BUCKETS
        ),
        count_terms(
            doc_indices[within_doc],
            _bucket_repeat_distances(ngram_hashes[within_doc], doc_indices[within_doc]),
            _N_GAP_BUCKETS,
        ),
        (n_words == 0)[:, None],
    ]
    return np.sqrt(
        np.hstack(
            [
                group / np.maximum(group.sum(axis=1, keepdims=True), 1)
                for group in feature_groups
            ]
        )
    )


def _bucket_repeat_distances(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Bucket each hash by the bit length of the distance to its previous occurrence in the same text, or 0 if none."""
    sorted_keys = np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64))
    positions = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    repeats = np.flatnonzero(
        (np.diff(sorted_keys >> 32) == 0) & (np.diff(doc_indices[positions]) == 0)
    )
    buckets = np.zeros(len(hashes), np.int64)
    buckets[positions[repeats + 1]] = np.frexp(
        positions[repeats + 1] - positions[repeats]
    )[1]
    return np.minimum(buckets, _N_GAP_BUCKETS - 1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(
        matrix, norms, out=np.zeros_like(matrix), where=norms > _QUANTIZATION_STEP
    )
