"""Pack documents into training sequences by solving a cutting-stock problem.

A document is split into pieces only if it exceeds the sequence length. Packing patterns are computed
from the histogram of piece lengths, whose size is bounded by the sequence length. Pieces are ranked
by length, and the rank alone determines a piece's sequence. Token ids are not needed for this:
they are staged once, and shuffled only if the caller selects them.
"""

import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from holdfast.llm import cutting_stock
from holdfast.llm.arrays import expand_ranges, pack_binary_array
from holdfast.llm.documents import doc_id
from holdfast.llm.tasks import Batches, map_batches, prepare, text_bytes
from holdfast.llm.tokenization import SharedTokenizer
from holdfast.session import stage_as_parquet

# Lengths are rounded up by at most 1/64 of their value and 1/512 of the sequence length, to keep the LP small.
_LENGTH_PRECISION = 64
_SEQUENCE_PRECISION = 512
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PART = 2**33


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and assign every token a position in a sequence.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` (consecutive from 0),
    ``offset`` in the sequence, and ``ids`` (little-endian, 16 bits each if the vocabulary allows, else 32).

    Null or empty text produces only the end id. A long document fills whole sequences, and its remainder
    is packed. Rows with null or duplicate ids are packed normally, empty input produces no
    pieces, and other columns are ignored. The result does not depend on how the input is partitioned.
    """
    pieces = _tokenize_and_split(docs, tokenizer, end_id, sequence_length)
    pieces = stage_as_parquet(pieces.withColumn("piece", monotonically_increasing_id()))
    assigned = pieces.join(_place(pieces, sequence_length), "piece")
    return assigned.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, doc_ids, lengths, input_ids``; lengths give document boundaries.

    Each sequence is padded to ``sequence_length``, unless its unpadded length is a power of two.
    """

    def pad_sequence(ids: bytes, n_tokens: int) -> np.ndarray:
        n_padding = 0 if n_tokens.bit_count() == 1 else sequence_length - n_tokens
        tokens = np.frombuffer(ids, f"<u{len(ids) // n_tokens}").astype(np.int32)
        return np.append(tokens, np.full(n_padding, pad_id, np.int32))

    @arrow_udf("array<int>")
    def build_input_ids(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        sequences = [
            pad_sequence(b"".join(chunks), sum(sizes))
            for chunks, sizes in zip(ids.to_pylist(), lengths.to_pylist())
        ]
        return pa.array(sequences, pa.list_(pa.int32()))

    prepare(pieces.sparkSession)
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    sequences = sequences.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.length AS lengths", "parts.ids"
    )
    return sequences.withColumn("input_ids", build_input_ids("ids", "lengths")).drop(
        "ids"
    )


@dataclass(frozen=True)
class _Slots:
    """Mapping from a piece's rank by length to its sequence, stored as one run of slots per size and pattern."""

    first_rank: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray

    @classmethod
    def plan(cls, histogram: dict[int, int], sequence_length: int) -> "_Slots":
        demand = np.zeros(sequence_length + 1, np.int64)
        for length, count in histogram.items():
            demand[_slot_size(length, sequence_length)] += count
        sizes = np.flatnonzero(demand)
        runs, n_planned = [], 0
        for pattern, n_sequences in cutting_stock.solve(
            sizes, demand[sizes], sequence_length
        ):
            runs += [
                (size_idx, n_planned, pattern[size_idx], n_sequences)
                for size_idx in np.flatnonzero(pattern)
            ]
            n_planned += n_sequences
        _, first_sequence, per_sequence, n_sequences = (
            np.array(sorted(runs), np.int64).reshape(-1, 4).T
        )
        n_pieces = per_sequence * n_sequences
        return cls(np.cumsum(n_pieces) - n_pieces, first_sequence, per_sequence)

    def sequences(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.first_rank, ranks, "right") - 1
        return (
            self.first_sequence[run]
            + (ranks - self.first_rank[run]) // self.per_sequence[run]
        )


def _slot_size(length: int, sequence_length: int) -> int:
    max_step = max(
        1, min(length // _LENGTH_PRECISION, sequence_length // _SEQUENCE_PRECISION)
    )
    step = 2 ** (max_step.bit_length() - 1)
    return min(length + -length % step, sequence_length)


def _tokenize_and_split(
    docs: DataFrame, tokenizer: SharedTokenizer, end_id: int, sequence_length: int
) -> DataFrame:
    def split_into_pieces(batches: Batches) -> Batches:
        for batch in batches:
            ids, doc_bounds = tokenizer.encoder().encode(batch["text"], end_id)
            doc_tokens, ids_uint32 = np.diff(doc_bounds), ids.astype("<u4")
            doc_indices, piece_indices = expand_ranges(
                np.zeros_like(doc_tokens), -(-doc_tokens // sequence_length)
            )
            piece_bounds = np.append(
                doc_bounds[doc_indices] + piece_indices * sequence_length, len(ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_indices * sequence_length,
                "length": np.diff(piece_bounds),
                "ids_crc32": [
                    zlib.crc32(ids_uint32[start:end])
                    for start, end in pairwise(piece_bounds)
                ],
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pack_binary_array(ids, piece_bounds),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    return map_batches(
        docs.select(doc_id(), text_bytes().alias("text")), split_into_pieces, schema
    )


def _place(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Return ``piece, sequence_id, offset``. Ranking uses a range-partitioned sort, which also handles length skew."""
    slots = _Slots.plan(
        dict(pieces.groupBy("length").count().collect()), sequence_length
    )
    sort_keys = ["length", "doc_id", "start", "doc_tokens", "ids_crc32", "piece"]
    ordered = (
        pieces.select(*sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    ordered = stage_as_parquet(
        ordered.select(
            "piece", "length", monotonically_increasing_id().alias("position")
        )
    )
    partition_sizes = dict(
        ordered.groupBy(expr(f"position DIV {_ROWS_PER_PART}")).count().collect()
    )
    partition_offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0))
            ),
        ]
    )

    @arrow_udf("long")
    def get_sequence_id(positions: pa.Array) -> pa.Array:
        partition_ids, row_numbers = np.divmod(positions.to_numpy(), _ROWS_PER_PART)
        return pa.array(slots.sequences(partition_offsets[partition_ids] + row_numbers))

    running_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("position"))
    )
    assigned = ordered.withColumn("sequence_id", get_sequence_id("position"))
    return assigned.select(
        "piece", "sequence_id", (running_length - col("length")).alias("offset")
    )
