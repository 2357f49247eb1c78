"""Substring deduplication using relative Lempel-Ziv parsing.

Text is greedily factorized against indexed reference blocks. A factor at least one window of words
long marks a duplicate span, both at its own position and at its source.

Comparing every document with every reference block would be quadratic, so blocks are partitioned by
content. A window's *anchor* is the minimum hash of its n-grams, so identical windows share an anchor.
Documents are split into overlapping *passages* of windows with the same anchor, and an anchor's passages
form a reference block. No other block can contain one of their long factors, and a passage that is
alone in its block is never read. Hashes are only used for partitioning; factors come from comparing words.

The corpus is never shuffled. It is written once, one file per task, as record batches called *chunks*
that later tasks read by id.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, isnull, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from holdfast.llm import arrow_files
from holdfast.llm.arrays import Words, expand_ranges, hash_ngrams, unpack_binary_array
from holdfast.llm.documents import doc_id
from holdfast.llm.tasks import (
    Batches,
    to_integer_batches,
    map_batches,
    iter_rows,
    get_shuffle_partitions,
    text_bytes,
)
from holdfast.operators.joins import salted_join
from holdfast.session import new_folder, stage_as_parquet
from holdfast.sources import filesystem

_MAX_PASSAGE_WINDOWS = 256
# A span of words in a chunk. A non-null anchor marks a passage that has yet to be factorized.
_SPAN_COLUMNS = ["chunk", "start", "length", "anchor"]
_SPAN_SCHEMA = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class Passage(NamedTuple):
    """Consecutive words from one document, with their start position in the chunk."""

    chunk: int
    start: int
    words: list[bytes]


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, block_passages: int = 512
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first. Words are split on ASCII whitespace and compared
    exactly. For each row, returns ``doc_id, n_words, n_removed``, the removed ``spans`` (word positions,
    end exclusive) and the remaining ``text``, which also omits the whitespace after removed words.

    An anchor with more than ``block_passages`` passages is split into several reference blocks, whose
    distinct windows are then factorized against each other. This limits task size and does not affect the result.

    Null text is treated as empty, and text shorter than a window is unchanged. Ids are not used for matching and
    may be null; duplicate rows produce duplicate windows. Empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "chunks")
    passages = stage_as_parquet(_store_and_split_chunks(docs, folder, window_words))
    filesystem.remove_at_exit(spark, folder)

    factorized = stage_as_parquet(
        _factorize_passages(passages.dropna(), folder, window_words, block_passages)
    )
    spans = factorized.filter(isnull("anchor")).union(passages.filter("length = 0"))
    if not factorized.dropna().isEmpty():
        spans = spans.union(
            _factorize_passages(
                factorized.dropna(), folder, window_words, block_passages=None
            )
        )

    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start long, end long>>, text binary"
    cleaned = _map_chunks(spans.drop("anchor"), folder, _remove_spans, schema)
    return cleaned.withColumn("text", col("text").cast("string"))


class ReferenceBlock:
    """An index from each window to its first occurrence in the passages parsed so far."""

    def __init__(self, window_words: int) -> None:
        self.window_words = window_words
        self.index: dict[bytes, tuple[Passage, int]] = {}

    def parse(self, passage: Passage) -> Iterator[tuple[int, Passage, int, int]]:
        """Index a passage and yield its long factors as (position, source passage, source position, length)."""
        words = passage.words
        window_size = self.window_words
        position = 0
        while position + window_size <= len(words):
            current = passage, position
            first_seen = self.index.setdefault(
                b" ".join(words[position : position + window_size]), current
            )
            if first_seen is current:
                position += 1
                continue
            source, source_position = first_seen
            length = window_size
            max_length = min(len(words) - position, len(source.words) - source_position)
            while (
                length < max_length
                and words[position + length] == source.words[source_position + length]
            ):
                length += 1
            yield position, source, source_position, length
            # Windows that cross the end of the factor may match another source, so resume at the first of them.
            position += length - window_size + 1

    def duplicate_spans(
        self, passages: Iterable[Passage]
    ) -> Iterator[tuple[int, int, int]]:
        """Parse passages and yield the target and source spans of each long factor as (chunk, start, length)."""
        source_spans = set()
        for passage in passages:
            for position, source, source_position, length in self.parse(passage):
                yield passage.chunk, passage.start + position, length
                source_spans.add((source.chunk, source.start + source_position, length))
        yield from source_spans


def _store_and_split_chunks(
    docs: DataFrame, folder: str, window_words: int
) -> DataFrame:
    """Write the chunks and return their passages, plus an empty placeholder span per chunk so that none is dropped."""

    def store_and_split(batches: Batches) -> Batches:
        with ExitStack() as stack:
            for batch_index, batch in enumerate(batches):
                chunk_id = arrow_files.make_unique_id(batch_index)
                if batch_index == 0:
                    writer = stack.enter_context(
                        arrow_files.new_file(
                            f"{folder}/{chunk_id}.arrow", batch.schema, "zstd"
                        )
                    )
                writer.write_batch(batch)
                starts, lengths, anchors = _split_passages(
                    Words.of(batch["text"]), window_words
                )
                yield pa.record_batch(
                    [np.full(len(starts), chunk_id), starts, lengths, anchors],
                    _SPAN_COLUMNS,
                )
                yield from to_integer_batches([(chunk_id, 0, 0, None)], _SPAN_COLUMNS)

    return map_batches(
        docs.select(doc_id(), text_bytes().alias("text")), store_and_split, _SPAN_SCHEMA
    )


def _split_passages(
    words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and anchors of passages that together contain every window exactly once.

    A passage can contain the same window twice only if its anchor stays the same after an occurrence of the anchor
    n-gram leaves the window. The passage is split where that first happens, so that it is not alone in its block.
    """
    ngram_size = max(1, window_words // 4)
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size).view(np.int64)
    doc_indices, window_starts = expand_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window_words + 1, 0)
    )
    anchors = _sliding_minimum(ngram_hashes, window_words - ngram_size + 1)[
        window_starts
    ]
    is_boundary = (
        window_starts - words.bounds[doc_indices]
    ) % _MAX_PASSAGE_WINDOWS == 0
    is_boundary[1:] |= anchors[1:] != anchors[:-1]
    anchor_repeats = np.flatnonzero(
        ~is_boundary & (ngram_hashes[window_starts - 1] == anchors)
    )
    is_boundary[
        anchor_repeats[
            np.unique(np.cumsum(is_boundary)[anchor_repeats], return_index=True)[1]
        ]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        window_starts[boundaries],
        np.diff(boundaries, append=len(window_starts)) + window_words - 1,
        anchors[boundaries],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _factorize_passages(
    passages: DataFrame, folder: str, window_words: int, block_passages: int | None
) -> DataFrame:
    """Return duplicate spans, plus the distinct windows of split anchors as passages anchored by their full hash.

    Those passages need no further splitting: a window appears once per block, and duplicates do not grow the index.
    """

    def iter_spans(batches: Batches) -> Iterator[tuple]:
        for (_, _, n_blocks), rows in groupby(iter_rows(batches), lambda row: row[:3]):
            reference = ReferenceBlock(window_words)
            parsed = (
                Passage(chunk_id, start, text.split())
                for *_, chunk_id, start, text in rows
            )
            yield from ((*span, None) for span in reference.duplicate_spans(parsed))
            if n_blocks > 1:
                for window, (passage, position) in reference.index.items():
                    yield passage.chunk, passage.start + position, window_words, xxh3_64_intdigest(
                        window
                    ) - 2**63

    n_blocks = (
        ceil(col("count") / block_passages) if block_passages else lit(1).cast("long")
    )
    shared_anchors = (
        passages.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor", n_blocks.alias("n_blocks"))
    )
    block = pmod(xxhash64("chunk", "start"), "n_blocks").alias("block")
    candidates = salted_join(passages, shared_anchors, "anchor", "inner")
    candidates = candidates.select(
        "anchor", block, "n_blocks", "chunk", "start", "length"
    )
    schema = (
        "anchor long, block long, n_blocks long, chunk long, start long, text binary"
    )
    blocks = _map_chunks(candidates, folder, _fetch_texts, schema).repartition(
        "anchor", "block"
    )
    return map_batches(
        blocks.sortWithinPartitions("anchor", "block"),
        lambda batches: to_integer_batches(iter_spans(batches), _SPAN_COLUMNS),
        _SPAN_SCHEMA,
    )


def _map_chunks(
    spans: DataFrame,
    folder: str,
    func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each stored chunk and its spans."""

    def process_chunk(chunk_spans: pa.Table) -> pa.Table:
        chunk_id = chunk_spans["chunk"][0].as_py()
        batch_index = chunk_id % arrow_files.IDS_PER_ATTEMPT
        return func(
            arrow_files.open_file(f"{folder}/{chunk_id - batch_index}.arrow").get_batch(
                batch_index
            ),
            chunk_spans,
        )

    # Set the partition count explicitly: the cost depends on the stored chunks, not on the size of the few span rows.
    repartitioned = spans.repartition(
        get_shuffle_partitions(spans.sparkSession), "chunk"
    )
    return repartitioned.groupBy("chunk").applyInArrow(process_chunk, schema)


def _fetch_texts(chunk: pa.RecordBatch, passages: pa.Table) -> pa.Table:
    words = Words.of(chunk["text"])
    first_words = passages["start"].to_numpy()
    starts = words.starts[first_words]
    ends = words.ends[first_words + passages["length"].to_numpy() - 1]
    data = words.data.tobytes()
    texts = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return passages.drop_columns("length").append_column(
        "text", pa.array(texts, pa.binary())
    )


def _remove_spans(chunk: pa.RecordBatch, spans: pa.Table) -> pa.Table:
    words, (_, offsets) = Words.of(chunk["text"]), unpack_binary_array(chunk["text"])
    starts = spans["start"].to_numpy()
    max_ends = np.zeros(len(words.starts) + 1, np.int64)
    np.maximum.at(max_ends, starts, starts + spans["length"].to_numpy())
    is_removed = np.maximum.accumulate(max_ends) > np.arange(len(max_ends))
    n_removed = np.diff(np.append(0, np.cumsum(is_removed))[words.bounds])

    texts = chunk["text"].to_pylist()
    merged_spans = [[] for _ in n_removed]
    for row in np.flatnonzero(n_removed):
        doc_slice = slice(words.bounds[row], words.bounds[row + 1])
        span_bounds = np.flatnonzero(
            np.diff(is_removed[doc_slice], prepend=False, append=False)
        )
        byte_bounds = [
            0,
            *np.append(words.starts[doc_slice], offsets[row + 1])[span_bounds]
            - offsets[row],
            None,
        ]
        texts[row] = b"".join(
            texts[row][start:end]
            for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
        )
        merged_spans[row] = list(zip(span_bounds[::2], span_bounds[1::2]))
    columns = [
        chunk["doc_id"],
        np.diff(words.bounds),
        n_removed,
        pa.array(merged_spans, _SPANS_TYPE),
        pa.array(texts),
    ]
    return pa.table(columns, ["doc_id", "n_words", "n_removed", "spans", "text"])
