"""Read and write token ids as Arrow files of fixed-length sequences that a trainer can memory-map.

Documents are sorted by id and concatenated, each terminated by an end-of-document token::

    <version>/shards/<n>.arrow        input_ids and attention_mask, both fixed-size lists
    <version>/shards/<n>.docs.arrow   doc_id and n_tokens of the shard's documents, in order
    <version>/manifest/               Parquet: the shards, their sizes and their offsets in the token stream

A document never spans shards. Only the last sequence of a shard is padded, and the mask is false for padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    lit,
    spark_partition_id,
    xxhash64,
)

from holdfast.llm import arrow_files
from holdfast.llm.arrays import pack_binary_array
from holdfast.llm.documents import doc_id
from holdfast.llm.tasks import (
    Batches,
    to_integer_batches,
    map_batches,
    iter_rows,
    get_shuffle_partitions,
    text_bytes,
)
from holdfast.llm.tokenization import SharedTokenizer
from holdfast.operators.ordering import with_running_totals
from holdfast.session import stage_as_parquet
from holdfast.sources import filesystem
from holdfast.sources.outputs import publish, get_latest_committed_folder

SEQUENCES_PER_BATCH = 256

_SHARD_COLUMNS = ["part", "shard", "n_documents", "n_sequences", "n_tokens"]
_TOKENS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    sequence_length: int = 2048,
    shard_tokens: int = 2**24,
) -> None:
    """Tokenize all documents and publish them as a new version of ``output_dir``.

    Each task buffers one shard in memory and flushes it after the batch that reaches ``shard_tokens``.
    A null or empty text produces only ``end_id``. Null ids sort last, rows with duplicate ids are all
    written in order of their text hash, and empty input produces no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    # Use the input partition id as the final tiebreaker to limit skew from many identical rows.
    texts_df = docs.select(
        doc_id(), text_bytes().alias("text"), spark_partition_id().alias("origin")
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "origin"]
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )

    with publish(spark, filesystem.qualify_path(spark, output_dir)) as folder:
        writer = _ShardWriter(folder, tokenizer, end_id, sequence_length, shard_tokens)
        shards = stage_as_parquet(
            map_batches(
                sorted_df, writer, ", ".join(f"{name} long" for name in _SHARD_COLUMNS)
            )
        )
        measures = {"tokens": col("n_tokens"), "sequences": col("n_sequences")}
        manifest = with_running_totals(
            shards.withColumn("stream", lit(0)), ["stream"], ["part", "shard"], measures
        )
        offset_exprs = [
            "tokens_so_far - n_tokens AS first_token",
            "sequences_so_far - n_sequences AS first_sequence",
        ]
        manifest.selectExpr(*_SHARD_COLUMNS[1:], *offset_exprs).write.parquet(
            f"{folder}/manifest"
        )


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per shard: ``path`` for :class:`TokenShard`, sizes, ``first_token`` and ``first_sequence``."""
    folder = get_latest_committed_folder(
        spark, filesystem.qualify_path(spark, output_dir)
    )
    path = concat(lit(f"{folder}/shards/"), col("shard").cast("string"))
    return spark.read.parquet(f"{folder}/manifest").withColumn("path", path)


def read_token_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (offset in the token stream), ``n_tokens`` and ``ids``.

    The ids include the end-of-document token and are packed as little-endian unsigned 32-bit integers.
    """

    def read_shards(batches: Batches) -> Batches:
        for path, first_token in iter_rows(batches):
            yield from TokenShard(path).documents(first_token)

    shards = (
        read_manifest(spark, output_dir)
        .select("path", "first_token")
        .repartition(get_shuffle_partitions(spark))
    )
    return map_batches(
        shards, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for the sequences in one shard. Does not require Spark."""

    def __init__(self, path: str) -> None:
        self._path = path
        self._file = arrow_files.open_file(f"{path}.arrow")

    def __len__(self) -> int:
        last_batch_index = self._file.num_record_batches - 1
        return (
            last_batch_index * SEQUENCES_PER_BATCH
            + self._file.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        batch_index, row_index = divmod(range(len(self))[number], SEQUENCES_PER_BATCH)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self, first_token: int) -> Batches:
        """Yield the shard's documents as record batches with the :func:`read_token_files` schema."""
        doc_index = arrow_files.open_file(f"{self._path}.docs.arrow").read_all()
        doc_ids = doc_index["doc_id"].combine_chunks()
        lengths = doc_index["n_tokens"].to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        chunk_starts = np.unique(offsets[:-1] // _TOKENS_PER_READ, return_index=True)[1]
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(lengths)]):
            ids = pack_binary_array(
                self._ids_between(offsets[start], offsets[end]),
                offsets[start : end + 1] - offsets[start],
            )
            columns = [
                doc_ids[start:end],
                first_token + offsets[start:end],
                lengths[start:end],
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _ids_between(self, start: int, end: int) -> np.ndarray:
        tokens_per_batch = (
            SEQUENCES_PER_BATCH * self._file.schema.field("input_ids").type.list_size
        )
        batches = map(
            self._file.get_batch,
            range(start // tokens_per_batch, (end - 1) // tokens_per_batch + 1),
        )
        ids = np.concatenate(
            [batch["input_ids"].flatten().to_numpy() for batch in batches], dtype="<u4"
        )
        return ids[start % tokens_per_batch :][: end - start]


@dataclass(frozen=True)
class _ShardWriter:
    """Writes a partition's sorted documents to shards and returns one ``_SHARD_COLUMNS`` row per shard."""

    folder: str
    tokenizer: SharedTokenizer
    end_id: int
    sequence_length: int
    shard_tokens: int

    def __call__(self, batches: Batches) -> Batches:
        shard_rows = (
            self._write(ordinal, *shard)
            for ordinal, shard in enumerate(self._encode(batches))
        )
        return to_integer_batches(shard_rows, _SHARD_COLUMNS)

    def _encode(self, batches: Batches) -> Iterator[tuple[list[np.ndarray], pa.Table]]:
        ids, doc_index = [], []
        for batch in batches:
            batch_ids, offsets = self.tokenizer.encoder().encode(
                batch["text"], self.end_id
            )
            ids.append(batch_ids)
            # Copy the document ids, because a view would keep the batch's texts in memory.
            doc_index.append(
                pa.record_batch(
                    {
                        "doc_id": pa.concat_arrays([batch["doc_id"]]),
                        "n_tokens": np.diff(offsets),
                    }
                )
            )
            if sum(map(len, ids)) >= self.shard_tokens:
                yield ids, pa.Table.from_batches(doc_index)
                ids, doc_index = [], []
        if ids:
            yield ids, pa.Table.from_batches(doc_index)

    def _write(self, ordinal: int, ids: list[np.ndarray], doc_index: pa.Table) -> tuple:
        n_tokens = sum(map(len, ids))
        padded_ids = np.concatenate(
            [*ids, np.full(-n_tokens % self.sequence_length, self.end_id, ids[0].dtype)]
        )
        mask = np.repeat([True, False], [n_tokens, len(padded_ids) - n_tokens])
        columns = [
            pa.FixedSizeListArray.from_arrays(values, self.sequence_length)
            for values in (padded_ids, mask)
        ]
        sequences = pa.table(columns, ["input_ids", "attention_mask"])
        shard_id = arrow_files.make_unique_id(ordinal)
        with arrow_files.new_file(
            f"{self.folder}/shards/{shard_id}.arrow", sequences.schema
        ) as writer:
            writer.write_table(sequences, SEQUENCES_PER_BATCH)
        with arrow_files.new_file(
            f"{self.folder}/shards/{shard_id}.docs.arrow", doc_index.schema
        ) as writer:
            writer.write_table(doc_index)
        return (
            TaskContext.get().partitionId(),
            shard_id,
            len(doc_index),
            len(sequences),
            n_tokens,
        )
