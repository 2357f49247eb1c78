"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest. Each batch is reduced to one row per
digest and checked against the index with a sort-merge anti-join, and new digests are appended. Only
the batch's digests are shuffled, not the texts or the index. No Python runs on the executors.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from holdfast.llm.documents import (
    doc_id,
    row_key,
    collapse_whitespace,
    filter_retained_documents,
)
from holdfast.llm.tasks import get_shuffle_partitions
from holdfast.operators.joins import salted_join
from holdfast.session import stage_as_parquet
from holdfast.sources import filesystem
from holdfast.sources.outputs import resolve_output_folder


@dataclass(frozen=True)
class DigestIndex:
    """Persistent index mapping each text ``digest`` to the retained document's ``keep_id`` and ``batch``."""

    spark: SparkSession
    table: str
    n_buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str | None = None, n_buckets: int | None = None
    ) -> "DigestIndex":
        """Open or create the index at ``path``, by default in the shared folder. Supports one writer at a time.

        A new index has ``n_buckets`` buckets, by default one per shuffle partition. The bucket count
        is stored with the files, so later sessions can use them without a metastore.
        """
        path = filesystem.qualify_path(
            spark, resolve_output_folder(spark, path, "digest-index")
        )
        stored_counts = [
            int(name.removeprefix("buckets-"))
            for name in filesystem.list_names(spark, path, "buckets-*")
        ]
        n_buckets = (
            stored_counts[0]
            if stored_counts
            else n_buckets or get_shuffle_partitions(spark)
        )
        folder = f"{path}/buckets-{n_buckets}"
        table = f"digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS LOCATION '{location}'"""
        )
        return cls(spark, table, n_buckets)

    def close(self) -> None:
        """Drop the index table from the catalog. Its files and the results of :meth:`add` remain available."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current entries."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def compacted(self, path: str, n_buckets: int | None = None) -> "DigestIndex":
        """Write and return a compacted copy at ``path``, with one sorted file per bucket; this index is unchanged.

        Every batch adds a file to each bucket, and a growing corpus needs more buckets. If
        compaction is interrupted, rerun it to complete the copy.
        """
        target = DigestIndex.open(self.spark, path, n_buckets or self.n_buckets)
        target.unseen(self.entries()).write.insertInto(target.table)
        return target

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows not yet in the index, partitioned to match its buckets; ``digest`` must be unique in ``df``."""
        return df.repartition(self.n_buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index a batch of documents and return a keep/drop decision for every row.

        Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated
        as empty. Among duplicates, the smallest id (nulls last) in the earliest batch is kept, and only
        one copy of a repeated row. Re-adding a batch under the same name, e.g. after a crash, is
        idempotent: it completes the index and returns the same result. Empty input adds nothing, and
        other columns are ignored.

        Returns ``doc_id, keep_id, group_size`` (within this batch), ``kept, text_sha256, row_key``.
        """
        digest = unhex(sha2(collapse_whitespace("text"), 256)).alias("digest")
        hashed = stage_as_parquet(
            docs.select(
                doc_id(), row_key(), digest, monotonically_increasing_id().alias("row")
            )
        )
        first_doc = F.min(
            struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key", "row")
        ).alias("first")
        groups = hashed.groupBy("digest").agg(first_doc, count("*").alias("group_size"))
        groups = stage_as_parquet(
            groups.selectExpr(
                "digest",
                "group_size",
                "first.doc_id AS first_id",
                "first.row AS first_row",
            )
        )

        self.unseen(groups.select("digest", "first_id", lit(batch))).write.insertInto(
            self.table
        )

        indexed = stage_as_parquet(groups.join(self.entries().hint("merge"), "digest"))
        added_in_batch = (col("batch") == batch) & col("keep_id").eqNullSafe(
            col("doc_id")
        )
        is_kept = (added_in_batch & (col("row") == col("first_row"))).alias("kept")
        return salted_join(hashed, indexed, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept,
            lower(F.hex("digest")).alias("text_sha256"),
            "row_key",
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Add ``docs`` to the index and return the deduplicated rows; see :meth:`DigestIndex.add`."""
    return filter_retained_documents(docs, index.add(docs, batch))
