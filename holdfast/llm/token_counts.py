"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

The totals are additive, so each batch of deltas is aggregated independently and merged into them.
The cost of an update depends on the batch size and the number of groups, not on the corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from holdfast.llm.documents import doc_id
from holdfast.llm.tasks import map_texts, text_bytes
from holdfast.llm.tokenization import SharedTokenizer
from holdfast.session import create_local_dataframe
from holdfast.sources.outputs import VersionedFolder, resolve_output_folder

GROUP = ("source", "lang", "tokenizer_version")
COUNT_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in GROUP), *(f"{name} long" for name in COUNT_COLUMNS)]
)
_BATCHES_SCHEMA = "batch string"


def count_tokens(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return ``doc_id, source, lang, tokenizer_version, n_tokens, n_bytes`` for every row, including duplicates.

    Texts are not truncated, and a null or empty text has zero tokens. Other columns are ignored.
    """
    n_tokens = map_texts(
        docs.sparkSession,
        lambda texts: np.diff(tokenizer.encoder().encode(texts)[1]),
        "long",
    )
    return docs.select(
        doc_id(),
        "source",
        "lang",
        lit(tokenizer.version).alias("tokenizer_version"),
        n_tokens.alias("n_tokens"),
        octet_length(text_bytes()).cast("long").alias("n_bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas for inserted documents from their :func:`count_tokens` rows."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents from the counts they contributed to the totals."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas for documents whose count, source, language or tokenizer has changed."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


@dataclass(frozen=True)
class TokenRollup:
    """Persisted token totals. Concurrent writers are not supported."""

    folder: VersionedFolder

    @classmethod
    def open(cls, spark: SparkSession, path: str | None = None) -> "TokenRollup":
        """Open or create the rollup at ``path``. If no path is given, create one in the shared folder."""
        return cls(
            VersionedFolder(spark, resolve_output_folder(spark, path, "token-rollup"))
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas idempotently, returning False if ``batch_id`` was already committed.

        The totals and the batch id are committed atomically, so after a crash the batch is applied
        once or not at all. Batches may be empty or out of order: a delete that arrives before its
        insert leaves negative totals until the insert is applied.
        """
        committed_batches = self._read("batches", _BATCHES_SCHEMA)
        if not committed_batches.filter(col("batch") == batch_id).isEmpty():
            return False
        sums = (
            self.totals()
            .unionByName(deltas)
            .groupBy(*GROUP)
            .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        )
        with self.folder.new_version() as version_dir:
            sums.filter(
                " OR ".join(f"{name} != 0" for name in COUNT_COLUMNS)
            ).write.parquet(f"{version_dir}/totals")
            committed_batches = committed_batches.union(
                create_local_dataframe(
                    self.folder.spark, [(batch_id,)], _BATCHES_SCHEMA
                )
            )
            committed_batches.coalesce(1).write.parquet(f"{version_dir}/batches")
        return True

    def totals(self) -> DataFrame:
        """Return one row per group with a non-zero total. A null source or language is a valid grouping key."""
        return self._read("totals", _TOTALS_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.folder.read_parts(
            [f"{self.folder.latest()}/{table}"] if self.folder.next_number() else [],
            schema,
        )


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measures = {
        "n_documents": lit(1),
        "n_tokens": col("n_tokens"),
        "n_bytes": col("n_bytes"),
    }
    return counts.select(
        *(col(name).cast("string") for name in GROUP),
        *(
            (sign * coalesce(measure, lit(0))).cast("long").alias(name)
            for name, measure in measures.items()
        ),
    )
