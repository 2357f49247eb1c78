"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage. ``sf_dir``
is the data directory; its ``documents``, ``labels`` and ``benchmark`` tables supply the classifier's
training data and the benchmark items to exclude. All stages except the last only filter ``docs``.

Null texts are treated as empty, so deduplication keeps at most one. Rows with a null or duplicate ID
are evaluated on their text, with ties broken by the smallest ID. Long texts are not truncated, extra
columns are preserved regardless of their names, and every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import reports
from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.documents import read_documents
from holdfast.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from holdfast.llm.packing import assemble_sequences, pack_documents
from holdfast.llm.quality import drop_low_quality
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tokenization import SharedTokenizer
from holdfast.session import build_session, stage_as_parquet
from holdfast.sources.outputs import publish
from holdfast.sources.tables import read_with_stored_schema


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(
        docs, reports.fit_quality_model(spark, sf_dir), reports.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    with closing(DigestIndex.open(spark)) as index:
        return drop_exact_duplicates(docs, index, batch=sf_dir)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one document per SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    return drop_contaminated(docs, read_with_stored_schema(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning chunks with their IDs and sequence positions."""
    return pack_documents(
        docs,
        SharedTokenizer.load(spark, reports.PACKING_TOKENIZER),
        reports.PACKING_END_ID,
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and publish its padded training sequences as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with the documents, labels and benchmark tables",
    )
    parser.add_argument("--output", required=True, help="folder for the sequences")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    with publish(spark, args.output) as output_dir:
        assemble_sequences(
            run(spark, args.data_dir), pad_id=reports.PACKING_END_ID
        ).write.parquet(output_dir)


if __name__ == "__main__":
    main()
