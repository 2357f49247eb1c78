"""Audit reports that run each operator on a data directory with production settings and summarize the results.

Texts, spans and ids are reported as digests, so two runs can be compared without moving the corpus.
"""

from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from holdfast.llm import chat
from holdfast.llm.decontamination import find_contamination
from holdfast.llm.documents import read_documents, collapse_whitespace
from holdfast.llm.exact_dedup import DigestIndex
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality import QualityModel, score_quality
from holdfast.llm.secret_scan import SECRET_KINDS, scan_secrets
from holdfast.llm.simhash import group_near_duplicates
from holdfast.llm.substring_dedup import remove_repeated_passages
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.tokenization import SharedTokenizer
from holdfast.sources.outputs import resolve_output_folder
from holdfast.sources.tables import read_with_stored_schema

QUALITY_THRESHOLD = 0.3
QUALITY_FOLDS = 5
STREAM_TOKENIZER = "byte_bpe_50k.json"
STREAM_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on a data directory, excluding the labels of held-out documents."""
    labels = read_with_stored_schema(spark, data_dir, "labels").filter(~_is_held_out())
    return QualityModel.fit(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, its predicted label and whether it was held out from training."""
    scored = score_quality(
        read_documents(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Add the documents to a digest index and report, for each one, which of its exact duplicates is retained."""
    with closing(DigestIndex.open(spark, index_dir)) as index:
        return index.add(read_documents(spark, data_dir), batch=data_dir).drop(
            "row_key"
        )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of those matched by known patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = [kind for kind in SECRET_KINDS if kind != "random"]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark text, with a digest of the matched item ids."""
    overlap = find_contamination(
        read_documents(spark, data_dir),
        read_with_stored_schema(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def written_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files, then read back each document's offset, token count and token id checksum."""
    folder = resolve_output_folder(spark, output_dir, "token-files")
    tokenizer = SharedTokenizer.load(spark, STREAM_TOKENIZER)
    write_token_files(read_documents(spark, data_dir), folder, tokenizer, STREAM_END_ID)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document segment in the packed training sequences."""
    tokenizer = SharedTokenizer.load(spark, PACKING_TOKENIZER)
    return pack_documents(
        read_documents(spark, data_dir), tokenizer, PACKING_END_ID
    ).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document belong to repeated passages, with a digest of the remaining words."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    digest = sha2(trim(collapse_whitespace("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, then parse the turns and loss text back out of them.

    Partial SHA-256 digests cannot be merged, so unlike the formatter, this audit concatenates each conversation's text.
    """

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def concat_ordered(text_col: str, order_col: str) -> Column:
        return array_join(
            sort_array(
                collect_list(when(isnotnull(text_col), struct(order_col, text_col)))
            )[text_col],
            "",
        )

    parts = chat.build_prefix_examples(turns).withColumn(
        "parsed", when(col("is_last"), chat.parse_turns("text"))
    )
    parsed_parts = parts.select(
        "conv_id",
        "n_turns",
        "part",
        array_size("parsed").alias("n_parsed"),
        array_join(transform("parsed", format_turn), "").alias("lines"),
        chat.extract_loss_text().alias("reply"),
        length("text").alias("n_chars"),
    )
    conversations = parsed_parts.groupBy("conv_id").agg(
        F.sum("n_parsed").alias("n_turns"),
        sha2(concat_ordered("lines", "part"), 256).alias("turns_sha256"),
        concat_ordered("reply", "n_turns").alias("trained"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    loss_cols = length("trained").cast("long").alias("loss_chars"), sha2(
        "trained", 256
    ).alias("loss_sha256")
    return conversations.select(
        "conv_id", "n_turns", "turns_sha256", *loss_cols, "formatted_chars"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % QUALITY_FOLDS).eqNullSafe(0)
