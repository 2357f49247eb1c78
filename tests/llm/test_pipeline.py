"""Tests for the reports against their reference SQL and for each pipeline stage."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from holdfast.llm import reports, reports_sql
from holdfast.llm.documents import read_documents
from holdfast.session import stage_as_parquet
from holdfast.sources.outputs import get_latest_committed_folder
from holdfast.sources.tables import read_with_stored_schema, table_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import collect_multiset, documents, edge_case_documents


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        pytest.param(
            reports.exact_duplicates,
            reports_sql.EXACT_DUPLICATES,
            id="exact_duplicates",
        ),
        pytest.param(
            reports.benchmark_overlap,
            reports_sql.BENCHMARK_OVERLAP,
            id="benchmark_overlap",
        ),
        pytest.param(
            reports.repeated_passages,
            reports_sql.REPEATED_PASSAGES,
            id="repeated_passages",
        ),
    ],
)
def test_report_matches_reference_sql(spark, medium_dir, report, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(table_path(medium_dir, table)).create_view(table)
        assert_same_rows(
            report(spark, medium_dir).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )


def test_each_stage_drops_only_its_injected_document(spark, medium_dir):
    high_quality_df = read_with_stored_schema(spark, medium_dir, "labels").filter(
        "quality = 1"
    )
    uncontaminated_df = reports.benchmark_overlap(spark, medium_dir).filter(
        "NOT contaminated"
    )
    clean_df = (
        read_documents(spark, medium_dir)
        .join(high_quality_df, "doc_id")
        .join(uncontaminated_df, "doc_id")
        .filter("n_words > 300")
    )
    longest_text, shortest_text = clean_df.selectExpr(
        "max_by(text, (n_words, doc_id))", "min_by(text, (n_words, doc_id))"
    ).first()
    benchmark_text = (
        read_with_stored_schema(spark, medium_dir, "benchmark").first().text
    )
    # Synthetic test cases: low-quality text, an exact duplicate, a near duplicate and benchmark contamination.
    injected_texts = [
        "!! ".join(longest_text.upper().split()[:30] * 9),
        longest_text.replace(" ", "  "),
        f"{longest_text} the",
        f"{shortest_text} {benchmark_text}",
    ]
    docs_df = documents(spark, enumerate([longest_text, *injected_texts]))

    for stage_number, (_, stage_fn) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        filtered_df = stage_as_parquet(stage_fn(spark, docs_df, medium_dir))
        assert filtered_df.columns == docs_df.columns
        assert sorted(row.doc_id for row in filtered_df.collect()) == [
            0,
            *range(stage_number + 1, 5),
        ]
        docs_df = filtered_df
    pieces = corpus_pipeline.pack(spark, docs_df, medium_dir).collect()
    assert {(piece.doc_id, piece.doc_tokens) for piece in pieces} == {
        (0, sum(piece.length for piece in pieces))
    }


@pytest.mark.parametrize(
    "function", [stage_fn for _, stage_fn in corpus_pipeline.STAGES[:-1]]
)
def test_filter_stage_returns_nonempty_subset_of_edge_case_rows(
    spark, small_dir, function
):
    docs_df = documents(spark, edge_case_documents())
    assert (
        Counter()
        < collect_multiset(function(spark, docs_df, small_dir))
        <= collect_multiset(docs_df)
    )


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_with_stored_schema(spark, small_dir, table).limit(0).write.parquet(
            table_path(str(tmp_path), table)
        )
    corpus_pipeline.main(["--data-dir", str(tmp_path), "--output", f"{tmp_path}/out"])
    sequences_df = spark.read.parquet(
        get_latest_committed_folder(spark, f"{tmp_path}/out")
    )
    assert "input_ids" in sequences_df.columns and sequences_df.isEmpty()
