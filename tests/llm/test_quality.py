"""Tests for the nearest-neighbour quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from holdfast.llm import reports
from holdfast.llm.documents import read_documents
from holdfast.llm.quality import QualityModel, drop_low_quality, score_quality
from holdfast.session import create_local_dataframe
from holdfast.sources.tables import read_with_stored_schema
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    # Synthetic, deliberately low-quality text.
    return "!! ".join(random_text(seed, 5).upper().split() * 20)


@pytest.fixture(scope="module")
def examples():
    return [(n, random_text(n, 100) if n % 2 else junk(n)) for n in range(60)]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (2, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (1000, 0),
    ]
    docs_df = documents(spark, examples + examples[:5])
    return QualityModel.fit(
        docs_df, create_local_dataframe(spark, labels, LABEL_SCHEMA), n_neighbours=35
    )


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    scored_df = reports.quality_scores(spark, medium_dir).join(
        read_with_stored_schema(spark, medium_dir, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    read_documents(spark, small_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = read_with_stored_schema(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_multiset(
        reports.quality_scores(spark, str(tmp_path))
    ) == collect_multiset(reports.quality_scores(spark, small_dir))


def test_score_is_similarity_weighted_vote_of_exact_neighbours(model, examples):
    assert model.labels.tolist() == [0.5 if n == 2 else n % 2 for n in range(60)]
    scores = model.scores(pa.array([text.encode() for _, text in examples]))
    for vector, score in zip(model.vectors, scores):
        similarities, labels = zip(
            *sorted(zip(model.vectors @ vector, model.labels))[-35:]
        )
        assert score == pytest.approx(
            np.average(labels, weights=np.maximum(similarities, 0))
        )


def test_batch_scores_match_individual_scores_for_edge_case_rows(spark, model):
    rows = edge_case_documents()
    expected = [
        (doc_id, model.scores(pa.array([(text or "").encode()]))[0])
        for doc_id, text in rows
    ]
    assert all(0 <= score <= 1 for _, score in expected)
    actual = collect_multiset(score_quality(documents(spark, rows), model))
    assert set(actual) == set(expected) and actual.total() == len(rows)


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, model):
    docs_df = documents(spark, [(None, junk(77)), (None, random_text(77, 100))])
    filtered_df = drop_low_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns and [
        row.text for row in filtered_df.collect()
    ] == [random_text(77, 100)]
    assert drop_low_quality(documents(spark, []), model, 0.3).isEmpty()


def test_fit_limits_sample_size_and_handles_empty_input(spark, examples):
    labels_df = create_local_dataframe(
        spark, [(n, n % 2) for n in range(60)], LABEL_SCHEMA
    )
    assert (
        len(
            QualityModel.fit(
                documents(spark, examples), labels_df, max_examples=7
            ).vectors
        )
        == 7
    )
    assert QualityModel.fit(documents(spark, []), labels_df).scores(
        pa.array([b"text"])
    ).tolist() == [0.5]
