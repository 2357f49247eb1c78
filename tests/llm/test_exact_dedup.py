"""Tests for the digest index: deduplication decisions, persistence and the anti-join query plan."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from holdfast.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
)


def test_whitespace_is_normalised_but_not_trimmed(spark):
    rows = [
        (4, "a b"),
        (3, "a \t\n b"),
        (5, "a\x0bb"),
        (2, " a b"),
        (1, "A b"),
        (0, "a b"),
    ]
    decisions_df = DigestIndex.open(spark).add(documents(spark, rows), "first")
    assert collect_multiset(
        decisions_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        [
            (3, 3, 3, True),
            (4, 3, 3, False),
            (5, 3, 3, False),
            (2, 2, 1, True),
            (1, 1, 1, True),
            (0, 0, 1, True),
        ]
    )
    assert (
        decisions_df.filter("doc_id = 5").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_keeps_one_row_per_text_and_preserves_columns(request, session):
    spark = request.getfixturevalue(session)
    docs_df = documents(
        spark, [*edge_case_documents(), *((n, "flood") for n in range(40))]
    )
    deduplicated_df = drop_exact_duplicates(docs_df, DigestIndex.open(spark), "first")
    dropped_rows = [
        (901, ""),
        (None, None),
        (906, random_text(906, 60)),
        (None, random_text(909, 60)),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [*edge_case_documents(), (0, "flood")]
    ) - Counter(dropped_rows)


def test_deduplicates_against_persisted_index_and_replay_is_idempotent(spark, tmp_path):
    initial_index = DigestIndex.open(spark, str(tmp_path), n_buckets=4)
    initial_index.add(
        documents(spark, [(10 + n, f"old {n}") for n in range(30)]), "monday"
    )
    initial_index.close()

    index = DigestIndex.open(spark, str(tmp_path), n_buckets=16)
    batch_df = documents(spark, [(1, "old 0"), (11, "old 1"), (2, "new"), (3, "new")])
    for _ in range(2):
        decisions = collect_multiset(
            index.add(batch_df, "tuesday"), "doc_id", "keep_id", "kept"
        )
        assert decisions == Counter(
            [(1, 10, False), (11, 11, False), (2, 2, True), (3, 2, False)]
        )
    assert (index.n_buckets, index.entries().count()) == (4, 31)
    for file in tmp_path.glob("buckets-4/*.parquet"):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)


@pytest.mark.parametrize("n_buckets", [None, 5])
def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_decisions(
    spark, tmp_path, n_buckets
):
    index = DigestIndex.open(spark, n_buckets=2)
    for day in range(2):
        index.add(
            documents(
                spark, [(n, f"text {n}") for n in range(50 * day, 50 * day + 60)]
            ),
            f"day {day}",
        )
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path), n_buckets)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("buckets-*/*.parquet")
    ]
    assert len(digests_per_file) == (n_buckets or 2) and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert collect_multiset(compacted_index.entries()) == collect_multiset(
        index.entries()
    )
    decisions_df = compacted_index.add(
        documents(spark, [(200, "text 55"), (201, "unheard of")]), "day 2"
    )
    assert collect_multiset(decisions_df, "doc_id", "keep_id", "kept") == Counter(
        [(200, 55, False), (201, 201, True)]
    )


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, capsys):
    index = DigestIndex.open(spark, n_buckets=4)
    index.unseen(
        spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_empty_input_adds_no_entries(spark):
    index = DigestIndex.open(spark)
    assert (
        index.add(documents(spark, []), "first").isEmpty() and index.entries().isEmpty()
    )
