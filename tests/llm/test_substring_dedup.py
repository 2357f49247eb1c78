"""Test relative Lempel-Ziv deduplication against a brute-force count of all sliding windows."""

import re
from collections import Counter

import pytest

from holdfast.llm.substring_dedup import (
    Passage,
    ReferenceBlock,
    remove_repeated_passages,
)
from tests.llm.corpora import documents, edge_case_documents, random_text


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def assert_matches_brute_force(spark, rows, window: int, **options) -> None:
    texts = [split_words(text) for _, text in rows]
    counts = Counter(
        words[start : start + window]
        for words in texts
        for start in range(len(words) - window + 1)
    )
    expected = Counter()
    for (doc_id, _), words in zip(rows, texts):
        starts = [
            start
            for start in range(len(words))
            if counts[words[start : start + window]] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        expected[
            doc_id,
            len(words),
            len(removed),
            tuple(w for n, w in enumerate(words) if n not in removed),
        ] += 1
    actual = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
            for row in actual
        )
        == expected
    )


def test_window_spanning_factor_boundary_matches_another_source():
    reference = ReferenceBlock(window_words=3)
    texts = [b"a b c d x", b"y c d e f", b"a b c d e f"]
    factors = [
        factor
        for n, text in enumerate(texts)
        for factor in reference.parse(Passage(n, 0, text.split()))
    ]
    actual = [
        (start, source.chunk, source_start, length)
        for start, source, source_start, length in factors
    ]
    assert actual == [(0, 0, 0, 4), (2, 1, 1, 4)]


def test_matches_brute_force_on_injected_duplicates_and_edge_cases(spark):
    rows = [
        (
            n,
            f"{random_text(n, n)} {random_text(1000 + n % 4, 33 + n % 4)}\n{random_text(50 + n, 40)}",
        )
        for n in range(16)
    ]
    rows += [
        (20, "echo " * 35),
        (21, "again " * 36),
        (22, "tick tock " * 900),
        (23, f"{random_text(23, 40)} - " * 2),
    ]
    # Force collisions: these words differ only in bytes that the partitioning hash ignores.
    rows += [
        (30 + n, " ".join(f"prefix-{k:02}-{n}-common-suffix" for k in range(40)))
        for n in range(3)
    ]
    small_batch_spark = spark.newSession()
    small_batch_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    assert_matches_brute_force(small_batch_spark, [*rows, *edge_case_documents()], 35)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (6, 4), (13, 2)])
def test_splitting_skewed_anchors_finds_all_duplicate_windows(
    cramped_spark, window, vocabulary
):
    rows = [(n, random_text(n, 2 * n, vocabulary)) for n in range(60)]
    assert_matches_brute_force(cramped_spark, rows, window, block_passages=2)


def test_detects_short_period_repeats_within_document(spark):
    cycles = [
        [f"{n}-{position}" for position in range(1 + n % 9)] * 30 for n in range(180)
    ]
    rows = [
        (n, f"{random_text(n, n % 4)} {' '.join(cycle[: 10 + n // 9])}")
        for n, cycle in enumerate(cycles)
    ]
    assert_matches_brute_force(spark, rows, 12)


def test_preserves_remaining_whitespace_and_merges_spans(spark):
    rows = [(1, "Title\n\na b c\td  Rest of\tit\n"), (2, "a b c, b c d a b c")]
    assert sorted(
        remove_repeated_passages(documents(spark, rows), window_words=3).collect()
    ) == [
        (1, 8, 4, [(1, 5)], "Title\n\nRest of\tit\n"),
        (2, 9, 6, [(3, 9)], "a b c, "),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 35)
