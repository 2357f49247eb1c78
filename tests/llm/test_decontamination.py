"""Tests for Wu-Manber search and benchmark decontamination against brute-force references."""

import random
import re
from collections import Counter

import pytest

from holdfast.llm.decontamination import drop_contaminated, find_contamination
from holdfast.llm.documents import read_documents
from holdfast.llm.wu_manber import Matcher
from holdfast.session import create_local_dataframe
from holdfast.sources.tables import read_with_stored_schema
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
)

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (10, random_text(1, 25)),
    (9, random_text(1, 12)),
    (9, random_text(1, 12)),
    (2, "One!"),
    (3, "two, WORDS"),
    (None, "ÉTÉ"),
    (4, None),
    (5, "?!"),
    (6, " ".join(random_text(905, 30_000).split()[-10:])),
]
CONTAMINATED_DOCUMENTS = [
    (1, random_text(1, 25).upper().replace(" ", ",\n")),
    (
        2,
        f"{random_text(2, 5)} {random_text(1, 10)} {random_text(3, 5)} {random_text(1, 11)}",
    ),
    (3, random_text(1, 9)),
    (4, f"x{random_text(1, 10)} someone two_words été"),
    (5, "two"),
    (6, "words"),
]


def reference_hits(rows, items) -> Counter:
    def split_words(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))

    item_ids_by_ngram = {}
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ):
        for start in range(max(len(words) - 9, 1)):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(
                "" if item_id is None else str(item_id)
            )
    expected = Counter()
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        spans = [
            (start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ]
        spans = [
            (start, end)
            for start, end in spans
            if words[start:end] in item_ids_by_ngram
        ]
        hit_positions = sorted(
            {position for span in spans for position in range(*span)}
        )
        item_ids = sorted(
            {
                item
                for start, end in spans
                for item in item_ids_by_ngram[words[start:end]]
            }
        )
        expected[doc_id, len(words), tuple(hit_positions), tuple(item_ids)] += 1
    return expected


@pytest.mark.parametrize("alphabet", [b"a", b"a\0", b"abcd ", bytes(range(256))])
def test_matcher_finds_every_occurrence_once(alphabet):
    rng = random.Random(len(alphabet))
    text = bytes(rng.choices(alphabet, k=3000))
    patterns = {
        text[start : start + rng.choice([1, 2, 5, 9, 17, 40, 300])]
        for start in rng.sample(range(3000), 40)
    }
    patterns |= {text[:50], text[-50:], text[-40:] + b"\0" * 10, b"absent"}
    expected = [
        (start, pattern)
        for pattern in patterns
        for start in range(3000)
        if text.startswith(pattern, start)
    ]
    assert sorted(Matcher(patterns).find(text)) == sorted(expected)
    assert list(Matcher(patterns).find(b"")) == []


@pytest.mark.parametrize("shard_bytes", [10_000, 70])
def test_hits_match_brute_force_regardless_of_shard_size(spark, shard_bytes):
    rows = [
        *CONTAMINATED_DOCUMENTS,
        *CONTAMINATED_DOCUMENTS[:2],
        *edge_case_documents(),
    ]
    hits_df = find_contamination(
        documents(spark, rows),
        create_local_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        10,
        shard_bytes,
    )
    assert collect_multiset(hits_df) == reference_hits(rows, BENCHMARK_ITEMS)


def test_hits_match_brute_force_on_stored_corpus(spark, medium_dir):
    docs_df = read_documents(spark, medium_dir)
    benchmark_df = read_with_stored_schema(spark, medium_dir, "benchmark")
    expected = reference_hits(
        docs_df.select("doc_id", "text").collect(), benchmark_df.collect()
    )
    assert any(hit_positions for _, _, hit_positions, _ in expected)
    assert collect_multiset(find_contamination(docs_df, benchmark_df)) == expected


def test_drops_only_contaminated_rows_and_handles_empty_inputs(spark):
    docs_df = documents(spark, CONTAMINATED_DOCUMENTS)
    benchmark_df = create_local_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [3, 5, 6]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(
        CONTAMINATED_DOCUMENTS
    )
    assert drop_contaminated(documents(spark, []), benchmark_df).isEmpty()
