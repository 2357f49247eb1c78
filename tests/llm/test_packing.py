"""Tests for the cutting-stock solver and lossless sequence packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from holdfast.llm import cutting_stock, reports
from holdfast.llm.packing import assemble_sequences, pack_documents
from holdfast.llm.tokenization import SharedTokenizer
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_documents,
    reference_tokenizer,
    random_text,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer.load(spark, reports.PACKING_TOKENIZER)


def test_column_generation_finds_optimum_of_textbook_problem():
    sizes = np.array([14, 31, 36, 45])
    counts = np.array([211, 395, 610, 97])
    assert cutting_stock.solve_lp_relaxation(sizes, counts * 10, 100)[
        1
    ].sum() == pytest.approx(4522.5)
    assert (
        sum(n_bins for _, n_bins in cutting_stock.solve(sizes, counts * 4, 100)) == 1809
    )


@pytest.mark.parametrize(
    ("smallest", "largest", "most"),
    [(1, 128, 3), (60, 110, 10**4), (60, 110, 10**10), (1, 9, 99)],
)
def test_patterns_meet_demand_exactly_with_low_waste(smallest, largest, most):
    sizes = np.arange(smallest, largest + 1)
    counts = np.random.default_rng(0).integers(1, most + 1, len(sizes))
    plan = cutting_stock.solve(sizes, counts, 256)
    assert sum(pattern * n_bins for pattern, n_bins in plan).tolist() == counts.tolist()
    assert all(pattern @ sizes <= 256 for pattern, _ in plan)
    assert sum(n_bins for _, n_bins in plan) <= 1.005 * (sizes @ counts) / 256 + 2


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, tokenizer):
    rows = [*edge_case_documents(), *((n, random_text(n, n)) for n in range(90))]
    reference = reference_tokenizer(reports.PACKING_TOKENIZER)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (*reference.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, start, len(token_ids), token_ids[start : start + 200])
            for start in range(0, len(token_ids), 200)
        )

    pieces_df = pack_documents(
        documents(spark, rows), tokenizer, end_id=1, sequence_length=200
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, -1, 200).collect()
    }
    actual = Counter()
    tokens_per_sequence = defaultdict(int)
    for piece in pieces_df.orderBy("offset").collect():
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
        token_ids = sequences[piece.sequence_id].input_ids[piece.offset :][
            : piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
        actual[piece.doc_id, piece.start, piece.doc_tokens, tuple(token_ids)] += 1
    assert actual == expected
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(tokens_per_sequence.values()) == 200
    )
    assert collect_multiset(
        pack_documents(documents(spark, rows[::-1], 1), tokenizer, 1, 200)
    ) == collect_multiset(pieces_df)


@pytest.mark.parametrize(
    ("n_empty_texts", "expected"),
    [(0, []), (3, [[1, 1, 1, 0, 0, 0, 0, 0]]), (4, [[1, 1, 1, 1]])],
)
def test_pads_sequence_unless_length_is_power_of_two(
    spark, tokenizer, n_empty_texts, expected
):
    pieces_df = pack_documents(
        documents(spark, [(7, "")] * n_empty_texts),
        tokenizer,
        end_id=1,
        sequence_length=8,
    )
    assert [
        row.input_ids for row in assemble_sequences(pieces_df, 0, 8).collect()
    ] == expected


def test_packs_stored_corpus_with_under_one_percent_padding(spark, medium_dir):
    pieces_df = reports.packed_pieces(spark, medium_dir)
    assert (
        pieces_df.selectExpr(
            "sum(length) / count(DISTINCT sequence_id) / 2048"
        ).first()[0]
        > 0.99
    )
