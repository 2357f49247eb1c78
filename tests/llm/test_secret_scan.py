"""Tests for secret patterns, randomness checks and false discovery rate control. All credentials are fake."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import randomness, reports
from holdfast.llm.secret_scan import scan_secrets
from tests.llm.corpora import documents, edge_case_documents

ACCESS_KEY = "AKIA" + "MADEUP0" * 2 + "42"
HEX_KEY = "0123456789abcdef" * 2


def random_token(seed: int, encoding: str, length: int) -> str:
    return "".join(
        random.Random(seed).choices(randomness.ENCODINGS[encoding], k=length)
    )


def build_tokens(encoding: str, *tokens: str) -> randomness.Tokens:
    return randomness.Tokens.of(pa.array(tokens), randomness.ENCODINGS[encoding])


def scan_texts(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = sorted(scan_secrets(documents(spark, enumerate(texts))).collect())
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_known_patterns_return_spans_in_code_points(spark):
    expected = {
        '😀é PassWord\' :  "hunter2.x" end': [("assign", "PassWord' :  \"hunter2.x")],
        "apikey=12345 api_key=123456": [("assign", "api_key=123456")],
        "token=token: abcdefgh": [],
        "ſecret=abcdefgh toKen=abcdefgh secret\t=abcdefgh": [],
        f"x{ACCESS_KEY}. {ACCESS_KEY[:-1]}": [("access", ACCESS_KEY)],
        f"{HEX_KEY[:23]} {HEX_KEY[:24]}": [("hex", HEX_KEY[:24])],
        f"secret={HEX_KEY} token={ACCESS_KEY}": [
            ("assign", f"secret={HEX_KEY}"),
            ("hex", HEX_KEY),
            ("assign", f"token={ACCESS_KEY}"),
            ("access", ACCESS_KEY),
        ],
        "word " * 100_000 + "passwd:at-the-end": [("assign", "passwd:at-the-end")],
    }
    assert scan_texts(spark, list(expected)) == list(expected.values())


def test_flags_random_keys_and_ignores_nonrandom_tokens(spark):
    encodings = ["base62", "base64", "base64url", "base32", "upper_hex"]
    keys = [
        random_token(seed, encodings[seed % 5], 24 + seed % 40) for seed in range(200)
    ]
    nonrandom_tokens = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "news/2024/10/how-to-bake-sourdough-bread",
        "123e4567-e89b-12d3-a456-426614174000",
        "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "31415926535897932384626",
        "-" * 80,
    ]
    findings = scan_texts(
        spark, [f"use {token}, please" for token in keys + nonrandom_tokens]
    )
    assert sum(spans == [("random", key)] for spans, key in zip(findings, keys)) >= 196
    assert findings[len(keys) :] == [[]] * len(nonrandom_tokens)


def test_ignores_borderline_token_only_among_nonrandom_tokens_of_similar_length(spark):
    candidates = (random_token(seed, "base62", 24) for seed in range(100_000))
    borderline_token = next(
        token
        for token in candidates
        if 0.004 < build_tokens("base62", token).p_values()[0] < 0.006
    )
    keys = [random_token(seed, "base62", 24) for seed in range(5)]
    similar_length_tokens, longer_tokens = (
        [f"{'aaaaBBBB' * n_repeats}{n}" for n in range(40)] for n_repeats in (3, 9)
    )
    assert scan_texts(spark, [borderline_token, *keys, *longer_tokens])[0] == [
        ("random", borderline_token)
    ]
    assert scan_texts(spark, [borderline_token, *keys, *similar_length_tokens])[0] == []


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)]
)
def test_chi_squared_tail_matches_five_percent_critical_values(statistic, degrees):
    assert randomness.chi_squared_tail(statistic, degrees) == pytest.approx(
        0.05, abs=1e-4
    )


def test_each_randomness_check_detects_its_target_pattern():
    skewed_p_value, uniform_p_value = build_tokens(
        "hex", "0a" * 16, HEX_KEY
    ).uniformity_test(str)
    assert skewed_p_value < 1e-9 < uniform_p_value
    assert build_tokens("hex", "0a1b2c3d4e5f6a7b8c9d0e1f2a3b").runs_test()[0] < 1e-4
    assert build_tokens("hex", HEX_KEY).serial_correlation_test()[0] < 1e-3


def test_infers_smallest_matching_encoding():
    expected = {
        "0a1": "hex",
        "0A1": "upper_hex",
        "2Z7": "base32",
        "0z1": "base36",
        "0Z1": "upper_base36",
        "0zZ": "base62",
        "0z/Z": "base64",
        "0z_Z": "base64url",
        "0z_/Z": "",
        "Capital": "",
        "2024-10": "",
    }
    assert randomness.infer_encodings(pa.array(list(expected))).tolist() == list(
        expected.values()
    )


def test_batch_results_match_single_token_results():
    encodings = [*randomness.ENCODINGS, *["base62"] * 40]
    tokens = [
        random_token(seed, encodings[seed % 48], 20 + seed % 50) for seed in range(6000)
    ] + ["aB" * 500_000]
    inferred_encodings, p_values = randomness.judge(pa.array(tokens))
    for index in [*range(0, 6000, 37), 6000]:
        (encoding,), (p_value,) = randomness.judge(pa.array([tokens[index]]))
        assert (encoding, p_value) == (
            inferred_encodings[index],
            pytest.approx(p_values[index]),
        )
    assert np.mean(p_values < 0.01) < 0.03 and p_values[-1] < 1e-100


def test_report_counts_and_hashes_spans_for_edge_case_rows(spark, tmp_path):
    rows = [*edge_case_documents(), (1, f"token={HEX_KEY}"), (1, f"token={HEX_KEY}")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = reports.secret_findings(spark, str(tmp_path)).collect()
    serialised_spans = "assign:0:38,hex:6:38"
    digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
    assert len(report) == len(rows)
    assert [row for row in report if row.spans] == [
        (1, 1, 0, 1, digest, serialised_spans)
    ] * 2
    assert scan_texts(spark, []) == []


def test_report_hashes_full_match_spans_for_all_known_patterns(spark, tmp_path):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }

    def compute_expected(text: str) -> tuple:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                patterns.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        counts = (
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(len(patterns))
        )
        return (
            *counts,
            hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
        )

    # Fragments of fake credentials.
    keywords = [
        "password",
        "PASSWORD",
        "pAsswd",
        "Secret",
        "TOKEN",
        "toKen",
        "apikey",
        "Api_Key",
    ]
    fragments = [
        *keywords,
        *"==::  \"'é😀ſ\n\0",
        "abc",
        "hunter2",
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        HEX_KEY[:23],
        HEX_KEY,
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 30))
        for seed in range(5000)
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    report = sorted(reports.secret_findings(spark, str(tmp_path)).collect())
    assert [row[1:4] for row in report] == [
        compute_expected(text)[:3] for text in texts
    ]
    assert (
        sum(
            row.base_sha256 != compute_expected(text)[3]
            for row, text in zip(report, texts)
        )
        == 0
    )
