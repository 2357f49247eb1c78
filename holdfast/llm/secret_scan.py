"""Detect credentials in documents by matching known patterns and testing other long tokens for randomness.

Each long token gets a p-value from the tests in :mod:`holdfast.llm.randomness`. It is classified as
ordinary text only if the Benjamini-Hochberg procedure rejects the hypothesis that it is random, which
bounds the fraction of real keys among those tokens. The tests gain power with length, so the procedure
is stratified by encoding and length bucket, over the distinct tokens of the whole corpus.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)
from xxhash import xxh3_64_intdigest

from holdfast.llm import randomness
from holdfast.llm.documents import doc_id
from holdfast.llm.tasks import map_texts
from holdfast.session import stage_as_parquet

SECRET_KINDS = ("assign", "access", "hex", "random")

# Each kind maps to a regex that captures the secret, and the minimum length of that capture group.
_KEYWORD_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
_PATTERNS = {
    "assign": (
        re.compile(
            _KEYWORD_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
_LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
_PADDED_TOKEN_PATTERN = re.compile(f"({_LONG_TOKEN_PATTERN})={{0,2}}")

# P-values are rounded up to 2^(-level / 8) to keep the corpus-wide histogram small.
_LEVELS_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-64
_FINDINGS_TYPE = """struct<
    matches array<struct<kind string, start long, end long>>,
    tokens array<struct<start long, end long, stratum string, level int, hash long>>>"""


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` per row; each span is ``kind, start, end`` in code points, end exclusive.

    The kinds are ``assign`` (a password, secret, token or API key, from the keyword to the end of its
    value), ``access`` (a cloud access key id), ``hex`` (24 or more hex digits) and ``random`` (any
    other token of 20 or more characters whose randomness is not rejected). Spans of different kinds
    may overlap. They are sorted by start, then by kind in the order above.

    Texts are scanned in full, and null or empty texts have no spans. Rows with null or duplicate ids
    are scanned normally, empty input returns no rows, and other columns are ignored.
    """
    findings = map_texts(docs.sparkSession, _scan_batch, _FINDINGS_TYPE).alias(
        "findings"
    )
    scanned = stage_as_parquet(
        docs.select(doc_id(), findings).select("doc_id", "findings.*")
    )
    cutoffs = _compute_fdr_cutoffs(
        scanned.select(inline("tokens")), false_discovery_rate
    )

    def to_span(token: Column) -> Column:
        return struct(
            lit("random").alias("kind"),
            token.start.alias("start"),
            token.end.alias("end"),
        )

    def with_sort_key(span: Column) -> Column:
        return struct(
            span.start,
            array_position(lit(list(SECRET_KINDS)), span.kind),
            span.alias("span"),
        )

    random_tokens = F.filter(
        "tokens",
        lambda token: coalesce(token.level < cutoffs[token.stratum], lit(True)),
    )
    spans = concat("matches", transform(random_tokens, to_span))
    return scanned.select(
        "doc_id", sort_array(transform(spans, with_sort_key))["span"].alias("spans")
    )


def _compute_fdr_cutoffs(tokens: DataFrame, fdr: float) -> Column:
    """Map each stratum to the lowest level at which randomness is rejected; there are at most a few hundred strata."""
    histogram = (
        tokens.select("stratum", "level", "hash")
        .distinct()
        .groupBy("stratum", "level")
        .count()
    )
    window = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(window)
    p_value = F.pow(0.5, col("level") / _LEVELS_PER_HALVING)
    rejected = histogram.withColumn(
        "is_rejected", p_value <= fdr * rank_fraction
    ).filter("is_rejected")
    cutoffs = rejected.groupBy("stratum").min("level").collect()
    return create_map(*(lit(value) for row in cutoffs for value in row)).cast(
        "map<string, int>"
    )


def _scan_batch(texts: pa.Array) -> list[tuple[list, list]]:
    findings, candidates = [([], []) for _ in range(len(texts))], []
    # Every match contains a keyword or a long token, and this prefilter rules out most texts far faster than ``re``.
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, f"{_KEYWORD_PATTERN}|{_LONG_TOKEN_PATTERN}")
    ).to_pylist():
        text = texts[row].as_py().decode(errors="replace")
        matches, _ = findings[row]
        matches += _find_pattern_matches(text)
        candidates += [
            (row, *match.span(), match[1].encode())
            for match in _find_unmatched_tokens(text, matches)
        ]

    encodings, p_values = randomness.judge(
        pa.array([token for *_, token in candidates], pa.binary())
    )
    levels = (
        -_LEVELS_PER_HALVING * np.log2(np.maximum(p_values, _MIN_P_VALUE))
    ).astype(int)
    for (row, start, end, token), encoding, level in zip(
        candidates, encodings.tolist(), levels.tolist()
    ):
        if encoding:
            (_, scored_tokens), stratum = (
                findings[row],
                f"{encoding}:{len(token).bit_length()}",
            )
            scored_tokens.append(
                (start, end, stratum, level, xxh3_64_intdigest(token) - 2**63)
            )
    return findings


def _find_pattern_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )


def _find_unmatched_tokens(
    text: str, matches: list[tuple[str, int, int]]
) -> Iterator[re.Match]:
    """Yield the long tokens that are not fully covered by any pattern match."""
    matched_spans = sorted((start, end) for _, start, end in matches)
    max_ends = [0, *accumulate((end for _, end in matched_spans), max)]
    for token_match in _PADDED_TOKEN_PATTERN.finditer(text):
        if max_ends[
            bisect_right(matched_spans, (token_match.start(), math.inf))
        ] < token_match.end(1):
            yield token_match
