"""Detect benchmark contamination in documents with a Wu-Manber search for the benchmark's word n-grams (windows).

Documents and benchmark items are normalized to words surrounded by single spaces, so matching a
window reduces to a byte substring search. The search scans the corpus without a shuffle.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)

from holdfast.llm.tasks import map_texts, text_bytes
from holdfast.llm.wu_manber import Matcher
from holdfast.operators.joins import lookup
from holdfast.operators.ordering import with_running_totals
from holdfast.session import stage_as_parquet

# In each Python worker, a shard's index uses about 40 times as much memory as the shard's text.
DEFAULT_SHARD_BYTES = 4 * 1024 * 1024

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
_HITS_TYPE = "struct<n_words long, hit_words array<int>, item_ids array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id, n_words``, sorted ``hit_words`` positions and sorted matching ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lowercased.
    A window is ``window_words`` consecutive words of a benchmark item (``item_id, text``), or the
    whole item if it is shorter. A word is a hit if it falls inside any match of any window.

    The benchmark is broadcast in shards of at most ``shard_bytes`` plus one item, and each shard
    requires one scan of the documents.

    Null text in either input has no words. Item ids are cast to strings, with null as the empty string,
    and rows sharing an id count as one item. Documents with null or duplicate ids are checked normally.
    An empty benchmark produces no hits, empty ``docs`` produces no rows, and other columns are ignored.
    """
    with_hits = _with_hits(
        docs.select("doc_id", "text"), benchmark, window_words, shard_bytes
    )
    return with_hits.select(col("row.doc_id").cast("long").alias("doc_id"), "hits.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` reports no hits."""
    return (
        _with_hits(docs, benchmark, window_words, shard_bytes)
        .filter("size(hits.hit_words) = 0")
        .select("row.*")
    )


class _WindowSearch:
    """Search index over benchmark windows; call it with a batch of texts to get the hits for each text."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window_words: int) -> None:
        self._items_of = defaultdict(list)
        for item_id, text in items:
            words = _words(bytes(text))
            for start in range(max(len(words) - window_words + 1, 1) if words else 0):
                self._items_of[
                    _join_and_pad(words[start : start + window_words])
                ].append(item_id)
        self._matcher = Matcher(self._items_of)

    def __call__(self, texts: pa.Array) -> list[tuple[int, list[int], list[str]]]:
        n_words, lines = [], []
        for words in map(_words, texts.to_pylist()):
            n_words.append(len(words))
            lines.append(_join_and_pad(words) + b"\n")
        line_starts = [0, *accumulate(map(len, lines))]
        matches_by_row = [[] for _ in lines]
        for start, window in self._matcher.find(b"".join(lines)):
            row = bisect_right(line_starts, start) - 1
            matches_by_row[row].append((start - line_starts[row], window))
        return [
            (count, *self._hits(line, matches))
            for count, line, matches in zip(n_words, lines, matches_by_row)
        ]

    def _hits(
        self, line: bytes, matches: list[tuple[int, bytes]]
    ) -> tuple[list[int], list[str]]:
        if not matches:
            return [], []
        starts, windows = zip(*matches)
        start_words = np.searchsorted(
            np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" ")), starts
        ).tolist()
        hit_words = {
            start + i
            for start, window in zip(start_words, windows)
            for i in range(window.count(b" ") - 1)
        }
        return sorted(hit_words), sorted(
            {item_id for window in set(windows) for item_id in self._items_of[window]}
        )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``hits`` merged across all shards."""
    rows = docs.select(
        struct("*").alias("row"), sha2(text_bytes(), 256).alias("digest")
    )
    first_shard_hits, *other_shard_hits = _iter_shard_hits(
        benchmark, window_words, shard_bytes
    )
    with_hits = rows.withColumn("hits", first_shard_hits)
    if not other_shard_hits:
        return with_hits
    # Scan once per remaining shard so that no task loads two shards, and stage results only for matching texts.
    accumulated = None
    for shard_hits in other_shard_hits:
        matched = (
            rows.select("digest", shard_hits.alias("more"))
            .filter("size(more.hit_words) > 0")
            .distinct()
        )
        if accumulated is not None:
            joined = accumulated.withColumnRenamed("more", "hits").join(
                matched, "digest", "full"
            )
            matched = joined.select("digest", _merge_hits().alias("more"))
        accumulated = stage_as_parquet(matched)
    return lookup(with_hits, accumulated, "digest").withColumn("hits", _merge_hits())


def _merge_hits() -> Column:
    merged_arrays = (
        sort_array(array_union(f"hits.{name}", f"more.{name}")).alias(name)
        for name in ("hit_words", "item_ids")
    )
    both_present = isnotnull("hits") & isnotnull("more")
    return when(both_present, struct("hits.n_words", *merged_arrays)).otherwise(
        coalesce("hits", "more")
    )


def _iter_shard_hits(
    benchmark: DataFrame, window_words: int, shard_bytes: int
) -> Iterator[Column]:
    """Yield a column of hits in ``row.text`` for each benchmark shard; there is always at least one shard."""
    spark = benchmark.sparkSession
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = stage_as_parquet(
        benchmark.select(
            item_id, text_bytes().alias("text"), lit(0).alias("suite")
        ).distinct()
    )
    with_totals = with_running_totals(
        items,
        ["suite"],
        ["item_id", sha2("text", 256)],
        {"bytes": octet_length("text")},
    )
    shards = with_totals.selectExpr(
        "item_id",
        "text",
        f"(bytes_so_far - octet_length(text)) DIV {shard_bytes} AS shard",
    )
    for shard in [row.shard for row in shards.select("shard").distinct().collect()] or [
        0
    ]:
        shard_items = shards.filter(col("shard") == shard).drop("shard").collect()
        search = spark.sparkContext.broadcast(_WindowSearch(shard_items, window_words))
        yield map_texts(
            spark,
            lambda texts, search=search: search.value(texts),
            _HITS_TYPE,
            "row.text",
        )
