"""Small synthetic corpora covering common operator edge cases."""

import os
import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from holdfast.session import create_local_dataframe

Document = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' output and intermediate columns.
COLLIDING_COLUMNS = (
    "row",
    "row_key",
    "digest",
    "kept",
    "score",
    "fingerprint",
    "hits",
    "more",
    "spans",
    "start",
    "length",
    "ids",
    "n_tokens",
    "count",
    "label",
    "quality",
    "one_stays",
    "origin",
    "first",
    "turns",
    "_lane",
    "odd.name",
)


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=n_words)
    )


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank, very long and non-ASCII texts, with null, negative and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "One"),
        (904, "ÉTÉ été no-break space 日本語 😀\x00nul\x1cfile"),
        (905, random_text(905, 30_000)),
        (906, random_text(906, 60)),
        (906, random_text(906, 60)),
        (906, random_text(907, 60)),
        (None, random_text(908, 60)),
        (None, random_text(909, 60)),
        (909, random_text(909, 60)),
        (None, None),
        (-(2**62), "two  words"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``rows``, including :data:`COLLIDING_COLUMNS`."""
    return with_colliding_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
            n_partitions
        )
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add :data:`COLLIDING_COLUMNS` to ``df``."""
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples, converting lists to tuples."""
    rows = df.select(*columns or ["*"]).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs ascending with nulls last."""
    return doc_id is None, doc_id or 0


def reference_tokenizer(name: str) -> Tokenizer:
    """Load a Hugging Face tokenizer as the reference for encoding whole texts."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    tokenizer.encode_special_tokens = True
    return tokenizer
