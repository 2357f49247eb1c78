"""String matching that ignores case and surrounding whitespace, including all Unicode whitespace."""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit, lower, regexp_replace

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return expr(quoted(name))


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, avoiding the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def build_padded_pattern(pattern: str) -> str:
    """Build an anchored regex that matches ``pattern`` with optional surrounding whitespace."""
    return rf"\A{_WHITESPACE_PATTERN}*+({pattern}){_WHITESPACE_PATTERN}*+\z"


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return text.rlike(build_padded_pattern(""))


def matches_ignore_case(text: Column, *words: str) -> Column:
    """Check whether the trimmed, lowercased string is one of ``words``, which must be lowercase ASCII."""
    # ASCII case-insensitive matching avoids a lowercased copy of every value. The Kelvin sign is
    # the only non-ASCII character that lowercases to an ASCII letter.
    alternatives = "|".join(
        re.escape(word).replace("k", "[k\N{KELVIN SIGN}]") for word in words
    )
    return text.rlike("(?i)" + build_padded_pattern(alternatives))


def standard_name(name: Column) -> Column:
    """Trim and lowercase a header name, replacing runs of whitespace and hyphens with ``_``."""
    trimmed = regexp_replace(
        name, rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )
    return regexp_replace(lower(trimmed), rf"[{_WHITESPACE_PATTERN}-]+", "_")


def standardise_column_name(name: str) -> str:
    """Apply the :func:`standard_name` rules to a column name from a DataFrame schema."""
    return re.sub(r"[\s-]+", "_", name.strip().lower())
