"""Numeric parsing and rounding. Invalid and non-finite values are parsed as null."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    get,
    lit,
    nanvl,
    regexp_extract_all,
    try_divide,
    when,
)
from pyspark.sql.types import StringType, StructField

from holdfast.functions.text import column, build_padded_pattern

_INTEGER_PATTERN = build_padded_pattern(r"[+-]?+[0-9]++")
_DECIMAL_PATTERN = build_padded_pattern(
    r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
)


def finite(number: Column) -> Column:
    """Return the number as a double, or null if it is NaN or infinite."""
    # Modulo infinity preserves finite values and turns the rest into NaN. Unlike CASE WHEN, it
    # evaluates ``number`` only once, which matters when the expression contains a regex.
    return nanvl(number % math.inf, lit(None))


def decimal_value(text: Column) -> Column:
    """Parse a decimal string such as `` 12.5`` or ``1e3`` as a double, or return null if invalid.

    A plain cast would also accept ``12d``, ``nan`` and hexadecimal notation.
    """
    matches = regexp_extract_all(text, lit(_DECIMAL_PATTERN))
    return finite(get(matches, 0).cast("double"))


def is_integer_text(text: Column) -> Column:
    """Check whether the trimmed string is an optional sign followed by ASCII digits."""
    return text.rlike(_INTEGER_PATTERN)


def parse_integer(text: Column, data_type: str = "long") -> Column:
    """Parse an integer string exactly, or return null if it is invalid or overflows ``data_type``."""
    return get(regexp_extract_all(text, lit(_INTEGER_PATTERN)), 0).try_cast(data_type)


def whole_number(number: Column) -> Column:
    """Cast to int, or return null if the number has a fractional part or overflows 32 bits."""
    return when(number % 1 == 0, number.try_cast("int"))


def as_number(field: StructField) -> Column:
    """Convert a numeric or string column to a finite double."""
    value = column(field.name)
    return (
        decimal_value(value)
        if isinstance(field.dataType, StringType)
        else finite(value)
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_even(number: Column, decimals: int) -> Column:
    """Round a value for reporting, with ties to even.

    Floating-point error is rounded away first so that the order in which partitions were summed
    cannot change how a tie is rounded.
    """
    return bround(bround(number, 13), decimals)
