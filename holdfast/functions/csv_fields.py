"""Strict parsing of CSV records stored in string columns.

Spark's CSV reader requires one schema for all files and silently repairs invalid quoting. Here,
each input file has its own header, and malformed records must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from holdfast.functions.numbers import decimal_value, is_integer_text
from holdfast.functions.text import string_array_literal

# Null markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"

_TYPES_BY_WIDTH = ("integer", "float", "text")


def split_record(line: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is invalid."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_quoted(line), transform(fields, _unquote)
    )


def is_well_quoted(line: Column) -> Column:
    """Check whether the line's quoting is valid for :func:`split_record`."""
    return line.rlike(_RECORD_PATTERN)


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(field: Column) -> Column:
    """Replace values listed in :data:`MISSING_TOKENS` with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def inferred_type(field: Column) -> Column:
    """Return an aggregate that infers the column's type as ``integer``, ``float`` or ``text``.

    An integer column containing nulls is widened to ``float``, matching the type that pandas
    infers for the same file.
    """
    numeric_value = decimal_value(field)
    type_rank = (
        when(is_integer_text(field), 0)
        .when(field.isNull() | numeric_value.isNotNull(), 1)
        .otherwise(2)
    )
    return get(string_array_literal(_TYPES_BY_WIDTH), F.max(type_rank))
