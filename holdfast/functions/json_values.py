"""Strict JSON parsing using Spark's variant type, which preserves each value's JSON type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from holdfast.functions.numbers import decimal_value, finite

# Any JSON value can be cast to string, but only JSON strings can be cast to binary.
STRING_ONLY = "binary"

_ROOT_PATH = "$[0]"

# Spark's parser rejects numbers over 1,000 digits, keys over 50,000 characters and strings over 20 million.
_MIN_OVERSIZED_LENGTH = 1_000
# A number truncated to this many digits still exceeds the range and precision of a double.
_TRUNCATED_LENGTH = 320
_STRING_CHAR_PATTERN = r"""(?>[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})"""
# The parser also rejects 1,000 levels of nesting, so deep documents are parsed in bands of this many levels.
_LEVELS_PER_BAND = 500
_UP_TO_BRACKET_PATTERN = r"""(?s)(?>"(?>[^"\\]++|\\.)*+"?|[^\[\]{}"]++)*+[\[\]{}]?"""


def parse_strict(text: Column, known_keys: Sequence[str]) -> Column:
    """Parse ``text`` into a variant for :func:`read`, or null unless it is exactly one strict JSON value.

    Valid JSON can exceed the parser's limits, so long inputs that fail are retried with oversized
    keys, strings and numbers truncated (except values of ``known_keys``), and with arrays and
    objects at nesting depth 500 emptied.
    """
    bands = flatten(
        transform(array(_truncate_oversized_tokens(text, known_keys)), _split_by_depth)
    )

    def try_parse(document: Column, is_retry: Column) -> Column:
        retry_bands = when(
            document.isNull() & (octet_length(text) > _MIN_OVERSIZED_LENGTH), bands
        )
        parsed = transform(when(is_retry, retry_bands).otherwise(array(text)), _parse)
        all_valid = F.filter(
            array(parsed), lambda parts: forall(parts, lambda part: part.isNotNull())
        )
        return coalesce(document, get(get(all_valid, 0), 0))

    return aggregate(lit([False, True]), lit(None).cast("variant"), try_parse)


def _truncate_oversized_tokens(text: Column, known_keys: Sequence[str]) -> Column:
    """Truncate long tokens to their regex capture groups without changing whether the JSON is valid."""
    token_patterns = (
        rf'("(?:{"|".join(known_keys)})"\s*+:\s*+(?:"{_STRING_CHAR_PATTERN}*+"|[-+.eE0-9]++))',
        rf'("{_STRING_CHAR_PATTERN}{{0,{_TRUNCATED_LENGTH}}}+){_STRING_CHAR_PATTERN}*+(")',
        r'(?s:(".*+))',
        rf"([0-9]{{1,{_TRUNCATED_LENGTH}}}+)[0-9]*+",
    )
    return regexp_replace(text, "|".join(token_patterns), "$1$2$3$4$5")


def _split_by_depth(text: Column) -> Column:
    """Split JSON into one string per depth band, outermost first; all are valid if and only if ``text`` is.

    The text is split at each bracket that crosses a band boundary. Both sides keep that bracket, so
    the outer band gets an empty container and the inner band gets an array of complete containers.
    """

    def make_split_point(position: Column, band: Column) -> Column:
        return struct(position.alias("position"), band.alias("band"))

    def make_state(position: Column, depth: Column, split_points: Column) -> Column:
        return struct(
            position.alias("position"), depth.alias("depth"), split_points.alias("cuts")
        )

    def update_state(state: Column, chunk: Column) -> Column:
        last_char = right(chunk, lit(1))
        position = state.position + length(chunk)
        depth = state.depth + when(last_char.isin("[", "{"), 1).when(
            last_char.isin("]", "}"), -1
        ).otherwise(0)
        prev_band, next_band = (
            (level / _LEVELS_PER_BAND).cast("int") for level in (state.depth, depth)
        )
        split_points = when(prev_band == next_band, state.cuts).otherwise(
            concat(state.cuts, array(make_split_point(position, next_band)))
        )
        return make_state(position, depth, split_points)

    def build_bands(final_state: Column) -> Column:
        def build_band_json(band: Column) -> Column:
            def extract_segment(start: Column, index: Column) -> Column:
                end = coalesce(
                    get(final_state.cuts, index + 1),
                    make_split_point(final_state.position, band),
                )
                segment = substring(
                    text, start.position, end.position - start.position + 1
                )
                return when(
                    start.band == band,
                    concat_ws("", segment, when(end.band < band, ",")),
                )

            return concat_ws(
                "",
                when(band != 0, "["),
                transform(final_state.cuts, extract_segment),
                when(band != 0, "0]"),
            )

        return transform(array_distinct(final_state.cuts.band), build_band_json)

    initial_state = make_state(lit(0), lit(0), array(make_split_point(lit(1), lit(0))))
    return aggregate(
        regexp_extract_all(text, lit(_UP_TO_BRACKET_PATTERN), 0),
        initial_state,
        update_state,
        build_bands,
    )


def _parse(text: Column) -> Column:
    # Spark stops parsing after the first value and would accept ``{} junk``. To reject trailing
    # content, wrap the text in an array and verify a checksum appended as the second element.
    checksum = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))
    verified = F.filter(
        array(wrapped),
        lambda document: try_variant_get(document, "$[1]", "string") == checksum,
    )
    return get(verified, 0)


def read(document: Column, data_type: str, path: str = "") -> Column:
    """Extract the value at ``path`` (e.g. ``.customers``) as ``data_type``, with null where the cast fails."""
    return try_variant_get(document, _ROOT_PATH + path, data_type)


def has_value(document: Column, path: Column) -> Column:
    """Check whether the path exists, even if its value is JSON null."""
    return isnotnull(
        try_variant_get(document, concat(lit(_ROOT_PATH), path), "variant")
    )


def as_double(value: Column) -> Column:
    """Convert a finite number, decimal string or boolean to a double; return null for anything else."""
    text = try_variant_get(value, "$", STRING_ONLY).cast("string")
    return when(text.isNull(), finite(try_variant_get(value, "$", "double"))).otherwise(
        decimal_value(text)
    )
