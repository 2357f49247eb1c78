"""Validate logged scoring requests and extract their records.

Each request is parsed and validated within its own row, so this needs no shuffle and runs unchanged
on streaming DataFrames. Only the records of valid requests are exploded into separate rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    negative,
    posexplode_outer,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from holdfast import defaults
from holdfast.functions import json_values
from holdfast.functions.numbers import decimal_value, whole_number
from holdfast.functions.text import string_array_literal
from holdfast.operators.projection import with_pushdown_barrier
from holdfast.operators.validation import (
    MISSING,
    ABOVE_MAXIMUM,
    BELOW_MINIMUM,
    range_error,
)
from holdfast.schema import (
    FEATURE_MAXIMUM,
    FEATURE_TYPES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    INTEGER_FEATURES,
)
from holdfast.session import apply_defaults

SINGLE, BATCH = "/predict", "/predict-batch"
PATH_SEPARATOR = " → "

JSON_INVALID = "json_invalid"
WRONG_TYPE = "wrong_type"
TOO_SHORT = "too_short"
MESSAGES = {
    MISSING: "This field is required.",
    JSON_INVALID: "The body is not valid JSON.",
    WRONG_TYPE: "This value does not have the type that the field needs.",
    TOO_SHORT: "The list needs at least one customer.",
    BELOW_MINIMUM: "The number must be at least 0.",
    ABOVE_MAXIMUM: "The number must be at most 1.",
}

_UNREADABLE = "unreadable"
_RAW_FIELD_TYPES = dict.fromkeys(
    TEXT_FEATURES, json_values.STRING_ONLY
) | dict.fromkeys(NUMERIC_FEATURES, "variant")
_RAW_RECORD_TYPE = f"struct<{', '.join(f'{name} {data_type}' for name, data_type in _RAW_FIELD_TYPES.items())}>"


def filter_scoring_requests(log_df: DataFrame, *endpoints: str) -> DataFrame:
    """Filter the request log to the given endpoints, defaulting to both scoring endpoints."""
    return log_df.filter(col("endpoint").isin(*(endpoints or (SINGLE, BATCH))))


def deduplicate_requests(log_df: DataFrame, *endpoints: str) -> DataFrame:
    """Apply :func:`filter_scoring_requests` and deduplicate by ``request_id``."""
    return filter_scoring_requests(log_df, *endpoints).dropDuplicates(["request_id"])


def validate(requests_df: DataFrame) -> DataFrame:
    """Add each request's field ``errors``. Valid requests get ``threshold`` and ``records``, and a null payload.

    Unless configured otherwise in the session, duplicate JSON keys are allowed and the last value is used.
    """
    apply_defaults(
        requests_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    document = col("_document")
    is_batch = col("endpoint") == BATCH
    body = json_values.read(document, "struct<threshold variant>")
    raw_records = when(
        is_batch, json_values.read(document, f"array<{_RAW_RECORD_TYPE}>", ".customers")
    ).when(body.isNotNull(), array(json_values.read(document, _RAW_RECORD_TYPE)))
    threshold = (
        when(
            is_batch & body["threshold"].isNotNull(),
            json_values.as_double(body["threshold"]),
        )
        .when(
            ~is_batch & isnotnull("threshold_param"),
            decimal_value(col("threshold_param")),
        )
        .otherwise(defaults.THRESHOLD)
    )
    parsed_df = requests_df.withColumn(
        "_document",
        json_values.parse_strict(col("payload"), [*_RAW_FIELD_TYPES, "threshold"]),
    )
    typed_df = parsed_df.withColumns(
        {"records": transform(raw_records, _cast_record), "threshold": threshold}
    )
    errors = concat(
        _request_errors(document, body, is_batch), _record_errors(document, is_batch)
    )
    is_valid = size("errors") == 0
    keep_conditions = {"threshold": is_valid, "records": is_valid, "payload": ~is_valid}
    validated_df = with_pushdown_barrier(typed_df, "errors", errors).drop("_document")
    return validated_df.withColumns(
        {
            name: when(condition, col(name))
            for name, condition in keep_conditions.items()
        }
    )


def explode_field_errors(validated_df: DataFrame) -> DataFrame:
    """Return one row per field error: ``request_id``, ``field``, ``error_type`` and ``message``."""
    return validated_df.select("request_id", inline("errors"))


def rejects(validated_df: DataFrame) -> DataFrame:
    """Return the rejected requests as logged, with their errors."""
    return validated_df.filter(size("errors") > 0).drop("records", "threshold")


def items(validated_df: DataFrame) -> DataFrame:
    """Explode requests into one row per record, with its ``item_no`` and typed features.

    A rejected request produces a single row with null features and ``n_errors`` above 0.
    """
    request_columns = [
        name
        for name in validated_df.columns
        if name not in ("payload", "records", "errors")
    ]
    value_exprs = {
        name: f"record.texts[{index}]" for index, name in enumerate(TEXT_FEATURES)
    }
    value_exprs |= {
        name: f"record.numbers[{index}]" for index, name in enumerate(NUMERIC_FEATURES)
    }
    feature_exprs = (
        f"cast({value_exprs[name]} AS {data_type}) AS {name}"
        for name, data_type in FEATURE_TYPES.items()
    )
    return (
        validated_df.selectExpr(*request_columns, "size(errors) AS n_errors", "records")
        .selectExpr(
            *request_columns,
            "n_errors",
            "posexplode_outer(records) AS (position, record)",
        )
        .selectExpr(
            *request_columns,
            "n_errors",
            "coalesce(position, 0) AS item_no",
            *feature_exprs,
        )
    )


def records(validated_df: DataFrame) -> DataFrame:
    """Return the :func:`items` of valid requests only."""
    return items(validated_df).filter(col("n_errors") == 0)


def summarise_errors_by_caller(validated_df: DataFrame) -> DataFrame:
    """Count each caller's requests, rejections and accepted records, and find its most frequent field error."""
    n_records = coalesce(array_size("records"), lit(0))
    errors_df = validated_df.select(
        "caller_id", n_records.alias("n_records"), "errors"
    ).select(
        "caller_id", "n_records", posexplode_outer("errors").alias("position", "error")
    )
    field_name = regexp_extract(
        "error.field", rf"([a-z]+)(?:{PATH_SEPARATOR}[0-9]+)?$", 1
    )
    error_counts_df = errors_df.groupBy(
        "caller_id", field_name.alias("field"), "error.error_type"
    ).agg(
        count_if(isnull("position")).alias("n_valid"),
        count_if(col("position") == 0).alias("n_rejected"),
        F.sum("n_records").alias("n_records"),
        count("position").alias("n_errors"),
    )
    top_error = F.min(struct(negative("n_errors"), "field", "error_type"))
    return error_counts_df.groupBy("caller_id").agg(
        (F.sum("n_valid") + F.sum("n_rejected")).alias("n_requests"),
        F.sum("n_rejected").alias("n_rejected"),
        F.sum("n_records").alias("n_records"),
        top_error["field"].alias("top_field"),
        top_error["error_type"].alias("top_error_type"),
        F.max("n_errors").alias("top_count"),
    )


def _cast_record(sent: Column) -> Column:
    """Cast a raw record to ``texts`` and ``numbers``. Missing or mistyped fields and non-object records become null."""
    texts = array(*(sent[name] for name in TEXT_FEATURES)).cast("array<string>")
    numbers = transform(
        array(*(sent[name] for name in NUMERIC_FEATURES)), json_values.as_double
    )
    return when(isnotnull(sent), struct(texts.alias("texts"), numbers.alias("numbers")))


def _request_errors(document: Column, body: Column, is_batch: Column) -> Column:
    """Return the request-level errors for the body, the customer list and the threshold."""
    body_error = (
        when(isnull("payload") | (col("payload") == ""), MISSING)
        .when(document.isNull(), JSON_INVALID)
        .when(body.isNull(), WRONG_TYPE)
    )
    customers_error = (
        when(~is_batch | body.isNull() | (array_size("records") > 0), None)
        .when(isnotnull("records"), TOO_SHORT)
        .otherwise(_unreadable_error_type(document, lit(".customers")))
    )
    threshold_error = when(isnull("threshold"), WRONG_TYPE).otherwise(
        range_error(col("threshold"), 1.0)
    )
    return array_compact(
        array(
            _build_error(body_error, "body"),
            _build_error(customers_error, "body", "customers"),
            _build_error(
                threshold_error, when(is_batch, "body").otherwise("query"), "threshold"
            ),
        )
    )


def _record_errors(document: Column, is_batch: Column) -> Column:
    """Return the record-level errors: a type error for a non-object record, otherwise one per invalid field."""
    feature_names = string_array_literal([*TEXT_FEATURES, *NUMERIC_FEATURES])

    def validate_record(record: Column, position: Column) -> Column:
        error_path = when(is_batch, _path("body", "customers", position)).otherwise(
            "body"
        )
        json_path = when(
            is_batch, format_string(".customers[%d].", position)
        ).otherwise(".")

        def build_field_error(error_type: Column, index: Column) -> Column:
            name = get(feature_names, index)
            resolved_type = when(
                error_type == _UNREADABLE,
                _unreadable_error_type(document, concat(json_path, name)),
            ).otherwise(error_type)
            return when(
                isnotnull(error_type), _build_error(resolved_type, error_path, name)
            )

        field_errors = array_compact(
            transform(_field_error_types(record), build_field_error)
        )
        return when(
            isnull(record), array(_build_error(lit(WRONG_TYPE), error_path))
        ).otherwise(field_errors)

    return coalesce(flatten(transform("records", validate_record)), array())


def _field_error_types(record: Column) -> Column:
    """Return each feature's error type (unreadable or out of range) or null, with text features before numeric."""

    def check_numeric_field(index: int, name: str) -> Column:
        number = get(record["numbers"], index)
        value = whole_number(number) if name in INTEGER_FEATURES else number
        return when(isnull(value), _UNREADABLE).otherwise(
            range_error(number, FEATURE_MAXIMUM.get(name))
        )

    text_errors = transform(
        record["texts"], lambda text: when(isnull(text), _UNREADABLE)
    )
    return concat(
        text_errors,
        array(
            *(
                check_numeric_field(index, name)
                for index, name in enumerate(NUMERIC_FEATURES)
            )
        ),
    )


def _unreadable_error_type(document: Column, json_path: Column) -> Column:
    return when(json_values.has_value(document, json_path), WRONG_TYPE).otherwise(
        MISSING
    )


def _build_error(error_type: Column, *path_segments: Column | str) -> Column:
    messages = map_from_arrays(
        string_array_literal(MESSAGES), string_array_literal(MESSAGES.values())
    )
    error = struct(_path(*path_segments), error_type, messages[error_type])
    return when(
        isnotnull(error_type),
        error.cast("struct<field string, error_type string, message string>"),
    )


def _path(*segments: Column | str) -> Column:
    return concat_ws(PATH_SEPARATOR, *map(lit, segments))
