"""Validate delivered CSV files against their own headers and parse their lines into rows.

All files are processed together as two tables: ``files``, keyed by ``file_id``, and ``lines``
with ``file_id``, ``line_no`` and ``line_text``. A single aggregation infers each file's layout,
which is then joined back to its lines, so a large file stays distributed across many tasks.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    arrays_overlap,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    when,
)

from holdfast.functions.csv_fields import inferred_type, null_if_missing, split_record
from holdfast.functions.features import (
    FEATURE_INPUTS,
    REQUIRED_INPUTS,
    build_derived_features,
)
from holdfast.functions.numbers import decimal_value, round_half_even, whole_number
from holdfast.functions.text import (
    matches_ignore_case,
    is_blank,
    quoted,
    standard_name,
    string_array_literal,
)
from holdfast.operators.cleaning import cast_features
from holdfast.operators.joins import lookup
from holdfast.schema import (
    CUSTOMER_ID,
    FEATURES,
    LABEL,
    REQUIRED_NAMES,
    INTEGER_FEATURES,
)
from holdfast.session import checkpoint

OK = "ok"
NOT_FOUND = "not_found"
MALFORMED = "malformed"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
LINE_KEY = ("file_id", "line_no")

_MAX_LISTED_IDS = 5_000


@dataclass(frozen=True)
class Deliveries:
    """Per-file validation results and the files' raw lines.

    ``verdicts`` has one row per file: its metadata columns, its layout, the header ``names`` used
    to look up its fields, ``missing_columns`` and ``outcome``.
    """

    verdicts: DataFrame
    lines: DataFrame

    @classmethod
    def judge(
        cls,
        files_df: DataFrame,
        lines_df: DataFrame,
        required: Sequence[str] = REQUIRED_NAMES,
        standardise: bool = False,
    ) -> "Deliveries":
        """Validate that each file parses fully, has data rows and contains every required column.

        Column names are compared verbatim unless ``standardise`` is set.
        """
        header = col("header")
        header_names = transform(header, standard_name) if standardise else header
        missing_columns = array_except(string_array_literal(required), "names")
        outcome = (
            when(isnull("header_line_no"), NOT_FOUND)
            .when(~col("is_readable"), MALFORMED)
            .when(col("n_rows") == 0, EMPTY)
            .when(size(missing_columns) > 0, MISSING_COLUMNS)
            .otherwise(OK)
        )
        validation_df = (
            files_df.join(infer_file_layouts(lines_df), "file_id", "left")
            .withColumn("names", when(col("is_readable"), header_names))
            .withColumns({"missing_columns": missing_columns, "outcome": outcome})
        )
        return cls(checkpoint(validation_df.drop("header")), lines_df)

    @classmethod
    def judge_for_scoring(
        cls, files_df: DataFrame, lines_df: DataFrame
    ) -> "Deliveries":
        """Validate that each file has all 19 feature columns, ignoring case and order."""
        return cls.judge(files_df, lines_df, FEATURES, standardise=True)

    def accepted(self) -> DataFrame:
        """Return the validation results of the accepted files."""
        return self.verdicts.filter(col("outcome") == OK)

    def refused(self) -> DataFrame:
        """Return the rejected files, with the reason in ``outcome`` and ``missing_columns``."""
        rejected_df = self.verdicts.filter(col("outcome") != OK)
        return rejected_df.drop("names", "header_line_no", "is_readable", "n_rows")

    def data_lines(self, **file_exprs: Column) -> DataFrame:
        """Parse accepted files' data lines into ``fields``, adding columns evaluated on ``verdicts``."""
        layout_df = self.accepted().select(
            "file_id",
            "header_line_no",
            *(expr.alias(name) for name, expr in file_exprs.items()),
        )
        return (
            _drop_blank_lines(lookup(self.lines, layout_df, "file_id", "inner"))
            .filter(col("line_no") > col("header_line_no"))
            .select(
                *LINE_KEY, *file_exprs, split_record(col("line_text")).alias("fields")
            )
        )

    def columns(self, names: Sequence[str], **file_exprs: Column) -> DataFrame:
        """Extract the named fields as string columns, with null for missing values or absent columns."""
        parsed_df = self.data_lines(
            positions=transform(string_array_literal(names), _field_index), **file_exprs
        )
        selected_fields = transform(
            "positions", lambda position: null_if_missing(get("fields", position))
        )
        return parsed_df.withColumn("picked", selected_fields).selectExpr(
            *LINE_KEY,
            *file_exprs,
            *(
                f"picked[{index}] AS {quoted(name.lower())}"
                for index, name in enumerate(names)
            ),
        )


def prune_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Filter lines by file ID, or by ID range for many files, so the scan can skip other deliveries."""
    file_ids = [
        str(row.file_id) for row in files_df.select("file_id").take(_MAX_LISTED_IDS + 1)
    ]
    if len(file_ids) <= _MAX_LISTED_IDS:
        return lines_df.filter(f"file_id IN ({', '.join(file_ids) or 'NULL'})")
    return lines_df.filter(
        col("file_id").between(
            *files_df.agg(F.min("file_id"), F.max("file_id")).first()
        )
    )


def infer_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return ``header``, ``header_line_no``, ``n_rows`` and ``is_readable`` for each non-blank file.

    The header is null if it cannot be parsed.
    """
    counts_df = _drop_blank_lines(lines_df).withColumn(
        "n_fields", array_size(split_record(col("line_text")))
    )
    summary_df = counts_df.groupBy("file_id").agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line_text", "line_no").alias("header_text"),
        (count("*") - 1).alias("n_rows"),
        (count("n_fields") == count("*")).alias("is_well_quoted"),
        F.max("n_fields").alias("max_fields"),
    )
    return summary_df.withColumn("header", split_record(col("header_text"))).select(
        "file_id",
        "header",
        "header_line_no",
        "n_rows",
        (col("is_well_quoted") & (col("max_fields") <= size("header"))).alias(
            "is_readable"
        ),
    )


def audit_deliveries(deliveries: Deliveries, keep: Sequence[str] = ()) -> DataFrame:
    """Report each file's validation result and, if accepted, its size, missing value count and churn rate."""
    non_null_fields = F.filter(
        "fields", lambda field: null_if_missing(field).isNotNull()
    )
    lines_df = deliveries.data_lines(churn_position=_field_index("Churn")).select(
        "file_id",
        size(non_null_fields).alias("n_present"),
        null_if_missing(get("fields", "churn_position")).alias("churn"),
    )
    churn = col("churn")
    churn_num = decimal_value(churn)
    churn_rate = when(
        count(churn_num) == count(churn),
        try_divide(100 * F.sum(churn_num), count(churn_num)),
    )
    churn_rate = churn_rate.otherwise(
        100 * count_if(churn.rlike(r"(?i)\Ayes\z")) / count("*")
    )
    file_stats_df = lines_df.groupBy("file_id").agg(
        F.sum("n_present").alias("n_present"),
        round_half_even(churn_rate, 2).alias("churn_rate_pct"),
    )
    is_accepted = col("outcome") == OK
    return deliveries.verdicts.join(file_stats_df, "file_id", "left").select(
        "file_id",
        *keep,
        "outcome",
        col("names").alias("source_columns"),
        "missing_columns",
        when(is_accepted, col("n_rows")).alias("n_rows"),
        when(is_accepted, size("names")).alias("n_cols"),
        (col("n_rows") * size("names") - col("n_present")).alias("n_missing"),
        "churn_rate_pct",
    )


def extract_raw_customers(
    deliveries: Deliveries, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse accepted files into the raw customer schema, plus the line key and file-level ``keep`` columns."""
    integer_casts = {
        name: whole_number(decimal_value(col(name))) for name in INTEGER_FEATURES
    }
    charge_cast = {"monthlycharges": decimal_value(col("monthlycharges"))}
    return deliveries.columns(REQUIRED_NAMES, **{c: col(c) for c in keep}).withColumns(
        integer_casts | charge_cast
    )


def extract_scoring_rows(deliveries: Deliveries) -> DataFrame:
    """Extract the customer ID and typed features from files validated for scoring."""
    return cast_features(deliveries.columns([CUSTOMER_ID, *FEATURES]))


def derived_per_file(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compute derived features for each parseable file's rows; null where the file lacks the input columns."""

    def has_required_inputs(feature: str) -> Column:
        conditions = (
            arrays_overlap("names", string_array_literal(group))
            for group in REQUIRED_INPUTS[feature]
        )
        return reduce(operator.and_, conditions)

    deliveries = Deliveries.judge(files_df, lines_df, required=(), standardise=True)
    input_flags = {
        f"has_{feature}": has_required_inputs(feature) for feature in REQUIRED_INPUTS
    }
    typed_df = cast_features(deliveries.columns(FEATURE_INPUTS, **input_flags))
    feature_exprs = build_derived_features({name: col(name) for name in FEATURE_INPUTS})
    return typed_df.select(
        *LINE_KEY,
        *(
            when(col(f"has_{name}"), expr).alias(name)
            for name, expr in feature_exprs.items()
        ),
    )


def column_types(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Infer the type and role of each column in every parseable file, using all of its values."""
    deliveries = Deliveries.judge(files_df, lines_df, required=())
    fields_df = (
        deliveries.data_lines(n_columns=size("names"))
        .select(
            "file_id",
            "fields",
            explode(sequence(lit(1), "n_columns")).alias("column_no"),
        )
        .withColumn("field", null_if_missing(try_element_at("fields", "column_no")))
    )
    types_df = fields_df.groupBy("file_id", "column_no").agg(
        count("field").alias("n_present"),
        count_if(isnull("field")).alias("n_missing"),
        inferred_type(col("field")).alias("inferred_type"),
    )
    names_df = deliveries.accepted().select(
        "file_id", posexplode("names").alias("position", "column_name")
    )
    role = (
        when(matches_ignore_case(col("column_name"), LABEL), "target")
        .when(col("inferred_type") == "text", "categorical")
        .otherwise("numeric")
    )
    return (
        names_df.select(
            "file_id", (col("position") + 1).alias("column_no"), "column_name"
        )
        .join(types_df, ["file_id", "column_no"])
        .withColumn("column_role", role)
    )


def standard_headers(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """List the raw and standardised column names of each parseable header, flagging name collisions."""
    std_names = col("standard")
    pos, reverse_pos = (
        array_position(names, col("standard_name"))
        for names in (std_names, reverse(std_names))
    )
    return (
        _parse_headers(files_df, lines_df)
        .select("*", posexplode(std_names).alias("position", "standard_name"))
        .select(
            "file_id",
            (col("position") + 1).alias("column_no"),
            get("header", "position").alias("raw_name"),
            "standard_name",
            (pos + reverse_pos <= size(std_names)).alias("collides"),
        )
    )


def scoring_columns(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Report the missing features and extra columns of each parseable header."""
    expected_features = string_array_literal(FEATURES)
    missing_features = array_except(expected_features, "standard")
    return _parse_headers(files_df, lines_df).select(
        "file_id",
        (size(missing_features) == 0).alias("scorable"),
        missing_features.alias("missing_features"),
        sort_array(array_except("standard", expected_features)).alias("extra_columns"),
    )


def _parse_headers(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    headers_df = (
        infer_file_layouts(lines_df)
        .join(files_df, "file_id", "left_semi")
        .dropna(subset=["header"])
    )
    return headers_df.select(
        "file_id", "header", transform("header", standard_name).alias("standard")
    )


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~is_blank(col("line_text")))


def _field_index(name: Column | str) -> Column:
    """Return the zero-based index of the first header field called ``name``, or -1 if absent."""
    return (array_position("names", name) - 1).cast("int")
