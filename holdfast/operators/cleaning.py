"""Clean raw customer data: standardise column names, deduplicate, cast features and parse a 0/1 label."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import NumericType, StringType, StructField

from holdfast.errors import InvalidInputError
from holdfast.functions.numbers import as_number, decimal_value
from holdfast.functions.text import (
    column,
    matches_ignore_case,
    is_blank,
    quoted,
    standardise_column_name,
)
from holdfast.operators.statistics import unpivot_columns
from holdfast.operators.validation import require_columns
from holdfast.schema import (
    CUSTOMER_ID,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from holdfast.session import stage_as_parquet


@dataclass(frozen=True)
class Customers:
    """Deduplicated customers: ``labelled`` rows are typed and staged, while ``unlabelled`` rows remain raw."""

    labelled: DataFrame
    unlabelled: DataFrame


def prepare_customers(
    raw_df: DataFrame,
    target: str = LABEL,
    require_target: bool = True,
    unread: Sequence[str] = (),
) -> Customers:
    """Standardise column names, drop exact duplicates, and split into labelled and unlabelled rows.

    If ``require_target`` is False and the target column is missing, all rows go into ``labelled``.
    The ``unread`` columns are dropped before deduplication, except in the unlabelled rows.
    """
    renamed_df = standardise_columns(raw_df)
    pruned_df = renamed_df.drop(*unread)
    if target not in renamed_df.columns and not require_target:
        return Customers(
            stage_as_parquet(cast_features(pruned_df.distinct())), renamed_df.limit(0)
        )
    require_columns(renamed_df, [target])
    label = parse_label(renamed_df.schema[target])
    labelled_df = cast_features(
        pruned_df.filter(label.isNotNull()).distinct(), exclude=[target]
    ).withColumn(target, label)
    return Customers(
        stage_as_parquet(labelled_df), renamed_df.filter(label.isNull()).distinct()
    )


def standardise_columns(df: DataFrame) -> DataFrame:
    """Standardise all column names, raising an error if the new names collide."""
    names = [standardise_column_name(name) for name in df.columns]
    duplicate_names = [name for name, count in Counter(names).items() if count > 1]
    if duplicate_names:
        raise InvalidInputError(
            f"Several columns share the standard name: {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)


def parse_label(field: StructField) -> Column:
    """Parse a label column to 1 (yes, 1) or 0 (no, 0). Any other value becomes null."""
    raw_label = column(field.name)
    if isinstance(field.dataType, StringType):
        return when(matches_ignore_case(raw_label, "no", "0"), 0).when(
            matches_ignore_case(raw_label, "yes", "1"), 1
        )
    return when(raw_label.cast("double").isin(0, 1), raw_label.cast("int"))


def extract_customer_labels(raw_df: DataFrame) -> DataFrame:
    """Return the distinct (customer id, label) pairs, excluding unlabelled rows."""
    labels = raw_df.select(CUSTOMER_ID, parse_label(raw_df.schema[LABEL]).alias(LABEL))
    return labels.dropna(subset=[LABEL]).distinct()


def cast_features(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Cast features to their expected types and normalise missing numeric values to null.

    Numeric features become finite doubles even if they arrive as strings, as do any other
    floating-point columns. Text features become strings.
    """
    casts = {}
    for field in df.schema:
        if field.name in exclude:
            continue
        if field.name in TEXT_FEATURES:
            if not isinstance(field.dataType, StringType):
                casts[field.name] = column(field.name).cast("string")
        elif field.name in NUMERIC_FEATURES or field.dataType.typeName() in (
            "double",
            "float",
        ):
            casts[field.name] = as_number(field)
    return df.withColumns(casts)


def split_columns_by_type(
    df: DataFrame, exclude: Sequence[str] = (LABEL,)
) -> tuple[list[str], list[str]]:
    """Return the numeric column names and the string column names, each in schema order."""
    fields = [field for field in df.schema if field.name not in exclude]
    return (
        [field.name for field in fields if isinstance(field.dataType, NumericType)],
        [field.name for field in fields if isinstance(field.dataType, StringType)],
    )


def with_all_features(df: DataFrame) -> DataFrame:
    """Add any missing feature columns as typed nulls to match the expected schema."""
    missing_features = [name for name in FEATURES if name not in df.columns]
    return df.withColumns(
        {
            name: lit(None).cast("double" if name in NUMERIC_FEATURES else "string")
            for name in missing_features
        }
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a one-row summary: ``n_rows``, ``n_distinct``, ``n_removed`` and the ``max_copies`` of any row."""
    row_counts = df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("_copies"))
    n_rows = coalesce(F.sum("_copies"), lit(0))
    return row_counts.agg(
        n_rows.alias("n_rows"),
        F.count("*").alias("n_distinct"),
        (n_rows - F.count("*")).alias("n_removed"),
        coalesce(F.max("_copies"), lit(0)).alias("max_copies"),
    )


def find_uncastable_values(raw_df: DataFrame) -> DataFrame:
    """Return each raw ``totalcharges`` or label value that fails to parse, with its customer count and lowest id."""
    total_charges = col("totalcharges")
    failures = raw_df.select(
        CUSTOMER_ID,
        when(decimal_value(total_charges).isNull(), total_charges).alias(
            "totalcharges"
        ),
        when(parse_label(raw_df.schema[LABEL]).isNull(), col(LABEL)).alias(LABEL),
    )
    return (
        unpivot_columns(failures, ["totalcharges", LABEL], keep=[CUSTOMER_ID])
        .dropna(subset=["value"])
        .distinct()
        .groupBy(
            "column_name",
            col("value").alias("raw_text"),
            is_blank(col("value")).alias("is_blank"),
        )
        .agg(
            F.count("*").alias("n_customers"),
            F.min(CUSTOMER_ID).alias("first_customerid"),
        )
    )
