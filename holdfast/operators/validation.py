"""Schema checks and row-level validation of typed customer data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, concat, isnull, lit, size, when

from holdfast.errors import InvalidInputError, MissingColumnsError
from holdfast.functions.numbers import as_number
from holdfast.schema import FEATURE_MAXIMUM, FEATURES, NUMERIC_FEATURES

MISSING = "missing"
BELOW_MINIMUM = "greater_than_equal"
ABOVE_MAXIMUM = "less_than_equal"


def require_columns(
    df: DataFrame, required_columns: Sequence[str], source: str = "the input"
) -> None:
    """Raise an error listing any missing required columns. Column order and extra columns are ignored."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(missing_columns, source)


def require_rows(df: DataFrame, source: str = "the input") -> None:
    """Raise if the DataFrame is empty."""
    if df.isEmpty():
        raise InvalidInputError(f"There are zero rows in {source}.")


def require_threshold(threshold: float) -> None:
    """Raise if the decision threshold is outside [0, 1]."""
    if not 0 <= threshold <= 1:
        raise InvalidInputError(
            f"The threshold must lie from 0 to 1, but is {threshold}."
        )


def range_error(value: Column, maximum: Column | float | None) -> Column:
    """Return the error type if ``value`` is below 0 or above ``maximum``, otherwise null."""
    return when(value < 0, BELOW_MINIMUM).when(value > maximum, ABOVE_MAXIMUM)


def validate_rows(df: DataFrame) -> DataFrame:
    """Add ``errors``, with one ``feature:reason`` per constraint violation, and ``is_valid``."""

    def validate_feature(feature: str) -> Column:
        if feature not in NUMERIC_FEATURES:
            return when(isnull(feature), f"{feature}:{MISSING}")
        value = as_number(df.schema[feature])
        reason = when(value.isNull(), MISSING).otherwise(
            range_error(value, FEATURE_MAXIMUM.get(feature))
        )
        return concat(lit(f"{feature}:"), reason)

    validated_df = df.withColumn(
        "errors", array_compact(array(*map(validate_feature, FEATURES)))
    )
    return validated_df.withColumn("is_valid", size("errors") == 0)
