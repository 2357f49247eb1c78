"""Compute exact statistics for many columns at once, optionally per group.

Spark's built-in ``median``, ``percentile`` and ``mode`` collect every distinct value of a group in one
task. These functions use value counts instead, which are partially aggregated before the shuffle and
stay distributed. Results have one row per group and ``column_name``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    negative,
    struct,
    try_divide,
    when,
)

from holdfast.functions.text import quoted, string_array_literal
from holdfast.operators.ordering import with_running_totals
from holdfast.session import checkpoint

MEDIAN = {"median": 0.5}
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, ``column_name`` and ``value``."""
    if not columns:
        return df.selectExpr(
            *keep, "string(null) AS column_name", "string(null) AS value"
        ).limit(0)
    return df.unpivot(
        list(keep), [quoted(name) for name in columns], "column_name", "value"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each value in each column, including nulls."""
    return (
        unpivot_columns(df, columns, group_by)
        .groupBy(*group_by, "column_name", "value")
        .agg(count("*").alias("n"))
    )


def numeric_statistics(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Compute statistics for numeric columns whose missing values are null; see :func:`describe_numeric_counts`."""
    return describe_numeric_counts(
        value_counts(df, columns, group_by), columns, group_by, quantiles
    )


def describe_numeric_counts(
    counts_df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Compute statistics for numeric columns from their :func:`value_counts`.

    Returns ``n_rows``, ``n_values``, ``minimum``, ``maximum``, ``mean``, the sums of squared and
    cubed deviations ``squares`` and ``cubes``, and the linearly interpolated ``quantiles``.
    """
    group_keys = [*group_by, "column_name"]
    value, n = col("value"), col("n")
    counts_df = counts_df.withColumn("value", value.cast("double"))
    cumulative_df = with_running_totals(
        checkpoint(counts_df if group_by else pad_value_counts(counts_df, columns)),
        group_keys,
        ["value"],
        {
            "present": when(value.isNotNull(), n).otherwise(0),
            "sum": coalesce(n * value, lit(0.0)),
        },
    )
    mean = try_divide("sum_total", "present_total")
    deviation = value - mean
    # Floating-point error in the sums must not give a constant column nonzero variance.
    is_constant = F.min(value) == F.max(value)
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum(n).alias("n_rows"),
        F.max("present_total").alias("n_values"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean"),
        when(is_constant, 0.0)
        .otherwise(F.sum(n * deviation * deviation))
        .alias("squares"),
        when(is_constant, 0.0)
        .otherwise(F.sum(n * deviation * deviation * deviation))
        .alias("cubes"),
        *(
            _quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def text_statistics(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute statistics for text columns; see :func:`describe_text_counts`."""
    counts_df = value_counts(df, columns, group_by)
    return describe_text_counts(
        counts_df if group_by else pad_value_counts(counts_df, columns), group_by
    )


def describe_text_counts(
    counts_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``n_distinct``, ``mode`` and ``mode_count`` from value counts.

    Ties for the mode are broken by taking the smallest value.
    """
    non_null_count = when(isnotnull("value"), col("n"))
    return counts_df.groupBy(*group_by, "column_name").agg(
        F.sum("n").alias("n_rows"),
        coalesce(F.sum(non_null_count), lit(0)).alias("n_values"),
        count("value").alias("n_distinct"),
        F.min(when(isnotnull("value"), struct(negative("n"), "value")))["value"].alias(
            "mode"
        ),
        coalesce(F.max(non_null_count), lit(0)).alias("mode_count"),
    )


def pad_value_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append a zero-count null row per column, so every column is listed even for empty input."""
    column_names = explode(string_array_literal(columns)).alias("column_name")
    zero_counts_df = counts_df.sparkSession.range(0, 1, 1, 1).select(
        column_names, lit(0).alias("n")
    )
    return counts_df.unionByName(zero_counts_df, allowMissingColumns=True)


def _quantile(probability: float) -> Column:
    """Build an aggregate that interpolates the sorted values at position ``probability * (n - 1)``."""
    position = (col("present_total") - 1) * probability
    lower, upper = (
        F.min(when(col("present_so_far") > rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    fraction = F.max(position) % 1
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
