"""Handle missing values by dropping mostly null columns and imputing the rest.

The input is already typed (see ``cleaning.cast_features``), so only nulls count as missing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, expr, lit, to_json, when

from holdfast import defaults
from holdfast.errors import InvalidInputError
from holdfast.functions.numbers import safe_divide
from holdfast.functions.text import quoted
from holdfast.operators.cleaning import split_columns_by_type
from holdfast.operators.joins import lookup
from holdfast.operators.statistics import numeric_statistics, text_statistics
from holdfast.schema import CUSTOMER_ID, LABEL
from holdfast.session import checkpoint, run_concurrently

NUMERIC_STRATEGIES = ("median", "mean", "zero")
TEXT_STRATEGIES = ("most_frequent", "unknown")
DROP, FILL, KEEP = "drop", "fill", "keep"


@dataclass(frozen=True)
class ImputationPlan:
    """The fill value for each imputed column, and the columns to drop."""

    values: dict[str, float | str]
    dropped: list[str]

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop the planned columns and impute nulls, leaving non-null values unchanged."""
        fill_exprs = {
            name: coalesce(quoted(name), lit(value))
            for name, value in self.values.items()
        }
        return df.drop(*self.dropped).withColumns(fill_exprs)


def plan_imputation(
    df: DataFrame,
    numeric_strategy: str = "median",
    text_strategy: str = "most_frequent",
    max_missing_share: float = defaults.MAX_MISSING_SHARE,
    exclude: Sequence[str] = (CUSTOMER_ID, LABEL),
) -> ImputationPlan:
    """Determine which columns to drop and compute fill values for the remaining columns with nulls."""
    if (
        numeric_strategy not in NUMERIC_STRATEGIES
        or text_strategy not in TEXT_STRATEGIES
    ):
        raise InvalidInputError(
            f"Numbers are filled by one of {NUMERIC_STRATEGIES} and text by one of {TEXT_STRATEGIES}."
        )
    # Count nulls first so that only the columns needing imputation are shuffled.
    null_rates = compute_missing_shares(df.drop(*exclude))
    cols_to_impute = [
        c for c, rate in null_rates.items() if 0 < rate <= max_missing_share
    ]
    numeric_cols, text_cols = split_columns_by_type(
        df.select(*map(quoted, cols_to_impute)), exclude=()
    )
    numeric_fills, text_fills = run_concurrently(
        df.sparkSession,
        lambda: _compute_numeric_fill_values(df, numeric_cols, numeric_strategy),
        lambda: _compute_text_fill_values(df, text_cols, text_strategy),
    )
    return ImputationPlan(
        numeric_fills | text_fills,
        [c for c, rate in null_rates.items() if rate > max_missing_share],
    )


def compute_missing_shares(df: DataFrame) -> dict[str, float]:
    """Return the fraction of nulls in each column, or 0 if the DataFrame is empty."""
    counts_df = df.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in df.columns)
    )
    n_rows, *non_null_counts = counts_df.first()
    return {
        name: (n_rows - n) / max(n_rows, 1)
        for name, n in zip(df.columns, non_null_counts)
    }


def build_imputation_report(
    df: DataFrame,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    by: Sequence[str] = (),
    max_missing_share: float = defaults.MAX_MISSING_SHARE,
) -> DataFrame:
    """Report null counts, the ``treatment`` and each strategy's fill value per group and column."""
    stats_df = numeric_statistics(df, numeric_cols, by).unionByName(
        text_statistics(df, text_cols, by), allowMissingColumns=True
    )
    n_missing = col("n_rows") - col("n_values")
    null_rate = safe_divide(n_missing, "n_rows")
    is_retained = null_rate <= max_missing_share
    return stats_df.select(
        *by,
        "column_name",
        n_missing.alias("n_missing"),
        null_rate.alias("missing_fraction"),
        when(~is_retained, DROP)
        .when(n_missing > 0, FILL)
        .otherwise(KEEP)
        .alias("treatment"),
        *(
            when(is_retained, col(name)).alias(f"{name}_fill")
            for name in ("median", "mean", "mode")
        ),
    )


def impute_by_group(
    df: DataFrame, key: str, numeric_cols: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Impute nulls with per-group medians and modes, treating rows with a null key as one group.

    A column that is mostly null within a group is set to null for that entire group.
    """
    # Serialise the key as JSON to make the join null-safe.
    join_key = to_json(array(key)).alias("_group")
    strategies = dict.fromkeys(numeric_cols, "median_fill") | dict.fromkeys(
        text_cols, "mode_fill"
    )
    fills_df = (
        build_imputation_report(df, numeric_cols, text_cols, by=[key])
        .groupBy(join_key)
        .agg(
            *(
                expr(
                    f"max({fill_col}) FILTER (WHERE column_name = '{name}') AS _fill_{name}"
                )
                for name, fill_col in strategies.items()
            )
        )
    )
    fill_exprs = {
        c: expr(f"if(_fill_{c} IS NULL, NULL, coalesce({c}, _fill_{c}))")
        for c in strategies
    }
    return (
        lookup(df.select("*", join_key), checkpoint(fills_df), "_group")
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def _compute_numeric_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: str
) -> dict[str, float]:
    if not columns or strategy == "zero":
        return dict.fromkeys(columns, 0.0)
    if strategy == "mean":
        return dict(
            zip(columns, df.agg(*(avg(quoted(name)) for name in columns)).first())
        )
    return dict(
        numeric_statistics(df, columns).select("column_name", "median").collect()
    )


def _compute_text_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: str
) -> dict[str, str]:
    if not columns or strategy == "unknown":
        return dict.fromkeys(columns, "unknown")
    return dict(text_statistics(df, columns).select("column_name", "mode").collect())
