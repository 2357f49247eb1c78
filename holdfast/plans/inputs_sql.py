"""Shared DuckDB SQL fragments for parsing values, casting customer columns and scoring with saved models."""

from collections.abc import Iterable

from holdfast.schema import (
    ADD_ONS,
    ENCODED_INPUTS,
    FEATURES,
    NUMERIC_FEATURES,
    SCALED_INPUTS,
)

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
FEATURE_LIST = ", ".join(FEATURES)


def text_list(values: Iterable[str]) -> str:
    """Build a list literal of strings. Values are not escaped, so they must not contain quotes."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def union_all(statements: Iterable[str]) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def trim_text(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace from a string expression."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalise_text(expr: str) -> str:
    """Trim and lowercase a string expression."""
    return f"lower({trim_text(expr)})"


def finite_or_null(expr: str) -> str:
    """Cast a numeric expression to double, mapping NaN and infinity to null."""
    return f"CASE WHEN isfinite({expr}) THEN ({expr})::DOUBLE END"


def parse_decimal(expr: str) -> str:
    """Parse a decimal string as a double, returning null if it is invalid."""
    decimal_text = rf"regexp_extract({trim_text(expr)}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    return finite_or_null(f"try_cast({decimal_text} AS DOUBLE)")


def round_half_even(expr: str, decimals: int) -> str:
    """Round half to even after removing floating-point error."""
    return f"round_even(round(({expr}) * 1e{decimals}, 9), 0) / 1e{decimals}"


def divide_or_null(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, or null if the denominator is zero or either operand is null."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0))"


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce({divide_or_null(numerator, denominator)}, 0)"


def most_frequent(name: str, table: str) -> str:
    """Select a column's non-null mode, breaking ties by the smallest value."""
    return f"(SELECT {name} FROM {table} WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def impute_column(name: str, table: str) -> str:
    """Impute a column with its median or mode in ``table``; all values become null if it is over half null there."""
    fill = (
        f"(SELECT median({name}) FROM {table})"
        if name in SCALED_INPUTS
        else most_frequent(name, table)
    )
    return f"CASE WHEN (SELECT 2 * count({name}) >= count(*) FROM {table}) THEN coalesce({name}, {fill}) END AS {name}"


def decision_columns(
    threshold: str, aliases: str = "churn_probability churn_prediction churn_label"
) -> str:
    """Build the rounded probability, prediction and label columns from the unrounded probability ``p``."""
    exprs = (
        "round(p, 4)",
        f"(p >= {threshold})::INT",
        f"['No Churn', 'Churn'][(p >= {threshold})::INT + 1]",
    )
    return ", ".join(
        f"{expr} AS {alias}" for expr, alias in zip(exprs, aliases.split())
    )


DERIVED_EXPRESSIONS = {
    "tenure_group": """CASE WHEN tenure >= 72 THEN '6yr+' WHEN tenure >= 48 THEN '4-6yr' WHEN tenure >= 24 THEN '2-4yr'
        WHEN tenure >= 12 THEN '1-2yr' WHEN tenure >= 0 THEN '0-1yr' ELSE 'nan' END""",
    "avg_monthly_spend": divide_or_null("totalcharges", "tenure::DOUBLE + 1"),
    "service_count": " + ".join(
        f"if({normalise_text(name)} = 'yes', 1, 0)" for name in ADD_ONS
    ),
    "contract_risk_score": f"CASE {normalise_text('contract')} WHEN 'month-to-month' THEN 3 WHEN 'two year' THEN 1 ELSE 2 END",
    "is_digital_only": f"""
        if({normalise_text('paperlessbilling')} = 'yes' AND {normalise_text('paymentmethod')} = 'electronic check', 1, 0)""",
}
DERIVED_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in DERIVED_EXPRESSIONS.items()
)

LABEL = f"CASE WHEN {normalise_text('churn')} IN ('yes', '1') THEN 1 WHEN {normalise_text('churn')} IN ('no', '0') THEN 0 END"

TYPED_SUBSCRIBERS = f"""
SELECT * REPLACE (
    seniorcitizen::DOUBLE AS seniorcitizen, tenure::DOUBLE AS tenure, {finite_or_null('monthlycharges')} AS monthlycharges,
    {parse_decimal('totalcharges')} AS totalcharges, {LABEL} AS churn)
FROM subscribers"""

LABELLED_CUSTOMERS = (
    f"SELECT DISTINCT * FROM ({TYPED_SUBSCRIBERS}) WHERE churn IS NOT NULL"
)

TYPED_CAMPAIGN_ROWS = f"""
SELECT * REPLACE ({', '.join(f'{finite_or_null(name)} AS {name}' for name in NUMERIC_FEATURES)}) FROM campaign_rows"""

CURRENT_MODELS = """
SELECT * FROM saved_models
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, model_id DESC) = 1"""

SERVED_MODEL = f"SELECT * FROM ({CURRENT_MODELS}) WHERE model_name = 'best_model'"


def scored(rows_with_model: str) -> str:
    """Add the ``features`` vector and the probability ``p`` to typed rows joined with a saved model."""
    scalers = {name: f"scalers[{index}]" for index, name in enumerate(SCALED_INPUTS, 1)}
    encoders = {
        name: f"encoders[{index}]" for index, name in enumerate(ENCODED_INPUTS, 1)
    }
    fill_values = {name: f"{scaler}.fill_number" for name, scaler in scalers.items()}
    fill_values |= {name: f"{encoder}.fill_text" for name, encoder in encoders.items()}
    slots = [
        f"[(coalesce({name}, {fill_values[name]}) - {scaler}.center) / {scaler}.spread]"
        for name, scaler in scalers.items()
    ]
    slots += [
        f"[(category = {name})::DOUBLE FOR category IN {encoder}.categories[2:]]"
        for name, encoder in encoders.items()
    ]
    return f"""
    WITH gapless AS (
        SELECT * REPLACE ({', '.join(f'coalesce({name}, {fill_values[name]}) AS {name}' for name in FEATURES)})
        FROM ({rows_with_model})),
    vectors AS (
        SELECT * EXCLUDE (scalers, encoders), flatten([{', '.join(slots)}]) AS features
        FROM (SELECT *, {DERIVED_COLUMNS} FROM gapless))
    SELECT *, 1 / (1 + exp(-intercept - list_sum([pair[1] * pair[2] FOR pair IN list_zip(weights, features)]))) AS p
    FROM vectors"""


SERVED_CAMPAIGN_ROWS = scored(
    f"SELECT * FROM ({TYPED_CAMPAIGN_ROWS}), ({SERVED_MODEL})"
)
