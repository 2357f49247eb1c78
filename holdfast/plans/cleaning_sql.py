"""DuckDB SQL reference queries for the cleaning jobs."""

from holdfast.plans.inputs_sql import (
    LABEL,
    LABELLED_CUSTOMERS,
    TYPED_CAMPAIGN_ROWS,
    TYPED_SUBSCRIBERS,
    parse_decimal,
    impute_column,
    most_frequent,
    divide_or_zero,
    trim_text,
    union_all,
)
from holdfast.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES


def _duplicate_counts_sql(table: str, columns: str = "*") -> str:
    return f"""
    SELECT '{table}' AS dataset, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(*) AS n_distinct,
        n_rows - n_distinct AS n_removed, coalesce(max(copies), 0) AS max_copies
    FROM (SELECT {columns}, count(*) AS copies FROM {table} GROUP BY ALL)"""


def _cast_failures_sql(name: str, cast_expr: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, {name} AS raw_text, {trim_text(name)} = '' AS is_blank,
        count(DISTINCT customerid) AS n_customers, min(customerid) AS first_customerid
    FROM subscribers WHERE {name} IS NOT NULL AND {cast_expr} IS NULL GROUP BY {name}"""


def _missing_values_sql(name: str) -> str:
    if name in NUMERIC_FEATURES:
        fill_exprs = f"median({name}) AS median_fill, avg({name}) AS mean_fill, NULL::VARCHAR AS mode_fill"
    else:
        fill_exprs = f"NULL::DOUBLE AS median_fill, NULL::DOUBLE AS mean_fill, {most_frequent(name, 'labelled')} mode_fill"
    return f"SELECT '{name}' AS column_name, count(*) AS n, n - count({name}) AS n_missing, {fill_exprs} FROM labelled"


def _impute_by_strategy(name: str) -> str:
    fill_expr = (
        f"if(numeric_strategy = 'mean', avg({name}) OVER (), 0)"
        if name in NUMERIC_FEATURES
        else "'unknown'"
    )
    return f"CASE WHEN 2 * count({name}) OVER () >= count(*) OVER () THEN coalesce({name}, {fill_expr}) END AS {name}"


def _impute_within_batch(name: str) -> str:
    fill_expr = (
        f"median({name})"
        if name in NUMERIC_FEATURES
        else f"arg_min({name}, (-n_{name}, {name}))"
    )
    return f"""CASE WHEN 2 * count({name}) OVER batch >= count(*) OVER batch
        THEN coalesce({name}, {fill_expr} FILTER ({name} IS NOT NULL) OVER batch) END AS {name}"""


def _constraint_error(name: str) -> str:
    cases = f"WHEN {name} IS NULL THEN 'missing'"
    if name in NUMERIC_FEATURES:
        cases += f" WHEN {name} < 0 THEN 'greater_than_equal'"
    if name == "seniorcitizen":
        cases += f" WHEN {name} > 1 THEN 'less_than_equal'"
    return f"'{name}:' || CASE {cases} END"


CLEAN_CUSTOMERS = f"""
WITH labelled AS MATERIALIZED ({LABELLED_CUSTOMERS})
SELECT customerid, {', '.join(impute_column(name, 'labelled') for name in FEATURES)}, churn FROM labelled"""

DUPLICATE_COUNTS = union_all(
    [
        _duplicate_counts_sql("subscribers"),
        _duplicate_counts_sql("campaign_rows", "* EXCLUDE (row_id, loaded_at)"),
        _duplicate_counts_sql("holdout_scores"),
    ]
)

CAST_FAILURES = union_all(
    [
        _cast_failures_sql("totalcharges", parse_decimal("totalcharges")),
        _cast_failures_sql("churn", LABEL),
    ]
)

MISSING_VALUE_PLAN = f"""
WITH labelled AS MATERIALIZED ({LABELLED_CUSTOMERS})
SELECT column_name, n_missing, {divide_or_zero('n_missing', 'n')} AS missing_fraction,
    CASE WHEN missing_fraction > 0.5 THEN 'drop' WHEN n_missing > 0 THEN 'fill' ELSE 'keep' END AS treatment,
    if(treatment = 'drop', NULL, median_fill) AS median_fill,
    if(treatment = 'drop', NULL, mean_fill) AS mean_fill,
    if(treatment = 'drop', NULL, mode_fill) AS mode_fill
FROM ({union_all(map(_missing_values_sql, [*FEATURES, 'agent_note']))})"""

IMPUTED_BY_OTHER_STRATEGIES = f"""
SELECT customerid, numeric_strategy, {', '.join(map(_impute_by_strategy, FEATURES))}
FROM (SELECT DISTINCT *, unnest(['mean', 'zero']) AS numeric_strategy FROM ({TYPED_SUBSCRIBERS}))"""

IMPUTED_WITHIN_CAMPAIGN = f"""
WITH counted AS (
    SELECT *, {', '.join(f'count(*) OVER (PARTITION BY campaign_id, {name}) AS n_{name}' for name in TEXT_FEATURES)}
    FROM ({TYPED_CAMPAIGN_ROWS}))
SELECT row_id, campaign_id, {', '.join(map(_impute_within_batch, FEATURES))}
FROM counted WINDOW batch AS (PARTITION BY campaign_id)"""

VALIDATED_CAMPAIGN_ROWS = f"""
SELECT row_id, len(errors) = 0 AS is_valid, errors
FROM (
    SELECT row_id, [entry FOR entry IN [{', '.join(map(_constraint_error, FEATURES))}] IF entry IS NOT NULL] AS errors
    FROM ({TYPED_CAMPAIGN_ROWS}))"""
