"""DuckDB SQL reference queries for the exploration jobs."""

from collections.abc import Sequence
from itertools import combinations

from holdfast.plans.inputs_sql import (
    LABEL,
    TYPED_SUBSCRIBERS,
    round_half_even,
    divide_or_zero,
    divide_or_null,
    text_list,
    trim_text,
    union_all,
)
from holdfast.schema import CUSTOMER_COLUMNS, NUMERIC_FEATURES

_COLUMNS = (*CUSTOMER_COLUMNS, "agent_note")
_NUMBER_KINDS = {
    "seniorcitizen": "integer",
    "tenure": "integer",
    "monthlycharges": "float",
}
_TEXT_COLUMNS = [name for name in _COLUMNS if name not in (*_NUMBER_KINDS, "churn")]
_QUARTILES = "quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75"


def _numeric_values_sql(features: Sequence[str]) -> str:
    return f"""
    SELECT * FROM (
        SELECT churn, unnest({text_list(features)}) AS feature, unnest([{', '.join(features)}]) AS x
        FROM ({TYPED_SUBSCRIBERS}))
    WHERE x IS NOT NULL"""


def _column_counts_sql(name: str) -> str:
    column_type = _NUMBER_KINDS.get(name, "text")
    return f"""
    SELECT '{name}' AS column_name, {_COLUMNS.index(name) + 1} AS column_no, '{column_type}' AS column_kind,
        count({name}) {f'FILTER (NOT isnan({name}))' if column_type == 'float' else ''} AS n_present,
        count(*) - n_present AS n_null, count(*) FILTER ({trim_text(f'{name}::VARCHAR')} = '') AS n_blank
    FROM subscribers"""


def _correlation_sql(left_col: str, right_col: str) -> str:
    return f"""
    SELECT '{right_col}' AS feature_a, '{left_col}' AS feature_b, count(*) AS n_pairs,
        CASE WHEN count(DISTINCT {right_col}) > 1 AND count(DISTINCT {left_col}) > 1
            THEN corr({right_col}, {left_col}) END AS correlation
    FROM typed WHERE {right_col} IS NOT NULL AND {left_col} IS NOT NULL"""


_TEXT_VALUES = f"""
SELECT * FROM (
    SELECT {LABEL} AS outcome, unnest({text_list(_TEXT_COLUMNS)}) AS column_name,
        unnest([{', '.join(_TEXT_COLUMNS)}]) AS category
    FROM subscribers)
WHERE category IS NOT NULL"""

COLUMN_PROFILE = f"""
SELECT *, {round_half_even(divide_or_zero('100 * n_null', 'n_null + n_present'), 2)} AS missing_pct,
    (row_number() OVER (ORDER BY n_null DESC, column_no))::INT AS missing_rank
FROM ({union_all(map(_column_counts_sql, _COLUMNS))})"""

DATASET_SUMMARY = f"""
SELECT count(*) AS n_rows, {len(_COLUMNS)} AS n_cols, (SELECT sum(n_null)::BIGINT FROM ({COLUMN_PROFILE})) AS n_missing,
    {round_half_even(f'100 * avg({LABEL})', 2)} AS churn_rate_pct, {text_list(_COLUMNS)} AS source_columns
FROM subscribers"""

NUMERIC_SUMMARY = f"""
WITH deviations AS (SELECT *, x - avg(x) OVER (PARTITION BY feature) AS d FROM ({_numeric_values_sql(NUMERIC_FEATURES)}))
SELECT feature, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, {_QUARTILES},
    max(x) AS maximum,
    CASE WHEN n_values < 3 THEN NULL WHEN minimum = maximum THEN 0
        ELSE avg(d * d * d) / pow(avg(d * d), 1.5) * sqrt(n_values * (n_values - 1.0)) / (n_values - 2) END AS skew
FROM (SELECT unnest({text_list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN deviations USING (feature)
GROUP BY feature"""

HISTOGRAMS = f"""
WITH numbers AS ({_numeric_values_sql(NUMERIC_FEATURES[1:])}),
spans AS (
    SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM numbers GROUP BY feature),
counts AS (
    SELECT feature, least(floor((x - lo) * 30 / (hi - lo)), 29)::INT AS bin_no, count(*) AS n
    FROM numbers JOIN spans USING (feature) GROUP BY ALL)
SELECT feature, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end,
    coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM spans) LEFT JOIN counts USING (feature, bin_no)"""

BOXPLOTS = f"""
WITH numbers AS ({_numeric_values_sql(NUMERIC_FEATURES[1:])}),
boxes AS (
    SELECT feature, churn, {_QUARTILES}, q25 - 1.5 * (q75 - q25) - 1e-9 AS low, q75 + 1.5 * (q75 - q25) + 1e-9 AS high
    FROM numbers GROUP BY feature, churn)
SELECT feature, churn, count(*) AS n_values, q25, q50, q75,
    least(min(x) FILTER (x BETWEEN low AND high), q25) AS whisker_low,
    greatest(max(x) FILTER (x BETWEEN low AND high), q75) AS whisker_high,
    count(*) FILTER (x < low) AS n_low_outliers, count(*) FILTER (x > high) AS n_high_outliers
FROM numbers JOIN boxes USING (feature, churn) GROUP BY feature, churn, q25, q50, q75"""

CORRELATIONS = f"""
WITH typed AS MATERIALIZED ({TYPED_SUBSCRIBERS})
SELECT *, coalesce(abs(correlation) > 0.8, false) AS is_redundant
FROM ({union_all(_correlation_sql(*pair) for pair in combinations(NUMERIC_FEATURES, 2))})"""

CATEGORICAL_SUMMARY = f"""
WITH counts AS (SELECT column_name, category, count(*) AS n FROM ({_TEXT_VALUES}) GROUP BY ALL)
SELECT column_name, count(category) AS n_distinct,
    coalesce(first(category ORDER BY n DESC, category), 'N/A') AS top_value, coalesce(max(n), 0) AS top_count,
    {round_half_even(divide_or_null('100 * max(n)', 'sum(n)'), 1)} AS top_pct,
    (row_number() OVER (ORDER BY count(category) DESC, list_position({text_list(_COLUMNS)}, column_name)))::INT AS place
FROM (SELECT unnest({text_list(_TEXT_COLUMNS)}) AS column_name) LEFT JOIN counts USING (column_name)
GROUP BY column_name"""

CATEGORIES_BY_CHURN = f"""
SELECT column_name, category, count(*) FILTER (outcome = 1) AS n_churned, count(*) FILTER (outcome = 0) AS n_stayed,
    count(*) - count(outcome) AS n_unlabelled, avg(outcome) AS churn_rate
FROM ({_TEXT_VALUES}) GROUP BY column_name, category
QUALIFY count(*) OVER (PARTITION BY column_name) <= 6"""

CLASS_BALANCE = f"""
SELECT *, CASE WHEN imbalance_ratio < 3 THEN 'mild' WHEN imbalance_ratio < 10 THEN 'moderate' ELSE 'severe' END verdict
FROM (
    SELECT *, {round_half_even('100 * n_rows / sum(n_rows) OVER ()', 2)} AS class_pct,
        max(n_rows) OVER () / min(n_rows) OVER () AS imbalance_ratio
    FROM (SELECT churn, count(*) AS n_rows FROM ({TYPED_SUBSCRIBERS}) WHERE churn IS NOT NULL GROUP BY churn))"""

CHECKLIST = f"""
WITH profile AS ({COLUMN_PROFILE})
SELECT 'missing' AS check_name, column_name, {divide_or_zero('100 * n_null', 'n_null + n_present')} AS measure,
    if(measure > 20, 'high_missing', 'ok') AS finding
FROM profile
UNION ALL
SELECT 'blank', column_name, n_blank, if(n_blank > 0, 'hidden_nulls', 'ok')
FROM profile WHERE column_name = 'totalcharges'
UNION ALL
SELECT 'skew', feature, skew, CASE WHEN skew > 1 THEN 'right_skewed' WHEN skew < -1 THEN 'left_skewed' ELSE 'normal' END
FROM ({NUMERIC_SUMMARY})
UNION ALL
SELECT 'cardinality', column_name, n_distinct,
    CASE WHEN n_distinct > 20 THEN 'high_cardinality' WHEN n_distinct = 2 THEN 'binary' ELSE 'one_hot' END
FROM ({CATEGORICAL_SUMMARY})
UNION ALL
SELECT 'imbalance', 'churn', {divide_or_zero('100 * sum(churn)', 'count(churn)')} AS pct,
    if(pct < 30, 'use_class_weights', 'balanced')
FROM ({TYPED_SUBSCRIBERS})"""

PREVIEW = """
SELECT customerid, (row_number() OVER (ORDER BY customerid))::INT AS place, * EXCLUDE (customerid)
FROM (SELECT DISTINCT * FROM subscribers) ORDER BY place LIMIT 5"""
