"""DuckDB SQL equivalents of the splitting and preprocessing jobs."""

from collections.abc import Sequence

from holdfast.plans.cleaning_sql import CLEAN_CUSTOMERS
from holdfast.plans.features_sql import FEATURE_TABLE
from holdfast.plans.inputs_sql import (
    DERIVED_COLUMNS,
    LABELLED_CUSTOMERS,
    SERVED_CAMPAIGN_ROWS,
    impute_column,
    text_list,
    union_all,
)
from holdfast.schema import (
    ENCODED_INPUTS,
    FEATURES,
    NUMERIC_FEATURES,
    SCALED_INPUTS,
    TEXT_FEATURES,
)


def _scaler_stddev(name: str) -> str:
    return f"if(min({name}) = max({name}), 1, stddev_pop({name}))"


def _scaler_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS feature, {SCALED_INPUTS.index(name)} AS slot_no, count(*) - count({name}) AS n_filled,
        median({name}::DOUBLE) AS fill_number, avg(x) AS center, {_scaler_stddev('x')} AS spread
    FROM (SELECT {name}, coalesce({name}, median({name}::DOUBLE) OVER ()) AS x FROM featured)"""


def _vectors_sql(
    passthrough: str,
    fit_filter: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> str:
    """Build feature vectors from table ``gapless``, fitting scalers and encoders on rows matching ``fit_filter``."""
    aggregates = [
        f"avg({name}) AS center_{name}, {_scaler_stddev(name)} AS spread_{name}"
        for name in numeric
    ]
    aggregates += [
        f"list_sort(list_distinct(list({name})))[2:] AS slots_{name}"
        for name in categorical
    ]
    slots = [f"[({name} - center_{name}) / spread_{name}]" for name in numeric]
    slots += [
        f"[(category = {name})::DOUBLE FOR category IN slots_{name}]"
        for name in categorical
    ]
    return f"""
    SELECT {passthrough}, [slot FOR slot IN flatten([{', '.join(slots)}]) IF slot IS NOT NULL] AS features
    FROM gapless, (SELECT {', '.join(aggregates)} FROM gapless WHERE {fit_filter})"""


_SPLIT_CUSTOMERS = f"""
WITH labelled AS MATERIALIZED ({LABELLED_CUSTOMERS}),
sizes AS (
    SELECT (count(*) + 4) // 5 AS n_test,
        (2 * n_test * sum(churn) + count(*)) // (2 * greatest(count(*), 1)) AS n_test_churned
    FROM labelled)
SELECT labelled.*, if(
    row_number() OVER (PARTITION BY churn ORDER BY md5(customerid || '|42'))
        <= if(churn = 1, n_test_churned, n_test - n_test_churned), 'test', 'train') AS subset
FROM labelled, sizes"""

STRATIFIED_SPLIT = f"SELECT customerid, churn, subset FROM ({_SPLIT_CUSTOMERS})"

SPLIT_BALANCE = f"""
SELECT subset, count(churn) AS n_customers, count(*) FILTER (churn = 1) AS n_churned, avg(churn) AS churn_rate
FROM (SELECT unnest(['train', 'test']) AS subset) LEFT JOIN ({STRATIFIED_SPLIT}) USING (subset) GROUP BY subset"""

CLASS_WEIGHTS = f"""
SELECT customerid, churn,
    count(*) OVER () / (count(DISTINCT churn) OVER () * count(*) OVER (PARTITION BY churn)) AS class_weight
FROM ({LABELLED_CUSTOMERS})"""

NUMERIC_SCALERS = f"WITH featured AS MATERIALIZED ({FEATURE_TABLE}) {union_all(map(_scaler_sql, SCALED_INPUTS))}"

CATEGORY_ENCODERS = f"""
WITH featured AS MATERIALIZED ({FEATURE_TABLE}),
counts AS (
    SELECT feature, category, count(*) AS n_customers, category > min(category) OVER (PARTITION BY feature) AS has_slot
    FROM (
        SELECT unnest({text_list(ENCODED_INPUTS)}) AS feature, unnest([{', '.join(ENCODED_INPUTS)}]) AS category
        FROM featured)
    WHERE category IS NOT NULL GROUP BY feature, category)
SELECT feature, category, n_customers,
    row_number() OVER (PARTITION BY feature ORDER BY n_customers DESC, category) = 1 AS is_fill,
    100 * n_customers < (SELECT count(*) FROM featured) AS is_rare,
    CASE WHEN has_slot THEN 7 + row_number() OVER (
        PARTITION BY has_slot ORDER BY list_position({text_list(ENCODED_INPUTS)}, feature), category) END::INT slot_no
FROM counts"""

CUSTOMER_VECTORS = f"""
WITH gapless AS MATERIALIZED ({CLEAN_CUSTOMERS})
{_vectors_sql('customerid, churn', 'true', NUMERIC_FEATURES, TEXT_FEATURES)}"""

TRAINING_MATRIX = f"""
WITH split AS MATERIALIZED ({_SPLIT_CUSTOMERS}),
train AS MATERIALIZED (SELECT * FROM split WHERE subset = 'train'),
derived AS MATERIALIZED (
    SELECT *, {DERIVED_COLUMNS}
    FROM (SELECT customerid, churn, subset, {', '.join(impute_column(name, 'train') for name in FEATURES)} FROM split)),
derived_train AS (SELECT * FROM derived WHERE subset = 'train'),
gapless AS MATERIALIZED (SELECT * REPLACE ({impute_column('avg_monthly_spend', 'derived_train')}) FROM derived)
{_vectors_sql('customerid, churn, subset', "subset = 'train'", SCALED_INPUTS, ENCODED_INPUTS)}"""

SERVED_VECTORS = f"SELECT row_id, model_id, features FROM ({SERVED_CAMPAIGN_ROWS})"
