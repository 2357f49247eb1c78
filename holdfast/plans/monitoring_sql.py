"""DuckDB SQL equivalents of the monitoring jobs."""

from holdfast.plans.inputs_sql import (
    SERVED_CAMPAIGN_ROWS,
    SERVED_MODEL,
    TYPED_CAMPAIGN_ROWS,
    scored,
    text_list,
)
from holdfast.schema import NUMERIC_FEATURES, SCALED_INPUTS, TEXT_FEATURES

_UNIMPUTED_INPUTS = ", ".join(
    f"{'sent' if name in NUMERIC_FEATURES else 'served'}.{name}"
    for name in SCALED_INPUTS
)

MODEL_INVENTORY = """
SELECT model_id, model_name, (row_number() OVER versions)::INT AS model_version,
    lead(model_id) OVER versions AS replaced_by, replaced_by IS NULL AS is_current, len(weights)::INT AS n_slots,
    [scaler.feature FOR scaler IN scalers] || flatten([
        [encoder.feature || '=' || category FOR category IN encoder.categories[2:]] FOR encoder IN encoders])
        AS slot_names
FROM saved_models WINDOW versions AS (PARTITION BY model_name ORDER BY saved_at, model_id)"""

MODEL_DISAGREEMENT = f"""
WITH scores AS MATERIALIZED (
    SELECT row_id, model_id, p FROM ({scored(f'SELECT * FROM ({TYPED_CAMPAIGN_ROWS}), saved_models')}))
SELECT other.model_id, served.model_id AS current_model_id,
    count(*) FILTER (served.p >= 0.5 AND other.p >= 0.5) AS n_both,
    count(*) FILTER (served.p >= 0.5 AND other.p < 0.5) AS n_only_current,
    count(*) FILTER (served.p < 0.5 AND other.p >= 0.5) AS n_only_other,
    count(*) FILTER (served.p < 0.5 AND other.p < 0.5) AS n_neither,
    avg(abs(served.p - other.p)) AS mean_abs_diff, max(abs(served.p - other.p)) AS max_abs_diff
FROM scores served JOIN scores other USING (row_id)
WHERE served.model_id = (SELECT model_id FROM ({SERVED_MODEL})) AND other.model_id <> served.model_id
GROUP BY other.model_id, served.model_id"""

NUMERIC_DRIFT = f"""
SELECT load_month, feature, count(*) AS n_rows, count(*) - count(unfilled) AS n_filled, avg(slot) AS mean_scaled,
    stddev_pop(slot) AS std_scaled
FROM (
    SELECT date_trunc('month', sent.loaded_at)::DATE AS load_month, unnest({text_list(SCALED_INPUTS)}) AS feature,
        unnest([{_UNIMPUTED_INPUTS}]) AS unfilled, unnest(features[:{len(SCALED_INPUTS)}]) AS slot
    FROM ({TYPED_CAMPAIGN_ROWS}) sent JOIN ({SERVED_CAMPAIGN_ROWS}) served USING (row_id))
GROUP BY load_month, feature"""

UNSEEN_CATEGORIES = f"""
WITH known AS (
    SELECT encoder.feature, unnest(encoder.categories) AS category
    FROM (SELECT unnest(encoders) AS encoder FROM ({SERVED_MODEL}))),
sent AS (
    SELECT customerid, loaded_at, unnest({text_list(TEXT_FEATURES)}) AS feature,
        unnest([{', '.join(TEXT_FEATURES)}]) AS category
    FROM campaign_rows WHERE EXISTS (SELECT * FROM known))
SELECT feature, category, count(*) AS n_rows, count(*) / (SELECT count(*) FROM campaign_rows) AS row_share,
    count(DISTINCT customerid) AS n_customers, min(loaded_at)::DATE AS first_day, max(loaded_at)::DATE AS last_day
FROM sent ANTI JOIN known USING (feature, category) WHERE category IS NOT NULL GROUP BY feature, category"""
