"""DuckDB SQL equivalents of the batch scoring jobs."""

from holdfast.plans.evaluation_sql import confusion_metrics, confusion_counts
from holdfast.plans.ingestion_sql import DELIVERIES, standard_field
from holdfast.plans.inputs_sql import (
    CURRENT_MODELS,
    LABELLED_CUSTOMERS,
    SERVED_MODEL,
    TYPED_CAMPAIGN_ROWS,
    decision_columns,
    scored,
    divide_or_null,
    text_list,
)
from holdfast.schema import FEATURES

_ROWS_WITH_MODELS = f"""
SELECT sent.*, models.* EXCLUDE (model_name),
    CASE WHEN NOT cutoff BETWEEN 0 AND 1 THEN 'bad_threshold' WHEN model_id IS NULL THEN 'no_model' ELSE 'scored' END
        AS outcome
FROM (
    SELECT typed.*, coalesce(model_name, 'best_model') AS wanted, coalesce(threshold, 0.5) AS cutoff
    FROM ({TYPED_CAMPAIGN_ROWS}) typed LEFT JOIN campaigns USING (campaign_id)) sent
LEFT JOIN ({CURRENT_MODELS}) models ON model_name = if(cutoff BETWEEN 0 AND 1, wanted, NULL)"""

_PREDICTIONS = (
    f"SELECT *, {decision_columns('cutoff')} FROM ({scored(_ROWS_WITH_MODELS)})"
)

_LATEST_PREDICTIONS = f"""
SELECT * FROM ({_PREDICTIONS}) SEMI JOIN campaigns USING (campaign_id)
WHERE outcome = 'scored' AND customerid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY campaign_id, customerid ORDER BY snapshot_at DESC NULLS LAST, row_id DESC) = 1"""

_DELIVERED_ROWS = f"""
WITH {DELIVERIES}
SELECT file_id, line_no, {', '.join(map(standard_field, ['customerid', *FEATURES]))}, served.*
FROM data_lines, ({SERVED_MODEL}) served WHERE list_has_all(standard, {text_list(FEATURES)})"""

SCORED_BATCH = f"""
SELECT row_id, campaign_id, customerid, outcome, model_id, if(outcome = 'scored', cutoff, NULL) AS threshold,
    churn_probability, churn_prediction, churn_label
FROM ({_PREDICTIONS})"""

SCORED_FILES = f"SELECT file_id, line_no, customerid, {decision_columns('0.5')} FROM ({scored(_DELIVERED_ROWS)})"

CAMPAIGN_SUMMARY = f"""
SELECT campaign_id, count(row_id) AS n_rows, count(p) AS n_scored, count(*) FILTER (churn_prediction = 1) AS n_flagged,
    count(*) FILTER (p >= 0.5) AS n_flagged_default, {divide_or_null('100 * n_flagged', 'n_scored')} AS flagged_pct,
    avg(p) AS mean_probability
FROM campaigns LEFT JOIN ({_PREDICTIONS}) USING (campaign_id) GROUP BY campaign_id"""

OUTREACH_LIST = f"""
SELECT campaign_id, customerid, row_id, churn_probability,
    row_number() OVER (PARTITION BY campaign_id ORDER BY churn_probability DESC, customerid) AS priority
FROM ({_LATEST_PREDICTIONS}) WHERE churn_prediction = 1"""

HIT_RATES = f"""
SELECT campaign_id, count(*) AS n_customers, count(*) - count(churn) AS n_unknown,
    {confusion_counts('churn_prediction = 1', 'churn')}, {confusion_metrics('precision', 'recall')}
FROM ({_LATEST_PREDICTIONS}) LEFT JOIN (SELECT customerid, churn FROM ({LABELLED_CUSTOMERS})) USING (customerid)
GROUP BY campaign_id"""

EXACT_REACH = f"""
SELECT campaign_id, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS n_scored,
    count(DISTINCT customerid) AS n_customers, count(DISTINCT customerid) FILTER (churn_prediction = 1) AS n_flagged
FROM ({_PREDICTIONS}) SEMI JOIN campaigns USING (campaign_id) WHERE outcome = 'scored' GROUP BY ALL"""
