"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from holdfast.plans.evaluation_sql import (
    IS_VALID_SCORE,
    confusion_metrics,
    confusion_counts,
)
from holdfast.plans.ingestion_sql import DELIVERY_AUDIT
from holdfast.plans.inputs_sql import (
    SERVED_CAMPAIGN_ROWS,
    TYPED_CAMPAIGN_ROWS,
    decision_columns,
    trim_text,
    union_all,
)
from holdfast.plans.serving_sql import answers
from holdfast.schema import FEATURES, NUMERIC_FEATURES


def _response_rows_sql(scored_sql: str) -> str:
    return f"""
    SELECT request_id, item_no, http_status, model_id, churn, probability, label, threshold
    FROM ({scored_sql}) WHERE http_status = 200 OR item_no = 0"""


def _feature_quality_sql(name: str) -> str:
    is_numeric = name in NUMERIC_FEATURES
    is_out_of_range = (
        f"{name} NOT BETWEEN 0 AND 1" if name == "seniorcitizen" else f"{name} < 0"
    )
    return f"""
    SELECT coalesce(snapshot_at, loaded_at)::DATE AS snapshot_day, '{name}' AS feature, count(*) AS n_rows,
        count(*) - count({name}) AS n_missing,
        count(*) FILTER ({'false' if is_numeric else f"{trim_text(name)} = ''"}) AS n_blank,
        count(*) FILTER ({is_out_of_range if is_numeric else 'false'}) AS n_out_of_range
    FROM typed GROUP BY snapshot_day"""


DAILY_DELIVERIES = f"""
SELECT feed, exported_at::DATE AS export_day, count(*) AS n_files, count(*) FILTER (outcome = 'ok') AS n_accepted,
    n_files - n_accepted AS n_refused, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
    coalesce(sum(n_missing), 0)::BIGINT AS n_missing
FROM extract_files JOIN ({DELIVERY_AUDIT}) USING (file_id) GROUP BY feed, export_day"""

RESPONSES = _response_rows_sql(answers())

SERVICE_HEALTH = f"""
SELECT received_at::DATE AS request_day, hour(received_at)::INT AS request_hour, endpoint,
    count(DISTINCT request_id) AS n_requests, count(*) FILTER (n_errors > 0) AS n_rejected, count(p) AS n_scored,
    count(*) FILTER (churn = 1) AS n_flagged, avg(p) AS mean_probability
FROM ({answers()}) GROUP BY request_day, request_hour, endpoint"""

LATEST_RISK = f"""
SELECT customerid, count(*) OVER (PARTITION BY customerid) AS n_snapshots, row_id, {decision_columns('0.5')}
FROM ({SERVED_CAMPAIGN_ROWS}) WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY snapshot_at DESC NULLS LAST, row_id DESC) = 1"""

INPUT_QUALITY = f"WITH typed AS MATERIALIZED ({TYPED_CAMPAIGN_ROWS}) {union_all(map(_feature_quality_sql, FEATURES))}"

RUNNING_METRICS = f"""
SELECT run_id, count(*) - count(outcome) AS n_skipped, {confusion_counts(outcome='outcome')},
    {confusion_metrics('accuracy', 'precision', 'recall', 'f1')}
FROM (SELECT run_id, score, CASE WHEN {IS_VALID_SCORE} THEN churned END AS outcome FROM holdout_scores) GROUP BY run_id"""
