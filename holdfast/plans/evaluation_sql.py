"""DuckDB SQL reference queries for the evaluation jobs."""

from holdfast.plans.inputs_sql import (
    DERIVED_EXPRESSIONS,
    LABELLED_CUSTOMERS,
    round_half_even,
    divide_or_zero,
    scored,
    divide_or_null,
)

IS_VALID_SCORE = "churned IN (0, 1) AND score BETWEEN 0 AND 1"
_VALID_SCORES = f"SELECT * FROM holdout_scores WHERE {IS_VALID_SCORE}"

_CONFUSION_METRICS = {
    "accuracy": divide_or_zero("tp + tn", "tn + fp + fn + tp"),
    "precision": divide_or_zero("tp", "tp + fp"),
    "recall": divide_or_zero("tp", "tp + fn"),
    "f1": divide_or_zero("2 * tp", "2 * tp + fp + fn"),
}


def confusion_counts(prediction: str = "score > 0.5", outcome: str = "churned") -> str:
    """Return SQL aggregate expressions for the four confusion counts."""
    return f"""
    count(*) FILTER ({outcome} = 0 AND NOT {prediction}) AS tn, count(*) FILTER ({outcome} = 0 AND {prediction}) AS fp,
    count(*) FILTER ({outcome} = 1 AND NOT {prediction}) AS fn, count(*) FILTER ({outcome} = 1 AND {prediction}) AS tp"""


def confusion_metrics(*names: str) -> str:
    """Return SQL expressions that compute the named metrics from the confusion counts."""
    return ", ".join(f'{_CONFUSION_METRICS[name]} AS "{name}"' for name in names)


def _cumulative_counts_sql(scores_sql: str, keys: str) -> str:
    """Build a query adding counts of churners (``caught``) and rows (``flagged``) at or above each row's score."""
    return f"""
    SELECT *, sum(churned) OVER down AS caught, count(*) OVER down AS flagged, rank() OVER down - 1 AS n_higher,
        sum(churned) OVER whole AS all_churned, count(*) OVER whole AS all_rows, dense_rank() OVER down AS point_no
    FROM ({scores_sql}) WINDOW down AS (PARTITION BY {keys} ORDER BY score DESC), whole AS (PARTITION BY {keys})"""


def _metrics_sql(scores_sql: str, keys: str) -> str:
    """Build a query for counts and unrounded metrics, computing ROC-AUC from the churners' mid-ranks."""
    rank_sum = "sum(churned * (all_rows - (n_higher + flagged - 1) / 2))"
    roc_auc = divide_or_null(
        f"{rank_sum} - sum(churned) * (sum(churned) + 1) / 2",
        "sum(churned) * sum(1 - churned)",
    )
    return f"""
    SELECT {keys}, count(*) AS n_rows, {confusion_counts()}, {confusion_metrics(*_CONFUSION_METRICS)}, {roc_auc} AS roc_auc,
        coalesce(avg(caught / flagged) FILTER (churned = 1), 0) AS avg_precision
    FROM ({_cumulative_counts_sql(scores_sql, keys)}) GROUP BY {keys}"""


def _report_sql(scores_sql: str, key: str) -> str:
    metric_names = (
        f'"{name}"' for name in (*_CONFUSION_METRICS, "roc_auc", "avg_precision")
    )
    return f"""
    SELECT *, CASE WHEN roc_auc IS NULL OR roc_auc < 0.75 THEN 'failed_roc_auc'
        WHEN recall < 0.6 THEN 'failed_recall' ELSE 'passed' END AS gate
    FROM (
        SELECT * REPLACE ({', '.join(f'{round_half_even(name, 4)} AS {name}' for name in metric_names)})
        FROM ({_metrics_sql(scores_sql, key)}))"""


_RANKED_RUNS = _cumulative_counts_sql(_VALID_SCORES, "run_id")
_SAVED_MODEL_SCORES = scored(f"SELECT * FROM ({LABELLED_CUSTOMERS}), saved_models")
_SEGMENTED_SCORES = f"""
SELECT run_id, churned, score, coalesce(band, 'unmatched') AS segment
FROM ({_VALID_SCORES})
LEFT JOIN (SELECT DISTINCT customerid, {DERIVED_EXPRESSIONS['tenure_group']} AS band FROM subscribers) USING (customerid)"""

RUN_REPORT = _report_sql(_VALID_SCORES, "run_id")

SAVED_MODEL_REPORT = f"""
SELECT * FROM (SELECT model_id, model_name FROM saved_models)
JOIN ({_report_sql(f'SELECT model_id, churn AS churned, p AS score FROM ({_SAVED_MODEL_SCORES})', 'model_id')})
USING (model_id)"""

CLASS_REPORT = f"""
WITH classes AS (
    SELECT run_id, outcome, {confusion_counts('((score > 0.5)::INT = outcome)', '(churned = outcome)::INT')},
        {confusion_metrics(*_CONFUSION_METRICS)}, tp + fn AS support
    FROM (SELECT *, unnest([0, 1]) AS outcome FROM ({_VALID_SCORES})) GROUP BY run_id, outcome)
SELECT run_id, ['No Churn (0)', 'Churn (1)'][outcome + 1] AS report_line, "precision", recall, f1, support FROM classes
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, max(accuracy), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id"""

CONFUSION_MATRIX = f"""
SELECT run_id, actual, predicted, count(*) FILTER (churned = actual AND (score > 0.5)::INT = predicted) AS n_rows
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM ({_VALID_SCORES}))
GROUP BY run_id, actual, predicted"""

ROC_POINTS = f"""
SELECT DISTINCT run_id, point_no, score AS threshold, caught::BIGINT AS tp, (flagged - caught)::BIGINT AS fp,
    {divide_or_null('fp', 'all_rows - all_churned')} AS fpr, {divide_or_null('tp', 'all_churned')} AS tpr
FROM ({_RANKED_RUNS})"""

PRECISION_RECALL_POINTS = f"""
SELECT DISTINCT run_id, point_no, score AS threshold, caught / flagged AS "precision",
    {divide_or_zero('caught', 'all_churned')} AS recall, all_churned / all_rows AS prevalence
FROM ({_RANKED_RUNS})"""

THRESHOLD_SWEEP = f"""
SELECT run_id, threshold_pct, {confusion_counts('score >= threshold_pct / 100')}, (tp + fp) / count(*) AS flagged_share,
    {confusion_metrics('precision', 'recall', 'f1')}
FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold_pct FROM ({_VALID_SCORES})) GROUP BY run_id, threshold_pct"""

THRESHOLD_FOR_RECALL = f"""
SELECT run_id, score AS threshold, flagged AS n_flagged, caught::BIGINT AS tp, caught / flagged AS "precision",
    caught / all_churned AS recall
FROM ({_RANKED_RUNS}) WHERE all_churned > 0 AND 5 * caught >= 3 * all_churned
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY score DESC) = 1"""

GAIN_DECILES = f"""
SELECT run_id, (1 + 10 * n_higher // all_rows)::INT AS decile, count(*) AS n_rows, sum(churned)::BIGINT AS n_churned,
    min(score) AS min_score, {divide_or_null('avg(churned)', 'max(all_churned / all_rows)')} AS lift,
    {divide_or_null('max(caught)', 'max(all_churned)')} AS cumulative_recall
FROM ({_RANKED_RUNS}) GROUP BY run_id, decile"""

TENURE_GROUP_METRICS = f"""
SELECT run_id, segment, n_rows, tn, fp, fn, tp, recall, roc_auc FROM ({_metrics_sql(_SEGMENTED_SCORES, 'run_id, segment')})"""
