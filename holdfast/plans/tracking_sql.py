"""DuckDB SQL equivalents of the tracking jobs."""

from holdfast.plans.evaluation_sql import RUN_REPORT

_METRICS = 'roc_auc, f1, recall, "precision", accuracy'

_EVALUATION_CTES = f"""
evaluated AS MATERIALIZED (SELECT * FROM tracked_runs JOIN ({RUN_REPORT}) USING (run_id)),
winners AS (
    SELECT child.*, parent.ended_at AS session_end
    FROM evaluated child JOIN tracked_runs parent ON child.parent_run_id = parent.run_id
    WHERE parent.parent_run_id IS NULL AND parent.run_state = 'FINISHED' AND child.run_state = 'FINISHED'
        AND roc_auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent.run_id ORDER BY roc_auc DESC, child.started_at, child.run_id) = 1)"""

LEADERBOARD = f"""
WITH {_EVALUATION_CTES}
SELECT run_id, parent_run_id AS session_id, run_name, {_METRICS},
    (row_number() OVER (PARTITION BY parent_run_id ORDER BY roc_auc DESC NULLS LAST, started_at, run_id))::INT AS place,
    place = 1 AND roc_auc IS NOT NULL AS is_best
FROM evaluated WHERE parent_run_id IS NOT NULL"""

PREVIOUS_RUN_COMPARISON = f"""
WITH {_EVALUATION_CTES},
series AS (
    SELECT * REPLACE (coalesce(params, []) AS params),
        lag(run_id) OVER (PARTITION BY experiment, run_name ORDER BY started_at, run_id) AS previous_run_id
    FROM evaluated WHERE run_state = 'FINISHED' AND roc_auc IS NOT NULL)
SELECT own.run_id, own.experiment, own.run_name, own.roc_auc, own.recall, own.previous_run_id,
    previous.roc_auc AS previous_roc_auc, previous.recall AS previous_recall,
    coalesce(own.roc_auc < previous.roc_auc OR own.recall < previous.recall, false) AS regressed,
    CASE WHEN previous.run_id IS NOT NULL THEN list_sort(list_distinct([
        param.param_name FOR param IN own.params || previous.params
        IF NOT (list_contains(own.params, param) AND list_contains(previous.params, param))])) END AS changed_params
FROM series own LEFT JOIN series previous ON own.previous_run_id = previous.run_id"""

EXPERIMENT_LOG = f"""
WITH {_EVALUATION_CTES},
results AS (
    SELECT run_id, parent_run_id AS session_id, '' AS prefix, 'model_name' AS tag, run_name, {_METRICS}
    FROM evaluated WHERE parent_run_id IS NOT NULL
    UNION ALL
    SELECT parent_run_id, parent_run_id, 'best_', 'best_model', run_name, {_METRICS} FROM winners)
SELECT run_id, 'param' AS entry_kind, param.param_name AS entry_name, coalesce(parent_run_id, run_id) AS session_id,
    param.param_value AS text_value, NULL::DOUBLE AS number_value
FROM (SELECT *, unnest(params) AS param FROM tracked_runs)
UNION ALL
SELECT run_id, 'metric', prefix || metric, session_id, NULL, measured
FROM results UNPIVOT (measured FOR metric IN ({_METRICS}))
UNION ALL
SELECT run_id, 'tag', tag, session_id, run_name, NULL FROM results"""

REGISTERED_WINNERS = f"""
WITH {_EVALUATION_CTES},
versions AS (
    SELECT run_id, 'churn_best_model' AS registered_name,
        row_number() OVER (ORDER BY session_end NULLS LAST, parent_run_id) AS model_version
    FROM winners WHERE gate = 'passed')
SELECT parent_run_id AS session_id, run_id, run_name, roc_auc, recall, gate, registered_name, model_version,
    coalesce(model_version = max(model_version) OVER (), false) AS is_latest
FROM winners LEFT JOIN versions USING (run_id)"""
