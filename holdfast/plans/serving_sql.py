"""DuckDB SQL equivalents of the request log jobs."""

from holdfast.operators.requests import MESSAGES
from holdfast.plans.inputs_sql import (
    SERVED_MODEL,
    parse_decimal,
    decision_columns,
    scored,
    text_list,
)
from holdfast.schema import FEATURE_TYPES, FEATURES, TEXT_FEATURES, INTEGER_FEATURES


def _json_member(json_object: str, key: str) -> str:
    """Extract a JSON object member, taking the last value for duplicate keys (DuckDB would take the first)."""
    keys = f"json_keys({json_object})"
    members = f"json_extract({json_object}, '$.*')"
    return f"list_reverse({members})[list_position(list_reverse({keys}), {key})]"


def _parse_json_number(value: str) -> str:
    text = f"json_extract_string({value}, '$')"
    return f"if(json_type({value}) = 'BOOLEAN', ({text} = 'true')::DOUBLE, {parse_decimal(text)})"


def _feature_column(name: str) -> str:
    value = "json_extract_string(sent, '$')" if name in TEXT_FEATURES else "number"
    return (
        f"(max({value}) FILTER (feature = '{name}'))::{FEATURE_TYPES[name]} AS {name}"
    )


# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so check for them outside string literals.
_IS_STRICT_JSON = r"""json_valid(payload) AND NOT regexp_matches(
    regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')"""

# CTEs: ``calls`` (deduplicated scoring requests), ``errors`` (invalid fields), ``records`` (rows of valid requests).
REQUESTS = f"""
bodies AS (
    SELECT *, endpoint = '/predict-batch' AS is_batch, try_cast(if({_IS_STRICT_JSON}, payload, NULL) AS JSON) AS body
    FROM (SELECT DISTINCT * FROM score_requests WHERE endpoint IN ('/predict', '/predict-batch'))),
envelopes AS MATERIALIZED (
    SELECT *, {_json_member('body', "'customers'")} AS customers, {_json_member('body', "'threshold'")} AS sent_threshold
    FROM bodies),
calls AS MATERIALIZED (
    SELECT *, CASE WHEN is_batch AND sent_threshold IS NOT NULL THEN {_parse_json_number('sent_threshold')}
        WHEN NOT is_batch AND threshold_param IS NOT NULL THEN {parse_decimal('threshold_param')}
        ELSE 0.5 END AS threshold
    FROM envelopes),
items AS MATERIALIZED (
    SELECT request_id, 0 AS item_no, 'body' AS place, body AS item
    FROM calls WHERE NOT is_batch AND json_type(body) = 'OBJECT'
    UNION ALL
    SELECT request_id, (generate_subscripts(listed, 1) - 1)::INT AS item_no, 'body → customers → ' || item_no,
        unnest(listed)
    FROM (SELECT request_id, json_extract(customers, '$[*]') AS listed FROM calls WHERE is_batch)),
sent_fields AS MATERIALIZED (
    SELECT request_id, item_no, place, feature, {_json_member('item', 'feature')} AS sent
    FROM (SELECT *, unnest({text_list(FEATURES)}) AS feature FROM items WHERE json_type(item) = 'OBJECT')),
fields AS MATERIALIZED (SELECT *, {_parse_json_number('sent')} AS number FROM sent_fields),
checks AS (
    SELECT request_id, 'body' AS field, 'body' AS field_name, CASE WHEN coalesce(payload, '') = '' THEN 'missing'
        WHEN body IS NULL THEN 'json_invalid' WHEN json_type(body) <> 'OBJECT' THEN 'wrong_type' END AS error_type
    FROM calls
    UNION ALL
    SELECT request_id, 'body → customers', 'customers', CASE WHEN customers IS NULL THEN 'missing'
        WHEN json_type(customers) <> 'ARRAY' THEN 'wrong_type'
        WHEN json_array_length(customers) = 0 THEN 'too_short' END
    FROM calls WHERE is_batch AND json_type(body) = 'OBJECT'
    UNION ALL
    SELECT request_id, if(is_batch, 'body', 'query') || ' → threshold', 'threshold',
        CASE WHEN threshold IS NULL THEN 'wrong_type' WHEN threshold < 0 THEN 'greater_than_equal'
            WHEN threshold > 1 THEN 'less_than_equal' END
    FROM calls
    UNION ALL
    SELECT request_id, place, 'customers', 'wrong_type' FROM items WHERE json_type(item) <> 'OBJECT'
    UNION ALL
    SELECT request_id, place || ' → ' || feature, feature, CASE WHEN sent IS NULL THEN 'missing'
        WHEN feature IN {text_list(TEXT_FEATURES)} THEN if(json_type(sent) = 'VARCHAR', NULL, 'wrong_type')
        WHEN number IS NULL THEN 'wrong_type'
        WHEN feature IN {text_list(INTEGER_FEATURES)} AND try_cast(number AS INT) IS DISTINCT FROM number
            THEN 'wrong_type'
        WHEN number < 0 THEN 'greater_than_equal'
        WHEN feature = 'seniorcitizen' AND number > 1 THEN 'less_than_equal' END
    FROM fields),
errors AS MATERIALIZED (SELECT * FROM checks WHERE error_type IS NOT NULL),
judged AS MATERIALIZED (
    SELECT request_id, caller_id, received_at, logged_at, endpoint, threshold, count(error_type)::INT AS n_errors
    FROM calls LEFT JOIN errors USING (request_id) GROUP BY ALL),
records AS MATERIALIZED (
    SELECT request_id, item_no, threshold, {', '.join(map(_feature_column, FEATURES))}
    FROM judged JOIN fields USING (request_id) WHERE n_errors = 0 GROUP BY request_id, item_no, threshold)"""


def model_as_of(timestamp: str) -> str:
    """Select the id of the model that was being served at ``timestamp``."""
    return f"""(
        SELECT model_id FROM saved_models WHERE model_name = 'best_model' AND saved_at <= {timestamp}
        ORDER BY saved_at DESC, model_id DESC LIMIT 1)"""


def answers(model_id: str = f"(SELECT model_id FROM ({SERVED_MODEL}))") -> str:
    """Score requests with the given model, with one row per record of a valid request and one per rejected request."""
    return f"""
    WITH {REQUESTS},
    assigned AS (SELECT *, {model_id} AS model_id FROM judged),
    scores AS ({scored('''
        SELECT records.*, saved_models.*
        FROM records JOIN assigned USING (request_id) LEFT JOIN saved_models USING (model_id)''')})
    SELECT request_id, received_at, endpoint, n_errors, coalesce(item_no, 0) AS item_no, model_id, p,
        CASE WHEN n_errors > 0 THEN 422 WHEN model_id IS NULL THEN 503 ELSE 200 END AS http_status,
        {decision_columns('judged.threshold', 'probability churn label')},
        if(http_status = 200, judged.threshold, NULL) AS threshold
    FROM judged LEFT JOIN scores USING (request_id)"""


SINGLE_RESPONSES = f"""
SELECT request_id, http_status, n_errors, churn, probability, label, threshold
FROM ({answers()}) WHERE endpoint = '/predict'"""

BATCH_RESPONSES = f"""
SELECT request_id, http_status, n_errors, if(http_status = 200, count(*), NULL)::INT AS scored,
    list(struct_pack(churn, probability, label, threshold) ORDER BY item_no) FILTER (http_status = 200) AS predictions
FROM ({answers()}) WHERE endpoint = '/predict-batch' GROUP BY request_id, http_status, n_errors"""

STATUS_RESPONSES = f"""
SELECT request_id, endpoint, if(model_id IS NULL, 'degraded', 'ok') AS status, model_id IS NOT NULL AS model_ready,
    model_ready AS model_loaded, model_ready AS preprocessor_loaded, model_id,
    if(model_ready, 'best_model', NULL) AS model_name, if(model_ready, 'logistic_regression', NULL) AS model_type
FROM (
    SELECT DISTINCT request_id, endpoint, {model_as_of('received_at')} AS model_id
    FROM score_requests WHERE endpoint IN ('/health', '/model-info'))"""

REQUEST_RECORDS = f"WITH {REQUESTS} SELECT * FROM records"

FIELD_ERRORS = f"""
WITH {REQUESTS}
SELECT request_id, field, error_type,
    map({text_list(MESSAGES)}, {text_list(MESSAGES.values())})[error_type] AS message
FROM errors"""

CALLER_ERRORS = f"""
WITH {REQUESTS},
top_errors AS (
    SELECT caller_id, field_name, error_type, count(*) AS n
    FROM judged JOIN errors USING (request_id) GROUP BY caller_id, field_name, error_type
    QUALIFY row_number() OVER (PARTITION BY caller_id ORDER BY n DESC, field_name, error_type) = 1),
callers AS (
    SELECT caller_id, count(DISTINCT request_id) AS n_requests, count(*) FILTER (n_errors > 0) AS n_rejected,
        count(item_no) AS n_records
    FROM judged LEFT JOIN records USING (request_id) WHERE caller_id IS NOT NULL GROUP BY caller_id)
SELECT callers.*, field_name AS top_field, error_type AS top_error_type, coalesce(n, 0) AS top_count
FROM callers LEFT JOIN top_errors USING (caller_id)"""

REPLAYED_RESPONSES = f"""
SELECT request_id, item_no, http_status, model_id, probability, churn
FROM ({answers(model_as_of('received_at'))}) WHERE n_errors = 0"""
