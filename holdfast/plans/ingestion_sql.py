"""DuckDB SQL reference queries for the ingestion jobs."""

from holdfast.functions.csv_fields import MISSING_TOKENS
from holdfast.plans.inputs_sql import (
    FEATURE_LIST,
    WHITESPACE_CHARS,
    parse_decimal,
    normalise_text,
    round_half_even,
    text_list,
    trim_text,
)
from holdfast.schema import FEATURES, REQUIRED_NAMES, TEXT_FEATURES, INTEGER_FEATURES

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

# ``headers`` holds the header of each non-empty file in the manifest; ``data_lines`` holds the rows of well-formed files.
DELIVERIES = f"""
split_lines AS (
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '(({_CSV_FIELD_PATTERN}),)+') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM extract_lines SEMI JOIN extract_files USING (file_id)
    WHERE {trim_text('line_text')} <> ''),
headers AS (
    SELECT file_id, fields AS header,
        [regexp_replace({normalise_text('raw')}, '[{WHITESPACE_CHARS}-]+', '_', 'g') FOR raw IN fields] AS standard
    FROM split_lines WHERE is_header),
readable AS (
    SELECT file_id, header, standard, count(*) - 1 AS n_rows
    FROM headers JOIN split_lines USING (file_id)
    GROUP BY ALL HAVING bool_and(coalesce(len(fields) <= len(header), false))),
data_lines AS (
    SELECT file_id, line_no, header, standard,
        [if(list_contains({text_list(MISSING_TOKENS)}, field), NULL, field) FOR field IN fields] AS fields
    FROM readable JOIN split_lines USING (file_id) WHERE NOT is_header)"""


def standard_field(name: str) -> str:
    """Return a SQL expression that selects a field by standardised name, parsing numeric features as numbers."""
    field = f"fields[list_position(standard, '{name}')]"
    return f"{field if name in ('customerid', *TEXT_FEATURES) else parse_decimal(field)} AS {name}"


def _missing_columns(required_columns: tuple[str, ...], header: str) -> str:
    return f"[wanted FOR wanted IN {text_list(required_columns)} IF NOT list_contains({header}, wanted)]"


def _raw_field(name: str) -> str:
    field = f"fields[list_position(header, '{name}')]"
    if name.lower() in INTEGER_FEATURES:
        field = f"CASE WHEN {parse_decimal(field)} % 1 = 0 THEN try_cast({parse_decimal(field)} AS INT) END"
    elif name == "MonthlyCharges":
        field = parse_decimal(field)
    return f"{field} AS {name.lower()}"


DELIVERY_AUDIT = f"""
WITH {DELIVERIES},
contents AS (
    SELECT file_id, sum(len(header) - list_count(fields))::BIGINT AS n_missing,
        100 * if(count(outcome) = count({parse_decimal('outcome')}),
            avg({parse_decimal('outcome')}), avg(if(lower(outcome) = 'yes', 1, 0))) AS rate
    FROM (SELECT *, fields[list_position(header, 'Churn')] AS outcome FROM data_lines)
    WHERE list_has_all(header, {text_list(REQUIRED_NAMES)})
    GROUP BY file_id)
SELECT file_id,
    CASE WHEN file_id NOT IN (SELECT file_id FROM headers) THEN 'not_found' WHEN header IS NULL THEN 'malformed'
        WHEN readable.n_rows = 0 THEN 'empty' WHEN n_missing IS NULL THEN 'missing_columns' ELSE 'ok' END AS outcome,
    header AS source_columns,
    CASE WHEN header IS NOT NULL THEN {_missing_columns(REQUIRED_NAMES, 'header')} END AS missing_columns,
    CASE WHEN n_missing IS NOT NULL THEN readable.n_rows END AS n_rows,
    CASE WHEN n_missing IS NOT NULL THEN len(header)::INT END AS n_cols,
    n_missing, {round_half_even('rate', 2)} AS churn_rate_pct
FROM extract_files LEFT JOIN readable USING (file_id) LEFT JOIN contents USING (file_id)"""

RAW_ZONE = f"""
WITH {DELIVERIES}
SELECT file_id, line_no, {', '.join(map(_raw_field, REQUIRED_NAMES))}
FROM data_lines WHERE list_has_all(header, {text_list(REQUIRED_NAMES)})"""

CUSTOMER_TABLE = f"""
WITH latest AS (
    SELECT * FROM ({RAW_ZONE}) JOIN extract_files USING (file_id) WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY exported_at DESC, file_id DESC, line_no DESC) = 1)
SELECT customerid, if(customerid IN (SELECT customerid FROM subscribers), 'updated', 'inserted') AS change_kind,
    file_id, line_no, {FEATURE_LIST}, churn
FROM latest
UNION ALL
SELECT DISTINCT customerid, 'kept', NULL::BIGINT, NULL::BIGINT, {FEATURE_LIST}, churn
FROM subscribers ANTI JOIN latest USING (customerid)"""

COLUMN_TYPES = f"""
WITH {DELIVERIES},
cells AS (
    SELECT file_id, column_no::INT AS column_no, header[column_no] AS column_name, fields[column_no] AS field
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM data_lines)),
types AS (
    SELECT file_id, column_no, column_name, count(field) AS n_present, count(*) - count(field) AS n_missing,
        CASE WHEN count(*) FILTER (regexp_full_match({trim_text('field')}, '[+-]?[0-9]+')) = count(*) THEN 'integer'
            WHEN count({parse_decimal('field')}) = count(field) THEN 'float' ELSE 'text' END AS inferred_type
    FROM cells GROUP BY file_id, column_no, column_name)
SELECT *, CASE WHEN {normalise_text('column_name')} = 'churn' THEN 'target'
    WHEN inferred_type = 'text' THEN 'categorical' ELSE 'numeric' END AS column_role
FROM types"""

STANDARD_HEADERS = f"""
WITH {DELIVERIES}
SELECT *, count(*) OVER (PARTITION BY file_id, standard_name) > 1 AS collides
FROM (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no,
        unnest(header) AS raw_name, unnest(standard) AS standard_name
    FROM headers)"""

SCORING_COLUMNS = f"""
WITH {DELIVERIES}
SELECT file_id, list_has_all(standard, {text_list(FEATURES)}) AS scorable,
    {_missing_columns(FEATURES, 'standard')} AS missing_features,
    list_sort(list_distinct([own FOR own IN standard IF NOT list_contains({text_list(FEATURES)}, own)]))
        AS extra_columns
FROM headers WHERE header IS NOT NULL"""

_TEXT_COLUMNS = ("customerid", *TEXT_FEATURES, "totalcharges", "churn", "agent_note")

EXPORTED_CUSTOMERS = f"""
SELECT * REPLACE (
    {', '.join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)},
    if(isnan(monthlycharges), NULL, monthlycharges) AS monthlycharges)
FROM subscribers"""
