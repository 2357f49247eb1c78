"""DuckDB SQL reference queries for the feature jobs."""

from holdfast.plans.cleaning_sql import CLEAN_CUSTOMERS
from holdfast.plans.ingestion_sql import DELIVERIES, standard_field
from holdfast.plans.inputs_sql import (
    DERIVED_EXPRESSIONS,
    DERIVED_COLUMNS,
    TYPED_CAMPAIGN_ROWS,
    text_list,
    union_all,
)
from holdfast.schema import ADD_ONS, FEATURES

_HAS_INPUTS = {
    "tenure_group": "list_contains(standard, 'tenure')",
    "avg_monthly_spend": "list_has_all(standard, ['tenure', 'totalcharges'])",
    "service_count": f"list_has_any(standard, {text_list(ADD_ONS)})",
    "contract_risk_score": "list_contains(standard, 'contract')",
    "is_digital_only": "list_has_all(standard, ['paperlessbilling', 'paymentmethod'])",
}


def _distribution_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS feature, {name}::VARCHAR AS feature_value, count(*) AS n_customers,
        sum(churn)::BIGINT AS n_churned, count(*) / (SELECT count(*) FROM featured) AS customer_share,
        avg(churn) AS churn_rate, (SELECT avg(churn) FROM featured) AS overall_churn_rate,
        avg(avg_monthly_spend) AS mean_spend
    FROM featured GROUP BY {name}"""


FEATURE_TABLE = f"SELECT *, {DERIVED_COLUMNS} FROM ({CLEAN_CUSTOMERS})"

UNIMPUTED_FEATURES = f"SELECT row_id, {DERIVED_COLUMNS} FROM ({TYPED_CAMPAIGN_ROWS})"

FEATURES_PER_FILE = f"""
WITH {DELIVERIES}
SELECT file_id, line_no,
    {', '.join(f'CASE WHEN {_HAS_INPUTS[name]} THEN {expr} END AS {name}' for name, expr in DERIVED_EXPRESSIONS.items())}
FROM (SELECT file_id, line_no, standard, {', '.join(map(standard_field, FEATURES))} FROM data_lines)"""

FEATURE_DISTRIBUTIONS = f"""
WITH featured AS MATERIALIZED ({FEATURE_TABLE})
{union_all(_distribution_sql(name) for name in DERIVED_EXPRESSIONS if name != 'avg_monthly_spend')}"""

SEGMENT_CHURN = f"""
SELECT contract_risk_score, tenure_group, count(*) AS n_customers, sum(churn)::BIGINT AS n_churned,
    avg(churn) AS churn_rate, coalesce(sum(monthlycharges), 0) AS monthly_revenue,
    coalesce(sum(monthlycharges) FILTER (churn = 1), 0) AS lost_revenue
FROM ({FEATURE_TABLE}) GROUP BY ALL"""
