"""Column expressions for the five row-level derived customer features."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from holdfast.functions.text import matches_ignore_case
from holdfast.schema import ADD_ONS

# Tenure band labels and their inclusive lower bounds in months.
TENURE_BANDS = {"0-1yr": 0, "1-2yr": 12, "2-4yr": 24, "4-6yr": 48, "6yr+": 72}
MISSING_TENURE_BAND = "nan"

# Each feature requires at least one input column from every inner tuple.
REQUIRED_INPUTS = {
    "tenure_group": (("tenure",),),
    "avg_monthly_spend": (("tenure",), ("totalcharges",)),
    "service_count": (ADD_ONS,),
    "contract_risk_score": (("contract",),),
    "is_digital_only": (("paperlessbilling",), ("paymentmethod",)),
}
FEATURE_INPUTS = tuple(
    dict.fromkeys(
        name
        for groups in REQUIRED_INPUTS.values()
        for group in groups
        for name in group
    )
)


def tenure_group(tenure: Column) -> Column:
    """Bucket tenure into bands to capture the steep drop in churn over the first years."""
    bands = [
        when(tenure >= lower_bound, band)
        for band, lower_bound in reversed(TENURE_BANDS.items())
    ]
    return coalesce(*bands, lit(MISSING_TENURE_BAND))


def avg_monthly_spend(total_charges: Column, tenure: Column) -> Column:
    """Compute average monthly spend, including the current month."""
    return try_divide(total_charges, tenure + 1.0)


def service_count(add_ons: Iterable[Column]) -> Column:
    """Count the customer's add-on services, each of which raises switching costs."""
    return reduce(
        operator.add, (_flag(matches_ignore_case(add_on, "yes")) for add_on in add_ons)
    )


def contract_risk_score(contract: Column) -> Column:
    """Score churn risk by contract type: 3 for month-to-month, 1 for two-year, otherwise 2."""
    return (
        when(matches_ignore_case(contract, "month-to-month"), 3)
        .when(matches_ignore_case(contract, "two year"), 1)
        .otherwise(2)
    )


def is_digital_only(paperless_billing: Column, payment_method: Column) -> Column:
    """Return 1 for paperless customers who pay by electronic check (a high-churn segment), otherwise 0."""
    return _flag(
        matches_ignore_case(paperless_billing, "yes")
        & matches_ignore_case(payment_method, "electronic check")
    )


def build_derived_features(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Build all five feature expressions, treating missing input columns as null."""
    inputs = {name: columns.get(name, lit(None)) for name in FEATURE_INPUTS}
    return {
        "tenure_group": tenure_group(inputs["tenure"]),
        "avg_monthly_spend": avg_monthly_spend(
            inputs["totalcharges"], inputs["tenure"]
        ),
        "service_count": service_count(inputs[name] for name in ADD_ONS),
        "contract_risk_score": contract_risk_score(inputs["contract"]),
        "is_digital_only": is_digital_only(
            inputs["paperlessbilling"], inputs["paymentmethod"]
        ),
    }


def _flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
