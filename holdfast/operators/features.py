"""Add derived features to a DataFrame and summarise churn by those features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from holdfast.functions.features import (
    FEATURE_INPUTS,
    REQUIRED_INPUTS,
    build_derived_features,
)
from holdfast.operators.statistics import unpivot_columns
from holdfast.schema import LABEL

GROUPING_FEATURES = (
    "tenure_group",
    "service_count",
    "contract_risk_score",
    "is_digital_only",
)


def derive_features(df: DataFrame) -> DataFrame:
    """Add each missing derived feature to a typed DataFrame, provided its input columns exist."""
    existing_cols = set(df.columns)
    feature_exprs = build_derived_features(
        {name: col(name) for name in FEATURE_INPUTS if name in existing_cols}
    )
    return df.withColumns(
        {
            name: expr
            for name, expr in feature_exprs.items()
            if name not in existing_cols
            and all(
                existing_cols.intersection(group) for group in REQUIRED_INPUTS[name]
            )
        }
    )


def compute_feature_distributions(features_df: DataFrame) -> DataFrame:
    """Compute customer count, churn rate and mean spend for each value of the discrete derived features."""
    string_df = features_df.withColumns(
        {name: col(name).cast("string") for name in GROUPING_FEATURES}
    )
    value_stats_df = (
        unpivot_columns(string_df, GROUPING_FEATURES, keep=[LABEL, "avg_monthly_spend"])
        .groupBy(
            col("column_name").alias("feature"), col("value").alias("feature_value")
        )
        .agg(
            count("*").alias("n_customers"),
            F.sum(LABEL).alias("n_churned"),
            avg("avg_monthly_spend").alias("mean_spend"),
        )
    )
    # Window partitions stay small: each feature has at most seven distinct values.
    feature_window = Window.partitionBy("feature")
    total_customers = F.sum("n_customers").over(feature_window)
    return value_stats_df.select(
        "feature",
        "feature_value",
        "n_customers",
        "n_churned",
        (col("n_customers") / total_customers).alias("customer_share"),
        (col("n_churned") / col("n_customers")).alias("churn_rate"),
        (F.sum("n_churned").over(feature_window) / total_customers).alias(
            "overall_churn_rate"
        ),
        "mean_spend",
    )


def summarise_churn_by_segment(features_df: DataFrame) -> DataFrame:
    """Aggregate churn and lost monthly revenue by contract risk score and tenure group."""
    lost_revenue = when(col(LABEL) == 1, col("monthlycharges"))
    return features_df.groupBy("contract_risk_score", "tenure_group").agg(
        count("*").alias("n_customers"),
        F.sum(LABEL).alias("n_churned"),
        avg(LABEL).alias("churn_rate"),
        coalesce(F.sum("monthlycharges"), lit(0.0)).alias("monthly_revenue"),
        coalesce(F.sum(lost_revenue), lit(0.0)).alias("lost_revenue"),
    )
