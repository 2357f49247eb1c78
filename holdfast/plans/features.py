"""Jobs that derive the domain features and report how churn varies with them."""

from pyspark.sql import DataFrame, SparkSession

from holdfast import defaults
from holdfast.functions.features import FEATURE_INPUTS
from holdfast.operators import cleaning, deliveries, features, gaps
from holdfast.plans import inputs
from holdfast.schema import CUSTOMER_COLUMNS, DERIVED_FEATURES
from holdfast.session import write_parquet
from holdfast.sources.outputs import publish
from holdfast.sources.tables import read_table


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the labelled subscribers, add the five derived features, and write the table.

    The written table omits columns dropped during cleaning and the features that depend on them.
    The returned DataFrame always has the full schema, treating the dropped columns as null.
    """
    stored_df = feature_table(
        read_table(spark, data_dir, "subscribers").select(*CUSTOMER_COLUMNS), output_dir
    )
    return features.derive_features(cleaning.with_all_features(stored_df)).select(
        *CUSTOMER_COLUMNS, *DERIVED_FEATURES
    )


def feature_table(
    raw_df: DataFrame,
    output_dir: str | None = None,
    max_missing_share: float = defaults.MAX_MISSING_SHARE,
) -> DataFrame:
    """Clean any raw customer table, labelled or not, add the features that its columns allow, and write it."""
    customers_df = cleaning.prepare_customers(raw_df, require_target=False).labelled
    imputation_plan = gaps.plan_imputation(
        customers_df, max_missing_share=max_missing_share
    )
    features_df = features.derive_features(imputation_plan.apply(customers_df))
    with publish(raw_df.sparkSession, output_dir, "feature_table") as folder:
        return write_parquet(features_df, folder)


def derive_features_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the five features row by row on uncleaned scoring input, without any fitted state."""
    typed_df = cleaning.cast_features(read_table(spark, data_dir, "campaign_rows"))
    return features.derive_features(typed_df).select("row_id", *DERIVED_FEATURES)


def derive_features_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delivered row, derive the features whose input columns are present in its file."""
    return deliveries.derived_per_file(*inputs.read_extracts(spark, data_dir))


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer distribution of each derived feature and the churn rate per value."""
    return features.compute_feature_distributions(
        inputs.load_customer_features(spark, data_dir, FEATURE_INPUTS)
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn rate and lost monthly revenue by contract risk and tenure group, for retention planning."""
    return features.summarise_churn_by_segment(
        inputs.load_customer_features(
            spark, data_dir, ["tenure", "contract", "monthlycharges"]
        )
    )
