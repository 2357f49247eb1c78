"""Monitoring jobs for the served model and its input. Reports that need a served model are empty without one."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import monitoring, saved_models
from holdfast.plans import inputs
from holdfast.session import create_local_dataframe
from holdfast.sources.tables import read_table


def model_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List saved models with their versions and feature slot names, flagging the current version per model name."""
    return saved_models.build_inventory(read_table(spark, data_dir, "saved_models"))


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every other saved model's predictions with the served model's, as a check before switching models."""
    model = inputs.load_served_model(spark, data_dir)
    if model is None:
        return create_local_dataframe(spark, [], monitoring.DISAGREEMENT_SCHEMA)
    models = read_table(spark, data_dir, "saved_models")
    return monitoring.compute_model_disagreement(
        inputs.campaign_rows(spark, data_dir), model, models
    )


def serving_skew_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift of the numeric inputs from the served model's training statistics."""
    model = inputs.load_served_model(spark, data_dir)
    if model is None:
        return create_local_dataframe(spark, [], monitoring.DRIFT_SCHEMA)
    return monitoring.compute_numeric_drift(
        read_table(spark, data_dir, "campaign_rows"), model.preprocessor
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary categories in the scoring input, which the served model silently encodes as zeros."""
    model = inputs.load_served_model(spark, data_dir)
    if model is None:
        return create_local_dataframe(spark, [], monitoring.UNSEEN_CATEGORIES_SCHEMA)
    return monitoring.find_unseen_categories(
        read_table(spark, data_dir, "campaign_rows"), model.preprocessor
    )
