"""Score customer rows. Each row is scored independently, and none are dropped or merged."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit

from holdfast import defaults
from holdfast.functions.decisions import apply_threshold
from holdfast.operators.cleaning import standardise_columns
from holdfast.operators.validation import (
    require_columns,
    require_rows,
    require_threshold,
)
from holdfast.schema import FEATURES, PROBABILITY

RESULT_COLUMNS = ("churn_probability", "churn_prediction", "churn_label")


class Scorer(Protocol):
    """A model with its preprocessor, such as a ``SavedModel`` or a ``TrainedModel``."""

    model_id: int | None
    kind: str

    def score(self, df: DataFrame) -> DataFrame:
        """Add the unrounded churn probability to ``df``."""


def with_probability(df: DataFrame, model: Scorer | None) -> DataFrame:
    """Add ``model_id`` and the unrounded probability; both are null if there is no model."""
    scored_df = (
        model.score(df)
        if model
        else df.withColumn(PROBABILITY, lit(None).cast("double"))
    )
    return scored_df.withColumn(
        "model_id", lit(model and model.model_id).cast("bigint")
    )


def with_decision(
    scored_df: DataFrame, threshold: Column | float = defaults.THRESHOLD
) -> DataFrame:
    """Add the three :data:`RESULT_COLUMNS`, derived from the unrounded probability and ``threshold``."""
    return scored_df.withColumns(
        dict(zip(RESULT_COLUMNS, apply_threshold(col(PROBABILITY), threshold)))
    )


def validate_input(df: DataFrame) -> DataFrame:
    """Standardise the column names, and raise if the input is empty or is missing feature columns."""
    standardised_df = standardise_columns(df)
    require_columns(standardised_df, FEATURES)
    require_rows(standardised_df)
    return standardised_df


def score_rows(
    df: DataFrame, model: Scorer, threshold: float = defaults.THRESHOLD
) -> DataFrame:
    """Return all input rows and columns with the three :data:`RESULT_COLUMNS` appended."""
    require_threshold(threshold)
    return with_decision(model.score(df), threshold).drop(PROBABILITY)


def summary(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the scored count, flagged count and flagged percentage."""
    return scored_df.agg(
        count("churn_prediction").alias("n_scored"),
        count_if(col("churn_prediction") == 1).alias("n_flagged"),
        (100 * avg("churn_prediction")).alias("flagged_pct"),
    )
