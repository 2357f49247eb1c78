"""Monitor scoring input quality, feature drift and disagreement between models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    stack,
    stddev_pop,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from holdfast import defaults
from holdfast.functions.numbers import as_number
from holdfast.functions.text import is_blank
from holdfast.operators.preprocessing import PreprocessorModel, build_model_inputs
from holdfast.operators.saved_models import SavedModel, score_with_each_model
from holdfast.operators.statistics import unpivot_columns
from holdfast.operators.validation import range_error
from holdfast.schema import (
    CUSTOMER_ID,
    FEATURE_MAXIMUM,
    FEATURES,
    NUMERIC_FEATURES,
    PROBABILITY,
    TEXT_FEATURES,
)

DISAGREEMENT_SCHEMA = """
    model_id bigint, current_model_id bigint, n_both bigint, n_only_current bigint, n_only_other bigint,
    n_neither bigint, mean_abs_diff double, max_abs_diff double"""
DRIFT_SCHEMA = "load_month date, feature string, n_rows bigint, n_filled bigint, mean_scaled double, std_scaled double"
UNSEEN_CATEGORIES_SCHEMA = """
    feature string, category string, n_rows bigint, row_share double, n_customers bigint,
    first_day date, last_day date"""

_FEATURE_COUNTS_TYPE = (
    "struct<feature string, n_present bigint, n_blank bigint, n_out_of_range bigint>"
)


def compute_model_disagreement(
    df: DataFrame, current_model: SavedModel, models_df: DataFrame
) -> DataFrame:
    """Compare every other saved model's scores and predictions on ``df`` with the current model's."""
    current_scores_df = current_model.score(df.select(*FEATURES)).withColumnRenamed(
        PROBABILITY, "current"
    )
    scores_df = score_with_each_model(
        current_scores_df, models_df.filter(col("model_id") != current_model.model_id)
    )
    current_positive, other_positive = (
        col(name) >= defaults.THRESHOLD for name in ("current", PROBABILITY)
    )
    abs_diff = F.abs(col("current") - col(PROBABILITY))
    return scores_df.groupBy("model_id").agg(
        lit(current_model.model_id).cast("bigint").alias("current_model_id"),
        count_if(current_positive & other_positive).alias("n_both"),
        count_if(current_positive & ~other_positive).alias("n_only_current"),
        count_if(~current_positive & other_positive).alias("n_only_other"),
        count_if(~current_positive & ~other_positive).alias("n_neither"),
        avg(abs_diff).alias("mean_abs_diff"),
        F.max(abs_diff).alias("max_abs_diff"),
    )


def compute_numeric_drift(df: DataFrame, preprocessor: PreprocessorModel) -> DataFrame:
    """Compute each scaled feature's monthly mean and standard deviation (0 and 1 on the training data)."""
    raw_inputs = {
        name: as_number(df.schema[name]) if name in NUMERIC_FEATURES else col(name)
        for name in FEATURES
    }
    fitted_params = (*preprocessor.scalers, *preprocessor.encoders)
    fill_values = {
        feature: lit(fill_value)
        for feature, fill_value, *_ in fitted_params
        if feature in raw_inputs
    }
    unimputed_features = build_model_inputs(raw_inputs, fill_values) | raw_inputs

    exprs = []
    for feature, fill_value, center, scale in preprocessor.scalers:
        exprs += [
            lit(feature),
            isnull(feature),
            (coalesce(feature, lit(fill_value)) - center) / scale,
        ]
    return (
        df.select(
            trunc(to_date("loaded_at"), "month").alias("load_month"),
            *(
                unimputed_features[scaler.feature].alias(scaler.feature)
                for scaler in preprocessor.scalers
            ),
        )
        .select(
            "load_month",
            stack(lit(len(preprocessor.scalers)), *exprs).alias(
                "feature", "is_filled", "slot"
            ),
        )
        .groupBy("load_month", "feature")
        .agg(
            count("*").alias("n_rows"),
            count_if("is_filled").alias("n_filled"),
            avg("slot").alias("mean_scaled"),
            stddev_pop("slot").alias("std_scaled"),
        )
    )


def find_unseen_categories(df: DataFrame, preprocessor: PreprocessorModel) -> DataFrame:
    """Report categories unknown to the encoders, with their frequency, customer count and date range."""
    known_categories = {
        encoder.feature: encoder.categories for encoder in preprocessor.encoders
    }
    unseen_df = df.select(
        CUSTOMER_ID,
        to_date("loaded_at").alias("day"),
        *(
            when(~col(name).isin(known_categories[name]), col(name)).alias(name)
            for name in TEXT_FEATURES
        ),
    )
    return (
        unpivot_columns(unseen_df, TEXT_FEATURES, keep=[CUSTOMER_ID, "day"])
        .dropna(subset=["value"])
        .groupBy(col("column_name").alias("feature"), col("value").alias("category"))
        .agg(
            count("*").alias("n_rows"),
            try_divide(count("*"), lit(df.count())).alias("row_share"),
            count_distinct(CUSTOMER_ID).alias("n_customers"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def summarise_daily_input_quality(df: DataFrame) -> DataFrame:
    """Count missing, blank and out-of-range values per snapshot day and feature. Supports streaming input."""
    count_structs, zero = [], lit(0).cast("long")
    for name in FEATURES:
        if name in NUMERIC_FEATURES:
            value = as_number(df.schema[name])
            feature_counts = (
                count(value),
                zero,
                count(range_error(value, FEATURE_MAXIMUM.get(name))),
            )
        else:
            feature_counts = (count(name), count_if(is_blank(col(name))), zero)
        count_structs.append(
            struct(lit(name), *feature_counts).cast(_FEATURE_COUNTS_TYPE)
        )
    snapshot_day = to_date(coalesce("snapshot_at", "loaded_at")).alias("snapshot_day")
    daily_df = df.groupBy(snapshot_day).agg(
        count("*").alias("n_rows"), array(*count_structs).alias("counts")
    )
    return daily_df.select("snapshot_day", "n_rows", inline("counts")).selectExpr(
        "snapshot_day",
        "feature",
        "n_rows",
        "n_rows - n_present AS n_missing",
        "n_blank",
        "n_out_of_range",
    )
