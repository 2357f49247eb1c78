"""Score rows with each campaign's model and threshold, and build retention reports from the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    negative,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from holdfast import defaults
from holdfast.functions.decisions import apply_threshold
from holdfast.functions.metrics import confusion_counts, confusion_metrics
from holdfast.operators.joins import lookup
from holdfast.operators.ordering import get_max_row_per_key, with_row_number
from holdfast.operators.saved_models import apply_scorecards, get_current_scorecards
from holdfast.operators.scoring import Scorer, with_decision, with_probability
from holdfast.operators.validation import require_threshold
from holdfast.schema import CUSTOMER_ID, LABEL, PROBABILITY

SCORED = "scored"
BAD_THRESHOLD = "bad_threshold"
NO_MODEL = "no_model"

# 2 ** 14 HyperLogLog registers give a standard error below 1% and exact counts at low cardinality.
_SKETCH_BITS = 14


def score_campaigns(
    df: DataFrame,
    campaigns: DataFrame,
    saved_models: DataFrame,
    default_model: str = defaults.SERVED_MODEL,
    default_threshold: float = defaults.THRESHOLD,
    model: Scorer | None = None,
) -> DataFrame:
    """Score every row, falling back to the defaults for null settings and unlisted campaigns.

    Adds ``is_listed``, ``outcome``, ``model_id``, ``threshold``, the unrounded probability and the
    result columns. A campaign with invalid settings gets null results without failing the others.
    If given, ``model`` can be of any type and overrides the saved model named ``default_model``.
    """
    require_threshold(default_threshold)
    if "campaign_id" not in df.columns:
        df = df.withColumn("campaign_id", lit(None).cast("bigint"))
    settings = campaigns.select(
        "campaign_id", lit(True).alias("is_listed"), "model_name", "threshold"
    )
    threshold = coalesce("threshold", lit(default_threshold))
    is_valid_threshold = threshold.between(0, 1)
    model_name = when(is_valid_threshold, coalesce("model_name", lit(default_model)))
    configured_df = lookup(df, settings, "campaign_id").withColumn(
        "model_name", model_name
    )

    scored_df = apply_scorecards(
        lookup(configured_df, get_current_scorecards(saved_models), "model_name")
    )
    if model:
        is_default = col("model_name") == default_model
        score_cols = ("model_id", PROBABILITY)
        rescored_df = with_probability(
            scored_df.withColumn("_saved", struct(*score_cols)).drop(*score_cols), model
        )
        overrides = {
            name: when(is_default, col(name)).otherwise(col("_saved")[name])
            for name in score_cols
        }
        scored_df = rescored_df.withColumns(overrides).drop("_saved")

    has_model = isnotnull(PROBABILITY)
    scored_df = scored_df.withColumns(
        {
            "outcome": when(has_model, SCORED)
            .when(is_valid_threshold, NO_MODEL)
            .otherwise(BAD_THRESHOLD),
            "threshold": when(has_model, threshold),
        }
    )
    return with_decision(scored_df.drop("model_name"), col("threshold"))


def summarise_scores(scored_df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count scored and flagged rows per listed campaign, at both the campaign and default thresholds."""
    count_exprs = {
        "n_rows": count("*"),
        "n_scored": count(PROBABILITY),
        "n_flagged": F.sum("churn_prediction"),
        "n_flagged_default": F.sum(
            apply_threshold(col(PROBABILITY), defaults.THRESHOLD).churn
        ),
    }
    totals = scored_df.groupBy("campaign_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        try_divide(100 * count_exprs["n_flagged"], count_exprs["n_scored"]).alias(
            "flagged_pct"
        ),
        avg(PROBABILITY).alias("mean_probability"),
    )
    return (
        campaigns.select("campaign_id")
        .join(totals, "campaign_id", "left")
        .fillna(0, list(count_exprs))
    )


def build_outreach_list(scored_df: DataFrame) -> DataFrame:
    """Return customers whose latest record is flagged, ranked by descending churn risk within each campaign."""
    flagged_df = _get_latest_per_customer(scored_df).filter(
        col("churn_prediction") == 1
    )
    outreach_df = flagged_df.select(
        "campaign_id", CUSTOMER_ID, "row_id", "churn_probability"
    )
    return with_row_number(
        outreach_df,
        ["campaign_id"],
        [negative("churn_probability"), CUSTOMER_ID],
        "priority",
    )


def compute_hit_rates(scored_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute per-campaign confusion counts, precision and recall from each customer's latest prediction."""
    predictions = _get_latest_per_customer(scored_df).join(labels, CUSTOMER_ID, "left")
    label = col(LABEL)
    confusion_df = predictions.groupBy("campaign_id").agg(
        count("*").alias("n_customers"),
        count_if(label.isNull()).alias("n_unknown"),
        *confusion_counts(label, 1 - label, col("churn_prediction") == 1),
    )
    return confusion_df.withColumns(confusion_metrics("precision", "recall"))


def estimate_monthly_reach(scored_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct customers scored and flagged per campaign and month."""

    def approx_distinct_customers(condition: Column) -> Column:
        # Hash the id first, because the HLL sketch ignores empty strings.
        customer_hash = when(condition & isnotnull(CUSTOMER_ID), xxhash64(CUSTOMER_ID))
        return hll_sketch_estimate(hll_sketch_agg(customer_hash, _SKETCH_BITS))

    load_month = trunc(to_date("loaded_at"), "month").alias("load_month")
    return (
        _filter_listed_scored_rows(scored_df)
        .groupBy("campaign_id", load_month)
        .agg(
            count("*").alias("n_scored"),
            approx_distinct_customers(lit(True)).alias("approx_customers"),
            approx_distinct_customers(col("churn_prediction") == 1).alias(
                "approx_flagged"
            ),
        )
    )


def _filter_listed_scored_rows(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(col("is_listed") & (col("outcome") == SCORED))


def _get_latest_per_customer(scored_df: DataFrame) -> DataFrame:
    valid_df = _filter_listed_scored_rows(scored_df).dropna(subset=[CUSTOMER_ID])
    keys = ["campaign_id", CUSTOMER_ID]
    order_by = ["snapshot_at", "row_id"]
    return get_max_row_per_key(
        valid_df.select(*keys, *order_by, "churn_probability", "churn_prediction"),
        keys,
        order_by,
    )
