"""Build the scoring service's responses to validated requests and status probes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    hour,
    isnotnull,
    sort_array,
    struct,
    to_date,
    when,
)

from holdfast.functions.decisions import apply_threshold
from holdfast.operators.requests import items
from holdfast.operators.scoring import Scorer, with_probability
from holdfast.schema import PROBABILITY

ANSWERED, REJECTED, UNAVAILABLE = 200, 422, 503
RESPONSE_COLUMNS = ("churn", "probability", "label", "threshold")
STATUS_ENDPOINTS = ("/health", "/model-info")


def score_requests(validated_df: DataFrame, model: Scorer | None) -> DataFrame:
    """Score all requests with one model, returning a row per record. Without a model, valid requests get a 503."""
    return with_response_columns(with_probability(items(validated_df), model))


def with_response_columns(scored_items: DataFrame) -> DataFrame:
    """Add ``http_status`` and the :data:`RESPONSE_COLUMNS` to items after scoring, with or without a model.

    All model-derived columns are null unless the status is 200.
    """
    is_valid = col("n_errors") == 0
    masked_df = scored_items.withColumns(
        {name: when(is_valid, col(name)) for name in (PROBABILITY, "model_id")}
    )
    is_scored = isnotnull(PROBABILITY)
    return masked_df.withColumns(
        {
            "http_status": when(is_scored, ANSWERED)
            .when(is_valid, UNAVAILABLE)
            .otherwise(REJECTED),
            "threshold": when(is_scored, col("threshold")),
            **apply_threshold(col(PROBABILITY), col("threshold"))._asdict(),
        }
    )


def build_response_envelopes(responses: DataFrame) -> DataFrame:
    """Return one row per request, with predictions in input order. Each list is bounded by its payload size."""
    entries = collect_list(
        struct("item_no", struct(*RESPONSE_COLUMNS).alias("prediction"))
    )
    is_success = F.max("http_status") == ANSWERED
    return responses.groupBy("request_id").agg(
        F.max("http_status").alias("http_status"),
        F.max("n_errors").alias("n_errors"),
        when(is_success, count("*")).cast("int").alias("scored"),
        when(is_success, sort_array(entries)["prediction"]).alias("predictions"),
    )


def build_status_responses(probes: DataFrame, model_name: str) -> DataFrame:
    """Build status responses from each probe's served ``model_id`` and ``model_type``.

    The status is degraded without a model. A model and its preprocessor are stored together, so both or neither load.
    """
    is_ready = isnotnull("model_type")
    return probes.select(
        "request_id",
        "endpoint",
        when(is_ready, "ok").otherwise("degraded").alias("status"),
        *(
            is_ready.alias(name)
            for name in ("model_ready", "model_loaded", "preprocessor_loaded")
        ),
        "model_id",
        when(is_ready, model_name).alias("model_name"),
        "model_type",
    )


def summarise_hourly_health(responses: DataFrame) -> DataFrame:
    """Aggregate requests, rejections, and scored and flagged records by endpoint and hour received."""
    hour_keys = (
        to_date("received_at").alias("request_day"),
        hour("received_at").alias("request_hour"),
    )
    return responses.groupBy(*hour_keys, "endpoint").agg(
        count_if(col("item_no") == 0).alias("n_requests"),
        count_if(col("n_errors") > 0).alias("n_rejected"),
        count(PROBABILITY).alias("n_scored"),
        count_if(col("churn") == 1).alias("n_flagged"),
        avg(PROBABILITY).alias("mean_probability"),
    )
