"""Jobs that process the scoring service's request log. Requests logged more than once are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from holdfast import defaults
from holdfast.operators import answers, requests, saved_models
from holdfast.operators.answers import (
    RESPONSE_COLUMNS,
    ANSWERED,
    STATUS_ENDPOINTS,
    UNAVAILABLE,
)
from holdfast.operators.requests import BATCH, SINGLE
from holdfast.operators.scoring import Scorer
from holdfast.plans import inputs
from holdfast.schema import FEATURES
from holdfast.session import checkpoint, run_concurrently
from holdfast.sources.outputs import publish
from holdfast.sources.tables import read_table


def answer_single_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Scorer | None = None,
) -> DataFrame:
    """Validate and score every single-customer request, using the served model by default.

    Writes ``responses`` as JSON lines, ``rejects`` with their payload and field errors, and valid
    requests with no available model as ``unavailable``.
    """
    validated_df = checkpoint(_load_validated_requests(spark, data_dir, SINGLE))
    scored_df = answers.score_requests(
        validated_df, model or inputs.load_served_model(spark, data_dir)
    )
    responses = scored_df.select(
        "request_id", "http_status", "n_errors", *RESPONSE_COLUMNS
    )
    return _write_responses(responses, validated_df, output_dir)


def answer_batch_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Scorer | None = None,
) -> DataFrame:
    """Validate and score every batch request, rejecting the whole request if any record is invalid.

    Writes one JSON envelope per successful request as ``responses``, and the rest as ``rejects`` or ``unavailable``.
    """
    validated_df = checkpoint(_load_validated_requests(spark, data_dir, BATCH))
    scored_df = answers.score_requests(
        validated_df, model or inputs.load_served_model(spark, data_dir)
    )
    return _write_responses(
        answers.build_response_envelopes(scored_df), validated_df, output_dir
    )


def answer_status_requests(
    spark: SparkSession,
    data_dir: str,
    model: Scorer | None = None,
    model_name: str = defaults.SERVED_MODEL,
) -> DataFrame:
    """Build responses to health and model-info probes, using the saved model served at request time by default."""
    probes = requests.deduplicate_requests(
        read_table(spark, data_dir, "score_requests"), *STATUS_ENDPOINTS
    )
    if model:
        enriched_df = probes.withColumns(
            {
                "model_id": lit(model.model_id).cast("bigint"),
                "model_type": lit(model.kind),
            }
        )
    else:
        models = read_table(spark, data_dir, "saved_models")
        as_of_df = saved_models.with_model_as_of(
            probes, models, "received_at", model_name
        )
        enriched_df = as_of_df.withColumn(
            "model_type", when(isnotnull("model_id"), saved_models.SavedModel.kind)
        )
    return answers.build_status_responses(enriched_df, model_name)


def parse_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all valid requests as a typed customer table, without unknown fields."""
    return requests.records(_load_validated_requests(spark, data_dir)).select(
        "request_id", "item_no", "threshold", *FEATURES
    )


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors of rejected requests, one row per invalid field."""
    return requests.explode_field_errors(_load_validated_requests(spark, data_dir))


def caller_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of requests that fail validation and the most common error for each calling application."""
    requests_with_caller = read_table(spark, data_dir, "score_requests").dropna(
        subset=["caller_id"]
    )
    return requests.summarise_errors_by_caller(
        requests.validate(requests.deduplicate_requests(requests_with_caller))
    )


def replay_with_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct historical responses by scoring each valid request with the model served at request time."""
    models = read_table(spark, data_dir, "saved_models")
    as_of_df = saved_models.with_model_as_of(
        requests.records(_load_validated_requests(spark, data_dir)),
        models,
        "received_at",
    )
    responses = answers.with_response_columns(
        saved_models.score_by_model_id(as_of_df, models)
    )
    return responses.select(
        "request_id", "item_no", "http_status", "model_id", "probability", "churn"
    )


def _load_validated_requests(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> DataFrame:
    return requests.validate(
        requests.deduplicate_requests(
            read_table(spark, data_dir, "score_requests"), *endpoints
        )
    )


def _write_responses(
    responses: DataFrame, validated_df: DataFrame, output_dir: str | None
) -> DataFrame:
    spark = responses.sparkSession
    responses = checkpoint(responses)
    successful_df = responses.filter(col("http_status") == ANSWERED).drop("n_errors")
    unavailable_df = responses.filter(col("http_status") == UNAVAILABLE).select(
        "request_id", "http_status"
    )
    with publish(spark, output_dir, "responses") as path:
        run_concurrently(
            spark,
            lambda: successful_df.write.json(f"{path}/responses"),
            lambda: unavailable_df.write.json(f"{path}/unavailable"),
            lambda: requests.rejects(validated_df).write.parquet(f"{path}/rejects"),
        )
    return responses
