"""Structured Streaming jobs that run the scoring service over its request log."""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast import defaults
from holdfast.operators import answers, requests
from holdfast.operators.scoring import Scorer
from holdfast.plans import inputs
from holdfast.sources.model_store import ModelInfo, ModelStore
from holdfast.sources.outputs import VersionedFolder, resolve_output_folder
from holdfast.sources.tables import stream_table
from holdfast.streaming.sinks import Pace, run_batches, run_upserts

RESPONSE_TYPES = {
    "request_id": "bigint",
    "item_no": "int",
    "http_status": "int",
    "model_id": "bigint",
    "churn": "int",
    "probability": "double",
    "label": "string",
    "threshold": "double",
}


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    model: Scorer | None = None,
) -> DataFrame:
    """Score each incoming request exactly once, using a model loaded at startup.

    Each micro-batch commits its ``answers`` together with its ``rejects``.
    """
    model = model or inputs.load_served_model(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "answers")
    return _serve(
        _stream_deduplicated_requests(spark, data_dir, pace),
        lambda batch_df: answers.score_requests(batch_df, model),
        output_path,
        pace,
    )


def stream_live_model_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    store: ModelStore | None = None,
    model_name: str = defaults.SERVED_MODEL,
) -> DataFrame:
    """Score requests like :func:`stream_score_requests`, reloading retrained models without a restart.

    Each micro-batch uses the latest model available when it starts, or responds with 503 if there is none.
    Models are loaded from ``store`` if given, which supports any model type, and otherwise from the saved
    models. A model and its preprocessor are always stored as one unit, so they are swapped together.
    """

    @lru_cache(maxsize=1)
    def load_stored_model(model_info: ModelInfo | None) -> Scorer | None:
        return model_info and store.load(model_name, model_info.version)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        model = (
            load_stored_model(store.info(model_name))
            if store
            else inputs.load_served_model(spark, data_dir, model_name)
        )
        return answers.score_requests(batch_df, model)

    output_path = resolve_output_folder(spark, output_dir, "live_answers")
    return _serve(
        _stream_deduplicated_requests(spark, data_dir, pace),
        score_batch,
        output_path,
        pace,
    )


def stream_service_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    model: Scorer | None = None,
) -> DataFrame:
    """Maintain hourly counts of requests, rejections, scored records and flagged customers per endpoint."""
    validated_df = requests.validate(
        _stream_deduplicated_requests(spark, data_dir, pace)
    )
    health_df = answers.summarise_hourly_health(
        answers.score_requests(
            validated_df, model or inputs.load_served_model(spark, data_dir)
        )
    )
    keys = ["request_day", "request_hour", "endpoint"]
    return run_upserts(
        health_df,
        keys,
        resolve_output_folder(spark, output_dir, "service_health"),
        pace,
    )


def _stream_deduplicated_requests(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    """Stream scoring requests deduplicated by ``request_id``, no matter how late a duplicate arrives.

    Streaming deduplication does no partial aggregation before its shuffle, so a heavily duplicated request
    would skew one task. Each Arrow batch is deduplicated first, which needs no state and no shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_ids = (
                batch["request_id"].dictionary_encode(null_encoding="encode").indices
            )
            yield batch.take(np.unique(encoded_ids, return_index=True)[1])

    requests_df = requests.filter_scoring_requests(
        stream_table(spark, data_dir, "score_requests", pace.files_per_batch)
    )
    return requests_df.mapInArrow(
        deduplicate_batches, requests_df.schema
    ).dropDuplicates(["request_id"])


def _serve(
    requests_df: DataFrame,
    score_batch: Callable[[DataFrame], DataFrame],
    output_path: str,
    pace: Pace,
) -> DataFrame:
    """Write each micro-batch's responses and rejected requests, and return their union."""
    output = VersionedFolder(requests_df.sparkSession, output_path)
    status = col("http_status")
    # When no model is available, a valid request produces one row regardless of its record count.
    is_response_row = (status == answers.ANSWERED) | (
        (status == answers.UNAVAILABLE) & (col("item_no") == 0)
    )

    def commit_batch(validated_df: DataFrame, batch_id: int) -> None:
        validated_df.persist()
        try:
            with output.append(batch_id) as path:
                score_batch(validated_df).filter(is_response_row).select(
                    *RESPONSE_TYPES
                ).write.parquet(f"{path}/answers")
                requests.rejects(validated_df).write.parquet(f"{path}/rejects")
        finally:
            validated_df.unpersist()

    run_batches(requests.validate(requests_df), output, commit_batch, pace)
    responses_df = output.read_all(
        "answers",
        ", ".join(f"{name} {data_type}" for name, data_type in RESPONSE_TYPES.items()),
    )
    rejected_df = output.read_all("rejects", "request_id bigint").withColumns(
        {"item_no": lit(0), "http_status": lit(answers.REJECTED)}
    )
    return responses_df.unionByName(rejected_df, allowMissingColumns=True)
