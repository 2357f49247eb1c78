"""Streaming jobs that maintain the customer risk, input quality and model metrics tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, max_by, struct

from holdfast.functions.metrics import confusion_metrics
from holdfast.operators import evaluation, monitoring, scoring
from holdfast.operators.scoring import RESULT_COLUMNS, Scorer
from holdfast.plans import inputs
from holdfast.schema import CUSTOMER_ID, FEATURES
from holdfast.session import create_local_dataframe
from holdfast.sources.outputs import KeyedTable, VersionedFolder, resolve_output_folder
from holdfast.sources.tables import stream_table
from holdfast.streaming.sinks import Pace, run_stream, run_upserts

_RISK_SCHEMA = """
    customerid string, n_snapshots bigint, row_id bigint,
    churn_probability double, churn_prediction int, churn_label string"""


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    model: Scorer | None = None,
) -> DataFrame:
    """Maintain each customer's churn risk based on their latest snapshot.

    A late-arriving older snapshot only increments ``n_snapshots``. The streaming state and the stored
    table retain the latest snapshot's features, so on startup the job rescores the table with ``model``
    (the served model by default) and upserts the rows whose risk changed. If no model is available,
    no input is consumed and the snapshots remain unprocessed until there is one.
    """
    model = model or inputs.load_served_model(spark, data_dir)
    if model is None:
        return create_local_dataframe(spark, [], _RISK_SCHEMA)

    def score(customers_df: DataFrame) -> DataFrame:
        return scoring.score_rows(customers_df, model)

    table = KeyedTable(
        VersionedFolder(spark, resolve_output_folder(spark, output_dir, "latest_risk")),
        [CUSTOMER_ID],
    )
    if table.folder.next_number():
        risk = struct(*RESULT_COLUMNS)
        changed_df = (
            score(table.read().withColumn("before", risk))
            .filter(risk != col("before"))
            .drop("before")
        )
        if not changed_df.isEmpty():
            table.upsert(changed_df)

    snapshots_df = stream_table(
        spark, data_dir, "campaign_rows", pace.files_per_batch
    ).dropna(subset=[CUSTOMER_ID])
    latest_snapshot = max_by(
        struct("row_id", *FEATURES), struct("snapshot_at", "row_id")
    )
    latest_df = snapshots_df.groupBy(CUSTOMER_ID).agg(
        count("*").alias("n_snapshots"), latest_snapshot.alias("latest")
    )
    updates_df = score(latest_df.select(CUSTOMER_ID, "n_snapshots", "latest.*"))
    # A batch replayed after a restart contains the same totals, so the upsert is idempotent.
    run_stream(
        updates_df, table.folder, lambda batch_df, _: table.upsert(batch_df), pace
    )
    return table.read(updates_df.schema).select(
        CUSTOMER_ID, "n_snapshots", "row_id", *RESULT_COLUMNS
    )


def stream_input_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count invalid scoring input values per day and feature to detect upstream data issues early."""
    quality_df = monitoring.summarise_daily_input_quality(
        stream_table(spark, data_dir, "campaign_rows", pace.files_per_batch)
    )
    return run_upserts(
        quality_df,
        ["snapshot_day", "feature"],
        resolve_output_folder(spark, output_dir, "input_quality"),
        pace,
    )


def stream_running_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update each model run's confusion matrix counts and threshold metrics as labelled scores arrive."""
    scores_df = stream_table(spark, data_dir, "holdout_scores", pace.files_per_batch)
    n_skipped = count("*") - count_if(evaluation.is_usable())
    confusion_df = scores_df.groupBy("run_id").agg(
        n_skipped.alias("n_skipped"), *evaluation.confusion_aggregates()
    )
    metrics_df = confusion_df.withColumns(
        confusion_metrics(*evaluation.THRESHOLD_METRICS)
    )
    return run_upserts(
        metrics_df,
        ["run_id"],
        resolve_output_folder(spark, output_dir, "running_metrics"),
        pace,
    )
