"""Jobs that rank, log and register the models from tracked training sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.functions.metrics import PASSED, QualityGate
from holdfast.operators import evaluation, runs
from holdfast.session import checkpoint
from holdfast.sources.outputs import resolve_output_folder
from holdfast.sources.tables import read_table
from holdfast.sources.tracking import TrackingStore


def session_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each training session's models by ROC-AUC and flag the best one."""
    return runs.leaderboard(*_evaluate_tracked_runs(spark, data_dir))


def metrics_against_previous_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the previous run of the same experiment and name to catch regressions before release."""
    return runs.against_previous(*_evaluate_tracked_runs(spark, data_dir))


def log_training_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log every run's parameters, metrics and tags to the tracking store and return the full log."""
    store = TrackingStore(spark, resolve_output_folder(spark, output_dir, "tracking"))
    store.log(runs.with_results(*_evaluate_tracked_runs(spark, data_dir)))
    return runs.log_entries(store.runs())


def register_best_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gate: QualityGate = QualityGate(),
) -> DataFrame:
    """Return each finished session's best run, registering those that pass the quality gate.

    A session that is already registered keeps its model version. It is returned with the run and
    metrics recorded at registration, even if new scores have arrived since.
    """
    store = TrackingStore(spark, resolve_output_folder(spark, output_dir, "tracking"))
    best_runs_df = checkpoint(
        runs.winners(*_evaluate_tracked_runs(spark, data_dir, gate))
    )
    passed_df = best_runs_df.filter(col("gate") == PASSED)
    run_columns = ["session_id", "run_id", "run_name", "roc_auc", "recall"]
    store.register(
        passed_df.selectExpr(*run_columns, "ended_at", "string(null) AS model_path")
    )

    registry_df = store.registry().select(
        *run_columns, lit(PASSED).alias("gate"), "registered_name", "model_version"
    )
    unregistered_df = best_runs_df.join(registry_df, "session_id", "left_anti").select(
        *run_columns, "gate"
    )
    is_latest = col("model_version").eqNullSafe(store.latest_version())
    return registry_df.unionByName(
        unregistered_df, allowMissingColumns=True
    ).withColumn("is_latest", is_latest)


def _evaluate_tracked_runs(
    spark: SparkSession, data_dir: str, gate: QualityGate = QualityGate()
) -> tuple[DataFrame, DataFrame]:
    report_df = evaluation.evaluate(
        read_table(spark, data_dir, "holdout_scores"), ["run_id"], gate
    )
    return read_table(spark, data_dir, "tracked_runs"), report_df
