"""Jobs that evaluate tracked runs on their holdout scores and saved models on current customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast import defaults
from holdfast.functions.features import tenure_group
from holdfast.functions.metrics import CELLS, QualityGate
from holdfast.operators import evaluation
from holdfast.operators.cleaning import prepare_customers
from holdfast.operators.joins import lookup
from holdfast.operators.saved_models import score_with_each_model
from holdfast.operators.scoring import Scorer
from holdfast.operators.validation import require_columns
from holdfast.plans import inputs
from holdfast.schema import CUSTOMER_ID
from holdfast.session import checkpoint, run_concurrently, stage_as_parquet
from holdfast.sources.outputs import publish
from holdfast.sources.tables import read_table

_RUN_KEY = ["run_id"]


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gate: QualityGate = QualityGate(),
    enforce: bool = False,
) -> DataFrame:
    """Report confusion counts, six metrics and the quality gate result per run; see :func:`evaluate_scores`."""
    return evaluate_scores(
        read_table(spark, data_dir, "holdout_scores"),
        "run_id",
        output_dir,
        gate,
        enforce,
    )


def evaluate_scores(
    scored_df: DataFrame,
    key: str,
    output_dir: str | None = None,
    gate: QualityGate = QualityGate(),
    enforce: bool = False,
) -> DataFrame:
    """Evaluate ``score`` against the ``churned`` label for each model ``key`` and write the full report.

    If ``enforce`` is set and a model fails the quality gate, raise an error after writing the report.
    """
    spark, keys = scored_df.sparkSession, [key]
    require_columns(scored_df, [key, "churned", "score"])
    ranked_df = stage_as_parquet(evaluation.build_score_ranking(scored_df, keys))
    report_df = checkpoint(evaluation.report(ranked_df, keys, gate))
    with publish(spark, output_dir, "evaluation") as folder:
        run_concurrently(
            spark,
            lambda: _write_metrics(report_df, key, f"{folder}/metrics"),
            lambda: evaluation.metric_listing(report_df, keys).write.parquet(
                f"{folder}/metric_listing"
            ),
            lambda: evaluation.unpivot_confusion_matrix(report_df, keys).write.parquet(
                f"{folder}/confusion"
            ),
            lambda: evaluation.class_report(report_df, keys).write.parquet(
                f"{folder}/class_report"
            ),
            lambda: evaluation.compute_roc_curve(ranked_df, keys).write.parquet(
                f"{folder}/roc_curve"
            ),
            lambda: evaluation.compute_pr_curve(ranked_df, keys).write.parquet(
                f"{folder}/pr_curve"
            ),
        )
    if enforce:
        evaluation.enforce_quality_gate(report_df, key, gate)
    return report_df


def evaluate_model(
    raw_df: DataFrame,
    model: Scorer,
    output_dir: str | None = None,
    gate: QualityGate = QualityGate(),
    enforce: bool = False,
    model_name: str = defaults.SERVED_MODEL,
) -> DataFrame:
    """Score the labelled customers in any raw table with one model and run :func:`evaluate_scores`."""
    scored_df = model.score(prepare_customers(raw_df).labelled).withColumn(
        "model_name", lit(model_name)
    )
    return evaluate_scores(
        stage_as_parquet(evaluation.outcomes(scored_df, "model_name")),
        "model_name",
        output_dir,
        gate,
        enforce,
    )


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gate: QualityGate = QualityGate(),
) -> DataFrame:
    """Evaluate each saved model on current labelled customers to check that it still passes the quality gate.

    Writes one JSON record of metrics per model.
    """
    saved_models_df = read_table(spark, data_dir, "saved_models")
    scored_df = score_with_each_model(
        inputs.load_labelled_customers(spark, data_dir), saved_models_df
    )
    metrics_df = evaluation.evaluate(
        stage_as_parquet(evaluation.outcomes(scored_df, "model_id")), ["model_id"], gate
    )
    report_df = checkpoint(
        saved_models_df.select("model_id", "model_name").join(metrics_df, "model_id")
    )
    with publish(spark, output_dir, "saved_model_metrics") as folder:
        _write_metrics(report_df, "model_id", folder, "model_name")
    return report_df


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1 for each run, plus accuracy and macro and weighted averages."""
    return evaluation.class_report(_confusion_counts_by_run(spark, data_dir), _RUN_KEY)


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix as four rows for a heat map, including zero-count cells."""
    return evaluation.unpivot_confusion_matrix(
        _confusion_counts_by_run(spark, data_dir), _RUN_KEY
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each run."""
    return evaluation.compute_roc_curve(_rank_scores_by_run(spark, data_dir), _RUN_KEY)


def thinned_roc_curve(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Downsample each run's ROC curve for plotting, skipping runs with only one class."""
    return evaluation.downsample_roc_curve(
        _rank_scores_by_run(spark, data_dir), _RUN_KEY, tolerance
    )


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each run, with churn prevalence as the baseline."""
    return evaluation.compute_pr_curve(_rank_scores_by_run(spark, data_dir), _RUN_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str, step_pct: int = 5) -> DataFrame:
    """Compute confusion counts and metrics per run and threshold, so campaigns can choose a threshold."""
    return evaluation.sweep_thresholds(
        read_table(spark, data_dir, "holdout_scores"), _RUN_KEY, step_pct
    )


def threshold_for_recall(
    spark: SparkSession, data_dir: str, recall: float = defaults.MIN_RECALL
) -> DataFrame:
    """Find the highest threshold per run that achieves ``recall`` (the quality gate's minimum by default)."""
    return evaluation.find_threshold_for_recall(
        _rank_scores_by_run(spark, data_dir), _RUN_KEY, recall
    )


def gain_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churner counts, lift and cumulative recall by score decile for each run."""
    return evaluation.compute_gain_deciles(
        _rank_scores_by_run(spark, data_dir), _RUN_KEY
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Approximate ROC-AUC and average precision per run without sorting, with a guaranteed error bound."""
    return evaluation.approximate_ranking_metrics(
        read_table(spark, data_dir, "holdout_scores"), "run_id", tolerance
    )


def metrics_by_tenure_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, recall and ROC-AUC per run and tenure group."""
    subscribers_df = read_table(spark, data_dir, "subscribers")
    segments_df = checkpoint(
        subscribers_df.select(
            CUSTOMER_ID, tenure_group(col("tenure")).alias("segment")
        ).distinct()
    )
    valid_df = read_table(spark, data_dir, "holdout_scores").filter(
        evaluation.is_usable()
    )
    segmented_df = stage_as_parquet(
        lookup(valid_df, segments_df, CUSTOMER_ID)
        .fillna({"segment": "unmatched"})
        .drop(CUSTOMER_ID)
    )
    keys = [*_RUN_KEY, "segment"]
    metrics_df = evaluation.metrics(
        evaluation.build_score_ranking(segmented_df, keys), keys
    )
    return metrics_df.select(*keys, "n_rows", *CELLS, "recall", "roc_auc")


def _rank_scores_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.build_score_ranking(
        read_table(spark, data_dir, "holdout_scores"), _RUN_KEY
    )


def _confusion_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = read_table(spark, data_dir, "holdout_scores").filter(
        evaluation.is_usable()
    )
    return valid_df.groupBy(*_RUN_KEY).agg(*evaluation.confusion_aggregates())


def _write_metrics(
    report_df: DataFrame, key: str, path: str, *extra_columns: str
) -> None:
    evaluation.to_metric_records(report_df, key, [*extra_columns, "gate"]).write.json(
        path, ignoreNullFields=False
    )
