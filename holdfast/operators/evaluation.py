"""Evaluate scores against labels for many models at once.

Input rows have a binary ``churned`` label, a ``score`` in [0, 1], and key columns identifying the
model. Ranking metrics are exact: tied scores are pre-aggregated before the shuffle, and cumulative
sums are distributed across tasks regardless of the size of any one model's test set.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    negative,
    rint,
    sequence,
    stack,
    struct,
    try_divide,
    when,
)

from holdfast import defaults
from holdfast.errors import QualityGateError
from holdfast.functions.metrics import (
    CELLS,
    PASSED,
    QualityGate,
    confusion_counts,
    confusion_metrics,
)
from holdfast.functions.numbers import safe_divide, round_half_even
from holdfast.operators.joins import lookup
from holdfast.operators.ordering import with_running_totals
from holdfast.schema import LABEL, PROBABILITY
from holdfast.session import checkpoint

THRESHOLD_METRICS = ("accuracy", "precision", "recall", "f1")
METRICS = (*THRESHOLD_METRICS, "roc_auc", "avg_precision")
METRIC_DECIMALS = 4
CLASS_NAMES = ("No Churn (0)", "Churn (1)")


def outcomes(scored_customers_df: DataFrame, key: str) -> DataFrame:
    """Project scored, labelled customers to this module's input schema."""
    return scored_customers_df.select(
        key, col(LABEL).alias("churned"), col(PROBABILITY).alias("score")
    )


def is_usable() -> Column:
    """Check that a row has a binary label and a score in [0, 1]."""
    return col("churned").isin(0, 1) & col("score").between(0, 1)


def predicts_churn(score: Column) -> Column:
    """Predict the more likely class. Unlike in serving, a score of exactly 0.5 predicts no churn."""
    return score > defaults.THRESHOLD


def confusion_aggregates() -> list[Column]:
    """Build confusion matrix aggregates over row-level predictions, ignoring invalid rows."""
    churned = when(is_usable(), col("churned"))
    return confusion_counts(churned, 1 - churned, predicts_churn(col("score")))


def build_score_ranking(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key and distinct score, the basis for all curves and ranking metrics.

    ``n_churned`` and ``n_stayed`` count the rows at the score, ``churned_so_far`` and
    ``stayed_so_far`` those at or above it, and ``churned_total`` and ``stayed_total`` all rows
    for the key. ``scored_df`` is scanned once.
    """
    counts_df = checkpoint(
        scored_df.filter(is_usable()).groupBy(*keys, "score").agg(*_class_counts())
    )
    sum_exprs = {
        "churned": col("n_churned"),
        "stayed": col("n_stayed"),
        "points": lit(1),
    }
    ranked_df = with_running_totals(counts_df, keys, [negative("score")], sum_exprs)
    return ranked_df.withColumnRenamed("points_so_far", "point_no").drop("points_total")


def metrics(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, the confusion matrix and the six unrounded metrics for each key."""
    confusion_aggs = confusion_counts(
        col("n_churned"), col("n_stayed"), predicts_churn(col("score"))
    )
    totals_df = ranked_df.groupBy(*keys).agg(
        F.sum(_n_at_score()).alias("n_rows"),
        *confusion_aggs,
        _roc_auc().alias("roc_auc"),
        _avg_precision().alias("avg_precision"),
    )
    return totals_df.withColumns(confusion_metrics(*THRESHOLD_METRICS)).select(
        *keys, "n_rows", *CELLS, *METRICS
    )


def report(
    ranked_df: DataFrame, keys: Sequence[str], gate: QualityGate = QualityGate()
) -> DataFrame:
    """Round :func:`metrics` for publishing and add the quality gate result for the rounded values."""
    rounded_metrics = {
        name: round_half_even(col(name), METRIC_DECIMALS) for name in METRICS
    }
    gate_result = gate.verdict(col("roc_auc"), col("recall"))
    return (
        metrics(ranked_df, keys)
        .withColumns(rounded_metrics)
        .withColumn("gate", gate_result)
    )


def evaluate(
    scored_df: DataFrame, keys: Sequence[str], gate: QualityGate = QualityGate()
) -> DataFrame:
    """Rank scored rows and return their :func:`report`."""
    return report(build_score_ranking(scored_df, keys), keys, gate)


def enforce_quality_gate(
    report_df: DataFrame, key: str, gate: QualityGate = QualityGate()
) -> None:
    """Raise an error naming the missed threshold if any model failed in a report built with ``gate``."""
    failure = report_df.filter(col("gate") != PASSED).orderBy(key).first()
    if failure is not None:
        reason = gate.explain(failure.gate, failure.roc_auc, failure.recall)
        raise QualityGateError(
            f"Quality gate failed for {key} {failure[key]}: {reason}."
        )


def to_metric_records(
    report_df: DataFrame, model_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Reshape a report into ``model`` and a ``metrics`` struct for JSON output."""
    names = [name for name in METRICS if name in report_df.columns]
    return report_df.select(
        col(model_col).cast("string").alias("model"),
        struct(*names).alias("metrics"),
        *keep,
    )


def metric_listing(report_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a report into ``metric`` and ``value`` rows."""
    return report_df.unpivot(list(keys), list(METRICS), "metric", "value")


def unpivot_confusion_matrix(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the confusion matrix into ``actual``, ``predicted`` and ``n_rows``, keeping zero counts."""
    return df.selectExpr(
        *keys,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n_rows)",
    )


def class_report(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and macro and weighted averages."""
    tn, fp, fn, tp = map(col, CELLS)
    n_stayed, n_churned = tn + fp, fn + tp
    n_rows = n_stayed + n_churned
    stayed = (
        safe_divide(tn, tn + fn),
        safe_divide(tn, n_stayed),
        safe_divide(2 * tn, n_stayed + tn + fn),
    )
    churned = tuple(confusion_metrics("precision", "recall", "f1").values())
    null_metric = lit(None).cast("double")
    rows = {
        CLASS_NAMES[0]: (*stayed, n_stayed),
        CLASS_NAMES[1]: (*churned, n_churned),
        "accuracy": (null_metric, null_metric, safe_divide(tn + tp, n_rows), n_rows),
        "macro avg": (*((a + b) / 2 for a, b in zip(stayed, churned)), n_rows),
        "weighted avg": (
            *(
                safe_divide(a * n_stayed + b * n_churned, n_rows)
                for a, b in zip(stayed, churned)
            ),
            n_rows,
        ),
    }
    stack_args = [value for name, row in rows.items() for value in (lit(name), *row)]
    stack_expr = stack(lit(len(rows)), *stack_args).alias(
        "report_line", "precision", "recall", "f1", "support"
    )
    return confusion_df.select(*keys, stack_expr)


def compute_roc_curve(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC curve with one point per distinct score."""
    return ranked_df.select(
        *keys,
        "point_no",
        col("score").alias("threshold"),
        col("churned_so_far").alias("tp"),
        col("stayed_so_far").alias("fp"),
        try_divide("stayed_so_far", "stayed_total").alias("fpr"),
        try_divide("churned_so_far", "churned_total").alias("tpr"),
    )


def downsample_roc_curve(
    ranked_df: DataFrame, keys: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Downsample the ROC curve to at most ``2 / tolerance + 1`` exact points.

    Points are binned by ``fpr + tpr``, which rises from 0 to 2 along the curve. The last point in
    each bin is kept, so every dropped point is within ``tolerance`` of a retained one.
    """
    bin_id = floor((col("fpr") + col("tpr")) / tolerance)
    bins = (
        compute_roc_curve(ranked_df, keys)
        .dropna(subset=["fpr", "tpr"])
        .groupBy(*keys, bin_id.alias("step"))
    )
    points_df = bins.agg(
        F.min("threshold").alias("threshold"),
        F.max("fpr").alias("fpr"),
        F.max("tpr").alias("tpr"),
    )
    return points_df.drop("step")


def compute_pr_curve(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the precision-recall curve, with churn prevalence as the random-classifier baseline."""
    return ranked_df.select(
        *keys,
        "point_no",
        col("score").alias("threshold"),
        _precision_at_score().alias("precision"),
        safe_divide("churned_so_far", "churned_total").alias("recall"),
        (col("churned_total") / _n_total()).alias("prevalence"),
    )


def find_threshold_for_recall(
    df: DataFrame, keys: Sequence[str], recall: float = defaults.MIN_RECALL
) -> DataFrame:
    """Find the highest threshold in a score ranking that achieves the target recall."""
    target = Fraction(str(recall))
    tp = col("churned_so_far")
    n_churned = col("churned_total")
    candidates_df = df.filter(
        (n_churned > 0) & (tp * target.denominator >= n_churned * target.numerator)
    )
    return candidates_df.groupBy(*keys).agg(
        F.max("score").alias("threshold"),
        F.min(_n_flagged()).alias("n_flagged"),
        F.min(tp).alias("tp"),
        (F.min(tp) / F.min(_n_flagged())).alias("precision"),
        (F.min(tp) / F.min(n_churned)).alias("recall"),
    )


def compute_gain_deciles(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute lift and cumulative recall per score decile, keeping tied rows in the same decile."""
    n_higher = _n_flagged() - _n_at_score()
    decile = 1 + call_function("div", 10 * n_higher, _n_total())
    n_rows = F.sum(_n_at_score())
    n_churned = F.sum("n_churned")
    return ranked_df.groupBy(*keys, decile.cast("int").alias("decile")).agg(
        n_rows.alias("n_rows"),
        n_churned.alias("n_churned"),
        F.min("score").alias("min_score"),
        try_divide(n_churned / n_rows, F.max(col("churned_total") / _n_total())).alias(
            "lift"
        ),
        try_divide(F.max("churned_so_far"), F.max("churned_total")).alias(
            "cumulative_recall"
        ),
    )


def sweep_thresholds(
    scored_df: DataFrame, keys: Sequence[str], step_pct: int = 5
) -> DataFrame:
    """Compute the confusion matrix and metrics at thresholds from 0 to 100%, using ``>=`` as in serving."""
    score = col("score")
    # Floating-point multiplication alone could bin a score of exactly 0.35 below its threshold, so compare too.
    nearest_pct = rint(score * 100 / step_pct).cast("int") * step_pct
    floor_pct = when(score >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - step_pct
    )
    counts_df = (
        scored_df.filter(is_usable())
        .groupBy(*keys, floor_pct.alias("reached_pct"))
        .agg(*_class_counts())
    )
    is_flagged = col("reached_pct") >= col("threshold_pct")
    return (
        counts_df.withColumn(
            "threshold_pct", explode(sequence(lit(0), lit(100), lit(step_pct)))
        )
        .groupBy(*keys, "threshold_pct")
        .agg(*confusion_counts(col("n_churned"), col("n_stayed"), is_flagged))
        .withColumns(confusion_metrics("flagged_share", "precision", "recall", "f1"))
    )


def approximate_ranking_metrics(
    scored_df: DataFrame, key: str, tolerance: float = 0.005, n_bins: int = 4096
) -> DataFrame:
    """Approximate ROC-AUC and average precision to within ``tolerance`` + 1 / minority class size.

    Scores are counted in a fixed number of bins and treated as tied within each bin. Only the
    order within a bin is lost, which bounds the error. Models whose scores are concentrated in
    too few bins to meet this limit fall back to exact ranking.
    """
    valid_df = scored_df.filter(is_usable())
    approx_df = checkpoint(_compute_binned_metrics(valid_df, key, n_bins))
    is_accurate = col("error_bound") <= tolerance + 1 / least("n_churned", "n_stayed")
    accurate_df = approx_df.filter(is_accurate).drop("error_bound")
    fallback_df = approx_df.filter(~is_accurate).select(key)
    if fallback_df.isEmpty():
        return accurate_df
    exact_input_df = checkpoint(
        lookup(valid_df.select(key, "churned", "score"), fallback_df, key, "inner")
    )
    return accurate_df.unionByName(
        build_score_ranking(exact_input_df, [key])
        .groupBy(key)
        .agg(*_ranking_aggregates())
    )


def _compute_binned_metrics(valid_df: DataFrame, key: str, n_bins: int) -> DataFrame:
    bins_df = valid_df.groupBy(key, floor(col("score") * n_bins).alias("bin")).agg(
        *_class_counts(), (F.min("score") < F.max("score")).alias("is_mixed")
    )
    # Window partitions stay small: each model has at most n_bins + 1 rows.
    model_window = Window.partitionBy(key).orderBy(desc("bin"))
    frame_ends = {"so_far": Window.currentRow, "total": Window.unboundedFollowing}
    ranked_df = bins_df.withColumns(
        {
            f"{label}_{suffix}": F.sum(f"n_{label}").over(
                model_window.rowsBetween(Window.unboundedPreceding, end)
            )
            for label in ("churned", "stayed")
            for suffix, end in frame_ends.items()
        }
    ).filter((col("churned_total") > 0) & (col("stayed_total") > 0))

    n_churned = col("n_churned")
    n_stayed = col("n_stayed")
    tp = col("churned_so_far")
    # Within a bin, precision at a positive is highest if it ranks after all other positives and no
    # negatives, and lowest if it ranks after all negatives and no positives.
    max_precision = tp / (_n_flagged() - n_stayed)
    min_precision = (tp - n_churned + 1) / (_n_flagged() - n_churned + 1)
    errors = (
        n_stayed / col("stayed_total") / 2,
        max_precision - _precision_at_score(),
        _precision_at_score() - min_precision,
    )
    is_uncertain = col("is_mixed") & (n_churned > 0)
    bin_weight = n_churned / col("churned_total")
    error_bound = greatest(
        *(
            F.sum(when(is_uncertain, bin_weight * error).otherwise(0.0))
            for error in errors
        )
    )
    return ranked_df.groupBy(key).agg(
        *_ranking_aggregates(), error_bound.alias("error_bound")
    )


def _ranking_aggregates() -> list[Column]:
    return [
        F.sum("n_churned").alias("n_churned"),
        F.sum("n_stayed").alias("n_stayed"),
        _roc_auc().alias("roc_auc"),
        _avg_precision().alias("avg_precision"),
    ]


def _class_counts() -> list[Column]:
    return [
        F.sum("churned").alias("n_churned"),
        (count("*") - F.sum("churned")).alias("n_stayed"),
    ]


def _roc_auc() -> Column:
    """Compute the fraction of correctly ranked positive/negative pairs, counting ties as half."""
    positives_above = col("churned_so_far") - col("n_churned") / 2
    n_pairs = F.sum("n_churned").cast("double") * F.sum("n_stayed")
    return try_divide(F.sum(col("n_stayed") * positives_above), n_pairs)


def _avg_precision() -> Column:
    """Average the precision at each positive's score, without interpolation."""
    return safe_divide(
        F.sum(col("n_churned") * _precision_at_score()), F.sum("n_churned")
    )


def _precision_at_score() -> Column:
    return col("churned_so_far") / _n_flagged()


def _n_at_score() -> Column:
    return col("n_churned") + col("n_stayed")


def _n_flagged() -> Column:
    return col("churned_so_far") + col("stayed_so_far")


def _n_total() -> Column:
    return col("churned_total") + col("stayed_total")
