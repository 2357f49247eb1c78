"""Test that each approximate job stays within its error bound of the exact result."""

import math
from collections import defaultdict

import numpy as np
import pytest

from holdfast.operators.evaluation import approximate_ranking_metrics
from holdfast.operators.profiling import approximate_cardinality
from holdfast.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    inputs_sql,
    scoring,
    scoring_sql,
)
from holdfast.plans.preprocessing import approx_stratified_split
from holdfast.schema import NUMERIC_FEATURES
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, *keys: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[key] for key in keys): row for row in table.to_pylist()}
    assert len(rows_by_key) == table.num_rows
    return rows_by_key


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    subscribers = run_sql(inputs_sql.TYPED_SUBSCRIBERS, data_dir)
    values = {
        name: subscribers[name].drop_null().to_numpy() for name in NUMERIC_FEATURES
    }
    estimates = exploration.approx_numeric_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * sum(
        len(feature_values) > 0 for feature_values in values.values()
    )
    for feature, percentile, n_values, estimate in estimates:
        assert n_values == len(values[feature])
        assert (values[feature] < estimate).sum() <= (
            percentile / 100 + 0.001
        ) * n_values + 1
        assert (values[feature] <= estimate).sum() >= (
            percentile / 100 - 0.001
        ) * n_values - 1


def test_cardinalities_are_within_five_percent(spark, data_dir):
    exact = index_by_key(
        run_sql(exploration_sql.CATEGORICAL_SUMMARY, data_dir), "column_name"
    )
    counts = index_by_key(
        run_sql(exploration_sql.COLUMN_PROFILE, data_dir), "column_name"
    )
    estimates = index_by_key(
        exploration.approx_column_cardinality(spark, data_dir).toArrow(), "column_name"
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row["approx_distinct"] == pytest.approx(
            exact[key]["n_distinct"], rel=0.05
        )
        assert row["n_present"] == counts[key]["n_present"]
        assert row["high_cardinality"] == (row["approx_distinct"] > 20)


def test_high_cardinality_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    ids_df = spark.range(0, 200_000, 1, 1).selectExpr("string(id) AS id")
    baseline, duplicated = (
        approximate_cardinality(df).first()
        for df in (ids_df, ids_df.union(ids_df).repartition(7))
    )
    assert (
        baseline.approx_distinct
        == duplicated.approx_distinct
        == pytest.approx(200_000, rel=0.03)
    )


def test_ranking_metrics_are_within_error_bound(spark, data_dir):
    exact = index_by_key(
        run_sql(
            f"FROM ({evaluation_sql.RUN_REPORT}) WHERE roc_auc IS NOT NULL", data_dir
        ),
        "run_id",
    )
    estimates = index_by_key(
        evaluation.approx_ranking_metrics(spark, data_dir).toArrow(), "run_id"
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        class_counts = (
            exact[key]["tp"] + exact[key]["fn"],
            exact[key]["tn"] + exact[key]["fp"],
        )
        assert (row["n_churned"], row["n_stayed"]) == class_counts
        for metric in ("roc_auc", "avg_precision"):
            assert row[metric] == pytest.approx(
                exact[key][metric], abs=0.005 + 1 / min(class_counts)
            )


def test_ranking_metrics_distinguish_scores_within_one_bin(spark):
    scored_df = spark.range(4000).selectExpr(
        "1 AS run_id", "int(id >= 3000) AS churned", "0.3 + id * 1e-12 AS score"
    )
    assert approximate_ranking_metrics(scored_df, "run_id").collect() == [
        (1, 1000, 3000, 1.0, 1.0)
    ]


def test_downsampled_roc_curve_is_subset_of_full_curve_within_tolerance(
    spark, data_dir
):
    full = defaultdict(set)
    downsampled = defaultdict(list)
    for point in run_sql(
        f"FROM ({evaluation_sql.ROC_POINTS}) WHERE fpr + tpr IS NOT NULL", data_dir
    ).to_pylist():
        full[point["run_id"]].add((point["threshold"], point["fpr"], point["tpr"]))
    for run_id, *point in evaluation.thinned_roc_curve(spark, data_dir).collect():
        downsampled[run_id].append(tuple(point))
    assert downsampled.keys() == full.keys()
    for run_id, points in downsampled.items():
        assert len(set(points)) == len(points) <= 250
        assert min(full[run_id]) in points and set(points) <= full[run_id]
        sampled_rates = np.array([(1, 0, 0), *points])[:, 1:]
        full_rates = np.array(list(full[run_id]))[:, None, 1:]
        assert np.abs(full_rates - sampled_rates).max(axis=2).min(axis=1).max() <= 0.02


def test_approx_split_holds_out_about_twenty_percent_of_each_class(spark, data_dir):
    split = approx_stratified_split(spark, data_dir).toArrow()
    labelled = run_sql(inputs_sql.LABELLED_CUSTOMERS, data_dir)
    assert (
        index_by_key(split, "customerid", "churn").keys()
        == index_by_key(labelled, "customerid", "churn").keys()
    )
    for label in (0, 1):
        subsets = [row["subset"] for row in split.to_pylist() if row["churn"] == label]
        assert abs(subsets.count("test") - len(subsets) / 5) <= 2 * math.sqrt(
            len(subsets)
        )


def test_campaign_reach_is_within_five_percent_or_two_customers(spark, data_dir):
    exact = index_by_key(
        run_sql(scoring_sql.EXACT_REACH, data_dir), "campaign_id", "load_month"
    )
    estimates = index_by_key(
        scoring.approx_campaign_reach(spark, data_dir).toArrow(),
        "campaign_id",
        "load_month",
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row["n_scored"] == exact[key]["n_scored"]
        for name in ("customers", "flagged"):
            assert row[f"approx_{name}"] == pytest.approx(
                exact[key][f"n_{name}"], rel=0.05, abs=2
            )
