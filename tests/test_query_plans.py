"""Tests for physical plan properties that determine performance on large tables."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.operators.deliveries import prune_lines
from holdfast.operators.evaluation import evaluate
from holdfast.plans import (
    evaluation,
    exploration,
    features,
    inputs,
    preprocessing,
    serving,
)
from holdfast.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (exploration.class_balance, [{"churn"}]),
        (preprocessing.approx_stratified_split, [{"customerid", "churn"}]),
        (evaluation.roc_curve_points, [{"run_id", "churned", "score"}]),
        (
            serving.answer_status_requests,
            [
                {"request_id", "received_at", "endpoint"},
                {"model_id", "model_name", "saved_at"},
            ],
        ),
    ],
)
def test_scans_prune_unused_columns(
    spark, small_dir, plan_of, monkeypatch, job, columns
):
    # Skip checkpointing the score counts so that their source scan appears in the final plan.
    monkeypatch.setattr("holdfast.operators.evaluation.checkpoint", lambda df: df)
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(job(spark, small_dir))
    )
    assert [set(re.findall(r"(\w+):", schema)) for schema in read_schemas] == columns


@pytest.mark.parametrize(
    ("table", "job", "n_scans"),
    [
        ("subscribers", exploration.explore_table, 3),
        ("holdout_scores", lambda df: evaluate(df, ["run_id"]), 1),
    ],
)
def test_jobs_avoid_redundant_input_scans(spark, small_dir, table, job, n_scans):
    df = read_table(spark, small_dir, table)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    job(df.mapInArrow(count_rows_read, df.schema)).collect()
    assert n_rows_read.value == n_scans * df.count()


@pytest.mark.parametrize(
    "job", [features.derive_features_unfilled, preprocessing.apply_saved_preprocessor]
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, plan_of, job):
    assert not re.search("Exchange|Python", plan_of(job(spark, small_dir)))


def test_endpoint_filter_is_pushed_down_and_json_is_parsed_once(
    spark, small_dir, plan_of
):
    plan = plan_of(serving.parse_request_records(spark, small_dir))
    assert "PushedFilters: [In(endpoint" in plan
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize(
    ("n_files", "pushed"), [(20, "In(file_id"), (6000, "LessThanOrEqual(file_id,5999)")]
)
def test_prune_lines_pushes_down_file_id_filter(
    spark, small_dir, plan_of, n_files, pushed
):
    _, lines_df = inputs.read_extracts(spark, small_dir)
    assert pushed in plan_of(
        prune_lines(spark.range(n_files).toDF("file_id"), lines_df)
    )


def test_only_large_single_file_input_is_repartitioned(
    spark, small_dir, tmp_path, plan_of
):
    pq.write_table(
        pa.table({"row_id": range(400_000)}), tmp_path / "campaign_rows.parquet"
    )
    assert "Exchange" in plan_of(inputs.campaign_rows(spark, str(tmp_path)))
    assert "Exchange" not in plan_of(inputs.campaign_rows(spark, small_dir))


def test_filter_on_score_does_not_recompute_score(spark, small_dir, plan_of):
    scored_df = inputs.load_served_model(spark, small_dir).score(
        inputs.campaign_rows(spark, small_dir)
    )
    plan = plan_of(scored_df.filter("raw_probability BETWEEN 0.2 AND 0.8"))
    assert plan.count("EXP(") == 1
    assert "from_json" not in plan
