"""Tests for reports on tables small enough to verify by hand. All data is synthetic."""

import json
import math
from datetime import date, datetime

import pytest
from pytest import approx

from holdfast.errors import MissingColumnsError
from holdfast.plans import (
    cleaning,
    evaluation,
    exploration,
    ingestion,
    monitoring,
    scoring,
    serving,
    tracking,
)
from holdfast.sources.datasets import from_records
from holdfast.sources.outputs import get_latest_committed_folder
from tests.made_up import CUSTOMER, make_request, make_saved_model, write_tables

# (label, score) pairs: five churners and five non-churners, with ties at 0.5 and 0.35, and two invalid rows.
SCORES = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.7),
    (1, 0.5),
    (0, 0.5),
    (1, 0.35),
    (0, 0.35),
    (0, 0.2),
    (1, 0.1),
    (0, 0.0),
    (None, 0.4),
    (1, 1.5),
]


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a helper that runs a job on the given tables and collects the selected columns as sorted tuples."""

    def run_job(
        job, columns: str, where: str = "true", **tables: list[dict]
    ) -> list[tuple]:
        df = (
            job(spark, write_tables(tmp_path, tables))
            .filter(where)
            .select(columns.split())
        )
        return [tuple(row) for row in df.orderBy(df.columns).collect()]

    return run_job


def scores(pairs=SCORES, run_id: int = 1) -> list[dict]:
    return [
        {"run_id": run_id, "churned": churned, "score": score}
        for churned, score in pairs
    ]


def make_tenure_model(
    model_id: int = 1, saved_at: datetime = datetime(2026, 1, 1), intercept: float = 0.0
) -> dict:
    """Build a model with log odds ``intercept + (tenure - 10) / 2`` that imputes missing tenure as 14."""
    model = make_saved_model(model_id, "best_model", saved_at)
    model["scalers"][1] = {
        "feature": "tenure",
        "fill_number": 14.0,
        "center": 10.0,
        "spread": 2.0,
    }
    return model | {
        "weights": [float(i == 1) for i in range(len(model["weights"]))],
        "intercept": intercept,
    }


def test_missing_values_are_imputed_per_campaign(result_of):
    records = [
        (1, 1.0, "b"),
        (1, 4.0, "B"),
        (1, math.nan, None),
        (1, math.inf, None),
        (None, 9.0, "x"),
        (None, None, "x"),
        (None, None, None),
    ]
    fields = ("row_id", "campaign_id", "monthlycharges", "gender")
    rows = [
        dict(zip(fields, (row_id, *record))) for row_id, record in enumerate(records)
    ]
    assert result_of(
        cleaning.fill_within_campaign,
        "row_id monthlycharges gender",
        campaign_rows=rows,
    ) == [
        (0, 1.0, "b"),
        (1, 4.0, "B"),
        (2, 2.5, "B"),
        (3, 2.5, "B"),
        (4, None, "x"),
        (5, None, "x"),
        (6, None, "x"),
    ]


def test_type_inference_widens_to_float_on_missing_and_to_text_on_whitespace(result_of):
    csv_lines = ['whole,gappy,blank,"none", Churn ', "+1,1, ,NA,0", " 2 ,,3,,1"]
    lines = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines)
    ]
    columns = "column_no column_name n_missing inferred_type column_role"
    assert result_of(
        ingestion.infer_column_types,
        columns,
        extract_files=[{"file_id": 1}],
        extract_lines=lines,
    ) == [
        (1, "whole", 0, "integer", "numeric"),
        (2, "gappy", 1, "float", "numeric"),
        (3, "blank", 0, "text", "categorical"),
        (4, "none", 2, "float", "numeric"),
        (5, " Churn ", 0, "integer", "target"),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(result_of):
    charges = {
        "Yes": [-2.5, -2, 4, 5, 6, 7, 8, 14, 14.5, math.nan],
        "No": [0, 0, 0, 100],
        "maybe": [1000],
    }
    rows = [
        {"churn": churn, "monthlycharges": float(value)}
        for churn, values in charges.items()
        for value in values
    ]
    columns = "churn n_values q25 q50 q75 whisker_low whisker_high n_low_outliers n_high_outliers"
    assert result_of(exploration.boxplots_by_churn, columns, subscribers=rows) == [
        (0, 4, 0, 0, 25, 0, 25, 0, 1),
        (1, 9, 4, 6, 8, -2, 14, 1, 1),
    ]


def test_histogram_bins_are_left_closed_and_constant_column_gets_unit_range(result_of):
    rows = [
        {"tenure": tenure, "monthlycharges": 7.0, "totalcharges": " "}
        for tenure in (0, 1, 2, 58, 60, None)
    ]
    columns = "feature bin_no bin_start n_values"
    assert result_of(
        exploration.numeric_histograms,
        columns,
        "n_values > 0 OR bin_no = 0",
        subscribers=rows,
    ) == [
        ("monthlycharges", 0, 6.5, 0),
        ("monthlycharges", 15, 7.0, 6),
        ("tenure", 0, 0.0, 2),
        ("tenure", 1, 2.0, 1),
        ("tenure", 29, 58.0, 2),
    ]


def test_correlation_uses_pairwise_complete_rows(result_of):
    records = [(1, 1.0, "9"), (2, 3.0, "junk"), (3, 2.0, "5")]
    rows = [
        dict(
            zip(
                ("seniorcitizen", "tenure", "monthlycharges", "totalcharges"),
                (0, *record),
            )
        )
        for record in records
    ]
    columns = "feature_a feature_b n_pairs correlation is_redundant"
    assert result_of(exploration.correlation_pairs, columns, subscribers=rows) == [
        ("monthlycharges", "seniorcitizen", 3, None, False),
        ("monthlycharges", "tenure", 3, approx(0.5), False),
        ("tenure", "seniorcitizen", 3, None, False),
        ("totalcharges", "monthlycharges", 2, approx(-1), True),
        ("totalcharges", "seniorcitizen", 2, None, False),
        ("totalcharges", "tenure", 2, approx(-1), True),
    ]


def test_classification_report_treats_score_of_one_half_as_no_churn(result_of):
    columns = "report_line precision recall f1 support"
    rows = scores(SCORES[:9])
    assert result_of(
        evaluation.classification_report, columns, holdout_scores=rows
    ) == [
        approx(("Churn (1)", 2 / 3, 2 / 5, 1 / 2, 5)),
        approx(("No Churn (0)", 1 / 2, 3 / 4, 3 / 5, 4)),
        approx(("accuracy", None, None, 5 / 9, 9)),
        approx(("macro avg", 7 / 12, 23 / 40, 11 / 20, 9)),
        approx(("weighted avg", 16 / 27, 5 / 9, 49 / 90, 9)),
    ]


def test_threshold_sweep_treats_score_at_threshold_as_positive(result_of):
    columns = "threshold_pct tn fp fn tp precision"
    predicate = "threshold_pct IN (0, 35, 40, 100)"
    assert result_of(
        evaluation.threshold_sweep, columns, predicate, holdout_scores=scores()
    ) == [
        (0, 0, 5, 0, 5, 0.5),
        (35, 2, 3, 1, 4, 4 / 7),
        (40, 3, 2, 2, 3, 0.6),
        (100, 5, 0, 5, 0, 0.0),
    ]


def test_recall_of_exactly_60_percent_meets_target(result_of):
    rows = scores() + scores([(0, 0.9)], run_id=2)
    columns = "run_id threshold n_flagged tp precision recall"
    assert result_of(evaluation.threshold_for_recall, columns, holdout_scores=rows) == [
        (1, 0.5, 5, 3, 0.6, 0.6)
    ]


def test_tied_scores_share_a_decile(result_of):
    columns = "decile n_rows min_score lift cumulative_recall"
    assert result_of(
        evaluation.gain_deciles,
        columns,
        "decile BETWEEN 2 AND 8",
        holdout_scores=scores(),
    ) == [
        (2, 1, 0.8, 2, 0.4),
        (3, 1, 0.7, 0, 0.4),
        (4, 2, 0.5, 1, 0.6),
        (6, 2, 0.35, 1, 0.8),
        (8, 1, 0.2, 0, 0.8),
    ]


def test_run_is_compared_with_previous_finished_run(result_of):
    def make_run(run_id: int, day: int, state: str, **params: str | None) -> dict:
        metadata = {"run_state": state, "started_at": datetime(2026, 1, day)}
        return {
            "run_id": run_id,
            "experiment": "e",
            "run_name": "forest",
            "params": list(params.items()),
        } | metadata

    runs = [
        make_run(3, 1, "FINISHED", a="1", b=None, c="x"),
        make_run(2, 2, "FAILED"),
        make_run(1, 3, "FINISHED", a="1.0", b=None),
    ]
    rows = scores() + scores(run_id=2) + scores([(1, 0.9), (0, 0.1)], run_id=3)
    columns = "run_id roc_auc previous_run_id previous_roc_auc regressed changed_params"
    assert result_of(
        tracking.metrics_against_previous_run,
        columns,
        tracked_runs=runs,
        holdout_scores=rows,
    ) == [
        (1, 17 / 25, 3, 1.0, True, ["a", "c"]),
        (3, 1.0, None, None, False, None),
    ]


def test_campaign_hit_rates_use_latest_snapshot_per_customer(result_of):
    may = datetime(2026, 5, 1)
    june = datetime(2026, 6, 1)
    snapshots = [
        ("a", june, 10),
        ("a", may, 0),
        ("a", None, 0),
        ("b", may, 20),
        ("c", may, 9),
        ("d", may, 20),
    ]
    fields = ("row_id", "campaign_id", "customerid", "snapshot_at", "tenure")
    outcomes = [("a", "Yes"), ("a", "Yes"), ("b", "No"), ("c", "1"), ("d", "maybe")]
    assert result_of(
        scoring.campaign_hit_rates,
        "n_customers n_unknown tn fp fn tp precision recall",
        campaign_rows=[
            CUSTOMER | dict(zip(fields, (i, 1, *snapshot)))
            for i, snapshot in enumerate(snapshots)
        ],
        subscribers=[
            {"customerid": customer_id, "churn": churn}
            for customer_id, churn in outcomes
        ],
        campaigns=[{"campaign_id": 1}],
        saved_models=[make_tenure_model()],
    ) == [(4, 1, 0, 1, 1, 1, 0.5, 0.5)]


def test_top_error_per_caller_uses_first_field_as_tiebreaker(result_of):
    invalid_record = CUSTOMER | {"tenure": -1, "gender": 3}
    requests = [
        *[
            make_request(
                1,
                "/predict-batch",
                {"customers": [invalid_record, CUSTOMER, invalid_record]},
                caller_id=7,
            )
        ]
        * 2,
        make_request(2, "/predict-batch", {"customers": [CUSTOMER] * 3}, caller_id=7),
        make_request(3, "/predict", CUSTOMER, caller_id=8),
        make_request(4, "/predict", invalid_record),
    ]
    columns = (
        "caller_id n_requests n_rejected n_records top_field top_error_type top_count"
    )
    assert result_of(serving.caller_error_report, columns, score_requests=requests) == [
        (7, 2, 1, 3, "gender", "wrong_type", 2),
        (8, 1, 0, 1, None, None, 0),
    ]


def test_replay_uses_model_as_of_request_time(result_of):
    feb_noon = datetime(2026, 2, 1, 12)
    mar_noon = datetime(2026, 3, 1, 12)
    models = [
        make_tenure_model(5, feb_noon),
        make_tenure_model(2, mar_noon, 9.0),
        make_tenure_model(3, mar_noon, -math.log(3)),
    ]
    times = [
        feb_noon.replace(day=1, month=1),
        feb_noon.replace(hour=11),
        mar_noon.replace(hour=11),
        mar_noon,
        mar_noon.replace(month=9),
    ]
    requests = [
        make_request(i, "/predict", CUSTOMER | {"tenure": 10}, timestamp)
        for i, timestamp in enumerate(times)
    ]
    columns = "request_id http_status model_id probability churn"
    assert result_of(
        serving.replay_with_model_history,
        columns,
        score_requests=requests,
        saved_models=models,
    ) == [
        (0, 503, None, None, None),
        (1, 503, None, None, None),
        (2, 200, 5, 0.5, 1),
        (3, 200, 3, 0.25, 0),
        (4, 200, 3, 0.25, 0),
    ]


def test_drift_statistics_include_imputed_values(result_of):
    rows = [
        CUSTOMER | {"tenure": tenure, "loaded_at": datetime(2026, 4, 30, 23, 59)}
        for tenure in (10, None)
    ]
    columns = "load_month n_rows n_filled mean_scaled std_scaled"
    tables = {"saved_models": [make_tenure_model()]}
    assert result_of(
        monitoring.serving_skew_numeric,
        columns,
        "feature = 'tenure'",
        campaign_rows=rows,
        **tables,
    ) == [(date(2026, 4, 1), 2, 1, 1.0, 1.0)]


def test_oversized_values_under_unknown_keys_are_ignored_unless_malformed(result_of):
    digits, letters = "9" * 1100, "x" * 60_000
    valid = [
        f'"n": [-{digits}.{digits}]',
        f'"{letters}": 1',
        f'"note": "{letters * 350}\\""',
    ]
    malformed = [
        f'"n": 0{digits}',
        f'"n": {digits}, "note": "{letters}\\q"',
        f'"n": {digits}, "note": "{letters}',
    ]
    body = json.dumps(CUSTOMER | {"gender": letters})[1:]
    requests = [
        make_request(i, "/predict", f"{{{extra}, {body}")
        for i, extra in enumerate(valid + malformed)
    ]
    records = result_of(
        serving.parse_request_records,
        "request_id gender tenure",
        score_requests=requests,
    )
    assert records == [(i, letters, 7) for i in range(3)]


def test_deep_nesting_under_unknown_keys_is_ignored_unless_malformed(result_of):
    def nest_json(
        inner: str, depth: int, opening: str = "[", closing: str = "]"
    ) -> str:
        return opening * depth + inner + closing * depth

    valid = [
        *(nest_json("", depth) for depth in (998, 999, 1000, 1001, 20_000)),
        nest_json('"é]\\"}"', 1100, '{"[": [1, ', "]}"),
        nest_json(f"{nest_json('1', 700)}, {{}}, {nest_json('2', 700)}", 498),
    ]
    malformed = [
        *(
            nest_json(inner, depth)
            for inner in ("1 2", "1,", "[}", '"')
            for depth in (998, 999, 1700)
        ),
        nest_json(nest_json("", 700) * 2, 498),
        nest_json("", 1200)[:-1],
        nest_json("", 1200) + "]",
    ]
    body = json.dumps(CUSTOMER)[1:]
    requests = [
        make_request(i, "/predict", f'{{"n": {extra}, {body}')
        for i, extra in enumerate(valid + malformed)
    ]
    records = result_of(
        serving.parse_request_records, "request_id tenure", score_requests=requests
    )
    assert records == [(i, 7) for i in range(len(valid))]


def test_requests_without_a_model_are_written_to_unavailable_output(spark, tmp_path):
    requests = [make_request(1, "/predict-batch", {"customers": [CUSTOMER]})]
    data_dir = write_tables(tmp_path, {"score_requests": requests, "saved_models": []})
    serving.answer_batch_requests(spark, data_dir, f"{tmp_path}/out")
    reader = spark.read.schema("request_id long")
    folder = get_latest_committed_folder(spark, f"{tmp_path}/out")
    assert [
        reader.json(f"{folder}/{subfolder}").count()
        for subfolder in ("responses", "unavailable")
    ] == [0, 1]


def test_batch_scoring_validates_schema_and_preserves_columns_with_conflicting_names(
    spark, tmp_path
):
    conflicting_columns = {
        "threshold": "mine",
        "model_name": "mine",
        "outcome": "mine",
        "_scorecard": "mine",
    }
    df = from_records(spark, CUSTOMER | {"tenure": 10} | conflicting_columns)
    data_dir = write_tables(
        tmp_path, {"campaigns": [], "saved_models": [make_tenure_model()]}
    )
    df.drop("tenure", "contract").write.parquet(f"{data_dir}/campaign_rows.parquet")
    with pytest.raises(MissingColumnsError, match="tenure, contract"):
        scoring.score_batch(spark, data_dir)

    expected = ("scored", 1, 0.5, 0.5, 1, "Churn")
    assert scoring.score_batch(
        spark, data_dir, f"{tmp_path}/out", rows=df
    ).collect() == [expected]
    assert spark.read.parquet(
        get_latest_committed_folder(spark, f"{tmp_path}/out")
    ).collect() == [(*df.first(), *expected)]
