"""Tests for request validation on hand-written cases and for the output of the serving and scoring jobs."""

import json
import math
from datetime import datetime

import pytest

from holdfast.errors import InvalidInputError, MissingColumnsError
from holdfast.operators import requests
from holdfast.operators.scoring import RESULT_COLUMNS, summary
from holdfast.plans import inputs, scoring, serving
from holdfast.session import create_local_dataframe
from holdfast.sources.datasets import from_records
from holdfast.sources.outputs import get_latest_committed_folder
from holdfast.sources.tables import read_table
from tests.made_up import CUSTOMER, make_saved_model, write_tables


def body(**overrides) -> str:
    return json.dumps(
        {
            name: value
            for name, value in (CUSTOMER | overrides).items()
            if value is not ...
        }
    )


# Synthetic requests, most of them deliberately invalid: (endpoint, threshold parameter, payload, expected errors).
CASES = {
    "numbers as text and truth values": (
        "/predict",
        "0.35",
        body(tenure=" 9.0 ", seniorcitizen=True, x=[1]),
        {},
    ),
    "last repeated key counts": ("/predict", None, '{"tenure": -1, ' + body()[1:], {}),
    "no body": ("/predict", None, "", {"body": "missing"}),
    "text after the body": ("/predict", None, body() + " x", {"body": "json_invalid"}),
    "not a number": (
        "/predict",
        None,
        body(monthlycharges=math.nan),
        {"body": "json_invalid"},
    ),
    "list for an object": (
        "/predict",
        "2",
        "[]",
        {"body": "wrong_type", "query → threshold": "less_than_equal"},
    ),
    "absent and null": (
        "/predict",
        None,
        body(gender=..., partner=None, tenure=..., totalcharges=None),
        {
            "body → gender": "missing",
            "body → partner": "wrong_type",
            "body → tenure": "missing",
            "body → totalcharges": "wrong_type",
        },
    ),
    "type before range": (
        "/predict",
        None,
        body(contract=12, seniorcitizen=2, tenure=-1.5, monthlycharges=-1),
        {
            "body → contract": "wrong_type",
            "body → seniorcitizen": "less_than_equal",
            "body → tenure": "wrong_type",
            "body → monthlycharges": "greater_than_equal",
        },
    ),
    "empty batch": (
        "/predict-batch",
        "ignored",
        '{"customers": [], "threshold": null}',
        {"body → customers": "too_short", "body → threshold": "wrong_type"},
    ),
    "bad records in a batch": (
        "/predict-batch",
        None,
        f'{{"customers": [{body()}, 7, {body(tenure=...)}]}}',
        {
            "body → customers → 1": "wrong_type",
            "body → customers → 2 → tenure": "missing",
        },
    ),
}


@pytest.fixture(scope="module")
def field_errors(spark):
    rows = [(name, *case[:3]) for name, case in CASES.items()]
    requests_df = create_local_dataframe(
        spark,
        rows,
        "request_id string, endpoint string, threshold_param string, payload string",
    )
    return requests.explode_field_errors(requests.validate(requests_df)).collect()


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return inputs.load_served_model(spark, small_dir)


@pytest.mark.parametrize("case", CASES)
def test_validation_reports_each_invalid_field(field_errors, case):
    case_errors = [error for error in field_errors if error.request_id == case]
    assert {error.field: error.error_type for error in case_errors} == CASES[case][3]
    assert all(error.message for error in case_errors)


def test_large_batch_returns_all_predictions_in_order(spark, tmp_path):
    now = datetime(2026, 2, 1)
    customers = [CUSTOMER | {"tenure": number % 50} for number in range(10_000)]
    request = {
        "request_id": 1,
        "received_at": now,
        "logged_at": now,
        "endpoint": "/predict-batch",
    }
    tables = {
        "score_requests": [
            request
            | {"payload": json.dumps({"customers": customers, "threshold": 0.4})}
        ],
        "saved_models": [make_saved_model(1, "best_model", now)],
    }
    data_dir = write_tables(tmp_path, tables)
    response = serving.answer_batch_requests(spark, data_dir).first()
    expected = scoring.predict(
        spark, customers[:50], inputs.load_served_model(spark, data_dir), threshold=0.4
    )
    assert response.scored == 10_000
    assert [
        prediction.asDict() for prediction in response.predictions
    ] == expected * 200


@pytest.mark.parametrize(
    "job", [serving.answer_single_requests, serving.answer_batch_requests]
)
def test_each_request_is_written_to_responses_or_rejects(
    spark, awkward_dir, tmp_path, job
):
    statuses = dict(
        job(spark, awkward_dir, str(tmp_path))
        .select("request_id", "http_status")
        .collect()
    )
    folder = get_latest_committed_folder(spark, str(tmp_path))
    responses_df = spark.read.json(f"{folder}/responses")
    rejects = spark.read.parquet(f"{folder}/rejects").collect()
    stored_statuses = [(row.request_id, 200) for row in responses_df.collect()] + [
        (row.request_id, 422) for row in rejects
    ]
    assert sorted(stored_statuses) == sorted(statuses.items())
    payloads_by_id = dict(
        read_table(spark, awkward_dir, "score_requests")
        .select("request_id", "payload")
        .collect()
    )
    assert all(
        row.errors and row.payload == payloads_by_id[row.request_id] for row in rejects
    )


def test_single_and_batch_predictions_match_for_customer_with_nulls(spark, model):
    customer = CUSTOMER | {"totalcharges": None, "contract": None}
    (prediction,) = scoring.predict(
        spark, {name.upper(): value for name, value in customer.items()}, model
    )
    assert 0 < prediction["probability"] < 1
    assert scoring.predict(spark, [CUSTOMER, customer, customer], model)[1:] == [
        prediction,
        prediction,
    ]


def test_threshold_determines_label_and_must_be_between_0_and_1(spark, model):
    predictions = [
        scoring.predict(spark, CUSTOMER, model, threshold)[0]
        for threshold in (0.0, 1.0)
    ]
    assert [
        (prediction["churn"], prediction["label"]) for prediction in predictions
    ] == [(1, "Churn"), (0, "No Churn")]
    with pytest.raises(InvalidInputError, match="threshold"):
        scoring.predict(spark, CUSTOMER, model, 1.5)


def test_score_batch_rejects_missing_features_and_empty_input(spark, small_dir):
    df = from_records(spark, CUSTOMER)
    with pytest.raises(MissingColumnsError, match="gender, tenure"):
        scoring.score_batch(spark, small_dir, rows=df.drop("tenure", "gender"))
    with pytest.raises(InvalidInputError, match="zero rows"):
        scoring.score_batch(spark, small_dir, rows=df.limit(0))


def test_score_batch_rerun_replaces_output_and_preserves_input_columns(
    spark, small_dir, tmp_path
):
    df = from_records(spark, [CUSTOMER | {"region": "north"}] * 3)
    for threshold in (1.0, 0.0):
        scoring.score_batch(
            spark, small_dir, str(tmp_path), default_threshold=threshold, rows=df
        )
    output_df = spark.read.parquet(get_latest_committed_folder(spark, str(tmp_path)))
    assert (output_df.columns[: len(df.columns)], tuple(output_df.columns[-3:])) == (
        df.columns,
        RESULT_COLUMNS,
    )
    assert summary(output_df).first() == (3, 3, 100.0)


def test_outreach_list_is_partitioned_by_campaign(spark, small_dir, tmp_path):
    outreach_rows = scoring.campaign_outreach_list(
        spark, small_dir, str(tmp_path)
    ).collect()
    campaign_id = outreach_rows[0].campaign_id
    partition_df = spark.read.parquet(
        f"{get_latest_committed_folder(spark, str(tmp_path))}/campaign_id={campaign_id}"
    )
    assert sorted(partition_df.collect()) == sorted(
        row[1:] for row in outreach_rows if row.campaign_id == campaign_id
    )


def test_score_extract_files_writes_scored_csv_and_records_rejected_files(
    spark, awkward_dir, tmp_path
):
    scored_df = scoring.score_extract_files(spark, awkward_dir, str(tmp_path))
    folder = get_latest_committed_folder(spark, str(tmp_path))
    output_df = spark.read.csv(
        f"{folder}/scored", header=True, multiLine=True, escape='"'
    )
    assert (
        set(scored_df.columns) <= set(output_df.columns)
        and output_df.count() == scored_df.count()
    )
    file_ids_df = (
        scored_df.select("file_id")
        .distinct()
        .union(spark.read.parquet(f"{folder}/refused_files").select("file_id"))
    )
    assert (
        file_ids_df.count() == read_table(spark, awkward_dir, "extract_files").count()
    )
