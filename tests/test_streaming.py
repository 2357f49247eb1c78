"""Streaming results match batch results regardless of micro-batch boundaries, input order and restarts."""

import json
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from holdfast.plans import inputs
from holdfast.plans.scoring import predict
from holdfast.sources import filesystem
from holdfast.streaming import ingestion, monitoring, serving
from holdfast.streaming.sinks import STATE_DEFAULTS, Pace
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import CUSTOMER, edge_case_tables, make_saved_model, write_tables
from tests.statements import REFERENCE_QUERIES

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
STREAMED_TABLES = {
    ingestion.stream_ingest_extracts: "extract_files",
    serving.stream_score_requests: "score_requests",
    serving.stream_live_model_reload: "score_requests",
    serving.stream_service_health: "score_requests",
    monitoring.stream_latest_risk: "campaign_rows",
    monitoring.stream_input_quality: "campaign_rows",
    monitoring.stream_running_metrics: "holdout_scores",
}


@pytest.fixture
def session(spark):
    """Create a session with few shuffle partitions to keep tests fast, since each has its own state store."""
    streaming_session = spark.newSession()
    streaming_session.conf.set("spark.sql.shuffle.partitions", "2")
    return streaming_session


@pytest.fixture
def two_requests(tmp_path):
    """Create a data directory with two requests for the same customer in separate files."""
    now = datetime(2026, 6, 1)
    request = {
        "received_at": now,
        "logged_at": now,
        "endpoint": "/predict",
        "payload": json.dumps(CUSTOMER),
    }
    for request_id in (1, 2):
        write_tables(
            tmp_path / "in", {"score_requests": [request | {"request_id": request_id}]}
        )
    return tmp_path / "in"


def patch_next_commit(monkeypatch, before=lambda: None, after=lambda: None) -> None:
    """Run the given hooks before and after the next commit marker is written."""
    original_create_file = filesystem.create_file

    def create_file_with_hooks(spark, path: str) -> None:
        monkeypatch.setattr(filesystem, "create_file", original_create_file)
        before()
        original_create_file(spark, path)
        after()

    monkeypatch.setattr(filesystem, "create_file", create_file_with_hooks)


def crash() -> None:
    raise OSError("made-up crash")


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stream_matches_batch_after_late_data_and_commit_failures(
    session, tmp_path, monkeypatch, job
):
    tables = edge_case_tables()
    table_name = STREAMED_TABLES[job]
    output_dir = str(tmp_path / "out")
    rows = Random(3).sample(tables[table_name], len(tables[table_name]))
    data_dir = write_tables(tmp_path / "in", tables | {table_name: rows[::2]})
    patch_next_commit(monkeypatch, after=crash)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(session, data_dir, output_dir, ONE_FILE_PER_BATCH)

    write_tables(tmp_path / "in", {table_name: rows[1::2]})
    patch_next_commit(monkeypatch, before=crash)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(session, data_dir, output_dir, ONE_FILE_PER_BATCH)

    resumed_df = job(session, data_dir, output_dir, ONE_FILE_PER_BATCH)
    assert_same_rows(resumed_df.toArrow(), run_sql(REFERENCE_QUERIES[job], data_dir))


def test_uses_rocksdb_state_store_without_changing_session_config(
    session, small_dir, tmp_path
):
    monitoring.stream_running_metrics(session, small_dir, str(tmp_path))
    assert any(tmp_path.glob("_checkpoint/state/**/*.changelog"))
    assert [session.conf.get(key, None) for key in STATE_DEFAULTS] == [None, None]


def test_restart_with_new_model_rescores_existing_customers(session, tmp_path):
    tables = edge_case_tables()
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path / "in", tables | {"campaign_rows": tables["campaign_rows"][5:]}
    )
    monitoring.stream_latest_risk(session, data_dir, output_dir)

    new_model = make_saved_model(99, "best_model", datetime(2026, 12, 1))
    write_tables(
        tmp_path / "in",
        {"saved_models": [new_model], "campaign_rows": tables["campaign_rows"][:5]},
    )
    resumed_df = monitoring.stream_latest_risk(session, data_dir, output_dir)
    assert_same_rows(
        resumed_df.toArrow(),
        run_sql(REFERENCE_QUERIES[monitoring.stream_latest_risk], data_dir),
    )


def test_request_deduplication_uses_one_stateful_operator(
    session, two_requests, tmp_path
):
    serving.stream_score_requests(
        session, write_tables(two_requests, {"saved_models": []}), str(tmp_path / "out")
    )
    assert len(list(tmp_path.glob("out/_checkpoint/state/*"))) == 1


def test_model_saved_mid_stream_scores_next_micro_batch(
    session, two_requests, monkeypatch
):
    def save_model(model_id: int) -> None:
        write_tables(
            two_requests,
            {
                "saved_models": [
                    make_saved_model(
                        model_id, "best_model", datetime(2026, model_id, 1)
                    )
                ]
            },
        )

    save_model(1)
    patch_next_commit(monkeypatch, after=lambda: save_model(2))
    responses_df = serving.stream_live_model_reload(
        session, str(two_requests), pace=ONE_FILE_PER_BATCH
    ).orderBy("model_id")
    old, new = responses_df.collect()
    assert (old.model_id, new.model_id, {old.request_id, new.request_id}) == (
        1,
        2,
        {1, 2},
    )
    expected = predict(
        session, CUSTOMER, inputs.load_served_model(session, str(two_requests))
    )[0]["probability"]
    assert old.probability != new.probability == expected
