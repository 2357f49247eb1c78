"""Tests for atomic, idempotent writes: failed or repeated runs never publish partial or duplicate output."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from holdfast.errors import ConcurrentWriteError, ConfigurationError, NotFoundError
from holdfast.plans import ingestion, ingestion_sql, tracking, tracking_sql
from holdfast.session import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    create_local_dataframe,
    shared_folder,
    stage_as_parquet,
)
from holdfast.sources import filesystem, outputs
from holdfast.sources.outputs import (
    KeyedTable,
    VersionedFolder,
    publish,
    get_latest_committed_folder,
)
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import edge_case_tables, write_tables


def test_failed_run_preserves_previous_output(spark, tmp_path):
    with pytest.raises(NotFoundError):
        get_latest_committed_folder(spark, str(tmp_path))
    with publish(spark, str(tmp_path)) as folder:
        spark.range(2).write.parquet(folder)
    with pytest.raises(RuntimeError), publish(spark, str(tmp_path)) as folder:
        spark.range(5).write.parquet(folder)
        raise RuntimeError("stopped")
    assert (
        spark.read.parquet(get_latest_committed_folder(spark, str(tmp_path))).count()
        == 2
    )


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    with pytest.raises(ConcurrentWriteError), publish(spark, str(tmp_path)), publish(
        spark, str(tmp_path)
    ) as committed_folder:
        pass
    assert get_latest_committed_folder(spark, str(tmp_path)) == committed_folder


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(VersionedFolder(spark, str(tmp_path)), ["key"])
    expected = {}
    for version in range(19):
        updates = {version // 2: version, None: version}
        table.upsert(
            create_local_dataframe(spark, updates.items(), "key int, value int")
        )
        expected |= updates
        if version in (0, 15, 16, 18):
            rows = table.read().collect()
            assert (dict(rows), len(rows)) == (expected, len(expected))


def test_appended_versions_are_compacted_in_tiers_and_read_without_full_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "_MERGE_EVERY", 3)
    log = VersionedFolder(spark, str(tmp_path))
    for version in range(13):
        assert log.next_number() == version
        with log.append() as folder:
            spark.range(version, version + 1, numPartitions=1).write.parquet(
                f"{folder}/rows"
            )

    monkeypatch.setattr(
        filesystem, "list_names", list_names_spy := Mock(wraps=filesystem.list_names)
    )
    df = log.read_all("rows")
    assert sorted(row.id for row in df.collect()) == list(range(13))
    assert len({Path(file).parent for file in df.inputFiles()}) == 3
    assert all(
        Path(call.args[1]).parent.name == "_committed"
        for call in list_names_spy.call_args_list
    )


def test_upsert_rerun_adds_new_subscribers_without_reparsing_files(spark, tmp_path):
    tables = edge_case_tables()
    output_dir = str(tmp_path / "out")
    initial_dir = write_tables(
        tmp_path / "early", tables | {"subscribers": tables["subscribers"][:3]}
    )
    ingestion.upsert_customer_table(spark, initial_dir, output_dir)
    n_rows_without_id = spark.read.parquet(
        f"{get_latest_committed_folder(spark, output_dir)}/rows_without_id"
    ).count()

    no_lines_dir = write_tables(tmp_path / "late", tables | {"extract_lines": []})
    rerun_df = ingestion.upsert_customer_table(spark, no_lines_dir, output_dir)
    assert_same_rows(
        rerun_df.toArrow(),
        run_sql(ingestion_sql.CUSTOMER_TABLE, write_tables(tmp_path / "all", tables)),
    )
    assert (
        spark.read.parquet(
            f"{get_latest_committed_folder(spark, output_dir)}/rows_without_id"
        ).count()
        == n_rows_without_id
        > 0
    )


def test_late_arriving_scores_do_not_change_registered_model(spark, tmp_path):
    common_fields = {
        "experiment": "e",
        "run_state": "FINISHED",
        "started_at": datetime(2026, 1, 1),
    }
    runs = [
        common_fields
        | {"run_id": n, "parent_run_id": 1 if n > 1 else None, "run_name": f"run {n}"}
        for n in (1, 2, 3)
    ]

    def make_perfect_scores(run_id: int) -> list[dict]:
        return [
            {"run_id": run_id, "churned": churned, "score": float(churned)}
            for churned in (0, 1)
        ]

    for tables in (
        {"tracked_runs": runs, "holdout_scores": make_perfect_scores(3)},
        {"holdout_scores": make_perfect_scores(2)},
    ):
        registered_df = tracking.register_best_models(
            spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out")
        )
        assert registered_df.collect() == [
            (1, 3, "run 3", 1.0, 1.0, "passed", "churn_best_model", 1, True)
        ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ingestion.load_raw_zone, ingestion_sql.RAW_ZONE),
        (ingestion.upsert_customer_table, ingestion_sql.CUSTOMER_TABLE),
    ],
    ids=["raw zone", "customer table"],
)
def test_ingestion_handles_late_and_duplicate_files_and_failed_commits(
    spark, tmp_path, monkeypatch, job, statement
):
    tables = edge_case_tables()
    output_dir = str(tmp_path / "out")
    late_files = tables["extract_files"][:6]
    initial_files = tables["extract_files"][6:]
    data_dir = write_tables(tmp_path / "in", tables | {"extract_files": initial_files})
    job(spark, data_dir, output_dir)
    previous_folder = get_latest_committed_folder(spark, output_dir)

    write_tables(tmp_path / "in", {"extract_files": late_files})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "create_file", Mock(side_effect=OSError("stopped")))
        job(spark, data_dir, output_dir)
    assert get_latest_committed_folder(spark, output_dir) == previous_folder
    assert_same_rows(
        job(spark, data_dir, output_dir).toArrow(), run_sql(statement, data_dir)
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (tracking.log_training_sessions, tracking_sql.EXPERIMENT_LOG),
        (tracking.register_best_models, tracking_sql.REGISTERED_WINNERS),
    ],
    ids=["log", "registry"],
)
def test_tracking_jobs_are_idempotent(spark, awkward_dir, tmp_path, job, statement):
    job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)).toArrow(),
        run_sql(statement, awkward_dir),
    )


def test_intermediate_results_are_written_to_configured_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    assert checkpoint(stage_as_parquet(session.range(3))).count() == 3
    assert {path.name.split("-")[0] for path in Path(tmp_path).glob("*/*")} == {
        "staged",
        "rdd",
    }


def test_shared_folder_has_no_local_fallback_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)
