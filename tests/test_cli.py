"""End-to-end CLI tests, from a CSV export to scored customers."""

from pathlib import Path

import pytest

from holdfast.cli import main
from holdfast.plans.exploration import REPORT_SECTIONS
from holdfast.schema import CUSTOMER_COLUMNS, REQUIRED_NAMES
from holdfast.sources.csv_files import write_csv
from holdfast.sources.datasets import from_records
from holdfast.sources.outputs import get_latest_committed_folder
from holdfast.sources.tables import read_table, table_path
from tests.made_up import CUSTOMER, write_tables


@pytest.fixture(scope="module")
def export(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("export") / "customers")
    write_csv(
        read_table(spark, small_dir, "subscribers")
        .select(*CUSTOMER_COLUMNS)
        .toDF(*REQUIRED_NAMES),
        path,
    )
    return path


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def forest_folder(export, tmp_path_factory):
    folder = tmp_path_factory.mktemp("forest")
    assert (
        run(
            "train",
            export,
            "--output",
            folder,
            "--kinds",
            "random_forest",
            "--set",
            "random_forest.n_trees=5",
        )
        == 0
    )
    return str(folder / "models")


def test_clean_and_features_accept_unlabelled_input_and_max_missing_share(
    spark, tmp_path
):
    customers = [CUSTOMER | {"tenure": tenure} for tenure in (1, 2, 2)] + [
        CUSTOMER | {"gender": None}
    ]
    write_csv(from_records(spark, customers), source := str(tmp_path / "in"))
    assert run("clean", source, "--output", tmp_path / "clean") == 0
    cleaned_df = spark.read.csv(
        f"{get_latest_committed_folder(spark, f'{tmp_path}/clean')}/processed",
        header=True,
    )
    assert [row.gender for row in cleaned_df.collect()] == ["Female"] * 3

    assert (
        run(
            "features",
            source,
            "--output",
            tmp_path / "features",
            "--max-missing-share",
            0.3,
        )
        == 0
    )
    features_df = spark.read.parquet(
        get_latest_committed_folder(spark, f"{tmp_path}/features")
    )
    assert (
        "gender" not in features_df.columns
        and features_df.first().tenure_group == "0-1yr"
    )


def test_score_batch_command_rejects_empty_table(empty_dir, tmp_path, capsys):
    assert run("run", "score_batch", "--data-dir", empty_dir, "--output", tmp_path) == 1
    assert "zero rows" in capsys.readouterr().err


def test_explore_writes_all_sections_to_one_folder(spark, export, tmp_path):
    assert run("explore", export, "--output", tmp_path) == 0
    assert {
        path.name
        for path in Path(get_latest_committed_folder(spark, str(tmp_path))).iterdir()
    } == {*REPORT_SECTIONS, "checklist"}


@pytest.mark.parametrize("command", ["ingest", "clean", "features", "preprocess"])
def test_each_preparation_command_publishes_its_output(
    spark, export, tmp_path, command
):
    assert run(command, export, "--output", tmp_path) == 0
    assert any(Path(get_latest_committed_folder(spark, str(tmp_path))).iterdir())


def test_release_exits_nonzero_when_quality_gate_fails(empty_dir, tmp_path, capsys):
    assert run("release", "--data-dir", empty_dir, "--output", tmp_path) == 1
    assert "Quality gate failed" in capsys.readouterr().err


def test_evaluate_fails_only_with_enforce_flag(spark, small_dir, tmp_path, capsys):
    command = (
        "evaluate",
        table_path(small_dir, "holdout_scores"),
        "--output",
        tmp_path,
        "--min-roc-auc",
        0.999,
    )
    assert (run(*command), run(*command, "--enforce")) == (0, 1)
    assert "minimum of 0.999" in capsys.readouterr().err


def test_missing_input_columns_are_reported(spark, small_dir, tmp_path, capsys):
    assert run(
        "score-campaigns",
        table_path(small_dir, "campaigns"),
        "--data-dir",
        small_dir,
        "--output",
        tmp_path,
    )
    assert "gender, seniorcitizen" in capsys.readouterr().err


def test_jobs_can_be_listed_and_run_by_name(spark, small_dir, tmp_path, capsys):
    assert run("list") == 0
    assert {"class_balance", "stream_running_metrics"} <= set(
        capsys.readouterr().out.split()
    )
    assert (
        run(
            "run",
            "class_balance",
            "--data-dir",
            small_dir,
            "--output",
            tmp_path / "report",
        )
        == 0
    )
    assert (
        spark.read.parquet(
            get_latest_committed_folder(spark, f"{tmp_path}/report")
        ).count()
        == 2
    )
    assert (
        run(
            "stream",
            "stream_running_metrics",
            "--data-dir",
            small_dir,
            "--output",
            tmp_path / "stream",
        )
        == 0
    )
    assert "n_skipped" in capsys.readouterr().out
