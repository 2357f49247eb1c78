"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from holdfast.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_ROWS_SETTING
from holdfast.operators.ordering import SLICE_ROWS_SETTING
from holdfast.session import (
    SHARED_FOLDER_SETTING,
    apply_defaults,
    build_session,
    shared_folder,
)
from tests import made_up

SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Test tables are too small to benefit from large buffers or the JVM's optimising compiler.
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    warehouse_config = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("holdfast-tests", SETTINGS | warehouse_config)
    apply_defaults(
        session, {SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared"))}
    )
    shared_folder(session)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session with low thresholds that force group slicing and salted joins on small inputs."""
    session = spark.newSession()
    thresholds = {
        SLICE_ROWS_SETTING: "4",
        BROADCAST_LIMIT_SETTING: "0",
        HOT_KEY_ROWS_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    apply_defaults(session, thresholds)
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def degenerate_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("degenerate"), made_up.degenerate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = made_up.edge_case_tables()
    config_only_tables = {
        name: rows if name in ("saved_models", "campaigns") else []
        for name, rows in tables.items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), config_only_tables)
