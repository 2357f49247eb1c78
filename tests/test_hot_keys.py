"""Tests that ranks, quantiles and lookups stay exact, with balanced partitions, under key skew."""

from datetime import datetime, timedelta
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, negative, spark_partition_id

from holdfast.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_ROWS_SETTING,
    lookup,
)
from holdfast.operators.ordering import (
    SLICE_ROWS_SETTING,
    get_max_row_per_key,
    with_row_number,
    with_running_totals,
)
from holdfast.operators.search import SortedRows
from holdfast.operators.statistics import QUARTILES, numeric_statistics
from holdfast.session import apply_defaults, create_local_dataframe


@pytest.fixture(params=["spark", "cramped_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, half with key 0, in a session with 32 shuffle partitions and AQE coalescing disabled."""
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.shuffle.partitions", "32")
    settings = {
        SLICE_ROWS_SETTING: "500",
        BROADCAST_LIMIT_SETTING: "0",
        HOT_KEY_ROWS_SETTING: "2000",
    }
    apply_defaults(
        skew_session,
        settings | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
    return skew_session.range(0, 60_000, 1, 32).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_running_totals_match_python_reference(session):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, "a", str(n)]), rng.random(), n % 7)
        for n in range(300)
    ]
    expected = set()
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        running_totals = list(accumulate(amount for *_, amount in group_rows))
        expected |= {
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        }

    df = create_local_dataframe(session, rows, "key string, score double, amount int")
    actual = with_running_totals(
        df, ["key"], [negative("score")], {"amount": col("amount")}
    ).collect()
    assert len(actual) == len(rows)
    assert set(actual) == expected


def test_quantiles_match_numpy_with_skew_and_nulls(session):
    values = [*np.random.default_rng(2).lognormal(0, 3, 101).tolist(), *[1.0] * 49]
    df = create_local_dataframe(
        session, [(value,) for value in [*values, None, None]], "x double"
    )
    stats = numeric_statistics(df, ["x"], quantiles=QUARTILES).first()
    assert (stats.n_rows, stats.n_values) == (152, 150)
    assert [stats.q25, stats.q50, stats.q75] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75])
    )


def test_row_number_distributes_hot_key_across_partitions(skewed):
    ranked_df = with_row_number(skewed, ["key"], ["id"], "place")
    assert largest_task_share(ranked_df) < 0.15
    assert ranked_df.filter("key = 0 AND place = id / 2 + 1").count() == 30_000


def test_row_number_handles_maximum_slice_count(cramped_spark):
    df = cramped_spark.range(100_000).selectExpr("id", "0 AS key")
    assert (
        with_row_number(df, ["key"], ["id"], "place").filter("place = id + 1").count()
        == 100_000
    )


def test_lookup_distributes_hot_key_across_partitions(skewed):
    lookup_df = skewed.sparkSession.range(990).selectExpr("id AS key", "-id AS found")
    joined_df = lookup(skewed, lookup_df, "key")
    assert largest_task_share(joined_df) < 0.15
    assert (
        joined_df.count()
        == joined_df.filter("found <=> if(key < 990, -key, NULL)").count()
        == 60_000
    )


def test_max_row_per_key_treats_null_as_lowest(spark):
    rows = [("a", None, 9), ("a", 1, 2), ("a", 1, 3), ("b", None, 1), ("b", None, 4)]
    df = create_local_dataframe(spark, rows, "key string, time int, id int")
    assert sorted(get_max_row_per_key(df, ["key"], ["time", "id"]).collect()) == [
        ("a", 1, 3),
        ("b", None, 4),
    ]


@pytest.mark.parametrize("size", [0, 1, 8, 13])
def test_binary_search_has_microsecond_precision(spark, size):
    timestamps = [
        datetime(2026, 3, 1) + timedelta(microseconds=offset)
        for offset in range(-1, 15)
    ]
    entries = SortedRows.of(
        create_local_dataframe(spark, zip(timestamps[size:0:-1]), "at timestamp_ntz")
    )
    probes_df = create_local_dataframe(spark, zip(timestamps), "time timestamp_ntz")
    counts_df = entries.count_leading(
        probes_df, "n", lambda entry: entry["at"] <= col("time")
    )
    assert [row.n for row in counts_df.collect()] == [
        min(n, size) for n in range(len(timestamps))
    ]
