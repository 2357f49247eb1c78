"""Test cleaning and feature engineering on small tables with hand-computed expected results."""

import pytest

from holdfast.errors import InvalidInputError, MissingColumnsError
from holdfast.operators.cleaning import (
    split_columns_by_type,
    prepare_customers,
    standardise_columns,
)
from holdfast.operators.features import derive_features
from holdfast.operators.gaps import plan_imputation
from holdfast.plans.cleaning import check_campaign_rows, clean_table
from holdfast.plans.features import feature_table
from holdfast.session import create_local_dataframe
from holdfast.sources.outputs import get_latest_committed_folder
from holdfast.sources.tables import read_table


@pytest.fixture
def raw(spark):
    rows = [
        ("01", 10, "100", "b", None, "No"),
        ("02", None, " ", "a", None, " YES"),
        ("03", 40, "400.5", None, "rare", "0"),
        ("03", 40, "400.5", None, "rare", "0"),
        ("04", 999, "999", "b", "rare", "perhaps"),
    ]
    df = create_local_dataframe(
        spark, rows, "a string, b int, c string, d string, e string, f string"
    )
    return df.toDF(
        "customerID", " Tenure", "TotalCharges", "Price-Plan", "Contract", "Churn"
    )


def test_cleaning_imputes_from_deduplicated_labelled_rows_and_reports_removals(
    spark, raw, tmp_path
):
    cleaned_df = clean_table(raw, str(tmp_path))
    assert cleaned_df.columns == [
        "customerid",
        "tenure",
        "totalcharges",
        "price_plan",
        "churn",
    ]
    expected = [
        ("01", 10, 100, "b", 0),
        ("02", 25, 250.25, "a", 1),
        ("03", 40, 400.5, "a", 0),
    ]
    assert sorted(cleaned_df.collect()) == expected

    output_dir = get_latest_committed_folder(spark, str(tmp_path))
    assert (
        sorted(
            spark.read.csv(
                f"{output_dir}/processed", cleaned_df.schema, header=True
            ).collect()
        )
        == expected
    )
    assert spark.read.parquet(f"{output_dir}/unlabelled").select(
        "customerid", "churn"
    ).collect() == [("04", "perhaps")]
    report = spark.read.json(f"{output_dir}/report").first()
    assert (report.n_repeats_removed, report.dropped_columns) == (1, ["contract"])


def test_unread_column_is_reported_as_dropped_and_retained_in_quarantine(
    spark, raw, tmp_path
):
    cleaned_df = clean_table(raw, str(tmp_path), unread=["price_plan", "absent"])
    assert sorted(cleaned_df.collect()) == [
        ("01", 10, 100, 0),
        ("02", 25, 250.25, 1),
        ("03", 40, 400.5, 0),
    ]
    output_dir = get_latest_committed_folder(spark, str(tmp_path))
    assert spark.read.json(f"{output_dir}/report").first().dropped_columns == [
        "price_plan",
        "contract",
    ]
    assert spark.read.parquet(f"{output_dir}/unlabelled").first().price_plan == "b"


def test_id_column_can_be_dropped(raw):
    assert "customerid" not in clean_table(raw, drop_columns=["customerid"]).columns


@pytest.mark.parametrize(
    ("strategies", "expected"),
    [
        (("median", "most_frequent"), {"x": 2.0, "half": "a"}),
        (("mean", "unknown"), {"x": 4.0, "half": "unknown"}),
        (("zero", "unknown"), {"x": 0.0, "half": "unknown"}),
    ],
)
def test_imputes_column_unless_more_than_half_is_missing(spark, strategies, expected):
    rows = [(1.0, "b", "z"), (2.0, "a", None), (9.0, None, None), (None, None, None)]
    plan = plan_imputation(
        create_local_dataframe(spark, rows, "x double, half string, sparse string"),
        *strategies,
    )
    assert (plan.values, plan.dropped) == (expected, ["sparse"])


def test_rejects_unknown_imputation_strategy(raw):
    with pytest.raises(InvalidInputError, match="median"):
        plan_imputation(raw, "guess")


def test_rejects_colliding_column_names(spark):
    with pytest.raises(InvalidInputError, match="a_b"):
        standardise_columns(
            create_local_dataframe(spark, [], "a int, b int").toDF("A b", "a-b")
        )


def test_target_column_is_required_and_may_be_numeric(spark, raw):
    with pytest.raises(MissingColumnsError, match="churn"):
        prepare_customers(raw.drop("Churn"))
    customers = prepare_customers(
        create_local_dataframe(spark, [(1.0,), (0.0,), (0.5,)], "gone double"),
        target="gone",
    )
    assert sorted(customers.labelled.collect()) == [(0,), (1,)]
    assert customers.unlabelled.collect() == [(0.5,)]


def test_split_columns_by_type_excludes_target(raw):
    assert split_columns_by_type(standardise_columns(raw)) == (
        ["tenure"],
        ["customerid", "totalcharges", "price_plan", "contract"],
    )


def test_features_use_imputed_values_and_skip_missing_columns(raw):
    features_df = feature_table(raw)
    assert features_df.columns[-3:] == ["churn", "tenure_group", "avg_monthly_spend"]
    assert features_df.filter("customerid = '02'").first()[-2:] == (
        "2-4yr",
        250.25 / 26,
    )


def test_service_count_uses_available_add_on_columns(spark):
    df = create_local_dataframe(
        spark, [(" YES", "yes"), ("No", None)], "techsupport string, streamingtv string"
    )
    assert derive_features(df).collect() == [(" YES", "yes", 2), ("No", None, 0)]


def test_every_campaign_row_is_stored_as_either_valid_or_rejected(
    spark, small_dir, tmp_path
):
    check_campaign_rows(spark, small_dir, str(tmp_path))
    valid_df, rejected_df = (
        spark.read.parquet(
            f"{get_latest_committed_folder(spark, str(tmp_path))}/{name}"
        )
        for name in ("valid", "rejects")
    )
    stored_df = valid_df.unionByName(
        rejected_df.filter("size(errors) > 0").drop("errors")
    )
    source_df = read_table(spark, small_dir, "campaign_rows")
    assert stored_df.columns == source_df.columns
    assert sorted(stored_df.select("row_id").collect()) == sorted(
        source_df.select("row_id").collect()
    )
