"""Tests for fitting, saving and applying the preprocessor, plus train/test split helpers."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from holdfast.errors import InvalidInputError, MissingColumnsError
from holdfast.operators.preprocessing import Preprocessor
from holdfast.plans.preprocessing import preprocess_table
from holdfast.session import create_local_dataframe

SCHEMA = "amount double, constant int, plan string, churn int"
ROWS = [
    (1.0, 7, "b", 0),
    (2.0, 7, "a", 1),
    (3.0, 7, "c", 0),
    (10.0, 7, "c", 1),
    (None, 7, None, 0),
]


def get_test_customer_ids(split_df) -> set:
    return {row.customerid for row in split_df.filter("subset = 'test'").collect()}


def customers(spark, n_rows: int, n_churned: int):
    return spark.range(n_rows).selectExpr(
        "string(id) AS customerid", f"int(id < {n_churned}) AS churn"
    )


def test_vectors_contain_scaled_numerics_then_drop_first_one_hot_encoding(spark):
    model = Preprocessor(derive=False).fit(create_local_dataframe(spark, ROWS, SCHEMA))
    assert model.slot_names == ["amount", "constant", "plan=b", "plan=c"]

    amounts = np.array([1, 2, 3, 10, 2.5])
    new_df = create_local_dataframe(
        spark, [(math.nan, 8, None, None), (10.0, None, "unseen", None)], SCHEMA
    )
    scaled = (amounts - amounts.mean()) / amounts.std()
    vectors = [row.features for row in model.to_arrays(new_df.drop("churn")).collect()]
    np.testing.assert_allclose(vectors, [[scaled[4], 1, 0, 1], [scaled[3], 0, 0, 0]])
    with pytest.raises(MissingColumnsError, match="plan"):
        model.transform(new_df.drop("plan"))


def test_preprocess_table_requires_target_column(spark):
    with pytest.raises(MissingColumnsError, match="churn"):
        preprocess_table(create_local_dataframe(spark, ROWS, SCHEMA).drop("churn"))


def test_fit_rejects_column_whose_sum_overflows(spark):
    with pytest.raises(InvalidInputError, match="amount"):
        Preprocessor(derive=False).fit(
            create_local_dataframe(
                spark, [(1.7e308,), (1.6e308,), (1.0,)], "amount double"
            )
        )


def test_preprocessor_saves_and_loads_as_mllib_pipeline_stage(spark, tmp_path):
    df = create_local_dataframe(spark, ROWS, SCHEMA)
    model = Pipeline(stages=[Preprocessor(["amount", "plan"], derive=False)]).fit(df)
    model.save(str(tmp_path / "fitted"))
    assert (
        PipelineModel.load(str(tmp_path / "fitted")).transform(df).collect()
        == model.transform(df).collect()
    )


def test_high_cardinality_column_is_fully_encoded_or_rejected(spark):
    df = spark.range(400).selectExpr("lpad(string(id), 3, '0') AS plan")
    encoded_rows = (
        Preprocessor(derive=False).fit(df).to_arrays(df).orderBy("plan").collect()
    )
    np.testing.assert_array_equal(
        [row.features for row in encoded_rows], np.eye(400)[:, 1:]
    )
    with pytest.raises(InvalidInputError, match="399 categories"):
        Preprocessor(derive=False, maxCategories=399).fit(df)


def test_wide_vectors_are_sparse_and_match_dense_arrays(spark):
    df = spark.range(400).selectExpr(
        "id AS amount", "string(id) AS plan", "'a' AS brand", "string(id % 2) AS kind"
    )
    model = Preprocessor(derive=False).fit(df.filter("amount < 390"))
    vectors_df = model.transform(df)
    assert vectors_df.columns == [*df.columns, "features"]
    for vector_row, array_row in zip(
        vectors_df.collect(), model.to_arrays(df).collect(), strict=True
    ):
        assert (
            len(vector_row.features.values) <= 3
            and vector_row.features.toArray().tolist() == array_row.features
        )
