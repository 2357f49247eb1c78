"""Tests for the large-table training path, triggered on small tables by lowering the row threshold."""

import pytest

from holdfast.operators.preprocessing import (
    CODED_FEATURES_COLUMN,
    FEATURES_COLUMN,
    Encoder,
    PreprocessorModel,
    Scaler,
)
from holdfast.operators.training import RANDOM_FOREST, TrainingSet
from holdfast.plans import inputs
from holdfast.session import create_local_dataframe
from holdfast.sources.tables import read_table
from tests.test_training import SMALL_ENSEMBLES, roc_auc


@pytest.fixture(autouse=True)
def few_rows_count_as_many(monkeypatch):
    monkeypatch.setattr("holdfast.operators.training._MANY_ROWS", 0)


def test_coded_vectors_match_one_hot_encoding_for_high_cardinality_feature(spark):
    categories = [f"plan {i:02}" for i in range(70)]
    encoders = [
        Encoder("plan", "plan 40", categories),
        Encoder("region", "north", ["north"]),
    ]
    preprocessor = PreprocessorModel(
        [Scaler("age", 5.0, 1.0, 2.0)], encoders, derive=False
    )
    records = [(None, plan, "north") for plan in [*categories, None, "unseen"]]
    df = create_local_dataframe(
        spark, records, "age double, plan string, region string"
    )
    for row in preprocessor.to_coded_vectors(preprocessor.to_arrays(df)).collect():
        age, *codes = row[CODED_FEATURES_COLUMN]
        one_hot = [
            code == i + 1
            for code, size in zip(codes, (31, 31, 7), strict=True)
            for i in range(size)
        ]
        assert [age, *one_hot] == row[FEATURES_COLUMN]


def test_forest_sorts_rows_by_category_regardless_of_input_partitioning(
    spark, small_dir
):
    split_df = inputs.split_customers(spark, small_dir)
    training_sets = [
        TrainingSet.prepare(df) for df in (split_df, split_df.repartition(5))
    ]
    first_model, second_model = (
        train.fit(SMALL_ENSEMBLES[RANDOM_FOREST]) for train in training_sets
    )
    assert not first_model.classifier.getCacheNodeIds()

    scored_rows = first_model.score_in_any_order(split_df).collect()
    assert sorted(scored_rows) == sorted(second_model.score(split_df).collect())
    widest = max(
        first_model.preprocessor.encoders, key=lambda encoder: len(encoder.categories)
    )
    for rows in (scored_rows, training_sets[0].rows.collect()):
        values = [
            widest.fill_text if row[widest.feature] is None else row[widest.feature]
            for row in rows
        ]
        assert values == sorted(values)
