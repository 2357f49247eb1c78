"""Input loaders shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast import defaults
from holdfast.operators.cleaning import (
    prepare_customers,
    standardise_columns,
    with_all_features,
)
from holdfast.operators.deliveries import LINE_KEY
from holdfast.operators.features import derive_features
from holdfast.operators.gaps import plan_imputation
from holdfast.operators.saved_models import SavedModel, load_current
from holdfast.operators.splitting import split_exactly
from holdfast.operators.validation import require_columns
from holdfast.schema import CUSTOMER_ID, FEATURES, LABEL, NUMERIC_FEATURES
from holdfast.sources.tables import (
    read_with_stored_schema,
    read_table,
    spread,
    table_path,
)


def read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the manifest of CSV extract files and their lines."""
    return read_table(spark, data_dir, "extract_files"), read_table(
        spark, data_dir, "extract_lines", LINE_KEY
    )


def campaign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer snapshots submitted for scoring."""
    return read_table(spark, data_dir, "campaign_rows", spread_by=["row_id"])


def read_raw_campaign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read :func:`campaign_rows` with all stored columns and standardised names; raise on missing feature columns."""
    df = standardise_columns(read_with_stored_schema(spark, data_dir, "campaign_rows"))
    require_columns(df, FEATURES, table_path(data_dir, "campaign_rows"))
    return spread(df, table_path(data_dir, "campaign_rows"), NUMERIC_FEATURES)


def load_labelled_customers(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Load the id, label and ``columns`` of labelled subscribers, deduplicated and typed but not imputed.

    Subscriber rows with the same id are exact duplicates, so other columns can be pruned before the shuffle.
    """
    return prepare_customers(
        read_table(spark, data_dir, "subscribers").select(CUSTOMER_ID, *columns, LABEL)
    ).labelled


def load_customer_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Impute missing values and derive features for :func:`load_labelled_customers`; unselected features are null."""
    customers = load_labelled_customers(spark, data_dir, columns)
    return derive_features(
        with_all_features(plan_imputation(customers).apply(customers))
    )


def split_customers(
    spark: SparkSession,
    data_dir: str,
    test_share: float = defaults.TEST_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return :func:`load_labelled_customers` with a train/test ``subset`` column."""
    return split_exactly(load_labelled_customers(spark, data_dir), test_share, seed)


def load_served_model(
    spark: SparkSession, data_dir: str, model_name: str = defaults.SERVED_MODEL
) -> SavedModel | None:
    """Load the currently served model, or return ``None`` if none is saved."""
    return load_current(read_table(spark, data_dir, "saved_models"), model_name)
