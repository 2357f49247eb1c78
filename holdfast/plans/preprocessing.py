"""Jobs for train/test splitting, class weighting and building feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast import defaults
from holdfast.functions.features import FEATURE_INPUTS
from holdfast.operators import preprocessing, splitting
from holdfast.operators.cleaning import (
    extract_customer_labels,
    prepare_customers,
    standardise_columns,
)
from holdfast.operators.preprocessing import (
    FEATURES_COLUMN,
    Preprocessor,
    PreprocessorModel,
)
from holdfast.operators.splitting import SUBSET, TRAIN
from holdfast.plans import inputs
from holdfast.schema import (
    CUSTOMER_COLUMNS,
    CUSTOMER_ID,
    ENCODED_INPUTS,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    SCALED_INPUTS,
    TEXT_FEATURES,
)
from holdfast.session import checkpoint, create_local_dataframe
from holdfast.sources.model_store import load_preprocessor, save_preprocessor
from holdfast.sources.outputs import publish
from holdfast.sources.tables import read_with_stored_schema, read_table


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = defaults.TEST_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Deterministically split the labelled customers into train and test sets, stratified by churn."""
    return splitting.split_exactly(
        checkpoint(_read_labels(spark, data_dir)), test_share, seed
    )


def approx_stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = defaults.TEST_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Split in a single pass with approximate proportions; assignments stay stable as the table grows."""
    return splitting.split_approximately(
        _read_labels(spark, data_dir), test_share, seed
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and churn rate of train and test, to verify that the split preserved class proportions."""
    return splitting.subset_balance(stratified_split(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled customer so that churners and non-churners have equal total weight."""
    labels = checkpoint(_read_labels(spark, data_dir))
    return labels.withColumn(
        "class_weight", splitting.balanced_weight(splitting.class_sizes(labels))
    )


def fit_numeric_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill value, mean and standard deviation of each numeric model input in the feature table."""
    required_columns = [
        name for name in FEATURES if name in NUMERIC_FEATURES or name in FEATURE_INPUTS
    ]
    return preprocessing.build_scaler_table(
        inputs.load_customer_features(spark, data_dir, required_columns), SCALED_INPUTS
    )


def fit_category_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vocabulary, fill value and one-hot indices of each categorical input, flagging rare categories."""
    features_df = inputs.load_customer_features(
        spark, data_dir, [*TEXT_FEATURES, "tenure"]
    )
    return preprocessing.build_encoder_table(
        features_df, ENCODED_INPUTS, first_slot=len(SCALED_INPUTS)
    )


def preprocess_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the labelled subscribers' 19 features into feature vectors; see :func:`preprocess_table`."""
    subscribers = standardise_columns(
        read_with_stored_schema(spark, data_dir, "subscribers")
    )
    selected_df = subscribers.select(
        *(name for name in CUSTOMER_COLUMNS if name in subscribers.columns)
    )
    return preprocess_table(selected_df, output_dir).select(
        CUSTOMER_ID, LABEL, FEATURES_COLUMN
    )


def preprocess_table(
    raw_df: DataFrame, output_dir: str | None = None, target: str = LABEL
) -> DataFrame:
    """Fit and save a preprocessor on any raw table's labelled rows, and return them with their feature vectors.

    The preprocessor drops and imputes by the same rules as cleaning, so no separate cleaning pass is needed.
    """
    customers = prepare_customers(raw_df, target).labelled
    preprocessor = Preprocessor(derive=False).fit(customers.drop(target))
    return _save_and_reload(raw_df.sparkSession, preprocessor, output_dir).to_arrays(
        customers
    )


def training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the data, fit and save the preprocessor on train only to avoid leakage, and transform both subsets."""
    split_df = inputs.split_customers(spark, data_dir)
    preprocessor = _save_and_reload(
        spark,
        Preprocessor(FEATURES).fit(splitting.subset_of(split_df, TRAIN)),
        output_dir,
    )
    return preprocessor.to_arrays(split_df).select(
        CUSTOMER_ID, LABEL, SUBSET, FEATURES_COLUMN
    )


def apply_saved_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorise campaign rows with the served model's preprocessor; the result is empty if there is no model."""
    model = inputs.load_served_model(spark, data_dir)
    if model is None:
        return create_local_dataframe(
            spark,
            [],
            f"row_id bigint, model_id bigint, {FEATURES_COLUMN} array<double>",
        )
    vectors = model.preprocessor.to_arrays(inputs.campaign_rows(spark, data_dir))
    return vectors.select(
        "row_id", lit(model.model_id).cast("bigint").alias("model_id"), FEATURES_COLUMN
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_customer_labels(read_table(spark, data_dir, "subscribers"))


def _save_and_reload(
    spark: SparkSession, preprocessor: PreprocessorModel, output_dir: str | None
) -> PreprocessorModel:
    with publish(spark, output_dir, "preprocessor") as path:
        save_preprocessor(spark, preprocessor, path)
    return load_preprocessor(spark, path)
