"""Jobs that profile the raw subscriber table, including duplicates and unlabelled rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import profiling
from holdfast.operators.cleaning import standardise_columns
from holdfast.operators.profiling import Values
from holdfast.operators.validation import require_columns
from holdfast.schema import CUSTOMER_ID, LABEL, NUMERIC_FEATURES
from holdfast.session import run_concurrently, write_parquet
from holdfast.sources.outputs import publish
from holdfast.sources.tables import read_table

_VALUE_BASED_SECTIONS: dict[str, Callable[[Values], DataFrame]] = {
    "numeric": profiling.describe_numeric,
    "boxplots": profiling.boxplots,
    "histograms": profiling.histograms,
    "categories": profiling.categorical_summary,
    "categories_by_churn": profiling.category_by_churn,
    "classes": profiling.counted_class_balance,
}
_ROW_BASED_SECTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "columns": profiling.profile_columns,
    "correlations": profiling.correlations,
}
REPORT_SECTIONS = (*_VALUE_BASED_SECTIONS, *_ROW_BASED_SECTIONS)


def eda_checklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check subscribers for missing values, skew, cardinality and class imbalance; see :func:`explore_table`."""
    return explore_table(_read_subscribers(spark, data_dir), output_dir)


def explore_table(raw: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write all :data:`REPORT_SECTIONS` and a ``checklist`` of their findings, and return the checklist.

    The table is scanned three times: for value counts, the column profile and correlations.
    """
    standardised_df = standardise_columns(raw)
    require_columns(standardised_df, [*NUMERIC_FEATURES, LABEL])
    with publish(raw.sparkSession, output_dir, "exploration") as folder:

        def write_sections(
            sections: dict[str, Callable], source: DataFrame | Values
        ) -> dict[str, DataFrame]:
            def write(name: str) -> DataFrame:
                return write_parquet(sections[name](source), f"{folder}/{name}")

            return dict(
                zip(
                    sections,
                    run_concurrently(
                        raw.sparkSession, *(partial(write, name) for name in sections)
                    ),
                )
            )

        value_sections, row_sections = run_concurrently(
            raw.sparkSession,
            lambda: write_sections(
                _VALUE_BASED_SECTIONS, Values.counted(standardised_df)
            ),
            lambda: write_sections(_ROW_BASED_SECTIONS, standardised_df),
        )
        report = value_sections | row_sections
        findings_df = profiling.checklist(
            report["columns"],
            report["numeric"],
            report["categories"],
            report["classes"],
        )
        return write_parquet(findings_df, f"{folder}/checklist")


def summarise_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise table size, missing values and churn rate in one row to store with a training run."""
    return profiling.dataset_summary(_read_subscribers(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's stored type and its counts of present, missing and blank values."""
    return profiling.profile_columns(_read_subscribers(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and skewness for the numeric features."""
    return profiling.describe_numeric(Values.of(_read_subscribers(spark, data_dir)))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median, quartiles and tail quantiles of each numeric feature in a single pass."""
    return profiling.approximate_quantiles(_read_subscribers(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of tenure, monthly charges and total charges."""
    return profiling.histograms(Values.of(_read_subscribers(spark, data_dir)))


def boxplots_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for tenure and charges by churn label."""
    return profiling.boxplots(Values.of(_read_subscribers(spark, data_dir)))


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between numeric features and flag highly correlated pairs as possibly redundant."""
    return profiling.correlations(_read_subscribers(spark, data_dir))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text column's distinct count, its mode and the mode's relative frequency."""
    return profiling.categorical_summary(Values.of(_read_subscribers(spark, data_dir)))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text column's cardinality so IDs and free text can be excluded from one-hot encoding."""
    return profiling.approximate_cardinality(_read_subscribers(spark, data_dir))


def category_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churners and non-churners per category for text columns with at most six distinct values."""
    return profiling.category_by_churn(Values.of(_read_subscribers(spark, data_dir)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class counts and percentages, with the imbalance ratio and its severity."""
    return profiling.class_balance(_read_subscribers(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return a deterministic preview of the uncleaned rows with the smallest customer IDs."""
    return profiling.preview(_read_subscribers(spark, data_dir), CUSTOMER_ID, n_rows)


def _read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")
