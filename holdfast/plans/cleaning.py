"""Customer data cleaning jobs and data quality reports."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast import defaults
from holdfast.operators import cleaning, gaps, validation
from holdfast.plans import inputs
from holdfast.schema import (
    CUSTOMER_COLUMNS,
    CUSTOMER_ID,
    FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from holdfast.session import (
    create_local_dataframe,
    run_concurrently,
    stage_as_parquet,
    write_parquet,
)
from holdfast.sources.csv_files import write_csv
from holdfast.sources.outputs import publish
from holdfast.sources.tables import read_with_stored_schema, read_table

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "n_repeats_removed bigint, dropped_columns array<string>"


def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one typed, imputed row per labelled subscriber. Dropped features are returned as all-null columns.

    Subscriber rows with the same id are exact duplicates, so the long agent notes are dropped before the shuffle.
    See :func:`clean_table` for the output files.
    """
    cleaned_df = clean_table(
        read_with_stored_schema(spark, data_dir, "subscribers"),
        output_dir,
        unread=["agent_note"],
    )
    return cleaning.with_all_features(cleaned_df).select(*CUSTOMER_COLUMNS)


def clean_table(
    raw_df: DataFrame,
    output_dir: str | None = None,
    numeric_strategy: str = "median",
    text_strategy: str = "most_frequent",
    drop_columns: Sequence[str] = (),
    max_missing_fraction: float = defaults.MAX_MISSING_SHARE,
    unread: Sequence[str] = (),
) -> DataFrame:
    """Clean any raw customer table: names, repeats, types, the label if it has one, mostly empty columns and gaps.

    The ``drop_columns`` still tell rows apart, whereas ``unread`` ones are dropped before rows are compared.
    Writes ``processed`` as CSV, the raw ``unlabelled`` rows, and a ``report`` of what was removed.
    """
    spark = raw_df.sparkSession
    customers = cleaning.prepare_customers(raw_df, require_target=False, unread=unread)
    labelled_df = customers.labelled.drop(*drop_columns)
    imputation_plan = gaps.plan_imputation(
        labelled_df, numeric_strategy, text_strategy, max_missing_fraction
    )
    cleaned_df = imputation_plan.apply(labelled_df)
    dropped_columns = [
        name
        for name in cleaning.standardise_columns(raw_df).columns
        if name in (*imputation_plan.dropped, *unread)
    ]

    def write_unlabelled_and_report(output_path: str) -> None:
        unlabelled_df = write_parquet(customers.unlabelled, f"{output_path}/unlabelled")
        n_duplicates = raw_df.count() - labelled_df.count() - unlabelled_df.count()
        log.info(
            "Removed %d repeated rows and dropped the columns %s.",
            n_duplicates,
            dropped_columns,
        )
        create_local_dataframe(
            spark, [(n_duplicates, dropped_columns)], _REPORT_SCHEMA
        ).write.json(f"{output_path}/report")

    with publish(spark, output_dir, "clean_customers") as output_path:
        run_concurrently(
            spark,
            lambda: write_csv(cleaned_df, f"{output_path}/processed"),
            lambda: write_unlabelled_and_report(output_path),
        )
    return cleaned_df


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicates in the training, scoring and evaluation inputs."""
    # A redelivered snapshot gets a new id and load time, so exclude those columns from the comparison.
    ignored_columns = {
        "subscribers": (),
        "campaign_rows": ("row_id", "loaded_at"),
        "holdout_scores": (),
    }

    def build_report(table_name: str) -> DataFrame:
        counts_df = cleaning.count_duplicates(
            read_table(spark, data_dir, table_name).drop(*ignored_columns[table_name])
        )
        return counts_df.select(lit(table_name).alias("dataset"), "*")

    return reduce(DataFrame.unionByName, map(build_report, ignored_columns))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw totals that are not numeric and outcomes that are not valid labels, to be fixed upstream."""
    return cleaning.find_uncastable_values(read_table(spark, data_dir, "subscribers"))


def missing_value_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's missing values, whether cleaning drops or imputes it, and the fill value."""
    customers_df = inputs.load_labelled_customers(
        spark, data_dir, [*FEATURES, "agent_note"]
    )
    return gaps.build_imputation_report(
        customers_df, NUMERIC_FEATURES, [*TEXT_FEATURES, "agent_note"]
    )


def fill_with_other_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber twice, with mean and with zero imputation; missing text becomes ``unknown``."""
    subscribers_df = read_table(spark, data_dir, "subscribers").select(
        CUSTOMER_ID, *FEATURES
    )
    customers_df = stage_as_parquet(cleaning.cast_features(subscribers_df.distinct()))

    def impute(strategy: str) -> DataFrame:
        imputed_df = cleaning.with_all_features(
            gaps.plan_imputation(customers_df, strategy, "unknown").apply(customers_df)
        )
        return imputed_df.select(
            CUSTOMER_ID, lit(strategy).alias("numeric_strategy"), *FEATURES
        )

    return impute("mean").unionByName(impute("zero"))


def fill_within_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each scoring batch with that campaign's medians and modes."""
    campaign_df = read_table(spark, data_dir, "campaign_rows").select(
        "row_id", "campaign_id", *FEATURES
    )
    return gaps.impute_by_group(
        cleaning.cast_features(campaign_df),
        "campaign_id",
        NUMERIC_FEATURES,
        TEXT_FEATURES,
    )


def check_campaign_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate scoring rows against the record constraints and write them to ``valid`` and ``rejects``."""
    validated_df = validation.validate_rows(
        read_table(spark, data_dir, "campaign_rows")
    )
    with publish(spark, output_dir, "checked_rows") as output_path:
        run_concurrently(
            spark,
            lambda: validated_df.filter("is_valid")
            .drop("is_valid", "errors")
            .write.parquet(f"{output_path}/valid"),
            lambda: validated_df.filter("NOT is_valid")
            .drop("is_valid")
            .write.parquet(f"{output_path}/rejects"),
        )
    return validated_df.select("row_id", "is_valid", "errors")
