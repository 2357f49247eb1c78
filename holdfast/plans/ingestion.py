"""Jobs that take in delivered CSV files and keep the raw customer table."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from holdfast.errors import InvalidInputError, MissingColumnsError
from holdfast.operators import deliveries, merging
from holdfast.operators.deliveries import Deliveries
from holdfast.plans import inputs
from holdfast.schema import CUSTOMER_ID, REQUIRED_NAMES
from holdfast.session import (
    checkpoint,
    run_concurrently,
    stage_as_parquet,
    write_parquet,
)
from holdfast.sources import csv_files
from holdfast.sources.datasets import Source
from holdfast.sources.outputs import VersionedFolder, resolve_output_folder, publish
from holdfast.sources.tables import read_table


def ingest_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    required: Sequence[str] = REQUIRED_NAMES,
) -> DataFrame:
    """Validate each delivered file against the required columns and summarise the accepted files.

    Writes ``audit``, with one row per file, and ``refused_files``, with the rejection reasons.
    """
    return _write_audit(
        Deliveries.judge(*inputs.read_extracts(spark, data_dir), required), output_dir
    )


def ingest_path(
    spark: SparkSession,
    path: Source,
    output_dir: str | None = None,
    required: Sequence[str] = REQUIRED_NAMES,
) -> DataFrame:
    """Ingest a CSV file or folder as in :func:`ingest_extracts`, raising an error if its only file is rejected."""
    validated = Deliveries.judge(
        *csv_files.read_deliveries(spark, os.fspath(path)), required
    )
    audit_df = _write_audit(validated, output_dir, keep=["file_path"])
    audit_rows = audit_df.take(2)
    if len(audit_rows) == 2 or audit_rows and audit_rows[0].outcome == deliveries.OK:
        return audit_df
    if audit_rows and audit_rows[0].outcome == deliveries.MISSING_COLUMNS:
        raise MissingColumnsError(audit_rows[0].missing_columns, path)
    csv_files.require_well_formed(validated)
    raise InvalidInputError(f"There are zero rows in {path}.")


def load_raw_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append uncleaned rows from accepted deliveries to the raw zone and return its full contents.

    Each run commits its ``rows`` and ``loaded_files`` together and skips files recorded by
    previous runs, so no file is loaded twice or partially.
    """
    raw_zone = VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, "raw_zone")
    )
    with raw_zone.append() as folder:
        validated = _validate_new_files(
            spark,
            data_dir,
            raw_zone.read_all("loaded_files") if raw_zone.next_number() else None,
        )
        raw_df = deliveries.extract_raw_customers(validated)
        raw_df.write.parquet(f"{folder}/rows")
        validated.accepted().select("file_id").write.parquet(f"{folder}/loaded_files")
    return raw_zone.read_all("rows", raw_df.schema)


def upsert_customer_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the subscribers and the accepted deliveries into the stored customer table.

    Each run commits a whole new ``customers`` table, with ``rows_without_id``, ``refused_files`` and
    ``merged_files`` beside it; until then readers see the table before. It parses only the files
    that are not merged yet, and takes the subscribers as they are now, so it ends like a first run would.
    """
    store = VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, "customer_table")
    )
    next_version = store.next_number()

    def read_previous(table: str) -> DataFrame:
        return spark.read.parquet(f"{store.version(next_version - 1)}/{table}")

    validated = _validate_new_files(
        spark, data_dir, read_previous("merged_files") if next_version else None
    )
    updates_df = stage_as_parquet(
        deliveries.extract_raw_customers(validated, keep=["exported_at"])
    )
    merged_files_df = validated.accepted().select("file_id")
    if next_version:
        previous_updates_df = (
            read_previous("customers").dropna(subset=["file_id"]).drop("in_base")
        )
        updates_df = updates_df.unionByName(previous_updates_df).unionByName(
            read_previous("rows_without_id")
        )
        merged_files_df = merged_files_df.union(read_previous("merged_files"))
    base_df = merging.to_customer_table(read_table(spark, data_dir, "subscribers"))
    merged_df = merging.upsert_customers(
        base_df, updates_df.dropna(subset=[CUSTOMER_ID])
    )
    with store.new_version(next_version) as folder:
        customers_df, *_ = run_concurrently(
            spark,
            lambda: write_parquet(merged_df, f"{folder}/customers"),
            lambda: updates_df.filter(isnull(CUSTOMER_ID)).write.parquet(
                f"{folder}/rows_without_id"
            ),
            lambda: validated.refused().write.parquet(f"{folder}/refused_files"),
            lambda: merged_files_df.write.parquet(f"{folder}/merged_files"),
        )
    return merging.with_change_type(customers_df)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's type and role, which shows where numbers arrive as text."""
    return deliveries.column_types(*inputs.read_extracts(spark, data_dir))


def standardise_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the column names of each delivered file and flag any resulting name collisions."""
    return deliveries.standard_headers(*inputs.read_extracts(spark, data_dir))


def check_scoring_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file can be scored, with its missing features and extra columns."""
    return deliveries.scoring_columns(*inputs.read_extracts(spark, data_dir))


def export_customers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the subscribers as CSV and return the data read back from the exported files."""
    subscribers_df = read_table(spark, data_dir, "subscribers", spread_by=[CUSTOMER_ID])
    with publish(spark, output_dir, "customers_csv") as folder:
        csv_files.write_csv(subscribers_df, folder)
    return csv_files.read_written_csv(spark, folder, subscribers_df.schema)


def _validate_new_files(
    spark: SparkSession, data_dir: str, processed_files_df: DataFrame | None
) -> Deliveries:
    """Validate the files in the manifest, skipping those processed by previous runs."""
    files_df, lines_df = inputs.read_extracts(spark, data_dir)
    if processed_files_df is None:
        return Deliveries.judge(files_df, lines_df)
    files_df = checkpoint(files_df.join(processed_files_df, "file_id", "left_anti"))
    return Deliveries.judge(files_df, deliveries.prune_lines(files_df, lines_df))


def _write_audit(
    validated: Deliveries, output_dir: str | None, keep: Sequence[str] = ()
) -> DataFrame:
    spark = validated.lines.sparkSession
    with publish(spark, output_dir, "ingestion") as folder:
        audit_df, _ = run_concurrently(
            spark,
            lambda: write_parquet(
                deliveries.audit_deliveries(validated, keep), f"{folder}/audit"
            ),
            lambda: validated.refused().write.parquet(f"{folder}/refused_files"),
        )
    return audit_df
