"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in the data folder."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from holdfast.errors import InvalidInputError, NotFoundError
from holdfast.schema import FEATURE_TYPES
from holdfast.session import apply_defaults
from holdfast.sources import filesystem

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_BYTES_PER_REPARTITION_TASK = 300 * 1024


def _to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


# Raw totalcharges is a string, because billing exports a blank for customers who have not been billed yet.
_RAW_FEATURES_DDL = _to_ddl({**FEATURE_TYPES, "totalcharges": "string"})

FITTED_VALUES_DDL = """
    scalers array<struct<feature string, fill_number double, center double, spread double>>,
    encoders array<struct<feature string, fill_text string, categories array<string>>>"""

SCHEMAS = {
    "subscribers": f"customerid string, {_RAW_FEATURES_DDL}, churn string, agent_note string",
    "extract_files": """
        file_id bigint, file_path string, feed string,
        exported_at timestamp_ntz, landed_at timestamp_ntz""",
    "extract_lines": "file_id bigint, line_no bigint, line_text string",
    "saved_models": f"""
        model_id bigint, model_name string, saved_at timestamp_ntz, {FITTED_VALUES_DDL},
        weights array<double>, intercept double""",
    "campaigns": "campaign_id bigint, campaign_name string, model_name string, threshold double",
    "campaign_rows": f"""
        row_id bigint, campaign_id bigint, customerid string,
        snapshot_at timestamp_ntz, loaded_at timestamp_ntz, {_to_ddl(FEATURE_TYPES)}""",
    "score_requests": """
        request_id bigint, caller_id bigint, received_at timestamp_ntz, logged_at timestamp_ntz,
        endpoint string, threshold_param string, payload string""",
    "tracked_runs": """
        run_id bigint, parent_run_id bigint, experiment string, run_name string, run_state string,
        started_at timestamp_ntz, ended_at timestamp_ntz,
        params array<struct<param_name string, param_value string>>""",
    "holdout_scores": "run_id bigint, customerid string, churned int, score double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Read an input table with its declared schema; columns missing from the files are null.

    CPU-intensive jobs can pass ``spread_by`` columns to repartition by if the table is a single small file.
    """
    path = table_path(data_dir, name)
    return spread(
        load(spark.read.format("parquet").schema(SCHEMAS[name]), path), path, spread_by
    )


def read_with_stored_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, for jobs that validate or preserve the source columns."""
    return load(spark.read.format("parquet"), table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Read a table's existing and new files as a stream; the streaming equivalent of :func:`read_table`."""
    path = table_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise NotFoundError(f"Dataset not found: {path}")
    apply_defaults(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.file_size(spark, path) is None:
        return reader.parquet(path)
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return spread(reader.parquet(f"{data_dir}/{{{name}.parquet}}"), path, spread_by)


def load(reader: DataFrameReader, path: str) -> DataFrame:
    """Call ``reader.load`` and apply the query defaults, raising library errors for a missing or empty path."""
    try:
        df = reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise NotFoundError(f"Dataset not found: {path}") from error
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise InvalidInputError(f"There are zero rows in {path}.") from error
        raise
    apply_defaults(df.sparkSession)
    return df


def spread(df: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Repartition a file that likely has one row group and would run as one task; larger tables are not shuffled."""
    size_bytes = filesystem.file_size(df.sparkSession, path) if columns else None
    if size_bytes is None or size_bytes > _ROW_GROUP_BYTES:
        return df
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _BYTES_PER_REPARTITION_TASK,
    )
    return df.repartition(n_partitions, *columns) if n_partitions > 1 else df
