"""Spark session setup and helpers for materialising intermediate results in the checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import ConfigurationError
from holdfast.sources import filesystem

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_JOBS = 8

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single class loader and a larger codegen cache let all jobs and micro-batches reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

QUERY_DEFAULTS = {
    # The JVM does not JIT-compile methods above this size, which makes wide projections about 10x slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str = "holdfast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings; master and resources are left to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**STARTUP_SETTINGS, **QUERY_DEFAULTS, **(settings or {})}
    ).getOrCreate()


def apply_defaults(
    spark: SparkSession, settings: Mapping[str, str] = QUERY_DEFAULTS
) -> list[str]:
    """Apply any settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``, setting it if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlparse(configured_dir).path.rstrip(
            "/"
        ) + "/" not in unquote(current_dir):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` like :func:`checkpoint`, but as Parquet to allow column pruning on wide data.

    The staging folder is deleted when the application exits.
    """
    folder = new_folder(df.sparkSession, "staged")
    staged_df = write_parquet(df, folder)
    filesystem.remove_at_exit(df.sparkSession, folder)
    return staged_df


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back to avoid recomputation."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or fitted values, via Arrow so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that their short stages share cluster resources."""
    shared_folder(spark)
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
