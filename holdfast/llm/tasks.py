"""Helpers for running this package's Python code in Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from holdfast.session import apply_defaults, new_folder
from holdfast.sources import filesystem

# Scanning a batch uses about 30 times its size in memory.
_TASK_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024)}
_ROWS_PER_BATCH = 16_384
_ARCHIVE_NAME = "holdfast-tasks.zip"
_ARCHIVE_LOCK = Lock()

Batches = Iterator[pa.RecordBatch]


def text_bytes(text_col: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text_col, lit("")).cast("binary")


def map_texts(
    spark: SparkSession,
    func: Callable,
    result_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF; it receives a batch of texts as bytes and returns one value per text."""
    prepare(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(func(texts), arrow_type)

    return arrow_udf(process_batch, result_type)(text_bytes(text_col))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first making this package available on the executors."""
    prepare(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of each record batch as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_integer_batches(rows: Iterable[tuple], column_names: list[str]) -> Batches:
    """Convert tuples of 64-bit integers to a stream of record batches."""
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*batch_rows)], column_names
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size and ship the package to executors, which may not have it installed."""
    apply_defaults(spark, _TASK_DEFAULTS)
    with _ARCHIVE_LOCK:
        if not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            folder = new_folder(spark, "code")
            filesystem.create_file(
                spark, f"{folder}/{_ARCHIVE_NAME}", _build_package_archive()
            )
            filesystem.remove_at_exit(spark, folder)
            spark.sparkContext.addPyFile(f"{folder}/{_ARCHIVE_NAME}")


@cache
def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
