"""Read customer data from files, catalog tables or in-memory records."""

import os
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import InvalidInputError, NotFoundError
from holdfast.operators.validation import require_columns, require_rows
from holdfast.schema import REQUIRED_NAMES
from holdfast.session import create_local_dataframe
from holdfast.sources.csv_files import read_csv
from holdfast.sources.tables import load

Source = str | os.PathLike
Records = Mapping[str, Any] | Sequence[Mapping[str, Any]]

FORMATS = ("csv", "json", "parquet", "orc", "table")
_FORMAT_BY_SUFFIX = {
    "json": "json",
    "jsonl": "json",
    "parquet": "parquet",
    "orc": "orc",
}


def read_dataset(
    spark: SparkSession, source: Source, file_format: str | None = None
) -> DataFrame:
    """Read a dataset from a path, or from a catalog table if ``file_format`` is ``table``.

    If no format is given, it is inferred from the file extension and defaults to CSV.
    """
    source = os.fspath(source)
    file_format = file_format or _FORMAT_BY_SUFFIX.get(
        source.rstrip("/").rpartition(".")[2], "csv"
    )
    if file_format not in FORMATS:
        raise InvalidInputError(
            f"The format must be one of {FORMATS}, but is {file_format}."
        )
    if file_format == "table":
        if not spark.catalog.tableExists(source):
            raise NotFoundError(f"Dataset not found: {source}")
        return spark.table(source)
    if file_format == "csv":
        return read_csv(spark, source)
    return load(spark.read.format(file_format), source)


def ingest(
    spark: SparkSession,
    source: Source,
    file_format: str | None = None,
    required: Sequence[str] = REQUIRED_NAMES,
) -> DataFrame:
    """Read a dataset and validate that it is non-empty and has the ``required`` columns.

    Pass an empty ``required`` to skip the column check.
    """
    df = read_dataset(spark, source, file_format)
    require_rows(df, source)
    require_columns(df, required, source)
    return df


def from_records(spark: SparkSession, records: Records) -> DataFrame:
    """Convert a customer dict, or a list of them, to a DataFrame of string columns for scoring."""
    records = [records] if isinstance(records, Mapping) else records
    if not isinstance(records, Sequence) or not all(
        isinstance(record, Mapping) for record in records
    ):
        raise TypeError("Customers must be given as a dict or as a list of dicts.")
    names = list(dict.fromkeys(name for record in records for name in record))
    if not names:
        raise InvalidInputError("There are zero rows in the input.")
    rows = ([_as_text(record.get(name)) for name in names] for record in records)
    return create_local_dataframe(
        spark, rows, ", ".join(f"c{index} string" for index in range(len(names)))
    ).toDF(*names)


def _as_text(value: Any) -> str | None:
    return (
        None if value is None else str(int(value) if isinstance(value, bool) else value)
    )
