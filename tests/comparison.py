"""Helpers for running DuckDB SQL over a data directory and comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from holdfast.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, within floating-point tolerance."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not differences, f"(actual, expected): {differences} in {actual_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: dict) -> tuple[str, str]:
    exact_values = [
        value for value in row.values() if not isinstance(value, float | list)
    ]
    return repr(exact_values), repr(
        [f"{value:.6g}" for value in row.values() if isinstance(value, float)]
    )


def _is_close(actual: object, expected: object) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    if isinstance(actual, dict):
        return actual.keys() == expected.keys() and _is_close(
            list(actual.values()), list(expected.values())
        )
    if isinstance(actual, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected
