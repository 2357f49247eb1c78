"""Tests for ``assert_same_rows``, the table comparison helper that most other tests rely on."""

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows

ROWS = [
    {"id": 1, "rate": 0.5, "slots": [1.0, 0.0]},
    {"id": 2, "rate": None, "slots": []},
]


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows(
        pa.Table.from_pylist(ROWS),
        pa.Table.from_pylist([ROWS[1], ROWS[0] | {"rate": 0.5 + 1e-14}]),
    )


@pytest.mark.parametrize(
    "other",
    [
        ROWS[:1],
        [*ROWS, ROWS[1]],
        [ROWS[0] | {"rate": 0.500001}, ROWS[1]],
        [ROWS[0] | {"slots": [0.0, 1.0]}, ROWS[1]],
        [ROWS[0], ROWS[1] | {"rate": 0.0}],
        [ROWS[0], ROWS[1] | {"slots": None}],
        [row | {"id": float(row["id"])} for row in ROWS],
        [row | {"extra": 1} for row in ROWS],
    ],
)
def test_detects_row_count_value_and_schema_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.Table.from_pylist(ROWS), pa.Table.from_pylist(other))
