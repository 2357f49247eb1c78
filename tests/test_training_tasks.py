"""Tests for how training rows are partitioned across tasks."""

import pytest

from holdfast.operators.training import _MIN_ROWS_PER_TREE_TASK, _n_tasks


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"),
    [(2, 1), (80_000, 9), (800_000, 12), (8_000_000, 24), (800_000_000, 2292)],
)
def test_partition_size_scales_before_task_count(n_rows, n_tasks):
    assert _n_tasks(n_rows, _MIN_ROWS_PER_TREE_TASK) == n_tasks
