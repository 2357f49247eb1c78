"""Skew-resistant running totals and row numbers for groups of any size.

A window partitioned by the group key would sort the largest group in one task. To avoid this, large
groups are range-partitioned into slices using sampled boundaries. Each slice computes its own
running totals and adds the sum of the preceding slices as an offset. Sampling affects only the
partitioning: the result is the same for any choice of boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, get, lit, max_by, struct

from holdfast import defaults
from holdfast.operators.search import SortedRows
from holdfast.session import checkpoint

SLICE_ROWS_SETTING = "spark.holdfast.ordering.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# The slice size is increased for tables that would otherwise exceed this many slices.
MAX_SLICES_SETTING = "spark.holdfast.ordering.maxSlices"
DEFAULT_MAX_SLICES = 16_384

_SAMPLES_PER_SLICE = 40
_GROUP = "_group"
_PLACE = "_place"
_SLICE = "_slice"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group total ``<name>_total`` for each amount.

    ``order_by`` sorts ascending with nulls first and must be unique within a group. Amounts must be
    non-null. Null keys are treated as a regular group. ``df`` should be materialized, because it is
    also sampled for slice boundaries.
    """
    group_key = struct(*keys)
    sort_key = struct(group_key.alias("group"), struct(*order_by).alias("order"))
    boundaries = _choose_slice_boundaries(df, sort_key)
    if boundaries is None:
        return _with_window_totals(df, keys, order_by, amounts)

    keyed_df = df.withColumn(_PLACE, sort_key)
    sliced_df = boundaries.count_leading(
        keyed_df, _SLICE, lambda boundary: boundary <= col(_PLACE)
    ).drop(_PLACE)
    lower_group, upper_group = (
        get(boundaries.column("group"), col(_SLICE) + offset) for offset in (-1, 0)
    )
    split_groups_df = sliced_df.filter(
        (lower_group == group_key) | (upper_group == group_key)
    )
    # Safe to broadcast: a group with k boundaries has k + 1 slices, so there are at most two rows per boundary.
    offsets_df = broadcast(
        _compute_slice_offsets(split_groups_df, keys, amounts)
        .withColumn(_GROUP, group_key)
        .drop(*keys)
    )

    totals = {}
    for name in amounts:
        totals[f"{name}_so_far"] = expr(f"{name}_so_far + coalesce(_before.{name}, 0)")
        totals[f"{name}_total"] = expr(f"coalesce(_whole.{name}, {name}_total)")
    # Wrapping the join keys in a struct makes the join null-safe.
    slice_totals_df = _with_window_totals(
        sliced_df, [*keys, _SLICE], order_by, amounts
    ).withColumn(_GROUP, group_key)
    return (
        slice_totals_df.join(offsets_df, [_GROUP, _SLICE], "left")
        .withColumns(totals)
        .drop(*offsets_df.columns)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group, ascending by ``order_by``."""
    numbered_df = with_running_totals(checkpoint(df), keys, order_by, {name: lit(1)})
    return numbered_df.withColumnRenamed(f"{name}_so_far", name).drop(f"{name}_total")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Nulls sort first.

    Partial aggregation limits the shuffle to one row per key per task, regardless of key skew.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    max_rows_df = df.groupBy(*keys).agg(
        max_by(values, struct(*order_by)).alias("_winner")
    )
    return max_rows_df.select(*keys, "_winner.*")


def _choose_slice_boundaries(df: DataFrame, sort_key: Column) -> SortedRows | None:
    """Return sampled boundaries for groups larger than one slice, or ``None`` if no group needs splitting."""
    n_rows = df.count()
    configured_slice_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    max_slices = int(
        df.sparkSession.conf.get(MAX_SLICES_SETTING, str(DEFAULT_MAX_SLICES))
    )
    slice_rows = max(configured_slice_rows, n_rows // max_slices)
    if n_rows < 2 * slice_rows:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    sample_df = (
        df.select(sort_key.alias("place"))
        .select("place.*")
        .sample(samples_per_slice / slice_rows, defaults.SEED)
    )
    group_window = Window.partitionBy("group")
    row_number = F.row_number().over(group_window.orderBy("order"))
    n_samples = count("*").over(group_window)
    # A remainder smaller than half a slice is merged into the preceding slice.
    is_boundary = (row_number % samples_per_slice == 0) & (
        2 * (n_samples - row_number) >= samples_per_slice
    )
    boundaries = SortedRows.of(
        sample_df.withColumn("is_cut", is_boundary).filter("is_cut").drop("is_cut")
    )
    return boundaries if boundaries.entries else None


def _with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            f"{name}_so_far": F.sum(amount).over(running_frame)
            for name, amount in amounts.items()
        }
        | {
            f"{name}_total": F.sum(amount).over(full_frame)
            for name, amount in amounts.items()
        }
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """For each slice, sum the preceding slices in its group (``_before``) and the entire group (``_whole``)."""
    slice_sums_df = sliced_df.groupBy(*keys, _SLICE).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE)

    def sum_amounts_through(frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return struct(*(F.sum(name).over(frame).alias(name) for name in amounts))

    return slice_sums_df.select(
        *keys,
        _SLICE,
        sum_amounts_through(-1).alias("_before"),
        sum_amounts_through(Window.unboundedFollowing).alias("_whole"),
    )
