"""Ordered window calculations that stay parallel on skewed data.

A plain window sorts each group in one task, and adaptive execution cannot split it.
``with_window_measures`` range-partitions hot groups into consecutive slices, evaluates the window
within each slice, and uses one summary row per slice to carry results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.functions.logic import ColumnOrName, column, null_to_zero
from tallyward.operators.joins import join_null_safe
from tallyward.operators.skew import HotKeys, find_hot_keys
from tallyward.scratch import materialize

_SLICE = "_slice"


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int = 1,
    *,
    position: str | None = None,
) -> DataFrame:
    """Keep the first ``n`` rows per group, with a 1-based row number in ``position`` if given.

    Spark also applies the limit before the shuffle, so a hot group shuffles at most ``n`` rows
    from each task.
    """
    rank_column = position or "_position"
    ranked = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(F.col(rank_column) <= n)
    return top_rows if position else top_rows.drop(rank_column)


@dataclass(frozen=True)
class WindowMeasure:
    """A calculation for ``with_window_measures``. Build one with the factory functions below.

    Attributes:
        value: the input expression for each row.
        over_rows: computes the result over a window of rows.
        of_slice: aggregates a slice into its summary, given the value column and the sort key.
        over_slices: computes a slice's carry-over value from the summaries of the other slices.
        merge: combines the slice-local result with the carry-over value.
    """

    value: Column
    over_rows: Callable[[str, WindowSpec], Column]
    of_slice: Callable[[str, Column], Column]
    over_slices: Callable[[str, WindowSpec], Column]
    merge: Callable[[str, str], Column] = F.coalesce


def cumulative_sum(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the sum up to and including the current row. Null counts as zero."""
    return WindowMeasure(
        null_to_zero(value),
        over_rows=lambda name, window: F.sum(name).over(_cumulative_frame(window, 0)),
        of_slice=lambda name, position: F.sum(name),
        over_slices=lambda name, window: F.sum(name).over(
            _cumulative_frame(window, -1)
        ),
        merge=lambda local_sum, carry: F.col(local_sum) + null_to_zero(carry),
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the last non-null value up to and including the current row."""
    return WindowMeasure(
        column(value), _last_over_window, _last_of_slice, _lag_over_window
    )


def lag_non_null(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the last non-null value before the current row."""
    return WindowMeasure(
        column(value), _lag_over_window, _last_of_slice, _lag_over_window
    )


def lead_non_null(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the first non-null value after the current row."""
    return WindowMeasure(
        column(value), _lead_over_window, _first_of_slice, _lead_over_window
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``keys`` and sorted by ``order_by``.

    Args:
        rows: scanned several times, so it should come straight from a table; see
            ``skew.materialize_unless_tiny``.
        keys: the grouping columns. Null is treated as a regular key value.
        order_by: the sort key, ascending with nulls first. Ties are ordered arbitrarily but never
            split across slices, so it should be unique or nearly so.
        **measures: the measures to compute, keyed by output column name.
    """
    rows = rows.withColumns({name: measure.value for name, measure in measures.items()})
    # Slicing costs an extra pass, so only slice groups that exceed a full task's share of rows.
    hot_keys = find_hot_keys(rows, keys, task_share=1)
    if not hot_keys:
        return _compute_within_groups(rows, keys, order_by, measures)
    non_skewed = _compute_within_groups(
        rows.filter(~hot_keys.is_hot()), keys, order_by, measures
    )
    return non_skewed.unionByName(
        _compute_across_slices(
            rows.filter(hot_keys.is_hot()), hot_keys, order_by, measures
        )
    )


def _compute_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: m.over_rows(name, window) for name, m in measures.items()}
    )


def _compute_across_slices(
    rows: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    # Materialize because range bounds are sampled and both reads below must see the same slices.
    partitioned = rows.repartitionByRange(
        sum(hot_keys.pieces.values()), *hot_keys.keys, *order_by
    )
    sliced = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
    slice_keys = [*hot_keys.keys, _SLICE]
    carry_columns = {name: f"_carried_{name}" for name in measures}

    summaries = sliced.groupBy(*slice_keys).agg(
        *[
            m.of_slice(name, F.struct(*order_by)).alias(name)
            for name, m in measures.items()
        ]
    )
    slice_window = Window.partitionBy(*hot_keys.keys).orderBy(_SLICE)
    carry_values = summaries.select(
        *slice_keys,
        *[
            m.over_slices(name, slice_window).alias(carry_columns[name])
            for name, m in measures.items()
        ],
    )
    # The broadcast is small: at most one row per slice plus one per hot key, a few per shuffle partition.
    local_results = _compute_within_groups(sliced, slice_keys, order_by, measures)
    joined = join_null_safe(
        local_results, F.broadcast(carry_values), slice_keys, "inner"
    )
    merged_columns = {
        name: m.merge(name, carry_columns[name]) for name, m in measures.items()
    }
    return joined.withColumns(merged_columns).drop(_SLICE, *carry_columns.values())


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _last_over_window(name: str, window: WindowSpec) -> Column:
    return F.last(name, ignorenulls=True).over(_cumulative_frame(window, 0))


def _lag_over_window(name: str, window: WindowSpec) -> Column:
    return F.last(name, ignorenulls=True).over(_cumulative_frame(window, -1))


def _lead_over_window(name: str, window: WindowSpec) -> Column:
    # Use lead because an unbounded-following frame would be recomputed for every row.
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _last_of_slice(name: str, position: Column) -> Column:
    return F.max_by(name, F.when(F.col(name).isNotNull(), position))


def _first_of_slice(name: str, position: Column) -> Column:
    return F.min_by(name, F.when(F.col(name).isNotNull(), position))
