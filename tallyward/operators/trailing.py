"""Sums over a trailing time window, in linear time regardless of how many rows it contains.

A sliding frame re-aggregates all its rows each time it moves, so each sum is instead computed as
the difference of two running totals. Hot keys, which are split across partitions, use a sweep line:
each value is added on entering the window and subtracted on leaving, so one running total is enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.logic import null_to_zero
from tallyward.functions.times import to_micros
from tallyward.operators.ordered import with_window_measures, cumulative_sum
from tallyward.operators.skew import find_hot_keys


class TrailingSum(NamedTuple):
    """The sum of ``value`` over the last ``length`` microseconds."""

    value: Column
    length: int


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str | None = None,
    **sums: TrailingSum,
) -> DataFrame:
    """Add per-group sums over ``(txn_time - length, txn_time]`` to each row.

    Args:
        rows: input with a ``txn_time`` column, read directly from a table; see
            ``ordered.with_window_measures``.
        keys: the grouping columns.
        row_id: a unique column. Required if rows in a group can share a timestamp; tied rows are
            all included in each other's window.
        **sums: the sums to compute, by output column name.
    """
    hot_keys = find_hot_keys(rows, keys, task_share=1)
    if not hot_keys:
        return _sum_by_cumulative_difference(rows, keys, sums)
    non_hot_sums = _sum_by_cumulative_difference(
        rows.filter(~hot_keys.is_hot()), keys, sums
    )
    return non_hot_sums.unionByName(
        _sum_by_sweep_line(rows.filter(hot_keys.is_hot()), keys, row_id, sums)
    )


def _sum_by_cumulative_difference(
    rows: DataFrame, keys: Sequence[str], sums: dict[str, TrailingSum]
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("_at")

    def running_total(name: str, offset_micros: int) -> Column:
        frame = window_spec.rangeBetween(Window.unboundedPreceding, -offset_micros)
        return null_to_zero(F.sum(name).over(frame))

    values = {name: spec.value for name, spec in sums.items()}
    totals = {
        name: running_total(name, 0) - running_total(name, spec.length)
        for name, spec in sums.items()
    }
    window_input = rows.withColumns({**values, "_at": to_micros("txn_time")})
    return window_input.withColumns(totals).drop("_at")


def _sum_by_sweep_line(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str | None,
    sums: dict[str, TrailingSum],
) -> DataFrame:
    # Explode each row into an entry event (age 0) and an exit event per window length. If timestamps
    # can tie, an extra event (age -1) reads the totals after all tied rows have entered.
    output_age = -1 if row_id else 0
    event_ages = sorted({output_age, 0, *(spec.length for spec in sums.values())})
    age = F.col("_age")
    events = (
        rows.withColumn("_at", to_micros("txn_time"))
        .withColumn("_age", F.explode(F.lit(event_ages)))
        .withColumn("_at", F.col("_at") + F.greatest(age, F.lit(0)))
    )
    running_totals = {
        name: cumulative_sum(F.when(age == 0, value).when(age == length, -value))
        for name, (value, length) in sums.items()
    }
    order_by = ["_at", -age, row_id] if row_id else ["_at", -age]
    return (
        with_window_measures(events, keys, order_by, **running_totals)
        .filter(age == output_age)
        .drop("_at", "_age")
    )
