"""Replay historical data through a streaming job to backfill its tables and state."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyward.functions.logic import ColumnOrName, column
from tallyward.scratch import SPLITTABLE_PARQUET_OPTIONS


def split_into_ranges(
    df: DataFrame, order_col: ColumnOrName, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` by ``order_col`` into at most ``num_ranges`` contiguous, similar-size ranges."""
    order_col = column(order_col)
    fractions = [i / num_ranges for i in range(1, num_ranges)]
    quantiles = (
        fractions and df.agg(F.percentile_approx(order_col, fractions, 100)).first()[0]
    )
    if not quantiles:
        return [df]
    bounds = sorted(set(quantiles))
    inner_predicates = [
        (order_col > low) & (order_col <= high) for low, high in pairwise(bounds)
    ]
    return [
        df.filter(predicate)
        for predicate in (
            order_col <= bounds[0],
            *inner_predicates,
            order_col > bounds[-1],
        )
    ]


def replay(
    df: DataFrame,
    order_col: ColumnOrName,
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Write ``df`` to the landing directory in batches, running the job to completion after each.

    The job stops between batches and resumes from its checkpoint, as it would under a scheduler.

    Args:
        df: the historical data.
        order_col: a non-null numeric column that defines the arrival order.
        landing_dir: a new directory for the stream to read.
        start_query: starts the job on the stream. The query must stop once it has processed all
            available data.
        num_batches: the target number of batches.
    """
    for batch_df in split_into_ranges(df, order_col, num_batches):
        batch_df.write.options(**SPLITTABLE_PARQUET_OPTIONS).mode("append").parquet(
            landing_dir
        )
        stream = df.sparkSession.readStream.schema(df.schema).parquet(landing_dir)
        start_query(stream).awaitTermination()
