"""Incrementally merge batch aggregates into stored aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import null_to_zero
from tallyward.operators.joins import join_null_safe


def merge_aggregates(
    batch: DataFrame,
    stored: DataFrame | None,
    keys: Sequence[str],
    added: Iterable[str],
    greatest: Iterable[str] = (),
) -> DataFrame:
    """Return the updated aggregates for the keys present in a batch.

    Args:
        batch: the batch's aggregates, one row per key.
        stored: the existing aggregates, one row per key, or None before the first batch.
        keys: join keys, compared with null-safe equality.
        added: columns merged by summing.
        greatest: columns merged by taking the maximum.
    """
    if stored is None:
        return batch
    stored_values = F.col("_stored")
    merged_cols = {
        name: F.col(name) + null_to_zero(stored_values[name]) for name in added
    }
    merged_cols |= {name: F.greatest(name, stored_values[name]) for name in greatest}
    existing = stored.select(*keys, F.struct(*merged_cols).alias("_stored"))
    return (
        join_null_safe(batch, existing, keys, "left")
        .withColumns(merged_cols)
        .drop("_stored")
    )
