"""Streaming ingestion of the KYC change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyward.jobs.dimensions import merge_register_updates
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.store import TableStore
from tallyward.streaming import sink


def start_register_stream(
    updates: DataFrame,
    store: TableStore,
    settings: Settings = DEFAULTS,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge streaming updates, which may be out of order, into the existing account dimension."""

    def commit_batch(batch_df: DataFrame, step: str) -> None:
        merge_register_updates(batch_df, store, settings, step)

    return sink.start(updates, store, "register", commit_batch, interval=interval)
