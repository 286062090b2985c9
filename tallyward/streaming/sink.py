"""A streaming sink that commits each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyward.scratch import materialize, temporary_tables
from tallyward.sources.store import TableStore

# Use RocksDB: the state holds every transaction ID ever seen and would not fit in executor heaps.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    store: TableStore,
    name: str,
    commit_batch: Callable[[DataFrame, str], None],
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint under the store's root.

    After a failure, Spark replays the last micro-batch. If that batch was already committed, it is
    still evaluated to update Spark's own state, but is not committed again.

    Args:
        stream: the streaming DataFrame.
        store: the store for the output tables and the checkpoint.
        name: a unique name among the queries that write to the store.
        commit_batch: takes a batch and a step name, and commits its writes under that step. The
            batch is already materialized, so it can be reread and joined with adaptive execution.
        prepare: a transformation applied to each batch before it is materialized.
        interval: the trigger interval, such as ``"1 minute"``. If omitted, the query processes all
            available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = f"{name}/{batch_id}"
        with temporary_tables():
            materialized_df = materialize(prepare(batch_df), store.spark)
            if not store.is_done(step):
                commit_batch(materialized_df, step)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_default_conf(stream.sparkSession, STATE_STORE_SETTINGS):
        return writer.option(
            "checkpointLocation", f"{store.root}/checkpoints/{name}"
        ).start()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
