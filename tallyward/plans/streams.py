"""Streaming jobs that replay historical data in micro-batches, with restarts in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.jobs import ledger_batches
from tallyward.jobs.ledger_batches import Feed
from tallyward.operators.summary import SUMMARY_METRICS
from tallyward.plans.books import Books, create_warehouse
from tallyward.settings import Settings
from tallyward.sources.store import TableStore, TableWrite
from tallyward.sources.tables import read_table, read_tables
from tallyward.sources.warehouse import ACCOUNTS, FACT, FLAGS, SUMMARY
from tallyward.streaming.csv_files import LOADED_FILES, start_csv_ingest
from tallyward.streaming.ledger import (
    DAILY_QUALITY,
    start_ledger_stream,
    start_quality_monitor,
)
from tallyward.streaming.register import start_register_stream
from tallyward.streaming.replay import replay

# Ledger columns that are not needed for validation or account metrics.
_DESCRIPTIVE_COLUMNS = ("transaction_type", "received_at", "memo")


def stream_ledger_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger into the fact and quarantine tables, and return the fact rows.

    The output matches the batch job regardless of late-arriving duplicates or stream restarts.
    """
    store = _replay_ledger(Books(spark, data_dir), ledger_batches.feed_fact)
    return store.read(FACT).select(
        "ledger_seq",
        "transaction_id",
        "account_id",
        "txn_time",
        "jurisdiction",
        "amount_usd",
        "is_large_transaction",
        "is_high_risk_counterparty",
        "is_high_risk_jurisdiction_account",
    )


def stream_account_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update account totals and priorities from the ledger stream and return the final state.

    Each micro-batch writes only the accounts it affects. Priorities can move up or down.
    """
    sources = Books(spark, data_dir)
    store = _replay_ledger(
        sources, ledger_batches.feed_account_summary, without=_DESCRIPTIVE_COLUMNS
    )
    return store.read(SUMMARY).select("account_id", *SUMMARY_METRICS, "last_ledger_seq")


def stream_structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert structuring alerts from the ledger stream and return the current alerts.

    An alert is raised in the micro-batch in which the rule first matches. A late-arriving row can
    move the alert's window earlier or increase its count and total.
    """
    sources = Books(spark, data_dir)
    store = _replay_ledger(
        sources, ledger_batches.feed_structuring_alerts, without=_DESCRIPTIVE_COLUMNS
    )
    return store.read(FLAGS)


def stream_daily_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily exposure per jurisdiction from rows that arrive within 72 hours.

    Totals older than three days stay fixed for dashboard users. Rows that arrive later or have no
    date are stored separately.
    """
    store = _replay_ledger(Books(spark, data_dir), ledger_batches.feed_daily_exposure)
    return store.read(ledger_batches.DAILY_EXPOSURE).select(
        "txn_date",
        "jurisdiction",
        "row_count",
        "total_volume_usd",
        "large_transaction_count",
        "high_risk_counterparty_count",
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues and late arrivals in the ledger stream by date received.

    Shows when a feed started failing, without waiting for the next batch run.
    """
    sources = Books(spark, data_dir)
    target = sources.new_target()
    replay(
        sources.ledger.drop("transaction_type", "counterparty_country", "memo"),
        "ledger_seq",
        _landing_dir(target.store),
        lambda stream: start_quality_monitor(stream, target, profile=sources.ledger),
    )
    return target.store.read(DAILY_QUALITY)


def stream_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the KYC change feed in arrival order and return the final register.

    Updates arrive out of order. A stale or duplicate update never overwrites a newer one or
    restores a deleted account.
    """
    accounts, updates = read_tables(spark, data_dir, "accounts", "account_updates")
    warehouse = create_warehouse(spark)
    warehouse.store.commit(TableWrite(ACCOUNTS, accounts))
    replay(
        updates,
        "update_id",
        _landing_dir(warehouse.store),
        lambda stream: start_register_stream(
            stream, warehouse.store, Settings.from_session(spark)
        ),
    )
    return warehouse.table(ACCOUNTS)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files as they arrive, in any order, and return a load summary per file.

    Each file is loaded once, and the summary lets its sender confirm what was accepted.
    """
    store = create_warehouse(spark).store
    replay(
        read_table(spark, data_dir, "ledger_csv"),
        F.hash("file_name"),
        _landing_dir(store),
        lambda stream: start_csv_ingest(stream, store),
    )
    return store.read(LOADED_FILES)


def _replay_ledger(
    sources: Books, feed: Feed, without: tuple[str, ...] = ()
) -> TableStore:
    target = sources.new_target()
    replay(
        sources.ledger.drop(*without),
        "ledger_seq",
        _landing_dir(target.store),
        lambda stream: start_ledger_stream(
            stream, target, [feed], profile=sources.ledger
        ),
    )
    return target.store


def _landing_dir(store: TableStore) -> str:
    return f"{store.root}/landing"
