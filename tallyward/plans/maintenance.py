"""Incremental table maintenance from ledger batches, register updates and market quotes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.times import temporal_literal
from tallyward.jobs import dimensions, incremental
from tallyward.operators import rates, register
from tallyward.operators.frames import alias_columns, union_all
from tallyward.operators.summary import SUMMARY_METRICS
from tallyward.operators.validation import QualityGateError
from tallyward.plans.books import Books, create_warehouse
from tallyward.settings import Settings
from tallyward.sources.store import TableWrite
from tallyward.sources.tables import read_table, read_tables
from tallyward.sources.warehouse import (
    ACCOUNTS,
    SUMMARY,
    fact_write,
    build_quarantine_write,
)

_REFRESH_REPORT_SCHEMA = (
    "batch_start date, run_status string, transactions_compiled long, rows_quarantined long, "
    "flagged_transaction_count long, high_priority_count long, structuring_flag_count long, "
    "total_volume_usd double"
)


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse and exports in quarterly batches and return the KPIs after each.

    This is the recurring job for an append-only ledger: only the new batch is validated and
    transformed. A batch that fails the quality gate changes nothing, and its KPIs are null.
    """
    sources = Books(spark, data_dir)
    target, reports = sources.new_target(), {}
    batches = list(incremental.split_by_quarter(sources.ledger).items())
    for batch_start, batch in batches + batches[-1:]:
        try:
            status, kpis = "PUBLISHED", incremental.refresh_warehouse(
                batch, batch_start, target
            )
        except QualityGateError:
            status, kpis = "HALTED", spark.range(1)
        metadata_cols = alias_columns(
            batch_start=temporal_literal(batch_start), run_status=F.lit(status)
        )
        reports[batch_start] = kpis.select("*", *metadata_cols)
    empty_df = spark.createDataFrame([], _REFRESH_REPORT_SCHEMA)
    return (
        union_all([empty_df, *reports.values()])
        .select(empty_df.columns)
        .orderBy("batch_start")
    )


def ledger_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger in quarterly batches, replay the last batch and return the load audit.

    Each load touches only its own batch, apart from looking up existing ids. Loads must be
    idempotent, so the replayed batch must have no effect.
    """
    sources = Books(spark, data_dir)
    target = sources.new_target()
    for batch_start, batch in _build_batches_with_retry(sources.ledger):
        incremental.load_ledger_batch(batch, batch_start, target)
    audit = target.store.read(incremental.LOAD_AUDIT)
    return (
        audit.filter(F.col("rows_received") > 0)
        .drop("cents_inserted")
        .orderBy("batch_start")
    )


def account_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account summary from quarterly fact batches, replaying the last batch.

    Totals are merged rather than recomputed. ``previous_priority`` holds the priority from before
    the account's latest batch.
    """
    sources = Books(spark, data_dir)
    store = create_warehouse(spark).store
    for batch_start, batch in _build_batches_with_retry(
        sources.slim_fact("received_at")
    ):
        incremental.merge_summary_batch(batch, batch_start, sources.accounts, store)
    summary = store.read(SUMMARY)
    return summary.select(
        "account_id", *SUMMARY_METRICS, "last_batch", "previous_priority"
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined rows with the updated register and rates, and return each outcome.

    Rows quarantined only for an account or currency that now exists are added to the fact table
    without a full rerun.
    """
    sources = Books(spark, data_dir)
    target = sources.new_target()
    fact_table_write = fact_write(sources.fact_by_account, by_account=True)
    target.store.commit(fact_table_write, build_quarantine_write(sources.quarantined))
    updated_target = replace(
        target, accounts=sources.updated_accounts, fx_rates=sources.updated_rates
    )
    return incremental.release_quarantine(updated_target)


def register_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the KYC change feed into the stored account dimension, and return the dimension.

    Each account takes the update with the latest effective time. Updates with an invalid rating
    are stored for review instead of being applied.
    """
    accounts, updates = read_tables(spark, data_dir, "accounts", "account_updates")
    warehouse = create_warehouse(spark)
    warehouse.store.commit(TableWrite(ACCOUNTS, accounts))
    dimensions.merge_register_updates(
        updates, warehouse.store, Settings.from_session(spark)
    )
    return warehouse.table(ACCOUNTS)


def register_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate duplicate and incomplete legacy records into one record per account.

    Used to prepare for a migration. Each column takes its first non-missing value, and
    ``has_conflict`` flags accounts for manual review.
    """
    legacy_accounts = read_table(spark, data_dir, "legacy_accounts")
    return dimensions.consolidate_register(
        legacy_accounts, create_warehouse(spark).store
    )


def fx_rates_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid quotes into the stored rates and return the outcome per currency.

    A stored rate is replaced only if the quote is newer, or if the rate or its date is missing.
    """
    fx_rates, quotes = read_tables(spark, data_dir, "fx_rates", "fx_quotes")
    store = create_warehouse(spark).store
    store.commit(TableWrite(dimensions.RATES, fx_rates))
    return dimensions.refresh_stored_rates(quotes, store)


def fx_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the FX feed for days without a usable quote, gaps and sudden rate jumps.

    A misplaced decimal point in one quote would move many transactions across the threshold.
    """
    return rates.check_feed_quality(read_table(spark, data_dir, "fx_quotes"))


def account_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the effective-dated history of account jurisdiction, rating and KYC status.

    Audits need to evaluate past decisions against what was known at the time.
    """
    accounts, updates = read_tables(spark, data_dir, "accounts", "account_updates")
    store = create_warehouse(spark).store
    return dimensions.rebuild_risk_history(
        accounts, updates, store, Settings.from_session(spark)
    )


def fact_point_in_time_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its account's risk attributes as of the transaction time.

    Unlike the fact table, this does not apply one register snapshot to the whole year. The
    attributes are null if the account did not exist at that time.
    """
    sources = Books(spark, data_dir)
    history = account_risk_history(spark, data_dir)
    return register.join_point_in_time_risk(sources.fact, history, sources.settings)


def fact_as_of_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction at the market rate as of its date and flag threshold crossings.

    Measures the false negatives and false positives caused by using one static rate per currency.
    """
    sources = Books(spark, data_dir)
    return rates.convert_at_market_rates(
        sources.fact, sources.ledger, sources.table("fx_quotes"), sources.settings
    )


def _build_batches_with_retry(rows: DataFrame) -> list[tuple[date, DataFrame]]:
    """Split ``rows`` into quarterly batches, repeating the last to simulate a scheduler retry.

    Empty input still produces an empty batch so that the tables are created.
    """
    batches = list(incremental.split_by_quarter(rows).items()) or [
        (date(1970, 1, 1), rows)
    ]
    return [*batches, batches[-1]]
