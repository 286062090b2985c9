"""Maintain the stored account register and FX rates. Invalid records are saved for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators import rates, register
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources import warehouse
from tallyward.sources.store import TableStore, TableWrite

INVALID_UPDATES = "unusable_account_updates"
RISK_HISTORY = "dim_account_history"
CONSOLIDATED = "consolidated_accounts"
UNIDENTIFIED = "unidentified_account_records"
RATES = "fx_rates"
REFRESH_LOG = "fx_refresh_outcomes"
INVALID_QUOTES = "unusable_fx_quotes"


def merge_register_updates(
    updates: DataFrame,
    store: TableStore,
    settings: Settings = DEFAULTS,
    step: str | None = None,
) -> None:
    """Merge inserts, updates and deletes into the account dimension, writing only changed rows.

    Each row tracks the update that produced it, and deleted accounts leave a tombstone, so
    duplicate and stale out-of-order updates are no-ops.
    """
    latest_updates = register.get_latest_updates(updates, settings)
    stored_accounts = store.read(warehouse.ACCOUNTS, near=updates.select("account_id"))
    changes = register.drop_stale_updates(latest_updates, stored_accounts)
    invalid_updates = updates.filter(~register.is_usable_update(settings)).distinct()
    store.commit(
        TableWrite(warehouse.ACCOUNTS, changes, "upsert", keys=["account_id"]),
        TableWrite(INVALID_UPDATES, invalid_updates, "upsert", keys=["update_id"]),
        step=step,
    )


def rebuild_risk_history(
    accounts: DataFrame,
    updates: DataFrame,
    store: TableStore,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild, store and return the history dimension from the initial accounts and all updates."""
    store.commit(
        TableWrite(
            RISK_HISTORY, register.build_risk_history(accounts, updates, settings)
        )
    )
    return store.read(RISK_HISTORY)


def consolidate_register(extract: DataFrame, store: TableStore) -> DataFrame:
    """Store and return one record per account. Records with a null id are stored separately."""
    store.commit(
        TableWrite(CONSOLIDATED, register.consolidate_accounts(extract)),
        TableWrite(UNIDENTIFIED, extract.filter(F.col("account_id").isNull())),
    )
    return store.read(CONSOLIDATED)


def refresh_stored_rates(quotes: DataFrame, store: TableStore) -> DataFrame:
    """Upsert the latest valid quotes into the stored rates and return the outcome per currency."""
    refreshed = rates.refresh_rates(store.read(RATES), quotes)
    changes = refreshed.filter(F.col("outcome") != "kept").drop("outcome")
    invalid_quotes = quotes.filter(~rates.is_usable_quote()).distinct()
    store.commit(
        TableWrite(RATES, changes, "upsert", keys=["currency"]),
        TableWrite(INVALID_QUOTES, invalid_quotes, "upsert", keys=["quote_id"]),
        TableWrite(REFRESH_LOG, refreshed),
    )
    return store.read(REFRESH_LOG)
