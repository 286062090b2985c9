"""Reconciliations between sources, stages and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import reconciliation
from tallyward.operators.fact import build_fact_from_raw
from tallyward.operators.register import consolidate_accounts
from tallyward.operators.summary import account_summary
from tallyward.plans.books import Books
from tallyward.sources.tables import read_tables


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts and amounts against the fact table and quarantine, per currency.

    The three sets of totals are computed separately, and the query fails if they do not balance.
    """
    sources = Books(spark, data_dir)
    return reconciliation.reconcile_ledger(
        sources.ledger, sources.fact, sources.quarantined
    )


def register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched accounts and field mismatches between the current and legacy registers.

    Lists the differences to resolve before retiring the legacy register.
    """
    accounts, legacy_accounts = read_tables(
        spark, data_dir, "accounts", "legacy_accounts"
    )
    return reconciliation.reconcile_registers(
        accounts, consolidate_accounts(legacy_accounts)
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose priority would change in a rerun with the updated register and rates.

    Previews the effect of new reference data before it is published. A change in volume alone is
    not listed.
    """
    sources = Books(spark, data_dir)
    new_fact = build_fact_from_raw(
        sources.ledger,
        sources.updated_accounts,
        sources.updated_rates,
        sources.settings,
    )
    new_summary = account_summary(new_fact, sources.updated_accounts)
    return reconciliation.compare_summaries(sources.summary, new_summary)
