"""Data quality validation reports, drill-downs and quarantine outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward import schemas
from tallyward.jobs.compliance import QUARANTINED
from tallyward.operators import joins, profiling, quarantine, validation
from tallyward.operators.frames import union_all
from tallyward.plans.books import Books, create_warehouse
from tallyward.settings import Settings
from tallyward.sources.store import TableWrite
from tallyward.sources.tables import read_table, read_tables


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the ten validation checks on the raw sources.

    All checks run even if one fails, so every problem in a batch is reported at once.
    """
    return _build_validation_report(spark, data_dir).drop("detail").orderBy("check_no")


def validation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a readable audit message per check, with the overall verdict on the raw sources.

    The verdict is INVALID if any critical check fails. Warnings do not affect it.
    """
    messages = validation.with_messages(_build_validation_report(spark, data_dir))
    return messages.select("check_no", "status", "detail", "verdict").orderBy(
        "check_no"
    )


def validation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks that fail on the raw sources, with their severity.

    Intended for alerting: an empty result means that all checks passed.
    """
    failed = validation.get_failed_checks(_build_validation_report(spark, data_dir))
    return failed.select("check_no", "check_name", "severity", "failing_count").orderBy(
        "check_no"
    )


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids, distinguishing resends from conflicting records.

    A resend is harmless after deduplication. A conflict means that a real payment may have been
    quarantined.
    """
    return profiling.find_duplicate_transaction_ids(
        read_table(spark, data_dir, "ledger")
    )


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger account ids and currencies with no match in the register or the FX rates.

    Returns one row per distinct raw value, so a padded id or a new currency can be fixed once
    instead of row by row.
    """
    sources = Books(spark, data_dir)
    lookups = {"account_id": sources.accounts, "currency": sources.fx_rates}
    return union_all(
        profiling.find_unmatched_values(sources.ledger, lookup, join_key)
        for join_key, lookup in lookups.items()
    )


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ledger rows whose account id has no match in the register.

    Gives the register's owners row-level detail; ``unmatched_references`` has the counts per id.
    """
    sources = Books(spark, data_dir)
    orphans = joins.anti_join(sources.ledger, sources.accounts, "account_id")
    return orphans.select(
        "ledger_seq", "transaction_id", "account_id", "txn_time", "received_at"
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside the allowed codes in both registers and the ledger.

    Rules match codes exactly, so a rating such as ``low`` would otherwise silently go unscored.
    Null counts as a violation.
    """
    register_domains = {
        "risk_rating": Settings.from_session(spark).valid_risk_ratings,
        "account_type": schemas.ACCOUNT_TYPES,
        "kyc_status": schemas.KYC_STATUSES,
    }
    domains = {
        "accounts": register_domains,
        "legacy_accounts": register_domains,
        "ledger": {"transaction_type": schemas.TRANSACTION_TYPES},
    }
    tables = read_tables(spark, data_dir, *domains)
    return union_all(
        map(profiling.domain_violations, tables, domains, domains.values())
    )


def null_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every column in the registers, the ledger and the FX rates.

    Applies the KYC check's threshold to all columns to detect feeds that have become incomplete.
    """
    names = ("accounts", "legacy_accounts", "ledger", "fx_rates")
    tables = read_tables(spark, data_dir, *names)
    settings = Settings.from_session(spark)
    return union_all(
        profiling.compute_null_rates(*pair, settings) for pair in zip(tables, names)
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows that pass all four quarantine rules.

    Intended for consumers that need a validated ledger without the fact table's currency
    conversions and flags.
    """
    sources = Books(spark, data_dir)
    return quarantine.get_clean_transactions(
        sources.ledger, sources.accounts, sources.fx_rates, sources.settings
    )


def quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the ledger rows that fail a rule, each with its first failure reason.

    No row is dropped silently: each appears either here or in ``clean_transactions``.
    """
    store = create_warehouse(spark).store
    store.commit(TableWrite(QUARANTINED, Books(spark, data_dir).quarantined))
    return store.read(QUARANTINED)


def quarantine_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by reason, in rule order.

    Each row is counted once, under the first rule it fails, so the log reconciles with the
    ledger's row count.
    """
    return quarantine.quarantine_log(Books(spark, data_dir).quarantined).orderBy(
        "rule_no"
    )


def _build_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Books(spark, data_dir)
    return validation.validate(
        sources.ledger, sources.accounts, sources.fx_rates, sources.settings
    )
