"""Detection of structuring and other multi-transaction patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import monitoring, structuring
from tallyward.plans.books import Books


def structuring_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each account's first 24-hour window with at least three sub-threshold transactions.

    Detects payments that were split to keep each part below the reporting threshold. Only the
    transaction count is checked, not the total amount.
    """
    sources = Books(spark, data_dir)
    return structuring.structuring_flags(
        sources.fact, sources.settings, profile=sources.ledger
    )


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-threshold transaction with its account's trailing 24-hour count and total.

    These metrics drive the structuring rule. Use them to chart an account or find near misses.
    """
    sources = Books(spark, data_dir)
    return structuring.compute_rolling_activity(sources.fact, sources.settings)


def structuring_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 24-hour window that matches the structuring rule, not just an account's first.

    The result has one row per account and timestamp, giving investigators the full timeline.
    """
    sources = Books(spark, data_dir)
    return structuring.find_all_hits(sources.fact, sources.settings)


def structuring_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that make up each structuring flag, for use in case files.

    Rows are numbered chronologically and reconcile with the flag's count and total.
    """
    sources = Books(spark, data_dir)
    return structuring.get_evidence_transactions(sources.fact, sources.settings)


def structuring_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with structuring windows whose total reaches the reporting threshold.

    Reports each account's first and largest such window. This is stricter than
    ``structuring_flags`` because it excludes windows with small totals.
    """
    sources = Books(spark, data_dir)
    return structuring.find_windows_over_threshold(sources.fact, sources.settings)


def structuring_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's structuring hits into episodes to show repeat behaviour.

    An episode ends after a full window without a hit. Each transaction belongs to at most one.
    """
    sources = Books(spark, data_dir)
    return structuring.merge_hits_into_episodes(sources.fact, sources.settings)


def daily_cash_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an account's cash total reaches the reporting threshold.

    ``only_in_aggregate`` marks the days that the large-transaction flag would miss.
    """
    sources = Books(spark, data_dir)
    return monitoring.find_reportable_cash_days(sources.fact, sources.settings)


def account_dormancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each registered account as never active, dormant, reactivated or active.

    Sudden activity after 90 inactive days is a common sign of account takeover. Inactivity is
    measured as of the latest date in the ledger.
    """
    sources = Books(spark, data_dir)
    return monitoring.classify_dormancy(sources.fact, sources.accounts)


def suspected_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments duplicated under a different transaction id within two minutes.

    These pass the uniqueness check and inflate both volumes and structuring counts.
    """
    return monitoring.detect_double_postings(Books(spark, data_dir).fact)


def peer_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume outliers among accounts with the same type and risk rating.

    No fixed threshold suits both retail and institutional clients, so the upper bound is
    Q3 + 3 * IQR within each peer group.
    """
    return monitoring.detect_peer_outliers(Books(spark, data_dir).summary)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified audit sample of up to 25 transactions per type and flag status.

    Sampling depends only on a hash of the transaction id, so it is reproducible and rows cannot be
    hand-picked.
    """
    return monitoring.draw_audit_sample(Books(spark, data_dir).fact)
