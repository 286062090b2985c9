"""Queries for the fact table and account-level analyst reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators import fact, summary
from tallyward.plans.books import Books


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean transactions enriched with account risk attributes, USD amounts and three flags.

    This is the base for all other reports. Rows without an amount or a rate are kept, with a null
    USD amount.
    """
    return Books(spark, data_dir).fact


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that are large or involve a high-risk counterparty or jurisdiction.

    This is the analysts' transaction-level worklist. A row with several flags appears once.
    """
    return fact.filter_flagged_transactions(Books(spark, data_dir).fact)


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and compliance priority per active account, by descending USD volume.

    Shows which accounts to review first. Accounts without transactions are excluded.
    """
    return summary.sort_by_volume(Books(spark, data_dir).summary)


def priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag rates and points behind each active account's priority.

    Explains the assigned priority and shows how close the account is to the next level.
    """
    return summary.explain_scores(Books(spark, data_dir).summary)


def high_priority_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HIGH priority accounts with their score breakdown.

    The breakdown lets an analyst justify to an auditor why each account was selected.
    """
    return summary.explain_scores(
        Books(spark, data_dir).summary.filter(summary.is_high_priority())
    )


def top_accounts_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five accounts with the highest USD volume.

    These are highlighted in the run summary. Ties are broken by ascending account id.
    """
    return summary.get_top_accounts(Books(spark, data_dir).summary)


def kyc_review_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with a pending, expired, missing or unrecognized KYC status.

    Inactive accounts are included. Volume and last transaction time help prioritize follow-up.
    """
    sources = Books(spark, data_dir)
    return summary.build_kyc_warnings(sources.fact, sources.accounts)
