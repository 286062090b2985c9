"""Per-account aggregations of the fact table, and the analyst reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import case_when, null_to_zero
from tallyward.functions.money import from_cents, round_to_cent, sum_cents
from tallyward.functions.priority import (
    flag_rates,
    risk_factor_points,
    priority,
    risk_factors,
    score,
)
from tallyward.operators.fact import ACCOUNT_ATTRIBUTE_COLUMNS, COLLISION_SUFFIX
from tallyward.operators.frames import alias_columns

# How the metrics from ``aggregate_account_totals`` are merged across batches of fact rows.
SUM_COLUMNS = (
    "transaction_count",
    "priced_count",
    "volume_cents",
    "large_transaction_count",
    "high_risk_counterparty_count",
)
MAX_COLUMNS = ("max_transaction_usd", "last_txn_time", "last_ledger_seq")

SUMMARY_METRICS = (
    "transaction_count",
    "total_volume_usd",
    "avg_transaction_usd",
    "max_transaction_usd",
    "large_transaction_count",
    "high_risk_counterparty_count",
    "compliance_priority",
)
SUMMARY_COLUMNS = ("account_id", *ACCOUNT_ATTRIBUTE_COLUMNS, *SUMMARY_METRICS)


def first_non_null(column: str, order_by: str) -> Column:
    """Return an aggregate for the first non-null value of ``column``, ordered by ``order_by``."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.col(order_by)))


def aggregate_account_totals(fact: DataFrame, *periods: Column) -> DataFrame:
    """Compute incrementally mergeable totals per account, and per period if given.

    Account attributes are normally joined afterwards, which keeps this a hash aggregation over few
    columns. Only attributes supplied by the ledger itself are taken from the fact rows.
    """
    ledger_attributes = [
        name
        for name in ACCOUNT_ATTRIBUTE_COLUMNS
        if name + COLLISION_SUFFIX in fact.columns
    ]
    aggregations = alias_columns(
        **_account_aggregations(),
        **{name: first_non_null(name, "ledger_seq") for name in ledger_attributes},
    )
    return (
        fact.filter(F.col("account_id").isNotNull())
        .groupBy("account_id", *periods)
        .agg(*aggregations)
    )


def score_totals(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's attributes, its USD total and average, and its compliance priority."""
    missing_attributes = [
        name for name in ACCOUNT_ATTRIBUTE_COLUMNS if name not in totals.columns
    ]
    return _with_volume_and_priority(
        totals.join(
            accounts.select("account_id", *missing_attributes), "account_id", "left"
        )
    )


def account_summary(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one scored row per account with transactions, in no particular order."""
    return score_totals(aggregate_account_totals(fact), accounts).select(
        *SUMMARY_COLUMNS
    )


def summarize_stored_fact(fact: DataFrame) -> DataFrame:
    """Build the summary and its mergeable totals, using the fact rows' first non-null attributes.

    The account register is not joined, since it may have changed after the rows were stored.
    """
    aggregations = alias_columns(
        **_account_aggregations(), first_seq=F.min("ledger_seq")
    )
    account_rows = fact.filter(F.col("account_id").isNotNull())
    partial_totals = account_rows.groupBy("account_id", *ACCOUNT_ATTRIBUTE_COLUMNS).agg(
        *aggregations
    )
    totals = partial_totals.groupBy("account_id").agg(
        *[
            first_non_null(name, "first_seq").alias(name)
            for name in ACCOUNT_ATTRIBUTE_COLUMNS
        ],
        *[F.sum(name).alias(name) for name in SUM_COLUMNS],
        *[F.max(name).alias(name) for name in MAX_COLUMNS],
    )
    return _with_volume_and_priority(totals)


def sort_by_volume(summary: DataFrame) -> DataFrame:
    """Sort accounts by descending USD volume, breaking ties by account id."""
    return summary.orderBy(F.desc("total_volume_usd"), "account_id")


def get_top_accounts(summary: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` accounts with the highest USD volume, ranked from 1."""
    output_columns = (
        "account_id",
        "client_name",
        "risk_rating",
        "total_volume_usd",
        "compliance_priority",
    )
    sort_struct = F.struct(
        (-F.col("total_volume_usd")).alias("descending"), *output_columns
    )
    top_accounts = (
        sort_by_volume(summary)
        .limit(n)
        .agg(F.sort_array(F.collect_list(sort_struct)).alias("top"))
    )
    return top_accounts.select(F.posexplode("top")).select(
        (F.col("pos") + 1).alias("volume_rank"),
        *[f"col.{name}" for name in output_columns],
    )


def is_high_priority() -> Column:
    """Return whether a summary row has HIGH compliance priority."""
    return F.col("compliance_priority") == "HIGH"


def explain_scores(summary: DataFrame) -> DataFrame:
    """Break down each account's score into flag rates and points per risk factor."""
    factors = risk_factors()
    points = risk_factor_points(factors)
    breakdown_columns = alias_columns(
        **flag_rates(),
        rating_points=points["high_rating"],
        large_points=points["large_rate"],
        counterparty_points=points["high_risk_rate"],
        kyc_points=points["kyc_not_verified"],
        score=score(factors),
    )
    return summary.select(
        "account_id", "client_name", "total_volume_usd", *breakdown_columns
    )


def build_kyc_warnings(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts without verified KYC and their activity, including inactive accounts."""
    status = F.col("kyc_status")
    warning = case_when(
        {
            "kyc_pending": status == "PENDING_REVIEW",
            "kyc_expired": status == "EXPIRED",
            "kyc_missing": status.isNull(),
        },
        otherwise="kyc_unrecognized",
    )
    unverified = accounts.filter(risk_factors()["kyc_not_verified"])
    activity = aggregate_account_totals(fact).drop(*ACCOUNT_ATTRIBUTE_COLUMNS)
    return unverified.join(activity, "account_id", "left").select(
        "account_id",
        "client_name",
        "risk_rating",
        "kyc_status",
        warning.alias("warning"),
        null_to_zero("transaction_count").alias("transaction_count"),
        from_cents(null_to_zero("volume_cents")).alias("total_volume_usd"),
        "last_txn_time",
    )


def _account_aggregations() -> dict[str, Column]:
    return {
        "transaction_count": F.count("transaction_id"),
        "priced_count": F.count("amount_usd"),
        "volume_cents": sum_cents("amount_usd", "ledger_seq"),
        "large_transaction_count": F.count_if("is_large_transaction"),
        "high_risk_counterparty_count": F.count_if("is_high_risk_counterparty"),
        "max_transaction_usd": F.max("amount_usd"),
        "last_txn_time": F.max("txn_time"),
        "last_ledger_seq": F.max("ledger_seq"),
    }


def _with_volume_and_priority(totals: DataFrame) -> DataFrame:
    volume = from_cents("volume_cents")
    return totals.withColumns(
        {
            "total_volume_usd": volume,
            "avg_transaction_usd": round_to_cent(F.try_divide(volume, "priced_count")),
            "compliance_priority": priority(risk_factors()),
        }
    )
