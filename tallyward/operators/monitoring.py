"""Monitoring patterns in the fact table that transaction-level flags cannot detect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.logic import case_when
from tallyward.functions.money import from_cents, sum_cents, to_cents
from tallyward.functions.times import SECOND, day_of, micros_between
from tallyward.operators.fact import is_flagged
from tallyward.operators.frames import alias_columns
from tallyward.operators.joins import join_null_safe, lookup_join
from tallyward.operators.ordered import (
    top_n_per_group,
    lag_non_null,
    with_window_measures,
    cumulative_sum,
)
from tallyward.operators.skew import materialize_unless_tiny
from tallyward.operators.structuring import reaches_threshold
from tallyward.settings import DEFAULTS, Settings


def find_reportable_cash_days(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the calendar days on which an account's cash total reaches the threshold."""
    cash_txns = fact.filter(F.col("transaction_type") == "CASH_EQUIVALENT")
    priced_txns = cash_txns.dropna(subset=["txn_time", "amount_usd"])
    daily_totals = priced_txns.groupBy(
        "account_id", day_of("txn_time").alias("txn_date")
    ).agg(
        F.count("*").alias("cash_count"),
        sum_cents("amount_usd").alias("cents"),
        F.max("amount_usd").alias("largest_usd"),
    )
    all_below_threshold = (
        F.col("largest_usd") < settings.large_transaction_usd_threshold
    )
    return daily_totals.filter(reaches_threshold("cents", settings)).select(
        "account_id",
        "txn_date",
        "cash_count",
        from_cents("cents").alias("cash_total_usd"),
        "largest_usd",
        all_below_threshold.alias("only_in_aggregate"),
    )


def classify_dormancy(
    fact: DataFrame, accounts: DataFrame, dormancy_days: int = 90
) -> DataFrame:
    """Classify each registered account by its inactivity gaps, as of the latest transaction date."""
    dated_txns = fact.filter(F.col("txn_time").isNotNull())
    active_days = dated_txns.select(
        "account_id", day_of("txn_time").alias("day")
    ).distinct()
    previous_active_day = F.lag("day").over(
        Window.partitionBy("account_id").orderBy("day")
    )
    gap = F.col("gap")
    longest_gap_first = F.when(gap.isNotNull(), F.struct(-gap, "day"))
    activity = materialize_unless_tiny(
        active_days.withColumn("gap", F.datediff("day", previous_active_day))
        .groupBy("account_id")
        .agg(
            F.max("day").alias("last_active_date"),
            F.max(gap).alias("longest_gap_days"),
            F.min_by("day", longest_gap_first).alias("gap_end_date"),
        )
    )
    reporting_date = activity.agg(F.max("last_active_date")).scalar()
    status = case_when(
        {
            "NEVER_ACTIVE": F.col("last_active_date").isNull(),
            "DORMANT": F.col("days_silent") >= dormancy_days,
            "REACTIVATED": F.col("longest_gap_days") >= dormancy_days,
        },
        otherwise="ACTIVE",
    )
    inactivity = accounts.join(activity, "account_id", "left").select(
        "account_id",
        "last_active_date",
        F.datediff(reporting_date, "last_active_date").alias("days_silent"),
        "longest_gap_days",
        "gap_end_date",
    )
    return inactivity.withColumn("activity_status", status)


def detect_double_postings(fact: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Return postings repeated within ``within_seconds``, each paired only with its previous match."""
    match_keys = [
        "account_id",
        "amount",
        "currency",
        "transaction_type",
        "counterparty_country",
    ]
    order_by = ["txn_time", "ledger_seq"]
    postings = fact.dropna(subset=["txn_time", "amount"])
    materialized = materialize_unless_tiny(
        postings.select(*match_keys, *order_by, "transaction_id", "amount_usd")
    )
    with_previous = with_window_measures(
        materialized, match_keys, order_by, before=lag_non_null(F.struct(*order_by))
    )
    gap_micros = micros_between("before.txn_time", "txn_time")
    return with_previous.filter(gap_micros <= within_seconds * SECOND).select(
        "ledger_seq",
        "transaction_id",
        "account_id",
        "txn_time",
        "amount_usd",
        *alias_columns(
            previous_seq="before.ledger_seq", gap_seconds=gap_micros / SECOND
        ),
    )


def detect_peer_outliers(summary: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return accounts whose volume exceeds ``Q3 + iqr_multiplier * IQR`` for their peer group.

    Peers share account type and risk rating. The quartiles are exact, without interpolation.
    """
    peer_keys = ["account_type", "risk_rating"]
    output_columns = [
        "account_id",
        *peer_keys,
        "compliance_priority",
        "total_volume_usd",
    ]
    accounts = materialize_unless_tiny(summary.select(*output_columns))
    peer_counts = materialize_unless_tiny(
        accounts.groupBy(*peer_keys).agg(F.count("*").alias("peer_count"))
    )
    order_by = ["total_volume_usd", "account_id"]
    ranked = with_window_measures(
        accounts, peer_keys, order_by, place=cumulative_sum(F.lit(1))
    )
    quartiles = (
        lookup_join(
            ranked, peer_counts, peer_keys, spread_by="account_id", profile=accounts
        )
        .groupBy(*peer_keys, "peer_count")
        .agg(*alias_columns(q1=_quartile_cents(1), q3=_quartile_cents(3)))
        .withColumn("fence", F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1")))
    )
    with_quartiles = lookup_join(
        accounts, materialize_unless_tiny(quartiles), peer_keys, spread_by="account_id"
    )
    peer_stats = alias_columns(
        peer_q1_usd=from_cents("q1"),
        peer_q3_usd=from_cents("q3"),
        fence_usd=from_cents("fence"),
    )
    outliers = with_quartiles.filter(to_cents("total_volume_usd") > F.col("fence"))
    return outliers.select(*output_columns, "peer_count", *peer_stats)


def draw_audit_sample(
    fact: DataFrame, rows_per_stratum: int = 25, seed: str = "audit:"
) -> DataFrame:
    """Draw a reproducible sample, stratified by transaction type and flag status.

    Each stratum keeps the rows with the lowest SHA-256 of ``seed`` followed by the transaction id.
    """
    stratum_keys = ["transaction_type", "is_flagged"]
    output_columns = ["ledger_seq", "transaction_id", "account_id", "amount_usd"]
    population = materialize_unless_tiny(
        fact.withColumn("is_flagged", is_flagged()).select(
            *stratum_keys, *output_columns
        )
    )
    sample_hash = F.sha2(
        F.concat(F.lit(seed), F.coalesce("transaction_id", F.lit(""))), 256
    )
    sample = top_n_per_group(
        population,
        stratum_keys,
        [sample_hash, "ledger_seq"],
        rows_per_stratum,
        position="draw_no",
    )
    stratum_counts = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_rows")
    )
    return join_null_safe(
        sample.select(*stratum_keys, "draw_no", *output_columns),
        stratum_counts,
        stratum_keys,
        "inner",
    )


def _quartile_cents(quartile: int) -> Column:
    is_quartile = F.col("place") == F.ceil(quartile * F.col("peer_count") / 4)
    return F.max(F.when(is_quartile, to_cents("total_volume_usd")))
