"""Rule calibration: parameter sweeps and backtests against analyst review decisions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.logic import case_when, null_to_zero
from tallyward.functions.money import to_cents
from tallyward.functions.priority import (
    BAND_THRESHOLDS,
    priority,
    priority_rank,
    risk_factors,
)
from tallyward.functions.times import days_to_micros, quarter_of
from tallyward.operators import structuring
from tallyward.operators.frames import (
    alias_columns,
    aggregate_report_rows,
    union_all,
    with_global_aggregates,
)
from tallyward.operators.ordered import top_n_per_group
from tallyward.operators.skew import materialize_unless_tiny
from tallyward.operators.summary import aggregate_account_totals, score_totals
from tallyward.operators.trailing import TrailingSum, with_trailing_sums
from tallyward.settings import DEFAULTS, Settings


def sweep_structuring_settings(
    fact: DataFrame,
    settings: Settings = DEFAULTS,
    window_days: Sequence[int] = (1, 3, 7),
    count_thresholds: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Count hits and flagged accounts for every window length and count threshold, in one pass."""
    trailing_counts = {
        f"within_{days}": TrailingSum(F.col("row_count"), days_to_micros(days))
        for days in window_days
    }
    windows = with_trailing_sums(
        materialize_unless_tiny(structuring.aggregate_by_timestamp(fact, settings)),
        ["account_id"],
        **trailing_counts,
    )
    param_grid = {
        f"hits_{days}_{min_count}": (days, min_count)
        for days, min_count in product(window_days, count_thresholds)
    }
    hit_counts = [
        F.sum(F.when(F.col(f"within_{days}") >= min_count, F.col("row_count"))).alias(
            name
        )
        for name, (days, min_count) in param_grid.items()
    ]
    report_rows = [
        {
            "window_days": F.lit(days),
            "count_threshold": F.lit(min_count),
            "hit_count": null_to_zero(F.sum(name)),
            "flagged_accounts": F.count(name),
        }
        for name, (days, min_count) in param_grid.items()
    ]
    return aggregate_report_rows(
        windows.groupBy("account_id").agg(*hit_counts), report_rows
    )


def sweep_large_thresholds(
    fact: DataFrame,
    accounts: DataFrame,
    settings: Settings = DEFAULTS,
    thresholds: Sequence[int] = (3000, 5000, 10000, 25000),
) -> DataFrame:
    """Count large transactions, accounts per priority and structuring flags for each threshold.

    Scans ``fact`` twice.
    """
    threshold = F.col("threshold_usd")
    exploded = fact.withColumn("threshold_usd", F.explode(F.lit(list(thresholds))))
    is_large = F.col("amount_usd") >= threshold

    totals = aggregate_account_totals(
        exploded.withColumn("is_large_transaction", is_large), threshold
    )
    scored = score_totals(totals, accounts).select(
        threshold, "large_transaction_count", "compliance_priority"
    )
    # Detecting whether an account has a hit does not require aggregating tied timestamps.
    max_threshold_settings = replace(
        settings, large_transaction_usd_threshold=max(thresholds)
    )
    candidates = structuring.filter_candidates(
        exploded.filter(~is_large), max_threshold_settings
    ).withColumns({"row_count": F.lit(1), "cents": to_cents("amount_usd")})
    flags = structuring.find_earliest_hits(
        candidates, settings, ["account_id", "threshold_usd"]
    )

    metrics = {
        "large_transaction_count": F.col("large_transaction_count"),
        **{
            f"{band.lower()}_accounts": F.col("compliance_priority") == band
            for band in BAND_THRESHOLDS
        },
        "structuring_flag_count": F.col("window_end").isNotNull(),
    }
    report_rows = [
        {"threshold_usd": F.lit(value)}
        | {
            name: null_to_zero(F.sum(F.when(threshold == value, metric.cast("long"))))
            for name, metric in metrics.items()
        }
        for value in thresholds
    ]
    return aggregate_report_rows(
        union_all([scored, flags.select(threshold, "window_end")]), report_rows
    )


def compare_with_presence_rule(summary: DataFrame) -> DataFrame:
    """Cross-tabulate the rate-based priority against a presence-based one.

    Under the presence rule, a single flagged transaction triggers the risk factor.
    """
    presence_factors = risk_factors() | {
        "large_rate": F.col("large_transaction_count") > 0,
        "high_risk_rate": F.col("high_risk_counterparty_count") > 0,
    }
    priority_cols = alias_columns(
        rate_priority="compliance_priority",
        presence_priority=priority(presence_factors),
    )
    crosstab = summary.groupBy(*priority_cols).agg(F.count("*").alias("account_count"))
    return (
        with_global_aggregates(crosstab, all_accounts=F.sum("account_count"))
        .withColumn("account_share", F.col("account_count") / F.col("all_accounts"))
        .drop("all_accounts")
    )


def compute_priority_migration(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score each account per quarter and compare the priority with its previous active quarter."""
    timestamped = fact.filter(F.col("txn_time").isNotNull())
    totals = aggregate_account_totals(
        timestamped, quarter_of("txn_time").alias("quarter_start")
    )
    by_quarter = Window.partitionBy("account_id").orderBy("quarter_start")
    quarterly_scores = score_totals(totals, accounts).select(
        "account_id",
        "quarter_start",
        "transaction_count",
        "total_volume_usd",
        "compliance_priority",
        F.lag("compliance_priority").over(by_quarter).alias("previous_priority"),
    )
    rank_delta = priority_rank("compliance_priority") - priority_rank(
        "previous_priority"
    )
    movements = {
        "NEW": rank_delta.isNull(),
        "UP": rank_delta > 0,
        "DOWN": rank_delta < 0,
    }
    return quarterly_scores.withColumn(
        "movement", case_when(movements, otherwise="SAME")
    )


def with_review_decisions(summary: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``escalated`` from each account's latest closed review, or null if it has none."""
    closed_reviews = reviews.filter(F.col("escalated").isNotNull())
    latest_reviews = top_n_per_group(
        closed_reviews, ["account_id"], [F.desc("reviewed_at"), F.desc("review_id")]
    )
    return summary.join(
        latest_reviews.select("account_id", "escalated"), "account_id", "left"
    )


def backtest_priorities(
    summary: DataFrame, flags: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute escalation rates by compliance priority and structuring flag."""
    accounts = with_review_decisions(summary, reviews).join(flags, "account_id", "left")
    has_flag = F.col("window_end").isNotNull().alias("has_structuring_flag")
    crosstab = accounts.groupBy("compliance_priority", has_flag).agg(
        F.count("*").alias("account_count"),
        F.count("escalated").alias("reviewed_count"),
        F.count_if("escalated").alias("escalated_count"),
    )
    rates = {
        "escalation_rate": F.try_divide("escalated_count", "reviewed_count"),
        "share_of_escalations": F.try_divide("escalated_count", "all_escalated"),
    }
    with_totals = with_global_aggregates(
        crosstab, all_escalated=F.sum("escalated_count")
    )
    return with_totals.withColumns(rates).drop("all_escalated")
