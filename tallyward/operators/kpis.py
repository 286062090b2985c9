"""Executive KPIs for a pipeline run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import null_to_zero
from tallyward.functions.money import from_cents, sum_money
from tallyward.functions.times import month_of
from tallyward.operators.fact import is_flagged
from tallyward.operators.frames import combine_aggregates
from tallyward.operators.summary import is_high_priority


def build_kpi_summary(
    jurisdiction_totals: DataFrame,
    quarantined: DataFrame,
    accounts: DataFrame,
    summary: DataFrame,
    flags: DataFrame,
) -> DataFrame:
    """Build one row of KPIs from ``exposure.aggregate_jurisdiction_totals`` and other run tables.

    ``accounts_reported`` counts all registered accounts, including inactive ones.
    """
    totals = combine_aggregates(
        accounts.agg(F.count("*").alias("accounts_reported")),
        jurisdiction_totals.agg(
            null_to_zero(F.sum("row_count")).alias("transactions_compiled"),
            null_to_zero(F.sum("flagged_count")).alias("flagged_transaction_count"),
            from_cents(null_to_zero(F.sum("cents"))).alias("total_volume_usd"),
        ),
        quarantined.agg(F.count("*").alias("rows_quarantined")),
        summary.agg(F.count_if(is_high_priority()).alias("high_priority_count")),
        flags.agg(F.count("*").alias("structuring_flag_count")),
    )
    return totals.select(
        "accounts_reported",
        "transactions_compiled",
        "rows_quarantined",
        "flagged_transaction_count",
        "high_priority_count",
        "structuring_flag_count",
        "total_volume_usd",
    )


def compute_monthly_trend(
    fact: DataFrame, ledger: DataFrame, flags: DataFrame
) -> DataFrame:
    """Compute KPIs and the month-over-month volume ratio for each month with transactions."""
    dated = fact.filter(F.col("txn_time").isNotNull())
    monthly = dated.groupBy(month_of("txn_time").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("account_id").alias("active_accounts"),
        F.count_if(is_flagged()).alias("flagged_count"),
        sum_money("amount_usd").alias("total_volume_usd"),
    )
    previous_month = monthly.select(
        F.add_months("month_start", 1).alias("month_start"),
        F.col("total_volume_usd").alias("volume_before"),
    )
    return (
        monthly.join(
            _count_per_month(ledger, "txn_time", "raw_rows"), "month_start", "left"
        )
        .join(_count_per_month(flags, "window_end", "flags"), "month_start", "left")
        .join(previous_month, "month_start", "left")
        .select(
            *monthly.columns,
            (F.col("raw_rows") - F.col("row_count")).alias("rows_quarantined"),
            null_to_zero("flags").alias("new_structuring_flags"),
            F.try_divide("total_volume_usd", "volume_before").alias("volume_ratio"),
        )
    )


def _count_per_month(df: DataFrame, time_col: str, count_col: str) -> DataFrame:
    return df.groupBy(month_of(time_col).alias("month_start")).agg(
        F.count("*").alias(count_col)
    )
