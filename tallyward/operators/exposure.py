"""Volumes by jurisdiction, corridor, period and client, for dashboards and regulators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.logic import is_one_of, null_to_zero
from tallyward.functions.money import from_cents, sum_cents, sum_money, to_cents
from tallyward.functions.priority import highest_priority
from tallyward.functions.times import day_of, month_of
from tallyward.operators.fact import is_flagged
from tallyward.operators.frames import alias_columns
from tallyward.settings import DEFAULTS, Settings

# Metrics from ``aggregate_jurisdiction_totals`` that are additive across batches of fact rows.
_SUM_COLUMNS = ("row_count", "cents", "large_transaction_count", "flagged_count")


def compute_jurisdiction_exposure(fact: DataFrame) -> DataFrame:
    """Return active accounts, USD volume and large transactions per jurisdiction, largest first."""
    return build_exposure_report(aggregate_jurisdiction_totals(fact))


def aggregate_jurisdiction_totals(
    fact: DataFrame, *, per_account: bool = False
) -> DataFrame:
    """Aggregate the fact metrics needed by the exposure report and the KPIs in a single pass."""
    keys = ["jurisdiction"]
    account_count = F.count_distinct("account_id")
    if per_account:
        keys = [*keys, "account_id"]
        account_count = F.col("account_id").isNotNull().cast("long")
    return fact.groupBy(*keys).agg(
        account_count.alias("account_count"),
        F.count("*").alias("row_count"),
        F.sum(to_cents("amount_usd", "account_id")).alias("cents"),
        F.count_if("is_large_transaction").alias("large_transaction_count"),
        F.count_if(is_flagged()).alias("flagged_count"),
    )


def aggregate_account_exposure(
    fact: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Aggregate jurisdiction totals per account and add them to the ``previous`` result, if any."""
    totals = aggregate_jurisdiction_totals(fact, per_account=True)
    if previous is None:
        return totals
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    by_account = totals.unionByName(previous).groupBy("jurisdiction", "account_id")
    return by_account.agg(F.max("account_count").alias("account_count"), *sums)


def roll_up_account_exposure(exposure: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_account_exposure`` to jurisdiction totals."""
    sums = [F.sum(name).alias(name) for name in ("account_count", *_SUM_COLUMNS)]
    return exposure.groupBy("jurisdiction").agg(*sums)


def build_exposure_report(totals: DataFrame) -> DataFrame:
    """Build the exposure report from the output of ``aggregate_jurisdiction_totals``."""
    volume = from_cents("cents").alias("total_volume_usd")
    report = totals.select(
        "jurisdiction", "account_count", volume, "large_transaction_count"
    )
    return report.orderBy(
        F.desc_nulls_last("total_volume_usd"), F.asc_nulls_last("jurisdiction")
    )


def build_exposure_cube(fact: DataFrame) -> DataFrame:
    """Aggregate exposure by jurisdiction, risk rating and month, including all subtotals.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: 4 for jurisdiction, 2 for rating
    and 1 for month. An account has one jurisdiction and one rating, so pre-aggregating by account
    and month, and by account alone, lets a plain count replace the distinct account count.
    """
    metrics = ("row_count", "cents", "large_transaction_count")
    account_keys = ["account_id", "jurisdiction", "risk_rating"]
    monthly = fact.groupBy(
        *account_keys, month_of("txn_time").alias("month_start")
    ).agg(
        F.count("*").alias("row_count"),
        sum_cents("amount_usd").alias("cents"),
        F.count_if("is_large_transaction").alias("large_transaction_count"),
    )
    monthly_keys = [*account_keys, "month_start"]
    periods = monthly.groupingSets([monthly_keys, account_keys], *monthly_keys).agg(
        F.grouping("month_start").alias("all_months"),
        *[F.sum(name).alias(name) for name in metrics],
    )
    period_keys = ["month_start", "all_months"]
    subsets = [["jurisdiction", "risk_rating"], ["jurisdiction"], ["risk_rating"], []]
    level = (
        4 * F.grouping("jurisdiction")
        + 2 * F.grouping("risk_rating")
        + F.col("all_months")
    )
    cube = periods.groupingSets(
        [subset + period_keys for subset in subsets], *subsets[0], *period_keys
    ).agg(
        level.cast("int").alias("grouping_level"),
        F.count("account_id").alias("account_count"),
        *[F.sum(name).alias(name) for name in metrics],
    )
    return cube.select(
        "grouping_level",
        "jurisdiction",
        "risk_rating",
        "month_start",
        "row_count",
        "account_count",
        from_cents("cents").alias("total_volume_usd"),
        "large_transaction_count",
    )


def compute_corridor_exposure(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate flows by account jurisdiction and counterparty country, ranked by volume."""
    corridors = fact.groupBy("jurisdiction", "counterparty_country").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("account_id").alias("account_count"),
        sum_cents("amount_usd").alias("cents"),
    )
    window = Window.partitionBy("jurisdiction")
    high_risk = settings.high_risk_jurisdictions
    metrics = {
        "total_volume_usd": from_cents("cents"),
        "volume_share": F.try_divide(
            from_cents("cents"), from_cents(F.sum("cents").over(window))
        ),
        "volume_rank": F.rank().over(window.orderBy(F.desc("cents"))),
        "is_high_risk": is_one_of("jurisdiction", high_risk)
        | is_one_of("counterparty_country", high_risk),
    }
    return corridors.withColumns(metrics).drop("cents")


def aggregate_daily_activity(fact: DataFrame) -> DataFrame:
    """Aggregate row, account and flagged counts and volume per day and transaction type."""
    return fact.groupBy(day_of("txn_time").alias("txn_date"), "transaction_type").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("account_id").alias("account_count"),
        sum_money("amount_usd").alias("total_volume_usd"),
        F.count_if(is_flagged()).alias("flagged_count"),
    )


def aggregate_monthly_totals(fact: DataFrame) -> DataFrame:
    """Aggregate rows, volume and large transactions per month. Null timestamps get a null month."""
    return fact.groupBy(month_of("txn_time").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        sum_money("amount_usd").alias("total_volume_usd"),
        F.count_if("is_large_transaction").alias("large_transaction_count"),
    )


def compute_late_arrival_restatement(fact: DataFrame) -> DataFrame:
    """Restate the monthly jurisdiction metrics affected by rows received after month end."""
    is_late = month_of("received_at") > month_of("txn_time")
    amount = F.col("amount_usd")
    metrics = alias_columns(
        reported_rows=F.count_if(~is_late),
        reported_volume_usd=sum_money(F.when(~is_late, amount)),
        late_rows=F.count_if(is_late),
        late_volume_usd=sum_money(F.when(is_late, amount)),
        restated_volume_usd=sum_money(amount),
        late_large_count=F.count_if(is_late & F.col("is_large_transaction")),
    )
    monthly = fact.groupBy(
        month_of("txn_time").alias("month_start"), "jurisdiction"
    ).agg(*metrics)
    return monthly.filter(F.col("late_rows") > 0)


def aggregate_client_exposure(summary: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate accounts by client name, ignoring ASCII case and extra spaces."""
    client_accounts = accounts.select(
        "account_id", _normalize_client_name().alias("client_key")
    )
    joined = client_accounts.filter(F.col("client_key") != "").join(
        summary, "account_id", "left"
    )
    return joined.groupBy("client_key").agg(
        F.count("*").alias("account_count"),
        F.count("compliance_priority").alias("active_accounts"),
        null_to_zero(F.sum("transaction_count")).alias("transaction_count"),
        sum_money("total_volume_usd").alias("total_volume_usd"),
        null_to_zero(F.sum("large_transaction_count")).alias("large_transaction_count"),
        highest_priority("compliance_priority").alias("highest_priority"),
    )


def _normalize_client_name() -> Column:
    lowered = F.translate("client_name", ascii_uppercase, ascii_lowercase)
    return F.trim(F.regexp_replace(lowered, " +", " "))
