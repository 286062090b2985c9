"""Quality checks, rate refreshes and currency conversion based on the daily market feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.logic import case_when, is_true
from tallyward.functions.money import finite_or_null, nan_to_null, to_usd
from tallyward.functions.times import day_of
from tallyward.operators.frames import alias_columns, union_all
from tallyward.operators.joins import lookup_join
from tallyward.operators.ordered import top_n_per_group
from tallyward.scratch import materialize
from tallyward.settings import DEFAULTS, Settings

# A rate is flagged if its ratio to, or gap since, the previous usable rate is outside these limits.
JUMP_DOWN, JUMP_UP = 0.8, 1.25
MAX_GAP_DAYS = 4


def is_usable_quote() -> Column:
    """Return whether a quote's rate is finite and positive."""
    return is_true(finite_or_null("usd_rate") > 0)


def get_daily_rates(quotes: DataFrame) -> DataFrame:
    """Return one row per currency and day, with the last usable rate published for it, if any."""
    return quotes.groupBy("currency", "as_of_date").agg(
        F.count_distinct("quote_id").alias("quote_count"),
        F.max_by("usd_rate", F.when(is_usable_quote(), F.col("quote_id"))).alias(
            "usd_rate"
        ),
    )


def check_feed_quality(quotes: DataFrame) -> DataFrame:
    """Flag unusable daily rates, and jumps or gaps since the currency's previous usable rate."""
    rate = F.col("usd_rate")
    window = Window.partitionBy("currency").orderBy("as_of_date")
    usable_quote = F.when(rate.isNotNull(), F.struct("as_of_date", "usd_rate"))
    previous_quote = F.last(usable_quote, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    change_metrics = {
        "gap_days": F.datediff("as_of_date", previous_quote["as_of_date"]),
        "rate_ratio": rate / previous_quote["usd_rate"],
    }
    finding_conditions = {
        "unusable": rate.isNull(),
        "jump": ~F.col("rate_ratio").between(JUMP_DOWN, JUMP_UP),
        "gap": F.col("gap_days") > MAX_GAP_DAYS,
    }
    rate_changes = get_daily_rates(quotes).withColumns(change_metrics)
    return rate_changes.withColumn(
        "finding", case_when(finding_conditions, otherwise="ok")
    )


def refresh_rates(fx_rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the rate table with newer quotes upserted, and each currency's ``outcome``.

    An existing rate is kept unless it is missing, undated or older than the latest usable quote.
    """
    newest_first = [F.desc("as_of_date"), F.desc("quote_id")]
    latest_quotes = top_n_per_group(
        quotes.filter(is_usable_quote()), ["currency"], newest_first
    )
    rate = F.struct(nan_to_null("usd_rate").alias("usd_rate"), "as_of_date")
    joined = fx_rates.select("currency", rate.alias("stored")).join(
        latest_quotes.select("currency", rate.alias("quoted")), "currency", "full"
    )
    stored, quoted = F.col("stored"), F.col("quoted")
    is_current = stored["usd_rate"].isNotNull() & (
        stored["as_of_date"] >= quoted["as_of_date"]
    )
    keep_stored = quoted.isNull() | is_true(is_current)
    outcome = case_when(
        {"inserted": stored.isNull(), "kept": keep_stored}, otherwise="updated"
    )
    merged = joined.withColumns(
        {"rate": F.when(keep_stored, stored).otherwise(quoted), "outcome": outcome}
    )
    return merged.select("currency", "rate.*", "outcome")


def get_as_of_rates(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the latest usable quote on or before each ``day`` with transactions, per currency."""
    currency_days = transactions.select(
        "currency", day_of("txn_time").alias("day")
    ).distinct()
    quote = F.struct(*alias_columns(quote_date="as_of_date", market_rate="usd_rate"))
    usable_rates = get_daily_rates(quotes).dropna(subset="usd_rate")
    daily_quotes = usable_rates.select(
        "currency", *alias_columns(day="as_of_date", quote=quote)
    )
    is_lookup_row = F.col("quote").isNull()
    window = Window.partitionBy("currency").orderBy("day", is_lookup_row)
    forward_filled = union_all([currency_days, daily_quotes]).withColumn(
        "in_force", F.last("quote", True).over(window)
    )
    return forward_filled.filter(is_lookup_row).select("currency", "day", "in_force.*")


def convert_at_market_rates(
    fact: DataFrame, ledger: DataFrame, quotes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each transaction to USD at the latest quote as of its date, with no staleness limit.

    The as-of join runs once per currency and day, so the transactions only need an equi-join. The
    days are taken from the raw ``ledger``, which is cheaper to rescan than its fact table.
    """
    as_of_rates = materialize(get_as_of_rates(ledger, quotes))
    transactions, profile = (
        table.withColumn("day", day_of("txn_time")) for table in (fact, ledger)
    )
    with_rates = lookup_join(
        transactions, as_of_rates, ["currency", "day"], profile=profile
    )

    market_amount = to_usd("amount", "market_rate")
    threshold = settings.large_transaction_usd_threshold
    crosses_threshold = is_true(
        (F.col("amount_usd") >= threshold) != (market_amount >= threshold)
    )
    return with_rates.select(
        "ledger_seq",
        "currency",
        "amount_usd",
        "quote_date",
        "market_rate",
        *alias_columns(
            market_amount_usd=market_amount, crosses_threshold=crosses_threshold
        ),
    )
