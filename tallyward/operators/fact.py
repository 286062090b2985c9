"""The fact table: transactions with their account's risk context, USD amounts and flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import is_true, is_one_of
from tallyward.functions.money import nan_to_null, to_usd
from tallyward.operators.frames import require_columns
from tallyward.operators.joins import lookup_join, split_by_bloom_filter
from tallyward.operators.quarantine import deduplicate_by_transaction_id, is_low_amount
from tallyward.operators.skew import fits_broadcast
from tallyward.scratch import materialize
from tallyward.settings import DEFAULTS, Settings

# Account dimension columns included in every fact row.
ACCOUNT_ATTRIBUTE_COLUMNS = (
    "client_name",
    "account_type",
    "jurisdiction",
    "risk_rating",
    "kyc_status",
)
# Appended to an account column's name when it collides with a ledger column.
COLLISION_SUFFIX = "_account"

_LEDGER_INPUT_COLUMNS = (
    "ledger_seq",
    "account_id",
    "amount",
    "currency",
    "counterparty_country",
)


def build_fact(
    transactions: DataFrame,
    accounts: DataFrame,
    fx_rates: DataFrame,
    settings: Settings = DEFAULTS,
    how: str = "left",
    profile: DataFrame | None = None,
    *,
    by_account: bool = False,
) -> DataFrame:
    """Enrich, convert and flag transactions. Extra ledger columns pass through.

    Args:
        transactions: usually the clean ledger.
        accounts: one row per account.
        fx_rates: one row per currency; the rate date is ignored.
        settings: supplies the large transaction threshold and the high-risk countries.
        how: ``left`` keeps rows with unknown accounts or currencies, ``inner`` drops them.
        profile: see ``joins.lookup_join``.
        by_account: co-locate each account's rows during the shuffle for the account join, so
            that writing them needs no additional shuffle.
    """
    require_columns(transactions, _LEDGER_INPUT_COLUMNS, "the ledger")
    require_columns(
        accounts, ("account_id", *ACCOUNT_ATTRIBUTE_COLUMNS), "the register"
    )
    renames = {
        name: name + COLLISION_SUFFIX
        for name in ACCOUNT_ATTRIBUTE_COLUMNS
        if name in transactions.columns
    }
    account_dim = accounts.select(
        "account_id", *ACCOUNT_ATTRIBUTE_COLUMNS
    ).withColumnsRenamed(renames)
    profile = transactions if profile is None else profile
    enriched = lookup_join(
        transactions,
        account_dim,
        ["account_id"],
        how,
        profile=profile,
        grouped=by_account,
    )
    converted = convert_to_usd(enriched, fx_rates, settings, how, profile)
    if by_account and not fits_broadcast(fx_rates):
        converted = converted.hint("rebalance", "account_id")
    high_risk = settings.high_risk_jurisdictions
    return converted.withColumns(
        {
            "is_high_risk_counterparty": is_one_of("counterparty_country", high_risk),
            "is_high_risk_jurisdiction_account": is_one_of("jurisdiction", high_risk),
        }
    )


def build_fact_from_raw(
    ledger: DataFrame,
    accounts: DataFrame,
    fx_rates: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    by_account: bool = False,
) -> DataFrame:
    """Return the same rows as ``build_fact`` on the clean ledger, joining each dimension only once.

    The default of one scan and a shuffle by transaction id suits reports that read a few columns.
    For writing full rows, ``by_account`` first finds the duplicate ids and shuffles only their
    rows by id.
    """
    filtered = ledger.filter(~is_low_amount(settings))
    if not by_account:
        return deduplicate_by_transaction_id(
            build_fact(filtered, accounts, fx_rates, settings, "inner", ledger)
        )
    require_columns(ledger, ("transaction_id", *_LEDGER_INPUT_COLUMNS), "the ledger")
    duplicate_ids = (
        filtered.groupBy("transaction_id").count().filter(F.col("count") > 1)
    )
    candidates, unique_rows = split_by_bloom_filter(
        filtered, materialize(duplicate_ids), ["transaction_id"]
    )
    for key, dimension in (("currency", fx_rates), ("account_id", accounts)):
        candidates = lookup_join(
            candidates,
            dimension.select(key).distinct(),
            [key],
            "left_semi",
            profile=ledger,
        )
    deduplicated = unique_rows.unionByName(deduplicate_by_transaction_id(candidates))
    # Duplicate account or rate keys would fan out the join, and no later step deduplicates.
    dimensions = _deduplicate_by_key(accounts, "account_id"), _deduplicate_by_key(
        fx_rates, "currency"
    )
    return build_fact(
        deduplicated, *dimensions, settings, "inner", ledger, by_account=True
    )


def convert_to_usd(
    df: DataFrame,
    fx_rates: DataFrame,
    settings: Settings = DEFAULTS,
    how: str = "left",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Set ``usd_rate``, ``amount_usd`` and ``is_large_transaction``, replacing existing values."""
    require_columns(fx_rates, ("currency", "usd_rate"), "the rate table")
    rates = fx_rates.select("currency", nan_to_null("usd_rate").alias("_rate"))
    amount_usd = to_usd("amount", "_rate")
    conversion_columns = {
        "amount": nan_to_null("amount"),
        "usd_rate": F.col("_rate"),
        "amount_usd": amount_usd,
        "is_large_transaction": is_true(
            amount_usd >= settings.large_transaction_usd_threshold
        ),
    }
    joined = lookup_join(df, rates, ["currency"], how, profile=profile)
    return joined.withColumns(conversion_columns).drop("_rate")


def is_flagged() -> Column:
    """Return whether any of a fact row's three compliance flags is set."""
    return (
        F.col("is_large_transaction")
        | F.col("is_high_risk_counterparty")
        | F.col("is_high_risk_jurisdiction_account")
    )


def filter_flagged_transactions(fact: DataFrame) -> DataFrame:
    """Return the fact rows with at least one compliance flag set."""
    return fact.filter(is_flagged())


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    is_unique = df.groupBy(key).count().filter(F.col("count") > 1).isEmpty()
    return df if is_unique else materialize(df.dropDuplicates([key]))
