"""Separating the ledger into clean rows and rows that an analyst has to look at.

Four rules apply in order, and a row is charged only with the first that it breaks. The last rule
sees only rows that passed the others, so an invalid row does not use up its transaction id.
"First" always means the lowest ``ledger_seq``, and null is one id like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyward.functions.logic import case_when, is_true
from tallyward.functions.money import nan_to_null
from tallyward.operators.frames import alias_columns
from tallyward.operators.joins import (
    join_null_safe,
    sparse_lookup_join,
    with_key_exists_flag,
    apply_bloom_filter,
)
from tallyward.operators.ordered import top_n_per_group
from tallyward.scratch import materialize
from tallyward.settings import DEFAULTS, Settings

# Quarantine reasons, in the order of the rules.
ORPHAN = "orphan_account_reference"
UNKNOWN_CURRENCY = "unknown_currency"
LOW_AMOUNT = "non_positive_amount"
DUPLICATE = "duplicate_transaction_id"
REASONS = (ORPHAN, UNKNOWN_CURRENCY, LOW_AMOUNT, DUPLICATE)

# The column that screening adds: one of the reasons, or null for a clean row.
REASON_COLUMN = "quarantine_reason"
# What ``contested_ids`` says about a transaction id.
DEDUP_COLUMNS = ("winner_seq", "is_contested")


def has_screening_columns(
    ledger: DataFrame, accounts: DataFrame, fx_rates: DataFrame
) -> bool:
    """Tell whether the tables have the columns that the rules read."""
    return (
        {"transaction_id", "account_id", "currency", "amount"} <= set(ledger.columns)
        and "account_id" in accounts.columns
        and "currency" in fx_rates.columns
    )


def is_low_amount(settings: Settings) -> Column:
    """Whether the amount is below the minimum. A missing amount is not."""
    return is_true(F.col("amount") < settings.min_amount)


def with_reference_flags(
    ledger: DataFrame,
    accounts: DataFrame,
    fx_rates: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_known_account`` and ``is_known_currency``. For ``profile``, see ``joins.lookup``."""
    profile = ledger if profile is None else profile
    marked = with_key_exists_flag(
        ledger, fx_rates, "currency", "is_known_currency", profile=profile
    )
    return with_key_exists_flag(
        marked, accounts, "account_id", "is_known_account", profile=profile
    )


def apply_row_rules(
    ledger: DataFrame,
    accounts: DataFrame,
    fx_rates: DataFrame,
    settings: Settings = DEFAULTS,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Apply the three rules that judge a row on its own. Works on streams too."""
    defect = case_when(
        {
            ORPHAN: ~F.col("is_known_account"),
            UNKNOWN_CURRENCY: ~F.col("is_known_currency"),
            LOW_AMOUNT: is_low_amount(settings),
        }
    )
    return (
        with_reference_flags(ledger, accounts, fx_rates, profile)
        .withColumns({"amount": nan_to_null("amount"), REASON_COLUMN: defect})
        .drop("is_known_account", "is_known_currency")
    )


def find_duplicate_ids(rows: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """The transaction ids that several of ``rows`` claim, or that are ``taken``.

    ``winner_seq`` is the position of the row that keeps the id, or null if it was taken before.
    """
    per_id = alias_columns(
        winner_seq=F.min("ledger_seq"), is_contested=F.count("*") > 1
    )
    claims = rows.groupBy("transaction_id").agg(*per_id)
    if taken is not None:
        marks = taken.withColumn("mark", F.lit(True))
        is_free = F.col("mark").isNull()
        claims = join_null_safe(claims, marks, ["transaction_id"], "left").select(
            "transaction_id",
            F.when(is_free, F.col("winner_seq")).alias("winner_seq"),
            (F.col("is_contested") | ~is_free).alias("is_contested"),
        )
    return claims.filter("is_contested")


def flag_duplicates(
    rows: DataFrame, contested: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Add ``is_repeat``: whether the row's id is one of ``contested_ids`` and goes to another row.

    The ids are stored first. They are usually few, and their true size then allows a broadcast.
    """
    compared = sparse_lookup_join(
        rows, materialize(contested), ["transaction_id"], profile=profile
    )
    is_repeat = is_true(F.col("is_contested")) & ~F.col("ledger_seq").eqNullSafe(
        F.col("winner_seq")
    )
    return compared.withColumn("is_repeat", is_repeat).drop(*DEDUP_COLUMNS)


def apply_duplicate_rule(marked: DataFrame) -> DataFrame:
    """Apply the fourth rule to rows that went through ``screen_rows`` and ``mark_repeats``."""
    defect = F.coalesce(REASON_COLUMN, F.when(F.col("is_repeat"), DUPLICATE))
    return marked.withColumn(REASON_COLUMN, defect).drop("is_repeat")


def screen_ledger(
    ledger: DataFrame,
    accounts: DataFrame,
    fx_rates: DataFrame,
    settings: Settings = DEFAULTS,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Return every ledger row with its ``DEFECT``.

    A first pass over a few columns stores the ids that are contested, and the rows are then looked
    up in that table. The copies of a placeholder id thus never meet in one task.

    Args:
        ledger: the raw rows.
        accounts: the register; repeated accounts multiply no row.
        fx_rates: the rate table; a currency listed without a rate is known.
        settings: supplies the minimum amount.
        loaded: rows accepted earlier, whose transaction ids are taken.
    """
    screened = apply_row_rules(ledger, accounts, fx_rates, settings)
    taken = None if loaded is None else _prefilter_loaded_ids(loaded, ledger)
    contested = find_duplicate_ids(filter_accepted_rows(screened), taken)
    return apply_duplicate_rule(flag_duplicates(screened, contested, profile=ledger))


def deduplicate_delivery(delivery: DataFrame) -> DataFrame:
    """Take a row that a delivery holds several times only once.

    Raises:
        ValueError: if different rows share a ``ledger_seq``, so that neither is first.
    """

    def repeated_position(rows: DataFrame) -> Row | None:
        return rows.groupBy("ledger_seq").count().filter(F.col("count") > 1).first()

    if not repeated_position(delivery):
        return delivery
    distinct = materialize(delivery.distinct())
    if clash := repeated_position(distinct):
        raise ValueError(f"different rows have the ledger_seq {clash.ledger_seq}")
    return distinct


def filter_accepted_rows(screened: DataFrame) -> DataFrame:
    """The screened rows that broke no rule, with the ledger's own columns."""
    return screened.filter(F.col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def quarantined(screened: DataFrame) -> DataFrame:
    """The screened rows that broke a rule, with its name as ``reason``."""
    rejected = screened.filter(F.col(REASON_COLUMN).isNotNull())
    return rejected.withColumnRenamed("reason", "reason_ledger").withColumnRenamed(
        REASON_COLUMN, "reason"
    )


def deduplicate_by_transaction_id(rows: DataFrame) -> DataFrame:
    """Keep the first row of each transaction id, for callers that do not need the others."""
    return top_n_per_group(rows, ["transaction_id"], ["ledger_seq"])


def get_clean_transactions(
    ledger: DataFrame,
    accounts: DataFrame,
    fx_rates: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The same rows as ``accepted(screen(...))``, without its pass to find the contested ids."""
    return deduplicate_by_transaction_id(
        filter_accepted_rows(apply_row_rules(ledger, accounts, fx_rates, settings))
    )


def quarantine_log(rejected: DataFrame) -> DataFrame:
    """Count quarantined rows per reason. A reason without rows is absent."""
    rule_no = F.array_position(F.lit(list(REASONS)), F.col("reason")).cast("int")
    counts = rejected.groupBy("reason").agg(F.count("*").alias("row_count"))
    return counts.select(rule_no.alias("rule_no"), "reason", "row_count")


def _prefilter_loaded_ids(loaded: DataFrame, batch: DataFrame) -> DataFrame:
    """The loaded ids, narrowed to about those of the batch so that history is not shuffled."""
    return apply_bloom_filter(
        loaded.select("transaction_id"), batch, ["transaction_id"]
    )
