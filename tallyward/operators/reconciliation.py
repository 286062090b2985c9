"""Reconciliation checks and difference reports between two views of the same data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import case_when, null_to_zero
from tallyward.functions.money import finite_or_null, from_cents, sum_cents
from tallyward.functions.priority import priority_rank
from tallyward.operators.frames import alias_columns, union_all
from tallyward.operators.register import ATTRIBUTE_COLUMNS


def reconcile_ledger(
    ledger: DataFrame, fact: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Reconcile row counts and amounts per currency across the raw ledger, fact table and quarantine.

    If a currency's totals do not balance, evaluating the result raises an error that names it.
    """
    source_totals = union_all(
        [
            _aggregate_currency_totals(ledger, "raw"),
            _aggregate_currency_totals(
                fact, "fact", sum_cents("amount_usd").alias("usd_cents")
            ),
            _aggregate_currency_totals(rejected, "quarantined"),
        ]
    )
    aggregations = [
        null_to_zero(F.sum(name)).alias(name)
        for name in source_totals.columns
        if name != "currency"
    ]
    totals = source_totals.groupBy("currency").agg(*aggregations)

    error_message = F.format_string(
        "the ledger does not balance in currency %s", "currency"
    )
    # Assert in a filter so that column pruning cannot remove the check.
    reconciled = totals.filter(
        F.assert_true(
            _is_reconciled("rows") & _is_reconciled("cents"), error_message
        ).isNull()
    )
    sources = ("raw", "fact", "quarantined")
    return reconciled.select(
        "currency",
        *[f"{source}_rows" for source in sources],
        *[
            from_cents(f"{source}_cents").alias(f"{source}_amount")
            for source in sources
        ],
        from_cents("usd_cents").alias("fact_volume_usd"),
    )


def reconcile_registers(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Compare two registers with one row per account, listing the columns that differ."""
    record = F.struct(*ATTRIBUTE_COLUMNS)
    joined = current.select("account_id", record.alias("current")).join(
        legacy.select("account_id", record.alias("legacy")), "account_id", "full"
    )
    new, old = F.col("current"), F.col("legacy")
    outcome_conditions = {
        "only_current": old.isNull(),
        "only_legacy": new.isNull(),
        "equal": new == old,
    }
    differing_columns = [
        F.when(~new[name].eqNullSafe(old[name]), name) for name in ATTRIBUTE_COLUMNS
    ]
    return joined.select(
        "account_id",
        case_when(outcome_conditions, otherwise="different").alias("outcome"),
        F.when(new != old, F.concat_ws(",", *differing_columns)).alias(
            "differing_columns"
        ),
    )


def compare_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return accounts that were added, removed or changed priority between two account summaries."""
    old_columns = alias_columns(
        old_priority="compliance_priority", old_volume_usd="total_volume_usd"
    )
    new_columns = alias_columns(
        new_priority="compliance_priority", new_volume_usd="total_volume_usd"
    )
    joined = old.select("account_id", *old_columns).join(
        new.select("account_id", *new_columns), "account_id", "full"
    )
    priority_delta = priority_rank("new_priority") - priority_rank("old_priority")
    change_conditions = {
        "added": F.col("old_priority").isNull(),
        "removed": F.col("new_priority").isNull(),
        "raised": priority_delta > 0,
        "lowered": priority_delta < 0,
    }
    return joined.select(
        "account_id",
        case_when(change_conditions).alias("change_kind"),
        "old_priority",
        "new_priority",
        "old_volume_usd",
        "new_volume_usd",
    ).dropna(subset="change_kind")


def _aggregate_currency_totals(
    rows: DataFrame, source: str, *extra_aggregations: Column
) -> DataFrame:
    return rows.groupBy("currency").agg(
        F.count("*").alias(f"{source}_rows"),
        sum_cents(finite_or_null("amount")).alias(f"{source}_cents"),
        *extra_aggregations,
    )


def _is_reconciled(metric: str) -> Column:
    return F.col(f"raw_{metric}") == F.col(f"fact_{metric}") + F.col(
        f"quarantined_{metric}"
    )
