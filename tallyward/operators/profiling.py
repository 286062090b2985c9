"""Drill-down reports that help data owners diagnose failed data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import is_true, is_one_of, quoted
from tallyward.functions.money import nan_to_null
from tallyward.operators.checks import is_missing
from tallyward.operators.frames import alias_columns, aggregate_report_rows
from tallyward.operators.joins import join_null_safe
from tallyward.settings import DEFAULTS, Settings


def find_duplicate_transaction_ids(ledger: DataFrame) -> DataFrame:
    """Return duplicate transaction ids, flagging those whose rows have conflicting content."""
    content_columns = (
        "account_id",
        "txn_time",
        "currency",
        "transaction_type",
        "counterparty_country",
    )
    versions = ledger.groupBy(
        "transaction_id", *content_columns, nan_to_null("amount")
    ).agg(
        *alias_columns(
            copies=F.count("*"),
            first_seq=F.min("ledger_seq"),
            last_seq=F.max("ledger_seq"),
        )
    )
    id_stats = versions.groupBy("transaction_id").agg(
        (F.sum("copies") - 1).alias("surplus_rows"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.count("*").alias("version_count"),
        (F.count("*") > 1).alias("is_conflicting"),
    )
    return id_stats.filter(F.col("surplus_rows") > 0)


def find_unmatched_values(ledger: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return ``key`` values missing from ``parent``, with counts and first and last received times."""
    aggregations = {
        "row_count": F.count("*"),
        "first_received": F.min("received_at"),
        "last_received": F.max("received_at"),
    }
    key_stats = ledger.groupBy(key).agg(*alias_columns(**aggregations))
    unmatched = join_null_safe(
        key_stats, parent.select(key).distinct(), [key], "left_anti"
    )
    return unmatched.select(
        *alias_columns(column_name=F.lit(key), missing_value=key), *aggregations
    )


def domain_violations(
    rows: DataFrame, table_name: str, domains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count occurrences of each value, including null, outside its column's allowed values."""
    violation_structs = [
        F.when(
            ~is_one_of(quoted(name), allowed),
            F.struct(*alias_columns(column_name=F.lit(name), bad_value=quoted(name))),
        )
        for name, allowed in domains.items()
    ]
    exploded = rows.select(
        F.lit(table_name).alias("table_name"), F.inline(F.array(*violation_structs))
    )
    violations = exploded.filter(F.col("column_name").isNotNull())
    return violations.groupBy(*exploded.columns).agg(F.count("*").alias("row_count"))


def compute_null_rates(
    rows: DataFrame, table_name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the null-rate check to every column of a table, in one pass."""
    report_rows = []
    for name in rows.columns:
        null_count = F.count_if(is_missing(rows, name))
        null_rate = F.try_divide(null_count, F.count("*"))
        report_rows.append(
            {
                "table_name": F.lit(table_name),
                "column_name": F.lit(name),
                "row_count": F.count("*"),
                "null_count": null_count,
                "null_rate": null_rate,
                "passed": is_true(null_rate <= settings.max_null_rate),
            }
        )
    return aggregate_report_rows(rows, report_rows)
