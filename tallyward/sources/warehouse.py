"""The star schema that analysts and dashboards query."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.times import temporal_literal, month_of
from tallyward.operators.fact import convert_to_usd
from tallyward.operators.joins import semi_join, anti_join
from tallyward.operators.kpis import build_kpi_summary
from tallyward.operators.register import drop_tombstones
from tallyward.operators.structuring import structuring_flags
from tallyward.operators.summary import (
    SUMMARY_COLUMNS,
    sort_by_volume,
    summarize_stored_fact,
)
from tallyward.operators.validation import check_one_rate_per_currency, require_valid
from tallyward.scratch import COMPRESSED_PARQUET_OPTIONS
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources.exports import KPI_EXPORT, build_csv_extracts
from tallyward.sources.store import TableStore, TableWrite

ACCOUNTS = "dim_accounts"
FACT = "fact_transactions"
SUMMARY = "account_summary"
FLAGS = "structuring_flags"
STAR_SCHEMA = (ACCOUNTS, FACT, SUMMARY, FLAGS)
QUARANTINED = "quarantined_transactions"

# The fact table's partition column: the first day of the transaction's month.
MONTH_COLUMN = "txn_month"
# Small pages let Parquet's page index skip everything but the rows around a requested account.
_FACT_OPTIONS = {**COMPRESSED_PARQUET_OPTIONS, "parquet.page.row.count.limit": "1000"}
# Maximum number of ID ranges pushed down to the scan, however many accounts are requested.
MAX_PUSHDOWN_RANGES = 64


def fact_write(
    fact: DataFrame, mode: str = "replace", *, by_account: bool = False
) -> TableWrite:
    """Build a fact table write, partitioned by month and sorted by account and time.

    This enables partition pruning for time ranges and page skipping for account lookups.
    Rebalancing splits a skewed account across files without a sampling pass. Set ``by_account``
    if the input is already distributed this way, in which case it is only sorted.
    """
    monthly_df = fact.withColumn(MONTH_COLUMN, month_of("txn_time"))
    if not by_account:
        monthly_df = monthly_df.hint("rebalance", MONTH_COLUMN, "account_id")
    sorted_df = monthly_df.sortWithinPartitions(
        MONTH_COLUMN, "account_id", "txn_time", "ledger_seq"
    )
    return TableWrite(
        FACT, sorted_df, mode, partition_by=MONTH_COLUMN, options=_FACT_OPTIONS
    )


def build_quarantine_write(
    df: DataFrame, mode: str = "replace", retires: tuple = ()
) -> TableWrite:
    """Build a quarantine write partitioned by reason, so retries touch only recoverable rows."""
    return TableWrite(QUARANTINED, df, mode, partition_by="reason", retires=retires)


class Warehouse:
    """The ``STAR_SCHEMA`` tables under one root directory. See ``TableStore`` for the arguments."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: str = "published",
        as_of: int | None = None,
    ) -> None:
        self.spark = spark
        self.store = TableStore(spark, root, catalog, as_of)

    def snapshot(self) -> Warehouse:
        """Return a warehouse pinned to the current version, for consistent reads across tables."""
        return Warehouse(
            self.spark, self.store.root, self.store.catalog, self.store.version()
        )

    def table(self, name: str) -> DataFrame:
        """Read a star schema table without its internal storage columns."""
        df = self.store.read(name)
        if name == SUMMARY:
            return df.select(*SUMMARY_COLUMNS)
        return drop_tombstones(df) if name == ACCOUNTS else df.drop(MONTH_COLUMN)

    def transactions_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return fact rows in ``[start, end)``, scanning only the matching month partitions."""
        lower = temporal_literal(start)
        upper = temporal_literal(end - timedelta(microseconds=1))
        partition_filter = F.col(MONTH_COLUMN).between(month_of(lower), month_of(upper))
        time_filter = F.col("txn_time").between(lower, upper)
        return (
            self.store.read(FACT)
            .filter(partition_filter & time_filter)
            .drop(MONTH_COLUMN)
        )

    def transactions_of(self, requests: DataFrame) -> DataFrame:
        """Return fact rows for each ``account_id`` in ``requests``, ignoring duplicate requests."""
        fact = self.table(FACT)
        return semi_join(
            fact.filter(_build_account_range_filter(requests)),
            requests,
            "account_id",
            profile=fact,
        )

    def register_views(self) -> None:
        """Register the current snapshot of each existing table as a temporary view.

        The fact view also exposes ``txn_month`` for partition pruning.
        """
        snapshot = self.snapshot()
        for name in STAR_SCHEMA:
            self.spark.catalog.dropTempView(name)
            if name in snapshot.store.tables():
                df = snapshot.store.read(name) if name == FACT else snapshot.table(name)
                df.createOrReplaceTempView(name)

    def sql(self, text: str, **parameters: Any) -> DataFrame:
        """Run Spark SQL over the tables. Markers such as ``:name`` are bound to ``parameters``."""
        self.register_views()
        return self.spark.sql(text, args=parameters)

    def derived_writes(self, settings: Settings = DEFAULTS) -> list[TableWrite]:
        """Build the account summary and structuring flag writes from the stored fact table."""
        fact = self.table(FACT)
        return [
            TableWrite(SUMMARY, sort_by_volume(summarize_stored_fact(fact))),
            TableWrite(FLAGS, structuring_flags(fact, settings)),
        ]

    def extracts(self, jurisdictions: DataFrame) -> dict[str, DataFrame]:
        """Return the DataFrames for all five exports.

        ``jurisdictions`` is ``exposure.aggregate_jurisdiction_totals`` applied to the fact table.
        """
        accounts, fact, summary, flags = map(self.table, STAR_SCHEMA)
        kpis = build_kpi_summary(
            jurisdictions, self.store.read(QUARANTINED), accounts, summary, flags
        )
        return {
            **build_csv_extracts(fact, jurisdictions, summary, flags),
            KPI_EXPORT: kpis,
        }

    def publish(
        self,
        fact: DataFrame,
        accounts: DataFrame,
        settings: Settings = DEFAULTS,
        *,
        by_account: bool = False,
    ) -> None:
        """Atomically replace all four tables, deriving the summary and flags from the stored facts.

        See ``fact_write`` for ``by_account``.
        """
        staging = self._new_draft()
        staging.store.commit(
            TableWrite(ACCOUNTS, accounts), fact_write(fact, by_account=by_account)
        )
        staging.store.commit(*staging.derived_writes(settings))
        self.store.adopt(staging.store, STAR_SCHEMA)

    def revalue_month(
        self, month: date, fx_rates: DataFrame, settings: Settings = DEFAULTS
    ) -> None:
        """Rewrite the fact partition containing the date ``month`` using new FX rates.

        Rows whose currency is missing from ``fx_rates`` keep their values, and other partitions
        are not rewritten. If the star schema is complete, the summary and flags are updated in the
        same commit. Existing extracts are not regenerated.

        Raises:
            GateClosed: if a currency has more than one rate.
        """
        require_valid(check_one_rate_per_currency(fx_rates))
        staging = self._new_draft()
        tables = self.store.tables()
        staging.store.adopt(self.store, tables)
        month_df = (
            staging.store.read(FACT)
            .filter(F.col(MONTH_COLUMN) == month_of(temporal_literal(month)))
            .drop(MONTH_COLUMN)
        )
        revalued_df = convert_to_usd(month_df, fx_rates, settings, "inner")
        unmatched_df = anti_join(month_df, fx_rates, "currency")
        staging.store.commit(
            fact_write(revalued_df.unionByName(unmatched_df), "replace_partitions")
        )
        if staging.table(FACT).count() != self.table(FACT).count():
            raise RuntimeError("the new rates would change the number of fact rows")
        if set(STAR_SCHEMA) <= set(tables):
            staging.store.commit(*staging.derived_writes(settings))
        self.store.adopt(staging.store, tables)

    def _new_draft(self) -> Warehouse:
        """Create an empty catalog under the same root for staging a multi-step change."""
        return Warehouse(self.spark, self.store.root, f"drafts/{uuid.uuid4().hex}")


def _build_account_range_filter(requests: DataFrame) -> Column:
    """Build a range predicate covering all requested accounts, for Parquet predicate pushdown."""
    account_id = F.col("account_id")
    partitioned_df = (
        requests.select(account_id)
        .distinct()
        .repartitionByRange(MAX_PUSHDOWN_RANGES, account_id)
    )
    bounds = F.min(account_id), F.max(account_id), F.bool_or(account_id.isNull())
    predicates = [F.lit(False)]
    for _, low, high, has_null in (
        partitioned_df.groupBy(F.spark_partition_id()).agg(*bounds).collect()
    ):
        if has_null:
            predicates.append(account_id.isNull())
        if low is not None:
            predicates.append(
                account_id == low if low == high else account_id.between(low, high)
            )
    return reduce(or_, predicates)
