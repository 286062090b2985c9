"""Incremental updates to the stored tables from a new batch of ledger rows.

Each *feed* turns one screened batch into table writes, using only the batch and the stored tables.
Scheduled loads and the ledger stream use the same feeds, and commit a batch's writes together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import is_true
from tallyward.functions.money import from_cents, sum_cents
from tallyward.functions.times import (
    HOUR,
    day_of,
    days_to_micros,
    micros_between,
    time_bucket,
    to_micros,
)
from tallyward.jobs.compliance import CLEAN_REPORT
from tallyward.operators import quarantine, structuring, summary, validation
from tallyward.operators.accumulate import merge_aggregates
from tallyward.operators.fact import build_fact, convert_to_usd
from tallyward.operators.frames import (
    materialize_report,
    compute_content_hash,
    alias_columns,
    union_all,
)
from tallyward.operators.joins import apply_bloom_filter
from tallyward.operators.skew import find_hot_keys
from tallyward.scratch import materialize
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources import warehouse
from tallyward.sources.store import TableStore, TableWrite
from tallyward.sources.tables import empty_table

STRUCTURING_STATE = "structuring_moments"
DAILY_EXPOSURE = "daily_exposure"
OUT_OF_WINDOW_TRANSACTIONS = "untimely_transactions"

# The live dashboard only includes transactions received within this delay.
DASHBOARD_ALLOWED_LATENESS = 72 * HOUR
# The structuring state is partitioned into periods of this length.
STATE_PARTITION_PERIOD = days_to_micros(32)


@dataclass(frozen=True)
class LedgerTarget:
    """The destination store for ledger batches, with reference data to validate and convert them.

    The accounts and FX rates are validated once for all batches; updating them needs a new target.
    """

    store: TableStore
    accounts: DataFrame
    fx_rates: DataFrame
    settings: Settings = DEFAULTS
    _stored_digests: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def checked(self) -> LedgerTarget:
        """Return the target, or raise ``QualityGateError`` if its reference data fails the gate."""
        validation.require_valid(
            self.gate_report(empty_table(self.store.spark, "ledger"))
        )
        return self

    def gate_report(self, clean_ledger: DataFrame) -> DataFrame:
        """Return the results of all quality gate checks for the given clean rows."""
        sources = clean_ledger, self.accounts, self.fx_rates
        report = validation.validate(*sources, self.settings, self._dimension_report)
        return report.unionByName(self._rate_report)

    def register_writes(self) -> list[TableWrite]:
        """Return the write that replaces the stored account dimension, unless it is unchanged."""
        stored = self.store.read_if_present(warehouse.ACCOUNTS)
        if stored is not None and self._stored_digest(stored) == self._register_digest:
            return []
        return [TableWrite(warehouse.ACCOUNTS, self.accounts)]

    def _stored_digest(self, stored: DataFrame) -> str:
        """Return the content hash of the stored accounts, cached until their folders change."""
        folders = tuple(self.store.folders(warehouse.ACCOUNTS))
        if folders not in self._stored_digests:
            self._stored_digests[folders] = compute_content_hash(stored)
        return self._stored_digests[folders]

    @cached_property
    def _register_digest(self) -> str:
        return compute_content_hash(self.accounts)

    @cached_property
    def _dimension_report(self) -> DataFrame:
        report = validation.validate_dimensions(
            self.accounts, self.fx_rates, self.settings
        )
        return materialize_report(report)

    @cached_property
    def _rate_report(self) -> DataFrame:
        return materialize_report(validation.check_one_rate_per_currency(self.fx_rates))


@dataclass(frozen=True)
class LedgerBatch:
    """Screened rows from ``quarantine.screen_ledger`` and the target to load them into."""

    screened: DataFrame
    target: LedgerTarget

    @cached_property
    def fact(self) -> DataFrame:
        """The fact rows of the batch."""
        return self._compiled(by_account=False)

    def fact_write(self) -> TableWrite:
        """Return the write that appends the batch to the fact table."""
        return warehouse.fact_write(
            self._compiled(by_account=True), "append", by_account=True
        )

    def writes(self, feeds: Iterable[Feed]) -> list[TableWrite]:
        """Apply each feed to the batch and return the resulting writes."""
        return [write for feed in feeds for write in feed(self)]

    def commit(self, feeds: Iterable[Feed], step: str) -> None:
        """Store all feeds' writes and record the batch as done, in one commit."""
        self.target.store.commit(*self.writes(feeds), step=step)

    def _compiled(self, by_account: bool) -> DataFrame:
        target = self.target
        tables = (
            quarantine.filter_accepted_rows(self.screened),
            target.accounts,
            target.fx_rates,
        )
        return build_fact(
            *tables, target.settings, profile=self.screened, by_account=by_account
        )


class StagedBatch(LedgerBatch):
    """A batch for ``feed_fact``. Its fact rows are staged once; other feeds read them back."""

    @cached_property
    def fact(self) -> DataFrame:
        """The fact rows of the batch, read from the staged files that its commit will publish."""
        return self._staged.rows.drop(warehouse.MONTH_COLUMN)

    def fact_write(self) -> TableWrite:
        """Return the write that appends the staged files to the fact table."""
        return self._staged

    @cached_property
    def _staged(self) -> TableWrite:
        return self.target.store.stage(super().fact_write())


Feed = Callable[[LedgerBatch], list[TableWrite]]


def feed_gate(batch: LedgerBatch) -> list[TableWrite]:
    """Validate clean rows and reference data. Raises ``QualityGateError`` as a full run would."""
    report = materialize(
        batch.target.gate_report(quarantine.filter_accepted_rows(batch.screened))
    )
    validation.require_valid(report)
    return [TableWrite(CLEAN_REPORT, report)]


def feed_fact(batch: LedgerBatch) -> list[TableWrite]:
    """Append clean rows to the fact table, quarantine the rest and store the account dimension."""
    return [
        batch.fact_write(),
        warehouse.build_quarantine_write(
            quarantine.quarantined(batch.screened), "append"
        ),
        *batch.target.register_writes(),
    ]


def compute_updated_summary(
    fact: DataFrame, stored: DataFrame | None, accounts: DataFrame
) -> DataFrame:
    """Return updated summary rows, with mergeable totals, for the accounts in the new fact rows."""
    totals = merge_aggregates(
        summary.aggregate_account_totals(fact),
        stored,
        ["account_id"],
        added=summary.SUM_COLUMNS,
        greatest=summary.MAX_COLUMNS,
    )
    return summary.score_totals(totals, accounts)


def feed_account_summary(batch: LedgerBatch) -> list[TableWrite]:
    """Upsert the totals and the priority of the accounts in the batch."""
    account_ids = batch.screened.select("account_id")
    stored = batch.target.store.read_if_present(warehouse.SUMMARY, near=account_ids)
    updates = compute_updated_summary(batch.fact, stored, batch.target.accounts)
    return [TableWrite(warehouse.SUMMARY, updates, "upsert", keys=["account_id"])]


def feed_daily_exposure(batch: LedgerBatch) -> list[TableWrite]:
    """Upsert metrics per day and jurisdiction, storing undated and too-late rows separately.

    Lateness is evaluated per row. A watermark would make it depend on batch boundaries.
    """
    is_on_time = is_true(
        micros_between("txn_time", "received_at") <= DASHBOARD_ALLOWED_LATENESS
    )
    keys = ["txn_date", "jurisdiction"]
    metrics = {
        "row_count": F.count("*"),
        "volume_cents": sum_cents("amount_usd"),
        "large_transaction_count": F.count_if("is_large_transaction"),
        "high_risk_counterparty_count": F.count_if("is_high_risk_counterparty"),
    }
    on_time = batch.fact.filter(is_on_time).withColumn("txn_date", day_of("txn_time"))
    stored = batch.target.store.read_if_present(DAILY_EXPOSURE)
    merged = merge_aggregates(
        on_time.groupBy(*keys).agg(*alias_columns(**metrics)),
        stored,
        keys,
        added=metrics,
    )
    updates = merged.withColumn("total_volume_usd", from_cents("volume_cents"))
    return [
        TableWrite(DAILY_EXPOSURE, updates, "upsert", keys=keys),
        TableWrite(
            OUT_OF_WINDOW_TRANSACTIONS, batch.fact.filter(~is_on_time), "append"
        ),
    ]


def feed_structuring_alerts(batch: LedgerBatch) -> list[TableWrite]:
    """Insert new alerts, and update those that the batch moves earlier or adds rows to.

    The state keeps only the earliest timestamps of each time block (see ``prune_timeline``), and
    only those close in time to the batch are read back. A window at the edge of that range may be
    undercounted, but the batch has not changed such a window, so the stored alert takes precedence.
    """
    store = batch.target.store
    settings = batch.target.settings
    usd_ledger = convert_to_usd(
        quarantine.filter_accepted_rows(batch.screened), batch.target.fx_rates, settings
    )
    hot_keys = find_hot_keys(batch.screened, ["account_id"])
    pruned_timeline = structuring.build_pruned_timeline(usd_ledger, hot_keys, settings)
    time_columns = {
        "at": to_micros("txn_time"),
        "period": time_bucket("txn_time", STATE_PARTITION_PERIOD),
    }
    timeline = new_state = materialize(pruned_timeline.withColumns(time_columns))
    account_ranges = new_state.groupBy("account_id").agg(
        *alias_columns(first_at=F.min("at"), last_at=F.max("at"))
    )
    if (stored_state := store.read_if_present(STRUCTURING_STATE)) is not None:
        account_ranges = materialize(account_ranges)
        overlapping_state = _filter_overlapping_state(
            stored_state,
            account_ranges,
            days_to_micros(settings.structuring_window_days),
        )
        timeline = union_all([new_state, overlapping_state])
    alerts = structuring.find_first_bursts(
        timeline, F.col("row_count"), F.col("cents"), hot_keys, settings
    )
    if (
        stored_alerts := store.read_if_present(
            warehouse.FLAGS, account_ranges.select("account_id")
        )
    ) is not None:
        precedence = F.struct(
            "window_end", (-F.col("transactions_in_window")).alias("fuller")
        )
        stored_precedence = stored_alerts.select(
            "account_id", precedence.alias("standing")
        )
        joined = alerts.join(stored_precedence, "account_id", "left")
        alerts = joined.filter(~is_true(precedence >= F.col("standing"))).drop(
            "standing"
        )
    return [
        TableWrite(STRUCTURING_STATE, new_state, "append", partition_by="period"),
        TableWrite(warehouse.FLAGS, alerts, "upsert", keys=["account_id"]),
    ]


def _filter_overlapping_state(
    state: DataFrame, account_ranges: DataFrame, window_micros: int
) -> DataFrame:
    """Return state rows that can share a window with new rows. Other partitions are pruned."""
    bounds = account_ranges.agg(
        F.min("first_at") - window_micros, F.max("last_at") + window_micros
    )
    earliest, latest = map(F.lit, bounds.first())
    partition_filter = F.col("period").between(
        earliest - STATE_PARTITION_PERIOD, latest
    )
    in_range = state.filter(partition_filter & F.col("at").between(earliest, latest))
    account_ids = account_ranges.select("account_id")
    return apply_bloom_filter(in_range, account_ids, ["account_id"]).join(
        account_ids, "account_id", "left_semi"
    )
