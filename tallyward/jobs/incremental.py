"""Scheduled incremental loads that update the stored tables instead of rebuilding them.

A batch is identified by the start date of its period. Redelivering a batch is a no-op, and
different rows under the same start date are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.money import from_cents, sum_cents
from tallyward.functions.times import temporal_literal, quarter_of
from tallyward.jobs.ledger_batches import (
    Feed,
    LedgerBatch,
    LedgerTarget,
    StagedBatch,
    feed_account_summary,
    feed_fact,
    feed_gate,
    feed_structuring_alerts,
    compute_updated_summary,
)
from tallyward.operators import quarantine, validation
from tallyward.operators.exposure import (
    aggregate_account_exposure,
    roll_up_account_exposure,
)
from tallyward.operators.fact import convert_to_usd, filter_flagged_transactions
from tallyward.operators.frames import compute_content_hash, alias_columns, union_all
from tallyward.operators.quarantine import REASON_COLUMN, DUPLICATE
from tallyward.scratch import COMPRESSED_PARQUET_OPTIONS, materialize, temporary_tables
from tallyward.sources import warehouse
from tallyward.sources.exports import KPI_EXPORT, ExportFolder
from tallyward.sources.store import TableStore, TableWrite
from tallyward.sources.warehouse import QUARANTINED, Warehouse

LOAD_AUDIT = "load_audit"
RELEASE_LOG = "quarantine_releases"
# Fact extracts that back the exports, and the step that records which version they reflect.
FLAGGED_FACTS = "flagged_facts"
ACCOUNT_EXPOSURE = "account_exposure"
_EXTRACT_STEP_PREFIX = "extracted/"

# Quarantine reasons that an update to the accounts or FX rates can resolve.
RECOVERABLE_REASONS = (quarantine.ORPHAN, quarantine.UNKNOWN_CURRENCY)


def split_by_quarter(df: DataFrame) -> dict[date, DataFrame]:
    """Split rows by the calendar quarter of ``received_at``, in chronological order.

    Each batch also filters on its ``ledger_seq`` range, which lets a scan skip most other rows.
    """
    quarter = quarter_of("received_at")
    ledger_seq = F.col("ledger_seq")
    seq_ranges = sorted(
        df.groupBy(quarter).agg(F.min(ledger_seq), F.max(ledger_seq)).collect()
    )
    return {
        start: df.filter(
            ledger_seq.between(min_seq, max_seq) & (quarter == temporal_literal(start))
        )
        for start, min_seq, max_seq in seq_ranges
    }


def load_ledger_batch(
    ledger: DataFrame,
    batch_start: date,
    target: LedgerTarget,
    feeds: Iterable[Feed] = (),
) -> None:
    """Append raw rows to the fact table or the quarantine, and add a row to the load audit.

    A transaction id that already exists in the fact table counts as a duplicate. Writes from
    additional ``feeds`` are committed together with the batch.
    """
    step = _resolve_batch_step(ledger, f"ledger/{batch_start}", target.store)
    if target.store.is_done(step):
        return
    if not quarantine.has_screening_columns(ledger, target.accounts, target.fx_rates):
        validation.require_valid(target.gate_report(ledger))

    def feed_audit(batch: LedgerBatch) -> list[TableWrite]:
        return [TableWrite(LOAD_AUDIT, _build_audit_row(batch, batch_start), "append")]

    with temporary_tables():
        screened = _screen_against_stored(
            quarantine.deduplicate_delivery(ledger), target
        )
        StagedBatch(screened, target).commit([*feeds, feed_fact, feed_audit], step)


def refresh_warehouse(
    ledger: DataFrame,
    batch_start: date,
    target: LedgerTarget,
    export_dir: str | None = None,
) -> DataFrame:
    """Validate one delivery, then update all four warehouse tables and the exports.

    The result matches a full run over all deliveries so far. If a refresh is interrupted after its
    tables are committed, rerunning it completes the exports. Returns the KPIs.

    Raises:
        QualityGateError: if a CRITICAL check still fails after quarantine. Nothing is committed.
    """
    store = target.store
    feeds = [feed_gate, feed_account_summary, feed_structuring_alerts]
    load_ledger_batch(ledger, batch_start, target, feeds)
    step = f"exports/{batch_start}"
    if not store.is_done(step):
        _extract_new_facts(store)
        snapshot = Warehouse(store.spark, store.root, store.catalog).snapshot()
        with temporary_tables():
            totals = materialize(roll_up_account_exposure(store.read(ACCOUNT_EXPOSURE)))
            extracts = snapshot.extracts(totals)
            kpis = store.stage(TableWrite(KPI_EXPORT, extracts[KPI_EXPORT]))
            extracts |= {
                "flagged_transactions": store.read(FLAGGED_FACTS),
                KPI_EXPORT: kpis.rows,
            }
            ExportFolder(store.spark, export_dir or f"{store.root}/exports").replace(
                extracts
            )
            store.commit(kpis, step=step)
    return store.read(KPI_EXPORT)


def merge_summary_batch(
    fact: DataFrame, batch_start: date, accounts: DataFrame, store: TableStore
) -> None:
    """Merge new fact rows into the stored account summary, recording the previous priority."""
    step = _resolve_batch_step(fact, f"summary/{batch_start}", store)
    if store.is_done(step):
        return
    stored = store.read_if_present(warehouse.SUMMARY, near=fact.select("account_id"))
    updates = compute_updated_summary(fact, stored, accounts).withColumn(
        "last_batch", temporal_literal(batch_start)
    )
    if stored is None:
        updates = updates.withColumn("previous_priority", F.lit(None).cast("string"))
    else:
        previous = stored.select(
            "account_id", *alias_columns(previous_priority="compliance_priority")
        )
        updates = updates.join(previous, "account_id", "left")
    store.commit(
        TableWrite(warehouse.SUMMARY, updates, "upsert", keys=["account_id"]), step=step
    )


def release_quarantine(target: LedgerTarget, feeds: Iterable[Feed] = ()) -> DataFrame:
    """Rescreen recoverable quarantined rows against the target's updated accounts and FX rates.

    Rows that now pass move to the fact table and the rest stay quarantined with their new reason.
    Both happen in one commit, so no row can be released twice. Additional ``feeds`` also receive
    the released rows. Returns the ``outcome`` of each retried row.

    Do not use on a store written by the ledger stream: its state would miss the released ids.
    """
    store = target.store
    recoverable = store.read(QUARANTINED).filter(
        F.col("reason").isin(*RECOVERABLE_REASONS)
    )
    to_retry = recoverable.withColumnsRenamed(
        {"reason": "original_reason", "reason_ledger": "reason"}
    )
    with temporary_tables():
        screened = _screen_against_stored(to_retry, target)
        batch = LedgerBatch(screened.drop("original_reason"), target)
        still_quarantined = quarantine.quarantined(batch.screened)
        release_log = convert_to_usd(screened, target.fx_rates, target.settings).select(
            "ledger_seq",
            "transaction_id",
            "account_id",
            "original_reason",
            F.coalesce(REASON_COLUMN, F.lit("released")).alias("outcome"),
            F.when(F.col(REASON_COLUMN).isNull(), F.col("amount_usd")).alias(
                "amount_usd"
            ),
        )
        store.commit(
            batch.fact_write(),
            warehouse.build_quarantine_write(
                still_quarantined, "append", retires=RECOVERABLE_REASONS
            ),
            TableWrite(RELEASE_LOG, release_log),
            *batch.writes(feeds),
        )
    return store.read(RELEASE_LOG)


def _resolve_batch_step(df: DataFrame, batch_key: str, store: TableStore) -> str:
    """Return the batch's step name, with its content hash. Raises if loaded with different rows."""
    step = f"{batch_key}/{compute_content_hash(df)}"
    if any(
        completed.startswith(batch_key) and completed != step
        for completed in store.steps()
    ):
        raise ValueError(f"the batch {batch_key} was already loaded with other rows")
    return step


def _screen_against_stored(ledger: DataFrame, target: LedgerTarget) -> DataFrame:
    stored_fact = target.store.read_if_present(warehouse.FACT)
    screened = quarantine.screen_ledger(
        ledger, target.accounts, target.fx_rates, target.settings, stored_fact
    )
    return materialize(screened)


def _extract_new_facts(store: TableStore) -> None:
    """Update the tables that back the exports with fact rows appended since the last extract.

    If earlier fact rows have also changed, as in a backfill, both tables are fully rebuilt.
    """
    versions = [
        step.removeprefix(_EXTRACT_STEP_PREFIX)
        for step in store.steps()
        if step.startswith(_EXTRACT_STEP_PREFIX)
    ]
    fact = store.read_appended(warehouse.FACT, since=max(map(int, versions), default=0))
    if fact is None:
        fact = store.read(warehouse.FACT)
        stored_exposure = None
        mode = "replace"
    else:
        stored_exposure = store.read(ACCOUNT_EXPOSURE)
        mode = "append"
    flagged = filter_flagged_transactions(fact).drop(warehouse.MONTH_COLUMN)
    store.commit(
        TableWrite(FLAGGED_FACTS, flagged, mode, options=COMPRESSED_PARQUET_OPTIONS),
        TableWrite(ACCOUNT_EXPOSURE, aggregate_account_exposure(fact, stored_exposure)),
        step=f"{_EXTRACT_STEP_PREFIX}{store.version()}",
    )


def _build_audit_row(batch: LedgerBatch, batch_start: date) -> DataFrame:
    """Return the batch's row counts by outcome and the fact table's totals including the batch."""
    target = batch.target
    reason = F.col(REASON_COLUMN)
    metrics = alias_columns(
        batch_start=temporal_literal(batch_start),
        rows_received=F.count("*"),
        rows_invalid=F.count_if(reason != DUPLICATE),
        rows_duplicate=F.count_if(reason == DUPLICATE),
        rows_inserted=F.count_if(reason.isNull()),
        cents_inserted=sum_cents(F.when(reason.isNull(), F.col("amount_usd"))),
    )
    audit = convert_to_usd(batch.screened, target.fx_rates, target.settings).agg(
        *metrics
    )
    current_batch_metrics = [
        F.max(
            F.when(F.col("batch_start") == temporal_literal(batch_start), F.col(name))
        ).alias(name)
        for name in audit.columns
    ]
    if (stored_audit := target.store.read_if_present(LOAD_AUDIT)) is not None:
        audit = union_all([audit, stored_audit])
    return audit.agg(
        *current_batch_metrics,
        F.sum("rows_inserted").alias("stored_rows"),
        from_cents(F.sum("cents_inserted")).alias("stored_volume_usd"),
    )
