"""Streaming ledger ingestion with stateful deduplication.

Duplicate transaction IDs must be detected however late they arrive. Spark's state store therefore
retains every ID, without a watermark, and each micro-batch costs one state lookup per ID rather
than a scan of history. The row kept for an ID is the one with the lowest ``ledger_seq`` in the
first batch containing it. ``dropDuplicates`` is unsuitable: it keeps an arbitrary row within a
batch and discards the duplicates, which must be quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyward.functions.times import HOUR, day_of, micros_between
from tallyward.jobs.ledger_batches import Feed, LedgerBatch, LedgerTarget
from tallyward.operators import quarantine
from tallyward.operators.accumulate import merge_aggregates
from tallyward.operators.frames import alias_columns, union_all
from tallyward.operators.quarantine import DEDUP_COLUMNS
from tallyward.sources.store import TableWrite
from tallyward.streaming import sink

DAILY_QUALITY = "daily_quality"

# The quality monitor counts a row as late if it arrives more than this long after its event time.
MONITOR_WATERMARK_DELAY = 24 * HOUR


def start_ledger_stream(
    ledger: DataFrame,
    target: LedgerTarget,
    feeds: Sequence[Feed],
    *,
    profile: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that validates ledger rows and passes each micro-batch to ``feeds``.

    Args:
        ledger: the streaming ledger DataFrame.
        target: the store, the static account dimension and FX rates, and the settings.
        feeds: feeds from ``jobs.ledger_batches``. They share state and are committed together.
        profile: a static, representative ledger sample, used to detect skewed account keys when
            the account dimension is too large to broadcast. In that case, omitting it means every
            account is salted.
        interval: see ``sink.start``.
    """
    validated_df = quarantine.apply_row_rules(
        ledger, target.accounts, target.fx_rates, target.settings, profile
    )

    def commit_batch(batch_df: DataFrame, step: str) -> None:
        LedgerBatch(
            quarantine.apply_duplicate_rule(_flag_duplicates(batch_df)), target
        ).commit(feeds, step)

    stream = _union_duplicate_ids(
        validated_df, quarantine.filter_accepted_rows(validated_df)
    )
    return sink.start(stream, target.store, "ledger", commit_batch, interval=interval)


def start_quality_monitor(
    ledger: DataFrame,
    target: LedgerTarget,
    *,
    profile: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains data quality counts per received date.

    As in the validation report, the counts are independent, and invalid rows also count towards
    duplicate detection. See ``start_ledger_stream`` for the arguments.
    """
    metrics = {
        "row_count": F.count("*"),
        "orphan_rows": F.count_if(~F.col("is_known_account")),
        "unknown_currency_rows": F.count_if(~F.col("is_known_currency")),
        "low_amount_rows": F.count_if(quarantine.is_low_amount(target.settings)),
        "repeated_id_rows": F.count_if("is_repeat"),
        "late_rows": F.count_if(
            micros_between("txn_time", "received_at") > MONITOR_WATERMARK_DELAY
        ),
    }
    keys = ["received_date"]

    def commit_batch(batch_df: DataFrame, step: str) -> None:
        flagged_df = _flag_duplicates(batch_df).withColumn(
            "received_date", day_of("received_at")
        )
        counts_df = flagged_df.groupBy(*keys).agg(*alias_columns(**metrics))
        merged_df = merge_aggregates(
            counts_df, target.store.read_if_present(DAILY_QUALITY), keys, added=metrics
        )
        target.store.commit(
            TableWrite(DAILY_QUALITY, merged_df, "upsert", keys=keys), step=step
        )

    enriched_df = quarantine.with_reference_flags(
        ledger, target.accounts, target.fx_rates, profile
    )
    stream = _union_duplicate_ids(enriched_df, ledger)
    return sink.start(stream, target.store, "quality", commit_batch, interval=interval)


def _union_duplicate_ids(df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Union ledger rows with the streaming equivalent of ``quarantine.find_duplicate_ids``."""
    # In a stream, current_timestamp() identifies the micro-batch and is stable across retries.
    timestamped_df = candidates_df.withColumn("_batch", F.current_timestamp())
    is_new = F.min("_batch") == F.max("_batch")
    aggregations = alias_columns(
        winner_seq=F.when(is_new, F.min("ledger_seq")), is_contested=F.count("*") > 1
    )
    return union_all(
        [
            df,
            timestamped_df.groupBy("transaction_id")
            .agg(*aggregations)
            .filter("is_contested"),
        ]
    )


def _flag_duplicates(batch_df: DataFrame) -> DataFrame:
    """Split a micro-batch back into ledger rows and duplicate IDs, then flag the duplicate rows."""
    is_dedup_record = F.col("is_contested").isNotNull()
    ledger = quarantine.deduplicate_delivery(
        batch_df.filter(~is_dedup_record).drop(*DEDUP_COLUMNS)
    )
    duplicate_ids = batch_df.filter(is_dedup_record).select(
        "transaction_id", *DEDUP_COLUMNS
    )
    return quarantine.flag_duplicates(ledger, duplicate_ids)
