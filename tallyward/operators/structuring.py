"""Structuring detection: several transactions below the reporting threshold within a short time.

A *candidate* is a fact row with a timestamp and a USD amount below the large transaction threshold.
Its *window* contains the account's candidates in ``(time - window length, time]``, which excludes
rows exactly one window older and includes rows with the same timestamp. A *hit* is a candidate
whose window reaches the count threshold. A *timeline* has one aggregated row of candidates per
account and timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.logic import is_true, null_to_zero
from tallyward.functions.money import from_cents, sum_cents, to_cents
from tallyward.functions.times import (
    days_to_micros,
    micros_between,
    time_bucket,
    to_micros,
)
from tallyward.operators.frames import alias_columns
from tallyward.operators.joins import lookup_join
from tallyward.operators.ordered import (
    top_n_per_group,
    lead_non_null,
    with_window_measures,
    cumulative_sum,
)
from tallyward.operators.skew import HotKeys, find_hot_keys, materialize_unless_tiny
from tallyward.operators.trailing import TrailingSum, with_trailing_sums
from tallyward.settings import DEFAULTS, Settings


def filter_candidates(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return fact rows with an account, a timestamp and an amount below the reporting threshold."""
    return fact.filter(
        F.col("account_id").isNotNull()
        & F.col("txn_time").isNotNull()
        & (F.col("amount_usd") < settings.large_transaction_usd_threshold)
    )


def aggregate_by_timestamp(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate candidates into ``row_count`` and ``cents`` per account and timestamp."""
    aggregations = alias_columns(row_count=F.count("*"), cents=sum_cents("amount_usd"))
    return (
        filter_candidates(fact, settings)
        .groupBy("account_id", "txn_time")
        .agg(*aggregations)
    )


def prune_timeline(
    timeline: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = ("account_id",),
) -> DataFrame:
    """Prune a timeline to the rows that can determine its earliest hit.

    Split time into buckets of one window length, and let k be the count threshold. Any k timestamps
    in one bucket produce a hit, so no bucket has more than k up to the earliest hit. Keeping the
    first k per bucket therefore preserves that hit and its window. Even for the busiest account,
    the output size is bounded by the time span.
    """
    bucket = time_bucket("txn_time", days_to_micros(settings.structuring_window_days))
    count_threshold = settings.structuring_txn_count_threshold
    return top_n_per_group(timeline, [*keys, bucket], ["txn_time"], count_threshold)


def build_pruned_timeline(
    fact: DataFrame, hot_keys: HotKeys, settings: Settings = DEFAULTS
) -> DataFrame:
    """Prune fact rows as in ``prune_timeline``, as input for ``find_first_bursts``.

    Only accounts in ``hot_keys`` are aggregated by timestamp; the others need just one sort.
    """
    candidates = filter_candidates(fact, settings).select(
        "account_id", "txn_time", "amount_usd"
    )
    bucket = time_bucket("txn_time", days_to_micros(settings.structuring_window_days))
    time_rank = F.dense_rank().over(
        Window.partitionBy("account_id", bucket).orderBy("txn_time")
    )
    metrics = alias_columns(
        row_count=F.lit(1).cast("long"), cents=to_cents("amount_usd")
    )
    non_hot_rows = candidates.filter(~hot_keys.is_hot()) if hot_keys else candidates
    pruned = (
        non_hot_rows.repartition("account_id")
        .withColumn("_place", time_rank)
        .filter(F.col("_place") <= settings.structuring_txn_count_threshold)
        .select("account_id", "txn_time", *metrics)
    )
    if not hot_keys:
        return pruned
    hot_timeline = aggregate_by_timestamp(
        candidates.filter(hot_keys.is_hot()), settings
    )
    return pruned.unionByName(prune_timeline(hot_timeline, settings))


def find_earliest_hits(
    timeline: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = ("account_id",),
) -> DataFrame:
    """Return the window end, transaction count and USD total of each group's earliest hit."""
    window_spec = Window.partitionBy(*keys).orderBy("_at")
    frame = window_spec.rangeBetween(
        1 - days_to_micros(settings.structuring_window_days), 0
    )
    metrics = alias_columns(
        window_end="txn_time",
        transactions_in_window=F.sum("row_count").over(frame),
        total_amount_usd=from_cents(F.sum("cents").over(frame)),
    )
    pruned = prune_timeline(timeline, settings, keys).withColumn(
        "_at", to_micros("txn_time")
    )
    hits = pruned.select(*keys, "_at", *metrics).filter(is_hit(settings))
    return top_n_per_group(hits, keys, ["_at"]).drop("_at")


def is_hit(settings: Settings) -> Column:
    """Return whether ``transactions_in_window`` reaches the threshold, regardless of amount."""
    return F.col("transactions_in_window") >= settings.structuring_txn_count_threshold


def reaches_threshold(cents_column: str, settings: Settings) -> Column:
    """Return whether a total in cents is at least the reporting threshold."""
    return F.col(cents_column) >= to_cents(
        F.lit(float(settings.large_transaction_usd_threshold))
    )


def structuring_flags(
    fact: DataFrame, settings: Settings = DEFAULTS, profile: DataFrame | None = None
) -> DataFrame:
    """Return the earliest hit for each account that has one.

    If given, ``profile`` is sampled for hot keys instead of ``fact``; see ``joins.lookup_join``.
    """
    candidates = filter_candidates(fact, settings).select(
        "account_id", "txn_time", "amount_usd"
    )
    hot_keys = find_hot_keys(fact if profile is None else profile, ["account_id"])
    return find_first_bursts(
        candidates, F.lit(1), to_cents("amount_usd"), hot_keys, settings
    )


def find_first_bursts(
    df: DataFrame,
    row_count: Column,
    cents: Column,
    hot_keys: HotKeys,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Like ``find_earliest_hits``, but input rows may share a timestamp.

    Each row represents ``row_count`` candidates. Non-hot accounts are shuffled and sorted once, and
    their amounts are summed only for the reported window. Accounts in ``hot_keys`` are aggregated
    by timestamp and pruned per time bucket before being partitioned by account.
    """
    window_micros = days_to_micros(settings.structuring_window_days)
    account_window = Window.partitionBy("account_id")

    def running_count(offset_micros: int) -> Column:
        frame = account_window.orderBy("_at").rangeBetween(
            Window.unboundedPreceding, -offset_micros
        )
        return null_to_zero(F.sum(row_count).over(frame))

    non_hot_rows = df.filter(~hot_keys.is_hot()) if hot_keys else df
    txn_count = F.sum(row_count)
    total_cents = null_to_zero(F.sum(cents))
    non_hot_hits = (
        non_hot_rows.repartition("account_id")
        .withColumn("_at", to_micros("txn_time"))
        .withColumn(
            "transactions_in_window", running_count(0) - running_count(window_micros)
        )
        .withColumn(
            "window_end",
            F.min(F.when(is_hit(settings), F.col("txn_time"))).over(account_window),
        )
        .filter((to_micros("window_end") - F.col("_at")).between(0, window_micros - 1))
        .groupBy("account_id", "window_end")
        .agg(
            *alias_columns(
                transactions_in_window=txn_count,
                total_amount_usd=from_cents(total_cents),
            )
        )
    )
    if not hot_keys:
        return non_hot_hits
    by_timestamp = df.filter(hot_keys.is_hot()).groupBy("account_id", "txn_time")
    hot_timeline = by_timestamp.agg(
        *alias_columns(row_count=txn_count, cents=total_cents)
    )
    return non_hot_hits.unionByName(find_earliest_hits(hot_timeline, settings))


def compute_rolling_activity(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every candidate with its window's transaction count, USD total and hit flag."""
    output_columns = ("ledger_seq", "account_id", "txn_time", "amount_usd")
    window_micros = days_to_micros(settings.structuring_window_days)
    window_totals = with_trailing_sums(
        materialize_unless_tiny(
            filter_candidates(fact, settings).select(*output_columns)
        ),
        ["account_id"],
        row_id="ledger_seq",
        transactions_in_window=TrailingSum(F.lit(1), window_micros),
        window_cents=TrailingSum(to_cents("amount_usd"), window_micros),
    )
    metrics = alias_columns(
        total_amount_usd=from_cents("window_cents"), is_hit=is_hit(settings)
    )
    return window_totals.select(*output_columns, "transactions_in_window", *metrics)


def find_all_hits(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Like ``structuring_flags``, but return a row for every account and timestamp with a hit."""
    hits = _compute_window_totals(fact, settings).filter(is_hit(settings))
    return hits.select(
        "account_id",
        F.col("txn_time").alias("window_end"),
        "transactions_in_window",
        from_cents("window_cents").alias("total_amount_usd"),
    )


def get_evidence_transactions(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the transactions in each flagged window, numbered in time order."""
    output_columns = (
        "ledger_seq",
        "transaction_id",
        "txn_time",
        "transaction_type",
        "counterparty_country",
        "amount_usd",
    )
    candidates = materialize_unless_tiny(
        filter_candidates(fact, settings).select("account_id", *output_columns)
    )
    flags = materialize_unless_tiny(
        structuring_flags(candidates, settings).select("account_id", "window_end")
    )
    age_micros = micros_between("txn_time", "window_end")
    in_window = lookup_join(candidates, flags, ["account_id"], "inner").filter(
        age_micros.between(0, days_to_micros(settings.structuring_window_days) - 1)
    )
    order_by = ["txn_time", "ledger_seq"]
    numbered = with_window_measures(
        materialize_unless_tiny(in_window),
        ["account_id"],
        order_by,
        item_no=cumulative_sum(F.lit(1)),
    )
    return numbered.select("account_id", "window_end", "item_no", *output_columns)


def find_windows_over_threshold(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each account's hits that reach the reporting threshold: count, first and peak."""
    qualifying = _compute_window_totals(fact, settings).filter(
        is_hit(settings) & reaches_threshold("window_cents", settings)
    )
    peak_sort_key = F.struct(
        -F.col("window_cents"), "txn_time", "transactions_in_window", "window_cents"
    )
    per_account = qualifying.groupBy("account_id").agg(
        F.count("*").alias("window_count"),
        F.min("txn_time").alias("first_window_end"),
        F.min(peak_sort_key).alias("peak"),
    )
    peak_columns = alias_columns(
        peak_window_end="peak.txn_time",
        peak_transactions="peak.transactions_in_window",
        peak_amount_usd=from_cents("peak.window_cents"),
    )
    return per_account.select(
        "account_id", "window_count", "first_window_end", *peak_columns
    )


def merge_hits_into_episodes(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each account's hits into episodes separated by gaps of at least one window length.

    Each timeline row is assigned to the first hit whose window contains it. Hits in the same
    window-length bucket always share an episode, so numbering only scans one row per bucket.
    """
    window_micros = days_to_micros(settings.structuring_window_days)
    hit_time = F.when(is_hit(settings), F.col("txn_time")).alias("own_hit")
    timeline = _compute_window_totals(fact, settings).select(
        "account_id", "txn_time", "row_count", "cents", hit_time
    )
    in_hit_window = (
        with_window_measures(
            materialize_unless_tiny(timeline),
            ["account_id"],
            ["txn_time"],
            next_hit=lead_non_null("own_hit"),
        )
        .withColumn("hit", F.coalesce("own_hit", "next_hit"))
        .filter(micros_between("txn_time", "hit") < window_micros)
    )
    buckets = in_hit_window.groupBy(
        "account_id", time_bucket("hit", window_micros).alias("block")
    ).agg(
        F.min("txn_time").alias("first_time"),
        F.min("hit").alias("first_hit"),
        F.max("hit").alias("last_hit"),
        F.sum("row_count").alias("row_count"),
        F.sum("cents").alias("cents"),
    )
    window_spec = Window.partitionBy("account_id").orderBy("block")
    continues_episode = is_true(
        micros_between(F.lag("last_hit").over(window_spec), "first_hit") < window_micros
    )
    numbered = buckets.withColumn("starts", ~continues_episode).withColumn(
        "episode_no", F.count_if("starts").over(window_spec)
    )
    return numbered.groupBy("account_id", "episode_no").agg(
        F.min("first_time").alias("episode_start"),
        F.max("last_hit").alias("episode_end"),
        F.sum("row_count").alias("transaction_count"),
        from_cents(F.sum("cents")).alias("total_amount_usd"),
    )


def _compute_window_totals(fact: DataFrame, settings: Settings) -> DataFrame:
    """Compute ``transactions_in_window`` and ``window_cents`` per account and timestamp."""
    window_micros = days_to_micros(settings.structuring_window_days)
    return with_trailing_sums(
        materialize_unless_tiny(aggregate_by_timestamp(fact, settings)),
        ["account_id"],
        transactions_in_window=TrailingSum(F.col("row_count"), window_micros),
        window_cents=TrailingSum(F.col("cents"), window_micros),
    )
