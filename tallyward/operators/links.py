"""Related parties: groups, distances and owners derived from the links in KYC files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.logic import is_one_of
from tallyward.functions.money import from_cents, sum_money, to_cents
from tallyward.functions.times import days_to_micros, time_bucket, to_micros
from tallyward.operators import graph, structuring
from tallyward.operators.frames import alias_columns, union_all
from tallyward.operators.joins import lookup_join
from tallyward.operators.ordered import (
    top_n_per_group,
    with_window_measures,
    cumulative_sum,
)
from tallyward.operators.skew import materialize_unless_tiny
from tallyward.operators.summary import is_high_priority
from tallyward.settings import DEFAULTS, Settings


def filter_registered_links(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return links between two distinct registered accounts as ``source`` to ``target`` edges."""
    edges = links.withColumnsRenamed(
        {"account_id": "source", "linked_account_id": "target"}
    )
    valid_edges = edges.filter(F.col("source") != F.col("target"))
    for endpoint in ("source", "target"):
        account_ids = accounts.select(F.col("account_id").alias(endpoint))
        valid_edges = lookup_join(
            valid_edges,
            account_ids,
            [endpoint],
            "left_semi",
            spread_by="link_id",
            profile=edges,
        )
    return valid_edges


def find_account_groups(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign each account to its connected component, identified by the lowest account id."""
    components = graph.connected_components(filter_registered_links(links, accounts))
    members = materialize_unless_tiny(
        components.withColumnRenamed("node", "account_id")
    )
    groups = members.groupBy("component").agg(
        F.min("account_id").alias("group_id"), F.count("*").alias("group_size")
    )
    linked = lookup_join(members, groups, ["component"], spread_by="account_id")
    return accounts.join(linked, "account_id", "left").select(
        "account_id",
        F.coalesce("group_id", "account_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def compute_distance_to_high_risk(
    links: DataFrame, accounts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the hops from each account to the nearest one rated HIGH or in a high-risk country."""
    is_high_risk = is_one_of("risk_rating", ["HIGH"]) | is_one_of(
        "jurisdiction", settings.high_risk_jurisdictions
    )
    seeds = accounts.filter(is_high_risk).select(F.col("account_id").alias("node"))
    nearest = graph.find_nearest_seeds(filter_registered_links(links, accounts), seeds)
    distances = nearest.select(
        *alias_columns(account_id="node", hops="hops", nearest_account_id="seed")
    )
    return accounts.select("account_id").join(distances, "account_id", "left")


def find_ultimate_owners(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find the root of each ownership chain, following each account's latest ownership link."""
    ownership = filter_registered_links(
        links.filter(F.col("link_type") == "OWNED_BY"), accounts
    )
    latest = top_n_per_group(ownership, ["source"], [F.desc("link_id")])
    roots = graph.find_roots(
        latest.select(*alias_columns(node="source", parent="target"))
    )
    return accounts.join(roots, F.col("account_id") == F.col("node"), "left").select(
        "account_id",
        F.col("root").isNotNull().alias("has_owner"),
        F.coalesce("root", "account_id").alias("ultimate_owner_id"),
    )


def aggregate_owner_exposure(summary: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate the account summary per ultimate owner. A root that has an owner is in a cycle."""
    is_root = F.col("account_id") == F.col("ultimate_owner_id")
    holdings = owners.join(summary, "account_id", "left")
    return holdings.groupBy("ultimate_owner_id").agg(
        F.bool_or(is_root & F.col("has_owner")).alias("in_cycle"),
        F.count("*").alias("account_count"),
        sum_money("total_volume_usd").alias("total_volume_usd"),
        F.count_if(is_high_priority()).alias("high_priority_count"),
    )


def detect_group_structuring(
    fact: DataFrame, groups: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each group's first multi-account structuring window whose total reaches the threshold.

    A transaction is active for one window length, and an account is active while any of its
    transactions is. Cumulative sums over the start and end events of these intervals give the exact
    rows, cents and distinct accounts in every window, without collecting the window's members.
    """
    window_micros = days_to_micros(settings.structuring_window_days)
    group_keys = ["group_id", "group_size"]
    linked = materialize_unless_tiny(groups.filter(F.col("group_size") > 1))
    candidates = structuring.filter_candidates(fact, settings).select(
        "ledger_seq", "account_id", "txn_time", "amount_usd"
    )
    candidates = materialize_unless_tiny(
        lookup_join(candidates, linked, ["account_id"], "inner").drop("ledger_seq")
    )

    start = to_micros("txn_time")
    txn_events = _interval_boundary_events(
        start, start + window_micros, row_count=F.lit(1), cents=to_cents("amount_usd")
    )
    events = union_all(
        [
            candidates.select(*group_keys, "txn_time", txn_events),
            _build_active_intervals(candidates, group_keys, window_micros).select(
                *group_keys,
                _interval_boundary_events(
                    F.col("since"), F.col("until"), accounts=F.lit(1)
                ),
            ),
        ]
    )
    timeline = events.groupBy(*group_keys, "at").agg(
        F.max(F.when(F.col("row_count") > 0, F.col("txn_time"))).alias("window_end"),
        *[F.sum(name).alias(name) for name in ("row_count", "cents", "accounts")],
    )
    windows = with_window_measures(
        materialize_unless_tiny(timeline),
        ["group_id"],
        ["at"],
        transactions_in_window=cumulative_sum("row_count"),
        accounts_in_window=cumulative_sum("accounts"),
        window_cents=cumulative_sum("cents"),
    )
    qualifying = windows.filter(
        F.col("window_end").isNotNull()
        & structuring.is_hit(settings)
        & structuring.reaches_threshold("window_cents", settings)
        & (F.col("accounts_in_window") >= 2)
    )
    return top_n_per_group(qualifying, ["group_id"], ["at"]).select(
        *group_keys,
        "window_end",
        "transactions_in_window",
        "accounts_in_window",
        from_cents("window_cents").alias("total_amount_usd"),
    )


def _build_active_intervals(
    df: DataFrame, group_keys: list[str], window_micros: int
) -> DataFrame:
    """Return disjoint ``[since, until)`` intervals in which an account has a row in the window."""
    bucket = time_bucket("txn_time", window_micros).alias("block")
    intervals = df.groupBy("account_id", *group_keys, bucket).agg(
        to_micros(F.min("txn_time")).alias("since"),
        (to_micros(F.max("txn_time")) + window_micros).alias("until"),
    )
    previous_end = F.lag("until").over(
        Window.partitionBy("account_id").orderBy("block")
    )
    return intervals.withColumn("since", F.greatest("since", previous_end))


def _interval_boundary_events(start: Column, end: Column, **deltas: Column) -> Column:
    """Emit two rows per interval: the deltas at ``start`` and their negations at ``end``."""
    negated = {name: -delta for name, delta in deltas.items()}
    return F.inline(
        F.array(
            F.struct(*alias_columns(at=start, **deltas)),
            F.struct(*alias_columns(at=end, **negated)),
        )
    )
