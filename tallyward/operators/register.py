"""Account register updates, risk history and point-in-time lookups."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import is_true, is_one_of
from tallyward.operators.frames import alias_columns, union_all
from tallyward.operators.ordered import (
    top_n_per_group,
    lead_non_null,
    last_non_null,
    lag_non_null,
    with_window_measures,
    cumulative_sum,
)
from tallyward.operators.skew import materialize_unless_tiny
from tallyward.operators.summary import first_non_null
from tallyward.schemas import ACCOUNTS
from tallyward.settings import DEFAULTS, Settings

ATTRIBUTE_COLUMNS = tuple(name for name in ACCOUNTS.names if name != "account_id")
# The attributes tracked in the risk history.
RISK_STATE_COLUMNS = ("jurisdiction", "risk_rating", "kyc_status")


def is_usable_update(settings: Settings = DEFAULTS) -> Column:
    """Return whether an update can be applied: it is a delete or has a valid risk rating."""
    return F.col("is_deleted") | is_one_of("risk_rating", settings.valid_risk_ratings)


def get_latest_updates(updates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each account's latest usable update as a register row with update metadata."""
    newest_first = [F.desc("effective_at"), F.desc("update_id")]
    latest_updates = top_n_per_group(
        updates.filter(is_usable_update(settings)), ["account_id"], newest_first
    )
    last_update_id = F.col("update_id").alias("last_update_id")
    return latest_updates.select(
        *ACCOUNTS.names, last_update_id, "effective_at", "is_deleted"
    )


def drop_stale_updates(latest_updates: DataFrame, register: DataFrame) -> DataFrame:
    """Drop updates that are no newer than the version already applied to ``register``."""
    if "last_update_id" not in register.columns:
        return latest_updates
    version = F.struct("effective_at", "last_update_id")
    applied_versions = register.dropna(subset="last_update_id").select(
        "account_id", version.alias("applied")
    )
    joined = latest_updates.join(applied_versions, "account_id", "left")
    return joined.filter(~is_true(version <= F.col("applied"))).drop("applied")


def drop_tombstones(register: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows, if the register has any."""
    if "is_deleted" not in register.columns:
        return register
    return register.filter(~is_true(F.col("is_deleted"))).drop(
        "effective_at", "is_deleted"
    )


def merge_updates(
    accounts: DataFrame, updates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the register with all usable upserts and deletes applied, regardless of arrival order."""
    latest_updates = get_latest_updates(updates, settings)
    updated_ids = (
        updates.filter(is_usable_update(settings)).select("account_id").distinct()
    )
    return union_all(
        [
            accounts.join(updated_ids, "account_id", "left_anti"),
            drop_tombstones(latest_updates),
        ]
    )


def build_risk_history(
    accounts: DataFrame, updates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an SCD Type 2 history with one versioned row per account and unchanged risk period.

    ``valid_from`` is inclusive and ``valid_to`` exclusive; null means unbounded. Periods in which
    the account did not exist are omitted.
    """
    account_exists = F.col("state").isNotNull()
    state = F.struct(*RISK_STATE_COLUMNS)
    usable_updates = updates.filter(is_usable_update(settings))
    deduplicated_updates = top_n_per_group(
        usable_updates, ["account_id", "effective_at"], [F.desc("update_id")]
    )
    updated_states = deduplicated_updates.select(
        "account_id",
        *alias_columns(
            state=F.when(~F.col("is_deleted"), state), valid_from="effective_at"
        ),
    )
    states = union_all(
        [accounts.select("account_id", state.alias("state")), updated_states]
    )

    # Wrap in another struct so that the lag does not skip the null state of a deleted account.
    wrapped_state = F.struct("state")
    with_previous = with_window_measures(
        materialize_unless_tiny(states),
        ["account_id"],
        ["valid_from"],
        before=lag_non_null(wrapped_state),
    )
    changes = with_previous.filter(~wrapped_state.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    periods = with_window_measures(
        materialize_unless_tiny(changes),
        ["account_id"],
        ["valid_from"],
        version_no=cumulative_sum(account_exists.cast("int")),
        valid_to=lead_non_null("valid_from"),
    )
    return periods.filter(account_exists).select(
        "account_id",
        F.col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
    )


def join_point_in_time_risk(
    fact: DataFrame, history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each transaction to the ``build_risk_history`` period in effect at its timestamp.

    Periods and transactions are sorted into one timeline per account and each period is
    forward-filled, which avoids join fan-out for accounts with many transactions and changes.
    """
    output_columns = ("ledger_seq", "account_id", "txn_time", "amount_usd")
    period = F.struct("version_no", *RISK_STATE_COLUMNS, "valid_to")
    period_starts = history.select(
        "account_id", *alias_columns(txn_time="valid_from", period=period)
    )
    timeline = materialize_unless_tiny(
        union_all([fact.select(*output_columns), period_starts])
    )
    # A period's null ledger_seq sorts it before transactions with the same timestamp.
    forward_filled = with_window_measures(
        timeline,
        ["account_id"],
        ["txn_time", "ledger_seq"],
        period=last_non_null("period"),
    )

    txn_time = F.col("txn_time")
    effective_period = F.when(
        txn_time.isNotNull() & ~is_true(txn_time >= F.col("period.valid_to")),
        F.col("period"),
    )
    is_high_risk = is_one_of(
        effective_period["jurisdiction"], settings.high_risk_jurisdictions
    )
    return forward_filled.filter(F.col("ledger_seq").isNotNull()).select(
        *output_columns,
        *[
            effective_period[name].alias(name)
            for name in ("version_no", *RISK_STATE_COLUMNS)
        ],
        is_high_risk.alias("is_high_risk_jurisdiction_account"),
    )


def consolidate_accounts(extract: DataFrame) -> DataFrame:
    """Merge duplicate records into one per account, using each column's first non-null value.

    Records are ordered by ``record_seq``, and ``domicile`` is renamed to ``jurisdiction``.
    """
    records = extract.withColumnRenamed("domicile", "jurisdiction").dropna(
        subset="account_id"
    )
    conflict_checks = [
        is_true(F.min(name) != F.max(name)) for name in ATTRIBUTE_COLUMNS
    ]
    return records.groupBy("account_id").agg(
        *[first_non_null(name, "record_seq").alias(name) for name in ATTRIBUTE_COLUMNS],
        *alias_columns(
            record_count=F.count("*"), has_conflict=reduce(or_, conflict_checks)
        ),
    )
