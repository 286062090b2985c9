import pytest

from tallyward.operators import register
from tests.helpers import (
    account,
    time_after_start,
    make_fact_df,
    make_source_df,
    collect_as_dict,
    collect_sorted_rows,
    txn,
)


def update(update_id, hour, **overrides):
    metadata = {
        "update_id": update_id,
        "effective_at": time_after_start(hour),
        "is_deleted": False,
    }
    return account("A") | metadata | overrides


@pytest.fixture(scope="module")
def history(spark):
    updates = [
        update(1, 1, client_name="Renamed"),
        update(2, 2, risk_rating="MEDIUM"),
        update(3, 2, risk_rating="HIGH"),
        update(3, 2, risk_rating="HIGH"),
        update(4, 2, risk_rating="unusable"),
        update(6, 4, is_deleted=True),
        update(5, 6, risk_rating="HIGH"),
    ]
    accounts_df = make_source_df(spark, "accounts", [account("A")])
    return register.build_risk_history(
        accounts_df, make_source_df(spark, "account_updates", updates)
    )


def test_only_risk_changes_and_deletes_close_a_version(history):
    assert collect_sorted_rows(
        history, "version_no", "risk_rating", "valid_from", "valid_to"
    ) == [
        (1, "LOW", None, time_after_start(2)),
        (2, "HIGH", time_after_start(2), time_after_start(4)),
        (3, "HIGH", time_after_start(6), None),
    ]


def test_point_in_time_join_uses_new_version_at_boundary(spark, history):
    timestamps = [
        time_after_start(2, microseconds=-1),
        time_after_start(2),
        time_after_start(4),
        time_after_start(6),
        None,
    ]
    fact_df = make_fact_df(
        spark, [txn(n, txn_time=ts) for n, ts in enumerate(timestamps)]
    )
    versions = collect_as_dict(
        register.join_point_in_time_risk(fact_df, history), "ledger_seq", "version_no"
    )
    assert list(versions.values()) == [1, 2, None, 3, None]


def test_consolidation_takes_first_non_null_value_per_column(spark):
    records = [
        {"record_seq": 3, "account_id": "A", "client_name": "Later", "domicile": "NA"},
        {"record_seq": 2, "account_id": "A", "client_name": ""},
        {"record_seq": 1, "account_id": "B"},
        {"record_seq": 4, "account_id": "B", "domicile": "US"},
        {"record_seq": 5, "account_id": None},
    ]
    merged_df = register.consolidate_accounts(
        make_source_df(spark, "legacy_accounts", records)
    )
    assert collect_sorted_rows(
        merged_df, "account_id", "client_name", "jurisdiction", "has_conflict"
    ) == [
        ("A", "", "NA", True),
        ("B", None, "US", False),
    ]
