import random
from datetime import timedelta

import pytest

from tallyward.operators import structuring
from tallyward.settings import Settings
from tests.helpers import (
    account,
    time_after_start,
    make_fact_df,
    collect_sorted_rows,
    txn,
)


def make_burst_fact_df(spark, hours, **overrides):
    return make_fact_df(
        spark,
        [
            txn(n, txn_time=time_after_start(h), **overrides)
            for n, h in enumerate(hours)
        ],
    )


def test_detection_excludes_window_start_and_ignores_total_amount(spark):
    flags_df = structuring.structuring_flags(
        make_burst_fact_df(spark, [0, 12, 24, 30, 31])
    )
    assert collect_sorted_rows(flags_df) == [("A", time_after_start(30), 3, 300.0)]


def test_window_counts_all_rows_with_equal_timestamps(spark):
    flags_df = structuring.structuring_flags(make_burst_fact_df(spark, [0, 5, 5, 5, 5]))
    assert collect_sorted_rows(flags_df) == [("A", time_after_start(5), 5, 500.0)]


def test_excludes_large_amounts_null_amounts_and_null_timestamps(spark):
    ledger = [txn(1), txn(2), txn(3, amount=10000.0), txn(4, amount=None)]
    ledger += [txn(n, txn_time=None) for n in (5, 6, 7)]
    assert (
        collect_sorted_rows(structuring.structuring_flags(make_fact_df(spark, ledger)))
        == []
    )


def test_gap_of_one_window_between_hits_starts_new_episode(spark):
    episodes_df = structuring.merge_hits_into_episodes(
        make_burst_fact_df(spark, [0, 1, 2, 26, 26, 26, 49, 200])
    )
    assert collect_sorted_rows(episodes_df) == [
        ("A", 1, time_after_start(0), time_after_start(2), 3, 300.0),
        ("A", 2, time_after_start(26), time_after_start(49), 4, 400.0),
    ]


@pytest.mark.parametrize(("window_days", "least"), [(1, 1), (0.5, 2), (1, 4), (3, 7)])
def test_windows_and_flags_match_brute_force(spark, window_days, least):
    rng = random.Random(least)
    ledger = [
        txn(
            n,
            account_id=str(rng.randrange(15)),
            txn_time=time_after_start(6 * rng.randrange(90)),
            amount=n + 1,
        )
        for n in range(400)
    ]
    expected_windows, expected_flags = [], {}
    for row in sorted(ledger, key=lambda row: row["txn_time"]):
        account_id, end = row["account_id"], row["txn_time"]
        start = end - timedelta(days=window_days)
        account_txns = [other for other in ledger if other["account_id"] == account_id]
        window_amounts = [
            other["amount"]
            for other in account_txns
            if start < other["txn_time"] <= end
        ]
        expected_windows.append(
            (row["ledger_seq"], len(window_amounts), sum(window_amounts))
        )
        if len(window_amounts) >= least:
            expected_flags.setdefault(
                account_id, (account_id, end, len(window_amounts), sum(window_amounts))
            )

    settings = Settings(
        structuring_window_days=window_days, structuring_txn_count_threshold=least
    )
    fact_df = make_fact_df(
        spark, ledger, [account(str(n)) for n in range(15)], settings
    )
    rolling_df = structuring.compute_rolling_activity(fact_df, settings)
    columns = ("ledger_seq", "transactions_in_window", "total_amount_usd")
    assert collect_sorted_rows(rolling_df, *columns) == sorted(expected_windows)
    assert expected_flags
    assert collect_sorted_rows(
        structuring.structuring_flags(fact_df, settings)
    ) == sorted(expected_flags.values())
