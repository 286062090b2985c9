from dataclasses import replace
from datetime import date, datetime

import pytest

from tallyward.jobs import dimensions, incremental
from tallyward.jobs.compliance import QUARANTINED
from tallyward.jobs.ledger_batches import LedgerTarget, feed_account_summary
from tallyward.operators.quarantine import DUPLICATE, LOW_AMOUNT, ORPHAN
from tallyward.operators.validation import QualityGateError
from tallyward.sources.store import TableWrite
from tallyward.sources.warehouse import FACT, SUMMARY, Warehouse
from tests.helpers import (
    RATES,
    account,
    make_source_df,
    collect_as_dict,
    collect_sorted_rows,
    txn,
)


def make_ledger_target(spark, store, *account_ids):
    accounts = make_source_df(spark, "accounts", map(account, account_ids))
    return LedgerTarget(store, accounts, make_source_df(spark, "fx_rates", RATES))


def test_batches_are_deduplicated_against_history_and_loaded_once(spark, store):
    target = make_ledger_target(spark, store, "A")
    q1_start = date(2025, 1, 1)
    q2_start = date(2025, 4, 1)
    batches = {
        q1_start: [txn(5), txn(6, amount=0.0)],
        q2_start: [txn(1, transaction_id="T5"), txn(7)],
    }
    for start in (q1_start, q2_start, q1_start):
        batch_df = make_source_df(spark, "ledger", batches[start])
        incremental.load_ledger_batch(batch_df, start, target, [feed_account_summary])

    assert collect_sorted_rows(store.read(FACT), "ledger_seq") == [(5,), (7,)]
    assert collect_as_dict(store.read(QUARANTINED), "ledger_seq", "reason") == {
        1: DUPLICATE,
        6: LOW_AMOUNT,
    }
    assert collect_as_dict(store.read(SUMMARY), "account_id", "total_volume_usd") == {
        "A": 200.0
    }
    audit = store.read(incremental.LOAD_AUDIT)
    assert collect_as_dict(audit, "batch_start", "stored_volume_usd") == {
        q1_start: 100.0,
        q2_start: 200.0,
    }


def test_load_deduplicates_identical_rows_and_rejects_conflicts(spark, store):
    def load(day, *rows):
        incremental.load_ledger_batch(
            make_source_df(spark, "ledger", rows), date(2025, 1, day), target
        )

    target = make_ledger_target(spark, store, "A")
    load(1, txn(1), txn(1))
    with pytest.raises(ValueError, match="already loaded with other rows"):
        load(1, txn(1), txn(2))
    with pytest.raises(ValueError, match="ledger_seq 3"):
        load(2, txn(3), txn(3, amount=5.0))
    join_query = (
        "SELECT ledger_seq FROM fact_transactions JOIN dim_accounts USING (account_id)"
    )
    assert collect_sorted_rows(Warehouse(spark, store.root).sql(join_query)) == [(1,)]


def test_refresh_detects_structuring_across_batches_unless_quality_gate_fails(
    spark, store
):
    def refresh(day, target, *rows):
        ledger = make_source_df(spark, "ledger", rows)
        kpis = incremental.refresh_warehouse(ledger, date(2025, 1, day), target)
        return collect_sorted_rows(
            kpis, "transactions_compiled", "structuring_flag_count"
        )

    valid_target = make_ledger_target(spark, store, "A")
    invalid_target = replace(
        valid_target,
        accounts=make_source_df(spark, "accounts", [account("A", risk_rating="bogus")]),
    )
    assert refresh(1, valid_target, txn(1), txn(2)) == [(2, 0)]
    version = store.version()
    for failing_call in (
        invalid_target.checked,
        lambda: refresh(2, invalid_target, txn(3)),
    ):
        with pytest.raises(QualityGateError, match="risk_rating"):
            failing_call()
    assert refresh(1, valid_target, txn(1), txn(2)) == [(2, 0)]
    assert store.version() == version
    assert refresh(2, valid_target, txn(3)) == [(3, 1)]
    assert (
        spark.read.csv(f"{store.root}/exports/structuring_flags", header=True).count()
        == 1
    )


def test_split_by_quarter_handles_placeholder_date(spark):
    timestamps = [datetime(2025, 4, 1), datetime.min, datetime(2025, 6, 30, 23, 59)]
    ledger = make_source_df(
        spark, "ledger", [txn(n, received_at=ts) for n, ts in enumerate(timestamps)]
    )
    batches = incremental.split_by_quarter(ledger)
    assert [
        (start, collect_sorted_rows(batch_df, "ledger_seq"))
        for start, batch_df in batches.items()
    ] == [
        (date.min, [(1,)]),
        (date(2025, 4, 1), [(0,), (2,)]),
    ]


def test_release_quarantine_is_idempotent(spark, store):
    ledger = [
        txn(1, account_id="B", transaction_id="T2"),
        txn(2),
        txn(3, account_id="B"),
        txn(4, account_id="B", amount=0.0),
        txn(5, account_id="C"),
    ]
    target = make_ledger_target(spark, store, "A")
    incremental.load_ledger_batch(
        make_source_df(spark, "ledger", ledger), date(2025, 1, 1), target
    )
    updated_target = replace(
        target, accounts=make_source_df(spark, "accounts", map(account, "AB"))
    )

    outcomes = collect_as_dict(
        incremental.release_quarantine(updated_target), "ledger_seq", "outcome"
    )
    assert outcomes == {1: DUPLICATE, 3: "released", 4: LOW_AMOUNT, 5: ORPHAN}
    assert collect_as_dict(
        incremental.release_quarantine(updated_target), "ledger_seq", "outcome"
    ) == {5: ORPHAN}
    assert collect_sorted_rows(store.read(FACT), "ledger_seq") == [(2,), (3,)]
    quarantine_reasons = collect_as_dict(
        store.read(QUARANTINED), "ledger_seq", "reason"
    )
    assert quarantine_reasons == {1: DUPLICATE, 4: LOW_AMOUNT, 5: ORPHAN}


def test_rate_refresh_is_idempotent(spark, store):
    quoted_rates = [("EUR", 1.1), ("EUR", 1.2), ("EUR", 0.0), ("PLN", 0.25)]
    quotes = make_source_df(
        spark,
        "fx_quotes",
        [
            {
                "quote_id": n,
                "currency": currency,
                "usd_rate": rate,
                "as_of_date": date(2025, 2, 1),
            }
            for n, (currency, rate) in enumerate(quoted_rates)
        ],
    )
    store.commit(TableWrite(dimensions.RATES, make_source_df(spark, "fx_rates", RATES)))
    first_outcomes = collect_as_dict(
        dimensions.refresh_stored_rates(quotes, store), "currency", "outcome"
    )
    second_outcomes = collect_as_dict(
        dimensions.refresh_stored_rates(quotes, store), "currency", "outcome"
    )

    assert first_outcomes == {
        "ARS": "kept",
        "EUR": "updated",
        "PLN": "inserted",
        "USD": "kept",
    }
    assert set(second_outcomes.values()) == {"kept"}
    stored_rates = collect_as_dict(store.read(dimensions.RATES), "currency", "usd_rate")
    assert stored_rates == {"ARS": None, "EUR": 1.2, "PLN": 0.25, "USD": 1.0}
    assert collect_sorted_rows(store.read(dimensions.INVALID_QUOTES), "quote_id") == [
        (2,)
    ]
