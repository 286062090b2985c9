"""Test scan counts during incremental refreshes and that their exports match a full export."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tallyward.jobs import incremental, ledger_batches
from tallyward.operators import validation
from tallyward.operators.exposure import aggregate_jurisdiction_totals
from tallyward.operators.quarantine import screen_ledger
from tallyward.scratch import materialize
from tallyward.sources.exports import ExportFolder
from tallyward.sources.store import TableWrite
from tallyward.sources.warehouse import ACCOUNTS, FACT, Warehouse
from tests.helpers import (
    RATES,
    account,
    assert_same_table,
    time_after_start,
    make_source_df,
    collect_sorted_rows,
    txn,
    collect_operator_metrics,
)

ROW_COUNT = 1000


@pytest.fixture
def target(spark, store):
    accounts = [
        account("A"),
        account("B", jurisdiction="KP"),
        account(None, jurisdiction=None),
    ]
    lookup_dfs = make_source_df(spark, "accounts", accounts), make_source_df(
        spark, "fx_rates", RATES
    )
    return ledger_batches.LedgerTarget(store, *lookup_dfs)


def run_refresh(target, day, rows):
    ledger_df = make_source_df(target.store.spark, "ledger", rows)
    incremental.refresh_warehouse(ledger_df, date(2025, 1, day), target)


def count_full_scans(spark, action):
    scan_row_counts = collect_operator_metrics(
        spark, action, "Scan parquet ", "number of output rows"
    )
    return sum(row_count >= ROW_COUNT for row_count in scan_row_counts)


def read_csv_export(export_dir):
    part_files = Path(export_dir).glob("part-*")
    file_lines = [part_file.read_text().splitlines() for part_file in part_files]
    return {lines[0] for lines in file_lines}, sorted(
        line for lines in file_lines for line in lines[1:]
    )


def assert_exports_match_full_export(store, expected_dir):
    warehouse = Warehouse(store.spark, store.root)
    extracts = warehouse.extracts(aggregate_jurisdiction_totals(warehouse.table(FACT)))
    ExportFolder(store.spark, str(expected_dir)).replace(extracts)
    for name in extracts:
        assert read_csv_export(f"{store.root}/exports/{name}") == read_csv_export(
            expected_dir / name
        )


def test_refresh_scans_existing_fact_rows_only_for_deduplication(spark, target):
    run_refresh(
        target,
        1,
        [txn(n, txn_time=time_after_start(minutes=n)) for n in range(ROW_COUNT)],
    )
    second_batch = [txn(ROW_COUNT), txn(ROW_COUNT + 1, transaction_id="T0")]
    assert count_full_scans(spark, lambda: run_refresh(target, 2, second_batch)) == 1


def test_alerts_compute_batch_account_ids_once(spark, target):
    def make_batch(*rows):
        screened_df = screen_ledger(
            make_source_df(spark, "ledger", rows), target.accounts, target.fx_rates
        )
        return ledger_batches.LedgerBatch(materialize(screened_df), target)

    feeds = [ledger_batches.feed_structuring_alerts]
    make_batch(txn(-1), txn(-2), txn(-3)).commit(feeds, "first")
    second_batch = make_batch(*map(txn, range(ROW_COUNT)))
    # One scan of the batch and three of its per-timestamp aggregates: to get the account IDs,
    # compute the alerts and persist the state.
    assert count_full_scans(spark, lambda: second_batch.commit(feeds, "second")) == 4


def test_accounts_are_validated_and_compared_once_across_batches(spark, target):
    accounts_df = materialize(
        make_source_df(spark, "accounts", [account(f"A{n}") for n in range(ROW_COUNT)])
    )
    target, ledger_df = replace(target, accounts=accounts_df), make_source_df(
        spark, "ledger", [txn(1), txn(1)]
    )
    report_df = validation.validate(ledger_df, accounts_df, target.fx_rates)
    expected = report_df.unionByName(
        validation.check_one_rate_per_currency(target.fx_rates)
    ).toArrow()
    target.store.commit(*target.register_writes())

    def check_batch():
        assert_same_table(target.gate_report(ledger_df).toArrow(), expected)
        assert target.register_writes() == []

    check_batch()
    assert count_full_scans(spark, check_batch) == 1
    target.store.commit(TableWrite(ACCOUNTS, accounts_df.limit(1)))
    assert len(target.register_writes()) == 1


def test_exports_stay_consistent_after_edge_case_batches_account_update_and_backfill(
    spark, target, tmp_path
):
    initial_rows = [
        txn(1, amount=9500.0, currency="EUR"),
        txn(2, account_id=None, amount=None),
    ]
    run_refresh(
        target,
        1,
        [
            *initial_rows,
            *initial_rows,
            txn(3, account_id="B", transaction_id=None, txn_time=None),
        ],
    )
    updated_target = replace(
        target, accounts=make_source_df(spark, "accounts", map(account, "AB"))
    )
    batch_df = make_source_df(
        spark, "ledger", [txn(4, account_id="B"), txn(5, amount=2e4)]
    )
    incremental.load_ledger_batch(batch_df, date(2025, 1, 2), updated_target)
    run_refresh(
        updated_target, 3, [txn(6, transaction_id="T1"), txn(7, transaction_id=None)]
    )
    run_refresh(updated_target, 4, [])
    assert_exports_match_full_export(target.store, tmp_path / "appended")

    lower_rates_df = make_source_df(
        spark, "fx_rates", [{"currency": "EUR", "usd_rate": 0.5}]
    )
    Warehouse(spark, target.store.root).revalue_month(date(2025, 1, 1), lower_rates_df)
    run_refresh(updated_target, 5, [txn(8)])
    assert_exports_match_full_export(target.store, tmp_path / "revalued")


def test_staged_rows_are_written_once_and_visible_after_commit(spark, store):
    staged = store.stage(TableWrite("numbers", spark.range(2), "append"))
    assert (collect_sorted_rows(staged.rows), store.tables()) == ([(0,), (1,)], [])
    store.commit(staged)
    assert sorted(store.read("numbers").inputFiles()) == sorted(
        staged.rows.inputFiles()
    )
