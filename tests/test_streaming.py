"""Each batch runs in a new streaming query, so multi-batch tests also cover checkpoint recovery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyward import schemas
from tallyward.jobs import ledger_batches
from tallyward.jobs.compliance import QUARANTINED, REJECTED_LINES
from tallyward.jobs.dimensions import INVALID_UPDATES
from tallyward.jobs.ledger_batches import LedgerTarget
from tallyward.operators.quarantine import DUPLICATE, LOW_AMOUNT
from tallyward.operators.register import drop_tombstones
from tallyward.sources.store import TableWrite
from tallyward.sources.warehouse import ACCOUNTS, FACT, FLAGS, SUMMARY
from tallyward.streaming import csv_files, sink
from tallyward.streaming.ledger import start_ledger_stream
from tallyward.streaming.register import start_register_stream
from tallyward.streaming.replay import split_into_ranges
from tests.helpers import (
    account,
    time_after_start,
    make_source_df,
    collect_as_dict,
    collect_sorted_rows,
    make_source_dfs,
    txn,
)


def land_and_read_stream(store, table_name, rows):
    """Append rows to the store's landing folder and return a streaming DataFrame that reads it."""
    landing_dir = f"{store.root}/landing"
    make_source_df(store.spark, table_name, rows).write.mode("append").parquet(
        landing_dir
    )
    return store.spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[table_name]).parquet(
        landing_dir
    )


def ingest_ledger_rows(store, rows, *feeds):
    target = LedgerTarget(store, *make_source_dfs(store.spark, [])[1:])
    start_ledger_stream(
        land_and_read_stream(store, "ledger", rows), target, feeds
    ).awaitTermination()


def test_alerts_are_raised_at_count_threshold_and_updated_by_late_rows(store):
    batches = [
        (
            [
                txn(1, txn_time=time_after_start(23)),
                txn(2, txn_time=time_after_start(25)),
            ],
            [],
        ),
        ([txn(3, txn_time=time_after_start(25), transaction_id="T2")], []),
        (
            [
                txn(4, txn_time=time_after_start(40)),
                txn(5, txn_time=time_after_start(41)),
            ],
            [("A", time_after_start(40), 3, 300.0)],
        ),
        (
            [txn(6, txn_time=time_after_start(40))],
            [("A", time_after_start(40), 4, 400.0)],
        ),
        (
            [txn(7, txn_time=time_after_start(48))],
            [("A", time_after_start(40), 4, 400.0)],
        ),
        (
            [txn(8, txn_time=time_after_start(2))],
            [("A", time_after_start(25), 3, 300.0)],
        ),
    ]
    for rows, expected_alerts in batches:
        ingest_ledger_rows(store, rows, ledger_batches.feed_structuring_alerts)
        assert collect_sorted_rows(store.read(FLAGS)) == expected_alerts


@pytest.mark.parametrize("commit_succeeds", [False, True])
def test_ingestion_is_exactly_once_with_crash_before_or_after_commit(
    store, monkeypatch, commit_succeeds
):
    feeds = (
        ledger_batches.feed_fact,
        ledger_batches.feed_account_summary,
        ledger_batches.feed_daily_exposure,
    )
    original_commit = store.commit

    def failing_commit(*writes, step):
        if commit_succeeds:
            original_commit(*writes, step=step)
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "commit", failing_commit)
        ingest_ledger_rows(store, [txn(1), txn(2, amount=0.0)], *feeds)
    resent_rows = [
        txn(3, transaction_id="T1"),
        txn(4, transaction_id="T2", received_at=time_after_start(73)),
    ]
    ingest_ledger_rows(store, resent_rows, *feeds)

    assert collect_sorted_rows(store.read(FACT), "ledger_seq") == [(1,), (4,)]
    assert collect_as_dict(store.read(QUARANTINED), "ledger_seq", "reason") == {
        2: LOW_AMOUNT,
        3: DUPLICATE,
    }
    assert collect_sorted_rows(
        store.read(SUMMARY), "transaction_count", "total_volume_usd"
    ) == [(2, 200.0)]
    assert collect_sorted_rows(
        store.read(ledger_batches.DAILY_EXPOSURE), "row_count"
    ) == [(1,)]
    assert collect_sorted_rows(
        store.read(ledger_batches.OUT_OF_WINDOW_TRANSACTIONS), "ledger_seq"
    ) == [(4,)]


def test_deduplication_keeps_first_batch_for_redelivered_or_out_of_order_rows(store):
    for rows in ([txn(5), txn(6)], [txn(5), txn(1, transaction_id="T6"), txn(2)]):
        ingest_ledger_rows(store, rows, ledger_batches.feed_fact)
    assert collect_as_dict(store.read(FACT), "transaction_id", "ledger_seq") == {
        "T2": 2,
        "T5": 5,
        "T6": 6,
    }


def test_state_store_uses_rocksdb_without_changing_session_config(spark, store):
    ingest_ledger_rows(store, [txn(1)])
    assert list(Path(store.root).glob("checkpoints/ledger/state/**/*.changelog"))
    assert {spark.conf.get(key, None) for key in sink.STATE_STORE_SETTINGS} == {None}


def test_stale_update_does_not_overwrite_or_undelete_account(spark, store):
    def make_update(update_id, account_id, hour, **overrides):
        cdc_fields = {
            "update_id": update_id,
            "effective_at": time_after_start(hour),
            "is_deleted": False,
        }
        return account(account_id) | cdc_fields | overrides

    store.commit(
        TableWrite(ACCOUNTS, make_source_df(spark, "accounts", map(account, "ABC")))
    )
    invalid_update = make_update(3, "C", 9, risk_rating="low")
    batches = [
        [
            make_update(1, "A", 5, is_deleted=True),
            make_update(2, "B", 5),
            invalid_update,
        ],
        [
            invalid_update,
            make_update(4, "A", 4),
            make_update(5, "B", 4),
            make_update(6, "D", 1),
        ],
    ]
    for rows in batches:
        start_register_stream(
            land_and_read_stream(store, "account_updates", rows), store
        ).awaitTermination()
    accounts_df = drop_tombstones(store.read(ACCOUNTS))
    assert collect_as_dict(accounts_df, "account_id", "last_update_id") == {
        "B": 2,
        "C": None,
        "D": 6,
    }
    assert collect_sorted_rows(store.read(INVALID_UPDATES), "update_id") == [(3,)]


def test_csv_files_are_ingested_once_on_arrival(store, tmp_path):
    header = "transaction_id,account_id,timestamp,amount,currency\n"
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for file_name, records in {
        "b.csv": "T1,A,,1,USD\nT2,A,,one,USD\n",
        "a.csv": "",
    }.items():
        (landing_dir / file_name).write_text(header + records)
        csv_files.watch_csv_folder(str(landing_dir), store).awaitTermination()
    loaded_files_df = store.read(csv_files.LOADED_FILES)
    assert collect_sorted_rows(loaded_files_df, "accepted_rows", "rejected_rows") == [
        (0, 0),
        (1, 1),
    ]
    assert collect_sorted_rows(
        store.read(csv_files.TYPED_LEDGER), "transaction_id"
    ) == [("T1",)]
    assert collect_sorted_rows(store.read(REJECTED_LINES), "reason") == [
        ("bad_number",)
    ]


@pytest.mark.parametrize(("size", "parts"), [(0, 3), (1, 3), (100, 1), (100, 4)])
def test_replay_delivers_every_row_once_and_in_order(spark, size, parts):
    batches = split_into_ranges(spark.range(size), "id", parts)
    assert [
        n for batch_df in batches for (n,) in collect_sorted_rows(batch_df)
    ] == list(range(size))
