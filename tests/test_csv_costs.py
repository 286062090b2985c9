"""Tests for the shuffle, broadcast, scan and storage costs of reading CSV records."""

from random import Random
from unittest.mock import patch

import pytest

from tallyward import schemas
from tallyward.sources import csv_files, csv_lines, csv_records
from tests.helpers import (
    make_source_df,
    collect_sorted_rows,
    session_with_conf,
    txn,
    collect_operator_metrics,
)

SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "40000"}
HEADER = "transaction_id,account_id,amount,currency,timestamp,memo"


def test_materialized_source_loads_in_parallel_without_shuffle(spark, tmp_path):
    session = session_with_conf(spark, SMALL_PARTITIONS_CONF)
    path = str(tmp_path / "ledger")
    # Synthetic data with multiline memos, duplicate rows and missing values.
    ledger = [txn(n, memo=f'two\r\n"lines", {n}\n') for n in range(1000)] + [
        txn(0),
        txn(0),
        {},
    ]
    source_df = make_source_df(
        session, "ledger", [*ledger, txn(-1, memo="", amount=float("nan"))]
    )
    expected = collect_sorted_rows(
        make_source_df(session, "ledger", [*ledger, txn(-1, amount=None)])
    )

    def load_twice():
        for build_source in (lambda: source_df.coalesce(1), pytest.fail):
            loaded_df = csv_files.load_or_materialize(
                session, path, schemas.LEDGER, build_source
            )
            assert collect_sorted_rows(loaded_df) == expected
            assert loaded_df.rdd.getNumPartitions() > 1

    assert (
        collect_operator_metrics(
            session, load_twice, "Exchange", "shuffle records written"
        )
        == []
    )


@pytest.mark.parametrize("count", [0, 100])
def test_materialized_source_round_trips_empty_input_and_long_rows(
    spark, tmp_path, count
):
    session = session_with_conf(spark, SMALL_PARTITIONS_CONF)
    path = str(tmp_path / "ledger")
    ledger = [txn(n, memo="long " * 400 + "\nmemo") for n in range(count)]
    source_df = make_source_df(session, "ledger", ledger).coalesce(1)
    loaded_df = csv_files.load_or_materialize(
        session, path, schemas.LEDGER, lambda: source_df
    )
    assert loaded_df.dtypes == source_df.dtypes
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(source_df)


def test_multiline_records_are_not_collected_to_driver(spark, tmp_path):
    records = [
        "id,memo",
        *(f'{n},"two\nlines"' for n in range(2000)),
        'x,"a\n\nb,c\nd"',
        "y,plain",
    ]
    (tmp_path / "memos.csv").write_text("\n".join(records))

    def read():
        records_df = csv_records.read_records(spark, str(tmp_path))
        assert [
            text for _, text in collect_sorted_rows(records_df, "line_id", "line_text")
        ] == records

    assert (
        0
        < max(
            collect_operator_metrics(
                spark, read, "BroadcastExchange", "number of output rows"
            )
        )
        < 10
    )


def test_delivery_is_stored_once_as_lines_and_once_as_rows(spark, tmp_path):
    # Synthetic memos of random hex digits, so each stored copy takes at least half the CSV's size.
    rng = Random(0)
    records = [
        f"T{n},A,1,USD,2025-01-01,{rng.randbytes(500).hex()}" for n in range(1000)
    ]
    path = tmp_path / "ledger.csv"
    scratch_dir = tmp_path / "shared"
    header = "transaction_id,account_id,amount,currency,timestamp,memo"
    path.write_text("\n".join([header, *records]))
    with patch("tallyward.scratch.shared_folder", return_value=str(scratch_dir)):
        delivery = csv_records.read_delivery(
            spark, str(path), csv_lines.LEDGER_CSV, "ledger_seq"
        )
    assert delivery.rows.count() == 1000
    assert collect_sorted_rows(delivery.headers, "record_count") == [(1000,)]
    stored_bytes = sum(
        part_file.stat().st_size for part_file in scratch_dir.rglob("*.parquet")
    )
    assert stored_bytes < 1.4 * path.stat().st_size


@pytest.mark.parametrize(
    ("memo", "passes"), [("one", 4), ("one\ntwo", 4), ("one\ntwo\nthree", 5)]
)
def test_headers_and_record_boundaries_are_detected_in_one_pass(
    spark, tmp_path, memo, passes
):
    records = [f"T{n},A,1,USD,2025-01-01," for n in range(2000)]
    records[7] += f'"{memo}"'
    (tmp_path / "ledger.csv").write_text("\n".join([HEADER, *records]))

    def read():
        delivery = csv_records.read_delivery(
            spark, str(tmp_path), csv_lines.LEDGER_CSV, "ledger_seq"
        )
        assert collect_sorted_rows(delivery.headers, "record_count") == [
            (len(records),)
        ]

    scan_row_counts = collect_operator_metrics(
        spark, read, "Scan parquet ", "number of output rows"
    )
    assert sum(scan_row_counts) // len(records) == passes


def test_preserves_headers_counts_and_order_for_edge_case_files(spark, tmp_path):
    # Synthetic files with blank, malformed and multiline headers, duplicates and an unclosed quote.
    row = "T1,A,1,USD,2025-01-01,"
    files = {
        "a": "",
        "b": HEADER,
        "c": f"\n{HEADER}\n{row}\n",
        "d": f'{HEADER},"my\ndesk"\r\n{row},7\r\n\r\n,,,,,"x\n\n{HEADER}\ny",\r\n',
        "e": f'\ufeff{HEADER}\n{row}\n{row}\n{row}"open\n',
        "f": f'"{HEADER}\n{row}\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    session = session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": "50"})
    delivery = csv_records.read_delivery(
        session, str(tmp_path), csv_lines.LEDGER_CSV, "ledger_seq"
    )

    headers = collect_sorted_rows(
        delivery.headers, "file_name", "passed", "record_count"
    )
    assert [(name[-1], *rest) for name, *rest in headers] == [
        ("b", True, 0),
        ("c", False, 2),
        ("d", True, 2),
        ("e", True, 3),
        ("f", False, 1),
    ]
    assert collect_sorted_rows(delivery.rows, "ledger_seq", "memo", "`my\ndesk`") == [
        (7, None, "7"),
        (9, f"x\n\n{HEADER}\ny", None),
        (14, None, None),
        (15, None, None),
    ]
    assert collect_sorted_rows(delivery.rejected, "line_id") == [
        (3,),
        (4,),
        (16,),
        (18,),
    ]
