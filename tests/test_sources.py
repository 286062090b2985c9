import csv
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.sources import csv_files, csv_lines, csv_records, tables
from tests.helpers import (
    make_arrow_table,
    time_after_start,
    make_source_df,
    collect_as_dict,
    collect_sorted_rows,
    session_with_conf,
    txn,
)


def make_csv_edge_case_ledger():
    """Generate synthetic ledger rows whose strings cover CSV parsing edge cases."""
    rng = random.Random(0)
    tokens = ["a", " ", ",", '"', "\\", "\n", "\r", "\r\n", "\t", "#", "é", "\0", "NA"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2000)]
    return [
        txn(
            n,
            transaction_id=text,
            memo=text,
            amount=10 ** rng.uniform(-9, 18),
            txn_time=time_after_start(n / 7),
        )
        for n, text in enumerate([*tokens, *texts, "long " * 20_000])
    ]


def test_csv_round_trip_preserves_values_for_spark_and_python_readers(spark, tmp_path):
    ledger = make_csv_edge_case_ledger()
    path = str(tmp_path / "ledger")
    original_df = make_source_df(spark, "ledger", ledger)
    csv_files.load_or_materialize(spark, path, schemas.LEDGER, lambda: original_df)

    memos = {}
    for part_file in Path(path).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as f:
            memos |= {int(row["ledger_seq"]): row["memo"] for row in csv.DictReader(f)}
    assert memos == {row["ledger_seq"]: row["memo"] for row in ledger}
    assert collect_sorted_rows(
        csv_files.read_csv(spark, path, schemas.LEDGER)
    ) == collect_sorted_rows(original_df)

    small_split_session = session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "9000"}
    )
    delivery = csv_records.read_delivery(
        small_split_session, path, csv_lines.LEDGER_CSV, "ledger_seq"
    )
    columns = ("txn_time", "transaction_id", "amount", "memo")
    assert collect_sorted_rows(delivery.rows, *columns) == collect_sorted_rows(
        original_df, *columns
    )


def test_numbers_are_written_at_full_precision_without_scientific_notation(
    spark, tmp_path
):
    amounts_df = spark.createDataFrame(
        [(12345678.5,), (-1e9,), (1.25e-5,), (0.5,)], "amount double"
    )
    csv_files.write_csv(amounts_df.coalesce(1), str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_text().split() == [
        "amount",
        "12345678.5",
        "-1000000000.0",
        "0.0000125",
        "0.5",
    ]


def test_read_delivery_rejects_only_malformed_records(spark, tmp_path):
    # Synthetic records with an intentionally unclosed quote.
    records = [
        "transaction_id,account_id,timestamp,amount,currency,memo,desk.no,Memo",
        'T1,A,2025-01-01,1.25E4,USD,"never closed,7,x',
        "T2,A,2025-01-01,1.25E4,USD,,07,x",
        'T3,A,2025-01-01T01:00,5,USD,"two\r\n\r\n""lines""",8,y',
    ]
    (tmp_path / "ledger.csv").write_bytes("\r\n".join(records).encode())
    delivery = csv_records.read_delivery(
        spark, str(tmp_path), csv_lines.LEDGER_CSV, "ledger_seq"
    )
    assert collect_sorted_rows(
        delivery.rows, "txn_time", "amount", "memo", "`desk.no`", "Memo_delivered"
    ) == [
        (time_after_start(), 12500.0, None, "07", "x"),
        (time_after_start(1), 5.0, 'two\r\n\r\n"lines"', "8", "y"),
    ]
    assert collect_sorted_rows(delivery.rejected, "line_text") == [(records[1],)]


def test_external_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    path.write_bytes(b"desk,timestamp,account_id\r\nNA,2025-01-01T01:00:00,007\r\n")
    df = csv_files.read_csv(spark, str(path), schemas.LEDGER)
    assert df.first().asDict() == {
        "desk": "NA",
        "txn_time": time_after_start(1),
        "account_id": "007",
    }


@pytest.mark.parametrize("last_memo", ["plain", "two\nlines", "two\rlines", " "])
def test_large_csv_is_split_with_or_without_multiline_records(
    spark, tmp_path, last_memo
):
    memos = [row["memo"] for row in make_csv_edge_case_ledger()]
    memos = [
        memo for memo in memos if memo.strip(" \t\0") and not {"\r", "\n"} & set(memo)
    ]
    memos += ["memo", last_memo]
    path = tmp_path / "ledger.csv"
    with path.open("w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([memo] for memo in ["memo", *memos])
    small_split_session = session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "4000"}
    )
    df = csv_files.load_or_materialize(
        small_split_session, str(path), schemas.LEDGER, pytest.fail
    )
    assert collect_sorted_rows(df) == [(memo,) for memo in sorted(memos)]
    assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_splitting_large_csv_preserves_values(spark, tmp_path):
    original_df = make_source_df(spark, "ledger", make_csv_edge_case_ledger())
    path = str(tmp_path / "ledger")
    csv_files.write_csv(original_df.coalesce(1), path)
    small_split_session = session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "40000"}
    )
    df = csv_files.read_csv(small_split_session, path, schemas.LEDGER)
    assert collect_sorted_rows(df) == collect_sorted_rows(original_df)
    assert df.select(F.spark_partition_id()).distinct().count() > 1


def test_source_is_materialized_only_when_missing_or_incomplete(spark, tmp_path):
    path = str(tmp_path / "raw" / "ledger")
    ledger_df = make_source_df(spark, "ledger", [txn(1)])
    failing_df = ledger_df.repartition(1).withColumn(
        "memo", F.raise_error("cut off").cast("string")
    )
    with pytest.raises(PySparkException):
        csv_files.load_or_materialize(spark, path, schemas.LEDGER, lambda: failing_df)
    csv_files.load_or_materialize(spark, path, schemas.LEDGER, lambda: ledger_df)
    reloaded_df = csv_files.load_or_materialize(
        spark, path, schemas.LEDGER, pytest.fail
    )
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(ledger_df)


def test_lines_are_numbered_in_read_order_across_files_and_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {n}" for n in range(line_count)]
        for name, line_count in zip("abc", (9, 900, 90))
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    session = session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": "500"})
    lines_by_id = collect_as_dict(
        csv_lines.read_lines(session, str(tmp_path)), "line_id", "line_text"
    )
    assert list(lines_by_id.values()) == [
        line for lines in lines_by_file.values() for line in lines
    ]


def test_parquet_ledger_without_ledger_seq_is_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "ledger.parquet").mkdir()
    for name, txn_numbers in {"b": [2, 9], "a": [5, 1, 7]}.items():
        arrow_table = make_arrow_table("ledger", map(txn, txn_numbers)).drop_columns(
            "ledger_seq"
        )
        pq.write_table(
            arrow_table, tmp_path / "ledger.parquet" / name, row_group_size=2
        )
    ids = collect_as_dict(
        tables.read_table(spark, str(tmp_path), "ledger"),
        "ledger_seq",
        "transaction_id",
    )
    assert list(ids.values()) == ["T5", "T1", "T7", "T2", "T9"]


def test_non_iso_timestamps_require_explicit_format(spark):
    raw_df = spark.range(1).select(F.lit("31/01/2025 08:15").alias("timestamp"))
    parsed_df = tables.conform_to_schema(raw_df, schemas.LEDGER, "dd/MM/yyyy HH:mm")
    assert parsed_df.first().txn_time == datetime(2025, 1, 31, 8, 15)
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        tables.conform_to_schema(raw_df, schemas.LEDGER).collect()
