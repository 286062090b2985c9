import csv
import io
import random
from datetime import date, datetime

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampNTZType

from tallyward.functions import csv_text, money, times
from tests.helpers import make_source_df


def evaluate_expression(spark, column, values, expression):
    """Load ``values`` into the given ledger column and evaluate ``expression`` for each, in order."""
    df = make_source_df(
        spark, "ledger", [{"ledger_seq": n, column: v} for n, v in enumerate(values)]
    )
    return [row[0] for row in df.orderBy("ledger_seq").select(expression).collect()]


def test_to_usd_matches_numpy_rounding(spark):
    amounts = np.random.default_rng(0).integers(0, 10**7, 20_000) / 100
    converted = evaluate_expression(
        spark, "amount", amounts.tolist(), money.to_usd("amount", F.lit(1.27))
    )
    assert converted == (amounts * 1.27).round(2).tolist()


def test_to_usd_handles_edge_case_amounts(spark):
    amounts = [1.015, 0.125, 0.375, None, float("nan"), float("-inf"), 1e308]
    converted = evaluate_expression(
        spark, "amount", amounts, money.to_usd("amount", F.lit(1.0))
    )
    assert converted == [1.01, 0.12, 0.38, None, None, None, None]


def test_sum_money_is_exact_and_avoids_int64_overflow(spark):
    totals = spark.range(1000).agg(
        money.sum_money(F.lit(0.1)),
        money.sum_money(F.lit(1e15)),
        money.sum_money(F.lit(1e18)),
    )
    assert tuple(totals.first()) == (100.0, 1e18, 1e21)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, 1), datetime(1969, 12, 31, 23)]
    offset = times.to_micros("txn_time") - times.time_bucket("txn_time", times.DAY)
    assert evaluate_expression(spark, "txn_time", timestamps, offset) == [
        2.5 * times.HOUR + 1,
        23 * times.HOUR,
    ]
    quarters = evaluate_expression(
        spark, "txn_time", timestamps, times.quarter_of("txn_time")
    )
    assert quarters == [date(2025, 1, 1), date(1969, 10, 1)]


def test_split_record_matches_csv_module(spark):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(4)))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(500)
    ]
    records.append(['"' * 50_000, *["x"] * 5_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = F.transform(csv_text.split_record(F.col("memo")), csv_text.unquote)
    assert (
        evaluate_expression(spark, "memo", buffer.getvalue().splitlines(), fields)
        == records
    )


def test_split_record_returns_null_for_malformed_quoting(spark):
    # Intentionally malformed records.
    lines = ['"a', 'a"b', '"a"b', '"a" ,b', ' "a"', '"a""', "a\rb"]
    assert (
        evaluate_expression(spark, "memo", lines, csv_text.split_record(F.col("memo")))
        == [None] * 7
    )


def test_parse_value_enforces_strict_formats(spark):
    number_expr = csv_text.parse_value(F.col("memo"), DoubleType())
    assert evaluate_expression(
        spark, "memo", ["-007.50", "1e3", " 1", "1\n"], number_expr
    ) == [-7.5, *[None] * 3]
    timestamp_expr = csv_text.parse_value(F.col("memo"), TimestampNTZType())
    texts = ["2024-02-29T01:02:03.4", "2025-02-29 01:02:03", "2025-1-1 01:02:03"]
    expected = [datetime(2024, 2, 29, 1, 2, 3, 400_000), None, None]
    assert evaluate_expression(spark, "memo", texts, timestamp_expr) == expected
