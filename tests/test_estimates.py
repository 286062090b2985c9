"""Tests that sketch-based reports stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyward.operators import sketches
from tallyward.plans import dashboards
from tests.helpers import run_reference_sql, collect_as_dict, collect_sorted_rows


@pytest.fixture(scope="module", params=["awkward", "sample"])
def folder(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def fact(folder):
    return run_reference_sql(folder, "fact_measures").to_pylist()


def test_approx_active_accounts_within_error_bounds(spark, folder, fact):
    active_accounts = defaultdict(lambda: defaultdict(list))
    for row in fact:
        if row["month_start"]:
            active_accounts[row["jurisdiction"]][row["month_start"]].append(
                row["account_id"]
            )
    result = dashboards.approx_active_accounts(spark, folder).collect()
    assert len(result) == sum(map(len, active_accounts.values()))
    for jurisdiction, month, row_count, monthly, cumulative in result:
        ids_by_month = active_accounts[jurisdiction]
        ids_to_date = {
            key
            for start, keys in ids_by_month.items()
            if start <= month
            for key in keys
        }
        assert row_count == len(ids_by_month[month])
        assert monthly == pytest.approx(len(set(ids_by_month[month])), rel=0.03)
        assert cumulative == pytest.approx(len(ids_to_date), rel=0.03)


def test_approx_amount_quantiles_within_error_bounds(spark, folder, fact):
    amounts = defaultdict(list)
    for row in fact:
        if row["amount_usd"] is not None:
            amounts[row["account_type"], row["transaction_type"]].append(
                row["amount_usd"]
            )
    result = dashboards.approx_amount_quantiles(spark, folder).collect()
    assert len(result) == len(amounts)
    for row in result:
        sorted_amounts = sorted(amounts[row.account_type, row.transaction_type])
        assert row.row_count == len(sorted_amounts)
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(sorted_amounts, row[name]),
                bisect_right(sorted_amounts, row[name]),
            )
            rank_error = min(
                abs(rank + 1 - quantile * len(sorted_amounts)) for rank in ranks
            )
            assert rank_error <= 0.001 * len(sorted_amounts) + 1


def test_approx_heavy_accounts_within_error_bounds(spark, folder):
    ids = (
        pq.read_table(f"{folder}/ledger.parquet")["account_id"].drop_null().to_pylist()
    )
    counts = Counter(ids)
    result = dashboards.approx_heavy_accounts(spark, folder).collect()
    assert {key for key, n in counts.items() if n >= len(ids) / 1000} <= {
        row[0] for row in result
    }
    for key, estimate, total in result:
        assert total == len(ids)
        assert counts[key] >= total / 2000 >= abs(estimate - counts[key])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    total, row_id = 1_000_000, F.col("id")
    key = (
        F.when(row_id < 500_000, F.floor(row_id / 1000))
        .when(row_id < 500_499, -1)
        .otherwise(row_id)
    )
    ledger = spark.range(total, numPartitions=8).select(
        key.cast("string").alias("account_id")
    )
    estimates = collect_as_dict(
        sketches.find_heavy_hitter_accounts(ledger), "account_id", "estimated_rows"
    )
    assert estimates.keys() == {str(key) for key in range(500)}
    assert all(
        math.isclose(estimate, 1000, abs_tol=total / 5000)
        for estimate in estimates.values()
    )
    assert (
        collect_sorted_rows(
            sketches.find_heavy_hitter_accounts(ledger.filter("account_id = ''"))
        )
        == []
    )
