import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyward.functions.money import sum_money
from tallyward.operators import summary
from tallyward.operators.exposure import compute_jurisdiction_exposure
from tallyward.operators.fact import build_fact, filter_flagged_transactions
from tests.helpers import (
    account,
    make_source_df,
    collect_as_dict,
    collect_sorted_rows,
    make_source_dfs,
    txn,
)

REGISTER = [
    account("A"),
    account("B", jurisdiction="IR", risk_rating="HIGH"),
    account("C", jurisdiction=None, risk_rating="MEDIUM"),
    account("D", jurisdiction="GB", kyc_status=None),
    account("idle"),
]
LEDGER = [
    txn(1, amount=9999.99, counterparty_country=None),
    txn(2, amount=1.015, transaction_id=None, counterparty_country="kp"),
    txn(3, account_id="B", amount=10000.0, counterparty_country="KP"),
    txn(4, account_id="B", amount=None),
    txn(5, account_id="C", currency="ARS"),
    txn(6, account_id="D", amount=9500.0, currency="EUR"),
]


@pytest.fixture(scope="module")
def fact(spark):
    return build_fact(*make_source_dfs(spark, LEDGER, REGISTER))


def test_amounts_are_converted_and_flags_are_never_null(fact):
    assert collect_sorted_rows(fact, "ledger_seq", *fact.columns[-4:]) == [
        (1, 9999.99, False, False, False),
        (2, 1.01, False, False, False),
        (3, 10000.0, True, True, True),
        (4, None, False, False, True),
        (5, None, False, False, False),
        (6, 10260.0, True, False, False),
    ]
    assert collect_sorted_rows(filter_flagged_transactions(fact), "ledger_seq") == [
        (3,),
        (4,),
        (6,),
    ]


def test_sum_overflow_error_identifies_amount_and_row(spark):
    tables = make_source_dfs(
        spark, [txn(1, amount=1e30), txn(7, account_id="B", amount=1e40)]
    )
    fact = build_fact(*tables)
    with pytest.raises(PySparkException, match="amount 1.0E40 of ledger_seq 7"):
        summary.account_summary(fact, tables[1]).collect()
    with pytest.raises(PySparkException, match="amount 1.0E40 of account_id B"):
        compute_jurisdiction_exposure(fact).collect()
    with pytest.raises(PySparkException, match="amount 1.0E40 is too large to sum"):
        fact.agg(sum_money("amount_usd")).collect()
    in_range_summary = summary.account_summary(fact.filter("ledger_seq = 1"), tables[1])
    assert in_range_summary.first().total_volume_usd == pytest.approx(1e30)


def test_summary_ranks_active_accounts_by_volume(spark, fact):
    summary_df = summary.sort_by_volume(
        summary.account_summary(fact, make_source_df(spark, "accounts", REGISTER))
    )
    assert summary_df.select("account_id", *summary.SUMMARY_METRICS).collect() == [
        ("D", 1, 10260.0, 10260.0, 10260.0, 1, 0, "HIGH"),
        ("A", 1, 10001.0, 5000.5, 9999.99, 0, 0, "LOW"),
        ("B", 2, 10000.0, 10000.0, 10000.0, 1, 1, "HIGH"),
        ("C", 1, 0.0, None, None, 0, 0, "LOW"),
    ]
    scores = collect_as_dict(summary.explain_scores(summary_df), "account_id", "score")
    assert scores == {"A": 0, "B": 7, "C": 0, "D": 3}
    assert [row[:2] for row in summary.get_top_accounts(summary_df, 2).collect()] == [
        (1, "D"),
        (2, "A"),
    ]


def test_jurisdiction_exposure_sorts_null_volume_last(fact):
    assert compute_jurisdiction_exposure(fact).collect() == [
        ("GB", 1, 10260.0, 1),
        ("US", 1, 10001.0, 0),
        ("IR", 1, 10000.0, 1),
        (None, 1, None, 0),
    ]


@pytest.mark.parametrize(
    ("large", "total", "expected"), [(3, 20, "MEDIUM"), (3, 21, "LOW"), (1, 200, "LOW")]
)
def test_priority_depends_on_large_transaction_ratio(spark, large, total, expected):
    transactions = [txn(n, amount=20000.0 if n < large else 5.0) for n in range(total)]
    ledger, accounts, rates = make_source_dfs(spark, transactions)
    summary_df = summary.account_summary(build_fact(ledger, accounts, rates), accounts)
    assert summary_df.first().compliance_priority == expected


def test_name_collision_keeps_ledger_column_and_scores_first_non_null_value(spark):
    ledger, accounts, rates = make_source_dfs(
        spark, [txn(3, memo="LOW"), txn(2, memo="HIGH"), txn(1)]
    )
    extended_ledger = ledger.withColumns(
        {"risk_rating": F.col("memo"), "desk.code": F.lit("d")}
    )
    fact = build_fact(extended_ledger, accounts, rates)
    assert fact.columns[: len(extended_ledger.columns)] == extended_ledger.columns
    assert collect_sorted_rows(fact.select("risk_rating_account").distinct()) == [
        ("LOW",)
    ]
    summary_df = summary.account_summary(fact, accounts)
    assert collect_sorted_rows(summary_df, "risk_rating", "compliance_priority") == [
        ("HIGH", "HIGH")
    ]


def test_build_fact_reports_missing_columns(spark):
    ledger, accounts, rates = make_source_dfs(spark, [txn(1)])
    with pytest.raises(ValueError, match="account_type.*kyc_status"):
        build_fact(ledger, accounts.drop("account_type", "kyc_status"), rates)
