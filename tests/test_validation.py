import pytest

from tallyward.operators import validation
from tallyward.operators.checks import WARNING, CheckSuite
from tests.helpers import (
    account,
    make_source_df,
    collect_as_dict,
    collect_sorted_rows,
    make_source_dfs,
    txn,
)


def test_checks_count_failures_independently(spark):
    ledger = [
        txn(1, account_id="X", currency="usd", amount=0.0),
        txn(2, transaction_id="T1", account_id=None, amount=0.005),
        txn(3, transaction_id=None, amount=float("nan"), currency="ARS"),
        txn(4, transaction_id=None, amount=None),
        txn(5, transaction_id=None, amount=0.01),
    ]
    accounts = [
        account("A"),
        account("A", risk_rating="low"),
        account("B", risk_rating=None),
    ]
    report_df = validation.validate(*make_source_dfs(spark, ledger, accounts))
    failure_counts = collect_as_dict(report_df, "check_no", "failing_count")
    assert list(failure_counts.values()) == [0, 0, 0, 1, 3, 2, 1, 2, 2, 0]
    assert not validation.is_valid(report_df)


def test_warning_does_not_fail_validation(spark):
    report_df = validation.validate(
        *make_source_dfs(spark, [txn(1)], [account("A", kyc_status=None)])
    )
    assert validation.is_valid(report_df)
    assert collect_sorted_rows(
        validation.get_failed_checks(report_df, WARNING), "check_no", "halts_run"
    ) == [(10, False)]
    messages = collect_sorted_rows(
        validation.with_messages(report_df), "check_no", "status", "verdict"
    )
    assert messages[-2:] == [(9, "PASS", "VALID"), (10, "FAIL (1 rows)", "VALID")]


def test_missing_columns_fail_dependent_checks_without_blocking_others(spark):
    ledger_df, accounts_df, rates_df = make_source_dfs(
        spark, [txn(1), txn(2, transaction_id="T1")]
    )
    renamed_df = ledger_df.withColumnRenamed("amount", "Amount")
    report_df = validation.validate(
        renamed_df, accounts_df.drop("kyc_status"), rates_df.drop("currency")
    )
    assert collect_sorted_rows(
        validation.get_failed_checks(report_df), "check_no", "failing_count", "detail"
    ) == [
        (2, 1, "missing columns: ['amount']"),
        (3, 1, "missing columns: ['currency']"),
        (5, 1, "1 duplicate values in 'transaction_id'"),
        (7, None, "not run: column 'currency' is missing"),
        (8, None, "not run: column 'amount' is missing"),
        (10, None, "not run: column 'kyc_status' is missing"),
    ]


@pytest.mark.parametrize(
    ("size", "passed", "shown"),
    [(50, True, "2.00"), (49, False, "2.04"), (800, True, "0.12"), (0, False, "nan")],
)
def test_null_rate_of_one_missing_value(spark, size, passed, shown):
    accounts = [
        account(str(n), kyc_status="VERIFIED" if n else None) for n in range(size)
    ]
    suite = CheckSuite(
        make_source_df(spark, "accounts", accounts), "accounts"
    ).null_rate(1, "kyc_status", 0.02)
    expected_detail = f"null rate {shown}% (threshold 2.00%)"
    assert collect_sorted_rows(suite.run(), "passed", "detail") == [
        (passed, expected_detail)
    ]
