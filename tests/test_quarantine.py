from tallyward.operators import quarantine
from tallyward.operators.quarantine import (
    REASON_COLUMN,
    DUPLICATE,
    LOW_AMOUNT,
    ORPHAN,
    UNKNOWN_CURRENCY,
)
from tallyward.settings import Settings
from tests.helpers import (
    account,
    time_after_start,
    make_source_df,
    collect_as_dict,
    collect_sorted_rows,
    make_source_dfs,
    txn,
)

LEDGER = [
    txn(1, account_id="X", currency="XXX", amount=0.0),
    txn(2, transaction_id="T1"),
    txn(3, transaction_id="T1", txn_time=time_after_start(-24)),
    txn(4, currency="XXX", amount=-5.0),
    txn(5, amount=0.005),
    txn(6, amount=0.01, currency="ARS"),
    txn(7, transaction_id=None, amount=float("nan")),
    txn(8, transaction_id=None),
    txn(9, account_id=None),
]


def test_quarantine_reason_is_first_failed_rule(spark):
    rejected_df = quarantine.quarantined(
        quarantine.screen_ledger(*make_source_dfs(spark, LEDGER))
    )
    assert collect_as_dict(rejected_df, "ledger_seq", "reason") == {
        1: ORPHAN,
        3: DUPLICATE,
        4: UNKNOWN_CURRENCY,
        5: LOW_AMOUNT,
        8: DUPLICATE,
        9: ORPHAN,
    }
    log_df = quarantine.quarantine_log(rejected_df)
    assert collect_as_dict(log_df, "rule_no", "row_count") == {1: 2, 2: 1, 3: 1, 4: 2}


def test_cleaning_keeps_valid_rows_and_is_idempotent(spark):
    ledger_df, accounts_df, rates_df = make_source_dfs(spark, LEDGER)
    clean_df = quarantine.get_clean_transactions(ledger_df, accounts_df, rates_df)
    assert collect_as_dict(clean_df, "ledger_seq", "amount") == {
        2: 100.0,
        6: 0.01,
        7: None,
    }
    assert collect_sorted_rows(
        quarantine.get_clean_transactions(clean_df, accounts_df, rates_df)
    ) == collect_sorted_rows(clean_df)


def test_duplicate_and_null_account_keys_match_without_fan_out(spark):
    accounts = [account("A"), account("A"), account(None), account(None)]
    screened_df = quarantine.screen_ledger(
        *make_source_dfs(spark, [txn(1), txn(2, account_id=None)], accounts)
    )
    assert collect_as_dict(screened_df, "ledger_seq", REASON_COLUMN) == {
        1: None,
        2: None,
    }


def test_custom_min_amount_applies_before_deduplication(spark):
    ledger = [txn(1, amount=10.0), txn(2, transaction_id="T1", amount=25.0)]
    screened_df = quarantine.screen_ledger(
        *make_source_dfs(spark, ledger), Settings(min_amount=25)
    )
    assert collect_as_dict(screened_df, "ledger_seq", REASON_COLUMN) == {
        1: LOW_AMOUNT,
        2: None,
    }


def test_previously_loaded_ids_are_duplicates_regardless_of_ledger_seq(spark):
    loaded_df = make_source_df(
        spark, "ledger", [txn(8, transaction_id="T1"), txn(9, transaction_id=None)]
    )
    source_dfs = make_source_dfs(spark, [txn(1), txn(2, transaction_id=None), txn(3)])
    screened_df = quarantine.screen_ledger(*source_dfs, loaded=loaded_df)
    assert collect_as_dict(screened_df, "ledger_seq", REASON_COLUMN) == {
        1: DUPLICATE,
        2: DUPLICATE,
        3: None,
    }
