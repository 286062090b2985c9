"""Test screening shuffle counts when the set of unknown accounts is too large to broadcast."""

import pytest

from tallyward import schemas
from tallyward.operators.joins import with_key_exists_flag
from tallyward.plans import runs
from tallyward.plans.books import Books
from tallyward.settings import DEFAULTS
from tests import helpers
from tests.helpers import (
    RATES,
    account,
    assert_same_table,
    time_after_start,
    session_with_conf,
    txn,
    count_full_shuffles,
)

ROWS, ACCOUNTS = 20_000, 2000
UNKNOWN_ACCOUNT_IDS = {n: f"gone-{n}" for n in range(0, ROWS, 10)} | {
    1: None,
    2: "gone-0",
}


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory):
    """Write a synthetic ledger with many unknown accounts, one on a duplicated ID's first row."""
    ledger = [
        txn(
            n,
            account_id=UNKNOWN_ACCOUNT_IDS.get(n, f"A{n % 199}"),
            txn_time=time_after_start(minutes=n),
        )
        for n in range(ROWS)
    ]
    for n in (10, 11, 12):
        ledger[n]["transaction_id"] = "R"
    accounts = [account(f"A{n}") for n in range(ACCOUNTS)]
    data_dir = tmp_path_factory.mktemp("bank")
    helpers.write_tables(data_dir, **dict.fromkeys(schemas.SCHEMAS_BY_TABLE, ()))
    return helpers.write_tables(
        data_dir, ledger=ledger, accounts=accounts, fx_rates=RATES
    )


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that can broadcast the FX rates, but not the known or unknown accounts."""
    return session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "4000"})


def test_flagging_unknown_accounts_avoids_full_shuffle(session, bank_dir):
    sources, actual = Books(session, bank_dir), {}

    def collect_flags():
        flagged_df = with_key_exists_flag(
            sources.ledger, sources.accounts, "account_id", "is_known"
        )
        actual.update(helpers.collect_as_dict(flagged_df, "ledger_seq", "is_known"))

    assert count_full_shuffles(session, collect_flags, ROWS) == 0
    assert actual == {n: n not in UNKNOWN_ACCOUNT_IDS for n in range(ROWS)}


@pytest.mark.parametrize(
    ("query", "overrides"),
    [
        (runs.compliance_run_custom_settings, runs.BRANCH_POLICY),
        (runs.compliance_run_restart, {}),
    ],
)
def test_unknown_accounts_add_no_shuffles_to_compliance_run(
    session, bank_dir, query, overrides
):
    results = []
    shuffle_count = count_full_shuffles(
        session, lambda: results.append(query(session, bank_dir)), ROWS
    )
    # Three shuffles of the IDs, one of the clean rows and one of the structuring candidates.
    assert shuffle_count == 5
    expected = helpers.run_reference_sql(
        bank_dir, query.__name__, DEFAULTS.overlay(overrides)
    )
    assert_same_table(results[0].toArrow(), expected)
