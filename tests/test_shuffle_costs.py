"""Test how many times each job shuffles the full ledger."""

from datetime import date

import pytest

from tallyward.jobs import incremental, ledger_batches
from tallyward.models.anomalies import score_anomalies
from tallyward.operators.fact import build_fact_from_raw
from tallyward.operators.quarantine import screen_ledger
from tallyward.operators.structuring import find_earliest_hits, aggregate_by_timestamp
from tallyward.plans import dashboards, maintenance, runs
from tallyward.plans.books import Books, create_warehouse
from tallyward.scratch import materialize
from tallyward.sources.warehouse import FLAGS, SUMMARY, fact_write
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


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory):
    """Write a ledger with a hot account, a duplicate ID whose first row is invalid, and null IDs."""
    ledger = [
        txn(
            n,
            account_id=f"A{n % 5 and n % 199}",
            txn_time=time_after_start(minutes=3 * n),
            amount=1.0 + n % 97,
        )
        for n in range(ROWS)
    ]
    ledger[7]["account_id"] = "unknown"
    for n, duplicate_id in {7: "R", 8: "R", 9: "R", 11: None, ROWS - 1: None}.items():
        ledger[n]["transaction_id"] = duplicate_id
    accounts = [account(f"A{n}") for n in range(ACCOUNTS)]
    data_dir = tmp_path_factory.mktemp("bank")
    helpers.write_tables(data_dir, account_updates=[], fx_quotes=[])
    return helpers.write_tables(
        data_dir, ledger=ledger, accounts=accounts, fx_rates=RATES
    )


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that can broadcast the FX rates, but not the accounts table or its IDs."""
    return session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "4000"})


def test_anomaly_scoring_shuffles_fact_rows_once(spark, session, bank_dir):
    fact_df = Books(spark, bank_dir).fact
    materialized_df = materialize(fact_df, session)
    results = []
    assert (
        count_full_shuffles(
            spark,
            lambda: results.append(score_anomalies(materialized_df).toArrow()),
            ROWS,
        )
        == 1
    )
    broadcast_session = session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}
    )
    assert_same_table(
        results[0], score_anomalies(materialize(fact_df, broadcast_session)).toArrow()
    )


def count_query_shuffles(query, session, data_dir):
    return count_full_shuffles(
        session, lambda: query(session, data_dir).collect(), ROWS
    )


def test_fact_by_account_matches_default_build_with_duplicate_inputs(
    spark, large_spark
):
    ledger = [txn(1), txn(1), txn(2, account_id=None), txn(3, amount=float("nan"))]
    row_overrides = [
        {"account_id": "unknown"},
        {"currency": "XXX"},
        {"amount": -1.0},
        {},
        {},
    ]
    ledger += [
        txn(10 + n, transaction_id=None, **overrides)
        for n, overrides in enumerate(row_overrides)
    ]
    for session in (spark, large_spark):
        source_dfs = helpers.make_source_dfs(
            session, ledger, map(account, ["A", "A", None]), RATES * 2
        )
        grouped = build_fact_from_raw(*source_dfs, by_account=True).toArrow()
        assert sorted(grouped["ledger_seq"].to_pylist()) == [1, 2, 3, 13]
        assert_same_table(grouped, build_fact_from_raw(*source_dfs).toArrow())


def make_full_batch(sources):
    screened_df = materialize(
        screen_ledger(sources.ledger, sources.accounts, sources.fx_rates)
    )
    return ledger_batches.LedgerBatch(screened_df, sources.new_target())


def test_alerts_shuffle_a_batch_twice(session, bank_dir):
    sources = Books(session, bank_dir)
    batch = make_full_batch(sources)
    feeds = [ledger_batches.feed_structuring_alerts]
    assert count_full_shuffles(session, lambda: batch.commit(feeds, "first"), ROWS) == 2
    expected = find_earliest_hits(aggregate_by_timestamp(sources.fact)).toArrow()
    assert len(expected) > 1
    assert_same_table(batch.target.store.read(FLAGS).toArrow(), expected)


def test_fact_write_shuffles_a_batch_once(session, bank_dir):
    batch = make_full_batch(Books(session, bank_dir))
    feeds = [ledger_batches.feed_fact]
    assert count_full_shuffles(session, lambda: batch.commit(feeds, "first"), ROWS) == 1


def test_load_joins_accounts_once_for_fact_and_summary(session, bank_dir):
    sources = Books(session, bank_dir)
    feeds = [ledger_batches.feed_account_summary]
    target = sources.new_target()

    def load_batch():
        incremental.load_ledger_batch(sources.ledger, date(2025, 1, 1), target, feeds)

    # One shuffle each for the sequence numbers, the IDs and the clean rows.
    assert count_full_shuffles(session, load_batch, ROWS) == 3
    expected = sources.summary.toArrow()
    assert_same_table(
        target.store.read(SUMMARY).select(expected.column_names).toArrow(), expected
    )


def test_compliance_run_shuffles_ids_three_times_and_rows_and_candidates_once(
    session, bank_dir
):
    assert count_query_shuffles(runs.compliance_run, session, bank_dir) == 5


def test_quarantine_load_and_release_shuffles_full_rows_once(session, bank_dir):
    assert count_query_shuffles(maintenance.quarantine_release, session, bank_dir) == 3


def test_exports_rank_only_potential_duplicates(session, bank_dir):
    def run_exports():
        dashboards.bi_exports(session, bank_dir)

    ranked_row_counts = helpers.collect_operator_metrics(
        session, run_exports, "WindowGroupLimit", "number of output rows"
    )
    assert 0 < max(ranked_row_counts) < ROWS / 10


def test_bulk_lookup_shuffles_only_rows_for_requested_accounts(session, bank_dir):
    sources = Books(session, bank_dir)
    warehouse = create_warehouse(session)
    results = []
    warehouse.store.commit(fact_write(sources.fact))
    account_filter = "account_id LIKE '%7'"
    requests_df = sources.accounts.union(sources.accounts).filter(account_filter)

    def fetch_transactions():
        results.append(warehouse.transactions_of(requests_df).toArrow())

    shuffle_row_counts = helpers.collect_operator_metrics(
        session, fetch_transactions, "Exchange", "shuffle records written"
    )
    assert_same_table(results[0], sources.fact.filter(account_filter).toArrow())
    assert max(shuffle_row_counts) < 1.1 * len(results[0])
