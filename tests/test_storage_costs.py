"""Test the per-task memory and disk costs of writing a ledger."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyward import scratch
from tallyward.jobs import inputs
from tallyward.jobs.compliance import SCREENED, ComplianceRun
from tallyward.operators.joins import lookup_join
from tallyward.plans import runs
from tallyward.plans.books import Books
from tallyward.sources.warehouse import FACT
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

ROWS, ACCOUNTS = 12_000, 1000
# Simulate too few shuffle partitions for the ledger and an accounts table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "80k",
    "spark.sql.autoBroadcastJoinThreshold": "4000",
}


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory):
    """Write a ledger with a third of its rows on one account, plus a null and an unknown account."""
    ledger = [
        txn(n, account_id=f"A{n % 3 and n % 499}", txn_time=time_after_start(minutes=n))
        for n in range(ROWS)
    ]
    ledger[1]["account_id"], ledger[2]["account_id"] = None, "unknown"
    accounts = [account(None), *(account(f"A{n}") for n in range(ACCOUNTS))]
    data_dir = tmp_path_factory.mktemp("bank")
    helpers.write_tables(data_dir, account_reviews=[], fx_quotes=[])
    return helpers.write_tables(
        data_dir, ledger=ledger, accounts=accounts, fx_rates=RATES
    )


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    """Return a session that writes its tables to the test's temporary directory."""
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    return session_with_conf(spark, LARGE_TABLE_CONF)


def read_parquet_metadata(root_dir, table_name):
    return {
        path: pq.read_metadata(path)
        for path in root_dir.glob(f"**/{table_name}/**/part-*.parquet")
    }


def get_compression_codecs(metadata_by_path):
    return {
        metadata.row_group(0).column(0).compression
        for metadata in metadata_by_path.values()
    }


@pytest.mark.parametrize(("how", "count"), [("left", ROWS), ("inner", ROWS - 1)])
def test_grouped_join_adds_partitions_in_one_shuffle_with_same_result(
    session, bank_dir, how, count
):
    sources, results = Books(session, bank_dir), []
    join_args = sources.ledger, sources.accounts, ["account_id"], how
    grouped_df = lookup_join(*join_args, grouped=True)
    assert (
        count_full_shuffles(session, lambda: results.append(grouped_df.toArrow()), ROWS)
        == 1
    )
    assert grouped_df.rdd.getNumPartitions() > 2
    assert len(results[0]) == count
    assert_same_table(results[0], lookup_join(*join_args).toArrow())


@pytest.mark.parametrize(
    "query",
    [
        runs.compliance_run_custom_settings,
        runs.compliance_run_restart,
    ],
)
def test_fact_write_limits_rows_per_task_and_uses_zstd(
    session, bank_dir, tmp_path, query
):
    query(session, bank_dir)
    metadata_by_path = read_parquet_metadata(tmp_path, FACT)
    rows_per_task = Counter()
    for path, metadata in metadata_by_path.items():
        rows_per_task[path.name.split("-")[1]] += metadata.num_rows
    assert rows_per_task.total() == ROWS - 1
    assert max(rows_per_task.values()) < ROWS / 4
    assert get_compression_codecs(metadata_by_path) == {"ZSTD"}


def test_compliance_run_writes_screened_ledger_with_zstd(session, bank_dir, tmp_path):
    ComplianceRun(inputs.from_parquet(session, bank_dir), str(tmp_path)).execute(
        "screen"
    )
    metadata_by_path = read_parquet_metadata(tmp_path, SCREENED)
    assert sum(metadata.num_rows for metadata in metadata_by_path.values()) == ROWS
    assert get_compression_codecs(metadata_by_path) == {"ZSTD"}
