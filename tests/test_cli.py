import pytest

from tallyward import Warehouse, cli
from tallyward.plans.catalog import QUERIES
from tallyward.settings import SETTINGS_CONF_KEY
from tallyward.sources.warehouse import ACCOUNTS, FACT, FLAGS, SUMMARY
from tests.helpers import (
    RATES,
    account,
    time_after_start,
    make_source_df,
    collect_as_dict,
    collect_sorted_rows,
    txn,
    write_tables,
)


@pytest.fixture(autouse=True)
def default_settings_afterwards(spark):
    yield
    spark.conf.unset(SETTINGS_CONF_KEY)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


def test_csv_run_supports_sql_and_corrections_and_halts_on_invalid_input(
    warehouse, tmp_path, capsys
):
    header = "transaction_id,account_id,timestamp,amount,currency\n"
    # Synthetic data with one intentionally malformed line.
    files = {
        "accounts.csv": "account_id,client_name,risk_rating,jurisdiction\n007,Acme,LOW,NA\n",
        "transactions_1.csv": header
        + "T1,007,2025-06-09 10:00:00,600,EUR\nT2,007,soon,1,EUR\n",
        "transactions_2.csv": header + "T1,007,,5,EUR\n",
        "fx_rates.csv": "currency,usd_rate\nEUR,1\n",
        "settings.json": '{"large_transaction_usd_threshold": 500}',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    output_dir = warehouse.store.root
    command = [
        "run",
        str(tmp_path),
        output_dir,
        "--format=csv",
        f"--settings={tmp_path}/settings.json",
    ]

    assert cli.main(command) == 0
    stdout = capsys.readouterr().out
    assert "PUBLISHED" in stdout and "unreadable records set aside: 1" in stdout
    summary_columns = ("total_volume_usd", "compliance_priority")
    assert collect_sorted_rows(warehouse.table(SUMMARY), *summary_columns) == [
        (600.0, "HIGH")
    ]

    query = "SELECT client_name FROM dim_accounts WHERE account_id = :id"
    cli.main(["sql", output_dir, query, "--param", "id=007"])
    assert "Acme" in capsys.readouterr().out

    update = account("008") | {
        "update_id": 1,
        "effective_at": time_after_start(),
        "is_deleted": False,
    }
    corrections_dir = write_tables(
        tmp_path / "corrections", fx_rates=RATES, account_updates=[update]
    )
    cli.main(["merge", corrections_dir, output_dir])
    cli.main(["backfill", corrections_dir, output_dir, "2025-06-01"])
    assert collect_sorted_rows(warehouse.table(ACCOUNTS), "account_id") == [
        ("007",),
        ("008",),
    ]
    assert collect_sorted_rows(warehouse.table(SUMMARY), *summary_columns) == [
        (648.0, "MEDIUM")
    ]

    (tmp_path / "accounts.csv").write_text(files["accounts.csv"].replace("LOW", "none"))
    assert cli.main(command) == cli.EXIT_HALTED
    (tmp_path / "accounts.csv").write_text(files["accounts.csv"])
    (tmp_path / "transactions_3.csv").write_text(header.replace("amount", "Amount"))
    assert cli.main(command) == cli.EXIT_HALTED
    assert "missing columns: ['amount']" in capsys.readouterr().err
    assert warehouse.table(FACT).count() == 1


def test_load_and_release_update_summary_feed(warehouse, tmp_path):
    ledger = [txn(1), txn(2, account_id="B")]
    output_dir = warehouse.store.root
    input_dir = write_tables(
        tmp_path / "in", ledger=ledger, accounts=[account("A")], fx_rates=RATES
    )
    cli.main(["load", input_dir, output_dir, "2025-01-01", "--feed=summary"])
    write_tables(input_dir, accounts=map(account, "AB"))
    cli.main(["release", input_dir, output_dir, "--feed=summary"])
    assert collect_as_dict(
        warehouse.table(SUMMARY), "account_id", "transaction_count"
    ) == {"A": 1, "B": 1}

    write_tables(input_dir, fx_rates=RATES * 2)
    with pytest.raises(ValueError, match="3 duplicate values in 'currency'"):
        cli.main(["load", input_dir, output_dir, "2025-01-02"])


def test_stream_ingests_available_files(spark, warehouse, tmp_path):
    input_dir = write_tables(tmp_path / "in", accounts=[account("A")], fx_rates=RATES)
    make_source_df(spark, "ledger", map(txn, range(3))).write.parquet(
        f"{input_dir}/ledger.parquet"
    )
    cli.main(["stream", input_dir, warehouse.store.root, "--feed=alerts"])
    assert (warehouse.table(FACT).count(), warehouse.table(FLAGS).count()) == (3, 1)


def test_query_uses_thresholds_from_session_conf(spark, awkward_dir, capsys):
    spark.conf.set(SETTINGS_CONF_KEY, '{"min_amount": 100}')
    cli.main(["query", "validation_messages", awkward_dir])
    assert "have amount < 100" in capsys.readouterr().out


def test_lists_queries_and_exports_results_to_csv(awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert QUERIES.keys() <= set(capsys.readouterr().out.splitlines())
    cli.main(["query", "quarantine_log", awkward_dir, f"--csv={tmp_path}/log"])
    (part_file,) = (tmp_path / "log").glob("*.csv")
    assert part_file.read_text().startswith(
        "rule_no,reason,row_count\n1,orphan_account_reference,"
    )
