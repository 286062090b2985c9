import json
from dataclasses import replace
from pathlib import Path

import pytest

from tallyward import ComplianceRun, RunHalted, Settings, run_compliance
from tallyward.jobs import compliance, inputs
from tallyward.sources import exports
from tallyward.sources.warehouse import FACT
from tests.helpers import RATES, account, collect_sorted_rows, txn, write_tables

TABLES = {
    "accounts": [
        account("A", client_name='Smith, "Jo"'),
        account("B", kyc_status=None),
    ],
    "ledger": [
        txn(1, amount=123456789.5),
        txn(2, transaction_id="T1"),
        txn(3, account_id="X"),
    ],
    "fx_rates": RATES,
}


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    return run_compliance(
        spark, write_tables(run_dir / "in", **TABLES), str(run_dir / "out")
    )


def read_export_lines(run, export_name):
    """Read an export's lines from its fixed path, as an external consumer would."""
    part_files = Path(run.audit.root, "exports", export_name).rglob("part-*")
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def snapshot_published_outputs(run):
    table_paths = {
        table: run.published.store.folders(table)
        for table in run.published.store.tables()
    }
    return table_paths, [
        read_export_lines(run, name)
        for name in (*exports.CSV_EXPORTS, exports.KPI_EXPORT)
    ]


def test_run_publishes_despite_warnings(first_run):
    assert collect_sorted_rows(first_run.totals()) == [("PUBLISHED", 2, 1, 2, 0, 0)]
    assert first_run.published.store.tables() == sorted(compliance.PUBLISHED)


def test_exports_are_plain_files_with_two_decimals(first_run):
    amounts = ",".join(["123456789.50"] * 3)
    summary_line = f'A,"Smith, ""Jo""",RETAIL,US,LOW,VERIFIED,1,{amounts},1,0,MEDIUM'
    assert read_export_lines(first_run, "account_summary")[1:] == [summary_line]
    header = "account_id,window_end,transactions_in_window,total_amount_usd"
    assert read_export_lines(first_run, "structuring_flags") == [header]
    (kpis,) = map(json.loads, read_export_lines(first_run, exports.KPI_EXPORT))
    assert (kpis["total_volume_usd"], kpis["structuring_flag_count"]) == (
        123456789.5,
        0,
    )


@pytest.mark.parametrize(
    ("defect", "complaint"),
    [
        ({"accounts": [account("A"), account("A")]}, "accounts.account_id uniqueness"),
        ({"fx_rates": RATES * 2}, "fx_rates.currency uniqueness"),
    ],
)
def test_halted_run_leaves_published_outputs_unchanged(
    spark, first_run, tmp_path, defect, complaint
):
    before = snapshot_published_outputs(first_run)
    with pytest.raises(RunHalted, match=complaint) as exc_info:
        run_compliance(
            spark, write_tables(tmp_path, **TABLES | defect), first_run.audit.root
        )
    assert snapshot_published_outputs(first_run) == before
    assert collect_sorted_rows(exc_info.value.run.totals()) == [
        ("HALTED", 2, None, 2, None, None)
    ]


def test_missing_ledger_column_halts_run_with_report(first_run, tmp_path):
    invalid_inputs = replace(
        first_run.inputs, ledger=first_run.inputs.ledger.drop("amount")
    )
    with pytest.raises(RunHalted, match=r"missing columns: \['amount'\]") as exc_info:
        ComplianceRun(invalid_inputs, str(tmp_path)).execute()
    assert exc_info.value.run.final_report().count() == 10


def test_crashed_run_publishes_nothing_and_can_resume(
    spark, first_run, tmp_path, monkeypatch
):
    def raise_storage_error(*args):
        raise OSError("storage went away")

    input_dir = write_tables(tmp_path, **TABLES | {"ledger": [txn(5), txn(6)]})
    output_dir = first_run.audit.root
    before = snapshot_published_outputs(first_run)
    crashed_run = ComplianceRun(inputs.from_parquet(spark, input_dir), output_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(exports, "write_csv", raise_storage_error)
        crashed_run.execute()
    assert snapshot_published_outputs(first_run) == before
    fact_paths_before_crash = crashed_run.audit.folders(FACT)

    resumed_run = run_compliance(spark, input_dir, output_dir)
    assert resumed_run.published.store.folders(FACT) == fact_paths_before_crash
    assert collect_sorted_rows(resumed_run.published.table(FACT), "ledger_seq") == [
        (5,),
        (6,),
    ]
    assert len(read_export_lines(resumed_run, "account_summary")) == 2
    (kpis,) = map(json.loads, read_export_lines(resumed_run, exports.KPI_EXPORT))
    assert kpis["transactions_compiled"] == 2


def test_different_settings_start_new_run(first_run):
    new_run = ComplianceRun(
        first_run.inputs, first_run.audit.root, Settings(min_amount=1)
    )
    assert new_run.audit.tables() == []
