"""End-to-end runs of the compliance pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.jobs import compliance, inputs
from tallyward.jobs.compliance import QUARANTINED, ComplianceRun, RunHalted
from tallyward.operators import validation
from tallyward.operators.fact import build_fact
from tallyward.operators.frames import union_all
from tallyward.operators.structuring import structuring_flags
from tallyward.operators.summary import account_summary
from tallyward.scratch import create_temp_folder
from tallyward.settings import Settings
from tallyward.sources.tables import empty_table
from tallyward.sources.warehouse import FACT, FLAGS, STAR_SCHEMA, SUMMARY

logger = logging.getLogger(__name__)

# Settings overrides for a branch with a lower reporting threshold and a longer structuring window.
BRANCH_POLICY = {
    "validation": {"min_amount": 25},
    "compliance": {
        "large_transaction_usd_threshold": 5000,
        "high_risk_jurisdictions": ["KP", "IR", "MM"],
        "structuring_window_days": 3,
    },
}


def compliance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the compliance pipeline and return its status and totals.

    This is the scheduled job: validate, quarantine, transform, store and export. If the quality
    gate fails, the status is HALTED and the three counts from published tables are null.
    """
    return _execute_run(
        inputs.from_parquet(spark, data_dir), create_temp_folder(spark, "run")
    ).totals()


def compliance_run_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on a branch's raw CSV lines and return the published account summary.

    Branches without a Parquet feed get the same quality gate and outputs. Malformed lines are
    stored for review and do not halt the run. A halted run returns no rows.
    """
    run = _execute_run(
        inputs.from_csv_lines(spark, data_dir), create_temp_folder(spark, "run")
    )
    summary, _ = _read_summary_and_flags(run)
    return summary


def compliance_run_custom_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with ``BRANCH_POLICY`` and return each account's priority and structuring flag.

    The same settings drive validation, quarantine and scoring, so a stricter policy needs no code
    changes. A halted run returns no rows.
    """
    run = _execute_run(
        inputs.from_parquet(spark, data_dir),
        create_temp_folder(spark, "run"),
        BRANCH_POLICY,
    )
    summary, flags = _read_summary_and_flags(run)
    return summary.join(flags, "account_id", "left").select(
        "account_id",
        "transaction_count",
        "total_volume_usd",
        "large_transaction_count",
        "high_risk_counterparty_count",
        "compliance_priority",
        "window_end",
        "transactions_in_window",
    )


def compliance_run_halted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run against the legacy register and return the checks that still fail after quarantine.

    Quarantine does not fix register defects, so they block publication. The result tells the
    register's owners what to fix; ``halts_run`` is false for warnings.
    """
    run = _execute_run(
        inputs.from_parquet(spark, data_dir, "legacy_accounts"),
        create_temp_folder(spark, "run"),
    )
    failed = validation.get_failed_checks(run.final_report())
    return failed.select(
        "check_no", "check_name", "severity", "failing_count", "halts_run"
    )


def compliance_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run partway, restart it and return row and distinct key counts for each output.

    Exercises failure recovery: the restart needs no cleanup, and each output must have as many
    distinct keys as rows.
    """
    output_dir = create_temp_folder(spark, "run")
    _execute_run(inputs.from_parquet(spark, data_dir), output_dir, stop_after="compile")
    run = _execute_run(inputs.from_parquet(spark, data_dir), output_dir)

    outputs = {QUARANTINED: run.audit.read(QUARANTINED)}
    if run.is_published():
        outputs |= {name: run.published.table(name) for name in STAR_SCHEMA}
    key_cols = {FACT: "ledger_seq", QUARANTINED: "ledger_seq"}
    return union_all(
        df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key_cols.get(name, "account_id")).alias("distinct_keys"),
        )
        for name, df in outputs.items()
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate's decision and each check's result before and after quarantine.

    The run stops at the gate, so an operator can see whether a batch is fit for reporting before
    any output is built. The second validation reads the stored clean rows.
    """
    run_inputs = inputs.from_parquet(spark, data_dir)
    run = _execute_run(
        run_inputs, create_temp_folder(spark, "run"), stop_after="revalidate"
    )
    raw_report = run.audit.read(compliance.RAW_REPORT)
    return validation.compare_validation_reports(
        raw_report, run.final_report()
    ).orderBy("check_no")


def _execute_run(
    run_inputs: inputs.RunInputs,
    output_dir: str,
    overrides: dict | None = None,
    stop_after: str | None = None,
) -> ComplianceRun:
    """Execute and return a run, catching and logging ``RunHalted`` so callers can report on it."""
    settings = Settings.from_session(run_inputs.ledger.sparkSession).overlay(
        overrides or {}
    )
    run = ComplianceRun(run_inputs, output_dir, settings)
    try:
        run.execute(stop_after)
    except RunHalted as exc:
        logger.warning("run %s halted: %s", run.run_id, exc)
    return run


def _read_summary_and_flags(run: ComplianceRun) -> tuple[DataFrame, DataFrame]:
    """Return the run's summary and structuring flags, or empty DataFrames if it did not publish."""
    if run.is_published():
        return run.published.table(SUMMARY), run.published.table(FLAGS)
    ledger, accounts, fx_rates = (
        empty_table(run.published.spark, name)
        for name in ("ledger", "accounts", "fx_rates")
    )
    fact = build_fact(ledger, accounts, fx_rates)
    return account_summary(fact, accounts), structuring_flags(fact)
