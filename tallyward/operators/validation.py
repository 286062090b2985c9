"""The ten data quality checks on the three source tables, and views of the validation report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.checks import (
    CRITICAL,
    MISSING_FX_RATE_DETAIL,
    ORPHAN_ACCOUNT_DETAIL,
    CheckSuite,
)
from tallyward.operators.frames import alias_columns, union_all, with_global_aggregates
from tallyward.settings import DEFAULTS, Settings

# Required columns, in reporting order. A source that is missing any of them is rejected.
REQUIRED_ACCOUNT_COLUMNS = ("account_id", "client_name", "risk_rating", "jurisdiction")
REQUIRED_LEDGER_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "txn_time",
)
REQUIRED_RATE_COLUMNS = ("currency", "usd_rate")


class QualityGateError(ValueError):
    """Raised for a CRITICAL check failure that quarantine cannot resolve. No data was written."""


def validate(
    ledger: DataFrame,
    accounts: DataFrame,
    fx_rates: DataFrame,
    settings: Settings = DEFAULTS,
    dimension_report: DataFrame | None = None,
) -> DataFrame:
    """Run all ten checks. They are independent: a row can fail several.

    Pass a ``validate_dimensions`` result as ``dimension_report`` to reuse it across ledgers.
    """
    account_checks, rate_checks = _build_dimension_checks(accounts, fx_rates, settings)
    ledger_checks = (
        CheckSuite(ledger, "transactions")
        .required_columns(2, REQUIRED_LEDGER_COLUMNS)
        .unique(5, "transaction_id")
        .references(6, "account_id", account_checks, ORPHAN_ACCOUNT_DETAIL)
        .references(7, "currency", rate_checks, MISSING_FX_RATE_DETAIL)
        .at_least(8, "amount", settings.min_amount)
    )
    if dimension_report is not None:
        return dimension_report.unionByName(ledger_checks.run())
    return union_all(
        suite.run() for suite in (account_checks, ledger_checks, rate_checks)
    )


def validate_dimensions(
    accounts: DataFrame, fx_rates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the five checks that do not depend on the ledger."""
    return union_all(
        suite.run() for suite in _build_dimension_checks(accounts, fx_rates, settings)
    )


def check_one_rate_per_currency(fx_rates: DataFrame) -> DataFrame:
    """Check that currencies are unique, since a second rate would duplicate rows in the join.

    This is a precondition for building the fact table, in addition to the ten standard checks.
    """
    return CheckSuite(fx_rates, "fx_rates").unique(11, "currency").run()


def is_critical_failure() -> Column:
    """Return whether a report row is a failed CRITICAL check. Warnings never block a run."""
    return (F.col("severity") == CRITICAL) & ~F.col("passed")


def get_failed_checks(report: DataFrame, severity: str | None = None) -> DataFrame:
    """Return the failed checks with a ``halts_run`` flag, optionally filtered by severity."""
    failed = report.filter(~F.col("passed")).withColumn(
        "halts_run", is_critical_failure()
    )
    return failed.filter(F.col("severity") == severity) if severity else failed


def is_valid(report: DataFrame) -> bool:
    """Evaluate the report and return whether all CRITICAL checks passed."""
    return report.filter(is_critical_failure()).count() == 0


def require_valid(report: DataFrame) -> None:
    """Evaluate the report and raise ``QualityGateError`` if any CRITICAL check failed."""
    if error_message := format_critical_failures(report):
        raise QualityGateError(error_message)


def format_critical_failures(report: DataFrame) -> str:
    """Format the failed CRITICAL checks as one line, or an empty string if there are none."""
    failures = sorted(report.filter(is_critical_failure()).collect())
    return "; ".join(f"{check.check_name}: {check.detail}" for check in failures)


def with_messages(report: DataFrame) -> DataFrame:
    """Add a readable ``status`` per check and an overall ``verdict`` for the report."""
    failing_count = F.col("failing_count")
    status = (
        F.when(F.col("passed"), "PASS")
        .when(failing_count.isNull(), "FAIL (not run)")
        .otherwise(F.format_string("FAIL (%d rows)", failing_count))
    )
    verdict = F.when(F.bool_or(is_critical_failure()), "INVALID").otherwise("VALID")
    return with_global_aggregates(report.withColumn("status", status), verdict=verdict)


def compare_validation_reports(
    raw_report: DataFrame, clean_report: DataFrame
) -> DataFrame:
    """Compare each check before and after quarantine, and flag whether reporting may proceed."""
    before = raw_report.select(
        "check_no",
        "check_name",
        "severity",
        *alias_columns(raw_failing_count="failing_count", raw_passed="passed"),
    )
    after = with_global_aggregates(
        clean_report, may_proceed=~F.bool_or(is_critical_failure())
    ).select(
        "check_no",
        *alias_columns(clean_failing_count="failing_count", clean_passed="passed"),
        "may_proceed",
    )
    return before.join(after, "check_no")


def _build_dimension_checks(
    accounts: DataFrame, fx_rates: DataFrame, settings: Settings
) -> tuple[CheckSuite, CheckSuite]:
    account_checks = (
        CheckSuite(accounts, "accounts")
        .required_columns(1, REQUIRED_ACCOUNT_COLUMNS)
        .unique(4, "account_id")
        .one_of(9, "risk_rating", settings.valid_risk_ratings)
        .null_rate(10, "kyc_status", settings.max_null_rate)
    )
    return account_checks, CheckSuite(fx_rates, "fx_rates").required_columns(
        3, REQUIRED_RATE_COLUMNS
    )
