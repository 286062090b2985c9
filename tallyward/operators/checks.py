"""Data quality checks for any table, combined into as few scans as possible."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import is_true, is_one_of, null_to_zero, quoted
from tallyward.operators.frames import aggregate_report_rows, union_all
from tallyward.operators.joins import join_null_safe

CRITICAL = "CRITICAL"
WARNING = "WARNING"

# Templates for check names and detail messages. {found} is replaced with the observed value.
REQUIRED_NAME = "required_columns[{table}]"
REQUIRED_PRESENT = "all required columns present"
REQUIRED_MISSING = "missing columns: {missing}"
UNIQUE_NAME = "{table}.{column} uniqueness"
UNIQUE_DETAIL = "{found} duplicate values in '{column}'"
REFERENCE_NAME = "referential_integrity[{table}.{column} -> {parent}.{column}]"
ORPHAN_ACCOUNT_DETAIL = "{found} transactions reference a nonexistent account_id"
MISSING_FX_RATE_DETAIL = "{found} transactions use a currency with no FX rate on file"
RANGE_NAME = "range_check[{table}.{column}]"
RANGE_DETAIL = "{found} {table} have {column} < {minimum}"
DOMAIN_NAME = "{table}.{column} domain"
DOMAIN_DETAIL = "{found} rows have a '{column}' value outside {allowed}"
NULL_RATE_NAME = "{table}.{column} null rate"
NULL_RATE_DETAIL = "null rate {found}% (threshold {limit:.2%})"
NOT_RUN_DETAIL = "not run: column '{column}' is missing"


def is_missing(df: DataFrame, column: str) -> Column:
    """Return a predicate for whether ``column`` is null or, if it is floating-point, NaN."""
    value = quoted(column)
    if dict(df.dtypes).get(column) in ("double", "float"):
        return value.isNull() | F.isnan(value)
    return value.isNull()


class _CheckResult(NamedTuple):
    """A check's aggregate expressions: failure count, pass/fail status and display value."""

    failing: Column
    passed: Column
    shown: Column


class _ReferenceCheck(NamedTuple):
    """A referential integrity check: foreign key, parent keys with a match flag, and report row."""

    column: str
    known: DataFrame
    line: dict[str, Column]


@dataclass(frozen=True)
class CheckSuite:
    """An immutable builder of checks on one table. Adding a check returns a new suite.

    Example::

        suite = CheckSuite(accounts, "accounts")
        suite.unique(1, "account_id").null_rate(2, "kyc_status", 0.02).run()

    The caller assigns each check's number. A check on a missing column fails with a null count
    and does not prevent the others from running.

    Attributes:
        rows: the DataFrame to validate.
        label: the table name shown in the report.
    """

    rows: DataFrame
    label: str
    _lines: tuple[dict[str, Column], ...] = ()
    _references: tuple[_ReferenceCheck, ...] = ()

    def required_columns(self, check_no: int, columns: Sequence[str]) -> CheckSuite:
        """Count required columns missing from the schema. Names are case-sensitive."""
        missing = [column for column in columns if column not in self.rows.columns]
        result = _CheckResult(F.lit(len(missing)), F.lit(not missing), F.lit(""))
        detail = REQUIRED_MISSING if missing else REQUIRED_PRESENT
        return self._add(
            check_no, CRITICAL, result, REQUIRED_NAME, detail, missing=missing
        )

    def unique(self, check_no: int, column: str) -> CheckSuite:
        """Count duplicates beyond each value's first occurrence. Nulls are treated as equal."""
        value = quoted(column)
        distinct_count = F.count_distinct(value) + F.least(
            F.count_if(value.isNull()), F.lit(1)
        )
        result = self._none_allowed(column, F.count("*") - distinct_count)
        return self._add(
            check_no, CRITICAL, result, UNIQUE_NAME, UNIQUE_DETAIL, column=column
        )

    def references(
        self, check_no: int, column: str, parent: CheckSuite, detail: str
    ) -> CheckSuite:
        """Count orphan rows, whose key has no match in the same column of ``parent``'s table.

        All referential integrity checks share one scan that counts rows per key combination.
        """
        match_col = f"_known_{check_no}"
        format_args = {"column": column, "parent": parent.label}
        result = self._none_allowed(
            column, null_to_zero(F.sum(F.when(F.isnull(match_col), F.col("_uses"))))
        )
        if result is None or column not in parent.rows.columns:
            return self._add(
                check_no, CRITICAL, None, REFERENCE_NAME, detail, **format_args
            )
        report_row = self._add(
            check_no, CRITICAL, result, REFERENCE_NAME, detail, **format_args
        )._lines[-1]
        parent_keys = (
            parent.rows.select(column).distinct().withColumn(match_col, F.lit(True))
        )
        return replace(
            self,
            _references=(
                *self._references,
                _ReferenceCheck(column, parent_keys, report_row),
            ),
        )

    def at_least(self, check_no: int, column: str, minimum: float) -> CheckSuite:
        """Count values below ``minimum``. Null and NaN do not count as failures."""
        result = self._none_allowed(column, F.count_if(quoted(column) < minimum))
        return self._add(
            check_no,
            CRITICAL,
            result,
            RANGE_NAME,
            RANGE_DETAIL,
            column=column,
            minimum=minimum,
        )

    def one_of(self, check_no: int, column: str, allowed: Sequence[str]) -> CheckSuite:
        """Count values not in ``allowed``, including nulls."""
        values = list(allowed)
        result = self._none_allowed(
            column, F.count_if(~is_one_of(quoted(column), values))
        )
        return self._add(
            check_no,
            CRITICAL,
            result,
            DOMAIN_NAME,
            DOMAIN_DETAIL,
            column=column,
            allowed=values,
        )

    def null_rate(self, check_no: int, column: str, limit: float) -> CheckSuite:
        """Count missing values, and warn if their rate exceeds ``limit`` or the table is empty."""
        missing = F.count_if(is_missing(self.rows, column))
        total = F.count("*")
        passed = is_true(F.try_divide(missing, total) <= limit)
        percent = F.rint(F.try_divide(missing * 10_000, total)) / 100
        formatted = F.when(total > 0, F.format_string("%.2f", percent)).otherwise("nan")
        result = (
            _CheckResult(missing, passed, formatted)
            if column in self.rows.columns
            else None
        )
        return self._add(
            check_no,
            WARNING,
            result,
            NULL_RATE_NAME,
            NULL_RATE_DETAIL,
            column=column,
            limit=limit,
        )

    def run(self) -> DataFrame:
        """Return a row per check: check_no, check_name, severity, passed, failing_count, detail."""
        reports = [aggregate_report_rows(self.rows, self._lines)] if self._lines else []
        if self._references:
            reports.append(
                aggregate_report_rows(
                    self._marked_uses(), [r.line for r in self._references]
                )
            )
        return union_all(reports)

    def _marked_uses(self) -> DataFrame:
        """Return grouped row counts with a match flag for each referential integrity check."""
        key_counts = self.rows.withColumn("_uses", F.lit(1))
        match_cols = []
        for index, (column, parent_keys, _) in enumerate(self._references):
            pending_cols = dict.fromkeys(
                reference.column for reference in self._references[index:]
            )
            key_counts = key_counts.groupBy(*pending_cols, *match_cols).agg(
                F.sum("_uses").alias("_uses")
            )
            key_counts = join_null_safe(key_counts, parent_keys, [column], "left")
            match_cols.append(parent_keys.columns[-1])
        return key_counts

    def _none_allowed(self, column: str, failing_count: Column) -> _CheckResult | None:
        """Return a result that passes only with zero failures, or None if the column is missing."""
        if column not in self.rows.columns:
            return None
        return _CheckResult(
            failing_count, failing_count == 0, failing_count.cast("string")
        )

    def _add(
        self,
        check_no: int,
        severity: str,
        finding: _CheckResult | None,
        name: str,
        detail: str,
        **format_args: object,
    ) -> CheckSuite:
        if finding is None:
            finding = _CheckResult(F.lit(None), F.lit(False), F.lit(""))
            detail = NOT_RUN_DETAIL
        format_args |= {"table": self.label, "found": "{found}"}
        report_row = {
            "check_no": F.lit(check_no),
            "check_name": F.lit(name.format(**format_args)),
            "severity": F.lit(severity),
            "passed": finding.passed,
            "failing_count": finding.failing.cast("long"),
            "detail": F.replace(
                F.lit(detail.format(**format_args)), F.lit("{found}"), finding.shown
            ),
        }
        return replace(self, _lines=(*self._lines, report_row))
