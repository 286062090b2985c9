"""End-to-end compliance job: validate, quarantine, revalidate, compile, export and publish.

Each run stages its output in its own catalog and checkpoints every completed step there. A rerun
with the same inputs and settings resumes from the last checkpoint. Nothing is visible to readers
until the final step atomically publishes all tables and then moves the exports into place.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.jobs.inputs import READERS, RunInputs
from tallyward.operators import quarantine, validation
from tallyward.operators.exposure import aggregate_jurisdiction_totals
from tallyward.operators.fact import build_fact
from tallyward.operators.frames import alias_columns, combine_aggregates
from tallyward.scratch import COMPRESSED_PARQUET_OPTIONS, temporary_tables
from tallyward.settings import DEFAULTS, Settings
from tallyward.sources import warehouse
from tallyward.sources.exports import KPI_EXPORT, ExportFolder
from tallyward.sources.store import TableWrite
from tallyward.sources.warehouse import QUARANTINED, Warehouse

logger = logging.getLogger(__name__)

# Audit tables, which are stored whether or not the run publishes.
RAW_REPORT = "validation_raw"
CLEAN_REPORT = "validation_clean"
RATE_REPORT = "validation_rates"
SCREENED = "screened_transactions"
QUARANTINE_LOG = "quarantine_log"
REJECTED_LINES = "rejected_lines"
FILE_HEADERS = "file_headers"
JURISDICTION_TOTALS = "jurisdiction_totals"

PUBLISHED = (*warehouse.STAR_SCHEMA, QUARANTINED, QUARANTINE_LOG)

RUN_TOTALS = (
    "accounts_reported",
    "transactions_compiled",
    "rows_quarantined",
    "high_priority_count",
    "structuring_flag_count",
)


class RunHalted(RuntimeError):
    """Raised when quarantine cannot resolve a failed CRITICAL check. Nothing is published.

    Attributes:
        run: the halted run, whose audit trail is stored.
        report: the stored validation report that halted the run.
    """

    def __init__(self, run: ComplianceRun, report: DataFrame) -> None:
        super().__init__(validation.format_critical_failures(report))
        self.run = run
        self.report = report


class ComplianceRun:
    """A single run of the compliance job for the given inputs and settings.

    Attributes:
        audit: the store for this run's tables, including the validation reports and KPIs.
        published: the warehouse visible to readers of ``output_dir``.
        exports: the dashboard exports in ``export_dir`` (default: ``output_dir/exports``).
    """

    def __init__(
        self,
        inputs: RunInputs,
        output_dir: str,
        settings: Settings = DEFAULTS,
        export_dir: str | None = None,
    ) -> None:
        spark = inputs.ledger.sparkSession
        self.inputs = inputs
        self.settings = settings
        self.run_id = hashlib.sha256(
            f"{inputs.identity} {settings}".encode()
        ).hexdigest()[:16]
        self._draft = Warehouse(spark, output_dir, f"runs/{self.run_id}")
        self.audit = self._draft.store
        self.published = Warehouse(spark, output_dir)
        self.exports = ExportFolder(spark, export_dir or f"{output_dir}/exports")

    def execute(self, stop_after: str | None = None) -> ComplianceRun:
        """Run the remaining steps, then publish.

        Args:
            stop_after: ``screen``, ``revalidate``, ``compile``, ``analyse`` or ``sum_up``. Stops
                after that step without publishing, e.g. to inspect the quarantined rows first.

        Raises:
            RunHalted: if a CRITICAL check still fails after quarantine.
        """
        steps = {
            "screen": self._screen,
            "revalidate": self._revalidate,
            "compile": self._compile,
            "analyse": self._analyse,
            "sum_up": self._sum_up,
        }
        if stop_after is not None and stop_after not in steps:
            raise ValueError(f"stop_after must be one of {list(steps)}")
        for step, plan_writes in steps.items():
            if not self.audit.is_done(step):
                logger.info("run %s: %s", self.run_id, step)
                with temporary_tables():
                    self.audit.commit(*plan_writes(), step=step)
            if step == stop_after:
                return self
        with self.exports.replacing(
            self._extracts() | {KPI_EXPORT: self.audit.read(KPI_EXPORT)}
        ):
            self.published.store.adopt(self.audit, PUBLISHED, step=self.run_id)
        return self

    def is_published(self) -> bool:
        """Return whether the run has been published."""
        return self.published.store.is_done(self.run_id)

    def final_report(self) -> DataFrame:
        """Return the post-quarantine validation report, or the raw one if not yet revalidated."""
        return self.audit.read(
            CLEAN_REPORT if self.audit.is_done("revalidate") else RAW_REPORT
        )

    def unreadable_records(self) -> int:
        """Count the malformed input records rejected before validation."""
        rejected = self.audit.read_if_present(REJECTED_LINES)
        return 0 if rejected is None else rejected.count()

    def totals(self) -> DataFrame:
        """Return a single-row run summary. Metrics that are not yet available are null."""
        if self.is_published():
            status, metrics_df = "PUBLISHED", self.audit.read(KPI_EXPORT)
        else:
            counts = [self.inputs.accounts.agg(F.count("*").alias("accounts_reported"))]
            if (rejected := self.audit.read_if_present(QUARANTINED)) is not None:
                counts.append(rejected.agg(F.count("*").alias("rows_quarantined")))
            status, metrics_df = "HALTED", combine_aggregates(*counts)
        metric_columns = {
            name: (
                F.col(name) if name in metrics_df.columns else F.lit(None).cast("long")
            )
            for name in RUN_TOTALS
        }
        return metrics_df.select(
            *alias_columns(run_status=F.lit(status), **metric_columns)
        )

    def _validate(self, ledger: DataFrame) -> DataFrame:
        inputs = self.inputs
        return validation.validate(
            ledger, inputs.accounts, inputs.fx_rates, self.settings
        )

    def _screen(self) -> list[TableWrite]:
        inputs = self.inputs
        writes = [TableWrite(RAW_REPORT, self._validate(inputs.ledger))]
        diagnostics = {
            REJECTED_LINES: inputs.rejected_lines,
            FILE_HEADERS: inputs.file_headers,
        }
        writes += [
            TableWrite(name, df) for name, df in diagnostics.items() if df is not None
        ]
        if not quarantine.has_screening_columns(
            inputs.ledger, inputs.accounts, inputs.fx_rates
        ):
            self.audit.commit(*writes)
            raise RunHalted(self, self.audit.read(RAW_REPORT))
        screened = quarantine.screen_ledger(
            inputs.ledger, inputs.accounts, inputs.fx_rates, self.settings
        )
        screened_write = TableWrite(
            SCREENED,
            screened,
            partition_by=quarantine.REASON_COLUMN,
            options=COMPRESSED_PARQUET_OPTIONS,
        )
        return [*writes, screened_write]

    def _revalidate(self) -> list[TableWrite]:
        screened = self.audit.read(SCREENED)
        rejected = quarantine.quarantined(screened)
        return [
            warehouse.build_quarantine_write(rejected),
            TableWrite(QUARANTINE_LOG, quarantine.quarantine_log(rejected)),
            TableWrite(
                CLEAN_REPORT, self._validate(quarantine.filter_accepted_rows(screened))
            ),
            TableWrite(
                RATE_REPORT,
                validation.check_one_rate_per_currency(self.inputs.fx_rates),
            ),
        ]

    def _enforce_gate(self) -> None:
        report = self.audit.read(CLEAN_REPORT).unionByName(self.audit.read(RATE_REPORT))
        if not validation.is_valid(report):
            raise RunHalted(self, report)

    def _compile(self) -> list[TableWrite]:
        self._enforce_gate()
        inputs = self.inputs
        accepted = quarantine.filter_accepted_rows(self.audit.read(SCREENED))
        dimensions = inputs.accounts, inputs.fx_rates
        fact = build_fact(
            accepted, *dimensions, self.settings, profile=inputs.ledger, by_account=True
        )
        accounts_write = TableWrite(warehouse.ACCOUNTS, inputs.accounts)
        return [accounts_write, warehouse.fact_write(fact, by_account=True)]

    def _analyse(self) -> list[TableWrite]:
        totals = aggregate_jurisdiction_totals(self._draft.table(warehouse.FACT))
        return [
            *self._draft.derived_writes(self.settings),
            TableWrite(JURISDICTION_TOTALS, totals),
        ]

    def _sum_up(self) -> list[TableWrite]:
        return [TableWrite(KPI_EXPORT, self._extracts()[KPI_EXPORT])]

    def _extracts(self) -> dict[str, DataFrame]:
        return self._draft.extracts(self.audit.read(JURISDICTION_TOTALS))


def run_compliance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    input_format: str = "parquet",
) -> ComplianceRun:
    """Run the compliance job end to end. ``input_format`` must be a key of ``READERS``.

    Raises:
        RunHalted: if a CRITICAL check still fails after quarantine.
    """
    return ComplianceRun(
        READERS[input_format](spark, input_dir), output_dir, settings
    ).execute()
