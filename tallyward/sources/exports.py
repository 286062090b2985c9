"""Flat-file exports for dashboard tools: four CSV extracts and a JSON KPI summary.

Each export has a fixed directory that any CSV or JSON reader can use. New exports are staged and
then moved into place. Previous versions are archived under ``_superseded``; nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tallyward.files import HadoopPath
from tallyward.operators.exposure import build_exposure_report
from tallyward.operators.fact import filter_flagged_transactions
from tallyward.operators.summary import sort_by_volume
from tallyward.session import run_in_parallel
from tallyward.sources.csv_files import read_csv, write_csv

CSV_EXPORTS = (
    "account_summary",
    "flagged_transactions",
    "jurisdiction_exposure",
    "structuring_flags",
)
KPI_EXPORT = "kpi_summary"

USD_COLUMNS = (
    "amount_usd",
    "total_amount_usd",
    "total_volume_usd",
    "avg_transaction_usd",
    "max_transaction_usd",
)


class ExportFolder:
    """An export root directory with one subdirectory per export name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = HadoopPath(spark, path)

    def path(self, name: str) -> str:
        """Return the path to the current version of an export."""
        return (self._root / name).path

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the current version of an export."""
        if name == KPI_EXPORT:
            return self.spark.read.schema(schema).json(self.path(name))
        return read_csv(self.spark, self.path(name), schema)

    def replace(self, extracts: Mapping[str, DataFrame]) -> None:
        """Replace each export named in ``extracts`` with the corresponding DataFrame."""
        self._install(self._prepare(extracts))

    @contextmanager
    def replacing(self, extracts: Mapping[str, DataFrame]) -> Iterator[None]:
        """Stage the exports on entry and publish them only if the block succeeds."""
        staging_dirs = self._prepare(extracts)
        yield
        self._install(staging_dirs)

    def _prepare(self, extracts: Mapping[str, DataFrame]) -> dict[str, HadoopPath]:
        def stage_export(name: str) -> HadoopPath:
            staging_dir = self._root / "_drafts" / f"{name}-{uuid.uuid4().hex}"
            df = format_usd_columns(extracts[name])
            if name == KPI_EXPORT:
                df.write.json(staging_dir.path)
            else:
                write_csv(df, staging_dir.path)
            return staging_dir

        return dict(
            zip(extracts, run_in_parallel(self.spark, stage_export, list(extracts)))
        )

    def _install(self, staging_dirs: Mapping[str, HadoopPath]) -> None:
        archive_dir = (
            self._root / "_superseded" / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        )
        for name, staging_dir in staging_dirs.items():
            target_dir = self._root / name
            if target_dir.exists():
                archive_dir.make_folder()
                target_dir.rename_to(archive_dir / name)
            staging_dir.rename_to(target_dir)


def build_csv_extracts(
    fact_df: DataFrame,
    jurisdiction_totals_df: DataFrame,
    summary: DataFrame,
    flags_df: DataFrame,
) -> dict[str, DataFrame]:
    """Build a DataFrame for each of the four ``CSV_EXPORTS``.

    ``jurisdiction_totals_df`` is the output of ``exposure.aggregate_jurisdiction_totals``.
    """
    flagged_df = filter_flagged_transactions(fact_df)
    exposure_df = build_exposure_report(jurisdiction_totals_df)
    return dict(
        zip(CSV_EXPORTS, (sort_by_volume(summary), flagged_df, exposure_df, flags_df))
    )


def format_usd_columns(rows: DataFrame) -> DataFrame:
    """Cast USD columns so they are written with two decimal places and no scientific notation."""
    usd_cols = [name for name in USD_COLUMNS if name in rows.columns]
    return rows.withColumns(
        {name: F.col(name).cast(DecimalType(38, 2)) for name in usd_cols}
    )
