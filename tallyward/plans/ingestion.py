"""CSV ingestion and reporting of rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward import schemas
from tallyward.jobs.compliance import REJECTED_LINES
from tallyward.operators.frames import union_all
from tallyward.plans.books import create_warehouse
from tallyward.scratch import create_temp_folder
from tallyward.sources import csv_files, csv_lines
from tallyward.sources.csv_lines import CSV_SOURCES, CsvSource
from tallyward.sources.store import TableWrite
from tallyward.sources.tables import empty_table, read_table


def ingest_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction files with different layouts into one typed ledger, in read order.

    Malformed lines are excluded and reported by ``ingest_rejected_lines``. Duplicates and invalid
    values are kept for downstream validation.
    """
    return csv_lines.accepted_rows(_parse_source(spark, data_dir, csv_lines.LEDGER_CSV))


def ingest_accounts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse account files into a typed register, preserving ids and codes verbatim.

    Nothing is trimmed or inferred: ids keep their leading zeros, and ``NA`` is a country code.
    """
    return csv_lines.accepted_rows(
        _parse_source(spark, data_dir, csv_lines.ACCOUNTS_CSV)
    )


def ingest_fx_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exchange-rate files into a typed FX rate table.

    Rates with a decimal comma are rejected to avoid parsing them incorrectly.
    """
    return csv_lines.accepted_rows(_parse_source(spark, data_dir, csv_lines.FX_CSV))


def ingest_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the rejected lines from all three sources, with rejection reasons.

    The rejected lines and accepted rows together account for every input record.
    """
    rejected = union_all(
        csv_lines.rejected_lines(_parse_source(spark, data_dir, source), source)
        for source in CSV_SOURCES
    )
    store = create_warehouse(spark).store
    store.commit(TableWrite(REJECTED_LINES, rejected))
    return store.read(REJECTED_LINES)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each input file's header for missing required columns before loading.

    A missing column rejects the whole file, so ``record_count`` shows how many records would be
    affected.
    """
    return union_all(
        csv_lines.check_headers(read_table(spark, data_dir, source.name), source)
        for source in CSV_SOURCES
    )


def load_or_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the ledger as CSV on the first request and return what a second request loads.

    Existing files at the path are reused, so an expensive extract runs only once. CSV cannot
    distinguish empty strings or NaN from null; all other values round-trip unchanged.
    """
    path = f"{create_temp_folder(spark, 'raw')}/transactions"
    csv_files.load_or_materialize(
        spark, path, schemas.LEDGER, lambda: read_table(spark, data_dir, "ledger")
    )
    return csv_files.load_or_materialize(
        spark, path, schemas.LEDGER, lambda: empty_table(spark, "ledger")
    )


def _parse_source(spark: SparkSession, data_dir: str, source: CsvSource) -> DataFrame:
    return csv_lines.parse_lines(read_table(spark, data_dir, source.name), source)
