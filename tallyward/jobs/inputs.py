"""Readers for the three inputs of a compliance run, from Parquet tables or CSV deliveries."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyward.files import HadoopPath
from tallyward.operators.frames import union_all
from tallyward.scratch import materialize
from tallyward.session import run_in_parallel
from tallyward.sources import csv_lines
from tallyward.sources.csv_files import save_source
from tallyward.sources.csv_lines import CSV_SOURCES
from tallyward.sources.csv_records import read_delivery
from tallyward.sources.tables import fingerprint_files, read_tables, table_path

# CSV file name prefix for each table, in the order of ``CSV_SOURCES``.
CSV_STEMS = {"accounts": "accounts", "ledger": "transactions", "fx_rates": "fx_rates"}


@dataclass(frozen=True)
class RunInputs:
    """Input data for a compliance run.

    Attributes:
        ledger: raw transactions with a unique ``ledger_seq`` that defines their order.
        accounts: the account register.
        fx_rates: the FX rate table.
        rejected_lines: input lines that could not be parsed, to be stored for review.
        identity: content fingerprint. An interrupted run is only resumed if it matches.
        file_headers: the required columns missing from each input file, also to be stored.
    """

    ledger: DataFrame
    accounts: DataFrame
    fx_rates: DataFrame
    rejected_lines: DataFrame | None = None
    identity: str = field(default_factory=lambda: uuid.uuid4().hex)
    file_headers: DataFrame | None = None


def from_parquet(
    spark: SparkSession, folder: str, register: str = "accounts"
) -> RunInputs:
    """Read the ``ledger`` and ``fx_rates`` tables and the accounts table named by ``register``."""
    names = ("ledger", register, "fx_rates")
    tables = read_tables(spark, folder, *names)
    paths = [table_path(folder, name) for name in names]
    return RunInputs(*tables, identity=fingerprint_files(spark, paths))


def from_csv_files(
    spark: SparkSession, folder: str, produce: Callable[[str], DataFrame] | None = None
) -> RunInputs:
    """Read ordinary CSV exports, such as ``transactions_1.csv`` or a folder ``transactions``.

    A source that ``folder`` lacks is asked of ``produce`` by its table name, and saved there for
    later runs. Sources that are there are never written to.
    """
    paths = [f"{folder}/{{{stem},{stem}*.csv*}}" for stem in CSV_STEMS.values()]
    for (table, stem), path in zip(CSV_STEMS.items(), paths):
        if produce and not HadoopPath(spark, path).matches_anything():
            save_source(
                _to_source_format(produce(table)), HadoopPath(spark, folder) / stem
            )
    deliveries = run_in_parallel(
        spark,
        lambda pair: read_delivery(spark, *pair, "ledger_seq"),
        list(zip(paths, CSV_SOURCES)),
    )
    (accounts, ledger, fx_rates), rejected, headers = zip(*deliveries)
    return RunInputs(
        ledger,
        accounts.drop("ledger_seq"),
        fx_rates.drop("ledger_seq"),
        union_all(rejected),
        fingerprint_files(spark, paths),
        union_all(headers),
    )


def from_csv_lines(spark: SparkSession, folder: str) -> RunInputs:
    """Read CSV files that were landed as Parquet tables with one row per line."""
    names = [source.name for source in CSV_SOURCES]
    paths = [table_path(folder, name) for name in names]
    return _parse_input_lines(
        spark, read_tables(spark, folder, *names), fingerprint_files(spark, paths)
    )


def _to_source_format(df: DataFrame) -> DataFrame:
    """Format a table as a source system export, where row order replaces ``ledger_seq``."""
    return (
        df.orderBy("ledger_seq").drop("ledger_seq")
        if "ledger_seq" in df.columns
        else df
    )


def _parse_input_lines(
    spark: SparkSession, lines: list[DataFrame], identity: str
) -> RunInputs:
    parsed = run_in_parallel(
        spark, materialize, list(map(csv_lines.parse_lines, lines, CSV_SOURCES))
    )
    accounts, ledger, fx_rates = (csv_lines.accepted_rows(df) for df in parsed)
    return RunInputs(
        ledger.withColumnRenamed("line_id", "ledger_seq"),
        accounts.drop("line_id", "file_name"),
        fx_rates.drop("line_id", "file_name"),
        union_all(map(csv_lines.rejected_lines, parsed, CSV_SOURCES)),
        identity,
    )


READERS = {"parquet": from_parquet, "csv": from_csv_files, "csv-lines": from_csv_lines}
