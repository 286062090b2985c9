"""Aggregates and file exports for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.logic import null_to_zero
from tallyward.functions.money import sum_money
from tallyward.operators import exposure, kpis, sketches
from tallyward.operators.frames import union_all
from tallyward.operators.structuring import structuring_flags
from tallyward.plans.books import Books, create_warehouse
from tallyward.scratch import materialize, create_temp_folder, temporary_tables
from tallyward.sources import exports
from tallyward.sources.store import TableWrite
from tallyward.sources.tables import read_table

ACCOUNT_SKETCHES_TABLE = "active_account_sketches"


def bi_exports(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write the four CSV extracts, read them back and return their control totals.

    The totals (row count, USD amount and text length) verify that quotes, commas and line breaks
    in names and memos survive the round trip. Existing extracts in ``export_dir`` are overwritten.
    If it is omitted, the files are written to a temporary directory.
    """
    sources = Books(spark, data_dir)
    folder = exports.ExportFolder(
        spark, export_dir or create_temp_folder(spark, "exports")
    )
    with temporary_tables():
        fact = materialize(sources.fact_by_account)
        totals = exposure.aggregate_jurisdiction_totals(fact)
        extracts = exports.build_csv_extracts(
            fact, totals, *sources.summary_and_flags(fact)
        )
        folder.replace(extracts)
    amount_cols = (
        "total_volume_usd",
        "amount_usd",
        "total_volume_usd",
        "total_amount_usd",
    )
    return union_all(
        _compute_control_totals(folder.read(name, df.schema), name, amount_col)
        for (name, df), amount_col in zip(extracts.items(), amount_cols)
    )


def kpi_summary_json(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write the executive KPI summary as a single JSON object, then read it back and return it.

    No field is ever null or missing. An existing summary in ``export_dir`` is overwritten. If
    ``export_dir`` is omitted, the file is written to a temporary directory.
    """
    sources = Books(spark, data_dir)
    folder = exports.ExportFolder(
        spark, export_dir or create_temp_folder(spark, "exports")
    )
    fact = sources.slim_fact("jurisdiction")
    totals, (summary, flags) = exposure.aggregate_jurisdiction_totals(
        fact
    ), sources.summary_and_flags(fact)
    kpi_summary = kpis.build_kpi_summary(
        totals, sources.quarantined, sources.accounts, summary, flags
    )
    folder.replace({exports.KPI_EXPORT: kpi_summary})
    return folder.read(exports.KPI_EXPORT, kpi_summary.schema)


def monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs with month-over-month volume growth.

    Gives context for each month's alert and quarantine counts. The growth ratio is null if the
    previous month had no volume.
    """
    sources = Books(spark, data_dir)
    fact = sources.slim_fact()
    flags = structuring_flags(fact, sources.settings)
    return kpis.compute_monthly_trend(fact, sources.ledger, flags)


def exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an exposure cube over jurisdiction, risk rating and month for drill-down.

    Distinct account counts are not additive across cells, so every subtotal is precomputed.
    """
    return exposure.build_exposure_cube(Books(spark, data_dir).fact)


def corridor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flows by corridor (account jurisdiction and counterparty country).

    Includes each corridor's share and rank within its jurisdiction, and flags high-risk corridors.
    """
    sources = Books(spark, data_dir)
    return exposure.compute_corridor_exposure(sources.fact, sources.settings)


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly jurisdiction totals changed by rows that arrived after month end.

    Shows which filed reports need restating, and by how much.
    """
    return exposure.compute_late_arrival_restatement(Books(spark, data_dir).fact)


def client_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure across all accounts with the same client name.

    A client's total exposure can be large even if each account's is small. Name matching ignores
    case and spacing.
    """
    sources = Books(spark, data_dir)
    return exposure.aggregate_client_exposure(sources.summary, sources.accounts)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per jurisdiction and month, and estimate active account counts from them.

    Sketches are mergeable, so cumulative counts do not need a second scan of the ledger.
    """
    store = create_warehouse(spark).store
    store.commit(
        TableWrite(
            ACCOUNT_SKETCHES_TABLE,
            sketches.build_account_sketches(Books(spark, data_dir).fact),
        )
    )
    return sketches.estimate_active_accounts(store.read(ACCOUNT_SKETCHES_TABLE))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of USD amounts by account type and transaction type.

    Shows where the reporting threshold falls in each group's distribution.
    """
    return sketches.estimate_amount_quantiles(Books(spark, data_dir).fact)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: account ids that make up at least 0.1% of the raw ledger.

    This single-scan check before a run also reveals placeholder ids.
    """
    return sketches.find_heavy_hitter_accounts(read_table(spark, data_dir, "ledger"))


def _compute_control_totals(rows: DataFrame, name: str, amount: str) -> DataFrame:
    text_cols = [
        col_name for col_name in ("client_name", "memo") if col_name in rows.columns
    ]
    lengths = [null_to_zero(F.sum(F.length(col_name))) for col_name in text_cols]
    return rows.agg(
        F.lit(name).alias("export_name"),
        F.count("*").alias("row_count"),
        sum_money(amount).alias("total_usd"),
        sum(lengths, F.lit(0).cast("long")).alias("text_length"),
    )
