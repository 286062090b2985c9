from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyward.operators.validation import QualityGateError
from tallyward.sources.database import INDEXES, Database
from tallyward.sources.store import TableWrite
from tallyward.sources.warehouse import (
    ACCOUNTS,
    FACT,
    STAR_SCHEMA,
    SUMMARY,
    Warehouse,
    fact_write,
)
from tests.helpers import (
    RATES,
    account,
    make_fact_df,
    make_source_df,
    collect_as_dict,
    physical_plan,
    sum_plan_metric,
    collect_sorted_rows,
    txn,
)

TIMES = [datetime(2025, 1, 31, 23), datetime(2025, 2, 1), datetime(2025, 3, 1), None]
LEDGER = [
    txn(n, txn_time=time, currency="EUR", amount=9000.0) for n, time in enumerate(TIMES)
]


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    seeded_warehouse.store.commit(fact_write(make_fact_df(spark, LEDGER)))
    return seeded_warehouse


def test_fact_table_round_trip_preserves_schema_and_rows(spark, warehouse):
    stored_df = warehouse.table(FACT)
    original_df = make_fact_df(spark, LEDGER)
    assert stored_df.dtypes == original_df.dtypes
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(original_df)


def test_time_range_is_half_open_and_prunes_month_partitions(warehouse):
    february_df = warehouse.transactions_between(TIMES[1], TIMES[2])
    assert collect_sorted_rows(february_df, "ledger_seq") == [(1,)]
    assert "PartitionFilters: [isnotnull(txn_month" in physical_plan(february_df)


def test_revalue_month_rewrites_only_target_partition(spark, warehouse):
    rates_df = make_source_df(spark, "fx_rates", [{"currency": "EUR", "usd_rate": 1.2}])
    folders_before = set(warehouse.store.folders(FACT))
    for _ in range(2):
        warehouse.revalue_month(date(2025, 2, 14), rates_df)
    assert collect_sorted_rows(
        warehouse.table(FACT), "ledger_seq", "amount_usd", "is_large_transaction"
    ) == [
        (0, 9720.0, False),
        (1, 10800.0, True),
        (2, 9720.0, False),
        (3, 9720.0, False),
    ]
    (replaced_folder,) = folders_before - set(warehouse.store.folders(FACT))
    assert replaced_folder.endswith("2025-02-01")


def test_revalue_month_rejects_duplicate_rates_and_preserves_omitted_currencies(
    spark, warehouse
):
    rows_before = collect_sorted_rows(warehouse.table(FACT))
    with pytest.raises(QualityGateError, match="currency uniqueness"):
        warehouse.revalue_month(
            date(2025, 2, 1), make_source_df(spark, "fx_rates", RATES * 2)
        )
    warehouse.revalue_month(
        date(2025, 2, 1), make_source_df(spark, "fx_rates", RATES[:1])
    )
    assert collect_sorted_rows(warehouse.table(FACT)) == rows_before


def test_summary_uses_fact_attributes_after_account_is_removed(spark, warehouse):
    accounts = [account("A", risk_rating="HIGH")]
    warehouse.publish(
        make_fact_df(spark, LEDGER, accounts),
        make_source_df(spark, "accounts", accounts),
    )
    warehouse.store.commit(
        TableWrite(ACCOUNTS, make_source_df(spark, "accounts", [account("B")]))
    )
    warehouse.revalue_month(date(2025, 2, 1), make_source_df(spark, "fx_rates", RATES))
    summary_rows = collect_sorted_rows(
        warehouse.table(SUMMARY), "client_name", "risk_rating", "compliance_priority"
    )
    assert summary_rows == [("Client A", "HIGH", "HIGH")]


def test_account_and_month_filters_enable_data_skipping(spark, warehouse):
    id_col, total_rows = F.col("id"), 240_000
    fact_df = spark.range(total_rows).select(
        id_col.alias("ledger_seq"),
        F.nullif(F.format_string("A%04d", id_col % 1000), F.lit("A0000")).alias(
            "account_id"
        ),
        F.expr("make_timestamp_ntz(2025, id div 20000 + 1, 5, 0, 0, 0)").alias(
            "txn_time"
        ),
    )
    warehouse.store.commit(fact_write(fact_df))
    requests_df = spark.createDataFrame(
        [("A0500",), ("A0500",), (None,)], "account_id string"
    )
    for result_df, expected_count in (
        (warehouse.transactions_of(requests_df), 480),
        (
            warehouse.sql("SELECT * FROM fact_transactions WHERE account_id = 'A0700'"),
            240,
        ),
        (
            warehouse.sql(
                "SELECT * FROM fact_transactions WHERE txn_month = '2025-03-01'"
            ),
            20_000,
        ),
    ):
        assert result_df.count() == expected_count
        assert (
            sum_plan_metric(result_df, "Scan parquet", "numOutputRows") < total_rows / 5
        )


def test_publish_replaces_warehouse_and_database_tables(spark, warehouse):
    database = Database.from_session(spark)
    accounts_df = make_source_df(spark, "accounts", [account("A")])
    for ledger in (LEDGER, [txn(7), txn(8), txn(9)]):
        warehouse.publish(make_fact_df(spark, ledger), accounts_df)
        database.replace_star_schema(warehouse)

    filtered_df = warehouse.sql(
        "SELECT ledger_seq FROM fact_transactions WHERE ledger_seq < :n", n=9
    )
    assert collect_sorted_rows(filtered_df) == [(7,), (8,)]
    row_counts = collect_as_dict(database.row_counts(), "table_name", "row_count")
    assert row_counts == dict(zip(STAR_SCHEMA, (1, 3, 1, 1)))
    group_by_sql = 'SELECT "jurisdiction", count(*) n FROM fact_transactions GROUP BY "jurisdiction"'
    assert collect_sorted_rows(database.query(group_by_sql)) == [("US", 3)]
    tables_df = database.query(
        "SELECT lower(tablename) t FROM sys.systables WHERE tabletype = 'T'"
    )
    assert collect_sorted_rows(tables_df) == sorted(zip(STAR_SCHEMA))
    conglomerates_df = database.query(
        "SELECT lower(conglomeratename) c FROM sys.sysconglomerates"
    )
    assert set(zip(INDEXES)) <= set(collect_sorted_rows(conglomerates_df))
