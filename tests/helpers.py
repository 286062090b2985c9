"""Helpers for building test DataFrames, comparing results and inspecting query plans."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyward import schemas
from tallyward.operators.fact import build_fact_from_raw
from tallyward.plans.crosscheck import build_duckdb_sql
from tallyward.settings import DEFAULTS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

START_TIME = datetime(2025, 1, 1)
RATES = [
    {"currency": "USD", "usd_rate": 1.0, "as_of_date": date(2025, 1, 1)},
    {"currency": "EUR", "usd_rate": 1.08, "as_of_date": date(2025, 1, 1)},
    {"currency": "ARS", "usd_rate": None, "as_of_date": date(2025, 1, 1)},
]


def session_with_conf(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def time_after_start(hours=0, **kwargs):
    return START_TIME + timedelta(hours=hours, **kwargs)


def account(account_id, **changes):
    return {
        "account_id": account_id,
        "client_name": f"Client {account_id}",
        "account_type": "RETAIL",
        "jurisdiction": "US",
        "risk_rating": "LOW",
        "kyc_status": "VERIFIED",
    } | changes


def txn(seq, **changes):
    return {
        "ledger_seq": seq,
        "transaction_id": f"T{seq}",
        "account_id": "A",
        "txn_time": START_TIME,
        "amount": 100.0,
        "currency": "USD",
        "transaction_type": "WIRE",
        "counterparty_country": "US",
        "received_at": changes.get("txn_time") or START_TIME,
    } | changes


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.SCHEMAS_BY_TABLE[table_name])
    )


def make_source_df(spark, table_name, rows):
    """Create a source DataFrame from dictionaries, filling omitted columns with nulls."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.SCHEMAS_BY_TABLE[table_name]
    )


def make_source_dfs(spark, ledger, accounts=None, rates=RATES):
    accounts = [account("A"), account("B")] if accounts is None else accounts
    return (
        make_source_df(spark, "ledger", ledger),
        make_source_df(spark, "accounts", accounts),
        make_source_df(spark, "fx_rates", rates),
    )


def make_fact_df(spark, ledger, accounts=None, settings=DEFAULTS):
    return build_fact_from_raw(*make_source_dfs(spark, ledger, accounts), settings)


def write_tables(output_dir, **tables):
    Path(output_dir).mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted by each column in turn with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(df, key_col, value_col):
    pairs = collect_sorted_rows(df, key_col, value_col)
    assert len(pairs) == len(dict(pairs)), f"{key_col} is not unique"
    return dict(pairs)


def run_reference_sql(data_dir, query_name, settings=DEFAULTS):
    with duckdb.connect() as conn:
        for table_name in schemas.SCHEMAS_BY_TABLE:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(build_duckdb_sql(query_name, settings)).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows. Doubles must match exactly."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df, operator_prefix, metric):
    """Execute the DataFrame and sum a metric over plan nodes whose name starts with the prefix."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name.startswith(operator_prefix):
            total += node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def collect_operator_metrics(spark, action, operator, metric):
    """Run the action and return a row-count metric for each matching operator in all its queries."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id():
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList(status_store.executionsCount() - 1, 1)
            .head()
            .executionId()
        )

    spark.range(1).collect()
    baseline_id = get_latest_execution_id()
    metric_values = []
    action()
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        values_by_id = dict(
            entry.split(" -> ", 1)
            for entry in status_store.executionMetrics(execution_id)
            .mkString("|")
            .split("|")
            if entry
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name() == operator:
                acc_ids = [
                    m.accumulatorId()
                    for m in as_java(node.metrics())
                    if m.name() == metric
                ]
                metric_values += [
                    int(values_by_id.get(str(acc_id), "0").replace(",", ""))
                    for acc_id in acc_ids
                ]
    return metric_values


def count_full_shuffles(spark, action, row_count):
    """Run the action and count the shuffles that write more than half of ``row_count`` rows."""
    shuffle_sizes = collect_operator_metrics(
        spark, action, "Exchange", "shuffle records written"
    )
    return sum(size > row_count / 2 for size in shuffle_sizes)
