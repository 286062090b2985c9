"""Account statements with running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.money import from_cents, to_cents
from tallyward.operators.ordered import with_window_measures, cumulative_sum
from tallyward.operators.skew import materialize_unless_tiny


def build_account_statements(fact: DataFrame) -> DataFrame:
    """Number each account's transactions by time (nulls last) and add a running USD total."""
    output_columns = (
        "ledger_seq",
        "transaction_id",
        "txn_time",
        "transaction_type",
        "amount_usd",
    )
    statement_lines = with_window_measures(
        materialize_unless_tiny(fact.select("account_id", *output_columns)),
        ["account_id"],
        [F.col("txn_time").isNull(), "txn_time", "ledger_seq"],
        line_no=cumulative_sum(F.lit(1)),
        cents=cumulative_sum(to_cents("amount_usd")),
    )
    running_total = from_cents("cents").alias("running_total_usd")
    return statement_lines.select(
        "account_id", "line_no", *output_columns, running_total
    )
