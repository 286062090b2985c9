"""Source tables in a data directory, and the derived tables shared by most reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyward.jobs.ledger_batches import LedgerTarget
from tallyward.operators import quarantine
from tallyward.operators.fact import build_fact_from_raw
from tallyward.operators.rates import refresh_rates
from tallyward.operators.register import merge_updates
from tallyward.operators.structuring import structuring_flags
from tallyward.operators.summary import account_summary
from tallyward.scratch import materialize, create_temp_folder
from tallyward.settings import Settings
from tallyward.sources.tables import read_table, read_tables
from tallyward.sources.warehouse import Warehouse

# Fact columns needed to compute the account summary and the structuring flags.
_METRIC_INPUT_COLUMNS = (
    "ledger_seq",
    "transaction_id",
    "account_id",
    "txn_time",
    "amount_usd",
    "is_large_transaction",
    "is_high_risk_counterparty",
    "is_high_risk_jurisdiction_account",
)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the session's shared directory."""
    return Warehouse(spark, create_temp_folder(spark, "warehouse"))


class Books:
    """A bank's ``ledger``, ``accounts`` and ``fx_rates``, and the session's ``settings``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.settings = Settings.from_session(spark)
        self.ledger, self.accounts, self.fx_rates = read_tables(
            spark, data_dir, "ledger", "accounts", "fx_rates"
        )

    def table(self, name: str) -> DataFrame:
        """Read an additional source table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table."""
        return build_fact_from_raw(
            self.ledger, self.accounts, self.fx_rates, self.settings
        )

    @cached_property
    def fact_by_account(self) -> DataFrame:
        """The fact table clustered by account, which is cheaper when writing all columns."""
        sources = self.ledger, self.accounts, self.fx_rates
        return build_fact_from_raw(*sources, self.settings, by_account=True)

    @cached_property
    def summary(self) -> DataFrame:
        """The account summary."""
        return account_summary(self.fact, self.accounts)

    @cached_property
    def quarantined(self) -> DataFrame:
        """The ledger rows excluded from the fact table, with their quarantine reasons."""
        screened = quarantine.screen_ledger(
            self.ledger, self.accounts, self.fx_rates, self.settings
        )
        return quarantine.quarantined(screened)

    @cached_property
    def updated_accounts(self) -> DataFrame:
        """The account register after merging the full change feed."""
        updates = self.table("account_updates")
        return materialize(merge_updates(self.accounts, updates, self.settings))

    @cached_property
    def updated_rates(self) -> DataFrame:
        """The FX rate table after applying all market quotes."""
        return materialize(refresh_rates(self.fx_rates, self.table("fx_quotes")))

    def slim_fact(self, *extra_columns: str) -> DataFrame:
        """Materialize the fact table's metric input columns and ``extra_columns`` for reuse."""
        return materialize(self.fact.select(*_METRIC_INPUT_COLUMNS, *extra_columns))

    def summary_and_flags(self, fact: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compute the account summary and structuring flags from materialized fact rows."""
        return account_summary(fact, self.accounts), structuring_flags(
            fact, self.settings
        )

    def new_target(self) -> LedgerTarget:
        """Create an empty target that validates ledger batches against these accounts and rates."""
        store = create_warehouse(self.spark).store
        return LedgerTarget(store, self.accounts, self.fx_rates, self.settings)
