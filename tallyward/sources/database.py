"""Load the star schema into an external SQL database over JDBC."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.files import TemporaryFolder
from tallyward.functions.logic import quoted
from tallyward.functions.money import finite_or_null
from tallyward.operators.frames import union_all
from tallyward.sources.warehouse import FACT, STAR_SCHEMA, Warehouse

# Spark config keys for the JDBC URL and the maximum number of concurrent write tasks.
URL_SETTING = "spark.tallyward.database.url"
CONNECTIONS_SETTING = "spark.tallyward.database.connections"
DEFAULT_CONNECTIONS = "8"

# Indexes on the fact table, by name.
INDEXES = {"fact_by_account": "account_id", "fact_by_time": "txn_time"}
# Some databases cannot index or group by Spark's default text type. String columns use VARCHAR
# with the smallest of these widths that fits their values, or the default type if none fits.
TEXT_WIDTHS = (255, 4000)
LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database reachable from all executors. Its JDBC driver must be on Spark's classpath.

    Attributes:
        spark: the session used for writes.
        url: the JDBC URL; the only database-specific setting.
        properties: connection properties, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``URL_SETTING``.

        In local mode, an unset URL falls back to a new embedded Derby database. Derby ships with
        Spark, opens no port and is accessible only from this process.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        folder = urlparse(
            TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").path
        ).path
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{folder}/warehouse;create=true")

    def replace_star_schema(self, warehouse: Warehouse) -> None:
        """Load the star schema into staging tables, then swap them in within one transaction.

        A task retried after committing inserts duplicate rows, so a table is reloaded if its row
        count does not match the source. The live tables are unchanged until all counts match.
        """
        snapshot = warehouse.snapshot()
        suffix = uuid.uuid4().hex[:8]
        staging_tables = {name: f"{name}_{suffix}" for name in STAR_SCHEMA}
        try:
            for name, staging_table in staging_tables.items():
                self._load(snapshot.table(name), staging_table)
            self._swap_in(staging_tables)
        finally:
            with self._transaction() as connection:
                for staging_table in staging_tables.values():
                    _drop_table_if_exists(connection, staging_table)

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database. Column names must use the database's identifier quoting."""
        reader = self.spark.read.format("jdbc").options(**self.properties)
        return reader.option("url", self.url).option("query", sql).load()

    def row_counts(self) -> DataFrame:
        """Return the row count of each star schema table, as reported by the database."""
        return union_all(
            self._count(name).select(F.lit(name).alias("table_name"), "row_count")
            for name in STAR_SCHEMA
        )

    def _count(self, table: str) -> DataFrame:
        count_df = self.query(f"SELECT COUNT(*) AS n FROM {table}")
        return count_df.select(count_df[0].cast("long").alias("row_count"))

    def _load(self, df: DataFrame, staging_table: str) -> None:
        # Standard SQL has neither NaN nor infinity, so they are stored as null.
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        writer = df.withColumns(
            {name: finite_or_null(quoted(name)) for name in double_cols}
        ).write.options(
            numPartitions=self.spark.conf.get(CONNECTIONS_SETTING, DEFAULT_CONNECTIONS),
            batchsize=10_000,
        )
        widths = _infer_text_widths(df)
        if widths and not self._is_derby():
            column_types = [
                f"`{name.replace('`', '``')}` VARCHAR({n})"
                for name, n in widths.items()
            ]
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        expected_count = df.count()
        for _ in range(LOAD_ATTEMPTS):
            writer.jdbc(self.url, staging_table, "overwrite", dict(self.properties))
            if self._count(staging_table).first().row_count == expected_count:
                break
        else:
            raise RuntimeError(
                f"{staging_table} does not hold exactly {expected_count} rows"
            )
        if self._is_derby():
            self._retype(staging_table, df.columns, widths)

    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby")

    def _retype(
        self, table: str, columns: list[str], widths: Mapping[str, int]
    ) -> None:
        """Cast strings to VARCHAR after loading, as Spark cannot write nulls to Derby's VARCHAR."""
        with self._transaction() as connection:
            quoted_names = {
                column: _quote_identifier(connection, column) for column in columns
            }
            select_list = ", ".join(
                (
                    f"CAST({name} AS VARCHAR({widths[column]})) AS {name}"
                    if column in widths
                    else name
                )
                for column, name in quoted_names.items()
            )
            statement = connection.createStatement()
            untyped_table = f"{table}_untyped"
            statement.execute(f"RENAME TABLE {table} TO {untyped_table}")
            statement.execute(
                f"CREATE TABLE {table} AS SELECT {select_list} FROM {untyped_table} WITH NO DATA"
            )
            statement.execute(
                f"INSERT INTO {table} SELECT {select_list} FROM {untyped_table}"
            )
            statement.execute(f"DROP TABLE {untyped_table}")

    def _swap_in(self, staging_tables: Mapping[str, str]) -> None:
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self._is_derby()
            else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction() as connection:
            statement = connection.createStatement()
            for name, staging_table in staging_tables.items():
                _drop_table_if_exists(connection, name)
                statement.execute(rename_sql.format(staging_table, name))
            for index, column in INDEXES.items():
                key = _quote_identifier(connection, column)
                statement.execute(f"CREATE INDEX {index} ON {FACT} ({key})")

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a ``java.sql.Connection``, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _infer_text_widths(df: DataFrame) -> dict[str, int]:
    """Map each string column to the smallest width in ``TEXT_WIDTHS`` that fits it, if any."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    max_lengths = df.agg(
        F.count("*"), *[F.max(F.octet_length(quoted(n))) for n in string_cols]
    ).first()[1:]
    return {
        name: valid_widths[0]
        for name, max_length in zip(string_cols, max_lengths)
        if (
            valid_widths := [
                width for width in TEXT_WIDTHS if width >= (max_length or 0)
            ]
        )
    }


def _quote_identifier(connection: Any, column: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"


def _drop_table_if_exists(connection: Any, table: str) -> None:
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    result_set = metadata.getTables(None, connection.getSchema(), stored_name, None)
    table_exists = result_set.next()
    result_set.close()
    if table_exists:
        connection.createStatement().execute(f"DROP TABLE {table}")
