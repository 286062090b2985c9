"""DataFrame helpers for building reports from aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import ColumnOrName, column, quoted

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each expression to its keyword name, for ``select``, ``groupBy`` or ``agg``."""
    return [column(value).alias(name) for name, value in columns.items()]


def require_columns(df: DataFrame, required_columns: Iterable[str], label: str) -> None:
    """Fail fast with a ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(f"{label} lacks the columns {missing}")


def compute_content_hash(df: DataFrame) -> str:
    """Return a hash of all values that is independent of row and column order."""
    row_json = F.to_json(
        F.struct(*map(quoted, sorted(df.columns))), _MICROSECOND_TIMESTAMP_OPTIONS
    )
    count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(row_json).cast("decimal(20)"))
    ).first()
    return f"{count}:{hash_sum}"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different columns into one row, without a join."""
    unioned = union_all(aggregates)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def aggregate_report_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per mapping of aggregates in a single pass, even if ``df`` is empty."""
    structs = [F.struct(*alias_columns(**spec)) for spec in row_specs]
    return df.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))


def materialize_report(report: DataFrame) -> DataFrame:
    """Collect a report and rebuild it from literals. Only for a small, fixed number of rows."""
    structs = [
        F.struct(
            *[F.lit(row[name]).cast(dtype).alias(name) for name, dtype in report.dtypes]
        )
        for row in report.collect()
    ]
    return report.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*structs))
    )


def with_global_aggregates(report: DataFrame, **aggregates: Column) -> DataFrame:
    """Add report-wide aggregates as columns on every row.

    Only for reports with a small, fixed number of rows, as they are collected into one array.
    """
    rows = F.collect_list(F.struct(*report.columns)).alias("lines")
    return report.agg(rows, *alias_columns(**aggregates)).select(
        F.inline("lines"), *aggregates
    )
