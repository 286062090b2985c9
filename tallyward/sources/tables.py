"""Read Parquet sources and cast them to their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tallyward import schemas
from tallyward.session import run_in_parallel
from tallyward.sources.reading_order import number_parquet_rows


def table_path(data_dir: str, name: str) -> str:
    """Return a source's path: the file or directory ``<name>.parquet`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table listed in ``schemas.SCHEMAS_BY_TABLE``.

    If the ledger has no ``ledger_seq`` column, its rows are numbered in file order.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if name == "ledger" and "ledger_seq" not in df.columns:
        df = number_parquet_rows(df, "ledger_seq")
    return conform_to_schema(df, schemas.SCHEMAS_BY_TABLE[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several sources in parallel, since inferring each schema runs a small Spark job."""
    return run_in_parallel(spark, lambda name: read_table(spark, data_dir, name), names)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source directory as a stream, inferring the schema from its existing files."""
    path = table_path(data_dir, name)
    stream = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
    return conform_to_schema(stream, schemas.SCHEMAS_BY_TABLE[name])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the source table's schema."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in schemas.SCHEMAS_BY_TABLE[name]
    ]
    return spark.range(0).select(*null_columns)


def conform_to_schema(
    df: DataFrame, schema: StructType, time_format: str | None = None
) -> DataFrame:
    """Cast columns to ``schema``, matching by name. A value that cannot be cast raises an error.

    Extra columns pass through. Missing columns are left for validation to report; passing the
    schema to Spark's reader would silently fill them with nulls. Timestamp strings are parsed as
    ISO 8601, unless ``time_format`` specifies a Spark datetime pattern.
    """
    for name, source_name in schemas.SOURCE_COLUMN_NAMES.items():
        if name in schema.names and name not in df.columns:
            df = df.withColumnRenamed(source_name, name)
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: _cast_to_declared_type(field, time_format)
        for field in schema
        if actual_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a hash of the paths, sizes and modification times of all files under ``paths``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return str(reader.load(list(paths)).agg(F.bit_xor(file_hash)).first()[0])


def _cast_to_declared_type(field: StructField, time_format: str | None) -> Column:
    if time_format and field.dataType == TimestampNTZType():
        return F.to_timestamp_ntz(field.name, F.lit(time_format))
    return F.col(field.name).cast(field.dataType)
