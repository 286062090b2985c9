"""Read and write well-formed CSV so that values round-trip without loss."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tallyward.files import HadoopPath
from tallyward.functions.csv_text import (
    has_stray_quotes,
    format_plain_decimal,
    split_record,
    unquote,
)
from tallyward.functions.logic import is_true, quoted
from tallyward.functions.money import nan_to_null
from tallyward.operators.joins import lookup_join
from tallyward.schemas import SOURCE_COLUMN_NAMES
from tallyward.scratch import materialize
from tallyward.sources.csv_records import read_records
from tallyward.sources.tables import conform_to_schema

# RFC 4180. Spark's defaults would escape with backslashes, trim values and truncate microseconds.
_DIALECT = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"'}
WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "emptyValue": "",
}
READ_OPTIONS = _DIALECT | {
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # Defaults to the NUL character, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
}
# Target file size as a fraction of maxPartitionBytes, leaving headroom for long strings.
FILE_SIZE_FRACTION = 0.25


def write_csv(rows: DataFrame, path: str, **options: str) -> None:
    """Write CSV files with headers to a new directory.

    Nulls, NaNs and empty strings are written as empty fields.
    """
    double_cols = [
        field.name for field in rows.schema if field.dataType == DoubleType()
    ]
    rows = rows.withColumns(
        {name: format_plain_decimal(nan_to_null(quoted(name))) for name in double_cols}
    )
    rows.write.options(**WRITE_OPTIONS, **options).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files with identical headers, mapping their columns to ``schema`` by name.

    Large RFC 4180 files are split across tasks, even if they contain multiline records.
    Malformed records raise an error. Use ``csv_lines`` for input that may be dirty.
    """
    is_large = _has_large_file(spark, path)
    split_by_line = is_large and _has_single_line_records(spark, path)
    df = spark.read.options(**READ_OPTIONS, multiLine=not split_by_line).csv(path)
    return conform_to_schema(
        _read_records_in_parallel(df, path) if is_large and not split_by_line else df,
        schema,
    )


def load_or_materialize(
    spark: SparkSession,
    path: str,
    schema: StructType,
    build_df: Callable[[], DataFrame],
) -> DataFrame:
    """Read the CSV data at ``path``, first writing the result of ``build_df`` if it is missing.

    Each file is sized to fit in one input partition. Splitting a file with multiline records
    would add several scans and shuffles to every subsequent read.
    """
    location = HadoopPath(spark, path)
    if not location.exists():
        df = build_df()
        save_source(df, location, maxRecordsPerFile=str(_estimate_records_per_file(df)))
    return read_csv(spark, path, schema)


def save_source(rows: DataFrame, location: HadoopPath, **options: str) -> None:
    """Write a source dataset as CSV, using its original source column names.

    Files are written to a staging directory that is renamed on success, so a partial write is
    never reused. ``options`` are passed to the CSV writer.
    """
    staging_dir = location.draft()
    write_csv(rows.withColumnsRenamed(SOURCE_COLUMN_NAMES), staging_dir.path, **options)
    staging_dir.rename_to(location)


def _estimate_records_per_file(rows: DataFrame) -> int:
    """Estimate how many rows fill ``FILE_SIZE_FRACTION`` of an input partition.

    The result is capped at the session's ``maxRecordsPerFile``, if set.
    """
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    row_bytes = rows._jdf.schema().defaultSize()
    estimate = math.ceil(FILE_SIZE_FRACTION * conf.filesMaxPartitionBytes() / row_bytes)
    return (
        min(estimate, conf.maxRecordsPerFile())
        if conf.maxRecordsPerFile() > 0
        else estimate
    )


def _has_large_file(spark: SparkSession, path: str | list[str]) -> bool:
    """Return whether any file exceeds ``maxPartitionBytes``."""
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    # This filter is evaluated on the file listing, so small files are pruned without being read.
    return (
        not spark.read.text(path)
        .filter(F.col("_metadata.file_size") > max_bytes)
        .isEmpty()
    )


def _has_single_line_records(spark: SparkSession, path: str | list[str]) -> bool:
    """Return whether every line can be parsed independently."""
    lines = spark.read.text(path)
    text = F.col("value")
    # Single-line mode would skip lines containing only whitespace and control characters.
    return lines.filter(
        has_stray_quotes(text) | text.rlike(r"\A[\x00-\x20]++\z")
    ).isEmpty()


def _read_records_in_parallel(
    multiline_df: DataFrame, path: str | list[str]
) -> DataFrame:
    """Read the same rows as ``multiline_df`` (one task per file), splitting files across tasks.

    Falls back to ``multiline_df`` for irregular input, such as stray quotes, mismatched headers or
    nested directories, so that file size does not affect which input is accepted.
    """
    spark = multiline_df.sparkSession
    names = multiline_df.columns
    text = F.col("line_text")
    if len(spark.read.text(path, recursiveFileLookup=True).inputFiles()) != len(
        multiline_df.inputFiles()
    ):
        return multiline_df
    records = read_records(spark, path).filter(text != "")
    headers = materialize(
        records.groupBy("file_name").agg(F.min("line_id").alias("header_id"))
    )
    tokenized_df = lookup_join(
        records, headers, ["file_name"], spread_by="line_id"
    ).select(
        (F.col("line_id") == F.col("header_id")).alias("is_header"),
        F.transform(split_record(text), unquote).alias("values"),
    )
    is_header = F.col("is_header")
    values = F.col("values")
    is_valid = F.when(is_header, values == F.lit(names)).otherwise(
        F.array_size(values) == len(names)
    )
    if not tokenized_df.filter(~is_true(is_valid)).isEmpty():
        return multiline_df
    fields = [
        F.nullif(F.get(values, i), F.lit("")).alias(name)
        for i, name in enumerate(names)
    ]
    return tokenized_df.filter(~is_header).select(fields)
