"""Strict ingestion of source CSV files, accounting for every line.

The input has one row per line: ``line_id`` (read order), ``file_name`` and ``line_text``. Each
file's first line is its header, and columns are mapped by name, so files may differ in layout.
Every other non-empty line is either accepted as a typed row or rejected with a reason.

Pass the result of ``file_headers`` as ``headers`` to reuse it across calls on the same lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, TimestampNTZType

from tallyward import schemas
from tallyward.functions.csv_text import parse_value, split_record, unquote, strip_bom
from tallyward.functions.logic import case_when
from tallyward.operators import validation
from tallyward.operators.frames import alias_columns
from tallyward.operators.joins import lookup_join
from tallyward.operators.skew import materialize_unless_tiny
from tallyward.sources.reading_order import number_text_rows, with_chunk_metadata

MAX_COLUMNS = 1000


@dataclass(frozen=True)
class CsvSource:
    """Schema and parsing rules for a CSV source.

    Attributes:
        name: the source name used in reports.
        fields: the typed output columns. Missing columns are null; undeclared ones are ignored.
        required: the columns that must be present, or the entire file is rejected.
        strict: whether to reject scientific notation and date-only values in timestamp columns.
        extras: the headers of additional string columns to return in the ``extras`` array.
    """

    name: str
    fields: tuple[StructField, ...]
    required: tuple[str, ...]
    strict: bool = True
    extras: tuple[str, ...] = ()


ACCOUNTS_CSV = CsvSource(
    "accounts_csv", tuple(schemas.ACCOUNTS), validation.REQUIRED_ACCOUNT_COLUMNS
)
LEDGER_CSV = CsvSource(
    "ledger_csv",
    tuple(
        field
        for field in schemas.LEDGER
        if field.name not in ("ledger_seq", "received_at")
    ),
    validation.REQUIRED_LEDGER_COLUMNS,
)
FX_CSV = CsvSource("fx_csv", tuple(schemas.FX_RATES), validation.REQUIRED_RATE_COLUMNS)
CSV_SOURCES = (ACCOUNTS_CSV, LEDGER_CSV, FX_CSV)


def with_line_positions(scan_df: DataFrame) -> DataFrame:
    """Add the file metadata that ``number_text_rows`` needs to a batch or streaming text scan."""
    return with_chunk_metadata(
        scan_df.select(
            *alias_columns(file_name="_metadata.file_path", line_text="value")
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob as one row per line. Large files are read in parallel."""
    return number_text_rows(with_line_positions(spark.read.text(path)), "line_id")


def check_headers(
    lines: DataFrame, source: CsvSource, headers: DataFrame | None = None
) -> DataFrame:
    """Return one row per file with its missing required columns and record count."""
    failing_count = F.array_size("missing").cast("long")
    headers = file_headers(lines, source) if headers is None else headers
    return headers.select(
        F.lit(source.name).alias("source_table"),
        "file_name",
        F.array_join("missing", ",").alias("missing_columns"),
        *alias_columns(failing_count=failing_count, passed=failing_count == 0),
        "record_count",
    )


def inspect_source_columns(
    lines: DataFrame, source: CsvSource, headers: DataFrame | None = None
) -> tuple[list[str], list[str]]:
    """Return all header names in column order, and the required columns missing from any file."""
    headers = (
        materialize_unless_tiny(file_headers(lines, source))
        if headers is None
        else headers
    )
    positions_df = (
        headers.select(F.posexplode("names"))
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    found_cols = [
        row.col for row in positions_df.orderBy("pos", "col").take(MAX_COLUMNS + 1)
    ]
    if len(found_cols) > MAX_COLUMNS:
        raise ValueError(
            f"the files of {source.name} have more than {MAX_COLUMNS} columns"
        )
    missing_cols = {
        name for (name,) in headers.select(F.explode("missing")).distinct().collect()
    }
    return found_cols, [
        name for name in source.required if _get_header_name(name) in missing_cols
    ]


def parse_lines(
    lines: DataFrame, source: CsvSource, headers: DataFrame | None = None
) -> DataFrame:
    """Parse each record into typed columns, with the first failed check, if any, in ``reason``.

    Only empty fields are read as null and values are not trimmed, so the country code ``NA`` and
    leading zeros are preserved.
    """
    headers = file_headers(lines, source) if headers is None else headers
    header_names = [
        *(_get_header_name(field.name) for field in source.fields),
        *source.extras,
    ]
    positions = [F.array_position("names", header) for header in header_names]
    layouts_df = headers.select(
        "file_name",
        "header_id",
        (F.array_size("missing") > 0).alias("lacks_column"),
        F.array_size("names").alias("width"),
        F.array(*positions).cast("array<int>").alias("positions"),
    )
    records = lookup_join(
        lines.filter(F.col("line_text") != ""),
        materialize_unless_tiny(layouts_df),
        ["file_name"],
        spread_by="line_id",
    ).filter(F.col("line_id") != F.col("header_id"))

    extra_cols = [f"extra_{i}" for i in range(len(source.extras))]
    names = [*(field.name for field in source.fields), *extra_cols]
    field_exprs = {
        name: F.get("values", F.col("positions")[i] - 1) for i, name in enumerate(names)
    }
    tokenized_df = (
        records.withColumn("values", split_record(F.col("line_text")))
        .withColumns(field_exprs)
        .withColumns(
            {name: F.nullif(unquote(F.col(name)), F.lit("")) for name in names}
        )
    )
    rejection_rules = {
        "missing_required_column": F.col("lacks_column"),
        "malformed_record": ~F.array_size("values").eqNullSafe(F.col("width")),
        "bad_time": _has_malformed_field(source, (DateType, TimestampNTZType)),
        "bad_number": _has_malformed_field(source, (DoubleType,)),
    }
    return tokenized_df.select(
        *schemas.CSV_LINES.names,
        *[_parse_field(field, source).alias(field.name) for field in source.fields],
        *([F.array(*extra_cols).alias("extras")] if extra_cols else []),
        # Exploding a single-element array blocks predicate pushdown, which would otherwise
        # duplicate all the parsing expressions in a downstream filter.
        F.explode(F.array(case_when(rejection_rules))).alias("reason"),
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows accepted by ``parse_lines``, with their source line ID and file name."""
    return parsed.filter(F.col("reason").isNull()).drop("line_text", "reason")


def rejected_lines(parsed: DataFrame, source: CsvSource) -> DataFrame:
    """Return the raw lines rejected by ``parse_lines``, with their rejection reasons."""
    rejected_df = parsed.filter(F.col("reason").isNotNull())
    source_table = F.lit(source.name).alias("source_table")
    return rejected_df.select(source_table, *schemas.CSV_LINES.names, "reason")


def file_headers(lines: DataFrame, source: CsvSource) -> DataFrame:
    """Return one row per file with its header ``names`` and any ``missing`` required columns."""
    # Aggregating strings forces a sort-based aggregate, so filter to each file's first line first.
    agg_exprs = alias_columns(
        line_id=F.min("line_id"), filled=F.count_if(F.col("line_text") != "")
    )
    file_stats_df = materialize_unless_tiny(lines.groupBy("file_name").agg(*agg_exprs))
    first_lines = lookup_join(
        lines, file_stats_df, ["file_name", "line_id"], "inner", spread_by="line_id"
    )
    header = F.min_by("line_text", "line_id")
    headers = first_lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        strip_bom(header).alias("header"),
        (F.max("filled") - (header != "").cast("int")).alias("record_count"),
    )
    required = F.lit([_get_header_name(name) for name in source.required])
    names = F.coalesce(F.transform(split_record(F.col("header")), unquote), F.array())
    return headers.withColumn("names", names).withColumn(
        "missing", F.array_except(required, "names")
    )


def _get_header_name(name: str) -> str:
    return schemas.SOURCE_COLUMN_NAMES.get(name, name)


def _parse_field(field: StructField, source: CsvSource) -> Column:
    return parse_value(F.col(field.name), field.dataType, source.strict)


def _has_malformed_field(source: CsvSource, data_types: tuple[type, ...]) -> Column:
    parse_failures = [
        F.col(field.name).isNotNull() & _parse_field(field, source).isNull()
        for field in source.fields
        if isinstance(field.dataType, data_types)
    ]
    return reduce(or_, parse_failures, F.lit(False))
