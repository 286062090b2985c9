"""Parallel reader for standard CSV exports of any size, including multiline records.

Files are split into lines first. Only a line with an odd number of quotes can start or end a
multiline record, and those few lines are paired in read order. An unclosed quote invalidates only
its own line.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward import schemas
from tallyward.functions.csv_text import (
    can_end_multiline_record,
    can_start_multiline_record,
    has_unbalanced_quotes,
)
from tallyward.functions.logic import is_true, null_to_zero
from tallyward.operators.frames import alias_columns
from tallyward.operators.joins import with_bloom_filter_flag
from tallyward.operators.ordered import (
    lead_non_null,
    last_non_null,
    with_window_measures,
    cumulative_sum,
)
from tallyward.scratch import COMPRESSED_PARQUET_OPTIONS, materialize
from tallyward.sources import csv_lines
from tallyward.sources.csv_lines import CsvSource
from tallyward.sources.reading_order import number_text_rows

# Appended to an extra column's name when it collides with another column.
COLLISION_SUFFIX = "_delivered"


class Delivery(NamedTuple):
    """The result of ingesting one source's files.

    Attributes:
        rows: the parsed records, with any extra columns as strings. A required column that is
            missing from any file is omitted, so that validation reports it.
        rejected: the rejected records, with their rejection reasons.
        headers: the missing required columns for each file.
    """

    rows: DataFrame
    rejected: DataFrame
    headers: DataFrame


def read_delivery(
    spark: SparkSession, path: str, source: CsvSource, order_col: str
) -> Delivery:
    """Read a file, directory or glob, storing each record's read order in ``order_col``."""
    records = read_records(spark, path)
    headers = materialize(csv_lines.file_headers(records.filter("is_first"), source))
    found_cols, missing_cols = csv_lines.inspect_source_columns(
        records, source, headers
    )
    schema_cols = [field.name for field in source.fields]
    expected_headers = [
        schemas.SOURCE_COLUMN_NAMES.get(name, name) for name in schema_cols
    ]
    extra_cols = tuple(name for name in found_cols if name not in expected_headers)
    lenient_source = replace(source, strict=False, extras=extra_cols)
    typed_df = csv_lines.parse_lines(records, lenient_source, headers)
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    parsed_df = materialize(
        typed_df.withColumn("line_text", rejected_text), **COMPRESSED_PARQUET_OPTIONS
    )

    columns = [
        F.col("line_id").alias(order_col),
        *(n for n in schema_cols if n not in missing_cols),
    ]
    used_names = {"", order_col, *schema_cols}
    for i, name in enumerate(extra_cols):
        while name.lower() in used_names:
            name += COLLISION_SUFFIX
        used_names.add(name.lower())
        columns.append(F.col("extras")[i].alias(name))
    return Delivery(
        csv_lines.accepted_rows(parsed_df).select(columns),
        csv_lines.rejected_lines(parsed_df, source),
        csv_lines.check_headers(
            records, source, _with_record_counts(headers, parsed_df)
        ),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files like ``csv_lines.read_lines``, merging each multiline record into one row.

    The result is backed by materialized tables, so it can be reused. Boundary lines (the first
    line of each file and lines with an odd number of quotes) are materialized separately in one
    pass. Filtering on ``is_first``, which marks each file's first record, therefore avoids
    scanning the other lines.
    """
    scan_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines = number_text_rows(
        csv_lines.with_line_positions(scan_df), "line_id", first="is_first"
    )
    text = F.col("line_text")
    is_boundary = F.col("is_first") | has_unbalanced_quotes(text)
    boundary_lines = materialize(
        lines.filter(is_boundary), **COMPRESSED_PARQUET_OPTIONS
    )
    records = _merge_multiline_records(
        boundary_lines, lines.filter(~is_boundary).withColumn("is_first", F.lit(False))
    )
    trimmed = F.when(text.endswith("\r"), F.regexp_replace(text, r"\r\z", ""))
    return records.withColumn("line_text", trimmed.otherwise(F.make_valid_utf8(text)))


def _with_record_counts(headers: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Set ``record_count`` to the full file's count for headers read without their data rows."""
    counts_df = parsed_df.groupBy("file_name").count()
    joined_df = headers.join(counts_df, "file_name", "left")
    return joined_df.withColumn("record_count", null_to_zero("count")).drop("count")


def _merge_multiline_records(
    boundary_lines: DataFrame, other_lines: DataFrame
) -> DataFrame:
    """Merge both sets of lines into records. Only ``boundary_lines`` may have unbalanced quotes.

    Only lines that may belong to a multiline record are shuffled: its first and last lines are in
    ``boundary_lines``, and a Bloom filter selects any lines between them from ``other_lines``.
    """
    if boundary_lines.filter(has_unbalanced_quotes(F.col("line_text"))).isEmpty():
        return other_lines.unionByName(boundary_lines)
    spans_df = materialize(_find_multiline_spans(boundary_lines))
    span_ids_df = spans_df.withColumn(
        "line_id", F.explode(F.sequence("first_id", "last_id"))
    )
    interior_ids_df = span_ids_df.filter(
        ~F.col("line_id").isin(F.col("first_id"), F.col("last_id"))
    )
    if not interior_ids_df.isEmpty():
        flagged_df = with_bloom_filter_flag(other_lines, interior_ids_df, ["line_id"])
        is_candidate = F.col("maybe")
        boundary_lines = boundary_lines.unionByName(
            flagged_df.filter(is_candidate).drop("maybe")
        )
        other_lines = flagged_df.filter(~is_candidate).drop("maybe")
    # Force a sort-merge join: line IDs compress so well that Spark would broadcast millions.
    joined_df = boundary_lines.join(span_ids_df.hint("merge"), "line_id", "left")
    parts = F.sort_array(F.collect_list(F.struct("line_id", "line_text")))["line_text"]
    merged_df = (
        joined_df.groupBy(
            "file_name", F.coalesce("first_id", "line_id").alias("first_id")
        )
        .agg(
            *alias_columns(
                line_text=F.array_join(parts, "\n"), is_first=F.bool_or("is_first")
            )
        )
        .withColumnRenamed("first_id", "line_id")
    )
    return other_lines.unionByName(materialize(merged_df))


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the line ID range (``first_id``, ``last_id``) of each multiline record."""
    text = F.col("line_text")
    window_keys = (["file_name"], ["line_id"])
    boundary_flags = alias_columns(
        can_open=can_start_multiline_record(text),
        can_close=can_end_multiline_record(text),
    )
    unbalanced_df = materialize(
        lines.filter(has_unbalanced_quotes(text)).select(
            "file_name", "line_id", *boundary_flags
        )
    )
    next_boundary = lead_non_null(F.struct("line_id", "can_close"))
    numbered_df = with_window_measures(
        unbalanced_df, *window_keys, number=cumulative_sum(F.lit(1)), next=next_boundary
    )
    # Ambiguous lines alternate between opening and closing a record, starting from the last
    # unambiguous line. Opening lines can therefore be identified by row number parity.
    is_unambiguous = ~(F.col("can_open") & F.col("can_close"))
    parity_offset = F.when(
        is_unambiguous, F.col("number") + F.col("can_open").cast("int")
    )
    parity_df = with_window_measures(
        materialize(numbered_df), *window_keys, shift=last_non_null(parity_offset)
    )
    is_record_start = (F.col("number") + null_to_zero("shift")) % 2 == 1
    spans_df = parity_df.filter(is_record_start & is_true(F.col("next.can_close")))
    return spans_df.select(*alias_columns(first_id="line_id", last_id="next.line_id"))
