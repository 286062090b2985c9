"""Assign row numbers to a file scan in read order: by file name, then by position in the file.

Spark does not guarantee row order, but deduplication by transaction ID needs to know which row
came first in the input. The numbers are unique but not necessarily consecutive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import quoted
from tallyward.operators.frames import alias_columns
from tallyward.operators.joins import lookup_join
from tallyward.operators.ordered import with_window_measures, cumulative_sum
from tallyward.scratch import COMPRESSED_PARQUET_OPTIONS, materialize

_CHUNK_KEYS = ["_file", "_chunk"]


def number_parquet_rows(scan_df: DataFrame, order_col: str) -> DataFrame:
    """Prepend ``order_col``, containing each row's read order, to a Parquet scan."""
    position_cols = alias_columns(
        _file="_metadata.file_path", _chunk=F.lit(0), _row="_metadata.row_index"
    )
    return _assign_row_numbers(scan_df.select("*", *position_cols), order_col)


def with_chunk_metadata(scan_df: DataFrame) -> DataFrame:
    """Add each row's source file path and chunk (input split) offset to a text scan."""
    chunk_cols = alias_columns(
        _file="_metadata.file_path", _chunk="_metadata.file_block_start"
    )
    return scan_df.select("*", *chunk_cols)


def number_text_rows(
    scan_df: DataFrame, order_col: str, *, first: str | None = None
) -> DataFrame:
    """Prepend ``order_col``, containing each row's read order, to a text scan.

    ``scan_df`` must be the unshuffled output of ``with_chunk_metadata``, because a row's position
    is only known within its input split. The scan is materialized so the numbers stay stable even
    if the files would be split differently on a later read. If given, ``first`` names a boolean
    column that marks the first row of each file.
    """
    indexed_df = scan_df.withColumn("_row", F.monotonically_increasing_id())
    is_chunk_start = F.col("_last_row") - F.col("_row") + 1 == F.col("_size")
    flag_cols = (
        [(is_chunk_start & (F.col("_chunk") == 0)).alias(first)] if first else []
    )
    return _assign_row_numbers(
        materialize(indexed_df, **COMPRESSED_PARQUET_OPTIONS), order_col, *flag_cols
    )


def _assign_row_numbers(
    indexed_df: DataFrame, order_col: str, *flag_cols: Column
) -> DataFrame:
    sizes_df = indexed_df.groupBy(*_CHUNK_KEYS).agg(
        *alias_columns(_size=F.count("*"), _last_row=F.max("_row"))
    )
    chunks_df = materialize(sizes_df.withColumn("_delivery", F.lit(0)))
    offsets_df = with_window_measures(
        chunks_df, ["_delivery"], _CHUNK_KEYS, _end=cumulative_sum("_size")
    )
    row_number = F.col("_end") - (F.col("_last_row") - F.col("_row"))
    data_cols = [
        quoted(column) for column in indexed_df.drop(*_CHUNK_KEYS, "_row").columns
    ]
    return lookup_join(indexed_df, offsets_df, _CHUNK_KEYS, spread_by="_row").select(
        row_number.alias(order_col), *data_cols, *flag_cols
    )
