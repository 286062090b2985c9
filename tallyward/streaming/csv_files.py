"""Streaming ingestion of transaction CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyward.jobs.compliance import REJECTED_LINES
from tallyward.operators.frames import union_all
from tallyward.scratch import materialize
from tallyward.sources import csv_lines
from tallyward.sources.csv_lines import LEDGER_CSV
from tallyward.sources.reading_order import number_text_rows
from tallyward.sources.store import TableStore, TableWrite
from tallyward.streaming import sink

TYPED_LEDGER = "typed_ledger"
LOADED_FILES = "loaded_files"


def start_csv_ingest(
    lines: DataFrame, store: TableStore, *, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each file's accepted rows, rejected lines and load statistics.

    Args:
        lines: a stream of ``schemas.CSV_LINES``. Each file must arrive in a single micro-batch.
        store: the store for the three output tables and the checkpoint.
        interval: see ``sink.start``.
    """
    return sink.start(
        lines, store, "csv", partial(_load_files, store), interval=interval
    )


def watch_csv_folder(
    input_dir: str, store: TableStore, *, interval: str | None = None
) -> StreamingQuery:
    """Like ``start_csv_ingest``, for text files moved into ``input_dir`` once fully written.

    ``line_id`` restarts with each micro-batch, so it is unique only within a file.
    """
    return sink.start(
        csv_lines.with_line_positions(store.spark.readStream.text(input_dir)),
        store,
        "csv-folder",
        partial(_load_files, store),
        prepare=lambda batch_df: number_text_rows(batch_df, "line_id"),
        interval=interval,
    )


def _load_files(store: TableStore, lines: DataFrame, step: str) -> None:
    parsed_df = materialize(csv_lines.parse_lines(lines, LEDGER_CSV))
    store.commit(
        TableWrite(TYPED_LEDGER, csv_lines.accepted_rows(parsed_df), "append"),
        TableWrite(
            REJECTED_LINES, csv_lines.rejected_lines(parsed_df, LEDGER_CSV), "append"
        ),
        TableWrite(LOADED_FILES, _summarize_files(lines, parsed_df), "append"),
        step=step,
    )


def _summarize_files(lines: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return one row of load statistics per file, including header-only files."""
    accepted_df = csv_lines.accepted_rows(parsed_df).select(
        "file_name", "line_id", "txn_time"
    )
    rejected_df = csv_lines.rejected_lines(parsed_df, LEDGER_CSV).select(
        "file_name", "reason"
    )
    combined_df = union_all(
        [lines.select("file_name").distinct(), accepted_df, rejected_df]
    )
    return combined_df.groupBy("file_name").agg(
        F.count("line_id").alias("accepted_rows"),
        F.count("reason").alias("rejected_rows"),
        F.min("txn_time").alias("first_txn_time"),
        F.max("txn_time").alias("last_txn_time"),
    )
