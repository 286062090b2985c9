"""Validate, reconcile and report on a transaction ledger."""

from __future__ import annotations

import inspect
import logging
import sys
import textwrap
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.jobs import dimensions, incremental, ledger_batches
from tallyward.jobs.compliance import ComplianceRun, RunHalted
from tallyward.jobs.inputs import READERS
from tallyward.jobs.ledger_batches import LedgerTarget
from tallyward.operators.summary import get_top_accounts
from tallyward.operators.validation import with_messages
from tallyward.plans.catalog import QUERIES
from tallyward.session import build_session
from tallyward.settings import SETTINGS_CONF_KEY, Settings
from tallyward.sources import exports
from tallyward.sources.csv_files import write_csv
from tallyward.sources.database import Database
from tallyward.sources.store import TableStore
from tallyward.sources.tables import read_table, read_table_stream, read_tables
from tallyward.sources.warehouse import SUMMARY, Warehouse
from tallyward.streaming.ledger import start_ledger_stream

EXIT_HALTED = 3

# What a load or the stream can keep current besides the fact table and the quarantine.
FEEDS = {
    "summary": ledger_batches.feed_account_summary,
    "alerts": ledger_batches.feed_structuring_alerts,
    "exposure": ledger_batches.feed_daily_exposure,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Carry out one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        print("\n\n".join(_describe_query(name) for name in QUERIES))
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    try:
        arguments.command(_create_session(arguments), arguments)
    except RunHalted as halt:
        _show_checks(halt.report)
        print(f"Halted, nothing was published: {halt}", file=sys.stderr)
        return EXIT_HALTED
    return 0


def run(spark: SparkSession, arguments: Namespace) -> None:
    """Validate, quarantine, compile, publish and export."""
    settings = Settings.from_session(spark)
    inputs = READERS[arguments.format](spark, arguments.input)
    done = ComplianceRun(
        inputs, arguments.output, settings, arguments.exports
    ).execute()
    if arguments.database:
        Database(spark, arguments.database).replace_star_schema(done.published)
    _show_checks(done.final_report())
    done.totals().show(vertical=True)
    print(f"unreadable records set aside: {done.unreadable_records()}")
    exports.format_usd_columns(get_top_accounts(done.published.table(SUMMARY))).show(
        truncate=40
    )
    for name in (*exports.CSV_EXPORTS, exports.KPI_EXPORT):
        print(name, done.exports.path(name), sep=": ")


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Query what a run has published."""
    answer = Warehouse(spark, arguments.output).sql(
        arguments.text, **dict(arguments.param)
    )
    _write_or_show(answer, arguments.csv)


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a ready-made query."""
    _write_or_show(QUERIES[arguments.name](spark, arguments.input), arguments.csv)


def load(spark: SparkSession, arguments: Namespace) -> None:
    """Add the input's ledger to the stored tables as one batch."""
    target = _build_target(spark, arguments)
    feeds = [ledger_batches.feed_gate, *_get_selected_feeds(arguments)]
    ledger = read_table(spark, arguments.input, "ledger")
    incremental.load_ledger_batch(ledger, arguments.batch, target, feeds)
    target.store.read(incremental.LOAD_AUDIT).orderBy(
        "batch_start", ascending=False
    ).show()


def refresh(spark: SparkSession, arguments: Namespace) -> None:
    """Add the input's ledger as one delivery, and update all tables and exports."""
    target = _build_target(spark, arguments)
    ledger = read_table(spark, arguments.input, "ledger")
    figures = incremental.refresh_warehouse(
        ledger, arguments.batch, target, arguments.exports
    )
    exports.format_usd_columns(figures).show(vertical=True)


def stream(spark: SparkSession, arguments: Namespace) -> None:
    """Add the files that arrive in the input's ledger folder to the stored tables."""
    start_ledger_stream(
        read_table_stream(spark, arguments.input, "ledger"),
        _build_target(spark, arguments),
        [ledger_batches.feed_fact, *_get_selected_feeds(arguments)],
        profile=read_table(spark, arguments.input, "ledger"),
        interval=arguments.interval,
    ).awaitTermination()


def release(spark: SparkSession, arguments: Namespace) -> None:
    """Retry what earlier loads quarantined against the input's register and rates."""
    outcomes = incremental.release_quarantine(
        _build_target(spark, arguments), _get_selected_feeds(arguments)
    )
    outcomes.groupBy("outcome").count().show(truncate=False)


def backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Rewrite one stored month at the input's rates."""
    warehouse = Warehouse(spark, arguments.output)
    settings = Settings.from_session(spark)
    fx_rates = read_table(spark, arguments.input, "fx_rates")
    warehouse.revalue_month(arguments.month, fx_rates, settings)


def merge(spark: SparkSession, arguments: Namespace) -> None:
    """Apply the input's account updates to the stored account dimension."""
    updates = read_table(spark, arguments.input, "account_updates")
    store = TableStore(spark, arguments.output)
    dimensions.merge_register_updates(updates, store, Settings.from_session(spark))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyward", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[[SparkSession, Namespace], None], *names: str
    ) -> ArgumentParser:
        added = commands.add_parser(command.__name__, help=command.__doc__)
        added.set_defaults(command=command)
        for name in names:
            added.add_argument(
                name, choices=QUERIES if name == "name" else None, metavar=name
            )
        added.add_argument(
            "--settings", metavar="FILE", help="JSON or YAML thresholds to override"
        )
        _add_key_value_option(added, "--conf", "a Spark setting")
        return added

    runs = add(run, "input", "output")
    runs.add_argument(
        "--format", choices=READERS, default="parquet", help="of the input"
    )
    runs.add_argument(
        "--database", metavar="JDBC_URL", help="also copy the star schema there"
    )

    questions = add(sql, "output", "text")
    queries = add(query, "name", "input")
    _add_key_value_option(
        questions, "--param", "the text that stands for the marker :KEY"
    )
    for reports in (questions, queries):
        reports.add_argument(
            "--csv", metavar="FOLDER", help="write all rows instead of a preview"
        )
    commands.add_parser("list", help="Describe the ready-made queries.").set_defaults(
        command=None
    )

    loads = add(load, "input", "output")
    streams = add(stream, "input", "output")
    refreshes = add(refresh, "input", "output")
    for dated in (loads, refreshes):
        dated.add_argument(
            "batch", type=date.fromisoformat, help="the first day of its period"
        )
    for exporting in (runs, refreshes):
        exporting.add_argument(
            "--exports", metavar="FOLDER", help="instead of output/exports"
        )
    streams.add_argument(
        "--interval", help='keep running, with batches such as "15 minutes" apart'
    )
    for batches in (loads, streams, add(release, "input", "output")):
        batches.add_argument("--feed", choices=FEEDS, action="append", default=[])

    add(merge, "input", "output")
    backfills = add(backfill, "input", "output")
    backfills.add_argument("month", type=date.fromisoformat, help="any day in it")
    return parser


def _add_key_value_option(parser: ArgumentParser, option: str, meaning: str) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        option,
        type=pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=meaning,
    )


def _create_session(arguments: Namespace) -> SparkSession:
    """The session for a command. A settings file takes the place of the session's own overrides."""
    spark = build_session(conf=dict(arguments.conf))
    if arguments.settings:
        spark = spark.newSession()
        spark.conf.set(
            SETTINGS_CONF_KEY, Settings.from_file(arguments.settings).to_json()
        )
    return spark


def _build_target(spark: SparkSession, arguments: Namespace) -> LedgerTarget:
    accounts, fx_rates = read_tables(spark, arguments.input, "accounts", "fx_rates")
    store = TableStore(spark, arguments.output)
    return LedgerTarget(
        store, accounts, fx_rates, Settings.from_session(spark)
    ).checked()


def _get_selected_feeds(arguments: Namespace) -> list[ledger_batches.Feed]:
    return [feed for name, feed in FEEDS.items() if name in arguments.feed]


def _describe_query(name: str) -> str:
    return f"{name}\n" + textwrap.indent(inspect.getdoc(QUERIES[name]), "    ")


def _show_checks(report: DataFrame) -> None:
    checks = with_messages(report).orderBy("check_no")
    checks.select("severity", "check_name", "status", "detail").show(truncate=False)


def _write_or_show(rows: DataFrame, csv_folder: str | None) -> None:
    if csv_folder:
        write_csv(rows, csv_folder)
    else:
        rows.show(truncate=40)
