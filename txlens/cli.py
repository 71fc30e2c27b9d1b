"""Command-line interface: `python -m txlens <command>` or `spark-submit txlens/__main__.py <command>`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txlens.jobs.archive import RETENTION_DAYS, Archive
from txlens.jobs.backfill import backfill, control_totals
from txlens.jobs.dashboard import load_dashboard
from txlens.jobs.export import export_tables
from txlens.jobs.publish import publish_orders
from txlens.jobs.restate import withdraw_repeats
from txlens.jobs.results import MonitorHistory, ResultTables
from txlens.jobs.upkeep import (
    MergedHistory,
    compact_history,
    consolidate_history,
    quarantine,
    repair_history,
)
from txlens.learning.fraud import train_scorer
from txlens.model import (
    ACCOUNT_SCHEMA,
    HISTORY_SCHEMA,
    ORDER_SCHEMA,
    RECORD_SCHEMA,
    STANDARD_WINDOWS,
)
from txlens.operators.ingest import REPORTING_BANK
from txlens.queries import (
    accounts,
    dashboard,
    estimates,
    feed,
    metrics,
    network,
    patterns,
    streams,
    upkeep,
)
from txlens.session import build_session
from txlens.sources.feed import StreamSource, FolderFeed, TopicFeed
from txlens.streaming import alerts, balances, consumers, windows
from txlens.streaming.job import DEFAULT_TRIGGER, StreamJob
from txlens.streaming.monitor import Monitor

_PRINTED_ROWS = 100
_WINDOWS = {spec.label: spec for spec in STANDARD_WINDOWS}


def get_query_catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    return {
        name: function
        for module in (
            metrics,
            feed,
            upkeep,
            dashboard,
            accounts,
            patterns,
            network,
            streams,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_feed(options: argparse.Namespace) -> StreamSource:
    if options.topic:
        return TopicFeed(options.servers, options.topic, options.max_records)
    return FolderFeed(options.folder, options.format)


def _read_accounts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(options.accounts)


def _read_history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(options.history)


def _read_records(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(options.records)


def _start_streams(
    spark: SparkSession, options: argparse.Namespace
) -> list[StreamingQuery]:
    trigger = None if options.once else options.trigger
    job = StreamJob(
        _build_feed(options), options.output, options.checkpoint, trigger, options.start
    )
    match options.command:
        case "monitor":
            return [
                Monitor(spark, job, inherited_history=options.inherited_history).start()
            ]
        case "stream-windows":
            return windows.start_watermarked_windows(spark, job)
        case "stream-late-windows" | "stream-stateful-windows":
            return [options.start_query(spark, job, _WINDOWS[options.window])]
        case "stream-alerts":
            return [alerts.start_screening(spark, job, _read_accounts(spark, options))]
        case "stream-balances":
            return [
                balances.start_balances(
                    spark,
                    job,
                    _read_accounts(spark, options),
                    _read_history(spark, options),
                )
            ]
        case "stream-scores":
            return [alerts.start_scoring(spark, job, options.model)]
        case _:
            return [options.start_query(spark, job)]


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    active_queries = _start_streams(spark, options)
    try:
        # Poll each query in turn so that any failure is raised and no table silently goes stale.
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = backfill(
        spark, options.history, options.output, include_recent=options.include_recent
    )
    totals = (
        control_totals(tables)
        .groupBy("table_name")
        .sum("row_count", "count_sum", "amount_sum")
    )
    totals.orderBy("table_name").show(truncate=False)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    panels = load_dashboard(
        spark, options.output, F.lit(options.clock) if options.clock else None
    )
    for panel in fields(panels):
        print(panel.name)
        getattr(panels, panel.name).show(_PRINTED_ROWS, truncate=False)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    manifest = export_tables(spark, options.output, options.target)
    manifest.groupBy("table_name").sum("row_count").orderBy("table_name").show(
        truncate=False
    )


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    changes = withdraw_repeats(
        ResultTables(spark, options.output),
        MonitorHistory(spark, options.output).read(),
    )
    changes.groupBy("table_name", "change_kind").count().orderBy(
        "table_name", "change_kind"
    ).show(truncate=False)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        "live history:",
        Archive(spark, options.archive).take_from(
            _read_history(spark, options), options.days
        ),
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    compact_history(_read_history(spark, options), options.target)


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    consolidate_history(spark, options.output, options.target)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    repair_history(_read_history(spark, options), options.target)


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    quarantine(_read_records(spark, options), options.target).groupBy(
        "reason"
    ).count().orderBy("reason").show()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    merged = MergedHistory(spark, options.target)
    merged.start_from(_read_history(spark, options))
    merged.merge(_read_records(spark, options))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    orders = spark.read.schema(ORDER_SCHEMA).parquet(options.orders)
    publish_orders(
        orders,
        _read_accounts(spark, options),
        _build_feed(options),
        options.bank,
        options.check_funds,
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    train_scorer(
        _read_history(spark, options), _read_accounts(spark, options), options.model
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = get_query_catalogue()[options.name](spark, options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(_PRINTED_ROWS, truncate=False)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def add_session_options(parser: argparse.ArgumentParser) -> None:
    """Add the options that `session_from_options` reads."""
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or spark-defaults.conf",
    )
    parser.add_argument(
        "--packages",
        help="Maven coordinates of connectors, such as Kafka's, separated by commas",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )


def session_from_options(options: argparse.Namespace, app_name: str) -> SparkSession:
    """Build a SparkSession from the parsed command-line options."""
    settings = dict(options.conf) | (
        {"spark.jars.packages": options.packages} if options.packages else {}
    )
    return build_session(app_name, options.master, settings)


def _add_feed_options(subparser: argparse.ArgumentParser) -> None:
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--topic", help="Kafka topic of the feed")
    source_group.add_argument("--folder", help="folder of the feed")
    subparser.add_argument(
        "--servers", default="localhost:9092", help="Kafka bootstrap servers"
    )
    subparser.add_argument(
        "--max-records",
        type=int,
        help="most records to take from the topic per micro-batch",
    )
    subparser.add_argument(
        "--format",
        choices=("text", "parquet"),
        default="text",
        help="of the folder's files",
    )


_PATH_HELP = {
    "accounts": "Parquet table of accounts",
    "archive": "folder of the archive and of the live history that is left",
    "checkpoint": "folder in which the job keeps its progress",
    "data": "folder of the four input tables",
    "history": "Parquet table of stored transfers",
    "model": "folder of the fraud scorer",
    "orders": "Parquet table of payment orders",
    "output": "folder of the result tables",
    "records": "Parquet table of raw records of the feed",
    "target": "folder to write to",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txlens", description="Monitor and analyse money transfers on Spark."
    )
    add_session_options(parser)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, description: str, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_HELP[option]
            )
        return subparser

    def add_stream_command(
        name: str, description: str, *path_options: str, start: Callable | None = None
    ) -> argparse.ArgumentParser:
        subparser = add_command(
            name, _stream, description, "output", "checkpoint", *path_options
        )
        subparser.set_defaults(start_query=start)
        _add_feed_options(subparser)
        subparser.add_argument(
            "--trigger", default=DEFAULT_TRIGGER, help="interval between micro-batches"
        )
        subparser.add_argument(
            "--once", action="store_true", help="process what has arrived, then stop"
        )
        subparser.add_argument(
            "--start",
            choices=("earliest", "latest"),
            default="earliest",
            help="on a first run",
        )
        return subparser

    subparser = add_stream_command(
        "monitor", "keep the history and all seven result tables up to date"
    )
    subparser.add_argument(
        "--inherited-history",
        help="Parquet table of transfers stored before the first run",
    )
    add_stream_command(
        "stream-history", "only land the valid transfers", start=consumers.start_history
    )
    add_stream_command(
        "stream-windows",
        "keep the four window tables, closing windows after their delay",
    )
    for name, description, start in (
        (
            "stream-late-windows",
            "keep one window table that never closes",
            windows.start_windows_any_lateness,
        ),
        (
            "stream-stateful-windows",
            "keep one window table in Spark's state store",
            windows.start_stateful_windows,
        ),
    ):
        add_stream_command(name, description, start=start).add_argument(
            "--window", choices=_WINDOWS, default="3h"
        )
    add_stream_command(
        "stream-recent-users",
        "keep only the list of recent users",
        start=consumers.start_recent_users,
    )
    add_stream_command(
        "stream-lifetime",
        "keep the lifetime table without a history",
        start=consumers.start_lifetime,
    )
    add_stream_command(
        "stream-dedupe", "store each transfer once", start=consumers.start_dedupe
    )
    add_stream_command(
        "stream-onward",
        "match fraud alerts with onward payments",
        start=alerts.start_onward_matching,
    )
    add_stream_command(
        "stream-alerts", "screen transfers against their senders' profiles", "accounts"
    )
    add_stream_command(
        "stream-balances", "keep every account's balance", "accounts", "history"
    )
    add_stream_command(
        "stream-scores", "score transfers with a trained fraud scorer", "model"
    )

    subparser = add_command(
        "backfill",
        _backfill,
        "recompute the metric tables from a history",
        "history",
        "output",
    )
    subparser.add_argument(
        "--include-recent",
        action="store_true",
        help="also replace the two recent lists",
    )

    add_command(
        "export",
        _export,
        "write the seven result tables as plain Parquet",
        "output",
        "target",
    )
    add_command(
        "restate",
        _restate,
        "take transfers that were stored twice out of the metric tables",
        "output",
    )
    subparser = add_command(
        "archive",
        _archive,
        "split a history into an archive and a live part",
        "history",
        "archive",
    )
    subparser.add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="how many days stay live"
    )
    add_command(
        "compact",
        _compact,
        "write a history as a few large files per event day",
        "history",
        "target",
    )
    add_command(
        "consolidate",
        _consolidate,
        "compact a monitor's history and let it go on from that",
        "output",
        "target",
    )
    add_command(
        "repair",
        _repair,
        "write a history with each transfer once",
        "history",
        "target",
    )
    add_command(
        "merge",
        _merge,
        "keep a history with the feed's transfers that it lacks",
        "history",
        "records",
        "target",
    )
    add_command(
        "quarantine",
        _quarantine,
        "write the records that ingest rejects, with the reason",
        "records",
        "target",
    )

    subparser = add_command(
        "dashboard", _dashboard, "print the dashboard's panels", "output"
    )
    subparser.add_argument(
        "--clock", type=_instant, help="ISO time of the refresh; by default now"
    )

    subparser = add_command(
        "publish",
        _publish,
        "publish payment orders as transfer messages",
        "orders",
        "accounts",
    )
    _add_feed_options(subparser)
    subparser.add_argument("--bank", default=REPORTING_BANK, help="the reporting bank")
    subparser.add_argument(
        "--check-funds",
        action="store_true",
        help="leave out orders that are not covered",
    )

    add_command(
        "train", _train, "train and save a fraud scorer", "history", "accounts", "model"
    )

    subparser = add_command("query", _query, "run a ready-made query", "data")
    subparser.add_argument(
        "name",
        choices=sorted(get_query_catalogue()),
        metavar="name",
        help="one of: %(choices)s",
    )
    subparser.add_argument(
        "--save",
        help="new Parquet folder for the whole result; else its start is printed",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(session_from_options(options, f"txlens {options.command}"), options)
