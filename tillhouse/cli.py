"""Command-line interface with one subcommand for each scheduled or ad hoc job."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.date_ranges import DateWindow
from tillhouse.ingest.branches import ALL_BRANCHES, BranchSelection
from tillhouse.ingest.landing import RETENTION_DAYS, RETENTION_DECISIONS, prune
from tillhouse.ingest.report_marts import REPORTED_DAILY_SALES
from tillhouse.marts.today import LIVE_BOARD
from tillhouse.plans import order_backfill, publish, refresh, report_backfill, sync
from tillhouse.quality.checksums import record_checksums
from tillhouse.quality.completeness import compute_freshness, missing_days
from tillhouse.quality.duplicates import check_key_uniqueness
from tillhouse.quality.load_monitor import JOB_STATUS, LOAD_STATUS, monitor_loads
from tillhouse.quality.reconciliation import SOURCE_RECONCILIATION
from tillhouse.quality.run_log import get_latest_runs
from tillhouse.reporting.builder import MAX_ROWS, export_report, run_report
from tillhouse.reporting.dashboard import dashboard
from tillhouse.reporting.filters import COMPARISONS
from tillhouse.reporting.saved import SAVED_REPORTS
from tillhouse.reporting.segments import SEARCH_COLUMNS, Segment, find_segment_customers
from tillhouse.session import build_session
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.partitions import PERIODS
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import DEFAULT_PERIOD, DEFAULT_SHARDS, Warehouse
from tillhouse.streaming.delivery_alerts import DELIVERY_ALERTS
from tillhouse.streaming.live_orders import LIVE_ORDERS
from tillhouse.streaming.raw_landing import RAW_LANDING
from tillhouse.streaming.stop_intervals import STOP_INTERVALS

STREAMS = {
    job.name: job for job in (RAW_LANDING, LIVE_ORDERS, STOP_INTERVALS, DELIVERY_ALERTS)
}

Command = Callable[[Warehouse, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        spark = build_session(options.master)
        options.run(
            Warehouse(
                spark, options.warehouse, options.source, options.period, options.shards
            ),
            options,
        )
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.error(f"{type(error).__name__}: {error}")


def _sync(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the polls and refresh all marts."""
    stage_flags = {
        stage: stage == options.only if options.only else stage not in options.skip
        for stage in ("catalog", "operations", "reports")
    }
    branches = BranchSelection(*options.branches) if options.branches else ALL_BRANCHES
    sync_kwargs = {
        "fetched_since": options.fetched_since,
        "replace_children": options.replace_children,
        **stage_flags,
    }
    sync_options = sync.SyncOptions(_window(options), branches, **sync_kwargs)
    print(json.dumps(sync.sync(warehouse, sync_options), indent=2))


def _sync_live(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge the polled orders and stop lists, and rebuild the live board."""
    today_window = sync.sync_live(warehouse, options.fetched_since)
    _write_and_show_results(
        warehouse, live_board=warehouse.read(LIVE_BOARD.table, today_window)
    )


def _monitor(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the sources that are failing, and when each job last succeeded."""
    monitor_loads(warehouse)
    _write_and_show_results(
        warehouse,
        failing=warehouse.read(LOAD_STATUS).filter("is_failing"),
        jobs=warehouse.read(JOB_STATUS),
    )


def _reload_recent(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge the polled orders and rebuild the recent days of the marts."""
    window = sync.reload_recent_days(
        warehouse, options.days, fetched_since=options.fetched_since
    )
    print(f"rebuilt from {window.start}")


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the history marts from the facts."""
    refresh.refresh_history(warehouse, _window(options))
    _write_and_show_results(
        warehouse, control_totals=refresh.compute_control_totals(warehouse)
    )


def _refresh_today(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the marts of the current day."""
    print(f"rebuilt {refresh.refresh_today(warehouse).start}")


def _backfill_reports(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Backfill the report history in chunks, resuming where the last run stopped."""
    report_backfill.backfill_reports(
        warehouse, _window(options), options.chunk_days, resume=not options.again
    )
    _write_and_show_results(
        warehouse,
        report_backfill=report_backfill.read_backfill_summary(warehouse).orderBy(
            "date_from"
        ),
    )


def _backfill_orders(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the next chunk of order history."""
    chunk = order_backfill.backfill_next_chunk(warehouse, options.chunk_days)
    print(f"loaded {chunk.start} to {chunk.end}" if chunk else "nothing left to load")


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the analysis datasets."""
    publish.publish(warehouse, _window(options))
    _write_and_show_results(
        warehouse,
        published=publish.compute_published_totals(warehouse).orderBy(
            "dataset_name", "month_start"
        ),
    )


def _prune(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the polls that the retention policy keeps."""
    prune(warehouse, options.days)
    totals = warehouse.read(RETENTION_DECISIONS).groupBy("verdict").sum("payload_bytes")
    _write_and_show_results(
        warehouse, retention=totals.toDF("verdict", "payload_bytes")
    )


def _list_unused_versions(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the folders of superseded table versions, for removal while nothing is running."""
    for folder in warehouse.unused_folders():
        print(folder)


def _check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Record checksums, and show the latest runs, duplicate keys, missing days, stale data and source mismatches."""
    window = _window(options)
    record_checksums(warehouse, window)
    SOURCE_RECONCILIATION.refresh(warehouse, window)
    _write_and_show_results(
        warehouse,
        runs=get_latest_runs(warehouse),
        repeated_keys=check_key_uniqueness(warehouse),
        missing_days=missing_days(REPORTED_DAILY_SALES.rows(warehouse, window)).filter(
            "missing_days > 0"
        ),
        stale_data=compute_freshness(warehouse).filter("is_stale"),
        disagreements=SOURCE_RECONCILIATION.rows(warehouse, window).filter("is_alert"),
    )


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show or export a report."""
    request = SAVED_REPORTS.get(options.request) or json.loads(options.request)
    if options.csv:
        export_report(warehouse, request, options.csv)
    else:
        _write_and_show_results(warehouse, report=run_report(warehouse, request))


def _segment(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show or export a customer segment."""
    purchase_criteria = (options.term, options.mode, options.comparison, options.count)
    customers = find_segment_customers(
        warehouse,
        Segment(
            *purchase_criteria, _window(options), options.min_orders, options.limit
        ),
    )
    if options.csv:
        write_csv(customers, options.csv)
    else:
        _write_and_show_results(warehouse, segment=customers)


def _dashboard(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the dashboard of a period."""
    _write_and_show_results(
        warehouse,
        **dashboard(
            warehouse, options.date_from, options.date_to, options.report_first
        ),
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Keep live tables current from a folder of arriving Parquet files."""
    job = STREAMS[options.name]
    job.start(
        warehouse, options.folder, every=options.every, files_per_batch=options.files
    ).awaitTermination()


def _window(options: argparse.Namespace) -> DateWindow:
    return DateWindow(options.date_from, options.date_to)


def _write_and_show_results(warehouse: Warehouse, **results: DataFrame) -> None:
    """Write each full result to a table, then print its row count, path and up to ``MAX_ROWS`` rows."""
    for name, df in results.items():
        table = Table(f"result_{name}", ())
        warehouse.replace(table, df)
        saved_df = warehouse.read(table)
        print(f"{name}: {saved_df.count()} rows in {warehouse.folders(table)[0]}")
        saved_df.show(MAX_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        description="Order analytics for multi-branch food businesses.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that tables are written to"
    )
    parser.add_argument(
        "--source",
        help="the folder with the polls and any initial tables, as NAME.parquet",
    )
    parser.add_argument(
        "--period",
        choices=PERIODS,
        default=DEFAULT_PERIOD,
        help="the span of a new partition",
    )
    parser.add_argument(
        "--shards",
        type=int,
        default=DEFAULT_SHARDS,
        help="the partitions of a new customer table",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Command, with_date_range: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in ("--date-from", "--date-to") if with_date_range else ():
            subparser.add_argument(flag, type=date.fromisoformat, metavar="YYYY-MM-DD")
        return subparser

    sync_parser = add_command("sync", _sync, with_date_range=True)
    sync_parser.add_argument(
        "--branches",
        nargs=2,
        type=int,
        metavar=("FROM", "TO"),
        help="load these branch numbers only",
    )
    sync_parser.add_argument(
        "--replace-children",
        action="store_true",
        help="remove what vanished from reloaded orders",
    )
    stage_group = sync_parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--skip", nargs="+", choices=("catalog", "reports"), default=()
    )
    stage_group.add_argument("--only", choices=("catalog", "reports"))
    reload_parser = add_command("reload-recent", _reload_recent)
    reload_parser.add_argument("--days", type=int, default=sync.RECENT_DAYS)
    for ingest_parser in (
        sync_parser,
        reload_parser,
        add_command("sync-live", _sync_live),
    ):
        ingest_parser.add_argument(
            "--fetched-since",
            type=date.fromisoformat,
            help="leave earlier polls unread",
        )

    add_command("refresh", _refresh, with_date_range=True)
    add_command("refresh-today", _refresh_today)
    backfill_reports_parser = add_command(
        "backfill-reports", _backfill_reports, with_date_range=True
    )
    backfill_reports_parser.add_argument(
        "--chunk-days", type=int, default=report_backfill.CHUNK_DAYS
    )
    backfill_reports_parser.add_argument(
        "--again",
        action="store_true",
        help="also load the chunks that are already done",
    )
    backfill_orders_parser = add_command("backfill-orders", _backfill_orders)
    backfill_orders_parser.add_argument(
        "--chunk-days", type=int, default=order_backfill.CHUNK_DAYS
    )
    add_command("publish", _publish, with_date_range=True)
    add_command("prune", _prune).add_argument(
        "--days", type=int, default=RETENTION_DAYS
    )
    add_command("unused", _list_unused_versions)
    add_command("check", _check, with_date_range=True)
    add_command("monitor", _monitor)
    dashboard_parser = add_command("dashboard", _dashboard, with_date_range=True)
    dashboard_parser.add_argument(
        "--report-first",
        action="store_true",
        help="prefer the back office's figures, with the halls",
    )

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "request", help=f"a request as JSON, or one of: {', '.join(SAVED_REPORTS)}"
    )
    report_parser.add_argument("--csv", help="a new file to export to")

    segment_parser = add_command("segment", _segment, with_date_range=True)
    segment_parser.add_argument(
        "term", help="text to look for in product or category names"
    )
    segment_parser.add_argument("--mode", choices=SEARCH_COLUMNS, default=Segment.mode)
    segment_parser.add_argument(
        "--comparison", choices=COMPARISONS, default=Segment.comparison
    )
    segment_parser.add_argument(
        "--count",
        type=int,
        default=Segment.count,
        help="lifetime orders of the product",
    )
    segment_parser.add_argument(
        "--min-orders",
        type=int,
        default=Segment.min_orders,
        help="orders in the period",
    )
    segment_parser.add_argument("--limit", type=int, default=Segment.limit)
    segment_parser.add_argument("--csv", help="a new file to export to")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop when caught up",
    )
    stream_parser.add_argument("--files", type=int, help="the most files in one batch")
    return parser
