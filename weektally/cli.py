"""Build, export and deliver reports on weekly snapshots of application connections."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from datetime import date, datetime

from weektally.archive.ingest import ExportHistory
from weektally.delivery.publish import catch_up, publish
from weektally.export.backfill import backfill
from weektally.export.changes import export_changes, report_as_of, stored_report
from weektally.export.details import export_details
from weektally.export.job import ExportJob
from weektally.master.tokens import TokenTable
from weektally.plans.report import read_report
from weektally.quality.cleaning import clean_load
from weektally.quality.profile import profile_latest
from weektally.queries import QUERIES
from weektally.session import build_session, materialize
from weektally.settings import build_export_job, load_settings, build_warehouse
from weektally.sinks.tables import write_table
from weektally.sources.output_folders import read_output_folders
from weektally.sources.tables import read_latest_partition, read_table, read_tables
from weektally.streaming.deliveries import ExportPublisher, RunMonitor
from weektally.streaming.snapshots import (
    ConnectionStates,
    StreamDeduplicator,
    LiveReport,
)
from weektally.trends.history import ReportHistory
from weektally.warehouse.copy import copy_differences, copy_tables


@contextmanager
def _exit_on_config_error() -> Iterator[None]:
    """Exit with a message instead of a stack trace on configuration errors."""
    try:
        yield
    except (OSError, ValueError) as error:
        raise SystemExit(str(error)) from error


def _export(args: Namespace) -> None:
    """Build the latest week's report, write it as a timestamped CSV export and upload it."""
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(ExportJob)
    }
    with _exit_on_config_error():
        job = build_export_job(load_settings(args.config, **overrides))
    job.run(build_session(), args.run_at)


def _export_details(args: Namespace) -> None:
    """Export the latest snapshot's detail rows as CSV."""
    connections = read_latest_partition(build_session(), args.tables)
    export_details(connections, args.out_dir, datetime.now(), args.tier)


def _export_changes(args: Namespace) -> None:
    """Export the delta between a previous (or empty) report and the latest report."""
    spark = build_session()
    report = read_report(spark, args.tables)
    if args.previous:
        baseline = stored_report(spark, args.previous)
    elif args.as_of:
        baseline = report_as_of(
            *read_tables(spark, args.tables, "connections", "apps"), args.as_of
        )
    else:
        baseline = report.limit(0)
    export_changes(baseline, report, args.out_dir, datetime.now())


def _check(args: Namespace) -> None:
    """Profile the latest snapshot and fail if it is not ready for reporting."""
    connections, apps = read_tables(build_session(), args.tables, "connections", "apps")
    profile = profile_latest(connections, apps).first()
    if profile is None:
        raise SystemExit("There is no snapshot.")
    for name, value in profile.asDict().items():
        print(f"{name:16}{value}")
    if not profile.ready:
        raise SystemExit(f"The snapshot of {profile.week_end} is not ready.")


def _backfill(args: Namespace) -> None:
    """Write one export for each stored week."""
    connections, apps = read_tables(build_session(), args.tables, "connections", "apps")
    backfill(connections, apps, args.out_dir, args.week)


def _copy_warehouse(args: Namespace) -> None:
    """Copy both warehouse tables into a folder and show the control totals."""
    with _exit_on_config_error():
        warehouse = build_warehouse(load_settings(args.config, source=args.source))
    totals = materialize(
        copy_tables(build_session(), warehouse, args.out_dir, args.since)
    )
    totals.sort("week_end").show(args.rows, truncate=False)
    if args.verify and (
        differences := copy_differences(warehouse, totals).take(args.rows)
    ):
        details = "\n".join(map(str, differences))
        raise SystemExit(f"The copy differs from the warehouse:\n{details}")


def _clean(args: Namespace) -> None:
    """Split the snapshots into a clean table and a quarantine table."""
    clean_load(read_table(build_session(), args.tables, "connections"), args.out_dir)


def _index_files(args: Namespace) -> None:
    """Load the files under a folder of past exports into the export_files table."""
    write_table(
        read_output_folders(build_session(), args.root), args.tables, "export_files"
    )


def _ingest(args: Namespace) -> None:
    """Ingest new and modified stored exports into a history table."""
    spark = build_session()
    ExportHistory(spark, args.state).ingest(
        read_table(spark, args.tables, "export_files")
    )


def _apply_load(args: Namespace) -> None:
    """Merge one numbered load of Parquet files into the report history or the token table."""
    spark = build_session()
    table = {"history": ReportHistory, "tokens": TokenTable}[args.into](
        spark, args.state
    )
    table.apply(args.number, spark.read.parquet(args.load))


def _publish(args: Namespace) -> None:
    """Upload all stored exports, or only the undelivered ones."""
    spark = build_session()
    files = read_table(spark, args.tables, "export_files")
    if args.backlog:
        attempts = read_table(spark, args.tables, "upload_attempts")
        receipts = catch_up(files, attempts, args.target, args.receipts)
    else:
        receipts = publish(files, args.target, args.receipts)
    if n_failed := receipts.filter("NOT ok").count():
        raise SystemExit(f"{n_failed} file(s) were not delivered; see {args.receipts}.")


def _follow(args: Namespace) -> None:
    """Run a streaming job over the Parquet files that land in LANDING/<table>."""
    required_option = {"report": "tables", "publisher": "target"}.get(args.job)
    if required_option and not getattr(args, required_option):
        raise SystemExit(f"The job {args.job} needs --{required_option}.")
    spark = build_session()
    job_factories = {
        "report": lambda: LiveReport(
            spark, args.state, read_table(spark, args.tables, "apps")
        ),
        "distinct-rows": lambda: StreamDeduplicator(spark, args.state),
        "states": lambda: ConnectionStates(spark, args.state),
        "publisher": lambda: ExportPublisher(spark, args.state, args.target),
        "run-watch": lambda: RunMonitor(spark, args.state),
    }
    job = job_factories[args.job]()
    if isinstance(job, ExportPublisher):
        job.retry_refused(args.landing)
    job.start(args.landing, args.every).awaitTermination()


def _query(args: Namespace) -> None:
    """Run a query and write its result or show the first rows."""
    result = QUERIES[args.name](build_session(), args.tables)
    if args.out_dir:
        write_table(result, args.out_dir, args.name)
    else:
        result.show(args.rows, truncate=40)


def _list(_: Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


_PATH_ARG_HELP = {
    "tables": "folder that holds the input tables as <table>.parquet",
    "out_dir": "folder to write to",
    "root": "folder that the output folders lie in",
    "state": "folder that the job keeps its tables in from run to run",
    "load": "Parquet files of the load",
    "target": "HTTP address or folder of the receiver",
    "receipts": "folder for the receipts",
    "landing": "folder in which new files appear",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weektally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *path_args: str
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg in path_args:
            subparser.add_argument(arg, metavar=arg.upper(), help=_PATH_ARG_HELP[arg])
        return subparser.add_argument

    option = add_command("export", _export)
    option("--config", help="TOML file of settings; the options below override it")
    option("--source", help="folder of tables, catalog:<database> or JDBC address")
    option("--out-dir", help="folder for the exports")
    option(
        "--timeout",
        dest="timeout_seconds",
        type=int,
        help="seconds for reading; 0 is no limit",
    )
    option("--target", help=_PATH_ARG_HELP["target"])
    option("--run-at", type=datetime.fromisoformat, help="time of the run to repeat")
    option("--numeric-order", action="store_const", const=True, help="put 2 before 10")
    option(
        "--single-file",
        action="store_const",
        const=True,
        help="never cut it into pieces",
    )
    option(
        "--in-warehouse",
        action="store_const",
        const=True,
        help="let it compute the report",
    )
    option(
        "--journal-dir", help="folder of tables in which to log the run and its upload"
    )

    option = add_command("export-details", _export_details, "tables", "out_dir")
    option("--tier", help="only the rows with this tier label")

    option = add_command("backfill", _backfill, "tables", "out_dir")
    option(
        "--week",
        type=date.fromisoformat,
        action="append",
        help="only this week; repeatable",
    )

    option = add_command("copy-warehouse", _copy_warehouse, "out_dir")
    option("--config", help="TOML file of settings")
    option("--source", help="JDBC address")
    option(
        "--since",
        type=date.fromisoformat,
        help="replace only the weeks from this date on",
    )
    option(
        "--verify",
        action="store_true",
        help="fail unless the warehouse counts the same rows",
    )
    option("--rows", type=int, default=1000, help="number of control totals to show")

    option = add_command("export-changes", _export_changes, "tables", "out_dir")
    option("--previous", help="the stored export that the receiver holds")
    option(
        "--as-of",
        type=datetime.fromisoformat,
        help="without that, the time of its last run",
    )

    add_command("check", _check, "tables")
    add_command("clean", _clean, "tables", "out_dir")
    add_command("index-files", _index_files, "root", "tables")
    add_command("ingest", _ingest, "tables", "state")

    option = add_command("apply-load", _apply_load, "load", "state")
    option("--into", choices=("history", "tokens"), required=True)
    option(
        "--number",
        type=int,
        required=True,
        help="a number that was applied before is skipped",
    )

    option = add_command("publish", _publish, "tables", "target", "receipts")
    option(
        "--backlog",
        action="store_true",
        help="skip files that a log or receipt shows as sent",
    )

    option = add_command("follow", _follow, "landing", "state")
    jobs = ("report", "distinct-rows", "states", "publisher", "run-watch")
    option("--job", choices=jobs, required=True)
    option("--every", help="keep running at this interval, such as '10 minutes'")
    option("--tables", help="for the report: folder that holds apps.parquet")
    option("--target", help=f"for the publisher: {_PATH_ARG_HELP['target']}")

    option = add_command("query", _query)
    option("name", metavar="NAME", choices=QUERIES, help="see the command list")
    option("tables", metavar="TABLES", help=_PATH_ARG_HELP["tables"])
    option("--out-dir", help="store the result there as <NAME>.parquet")
    option("--rows", type=int, default=20, help="number of rows to show")

    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weektally").setLevel(logging.INFO)
    args.run(args)
