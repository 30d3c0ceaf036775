"""CLI for running jobs, streams and reports against a landing zone and a warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from cohortlake.errors import WarehouseError
from cohortlake.jobs import imports
from cohortlake.jobs.base import Context
from cohortlake.jobs.registry import JOBS, refresh
from cohortlake.jobs.reports import REPORTS
from cohortlake.operators.sliding_limit import SlidingWindowRateLimiter
from cohortlake.plans.imports import EXPORT_SOURCE
from cohortlake.plans.marks import AttendanceRules
from cohortlake.session import build_session
from cohortlake.settings import (
    SECRET_ENV_VARS,
    EventFormat,
    Settings,
    WebhookSettings,
    secret_from_environment,
)
from cohortlake.sources.landing import Landing
from cohortlake.sources.uploads import read_uploads
from cohortlake.streaming import live, webhooks
from cohortlake.streaming.catch_up import consolidate_events
from cohortlake.warehouse.catalog import TABLES, WEBHOOK_EVENTS
from cohortlake.warehouse.ledger import Run
from cohortlake.warehouse.store import Warehouse

_log = logging.getLogger("cohortlake")

_RUN_LEDGER_PATH = "audit/runs"

STREAMS = {
    "ingest_webhooks": webhooks.ingest_webhooks,
    "ingest_with_replay": webhooks.ingest_with_replay,
    "throttle_clients": webhooks.throttle_clients,
    "guard_nonces": webhooks.guard_nonces,
    "live_enrollments": live.live_enrollments,
    "live_roster": live.live_roster,
    "live_session_attendance": live.live_session_attendance,
    "live_hourly_event_counts": live.live_hourly_event_counts,
}


def _refresh(context: Context, args: argparse.Namespace) -> list[Run]:
    """Run the given jobs and their upstream dependencies (default: all Bronze and Silver jobs)."""
    return refresh(context, *args.jobs)


def _run(context: Context, args: argparse.Namespace) -> list[Run]:
    """Run a single job without refreshing its upstream tables."""
    return [JOBS[args.job](context)]


def _import(context: Context, args: argparse.Namespace) -> list[Run]:
    """Load CSV, TSV and XLSX files into Bronze."""
    uploads = read_uploads(
        context.spark, args.paths, args.source, args.sheet, args.required_column
    )
    job = replace(
        imports.import_files, work=partial(imports.import_uploads, **uploads._asdict())
    )
    return [job(context)]


def _load_export(context: Context, args: argparse.Namespace) -> list[Run]:
    """Load CSV exports of the enrollment report into its Bronze table."""
    uploads = read_uploads(context.spark, args.paths, EXPORT_SOURCE, file_format="csv")
    job_fn = partial(imports.load_exports, **uploads._asdict())
    job = replace(imports.load_enrollment_export, work=job_fn)
    return [job(context)]


def _stream(context: Context, args: argparse.Namespace) -> list[Run]:
    """Run a stream from its checkpoint."""
    STREAMS[args.stream](context, args.every).awaitTermination()
    return []


def _consolidate(context: Context, args: argparse.Namespace) -> list[Run]:
    """Backfill, ingest and replay events into the log, then update the Silver enrollments."""
    return consolidate_events(context)


def _report(context: Context, args: argparse.Namespace) -> list[Run]:
    """Build a report from the warehouse tables and write it to Parquet or show its first rows."""
    report_df = REPORTS[args.report](context)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(args.rows, truncate=False)
    return []


def _compact(context: Context, args: argparse.Namespace) -> list[Run]:
    """Compact a table or the run ledger, and list the superseded directories."""
    warehouse = context.warehouse
    parts = (
        [warehouse.ledger]
        if args.table == _RUN_LEDGER_PATH
        else warehouse.parts(TABLES[args.table])
    )
    for part in parts:
        if args.table == _RUN_LEDGER_PATH:
            warehouse.ledger.roll()
        elif args.table == WEBHOOK_EVENTS.name:
            context.event_log.compact()
        else:
            part.compact()
        for directory in part.superseded():
            print(directory)
    return []


def _build_common_parser() -> argparse.ArgumentParser:
    rules = AttendanceRules()
    webhook = WebhookSettings()
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--landing", required=True, help="folder of the landed inputs")
    common.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    common.add_argument(
        "--run-type", default="manual", choices=("manual", "scheduled", "replay")
    )
    common.add_argument(
        "--runs-since", type=date.fromisoformat, help="first day of ledger reports"
    )
    common.add_argument(
        "--compact-after-writes", type=int, default=Settings.compact_after_writes
    )

    add_arg = common.add_argument_group("attendance").add_argument
    add_arg("--start", type=date.fromisoformat, help="first report day")
    add_arg(
        "--lookback-days",
        type=int,
        default=1,
        help="days in the window if it has no start",
    )
    add_arg(
        "--end",
        type=date.fromisoformat,
        help="last report day (default: yesterday in IST)",
    )
    add_arg(
        "--as-of", type=date.fromisoformat, help="last day that counts as conducted"
    )
    add_arg(
        "--marks-from-reports",
        action="store_true",
        help="count the landed daily reports",
    )
    add_arg("--present-code", default=rules.present)
    add_arg("--absent-code", default=rules.absent)
    add_arg("--late-code", default=rules.late)
    add_arg("--session-column", default=rules.session_column)
    add_arg(
        "--active-status",
        action="append",
        help="student status that counts; may be repeated",
    )
    add_arg(
        "--count-zero-ratings",
        action="store_true",
        help="take a rating of 0 at face value",
    )

    add_arg = common.add_argument_group("webhooks").add_argument
    add_arg("--auth", default=webhook.auth, choices=("disabled", *SECRET_ENV_VARS))
    add_arg(
        "--rate-limit",
        type=int,
        default=webhook.rate_limit.limit,
        help="0 turns it off",
    )
    add_arg("--rate-seconds", type=int, default=webhook.rate_limit.seconds)
    add_arg("--tolerance-seconds", type=int, default=webhook.tolerance_seconds)
    add_arg("--lateness-seconds", type=int, default=webhook.lateness_seconds)
    add_arg(
        "--name-field",
        action="append",
        help="where an event's name is; may be repeated",
    )
    add_arg(
        "--id-field", action="append", help="where an event's id is; may be repeated"
    )
    add_arg("--signature-header", default=EventFormat.signature_header)
    add_arg("--timestamp-header", default=EventFormat.timestamp_header)
    add_arg("--nonce-header", default=EventFormat.nonce_header)
    add_arg("--secret-header", default=EventFormat.secret_header)
    add_arg("--max-body-bytes", type=int, default=webhook.max_body_bytes)
    add_arg("--max-attempts", type=int, default=webhook.max_attempts)
    add_arg("--deduplicate", action="store_true", help="store each event only once")
    add_arg(
        "--log-closed", action="store_true", help="queue events instead of storing them"
    )
    add_arg(
        "--maintenance", nargs=2, type=datetime.fromisoformat, metavar=("START", "END")
    )
    return common


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="cohortlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    common = _build_common_parser()

    def add_command(
        name: str, action: Callable[[Context, argparse.Namespace], list[Run]]
    ) -> Callable:
        subparser = subparsers.add_parser(name, parents=[common], help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_command("refresh", _refresh)("jobs", nargs="*", metavar="job")
    add_command("run", _run)("job", choices=JOBS)
    add_command("consolidate", _consolidate)
    add_command("compact", _compact)("table", choices=[*TABLES, _RUN_LEDGER_PATH])
    add_command("load-export", _load_export)(
        "paths", nargs="+", help="files, folders or globs"
    )

    add_arg = add_command("import", _import)
    add_arg("paths", nargs="+", help="files, folders or globs")
    add_arg(
        "--source",
        required=True,
        help="lower-case name under which the rows are stored",
    )
    add_arg("--sheet", help="worksheet to read (default: the active one)")
    add_arg("--required-column", action="append", default=[], help="may be repeated")

    add_arg = add_command("stream", _stream)
    add_arg("stream", choices=STREAMS)
    add_arg(
        "--every",
        help="trigger interval such as '1 minute' (default: catch up and stop)",
    )

    add_arg = add_command("report", _report)
    add_arg("report", choices=REPORTS)
    add_arg("--output", help="new folder to write the whole report to, as Parquet")
    add_arg(
        "--rows",
        type=int,
        default=100,
        help="rows to show if there is no output folder",
    )
    return parser


def _build_settings(args: argparse.Namespace) -> Settings:
    rate_limiter = (
        SlidingWindowRateLimiter(args.rate_limit, args.rate_seconds)
        if args.rate_limit
        else None
    )
    return Settings(
        as_of=args.as_of,
        window_start=args.start,
        window_end=args.end,
        lookback_days=args.lookback_days,
        marks_from_reports=args.marks_from_reports,
        run_type=args.run_type,
        runs_since=args.runs_since,
        compact_after_writes=args.compact_after_writes,
        attendance=AttendanceRules(
            present=args.present_code,
            absent=args.absent_code,
            late=args.late_code,
            active_statuses=tuple(
                args.active_status or AttendanceRules.active_statuses
            ),
            zero_rating_is_missing=not args.count_zero_ratings,
            session_column=args.session_column,
        ),
        webhook=WebhookSettings(
            rate_limit=rate_limiter,
            auth=args.auth,
            secret=secret_from_environment(args.auth),
            tolerance_seconds=args.tolerance_seconds,
            lateness_seconds=args.lateness_seconds,
            event_format=EventFormat(
                name_fields=tuple(args.name_field or EventFormat.name_fields),
                id_fields=tuple(args.id_field or EventFormat.id_fields),
                signature_header=args.signature_header,
                timestamp_header=args.timestamp_header,
                nonce_header=args.nonce_header,
                secret_header=args.secret_header,
            ),
            max_body_bytes=args.max_body_bytes,
            max_attempts=args.max_attempts,
            deduplicate=args.deduplicate,
            log_is_writable=not args.log_closed,
            maintenance=tuple(args.maintenance) if args.maintenance else None,
        ),
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on a WarehouseError or a FAILED run, else 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        settings = _build_settings(args)
        spark = build_session()
        warehouse = Warehouse(spark, args.warehouse)
        context = Context(Landing(spark, args.landing), warehouse, settings)
        runs = args.action(context, args)
    except WarehouseError as error:
        _log.error("%s: %s", type(error).__name__, error)
        return 1
    return int(any(run.status == "FAILED" for run in runs))
