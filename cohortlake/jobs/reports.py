"""Registry of reports over the warehouse tables, run ledger and landing zone."""

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from cohortlake.jobs.attendance import landed_marks, window_marks, window_sessions
from cohortlake.jobs.base import Context
from cohortlake.jobs.events import retry_queue
from cohortlake.jobs.registry import REFRESHED_TABLES
from cohortlake.operators.frames import checkpoint, union_all
from cohortlake.plans import (
    accounts,
    api_health,
    attendance,
    audit,
    backfill,
    catalogue,
    classes,
    engagement,
    enrollments,
    marks,
    overviews,
    quality,
    raw,
    requests,
    retries,
    revisions,
    roster,
    traffic,
)
from cohortlake.settings import WebhookSettings
from cohortlake.sources.listings import Listings, scan_listings
from cohortlake.sources.resources import (
    CLASSES,
    COURSE_ENROLLMENTS,
    ENROLLMENT_REPORTS,
    RESOURCES,
    SESSIONS,
    Resource,
    without_fields,
)
from cohortlake.warehouse import catalog
from cohortlake.warehouse.table import TableSpec

Input = Callable[[Context], Any]
Report = Callable[[Context], DataFrame]


def _make_report(
    transform: Callable[..., DataFrame], *sources: TableSpec | str | Input
) -> Report:
    """Build a report from a transform and its sources: table specs, landing input names or callables."""

    def read_source(context: Context, source: TableSpec | str | Input) -> Any:
        if isinstance(source, TableSpec):
            return context.warehouse.read(source)
        return (
            context.landing.read(source) if isinstance(source, str) else source(context)
        )

    return lambda context: transform(
        *(read_source(context, source) for source in sources)
    )


def _read_runs(context: Context) -> DataFrame:
    return context.warehouse.ledger.runs(context.settings.runs_since)


def _read_audit_trail(context: Context) -> DataFrame:
    return context.warehouse.ledger.events(context.settings.runs_since)


def _read_event_log(context: Context) -> DataFrame:
    return context.event_log.read()


def _get_attendance_rules(context: Context) -> marks.AttendanceRules:
    return context.settings.attendance


def _get_webhook_settings(context: Context) -> WebhookSettings:
    return context.settings.webhook


def _make_listings_input(*resources: Resource) -> Input:
    return lambda context: scan_listings(context.landing.read("api_pages"), *resources)


def _make_listing_status_input(*resources: Resource) -> Input:
    return _make_listings_input(*without_fields(*resources))


def _get_today(context: Context) -> date:
    return context.settings.today


def _get_explicit_window(context: Context) -> tuple[date, date]:
    return context.settings.stated_window


def _check_table_integrity(context: Context) -> DataFrame:
    runs_df = checkpoint(context.warehouse.ledger.runs())
    return union_all(
        quality.check_table_integrity(context.warehouse.read(spec), spec, runs_df)
        for spec in REFRESHED_TABLES.values()
    )


_usable_marks = _make_report(marks.usable_marks, landed_marks, _get_attendance_rules)
_planned_chunks = _make_report(
    requests.report_chunks, _make_report(requests.report_windows, "collection_windows")
)
_purchases = _make_report(enrollments.purchase_events, _read_event_log)
_latest_purchases = _make_report(enrollments.latest_purchases, _purchases)

REPORTS: dict[str, Report] = {
    # Runs and tables
    "run_status_counts": _make_report(audit.status_counts, _read_runs),
    "latest_run_per_job": _make_report(audit.latest_runs, _read_runs),
    "recent_runs": _make_report(audit.recent_runs, _read_runs),
    "abandoned_runs": _make_report(audit.abandoned_runs, _read_runs),
    "job_failure_streaks": _make_report(audit.failure_streaks, _read_runs),
    "rejected_record_growth": _make_report(audit.rejected_growth, _read_runs),
    "stale_checkpoints": _make_report(audit.current_checkpoints, _read_audit_trail),
    "check_ledger_constraints": _make_report(
        audit.ledger_violations, _read_runs, _read_audit_trail
    ),
    "reconcile_run_counts": _make_report(
        audit.reconcile_counts, _read_runs, _read_audit_trail
    ),
    "table_integrity": _check_table_integrity,
    # API
    "check_listing_completeness": _make_report(
        Listings.completeness, _make_listing_status_input(*RESOURCES)
    ),
    "api_request_reliability": _make_report(
        api_health.request_reliability, "api_pages"
    ),
    "api_field_inventory": _make_report(api_health.field_inventory, "api_pages"),
    "raw_version_growth": _make_report(raw.version_growth, catalog.RAW_RECORDS),
    "record_field_changes": _make_report(revisions.field_changes, catalog.RAW_RECORDS),
    "vanished_records": _make_report(raw.vanished_records, "api_pages"),
    "pending_requests": _make_report(
        requests.pending_requests,
        catalog.BRONZE_COURSE_CATALOGUE,
        catalog.BRONZE_CLASS_LOOKUP,
        catalog.BRONZE_CLASS_SESSIONS,
        catalog.BRONZE_STUDENTS,
        _make_listing_status_input(CLASSES, SESSIONS, COURSE_ENROLLMENTS),
    ),
    "missing_report_chunks": _make_report(
        requests.missing_report_chunks,
        _planned_chunks,
        _make_listing_status_input(ENROLLMENT_REPORTS),
    ),
    "missing_class_sessions": _make_report(
        requests.missing_class_sessions,
        catalog.BRONZE_CLASS_LOOKUP,
        catalog.BRONZE_CLASS_SESSIONS,
        _get_explicit_window,
    ),
    # Webhooks
    "webhook_ingest_metrics": _make_report(
        traffic.ingest_metrics, catalog.DELIVERY_OUTCOMES
    ),
    "approx_top_clients": _make_report(traffic.top_clients, "webhook_deliveries"),
    "approx_event_lag": _make_report(traffic.arrival_lag, _read_event_log),
    "dedup_key_conflicts": _make_report(
        revisions.key_conflicts, "webhook_deliveries", _get_webhook_settings
    ),
    "legacy_payload_changes": _make_report(
        backfill.changed_since_copy, "legacy_events", _read_event_log
    ),
    "retry_backlog_stats": _make_report(retries.backlog, retry_queue),
    "retry_oldest_pending": _make_report(retries.oldest_pending, retry_queue),
    # Attendance marks
    "attendance_code_guard": _make_report(
        marks.code_guard, landed_marks, _get_attendance_rules
    ),
    "attendance_mark_conflicts": _make_report(
        marks.mark_conflicts, landed_marks, _get_attendance_rules
    ),
    "batch_progress": _make_report(
        attendance.batch_progress, _usable_marks, _get_today
    ),
    "approx_active_students": _make_report(
        engagement.active_students, _usable_marks, _get_attendance_rules
    ),
    "student_attendance_profile": _make_report(
        engagement.student_profiles, window_marks, _get_today, _get_attendance_rules
    ),
    "teacher_monthly_load": _make_report(
        engagement.teacher_load, window_marks, _get_today, _get_attendance_rules
    ),
    "batch_retention_curve": _make_report(
        engagement.retention_curve, window_marks, window_sessions, _get_attendance_rules
    ),
    # Courses, students and enrollments
    "catalogue_change_history": _make_report(catalogue.change_history, "api_pages"),
    "linked_batch_groups": _make_report(
        classes.linked_batch_groups, _make_listings_input(CLASSES)
    ),
    "duplicate_student_groups": _make_report(
        roster.duplicate_student_groups, catalog.SILVER_STUDENTS
    ),
    "purchase_events": lambda context: _purchases(context).drop(
        *enrollments.LEGACY_SOURCE_COLUMNS
    ),
    "installment_balances": _make_report(accounts.installment_balances, _purchases),
    "daily_course_access": _make_report(
        accounts.daily_access, catalog.SILVER_ENROLLMENTS, _get_explicit_window
    ),
    "monthly_enrollment_revenue": _make_report(
        enrollments.monthly_revenue, _latest_purchases
    ),
    "enrollment_source_conflicts": _make_report(
        enrollments.source_conflicts,
        catalog.SILVER_ENROLLMENT_REPORTS,
        _latest_purchases,
    ),
    "catalogue_build_differences": _make_report(
        catalogue.build_differences,
        catalog.BRONZE_COURSE_CATALOGUE,
        catalog.BRONZE_COURSE_BATCH_MERGE,
    ),
    "attendance_source_crosscheck": _make_report(
        quality.attendance_crosscheck,
        catalog.SILVER_SESSION_ATTENDANCE,
        catalog.SILVER_CLASS_SESSIONS,
    ),
    "attendance_without_enrollment": _make_report(
        accounts.uncovered_attendance,
        window_marks,
        catalog.SILVER_ENROLLMENTS,
        _get_today,
        _get_attendance_rules,
    ),
    "check_silver_references": _make_report(
        quality.dangling_references,
        catalog.SILVER_ENROLLMENTS,
        catalog.SILVER_STUDENTS,
        catalog.SILVER_COURSES,
        catalog.SILVER_COURSE_ENROLLMENTS,
        catalog.SILVER_CLASS_LOOKUP,
        catalog.SILVER_SESSION_ATTENDANCE,
    ),
    "bundle_scorecard": _make_report(
        overviews.bundle_scorecard,
        catalog.SILVER_COURSES,
        catalog.SILVER_ENROLLMENTS,
        catalog.SILVER_BATCH_ATTENDANCE,
    ),
    "student_overview": _make_report(
        overviews.student_overview,
        catalog.SILVER_STUDENTS,
        catalog.SILVER_ENROLLMENTS,
        catalog.SILVER_COURSE_ENROLLMENTS,
    ),
}
