"""Scratch context and in-memory tables for running standalone queries."""

from dataclasses import replace
from datetime import UTC, date, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlake.functions.sql import translate
from cohortlake.jobs.base import Context, Job, run_jobs
from cohortlake.operators.frames import checkpoint, project
from cohortlake.plans import (
    attendance,
    catalogue,
    classes,
    enrollments,
    marks,
    roster,
    silver,
)
from cohortlake.settings import Settings, WebhookSettings
from cohortlake.sources.landing import Landing
from cohortlake.sources.listings import Listings, scan_listings
from cohortlake.sources.resources import Resource
from cohortlake.warehouse.ledger import Run
from cohortlake.warehouse.store import Warehouse
from cohortlake.warehouse.table import TableSpec

# Fix the clock for reproducible results: a 2026 window, as of the end of 30 September.
SNAPSHOT_SETTINGS = Settings(
    now=datetime(2026, 10, 1, tzinfo=UTC),
    as_of=date(2026, 9, 30),
    window_start=date(2026, 1, 1),
    window_end=date(2026, 12, 31),
)


def create_context(spark: SparkSession, data_dir: str, **webhook: Any) -> Context:
    """Create a context for a landing directory, with an empty warehouse and any webhook overrides."""
    settings = replace(SNAPSHOT_SETTINGS, webhook=WebhookSettings(**webhook))
    return Context(Landing(spark, data_dir), Warehouse.scratch(spark), settings)


def run_job_and_read_table(
    spark: SparkSession, data_dir: str, job: Job, spec: TableSpec
) -> DataFrame:
    """Run a job and its upstream jobs against an empty warehouse and return the given table."""
    context = create_context(spark, data_dir)
    run_jobs(context, [job])
    return context.warehouse.read(spec).select(*spec.columns)


def with_first_run(context: Context, spec: TableSpec, *runs: Run) -> DataFrame:
    """Read a table and add ``first_run``, the 1-based index of the run that first wrote each row."""
    run_numbers = {run.id: number for number, run in enumerate(runs, start=1)}
    df = context.warehouse.read(spec)
    return project(
        df, *spec.columns, first_run=translate("pipeline_run_id", run_numbers)
    )


class InMemoryTables:
    """Warehouse tables computed from a landing zone without being written to storage.

    This is cheaper for reports that read few columns. ``resources`` lists the API resources
    that the required tables depend on, so that they are all read in a single scan.
    """

    def __init__(self, landing: Landing, *resources: Resource) -> None:
        self._landing = landing
        self._resources = resources

    @cached_property
    def listings(self) -> Listings:
        """The paginated API listings of the configured resources."""
        return scan_listings(self._landing.read("api_pages"), *self._resources)

    @cached_property
    def usable_marks(self) -> DataFrame:
        """Usable attendance marks within the snapshot date range."""
        return marks.usable_marks(
            marks.filter_date_range(self._landing.marks(), *SNAPSHOT_SETTINGS.window)
        )

    def sessions(self, *labels: str) -> DataFrame:
        """Build numbered sessions from the usable attendance marks."""
        return attendance.build_numbered_sessions(
            self.usable_marks, SNAPSHOT_SETTINGS.today, labels=labels
        )

    @cached_property
    def listed_batches(self) -> DataFrame:
        """Batches listed by the API, checkpointed as the input to both catalogue builds."""
        return checkpoint(catalogue.listed_batches(self.listings))

    @cached_property
    def bronze_course_catalogue(self) -> DataFrame:
        """The course catalogue with batches excluded by ID."""
        courses = catalogue.get_latest_courses(self.listings)
        excluded_batches = self._landing.read("excluded_batches")
        return catalogue.build_by_id(self.listed_batches, courses, excluded_batches)

    @cached_property
    def bronze_course_batch_merge(self) -> DataFrame:
        """The course catalogue with batches excluded by name."""
        courses = catalogue.get_latest_courses(self.listings)
        return catalogue.build_by_name(self.listed_batches, courses)

    @cached_property
    def bronze_class_lookup(self) -> DataFrame:
        """The classes of every catalogue batch."""
        batch_requests = classes.build_batch_requests(self.bronze_course_catalogue)
        return checkpoint(classes.class_lookup(batch_requests, self.listings))

    @cached_property
    def bronze_class_sessions(self) -> DataFrame:
        """The sessions of every class in the class lookup."""
        class_requests = classes.build_class_requests(self.bronze_class_lookup)
        return classes.class_sessions(class_requests, self.listings)

    @cached_property
    def bronze_students(self) -> DataFrame:
        """The student roster."""
        return roster.build_roster(self.listings)

    @cached_property
    def bronze_enrollment_reports(self) -> DataFrame:
        """The latest report record for each enrollment."""
        return roster.enrollment_reports(roster.extract_report_records(self.listings))

    @cached_property
    def latest_purchases(self) -> DataFrame:
        """The latest purchase for each enrollment."""
        events = self._landing.read("webhook_events")
        return enrollments.latest_purchases(enrollments.purchase_events(events))

    @cached_property
    def silver_session_attendance(self) -> DataFrame:
        """Attendance marks aggregated per session."""
        sessions = self.sessions(*attendance.SESSION_LABELS)
        return silver.session_attendance(attendance.build_session_table(sessions))

    @cached_property
    def silver_batch_attendance(self) -> DataFrame:
        """Attendance marks aggregated per batch."""
        usable_marks = self.usable_marks
        rules = SNAPSHOT_SETTINGS.attendance
        timetable = attendance.build_timetable(
            usable_marks, SNAPSHOT_SETTINGS.today, attendance.BATCH_LABELS, rules
        )
        statuses = attendance.build_student_statuses(usable_marks, rules)
        sessions = attendance.with_session_counts(timetable, statuses)
        return silver.batch_attendance(
            attendance.build_batch_table(sessions, statuses, SNAPSHOT_SETTINGS.window)
        )

    @cached_property
    def silver_course_enrollments(self) -> DataFrame:
        """Attendance totals per student and class."""
        eligible_listings = self.listings.limited_to(
            roster.select_eligible_students(self.bronze_students)
        )
        return silver.course_enrollments(roster.course_enrollments(eligible_listings))

    @cached_property
    def silver_enrollments(self) -> DataFrame:
        """Enrollments reconciled from reports and purchases."""
        reports = silver.enrollment_reports(self.bronze_enrollment_reports)
        return enrollments.reconcile(reports, self.latest_purchases)
