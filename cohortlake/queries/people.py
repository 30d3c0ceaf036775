"""Queries over students and their enrollments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs import collect, promote
from cohortlake.operators.frames import checkpoint
from cohortlake.plans import accounts, enrollments, roster, silver
from cohortlake.queries.scratch import (
    SNAPSHOT_SETTINGS,
    InMemoryTables,
    create_context,
    run_job_and_read_table,
)
from cohortlake.session import meanwhile
from cohortlake.sources.landing import Landing
from cohortlake.sources.resources import ENROLLMENT_REPORTS, STUDENTS
from cohortlake.warehouse import catalog


def collect_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the student roster into Bronze, mapping positional custom fields to columns."""
    return run_job_and_read_table(
        spark, data_dir, collect.collect_students, catalog.BRONZE_STUDENTS
    )


def collect_course_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per-class attendance totals for each roster student into Bronze."""
    job = collect.collect_course_enrollments
    return run_job_and_read_table(
        spark, data_dir, job, catalog.BRONZE_COURSE_ENROLLMENTS
    )


def collect_enrollment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enrollment log into Bronze, using only complete date chunks."""
    job = collect.collect_enrollment_reports
    return run_job_and_read_table(
        spark, data_dir, job, catalog.BRONZE_ENROLLMENT_REPORTS
    )


def silver_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver roster with normalized emails, phone numbers and dates."""
    return run_job_and_read_table(
        spark, data_dir, promote.silver_students, catalog.SILVER_STUDENTS
    )


def silver_course_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed and cleaned Silver attendance totals per student and class."""
    job = promote.silver_course_enrollments
    return run_job_and_read_table(
        spark, data_dir, job, catalog.SILVER_COURSE_ENROLLMENTS
    )


def silver_enrollment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed and cleaned Silver enrollment log."""
    job = promote.silver_enrollment_reports
    return run_job_and_read_table(
        spark, data_dir, job, catalog.SILVER_ENROLLMENT_REPORTS
    )


def silver_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile historical reports and live purchases into one row per enrollment."""
    return run_job_and_read_table(
        spark, data_dir, promote.silver_enrollments, catalog.SILVER_ENROLLMENTS
    )


def silver_enrollments_incremental(
    spark: SparkSession,
    data_dir: str,
    initial_load_at: datetime = datetime(2026, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Build enrollments from data landed by ``initial_load_at``, then refresh incrementally.

    Unlike a full rebuild, an incremental refresh lets a corrected report update status but not
    identity fields.
    """
    context = create_context(spark, data_dir)

    def load_bronze_reports(landing: Landing) -> DataFrame:
        return checkpoint(
            InMemoryTables(landing, ENROLLMENT_REPORTS).bronze_enrollment_reports
        )

    def run_merge(landing: Landing, reports_df: DataFrame) -> None:
        with context.warehouse.ledger.run(
            promote.silver_enrollments.name, "manual"
        ) as run:
            promote.merge_enrollments(
                context, run, reports_df, landing.read("webhook_events")
            )

    with meanwhile(spark, load_bronze_reports, context.landing) as all_reports_future:
        initial_landing = context.landing.before(initial_load_at)
        run_merge(initial_landing, load_bronze_reports(initial_landing))
    run_merge(context.landing, all_reports_future.result())
    return context.warehouse.table(catalog.SILVER_ENROLLMENTS).data()


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract completed purchases from the event log as typed rows."""
    purchases_df = enrollments.purchase_events(
        Landing(spark, data_dir).read("webhook_events")
    )
    return purchases_df.drop(*enrollments.LEGACY_SOURCE_COLUMNS)


def installment_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the installments paid and outstanding balance for each enrollment."""
    purchases_df = enrollments.purchase_events(
        Landing(spark, data_dir).read("webhook_events")
    )
    return accounts.installment_balances(purchases_df)


def daily_course_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students with an active enrollment per course and day, year to date."""
    enrollments_df = InMemoryTables(
        Landing(spark, data_dir), ENROLLMENT_REPORTS
    ).silver_enrollments
    return accounts.daily_access(
        enrollments_df, (SNAPSHOT_SETTINGS.window_start, SNAPSHOT_SETTINGS.today)
    )


def monthly_enrollment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchased enrollments and revenue by month, course and currency."""
    return enrollments.monthly_revenue(
        InMemoryTables(Landing(spark, data_dir)).latest_purchases
    )


def enrollment_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report identity fields that a purchase overwrites with a different value."""
    tables = InMemoryTables(Landing(spark, data_dir), ENROLLMENT_REPORTS)
    reports_df = silver.enrollment_reports(tables.bronze_enrollment_reports)
    return enrollments.source_conflicts(reports_df, tables.latest_purchases)


def duplicate_student_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email or phone number as likely duplicates or households."""
    students_df = silver.students(
        InMemoryTables(Landing(spark, data_dir), STUDENTS).bronze_students
    )
    return roster.duplicate_student_groups(students_df)
