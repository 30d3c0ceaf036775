"""Queries over attendance marks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs import promote
from cohortlake.jobs.attendance import clean_marks, collect_attendance
from cohortlake.operators.frames import project
from cohortlake.plans import attendance, engagement, marks
from cohortlake.queries.scratch import (
    SNAPSHOT_SETTINGS,
    InMemoryTables,
    create_context,
    run_job_and_read_table,
    with_first_run,
)
from cohortlake.sources.landing import Landing
from cohortlake.warehouse import catalog


def collect_attendance_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze sessions, numbered per batch, with distinct present, absent and late counts."""
    return run_job_and_read_table(
        spark, data_dir, collect_attendance, catalog.BRONZE_SESSION_ATTENDANCE
    )


def collect_attendance_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze batch summaries for the window: enrollment, attendance, retention and rating."""
    return run_job_and_read_table(
        spark, data_dir, collect_attendance, catalog.BRONZE_BATCH_ATTENDANCE
    )


def silver_session_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, cleaned session totals aggregated from attendance marks."""
    job = promote.silver_session_attendance
    return run_job_and_read_table(
        spark, data_dir, job, catalog.SILVER_SESSION_ATTENDANCE
    )


def silver_batch_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, cleaned batch summaries aggregated from attendance marks."""
    job = promote.silver_batch_attendance
    return run_job_and_read_table(spark, data_dir, job, catalog.SILVER_BATCH_ATTENDANCE)


def attendance_window_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session table after loading January to June and reprocessing from April."""
    context = create_context(spark, data_dir)
    first_run = collect_attendance(context.with_settings(window_end=date(2026, 6, 30)))
    second_run = collect_attendance(
        context.with_settings(window_start=date(2026, 4, 1))
    )
    return with_first_run(
        context, catalog.BRONZE_SESSION_ATTENDANCE, first_run, second_run
    )


def quarantine_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marks quarantined during cleaning, with their rejection reasons."""
    rejected = run_job_and_read_table(
        spark, data_dir, clean_marks, catalog.REJECTED_RECORDS
    )
    id_schema = """mark_seq BIGINT, report_day DATE, batch_id BIGINT, student_id BIGINT,
        attendance_id BIGINT"""
    parsed = project(
        rejected, "reason_code", mark=f"from_json(string(raw_payload), '{id_schema}')"
    )
    return parsed.select("mark.*", "reason_code")


def attendance_mark_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with conflicting marks in the same session."""
    return marks.mark_conflicts(Landing(spark, data_dir).marks())


def attendance_code_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the valid marks contain the "present" status code, and list the codes found."""
    return marks.code_guard(Landing(spark, data_dir).marks())


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned, conducted and remaining sessions per batch."""
    usable_marks = marks.usable_marks(Landing(spark, data_dir).marks())
    return attendance.batch_progress(usable_marks, SNAPSHOT_SETTINGS.today)


def student_attendance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attendance and absence streaks per student and batch to identify at-risk students."""
    tables = InMemoryTables(Landing(spark, data_dir))
    return engagement.student_profiles(tables.usable_marks, SNAPSHOT_SETTINGS.today)


def batch_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention at each conducted session of a batch."""
    tables = InMemoryTables(Landing(spark, data_dir))
    return engagement.retention_curve(tables.usable_marks, tables.sessions())


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attending students by course and month, with totals for both dimensions."""
    return engagement.active_students(
        marks.usable_marks(Landing(spark, data_dir).marks())
    )


def teacher_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total and unmarked sessions, reach, attendance and rating by teacher and month."""
    return engagement.teacher_load(
        InMemoryTables(Landing(spark, data_dir)).usable_marks, SNAPSHOT_SETTINGS.today
    )
