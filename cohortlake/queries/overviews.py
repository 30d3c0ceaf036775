"""Queries that combine multiple Silver tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.operators.frames import checkpoint
from cohortlake.plans import accounts, overviews, quality, silver
from cohortlake.queries.scratch import SNAPSHOT_SETTINGS, InMemoryTables
from cohortlake.session import meanwhile
from cohortlake.sources.landing import Landing
from cohortlake.sources.resources import (
    BATCHES,
    CATALOGUE,
    CLASSES,
    COURSE_ENROLLMENTS,
    ENROLLMENT_REPORTS,
    RESOURCES,
    SESSIONS,
    STUDENTS,
)


def check_silver_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in Silver tables with no matching student, course, batch or class."""
    tables = InMemoryTables(
        Landing(spark, data_dir),
        *(resource for resource in RESOURCES if resource != SESSIONS)
    )
    with meanwhile(
        spark, lambda: tables.silver_session_attendance
    ) as attendance_future:
        enrollments_df = checkpoint(
            tables.silver_enrollments.select("user_id", "bundle_id")
        )
        class_lookup_df = silver.class_lookup(tables.bronze_class_lookup)
    return quality.dangling_references(
        enrollments_df,
        silver.students(tables.bronze_students),
        silver.courses(tables.bronze_course_batch_merge),
        tables.silver_course_enrollments,
        class_lookup_df,
        attendance_future.result(),
    )


def attendance_source_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two attendance sources per session without merging them."""
    tables = InMemoryTables(
        Landing(spark, data_dir), CATALOGUE, BATCHES, CLASSES, SESSIONS
    )
    with meanwhile(
        spark, lambda: tables.silver_session_attendance
    ) as attendance_future:
        session_totals_df = silver.class_sessions(tables.bronze_class_sessions)
    return quality.attendance_crosscheck(attendance_future.result(), session_totals_df)


def attendance_without_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who attended sessions on days when they were not enrolled in the course."""
    tables = InMemoryTables(Landing(spark, data_dir), ENROLLMENT_REPORTS)
    enrollments_df = tables.silver_enrollments
    return accounts.uncovered_attendance(
        tables.usable_marks, enrollments_df, SNAPSHOT_SETTINGS.today
    )


def bundle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize batches, enrollments, purchases and attendance for each course."""
    tables = InMemoryTables(
        Landing(spark, data_dir), CATALOGUE, BATCHES, ENROLLMENT_REPORTS
    )
    with meanwhile(spark, lambda: tables.silver_batch_attendance) as attendance_future:
        courses_df = silver.courses(tables.bronze_course_batch_merge)
        enrollments_df = tables.silver_enrollments
    return overviews.bundle_scorecard(
        courses_df, enrollments_df, attendance_future.result()
    )


def student_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine roster, enrollment and class attendance data into one row per student."""
    tables = InMemoryTables(
        Landing(spark, data_dir), STUDENTS, COURSE_ENROLLMENTS, ENROLLMENT_REPORTS
    )
    return overviews.student_overview(
        silver.students(tables.bronze_students),
        tables.silver_enrollments,
        tables.silver_course_enrollments,
    )
