"""Job registry and the full refresh of the Bronze and Silver layers."""

from pyspark.sql import DataFrame

from cohortlake.errors import UnknownJob
from cohortlake.functions.sql import literal
from cohortlake.jobs import (
    attendance,
    collect,
    imports,
    predictions,
    promote,
    responses,
)
from cohortlake.jobs.base import Context, Job, run_jobs, with_upstream
from cohortlake.jobs.maintenance import compact_tables
from cohortlake.operators.frames import project, union_all
from cohortlake.warehouse import catalog
from cohortlake.warehouse.ledger import Run
from cohortlake.warehouse.store import Warehouse

REFRESH_JOBS = with_upstream(
    [
        promote.silver_class_sessions,
        promote.silver_class_lookup,
        promote.silver_session_attendance,
        promote.silver_batch_attendance,
        promote.silver_courses,
        promote.silver_students,
        promote.silver_course_enrollments,
        promote.silver_enrollment_reports,
        promote.silver_enrollments,
        responses.collect_raw_catalogue,
    ]
)
ON_DEMAND_JOBS = [
    collect.land_attendance_reports,
    attendance.clean_marks,
    responses.append_raw_versions,
    responses.discover_records,
    responses.triage_responses,
    responses.plan_report_chunks,
    responses.plan_attendance_days,
    imports.import_files,
    imports.load_enrollment_export,
    predictions.score_dropout_risk,
    predictions.forecast_turnout,
    predictions.recommend_courses,
    compact_tables,
]
JOBS = {job.name: job for job in (*REFRESH_JOBS, *ON_DEMAND_JOBS)}

# Tables written by a refresh, keyed by the name of the query that displays each one.
REFRESHED_TABLES = {
    "collect_attendance_sessions": catalog.BRONZE_SESSION_ATTENDANCE,
    "collect_attendance_batches": catalog.BRONZE_BATCH_ATTENDANCE,
    "collect_course_catalogue": catalog.BRONZE_COURSE_CATALOGUE,
    "collect_course_batch_merge": catalog.BRONZE_COURSE_BATCH_MERGE,
    "collect_raw_catalogue": catalog.RAW_CATALOGUE,
    "collect_class_lookup": catalog.BRONZE_CLASS_LOOKUP,
    "collect_class_sessions": catalog.BRONZE_CLASS_SESSIONS,
    "collect_students": catalog.BRONZE_STUDENTS,
    "collect_course_enrollments": catalog.BRONZE_COURSE_ENROLLMENTS,
    "collect_enrollment_reports": catalog.BRONZE_ENROLLMENT_REPORTS,
    "silver_session_attendance": catalog.SILVER_SESSION_ATTENDANCE,
    "silver_batch_attendance": catalog.SILVER_BATCH_ATTENDANCE,
    "silver_courses": catalog.SILVER_COURSES,
    "silver_class_lookup": catalog.SILVER_CLASS_LOOKUP,
    "silver_class_sessions": catalog.SILVER_CLASS_SESSIONS,
    "silver_students": catalog.SILVER_STUDENTS,
    "silver_course_enrollments": catalog.SILVER_COURSE_ENROLLMENTS,
    "silver_enrollment_reports": catalog.SILVER_ENROLLMENT_REPORTS,
    "silver_enrollments": catalog.SILVER_ENROLLMENTS,
}


def find_job(name: str) -> Job:
    """Look up a job by name, raising ``UnknownJob`` if it is not registered."""
    if name not in JOBS:
        raise UnknownJob(f"{name!r} is not one of: {', '.join(sorted(JOBS))}")
    return JOBS[name]


def refresh(context: Context, *names: str) -> list[Run]:
    """Run the named jobs after their upstream jobs. Defaults to all Bronze and Silver jobs."""
    return run_jobs(context, [find_job(name) for name in names] or REFRESH_JOBS)


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each table written by a refresh."""
    return union_all(
        project(
            warehouse.read(spec),
            job_name=literal(name),
            layer=literal(spec.name.partition("/")[0]),
            table_rows="count(*)",
        )
        for name, spec in REFRESHED_TABLES.items()
    )
