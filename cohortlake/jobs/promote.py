"""Jobs that promote stored Bronze tables to Silver."""

from pyspark.sql import DataFrame

from cohortlake.functions.sql import literal
from cohortlake.jobs import collect
from cohortlake.jobs.attendance import collect_attendance
from cohortlake.jobs.base import Context, Job, job
from cohortlake.operators.frames import checkpoint_with_metrics, project, spread
from cohortlake.plans import enrollments, silver
from cohortlake.warehouse import catalog
from cohortlake.warehouse.ledger import Run
from cohortlake.warehouse.table import TableSpec


def store_silver(
    context: Context,
    run: Run,
    spec: TableSpec,
    df: DataFrame,
    base_version: int | None = None,
) -> None:
    """Upsert rows with a new ``silver_updated_at``, on top of the ``base_version`` they derive from."""
    stamped_df = project(df, "*", silver_updated_at=literal(run.started_at))
    run.commit(context.warehouse.table(spec).upsert(stamped_df, base_version))


def _make_promotion_job(target: TableSpec, upstream: Job) -> Job:
    source, transform = silver.PROMOTIONS[target]

    def promote(context: Context, run: Run) -> None:
        """Promote a Bronze table to its typed, cleaned Silver table."""
        bronze_df = context.warehouse.read(source)
        run.rows_read = bronze_df.count()
        store_silver(context, run, target, transform(bronze_df))

    return Job(target.name.replace("/", "_"), promote, after=(upstream,))


silver_session_attendance = _make_promotion_job(
    catalog.SILVER_SESSION_ATTENDANCE, collect_attendance
)
silver_batch_attendance = _make_promotion_job(
    catalog.SILVER_BATCH_ATTENDANCE, collect_attendance
)
silver_courses = _make_promotion_job(
    catalog.SILVER_COURSES, collect.collect_course_batch_merge
)
silver_class_lookup = _make_promotion_job(
    catalog.SILVER_CLASS_LOOKUP, collect.collect_class_lookup
)
silver_class_sessions = _make_promotion_job(
    catalog.SILVER_CLASS_SESSIONS, collect.collect_class_sessions
)
silver_students = _make_promotion_job(catalog.SILVER_STUDENTS, collect.collect_students)
silver_course_enrollments = _make_promotion_job(
    catalog.SILVER_COURSE_ENROLLMENTS, collect.collect_course_enrollments
)
silver_enrollment_reports = _make_promotion_job(
    catalog.SILVER_ENROLLMENT_REPORTS, collect.collect_enrollment_reports
)


def merge_enrollments(
    context: Context,
    run: Run,
    reports_df: DataFrame,
    events_df: DataFrame | None = None,
) -> None:
    """Merge Bronze reports and any purchase events into the Silver enrollments table."""
    run.rows_read = reports_df.count()
    enrollments_df = enrollments.from_reports(silver.enrollment_reports(reports_df))
    if events_df is not None:
        purchases_df = enrollments.purchase_events(spread(events_df))
        purchases_df, metrics = checkpoint_with_metrics(purchases_df, rows="count(*)")
        run.rows_read += metrics["rows"]
        enrollments_df = enrollments.reconcile(
            enrollments_df, enrollments.latest_purchases(purchases_df)
        )
    table = context.warehouse.table(catalog.SILVER_ENROLLMENTS)
    if version := table.version():
        enrollments_df = enrollments.upsert_enrollments(enrollments_df, table.read())
    store_silver(context, run, table.spec, enrollments_df, version)


@job(collect.collect_enrollment_reports)
def silver_enrollments(context: Context, run: Run) -> None:
    """Reconcile the stored enrollment reports with the purchases in the event log."""
    reports_df = context.warehouse.read(catalog.BRONZE_ENROLLMENT_REPORTS)
    merge_enrollments(context, run, reports_df, context.event_log.read())
