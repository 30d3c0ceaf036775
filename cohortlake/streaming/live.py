"""Streams that incrementally update tables and tolerate out-of-order and arbitrarily late data.

Each is an order-independent aggregation, so no watermark is needed. Only the rows affected by a
micro-batch are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlake.jobs.base import Context
from cohortlake.jobs.promote import merge_enrollments, store_silver
from cohortlake.operators.frames import checkpoint, checkpoint_with_metrics
from cohortlake.plans import attendance, enrollments, marks, roster, traffic
from cohortlake.session import meanwhile
from cohortlake.streaming.runner import BATCH_BYTES, start_stream
from cohortlake.warehouse import catalog
from cohortlake.warehouse.ledger import Run
from cohortlake.warehouse.table import TableSpec

_LIVE_ENROLLMENTS = "live_enrollments"


def _start_upsert_stream(
    context: Context, spec: TableSpec, aggregated_df: DataFrame, every: str | None
) -> StreamingQuery:
    def upsert_batch(context: Context, run: Run, batch_df: DataFrame) -> None:
        # Upsert replayed batches too: Spark only commits state when the batch is consumed.
        run.rows_read = context.warehouse.table(spec).upsert(run.stamp(batch_df))
        run.commit(run.rows_read)

    stream_name = spec.name.replace("/", "_")
    return start_stream(
        context, stream_name, aggregated_df, upsert_batch, every, mode="update"
    )


def live_roster(context: Context, every: str | None = None) -> StreamingQuery:
    """Upsert students from incoming API pages, preserving first arrival times and never deleting."""
    pages_df = context.landing.stream("api_pages", BATCH_BYTES)
    return _start_upsert_stream(
        context, catalog.LIVE_ROSTER, roster.get_latest_contacts(pages_df), every
    )


def _apply_marks(context: Context, run: Run, marks_df: DataFrame) -> None:
    """Upsert student statuses and session counts. Idempotent, since statuses are only added."""
    table = context.warehouse.table(catalog.LIVE_STUDENT_STATUSES)
    incoming_df = attendance.build_student_statuses(
        marks_df, context.settings.attendance
    )
    updates_df, metrics = checkpoint_with_metrics(incoming_df, rows="count(*)")
    statuses_df, run.rows_read = updates_df, metrics["rows"]
    if table.exists():
        existing_df = table.lookup(table.keys_of(updates_df))
        statuses_df = checkpoint(attendance.merge_statuses(existing_df, updates_df))
        updates_df = statuses_df.filter("is_changed")
    counts_df = run.stamp(attendance.build_live_session_table(statuses_df))
    with meanwhile(context.spark, table.upsert, updates_df):
        rows_written = context.warehouse.table(catalog.LIVE_SESSION_ATTENDANCE).upsert(
            counts_df
        )
    run.commit(rows_written)


def live_session_attendance(
    context: Context, every: str | None = None
) -> StreamingQuery:
    """Update per-session attendance counts as marks and late corrections arrive.

    The stream is stateless. Each micro-batch recomputes counts for the affected sessions from a
    status table with one row per student and session.
    """
    raw_df = context.landing.stream("attendance_marks", BATCH_BYTES)
    valid_df = marks.usable_marks(raw_df, context.settings.attendance)
    marks_df = valid_df.select(
        *attendance.SESSION_KEYS, "student_id", "attendance_status"
    )
    return start_stream(
        context, "live_session_attendance", marks_df, _apply_marks, every
    )


def live_hourly_event_counts(
    context: Context, every: str | None = None
) -> StreamingQuery:
    """Count stored events and late arrivals per hour and event name."""
    counts_df = traffic.count_hourly_events(context.event_log.stream(BATCH_BYTES))
    return _start_upsert_stream(context, catalog.LIVE_EVENT_COUNTS, counts_df, every)


def _apply_purchases(context: Context, run: Run, purchases_df: DataFrame) -> None:
    """Idempotently upsert purchases into Silver, reading only the affected enrollments."""
    latest_df, metrics = checkpoint_with_metrics(
        enrollments.latest_purchases(purchases_df), rows="count(*)"
    )
    run.rows_read = metrics["rows"]
    if metrics["rows"]:
        table = context.warehouse.table(catalog.SILVER_ENROLLMENTS)
        version = table.version()
        existing_df = table.lookup(table.keys_of(latest_df))
        merged_df = enrollments.upsert_enrollments(
            enrollments.from_purchases(latest_df), existing_df
        )
        store_silver(context, run, table.spec, merged_df, version)


def merge_stored_reports(context: Context) -> None:
    """Merge Bronze enrollment reports into Silver enrollments, independently of the event log."""
    with context.warehouse.ledger.run(
        _LIVE_ENROLLMENTS, context.settings.run_type
    ) as run:
        merge_enrollments(
            context, run, context.warehouse.read(catalog.BRONZE_ENROLLMENT_REPORTS)
        )


def start_purchase_stream(context: Context, every: str | None = None) -> StreamingQuery:
    """Start a stream that upserts purchase events into Silver enrollments."""
    purchases_df = enrollments.purchase_events(context.event_log.stream(BATCH_BYTES))
    return start_stream(
        context, _LIVE_ENROLLMENTS, purchases_df, _apply_purchases, every
    )


def live_enrollments(context: Context, every: str | None = None) -> StreamingQuery:
    """Merge Bronze enrollment reports into Silver enrollments, then start the purchase stream."""
    merge_stored_reports(context)
    return start_purchase_stream(context, every)
