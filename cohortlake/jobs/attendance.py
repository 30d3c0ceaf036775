"""Jobs that process landed attendance marks."""

from typing import NoReturn

from pyspark.sql import DataFrame

from cohortlake.errors import MissingPresentCode
from cohortlake.jobs.base import Context, job
from cohortlake.operators.frames import aggregate, checkpoint, checkpoint_with_metrics
from cohortlake.plans import attendance, daily_reports, marks
from cohortlake.session import meanwhile
from cohortlake.warehouse import catalog
from cohortlake.warehouse.ledger import Run
from cohortlake.warehouse.table import TableSpec


def landed_marks(context: Context) -> DataFrame:
    """Read all marks from the configured source: the landing table or the daily reports."""
    if not context.settings.marks_from_reports:
        return context.landing.marks()
    reported_df = context.warehouse.read(catalog.REPORTED_MARKS)
    return daily_reports.drop_empty_optional_columns(
        daily_reports.get_current_marks(reported_df)
    )


def window_marks(context: Context) -> DataFrame:
    """Return the valid marks in the configured date window."""
    marks_df = marks.filter_date_range(landed_marks(context), *context.settings.window)
    return marks.usable_marks(marks_df, context.settings.attendance)


def window_sessions(context: Context) -> DataFrame:
    """Build numbered sessions from the valid marks in the configured date window."""
    settings = context.settings
    return attendance.build_numbered_sessions(
        window_marks(context), settings.today, settings.attendance
    )


def _quarantine(context: Context, run: Run, rejected: DataFrame) -> int:
    payload = "to_json(struct(* EXCEPT (reason_code)))"
    return context.warehouse.quarantine(
        run, rejected, "mark_seq", "reason_code", payload
    )


def _raise_missing_present_code(
    context: Context, run: Run, valid_df: DataFrame
) -> NoReturn:
    counts_df = aggregate(valid_df, ["attendance_status"], marks="count(*)")
    code_count = context.warehouse.table(catalog.STATUS_CODES).append(
        run.stamp(counts_df)
    )
    raise MissingPresentCode(
        f"no mark is {context.settings.attendance.present!r}; the {code_count} codes that do occur are"
        f" in {catalog.STATUS_CODES.name} under run {run.id}"
    )


def _write_summaries(
    context: Context, run: Run, timetable_df: DataFrame, statuses_df: DataFrame
) -> int:
    def upsert(spec: TableSpec, df: DataFrame) -> int:
        return context.warehouse.table(spec).upsert_changes(run.stamp(df))

    sessions_df = attendance.with_session_counts(timetable_df, statuses_df)
    batches_df = attendance.build_batch_table(
        sessions_df, statuses_df, context.settings.window
    )
    with meanwhile(
        context.spark, upsert, catalog.BRONZE_BATCH_ATTENDANCE, batches_df
    ) as batch_count_future:
        session_count = upsert(
            catalog.BRONZE_SESSION_ATTENDANCE,
            attendance.build_session_table(sessions_df),
        )
    return session_count + batch_count_future.result()


def summarize_extract(context: Context, run: Run, extract_df: DataFrame) -> None:
    """Recompute the session and batch tables for the configured window from an extract of marks.

    The marks are scanned three times: for statuses, for labels and ratings, and for rejected rows.
    """
    spark = context.spark
    settings = context.settings
    rules = context.settings.attendance
    marks_df = marks.filter_date_range(extract_df, *settings.window)
    valid_df = marks.usable_marks(marks_df, rules)
    run.notes["fallbacks"] = marks.describe_fallbacks(extract_df, rules)
    timetable_df = attendance.build_timetable(
        valid_df, settings.today, attendance.BATCH_LABELS, rules
    )
    with meanwhile(spark, checkpoint, timetable_df) as timetable_future:
        statuses_df, metrics = checkpoint_with_metrics(
            attendance.build_student_statuses(valid_df, rules),
            any_present="bool_or(is_present)",
        )
        if not metrics["any_present"] and not marks_df.isEmpty():
            _raise_missing_present_code(context, run, valid_df)
        with meanwhile(
            spark, _quarantine, context, run, marks.find_unusable_marks(marks_df, rules)
        ):
            rows_written = _write_summaries(
                context, run, timetable_future.result(), statuses_df
            )
    valid_count = (
        aggregate(timetable_future.result(), [], marks="coalesce(sum(marks), 0)")
        .first()
        .marks
    )
    run.rows_read, (start, end) = valid_count + run.rows_rejected, settings.window
    run.commit(rows_written, summary_window_start=start, summary_window_end=end)


@job()
def collect_attendance(context: Context, run: Run) -> None:
    """Aggregate the marks in a date window into the Bronze session and batch tables.

    Session rows are overwritten, and therefore renumbered, by any window that includes them.
    Batch rows are stored separately for each distinct window.
    """
    summarize_extract(context, run, landed_marks(context))


@job()
def clean_marks(context: Context, run: Run) -> None:
    """Route every mark to either the clean table or quarantine."""
    marks_df = landed_marks(context)
    valid_df, rejected_df = marks.split_marks(marks_df, context.settings.attendance)
    table = context.warehouse.table(catalog.CLEAN_MARKS)
    with meanwhile(
        context.spark, table.insert_new, run.stamp(marks.with_parsed_date(valid_df))
    ) as insert_future:
        _quarantine(context, run, rejected_df)
        run.rows_read, last_mark_seq = marks_df.selectExpr(
            "count(*)", "max(mark_seq)"
        ).first()
    run.commit(insert_future.result(), last_mark_seq=last_mark_seq)
