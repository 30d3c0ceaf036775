"""Installment payments and course access periods for student enrollments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from cohortlake.functions.numbers import round2
from cohortlake.functions.sql import is_in, literal, struct
from cohortlake.functions.times import timestamp_to_date
from cohortlake.operators.frames import aggregate, checkpoint, project, union_all
from cohortlake.operators.joins import join_skewed_lookup, join
from cohortlake.operators.running import with_max_before
from cohortlake.plans import attendance
from cohortlake.plans.enrollments import INGESTION_ORDER
from cohortlake.plans.marks import DEFAULT_RULES, AttendanceRules

_PURCHASE_TERM_COLUMNS = ("user_id", "bundle_id", "currency", "final_price")

_FIRST_DAY = f"coalesce(enrollment_day, {timestamp_to_date('enrollment_date')})"
_GIVES_ACCESS = f"{_FIRST_DAY} IS NOT NULL AND NOT enrollment_status <=> 'CANCELLED'"


def installment_balances(purchases: DataFrame) -> DataFrame:
    """Compute the amount paid and the outstanding balance of each enrollment with installments.

    Installments are deduplicated by name. The earliest record gives the payment time and the
    latest gives the amount. The price comes from the latest purchase.
    """
    arrival_order = struct(["received_at", *INGESTION_ORDER])
    installments = aggregate(
        purchases,
        ["enrollment_id", "installment_name"],
        arrival=f"max({arrival_order})",
        latest=f"max_by({struct([*_PURCHASE_TERM_COLUMNS, 'installment_amount'])}, {arrival_order})",
        paid_at="min(received_at)",
    )
    installment_filter = "FILTER (WHERE installment_name IS NOT NULL)"
    totals = aggregate(
        installments,
        ["enrollment_id"],
        terms="max_by(latest, arrival)",
        installment_count="count(installment_name)",
        unpriced_count=f"count_if(latest.installment_amount IS NULL) {installment_filter}",
        paid_amount=round2(
            f"coalesce(sum(latest.installment_amount) {installment_filter}, 0)"
        ),
        last_paid_at=f"max(paid_at) {installment_filter}",
    )
    return project(
        totals.filter("installment_count > 0"),
        "enrollment_id",
        *(f"terms.{name}" for name in _PURCHASE_TERM_COLUMNS),
        "installment_count",
        "unpriced_count",
        "paid_amount",
        f"{round2('terms.final_price - paid_amount')} AS balance",
        "last_paid_at",
    )


def _enrollment_intervals(enrollments: DataFrame, start: date, end: date) -> DataFrame:
    """Return the last access day per course, student and first day, clipped to the date range.

    Clipping limits a student's rows per course to the number of days in the range.
    """
    valid_enrollments = enrollments.filter(
        f"user_id IS NOT NULL AND bundle_id IS NOT NULL AND {_GIVES_ACCESS}"
    )
    return aggregate(
        project(
            valid_enrollments,
            "*",
            first_day=f"greatest({_FIRST_DAY}, {literal(start)})",
        ),
        ["bundle_id", "user_id", "first_day"],
        last_day=f"max(least(enrollment_expiration_date, {literal(end)}))",
    )


def daily_access(enrollments: DataFrame, window: tuple[date, date]) -> DataFrame:
    """Count the students with an active enrollment per course and day, and those gained and lost.

    Enrollments are never exploded into days. A student's overlapping or adjacent intervals are
    merged, and the counts are a running sum over the days on which merged intervals start and end.
    """
    start, end = window
    day_before_start = start - timedelta(days=1)
    intervals = checkpoint(_enrollment_intervals(enrollments, day_before_start, end))
    window_spec = "PARTITION BY bundle_id, user_id ORDER BY first_day"
    previous_end = f"max(last_day) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    exclusive_end = f"date_add(max(last_day) OVER ({window_spec}), 1)"
    boundaries = project(
        intervals.filter("first_day <= last_day"),
        "bundle_id",
        begins=f"if(date_add({previous_end}, 1) >= first_day, NULL, first_day)",
        lapses=f"if(lead(first_day) OVER ({window_spec}) <= {exclusive_end}, NULL, {exclusive_end})",
    )
    daily_changes = aggregate(
        project(
            boundaries,
            "bundle_id",
            "stack(2, begins, 1, lapses, -1) AS (access_day, move)",
        ),
        ["bundle_id", "access_day"],
        gained_count="count_if(move > 0)",
        lost_count="count_if(move < 0)",
    )
    days = f"explode(sequence({literal(day_before_start)}, {literal(end)}))"
    date_spine = project(intervals.select("bundle_id").distinct(), "*", access_day=days)
    running_total = "sum(gained_count - lost_count) OVER (PARTITION BY bundle_id ORDER BY access_day)"
    return project(
        join(date_spine, daily_changes, ["bundle_id", "access_day"], "left").fillna(0),
        "bundle_id",
        "access_day",
        f"{running_total} AS student_count",
        "gained_count",
        "lost_count",
    ).filter(f"access_day >= {literal(start)}")


def _count_daily_attendance(
    valid_marks: DataFrame, as_of: date, rules: AttendanceRules
) -> DataFrame:
    """Count the conducted ``sessions`` in which a student was present or late, per batch and day."""
    timetable = checkpoint(
        attendance.build_timetable(valid_marks, as_of, ["bundle_id"])
    )
    courses = aggregate(
        timetable, ["batch_id"], bundle_id="string(min(first_bundle_id).value)"
    )
    conducted = timetable.filter("is_session_conducted").select(
        *attendance.SESSION_KEYS, "class_date"
    )
    sessions = join_skewed_lookup(conducted, courses.dropna(), ["batch_id"], "inner")
    attended_marks = valid_marks.filter(
        is_in("attendance_status", [rules.present, rules.late])
    )
    attendees = attended_marks.select(*attendance.SESSION_KEYS, "student_id").distinct()
    attended_sessions = join_skewed_lookup(
        attendees, sessions, attendance.SESSION_KEYS, "inner"
    )
    return aggregate(
        project(attended_sessions, "*", user_id="string(student_id)", day="class_date"),
        ["batch_id", "user_id", "bundle_id", "day"],
        sessions="count(*)",
    )


def uncovered_attendance(
    valid_marks: DataFrame,
    enrollments: DataFrame,
    as_of: date,
    rules: AttendanceRules = DEFAULT_RULES,
) -> DataFrame:
    """Find students who attended a batch on days when they had no active enrollment in its course.

    This indicates a missing enrollment record or unpaid access. Attendance is not joined to
    individual enrollments: both are unioned into one timeline per student and course, and an
    attendance day is covered if a preceding enrollment expires on or after it.
    """
    student_course_keys = ["user_id", "bundle_id"]
    access_end = "nvl(enrollment_expiration_date, DATE '9999-12-31')"
    intervals = aggregate(
        project(enrollments.dropna(subset=student_course_keys), "*", day=_FIRST_DAY),
        [*student_course_keys, "day"],
        reaches=f"max(if({_GIVES_ACCESS}, {access_end}, NULL))",
        enrollments="count(*)",
    )
    # Enrollment rows have a null batch_id, so they sort before attendance rows of the same day.
    events = union_all([_count_daily_attendance(valid_marks, as_of, rules), intervals])
    timeline = with_max_before(
        events, student_course_keys, ["day", "batch_id"], "reaches", "covered_until"
    )
    is_uncovered = "(day <= covered_until) IS NOT TRUE"
    coverage = aggregate(
        timeline.filter("batch_id IS NOT NULL"),
        ["batch_id", *student_course_keys],
        attended_sessions="sum(sessions)",
        uncovered_sessions=f"sum(sessions) FILTER (WHERE {is_uncovered})",
        first_uncovered_on=f"min(day) FILTER (WHERE {is_uncovered})",
        last_uncovered_on=f"max(day) FILTER (WHERE {is_uncovered})",
    )
    enrollment_counts = aggregate(
        timeline.filter("batch_id IS NULL"),
        student_course_keys,
        enrollments="sum(enrollments)",
    )
    return project(
        join_skewed_lookup(
            coverage.filter("uncovered_sessions > 0"),
            enrollment_counts,
            student_course_keys,
        ),
        "string(batch_id) AS batch_id",
        "user_id AS student_id",
        "bundle_id",
        "nvl(enrollments, 0) AS enrollment_count",
        *coverage.columns[3:],
    )
