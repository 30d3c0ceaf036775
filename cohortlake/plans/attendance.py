"""Session-level and batch-level aggregations of attendance marks.

Marks are pre-aggregated before any shuffle by batch: to a few flags per student and session for
the counts, and to the distinct variants of a session's labels for everything else.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cohortlake.functions.numbers import number, percentage, round2
from cohortlake.functions.sql import literal
from cohortlake.functions.times import SECONDS_PER_DAY, second_of_day
from cohortlake.operators.frames import aggregate, project, union_all
from cohortlake.operators.joins import join
from cohortlake.operators.running import with_row_number
from cohortlake.plans.marks import (
    DEFAULT_RULES,
    AttendanceRules,
    content_hashes,
    with_parsed_date,
)

SESSION_KEYS = ["batch_id", "session_id"]

# Maps each status predicate in the attendance rules to its count column.
STATUS_COUNT_COLUMNS = {
    "present": "present_count",
    "absent": "absent_count",
    "late": "late_count",
    "marked": "total_marked",
}
SESSION_PERCENTAGE = percentage("present_count", "total_marked")
MEAN_RATING = "try_divide(sum(rating_sum), sum(rating_count))"

SESSION_LABELS = ("batch_name", "course_id", "course_name")
BATCH_LABELS = (
    *SESSION_LABELS,
    "bundle_id",
    "bundle_name",
    "teacher_id",
    "teacher_name",
)


def build_student_statuses(
    valid_marks: DataFrame, rules: AttendanceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``is_present``, ``is_absent``, ``is_late`` and ``is_marked`` per student and session.

    Conflicting marks are not resolved, so a student may be both present and absent.
    """
    flags = {
        f"is_{name}": f"bool_or({predicate})"
        for name, predicate in rules.status_tests().items()
    }
    return aggregate(valid_marks, [*SESSION_KEYS, "student_id"], **flags)


def merge_statuses(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming statuses into stored ones. A row ``is_changed`` if it is new or gains a status."""
    combined = union_all([project(stored, "*", is_stored="true"), incoming])
    flags = {f"is_{name}": f"bool_or(is_{name})" for name in STATUS_COUNT_COLUMNS}
    is_unchanged = " AND ".join(
        f"{flag} <=> {flag} FILTER (WHERE is_stored)" for flag in flags.values()
    )
    return aggregate(
        combined,
        [*SESSION_KEYS, "student_id"],
        **flags,
        is_changed=f"NOT ({is_unchanged})",
    )


def _count_session_statuses(statuses: DataFrame) -> DataFrame:
    counts = {
        column: f"count_if(is_{name})" for name, column in STATUS_COUNT_COLUMNS.items()
    }
    return aggregate(statuses, SESSION_KEYS, **counts)


def build_live_session_table(statuses: DataFrame) -> DataFrame:
    """Compute the status counts and attendance percentage of each session in ``statuses``."""
    derived_columns = {
        "session_attendance_percentage": SESSION_PERCENTAGE,
        "attendance_id": "session_id",
    }
    return project(_count_session_statuses(statuses), "*", **derived_columns)


def _count_session_variants(
    valid_marks: DataFrame, labels: Sequence[str], rating_rules: AttendanceRules | None
) -> DataFrame:
    """Count the ``marks`` for each distinct combination of a session's date, time and labels.

    With ``rating_rules``, each distinct mark that has a rating gets its own row, so that duplicate
    marks do not bias the mean rating.
    """
    keys = [*SESSION_KEYS, "class_date", "start_time", *labels]
    measures = {
        "mark_seq": "min(mark_seq)",
        "received_at": "min(received_at)",
        "marks": "count(*)",
    }
    if rating_rules is None:
        variants = with_parsed_date(aggregate(valid_marks, keys, **measures))
        return project(variants, "*", rating="CAST(NULL AS DOUBLE)")
    has_rating, rating = "student_rating IS NOT NULL", number("_rating")
    if rating_rules.zero_rating_is_missing:
        has_rating, rating = "student_rating != '0'", f"nullif({rating}, 0)"
    identity_exprs = content_hashes(valid_marks) | {"_rating": "student_rating"}
    dedup_keys = {
        name: f"if({has_rating}, {expr}, NULL)" for name, expr in identity_exprs.items()
    }
    variants = aggregate(
        project(with_parsed_date(valid_marks), "*", **dedup_keys),
        [*keys, *dedup_keys],
        **measures,
    )
    return project(variants, "*", rating=rating)


def build_timetable(
    valid_marks: DataFrame,
    as_of: date,
    labels: Sequence[str] = (),
    rating_rules: AttendanceRules | None = None,
) -> DataFrame:
    """Return one row per session with its date, start time and first non-null value of each label.

    A session is conducted if its date is ``as_of`` or earlier. ``labels`` names the descriptive
    columns needed downstream; each value is paired with the ``mark_seq`` it came from. Ratings are
    summed only if ``rating_rules`` is given.
    """
    time_of_day = f"coalesce({second_of_day('start_time')}, 0)"
    start_epoch = f"unix_date(class_date) * {SECONDS_PER_DAY}L + {time_of_day}"
    first_labels = {
        f"first_{label}": f"min(if({label} IS NULL, NULL, struct(mark_seq, {label} AS value)))"
        for label in labels
    }
    sessions = aggregate(
        _count_session_variants(valid_marks, labels, rating_rules),
        SESSION_KEYS,
        class_date="min_by(class_date, mark_seq)",
        starts_at=f"min({start_epoch})",
        received_at="min(received_at)",
        marks="sum(marks)",
        rating_sum="sum(rating)",
        rating_count="count(rating)",
        **first_labels,
    )
    return project(
        sessions, "*", is_session_conducted=f"class_date <= {literal(as_of)}"
    )


def with_session_counts(sessions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add status counts to :func:`build_timetable` rows and number them per batch by start, then id."""
    sessions_with_counts = join(
        sessions, _count_session_statuses(statuses), SESSION_KEYS
    )
    numbered = with_row_number(
        sessions_with_counts, ["batch_id"], ["starts_at", "session_id"], "place"
    )
    return project(numbered, "* EXCEPT (place)", session_number="CAST(place AS INT)")


def build_numbered_sessions(
    valid_marks: DataFrame,
    as_of: date,
    rules: AttendanceRules = DEFAULT_RULES,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Build the timetable and statuses from marks and apply :func:`with_session_counts`."""
    return with_session_counts(
        build_timetable(valid_marks, as_of, labels),
        build_student_statuses(valid_marks, rules),
    )


def build_session_table(sessions: DataFrame) -> DataFrame:
    """Build the Bronze session rows from sessions that include :data:`SESSION_LABELS`."""
    return project(
        sessions,
        "CAST(batch_id AS STRING)",
        "CAST(session_id AS STRING)",
        "session_number",
        "class_date",
        "is_session_conducted",
        *STATUS_COUNT_COLUMNS.values(),
        "received_at",
        session_attendance_percentage=SESSION_PERCENTAGE,
        **{label: f"CAST(first_{label}.value AS STRING)" for label in SESSION_LABELS},
    )


def build_batch_table(
    sessions: DataFrame, statuses: DataFrame, window: tuple[date, date]
) -> DataFrame:
    """Build a window's Bronze batch rows from sessions with ratings and :data:`BATCH_LABELS`.

    The attendance percentage and first-class metrics cover all sessions, including future ones.
    The other class attendance metrics cover only conducted sessions.
    """

    def if_conducted(column: str) -> str:
        return f"if(is_session_conducted, {column}, NULL)"

    conducted_present_count = if_conducted("present_count")
    batch_metrics = aggregate(
        sessions,
        ["batch_id"],
        **{
            label: f"CAST(min(first_{label}).value AS STRING)" for label in BATCH_LABELS
        },
        received_at="min(received_at)",
        mean_present="avg(present_count)",
        average_rating=round2(MEAN_RATING),
        first_class_date="min(class_date)",
        first_class_attendance="min_by(present_count, session_number)",
        last_class_date=f"max({if_conducted('class_date')})",
        last_class_attendance=f"max_by(present_count, {if_conducted('session_number')})",
        total_present_marks=f"coalesce(sum({conducted_present_count}), 0)",
        total_absent_marks=f"coalesce(sum({if_conducted('absent_count')}), 0)",
        average_class_attendance=round2(f"avg({conducted_present_count})"),
        highest_class_attendance=f"max({conducted_present_count})",
        lowest_class_attendance=f"min({conducted_present_count})",
    )
    student_count = "count(DISTINCT student_id)"
    enrollment_counts = aggregate(
        statuses, ["batch_id"], total_students_enrolled=student_count
    )
    return project(
        join(batch_metrics, enrollment_counts, "batch_id"),
        "CAST(batch_id AS STRING)",
        "* EXCEPT (batch_id, mean_present)",
        summary_window_start=literal(window[0]),
        summary_window_end=literal(window[1]),
        attendance_percentage=percentage("mean_present", "total_students_enrolled"),
        retention_percentage=percentage(
            "last_class_attendance", "first_class_attendance"
        ),
        attendance_drop="first_class_attendance - last_class_attendance",
    )


def batch_progress(valid_marks: DataFrame, as_of: date) -> DataFrame:
    """Count the planned, conducted and remaining sessions of each batch."""
    return aggregate(
        build_timetable(valid_marks, as_of),
        ["batch_id"],
        sessions_planned="count(*)",
        sessions_conducted="count_if(is_session_conducted)",
        sessions_remaining="count_if(NOT is_session_conducted)",
    )
