"""Engagement metrics: absence streaks, retention, monthly active students and teacher workload."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.numbers import percentage
from cohortlake.operators.frames import aggregate, checkpoint, project
from cohortlake.operators.joins import (
    join_skewed_lookup,
    join,
    checkpoint_and_broadcast_if_small,
)
from cohortlake.operators.running import with_sum_before
from cohortlake.plans.attendance import (
    MEAN_RATING,
    SESSION_KEYS,
    with_session_counts,
    build_student_statuses,
    build_timetable,
)
from cohortlake.plans.marks import CLASS_DAY, DEFAULT_RULES, AttendanceRules

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14
_SESSIONS_PER_CHUNK = 4_096
_STUDENT_KEYS = ["batch_id", "student_id"]


def student_profiles(
    valid_marks: DataFrame,
    as_of: date,
    rules: AttendanceRules = DEFAULT_RULES,
    sessions_per_stretch: int = _SESSIONS_PER_CHUNK,
) -> DataFrame:
    """Compute attendance totals and absence streaks per batch and student.

    Only conducted sessions in which the student was marked count. A session is missed if it has an
    absent mark and no present or late mark.

    Sessions are aggregated in chunks of at most ``sessions_per_stretch``. Streaks that span chunks
    are merged from each chunk's leading and trailing runs of missed sessions.
    """
    statuses = checkpoint(build_student_statuses(valid_marks, rules))
    sessions = with_session_counts(build_timetable(valid_marks, as_of), statuses)
    session_lookup = sessions.select(
        *SESSION_KEYS, "session_number", "class_date", "is_session_conducted"
    )
    student_sessions = project(
        join_skewed_lookup(
            statuses,
            checkpoint_and_broadcast_if_small(session_lookup),
            SESSION_KEYS,
            "inner",
        ),
        *_STUDENT_KEYS,
        "session_number",
        stretch=f"session_number div {sessions_per_stretch}",
        counts="is_session_conducted AND is_marked",
        present_on="if(is_session_conducted AND is_present, class_date, NULL)",
        sign="if(is_absent AND NOT is_present AND NOT is_late, 'x', ' ')",
    )
    student_totals = aggregate(
        _encode_absence_chunks(student_sessions),
        _STUDENT_KEYS,
        marked_sessions="sum(marked)",
        present_sessions="sum(present)",
        last_present_date="max(last_present)",
        stretches="sort_array(collect_list(struct(stretch, head, longest, tail, is_unbroken)))",
    )
    streaks_expr = """aggregate(stretches, struct(0L AS longest, 0L AS open), (so_far, next) -> struct(
        greatest(so_far.longest, so_far.open + next.head, next.longest) AS longest,
        if(next.is_unbroken, so_far.open, 0) + next.tail AS open))"""
    return project(
        project(student_totals, "*", streaks=streaks_expr),
        *_STUDENT_KEYS,
        "marked_sessions",
        "present_sessions",
        attendance_percentage=percentage("present_sessions", "marked_sessions"),
        last_present_date="last_present_date",
        longest_absence_streak="streaks.longest",
        current_absence_streak="streaks.open",
    )


def _encode_absence_chunks(student_sessions: DataFrame) -> DataFrame:
    """Compute attendance totals and the leading, longest and trailing absence run of each chunk.

    A chunk is encoded as a string with 'x' for each missed session and a space for any other, so
    splitting on spaces yields the runs of consecutive absences.
    """
    absence_flags_expr = "sort_array(collect_list(struct(session_number, sign)) FILTER (WHERE counts)).sign"
    chunks = aggregate(
        student_sessions,
        [*_STUDENT_KEYS, "stretch"],
        runs=f"transform(split(array_join({absence_flags_expr}, ''), ' '), run -> length(run))",
        marked="count_if(counts)",
        present="count(present_on)",
        last_present="max(present_on)",
    )
    return project(
        chunks,
        "*",
        head="runs[0]",
        longest="array_max(runs)",
        tail="element_at(runs, -1)",
        is_unbroken="size(runs) = 1",
    )


def retention_curve(
    valid_marks: DataFrame, sessions: DataFrame, rules: AttendanceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute retention for each conducted session, relative to the batch's first session.

    A student is retained through the last session in which they were present, so
    ``still_attending`` is a reverse cumulative count of students by their last present session.
    """
    sessions = checkpoint(sessions)
    conducted_sessions = sessions.filter("is_session_conducted")
    present_marks = valid_marks.filter(rules.status_tests()["present"]).select(
        *SESSION_KEYS, "student_id"
    )
    session_lookup = checkpoint_and_broadcast_if_small(
        conducted_sessions.select(*SESSION_KEYS, "session_number")
    )
    student_sessions = join_skewed_lookup(
        present_marks, session_lookup, SESSION_KEYS, "inner"
    )
    last_present_sessions = aggregate(
        student_sessions, _STUDENT_KEYS, session_number="max(session_number)"
    )
    churn_counts = aggregate(
        last_present_sessions, ["batch_id", "session_number"], leavers="count(*)"
    )
    sessions_with_churn = join(
        conducted_sessions, churn_counts, ["batch_id", "session_number"], "left"
    )
    first_session_counts = project(
        sessions.filter("session_number = 1"), "batch_id", opening="present_count"
    )
    retention_df = project(
        join_skewed_lookup(sessions_with_churn, first_session_counts, ["batch_id"]),
        "batch_id",
        "session_number",
        "class_date",
        "present_count",
        retention_percentage=percentage("present_count", "opening"),
        leavers="coalesce(leavers, 0)",
    )
    return project(
        with_sum_before(
            retention_df, ["batch_id"], ["-session_number"], "leavers", "later_leavers"
        ),
        "CAST(batch_id AS STRING)",
        "* EXCEPT (batch_id, leavers, later_leavers)",
        still_attending="leavers + later_leavers",
    )


def active_students(
    valid_marks: DataFrame, rules: AttendanceRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct attending students per course and month, with subtotals and a grand total.

    Each mark is added to one HyperLogLog sketch; the totals are unions of those sketches.
    """
    predicates = rules.status_tests()
    attended_marks = valid_marks.filter(
        f"bundle_id IS NOT NULL AND ({predicates['present']} OR {predicates['late']})"
    )
    sketches = aggregate(
        project(
            attended_marks,
            "bundle_id",
            "student_id",
            month=f"trunc({CLASS_DAY}, 'month')",
        ),
        ["bundle_id", "month"],
        sketch=f"hll_sketch_agg(student_id, {_SKETCH_BITS})",
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("bundle_id", "month").agg(estimate.alias("active_students"))


def teacher_load(
    valid_marks: DataFrame, as_of: date, rules: AttendanceRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate conducted sessions, students reached, attendance and rating per teacher and month.

    A session and all its marks are attributed to the first teacher named in those marks.
    """
    statuses = checkpoint(build_student_statuses(valid_marks, rules))
    sessions = project(
        with_session_counts(
            build_timetable(valid_marks, as_of, ["teacher_id"], rules), statuses
        ),
        "*",
        teacher_id="first_teacher_id.value",
        month="trunc(class_date, 'month')",
    ).filter("is_session_conducted")
    group_keys = ["teacher_id", "month"]
    session_teachers = checkpoint_and_broadcast_if_small(
        sessions.select(*SESSION_KEYS, *group_keys)
    )
    attendees = join_skewed_lookup(
        statuses.filter("is_present OR is_late"),
        session_teachers,
        SESSION_KEYS,
        "inner",
    )
    student_counts = aggregate(
        attendees, group_keys, reached="count(DISTINCT student_id)"
    )
    totals = aggregate(
        sessions,
        group_keys,
        session_count="count(*)",
        unmarked_sessions="count_if(total_marked = 0)",
        batch_count="count(DISTINCT batch_id)",
        share=percentage("sum(present_count)", "sum(total_marked)"),
        rating=MEAN_RATING,
    )
    return project(
        join_skewed_lookup(totals, student_counts, group_keys),
        "* EXCEPT (reached, share, rating)",
        students_reached="coalesce(reached, 0)",
        attendance_percentage="share",
        average_rating="rating",
    )
