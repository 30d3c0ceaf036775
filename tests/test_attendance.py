"""Tests for the attendance jobs, using small datasets with hand-computed results."""

import json
from datetime import date
from random import Random

import pytest

from cohortlake.errors import ConfigurationError, MissingPresentCode
from cohortlake.jobs.attendance import clean_marks, collect_attendance
from cohortlake.plans import attendance, engagement, marks
from cohortlake.plans.marks import AttendanceRules
from cohortlake.settings import Settings
from cohortlake.warehouse import catalog
from tests.builders import at, attendance_mark
from tests.compare import rows, values

SESSIONS = catalog.BRONZE_SESSION_ATTENDANCE
BATCHES = catalog.BRONZE_BATCH_ATTENDANCE
METRIC_COLUMNS = (
    *attendance.STATUS_COUNT_COLUMNS.values(),
    "session_attendance_percentage",
)


def _batch_row_items(lake):
    (row,) = rows(lake.warehouse.read(BATCHES))
    return row.items()


def test_one_session_with_two_students(lake):
    lake.land(
        "attendance_marks",
        [
            attendance_mark(100, student_rating="4"),
            attendance_mark(101, "A", student_rating="0"),
        ],
    )
    run = collect_attendance(lake.context)
    assert lake.stored(
        SESSIONS, "session_number", "is_session_conducted", *METRIC_COLUMNS
    ) == [(1, True, 1, 1, 0, 2, 50.0)]
    expected_summary = {
        "total_students_enrolled": 2,
        "attendance_percentage": 50.0,
        "average_rating": 4.0,
        "retention_percentage": 100.0,
        "attendance_drop": 0,
        "pipeline_run_id": run.id,
    }
    assert _batch_row_items(lake) >= expected_summary.items()
    assert (run.status, run.rows_read, run.rows_written) == ("SUCCESS", 2, 2)


def test_future_session_lowers_attendance_percentage_but_not_retention(lake):
    timetable = [
        (10, "01 Jul 2026", "PPPP"),
        (9, "02 Jul 2026", "PPAL"),
        (8, "01 Dec 2026", "----"),
    ]
    lake.land(
        "attendance_marks",
        [
            attendance_mark(student_id, status, session_id, class_date=class_date)
            for session_id, class_date, statuses in timetable
            for student_id, status in enumerate(statuses)
        ],
    )
    collect_attendance(lake.context)
    assert lake.stored(SESSIONS, "session_number", *METRIC_COLUMNS) == [
        (1, 4, 0, 0, 4, 100.0),
        (2, 2, 1, 1, 4, 50.0),
        (3, 0, 0, 0, 0, None),
    ]
    expected_summary = {
        "attendance_percentage": 50.0,
        "average_class_attendance": 3.0,
        "last_class_date": date(2026, 7, 2),
        "retention_percentage": 50.0,
        "attendance_drop": 2,
    }
    assert _batch_row_items(lake) >= expected_summary.items()


def test_session_numbering_breaks_start_time_ties_by_numeric_id(lake):
    lake.land(
        "attendance_marks",
        [attendance_mark(1, "P", session=10), attendance_mark(1, "A", session=9)],
    )
    collect_attendance(lake.context)
    assert lake.stored(SESSIONS, "session_number", "session_id") == [
        (1, "9"),
        (2, "10"),
    ]
    assert (
        _batch_row_items(lake)
        >= {"retention_percentage": None, "attendance_drop": -1}.items()
    )


def test_conflicting_marks_are_reported_and_counted_under_both_statuses(lake):
    marks_df = lake.land(
        "attendance_marks",
        [
            attendance_mark(1),
            attendance_mark(1, class_date="1 JUL 2026"),
            attendance_mark(1, "A"),
        ],
    )
    assert values(marks.mark_conflicts(marks_df)) == [(1, 500, 2, ["A", "P"])]
    collect_attendance(lake.context)
    assert lake.stored(SESSIONS, *METRIC_COLUMNS) == [(1, 1, 0, 1, 100.0)]


def test_missing_present_code_fails_job_and_writes_only_status_counts(lake):
    marks_df = lake.land(
        "attendance_marks",
        [attendance_mark(1, "Present", student_rating="0"), attendance_mark(None)],
    )
    assert values(marks.code_guard(marks_df)) == [(2, 1, ["Present"], "fail")]
    with pytest.raises(MissingPresentCode, match=catalog.STATUS_CODES.name):
        collect_attendance(lake.context)
    tables = (
        table
        for spec in catalog.TABLES.values()
        for table in lake.warehouse.parts(spec)
    )
    assert [table.spec for table in tables if table.exists()] == [catalog.STATUS_CODES]
    assert lake.runs("status", "error_category") == [("FAILED", "MissingPresentCode")]

    rules = AttendanceRules(present="Present", zero_rating_is_missing=False)
    collect_attendance(lake.context.with_settings(attendance=rules))
    assert (
        _batch_row_items(lake)
        >= {"total_present_marks": 1, "average_rating": 0.0}.items()
    )


def test_status_counts_for_rejected_extract_include_every_code(lake):
    lake.land(
        "attendance_marks",
        [
            attendance_mark(student_id, f"{student_id % 30:02}")
            for student_id in range(60)
        ],
    )
    with pytest.raises(MissingPresentCode, match="the 30 codes"):
        collect_attendance(lake.context)
    assert lake.stored(catalog.STATUS_CODES) == [
        (f"{code:02}", 2) for code in range(30)
    ]


def test_rerun_on_unchanged_input_is_idempotent(lake):
    lake.land(
        "attendance_marks",
        [
            attendance_mark(1),
            attendance_mark(1),
            attendance_mark(2, session=501),
            attendance_mark(None),
        ],
    )
    for _ in range(2):
        collect_attendance(lake.context)
    assert lake.runs("rows_read", "rows_written", "rows_rejected") == [
        (4, 3, 1),
        (4, 0, 1),
    ]


def test_session_column_is_configurable(lake):
    lake.land(
        "attendance_marks",
        [
            attendance_mark(1, course_id=8),
            attendance_mark(2, course_id=9),
            attendance_mark(3),
        ],
    )
    rules = AttendanceRules(session_column="course_id")
    assert (
        collect_attendance(lake.context.with_settings(attendance=rules)).rows_rejected
        == 1
    )
    assert lake.stored(SESSIONS, "session_id", "present_count") == [("8", 1), ("9", 1)]


def test_empty_window_succeeds(lake):
    marks_df = lake.land(
        "attendance_marks", [attendance_mark(1, report_day=date(2025, 1, 1))]
    )
    assert collect_attendance(lake.context).status == "SUCCESS"
    assert lake.stored(SESSIONS) == lake.stored(BATCHES) == []
    assert values(marks.code_guard(marks_df.limit(0))) == [(0, 0, [], "empty")]


def test_summaries_are_stored_per_window_and_session_upserts_preserve_audit_columns(
    lake,
):
    lake.land("attendance_marks", [attendance_mark(1)])
    first_run = collect_attendance(lake.context)
    lake.land(
        "attendance_marks",
        [
            attendance_mark(n, report_day=date(2026, 8, 1), received_at=at(9))
            for n in (2, 3)
        ],
    )
    collect_attendance(lake.context.with_settings(window_start=date(2026, 8, 1)))
    assert lake.stored(SESSIONS, "present_count", "pipeline_run_id", "received_at") == [
        (2, first_run.id, at(0).replace(tzinfo=None))
    ]
    assert lake.stored(BATCHES, "summary_window_start", "total_students_enrolled") == [
        (date(2026, 1, 1), 1),
        (date(2026, 8, 1), 2),
    ]
    window_starts = [
        json.loads(checkpoint)["summary_window_start"]
        for (checkpoint,) in lake.runs("checkpoint_after")
    ]
    assert window_starts == ["2026-01-01", "2026-08-01"]


def test_fallbacks_apply_only_to_columns_missing_from_all_files(lake):
    legacy_marks = [
        attendance_mark(1, session=1),
        attendance_mark(2, session=2),
        attendance_mark(3, class_id=None),
    ]
    lake.land(
        "attendance_marks",
        legacy_marks,
        without=("attendance_id", "student_batch_status"),
    )
    assert collect_attendance(lake.context).notes["fallbacks"] == [
        "classes_stand_in_for_sessions",
        "all_students_count_as_active",
    ]
    assert lake.stored(SESSIONS, "session_id", "present_count") == [("70", 2)]

    lake.land("attendance_marks", [attendance_mark(4)])
    assert marks.describe_fallbacks(lake.landing.marks()) == []


def test_cleaning_stores_or_rejects_each_mark_exactly_once(lake):
    dirty_marks = [
        attendance_mark(1),
        attendance_mark(1),
        attendance_mark(None),
        attendance_mark(None),
        attendance_mark(2, class_date="TBD"),
    ]
    lake.land(
        "attendance_marks",
        [*dirty_marks, attendance_mark(3, student_batch_status="active")],
    )
    clean_marks(lake.context)
    clean_marks(lake.context)
    assert lake.stored(catalog.CLEAN_MARKS, "mark_seq", "class_date") == [
        (1, date(2026, 7, 1))
    ]
    assert lake.stored(catalog.REJECTED_RECORDS, "source_reference", "reason_code") == [
        ("2", "duplicate"),
        ("3", "missing_key"),
        ("4", "duplicate"),
        ("5", "bad_class_date"),
        ("6", "inactive_student"),
    ]


def test_absence_streaks_span_session_chunks(lake):
    rng = Random(5)
    histories = ["".join(rng.choices("AAAAAPL-", k=20)) for _ in range(40)] + [
        "A" * 20,
        "-" * 20,
    ]
    marks_df = lake.land(
        "attendance_marks",
        [
            attendance_mark(n, status, s)
            for n, history in enumerate(histories)
            for s, status in enumerate(history)
        ],
    )
    valid_df = marks.usable_marks(marks_df)
    profiles_df = engagement.student_profiles(
        valid_df, date(2026, 9, 30), sessions_per_stretch=3
    )
    streaks_by_student = [
        history.replace("-", "").replace("L", "P").split("P") for history in histories
    ]
    assert values(
        profiles_df, "student_id", "longest_absence_streak", "current_absence_streak"
    ) == [
        (student_id, max(map(len, streaks)), len(streaks[-1]))
        for student_id, streaks in enumerate(streaks_by_student)
    ]


def test_default_window_is_yesterday_in_ist():
    assert Settings(now=at(18 * 3_600 + 1_799)).window == (date(2026, 8, 31),) * 2
    assert Settings(now=at(18 * 3_600 + 1_800)).window == (date(2026, 9, 1),) * 2


def test_window_start_defaults_to_lookback_from_window_end():
    end = date(2026, 3, 1)
    assert Settings(window_end=end, lookback_days=3).window == (date(2026, 2, 27), end)
    with pytest.raises(ConfigurationError):
        Settings(lookback_days=0)
