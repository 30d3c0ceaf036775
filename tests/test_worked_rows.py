"""Test queries on small datasets against hand-computed expected rows."""

from datetime import date

from cohortlake.queries import attendance, events, overviews, people
from tests.builders import at, attendance_mark, queue_file, api_response, naive_at
from tests.compare import values


def test_course_enrollments_keep_latest_class_totals_per_roster_student(spark, lake):
    totals = [
        {"class_id": 7, "present": 1},
        {"class_id": 7, "present": "4.9", "absent": "", "email": " Asha@Example.org"},
        {"class_id": " 8", "present": 2**31},
        {"present": 3},
    ]
    pages = [
        api_response("students", "1", [{"user_id": 1}, {"user_id": "NA"}]),
        api_response("students", "1", page=2),
        *(
            api_response("course_enrollments", user_id, totals)
            for user_id in ("1", "NA", "stranger")
        ),
    ]
    lake.land("api_pages", pages)
    columns = "user_id", "class_id", "present_count", "absent_count", "email"
    assert values(
        people.collect_course_enrollments(spark, lake.landing.root), *columns
    ) == [
        ("1", " 8", 2**31, None, None),
        ("1", "7", 4, None, " Asha@Example.org"),
    ]
    assert values(
        people.silver_course_enrollments(spark, lake.landing.root), *columns
    ) == [
        ("1", "7", 4, None, "asha@example.org"),
        ("1", "8", None, None, None),
    ]


def test_oldest_pending_returns_first_100_files_by_name(spark, lake):
    pending = [
        queue_file(f"{number:03}", b"x" * number) for number in range(102, 0, -1)
    ]
    lake.land("retry_queue", [*pending, queue_file("000", state="processing")])
    assert values(events.retry_oldest_pending(spark, lake.landing.root)) == [
        (f"{number:03}", number, number, naive_at(0)) for number in range(1, 101)
    ]


def test_legacy_extract_schema_counts_all_students_by_class(spark, lake):
    marks = [
        attendance_mark(1),
        attendance_mark(2, "A", 501, student_batch_status="Archived"),
        attendance_mark(1, class_id=71),
    ]
    lake.land(
        "attendance_marks", marks, without=("attendance_id", "student_batch_status")
    )
    sessions_df = attendance.collect_attendance_sessions(spark, lake.landing.root)
    assert values(sessions_df, "session_id", "present_count", "total_marked") == [
        ("70", 1, 2),
        ("71", 1, 1),
    ]


def test_attendance_is_covered_by_any_enrollment_with_inclusive_date_bounds(
    spark, lake
):
    def build_enrollment(user_id, start_date, end_date=None, **overrides):
        dates = {"enrollment_day": start_date, "enrollment_expiration_date": end_date}
        return {"user_id": user_id, "bundle_id": 5} | dates | overrides

    enrollments = [
        build_enrollment(1, "2-7-2026", "3-7-2026"),
        build_enrollment(1, "3-7-2026", "3-7-2026"),
        build_enrollment(1, "1-7-2026", enrollment_status="cancelled"),
        build_enrollment(1, None),
        build_enrollment(2, "1-7-2026"),
        build_enrollment(3, "1-7-2026", bundle_id=6),
    ]
    report_rows = [row | {"enrollment_id": i} for i, row in enumerate(enrollments)]
    lake.land("api_pages", [api_response("enrollment_reports", "1", report_rows)])
    lake.land("webhook_events", [])
    codes_by_student = {1: "PPLPP", 2: "PPPPP", 3: "ALAAA"}
    marks = [
        attendance_mark(student, code, day, class_date=f"{day} Jul 2026", bundle_id=5)
        for student, codes in codes_by_student.items()
        for day, code in enumerate(codes, 1)
    ]
    future_mark = attendance_mark(1, session=9, class_date="1 Oct 2026")
    no_course_mark = attendance_mark(4, batch_id=2)
    lake.land("attendance_marks", [*marks, marks[0], future_mark, no_course_mark])
    assert values(
        overviews.attendance_without_enrollment(spark, lake.landing.root)
    ) == [
        ("1", "1", "5", 4, 5, 3, date(2026, 7, 1), date(2026, 7, 5)),
        ("1", "3", "5", 0, 1, 1, date(2026, 7, 2), date(2026, 7, 2)),
    ]
