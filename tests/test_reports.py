"""Test reports against hand-computed expected rows. All personal data is synthetic."""

from datetime import UTC, date, datetime

import pytest

from cohortlake.errors import ConfigurationError
from cohortlake.jobs.reports import REPORTS
from cohortlake.plans import audit
from cohortlake.warehouse import catalog
from tests.builders import at, attendance_mark, purchase_event, api_response, naive_at
from tests.compare import values

SECONDS_PER_DAY = 86_400


@pytest.fixture
def store(spark, lake):
    """Return a helper that upserts rows with a subset of columns into a warehouse table."""

    def upsert_rows(spec, columns, *rows):
        schema = ", ".join(f"{name} {spec.types[name]}" for name in columns.split())
        lake.warehouse.table(spec).upsert(spark.createDataFrame(list(rows), schema))

    return upsert_rows


@pytest.fixture
def report(lake):
    def run_report(name, columns="", **settings):
        return values(
            REPORTS[name](lake.context.with_settings(**settings)), *columns.split()
        )

    return run_report


def _land_job_runs(lake, *rows, **defaults):
    columns = (
        "run_id",
        "pipeline_name",
        "status",
        "started_at",
        "rows_read",
        "rows_rejected",
    )
    return lake.land("job_runs", [defaults | dict(zip(columns, row)) for row in rows])


def test_latest_runs_orders_by_start_time_then_run_id(lake):
    runs_df = _land_job_runs(
        lake,
        ("z", "job", "SUCCESS", at(0), 5),
        ("a", "job", "SUCCESS", at(9), 6),
        ("b", "job", "RUNNING", at(9), None),
        ("b", "job", "RUNNING", at(9), None),
        ("c", "Job", "FAILED", at(1), 0),
    )
    actual = values(
        audit.latest_runs(runs_df), "pipeline_name", "run_id", "status", "rows_read"
    )
    assert actual == [("Job", "c", "FAILED", 0), ("job", "b", "RUNNING", None)]


def test_failure_streak_ends_only_on_success(lake):
    statuses = [
        "FAILED",
        "CANCELLED",
        "failed",
        "FAILED",
        "SUCCESS",
        "SUCCESS",
        "FAILED",
    ]
    rows = [
        (f"r{second}", "job", status, at(second))
        for second, status in enumerate(statuses)
    ]
    assert values(audit.failure_streaks(_land_job_runs(lake, *rows, rows[0]))) == [
        ("r0", "job", naive_at(0), 2, naive_at(4)),
        ("r6", "job", naive_at(6), 1, None),
    ]


def test_rejected_growth_computes_daily_running_total(lake):
    runs_df = _land_job_runs(
        lake,
        ("a", "job", "SUCCESS", at(0), 10, 1),
        ("a", "job", "SUCCESS", at(0), 10, 1),
        ("b", "job", "FAILED", at(SECONDS_PER_DAY - 1), -4, 3),
        ("c", "job", "RUNNING", at(2 * SECONDS_PER_DAY), None, 2),
    )
    assert values(audit.rejected_growth(runs_df)) == [
        ("job", date(2026, 9, 1), 2, 10, 4, 0.4, 4),
        ("job", date(2026, 9, 3), 1, 0, 2, None, 6),
    ]


def test_run_is_abandoned_when_later_run_of_same_job_ends(lake):
    runs_df = _land_job_runs(
        lake,
        ("lost", "job", "RUNNING", at(0)),
        ("ended", "job", "FAILED", at(5)),
        ("beside", "job", "RUNNING", at(5)),
        ("alone", "other", "SCHEDULED", at(0)),
    )
    assert values(audit.abandoned_runs(runs_df), "run_id") == [("lost",)]


def test_request_reliability_detects_failure_after_success(lake, report):
    statuses = {
        "expired": [200, 401],
        "slow": [500, 429, 200, 200],
        "down": [200, None, 503],
    }
    pages = [
        api_response("students", k, http_status=s)
        for k, codes in statuses.items()
        for s in codes
    ]
    lake.land("api_pages", pages)
    assert report("api_request_reliability") == [("students", 6, 9, 3, 1, 1, 1)]


def test_field_inventory_reports_type_changes(lake, report):
    fetches = [
        [{"user_id": 1}, {"user_id": 2.5}],
        [{"user_id": "3", "tags": None}, {"user_id": 4}],
    ]
    pages = [
        api_response("students", "1", records, received_at=at(n))
        for n, records in enumerate(fetches)
    ]
    lake.land(
        "api_pages",
        [*pages, api_response("students", "1", [{"x": 1}], http_status=500)],
    )
    assert report("api_field_inventory") == [
        ("students", "tags", "null", 1, naive_at(1), naive_at(1)),
        ("students", "user_id", "number", 3, naive_at(0), naive_at(1)),
        ("students", "user_id", "string", 1, naive_at(1), naive_at(1)),
    ]


def test_legacy_payload_changes_reports_only_content_changes(lake, report):
    copied_payloads = ['{"a":1,"b":2}', '{"a":1}', "junk"]
    current_payloads = enumerate(['{"b": 2, "a": 1}', '{"a":2}', "junk", "new"])
    source = {"legacy_source_database": "old"}
    lake.land(
        "webhook_events",
        [
            source | {"legacy_source_id": n, "raw_payload": text}
            for n, text in enumerate(copied_payloads)
        ],
    )
    lake.land(
        "legacy_events",
        [
            {"source_database": "old", "legacy_id": n, "raw_payload": text}
            for n, text in current_payloads
        ],
    )
    assert report("legacy_payload_changes", "legacy_source_id") == [(1,)]


def test_reverted_content_creates_new_catalogue_version(lake, report):
    open_ = {"Bundle id": 7, "Status": "Ongoing"}
    closed = {"Bundle id": 7, "Status": " Done"}
    fetches = [
        [open_],
        [dict(reversed(open_.items()))],
        [],
        [open_, closed],
        [open_, {"x": 1}],
    ]
    pages = [
        api_response("catalogue", "1", records, received_at=at(n))
        for n, records in enumerate(fetches)
    ]
    lake.land("api_pages", pages)
    columns = "bundle_id version_number catalogue_status valid_from valid_to"
    assert report("catalogue_change_history", columns) == [
        ("7", 1, "Ongoing", naive_at(0), naive_at(3)),
        ("7", 2, " Done", naive_at(3), naive_at(4)),
        ("7", 3, "Ongoing", naive_at(4), None),
    ]


def test_links_batches_from_arrays_and_comma_separated_strings(lake, report):
    links = {"9": ["010", None], "11": "10.0, 12", "5": [5]}
    pages = [
        api_response("classes", k, [{"associated_masterbatches": v}])
        for k, v in links.items()
    ]
    lake.land("api_pages", pages)
    assert report("linked_batch_groups") == [
        ("10", "10", 4),
        ("11", "10", 4),
        ("12", "10", 4),
        ("5", "5", 1),
        ("9", "10", 4),
    ]


def test_links_accounts_by_email_or_phone_with_at_least_seven_digits(store, report):
    store(
        catalog.SILVER_STUDENTS,
        "user_id email primary_contact_number",
        ("2", "a@example.org", None),
        ("10", "a@example.org", "5550100"),
        ("3", None, "5550100"),
        ("4", None, "555010"),
        ("5", None, "555010"),
    )
    assert report("duplicate_student_groups") == [
        ("10", "10", 3),
        ("2", "10", 3),
        ("3", "10", 3),
        ("4", "4", 1),
        ("5", "5", 1),
    ]


def test_catalogue_build_comparison_is_null_safe(store, report):
    columns = "batch_id bundle_id is_latest_batch final_status bundle_enrollment_count"
    shared_row = (None, "1", True, None, 0)
    catalogue_rows = ("a", "2", True, "", 5), ("b", "2", False, "", 5)
    store(catalog.BRONZE_COURSE_CATALOGUE, columns, shared_row, *catalogue_rows)
    merge_rows = ("a", "2", True, "", 6), ("c", "3", True, "x", 1)
    store(catalog.BRONZE_COURSE_BATCH_MERGE, columns, shared_row, *merge_rows)
    assert report("catalogue_build_differences") == [
        ("a", "2", "changed", True, True, "", "", 5, 6),
        ("b", "2", "only_catalogue", False, None, "", None, 5, None),
        ("c", "3", "only_merge", None, True, None, "x", None, 1),
    ]


def test_revenue_aggregates_latest_purchases_by_ist_month(lake, report):
    march_start_ist = int(datetime(2026, 2, 28, 18, 30, tzinfo=UTC).timestamp())
    fields = {
        "enrollment_date": march_start_ist,
        "bundle_id": 7,
        "currency": "INR",
        "user_id": 1,
    }
    lake.land(
        "webhook_events",
        [
            purchase_event(1, 5, final_price=40, discount=2, **fields),
            purchase_event(1, 0, final_price=99, **fields),
            purchase_event(2, 0, final_price="junk", **fields),
            purchase_event(3, 0),
        ],
    )
    assert report("monthly_enrollment_revenue") == [
        (date(2026, 3, 1), "7", "INR", 2, 1, 1, 40.0, 2.0),
        (None, None, None, 1, 0, 1, 0.0, 0.0),
    ]


def test_enrollment_source_conflicts_include_null_mismatches(lake, store, report):
    columns = "enrollment_id user_id email enrollment_expiration_date"
    report_rows = ("1", "5", "a@example.org", date(2026, 1, 2)), ("2", "9", None, None)
    store(catalog.SILVER_ENROLLMENT_REPORTS, columns, *report_rows)
    purchases = [
        purchase_event(1, user_id=5),
        purchase_event(1, user_id=6, email="A@example.org"),
    ]
    lake.land("webhook_events", purchases)
    assert report("enrollment_source_conflicts") == [
        ("1", "enrollment_expiration_date", "2026-01-02", None),
        ("1", "user_id", "5", "6"),
    ]


def test_deduplicates_installments_keeping_latest_amount(lake, report):
    lake.land(
        "webhook_events",
        [
            purchase_event(1, 0, installment_name="first", installment_amount=10),
            purchase_event(1, 9, installment_name=" first", installment_amount=30.125),
            purchase_event(1, 4, installment_name="second", installment_amount=50),
            purchase_event(1, 5, installment_name="second"),
            purchase_event(1, 9, final_price=20, currency="INR", installment_amount=7),
            purchase_event(2, 0, final_price=5),
            purchase_event(3, 1, installment_name="only"),
        ],
    )
    assert report("installment_balances") == [
        ("1", None, None, "INR", 20.0, 2, 1, 30.12, -10.12, naive_at(4)),
        ("3", None, None, None, None, 1, 1, 0.0, None, naive_at(1)),
    ]


def test_contiguous_renewal_is_not_counted_as_access_gain_or_loss(store, report):
    def january(day):
        return date(2026, 1, day)

    store(
        catalog.SILVER_ENROLLMENTS,
        """enrollment_id bundle_id user_id enrollment_day enrollment_expiration_date
        enrollment_status""",
        ("1", "b", "renews", date(2025, 1, 1), january(1), None),
        ("2", "b", "renews", january(2), None, None),
        ("3", "b", "renews", january(2), january(3), None),
        ("4", "b", "returns", date(2025, 1, 1), date(2025, 12, 31), "ACTIVE"),
        ("5", "b", "returns", january(2), january(3), None),
        ("6", "b", "cancels", january(1), None, "CANCELLED"),
        ("7", "c", "reversed", january(3), january(2), None),
    )
    assert report("daily_course_access", window_end=january(4)) == [
        ("b", january(1), 1, 0, 1),
        ("b", january(2), 2, 1, 0),
        ("b", january(3), 2, 0, 0),
        ("b", january(4), 1, 0, 1),
        *(("c", january(day), 0, 0, 0) for day in range(1, 5)),
    ]


def test_still_attending_counts_students_through_last_present_session(lake, report):
    present_by_session = {500: [1], 501: [1, 2], 502: [], 503: [3]}
    marks = [
        attendance_mark(student, session=session)
        for session, students in present_by_session.items()
        for student in students
    ]
    other_marks = [
        attendance_mark(1, "A", 502),
        attendance_mark(4, "L", 503),
        attendance_mark(5, session=504, class_date="01 Dec 2026"),
    ]
    lake.land("attendance_marks", [*marks, *other_marks])
    columns = "session_number present_count retention_percentage still_attending"
    assert report("batch_retention_curve", columns) == [
        (1, 1, 100.0, 3),
        (2, 2, 200.0, 3),
        (3, 0, 0.0, 1),
        (4, 1, 100.0, 1),
    ]


def test_session_is_attributed_to_first_non_null_teacher(lake, report):
    rated_mark = attendance_mark(1, student_rating="2")
    lake.land(
        "attendance_marks",
        [
            rated_mark,
            rated_mark | {"class_date": "1 Jul 2026"},
            attendance_mark(2, "L", teacher_id=8, student_rating="5"),
            attendance_mark(3, "A", teacher_id=9, student_rating="0.0"),
            attendance_mark(1, session=501, teacher_id=8, batch_id=2),
            attendance_mark(4, "-", 502),
            attendance_mark(4, session=503, teacher_id=8, class_date="01 Oct 2026"),
        ],
    )
    assert report("teacher_monthly_load") == [
        (8, date(2026, 7, 1), 2, 0, 2, 2, 50.0, 3.5),
        (None, date(2026, 7, 1), 1, 1, 1, 0, None, None),
    ]


def test_requests_without_output_rows_are_pending(lake, store, report):
    store(catalog.BRONZE_COURSE_CATALOGUE, "batch_id", ("1",), ("02",), ("3",), (None,))
    store(
        catalog.BRONZE_CLASS_LOOKUP,
        "batch_id class_id",
        ("1", "70.0"),
        ("1", "71"),
        ("3", None),
    )
    store(catalog.BRONZE_CLASS_SESSIONS, "session_id class_id", ("s", "71"))
    store(catalog.BRONZE_STUDENTS, "user_id", ("5",), ("6",), ("NA",))
    failed_response = api_response("course_enrollments", "6", http_status=500)
    successful_responses = [
        api_response("sessions", "70"),
        api_response("course_enrollments", "5"),
    ]
    lake.land("api_pages", [*successful_responses, failed_response, failed_response])
    assert report("pending_requests") == [
        ("classes", "2", 0),
        ("course_enrollments", "6", 2),
        ("sessions", "70", 1),
    ]


def test_missing_class_sessions_uses_ist_midnight_request_bounds(store, report):
    lookup = [
        ("1", "70", 2),
        ("2", "070", 3),
        ("1", "71", None),
        ("1", "72", 1),
        ("1", "73", -1),
    ]
    store(catalog.BRONZE_CLASS_LOOKUP, "batch_id class_id total_classes", *lookup)
    sessions = ("a", "70", date(2026, 2, 1)), ("b", "70", None), ("c", "72", None)
    store(catalog.BRONZE_CLASS_SESSIONS, "session_id class_id class_date", *sessions)
    bounds = (1_767_205_800, 1_798_655_400)
    assert report("missing_class_sessions") == [
        ("70", "partial", 3, 2, 1, date(2026, 2, 1), *bounds),
        ("71", "pending", None, 0, None, None, *bounds),
        ("73", "pending", -1, 0, 0, None, *bounds),
    ]
    for invalid_start in (None, "yesterday"):
        with pytest.raises(ConfigurationError):
            report("missing_class_sessions", window_start=invalid_start)


def test_missing_days_exclude_days_covered_by_other_listings(lake, report):
    window = {
        "job_name": "enrollment_reports",
        "start_date": "1-1-2026",
        "chunk_days": 5,
    }
    overrides = [{"org_id": 1, "end_date": "15-1-2026"}, {"end_date": "2-1-2026"}]
    lake.land("collection_windows", [window | override for override in overrides])
    complete_ranges = [
        "01-01-2026..05-01-2026",
        "04-01-2026..07-01-2026",
        "15-01-2026..11-01-2026",
    ]
    pages = [
        api_response("enrollment_reports", f"1:{date_range}")
        for date_range in complete_ranges
    ]
    incomplete_listing = api_response(
        "enrollment_reports", "1:06-01-2026..10-01-2026", more=True
    )
    lake.land("api_pages", [*pages, incomplete_listing])
    columns = "window_id chunk_number status responses missing_days first_missing_day"
    assert report("missing_report_chunks", columns) == [
        (1, 2, "incomplete", 1, 3, date(2026, 1, 8)),
        (1, 3, "never_fetched", 0, 5, date(2026, 1, 11)),
        (2, 1, "never_fetched", 0, 2, date(2026, 1, 1)),
    ]


def test_crosscheck_compares_attendance_sources_without_merging(store, report):
    marks = [("1", "a", 5), ("1", "b", 5), ("1", "c", 5), ("1", "d", 5)]
    totals = [("1", "a", 5), ("1", "b", 3), ("1", "c", None), (None, "d", 5)]
    store(
        catalog.SILVER_SESSION_ATTENDANCE, "batch_id session_id present_count", *marks
    )
    store(
        catalog.SILVER_CLASS_SESSIONS,
        "master_batch_id session_id present_count",
        *totals,
    )
    assert report("attendance_source_crosscheck") == [
        ("1", "a", 5, 5, 0, "agree"),
        ("1", "b", 5, 3, -2, "differ"),
        ("1", "c", 5, None, None, "differ"),
        ("1", "d", 5, None, None, "marks_only"),
        (None, "d", None, 5, None, "totals_only"),
    ]


def test_overviews_avoid_double_counting_and_reference_check_finds_orphan_keys(
    store, report
):
    store(catalog.SILVER_STUDENTS, "user_id name", ("1", "Asha"), ("2", "Ravi"))
    courses = (
        ("a", "a", "7", "Veda"),
        ("b", "b", "7", "Gita"),
        ("only", None, "8", None),
    )
    store(catalog.SILVER_COURSES, "course_key batch_id bundle_id bundle_name", *courses)
    store(
        catalog.SILVER_ENROLLMENTS,
        "enrollment_id user_id bundle_id has_webhook_transaction enrollment_day enrollment_date",
        ("e1", "1", "7", True, None, at(0)),
        ("e2", "1", "7", False, date(2026, 9, 5), at(-9 * SECONDS_PER_DAY)),
        ("e3", "01", "9", False, None, None),
        ("e4", None, "9", False, None, None),
    )
    classes = ("1", "70", 3, 1), ("1", "71", 2, None)
    columns = "user_id class_id present_count absent_count"
    store(catalog.SILVER_COURSE_ENROLLMENTS, columns, *classes)
    store(catalog.SILVER_CLASS_LOOKUP, "batch_id class_id", ("a", "70"))
    store(
        catalog.SILVER_SESSION_ATTENDANCE, "batch_id session_id", ("a", "s"), ("x", "t")
    )
    columns = (
        "batch_id bundle_id total_present_marks total_absent_marks retention_percentage"
    )
    store(
        catalog.SILVER_BATCH_ATTENDANCE,
        columns,
        ("a", "7", 10, 1, 50.0),
        ("b", "7", 5, 2, None),
    )

    assert report("bundle_scorecard") == [
        ("7", "Gita", 2, 2, 1, 15, 3, 50.0),
        ("8", None, 0, 0, 0, 0, 0, None),
    ]
    assert report("student_overview") == [
        ("1", "Asha", None, 2, 1, 1, date(2026, 9, 1), 2, 5, 1),
        ("2", "Ravi", None, 0, 0, 0, None, 0, 0, 0),
    ]
    assert report("check_silver_references") == [
        ("enrollment_bundle", "9", 2),
        ("enrollment_user", "01", 1),
        ("session_batch", "x", 1),
        ("student_class", "71", 1),
    ]
