"""Tests for the collection jobs and their Silver tables, using synthetic API responses."""

import json
from datetime import date, datetime

import pytest

from cohortlake.errors import EmptySource
from cohortlake.jobs import collect, promote, responses
from cohortlake.jobs.base import run_jobs
from cohortlake.plans import raw
from cohortlake.sources.listings import scan_listings
from cohortlake.sources.resources import RESOURCES
from cohortlake.warehouse import catalog
from tests.builders import at, course, purchase_event, api_response, naive_at
from tests.compare import values


def _catalogue_response(**statuses):
    records = [
        {"Bundle id": int(name[1:]), "Status": status}
        for name, status in statuses.items()
    ]
    return api_response("catalogue", "1", records)


def _land_one_batch(lake):
    lake.land("excluded_batches", [])
    batches_response = api_response(
        "batches", "1:0", [course(20, "B", {"class_id": 201}, {"class_id": "202.0"})]
    )
    lake.land("api_pages", [_catalogue_response(b20="Ongoing"), batches_response])


def test_listing_scan_stops_at_first_missing_invalid_or_final_page(lake):
    records = [{"enrollment_id": 1}]
    pages_df = lake.land(
        "api_pages",
        [
            api_response("enrollment_reports", "past end", records),
            api_response("enrollment_reports", "past end", records, page=2),
            api_response("enrollment_reports", "gap", records, more=True),
            api_response("enrollment_reports", "gap", records, page=3),
            api_response("enrollment_reports", "mixed", [*records, "x"]),
            api_response("students", "retried", records),
            api_response("students", "retried", records * 2),
            api_response("students", "retried", records * 3, http_status=503),
            api_response("students", "retried", page=2),
            api_response(
                "catalogue", "refused", body='{"code": "6002", "response": []}'
            ),
            api_response("sessions", "lenient", [*records, 1]),
        ],
    )
    status_df = scan_listings(pages_df, *RESOURCES).verdicts()
    assert values(status_df, "request_key", "status", "stop_page", "record_count") == [
        ("gap", "missing_page", 2, 1),
        ("lenient", "complete", 1, 1),
        ("mixed", "bad_page", 1, 0),
        ("past end", "complete", 1, 1),
        ("refused", "missing_page", 1, 0),
        ("retried", "complete", 2, 2),
    ]


def test_catalogue_build_by_id(lake):
    lake.land("excluded_batches", [{"batch_id": 12458}])
    newer_batch = {"class_id": 201, "start_date": 2_000_000_000, "admitted_students": 5}
    older_batch = {"class_id": 202, "start_date": 1_000_000_000, "admitted_students": 3}
    lake.land(
        "api_pages",
        [
            _catalogue_response(b20="Ongoing", b99="Upcoming"),
            api_response("batches", "1:0", [course(20, "B", newer_batch)]),
            api_response("batches", "1:1", [course(99, "C", {"class_id": 7})]),
            api_response(
                "batches",
                "1:3",
                [course(20, "B", older_batch), course(55, "X", {"class_id": 12458})],
            ),
        ],
    )
    for _ in range(2):
        collect.collect_course_catalogue(lake.context)
    columns = "batch_id bundle_id has_batch is_latest_batch final_status bundle_enrollment_count"
    assert lake.stored(catalog.BRONZE_COURSE_CATALOGUE, *columns.split()) == [
        ("201", "20", True, True, "Ongoing", 8),
        ("202", "20", True, False, "Completed", 8),
        (None, "99", False, True, "Upcoming", 0),
    ]


def test_catalogue_build_by_name_and_silver_promotion(lake):
    lake.land(
        "api_pages",
        [
            _catalogue_response(b3="Completed", b4="Upcoming"),
            api_response(
                "batches",
                "1:0",
                [course(1, "One", {"class_id": 11, "class_name": "Test Batch A"})],
            ),
            api_response("batches", "1:3", [course(3, "Contest", {"class_id": 9})]),
            api_response(
                "batches",
                "1:1",
                [
                    course(2, "Demo Bundle", {"class_id": 22}),
                    course(3, "Contest", {"class_id": 10}),
                ],
            ),
        ],
    )
    run_jobs(lake.context, [promote.silver_courses])
    assert lake.stored(
        catalog.BRONZE_COURSE_BATCH_MERGE, "batch_id", "is_latest_batch"
    ) == [
        ("10", True),
        ("9", False),
        (None, True),
    ]
    assert lake.stored(
        catalog.SILVER_COURSES, "course_key", "is_latest_batch", "final_status"
    ) == [
        ("9", False, "Completed"),
        ("catalogue-only:4", True, "Upcoming"),
    ]


@pytest.mark.parametrize(
    "pages",
    [
        [
            _catalogue_response(),
            api_response("batches", "1:0", [course(1, "A", {"class_id": 1})]),
        ],
        [
            _catalogue_response(b1="Ongoing"),
            api_response("batches", "1:0", [course(1, "A")]),
        ],
    ],
    ids=["no catalogue records", "no batches"],
)
def test_catalogue_build_fails_when_either_source_is_empty(lake, pages):
    lake.land("api_pages", pages)
    with pytest.raises(EmptySource):
        collect.collect_course_batch_merge(lake.context)
    assert not lake.warehouse.table(catalog.BRONZE_COURSE_BATCH_MERGE).exists()


def test_class_lookup_skips_processed_batches_and_retries_failures(lake):
    _land_one_batch(lake)
    lake.land(
        "api_pages",
        [
            api_response("classes", "201"),
            api_response("classes", "202", http_status=503),
        ],
    )
    first_run = run_jobs(lake.context, [collect.collect_class_lookup])[-1]
    assert (first_run.status, first_run.error_category) == (
        "FAILED",
        "IncompleteListing",
    )
    assert lake.stored(catalog.REJECTED_RECORDS, "source_reference", "reason_code") == [
        ("classes/202/1", "missing_page")
    ]

    class_records = [{"class_id": 7, "associated_masterbatches": [1, None, "x"]}]
    lake.land(
        "api_pages",
        [api_response("classes", key, class_records) for key in ("201", "202", "999")],
    )
    assert collect.collect_class_lookup(lake.context).status == "SUCCESS"
    columns = ("batch_id", "class_id", "associated_masterbatches")
    assert lake.stored(catalog.BRONZE_CLASS_LOOKUP, *columns) == [
        ("201", None, None),
        ("202", "7", "1,x"),
    ]


def test_class_sessions_are_numbered_per_requested_class(lake):
    _land_one_batch(lake)
    short_session = {
        "id": "001",
        "total": 0,
        "present": 0,
        "gmt_start_time": 60,
        "gmt_end_time": 87,
    }
    cancelled_session = {
        "id": 2,
        "total": 160,
        "present": 23,
        "status": "3",
        "class_date": 0,
    }
    lake.land(
        "api_pages",
        [
            api_response("classes", "201", [{"class_id": 7}, {"class_id": "8.0"}]),
            api_response(
                "sessions", "7", [cancelled_session, {"id": " "}, short_session]
            ),
            api_response("sessions", "8", [{"id": 3}]),
        ],
    )
    run_jobs(lake.context, [collect.collect_class_sessions])
    columns = """session_id session_number is_session_conducted attendance_pct
        session_duration_minutes session_start_ist class_date"""
    assert lake.stored(catalog.BRONZE_CLASS_SESSIONS, *columns.split()) == [
        ("1", 1, True, None, 0.5, datetime(1970, 1, 1, 5, 31), None),
        ("2", 2, False, 14.38, None, None, date(1970, 1, 1)),
        ("3", 1, True, None, None, None, None),
    ]


def test_students_load_up_to_missing_page_and_upserts_preserve_audit_columns(lake):
    custom_fields = [{"field_value": f"field {position}"} for position in range(20)]
    student = {"user_id": 1, "name": "Asha", "customfield_data": custom_fields}
    lake.land(
        "api_pages", [api_response("students", "1", [student, {"user_id": None}])]
    )
    first_run = collect.collect_students(lake.context)
    assert (first_run.status, first_run.rows_read, first_run.rows_written) == (
        "FAILED",
        2,
        1,
    )
    columns = (
        "custom_user_name",
        "custom_last_name",
        "custom_age",
        "custom_phone_number",
    )
    assert lake.stored(catalog.BRONZE_STUDENTS, *columns) == [
        ("field 0", "field 6", "field 9", "field 19")
    ]

    updated_page = api_response(
        "students", "1", [{"user_id": 1, "name": ""}], received_at=at(60)
    )
    lake.land("api_pages", [updated_page, api_response("students", "1", page=2)])
    assert collect.collect_students(lake.context).status == "SUCCESS"
    assert lake.stored(
        catalog.BRONZE_STUDENTS, "name", "pipeline_run_id", "received_at"
    ) == [(None, first_run.id, naive_at(0))]


def test_reports_set_identity_fields_once_and_purchases_overwrite_them(lake):
    def land_reports(name, status, seconds):
        reports = [
            {"enrollment_id": n, "name": name, "enrollment_status": status}
            for n in (1, 2, None)
        ]
        lake.land(
            "api_pages",
            [api_response("enrollment_reports", "k", reports, received_at=at(seconds))],
        )

    land_reports("Old", "active", 0)
    run_jobs(lake.context, [promote.silver_enrollments])
    land_reports("New", "expired", 5)
    lake.land(
        "webhook_events",
        [
            purchase_event(" 2 ", seconds=20, event_ts="2026-01-01", final_price=7),
            purchase_event(
                2, seconds=10, event_ts="2026-06-01", final_price=9, name="Buyer"
            ),
        ],
    )
    run_jobs(lake.context, [promote.silver_enrollments])
    columns = """enrollment_id name enrollment_status final_price has_webhook_transaction
        source_updated_at"""
    assert lake.stored(catalog.SILVER_ENROLLMENTS, *columns.split()) == [
        ("1", "Old", "EXPIRED", None, False, naive_at(0)),
        ("2", None, "EXPIRED", 7.0, True, naive_at(20)),
    ]
    assert (
        lake.stored(catalog.BRONZE_ENROLLMENT_REPORTS, "received_at")
        == [(naive_at(0),)] * 2
    )
    assert (
        lake.stored(catalog.REJECTED_RECORDS, "reason_code") == [("missing_key",)] * 2
    )


def test_raw_history_tables_deduplicate_by_content(lake):
    jobs = [responses.append_raw_versions, responses.collect_raw_catalogue]
    original = {"Bundle id": 5, "bundle_id": 500, "Price": {"é": 1, "none": {}}}
    lake.land(
        "api_pages", [api_response("catalogue", "1", [original, {"bundle_id": 7}])]
    )
    run_jobs(lake.context, jobs)
    reordered = dict(reversed(original.items()))
    changed = {"Bundle id": 5}
    lake.land(
        "api_pages",
        [
            api_response("catalogue", "1", [reordered, changed]),
            api_response("catalogue", "2", body=None),
        ],
    )
    runs = run_jobs(lake.context, jobs)
    assert [(run.rows_written, run.status) for run in runs] == [
        (1, "SUCCESS"),
        (1, "FAILED"),
    ]
    assert lake.stored(catalog.RAW_CATALOGUE, "bundle_id", "raw_payload") == [
        ("5", '{"Bundle id": 5, "Price.\\u00e9": 1, "bundle_id": 500}'),
        ("5", '{"Bundle id": 5}'),
        ("7", '{"bundle_id": 7}'),
    ]
    versions = lake.stored(catalog.RAW_RECORDS, "record_key", "response_id")
    assert [(key[:7], response_id) for key, response_id in versions] == [
        ("1:5", 1),
        ("1:5", 2),
        ("sha256:", 1),
    ]


def test_raw_history_resumes_from_checkpoint_unless_file_arrives_late(lake):
    read_counts = []
    for response_id in (10, 20, 15):
        records = [{"user_id": response_id}]
        lake.land(
            "api_pages",
            [api_response("students", "1", records, response_id=response_id)],
        )
        read_counts.append(responses.append_raw_versions(lake.context).rows_read)
    assert read_counts == [1, 1, 3]
    assert lake.stored(catalog.RAW_RECORDS, "response_id") == [(10,), (15,), (20,)]


def test_fatal_responses_are_quarantined_with_their_bodies(lake):
    cases = [(200, "{}"), (503, "busy"), (404, "gone"), (200, '{"error_code": 6001}')]
    pages = [
        api_response("students", "1", http_status=status, body=body)
        for status, body in cases
    ]
    lake.land("api_pages", pages)
    responses.triage_responses(lake.context)
    assert lake.stored(catalog.REJECTED_RECORDS, "reason_code", "raw_payload") == [
        ("http_status", b"gone"),
        ("invalid_parameters", b'{"error_code": 6001}'),
    ]


def test_records_are_discovered_in_document_order(lake):
    bodies = [
        {"z": {"none": [], "mixed": [{}, 1], "items": [{"id": 1}]}, "a": [{"id": 2}]},
        {"first": [{"id": 3}], "data": [{"id": 4}]},
        {"first": [{"id": 5}], "records": []},
        {"data": [[{"id": 6}]]},
    ]
    lake.land(
        "api_pages",
        [api_response("catalogue", "1", body=json.dumps(body)) for body in bodies],
    )
    responses.discover_records(lake.context)
    assert lake.stored(
        catalog.DISCOVERED_RECORDS, "response_id", "list_path", "raw_payload"
    ) == [
        (1, "z.items", '{"id":1}'),
        (2, "data", '{"id":4}'),
    ]
    assert lake.stored(catalog.REJECTED_RECORDS, "source_reference", "reason_code") == [
        ("4", "no_record_list")
    ]


def test_record_discovery_handles_pathological_json(lake):
    deeply_nested_body = '{"a":' * 990 + '[{"id":1}]' + "}" * 990
    bodies = [
        deeply_nested_body,
        '{"\\ud800": [{"id": 2}]}',
        '{"data": [{"id": 3, "size": 1e999}]}',
    ]
    lake.land(
        "api_pages", [api_response("catalogue", "1", body=body) for body in bodies]
    )
    run_jobs(
        lake.context, [responses.discover_records, responses.collect_raw_catalogue]
    )
    assert lake.stored(catalog.DISCOVERED_RECORDS, "response_id") == [(1,), (2,), (3,)]
    assert lake.stored(catalog.RAW_CATALOGUE, "bundle_id") == [("1",), ("2",), ("3",)]


def test_raw_batch_preserves_payload_and_resolves_master_batch_id(lake):
    batch = {"classId": 7, "classes": [[11]]}
    pages_df = lake.land(
        "api_pages", [api_response("batches", "1:3", [course(5, "B", batch)])]
    )
    batches_df = raw.extract_raw_batches(pages_df)
    assert values(
        batches_df, "batch_status", "master_batch_id", "record_key", "raw_payload"
    ) == [(3, "11", "1:5|2:11|1:7", '{"classId":7,"classes":[[11]]}')]


def test_date_ranges_are_chunked_and_invalid_ranges_rejected(lake):
    ranges = [
        ("1-1-2026", "10-01-2026", 4),
        ("2-1-2026", "1-1-2026", 4),
        ("1-1-2026", "1-1-2026", 0),
    ]
    lake.land(
        "collection_windows",
        [
            {
                "job_name": "enrollment_reports",
                "start_date": start,
                "end_date": end,
                "chunk_days": days,
            }
            for start, end, days in ranges
        ],
    )
    responses.plan_report_chunks(lake.context)
    chunks = lake.stored(catalog.REPORT_CHUNKS, "chunk_start", "chunk_end")
    assert [(start.day, end.day) for start, end in chunks] == [(1, 4), (5, 8), (9, 10)]
    assert lake.stored(catalog.REJECTED_RECORDS, "source_reference", "reason_code") == [
        ("2", "start_after_end"),
        ("3", "bad_chunk_days"),
    ]


def test_record_is_marked_removed_only_if_missing_from_later_complete_fetch(lake):
    def build_students_page(request_key, *user_ids, page=1, **overrides):
        return api_response(
            "students",
            request_key,
            [{"user_id": user_id} for user_id in user_ids],
            page,
            **overrides,
        )

    pages = [
        build_students_page("whole", 1, 2, 2, 3, None, received_at=at(9)),
        build_students_page("whole", " 2", received_at=at(5)),
        build_students_page("whole", 1),
        build_students_page("whole", page=2),
        build_students_page("whole", 4, page=3),
        build_students_page("cut short", 5),
        build_students_page("cut short", 3),
        api_response("sessions", "9", body='{"classes": [{"id": 6}]}'),
    ]
    assert values(raw.vanished_records(lake.land("api_pages", pages))) == [
        ("sessions", "1:6", "9", "ignored", 1, naive_at(0), naive_at(0), 8),
        ("students", "1:2", "whole", "removed", 2, naive_at(9), naive_at(5), 2),
        ("students", "1:4", "whole", "ignored", 1, naive_at(0), naive_at(0), 5),
        ("students", "1:5", "cut short", "unconfirmed", 1, naive_at(0), naive_at(0), 6),
    ]
