"""Tests for ingesting the platform's daily JSON reports into marks and the attendance tables."""

import json
from datetime import date

from cohortlake.jobs.attendance import collect_attendance, landed_marks
from cohortlake.jobs.collect import land_attendance_reports
from cohortlake.operators.frames import rewritten
from cohortlake.sources import listings
from cohortlake.warehouse import catalog
from tests.builders import START, Lake
from tests.compare import values


def _report_response(request_key, records, **overrides):
    defaults = {
        "resource": "attendance",
        "page": 1,
        "http_status": 200,
        "received_at": START,
    }
    return (
        defaults
        | {"request_key": request_key, "body": json.dumps({"data": records})}
        | overrides
    )


def _record(student_id, status="P", **overrides):
    session_fields = {"batch_Id": 1, "class_Id": 70, "classDate": "01 Jul 2026"}
    return (
        session_fields
        | {"student_Id": student_id, "studentAttendanceStatus": status}
        | overrides
    )


def test_each_request_is_ingested_once_from_latest_successful_response(lake):
    context = lake.context.with_settings(marks_from_reports=True)
    max_bigint = 2**63 - 1
    initial_pages = [
        _report_response("2026-07-01", [_record(9)]),
        _report_response("2026-07-01", [_record(max_bigint, " p"), _record("2", "")]),
        _report_response("2026-07-01", [_record(9)], http_status=503),
        _report_response("2026-07-02:5", [_record(3)]),
        _report_response("2026-07-03", [_record(9), "junk"]),
        _report_response("2026-07-04", []),
        _report_response("someday", [_record(9)]),
    ]
    lake.land("api_pages", initial_pages)
    land_attendance_reports(context)
    assert lake.stored(catalog.REJECTED_RECORDS, "source_reference", "reason_code") == [
        ("attendance/2026-07-03/1", "bad_page"),
        ("someday", "bad_request_key"),
    ]
    lake.land(
        "api_pages",
        [
            _report_response("2026-07-03", [_record(4)]),
            _report_response("2026-07-02:5", []),
        ],
    )
    land_attendance_reports(context)
    assert lake.runs("status", "rows_written") == [("FAILED", 3), ("FAILED", 1)]
    columns = "mark_seq", "report_day", "student_id", "attendance_status"
    assert values(landed_marks(context), *columns) == [
        (1, date(2026, 7, 1), max_bigint, " p"),
        (2, date(2026, 7, 1), 2, ""),
        (4, date(2026, 7, 3), 4, "P"),
    ]


def test_attendance_job_aggregates_landed_reports_and_detects_missing_fields(lake):
    context = lake.context.with_settings(marks_from_reports=True)
    active_records = [
        _record(n, code, studentBatchStatus="Active") for n, code in enumerate("PPA")
    ]
    populated_report = _report_response("2026-07-01", [*active_records, _record(9)])
    empty_report = _report_response("2026-07-02", [])
    lake.land("api_pages", [populated_report, empty_report])
    assert land_attendance_reports(context).status == "SUCCESS"
    assert collect_attendance(context).notes["fallbacks"] == [
        "classes_stand_in_for_sessions"
    ]
    columns = "session_id", "present_count", "absent_count"
    assert lake.stored(catalog.BRONZE_SESSION_ATTENDANCE, *columns) == [("70", 2, 1)]


def test_report_reads_limit_batch_and_partition_size_under_default_spark_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    partition_bytes_key = "spark.sql.files.maxPartitionBytes"
    captured_configs = []
    session.conf.unset("spark.sql.parquet.columnarReaderBatchSize")

    def spy_rewritten(df, **options):
        sql_conf = session._jsparkSession.sessionState().conf()
        captured_configs.append(
            [
                sql_conf.parquetVectorizedReaderBatchSize(),
                sql_conf.filesMaxPartitionBytes(),
            ]
        )
        return rewritten(df, **options)

    monkeypatch.setattr(listings, "rewritten", spy_rewritten)
    lake = Lake(session, tmp_path)
    lake.land(
        "api_pages",
        [_report_response(f"2026-07-01:{n}", [_record(n)]) for n in range(300)],
    )
    assert land_attendance_reports(lake.context).rows_written == 300
    assert captured_configs == [[128, 16 * 1024 * 1024]]
    assert session.conf.get(partition_bytes_key, None) is None
