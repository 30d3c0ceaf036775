"""Generate a small landing zone from edge-case values so that nearly every rule is exercised.

All data is synthetic, including the secrets and the deliberately corrupted text.
"""

import csv
import io
import json
from datetime import date, timedelta
from random import Random
from typing import Any

from cohortlake.plans.catalogue import CATALOGUE_FIELDS
from cohortlake.warehouse.catalog import REPORT_FIELDS
from tests.builders import (
    SIGNING_KEY,
    Lake,
    at,
    delivery,
    envelope,
    purchase_event,
    queue_file,
    api_response,
    sign_delivery,
    upload,
    naive_at,
    build_workbook,
)
from tests.compare import Row

SECONDS_PER_DAY = 86_400
STRINGS = [
    None,
    "",
    " ",
    "a",
    "A ",
    "\u00a0b\t",
    "Ärger Ω",
    'say "x", y',
    "two\nlines",
    "😀",
    "\\",
]
TEXTS = [*STRINGS, 7, -2.5, True, [], [1, "x", None], {"z": 1, "a": {"b": None}}]
NUMBERS = [
    None,
    0,
    1,
    3,
    23,
    160,
    -4,
    2.5,
    "7",
    " 8 ",
    "9.9",
    "1e2",
    "1,200",
    "1d",
    "",
    3 * 10**9,
]
EPOCHS = [
    None,
    0,
    1_780_000_000,
    1_780_000_027,
    "1780090000",
    1_790_000_000,
    -5,
    "TBD",
    "",
]
DATES = [
    None,
    "",
    "01-02-2026",
    " 2026-3-4 ",
    "5/6/2026",
    "31-02-2026",
    "2026-07-01T09:30:00",
    "x",
]
ISO_TIMES = [
    *(None, "", "2026", "soon", 5, "2026-02-30", "2026-09-01", "2026-09-01 00:10"),
    *("2026-08-31T22:59:59.5Z", "2026-09-01T05:30+05:30", "2026-08-31T19:00:00-04:00"),
]
BROKEN_JSON = [
    None,
    "",
    "null",
    "[]",
    '"x"',
    '{"code":200',
    '{"code":200} x',
    "{},{}",
    "{}]",
]
EMAILS = [
    None,
    "",
    "a@x.example",
    " A@X.EXAMPLE ",
    *(f"u{n}@x.example" for n in range(25)),
]
PHONES = [
    None,
    "",
    "N/A",
    "12-34",
    "+1 (555) 010-0000",
    *(f"555010{n:04}" for n in range(25)),
]


class _RandomDataGenerator(Random):
    def one(self, *choices: Any) -> Any:
        return self.choice(choices)

    def mostly(self, default: Any, *alternatives: Any, share: float = 0.85) -> Any:
        return default if self.random() < share else self.choice(alternatives)

    def id(self, start: int, count: int) -> Any:
        n = self.randrange(start, start + count)
        return self.mostly(
            n, None, "", f"{n}", f" {n} ", f"00{n}", f"{n}.0", f"x{n}", share=0.7
        )

    def fields(self, names: Any, pool: list[Any]) -> Row:
        names = names.split() if isinstance(names, str) else names
        return {name: self.choice(pool) for name in names if self.random() < 0.9}

    def some(self, factory: Any, max_count: int) -> list[Any]:
        return [factory() for _ in range(self.randrange(max_count + 1))]


def _generate_marks(rng: _RandomDataGenerator) -> list[Row]:
    def generate_mark() -> Row:
        session_id = rng.randrange(995, 1010)
        day = date(2026, 5, 1) + timedelta(days=12 * (session_id % 15))
        return {
            "batch_id": rng.mostly(rng.randrange(9, 12), None, share=0.97),
            "student_id": rng.mostly(rng.randrange(8), None, share=0.97),
            "attendance_id": rng.mostly(session_id, None, share=0.97),
            "class_id": rng.one(None, 9, 10),
            "class_date": rng.mostly(
                f"{day:%d %b %Y}",
                "1 JUL 2026",
                "01 jul 2026",
                "31 Feb 2026",
                " 1 Jul 2026",
                None,
            ),
            "start_time": rng.mostly(
                "06:30 PM", "12:05 am", "12:05 PM", "13:00 PM", "18:30", None
            ),
            "attendance_status": rng.one(*"PPPAAALE-p", "OL", "NA", " P", None),
            "student_batch_status": rng.mostly(
                "Active", "Active\u00a0", "active", "Archived", None
            ),
            "student_rating": rng.one("0", "0.0", "4", " 5 ", "4.5", "N/A", "", None),
            **rng.fields("course_id bundle_id teacher_id", [None, 20, 21]),
            **rng.fields(
                "batch_name course_name bundle_name teacher_name remarks", STRINGS
            ),
        }

    marks = [generate_mark() for _ in range(700)]
    marks += rng.choices(marks, k=150)
    report_days = [
        date(2025, 12, 31),
        *(date(2026, month, 1) for month in (1, 4, 5, 7, 9)),
    ]
    return [
        mark | {"report_day": rng.choice(report_days), "received_at": at(0)}
        for mark in marks
    ]


def _generate_record(rng: _RandomDataGenerator, resource: str) -> Row:
    def generate_batch() -> Any:
        fields = rng.fields("start_date end_date", [*EPOCHS, 10**13])
        fields |= rng.fields("tutor_name tutor_id classId", TEXTS)
        fields |= rng.fields(
            "classes", [[], [[4, 5]], [[]], [6], ["s"], [2.5], [True], "x", [{}]]
        )
        fields |= rng.fields("class_name", [*STRINGS, "My TEST Batch"])
        fields |= rng.fields("admitted_students", NUMBERS) | {
            "class_id": rng.id(95, 12)
        }
        return rng.mostly(fields, None, 3, share=0.95)

    if resource == "catalogue":
        statuses = ["Ongoing", " Upcoming ", "Completed", "ongoing", None]
        fields = rng.mostly({}, rng.fields(CATALOGUE_FIELDS.values(), TEXTS), share=0.5)
        return fields | {"Bundle id": rng.id(20, 10)} | rng.fields("Status", statuses)
    if resource == "batches":
        fields = rng.fields(
            "bundle_name bundleName bundleId", [*STRINGS, "Contest", "DEMO"]
        )
        batches = rng.mostly(rng.some(generate_batch, 4), None, "x", {})
        return fields | {"bundle_id": rng.id(17, 10), "batch": batches}
    if resource == "classes":
        batch_ids = rng.one(
            None, [], [rng.id(95, 40)], f"{rng.id(95, 40)}, 200", 201, [None, 202]
        )
        fields = rng.fields("total_classes completed cancelled num_users", NUMBERS)
        fields |= rng.fields("tutor_name tutor_id", TEXTS)
        return fields | {
            "class_id": rng.id(300, 12),
            "associated_masterbatches": batch_ids,
        }
    if resource == "sessions":
        fields = rng.fields("class_date gmt_start_time gmt_end_time", EPOCHS)
        fields |= rng.fields("total present not_marked status", NUMBERS)
        fields |= rng.fields("class_name master_batch_name taken_by_name", TEXTS)
        ids = {
            "id": rng.id(995, 40),
            "class_id": rng.id(300, 30),
            "master_batch_id": rng.id(9, 2),
        }
        return fields | ids
    if resource == "students":
        custom = rng.some(
            lambda: rng.mostly({"field_value": rng.choice(NUMBERS)}, 1, None), 22
        )
        fields = rng.fields("name role status user_username parent_email time", TEXTS)
        fields |= rng.fields(
            "contact_number contact_number_2 parent_contact_number", PHONES
        )
        fields |= rng.fields(
            "is_archived", [None, True, False, 0, 2, "0", "10", "true", "", 0.5]
        )
        fields |= rng.fields("date", DATES) | rng.fields("email", EMAILS)
        user_id = rng.mostly(rng.id(500, 25), "NA", " ", share=0.95)
        return fields | {
            "user_id": user_id,
            "customfield_data": rng.mostly(custom, None, {}),
        }
    if resource == "course_enrollments":
        fields = rng.fields("total_classes present absent late excused", NUMBERS)
        fields |= rng.fields("name email start_date cu_state bundle_id", TEXTS)
        return fields | {"class_id": rng.id(308, 6)}
    fields = rng.fields(REPORT_FIELDS, TEXTS) | rng.fields("contact_number", PHONES)
    fields |= rng.fields("enrollment_day enrollment_expiration_date", DATES)
    ids = {
        "enrollment_id": rng.id(700, 40),
        "user_id": rng.id(500, 12),
        "bundle_id": rng.id(20, 12),
    }
    return fields | ids


def _generate_api_pages(rng: _RandomDataGenerator) -> list[Row]:
    keys_by_resource = {
        "catalogue": ["1", "2", "3", "4"],
        "batches": [f"{org}:{status}" for org in (1, 2, 3) for status in (0, 1, 2, 3)]
        + ["3"],
        "classes": [*map(str, range(95, 110)), "0096"],
        "sessions": list(map(str, range(300, 314))),
        "students": list("1234567"),
        "course_enrollments": [*map(str, range(500, 520)), "NA", " 501 "],
        "enrollment_reports": [f"1:{n}" for n in range(16)],
    }
    pages = []
    for resource, request_keys in keys_by_resource.items():
        is_paginated = resource in ("batches", "students", "enrollment_reports")
        for key in request_keys:
            last_page = rng.randint(1, 3) if is_paginated else 1
            landed_at = rng.one(-90 * SECONDS_PER_DAY, 10 * SECONDS_PER_DAY)
            for page in [
                *range(1, last_page + 1),
                *rng.some(lambda: rng.randint(0, last_page + 1), 2),
            ]:
                size = (
                    4
                    if page < last_page
                    else 0 if resource == "students" else rng.randrange(4)
                )
                size += 4 * (resource in ("catalogue", "sessions"))
                records = [_generate_record(rng, resource) for _ in range(size)]
                records = rng.mostly(
                    records, [7, *records], [*records, None], None, {}, share=0.92
                )
                has_more = (
                    rng.one(True, 1, "no")
                    if page < last_page
                    else rng.one(False, 0, "", None)
                )
                body_overrides = rng.mostly(
                    {},
                    *(
                        {"code": "200"},
                        {"code": " 6002", "error_code": 0},
                        {"error_code": 6001},
                    ),
                    *(
                        {"code": 6001, "error_code": "0"},
                        {"data": []},
                        {"records": [1]},
                    ),
                    share=0.92,
                )
                body = json.dumps(
                    envelope(resource, records, has_more) | body_overrides
                )
                overrides = {
                    "body": rng.mostly(body, *BROKEN_JSON, share=0.95),
                    "http_status": rng.mostly(
                        200, None, 302, 404, 429, 503, share=0.95
                    ),
                    "per_page": rng.mostly(4, None),
                    "received_at": at(
                        rng.mostly(landed_at, 29 * SECONDS_PER_DAY) + rng.randrange(3)
                    ),
                }
                pages.append(api_response(resource, key, page=page, **overrides))
    pages.append(
        api_response("students", "1", [{"user_id": 1}]) | {"resource": "teachers"}
    )
    rng.shuffle(pages)
    return pages


def _generate_event_body(rng: _RandomDataGenerator) -> Row:
    pool = [None, "", " a ", "b", 5, 2.5, True, False, {}]
    nested = rng.fields("event event_name type", pool) | rng.fields(
        "event_ts", ISO_TIMES
    )
    body = rng.fields("event_name type payload data", pool)
    for level in (nested, body):
        for name in ("event_id", "id", "transaction_id", "order_id", "livemode"):
            level |= rng.mostly(
                {}, {name: rng.one(*pool, f"k{rng.randrange(40)}")}, share=0.88
            )
    return body | {"event": rng.mostly(nested, *pool, share=0.6)}


def _generate_deliveries(rng: _RandomDataGenerator) -> list[Row]:
    def generate_delivery(index: int) -> Row:
        in_burst = index % 3 > 0
        seconds = rng.randrange(260) / 2 if in_burst else rng.randrange(20) * 100
        bad_bodies = [
            b"\xff{}",
            b'"\xed\xa0\x80"',
            *((text or "").encode() for text in BROKEN_JSON),
        ]
        request = delivery(
            f"r{rng.randrange(1000):03}-{index}",
            seconds,
            rng.mostly(_generate_event_body(rng), *bad_bodies),
            Content_Type=rng.mostly(
                "application/json", "Application/JSON; x", "text/plain", None
            ),
            x_forwarded_for=(
                " hot , proxy" if in_burst else rng.one(None, "", "hot", "calm")
            ),
            X_Webhook_Nonce=rng.one(None, "", "n1", "n2", f"n{index}", f"m{index}"),
            X_WEBHOOK_SECRET=rng.one(
                None, "", "example-shared-token", " example-shared-token"
            ),
        )
        request |= {
            "body": rng.mostly(request["body"], None, share=0.98),
            "remote_addr": rng.one(None, "", "192.0.2.1"),
            "latency_ms": rng.one(None, 1.5, 20.0),
        }
        now = int(request["received_at"].timestamp())
        timestamps = [f" +{now} ", f"{now - 300}", f"{now + 301}", "", "1.5", "9" * 400]
        key = rng.mostly(SIGNING_KEY, "forged")
        timestamp = rng.mostly(f"{now}", *timestamps)
        request = sign_delivery(
            request, key, timestamp, prefix=rng.mostly("sha256=", "", "SHA256=")
        )
        return rng.mostly(request, request | {"headers": None}, share=0.98)

    return [generate_delivery(index) for index in range(600)]


def _generate_events(rng: _RandomDataGenerator) -> list[Row]:
    def generate_event() -> Row:
        payload = rng.fields("name email role currency course_name", TEXTS)
        payload |= rng.fields("discount final_price installment_amount", NUMBERS)
        payload |= rng.fields(
            "enrollment_date start_date", [*EPOCHS, 10**13, 1_782_844_200.25]
        )
        payload |= {"user_id": rng.id(500, 30), "bundle_id": rng.id(20, 12)}
        seconds = rng.one(-90 * SECONDS_PER_DAY, 0, 1, 3_600, 3_601)
        event = purchase_event(
            rng.id(720, 40), seconds, rng.choice(ISO_TIMES), **payload
        )
        other = rng.mostly(json.dumps(_generate_event_body(rng)), *BROKEN_JSON[1:])
        escaped = event["raw_payload"].replace("purchase", "purch\\u0061se")
        return event | {
            "raw_payload": rng.mostly(
                event["raw_payload"], other, other, escaped, share=0.6
            ),
            "legacy_source_database": rng.one(None, "old", "older"),
            "legacy_source_id": rng.one(None, rng.randrange(40)),
            "dedup_key": rng.one(None, None, f"k{rng.randrange(15)}"),
        }

    return [generate_event() for _ in range(120)]


def _generate_queue_files(rng: _RandomDataGenerator) -> list[Row]:
    def generate_queue_file(index: int) -> Row:
        file = queue_file(
            f"{rng.randrange(100):02}-{index}",
            rng.mostly(None, b"", b"\xff", b"\n{}", b"[]\n", b'{"a":', b"{}\r\njunk"),
            rng.one(
                "pending", "pending", "processing", "failed", "archived", "Pending"
            ),
            dedup_key=rng.mostly(f"k{rng.randrange(30)}", None, 5),
            raw_payload=rng.mostly("{}", None),
            received_at=rng.mostly("2026-09-01T00:00:00Z", *ISO_TIMES),
            attempts=rng.one(None, 0, 6, 7, "8", 9, 10, "x"),
        )
        return file | {"modified_at": at(30 * SECONDS_PER_DAY - rng.one(299, 300, 301))}

    return [generate_queue_file(index) for index in range(120)]


def _generate_uploads(rng: _RandomDataGenerator) -> list[Row]:
    def generate_upload() -> Row:
        is_export = rng.random() < 0.2
        suffix = rng.one("csv", "TSV", "xlsx")
        bad_headers = (["id", "ID "], ["id", " "], [], ["Straße", "STRASSE"])
        headers = rng.mostly(["id", " name", "é"], *bad_headers)
        if is_export:
            headers, suffix = (
                rng.sample([*REPORT_FIELDS, "extra"], rng.mostly(23, 21)),
                "csv",
            )
        cells = [*STRINGS, 3, 2.5, True] if suffix == "xlsx" else STRINGS[1:]
        rows = rng.some(lambda: rng.choices(cells, k=len(headers)), 5)
        rows += [*rows[:1], [], [" "] * len(headers), rng.mostly([], ["x"], ["x"] * 24)]
        rng.shuffle(rows)
        rows = rng.mostly([headers, *rows], [], share=0.95)
        buffer = io.StringIO()
        csv.writer(buffer, delimiter="," if suffix == "csv" else "\t").writerows(rows)
        content = buffer.getvalue().encode(rng.mostly("utf-8", "utf-8-sig", "utf-16"))
        if suffix == "xlsx":
            content = build_workbook({"Notes": [["n"], [1]], "Data": rows}, active=1)
            content = rng.mostly(content, content[:100], share=0.95)
        return upload(
            rng.mostly(f"f.{suffix}", "f.txt", f"f.{suffix}.bak", share=0.95),
            content,
            source_name=(
                "enrollment_export"
                if is_export
                else rng.mostly("ex_1", "x", "Ex", None)
            ),
            sheet_name=rng.one(None, "", "Data", "Data", "Notes", "data"),
            required_columns=rng.mostly([None], None, ["name"], ["Name"], share=0.6),
        )

    files = [generate_upload() for _ in range(90)]
    return files + rng.choices(files, k=20)


def _generate_runs_and_events(rng: _RandomDataGenerator) -> tuple[list[Row], list[Row]]:
    statuses = (
        "SUCCESS",
        "SUCCESS",
        "FAILED",
        "FAILED",
        "RUNNING",
        "CANCELLED",
        "failed",
    )
    checkpoints = [
        "x",
        "{}",
        *(json.dumps({"file_sha256": value}) for value in ("f" * 64, "f", 1, None)),
    ]
    details = [
        *BROKEN_JSON,
        *(json.dumps(rng.fields("partition_key checkpoint", TEXTS)) for _ in range(20)),
    ]
    runs = [
        {
            "run_id": f"run{index}",
            "pipeline_name": rng.one("a", "A", "b"),
            "run_type": rng.mostly("manual", None),
            "status": rng.choice(statuses),
            "started_at": at(rng.randrange(12) * SECONDS_PER_DAY / 4),
            "finished_at": rng.mostly(at(9 * SECONDS_PER_DAY), None),
            "checkpoint_after": rng.one(None, *checkpoints),
            **rng.fields("rows_read rows_written rows_rejected", [0, 2, 4, 4, -1]),
        }
        for index in range(80)
    ]
    events = [
        {
            "run_id": rng.mostly(f"run{rng.randrange(85)}", None),
            "component": rng.one("a", "b"),
            "event_type": rng.one(
                "job_started", "checkpoint_committed", "job_finished"
            ),
            "status": rng.mostly("INFO", "info"),
            "occurred_at": at(rng.randrange(6)),
            "details": rng.choice(details),
            **rng.fields("row_count duration_ms", [0, 2, 4, 4, -1]),
        }
        for _ in range(300)
    ]
    return runs + rng.choices(runs, k=15), events


def _generate_window_requests(rng: _RandomDataGenerator) -> list[Row]:
    dates_by_job = {
        "attendance": [
            None,
            " ",
            "2026-02-27",
            " 2026-03-09 ",
            "2026-3-1",
            "2026-02-30",
            "x",
        ],
        "enrollment_reports": [
            None,
            "1-1-2026",
            " 28-02-2026",
            "09-03-2026",
            "30-02-2026",
            "x",
        ],
    }
    return [
        {"job_name": job_name, "requested_at": at(rng.one(66_599, 66_600))}
        | rng.fields("start_date end_date", dates_by_job[job_name])
        | rng.fields(
            "org_id lookback_days chunk_days", [None, -1, 0, 1, 7, 3_651, 2**31 - 1]
        )
        for job_name in rng.choices(list(dates_by_job), k=150)
    ]


def land_all_inputs(lake: Lake, seed: int) -> None:
    """Write every input to the landing zone, splitting larger inputs across multiple files."""
    rng = _RandomDataGenerator(seed)
    runs, run_events = _generate_runs_and_events(rng)
    legacy_events = [
        {"legacy_id": n, "source_database": database}
        | rng.fields("source raw_payload", [None, "lms", "{ }"])
        | rng.fields("received_at", [naive_at(0)])
        for database in ("old", "older")
        for n in range(40)
    ]
    inputs = {
        "attendance_marks": _generate_marks(rng),
        "api_pages": _generate_api_pages(rng),
        "excluded_batches": [{"batch_id": n} for n in (96, 100, 999)],
        "webhook_deliveries": _generate_deliveries(rng),
        "webhook_events": _generate_events(rng),
        "legacy_events": legacy_events,
        "retry_queue": _generate_queue_files(rng),
        "import_files": _generate_uploads(rng),
        "job_runs": runs,
        "run_events": run_events,
        "collection_windows": _generate_window_requests(rng),
    }
    for name, rows in inputs.items():
        for start in range(0, len(rows), 100):
            lake.land(name, rows[start : start + 100])
