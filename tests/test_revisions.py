"""Test field changes between raw versions and dedup key conflicts. All records are synthetic."""

import json

import pytest

from cohortlake.jobs.reports import REPORTS
from cohortlake.jobs.responses import append_raw_versions
from cohortlake.sources.documents import MEMBERS, with_json
from tests.builders import Lake, delivery, api_response
from tests.compare import values

LARGE_INT = int("1234567890" * 4)


def _changes(lake: Lake, *fetches: list[dict]) -> list[tuple]:
    """Ingest each list of students as a separate response and return the field-level changes."""
    lake.land(
        "api_pages", [api_response("students", "1", students) for students in fetches]
    )
    append_raw_versions(lake.context)
    changes_df = REPORTS["record_field_changes"](lake.context)
    return values(
        changes_df, "response_id", "field_name", "change", "old_value", "new_value"
    )


@pytest.mark.parametrize(
    "number", [7, LARGE_INT], ids=["parsed by Spark", "parsed in Python"]
)
def test_json_members_are_canonical_with_either_parser(spark, number):
    document = {"n": number, "text": "7\x1f", "none": None, "tree": {"b": [1], "a": {}}}
    payloads = [json.dumps(document), json.dumps([number]), "{}", "{", None]
    df = spark.createDataFrame(list(enumerate(payloads)), "id INT, text STRING")
    actual = dict(with_json(df, "members", "text", MEMBERS).drop("text").collect())
    members = {
        "n": str(number),
        "text": r'"7\u001f"',
        "none": "null",
        "tree": '{"a":{},"b":[1]}',
    }
    assert actual == {0: members, 1: None, 2: {}, 3: None, 4: None}


def test_compares_each_version_with_previous_version(lake):
    first = {"user_id": 1, "age": 30, "role": "student", "card": LARGE_INT}
    second = {"user_id": 1, "age": "30", "role": None, "card": LARGE_INT + 1}
    third = {"user_id": 1, "age": "30", "role": None, "tags": {"b": 1, "a": 2}}
    unchanged = {"user_id": 2, "name": "A"}
    reordered = {"name": "A", "user_id": 2}
    keyless = [{"name": "B"}, {"name": "C"}]
    assert _changes(
        lake, [first, unchanged], [second, reordered], [third, *keyless], [first]
    ) == [
        (2, "age", "changed", "30", '"30"'),
        (2, "card", "changed", str(LARGE_INT), str(LARGE_INT + 1)),
        (2, "role", "changed", '"student"', "null"),
        (3, "card", "removed", str(LARGE_INT + 1), None),
        (3, "tags", "added", None, '{"a":2,"b":1}'),
    ]


def test_skewed_key_preserves_version_order_across_tasks(lake, as_if_large):
    fetches = [[{"user_id": 1, "visits": visits}] for visits in range(300)]
    expected = [(i + 1, "visits", "changed", str(i - 1), str(i)) for i in range(1, 300)]
    assert _changes(lake, *fetches) == expected


def test_empty_history_has_no_changes(lake):
    assert values(REPORTS["record_field_changes"](lake.context)) == []


def test_duplicate_key_conflicts_only_when_content_differs_from_first_event(lake):
    def build_event(amount: int, name: str = "paid", **envelope) -> dict:
        return {
            "event": {"event": name, "event_ts": "t"},
            "payload": {"amount": amount},
        } | envelope

    deliveries = [
        delivery("b", 1, build_event(2)),
        delivery("a", 1, build_event(1)),
        delivery("resent", 2, dict(reversed(build_event(1, attempt=2).items()))),
        delivery("long", 3, build_event(LARGE_INT, id=7)),
        delivery("longer", 4, build_event(LARGE_INT + 1, id="7")),
        delivery("renamed", 5, build_event(LARGE_INT, "refunded", id=7)),
        delivery("invalid", 0, build_event(9, id=7), Content_Type="text/plain"),
        delivery("keyless", 6, {"amount": 1}),
        delivery("keyless too", 7, {"amount": 2}),
    ]
    lake.land("webhook_deliveries", deliveries)
    conflicts_df = REPORTS["dedup_key_conflicts"](lake.context)
    assert values(
        conflicts_df, "request_id", "dedup_key", "event_name", "first_request_id"
    ) == [
        ("b", "paid:t", "paid", "a"),
        ("longer", "7", "paid", "long"),
        ("renamed", "7", "refunded", "long"),
    ]
