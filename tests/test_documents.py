"""Tests for valid JSON that exceeds Spark's parser limits and numbers that do not fit a double."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlake.functions.keys import normalize_id
from cohortlake.jobs.collect import collect_students
from cohortlake.jobs.responses import (
    append_raw_versions,
    collect_raw_catalogue,
    discover_records,
)
from cohortlake.plans import raw
from cohortlake.sources.documents import (
    WHOLE_VALUE_FIELD,
    JSON,
    TEXT,
    JsonProjection,
    with_document,
    with_payload_hash,
)
from cohortlake.sources.exact_json import to_canonical_json, load
from cohortlake.warehouse import catalog
from tests import by_hand
from tests.builders import api_response
from tests.compare import values

LONG_DIGITS = "1234567890" * 4

# These JSON fields are in canonical form and sort before all other fields.
OVERSIZED_FIELDS = [
    f'"{"a" * 50_001}":1',
    f'"a":{"7" * 5_001}',
    f'"a":{"[" * 1_000}{"]" * 1_000}',
    f'"a":{"[" * 200_000}"]"{"]" * 200_000}',
]

_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('[]{}"\\é\n '),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text("ab]"), children, max_size=3),
)


@settings(deadline=None, database=None)
@given(_JSON_VALUES, st.sampled_from([0, 97, 99, 100, 199]))
def test_fallback_parser_matches_stdlib_across_nesting_boundaries(value, depth):
    text = "[ " * depth + json.dumps(value, indent=1) + "]" * depth
    assert to_canonical_json(load(text)) == by_hand.canonical_json(json.loads(text))


@pytest.mark.parametrize("depth", [0, 99, 100, 101])
@pytest.mark.parametrize("broken", 'NaN [1],Infinity 1[] [} ] [ " [1,] 01'.split())
def test_fallback_parser_rejects_malformed_json(broken, depth):
    with pytest.raises(ValueError):
        load("[" * depth + broken + "]" * depth)


def test_listing_with_oversized_pages_loads_completely(lake):
    fields = [*OVERSIZED_FIELDS, f'"a":"{"x" * 21_000_000}"']
    bodies = [
        f'{{"students":[{{{field},"user_id":{n}}}]}}' for n, field in enumerate(fields)
    ]
    pages = [
        api_response("students", "1", page=n, body=body)
        for n, body in enumerate(bodies, 1)
    ]
    lake.land("api_pages", [*pages, api_response("students", "1", page=len(pages) + 1)])
    assert collect_students(lake.context).status == "SUCCESS"
    assert lake.stored(catalog.BRONZE_STUDENTS, "user_id") == [
        (f"{n}",) for n in range(len(pages))
    ]
    discover_records(lake.context)
    actual = lake.stored(catalog.DISCOVERED_RECORDS, "response_id", "payload_sha256")
    assert actual == [
        (n, by_hand.sha256(body[13:-2])) for n, body in enumerate(bodies, 1)
    ]


def test_raw_records_preserve_numeric_precision(lake):
    record = '{"price":12345678901234567.89}'
    lake.land(
        "api_pages", [api_response("catalogue", "1", body=f'{{"response":[{record}]}}')]
    )
    for job in (discover_records, append_raw_versions, collect_raw_catalogue):
        job(lake.context)
    for spec in (catalog.DISCOVERED_RECORDS, catalog.RAW_RECORDS):
        assert lake.stored(spec, "payload_sha256") == [(by_hand.sha256(record),)]
    assert lake.stored(catalog.RAW_CATALOGUE, "raw_payload") == [
        (record.replace(":", ": "),)
    ]


def test_ids_in_scientific_notation_preserve_precision(spark):
    cases = {
        "1e19": "10000000000000000000",
        "9007199254740993e0": "9007199254740993",
        " -1234567890123456789019E-1 ": "-123456789012345678901",
        "+.059e2": "5",
        "-.9": "0",
        "0e999999999999": "0",
        "1e-999999999": "0",
        "1e999999999": "1e999999999",
        "e5": "e5",
    }
    df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert dict(values(df.selectExpr("text", normalize_id("text")))) == cases


def test_payload_hash_ignores_key_order_and_whitespace_but_preserves_precision(spark):
    cases = {
        '{"a":1,"b":[2]}': '{"a":1,"b":[2]}',
        '{ "b": [2], "a": 1 }': '{"a":1,"b":[2]}',
        f"[ {LONG_DIGITS}1 ]": f"[{LONG_DIGITS}1]",
        f"[ 0.{LONG_DIGITS}10 ]": f"[0.{LONG_DIGITS}1]",
        "[1e999, 1.00000000000000000001e5]": "[1e999,1.00000000000000000001e5]",
    }
    df = spark.createDataFrame([(text,) for text in [*cases, "{}x"]], "text STRING")
    expected = {text: by_hand.sha256(canonical) for text, canonical in cases.items()}
    assert dict(values(with_payload_hash(df, "hash", "text"))) == expected | {
        "{}x": None
    }


def test_projections_match_between_jvm_and_fallback_parsers(spark):
    field_values = [
        *"null true 7 -0 1.0 1.50 -0.0 100.00 0.001 12345678901234567890.125 [] {}".split(),
        r'"é\u001F\n\ud83d\ude00"',
        '{"b": [1, {"z": null, "a": 2.50}], "id": null}',
        '[{"id": "x"}, 3, null, {"id": {"b": 1, "a": 2}, "more": []}]',
    ]
    schemas = (
        TEXT,
        JSON,
        [TEXT],
        [JSON],
        {"id": TEXT},
        [{"id": JSON, WHOLE_VALUE_FIELD: JSON}],
    )
    projections = [
        JsonProjection(path, schema) for path in (".a", ".a.b") for schema in schemas
    ]
    input_rows = [
        (value, n, f'{{"a": {value}, "other": {n}}}')
        for value in field_values
        for n in ("1", LONG_DIGITS)
    ]
    df = spark.createDataFrame(input_rows, "member STRING, other STRING, body STRING")
    parsed_df = with_document(df, "body", *projections).selectExpr(
        "exact_parts IS NULL AS in_jvm",
        "member",
        *(f"{projection.sql} AS {projection.name}" for projection in projections),
    )
    actual = {(row.member, row.in_jvm): row[2:] for row in parsed_df.collect()}
    assert [actual[value, False] for value in field_values] == [
        actual[value, True] for value in field_values
    ]


def test_records_differing_only_in_last_digit_are_not_deduplicated(lake):
    records = [f'{{"serial":{LONG_DIGITS}{digit},"user_id":7}}' for digit in "12"]
    records += [
        f'{{"name":[{LONG_DIGITS}],"user_id":{LONG_DIGITS}{digit}}}' for digit in "12"
    ]
    bodies = [
        f'{{"students":[{",".join(page_records)}]}}' for page_records in (records, [])
    ]
    lake.land(
        "api_pages",
        [api_response("students", "1", page=n + 1, body=bodies[n]) for n in (0, 1)],
    )
    append_raw_versions(lake.context)
    expected_keys = ["1:7", "1:7", f"41:{LONG_DIGITS}1", f"41:{LONG_DIGITS}2"]
    actual = lake.stored(
        catalog.RAW_RECORDS, "record_key", "raw_payload", "payload_sha256"
    )
    assert actual == [
        (key, record, by_hand.sha256(record))
        for key, record in zip(expected_keys, records)
    ]
    assert (
        actual[0][2]
        == "b151d68ea2b803d8bee0bbaf473be2814eda64e905b261d41b27ede1b644c6fe"
    )
    collect_students(lake.context)
    assert lake.stored(catalog.BRONZE_STUDENTS, "user_id", "name") == [
        (f"{LONG_DIGITS}1", f"[{LONG_DIGITS}]"),
        (f"{LONG_DIGITS}2", f"[{LONG_DIGITS}]"),
        ("7", None),
    ]


def test_raw_batch_preserves_large_numbers_and_deeply_nested_fields(lake):
    batches = [
        f'{{"class_id":{LONG_DIGITS},"classes":[{LONG_DIGITS}1]}}',
        f"{{{OVERSIZED_FIELDS[2]}}}",
    ]
    body = f'{{"courses": [{{"batch": [{", ".join(batches)}]}}]}}'
    batches_df = raw.extract_raw_batches(
        lake.land("api_pages", [api_response("batches", "1:0", body=body)])
    )
    assert values(batches_df, "record_key", "raw_payload") == [
        (f"41:{LONG_DIGITS}1|40:{LONG_DIGITS}", batches[0]),
        (f"sha256:{by_hand.sha256(batches[1])}", batches[1]),
    ]
