"""Unit tests for the column functions."""

import json
import sys
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest

from cohortlake.functions import keys, numbers, payloads, sql, text, times
from tests.by_hand import canonical_json, sha256
from tests.compare import rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts the result of an expression on column ``v`` for each input."""

    def assert_expression(expression: str, cases: dict) -> None:
        df = spark.createDataFrame(pa.table({"v": list(cases)}))
        result_rows = rows(df.selectExpr(f"{expression} AS result"))
        assert dict(zip(cases, (row["result"] for row in result_rows))) == cases

    return assert_expression


def test_trim_matches_python_strip(check):
    characters = (chr(code) for code in range(sys.maxunicode))
    whitespace = "".join(filter(str.isspace, characters))
    samples = [
        f"{whitespace}a b{whitespace}",
        "\u200ba\ufeff",
        "é",
        "\x00a~",
        "",
        whitespace,
    ]
    samples += [padded for char in whitespace for padded in (f"{char}a", f"a{char}")]
    check(text.trim("v"), {sample: sample.strip() for sample in samples} | {None: None})


def test_text_cleaning(check):
    check(text.clean("v"), {"  Hello ": "Hello", "   ": None, "": None, None: None})
    check(
        text.clean_lower("v"),
        {" Person@Example.COM ": "person@example.com", "ÉCOLE": "école"},
    )
    check(text.clean_upper("v"), {"active": "ACTIVE", "straße": "STRASSE"})
    check(
        text.phone("v"),
        {"+91 (98) 765-43210": "+919876543210", "N/A": None, "१२": None},
    )
    check(
        text.first_non_empty("v", "'else'"),
        {"": "else", None: "else", " ": " ", "0": "0"},
    )


def test_number_parsing_accepts_only_decimal_or_scientific_notation(check):
    valid_cases = {"42": 42.0, " -1.5\n": -1.5, ".5": 0.5, "5.": 5.0, "+1e3": 1000.0}
    invalid_inputs = [
        "",
        "1d",
        "1,200",
        "NaN",
        "inf",
        "0x10",
        "1e999",
        "1 2",
        "१",
        None,
    ]
    check(numbers.number("v"), valid_cases | dict.fromkeys(invalid_inputs))


def test_to_integer_truncates_toward_zero_and_preserves_precision(check):
    cases = {
        "42": 42,
        "42.9": 42,
        "-42.9": -42,
        "1.5e1": 15,
        ".9": 0,
        "not-a-number": None,
    }
    edge_cases = {
        "9007199254740993": 9007199254740993,
        "9" * 30: None,
        "1e-999999999": 0,
    }
    check(numbers.to_integer("v"), cases | edge_cases)
    check(numbers.to_integer("v", "INT"), {"2147483647": 2**31 - 1, "2147483648": None})


def test_percentage_matches_numpy_and_round_exact_matches_python(spark):
    ratios_df = spark.range(400 * 400).selectExpr(
        "id % 400 AS part", "id div 400 + 1 AS whole", "id"
    )
    actual = ratios_df.selectExpr(
        "*",
        f"{numbers.percentage('part', 'whole')} AS scaled",
        f"{numbers.round_exact('100D * part / whole', 2)} AS exact",
        f"{numbers.round_exact('(id - 9000) / 60', 1)} AS minutes",
    ).toPandas()
    assert (
        actual.scaled.tolist() == np.round(actual.part / actual.whole * 100, 2).tolist()
    )
    assert actual.exact.tolist() == [
        round(x, 2) for x in (100 * actual.part / actual.whole).tolist()
    ]
    assert actual.minutes.tolist() == [
        round(x, 1) for x in ((actual.id - 9000) / 60).tolist()
    ]


def test_date_parsing(check):
    valid_cases = dict.fromkeys(
        ["01-02-2026", " 2026-2-1 ", "1/2/2026"], date(2026, 2, 1)
    )
    invalid_inputs = [
        "31-02-2026",
        "1-2-26",
        "001-2-2026",
        "1-2-0000",
        "1-2/2026",
        "2026-02-01T00:00:00",
        None,
    ]
    check(times.parse_day_first_date("v"), valid_cases | dict.fromkeys(invalid_inputs))
    month_name_cases = {
        "01 Jul 2026": date(2026, 7, 1),
        "1 JUL 2026": date(2026, 7, 1),
        "1 July 2026": None,
    }
    check(times.parse_date("v", "d MMM yyyy"), month_name_cases)


def test_second_of_day_parses_12_hour_times(check):
    valid_cases = {
        "12:00 AM": 0,
        "12:30 pm": 45_000,
        "6:30 PM": 66_600,
        "01:05 am": 3_900,
    }
    check(
        times.second_of_day("v"),
        valid_cases | dict.fromkeys(["18:30", "13:00 PM", "0:30 AM", ""]),
    )


def test_iso_timestamp_parsing(check):
    valid_cases = {
        "2026-03-08": datetime(2026, 3, 8),
        "2026-03-08 02:30": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T05:30+05:30": datetime(2026, 3, 8),
        "2026-03-08T00:00:01.1234567Z": datetime(2026, 3, 8, 0, 0, 1, 123_456),
    }
    invalid_inputs = [
        "2026",
        "soon",
        "2026-02-30",
        "2026-03-08T24:00",
        "0001-01-01T00:00+01:00",
        None,
    ]
    check(times.parse_iso_timestamp("v"), valid_cases | dict.fromkeys(invalid_inputs))


def test_epoch_zero_is_null_in_purchases_but_valid_in_listings(check):
    null_cases = dict.fromkeys([0.0, -1.0, 1.78e12, 1e300])
    check(
        times.positive_epoch_to_timestamp("v"),
        null_cases | {1.5: datetime(1970, 1, 1, 0, 0, 1, 500_000)},
    )
    check(
        times.epoch_to_date("v"),
        {0: date(1970, 1, 1), -1: date(1969, 12, 31), 2**63 - 1: None},
    )
    check(
        times.epoch_to_timestamp_ntz("v", times.IST_OFFSET_SECONDS),
        {0: datetime(1970, 1, 1, 5, 30)},
    )


def test_ntz_round_trip_is_unaffected_by_session_timezone_dst(check):
    timestamps = [
        "2026-03-08 02:30:00.000001",
        "2026-11-01 01:30:00",
        "1969-12-31 23:59:59.5",
    ]
    expected = {
        timestamp: datetime.fromisoformat(timestamp) for timestamp in timestamps
    }
    timestamp_expr = times.utc_ntz_to_timestamp("CAST(v AS TIMESTAMP_NTZ)")
    check(timestamp_expr, expected)
    check(times.timestamp_to_utc_ntz(timestamp_expr), expected)


def test_json_must_be_exactly_one_value(check):
    valid_cases = {
        ' {"b": 1, "a": {"é": [null], "c": 2}}\n': '{"a":{"c":2,"é":[null]},"b":1}',
        "null": "null",
    }
    invalid_inputs = [
        "",
        "{} x",
        "{},{}",
        "{}]",
        "{},1]",
        '{"a":1,}',
        "NaN",
        "01",
        "'a'",
        "\ufeff{}",
        None,
    ]
    check(
        payloads.canonical_json(payloads.parse_json("v")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_canonical_json_escaping_matches_python(check):
    samples = [{"Z": "".join(map(chr, range(200)))}, ["\\u001F", "\\\x1f", " 😀"]]
    expected = {json.dumps(sample): canonical_json(sample) for sample in samples}
    check(payloads.canonical_json("parse_json(v)"), expected)


def test_hash_ignores_key_order_and_whitespace(check):
    equivalent_inputs = ['{"a":1,"b":2}', '{ "b" : 2, "a" : 1 }']
    hash_expr = payloads.sha256(payloads.canonical_json("parse_json(v)"))
    check(hash_expr, dict.fromkeys(equivalent_inputs, sha256(equivalent_inputs[0])))


def test_boolean_conversion(check):
    cases = [
        (True, True),
        (False, False),
        (0, False),
        (2, True),
        ("0", False),
        ("10", True),
    ]
    cases += [(invalid_input, None) for invalid_input in ("true", "", 0.5, None, [1])]
    check(
        payloads.to_boolean("parse_json(v)"),
        {json.dumps(value): expected for value, expected in cases},
    )


def test_id_normalization(check):
    cases = {"007": "7", " 12345.0 ": "12345", "1e3": "1000", "x-7 ": "x-7", " ": None}
    check(keys.normalize_id("v"), cases | {"0" + "9" * 25: "9" * 25})


def test_record_keys_cannot_collide_by_concatenation(check):
    key_expr = keys.record_key(
        ["split_part(v, '/', 1)", "split_part(v, '/', 2)"], "'hash'"
    )
    check(
        key_expr,
        {"ab/c": "2:ab|1:c", "a/bc": "1:a|2:bc", "/ 😀 ": "1:😀", " /": "sha256:hash"},
    )


def test_fingerprints_distinguish_null_positions(spark):
    pairs_df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("", "a")], "x string, y string"
    )
    assert pairs_df.selectExpr(*keys.fingerprint(["x", "y"])).distinct().count() == 4


def test_sql_literals_are_escaped(check):
    for value in ("it's", "back\\slash\\", "${spark.app.name}", "') OR ('1"):
        check(sql.literal(value), {0: value})
