"""Tests for file imports."""

import json
from random import Random

import pytest

from cohortlake.jobs.collect import collect_enrollment_reports
from cohortlake.jobs.imports import import_files, load_enrollment_export
from cohortlake.sources.workbook import MissingSheetError, read_sheet_rows
from cohortlake.warehouse import catalog
from tests.builders import at, api_response, upload, naive_at, build_workbook
from tests.by_hand import canonical_json, sha256
from tests.stops import stopped_before_writing

ROWS = catalog.IMPORTED_ROWS
LEDGER = catalog.IMPORT_LEDGER


def test_sheet_cells_keep_their_types():
    cells = [
        (7, 7),
        (2.0, 2),
        (2.5, 2.5),
        (12345678901234567891, 12345678901234567891),
        (False, False),
        (None, None),
        (" a & b ", " a & b "),
        (b"><f>1+1</f><v>2</v>", 2),
        (b' t="str"><f>A1</f><v>text</v>', "text"),
        (
            b' t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></is>',
            "rich",
        ),
    ]
    written, expected = zip(*cells)
    content = build_workbook(
        {"Other": [["x"]], "Data": [None, list(written)]}, active=1
    )
    assert repr(list(read_sheet_rows(content, None))) == repr([(2, list(expected))])
    assert list(read_sheet_rows(content, "Other")) == [(1, ["x"])]
    with pytest.raises(MissingSheetError):
        list(read_sheet_rows(content, "data"))


@pytest.mark.parametrize(
    ("number_format", "serial", "from_1900", "from_1904"),
    [
        (14, 46_023, "2026-01-01 00:00:00", "2030-01-02 00:00:00"),
        (14, 59, "1900-02-28 00:00:00", "1904-02-29 00:00:00"),
        (
            "[$-409]d/m/yy h:mm",
            61.999_999,
            "1900-03-02 00:00:00",
            "1904-03-03 00:00:00",
        ),
        ("mmm", 366.5, "1900-12-31 12:00:00", "1905-01-01 12:00:00"),
        (21, 0.75, "18:00:00", "18:00:00"),
        ("h:mm AM/PM", 0, "00:00:00", "00:00:00"),
        ("[h]:mm", 1.5, "36:00:00", "36:00:00"),
        ("[Red]0.0 &quot;days&quot;\\m", 46_023, 46_023, 46_023),
        (2, 46_023.5, 46_023.5, 46_023.5),
        (14, -1, -1, -1),
        (14, 3_000_000, 3_000_000, 3_000_000),
    ],
)
def test_cell_is_parsed_as_date_only_with_date_format(
    number_format, serial, from_1900, from_1904
):
    sheets = {"S": [[f' s="1"><v>{serial}</v>'.encode(), serial]]}
    for date1904, expected in ((False, from_1900), (True, from_1904)):
        content = build_workbook(sheets, number_format=number_format, date1904=date1904)
        assert list(read_sheet_rows(content, None)) == [(1, [expected, serial])]


def test_loads_very_long_values(lake):
    long_value = "é" + "x" * 25_000_000
    export = f"{','.join(catalog.REPORT_FIELDS)}\n7,,,{long_value}\n"
    workbook = build_workbook({"S": [["b"], [long_value]]})
    files = [upload("a.csv", f"b,a\n{long_value},\x1f\n"), upload("b.xlsx", workbook)]
    lake.land(
        "import_files",
        [*files, upload("e.txt", export, source_name="enrollment_export")],
    )
    import_files(lake.context)
    load_enrollment_export(lake.context)
    assert lake.stored(LEDGER, "file_id", "rows_loaded")[:2] == [(1, 1), (2, 1)]
    assert lake.stored(ROWS, "file_id", "row_sha256") == [
        (1, sha256(canonical_json({"a": "\x1f", "b": long_value}))),
        (2, sha256(canonical_json({"b": long_value}))),
    ]
    assert lake.stored(catalog.BRONZE_ENROLLMENT_REPORTS, "name") == [(long_value,)]


def test_records_keep_their_source_row_numbers(lake):
    text = (
        '\ufeffuser_id, name\r\n1,Asha\r\n\r\n , \r\n1,Asha\r\n2,"R ""x""\nS"\r\n3,\r\n'
    )
    sheet = [
        ["user_id", "name", ""],
        None,
        [1, "Asha"],
        ["", None],
        [" "],
        [1, "Asha", ""],
    ]
    lake.land(
        "import_files",
        [upload("a.CSV", text), upload("b.xlsx", build_workbook({"S": sheet}))],
    )
    assert import_files(lake.context).status == "SUCCESS"
    stored = lake.stored(ROWS, "file_id", "source_row_number", "raw_payload")
    assert [
        (file_id, row_num, json.loads(payload)) for file_id, row_num, payload in stored
    ] == [
        (1, 2, {"user_id": "1", "name": "Asha"}),
        (1, 6, {"user_id": "2", "name": 'R "x"\nS'}),
        (1, 7, {"user_id": "3", "name": ""}),
        (2, 3, {"user_id": 1, "name": "Asha"}),
        (2, 5, {"user_id": " ", "name": None}),
    ]
    assert lake.stored(LEDGER, "file_id", "rows_read", "rows_loaded") == [
        (1, 4, 3),
        (2, 3, 2),
    ]


def test_invalid_files_load_no_rows(lake):
    invalid_files = {
        "bad_source_name": upload("a.csv", "a\n1\n", source_name="exams\n"),
        "unsupported_type": upload("a.csv.bak", "a\n1\n"),
        "unreadable": upload("a.csv", b"a\n" + b"1\n" * 20_000 + b"\xff\n"),
        "missing_sheet": upload(
            "a.xlsx", build_workbook({"S": [["a"]]}), sheet_name="T"
        ),
        "empty_file": upload("a.tsv", "\ufeff"),
        "bad_headers": upload("a.csv", "Email,email\n1,2\n"),
        "missing_columns": upload("a.csv", "name\n1\n", required_columns=["Name"]),
        "wrong_width": upload("a.csv", "a,b\n1,2\n3\n"),
    }
    lake.land("import_files", list(invalid_files.values()))
    assert import_files(lake.context).error_category == "RefusedFile"
    assert lake.stored(LEDGER, "file_id", "reason") == list(enumerate(invalid_files, 1))
    assert lake.stored(ROWS) == []
    assert sorted(category for (category,) in lake.runs("error_category")) == sorted(
        ["RefusedFile", *invalid_files]
    )


def test_corrupt_workbooks_are_rejected_without_aborting_import(lake):
    rng = Random(1)
    valid_workbook = build_workbook({"S": [["a", "b"], [1, "x"]]})
    corrupt_files = []
    for _ in range(1_500):
        content = bytearray(valid_workbook)
        content[rng.randrange(len(content))] = rng.randrange(256)
        corrupt_files.append(upload("a.xlsx", bytes(content)))
    lake.land("import_files", corrupt_files)
    import_files(lake.context)
    assert set(lake.stored(LEDGER, "reason")) == {
        (None,),
        ("duplicate_file",),
        ("unreadable",),
    }
    assert set(lake.stored(ROWS, "raw_payload")) == {('{"a":1,"b":"x"}',)}


def test_files_are_deduplicated_only_against_loaded_files(lake):
    text = "a\n" + "x" * 200_000
    lake.land(
        "import_files",
        [upload("a.csv", text, required_columns=["b"]), upload("b.csv", text)],
    )
    import_files(lake.context)
    lake.land(
        "import_files",
        [upload("c.csv", text), upload("d.csv", text, source_name="other")],
    )
    import_files(lake.context)
    assert lake.stored(LEDGER, "file_id", "reason", "rows_loaded") == [
        (1, "missing_columns", 0),
        (2, None, 1),
        (3, "duplicate_file", 0),
        (4, None, 1),
    ]
    assert lake.stored(ROWS, "file_id") == [(2,), (4,)]


def test_import_is_idempotent_after_crash_before_ledger_write(lake):
    lake.land("import_files", [upload("a.csv", "a\n1\n2\n")])
    with stopped_before_writing(LEDGER):
        import_files(lake.context)
    import_files(lake.context)
    import_files(lake.context)
    assert lake.stored(ROWS, "source_row_number") == [(2,), (3,)]
    assert lake.stored(LEDGER, "status", "rows_loaded") == [("LOADED", 2)]


def test_export_upserts_report_and_updates_received_at(lake):
    lake.land(
        "api_pages",
        [api_response("enrollment_reports", "k", [{"enrollment_id": 1, "name": "A"}])],
    )
    collect_run = collect_enrollment_reports(lake.context)
    texts = [
        ",".join(catalog.REPORT_FIELDS) + "\n 1 ,2-1-2026\n ,3-1-2026\n",
        "enrollment_id\n2\n",
    ]
    lake.land(
        "import_files",
        [
            upload("e.csv", text, source_name="enrollment_export", uploaded_at=at(9))
            for text in texts
        ],
    )
    run, rerun = (load_enrollment_export(lake.context) for _ in range(2))
    columns = (
        "enrollment_id",
        "enrollment_day",
        "name",
        "received_at",
        "pipeline_run_id",
    )
    assert lake.stored(catalog.BRONZE_ENROLLMENT_REPORTS, *columns) == [
        ("1", "2-1-2026", None, naive_at(9), collect_run.id)
    ]
    assert lake.stored(catalog.REJECTED_RECORDS, "reason_code") == [
        ("missing_columns",)
    ]
    assert (run.run_type, run.rows_read, run.rows_written) == ("backfill", 2, 1)
    assert (rerun.rows_read, rerun.rows_written, rerun.rows_rejected) == (2, 0, 1)
