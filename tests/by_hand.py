"""Row-by-row reference implementations for checking Spark logic that SQL cannot express."""

import csv
import hashlib
import hmac
import io
import json
import re
from collections import defaultdict
from datetime import UTC, timedelta
from string import ascii_uppercase
from typing import Any
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile

from cohortlake.warehouse.catalog import REPORT_FIELDS
from tests.builders import SIGNING_KEY
from tests.compare import Row


def canonical_json(value: Any) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


class ReferenceRateLimiter:
    """Sliding-window rate limiter that rescans all of a key's admitted requests on each call."""

    def __init__(self, limit: int, seconds: int) -> None:
        self.limit = limit
        self.window = timedelta(seconds=seconds)
        self.admitted = defaultdict(list)

    def admits(self, key: str, request: Row) -> bool:
        now = request["received_at"]
        if (
            sum(now - timestamp <= self.window for timestamp in self.admitted[key])
            >= self.limit
        ):
            return False
        self.admitted[key].append(now)
        return True


def sort_by_arrival(deliveries: list[Row]) -> list[Row]:
    return sorted(
        deliveries, key=lambda request: (request["received_at"], request["request_id"])
    )


def get_header(request: Row, name: str) -> str | None:
    matches = (
        h["value"]
        for h in request["headers"] or ()
        if h and (h["name"] or "").lower() == name
    )
    return next((value for value in matches if value is not None), None)


def get_client_ip(request: Row) -> str:
    forwarded = get_header(request, "x-forwarded-for")
    address = (request["remote_addr"] or "unknown") if forwarded is None else forwarded
    return address.split(",")[0].strip()


def get_signature_error(
    request: Row, nonce_limiter: ReferenceRateLimiter
) -> str | None:
    signature, timestamp, nonce = (
        get_header(request, f"x-webhook-{name}")
        for name in ("signature", "timestamp", "nonce")
    )
    if not signature or not timestamp:
        return "missing_header"
    if not re.fullmatch("[+-]?[0-9]+", timestamp.strip()):
        return "bad_timestamp"
    if (
        abs(
            int(timestamp) - int(request["received_at"].replace(tzinfo=UTC).timestamp())
        )
        > 300
    ):
        return "stale_timestamp"
    if nonce and not nonce_limiter.admits(nonce, request):
        return "replayed_nonce"
    message = f"{timestamp}.".encode() + (request["body"] or b"")
    expected = hmac.new(SIGNING_KEY.encode(), message, "sha256").hexdigest()
    return None if signature.removeprefix("sha256=") == expected else "bad_signature"


def expected_delivery_outcomes(
    deliveries: list[Row],
    body_errors: dict[str, str],
    dedup_keys: dict[str, str],
    existing_keys: set[str],
) -> list[Row]:
    """Return each delivery's outcome in arrival order, given its body error and dedup key."""
    ip_limiter = ReferenceRateLimiter(120, 60)
    nonce_limiter = ReferenceRateLimiter(1, 300)
    seen = set(existing_keys)
    outcomes = []
    for request in sort_by_arrival(deliveries):
        request_id = request["request_id"]
        status = 200
        reason = None
        key = None
        if not ip_limiter.admits(get_client_ip(request), request):
            outcome, status = "rate_limited", 429
        elif reason := get_signature_error(request, nonce_limiter):
            outcome, status = "unauthorized", 401
        elif reason := body_errors[request_id]:
            outcome = "invalid"
        else:
            key = dedup_keys[request_id]
            outcome = "duplicate" if key in seen else "stored"
            seen.add(key)
        columns = ("request_id", "outcome", "http_status", "reason", "dedup_key")
        outcomes.append(dict(zip(columns, (request_id, outcome, status, reason, key))))
    return outcomes


def _read_delimited(content: bytes, delimiter: str) -> list[list[str]]:
    csv.field_size_limit(2**30)
    buffer = io.StringIO(content.decode("utf-8-sig"), newline="")
    return list(csv.reader(buffer, delimiter=delimiter))


class MissingSheetError(Exception):
    pass


def _read_sheet(content: bytes, sheet_name: str | None) -> dict[int, list[Any]]:
    """Read an entire sheet with a DOM parser. Supports up to 26 columns and no dates."""
    archive = ZipFile(io.BytesIO(content))

    def find_all(node: Any, tag: str) -> list[Any]:
        return node.getElementsByTagNameNS("*", tag)

    def read_part(target: str) -> Any:
        return parseString(
            archive.read(target[1:] if target[0] == "/" else f"xl/{target}")
        )

    def get_text(node: Any, tag: str) -> str:
        return "".join(
            child.data for elem in find_all(node, tag) for child in elem.childNodes
        )

    book = read_part("workbook.xml")
    rels = find_all(read_part("_rels/workbook.xml.rels"), "Relationship")
    targets = {rel.getAttribute("Id"): rel.getAttribute("Target") for rel in rels}
    string_rels = [
        rel for rel in rels if rel.getAttribute("Type").endswith("sharedStrings")
    ]
    shared_strings = [
        item
        for rel in string_rels
        for item in find_all(read_part(rel.getAttribute("Target")), "si")
    ]
    sheets = {
        elem.getAttribute("name"): elem.getAttribute("r:id")
        for elem in find_all(book, "sheet")
    }
    active = sum(
        int(view.getAttribute("activeTab") or 0)
        for view in find_all(book, "workbookView")
    )
    if sheet_name and sheet_name not in sheets:
        raise MissingSheetError

    def parse_cell(cell: Any) -> Any:
        cell_type = cell.getAttribute("t")
        raw = get_text(cell, "v")
        if cell_type in ("inlineStr", "str", "e"):
            return get_text(cell, "t") + raw
        if cell_type in ("s", "b"):
            return (
                get_text(shared_strings[int(raw)], "t")
                if cell_type == "s"
                else raw == "1"
            )
        number = json.loads(raw or "null")
        return int(number) if number is not None and number == int(number) else number

    rows_by_number = {}
    for row in find_all(
        read_part(targets[sheets[sheet_name or list(sheets)[active]]]), "row"
    ):
        cells = {
            cell.getAttribute("r")[0]: parse_cell(cell) for cell in find_all(row, "c")
        }
        rows_by_number[int(row.getAttribute("r"))] = [
            cells.get(letter) for letter in ascii_uppercase
        ]
    return rows_by_number


def _trim_trailing_empty_cells(cells: list[Any]) -> list[Any]:
    non_empty_positions = (
        pos for pos, cell in enumerate(cells, 1) if cell not in (None, "")
    )
    return cells[: max(non_empty_positions, default=0)]


def read_file(file: Row) -> str | list[tuple[int, str]]:
    """Return (row number, payload) for each data record, or the file's rejection reason."""
    suffix = file["file_name"].lower().rpartition(".")[2]
    if not re.fullmatch("[a-z][a-z0-9_]{1,62}", file["source_name"] or ""):
        return "bad_source_name"
    if suffix not in ("csv", "tsv", "xlsx"):
        return "unsupported_type"
    try:
        if suffix == "xlsx":
            records = _read_sheet(file["content"], file["sheet_name"])
            header_row = _trim_trailing_empty_cells(records.get(1, []))
            data = {
                n: cells
                for n, cells in records.items()
                if n > 1 and _trim_trailing_empty_cells(cells)
            }
            has_valid_width = all(
                len(_trim_trailing_empty_cells(cells)) <= len(header_row)
                for cells in data.values()
            )
        else:
            delimiter = "," if suffix == "csv" else "\t"
            records = dict(enumerate(_read_delimited(file["content"], delimiter), 1))
            header_row = records.get(1, [])
            data = {
                n: cells
                for n, cells in records.items()
                if n > 1 and "".join(cells).strip()
            }
            has_valid_width = all(
                len(cells) == len(header_row) for cells in data.values()
            )
    except (UnicodeDecodeError, BadZipFile):
        return "unreadable"
    except MissingSheetError:
        return "missing_sheet"
    headers = ["" if cell is None else str(cell).strip() for cell in header_row]
    if not records:
        return "empty_file"
    if (
        not headers
        or "" in headers
        or len({name.casefold() for name in headers}) < len(headers)
    ):
        return "bad_headers"
    if set(file["required_columns"] or ()) - {None, *headers}:
        return "missing_columns"
    if not has_valid_width:
        return "wrong_width"
    padding = [None] * len(headers)
    return [
        (n, canonical_json(dict(zip(headers, cells + padding))))
        for n, cells in data.items()
    ]


def expected_imports(files: list[Row]) -> tuple[list[Row], list[Row]]:
    """Return the expected import ledger entries and loaded rows."""
    ledger, rows, loaded_keys = [], [], set()
    for file in sorted(files, key=lambda file: file["file_id"]):
        result = read_file(file)
        file_key = (file["source_name"], file["content"])
        reason = result if isinstance(result, str) else None
        if not reason and file_key in loaded_keys:
            reason = "duplicate_file"
        records = [] if reason else result
        loaded_keys |= set() if reason else {file_key}
        first_row_by_payload = {
            payload: row_num for row_num, payload in reversed(records)
        }
        ledger.append(
            {
                "file_id": file["file_id"],
                "source_name": file["source_name"],
                "file_sha256": sha256(file["content"]),
                "file_size_bytes": len(file["content"]),
                "status": "FAILED" if reason else "LOADED",
                "reason": reason,
                "rows_read": len(records),
                "rows_loaded": len(first_row_by_payload),
            }
        )
        rows += [
            {
                "file_id": file["file_id"],
                "source_row_number": row_num,
                "source_name": file["source_name"],
                "row_sha256": sha256(payload),
                "raw_payload": payload,
            }
            for payload, row_num in first_row_by_payload.items()
        ]
    return ledger, rows


def expected_exported_reports(files: list[Row]) -> list[Row]:
    reports = {}
    for file in sorted(files, key=lambda file: file["file_id"]):
        try:
            records = _read_delimited(file["content"], ",")
        except (UnicodeDecodeError, csv.Error):
            continue
        is_export = file["source_name"] == "enrollment_export"
        if is_export and records and set(records[0]) >= set(REPORT_FIELDS):
            for cells in records[1:]:
                row = dict(zip(records[0], cells))
                report = {
                    name: row.get(name, "").strip() or None for name in REPORT_FIELDS
                }
                reports[report["enrollment_id"]] = report | {
                    "received_at": file["uploaded_at"]
                }
    return [report for enrollment_id, report in reports.items() if enrollment_id]


def _first_record_list(value: Any) -> list[Row] | None:
    if isinstance(value, dict):
        candidates = (_first_record_list(member) for member in value.values())
        return next((records for records in candidates if records is not None), None)
    is_record_list = isinstance(value, list) and all(
        isinstance(item, dict) for item in value
    )
    return value if is_record_list else None


def _flatten_record(record: Row) -> Row:
    while nested := [name for name, value in record.items() if isinstance(value, dict)]:
        record = dict(record)
        record |= {
            f"{nested[0]}.{name}": value
            for name, value in record.pop(nested[0]).items()
        }
    return record


def expected_raw_catalogue(ok_responses: list[Row]) -> list[Row]:
    rows_by_payload = {}
    for response in sorted(ok_responses, key=lambda response: -response["response_id"]):
        body = json.loads(response["body"])
        records = _first_record_list(body)
        for record in map(_flatten_record, [body] if records is None else records):
            ids = (record.get(name) for name in ("Bundle id", "bundle_id", "_id", "id"))
            raw_id = next((value for value in ids if value is not None), None)
            payload = json.dumps(record, sort_keys=True)
            rows_by_payload[payload] = {
                "row_sha256": sha256(payload),
                "bundle_id": (
                    raw_id if isinstance(raw_id, str | None) else canonical_json(raw_id)
                ),
                "raw_payload": payload,
                "received_at": response["received_at"],
            }
    return list(rows_by_payload.values())
