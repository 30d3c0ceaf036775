"""Builders for small test inputs. All people, addresses and secrets are synthetic."""

import hmac
import io
import json
import uuid
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlake.jobs.base import Context
from cohortlake.queries.scratch import SNAPSHOT_SETTINGS
from cohortlake.settings import WebhookSettings
from cohortlake.sources.landing import SCHEMAS, Landing
from cohortlake.warehouse.store import Warehouse
from cohortlake.warehouse.table import TableSpec
from tests.compare import Row, values

START = datetime(2026, 9, 1, tzinfo=UTC)
SIGNING_KEY = "example-signing-key"


class Lake:
    """A landing zone and warehouse for tests, both initially empty."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.landing = Landing(spark, str(root / "landing"))
        self.warehouse = Warehouse(spark, str(root / "warehouse"))
        self.context = Context(self.landing, self.warehouse, SNAPSHOT_SETTINGS)
        self._landed = 0

    def land(
        self, name: str, rows: list[Row], without: tuple[str, ...] = ()
    ) -> DataFrame:
        """Append a Parquet file to an input. The first column defaults to a sequence number."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        numbered_rows = [
            {schema.names[0]: n} | row for n, row in enumerate(rows, self._landed + 1)
        ]
        self._landed += len(rows)
        input_dir = Path(self.landing.root, f"{name}.parquet")
        input_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(numbered_rows, schema).drop_columns(list(without))
        # Write then rename so that a running stream never reads a partial file.
        pq.write_table(table, input_dir / "_draft")
        (input_dir / "_draft").rename(input_dir / f"{uuid.uuid4().hex}.parquet")
        return self.landing.read(name)

    def with_webhook(self, **settings: Any) -> Context:
        return self.context.with_settings(webhook=WebhookSettings(**settings))

    def stored(self, spec: TableSpec, *columns: str) -> list[tuple]:
        return values(self.warehouse.read(spec), *(columns or spec.columns))

    def runs(self, *columns: str) -> list[tuple]:
        """Return the selected columns of each run in the ledger, oldest first."""
        runs_df = (
            self.warehouse.ledger.runs()
            .orderBy("started_at", "run_id")
            .select(*columns)
        )
        return [tuple(row) for row in runs_df.collect()]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def naive_at(seconds: float) -> datetime:
    return at(seconds).replace(tzinfo=None)


def attendance_mark(
    student: int | None, status: str | None = "P", session: int = 500, **changes: Any
) -> Row:
    return {
        "report_day": date(2026, 7, 1),
        "received_at": START,
        "batch_id": 1,
        "student_id": student,
        "attendance_id": session,
        "class_id": 70,
        "class_date": "01 Jul 2026",
        "start_time": "10:00 AM",
        "attendance_status": status,
        "student_batch_status": "Active",
        "batch_name": "B1",
    } | changes


def envelope(resource: str, records: Any, more: Any = False) -> dict[str, Any]:
    return {"code": 200} | {
        "catalogue": {"response": records},
        "batches": {"courses": records},
        "classes": {"class": {"courses_array": records}},
        "sessions": {"classes": records},
        "students": {"students": records},
        "course_enrollments": {"classes": records},
        "enrollment_reports": {
            "result": {"studentlist": records},
            "page_context": {"has_more_page": more},
        },
    }[resource]


def api_response(
    resource: str,
    key: str,
    records: Any = (),
    page: int = 1,
    more: Any = False,
    **changes: Any,
) -> Row:
    return {
        "resource": resource,
        "request_key": key,
        "page": page,
        "http_status": 200,
        "body": json.dumps(envelope(resource, records, more)),
        "received_at": START,
    } | changes


def course(bundle_id: Any, name: str, *batches: Row) -> Row:
    return {"bundle_id": bundle_id, "bundle_name": name, "batch": list(batches)}


def purchase_event(
    enrollment_id: Any, seconds: float = 0, event_ts: Any = None, **payload: Any
) -> Row:
    body = {
        "event": {"event": "transaction.user_purchase_completed", "event_ts": event_ts},
        "payload": {"enrollment_id": enrollment_id} | payload,
    }
    return {
        "source": "lms",
        "received_at": naive_at(seconds),
        "raw_payload": json.dumps(body),
    }


def delivery(
    request_id: str, seconds: float = 0, body: Any = None, **headers: str | None
) -> Row:
    """Build a valid delivery from a fixed client IP. Underscores in header names become hyphens."""
    content = {"event_id": request_id} if body is None else body
    all_headers = {"Content_Type": "application/json"} | headers
    return {
        "request_id": request_id,
        "received_at": at(seconds),
        "remote_addr": "192.0.2.1",
        "headers": [
            {"name": k.replace("_", "-"), "value": v} for k, v in all_headers.items()
        ],
        "body": content if isinstance(content, bytes) else json.dumps(content).encode(),
        "latency_ms": 5.0,
    }


def sign_delivery(
    request: Row, key: str = SIGNING_KEY, timestamp: str | None = None, prefix: str = ""
) -> Row:
    timestamp = (
        str(int(request["received_at"].timestamp())) if timestamp is None else timestamp
    )
    digest = hmac.new(
        key.encode(), f"{timestamp}.".encode() + (request["body"] or b""), "sha256"
    )
    headers = {
        "X-Webhook-Timestamp": timestamp,
        "X-Webhook-Signature": prefix + digest.hexdigest(),
    }
    return request | {
        "headers": request["headers"]
        + [{"name": k, "value": v} for k, v in headers.items()]
    }


def queue_file(
    name: str, content: bytes | None = None, state: str = "pending", **record: Any
) -> Row:
    defaults = {
        "request_id": name,
        "source": "lms",
        "received_at": START.isoformat(),
        "raw_payload": "{}",
        "dedup_key": name,
    }
    line = json.dumps(defaults | record).encode() + b"\n"
    return {
        "file_name": name,
        "state": state,
        "content": line if content is None else content,
        "modified_at": START,
    }


def upload(file_name: str, content: str | bytes, **changes: Any) -> Row:
    return {
        "source_name": "exams",
        "file_name": file_name,
        "content": content.encode() if isinstance(content, str) else content,
        "uploaded_at": START,
    } | changes


def _cell_xml(address: str, value: Any, shared_strings: list[str]) -> str:
    if isinstance(value, bytes):
        return f'<c r="{address}"{value.decode()}</c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, str):
        shared_strings.append(value)
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def build_workbook(
    sheets: dict[str, list[list[Any] | None]],
    active: int = 0,
    number_format: int | str | None = None,
    date1904: bool = False,
) -> bytes:
    """Build an XLSX file. ``None`` omits a row or cell; bytes are raw XML after the cell address.

    Style 1 uses ``number_format``, which is a built-in format ID or a custom format code.
    """
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []
    parts, sheet_entries = {}, ""
    rels = f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/strings.xml"/>'
    for index, (name, rows) in enumerate(sheets.items()):
        rows_xml = ""
        for row_num, row in enumerate(rows, 1):
            if row is not None:
                cells = (
                    _cell_xml(f"{chr(65 + i)}{row_num}", v, shared_strings)
                    for i, v in enumerate(row)
                )
                rows_xml += f'<row r="{row_num}">{"".join(cells)}</row>'
        sheet = f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>"
        parts[f"xl/tabs/{index}.xml"] = sheet
        sheet_entries += f'<sheet name="{name}" sheetId="{index + 1}" r:id="t{index}"/>'
        rels += f'<Relationship Id="t{index}" Type="{rels_ns}/worksheet" Target="tabs/{index}.xml"/>'
    items = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts["xl/strings.xml"] = f"<sst {main_ns}>{items}</sst>"
    if number_format is not None:
        is_custom = isinstance(number_format, str)
        custom_format = (
            f'<numFmt numFmtId="164" formatCode="{number_format}"/>' * is_custom
        )
        styles = (
            f'<xf numFmtId="0"/><xf numFmtId="{164 if is_custom else number_format}"/>'
        )
        sections = f"<numFmts>{custom_format}</numFmts><cellXfs>{styles}</cellXfs>"
        parts["xl/looks.xml"] = f"<styleSheet {main_ns}>{sections}</styleSheet>"
        rels += f'<Relationship Id="f" Type="{rels_ns}/styles" Target="looks.xml"/>'
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels}</Relationships>"
    parts["xl/workbook.xml"] = (
        f'<workbook {main_ns} xmlns:r="{rels_ns}"><workbookPr date1904="{int(date1904)}"/>'
        f'<bookViews><workbookView activeTab="{active}"/>'
        f"</bookViews><sheets>{sheet_entries}</sheets></workbook>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()
