"""Read the cell values of an XLSX sheet directly from the workbook's XML parts."""

import io
import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

Cell = str | int | float | bool | None

# Built-in number format IDs for dates, times of day and elapsed time.
_BUILT_IN_FORMATS = {
    "date": (14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 54, 57, 58),
    "time": (18, 19, 20, 21, 32, 33, 34, 35, 45, 47, 52, 53, 55, 56),
    "elapsed": (46,),
}
_ELAPSED_FIELD = re.compile(r"\[(h+|m+|s+)\]")
_LITERAL = re.compile(r'"[^"]*"|[\\_*].')
_BRACKETED = re.compile(r"\[[^\]]*\]|am/pm|general")


class MissingSheetError(Exception):
    """Raised when the workbook has no sheet with the requested name."""


@dataclass(frozen=True)
class _WorkbookMetadata:
    """Shared strings, each style's date/time format type (if any), and the date system."""

    strings: list[str]
    time_styles: dict[str, str | None]
    starts_in_1904: bool


def read_sheet_rows(
    content: bytes, sheet_name: str | None
) -> Iterator[tuple[int, list[Cell]]]:
    """Yield ``(row_number, cells)`` for each row of the named sheet, or else the active sheet.

    Formulas return their cached value and missing cells return ``None``. Numbers formatted as
    dates become 'yyyy-MM-dd HH:mm:ss' strings, and times of day become 'HH:mm:ss'.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        sheet_path, metadata = _open(archive, sheet_name)
        row_number = 0
        for row in _iter_elements(archive, sheet_path, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells: list[Cell] = []
            for cell in row.iterfind("{*}c"):
                cells += [None] * (_parse_column_index(cell.get("r", "")) - len(cells))
                cells.append(_parse_cell_value(cell, metadata))
            yield row_number, cells


def _open(archive: ZipFile, sheet_name: str | None) -> tuple[str, _WorkbookMetadata]:
    """Return the sheet's path in the archive and the metadata needed to parse its cells."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheets = {
        sheet.get("name"): sheet for sheet in workbook.iterfind("{*}sheets/{*}sheet")
    }
    if not sheet_name:
        view = workbook.find("{*}bookViews/{*}workbookView")
        sheet_name = list(sheets)[0 if view is None else int(view.get("activeTab", 0))]
    if sheet_name not in sheets:
        raise MissingSheetError(sheet_name)
    parts = {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part_path = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = (
            part_path
        )
    attributes = {
        name.rpartition("}")[2]: value for name, value in sheets[sheet_name].items()
    }
    items = (
        _iter_elements(archive, parts["sharedStrings"], "si")
        if "sharedStrings" in parts
        else ()
    )
    styles = (
        ElementTree.fromstring(archive.read(parts["styles"]))
        if "styles" in parts
        else None
    )
    return parts[attributes["id"]], _WorkbookMetadata(
        [_extract_text(item) for item in items],
        {} if styles is None else _parse_time_styles(styles),
        any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        ),
    )


def _parse_time_styles(styles: Element) -> dict[str, str | None]:
    kinds = {
        str(fmt_id): kind
        for kind, fmt_ids in _BUILT_IN_FORMATS.items()
        for fmt_id in fmt_ids
    }
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        kinds[num_fmt.get("numFmtId")] = _classify_time_format(
            num_fmt.get("formatCode", "")
        )
    indexed_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index): kinds.get(style.get("numFmtId")) for index, style in indexed_styles
    }


def _classify_time_format(format_code: str) -> str | None:
    """Classify a custom number format as "elapsed", "time", "date" or ``None``.

    Ignores quoted text, escaped characters and bracketed sections other than elapsed-time fields.
    """
    code = _LITERAL.sub("", format_code).partition(";")[0].lower()
    letters = set(_BRACKETED.sub("", code))
    if _ELAPSED_FIELD.search(code):
        return "elapsed"
    if letters & set("hs") and not letters & set("dy"):
        return "time"
    return "date" if letters & set("dmy") else None


def _format_serial_time(serial: float, kind: str, starts_in_1904: bool) -> str | None:
    """Format an Excel serial date to the nearest second, or return ``None`` if out of range."""
    if not 0 <= serial < (2_957_004 if starts_in_1904 else 2_958_466) - 1 / 172_800:
        return None
    seconds = round(serial * 86_400)
    has_date = seconds >= 86_400 or (kind == "date" and starts_in_1904)
    if kind == "elapsed" or not has_date:
        return f"{seconds // 3_600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        datetime(1904, 1, 1)
        if starts_in_1904
        else datetime(1899, 12, 30 + (serial < 60))
    )
    return str(epoch + timedelta(seconds=seconds))


def _iter_elements(archive: ZipFile, part_path: str, tag: str) -> Iterator[Element]:
    """Stream elements with the given tag to avoid loading a large sheet into memory."""
    with archive.open(part_path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(element: Element) -> str:
    runs = [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
    return "".join(run.text or "" for run in runs)


def _parse_column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference such as ``AB7``."""
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + int(letter, 36) - 9
    if column_number > 16_384:
        raise ValueError("cell lies beyond the last column of a sheet")
    return column_number - 1


def _parse_cell_value(cell: Element, metadata: _WorkbookMetadata) -> Cell:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    inline_str = cell.find("{*}is")
    if cell_type == "inlineStr" and inline_str is not None:
        return _extract_text(inline_str)
    if not raw_value:
        return raw_value if cell_type == "str" else None
    if cell_type == "s":
        return metadata.strings[int(raw_value)]
    if cell_type == "b":
        return raw_value in ("1", "true")
    if cell_type != "n":
        return raw_value
    number = int(raw_value) if raw_value.lstrip("-").isdigit() else float(raw_value)
    format_kind = metadata.time_styles.get(cell.get("s", "0"))
    if format_kind and (
        text := _format_serial_time(number, format_kind, metadata.starts_in_1904)
    ):
        return text
    return int(number) if number == int(number) else number
