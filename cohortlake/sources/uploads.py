"""Read uploaded CSV, TSV and XLSX files as numbered records.

Spark's CSV reader drops blank lines, cannot distinguish empty fields from missing ones and requires
the same header in all files, and Spark has no workbook reader. Files are therefore split into
records in Python tasks, and all validation and transformation is left to Spark. A workbook or a
file landed as a single binary value is parsed by one task, while a delimited file in storage is
split across tasks according to its size.
"""

import csv
import io
import json
import re
import sys
import time
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlake.functions.payloads import sha256
from cohortlake.functions.sql import literal
from cohortlake.operators.frames import checkpoint_with_metrics, project, union_all
from cohortlake.operators.joins import (
    join_skewed_lookup,
    broadcast_if_small,
    join,
    broadcast_size_expr,
)
from cohortlake.operators.running import with_row_number
from cohortlake.session import meanwhile
from cohortlake.sources.delimited import FILE_KEY, read_fingerprints, read_record_chunks
from cohortlake.sources.workbook import Cell, MissingSheetError, read_sheet_rows

_DELIMITERS = {"csv": ",", "tsv": "\t"}
FORMATS = (*_DELIMITERS, "xlsx")

# Exceptions raised when decoding a file that is corrupt or not in the expected format.
_CORRUPT_FILE_ERRORS = (
    ArithmeticError,
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    csv.Error,
    zlib.error,
)

_DECODE_COLUMNS = ("file_id", "file_format", "sheet_name")
_RECORDS_PER_BATCH = 4_096
_RECORDS_PER_BLOCK = 1_024
_RECORD_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "is_sheet": pa.bool_(),
        "number": pa.int64(),
        "texts": pa.list_(pa.string()),
        "is_text": pa.list_(pa.bool_()),
        "failure": pa.string(),
    }
)


class Uploads(NamedTuple):
    """File metadata, with checksums in place of content, and the records parsed from the files."""

    files: DataFrame
    records: DataFrame


def extract_file_extension(file_name: str) -> str:
    """Build a SQL expression for the lowercase file extension."""
    return rf"lower(regexp_extract({file_name}, r'\.([^.]*)\z'))"


def read_uploads(
    spark: SparkSession,
    paths: Sequence[str],
    source_name: str,
    sheet_name: str | None = None,
    required_columns: Sequence[str] = (),
    file_format: str | None = None,
) -> Uploads:
    """Read files, folders or globs as uploads stamped with the current time.

    Files are deduplicated by path and ordered by modification time, then path. The format is
    inferred from each file's extension unless ``file_format`` is set. Delimited files can be any
    size; other files are limited to 2 GiB.
    """
    scan_df = spark.read.format("binaryFile").load(list(paths))
    urls = sorted(set(scan_df.inputFiles()))
    paths_by_format = defaultdict(list)
    for url in urls:
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(url))
        paths_by_format[file_format or url.rpartition(".")[2].lower()].append(
            escaped_path
        )
    paths_by_delimiter = {
        sep: paths_by_format.pop(fmt)
        for fmt, sep in _DELIMITERS.items()
        if fmt in paths_by_format
    }
    other_paths = [path for group in paths_by_format.values() for path in group]

    now_micros = time.time_ns() // 1_000
    required_columns_sql = ", ".join(map(literal, required_columns))
    file_name_expr = "url_decode(replace(substring_index(url, '/', -1), '+', '%2B'))"
    files, metrics = checkpoint_with_metrics(
        project(
            with_row_number(
                _list_file_metadata(scan_df, urls),
                [],
                ["modificationTime", "url"],
                "place",
            ),
            "file",
            file_id=f"{now_micros} + place",
            source_name=literal(source_name),
            file_name=file_name_expr,
            file_format=(
                literal(file_format)
                if file_format
                else extract_file_extension(file_name_expr)
            ),
            file_size_bytes="nvl(length, 0)",
            sheet_name=f"CAST({literal(sheet_name)} AS STRING)",
            required_columns=f"CAST(array({required_columns_sql}) AS ARRAY<STRING>)",
            uploaded_at=f"timestamp_micros({now_micros})",
        ),
        size=broadcast_size_expr("concat_ws('', file_format, sheet_name)"),
        largest="max(file_size_bytes)",
    )
    file_lookup = broadcast_if_small(
        files.select("file", *_DECODE_COLUMNS), metrics["size"]
    )
    binary_df = (
        spark.read.format("binaryFile").load(other_paths)
        if other_paths
        else scan_df.where("false")
    )
    binary_df = project(binary_df, "content", file=FILE_KEY)
    hash_dfs = [project(binary_df, "file", file_sha256=sha256("content"))]
    record_dfs = [
        split_records(
            join(binary_df, file_lookup, "file").where("file_format = 'xlsx'")
        )
    ]
    if paths_by_delimiter:
        delimited_paths = [
            path for group in paths_by_delimiter.values() for path in group
        ]
        with meanwhile(
            spark, read_fingerprints, spark, delimited_paths, metrics["largest"]
        ) as hash_future:
            chunks = join_skewed_lookup(
                read_record_chunks(spark, paths_by_delimiter),
                file_lookup,
                ["file"],
                "inner",
            )
        hash_dfs.append(hash_future.result())
        record_dfs.append(_decode_records(chunks))
    # Only empty files and files containing just a byte order mark have no lines to hash.
    empty_hash_expr = sha256("substring(X'EFBBBF', 1, int(file_size_bytes))")
    joined_df = join(files, union_all(hash_dfs), "file", "left")
    hashed_files = joined_df.withColumn(
        "file_sha256", F.expr(f"coalesce(file_sha256, {empty_hash_expr})")
    )
    return Uploads(hashed_files.drop("file"), union_all(record_dfs))


def _list_file_metadata(scan_df: DataFrame, urls: list[str]) -> DataFrame:
    """Return each file's modification time and size.

    Spark lists empty files but omits them from the scan, so their metadata is null.
    """
    urls_df = scan_df.sparkSession.createDataFrame(
        pa.table({"url": pa.array(urls, pa.string())})
    )
    # The file listing and the scan format URLs without an authority differently.
    normalize_url = r"regexp_replace({}, r'\A([^/]*:)///', '$1/')".format
    metadata_df = project(
        scan_df,
        "modificationTime",
        "length",
        file=FILE_KEY,
        url=normalize_url("_metadata.file_path"),
    )
    return join(
        project(urls_df, url=normalize_url("url")),
        metadata_df.distinct(),
        "url",
        "left",
    )


def split_records(files: DataFrame) -> DataFrame:
    """Split files into one row per record, with a 1-based ``number`` and its cells as ``texts``.

    ``files`` must have ``file_id``, ``file_format``, ``sheet_name`` and ``content``. For
    worksheets, ``is_text`` is false for cells serialized as JSON numbers or booleans. A file that
    cannot be fully read produces an extra row with the reason in ``failure``. Each file is decoded
    by a single task, and its records are then repartitioned for parallel processing.
    """
    records = _decode_records(project(files, "*", first_number="CAST(NULL AS BIGINT)"))
    return records.repartition("file_id", F.expr(f"number div {_RECORDS_PER_BLOCK}"))


def _decode_records(content_df: DataFrame) -> DataFrame:
    """Decode records from whole files, or from file chunks when ``first_number`` is set."""
    input_df = content_df.select(*_DECODE_COLUMNS, "first_number", "content")
    return input_df.mapInArrow(_split_files, from_arrow_schema(_RECORD_SCHEMA))


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = (file.as_py() for file in batch.to_struct_array())
        records = (record for file in files for record in _split_file(**file))
        for chunk in batched(records, _RECORDS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=_RECORD_SCHEMA)


def _split_file(
    file_id: int,
    file_format: str,
    sheet_name: str | None,
    first_number: int | None,
    content: bytes,
) -> Iterator[tuple]:
    is_sheet = file_format == "xlsx"
    if is_sheet:
        rows = read_sheet_rows(content, sheet_name)
    else:
        rows = _read_delimited_rows(content, _DELIMITERS[file_format], first_number)
    try:
        for row_number, cells in rows:
            values, is_text = _stringify_cells(cells) if is_sheet else (cells, None)
            yield file_id, is_sheet, row_number, values, is_text, None
    except MissingSheetError:
        yield file_id, is_sheet, None, None, None, "missing_sheet"
    except _CORRUPT_FILE_ERRORS:
        yield file_id, is_sheet, None, None, None, "unreadable"


def _stringify_cells(cells: list[Cell]) -> tuple[list[str | None], list[bool]]:
    values = [
        cell if cell is None or isinstance(cell, str) else json.dumps(cell)
        for cell in cells
    ]
    return values, [isinstance(cell, str) for cell in cells]


def _read_delimited_rows(
    content: bytes, delimiter: str, first_number: int | None
) -> Iterator[tuple[int, list[Cell]]]:
    csv.field_size_limit(sys.maxsize)
    encoding = "utf-8" if first_number else "utf-8-sig"
    stream = io.TextIOWrapper(io.BytesIO(content), encoding=encoding, newline="")
    return enumerate(csv.reader(stream, delimiter=delimiter), start=first_number or 1)
