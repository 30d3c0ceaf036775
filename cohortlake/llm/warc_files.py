"""Low-level WARC file I/O, run by executor tasks against shared storage."""

import gzip
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

INDEX_SUFFIX = ".idx"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_RECORD_END = b"\r\n\r\n"
_READ_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when the rest of a file cannot be parsed as WARC records."""


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file and rename it to ``uri`` on success, unless ``uri`` already exists."""
    fs, path = resolve_uri(uri)
    folder, _, filename = path.rpartition("/")
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as file:
        yield file
    if fs.get_file_info(path).type == FileType.NotFound:
        fs.move(temp_path, path)
    else:
        fs.delete_file(temp_path)


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    headers = {}
    name = ""
    start = message.find(b"\n") + 1
    while (end := message.find(b"\n", start)) >= 0:
        line = message[start:end].decode(errors="replace").rstrip("\r")
        start = end + 1
        if not line:
            break
        if name and line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers, message[start:]


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and raw bytes. Framing uses Content-Length, never delimiters."""
    while line := stream.readline(_READ_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not begin with a version line")
        chunks = [line]
        while line.strip(b"\r\n"):
            chunks.append(line := stream.readline())
        headers, _ = split_message(b"".join(chunks))
        content_length = headers.get("content-length", "")
        if not (line and content_length.isdecimal() and len(content_length) < 20):
            raise CorruptArchiveError("a record's header is cut off or has no length")
        remaining_bytes = int(content_length)
        while remaining_bytes:
            chunks.append(stream.read(min(remaining_bytes, _READ_BYTES)))
            if not chunks[-1]:
                raise CorruptArchiveError("a record is cut off")
            remaining_bytes -= len(chunks[-1])
        yield headers, b"".join([*chunks, _RECORD_END])


def rewrite_as_members(
    source_uri: str, target_uri: str, level: int
) -> tuple[int, str | None]:
    """Rewrite a file in one pass, with one gzip member and one sidecar index entry per record.

    Only one record is held in memory at a time. Returns the record count and, if corruption ended
    the read early, the error message. The output is byte-for-byte deterministic.
    """
    fs, path = resolve_uri(source_uri)
    record_count, offset, error_message = 0, 0, None
    with (
        BufferedReader(
            fs.open_input_stream(path, compression=None), _READ_BYTES
        ) as raw,
        _open_atomic_output(target_uri + INDEX_SUFFIX) as index,
        _open_atomic_output(target_uri) as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        try:
            for headers, record in _iter_records(stream):
                length = archive.write(zlib.compress(record, level, _GZIP_WBITS))
                entry = {
                    "offset": offset,
                    "length": length,
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                record_count, offset = record_count + 1, offset + length
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return record_count, error_message


def read_members(uri: str, members: list[dict[str, int]]) -> Iterator[dict]:
    """Yield records using one range read. ``members`` must be close together, in offset order."""
    fs, path = resolve_uri(uri)
    start_offset = members[0]["offset"]
    last_member = members[-1]
    with fs.open_input_file(path) as file:
        buffer = memoryview(
            file.read_at(
                last_member["offset"] + last_member["length"] - start_offset,
                start_offset,
            )
        )
    for member in members:
        compressed = buffer[member["offset"] - start_offset :][: member["length"]]
        warc_headers, payload = split_message(
            zlib.decompress(compressed, _GZIP_WBITS)[: -len(_RECORD_END)]
        )
        http_headers = {}
        if warc_headers.get("content-type", "").startswith("application/http"):
            http_headers, payload = split_message(payload)
        yield {
            "archive": uri,
            "offset": member["offset"],
            "warc": warc_headers,
            "http": http_headers,
            "payload": payload,
        }
