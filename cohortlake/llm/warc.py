"""Write pages to WARC archives, make whole-file gzip archives splittable, and read them.

An archive compressed as a single stream can only be read sequentially from the start.
:func:`normalise_archives` decompresses each such file once, rewrites every record as a separate
gzip member and writes a sidecar index of offsets. Any number of tasks can then read a file in
parallel, and filtering the index fetches individual records.

Tasks open archives through PyArrow, so the folders must be on storage that both PyArrow and Spark
can access: a shared mount, HDFS, S3 or GCS. Each record must fit in memory.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from math import ceil
from typing import Literal
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlake.llm.columns import id_column, text_column
from cohortlake.llm.decisions import join_decisions
from cohortlake.llm.warc_files import (
    INDEX_SUFFIX,
    resolve_uri,
    read_members,
    rewrite_as_members,
)
from cohortlake.operators.frames import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    project,
)
from cohortlake.operators.joins import join_skewed_lookup
from cohortlake.sources.folder import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_RANGE_BYTES = 2 << 20
_TASK_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "warc": _HEADERS_TYPE,
        "http": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (F.substring(hex_digest, start, 10) for start in range(1, 41, 10))
        digits = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in chunks))
        return F.translate(
            digits,
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`; otherwise null."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _record_id(page_id_col: str) -> Column:
    return F.format_string("<urn:page:%s:%s>", page_id_col, "digest")


def _format_header_line(name: str, value: Column | str) -> Column:
    """Format a header line. A null value yields null, so the line is omitted from the record."""
    return F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"), F.lit("\r\n"))


def _format_record(warc_date: str) -> Column:
    """Serialise a WARC record, excluding its trailing blank lines."""
    is_revisit = F.isnotnull("original_id")
    http_headers = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _format_header_line("Content-Type", "text/html; charset=utf-8"),
        _format_header_line("Content-Length", F.octet_length("html")),
        F.lit("\r\n"),
    )
    body = F.when(is_revisit, "").otherwise(F.col("html"))
    revisit_headers = F.concat(
        _format_header_line("WARC-Profile", _REVISIT_PROFILE),
        _format_header_line("WARC-Refers-To", _record_id("original_id")),
        _format_header_line("WARC-Refers-To-Target-URI", F.col("original_url")),
        _format_header_line("WARC-Refers-To-Date", warc_date),
    )
    return F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        _format_header_line(
            "WARC-Type", F.when(is_revisit, "revisit").otherwise("response")
        ),
        _format_header_line("WARC-Record-ID", _record_id("id")),
        _format_header_line("WARC-Date", warc_date),
        _format_header_line("WARC-Target-URI", F.col("url")),
        _format_header_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(is_revisit, revisit_headers),
        _format_header_line("Content-Type", "application/http; msgtype=response"),
        _format_header_line(
            "Content-Length", F.octet_length(http_headers) + F.octet_length(body)
        ),
        F.lit("\r\n"),
        http_headers,
        body,
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime,
    original: Literal["first", "last"] = "first",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Each task writes one file as a single gzip stream. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id (or the largest, if
    ``original`` is "last") becomes a response record, and the others become revisit records that
    refer to it and have no payload.

    Null html becomes an empty payload, a missing URL becomes "about:blank", and whitespace in a URL
    becomes "%20". Duplicate rows produce duplicate records. A row with a null id is always a
    response. Pages are never truncated, an empty input produces no records, and other columns are
    ignored.
    """
    if original not in ("first", "last"):
        raise ValueError("original must be 'first' or 'last'")
    url = F.nullif(
        F.regexp_replace(text_column("url"), r"[\x00-\x20]", "%20"), F.lit("")
    )
    hashed_pages = pages.select(
        id_column("page_id"),
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        text_column("html").alias("html"),
        payload_digest(text_column("html")).alias("digest"),
        # SHA-1 collisions can be forged, so duplicates must also match on a second hash.
        F.xxhash64(text_column("html")).alias("check"),
    )
    eligible = hashed_pages.where(
        F.isnotnull("id") & (F.octet_length("html") >= min_revisit_bytes)
    )
    captures = checkpoint(eligible.drop("html"))
    payload_keys = ["digest", "check"]
    original_expr = f"{'min' if original == 'first' else 'max'}(struct(id, url))"
    originals = aggregate(
        captures, payload_keys, original=original_expr, holders="count(*)"
    )
    duplicates = join_skewed_lookup(
        captures, originals.where("holders > 1"), payload_keys, "inner"
    )
    revisits = project(
        duplicates.where("id != original.id"),
        "id",
        *payload_keys,
        original_id="original.id",
        original_url="original.url",
    )
    size_expr = "octet_length(digest) + octet_length(original_url)"
    records = join_decisions(
        hashed_pages,
        revisits.distinct(),
        ["id", *payload_keys],
        "left",
        extra_bytes=size_expr,
    )
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = records.select(_format_record(warc_date)).write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(folder, compression="gzip", lineSep="\r\n\r\n")


def normalise_archives(
    spark: SparkSession, source: str, target: str, *, level: int = 6
) -> DataFrame:
    """Rewrite every archive under ``source`` to the ``target`` folder, using one task per file.

    A ``target`` without a scheme resolves to the session's default file system, as in any Spark
    write. Source files may be single-member gzip, multi-member gzip or uncompressed.

    Each file is written as ``NAME.warc.gz`` with its records unchanged, along with a sidecar index,
    ``NAME.warc.gz.idx``, holding one JSON line per record. The name identifies the source version
    and compression ``level``, and files are never overwritten, so tasks and runs are idempotent.

    Returns one row per file: ``source``, ``archive``, ``records`` and ``damage``. For a corrupt
    file, the records before the corruption are kept and ``damage`` holds the error message.
    Zero-byte files are skipped.
    """
    target_uri = quote(Folder(spark, target).qualified(), ":/@").rstrip("/")
    fs, path = resolve_uri(target_uri)
    fs.create_dir(path)

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source_uri, version in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            stem = re.sub(
                r"[^\w-]", "-", source_uri.rpartition("/")[2].partition(".")[0]
            )
            archive_uri = f"{target_uri}/{stem}-{version}.warc.gz"
            record_count, error_message = rewrite_as_members(
                source_uri, archive_uri, level
            )
            row = (
                [source_uri],
                [archive_uri],
                [record_count],
                pa.array([error_message], pa.string()),
            )
            yield pa.record_batch(list(row), ["source", "archive", "records", "damage"])

    file_listing = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
    version_expr = f"md5(concat_ws(' ', path, length, unix_millis(modificationTime), {int(level)}))"
    files, metrics = checkpoint_with_metrics(
        project(file_listing, source="_metadata.file_path", version=version_expr),
        files="count(*)",
    )
    schema = "source STRING, archive STRING, records LONG, damage STRING"
    repartitioned = files.repartitionByRange(max(metrics["files"], 1), "source")
    return checkpoint(repartitioned.mapInArrow(rewrite_partition, schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's index entry: ``archive``, ``offset``, ``length``, type, id and ``url``."""
    schema = (
        "offset LONG, length LONG, record_type STRING, record_id STRING, url STRING"
    )
    entries = spark.read.json(
        folder, schema, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    archive_expr = (
        f"left(_metadata.file_path, length(_metadata.file_path) - {len(INDEX_SUFFIX)})"
    )
    return project(entries, f"{archive_expr} AS archive", "*")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records for rows of :func:`read_index`, splitting large archives across tasks.

    The columns are ``archive``, ``offset``, the ``warc`` and ``http`` header maps keyed by
    lowercase name, and the raw ``payload``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for archive, members in zip(batch["archive"], batch["members"]):
                for record in read_members(archive.as_py(), members.as_py()):
                    buffer.append(record)
                    buffered_bytes += len(record["payload"]) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    byte_ranges, metrics = checkpoint_with_metrics(
        aggregate(
            project(index, "*", stretch=f"offset DIV {_READ_RANGE_BYTES}"),
            ["archive", "stretch"],
            members="sort_array(collect_set(struct(offset, length)))",
            size="sum(length)",
        ),
        size="sum(size)",
    )
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil((metrics["size"] or 0) / _TASK_BYTES))
    repartitioned = byte_ranges.repartition(num_partitions, "archive", "stretch")
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
