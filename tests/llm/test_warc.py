import gzip
import json
import random
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from cohortlake.llm import queries, warc
from tests.llm import corpus

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"


def record(record_id, block):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Target-URI: http://example.org/{record_id}\r\nX-Note: folded\r\n  line\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.0\r\n\x1f\x8b",
    random.Random(1).randbytes(5_000_000),
    b"last",
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def run_normalisation(spark, tmp_path, content):
    source = tmp_path / "in put"
    target = tmp_path / "out put"
    source.mkdir(exist_ok=True)
    (source / "crawl.warc.gz").write_bytes(content)
    (summary,) = warc.normalise_archives(spark, str(source), str(target)).collect()
    return summary, target


def expected_rows(pages):
    max_id_by_html = {
        html or "": page_id
        for page_id, _, html in sorted(page for page in pages if page[0] is not None)
    }
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max_id_by_html.get(html or "")
        type_and_ref = (
            ("response", None)
            if page_id in (None, original_id)
            else ("revisit", original_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.mark.parametrize(
    "pack",
    [
        gzip.compress,
        bytes,
        lambda raw: gzip.compress(raw[:99]) + gzip.compress(raw[99:]),
    ],
)
def test_writes_one_gzip_member_per_record_at_indexed_offset(spark, tmp_path, pack):
    summary, target = run_normalisation(spark, tmp_path, pack(b"".join(RECORDS)))
    archive, sidecar = sorted(target.iterdir())
    compressed = archive.read_bytes()
    entries = map(json.loads, sidecar.read_text().splitlines())
    members = [compressed[entry["offset"] :][: entry["length"]] for entry in entries]
    assert (summary.records, summary.damage) == (4, None) and b"".join(
        members
    ) == compressed
    assert [zlib.decompress(member, 31) for member in members] == RECORDS

    index_df = warc.read_index(spark, str(target))
    assert [
        row.payload for row in warc.read_records(index_df).orderBy("offset").collect()
    ] == BLOCKS
    (matched_row,) = warc.read_records(
        index_df.filter("url = 'http://example.org/3'")
    ).collect()
    assert (matched_row.payload, matched_row.warc["x-note"]) == (b"last", "folded line")


# These archives are deliberately corrupt.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(b"".join(RECORDS))[:2_000_000],
        b"".join(RECORDS)[:2_000_000],
        b"".join([*RECORDS[:2], b"no record\r\n", RECORDS[3]]),
        b"".join([*RECORDS[:2], b"WARC/1.0\r\nContent-Length: many\r\n\r\n"]),
    ],
    ids=["cut stream", "cut block", "stray line", "no length"],
)
def test_corrupt_archive_keeps_complete_records_and_reports_error(
    spark, tmp_path, content
):
    summary, target = run_normalisation(spark, tmp_path, content)
    assert summary.records == 2 and summary.damage
    assert gzip.decompress(min(target.iterdir()).read_bytes()) == b"".join(RECORDS[:2])


def test_normalisation_is_idempotent(spark, tmp_path):
    _, target = run_normalisation(spark, tmp_path, gzip.compress(RECORDS[1]))
    initial_mtimes = {file.name: file.stat().st_mtime_ns for file in target.iterdir()}
    warc.normalise_archives(spark, str(tmp_path / "in put"), str(target))
    assert {
        file.name: file.stat().st_mtime_ns for file in target.iterdir()
    } == initial_mtimes


def test_writes_single_gzip_stream_without_revisits_for_small_pages(spark, tmp_path):
    rows = [
        (1, "a", "long enough"),
        (2, "b", "long enough"),
        (3, "c", "x"),
        (4, "d", "x"),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1)
    captured_at = datetime(2026, 1, 2, tzinfo=UTC)
    warc.write_archives(
        pages_df, str(tmp_path / "out"), captured_at=captured_at, min_revisit_bytes=2
    )
    (file,) = (tmp_path / "out").glob("*.gz")
    first_member = zlib.decompressobj(31).decompress(file.read_bytes()).decode()
    assert first_member.count("WARC-Date: 2026-01-02T00:00:00Z") == 4
    assert (
        first_member.count("WARC-Type: revisit")
        == first_member.count("To: <urn:page:1:")
        == 1
    )


def test_round_trip_handles_edge_case_pages(spark, tmp_path, either_join):
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nWARC-Type: forged", "é😀\r\n\r\nWARC/1.1\r\n"),
        (-4, "http://b/ c", "é😀\r\n\r\nWARC/1.1\r\n"),
        (5, "http://d/", "x" * 9_000_000),
        (6, "http://e/", "twice"),
        (6, "http://e/", "twice"),
        (None, "http://f/", "twice"),
    ]
    pages_df = corpus.with_colliding_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = queries.archive_round_trip(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected_rows(pages), key=str)


def test_empty_input_returns_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archive_round_trip(spark, str(tmp_path)).collect() == []


def test_query_round_trips_all_sample_pages(spark):
    actual_df = queries.archive_round_trip(spark, corpus.sample_folder())
    assert dict(actual_df.dtypes)["payload_bytes"] == "bigint"
    expected = expected_rows(corpus.query_sample_data("FROM pages"))
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
