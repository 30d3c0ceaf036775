"""Split delimited files of any size by byte range into chunks of complete, numbered records.

Spark's text source splits files at newlines, but a quoted newline does not end a record, and a task
cannot tell from its own bytes whether it starts inside quotes. Each chunk of lines is therefore
scanned under both assumptions. Prefix sums over the resulting statistics give each chunk's actual
starting quote state and first record number. Only records that span chunk boundaries are shuffled
for reassembly.
"""

import hashlib
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlake.operators.frames import (
    aggregate,
    checkpoint,
    project,
    rewritten,
    union_all,
)
from cohortlake.operators.joins import join, checkpoint_and_broadcast_if_small
from cohortlake.operators.running import with_max_before, with_sum_before
from cohortlake.sources import resumable_hash

# File identifier that is stable across scans.
FILE_KEY = "xxhash64(_metadata.file_path)"

CHUNK_BYTES = 1024 * 1024

# Bytes of a file hashed per task.
HASH_SPLIT_BYTES = 128 * 1024 * 1024

_CHUNK_ORDER_COLUMNS = ["split_start", "chunk"]
_CHUNK_KEY_COLUMNS = ["file", *_CHUNK_ORDER_COLUMNS]

# The number of records that end in a chunk, and the end byte offsets of the first and last.
_CHUNK_STATS_TYPE = pa.struct(
    dict.fromkeys(["records", "first_end", "last_end"], pa.int32())
)
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(_CHUNK_KEY_COLUMNS, pa.int64())
    | {
        "content": pa.binary(),
        "if_outside": _CHUNK_STATS_TYPE,
        "if_inside": _CHUNK_STATS_TYPE,
    }
)
_FINGERPRINT_SCHEMA = pa.schema({"file": pa.int64(), "file_sha256": pa.string()})

# Intermediate hash states without and with a byte order mark (BOM), and the line bytes read so far.
_HashProgress = tuple[list[bytes], int]


def _read_lines(
    spark: SparkSession, paths: Sequence[str], metadata_field: str, **extra_columns: str
) -> DataFrame:
    """Read lines as bytes, preserving carriage returns. Spark strips each file's BOM."""
    lines_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return project(
        lines_df,
        file=FILE_KEY,
        detail=f"_metadata.{metadata_field}",
        line="binary(value)",
        **extra_columns,
    )


def _iter_line_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    """Yield chunks of consecutive newline-terminated lines that share ``file`` and ``detail``."""
    for batch in batches:
        file_keys = batch["file"].to_numpy()
        metadata = batch["detail"].to_numpy()
        end_offsets = np.cumsum(
            pc.binary_length(batch["line"]).to_numpy() + 1, dtype=np.int64
        )
        chunk_keys = np.stack([file_keys, metadata, end_offsets // CHUNK_BYTES])
        chunk_starts = np.flatnonzero(
            np.diff(chunk_keys, prepend=-1).any(axis=0)
        ).tolist()
        for start, end in pairwise([*chunk_starts, len(batch)]):
            content = b"\n".join([*batch["line"][start:end].to_pylist(), b""])
            yield int(file_keys[start]), int(metadata[start]), content


def _compile_record_pattern(delimiter: str) -> re.Pattern[bytes]:
    """Compile a regex for a record and its line ending. Quoting opens only at a field's start."""
    field_char = rf"[^{re.escape(delimiter)}\r\n]"
    quoted_field = rf'(?<!{field_char})"(?:[^"]++|"")*+"'
    literal_quote = rf'(?<={field_char})"'
    return re.compile(
        rf'(?:[^"\r\n]++|{quoted_field}|{literal_quote})*+(?:\r\n?|\n)'.encode()
    )


def _measure_chunks(
    batches: Iterator[pa.RecordBatch], delimiter: str
) -> Iterator[pa.RecordBatch]:
    record_pattern = _compile_record_pattern(delimiter)

    def compute_stats(prefix: bytes, content: bytes) -> tuple[int, int, int]:
        text, end_offsets = prefix + content, [0]
        while match := record_pattern.match(text, end_offsets[-1]):
            end_offsets.append(match.end())
        end_offsets = [end - len(prefix) for end in end_offsets[1:]]
        return (
            (len(end_offsets), end_offsets[0], end_offsets[-1])
            if end_offsets
            else (0, 0, 0)
        )

    for chunk_index, (file_key, split_start, content) in enumerate(
        _iter_line_chunks(batches)
    ):
        row = (
            file_key,
            split_start,
            chunk_index,
            content,
            compute_stats(b"", content),
            compute_stats(b'"', content),
        )
        yield pa.record_batch([[value] for value in row], schema=_CHUNK_SCHEMA)


def _resolve_chunk_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Resolve each chunk's quote state (``starts_inside``), stats and record offset (``before``).

    A chunk either resets the quote state to a fixed value, preserves it or toggles it. The starting
    state therefore follows from the most recent reset and the number of toggles since.
    """
    transitions_df = project(
        chunks_df,
        "* EXCEPT (content)",
        opens="if_outside.last_end < octet_length(content)",
        stays_open="if_inside.last_end < octet_length(content)",
    )
    toggles_df = with_sum_before(
        transitions_df,
        ["file"],
        _CHUNK_ORDER_COLUMNS,
        "int(opens AND NOT stays_open)",
        "swaps",
    )
    reset_expr = "if(opens = stays_open, struct(split_start, chunk, int(opens) + swaps AS base), NULL)"
    last_reset_df = with_max_before(
        toggles_df, ["file"], _CHUNK_ORDER_COLUMNS, reset_expr, "settled"
    )
    quote_state_df = project(
        last_reset_df, "*", starts_inside="(nvl(settled.base, 0) + swaps) % 2 = 1"
    )
    stats_df = project(
        quote_state_df,
        *_CHUNK_KEY_COLUMNS,
        "starts_inside",
        reading="if(starts_inside, if_inside, if_outside)",
    )
    numbered_df = with_sum_before(
        stats_df, ["file"], _CHUNK_ORDER_COLUMNS, "reading.records", "before"
    )
    return project(numbered_df, "* EXCEPT (reading)", "reading.*")


def read_record_chunks(spark: SparkSession, paths: dict[str, list[str]]) -> DataFrame:
    """Read chunks of complete records, with columns ``file``, ``first_number`` and ``content``.

    ``paths`` maps each delimiter to its files. Records are numbered from 1, including empty lines.
    """
    chunk_dfs = (
        _read_lines(spark, file_paths, "file_block_start").mapInArrow(
            partial(_measure_chunks, delimiter=delimiter),
            from_arrow_schema(_CHUNK_SCHEMA),
        )
        for delimiter, file_paths in paths.items()
    )
    # Checkpoint the chunks, since another scan might split the files differently.
    chunks_df = checkpoint(union_all(chunk_dfs))
    resolved_df = project(
        join(
            chunks_df,
            checkpoint_and_broadcast_if_small(_resolve_chunk_boundaries(chunks_df)),
            _CHUNK_KEY_COLUMNS,
        ),
        "*",
        head_bytes="if(starts_inside, first_end, 0)",
    )
    complete_df = project(
        resolved_df.where("last_end > head_bytes"),
        "file",
        first_number="before + 1 + int(starts_inside)",
        content="substring(content, head_bytes + 1, last_end - head_bytes)",
    )
    head = "before + 1, substring(content, 1, head_bytes)"
    tail = "before + records + 1, substring(content, last_end + 1)"
    fragments_df = project(
        resolved_df,
        *_CHUNK_KEY_COLUMNS,
        f"stack(2, {head}, {tail}) AS (first_number, fragment)",
    )
    sorted_fragments = "sort_array(collect_list(struct(split_start, chunk, string(fragment) AS text))).text"
    reassembled_df = aggregate(
        fragments_df.where("octet_length(fragment) > 0"),
        ["file", "first_number"],
        content=f"binary(array_join({sorted_fragments}, ''))",
    )
    return union_all([complete_df, reassembled_df])


def _infer_bom_and_trailing_newline(file_size: int, bytes_read: int) -> tuple[int, int]:
    """Infer whether a file has a BOM and a trailing newline, both of which the reader strips."""
    return divmod(file_size - (bytes_read - 1), len(BOM_UTF8))


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_key, file_size), chunks in groupby(
        _iter_line_chunks(batches), itemgetter(0, 1)
    ):
        plain_hasher = hashlib.sha256()
        bom_hasher = hashlib.sha256(BOM_UTF8)
        bytes_read = 0
        for _, _, content in chunks:
            block = b"\n" * bool(bytes_read) + content[:-1]
            plain_hasher.update(block)
            bom_hasher.update(block)
            bytes_read += len(content)
        has_bom, has_trailing_newline = _infer_bom_and_trailing_newline(
            file_size, bytes_read
        )
        hasher = bom_hasher if has_bom else plain_hasher
        hasher.update(b"\n" * has_trailing_newline)
        yield pa.record_batch(
            [[file_key], [hasher.hexdigest()]], schema=_FINGERPRINT_SCHEMA
        )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of a split into one row per chunk."""
    for batch in batches:
        for file_key, split_start, content in _iter_line_chunks([batch]):
            row = {
                "file": [file_key],
                "start": [split_start],
                "size": batch["size"][:1],
            }
            yield pa.record_batch(row | {"content": [content]})


def _hash_split(
    chunks: Iterator[Row], carried: dict[int, _HashProgress]
) -> list[tuple[int, _HashProgress]]:
    first_chunk = next(chunks)
    states, bytes_read = carried[first_chunk.file]

    def iter_blocks() -> Iterator[bytes]:
        nonlocal bytes_read
        for chunk in chain([first_chunk], chunks):
            yield b"\n" * bool(bytes_read) + chunk.content[:-1]
            bytes_read += len(chunk.content)

    states = resumable_hash.update_states(states, iter_blocks())
    return [(first_chunk.file, (states, bytes_read))]


def _hash_files_by_split(lines_df: DataFrame) -> pa.Table:
    """Hash files in parallel and each file's splits in order. Expects one split per partition."""
    schema = "file BIGINT, start BIGINT, size BIGINT, content BINARY"
    chunks_rdd = lines_df.mapInArrow(_join_lines, schema).rdd
    splits = chunks_rdd.mapPartitionsWithIndex(
        lambda index, rows: [
            (row.start, index, row.file, row.size) for row in islice(rows, 1)
        ]
    ).collect()
    file_sizes = {file_key: size for _, _, file_key, size in splits}
    progress = {
        file_key: ([*map(resumable_hash.begun, (b"", BOM_UTF8))], 0)
        for file_key in file_sizes
    }
    for _, splits_at_offset in groupby(sorted(splits), itemgetter(0)):
        partitions = [index for _, index, _, _ in splits_at_offset]
        progress |= chunks_rdd.context.runJob(
            chunks_rdd, partial(_hash_split, carried=progress), partitions
        )
    digests = []
    for file_key, (states, bytes_read) in progress.items():
        has_bom, has_trailing_newline = _infer_bom_and_trailing_newline(
            file_sizes[file_key], bytes_read
        )
        digests.append(
            resumable_hash.finalize_digest(
                states[has_bom], b"\n" * has_trailing_newline
            )
        )
    return pa.table([list(progress), digests], schema=_FINGERPRINT_SCHEMA)


def read_fingerprints(
    spark: SparkSession, paths: Sequence[str], max_file_bytes: int
) -> DataFrame:
    """Compute ``file_sha256`` for each ``file`` with at least one line.

    SHA-256 is sequential, so large files are hashed one split at a time, with only the hash state
    passed between tasks. If that state is not accessible from Python, each file is streamed through
    a single task in bounded memory.

    Split size is a session-level setting, so these scans run in a separate session.
    """
    split_bytes = (
        HASH_SPLIT_BYTES if resumable_hash.is_available() else max_file_bytes + 1
    )
    hash_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            hash_session.conf.set(key, value)
    for key in ("maxPartitionBytes", "openCostInBytes"):
        hash_session.conf.set(f"spark.sql.files.{key}", split_bytes)
    hash_session.conf.unset("spark.sql.files.maxPartitionNum")
    schema = from_arrow_schema(_FINGERPRINT_SCHEMA)
    small_files_df = _read_lines(hash_session, paths, "file_size").where(
        f"detail <= {split_bytes}"
    )
    materialized_df = rewritten(small_files_df.mapInArrow(_hash_files, schema))
    hash_dfs = [spark.read.schema(schema).parquet(*materialized_df.inputFiles())]
    if max_file_bytes > split_bytes:
        lines_df = _read_lines(
            hash_session, paths, "file_block_start", size="_metadata.file_size"
        )
        hash_dfs.append(
            spark.createDataFrame(
                _hash_files_by_split(lines_df.where(f"size > {split_bytes}"))
            )
        )
    return union_all(hash_dfs)
