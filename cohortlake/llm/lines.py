"""Cross-document line deduplication for boilerplate such as menus, notices and signatures.

Most lines are unique. Two Bloom filters (seen once, seen twice) identify duplicate candidates, and
only those are shuffled. Candidates are then grouped by their full text, so a false positive adds a
little shuffle traffic but never drops a line. Documents with no dropped lines are not shuffled.
"""

from collections.abc import Callable, Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.arrays import (
    WHITE_SPACE,
    counts_to_offsets,
    hash_spans,
    to_list_array,
    split_batches,
    to_utf8_buffer,
)
from cohortlake.llm.bloom import (
    BloomShape,
    find_duplicate_candidates_by_bucket,
    build_duplicate_filter,
)
from cohortlake.llm.columns import (
    id_column,
    text_column,
    select_id_and_text,
    row_struct,
)
from cohortlake.llm.decisions import join_decisions
from cohortlake.operators.frames import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    project,
)
from cohortlake.operators.joins import join_skewed_lookup


class _Lines(NamedTuple):
    keys: pa.Array
    hashes: np.ndarray
    rows: np.ndarray
    numbers: np.ndarray


def _extract_long_lines(texts: pa.Array, min_chars: int) -> _Lines:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE))
    long_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    keys = keys.take(long_indices)
    row_indices = pc.list_parent_indices(lines).to_numpy()[long_indices]
    data, offsets = to_utf8_buffer(keys, ending="\n")
    line_numbers = (
        long_indices - counts_to_offsets(lines.value_lengths().to_numpy())[row_indices]
    )
    return _Lines(
        keys, hash_spans(data, offsets[:-1], offsets[1:]), row_indices, line_numbers
    )


def _extract_keyed_lines(
    docs: DataFrame,
    min_chars: int,
    is_candidate: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
) -> DataFrame:
    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = _extract_long_lines(batch["text"], min_chars)
            doc_keys = batch.select(["id", "version"]).take(lines.rows)
            keyed = doc_keys.append_column("key", lines.keys)
            numbered = keyed.append_column("line", pa.array(lines.numbers, pa.int32()))
            yield numbered.filter(is_candidate(batch, lines.hashes))

    return docs.mapInArrow(
        extract_candidates, "id LONG, version LONG, key STRING, line INT"
    )


def find_duplicate_line_candidates(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return the lines whose ``key`` may be duplicated in a DataFrame of ``id`` and ``text``.

    Each row also has the document ``id``, a zero-based ``line`` number and a ``version`` hash of
    the id and text.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = _extract_long_lines(batch["text"], min_chars)
            arrays = lines.hashes.view(np.int64), batch["version"].take(lines.rows)
            yield pa.record_batch(
                [to_list_array(arr, [len(arr)]) for arr in arrays], ["hashes", "owners"]
            )

    docs = project(docs, "*", version="xxhash64(id, text)")
    hashes_df, metrics = checkpoint_with_metrics(
        docs.mapInArrow(hash_lines, "hashes ARRAY<LONG>, owners ARRAY<LONG>"),
        lines="coalesce(sum(size(hashes)), 0)",
    )
    shape = BloomShape.fitting(metrics["lines"])
    if shape.size <= max_filter_bytes:
        duplicate_filter = docs.sparkSession.sparkContext.broadcast(
            build_duplicate_filter(hashes_df, shape)
        )
        return _extract_keyed_lines(
            docs,
            min_chars,
            lambda _, hashes: shape.holds(duplicate_filter.value, hashes),
        )

    def is_candidate(batch: pa.RecordBatch, hashes: np.ndarray) -> np.ndarray:
        return np.isin(hashes.view(np.int64), batch["suspects"].flatten().to_numpy())

    candidates = find_duplicate_candidates_by_bucket(
        hashes_df, metrics["lines"]
    ).withColumnRenamed("owner", "version")
    candidates_by_doc = aggregate(candidates, ["version"], suspects="collect_set(hash)")
    candidate_docs = join_decisions(
        docs,
        candidates_by_doc,
        ["version"],
        "inner",
        filter_by="version",
        extra_bytes="8 * size(suspects)",
    )
    return _extract_keyed_lines(candidate_docs, min_chars, is_candidate)


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 64 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines`` (original count) and ``n_dropped``.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. A key of at least ``min_chars`` characters that appears in at least
    ``min_documents`` documents is kept only in the document with the smallest id, or the largest
    if ``keep`` is "last". All occurrences within that document are kept.

    The Bloom filters use ten bits per line. Up to ``max_filter_bytes``, the seen-twice filter is
    broadcast. Larger filters are partitioned by hash across the executors, and the line hashes are
    shuffled to them.

    Every input row is returned. A null or empty text counts as one empty line and is unchanged.
    There is no limit on line or text length. Rows with the same id count as one document. So do all
    rows with a null id, and that document keeps a duplicated key only if no other contains it.
    Empty input gives empty output. Existing ``n_lines`` and ``n_dropped`` columns are overwritten;
    other columns are unchanged, regardless of their names.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    texts = select_id_and_text(docs, id_col, text_col)
    candidates = checkpoint(
        find_duplicate_line_candidates(texts, min_chars, max_filter_bytes)
    )
    duplicate_keys = aggregate(
        candidates.select("key", "id").distinct(),
        ["key"],
        documents="count(*)",
        keeper="min(id)" if keep == "first" else "max(id)",
    ).filter(F.col("documents") >= min_documents)
    dropped_lines = join_skewed_lookup(
        candidates, duplicate_keys, ["key"], "inner"
    ).filter("NOT id <=> keeper")
    dropped_by_doc = aggregate(
        dropped_lines, ["id", "version"], lost="sort_array(collect_set(line))"
    )

    version = F.xxhash64(id_column(id_col), text_column(text_col)).alias("version")
    joined = join_decisions(
        docs.select(
            row_struct(), F.struct(id_column(id_col), version).alias("document")
        ),
        project(dropped_by_doc, "lost", document="struct(id, version)"),
        ["document"],
        "left",
        filter_by="document.id",
        may_be_few=False,
    )
    original_text = F.col("row")[text_col].cast("string")
    with_lines = joined.withColumn(
        "lines", F.split(F.coalesce(original_text, F.lit("")), "\n")
    )
    retained_lines = F.expr("""flatten(zip_with(
            array_prepend(lost, -1), array_append(lost, size(lines)),
            (after, before) -> slice(lines, after + 2, before - after - 1)))""")
    deduped_text = F.when(F.isnull("lost"), original_text).otherwise(
        F.array_join(retained_lines, "\n")
    )
    output_row = (
        F.col("row")
        .withField(f"`{text_col}`", deduped_text)
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", F.expr("bigint(coalesce(array_size(lost), 0))"))
    )
    return with_lines.select(F.inline(F.array(output_row)))
