"""Exact deduplication using a 128-bit hash, verified byte by byte.

Only ids and hashes are grouped across the whole corpus. Texts that share a hash are compared in a
single shuffle, with map-side aggregation reducing copies to one row per task. A hash with only one
distinct text then serves as the group key, so only true hash collisions have their text shuffled
again. Groups are aggregated and joined back, which spreads very large groups across many tasks.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.arrays import WHITE_SPACE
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
    union_all,
)
from cohortlake.operators.joins import (
    join_skewed_lookup,
    join,
    checkpoint_and_broadcast_if_small,
)

type Expression = Callable[[Column], Column]


def verbatim(text: Column) -> Column:
    """Return the text unchanged, to compare without normalisation."""
    return text


def without_white_space(text: Column) -> Column:
    """Remove ASCII whitespace so that comparisons ignore it."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Forged collisions are caught by the later byte comparison."""
    return F.unhex(F.md5(content))


def _null_safe_key() -> Column:
    """Wrap the id in a struct to make a null-safe join key."""
    return F.struct("id").alias("key")


def _find_duplicate_hash_keys(hashed: DataFrame) -> DataFrame:
    """Return the join keys of rows whose ``hash`` occurs more than once."""
    duplicate_hashes = aggregate(hashed, ["hash"], holders="count(*)").filter(
        "holders > 1"
    )
    return checkpoint_and_broadcast_if_small(
        join_skewed_lookup(hashed, duplicate_hashes, ["hash"], "inner")
        .select(_null_safe_key())
        .distinct()
    )


def _filter_to_candidates(rows: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    return join_decisions(
        rows, candidate_keys, ["key"], "left_semi", filter_by="key.id"
    )


def _resolve_hash_collisions(hashed: DataFrame, with_content: DataFrame) -> DataFrame:
    """Add ``content`` to ``hashed``: from ``with_content`` for colliding hashes, otherwise null."""
    texts_per_hash = aggregate(
        with_content.select("hash", "content").distinct(), ["hash"], n="count(*)"
    )
    collisions, metrics = checkpoint_with_metrics(
        texts_per_hash.filter("n > 1").drop("n"), rows="count(*)"
    )
    without_content = project(hashed, "*", content="CAST(NULL AS BINARY)")
    if not metrics["rows"]:
        return without_content
    join_specs = (without_content, "left_anti"), (with_content, "left_semi")
    return union_all(
        join_skewed_lookup(rows, collisions, ["hash"], how) for rows, how in join_specs
    )


def find_exact_duplicate_groups(
    docs: DataFrame,
    *,
    normalise: Expression = verbatim,
    prefer: Expression | None = None,
    content_hash: Expression = md5_bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents with identical text and choose one to keep from each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if they are byte-identical after ``normalise``, and the digest is computed
    on those bytes. Each group keeps its smallest id. If ``prefer`` is given, the text that it
    scores highest is kept instead, with ties broken by smallest id.

    Null text is treated as empty, and texts are never truncated. Rows with the same id and equal
    text count as one document. Null ids sort last when breaking ties. Empty input produces no
    groups, and other columns are not read.
    """

    def compute_hashes(rows: DataFrame) -> DataFrame:
        rank = -prefer(F.col("text")) if prefer else F.lit(0)
        content = normalise(F.col("text")).cast("binary")
        digests = {
            "hash": content_hash(F.col("content")),
            "text_sha256": F.sha2("content", 256),
        }
        return rows.select(
            "id", rank.alias("rank"), content.alias("content")
        ).withColumns(digests)

    rows = select_id_and_text(docs, id_col, text_col)
    hashed = checkpoint(compute_hashes(rows).drop("content"))
    candidate_keys = _find_duplicate_hash_keys(hashed)
    unique_rows, candidates = (
        join(hashed.select("*", _null_safe_key()), candidate_keys, "key", how)
        for how in ("left_anti", "left_semi")
    )

    group_keys = ["hash", "content"]
    resolved = _resolve_hash_collisions(
        candidates,
        compute_hashes(
            _filter_to_candidates(rows.select("*", _null_safe_key()), candidate_keys)
        ),
    )
    members = checkpoint(
        aggregate(resolved, [*group_keys, "text_sha256", "id"], rank="min(rank)")
    )
    groups = aggregate(
        members,
        group_keys,
        keep_id="min(struct(rank, id IS NULL, id)).id",
        group_size="count(*)",
    )
    grouped = join_skewed_lookup(members, groups, group_keys, "inner")
    columns = "id", "keep_id", "group_size", "text_sha256"
    singletons = project(unique_rows, "*", keep_id="id", group_size="1L").select(
        *columns
    )
    return project(
        singletons.union(grouped.select(*columns)),
        "id AS doc_id",
        "keep_id",
        "group_size",
        "id <=> keep_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Expression = verbatim,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id, and only one if ids are tied."""
    content = normalise(text_column(text_col)).cast("binary")
    hashed = checkpoint(
        docs.select(id_column(id_col), md5_bytes(content).alias("hash"))
    )
    candidate_keys = _find_duplicate_hash_keys(hashed)
    rows = docs.select(row_struct(), id_column(id_col)).select("row", _null_safe_key())
    candidates = _filter_to_candidates(rows, candidate_keys).select("row.*")
    deduplicated = aggregate(
        candidates.select(row_struct(), id_column(id_col), content.alias("content")),
        ["content"],
        row="min_by(row, struct(id IS NULL, id))",
    )
    unique_rows = join_decisions(
        rows, candidate_keys, ["key"], "left_anti", filter_by="key.id"
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))
