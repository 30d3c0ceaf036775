"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Items and documents are converted to templates (:mod:`cohortlake.llm.templates`), whose token
windows are joined on their hashes. Matching windows at the same relative offset form a *passage*.
A passage counts if its slots are substituted consistently: values that repeat in the item repeat in
the document, and values that differ in the item differ in the document. It also needs a few plain
words, to rule out unrelated numeric tables. In all other passages, only unchanged windows count.
Every template variant (``reading``) is searched, and the best match is used. Boilerplate shared by
many items, such as an instruction, is excluded from the search, so it neither flags a document nor
joins it to all of those items.

The benchmark's lexicon and window hashes are broadcast, so tasks only emit windows that have a
match. The corpus is scanned but never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cohortlake.llm.arrays import to_list_array, split_batches
from cohortlake.llm.columns import id_column, valid_utf8_column
from cohortlake.llm.decisions import exclude_ids
from cohortlake.llm.templates import (
    LEXICON_MASK,
    NUMBER,
    WORD,
    Templater,
    Tokenizer,
    Tokens,
    line_windows,
    template_windows,
)
from cohortlake.operators.frames import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    project,
    union_all,
)
from cohortlake.operators.joins import (
    NARROW_ROW_BYTES,
    join_skewed_lookup,
    broadcast_if_small,
    join,
)

_WINDOW_SCHEMA = """id LONG, version LONG, reading LONG, template LONG, position LONG, start LONG,
    end LONG, slots ARRAY<LONG>"""


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting benchmark leaks.

    Windows have ``window`` tokens, and a shorter item forms a single window. Items with fewer than
    ``min_item_tokens`` tokens are common phrases, so they only match unchanged on their own line. A
    passage needs ``min_words`` plain words and a ``min_consistency`` fraction of consistent slots,
    which allows for values that were equal by chance.

    An item's distinctive tokens are those shared by at most ``max_sharing`` distinct items. A
    document leaks the item if passages and unchanged windows cover ``min_tokens`` of these tokens
    or a ``min_coverage`` fraction. If an item has none, all its least shared tokens must match.

    A benchmark larger than ``block_bytes`` is searched in blocks, with one corpus scan per block,
    to limit the windows a task holds in memory. Token kinds are derived from the whole benchmark,
    so splitting it does not affect the results.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_consistency: float = 0.8
    min_tokens: int = 13
    min_coverage: float = 0.6
    block_bytes: int = 16 << 20
    min_words: int = 3
    max_sharing: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.min_item_tokens <= self.window or self.block_bytes < 1:
            raise ValueError(
                "min_item_tokens must be from 1 to window, and block_bytes positive"
            )


def _select_text_versions(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = df.select(id_column(id_col), valid_utf8_column(text_col).alias("text"))
    return project(texts, "*", version="xxhash64(text)")


def _build_window_batch(
    batch: pa.RecordBatch,
    reading: int,
    tokens: Tokens,
    width: int,
    offsets: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per window. ``slots`` holds one value per token, null for plain words."""
    rows = tokens.rows[offsets]
    indices = (offsets[:, None] + np.arange(width)).ravel()
    slots = pa.array(
        tokens.values[indices].view(np.int64), mask=tokens.kinds[indices] == WORD
    )
    return pa.record_batch(
        {
            "id": batch["id"].take(rows),
            "version": batch["version"].take(rows),
            "reading": np.full(len(offsets), reading),
            "template": hashes,
            "position": offsets - np.searchsorted(tokens.rows, rows),
            "start": tokens.starts[offsets],
            "end": tokens.ends[offsets + width - 1],
            "slots": to_list_array(slots, np.full(len(offsets), width)),
        }
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast
) -> Iterator[tuple[pa.RecordBatch, int, Tokens]]:
    to_templates = Templater(*lexicon.value)
    for batch in split_batches(batches):
        for reading, tokens in enumerate(to_templates(batch["text"])):
            yield batch, reading, tokens


def _lexicon(items: DataFrame) -> Broadcast:
    """Broadcast the benchmark's words and their token kinds (at most 40 MiB).

    A word that occurs in lower case at least once is classified as a plain word.
    """

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = Tokenizer()
        for batch in split_batches(batches):
            tokens = tokenize(batch["text"].to_pylist())
            words = (tokens.values & LEXICON_MASK).astype(np.int32)
            kinds = tokens.kinds.view("i1")
            yield pa.record_batch({"word": words, "kind": kinds})

    occurrences = items.mapInArrow(extract_words, "word INT, kind BYTE").where(
        f"kind != {NUMBER}"
    )
    words, kinds = aggregate(occurrences, ["word"], kind="min(kind)").toArrow().columns
    lexicon = words.to_numpy(), kinds.to_numpy()
    return items.sparkSession.sparkContext.broadcast(lexicon)


def _filter_distinctive_windows(windows: DataFrame, rules: LeakRules) -> DataFrame:
    """Keep item windows that contain distinctive tokens, listing the token positions in ``own``.

    A token's item frequency is the highest of any window covering it. A token is distinctive if
    its frequency is at most ``max_sharing``. An item with no such tokens is marked ``is_formulaic``
    and falls back to its lowest-frequency tokens.
    """
    item_key = ["id", "version", "reading"]
    template_key = ["reading", "template"]
    item_counts = aggregate(windows, template_key, items="count(DISTINCT version)")
    counted = checkpoint(
        join_skewed_lookup(windows, item_counts, template_key, "inner")
    )
    token = "explode(sequence(position, position + size(slots) - 1))"
    tokens = aggregate(
        project(counted, "*", token=token), [*item_key, "token"], items="max(items)"
    )
    token_list_sql = "collect_list(struct(token, items))"
    tokens_by_item = aggregate(
        tokens, item_key, fewest="min(items)", tokens=token_list_sql
    )
    is_distinctive = f"each.items <= greatest(fewest, {rules.max_sharing})"
    distinctive_tokens = project(
        tokens_by_item,
        *item_key,
        is_formulaic=f"fewest > {rules.max_sharing}",
        owned=f"filter(tokens, each -> {is_distinctive}).token",
    )
    return project(
        join_skewed_lookup(counted, distinctive_tokens, item_key, "inner"),
        *template_key,
        "is_formulaic",
        item_id="id",
        item_version="version",
        item_position="position",
        item_tokens="size(owned)",
        item_slots="slots",
        own="filter(owned, token -> token >= position AND token < position + size(slots))",
    ).where("size(own) > 0")


def _extract_windows(
    tokens: Tokens, width: int, rules: LeakRules
) -> tuple[np.ndarray, np.ndarray]:
    return (line_windows if width < rules.min_item_tokens else template_windows)(
        tokens, width
    )


def _build_item_windows(
    items: DataFrame, lexicon: Broadcast, rules: LeakRules
) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, reading, tokens in _tokenize_batches(batches, lexicon):
            widths = np.minimum(np.bincount(tokens.rows), rules.window)
            for width in set(widths.tolist()) - {0}:
                offsets, hashes = _extract_windows(
                    tokens._replace(lines=tokens.rows), width, rules
                )
                mask = widths[tokens.rows[offsets]] == width
                yield _build_window_batch(
                    batch, reading, tokens, width, offsets[mask], hashes[mask]
                )

    return _filter_distinctive_windows(
        checkpoint(items.mapInArrow(generate_windows, _WINDOW_SCHEMA)), rules
    )


def _find_matching_windows(
    docs: DataFrame, block: DataFrame, lexicon: Broadcast, rules: LeakRules
) -> DataFrame:
    """Join document windows to a benchmark block's windows on reading and template hash."""
    item_windows, metrics = checkpoint_with_metrics(
        block, rows="count(*)", widths="collect_set(size(item_slots))"
    )
    widths = metrics["widths"]
    templates = item_windows.select("template").distinct().toArrow()
    item_hashes = docs.sparkSession.sparkContext.broadcast(
        templates["template"].to_numpy()
    )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(item_hashes.value)
        for batch, reading, tokens in _tokenize_batches(batches, lexicon):
            for width in widths:
                offsets, hashes = _extract_windows(tokens, width, rules)
                mask = index.get_indexer(hashes) >= 0
                yield _build_window_batch(
                    batch, reading, tokens, width, offsets[mask], hashes[mask]
                )

    size_bytes = metrics["rows"] * (2 * NARROW_ROW_BYTES + 16 * rules.window)
    candidates = docs.mapInArrow(extract_candidates, _WINDOW_SCHEMA)
    return join(
        candidates,
        broadcast_if_small(item_windows, size_bytes),
        ["reading", "template"],
    )


def _merge_aligned_windows(
    matches: DataFrame, keys: list[str], rules: LeakRules
) -> DataFrame:
    """Merge aligned windows into passages, with covered item tokens and whether a slot changed."""
    positions_sql = "sequence(item_position, item_position + size(slots) - 1)"
    substitutions_sql = """filter(
        transform(slots, (now, at) -> struct(item_position + at, item_slots[at] AS was, now)),
        fill -> fill.now IS NOT NULL)"""
    passages = aggregate(
        project(
            matches, "*", shift="position - item_position", same="slots <=> item_slots"
        ),
        [*keys, "shift"],
        covered="array_distinct(flatten(collect_set(own)))",
        n_tokens=f"size(array_distinct(flatten(collect_set({positions_sql}))))",
        fills=f"array_distinct(flatten(collect_set({substitutions_sql})))",
        start="min(start)",
        end="max(end)",
        changed="NOT bool_and(same)",
        unchanged="""struct(
            array_distinct(flatten(collect_set(if(same, own, NULL)))) AS covered,
            min(if(same, start, NULL)) AS start,
            max(if(same, end, NULL)) AS end,
            false AS changed)""",
    )
    n_pairs = (
        "size(array_distinct(transform(fills, fill -> xxhash64(fill.was, fill.now))))"
    )
    n_values = "least(size(array_distinct(fills.was)), size(array_distinct(fills.now)))"
    is_copy = f"""n_tokens - size(fills) >= {rules.min_words}
        AND 1 - ({n_pairs} - {n_values}) / greatest(size(fills), 1) >= {rules.min_consistency}"""
    match_sql = f"if({is_copy}, struct(covered, start, end, changed), unchanged)"
    return project(passages, *keys, f"inline(array({match_sql}))").where(
        "size(covered) > 0"
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item. ``benchmark`` has ``item_id`` and ``text``.

    The output columns are ``doc_id``, ``item_id``, ``matched_tokens`` and ``coverage`` (the count
    and fraction of the item's distinctive tokens that matched), whether the copy is
    ``reparameterised``, and its ``start`` and ``end`` code point offsets. Values come from the
    reading with the highest coverage, or the first on a tie.

    Null and empty texts match nothing, and long texts are not truncated. Duplicate rows on either
    side count once. Null ids are reported like any other id, and identical items are each reported.
    If either table is empty, the result is empty. Other columns are not read.
    """
    corpus = _select_text_versions(docs, id_col, text_col)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    # Shuffle partitions are sized for the corpus and would over-partition the benchmark.
    deduped = (
        _select_text_versions(benchmark, "item_id", "text")
        .distinct()
        .coalesce(parallelism)
    )
    items, metrics = checkpoint_with_metrics(deduped, size="sum(octet_length(text))")
    n_blocks = ceil((metrics["size"] or 1) / rules.block_bytes)
    lexicon = _lexicon(items)
    windows = _build_item_windows(items, lexicon, rules)
    blocks = (
        windows.where(f"pmod(template, {n_blocks}) = {block}")
        for block in range(n_blocks)
    )
    scans = (_find_matching_windows(corpus, block, lexicon, rules) for block in blocks)
    # Materialise each scan before fetching the next block.
    matches = union_all(map(checkpoint, scans) if n_blocks > 1 else scans)
    pair_key = ["id", "version", "item_id", "item_version"]
    reading_key = [*pair_key, "reading", "item_tokens", "is_formulaic"]
    # Similar clauses within an item also match each other, so full copies take precedence.
    full_copy_changed = "bool_or(if(size(covered) = item_tokens, changed, NULL))"
    overlaps = aggregate(
        _merge_aligned_windows(matches, reading_key, rules),
        reading_key,
        matched_tokens="bigint(size(array_distinct(flatten(collect_set(covered)))))",
        reparameterised=f"coalesce({full_copy_changed}, bool_or(changed))",
        start="min(start)",
        end="max(end)",
    )
    leaks = project(overlaps, "*", coverage="matched_tokens / item_tokens").where(
        f"""if(is_formulaic, coverage = 1,
            matched_tokens >= {rules.min_tokens} OR coverage >= {rules.min_coverage})"""
    )
    leak_sql = "struct(matched_tokens, coverage, reparameterised, start, end)"
    best = aggregate(
        leaks, pair_key, leak=f"max_by({leak_sql}, struct(coverage, -reading))"
    )
    return project(best, "id AS doc_id", "item_id", "leak.*")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the contamination status of each input row.

    The columns are ``doc_id``, ``contaminated``, ``n_items``, ``coverage`` and ``reparameterised``.
    ``coverage`` is the maximum across leaked items, or 0 if there are none. Rows that share an id
    are treated as one document, and rows with a null id are never flagged.
    """
    leaks = aggregate(
        find_leaks(docs, benchmark, rules, id_col=id_col, text_col=text_col),
        ["doc_id"],
        n_items="count(DISTINCT struct(item_id))",
        coverage="max(coverage)",
        reparameterised="bool_or(reparameterised)",
    )
    return project(
        join(docs.select(id_column(id_col)).toDF("doc_id"), leaks, "doc_id", "left"),
        "doc_id",
        contaminated="n_items IS NOT NULL",
        n_items="coalesce(n_items, 0)",
        coverage="coalesce(coverage, 0)",
        reparameterised="coalesce(reparameterised, false)",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag."""
    leaks = find_leaks(docs, benchmark, rules, id_col=id_col, text_col=text_col)
    return exclude_ids(docs, id_col, leaks.select("doc_id"))
