"""Test license detection against a brute-force edit distance search, using synthetic typos."""

import random
import re

import pytest

from cohortlake.llm.licenses import find_license_notices
from cohortlake.llm.notices import NOTICES, Notice
from cohortlake.llm.queries import license_notices
from cohortlake.llm.queries_sql import EXACT_LICENSE_POSITIONS_SQL
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    colliding_columns_unchanged,
    random_text,
    sample_folder,
    query_sample_data,
    with_colliding_columns,
)


def _edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def _reference_findings(text: str, notice: Notice) -> list[tuple]:
    words = list(re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))
    lowered = [word[0].encode().lower().decode() for word in words]
    max_edits = min(len(notice.phrase) // 10, 4)
    candidates = []
    for start in range(len(words)):
        for end in range(start + 1, len(words) + 1):
            span_text = " ".join(lowered[start:end])
            has_required_words = set(notice.fixed.split()) <= set(lowered[start:end])
            if (
                has_required_words
                and abs(len(span_text) - len(notice.phrase)) <= max_edits
            ):
                if (edits := _edit_distance(span_text, notice.phrase)) <= max_edits:
                    candidates.append((edits, start, end))
    matches = []
    for edits, start, end in sorted(candidates):
        if not edits or all(end <= other[1] or other[2] <= start for other in matches):
            matches.append((edits, start, end))
    return [
        (notice.phrase, start, words[start].start(), words[end - 1].end(), edits)
        for edits, start, end in matches
    ]


def _add_typos(phrase: str, rng: random.Random) -> str:
    chars = list(phrase.title() if rng.random() < 0.5 else phrase)
    for _ in range(rng.randint(0, 4)):
        pos = rng.randrange(len(chars) + 1)
        chars[pos : pos + rng.randint(0, 1)] = rng.choice([*"enlé ", "", "-\n"])
    return "".join(chars)


def _detect_labels(spark, *texts, **options) -> list[list[str]]:
    rows_by_id = collect_by_id(
        find_license_notices(make_documents(spark, texts), **options)
    )
    return [
        [notice.label for notice in rows_by_id[i].notices] for i in range(len(texts))
    ]


def test_seeded_search_finds_all_matches_with_minimum_edit_distance(spark):
    rng, texts = random.Random(5), []
    for seed in range(200):
        misspelled = [_add_typos(rng.choice(NOTICES).phrase, rng) for _ in range(2)]
        texts.append(
            f"{random_text(seed % 3, seed)} {misspelled[0]}, {random_text(seed % 2, seed)} {misspelled[1]}"
        )
    rows_by_id = collect_by_id(find_license_notices(make_documents(spark, texts)))
    for i, text in enumerate(texts):
        expected = sorted(
            finding
            for notice in NOTICES
            for finding in _reference_findings(text, notice)
        )
        assert sorted(notice[1:6] for notice in rows_by_id[i].notices) == expected, text
    assert {notice.edits for row in rows_by_id.values() for notice in row.notices} == {
        0,
        1,
        2,
        3,
        4,
    }


def test_span_offsets_refer_to_original_text(spark):
    text = "© Zoë 😀\n * Licensed under the Apache Li-\n * cense,  Version 2.0"
    (row,) = find_license_notices(make_documents(spark, [text])).collect()
    (notice,) = row.notices
    assert text[notice.start : notice.end] == "Apache Li-\n * cense,  Version 2"
    assert (row.n_words, notice.word, notice.edits, notice.similarity) == (
        12,
        6,
        1,
        1 - 1 / 24,
    )


def test_fuzzy_matching_does_not_confuse_similar_licenses(spark):
    assert _detect_labels(
        spark,
        "under the MPL license",
        "Apache License, Version 1.1",
        "Apache License Version 20",
        "GNU General Public Licence, version 2",
        "CC BY-ND",
        "acc by ncx",
        "Undr the MIT Licence",
    ) == [[], [], [], ["gpl-2"], ["cc-by-nd"], [], ["mit"]]


def test_overlaps_keep_all_exact_matches_and_first_tied_fuzzy_match(spark):
    docs_df = make_documents(spark, ["la la la la", "lu la la lu"])
    rows_by_id = collect_by_id(
        find_license_notices(docs_df, [Notice("echo", "La, la, la!")], chars_per_edit=8)
    )
    assert [
        [(notice.word, notice.edits) for notice in rows_by_id[i].notices]
        for i in (0, 1)
    ] == [
        [(0, 0), (1, 0)],
        [(0, 1)],
    ]


def test_scans_long_text_without_truncation(spark):
    texts = (
        f"{random_text(400_000, 1)} CC BY-NC",
        "license cc by nc under the " * 20_000,
    )
    assert _detect_labels(spark, *texts) == [["cc-by-nc"], ["cc-by-nc"] * 20_000]


def test_handles_edge_case_inputs(spark):
    assert _detect_labels(spark, None, "", "?!") == [[], [], []]
    rows = [(None, "cc by sa"), (1, "cc by sa"), (1, "cc by sa")]
    notices_df = find_license_notices(
        with_colliding_columns(make_documents(spark, rows))
    )
    assert [len(row.notices) for row in notices_df.collect()] == [1, 1, 1]
    assert colliding_columns_unchanged(notices_df)
    colliding_df = spark.createDataFrame(
        [("cc by nd", "mine")], "notices STRING, n_words STRING"
    )
    assert find_license_notices(colliding_df, text_col="notices").first().n_words == 3
    assert find_license_notices(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_license_notices(colliding_df, [Notice("none", "...")])


def test_query_positions_match_reference_sql(spark):
    actual = license_notices(spark, sample_folder()).collect()
    assert sorted(row[:6] for row in actual) == sorted(
        query_sample_data(EXACT_LICENSE_POSITIONS_SQL)
    )
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) if row.labels else row.score == 0
    assert any(row.n_base for row in actual) and any(
        row.labels == "gpl-3" for row in actual
    )


def test_finds_all_repeated_notices_in_long_text(spark):
    pattern = "Under the MIT license; undr the MIT license. "
    repeats = 2_000
    (row,) = (
        find_license_notices(make_documents(spark, [pattern * repeats]))
        .select("notices")
        .collect()
    )
    offsets = range(0, len(pattern) * repeats, len(pattern))
    expected = [
        span
        for pos in offsets
        for span in ((pos, pos + 21, 0), (pos + 23, pos + 43, 1))
    ]
    assert [
        (notice.start, notice.end, notice.edits) for notice in row.notices
    ] == expected
