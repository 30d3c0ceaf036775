import random
from collections import defaultdict

import numpy as np
import pytest

from cohortlake.llm import queries, queries_sql
from cohortlake.llm.bloom import BloomShape, build_duplicate_filter
from cohortlake.llm.lines import drop_repeated_lines, find_duplicate_line_candidates
from tests.llm import corpus
from tests.llm.corpus import make_documents, random_text

NOTICE = "All rights are reserved here"


@pytest.mark.parametrize(
    ("keep", "max_filter_bytes"), [("first", 1 << 20), ("last", 2)]
)
def test_dedup_matches_brute_force_with_single_or_partitioned_filter(
    spark, keep, max_filter_bytes
):
    rng = random.Random(1)
    line_pool = [random_text(1 + seed % 6, seed) for seed in range(150)] + [""]
    formatters = [str, str.upper, " {}\r".format]
    doc_lines = [
        [
            rng.choice(formatters)(rng.choice(line_pool))
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(80)
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in enumerate(doc_lines):
        for line in lines:
            doc_ids_by_line[line.strip().lower()].add(doc_id)
    select_id = min if keep == "first" else max
    canonical_ids = {
        key: select_id(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    expected = []
    for doc_id, lines in enumerate(doc_lines):
        retained = [
            line
            for line in lines
            if canonical_ids.get(line.strip().lower(), doc_id) == doc_id
        ]
        expected.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )

    docs_df = make_documents(spark, map("\n".join, doc_lines))
    deduped_df = drop_repeated_lines(
        docs_df, keep=keep, max_filter_bytes=max_filter_bytes
    )
    assert canonical_ids and sorted(map(tuple, deduped_df.collect())) == expected


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 0])
def test_dedup_handles_edge_case_rows(spark, either_join, max_filter_bytes):
    long_line = "y" * 3_000_000
    infrequent_line = "held by two documents only"
    rows = [
        (0, None),
        (1, ""),
        (2, f"{NOTICE}\n{NOTICE}\n{long_line}"),
        (3, f"\n{NOTICE}\n{infrequent_line}\n{long_line}\n"),
        (3, f"\n{NOTICE}\n{infrequent_line}\n{long_line}\n"),
        (4, f"{infrequent_line}\n{NOTICE}"),
        (4, f"{long_line}\nanother text"),
        (None, NOTICE),
        *((doc_id, "é" * 19) for doc_id in (5, 6, 7)),
    ]
    docs_df = corpus.with_colliding_columns(make_documents(spark, rows))
    deduped_df = drop_repeated_lines(docs_df, max_filter_bytes=max_filter_bytes)
    assert corpus.colliding_columns_unchanged(deduped_df)
    actual_df = deduped_df.select("doc_id", "text", "n_lines", "n_dropped").orderBy(
        "doc_id", "text"
    )
    assert list(map(tuple, actual_df.collect())) == [
        (None, "", 1, 1),
        (0, None, 1, 0),
        (1, "", 1, 0),
        (2, rows[2][1], 3, 0),
        (3, f"\n{infrequent_line}\n", 5, 2),
        (3, f"\n{infrequent_line}\n", 5, 2),
        (4, "another text", 2, 1),
        (4, infrequent_line, 2, 1),
        *((doc_id, "é" * 19, 1, 0) for doc_id in (5, 6, 7)),
    ]


def test_empty_input_returns_no_rows(spark):
    deduped_df = drop_repeated_lines(make_documents(spark, []))
    assert deduped_df.collect() == [] and deduped_df.columns == [
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    ]


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 0])
def test_candidates_include_all_duplicates_and_few_false_positives(
    spark, max_filter_bytes
):
    texts = [
        "\n".join([NOTICE, *(random_text(6, 50 * i + n) for n in range(50))])
        for i in range(100)
    ]
    docs_df = make_documents(spark, texts).toDF("id", "text")
    candidates = find_duplicate_line_candidates(docs_df, 20, max_filter_bytes).collect()
    assert sum(row.key == NOTICE.lower() for row in candidates) == 100
    assert len(candidates) < 100 + 0.04 * 5_000


def test_bloom_filter_detects_duplicates_across_partitions(spark):
    hashes_df = spark.createDataFrame(
        [([1, 2, 3],), ([3, 4],), ([5, 5],)], "hashes ARRAY<LONG>"
    )
    shape = BloomShape(200_000)
    is_candidate = shape.holds(
        build_duplicate_filter(hashes_df, shape), np.arange(1, 7, dtype=np.uint64)
    )
    assert is_candidate.tolist() == [False, False, True, False, True, False]


def test_query_matches_reference_sql(spark):
    actual = queries.line_dedup(spark, corpus.sample_folder()).collect()
    assert sorted(map(tuple, actual)) == sorted(
        corpus.query_sample_data(queries_sql.DEDUPLICATED_LINES_SQL)
    )
