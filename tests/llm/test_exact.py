import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortlake.llm import queries, queries_sql
from cohortlake.llm.exact import (
    _resolve_hash_collisions,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    md5_bytes,
    without_white_space,
)
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents

LONG_TEXT = "z" * 5_000_000
ROWS = [
    (7, "same"),
    (3, "same"),
    (3, "same"),
    (None, "same"),
    (4, "Same"),
    (5, None),
    (6, ""),
    (8, LONG_TEXT + "a"),
    (9, LONG_TEXT + "b"),
    (10, LONG_TEXT + "a"),
]


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, lambda content: F.length(content) % 2]
)
def test_groups_only_byte_identical_texts_despite_hash_collisions(
    spark, either_join, content_hash
):
    docs = corpus.with_colliding_columns(make_documents(spark, ROWS))
    result = collect_by_id(find_exact_duplicate_groups(docs, content_hash=content_hash))
    assert {
        doc_id: (row.keep_id, row.group_size, row.kept)
        for doc_id, row in result.items()
    } == {
        3: (3, 3, True),
        7: (3, 3, False),
        None: (3, 3, False),
        4: (4, 1, True),
        5: (5, 2, True),
        6: (5, 2, False),
        8: (8, 2, True),
        9: (9, 1, True),
        10: (8, 2, False),
    }
    for doc_id, text in ROWS:
        assert result[doc_id].text_sha256 == sha256((text or "").encode()).hexdigest()


def test_preference_takes_precedence_over_id(spark):
    docs = make_documents(spark, ["ab", "a \tb", "a\n\x0bb", "a b"])
    result = find_exact_duplicate_groups(
        docs, normalise=without_white_space, prefer=F.length
    )
    assert {doc_id: row.keep_id for doc_id, row in collect_by_id(result).items()} == {
        0: 1,
        1: 1,
        2: 1,
        3: 3,
    }


def test_groups_match_pairwise_comparison(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices("aé \t\n\x0c\xa0", k=rng.randint(0, 6))) for _ in range(300)
    ]
    normalised = [re.sub(r"[ \t-\r]", "", text) for text in texts]
    expected = []
    for doc_id, content in enumerate(normalised):
        matching_ids = [
            other_id
            for other_id in range(len(texts))
            if normalised[other_id] == content
        ]
        keep_id = min(
            matching_ids, key=lambda other_id: (-len(texts[other_id]), other_id)
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(matching_ids),
                doc_id == keep_id,
                sha256(content.encode()).hexdigest(),
            )
        )
    docs = make_documents(spark, texts)
    result = find_exact_duplicate_groups(
        docs, normalise=without_white_space, prefer=F.length
    )
    assert sorted(map(tuple, result.collect())) == expected


def test_retains_content_only_for_hash_collisions(spark):
    rows = [(1, 10, b"a"), (2, 10, b"a"), (3, 20, b"b"), (4, 20, b"c"), (5, 20, b"b")]
    df = spark.createDataFrame(rows, "id LONG, hash LONG, content BINARY")
    result = {
        row.id: row.content
        for row in _resolve_hash_collisions(df.drop("content"), df).collect()
    }
    assert result == {1: None, 2: None, 3: b"b", 4: b"c", 5: b"b"}


def test_deduplication_keeps_one_complete_row_per_text(spark, either_join):
    docs = corpus.with_colliding_columns(make_documents(spark, ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert set(collect_by_id(deduplicated)) == {3, 4, 5, 8, 9}
    assert deduplicated.columns == docs.columns and corpus.colliding_columns_unchanged(
        deduplicated
    )


def test_empty_input_returns_no_groups(spark):
    empty_docs = make_documents(spark, [])
    assert (
        find_exact_duplicate_groups(empty_docs).collect()
        == drop_exact_duplicates(empty_docs).collect()
        == []
    )


def test_query_matches_reference_sql(spark):
    result = queries.exact_duplicates(spark, corpus.sample_folder()).collect()
    assert sorted(map(tuple, result)) == sorted(
        corpus.query_sample_data(queries_sql.EXACT_DUPLICATES_SQL)
    )
