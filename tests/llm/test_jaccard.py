import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cohortlake.llm import jaccard, queries, queries_sql
from cohortlake.llm.buckets import bucket_hashes
from cohortlake.llm.jaccard import (
    SimilarityConfig,
    choose_prefixes,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from cohortlake.llm.tiles import TilingConfig, fill_tiles
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents, random_text, random_words

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs_by_brute_force(texts, similarity):
    shingle_sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    scores = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
    }
    return shingle_sets, {
        pair: score for pair, score in scores.items() if score >= similarity.ratio
    }


def generate_near_duplicates(seed):
    """Generate texts with near-threshold similarity, chained edits and shared boilerplate."""
    rng = random.Random(seed)
    boilerplate = random_words(30, -1)
    texts = []
    for cluster in range(24):
        base = random_words(rng.choice([3, 9, 60, 150]), cluster) + boilerplate * (
            cluster % 2
        )
        for _ in range(rng.choice([1, 4, 25])):
            variant = list(base)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randint(0, 1)] = [
                    rng.choice(["x", "Y", "É", "é"])
                ]
            texts.append(rng.choice(" \t\n").join(variant))
            base = variant if cluster % 3 == 0 else base
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(tiling=TilingConfig(block_sets=4)),
        SimilarityConfig(
            shingle_words=2, threshold=0.45, tiling=TilingConfig(block_shingles=900)
        ),
    ],
)
def test_similarity_join_matches_brute_force(spark, similarity):
    texts = generate_near_duplicates(seed=1)
    shingle_sets, expected = similar_pairs_by_brute_force(texts, similarity)
    pairs_df, members_df = find_similar_pairs(make_documents(spark, texts), similarity)
    class_ids = {row.doc_id: row.class_id for row in members_df.collect()}
    assert class_ids == {
        i: shingle_sets.index(shingles) for i, shingles in enumerate(shingle_sets)
    }
    expected_class_pairs = [
        (a, b, float(score))
        for (a, b), score in expected.items()
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert len(expected_class_pairs) > 50
    assert sorted(map(tuple, pairs_df.collect())) == expected_class_pairs


@pytest.mark.parametrize("count_links", [True, False])
def test_groups_and_link_counts_match_brute_force(spark, count_links):
    texts = generate_near_duplicates(seed=2)
    shingle_sets, links = similar_pairs_by_brute_force(texts, SimilarityConfig())
    component_ids = list(range(len(texts)))
    for a, b in links:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    config = SimilarityConfig(tiling=TilingConfig(block_sets=2, crowded_above=2))
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), config, count_links=count_links
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        (i, len(shingles), component_ids[i], sum(i in pair for pair in links))[
            : 3 + count_links
        ]
        for i, shingles in enumerate(shingle_sets)
    ]


def test_groups_large_cluster_without_comparing_all_blocks(spark, monkeypatch):
    tile_row_counts = []

    def fill_tiles_spy(*args):
        tiles_df = fill_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard, "fill_tiles", fill_tiles_spy)
    cluster_df = make_documents(
        spark, [f"{random_text(60, 1)} {i}" for i in range(2_000)]
    )
    groups_df = find_near_duplicate_groups(
        cluster_df, SimilarityConfig(tiling=TilingConfig(block_sets=20))
    )
    assert {row.component_id for row in groups_df.collect()} == {
        0
    } and tile_row_counts == [3 * 2_000, 0]


def test_grouping_handles_edge_case_rows(spark):
    base = random_words(14, 1)
    long_text = random_text(300_000, 2)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "Two words"),
        (4, "two\tWORDS"),
        (5, " ".join(base)),
        (6, " ".join(base[:12])),
        (7, " ".join(base[3:])),
        (8, long_text),
        (9, long_text + " tail"),
        (10, "x" * 2_000_000),
        (11, "said twice over"),
        (11, "said twice over"),
        (12, "short"),
        (12, random_text(9, 3)),
        (None, "Two words"),
    ]
    groups_df = find_near_duplicate_groups(
        corpus.with_colliding_columns(make_documents(spark, rows)), count_links=True
    )
    assert {
        doc_id: tuple(row)[1:] for doc_id, row in collect_by_id(groups_df).items()
    } == {
        0: (0, 0, 0),
        1: (0, 1, 0),
        2: (0, 2, 0),
        3: (1, 3, 1),
        4: (1, 3, 1),
        5: (10, 5, 1),
        6: (8, 5, 1),
        7: (7, 7, 0),
        8: (299_996, 8, 1),
        9: (299_997, 8, 1),
        10: (1, 10, 0),
        11: (1, 11, 0),
        12: (5, 12, 0),
    }


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark, either_join):
    text = random_text(80, 1)
    rows = [
        (5, text),
        (2, text + " more"),
        (9, text),
        (3, random_text(80, 2)),
        (None, text),
        (4, None),
    ]
    docs_df = corpus.with_colliding_columns(make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert set(collect_by_id(deduped_df)) == {2, 3, 4, None}
    assert deduped_df.columns == docs_df.columns and corpus.colliding_columns_unchanged(
        deduped_df
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_prefix_extension_stops_at_frequent_shingles(spark):
    doc_freqs = {
        1: [2] * 100,
        2: [2] * 23 + [50_000] * 77,
        3: [2] * 21 + [50_000] * 79,
        4: [2] * 79,
    }
    ranked_df = spark.createDataFrame(
        [
            (doc_id, 100, [(count, 0) for count in counts])
            for doc_id, counts in doc_freqs.items()
        ],
        "id LONG, n_shingles LONG, ranked ARRAY<STRUCT<others LONG, shingle LONG>>",
    )
    prefixes = collect_by_id(choose_prefixes(ranked_df, SimilarityConfig()), "id")
    assert {
        doc_id: (row.shortest, row.matches) for doc_id, row in prefixes.items()
    } == {
        1: (21, 8),
        2: (21, 3),
        3: (21, 1),
    }


def test_hot_shingle_does_not_skew_buckets():
    hot_hashes = np.full(1_000, 12_345, np.uint64)
    bucket_sizes = np.zeros(256)
    for doc_ids in np.arange(200_000).reshape(200, -1):
        for row in bucket_hashes(hot_hashes, doc_ids, 256, np.int32).to_pylist():
            assert len(row["hashes"]) >= 2
            bucket_sizes[row["bucket"]] += len(row["hashes"])
    assert bucket_sizes.sum() == 200_000 and bucket_sizes.max() < 10_000


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings)


def test_query_matches_reference_sql(spark):
    actual = queries.jaccard_components(spark, corpus.sample_folder()).collect()
    assert sorted(map(tuple, actual)) == sorted(
        corpus.query_sample_data(queries_sql.JACCARD_COMPONENTS_SQL)
    )
