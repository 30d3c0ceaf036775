from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlake.llm import queries
from cohortlake.llm.curriculum import (
    allocate_capped_targets,
    plan_curriculum,
    sort_in_training_order,
)
from tests.llm import corpus
from tests.llm.corpus import collect_by_id

SCHEMA = "doc_id LONG, text STRING, source STRING"
CONSTANT_SCHEDULE = [(0, 1)]


def test_redistributes_excess_above_caps():
    weights = np.array([5.0, 2, 1, 0])
    assert allocate_capped_targets(
        weights, np.array([10.0, 40, 500, 9]), 100
    ).tolist() == [10, 40, 50, 0]
    assert allocate_capped_targets(weights, np.array([1.0, 2, 3, 9]), 100).tolist() == [
        1,
        2,
        3,
        0,
    ]


def test_source_mix_follows_schedules_throughout_training(spark):
    rows = [
        (i, "w " * 10, source)
        for i, source in enumerate(["early", "late", "peak"] * 600)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    schedules = {
        "early": [(0, 2), (0.5, 0)],
        "late": [(0.5, 0), (1, 2)],
        "peak": [(0, 0), (0.5, 2), (1, 0)],
    }
    ordered_rows = sort_in_training_order(
        docs, plan_curriculum(docs, schedules, budget=16_000)
    ).collect()
    assert all(
        abs(row.position - 10 * (i + 0.5)) <= 15 for i, row in enumerate(ordered_rows)
    )
    counts_by_quarter = [
        Counter(row.source for row in ordered_rows[i : i + 400])
        for i in range(0, 1600, 400)
    ]
    assert counts_by_quarter == [
        {"early": 300, "peak": 100},
        {"early": 100, "peak": 300},
        {"peak": 300, "late": 100},
        {"peak": 100, "late": 300},
    ]
    assert [row.epoch for row in ordered_rows if row.source == "peak"] == [0] * 600 + [
        1
    ] * 200


def test_plan_depends_on_seed_but_not_partitioning(spark, configure):
    rows = [
        (i, "w " * (1 + i % 17), "hot" if i % 3 else f"s{i % 4}") for i in range(600)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = collect_by_id(plan_curriculum(docs, queries.rotating_schedules))
    assert (
        collect_by_id(plan_curriculum(docs, queries.rotating_schedules, seed=1)) != plan
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        collect_by_id(plan_curriculum(docs.repartition(7), queries.rotating_schedules))
        == plan
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "blank"),
        (2, " \n", "blank"),
        (3, "a b", None),
        (3, "a b", None),
        (None, "c", None),
        (4, "word " * 1_000_000, "long"),
        (5, "left out", "unscheduled"),
    ]
    docs = corpus.with_colliding_columns(
        spark.createDataFrame(rows, SCHEMA)
    ).withColumn("position", F.lit(0))
    plan = plan_curriculum(
        docs,
        {
            "blank": CONSTANT_SCHEDULE,
            None: CONSTANT_SCHEDULE,
            "long": CONSTANT_SCHEDULE,
        },
    )
    assert {doc_id: tuple(row)[1:5] for doc_id, row in collect_by_id(plan).items()} == {
        1: (0, 0, 0, 0),
        2: (0, 0, 0, 0),
        3: (4, 5, 15, 12),
        None: (1, 5, 15, 3),
        4: (1_000_000, 1_000_000, 999_992, 1_000_000),
        5: (2, 2, 0, 0),
    }
    ordered_docs = sort_in_training_order(docs, plan)
    assert Counter(row.doc_id for row in ordered_docs.collect()) == {
        3: 6,
        None: 3,
        4: 1,
    }
    assert ordered_docs.columns == [
        *docs.columns,
        "epoch",
    ] and corpus.colliding_columns_unchanged(ordered_docs)


def test_allocates_capped_targets_for_high_cardinality_sources(spark):
    num_sources, budget = 100_002, 2_000_000
    docs = spark.range(num_sources).selectExpr(
        "id AS doc_id",
        "'w' AS text",
        f"if(id < {num_sources - 1}, format_string('site%06d', id), NULL) AS source",
        "1 + id % 20 AS tokens",
    )
    plan = plan_curriculum(
        docs, queries.rotating_schedules, size_col="tokens", budget=budget
    )
    result = plan.toArrow().sort_by("doc_id")
    weights = np.resize([5.0, 2, 1], num_sources)
    caps = 3.0 * (1 + np.arange(num_sources) % 20)
    assert np.allclose(result["target"], allocate_capped_targets(weights, caps, budget))
    positions = result["positions"].combine_chunks().flatten().to_numpy()
    assert 0 < positions.min() and positions.max() < budget


def test_rotating_schedules_give_same_plan_as_explicit_mapping(spark):
    rows = [
        (i, "w " * (1 + i % 7), source)
        for i, source in enumerate([None, *"bBé😀ｚ"] * 5)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    mapping_plan = plan_curriculum(
        docs, lambda sources: queries.rotating_schedules(sources)
    )
    assert collect_by_id(
        plan_curriculum(docs, queries.rotating_schedules)
    ) == collect_by_id(mapping_plan)


def test_shorter_documents_fill_remaining_budget_when_long_ones_do_not_fit(spark):
    sizes = [10_000] * 30 + [500, 70, 70, 70, 9, 9]
    rows = [(i, "w", "s", size) for i, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, tokens INT")
    plan = plan_curriculum(
        docs, {"s": CONSTANT_SCHEDULE}, size_col="tokens", budget=sum(sizes) + 655
    )
    second_epoch = sorted(
        (row.positions[1], row.size) for row in plan.collect() if row.taken > row.size
    )
    assert [size for _, size in second_epoch] == [500, 70, 70, 9, 9]
    midpoints = [position - sum(sizes) for position, _ in second_epoch]
    assert midpoints == pytest.approx([250, 535, 605, 644.5, 653.5])


def test_size_column_overrides_word_counts(spark):
    docs = spark.createDataFrame(
        [(1, "a", "s", 7), (2, "b", "s", None)], f"{SCHEMA}, tokens INT"
    )
    plan = collect_by_id(
        plan_curriculum(docs, {"s": CONSTANT_SCHEDULE}, size_col="tokens", budget=14)
    )
    assert (plan[1].taken, plan[2].taken) == (14, 0)


def test_empty_input_returns_empty_mix(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert (
        sort_in_training_order(
            docs, plan_curriculum(docs, queries.rotating_schedules)
        ).collect()
        == []
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError):
        plan_curriculum(
            spark.createDataFrame([(1, "a", "s")], SCHEMA), {"s": [(0, -1)]}
        )


def test_query_allocates_word_budget_in_5_2_1_ratio(spark):
    plan = queries.curriculum_mix(spark, corpus.sample_folder()).collect()
    word_counts_sql = r"SELECT doc_id, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) FROM documents"
    assert {row.doc_id: row.size for row in plan} == dict(
        corpus.query_sample_data(word_counts_sql)
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in plan)
    sources = sorted({row.source for row in plan})
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    for source, weight in weights.items():
        source_rows = [row for row in plan if row.source == source]
        target = sum(row.size for row in plan) * weight / sum(weights.values())
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.02 * target
