import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpus


def synthetic_language_text(n_words, seed):
    """Generate text in a synthetic language by appending "ru" to every word character."""
    return re.sub(r"\w", r"\g<0>ru", corpus.random_text(n_words, seed))


SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
QUESTION = synthetic_language_text(20, 100)
NOTICE = synthetic_language_text(8, 101)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id LONG, text STRING")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, folder):
    texts = {
        0: f"{synthetic_language_text(90, 0)}\n{NOTICE}",
        1: f"{NOTICE}\n{synthetic_language_text(90, 1)}",
        2: synthetic_language_text(200_000, 2),
        3: None,
        4: "",
        5: "12 34 !!",
        6: NOTICE,
        7: f"{synthetic_language_text(90, 1)} ab",
        8: f"{synthetic_language_text(90, 8)} {QUESTION}",
        None: synthetic_language_text(90, 9),
    }
    rows = [
        (doc_id, text, "xx" if doc_id == 2 else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = corpus.with_colliding_columns(
        spark.createDataFrame([*rows, rows[1]], SCHEMA)
    )
    docs_df = docs_df.selectExpr("*", "'mine' AS n_dropped", "'mine' AS score")
    # Deliberately append an invalid UTF-8 byte to one document.
    docs_df = docs_df.withColumn(
        "text", F.expr("if(doc_id = 2, text || string(X'FF'), text)")
    )
    columns = docs_df.columns
    remaining_ids = set(texts)
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        removed_by_stage[name] = remaining_ids - {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
        remaining_ids -= removed_by_stage[name]
    assert removed_by_stage == {
        "language_id": {3, 4, 5},
        "line_dedup": {6},
        "near_duplicates": {7},
        "decontamination": {8},
        "curriculum_mix": set(),
    }
    rewritten = (
        docs_df.filter("doc_id = 1")
        .select("text", "n_chars", "n_dropped", "score")
        .collect()
    )
    assert (
        list(map(tuple, rewritten))
        == [
            (
                synthetic_language_text(90, 1),
                len(synthetic_language_text(90, 1)),
                "mine",
                "mine",
            )
        ]
        * 2
    )
    assert docs_df.columns == [
        *columns,
        "epoch",
        "position",
    ] and corpus.colliding_columns_unchanged(docs_df)


def test_dedup_reduces_near_duplicates_to_one_document_without_fragments(spark, folder):
    lines = [synthetic_language_text(40, seed) for seed in range(6)]
    variants = [[*lines[:i], f"{lines[i]} edited", *lines[i + 1 :]] for i in range(6)]
    docs_df = corpus.make_documents(
        spark,
        [
            "\n".join(doc_lines)
            for doc_lines in [*variants, [synthetic_language_text(60, 9), lines[3]]]
        ],
    )
    stages = dict(corpus_pipeline.STAGES)
    deduped_df = stages["line_dedup"](spark, docs_df, folder).checkpoint()
    rows_by_id = corpus.collect_by_id(
        stages["near_duplicates"](spark, deduped_df, folder)
    )
    assert [rows_by_id[doc_id].text for doc_id in sorted(rows_by_id)] == [
        "\n".join(variants[0]),
        synthetic_language_text(60, 9),
    ]


def test_empty_corpus_returns_empty_mix(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_sample_corpus_is_deduplicated_and_decontaminated(spark):
    mix = (
        corpus_pipeline.run(spark, corpus.sample_folder()).filter("epoch = 0").collect()
    )
    benchmark_items = [
        text for (text,) in corpus.query_sample_data("SELECT text FROM benchmark")
    ]
    assert len({row.text for row in mix}) == len(mix) > 400
    assert not any(item in row.text for row in mix for item in benchmark_items)
