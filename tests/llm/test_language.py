import time

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlake.llm import queries
from cohortlake.llm.automaton import PhraseParser, build_automaton
from cohortlake.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents

LABELLED_ROWS = [
    (
        "en",
        "The weather is fine today and the children are playing in the garden with their dog.",
    ),
    ("en", "We would like to thank everyone who helped with the harvest this year."),
    (
        "de",
        "Das Wetter ist heute schön und die Kinder spielen mit ihrem Hund im Garten.",
    ),
    (
        "de",
        "Wir möchten allen danken, die in diesem Jahr bei der Ernte geholfen haben.",
    ),
    ("ru", "Сегодня хорошая погода, и дети играют в саду со своей собакой."),
    ("xx", "12345"),
    ("xx", None),
    (None, "Nobody said what this is."),
]


def make_labelled_df(spark, rows=LABELLED_ROWS):
    return spark.createDataFrame(rows, "lang STRING, text STRING")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(corpus.with_colliding_columns(make_labelled_df(spark)))


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.text("abcd", max_size=40),
    st.integers(1, 90),
)
@example("a" * 7, "a", 3_000)
def test_phrases_are_greedy_longest_matches(reference, pattern, repeats):
    text, expected, start = pattern * repeats, [], 0
    while start < len(text):
        expected.append(start)
        start += 1
        while start < len(text) and text[expected[-1] : start + 1] in reference:
            start += 1
    parser = PhraseParser(build_automaton(reference.encode()))
    starts = parser.phrase_starts(np.frombuffer(text.encode(), np.uint8))
    assert np.flatnonzero(starts).tolist() == expected


def test_prediction_handles_edge_case_texts(spark, model):
    lang_by_text = {
        "THE CHILDREN HELPED IN THE GARDEN!!": "en",
        "die Kinder haben im Garten geholfen": "de",
        "Дети играют с собакой": "ru",
        "the weather is fine " * 200 + "die Kinder spielen im Garten " * 100_000: "de",
        None: "und",
        "": "und",
        "12 + 34 = ☃": "und",
    }
    docs_df = corpus.with_colliding_columns(
        make_documents(spark, lang_by_text)
    ).withColumn("score", F.lit("old"))
    predictions_df = identify_language(docs_df, model)
    predictions = collect_by_id(predictions_df)
    assert model.languages == ("de", "en", "ru")
    assert [predictions[i].lang_pred for i in range(7)] == list(lang_by_text.values())
    assert all(0.9 < predictions[i].score <= 1 for i in range(4))
    assert all(predictions[i].score == 0 for i in range(4, 7))
    assert corpus.colliding_columns_unchanged(predictions_df)


def test_filters_out_unknown_languages(spark, model):
    rows = [
        (0, "thank the children"),
        (0, "thank the children"),
        (1, "今天天气很好"),
        (2, None),
    ]
    filtered_df = filter_by_language_score(make_documents(spark, rows), model)
    assert [row.doc_id for row in filtered_df.collect()] == [0, 0]


def test_breaks_ties_by_language_order(spark):
    tied_model = train_language_model(
        make_labelled_df(spark, [(lang, "same old words") for lang in "ba"])
    )
    (row,) = identify_language(
        make_documents(spark, ["same old words"]), tied_model
    ).collect()
    assert row.lang_pred == "a" and row.score == pytest.approx(0.5, abs=0.01)


def test_training_respects_size_limit_and_ignores_row_order_and_duplicates(spark):
    rows = [("xx", corpus.random_text(40, seed)) for seed in range(60)]
    first, second = (
        train_language_model(
            make_labelled_df(spark, train_rows), sample_documents=5, reference_bytes=300
        )
        for train_rows in (rows, rows[::-1] + rows[:1] * 200)
    )
    assert first.reference_bytes == (300,) and np.array_equal(
        first.automata, second.automata
    )


@pytest.mark.parametrize("menus", [10, 200])
def test_training_is_robust_to_shared_header(spark, menus):
    header = "home news contact login " * menus
    rows = [
        (lang, header + text * (menus + i))
        for lang, text in LABELLED_ROWS[:4]
        for i in range(9)
    ]
    trained_model = train_language_model(
        make_labelled_df(spark, rows), reference_bytes=3_000
    )
    docs_df = make_documents(
        spark, ["the children are playing", "die Kinder spielen im Garten"]
    )
    predictions = collect_by_id(identify_language(docs_df, trained_model))
    assert [predictions[i].lang_pred for i in range(2)] == ["en", "de"]
    assert all(row.score > 0.9 for row in predictions.values())


def test_untrained_model_predicts_undetermined(spark, model):
    untrained_model = train_language_model(make_labelled_df(spark, []))
    (row,) = identify_language(
        make_documents(spark, ["some words"]), untrained_model
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_language(make_documents(spark, []), model).collect() == []


def test_trains_many_languages_within_total_size_limit(spark):
    rows = [(f"l{i}", corpus.random_text(30, i)) for i in range(300)]
    trained_model = train_language_model(
        make_labelled_df(spark, rows), total_reference_bytes=30_000
    )
    predictions = identify_language(
        make_labelled_df(spark, rows), trained_model
    ).collect()
    assert sum(trained_model.reference_bytes) == 30_000
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in rows]


def test_predictions_and_scores_match_naive_substring_search(spark):
    def count_phrases(text, reference):
        count, phrase = 0, None
        for char in text:
            can_extend = phrase is not None and phrase + char in reference
            count, phrase = (count, phrase + char) if can_extend else (count + 1, char)
        return count

    references = {
        f"l{seed}": f"{corpus.random_text(40 * seed, seed)} " for seed in (1, 2, 3)
    }
    texts = [
        f"{corpus.random_text(n % 4, 1 + n % 3)} {corpus.random_text(3, 9 + n)}"
        for n in range(40)
    ]
    trained_model = train_language_model(
        make_labelled_df(spark, list(references.items()))
    )
    bits_per_phrase = np.log2([len(reference) for reference in references.values()])
    for row in identify_language(make_documents(spark, texts), trained_model).collect():
        normalised = f"{row.text.strip()} "
        bits = bits_per_phrase * [
            count_phrases(normalised, reference) for reference in references.values()
        ]
        baseline_bits = len(normalised) * np.log2(
            len(set("".join(references.values())))
        )
        odds = np.exp(-np.append(bits, baseline_bits) / bits_per_phrase.mean())
        assert row.lang_pred == list(references)[bits.argmin()]
        assert row.score == pytest.approx(odds[bits.argmin()] / odds.sum())


def test_parses_repeated_character_in_linear_time():
    start_time = time.monotonic()
    starts = PhraseParser(build_automaton(b"freee")).phrase_starts(
        np.full(3 * 10**6, ord("e"))
    )
    assert (
        time.monotonic() - start_time < 10
        and starts[::3].all()
        and starts.sum() == 10**6
    )


def test_accuracy_on_held_out_documents(spark):
    labels = dict(corpus.query_sample_data("SELECT doc_id, lang FROM documents"))
    predictions = queries.language_id(spark, corpus.sample_folder()).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and len(is_correct) > 100
        and np.mean(is_correct) >= 0.99
    )
