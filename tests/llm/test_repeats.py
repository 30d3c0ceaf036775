"""Test periodic run detection against a brute-force search over all periods and positions."""

import random
import time
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlake.llm.lyndon import lyndon_array, runs_of
from cohortlake.llm.queries import periodic_run_report
from cohortlake.llm.repeats import find_periodic_runs
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    colliding_columns_unchanged,
    random_text,
    with_colliding_columns,
)

_SEQUENCES = st.lists(st.integers(0, 2), max_size=60)


def reference_runs(
    words: list, min_length: int = 6, min_exponent: float = 4
) -> list[tuple]:
    """Find maximal runs by brute force and return (start, length, smallest period) for each."""
    word_to_id = {word: i for i, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    period_by_span = {}
    for period in range(1, int(len(words) / min_exponent) + 1):
        matches = word_ids[period:] == word_ids[:-period]
        boundaries = np.flatnonzero(
            np.diff(matches, prepend=False, append=False)
        ).tolist()
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if end + period - start >= max(min_length, min_exponent * period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_report(words: list[str]) -> tuple:
    runs = reference_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = " ".join(word for i, word in enumerate(words) if i not in dropped)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        len(runs),
        *top_run_fields,
        *(sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed)),
    )


def split(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def _generate_repetitive_text(seed: int) -> str:
    """Generate text with nested repetitions, a small vocabulary and irregular whitespace."""
    rng = random.Random(seed)

    def generate_segment(depth: int) -> list[str]:
        if not depth or rng.random() < 0.2:
            return rng.choices(["a", "A", "b", "é", "c c"], k=rng.randint(1, 3))
        pattern = generate_segment(depth - 1) + generate_segment(depth - 1)
        return (pattern * 7)[: rng.randint(len(pattern), 6 * len(pattern))]

    words = generate_segment(2) + generate_segment(3)[:400] + generate_segment(1)
    return "".join(
        word + rng.choice([" ", " ", "\n", "\t ", "\v\f\r"]) for word in words
    )


@settings(deadline=None, database=None, max_examples=300)
@given(_SEQUENCES)
def test_lyndon_array_returns_distance_to_next_smaller_suffix(symbols):
    expected = [
        next(offset for offset in range(1, 99) if symbols[i + offset :] < symbols[i:])
        for i in range(len(symbols))
    ]
    assert lyndon_array(symbols) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(_SEQUENCES)
def test_lyndon_roots_of_both_orderings_find_all_runs(symbols):
    assert runs_of(symbols, 1, Fraction(2)) == set(reference_runs(symbols, 1, 2))


@pytest.mark.parametrize(("min_length", "min_exponent"), [(6, 4), (1, 2), (20, 2.5)])
def test_text_segmentation_preserves_all_runs(spark, min_length, min_exponent):
    texts = [_generate_repetitive_text(seed) for seed in range(150)] + [
        "x x x",
        "x x x",
        None,
        "x x x x x x",
    ]
    runs_df = find_periodic_runs(
        make_documents(spark, texts), min_length=min_length, min_exponent=min_exponent
    )
    for doc_id, row in collect_by_id(runs_df).items():
        words = split(texts[doc_id])
        assert row.n_words == len(words)
        assert list(map(tuple, row.runs)) == reference_runs(
            words, min_length, min_exponent
        )


def test_report_matches_brute_force_and_breaks_ties_by_first_run(spark):
    tied_text = "a b " * 4 + "stop " + "c d e " * 4
    texts = [
        tied_text,
        None,
        "",
        " \n",
        *(_generate_repetitive_text(seed) for seed in range(40)),
    ]
    rows_by_id = collect_by_id(periodic_run_report(make_documents(spark, texts)))
    assert [rows_by_id[i][1:] for i in sorted(rows_by_id)] == [
        reference_report(split(text)) for text in texts
    ]
    assert rows_by_id[0][1:6] == (2, 0, 8, 2, 4000)


def test_collapsing_keeps_one_period_and_preserves_surrounding_whitespace(spark):
    collapsed_by_text = {
        "Title\n\n buy now buy now\tbuy now buy now buy\nThe end ": "Title\n\n buy now\nThe end ",
        "no no no no no": "no no no no no",
        "  spaced \n text": "  spaced \n text",
        "": "",
        None: None,
    }
    actual = find_periodic_runs(
        make_documents(spark, list(collapsed_by_text))
    ).collect()
    assert {row.text: row.collapsed for row in actual} == collapsed_by_text


def test_long_texts_and_periods_take_near_linear_time(spark):
    prev_word, fibonacci_word = ["a"], ["a", "b"]
    while len(fibonacci_word) < 100_000:
        prev_word, fibonacci_word = fibonacci_word, fibonacci_word + prev_word
    texts = [
        "la " * 500_000,
        f"{random_text(30_000, 1)} " * 4 + "end",
        " ".join(fibonacci_word),
    ]
    start_time = time.monotonic()
    rows_by_id = collect_by_id(
        find_periodic_runs(make_documents(spark, texts)).drop("text")
    )
    assert time.monotonic() - start_time < 60
    assert [list(map(tuple, rows_by_id[i].runs)) for i in range(3)] == [
        [(0, 500_000, 1)],
        [(0, 120_000, 30_000)],
        [],
    ]


def test_handles_edge_case_inputs(spark):
    text = "ha " * 6
    runs_df = find_periodic_runs(
        with_colliding_columns(
            make_documents(spark, [(None, text), (1, text), (1, text)])
        )
    )
    assert [row.collapsed for row in runs_df.collect()] == ["ha "] * 3
    assert colliding_columns_unchanged(runs_df)
    colliding_df = spark.createDataFrame(
        [(text, "mine")], "collapsed STRING, runs STRING"
    )
    (row,) = find_periodic_runs(colliding_df, text_col="collapsed").collect()
    assert (row.collapsed, row.runs) == ("ha ", [(0, 6, 1)])
    assert periodic_run_report(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_periodic_runs(colliding_df, min_exponent=1.5)


def test_plan_has_single_udf_call_and_no_shuffle(spark):
    plan = (
        periodic_run_report(make_documents(spark, ["a"]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        plan.toString().count("find_runs(") == 1 and "Exchange" not in plan.toString()
    )
