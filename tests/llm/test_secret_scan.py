"""Tests for secret scanning. All credentials are fake, either hard-coded or from a seeded RNG."""

import random
import string
from math import log2

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlake.llm.secret_features import (
    find_candidate_spans,
    describe,
    dictionary_coverage,
    detect_role,
)
from cohortlake.llm.secret_labels import auto_label_findings
from cohortlake.llm.secret_scan import scan_for_secrets, train_secret_model
from tests.llm import corpus
from tests.llm.corpus import make_documents, random_text

FINDINGS_SCHEMA = "path STRING, text STRING, start LONG, end LONG, is_secret BOOLEAN"


def generate_findings(count, seed):
    """Generate labelled findings distinguishable only by value format, context words or path."""
    rng = random.Random(seed)
    for i in range(count):
        hexadecimal = "".join(rng.choices("0123456789abcdef", k=40))
        alphabet = string.ascii_letters + string.digits
        alphanumeric = "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        placeholder = "_".join(
            rng.sample(["your", "token", "here", "example", "secret"], 3)
        )
        path, prefix, value, is_secret = rng.choice(
            [
                ("app/settings.py", "token = ", hexadecimal, True),
                ("app/settings.py", "api_key: ", alphanumeric, True),
                ("app/settings.py", "commit ", hexadecimal, False),
                ("app/settings.py", "token = ", placeholder, False),
                ("app/settings.py", "api_key: ", "x" * len(alphanumeric), False),
                ("tests/fixtures.py", "token = ", hexadecimal, False),
            ]
        )
        context = f"{random_text(3, i)} {prefix}"
        yield path, f"{context}{value} and so on", len(context), len(
            context + value
        ), is_secret


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, 0, 3, True),
        ("a", "abc", 2, 9, False),
        ("a", "abc", 0, 3, None),
    ]
    findings_df = spark.createDataFrame(
        [*generate_findings(900, seed=1), *invalid_rows], FINDINGS_SCHEMA
    )
    return train_secret_model(
        corpus.with_colliding_columns(findings_df), max_findings=600, trees=20
    )


def test_candidates_include_long_tokens_assigned_values_and_url_passwords():
    text = (
        "Incomprehensibilities 1234567890123456 password: 'hunter-22' note: harmless "
        "db://me:s3cr3t@host key=Ab1Ab1Ab1Ab1Ab1Ab1=="
    )
    candidates = [text[start:end] for start, end in find_candidate_spans(text)]
    assert candidates == ["hunter-22", "s3cr3t", "Ab1Ab1Ab1Ab1Ab1Ab1=="]


def test_dictionary_coverage_counts_overlapping_characters_once():
    assert (
        dictionary_coverage("9PassWord9", frozenset({"pass", "sword", "password"}))
        == 0.8
    )


@given(st.text("abcAB01-_", min_size=1, max_size=30))
def test_shape_features_match_brute_force(value):
    dictionary = frozenset({"aaaa", "abab", "abcab"})
    size = len(value)
    bigrams = [value[i : i + 2] for i in range(size - 1)]
    spans = [
        range(start, end) for start in range(size) for end in range(start, size + 1)
    ]
    word_spans = [
        span for span in spans if value[span.start : span.stop].lower() in dictionary
    ]
    entropy = sum(log2(size / value.count(character)) for character in value) / size
    char_classes = ["-_", "abc", "AB", "01"]
    counts = [sum(ord(b) - ord(a) == step for a, b in bigrams) for step in (0, 1)]
    counts += [
        sum(a in src and b in dst for a, b in bigrams)
        for src in char_classes
        for dst in char_classes
    ]
    summary_features = [
        size,
        entropy,
        entropy / log2(size + 1),
        len(set().union(*word_spans)) / size,
    ]
    text = f"far\nmy apiKey = {value} ends here now"
    assert describe("lib/dbSetup.py", text, 16, 16 + size, dictionary) == {
        "shape": pytest.approx(
            [
                *summary_features,
                *(count / max(size - 1, 1) for count in counts),
                1,
                0,
                0,
            ]
        ),
        "path_words": ["lib", "db", "setup", "py"],
        "neighbours": ["my", "api", "key", "=", "ends", "here"],
    }


@pytest.mark.parametrize(
    "lead, role",
    [
        ('"clientSecret": "', "credential"),
        ("Authorization: Basic ", "credential"),
        ("db://me:", "credential"),
        ("https://example.org/v1?api_key=", "credential"),
        ("https://example.", "address"),
        ("data:image/png;base64,", "address"),
        ('integrity="', "identifier"),
        ("video_id: ", "identifier"),
        ("as they said ", None),
        ("password =\n", None),
    ],
)
def test_detects_role_from_preceding_context(lead, role):
    assert detect_role(f"{lead}value", len(lead)) == role


def test_auto_labels_only_unambiguous_candidates(spark):
    value = "".join(
        random.Random(5).choices(string.ascii_letters + string.digits, k=36)
    )
    labelled = [
        ('token = "', value, True),
        ("see ", f"ghp_{value}", True),
        ("commit ", value, False),
        ("token = ", "YOUR_TOKEN_HERE", False),
        ("see ", "AKIA" + "X" * 16, False),
        ("see ", "INCOMPREHENSIBILITIES", False),
    ]
    ambiguous = [
        f"see {value}",
        "password = hunter-22",
        f"https://example.org/hook/{value}",
    ]
    texts = [f"{prefix}{candidate} end" for prefix, candidate, _ in labelled]
    rows = [
        *texts,
        *ambiguous,
        None,
        "",
        f"{random_text(50_000, 1)} {texts[0]}",
        texts[0],
    ]
    docs_df = corpus.with_colliding_columns(make_documents(spark, rows)).withColumn(
        "source", F.lit(None)
    )
    findings = auto_label_findings(docs_df).collect()
    expected = sorted(example[1:] for example in [*labelled, labelled[0], labelled[0]])
    assert (
        sorted((row.text[row.start : row.end], row.is_secret) for row in findings)
        == expected
    )
    assert max(len(row.text) for row in findings) < 200
    assert auto_label_findings(docs_df.limit(0)).collect() == []


def test_secret_threshold_is_inclusive(spark, model):
    docs_df = make_documents(spark, ["note Ab1Ab1Ab1Ab1Ab1Ab1"]).withColumn(
        "source", F.lit("a")
    )
    probability = scan_for_secrets(docs_df, model).collect()[0].probability
    assert (
        scan_for_secrets(docs_df, model, threshold=probability).collect()[0].is_secret
    )


def test_random_forest_rejects_false_positives_in_held_out_findings(spark, model):
    held_out = list(generate_findings(300, seed=2))
    rows = [(i, text, path) for i, (path, text, *_) in enumerate(held_out)]
    docs_df = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")
    findings = corpus.collect_by_id(scan_for_secrets(docs_df, model))
    assert all(
        (findings[i].start, findings[i].end) == expected[2:4]
        for i, expected in enumerate(held_out)
    )
    assert (
        sum(findings[i].is_secret == expected[4] for i, expected in enumerate(held_out))
        >= 297
    )


def test_scan_handles_edge_case_rows(spark, model):
    _, secret_text, start, end, _ = next(
        finding for finding in generate_findings(9, seed=3) if finding[4]
    )
    long_text = random_text(300_000, 1) + " "
    rows = [
        (0, None),
        (1, ""),
        (2, secret_text),
        (2, secret_text),
        (3, long_text + secret_text),
        (None, secret_text),
    ]
    docs_df = corpus.with_colliding_columns(make_documents(spark, rows)).withColumn(
        "source", F.lit(None)
    )
    findings = scan_for_secrets(docs_df, model).orderBy("doc_id").collect()
    assert [(row.doc_id, row.start) for row in findings] == [
        (None, start),
        (2, start),
        (2, start),
        (3, len(long_text) + start),
    ]
    assert {row.hint for row in findings} == {secret_text[start:end][:4]}
    assert scan_for_secrets(docs_df.limit(0), model).collect() == []


def test_training_sample_excludes_invalid_and_duplicate_rows(spark):
    words = [f"word{letter}" for letter in string.ascii_lowercase]
    labelled_rows = [
        ("a", f"Ab1Ab1 {word}", 0, 6, i % 2 == 0) for i, word in enumerate(words)
    ]
    excluded_rows = [
        ("a", "abc", 0, 3, None),
        ("a", "abc", 2, 9, False),
        labelled_rows[0],
    ] * 2_000
    findings_df = spark.createDataFrame(labelled_rows + excluded_rows, FINDINGS_SCHEMA)
    trained_model = train_secret_model(
        findings_df, max_findings=len(labelled_rows), trees=2, depth=2
    )
    assert trained_model.forest and trained_model.dictionary >= set(words)


def test_untrained_model_flags_all_candidates(spark):
    untrained_model = train_secret_model(spark.createDataFrame([], FINDINGS_SCHEMA))
    docs_df = make_documents(spark, ["token = your_token_here"]).withColumn(
        "source", F.lit("a")
    )
    assert [
        row.is_secret for row in scan_for_secrets(docs_df, untrained_model).collect()
    ] == [True]
