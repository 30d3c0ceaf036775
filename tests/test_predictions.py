"""Tests for the ML queries: holdout accuracy and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random
from statistics import mean

import pytest

from cohortlake.jobs.predictions import forecast_turnout, score_dropout_risk
from cohortlake.plans.recommendations import recommend
from cohortlake.queries import predictions, predictions_sql
from cohortlake.warehouse import catalog
from tests.builders import Lake, attendance_mark
from tests.compare import assert_same_rows, rows, run_sql, values

CUTOFF = date(2026, 7, 31)


def _generate_term_attendance(rng, batches=12, students=60, sessions=16):
    """Generate attendance marks where students with lower attendance tend to drop out sooner."""
    marks = []
    for batch in range(batches):
        for student in range(batch * students, (batch + 1) * students):
            attendance_prob = rng.uniform(0.3, 1)
            dropped_out = False
            for session in range(sessions):
                dropped_out = dropped_out or rng.random() < 0.12 * (1 - attendance_prob)
                status = (
                    "P" if not dropped_out and rng.random() < attendance_prob else "A"
                )
                day = CUTOFF + timedelta(days=session - 7)
                marks.append(
                    attendance_mark(
                        student,
                        status,
                        session,
                        batch_id=batch,
                        class_date=f"{day:%d %b %Y}",
                    )
                )
    return marks


def _roc_auc(scores_and_labels):
    positive_scores, negative_scores = (
        [score for score, dropped in scores_and_labels if dropped is label]
        for label in (True, False)
    )
    return mean(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )


def test_ml_queries_match_sql_on_deterministic_columns(spark, tables):
    risks_df = predictions.dropout_risk(spark, tables)
    assert_same_rows(
        rows(risks_df.drop("risk")),
        rows(run_sql(predictions_sql.DROPOUT_EXAMPLES, tables)),
    )
    assert all(0 <= risk <= 1 for (risk,) in values(risks_df, "risk"))

    forecast_df = predictions.session_turnout_forecast(spark, tables)
    expected = rows(run_sql(predictions_sql.SESSIONS_TO_FORECAST, tables))
    assert_same_rows(rows(forecast_df.drop("predicted_present")), expected)
    assert all(
        0 <= pred < float("inf") for (pred,) in values(forecast_df, "predicted_present")
    )

    recommended = values(
        predictions.course_recommendations(spark, tables), "user_id", "bundle_id"
    )
    assert recommended and len(set(recommended)) == len(recommended)


def test_dropout_risk_generalizes_to_holdout_without_leakage(spark, lake, tmp_path):
    marks = _generate_term_attendance(Random(1))
    lake.land("attendance_marks", marks)
    metrics = score_dropout_risk(lake.context).notes
    scored_rows = rows(lake.warehouse.read(catalog.DROPOUT_RISK))
    test_rows = [row for row in scored_rows if row["is_test"]]
    base_rate = mean(row["dropped"] for row in scored_rows if not row["is_test"])
    assert metrics == pytest.approx(
        {
            "test_rows": len(test_rows),
            "roc_area": _roc_auc([(row["risk"], row["dropped"]) for row in test_rows]),
            "baseline_roc_area": _roc_auc(
                [(-row["early_present"], row["dropped"]) for row in test_rows]
            ),
            "squared_error": mean(
                (row["dropped"] - row["risk"]) ** 2 for row in test_rows
            ),
            "baseline_squared_error": mean(
                (row["dropped"] - base_rate) ** 2 for row in test_rows
            ),
        }
    )
    assert metrics["roc_area"] >= metrics["baseline_roc_area"] - 0.02
    assert metrics["squared_error"] < metrics["baseline_squared_error"]

    def is_holdout_outcome(row):
        return row["student_id"] % 5 == 0 and row["attendance_id"] >= 5

    masked_lake = Lake(spark, tmp_path / "other")
    masked_lake.land(
        "attendance_marks",
        [m | {"attendance_status": "A"} if is_holdout_outcome(m) else m for m in marks],
    )
    score_dropout_risk(masked_lake.context)
    assert dict(
        masked_lake.stored(catalog.DROPOUT_RISK, "student_id", "risk")
    ) == pytest.approx({row["student_id"]: row["risk"] for row in scored_rows})


def test_dropout_risk_with_no_dropouts(lake):
    lake.land(
        "attendance_marks",
        [attendance_mark(student, session=s) for student in (1, 5) for s in range(10)],
    )
    assert score_dropout_risk(lake.context).notes["roc_area"] is None
    assert lake.stored(catalog.DROPOUT_RISK) == [
        (1, 1, 5, False, False, 0.0),
        (1, 5, 5, False, True, 0.0),
    ]


def test_forecast_beats_batch_mean_baseline_without_leakage(spark, lake, tmp_path):
    marks = _generate_term_attendance(Random(2))
    lake.land("attendance_marks", marks)
    metrics = forecast_turnout(lake.context.with_settings(as_of=CUTOFF)).notes
    assert metrics["scored_sessions"] == 12 * 8
    assert metrics["absolute_error"] < 0.75 * metrics["baseline_absolute_error"]

    masked_lake = Lake(spark, tmp_path / "other")
    masked_marks = [
        m | {"attendance_status": "-"} if m["attendance_id"] > 7 else m for m in marks
    ]
    masked_lake.land("attendance_marks", masked_marks)
    forecast_turnout(masked_lake.context.with_settings(as_of=CUTOFF))
    columns = ("batch_id", "session_id", "predicted_present")
    assert_same_rows(
        *(
            rows(source_lake.warehouse.read(catalog.TURNOUT_FORECAST).select(*columns))
            for source_lake in (lake, masked_lake)
        )
    )


def _recommend(spark, paths, catalogue, per_student):
    enrollments = [
        (user, bundle, date(2026, 1, 1) + timedelta(days=step), None)
        for user, path in paths.items()
        for step, bundle in enumerate(path)
    ]
    schema = "user_id string, bundle_id string, enrollment_day date, enrollment_date timestamp"
    courses_df = spark.createDataFrame(
        [(c, c.upper()) for c in catalogue], "bundle_id string, course_name string"
    )
    edge_cases = [
        (None, catalogue[0], None, None),
        ("nobody", None, None, None),
        enrollments[0],
    ]
    return recommend(
        spark.createDataFrame(enrollments + edge_cases, schema), courses_df, per_student
    )


@pytest.fixture(scope="module")
def paths():
    """Generate each student's enrollment sequence, mostly within one of eight subjects."""
    rng = Random(3)
    subjects = [[f"{s}{n}" for n in range(8)] for s in "abcdefgh"]
    courses_by_student = {}
    for student in range(400):
        main_subject = rng.choice(subjects)
        sampled_courses = (
            rng.choice(main_subject if rng.random() < 0.8 else rng.choice(subjects))
            for _ in range(4)
        )
        courses_by_student[f"s{student}"] = list(dict.fromkeys(sampled_courses))
    return courses_by_student


def test_recommendations_match_brute_force_scoring(spark, paths):
    courses = sorted({bundle for path in paths.values() for bundle in path})
    paths, catalogue = paths | {"collector": courses[:-6]}, courses[2:]
    pair_counts = defaultdict(Counter)
    for path in paths.values():
        for a, b in [*zip(path, path[1:]), *zip(path[1:], path)]:
            pair_counts[a][b] += b in catalogue
    expected = []
    for user, path in paths.items():
        scores = {
            c: max(pair_counts[a][c] / (pair_counts[a].total() + 10) for a in path)
            for c in catalogue
        }
        top_k = sorted(
            (-score, c) for c, score in scores.items() if score and c not in path
        )[:3]
        expected += [
            (user, rank, c, -score) for rank, (score, c) in enumerate(top_k, 1)
        ]
    actual = values(
        _recommend(spark, paths, catalogue, 3), "user_id", "rank", "bundle_id", "score"
    )
    assert actual == sorted(expected)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, paths):
    holdout = {
        user: path[-1] for user, path in list(paths.items())[:100] if len(path) > 1
    }
    train = {
        user: path[:-1] if user in holdout else path for user, path in paths.items()
    }
    popular = [
        bundle
        for bundle, _ in Counter(
            b for path in train.values() for b in path
        ).most_common()
    ]
    recommended = set(
        values(_recommend(spark, train, popular, 5), "user_id", "bundle_id")
    )
    hits = len(recommended & set(holdout.items()))
    baseline_hits = sum(
        b in [c for c in popular if c not in train[user]][:5]
        for user, b in holdout.items()
    )
    assert hits > 2 * baseline_hits
