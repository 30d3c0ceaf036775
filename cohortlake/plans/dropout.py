"""Student dropout prediction based on attendance in a batch's first sessions."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from cohortlake.operators.frames import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    project,
)
from cohortlake.operators.joins import (
    join_skewed_lookup,
    checkpoint_and_broadcast_if_small,
)
from cohortlake.operators.running import with_row_number
from cohortlake.plans.attendance import SESSION_KEYS
from cohortlake.plans.marks import DEFAULT_RULES, AttendanceRules

EARLY_SESSIONS = 5
LATEST_SESSIONS = 3
MIN_SESSIONS = 10

# Every student is scored, but one in this many is held out of training to evaluate the model.
HOLDOUT_MODULUS = 5

# Bitmask columns with one bit per early session, set if the student had that status.
_HISTORY_STATUSES = ("present", "late", "absent")
_FEATURES = {
    f"{status}_{session}": f"getbit({status}, {session})"
    for status in _HISTORY_STATUSES
    for session in range(EARLY_SESSIONS)
}
_DROPOUT_RATE = "try_divide(sum(if(dropped, weight, 0)), sum(weight))"


def build_labelled_examples(
    valid_marks: DataFrame, sessions: DataFrame, rules: AttendanceRules = DEFAULT_RULES
) -> DataFrame:
    """Build one labelled row per student in each batch with at least ``MIN_SESSIONS`` sessions.

    Only conducted sessions with at least one marked student count. A student is labelled
    ``dropped`` if they were neither present nor late in any of the last ``LATEST_SESSIONS``.
    """
    conducted_sessions = sessions.filter("is_session_conducted AND total_marked > 0")
    conducted_sessions = conducted_sessions.select(*SESSION_KEYS, "session_number")
    ranked_sessions = with_row_number(
        conducted_sessions, ["batch_id"], ["session_number"], "rank"
    )
    eligible_batches = aggregate(ranked_sessions, ["batch_id"], held="count(*)").filter(
        f"held >= {MIN_SESSIONS}"
    )
    session_flags = project(
        join_skewed_lookup(ranked_sessions, eligible_batches, ["batch_id"], "inner"),
        *SESSION_KEYS,
        early_bit=f"if(rank <= {EARLY_SESSIONS}, shiftleft(1, CAST(rank AS INT) - 1), 0)",
        is_latest=f"rank > held - {LATEST_SESSIONS}",
    ).filter("early_bit > 0 OR is_latest")
    predicates = rules.status_tests()
    examples = aggregate(
        join_skewed_lookup(
            valid_marks, checkpoint_and_broadcast_if_small(session_flags), SESSION_KEYS
        ),
        ["batch_id", "student_id"],
        **{
            status: f"bit_or(if({predicates[status]}, coalesce(early_bit, 0), 0))"
            for status in _HISTORY_STATUSES
        },
        dropped=f"NOT bool_or(is_latest IS TRUE AND ({predicates['present']} OR {predicates['late']}))",
    )
    return project(
        join_skewed_lookup(examples, eligible_batches, ["batch_id"], "left_semi"),
        "*",
        early_present="bit_count(present)",
        is_test=f"student_id % {HOLDOUT_MODULUS} = 0",
    )


def fit_risk_model(examples: DataFrame) -> str:
    """Fit a logistic regression on the training set and return it as a SQL scoring expression.

    The number of distinct early attendance histories is bounded, so the model is fitted on those,
    weighted by count. The cost of an iteration therefore does not grow with the number of students.
    """
    history_counts, metrics = checkpoint_with_metrics(
        aggregate(
            examples.filter("NOT is_test"),
            [*_HISTORY_STATUSES, "dropped"],
            weight="count(*)",
        ),
        share=_DROPOUT_RATE,
    )
    if metrics["share"] in (None, 0, 1):
        return f"{0.5 if metrics['share'] is None else metrics['share']}D"
    features_df = project(
        history_counts, "weight", label="CAST(dropped AS DOUBLE)", **_FEATURES
    )
    train_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(features_df)
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        train_df
    )
    terms = (
        f"{coef}D * {expr}"
        for coef, expr in zip(model.coefficients, _FEATURES.values())
    )
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def evaluate_on_holdout(predictions: DataFrame) -> dict[str, float | None]:
    """Return the holdout ROC AUC and mean squared error of the model and its baselines.

    The AUC baseline ranks students present in fewer early sessions as higher risk. The error
    baseline always predicts the training dropout rate.
    """
    prediction_counts = checkpoint(
        aggregate(
            predictions,
            ["is_test", "dropped", "risk", "early_present"],
            weight="count(*)",
        )
    )
    (train_dropout_rate,) = aggregate(
        prediction_counts.filter("NOT is_test"), [], share=_DROPOUT_RATE
    ).first()
    holdout_df = project(
        prediction_counts.filter("is_test"),
        "weight",
        "risk",
        label="CAST(dropped AS DOUBLE)",
        fewer_presences="CAST(-early_present AS DOUBLE)",
    )
    mse_template = "try_divide(sum(weight * pow(label - {}, 2)), sum(weight))"
    metrics_df = aggregate(
        holdout_df,
        [],
        test_rows="coalesce(sum(weight), 0)",
        squared_error=mse_template.format("risk"),
        baseline_squared_error=mse_template.format(f"{train_dropout_rate or 0.0}D"),
        has_both_outcomes="min(label) < max(label)",
    )
    metrics = metrics_df.first().asDict()
    has_both_outcomes = metrics.pop("has_both_outcomes")
    evaluator = BinaryClassificationEvaluator(weightCol="weight", numBins=0)
    for name, score_column in (
        ("roc_area", "risk"),
        ("baseline_roc_area", "fewer_presences"),
    ):
        metrics[name] = (
            evaluator.setRawPredictionCol(score_column).evaluate(holdout_df)
            if has_both_outcomes
            else None
        )
    return metrics
