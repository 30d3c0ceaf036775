"""Attendance forecasts for the upcoming sessions of each batch.

Attendance decays over the life of a batch. The decay rate is fitted across all batches, and each
batch's current level is an exponentially weighted average of its own sessions.
"""

from datetime import date

from pyspark.sql import DataFrame

from cohortlake.functions.sql import literal
from cohortlake.operators.frames import aggregate, checkpoint_with_metrics, project
from cohortlake.operators.joins import join_skewed_lookup

MIN_HISTORY = 3

# The weight of a session relative to the one after it.
_DECAY_FACTOR = 0.7

ERROR_METRICS = {
    "scored_sessions": "count(actual_present)",
    "absolute_error": "avg(abs(predicted_present - actual_present))",
    "baseline_absolute_error": "avg(abs(baseline_present - actual_present))",
}


def forecast(sessions: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict session attendance after ``cutoff_date`` from the marked sessions up to that date.

    The result includes the batch's unweighted mean as a baseline and actual attendance if known.
    """
    history = sessions.filter(
        f"class_date <= {literal(cutoff_date)} AND total_marked > 0"
    )
    batch_stats, fit_metrics = checkpoint_with_metrics(
        aggregate(
            history,
            ["batch_id"],
            held="count(*)",
            baseline_present="avg(present_count)",
            last_number="max(session_number)",
            trend="regr_sxy(present_count, session_number)",
            spread="regr_sxx(present_count, session_number)",
        ).filter(f"held >= {MIN_HISTORY}"),
        # One Fisher scoring step of a Poisson regression with batch intercepts and a shared slope.
        slope="try_divide(sum(trend), sum(spread * baseline_present))",
    )
    # Cap the slope at zero rather than extrapolate growth: attendance cannot exceed enrollment.
    decay = f"exp({min(fit_metrics['slope'] or 0.0, 0.0)}D * (session_number - anchor))"
    weight = f"pow({_DECAY_FACTOR}D, last_number - session_number)"
    batch_levels = aggregate(
        join_skewed_lookup(history, batch_stats, ["batch_id"], "inner"),
        ["batch_id", "baseline_present"],
        level=f"sum({weight} * present_count) / sum({weight})",
        anchor=f"sum({weight} * session_number) / sum({weight})",
    )
    future_sessions = sessions.filter(f"class_date > {literal(cutoff_date)}")
    return project(
        join_skewed_lookup(future_sessions, batch_levels, ["batch_id"], "inner"),
        "CAST(batch_id AS STRING)",
        "CAST(session_id AS STRING)",
        "class_date",
        actual_present="if(total_marked > 0, present_count, NULL)",
        baseline_present="baseline_present",
        predicted_present=f"level * least({decay}, 1)",
    )
