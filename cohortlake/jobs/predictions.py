"""Machine learning jobs. Each overwrites its table and records quality metrics in the run ledger."""

from cohortlake.jobs.attendance import window_marks, window_sessions
from cohortlake.jobs.base import Context, job
from cohortlake.jobs.promote import silver_courses, silver_enrollments
from cohortlake.operators.frames import checkpoint_with_metrics, project
from cohortlake.plans import dropout, recommendations, turnout
from cohortlake.warehouse import catalog
from cohortlake.warehouse.ledger import Run


@job()
def score_dropout_risk(context: Context, run: Run) -> None:
    """Score the dropout risk of each student in the date window's batches."""
    rules = context.settings.attendance
    examples_df, metrics = checkpoint_with_metrics(
        dropout.build_labelled_examples(
            window_marks(context), window_sessions(context), rules
        ),
        rows="count(*)",
    )
    scored_df = project(examples_df, "*", risk=dropout.fit_risk_model(examples_df))
    run.rows_read = metrics["rows"]
    run.notes |= dropout.evaluate_on_holdout(scored_df)
    run.commit(
        context.warehouse.table(catalog.DROPOUT_RISK).replace(run.stamp(scored_df))
    )


@job()
def forecast_turnout(context: Context, run: Run) -> None:
    """Forecast turnout for the window's sessions after the as-of date; use a past date to backtest."""
    sessions_df, metrics = checkpoint_with_metrics(
        window_sessions(context), rows="count(*)"
    )
    forecast_df, error_metrics = checkpoint_with_metrics(
        turnout.forecast(sessions_df, context.settings.today), **turnout.ERROR_METRICS
    )
    run.rows_read = metrics["rows"]
    run.notes |= error_metrics
    run.commit(
        context.warehouse.table(catalog.TURNOUT_FORECAST).replace(
            run.stamp(forecast_df)
        )
    )


@job(silver_enrollments, silver_courses)
def recommend_courses(context: Context, run: Run) -> None:
    """Recommend additional catalogue courses to each enrolled student."""
    enrollments_df = context.warehouse.read(catalog.SILVER_ENROLLMENTS)
    courses_df = context.warehouse.read(catalog.SILVER_COURSES).filter(
        "is_catalogue_match"
    )
    run.rows_read = enrollments_df.count()
    recommendations_df = recommendations.recommend(enrollments_df, courses_df)
    run.commit(
        context.warehouse.table(catalog.RECOMMENDATIONS).replace(
            run.stamp(recommendations_df)
        )
    )
