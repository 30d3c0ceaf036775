"""Model-based queries. Evaluation metrics are logged and recorded in the run ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs import predictions
from cohortlake.plans import catalogue, recommendations
from cohortlake.queries.scratch import (
    InMemoryTables,
    create_context,
    run_job_and_read_table,
)
from cohortlake.sources.landing import Landing
from cohortlake.sources.resources import CATALOGUE, ENROLLMENT_REPORTS
from cohortlake.warehouse import catalog


def dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each student's dropout risk from the first five sessions of their batch."""
    return run_job_and_read_table(
        spark, data_dir, predictions.score_dropout_risk, catalog.DROPOUT_RISK
    )


def session_turnout_forecast(
    spark: SparkSession, data_dir: str, history_until: date = date(2026, 7, 31)
) -> DataFrame:
    """Return predicted, baseline and actual turnout for each session after ``history_until``."""
    context = create_context(spark, data_dir).with_settings(as_of=history_until)
    predictions.forecast_turnout(context)
    return context.warehouse.table(catalog.TURNOUT_FORECAST).data()


def course_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new courses per student, each with the enrolled course it is based on."""
    tables = InMemoryTables(Landing(spark, data_dir), CATALOGUE, ENROLLMENT_REPORTS)
    courses = catalogue.get_latest_courses(tables.listings)
    return recommendations.recommend(tables.silver_enrollments, courses)
