"""Queries over the course catalogue, batches, classes and sessions."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs import collect, promote
from cohortlake.jobs.base import run_jobs
from cohortlake.plans import catalogue, classes, requests
from cohortlake.queries.scratch import (
    InMemoryTables,
    create_context,
    run_job_and_read_table,
    with_first_run,
)
from cohortlake.sources.landing import Landing
from cohortlake.sources.resources import BATCHES, CATALOGUE, CLASSES
from cohortlake.warehouse import catalog


def flatten_batch_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the paginated batch listings into one row per course and batch."""
    listings = InMemoryTables(Landing(spark, data_dir), BATCHES).listings
    return catalogue.listed_batches(listings).drop("received_at")


def collect_course_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all batches to the catalogue in Bronze, excluding test entries."""
    job = collect.collect_course_batch_merge
    return run_job_and_read_table(
        spark, data_dir, job, catalog.BRONZE_COURSE_BATCH_MERGE
    )


def collect_course_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Active and Completed batches to the catalogue in Bronze, excluding deny-listed IDs."""
    job = collect.collect_course_catalogue
    return run_job_and_read_table(spark, data_dir, job, catalog.BRONZE_COURSE_CATALOGUE)


def collect_class_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Bronze lookup of classes for each catalogue batch."""
    return run_job_and_read_table(
        spark, data_dir, collect.collect_class_lookup, catalog.BRONZE_CLASS_LOOKUP
    )


def collect_class_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Bronze class sessions with platform-reported attendance totals."""
    job = collect.collect_class_sessions
    return run_job_and_read_table(spark, data_dir, job, catalog.BRONZE_CLASS_SESSIONS)


def resume_class_sessions(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2026, 9, 29, 12, tzinfo=UTC),
) -> DataFrame:
    """Return the class sessions after a run stops at ``stopped_at`` and a second run resumes it."""
    context = create_context(spark, data_dir)
    run_jobs(context, [collect.collect_class_lookup])
    interrupted_context = replace(context, landing=context.landing.before(stopped_at))
    first_run = collect.collect_class_sessions(interrupted_context)
    second_run = collect.collect_class_sessions(context)
    return with_first_run(context, catalog.BRONZE_CLASS_SESSIONS, first_run, second_run)


def silver_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled course table: one row per batch, or per course with no batches."""
    return run_job_and_read_table(
        spark, data_dir, promote.silver_courses, catalog.SILVER_COURSES
    )


def silver_class_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, cleaned lookup of classes for each batch."""
    return run_job_and_read_table(
        spark, data_dir, promote.silver_class_lookup, catalog.SILVER_CLASS_LOOKUP
    )


def silver_class_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, cleaned sessions of each class."""
    job = promote.silver_class_sessions
    return run_job_and_read_table(spark, data_dir, job, catalog.SILVER_CLASS_SESSIONS)


def catalogue_build_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the two catalogue builds to help choose between them."""
    tables = InMemoryTables(Landing(spark, data_dir), CATALOGUE, BATCHES)
    filtered_by_id = tables.bronze_course_catalogue
    filtered_by_name = tables.bronze_course_batch_merge
    return catalogue.build_differences(filtered_by_id, filtered_by_name)


def catalogue_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each course from repeated catalogue fetches."""
    return catalogue.change_history(Landing(spark, data_dir).read("api_pages"))


def linked_batch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of batches linked by shared broadcast classes."""
    return classes.linked_batch_groups(
        InMemoryTables(Landing(spark, data_dir), CLASSES).listings
    )


def missing_class_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classes with some or all sessions missing, with the backfill request for each."""
    context = create_context(spark, data_dir)
    run_jobs(context, [collect.collect_class_sessions])
    tables = (catalog.BRONZE_CLASS_LOOKUP, catalog.BRONZE_CLASS_SESSIONS)
    lookup, sessions = map(context.warehouse.read, tables)
    return requests.missing_class_sessions(
        lookup, sessions, context.settings.stated_window
    )
