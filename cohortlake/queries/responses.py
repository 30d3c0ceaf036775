"""Queries over raw API responses and pending requests."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs import responses
from cohortlake.operators.frames import rewritten, spread
from cohortlake.plans import api_health, raw, requests, revisions
from cohortlake.queries.scratch import InMemoryTables, run_job_and_read_table
from cohortlake.sources.landing import Landing
from cohortlake.sources.resources import ENROLLMENT_REPORTS, RESOURCES, without_fields
from cohortlake.warehouse import catalog

_CONTENT_COLUMNS = ("raw_payload", "request_context")


def classify_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as ok, retriable or fatal so that errors are not ingested as data."""
    return run_job_and_read_table(
        spark, data_dir, responses.triage_responses, catalog.RESPONSE_VERDICTS
    )


def api_request_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per resource that succeeded on the first attempt, on a retry or never."""
    return api_health.request_reliability(Landing(spark, data_dir).read("api_pages"))


def api_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each resource's fields with their JSON types and when they were first seen."""
    return api_health.field_inventory(
        spread(Landing(spark, data_dir).read("api_pages"))
    )


def check_listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated listing is complete or has a missing or malformed page."""
    return InMemoryTables(
        Landing(spark, data_dir), *without_fields(*RESOURCES)
    ).listings.completeness()


def collect_raw_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze table of distinct catalogue records, flattened without a fixed schema."""
    return run_job_and_read_table(
        spark, data_dir, responses.collect_raw_catalogue, catalog.RAW_CATALOGUE
    )


def discover_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON path of each response's record array, with a hash per record."""
    records = run_job_and_read_table(
        spark, data_dir, responses.discover_records, catalog.DISCOVERED_RECORDS
    )
    return records.drop(*_CONTENT_COLUMNS)


def flatten_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full payload of each listed batch, with its context and a stable record key."""
    return raw.extract_raw_batches(Landing(spark, data_dir).read("api_pages"))


def append_raw_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze table with one immutable version per API record and distinct payload."""
    versions = run_job_and_read_table(
        spark, data_dir, responses.append_raw_versions, catalog.RAW_RECORDS
    )
    return versions.drop(*_CONTENT_COLUMNS)


def raw_version_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw version count and latest arrival time for each resource."""
    occurrences = raw.record_sightings(
        spread(Landing(spark, data_dir).read("api_pages"))
    )
    return raw.version_growth(
        raw.deduplicate_versions(occurrences.drop(*_CONTENT_COLUMNS))
    )


def record_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields added, removed or changed between consecutive raw versions of a record."""
    occurrences = raw.record_sightings(
        spread(Landing(spark, data_dir).read("api_pages"))
    )
    return revisions.field_changes(
        rewritten(raw.deduplicate_versions(occurrences.drop("request_context")))
    )


def vanished_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students, courses and other records that the API once returned but no longer lists."""
    return raw.vanished_records(Landing(spark, data_dir).read("api_pages"))


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batches, classes and students that downstream jobs still have to fetch."""
    resources = (resource for resource in RESOURCES if resource != ENROLLMENT_REPORTS)
    tables = InMemoryTables(Landing(spark, data_dir), *resources)
    return requests.pending_requests(
        tables.bronze_course_catalogue,
        tables.bronze_class_lookup,
        tables.bronze_class_sessions,
        tables.bronze_students,
        tables.listings,
    )


def plan_report_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the requested enrollment report date ranges into chunks that the API accepts."""
    return run_job_and_read_table(
        spark, data_dir, responses.plan_report_chunks, catalog.REPORT_CHUNKS
    )


def plan_attendance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the requested attendance date ranges into one request per IST day."""
    return run_job_and_read_table(
        spark, data_dir, responses.plan_attendance_days, catalog.ATTENDANCE_DAYS
    )


def missing_report_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned report chunks without a complete listing, and the days left uncovered."""
    landing = Landing(spark, data_dir)
    chunks = requests.report_chunks(
        requests.report_windows(landing.read("collection_windows"))
    )
    listings = InMemoryTables(landing, *without_fields(ENROLLMENT_REPORTS)).listings
    return requests.missing_report_chunks(chunks, listings)
