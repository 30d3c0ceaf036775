"""Jobs that load API listings into Bronze.

Incomplete listings are quarantined and mark the run as FAILED, but rows from all complete
listings are still written.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from cohortlake.errors import EmptySource, IncompleteListing
from cohortlake.jobs.base import Context, job
from cohortlake.operators.frames import aggregate, checkpoint, checkpoint_with_metrics
from cohortlake.plans import catalogue, classes, daily_reports, roster
from cohortlake.session import meanwhile
from cohortlake.sources import resources
from cohortlake.sources.listings import Listings, scan_listings
from cohortlake.sources.resources import Resource
from cohortlake.warehouse import catalog
from cohortlake.warehouse.ledger import Run
from cohortlake.warehouse.table import TableSpec


def _quarantine_incomplete(context: Context, run: Run, listings: Listings) -> None:
    if listings.incomplete_count:
        run.fail(IncompleteListing)
        run.notes["incomplete_listings"] = listings.incomplete_count
        key_expr = "concat_ws('/', resource, request_key, stop_page)"
        context.warehouse.quarantine(
            run, listings.incomplete(), key_expr, reason="status"
        )


@contextmanager
def _read_listings(
    context: Context,
    run: Run,
    *api_resources: Resource,
    requested: DataFrame | None = None
) -> Iterator[Listings]:
    """Yield the resources' listings while quarantining incomplete ones in the background."""
    listings = scan_listings(
        context.landing.read("api_pages"), *api_resources, requested=requested
    )
    run.rows_read = sum(listings.record_counts.values())
    with meanwhile(context.spark, _quarantine_incomplete, context, run, listings):
        yield listings


def _write_table(
    context: Context, run: Run, spec: TableSpec, df: DataFrame, listings: Listings
) -> None:
    table = context.warehouse.table(spec)
    rows_written = 0
    if listings.page_count:
        rows_written = table.upsert_changes(run.stamp(df), keep=["received_at"])
    last_response_id = max(
        listings.last_response_id or 0, run.checkpoint.get("last_response_id", 0)
    )
    run.commit(rows_written, last_response_id=last_response_id)


def _build_catalogue(
    context: Context,
    run: Run,
    spec: TableSpec,
    build_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Join batches with the catalogue. Fail if either is empty, since no row would match."""
    with _read_listings(
        context, run, resources.CATALOGUE, resources.BATCHES
    ) as listings:
        if not listings.record_counts[resources.CATALOGUE]:
            raise EmptySource("the catalogue holds no records")
        batches_df, metrics = checkpoint_with_metrics(
            catalogue.listed_batches(listings), rows="count(*)"
        )
        if not metrics["rows"]:
            raise EmptySource("the listings hold no batches")
        _write_table(
            context,
            run,
            spec,
            build_fn(batches_df, catalogue.get_latest_courses(listings)),
            listings,
        )


@job()
def collect_course_batch_merge(context: Context, run: Run) -> None:
    """Join all batches with the catalogue, filtering out test entries by name."""
    _build_catalogue(
        context, run, catalog.BRONZE_COURSE_BATCH_MERGE, catalogue.build_by_name
    )


@job()
def collect_course_catalogue(context: Context, run: Run) -> None:
    """Join Active and Completed batches with the catalogue, filtering out denylisted IDs."""
    build_fn = partial(
        catalogue.build_by_id, excluded=context.landing.read("excluded_batches")
    )
    _build_catalogue(context, run, catalog.BRONZE_COURSE_CATALOGUE, build_fn)


@job(collect_course_catalogue)
def collect_class_lookup(context: Context, run: Run) -> None:
    """Load the classes of each catalogue batch that is not yet in the lookup table."""
    spec = catalog.BRONZE_CLASS_LOOKUP
    requests_df = classes.build_batch_requests(
        context.warehouse.read(catalog.BRONZE_COURSE_CATALOGUE)
    )
    pending_df = checkpoint(
        classes.filter_pending_requests(
            requests_df, context.warehouse.read(spec), "batch_id"
        )
    )
    with _read_listings(
        context, run, resources.CLASSES, requested=pending_df
    ) as listings:
        _write_table(
            context, run, spec, classes.class_lookup(pending_df, listings), listings
        )


@job(collect_class_lookup)
def collect_class_sessions(context: Context, run: Run) -> None:
    """Load the sessions of each class in the lookup table that has no stored sessions yet."""
    spec = catalog.BRONZE_CLASS_SESSIONS
    requests_df = classes.build_class_requests(
        context.warehouse.read(catalog.BRONZE_CLASS_LOOKUP)
    )
    pending_df = checkpoint(
        classes.filter_pending_requests(
            requests_df, context.warehouse.read(spec), "class_id"
        )
    )
    with _read_listings(
        context, run, resources.SESSIONS, requested=pending_df
    ) as listings:
        _write_table(
            context, run, spec, classes.class_sessions(pending_df, listings), listings
        )


@job()
def collect_students(context: Context, run: Run) -> None:
    """Load the student roster."""
    with _read_listings(context, run, resources.STUDENTS) as listings:
        _write_table(
            context,
            run,
            catalog.BRONZE_STUDENTS,
            roster.build_roster(listings),
            listings,
        )


@job(collect_students)
def collect_course_enrollments(context: Context, run: Run) -> None:
    """Load per-class attendance totals for each eligible student on the roster."""
    eligible_df = roster.select_eligible_students(
        context.warehouse.read(catalog.BRONZE_STUDENTS)
    )
    with _read_listings(
        context, run, resources.COURSE_ENROLLMENTS, requested=eligible_df
    ) as listings:
        enrollments_df = roster.course_enrollments(listings)
        _write_table(
            context, run, catalog.BRONZE_COURSE_ENROLLMENTS, enrollments_df, listings
        )


@job()
def collect_enrollment_reports(context: Context, run: Run) -> None:
    """Load the enrollment log. Each date chunk is loaded atomically."""
    with _read_listings(context, run, resources.ENROLLMENT_REPORTS) as listings:
        records_df = checkpoint(roster.extract_report_records(listings))
    missing_key_df = records_df.filter("enrollment_id IS NULL")
    key_expr = "concat_ws('/', response_id, position)"
    quarantine = partial(
        context.warehouse.quarantine,
        run,
        missing_key_df,
        key_expr,
        reason="'missing_key'",
    )
    with meanwhile(context.spark, quarantine):
        reports_df = roster.enrollment_reports(records_df)
        _write_table(
            context, run, catalog.BRONZE_ENROLLMENT_REPORTS, reports_df, listings
        )


@job()
def land_attendance_reports(context: Context, run: Run) -> None:
    """Load daily attendance report records as marks, ingesting each response only once.

    An empty report means a day with no activity. Refetching a day replaces its marks.
    """
    table = context.warehouse.table(catalog.REPORTED_MARKS)
    version = table.version()
    existing_df = table.read()
    requests_df, metrics = checkpoint_with_metrics(
        daily_reports.find_pending_requests(
            context.landing.read("api_pages"), existing_df
        ),
        odd="count(reason)",
    )
    if metrics["odd"]:
        run.fail(IncompleteListing)
        context.warehouse.quarantine(run, requests_df, "request_key")
    valid_requests_df = requests_df.filter("reason IS NULL")
    with _read_listings(
        context, run, resources.ATTENDANCE, requested=valid_requests_df
    ) as listings:
        last_seq = aggregate(existing_df, [], last="nvl(max(mark_seq), 0)").first().last
        table.append(
            run.stamp(
                daily_reports.extract_new_marks(valid_requests_df, listings, last_seq)
            ),
            version,
        )
    rows_written = table.appended_at(version + 1).filter("position IS NOT NULL").count()
    last_response_id = max(
        listings.last_response_id or 0, run.checkpoint.get("last_response_id", 0)
    )
    run.commit(
        rows_written,
        last_response_id=last_response_id,
        last_mark_seq=last_seq + rows_written,
    )
