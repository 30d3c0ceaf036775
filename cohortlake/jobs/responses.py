"""Jobs over individual API responses: raw record history, error triage and request planning."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cohortlake.errors import IncompleteListing
from cohortlake.functions.sql import literal
from cohortlake.jobs.base import Context, job
from cohortlake.operators.frames import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    project,
    spread,
)
from cohortlake.plans import raw, requests
from cohortlake.session import meanwhile
from cohortlake.sources.envelopes import with_record_list
from cohortlake.sources.resources import CATALOGUE, RESOURCES, Resource
from cohortlake.sources.responses import (
    classify_responses,
    filter_pages_by_resource,
    parse_responses,
)
from cohortlake.warehouse import catalog
from cohortlake.warehouse.ledger import Run
from cohortlake.warehouse.table import TableSpec


@contextmanager
def _read_new_pages(
    context: Context, run: Run, *resources: Resource
) -> Iterator[DataFrame]:
    """Yield the responses after the job's checkpoint, and advance it once the block succeeds.

    The checkpoint also stores the number of responses it covers. A late-arriving file with older
    ids causes a count mismatch, which triggers a full reread.
    """
    pages_df = context.landing.read("api_pages")
    pages_df = filter_pages_by_resource(pages_df, *resources) if resources else pages_df
    is_covered = f"response_id <= {literal(run.checkpoint.get('last_response_id'))}"
    landed_count, covered_count, last_response_id = aggregate(
        pages_df,
        [],
        landed="count(*)",
        covered=f"count_if({is_covered})",
        last="max(response_id)",
    ).first()
    can_resume = 0 < covered_count == run.checkpoint.get("responses")
    run.rows_read = landed_count - covered_count if can_resume else landed_count
    yield spread(pages_df.filter(f"NOT {is_covered}") if can_resume else pages_df)
    run.commit(0, last_response_id=last_response_id, responses=landed_count)


def _insert_new_rows(
    context: Context, run: Run, spec: TableSpec, df: DataFrame
) -> None:
    run.commit(context.warehouse.table(spec).insert_new(run.stamp(df)))


def _quarantine_unanswered_requests(context: Context, run: Run) -> None:
    responses_df = parse_responses(
        filter_pages_by_resource(context.landing.read("api_pages"), CATALOGUE)
    )
    requests_df = aggregate(
        responses_df, ["request_key"], is_answered="bool_or(is_ok)", attempts="count(*)"
    )
    unanswered_df, metrics = checkpoint_with_metrics(
        requests_df.filter("NOT is_answered"), rows="count(*)"
    )
    if metrics["rows"]:
        run.fail(IncompleteListing)
        run.notes["incomplete_listings"] = metrics["rows"]
        context.warehouse.quarantine(
            run, unanswered_df, "request_key", reason="'no_ok_response'"
        )


@job()
def collect_raw_catalogue(context: Context, run: Run) -> None:
    """Append new catalogue records to a schemaless history table."""
    with (
        _read_new_pages(context, run, CATALOGUE) as pages_df,
        meanwhile(context.spark, _quarantine_unanswered_requests, context, run),
    ):
        _insert_new_rows(
            context, run, catalog.RAW_CATALOGUE, raw.extract_catalogue_records(pages_df)
        )


@job()
def append_raw_versions(context: Context, run: Run) -> None:
    """Append new API record versions, deduplicated by content, to an immutable history table."""
    with _read_new_pages(context, run, *RESOURCES) as pages_df:
        _insert_new_rows(
            context,
            run,
            catalog.RAW_RECORDS,
            raw.deduplicate_versions(raw.record_sightings(pages_df)),
        )


@job()
def discover_records(context: Context, run: Run) -> None:
    """Store the records from any response envelope, and quarantine responses with no record list."""
    with _read_new_pages(context, run) as pages_df:
        parsed_df = checkpoint(
            project(
                with_record_list(pages_df),
                "* EXCEPT (body)",
                reason="if(records IS NULL, 'no_record_list', NULL)",
                body="if(records IS NULL, body, NULL)",
            )
        )
        _insert_new_rows(
            context,
            run,
            catalog.DISCOVERED_RECORDS,
            raw.extract_discovered_records(parsed_df),
        )
        context.warehouse.quarantine(run, parsed_df, "response_id", payload="body")


@job()
def triage_responses(context: Context, run: Run) -> None:
    """Store each response's classification (ok, retriable or fatal), and quarantine the fatal ones."""
    with _read_new_pages(context, run) as pages_df:
        fatal_body_expr = "if(verdict = 'fatal', body, NULL)"
        classified_df = checkpoint(
            project(
                classify_responses(pages_df), "* EXCEPT (body)", body=fatal_body_expr
            )
        )
        _insert_new_rows(context, run, catalog.RESPONSE_VERDICTS, classified_df)
        fatal_df = classified_df.filter("verdict = 'fatal'")
        context.warehouse.quarantine(run, fatal_df, "response_id", payload="body")


def _plan_requests(
    context: Context,
    run: Run,
    spec: TableSpec,
    validate: Callable[[DataFrame], DataFrame],
    expand: Callable[[DataFrame], DataFrame],
) -> None:
    windows_df = context.landing.read("collection_windows")
    validated_df, metrics = checkpoint_with_metrics(
        validate(windows_df), rows="count(*)", last="max(window_id)"
    )
    run.rows_read = metrics["rows"]
    payload_expr = f"to_json(struct({', '.join(windows_df.columns)}))"
    context.warehouse.quarantine(run, validated_df, "window_id", payload=payload_expr)
    rows_written = context.warehouse.table(spec).insert_new(
        run.stamp(expand(validated_df))
    )
    run.commit(rows_written, last_window_id=metrics["last"])


@job()
def plan_report_chunks(context: Context, run: Run) -> None:
    """Split requested enrollment report date ranges into chunks, and quarantine invalid ranges."""
    _plan_requests(
        context,
        run,
        catalog.REPORT_CHUNKS,
        requests.report_windows,
        requests.report_chunks,
    )


@job()
def plan_attendance_days(context: Context, run: Run) -> None:
    """Split requested attendance date ranges into daily requests, and quarantine invalid ranges."""
    spec = catalog.ATTENDANCE_DAYS
    _plan_requests(
        context, run, spec, requests.attendance_windows, requests.attendance_days
    )
