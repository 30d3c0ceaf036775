"""Health reports for the platform's API: request failures and observed response fields."""

from pyspark.sql import DataFrame

from cohortlake.functions.payloads import json_kind
from cohortlake.operators.frames import aggregate, checkpoint, project
from cohortlake.operators.running import with_previous
from cohortlake.sources.documents import VARIANT
from cohortlake.sources.resources import RESOURCES
from cohortlake.sources.responses import extract_all_records, classify_responses


def request_reliability(pages: DataFrame) -> DataFrame:
    """Count the requests per resource that succeeded immediately, after a retry or not at all.

    A request is the sequence of attempts for one page of one listing, ending in an ok or fatal
    response. The next attempt starts a new request, so failures of a previously successful page
    are still reported.
    """
    page_keys = ["resource", "request_key", "page"]
    attempts = checkpoint(
        classify_responses(pages).select(*page_keys, "response_id", "verdict")
    )
    attempts_with_previous = with_previous(
        attempts, page_keys, ["response_id"], "verdict", "before"
    )
    return aggregate(
        project(
            attempts_with_previous,
            "resource",
            "verdict",
            is_retry="before <=> 'retriable'",
        ),
        ["resource"],
        requests="count_if(NOT is_retry)",
        attempts="count(*)",
        answered_at_once="count_if(verdict = 'ok' AND NOT is_retry)",
        answered_on_retry="count_if(verdict = 'ok' AND is_retry)",
        worth_retrying="count_if(verdict = 'retriable') - count_if(is_retry)",
        given_up="count_if(verdict = 'fatal')",
    )


def field_inventory(pages: DataFrame) -> DataFrame:
    """List each resource's top-level fields by JSON type, with first and last seen times.

    The jobs read only declared fields, so this report exposes schema drift such as a renamed or
    retyped field.
    """
    fields = project(
        extract_all_records(
            pages, *(resource.read_as(VARIANT) for resource in RESOURCES)
        ),
        "resource",
        "received_at",
        "explode(try_cast(record AS MAP<STRING, VARIANT>)) AS (field_name, value)",
    )
    return aggregate(
        project(fields, "*", json_kind=json_kind("value")),
        ["resource", "field_name", "json_kind"],
        record_count="count(*)",
        first_seen_at="min(received_at)",
        last_seen_at="max(received_at)",
    )
