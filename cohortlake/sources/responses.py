"""Parse individual API responses, classify errors and extract records."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortlake.functions.payloads import (
    as_text,
    equals_number,
    field,
    is_object,
    is_unset,
)
from cohortlake.functions.sql import case, first_matching_label, is_in, literal
from cohortlake.functions.text import trim
from cohortlake.operators.frames import project
from cohortlake.session import BODY_OPTIONS, set_defaults
from cohortlake.sources.documents import JsonProjection, with_document
from cohortlake.sources.resources import RESOURCES, Resource

# Error codes that the API returns with HTTP status 200.
_FATAL_CODES = {"invalid_parameters": "6001", "authentication_failure": "6002"}

_CODE_FIELD = field("document", ".code", "VARIANT")
_ERROR_CODE_FIELD = field("document", ".error_code", "VARIANT")
_ERROR_CODE = trim(
    as_text(f"if({is_unset(_ERROR_CODE_FIELD)}, {_CODE_FIELD}, {_ERROR_CODE_FIELD})")
)

HAS_SUCCESS_CODE = equals_number(_CODE_FIELD, 200)


def _with_document(pages: DataFrame, *parts: JsonProjection) -> DataFrame:
    """Parse HTTP 200 bodies. Evaluation is lazy, so small batch sizes stay set on the session."""
    set_defaults(pages.sparkSession, BODY_OPTIONS)
    return with_document(pages, "if(http_status = 200, body, NULL)", *parts)


def filter_pages_by_resource(pages: DataFrame, *resources: Resource) -> DataFrame:
    """Return the pages that belong to the given resources."""
    return pages.filter(
        f"resource IN ({', '.join(literal(resource.name) for resource in resources)})"
    )


def case_by_resource(expressions: dict[Resource, str]) -> str:
    """Build a CASE expression on ``resource``, so that one scan can handle multiple resources."""
    return case(
        (f"resource = {literal(resource.name)}", sql)
        for resource, sql in expressions.items()
    )


def parse_responses(pages: DataFrame, *parts: JsonProjection) -> DataFrame:
    """Add the parsed ``document``, the requested projections and an ``is_ok`` flag.

    A response is successful if it has HTTP status 200, a JSON object body and no fatal error code.
    """
    is_ok = (
        f"{is_object('document')} AND NOT {is_in(_ERROR_CODE, _FATAL_CODES.values())}"
    )
    return project(_with_document(pages, *parts), "*", is_ok=is_ok)


def classify_responses(pages: DataFrame) -> DataFrame:
    """Add a ``verdict`` (ok, retriable or fatal) and its ``reason`` to each response."""
    resources_requiring_code = [
        resource.name
        for resource in RESOURCES
        if resource.without_success_code == "unusable"
    ]
    reason = first_matching_label(
        {
            "no_answer": "http_status IS NULL",
            "http_status": "http_status != 200",
            "invalid_json": "document IS NULL",
            "not_object": f"NOT {is_object('document')}",
            **{
                name: f"{_ERROR_CODE} = '{code}'" for name, code in _FATAL_CODES.items()
            },
            "unexpected_code": f"{is_in('resource', resources_requiring_code)} AND NOT {HAS_SUCCESS_CODE}",
        }
    )
    is_retriable = "reason IN ('no_answer', 'invalid_json') OR http_status = 429 OR http_status >= 500"
    verdict = first_matching_label(
        {"ok": "reason IS NULL", "retriable": is_retriable}, otherwise="fatal"
    )
    with_reason_df = project(_with_document(pages), *pages.columns, reason=reason)
    return project(with_reason_df, "*", verdict=verdict)


def extract_all_records(
    pages: DataFrame,
    *resources: Resource,
    unify: Callable[[Resource], str] = lambda _: "record",
) -> DataFrame:
    """Extract the record objects from all successful responses, including superseded ones.

    Use this to build history. Current state is read through listings, which check that requests
    are complete. If the resources have different schemas, ``unify`` returns an expression for
    each resource that converts its ``record`` to a common type.
    """
    responses = parse_responses(
        filter_pages_by_resource(pages, *resources),
        *(resource.listed for resource in resources),
    )
    record_list_exprs = {
        resource: f"transform({resource.listed.sql}, record -> nvl2(record, {unify(resource)}, NULL))"
        for resource in resources
    }
    exploded_df = project(
        responses.filter("is_ok"),
        "response_id",
        "resource",
        "request_key",
        "page",
        "received_at",
        f"posexplode({case_by_resource(record_list_exprs)}) AS (position, record)",
    )
    return exploded_df.filter("record IS NOT NULL")
