"""Validate paginated listings so that a failed request is never mistaken for an empty result.

A listing is identified by resource and request key. Pagination starts at page 1, uses the latest
successful response for each page, and stops at the first missing, unusable or final page. The data
can be heavily skewed toward one organization's listing, so pagination is resolved with two
aggregations over a few bytes per response instead of a window function.

Each body is parsed once, and shuffled only if the scan is too small to use all cores. Its
validation result and the declared record fields are written to the shared folder as Parquet, so
downstream steps read only the columns they need.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from cohortlake.functions.sql import first_matching_label, literal
from cohortlake.operators.frames import (
    SMALL_ROW_GROUP_OPTIONS,
    aggregate,
    evaluate_once,
    checkpoint_with_metrics,
    project,
    rewritten,
    spread,
)
from cohortlake.operators.joins import (
    NARROW_ROW_BYTES,
    join_skewed_lookup,
    broadcast_if_small,
    join,
    flag_candidate_rows,
)
from cohortlake.session import temporary_defaults
from cohortlake.sources.resources import STUDENTS, Resource
from cohortlake.sources.responses import (
    HAS_SUCCESS_CODE,
    filter_pages_by_resource,
    parse_responses,
    case_by_resource,
)

RECORD_ORDER = ("response_id", "position")

# Keep input splits small: bodies compress 10x or more, and a task buffers its parsed rows until
# the Python fallback returns the few that Spark could not parse.
_SMALL_SPLIT_OPTIONS = {"spark.sql.files.maxPartitionBytes": "16m"}

_LISTING_KEY = ["resource", "request_key"]
_IS_INCOMPLETE = "page = stop_page AND status != 'complete'"

# The roster is stored page by page, so its pages are included even if a later one never arrives.
_IS_INCLUDED = f"(status = 'complete' OR resource = '{STUDENTS.name}') AND is_walked"

# Why pagination stops at a page, based on its latest successful response; null if it continues.
_STOP_STATUS = first_matching_label(
    {
        "missing_page": "answer IS NULL",
        "bad_page": "NOT answer.is_usable",
        "complete": "answer.is_final",
    }
)


@dataclass(frozen=True)
class Listings:
    """Parsed responses and pagination results for a set of resources.

    Attributes:
        responses: Every response, with its records in a column named after its resource.
        walk: One row per listing and page number, with the listing's ``status``.
        page_count: The number of included pages.
        record_counts: The number of included records per resource.
        incomplete_count: The number of incomplete listings.
        last_response_id: The ID of the latest included response.
    """

    responses: DataFrame
    walk: DataFrame
    page_count: int
    record_counts: dict[Resource, int]
    incomplete_count: int
    last_response_id: int | None

    def records(self, resource: Resource, placeholders: bool = False) -> DataFrame:
        """Return one row per included record of the resource, as a ``record`` struct.

        Each row also has the response ID, request key, arrival time and ``position`` in the
        list. With ``placeholders``, an empty page produces one row with a null record.
        """
        resource_df = filter_pages_by_resource(
            self.responses, resource
        ).withColumnRenamed(resource.name, "listed")
        responses = join(
            resource_df,
            self._counted(filter_pages_by_resource(self.walk, resource)),
            "response_id",
        )
        explode = "posexplode_outer" if placeholders else "posexplode"
        return project(
            responses,
            "response_id",
            "request_key",
            "received_at",
            f"{explode}(if(record_count > 0, array_compact(listed), NULL)) AS (position, record)",
        )

    def judged_responses(self) -> DataFrame:
        """Return all :attr:`responses`, flagging those with included records as ``is_counted``."""
        joined_df = join(
            self.responses, self._counted(self.walk), "response_id", "left"
        )
        return project(
            joined_df, "* EXCEPT (record_count)", is_counted="nvl(record_count, 0) > 0"
        )

    def counted_pages(self) -> DataFrame:
        """Return the ``response_id``, request key and ``record_count`` of each included page."""
        return self.walk.filter(_IS_INCLUDED).select(
            "response_id", "request_key", "record_count"
        )

    def freshness(self) -> DataFrame:
        """Return each listing's ``status`` and latest included response (``last_counted_id``)."""
        latest_id_expr = f"max(if({_IS_INCLUDED}, response_id, NULL))"
        return aggregate(
            self.walk, [*_LISTING_KEY, "status"], last_counted_id=latest_id_expr
        )

    def limited_to(self, requested: DataFrame) -> "Listings":
        """Return a copy with records only for the ``request_key`` values in ``requested``."""
        return replace(
            self, walk=join(self.walk, requested, "request_key", "left_semi")
        )

    def verdicts(self) -> DataFrame:
        """Return the pagination status, stop page and record count of each listing."""
        record_count_expr = "sum(if(is_walked, record_count, 0))"
        return aggregate(
            self.walk,
            [*_LISTING_KEY, "status", "stop_page"],
            record_count=record_count_expr,
        )

    def attempts(self) -> DataFrame:
        """Count the ``responses`` per listing, including failures and pages past the end."""
        return aggregate(self.responses, _LISTING_KEY, responses="count(*)")

    def completeness(self) -> DataFrame:
        """Join :meth:`verdicts` with :meth:`attempts` on the listing key."""
        return join(self.verdicts(), self.attempts(), _LISTING_KEY)

    def incomplete(self) -> DataFrame:
        """Return each incomplete listing with the response that stopped its pagination, if any."""
        stop_pages = self.walk.filter(_IS_INCOMPLETE)
        return stop_pages.select(*_LISTING_KEY, "status", "stop_page", "response_id")

    def _counted(self, walk: DataFrame) -> DataFrame:
        included_pages = walk.filter(_IS_INCLUDED).select("response_id", "record_count")
        return broadcast_if_small(included_pages, self.page_count * NARROW_ROW_BYTES)


def scan_listings(
    pages: DataFrame, *resources: Resource, requested: DataFrame | None = None
) -> Listings:
    """Parse responses and resolve pagination for the given resources in a single scan.

    ``requested`` restricts the listings to its ``request_key`` values and avoids parsing the
    rest. A resource with no declared fields is only validated.
    """
    with temporary_defaults(pages.sparkSession, _SMALL_SPLIT_OPTIONS):
        pages = spread(filter_pages_by_resource(pages, *resources))
        if requested is not None:
            pages = _prefilter_requested_pages(pages, requested)
        responses = rewritten(
            _summarize_responses(pages, resources), **SMALL_ROW_GROUP_OPTIONS
        )
    summaries = responses.select(*_LISTING_KEY, "page", "answer")
    is_paginated = any(resource.ends_when for resource in resources)
    pagination_df = (
        _resolve_paginated_listings(summaries)
        if is_paginated
        else _resolve_single_page_listings(summaries)
    )
    if requested is not None:
        pagination_df = join(pagination_df, requested, "request_key", "left_semi")
    pagination_df = project(
        pagination_df,
        *_LISTING_KEY,
        "page",
        "status",
        "stop_page",
        "answer.response_id",
        "answer.record_count",
        is_walked="page <= stop_page AND answer.is_usable IS TRUE",
    )
    record_count_exprs = {
        resource.name: f"sum(if(resource = {literal(resource.name)} AND {_IS_INCLUDED}, record_count, 0))"
        for resource in resources
    }
    pagination_df, metrics = checkpoint_with_metrics(
        pagination_df,
        page_count=f"count_if({_IS_INCLUDED})",
        incomplete_count=f"count_if({_IS_INCOMPLETE})",
        last_response_id=f"max(if({_IS_INCLUDED}, response_id, NULL))",
        **record_count_exprs,
    )
    record_counts = {
        resource: metrics.pop(resource.name) or 0 for resource in resources
    }
    return Listings(responses, pagination_df, record_counts=record_counts, **metrics)


def _prefilter_requested_pages(pages: DataFrame, requested: DataFrame) -> DataFrame:
    """Prefilter pages with a bounded-size filter, so bodies are not shuffled at any key count."""
    hashed_dfs = (
        project(df, "*", _hash="xxhash64(request_key)") for df in (pages, requested)
    )
    return (
        flag_candidate_rows(*hashed_dfs, "_hash")
        .filter("is_suspect")
        .select(*pages.columns)
    )


def _is_usable(resource: Resource) -> str:
    has_only_objects = f"record_count <=> array_size({resource.name})"
    has_valid_shape = "true" if resource.lenient else has_only_objects
    requires_success_code = resource.without_success_code == "unusable"
    return (
        f"{has_valid_shape} AND {HAS_SUCCESS_CODE}"
        if requires_success_code
        else has_valid_shape
    )


def _record_count(resource: Resource) -> str:
    count_expr = f"array_size(filter({resource.name}, record -> record IS NOT NULL))"
    requires_success_code = resource.without_success_code == "empty"
    return (
        f"if({HAS_SUCCESS_CODE}, {count_expr}, NULL)"
        if requires_success_code
        else count_expr
    )


def _summarize_responses(
    pages: DataFrame, resources: tuple[Resource, ...]
) -> DataFrame:
    """Reduce each response to an ``answer`` summary and its records, both null if it failed."""
    record_list_exprs = {
        resource.name: f"if(is_ok AND resource = {literal(resource.name)}, {resource.listed.sql}, NULL)"
        for resource in resources
    }
    parsed_df = evaluate_once(
        parse_responses(pages, *(resource.listed for resource in resources)),
        **record_list_exprs,
    )
    count_expr = case_by_resource(
        {resource: _record_count(resource) for resource in resources}
    )
    counted_df = project(parsed_df, "*", record_count=f"coalesce({count_expr}, 0)")
    is_usable = case_by_resource(
        {resource: _is_usable(resource) for resource in resources}
    )
    is_final = case_by_resource(
        {resource: resource.ends_when or "true" for resource in resources}
    )
    summary_expr = f"struct(response_id, record_count, {is_usable} AS is_usable, {is_final} AS is_final)"
    output_columns = [
        "page",
        "response_id",
        "received_at",
        *(resource.name for resource in resources if resource.fields),
    ]
    return project(
        counted_df,
        *_LISTING_KEY,
        *output_columns,
        answer=f"if(is_ok, {summary_expr}, NULL)",
    )


def _resolve_single_page_listings(answers: DataFrame) -> DataFrame:
    """Resolve the status of single-page listings, which always stop at page 1."""
    first_pages = aggregate(
        answers, _LISTING_KEY, answer="max(if(page = 1, answer, NULL))"
    )
    return project(first_pages, "*", page="1", stop_page="1", status=_STOP_STATUS)


def _resolve_paginated_listings(answers: DataFrame) -> DataFrame:
    """Resolve the stop page and status of paginated listings.

    Each response also generates rows for page 1 and the next page, so missing pages are detected.
    """
    page_numbers_expr = "array(1, greatest(page, 1), greatest(try_add(page, 1), 1))"
    exploded_df = project(
        answers, "*", slot=f"explode(array_distinct({page_numbers_expr}))"
    )
    # Both sides of the join reuse this shuffle, so the bodies are parsed only once.
    latest_per_page = aggregate(
        exploded_df,
        [*_LISTING_KEY, "slot"],
        answer="max(if(slot = page, answer, NULL))",
    ).withColumnRenamed("slot", "page")
    stop_pages = aggregate(
        latest_per_page.filter(f"{_STOP_STATUS} IS NOT NULL"),
        _LISTING_KEY,
        stop_page="min(page)",
        status=f"min_by({_STOP_STATUS}, page)",
    )
    return join_skewed_lookup(latest_per_page, stop_pages, _LISTING_KEY, "inner")
