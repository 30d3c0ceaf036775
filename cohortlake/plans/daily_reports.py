"""Plans for ingesting attendance marks from the platform's daily JSON reports.

The request key is the report date, such as ``2026-07-01``. When a day is fetched in several
blocks, the key also includes the block number, such as ``2026-07-01:3``.
"""

from pyspark.sql import DataFrame

from cohortlake.functions.numbers import to_integer
from cohortlake.functions.payloads import as_text
from cohortlake.functions.times import parse_date
from cohortlake.operators.frames import aggregate, project
from cohortlake.operators.joins import (
    join_skewed_lookup,
    join,
    checkpoint_and_broadcast_if_small,
)
from cohortlake.operators.running import with_sum_before
from cohortlake.sources.landing import OPTIONAL_MARK_COLUMNS
from cohortlake.sources.listings import Listings
from cohortlake.sources.resources import ATTENDANCE, MARK_FIELDS
from cohortlake.sources.responses import filter_pages_by_resource

_KEY_PART = r"regexp_extract(request_key, r'\A([\d-]+)(?::(-?\d+))?\z', {})"
_DAY = parse_date(_KEY_PART.format(1), "yyyy-MM-dd")
_BLOCK = f"if(contains(request_key, ':'), try_cast({_KEY_PART.format(2)} AS BIGINT), 0)"
_HAS_VALID_REQUEST_KEY = f"{_DAY} IS NOT NULL AND {_BLOCK} IS NOT NULL"


def _get_landed_requests(stored_marks: DataFrame) -> DataFrame:
    """Return the latest landed and latest seen response ids for each request.

    Uses one row per response: its first, or the null-position placeholder of an empty response.
    """
    return aggregate(
        stored_marks.filter("position = 1 OR position IS NULL"),
        ["request_key"],
        landed_id="max(response_id)",
        seen_id="max(last_response_id)",
    )


def find_pending_requests(pages: DataFrame, stored_marks: DataFrame) -> DataFrame:
    """Return the requests with a new response, successful or not, since their marks last landed."""
    latest_responses = aggregate(
        filter_pages_by_resource(pages, ATTENDANCE),
        ["request_key"],
        last_response_id="max(response_id)",
    )
    joined_df = join(
        latest_responses, _get_landed_requests(stored_marks), "request_key", "left"
    )
    return project(
        joined_df.filter("seen_id IS NULL OR seen_id < last_response_id"),
        "* EXCEPT (seen_id)",
        reason=f"if({_HAS_VALID_REQUEST_KEY}, NULL, 'bad_request_key')",
    )


def extract_new_marks(
    requests: DataFrame, listings: Listings, last_mark_seq: int
) -> DataFrame:
    """Extract raw marks from each request's latest successful response, unless already landed.

    Sequence numbers continue from ``last_mark_seq``, ordered by response and ``position``. An empty
    response yields a placeholder row with a null position, so it still supersedes earlier ones.
    """
    responses = join(listings.counted_pages(), requests, "request_key")
    new_responses = responses.filter("landed_id IS NULL OR landed_id < response_id")
    responses_with_offsets = with_sum_before(
        new_responses, [], ["response_id"], "record_count", "marks_before"
    )
    offsets = checkpoint_and_broadcast_if_small(
        responses_with_offsets.select("response_id", "last_response_id", "marks_before")
    )
    text_exprs = {
        column: as_text(f"record.{name}") for column, name in MARK_FIELDS.items()
    }
    return project(
        join(listings.records(ATTENDANCE, placeholders=True), offsets, "response_id"),
        "request_key",
        "response_id",
        "last_response_id",
        "received_at",
        mark_seq=f"{last_mark_seq}L + marks_before + position + 1",
        report_day=_DAY,
        block=_BLOCK,
        position="position + 1",
        **{
            name: to_integer(expr) if name.endswith("_id") else expr
            for name, expr in text_exprs.items()
        },
        **{
            f"has_{column}": f"record.{MARK_FIELDS[column]} IS NOT NULL"
            for column in OPTIONAL_MARK_COLUMNS
        },
    )


def get_current_marks(stored_marks: DataFrame) -> DataFrame:
    """Return the stored marks from each request's latest landed response."""
    latest_responses = checkpoint_and_broadcast_if_small(
        project(_get_landed_requests(stored_marks), response_id="landed_id")
    )
    return join_skewed_lookup(
        stored_marks.filter("position IS NOT NULL"),
        latest_responses,
        ["response_id"],
        "left_semi",
    )


def drop_empty_optional_columns(marks: DataFrame) -> DataFrame:
    """Select the attendance job's input columns, dropping optional ones absent from all records."""
    presence_flags = aggregate(
        marks,
        [],
        **{column: f"bool_or(has_{column})" for column in OPTIONAL_MARK_COLUMNS},
    )
    empty_columns = [
        name
        for name, has_values in presence_flags.first().asDict().items()
        if has_values is False
    ]
    return marks.select("mark_seq", "report_day", "received_at", *MARK_FIELDS).drop(
        *empty_columns
    )
