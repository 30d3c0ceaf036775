"""Plan the fetcher's next API requests."""

from datetime import date

from pyspark.sql import DataFrame

from cohortlake.functions.keys import normalize_id
from cohortlake.functions.sql import first_matching_label, literal
from cohortlake.functions.text import clean, trim
from cohortlake.functions.times import (
    IST_OFFSET_SECONDS,
    SECONDS_PER_DAY,
    timestamp_to_date,
    ist_midnight_epoch,
    parse_date,
)
from cohortlake.operators.frames import aggregate, evaluate_once, project, union_all
from cohortlake.operators.joins import join_skewed_lookup, join
from cohortlake.plans.classes import (
    build_batch_requests,
    build_class_requests,
    filter_pending_requests,
)
from cohortlake.plans.roster import select_eligible_students
from cohortlake.settings import DEFAULT_LOOKBACK_DAYS, MAX_LOOKBACK_DAYS
from cohortlake.sources.listings import Listings
from cohortlake.sources.resources import CLASSES, COURSE_ENROLLMENTS, SESSIONS

DEFAULT_CHUNK_DAYS = 30

_KEY_DATE_FORMAT = "dd-MM-yyyy"


def report_windows(windows: DataFrame) -> DataFrame:
    """Validate the requested enrollment report date ranges, setting ``reason`` on invalid ones."""
    parsed = evaluate_once(
        windows.filter("job_name = 'enrollment_reports'"),
        first_day=parse_date(trim("start_date"), "d-M-yyyy"),
        last_day=parse_date(trim("end_date"), "d-M-yyyy"),
        days=f"coalesce(chunk_days, {DEFAULT_CHUNK_DAYS})",
    )
    rules = {
        "bad_start_date": "first_day IS NULL",
        "bad_end_date": "last_day IS NULL",
        "start_after_end": "first_day > last_day",
        "bad_chunk_days": "days < 1",
    }
    return project(parsed, "*", reason=first_matching_label(rules))


def report_chunks(judged: DataFrame) -> DataFrame:
    """Split each valid range from :func:`report_windows` into consecutive, inclusive chunks."""
    span_days = "datediff(last_day, first_day)"
    chunks = project(
        judged.filter("reason IS NULL"),
        "*",
        chunk=f"explode(sequence(0L, {span_days} div days))",
    )
    return project(
        chunks,
        "window_id",
        "CAST(chunk + 1 AS INT) AS chunk_number",
        "org_id",
        chunk_start="date_add(first_day, CAST(chunk * days AS INT))",
        chunk_end=f"date_add(first_day, CAST(least((chunk + 1) * days - 1, {span_days}) AS INT))",
    )


def attendance_windows(windows: DataFrame) -> DataFrame:
    """Validate the requested attendance date ranges, setting ``reason`` on invalid ones.

    A missing end date defaults to the day before the request, in IST. A missing start date is
    derived from the end date and the lookback period.
    """
    start = clean("start_date")
    end = clean("end_date")
    default_end = (
        f"date_sub({timestamp_to_date('requested_at', IST_OFFSET_SECONDS)}, 1)"
    )
    with_end_date = evaluate_once(
        windows.filter("job_name = 'attendance'"),
        is_open=f"{start} IS NULL",
        given_day=parse_date(start, "yyyy-MM-dd"),
        last_day=f"if({end} IS NULL, {default_end}, {parse_date(end, 'yyyy-MM-dd')})",
        days=f"coalesce(lookback_days, {DEFAULT_LOOKBACK_DAYS})",
    )
    lookback_start = f"if(days BETWEEN 1 AND {MAX_LOOKBACK_DAYS}, date_sub(last_day, days - 1), NULL)"
    parsed = project(
        with_end_date, "*", first_day=f"if(is_open, {lookback_start}, given_day)"
    )
    rules = {
        "bad_start_date": "NOT is_open AND given_day IS NULL",
        "bad_end_date": "last_day IS NULL",
        "bad_lookback_days": "first_day IS NULL OR year(first_day) < 1",
        "start_after_end": "first_day > last_day",
    }
    return project(parsed, "*", reason=first_matching_label(rules))


def attendance_days(judged: DataFrame) -> DataFrame:
    """Expand valid ranges from :func:`attendance_windows` into daily requests with IST bounds."""
    days = project(
        judged.filter("reason IS NULL"),
        "*",
        elapsed="explode(sequence(0, datediff(last_day, first_day)))",
    )
    day = "date_add(first_day, elapsed)"
    return project(
        days,
        "window_id",
        report_day=day,
        org_id="org_id",
        start_epoch=ist_midnight_epoch(day),
        end_epoch=f"{ist_midnight_epoch(day)} + {SECONDS_PER_DAY - 1}",
    )


def pending_requests(
    catalogue: DataFrame,
    lookup: DataFrame,
    sessions: DataFrame,
    students: DataFrame,
    listings: Listings,
) -> DataFrame:
    """Return pending batch, class and student requests with their attempt counts.

    A class without sessions produces no stored rows, so it stays pending. ``listings`` must cover
    the class, session and course enrollment resources.
    """
    completed = listings.verdicts().filter(
        f"resource = {literal(COURSE_ENROLLMENTS.name)} AND status = 'complete'"
    )
    pending = {
        CLASSES: filter_pending_requests(
            build_batch_requests(catalogue), lookup, "batch_id"
        ),
        SESSIONS: filter_pending_requests(
            build_class_requests(lookup), sessions, "class_id"
        ),
        COURSE_ENROLLMENTS: filter_pending_requests(
            select_eligible_students(students), completed, "request_key"
        ),
    }
    requests = union_all(
        project(keys, resource=literal(resource.name), request_key="request_key")
        for resource, keys in pending.items()
    )
    join_keys = ["resource", "request_key"]
    with_attempts = join(requests, listings.attempts(), join_keys, "left")
    return project(with_attempts, *join_keys, responses="coalesce(responses, 0)")


def missing_report_chunks(chunks: DataFrame, listings: Listings) -> DataFrame:
    """Find planned chunks without a complete listing and count the days no complete listing covers.

    ``listings`` must be the enrollment report listings, keyed by 'organization:from..to'.
    """
    completed = listings.verdicts().filter("status = 'complete'").select("request_key")
    organization, range_start, range_end = (
        rf"regexp_extract(request_key, r'^([^:]*):(.{{10}})\.\.(.{{10}})\z', {group_index})"
        for group_index in (1, 2, 3)
    )
    ranges = project(
        completed,
        organization=organization,
        first=parse_date(range_start, _KEY_DATE_FORMAT),
        last=parse_date(range_end, _KEY_DATE_FORMAT),
    ).filter("first <= last")
    covered = project(
        ranges, "organization", day="explode(sequence(first, last))"
    ).distinct()

    start, end = (
        f"date_format({column}, '{_KEY_DATE_FORMAT}')"
        for column in ("chunk_start", "chunk_end")
    )
    chunk_columns = ["window_id", "chunk_number", "org_id", "chunk_start", "chunk_end"]
    keyed_chunks = project(
        chunks, *chunk_columns, request_key=f"concat(org_id, ':', {start}, '..', {end})"
    )
    days = project(
        join_skewed_lookup(keyed_chunks, completed, ["request_key"], "left_anti"),
        "*",
        organization="string(org_id)",
        day="explode(sequence(chunk_start, chunk_end))",
    )
    gaps = aggregate(
        join_skewed_lookup(
            days, project(covered, "*", is_covered="true"), ["organization", "day"]
        ),
        keyed_chunks.columns,
        missing_days="int(count_if(is_covered IS NULL))",
        first_missing_day="min(if(is_covered, NULL, day))",
    )
    return project(
        join_skewed_lookup(gaps, listings.attempts().drop("resource"), ["request_key"]),
        *keyed_chunks.columns,
        "if(responses > 0, 'incomplete', 'never_fetched') AS status",
        "coalesce(responses, 0) AS responses",
        "missing_days",
        "first_missing_day",
    )


def missing_class_sessions(
    lookup: DataFrame, sessions: DataFrame, window: tuple[date, date]
) -> DataFrame:
    """Build a backfill request for each class with no stored sessions or fewer than expected.

    Both bounds are at midnight IST, so a request ends at the start of the window's last day.
    """
    classes = project(lookup, "total_classes", class_id=normalize_id("class_id"))
    expected = aggregate(classes, ["class_id"], expected_sessions="max(total_classes)")
    stored = aggregate(
        sessions, ["class_id"], stored="count(*)", last_day="max(class_date)"
    )
    session_counts = join(
        expected.filter("class_id IS NOT NULL"), stored, "class_id", "left"
    )
    start, end = (ist_midnight_epoch(literal(day)) for day in window)
    return project(
        session_counts.filter("stored IS NULL OR stored < expected_sessions").fillna(
            {"stored": 0}
        ),
        "class_id",
        "if(stored = 0, 'pending', 'partial') AS status",
        "expected_sessions",
        stored_sessions="stored",
        missing_sessions="if(expected_sessions < stored, 0, expected_sessions - stored)",
        last_session_date="last_day",
        start_epoch=start,
        end_epoch=end,
    )
