"""Plans for the classes (subjects) of each batch and the dated sessions of each class.

Both resources are requested once per parent, so each record is attributed to the requested parent
id, regardless of the ids in its payload.
"""

from pyspark.sql import DataFrame

from cohortlake.functions.keys import normalize_id
from cohortlake.functions.numbers import to_integer, round_exact
from cohortlake.functions.payloads import as_text
from cohortlake.functions.sql import is_in, nulls_last
from cohortlake.functions.text import trim
from cohortlake.functions.times import (
    IST_OFFSET_SECONDS,
    epoch_to_date,
    epoch_to_timestamp_ntz,
)
from cohortlake.operators.components import connected_components
from cohortlake.operators.frames import checkpoint, evaluate_once, project
from cohortlake.operators.joins import join_skewed_lookup, join
from cohortlake.operators.keyed import first_per_key, last_per_key
from cohortlake.sources.listings import RECORD_ORDER, Listings
from cohortlake.sources.resources import CLASSES, SESSIONS

# Session statuses that mean the session did not take place.
NOT_CONDUCTED_STATUSES = (2, 3)

_CLASS_COUNT_FIELDS = {
    "total_classes": "total_classes",
    "completed_classes": "completed",
    "cancelled_classes": "cancelled",
    "num_users": "num_users",
}
_CLASS_TEXT_FIELDS = ("class_id", "tutor_name", "tutor_id")
_ASSOCIATED_BATCHES = "record.associated_masterbatches"
_ASSOCIATED_BATCHES_ARRAY = f"try_cast({_ASSOCIATED_BATCHES} AS ARRAY<STRING>)"

_SESSION_NUMERIC_FIELDS = (
    "class_date gmt_start_time gmt_end_time total present not_marked status".split()
)


def _build_parent_requests(
    df: DataFrame, id_column: str, *context_columns: str
) -> DataFrame:
    """Return one ``request_key`` per normalized id, keeping the context values that sort first."""
    keyed_df = evaluate_once(df, request_key=normalize_id(id_column))
    valid_df = keyed_df.filter("request_key IS NOT NULL").select(
        "request_key", *context_columns
    )
    return first_per_key(valid_df, ["request_key"], nulls_last(*context_columns))


def build_batch_requests(catalogue: DataFrame) -> DataFrame:
    """Build one request per batch to fetch its classes."""
    return _build_parent_requests(
        catalogue, "batch_id", "bundle_id", "bundle_name", "batch_name"
    )


def build_class_requests(class_lookup: DataFrame) -> DataFrame:
    """Build one request per class to fetch its sessions."""
    return _build_parent_requests(class_lookup, "class_id", "bundle_id", "bundle_name")


def filter_pending_requests(
    requests: DataFrame, stored_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the requests with no stored rows yet, using the output table to track progress."""
    completed_keys = project(stored_df, request_key=id_column).distinct()
    return join(requests, completed_keys, "request_key", "left_anti")


def class_lookup(batch_requests: DataFrame, listings: Listings) -> DataFrame:
    """Return the latest record for each batch and class.

    A batch without classes gets a placeholder row, which marks it as processed.
    """
    classes = project(
        listings.records(CLASSES, placeholders=True),
        *RECORD_ORDER,
        "request_key",
        "received_at",
        *(f"record.{name}" for name in _CLASS_TEXT_FIELDS),
        associated_masterbatches=f"coalesce(array_join({_ASSOCIATED_BATCHES_ARRAY}, ','), {as_text(_ASSOCIATED_BATCHES)})",
        **{
            column: to_integer(f"record.{name}")
            for column, name in _CLASS_COUNT_FIELDS.items()
        },
    )
    latest_classes = last_per_key(
        classes, ["request_key", "class_id"], RECORD_ORDER
    ).drop(*RECORD_ORDER)
    return join_skewed_lookup(
        latest_classes, batch_requests, ["request_key"], "inner"
    ).withColumnRenamed("request_key", "batch_id")


def class_sessions(class_requests: DataFrame, listings: Listings) -> DataFrame:
    """Return one row per session with platform-reported attendance totals and IST times.

    Sessions are numbered per requested class and batch before deduplication.
    """
    records = evaluate_once(
        listings.records(SESSIONS),
        session_id=normalize_id("record.id"),
        **{name: to_integer(f"record.{name}") for name in _SESSION_NUMERIC_FIELDS},
    )
    duration_seconds_expr = (
        "try_subtract(nullif(gmt_end_time, 0), nullif(gmt_start_time, 0))"
    )
    sessions = project(
        records.filter("session_id IS NOT NULL"),
        *RECORD_ORDER,
        "request_key",
        "received_at",
        "session_id",
        "record.class_name",
        "record.taken_by_name",
        "record.individual_batch_attendance",
        class_id=normalize_id("record.class_id"),
        master_batch_id=normalize_id("record.master_batch_id"),
        master_batch_name=trim("record.master_batch_name"),
        class_date=epoch_to_date("class_date", IST_OFFSET_SECONDS),
        total_enrolled_at_session="total",
        present_count="present",
        not_marked_count="not_marked",
        attendance_pct=round_exact("try_divide(100D * present, total)", 2),
        session_start_ist=epoch_to_timestamp_ntz("gmt_start_time", IST_OFFSET_SECONDS),
        session_end_ist=epoch_to_timestamp_ntz("gmt_end_time", IST_OFFSET_SECONDS),
        session_duration_minutes=round_exact(f"{duration_seconds_expr} / 60", 1),
        is_session_conducted=f"NOT {is_in('status', NOT_CONDUCTED_STATUSES)}",
    )
    # All sessions of a request come from one response, which bounds the window partition size.
    row_number_expr = """row_number() OVER (PARTITION BY request_key, master_batch_id
        ORDER BY session_start_ist NULLS LAST, position)"""
    numbered_sessions = project(
        join(sessions, class_requests, "request_key"),
        "*",
        session_number=row_number_expr,
    )
    return last_per_key(numbered_sessions, ["session_id"], RECORD_ORDER).drop(
        *RECORD_ORDER, "request_key"
    )


def linked_batch_groups(listings: Listings) -> DataFrame:
    """Group the batches that share broadcast classes, directly or transitively."""
    records = listings.records(CLASSES)
    associated_ids_expr = f"coalesce({_ASSOCIATED_BATCHES_ARRAY}, split({as_text(_ASSOCIATED_BATCHES)}, ','))"
    associations = project(
        records, "request_key", entry=f"explode_outer({associated_ids_expr})"
    )
    edge_exprs = {"node": normalize_id("request_key"), "other": normalize_id("entry")}
    edges = checkpoint(project(associations, **edge_exprs))
    nodes = project(edges, node="explode(array_compact(array(node, other)))").distinct()
    return connected_components(nodes, edges).withColumnRenamed("node", "batch_id")
