"""Silver tables that are a typed, cleaned copy of one Bronze table.

By default, string keys are trimmed, other strings are cleaned and counts are cast to INT. Each
function specifies only its table's overrides. Counts and sequence numbers are not recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlake.functions.keys import course_key
from cohortlake.functions.numbers import to_integer, narrow
from cohortlake.functions.sql import nulls_last, struct
from cohortlake.functions.text import clean, clean_lower, clean_upper, phone, trim
from cohortlake.functions.times import (
    DAY_FIRST_FORMATS,
    parse_day_first_date,
    parse_date,
)
from cohortlake.operators.frames import project
from cohortlake.operators.keyed import first_per_key, last_per_key
from cohortlake.warehouse import catalog
from cohortlake.warehouse.table import TableSpec


def _silver_column_exprs(spec: TableSpec, **overrides: str) -> dict[str, str]:
    """Map each column of a Silver table to a SQL expression over its Bronze source."""
    transforms_by_type = {"STRING": clean, "INT": narrow}
    column_exprs = {
        name: transforms_by_type.get(spec.types[name], str)(name)
        for name in spec.columns
    }
    key_exprs = {name: trim(name) for name in spec.key if spec.types[name] == "STRING"}
    return column_exprs | key_exprs | {"source_updated_at": "received_at"} | overrides


def _promote_and_deduplicate(
    bronze: DataFrame, spec: TableSpec, order_by: Sequence[str], **overrides: str
) -> DataFrame:
    """Promote to Silver and deduplicate on the trimmed key, keeping the highest ``order_by``."""
    cleaned = project(
        bronze, precedence=struct(order_by), **_silver_column_exprs(spec, **overrides)
    )
    return last_per_key(cleaned, spec.key, ["precedence"]).drop("precedence")


def session_attendance(bronze: DataFrame) -> DataFrame:
    """Promote the session totals aggregated from attendance marks."""
    return project(bronze, **_silver_column_exprs(catalog.SILVER_SESSION_ATTENDANCE))


def batch_attendance(bronze: DataFrame) -> DataFrame:
    """Promote the batch summaries aggregated from attendance marks."""
    return project(bronze, **_silver_column_exprs(catalog.SILVER_BATCH_ATTENDANCE))


def class_sessions(bronze: DataFrame) -> DataFrame:
    """Promote sessions with platform-reported totals, never merged with mark-derived sessions."""
    return project(bronze, **_silver_column_exprs(catalog.SILVER_CLASS_SESSIONS))


def class_lookup(bronze: DataFrame) -> DataFrame:
    """Promote the class lookup, dropping placeholder rows for batches with no classes."""
    classes = bronze.filter("class_id IS NOT NULL")
    return _promote_and_deduplicate(classes, catalog.SILVER_CLASS_LOOKUP, ["class_id"])


def courses(bronze: DataFrame) -> DataFrame:
    """Promote courses and their batches, excluding Archived batches.

    Flags and totals still reflect Archived batches, so a bundle may have no latest batch.
    """
    cleaned = project(
        bronze.filter("NOT batch_status <=> 'Archived'"),
        precedence=struct(nulls_last("bundle_id", "batch_id")),
        **_silver_column_exprs(
            catalog.SILVER_COURSES, course_key=course_key("batch_id", "bundle_id")
        ),
    )
    valid_rows = cleaned.filter("course_key IS NOT NULL")
    return first_per_key(valid_rows, ["course_key"], ["precedence"]).drop("precedence")


def students(bronze: DataFrame) -> DataFrame:
    """Promote the student roster and normalize contact details. Emails are not validated."""
    registration_formats = (*DAY_FIRST_FORMATS, "yyyy-M-d'T'H:m:s")
    return _promote_and_deduplicate(
        bronze,
        catalog.SILVER_STUDENTS,
        ["received_at", "user_id"],
        email=clean_lower("email"),
        parent_email=clean_lower("parent_email"),
        role=clean_lower("role"),
        status=clean_upper("status"),
        primary_contact_number=phone("contact_number"),
        secondary_contact_number=phone("contact_number_2"),
        parent_contact_number=phone("parent_contact_number"),
        registration_date=parse_date(trim("registration_date"), *registration_formats),
        age=to_integer("custom_age", "INT"),
        last_name=clean("custom_last_name"),
        username=f"coalesce({clean('custom_user_name')}, {clean('user_username')})",
    )


def course_enrollments(bronze: DataFrame) -> DataFrame:
    """Promote attendance totals per student and class. Dates stay strings due to mixed formats."""
    return _promote_and_deduplicate(
        bronze,
        catalog.SILVER_COURSE_ENROLLMENTS,
        ["received_at", "user_id", "class_id"],
        email=clean_lower("email"),
    )


def enrollment_reports(bronze: DataFrame) -> DataFrame:
    """Promote the enrollment log, adding two columns stored only in the merged enrollment table."""
    return _promote_and_deduplicate(
        bronze,
        catalog.SILVER_ENROLLMENT_REPORTS,
        ["received_at", "enrollment_id"],
        email=clean_lower("email"),
        enrollment_status=clean_upper("enrollment_status"),
        contact_number=phone("contact_number"),
        enrollment_day=parse_day_first_date("enrollment_day"),
        enrollment_expiration_date=parse_day_first_date("enrollment_expiration_date"),
        contact_number_country_id=clean("contact_number_country_id"),
        batches=clean("batches"),
    )


# Maps each Silver table to its Bronze source and promotion function.
PROMOTIONS = {
    catalog.SILVER_SESSION_ATTENDANCE: (
        catalog.BRONZE_SESSION_ATTENDANCE,
        session_attendance,
    ),
    catalog.SILVER_BATCH_ATTENDANCE: (
        catalog.BRONZE_BATCH_ATTENDANCE,
        batch_attendance,
    ),
    catalog.SILVER_COURSES: (catalog.BRONZE_COURSE_BATCH_MERGE, courses),
    catalog.SILVER_CLASS_LOOKUP: (catalog.BRONZE_CLASS_LOOKUP, class_lookup),
    catalog.SILVER_CLASS_SESSIONS: (catalog.BRONZE_CLASS_SESSIONS, class_sessions),
    catalog.SILVER_STUDENTS: (catalog.BRONZE_STUDENTS, students),
    catalog.SILVER_COURSE_ENROLLMENTS: (
        catalog.BRONZE_COURSE_ENROLLMENTS,
        course_enrollments,
    ),
    catalog.SILVER_ENROLLMENT_REPORTS: (
        catalog.BRONZE_ENROLLMENT_REPORTS,
        enrollment_reports,
    ),
}
