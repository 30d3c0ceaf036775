"""Build the student roster, per-class attendance totals and the platform's enrollment log."""

from pyspark.sql import DataFrame

from cohortlake.functions.numbers import to_integer
from cohortlake.functions.payloads import to_boolean
from cohortlake.functions.sql import struct
from cohortlake.functions.text import non_empty
from cohortlake.operators.components import connected_components
from cohortlake.operators.frames import aggregate, checkpoint, evaluate_once, project
from cohortlake.operators.joins import join_skewed_lookup
from cohortlake.operators.keyed import last_per_key
from cohortlake.sources.documents import text_shape
from cohortlake.sources.listings import RECORD_ORDER, Listings
from cohortlake.sources.resources import (
    COURSE_ENROLLMENTS,
    ENROLLMENT_REPORTS,
    STUDENTS,
)
from cohortlake.sources.responses import filter_pages_by_resource, parse_responses

# Sentinel value the platform uses for a missing student id.
PLACEHOLDER_USER_ID = "NA"

# Custom fields are unnamed, so they are read by index from each student's custom field array.
CUSTOM_FIELD_POSITIONS = {
    "custom_user_name": 0,
    "custom_last_name": 6,
    "custom_age": 9,
    "custom_phone_number": 19,
}

# Shorter phone numbers are placeholders and cannot be used to match accounts.
MIN_PHONE_LENGTH = 7

_STUDENT_TEXT_FIELDS = {
    **{
        name: name
        for name in """
        user_id name email contact_number contact_number_2 contact_number_2_country_id
        contact_number_2_dial_code contact_number_country_id contact_number_dial_code
        parent_contact_number parent_contact_number_country_id parent_contact_number_dial_code
        parent_email parent_name registration_number role status user_username""".split()
    },
    "registration_date": "date",
    "formatted_registration_date": "formatted_date",
    "registration_time": "time",
}
_CLASS_COUNT_FIELDS = {
    "total_classes": "total_classes",
    "present_count": "present",
    "absent_count": "absent",
    "late_count": "late",
    "excused_count": "excused",
}
_CLASS_TEXT_FIELDS = """
    class_id name email class_name tutor_name start_date end_date master_batch_id master_batch_name
    classusers_start_date classusers_end_date batch_status cu_status cu_state institution_bundle_id
    archived_at bundle_id""".split()


def _get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record per non-null key, with ``received_at`` from the first record."""
    keyed_rows = df.filter(f"{key} IS NOT NULL")
    return last_per_key(keyed_rows, [key], RECORD_ORDER, ["received_at"]).drop(
        *RECORD_ORDER
    )


def build_roster(listings: Listings) -> DataFrame:
    """Build the Bronze roster. Strings are not trimmed, but empty strings become null."""
    custom_fields = {
        column: non_empty(f"get(record.customfield_data, {position}).field_value")
        for column, position in CUSTOM_FIELD_POSITIONS.items()
    }
    students = project(
        listings.records(STUDENTS),
        *RECORD_ORDER,
        "received_at",
        is_archived=to_boolean("record.is_archived"),
        **{
            column: non_empty(f"record.`{name}`")
            for column, name in _STUDENT_TEXT_FIELDS.items()
        },
        **custom_fields,
    )
    return _get_latest_records(students, "user_id")


def get_latest_contacts(pages: DataFrame) -> DataFrame:
    """Return each student's latest contact details, with their first and last arrival times.

    Unlike :func:`build_roster`, this reads any valid page without waiting for the rest of its
    listing, so it is suitable for streaming.
    """
    contact_fields = ("name", "email", "contact_number", "status")
    record_list = STUDENTS.read_as(text_shape(["user_id", *contact_fields])).listed
    responses = parse_responses(
        filter_pages_by_resource(pages, STUDENTS), record_list
    ).filter("is_ok")
    with_records = evaluate_once(responses, listed=record_list.sql)
    records = project(
        with_records.filter("forall(listed, record -> record IS NOT NULL)"),
        "response_id",
        "received_at",
        "posexplode(listed) AS (position, record)",
    )
    latest_records = aggregate(
        project(records, "*", "record.user_id").filter("user_id != ''"),
        ["user_id"],
        newest=f"max_by(record, {struct(RECORD_ORDER)})",
        first_received_at="min_by(received_at, response_id)",
        last_received_at="max_by(received_at, response_id)",
    )
    contact_exprs = {name: non_empty(f"newest.{name}") for name in contact_fields}
    return project(latest_records, "* EXCEPT (newest)", **contact_exprs)


def select_eligible_students(roster: DataFrame) -> DataFrame:
    """Return a ``request_key`` for fetching each student's classes, skipping placeholder ids."""
    return project(
        roster.filter(f"user_id != '{PLACEHOLDER_USER_ID}'"), request_key="user_id"
    )


def course_enrollments(listings: Listings) -> DataFrame:
    """Return the latest attendance totals per student and class.

    ``listings`` holds the responses for the keys from :func:`select_eligible_students`.
    """
    enrollments = project(
        listings.records(COURSE_ENROLLMENTS).filter("record.class_id != ''"),
        *RECORD_ORDER,
        "received_at",
        *(f"record.{name}" for name in _CLASS_TEXT_FIELDS),
        user_id="request_key",
        **{
            column: to_integer(f"record.{name}")
            for column, name in _CLASS_COUNT_FIELDS.items()
        },
    )
    return last_per_key(enrollments, ["user_id", "class_id"], RECORD_ORDER).drop(
        *RECORD_ORDER
    )


def extract_report_records(listings: Listings) -> DataFrame:
    """Extract all enrollment log records from complete date chunks, with fields as strings."""
    return project(
        listings.records(ENROLLMENT_REPORTS), *RECORD_ORDER, "received_at", "record.*"
    )


def enrollment_reports(records: DataFrame) -> DataFrame:
    """Build the Bronze enrollment log from the output of :func:`extract_report_records`.

    Keeps the latest record for each enrollment id.
    """
    return _get_latest_records(records, "enrollment_id")


def duplicate_student_groups(silver_students: DataFrame) -> DataFrame:
    """Group accounts that share an email or phone number, directly or transitively.

    Accounts that share a contact are linked to the lowest account id rather than pairwise, so a
    placeholder used by millions of accounts adds only one edge per account.
    """
    accounts = checkpoint(
        project(
            silver_students, "email", node="user_id", phone="primary_contact_number"
        )
    )
    phone_key = f"if(length(phone) >= {MIN_PHONE_LENGTH}, 'phone:' || phone, NULL)"
    contacts = project(
        accounts,
        "node",
        contact=f"explode(array_compact(array('email:' || email, {phone_key})))",
    )
    contact_groups = aggregate(
        contacts, ["contact"], other="min(node)", accounts="count(*)"
    )
    edges = join_skewed_lookup(
        contacts, contact_groups.filter("accounts > 1"), ["contact"], "inner"
    )
    return connected_components(accounts.select("node"), edges).withColumnRenamed(
        "node", "user_id"
    )
