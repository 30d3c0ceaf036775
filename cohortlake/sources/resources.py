"""Platform API resource definitions: record paths, schemas and pagination rules."""

import dataclasses
from typing import Literal

from cohortlake.functions.payloads import field, is_unset
from cohortlake.sources.documents import (
    TEXT,
    VARIANT,
    JsonProjection,
    Shape,
    text_shape,
)


@dataclasses.dataclass(frozen=True)
class Resource:
    """Configuration for parsing the responses of one API resource.

    Attributes:
        name: The value of the ``resource`` column in its landed pages.
        records_at: The JSON path of the record list.
        key: The record key: field names, or ``request_key`` for the request.
        fields: The schema used to read each record.
        ends_when: A SQL predicate on ``document``, ``record_count`` and ``per_page`` that
            identifies the last page. If omitted, the resource has a single page.
        lenient: Whether to tolerate a missing list and skip non-object elements.
        without_success_code: How to treat a page whose ``code`` is not the number 200.
    """

    name: str
    records_at: str
    key: tuple[str, ...]
    fields: Shape = dataclasses.field(compare=False)
    ends_when: str | None = None
    lenient: bool = False
    without_success_code: Literal["fine", "empty", "unusable"] = "fine"

    @property
    def listed(self) -> JsonProjection:
        """The projection of a response's record list, with non-object elements read as null."""
        return JsonProjection(self.records_at, [self.fields])

    @property
    def key_fields(self) -> dict[str, Shape]:
        """The schema of the key fields, excluding ``request_key``."""
        return text_shape(name for name in self.key if name != "request_key")

    def read_as(self, fields: Shape) -> "Resource":
        """Return a copy of this resource with a different record schema."""
        return dataclasses.replace(self, fields=fields)


def without_fields(*resources: Resource) -> list[Resource]:
    """Return copies of the resources with no fields, for jobs that only validate listings."""
    return [resource.read_as({}) for resource in resources]


# Maps each column to its catalogue source field, using the platform's exact spelling.
CATALOGUE_FIELDS = {
    "bundle_id": "Bundle id",
    "course_name": "Course Name",
    "tutors": "Tutors",
    "tutor_ids": "Tutord Ids",
    "course_ids": "Course Ids",
    "subject": "Subject",
    "level": "Level",
    "language": "Language",
    "examination": "Examination",
    "course_type": "Type",
    "course_division": "Course Division",
    "certificate": "Certificate",
    "course_sponsor": "Course Sponsor",
    "course_title_sanskrit": "Course Title Sanskrit",
    "catalogue_raw_status": "Status",
    "number_of_lectures": "Number of Lectures",
    "duration": "Duration",
    "personas": "Personas",
    "computer_based_assessment": "Computer Based Assessment",
    "product_id": "Product ID",
    "sss_category": "SSS Category",
    "viniyoga": "Viniyoga",
    "adhyayanam_category": "Adhyayanam Category",
    "term_of_course": "Term of Course",
    "position_in_funnel": "Position in Funnel",
    "division": "Division",
}

# The fields of the platform's enrollment report, in the API and in its CSV export.
REPORT_FIELDS = """
    enrollment_id enrollment_day user_id name email contact_number contact_number_country_id state
    registration_number learner_type enrollment_mode enrollment_status bundle_id bundle_name
    batch_ids batches product_type product_type_label platform_type enrollment_expiration_date
    shipping_details_json preferred_categories""".split()

# Maps each attendance mark column to its source field in the daily attendance report.
MARK_FIELDS = {
    "batch_id": "batch_Id",
    "student_id": "student_Id",
    "attendance_id": "attendance_id",
    "class_id": "class_Id",
    "class_date": "classDate",
    "start_time": "startTime",
    "attendance_status": "studentAttendanceStatus",
    "student_batch_status": "studentBatchStatus",
    "student_name": "studentName",
    "student_rating": "studentRating",
    "batch_name": "batchName",
    "course_id": "course_Id",
    "course_name": "courseName",
    "bundle_id": "bundle_Id",
    "bundle_name": "bundleName",
    "teacher_id": "teacher_Id",
    "teacher_name": "teacherName",
    "remarks": "remarks",
}

# String fields for the remaining resources.
_BATCH_FIELDS = "class_id class_name start_date end_date tutor_name tutor_id admitted_students".split()
_CLASS_FIELDS = (
    "class_id tutor_name tutor_id total_classes completed cancelled num_users".split()
)
_SESSION_FIELDS = """
    id class_id class_name master_batch_id master_batch_name class_date gmt_start_time gmt_end_time
    total present not_marked taken_by_name individual_batch_attendance status""".split()
_STUDENT_FIELDS = """
    user_id name email contact_number contact_number_country_id contact_number_dial_code
    contact_number_2 contact_number_2_country_id contact_number_2_dial_code parent_contact_number
    parent_contact_number_country_id parent_contact_number_dial_code date formatted_date time
    parent_email parent_name registration_number role status user_username""".split()
_CLASS_TOTALS_FIELDS = """
    class_id class_name name email tutor_name total_classes present absent late excused start_date
    end_date master_batch_id master_batch_name classusers_start_date classusers_end_date
    batch_status cu_status cu_state institution_bundle_id archived_at bundle_id""".split()

CATALOGUE = Resource(
    "catalogue", ".response", ("Bundle id",), text_shape(CATALOGUE_FIELDS.values())
)
BATCHES = Resource(
    "batches",
    ".courses",
    key=("request_key", "bundle_id"),
    fields={
        "bundle_id": TEXT,
        "bundle_name": TEXT,
        "batch": [text_shape(_BATCH_FIELDS)],
    },
    ends_when="record_count < coalesce(per_page, 1000)",
)
CLASSES = Resource(
    "classes",
    ".class.courses_array",
    key=("request_key", "class_id"),
    fields=text_shape(_CLASS_FIELDS) | {"associated_masterbatches": VARIANT},
    lenient=True,
)
SESSIONS = Resource(
    "sessions",
    ".classes",
    ("id",),
    text_shape(_SESSION_FIELDS),
    lenient=True,
    without_success_code="empty",
)
STUDENTS = Resource(
    "students",
    ".students",
    key=("user_id",),
    fields=text_shape(_STUDENT_FIELDS)
    | {"is_archived": VARIANT, "customfield_data": [{"field_value": TEXT}]},
    ends_when="record_count = 0",
)
COURSE_ENROLLMENTS = Resource(
    "course_enrollments",
    ".classes",
    ("request_key", "class_id"),
    text_shape(_CLASS_TOTALS_FIELDS),
)
ENROLLMENT_REPORTS = Resource(
    "enrollment_reports",
    ".result.studentlist",
    key=("enrollment_id",),
    fields=text_shape(REPORT_FIELDS),
    ends_when=is_unset(field("document", ".page_context.has_more_page", "VARIANT")),
    without_success_code="unusable",
)

# Resources with a record key, which is required to track history.
RESOURCES = (
    CATALOGUE,
    BATCHES,
    CLASSES,
    SESSIONS,
    STUDENTS,
    COURSE_ENROLLMENTS,
    ENROLLMENT_REPORTS,
)

# Older reports omit two of the fields, and only VARIANT distinguishes missing from null.
ATTENDANCE = Resource(
    "attendance",
    ".data",
    key=(),
    fields=text_shape(MARK_FIELDS.values())
    | {"attendance_id": VARIANT, "studentBatchStatus": VARIANT},
)
