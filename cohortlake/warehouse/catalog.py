"""Schema and key definitions for all warehouse tables."""

from dataclasses import replace

from cohortlake.sources.resources import MARK_FIELDS, REPORT_FIELDS
from cohortlake.warehouse.table import TableSpec

_LINEAGE_DDL = "pipeline_run_id STRING, created_at TIMESTAMP"


def _bronze_spec(name: str, key: str, data: str) -> TableSpec:
    """Build a Bronze table spec. Upserts preserve each row's original run ID and timestamps."""
    return TableSpec(
        f"bronze/{name}",
        data,
        lineage=f"received_at TIMESTAMP, {_LINEAGE_DDL}",
        key=tuple(key.split()),
        keep_first=("received_at", "pipeline_run_id", "created_at"),
    )


def _history_spec(name: str, key: str, data: str) -> TableSpec:
    """Build a spec for an append-only table."""
    return TableSpec(name, data, _LINEAGE_DDL, tuple(key.split()), append_only=True)


def _current(name: str, key: str, data: str) -> TableSpec:
    """Build a spec for a table that keeps the latest row per key."""
    return TableSpec(
        name, data, _LINEAGE_DDL, tuple(key.split()), keep_first=("created_at",)
    )


def _silver_spec(name: str, key: str, data: str, lineage: str = "") -> TableSpec:
    lineage_ddl = f"source_updated_at TIMESTAMP, silver_updated_at TIMESTAMP,{lineage}"
    return TableSpec(f"silver/{name}", data, lineage_ddl, tuple(key.split()))


def _silver_spec_from_bronze(bronze_spec: TableSpec) -> TableSpec:
    """Derive a Silver spec from a Bronze table's data columns, narrowing BIGINT counts to INT."""
    data = bronze_spec.data.replace("BIGINT", "INT").replace(
        "received_at", "source_updated_at"
    )
    return _silver_spec(
        bronze_spec.name.removeprefix("bronze/"), " ".join(bronze_spec.key), data
    )


# Attendance aggregated from marks

BRONZE_SESSION_ATTENDANCE = _bronze_spec(
    "session_attendance",
    "batch_id session_id",
    """batch_id STRING, session_id STRING, batch_name STRING, course_id STRING,
    course_name STRING, session_number INT, class_date DATE, is_session_conducted BOOLEAN,
    present_count BIGINT, absent_count BIGINT, late_count BIGINT, total_marked BIGINT,
    session_attendance_percentage DOUBLE""",
)
BRONZE_BATCH_ATTENDANCE = _bronze_spec(
    "batch_attendance",
    "batch_id summary_window_start summary_window_end",
    """batch_id STRING, summary_window_start DATE, summary_window_end DATE, batch_name STRING,
    bundle_id STRING, bundle_name STRING, course_id STRING, course_name STRING,
    teacher_id STRING, teacher_name STRING, total_students_enrolled BIGINT,
    first_class_date DATE, last_class_date DATE, first_class_attendance BIGINT,
    last_class_attendance BIGINT, total_present_marks BIGINT, total_absent_marks BIGINT,
    attendance_percentage DOUBLE, average_class_attendance DOUBLE,
    highest_class_attendance BIGINT, lowest_class_attendance BIGINT, average_rating DOUBLE,
    retention_percentage DOUBLE, attendance_drop BIGINT""",
)
SILVER_SESSION_ATTENDANCE = _silver_spec_from_bronze(BRONZE_SESSION_ATTENDANCE)
SILVER_BATCH_ATTENDANCE = _silver_spec_from_bronze(BRONZE_BATCH_ATTENDANCE)
STATUS_CODES = _history_spec(
    "audit/status_codes",
    "pipeline_run_id attendance_status",
    "attendance_status STRING, marks BIGINT",
)
REPORTED_MARKS = TableSpec(
    "bronze/reported_marks",
    "report_day DATE, block BIGINT, position INT, "
    + ", ".join(
        f"{name} {'BIGINT' if name.endswith('_id') else 'STRING'}"
        for name in MARK_FIELDS
    ),
    f"""mark_seq BIGINT, received_at TIMESTAMP, request_key STRING, response_id BIGINT,
    last_response_id BIGINT, has_attendance_id BOOLEAN, has_student_batch_status BOOLEAN,
    {_LINEAGE_DDL}""",
    key=("response_id", "position"),
    append_only=True,
)
CLEAN_MARKS = _history_spec(
    "bronze/clean_marks",
    "mark_seq",
    """mark_seq BIGINT, report_day DATE, received_at TIMESTAMP, batch_id BIGINT,
    student_id BIGINT, attendance_id BIGINT, class_id BIGINT, course_id BIGINT,
    bundle_id BIGINT, teacher_id BIGINT, class_date DATE, start_time STRING,
    attendance_status STRING, student_batch_status STRING, student_name STRING,
    student_rating STRING, batch_name STRING, course_name STRING, bundle_name STRING,
    teacher_name STRING, remarks STRING""",
)

# Courses, batches, classes and their sessions

_LISTED_BATCH_DDL = """
    bundle_id STRING, bundle_name STRING, batch_id STRING, batch_name STRING,
    batch_status STRING, start_date DATE, end_date DATE, tutor_name STRING, tutor_id STRING"""
_COURSE_PROFILE_DDL = """
    course_name STRING, tutors STRING, tutor_ids STRING, course_ids STRING, subject STRING,
    level STRING, language STRING, examination STRING, course_type STRING,
    course_division STRING, certificate STRING, course_sponsor STRING,
    course_title_sanskrit STRING"""
_COURSE_OFFER_DDL = """
    number_of_lectures STRING, duration STRING, personas STRING,
    computer_based_assessment STRING, product_id STRING, sss_category STRING, viniyoga STRING,
    adhyayanam_category STRING, term_of_course STRING, position_in_funnel STRING,
    division STRING"""
_CATALOGUE_DDL = f"""
    {_LISTED_BATCH_DDL}, batch_enrollment_count BIGINT, {_COURSE_PROFILE_DDL},
    catalogue_raw_status STRING, {_COURSE_OFFER_DDL}, is_catalogue_match BOOLEAN,
    bundle_enrollment_count BIGINT, is_latest_batch BOOLEAN, has_batch BOOLEAN,
    catalogue_status STRING, final_status STRING"""

BRONZE_COURSE_CATALOGUE = _bronze_spec(
    "course_catalogue", "batch_id bundle_id", _CATALOGUE_DDL
)
BRONZE_COURSE_BATCH_MERGE = _bronze_spec(
    "course_batch_merge", "batch_id bundle_id", _CATALOGUE_DDL
)
SILVER_COURSES = _silver_spec(
    "courses",
    "course_key",
    f"""course_key STRING, {_LISTED_BATCH_DDL}, batch_enrollment_count INT, {_COURSE_PROFILE_DDL},
    {_COURSE_OFFER_DDL}, is_catalogue_match BOOLEAN, bundle_enrollment_count INT,
    is_latest_batch BOOLEAN, has_batch BOOLEAN, catalogue_status STRING, final_status STRING""",
)
BRONZE_CLASS_LOOKUP = _bronze_spec(
    "class_lookup",
    "batch_id class_id",
    """batch_id STRING, class_id STRING, bundle_id STRING, bundle_name STRING,
    batch_name STRING, tutor_name STRING, tutor_id STRING, total_classes BIGINT,
    completed_classes BIGINT, cancelled_classes BIGINT, num_users BIGINT,
    associated_masterbatches STRING, received_at TIMESTAMP""",
)
BRONZE_CLASS_SESSIONS = _bronze_spec(
    "class_sessions",
    "session_id",
    """session_id STRING, class_id STRING, class_name STRING, master_batch_id STRING,
    master_batch_name STRING, bundle_id STRING, bundle_name STRING, class_date DATE,
    total_enrolled_at_session BIGINT, present_count BIGINT, not_marked_count BIGINT,
    attendance_pct DOUBLE, taken_by_name STRING, individual_batch_attendance STRING,
    session_start_ist TIMESTAMP_NTZ, session_end_ist TIMESTAMP_NTZ,
    session_duration_minutes DOUBLE, is_session_conducted BOOLEAN, session_number INT,
    received_at TIMESTAMP""",
)
SILVER_CLASS_LOOKUP = _silver_spec_from_bronze(BRONZE_CLASS_LOOKUP)
SILVER_CLASS_SESSIONS = _silver_spec_from_bronze(BRONZE_CLASS_SESSIONS)

# Students and enrollments

BRONZE_STUDENTS = _bronze_spec(
    "students",
    "user_id",
    """user_id STRING, name STRING, email STRING, contact_number STRING,
    contact_number_2 STRING, contact_number_2_country_id STRING,
    contact_number_2_dial_code STRING, contact_number_country_id STRING,
    contact_number_dial_code STRING, registration_date STRING,
    formatted_registration_date STRING, is_archived BOOLEAN, parent_contact_number STRING,
    parent_contact_number_country_id STRING, parent_contact_number_dial_code STRING,
    parent_email STRING, parent_name STRING, registration_number STRING, role STRING,
    status STRING, registration_time STRING, user_username STRING, custom_phone_number STRING,
    custom_age STRING, custom_last_name STRING, custom_user_name STRING, received_at TIMESTAMP""",
)
SILVER_STUDENTS = _silver_spec(
    "students",
    "user_id",
    """user_id STRING, name STRING, email STRING, primary_contact_number STRING,
    secondary_contact_number STRING, parent_name STRING, parent_email STRING,
    parent_contact_number STRING, registration_number STRING, role STRING, status STRING,
    is_archived BOOLEAN, registration_date DATE, age INT, last_name STRING, username STRING,
    source_updated_at TIMESTAMP""",
)
BRONZE_COURSE_ENROLLMENTS = _bronze_spec(
    "course_enrollments",
    "user_id class_id",
    """user_id STRING, class_id STRING, name STRING, email STRING, class_name STRING,
    tutor_name STRING, total_classes BIGINT, present_count BIGINT, absent_count BIGINT,
    late_count BIGINT, excused_count BIGINT, start_date STRING, end_date STRING,
    master_batch_id STRING, master_batch_name STRING, classusers_start_date STRING,
    classusers_end_date STRING, batch_status STRING, cu_status STRING, cu_state STRING,
    institution_bundle_id STRING, archived_at STRING, bundle_id STRING, received_at TIMESTAMP""",
)
SILVER_COURSE_ENROLLMENTS = _silver_spec_from_bronze(BRONZE_COURSE_ENROLLMENTS)

# CSV exports overwrite received_at while API loads preserve it, so each job decides which to do.
BRONZE_ENROLLMENT_REPORTS = TableSpec(
    "bronze/enrollment_reports",
    ", ".join([*(f"{name} STRING" for name in REPORT_FIELDS), "received_at TIMESTAMP"]),
    _LINEAGE_DDL,
    key=("enrollment_id",),
    keep_first=("pipeline_run_id", "created_at"),
)
_CLEAN_REPORT_DDL = """
    enrollment_id STRING, user_id STRING, name STRING, email STRING, contact_number STRING,
    bundle_id STRING, enrollment_expiration_date DATE, enrollment_day DATE, state STRING,
    registration_number STRING, learner_type STRING, enrollment_mode STRING,
    enrollment_status STRING, bundle_name STRING, batch_ids STRING, product_type STRING,
    product_type_label STRING, platform_type STRING, preferred_categories STRING"""
SILVER_ENROLLMENT_REPORTS = _silver_spec(
    "enrollment_reports",
    "enrollment_id",
    f"{_CLEAN_REPORT_DDL}, source_updated_at TIMESTAMP",
)
_ENROLLMENTS = _silver_spec(
    "enrollments",
    "enrollment_id",
    f"""{_CLEAN_REPORT_DDL}, contact_number_country_id STRING, batches STRING, role STRING,
    currency STRING, discount DOUBLE, course_name STRING, final_price DOUBLE,
    portal_name STRING, original_price DOUBLE, credits_applied DOUBLE,
    enrollment_date TIMESTAMP, master_batch_id STRING, master_batch_name STRING,
    installment_name STRING, installment_amount DOUBLE, institution_bundle_id STRING,
    contact_number_dial_code STRING, start_date DATE, end_date DATE,
    transaction_event_ts TIMESTAMP, has_enrollment_report BOOLEAN,
    has_webhook_transaction BOOLEAN, source_updated_at TIMESTAMP""",
    lineage="event_seq BIGINT, legacy_source_database STRING, legacy_source_id BIGINT",
)
SILVER_ENROLLMENTS = replace(_ENROLLMENTS, looked_up_by=("enrollment_id",))

# Raw history tables

RAW_CATALOGUE = _history_spec(
    "bronze/raw_catalogue",
    "row_sha256",
    "row_sha256 STRING, bundle_id STRING, raw_payload STRING, received_at TIMESTAMP",
)
RAW_RECORDS = _history_spec(
    "bronze/raw_records",
    "resource record_key payload_sha256",
    """resource STRING, record_key STRING, payload_sha256 STRING, response_id BIGINT,
    received_at TIMESTAMP, request_context STRING, raw_payload STRING""",
)
DISCOVERED_RECORDS = _history_spec(
    "bronze/discovered_records",
    "response_id position",
    "response_id BIGINT, position INT, list_path STRING, payload_sha256 STRING, raw_payload STRING",
)
RESPONSE_VERDICTS = _history_spec(
    "audit/response_verdicts",
    "response_id",
    "response_id BIGINT, resource STRING, verdict STRING, reason STRING",
)
REJECTED_RECORDS = _history_spec(
    "bronze/rejected_records",
    "source_name source_reference reason_code",
    """source_name STRING, source_reference STRING, reason_code STRING, payload_sha256 STRING,
    raw_payload BINARY""",
)

# File imports

# Each import is written atomically, so import_id alone is enough to identify new rows.
IMPORTED_ROWS = _history_spec(
    "bronze/imported_rows",
    "import_id",
    """import_id STRING, file_id BIGINT, source_row_number BIGINT, source_name STRING,
    row_sha256 STRING, raw_payload STRING""",
)
IMPORT_LEDGER = _current(
    "audit/imports",
    "file_id",
    """file_id BIGINT, import_id STRING, source_name STRING, file_name STRING,
    file_sha256 STRING, file_size_bytes BIGINT, status STRING, reason STRING, rows_read BIGINT,
    rows_loaded BIGINT""",
)

# Webhook events

WEBHOOK_EVENTS = TableSpec(
    "bronze/webhook_events",
    """event_seq BIGINT, request_id STRING, source STRING, received_at TIMESTAMP_NTZ,
    raw_payload STRING, legacy_source_database STRING, legacy_source_id BIGINT, dedup_key STRING,
    file_name STRING""",
    _LINEAGE_DDL,
    append_only=True,
    is_streamed=True,
    looked_up_by=("dedup_key",),
)
WEBHOOK_HISTORY = replace(
    WEBHOOK_EVENTS, name="bronze/webhook_history", is_streamed=False
)
DELIVERY_CHECKS = _history_spec(
    "audit/delivery_checks",
    "request_id",
    "request_id STRING, is_accepted BOOLEAN, status_code INT, reason STRING, body_bytes BIGINT",
)
DELIVERY_OUTCOMES = _history_spec(
    "audit/delivery_outcomes",
    "request_id",
    """request_id STRING, received_at TIMESTAMP, outcome STRING, http_status INT, reason STRING,
    client STRING, used_nonce STRING, dedup_key STRING, stored_request_id STRING,
    latency_ms DOUBLE""",
)
CLIENT_DECISIONS = _history_spec(
    "audit/client_decisions",
    "request_id",
    "request_id STRING, received_at TIMESTAMP, key STRING, is_refused BOOLEAN",
)
NONCE_DECISIONS = _history_spec(
    "audit/nonce_decisions", "request_id", CLIENT_DECISIONS.data
)
_ARRIVAL_DDL = "request_id STRING, received_at TIMESTAMP"
INGEST_STATE = TableSpec(
    "system/ingest_memory", f"{_ARRIVAL_DDL}, client STRING, used_nonce STRING"
)
CLIENT_STATE = TableSpec("system/client_memory", f"{_ARRIVAL_DDL}, key STRING")
NONCE_STATE = TableSpec("system/nonce_memory", f"{_ARRIVAL_DDL}, key STRING")
QUEUED_EVENTS = _history_spec(
    "system/queued_events",
    "file_name",
    "file_name STRING, state STRING, content BINARY, modified_at TIMESTAMP",
)
QUEUE_STATES = TableSpec(
    "system/queue_states",
    """file_name STRING, outcome STRING, reason STRING, attempts INT, next_state STRING,
    size_bytes BIGINT""",
    f"dedup_key STRING, {_LINEAGE_DDL}",
    key=("file_name",),
    keep_first=("created_at",),
)
# Each row signals the ingest stream to rescan the queue, starting from this file name.
QUEUE_REMINDERS = TableSpec(
    "system/queue_reminders", "file_name STRING", append_only=True, is_streamed=True
)
DEAD_LETTERS = _history_spec(
    "system/dead_letters",
    "file_name",
    "file_name STRING, reason STRING, attempts INT, size_bytes BIGINT, content BINARY",
)

# Tables maintained by streaming jobs

LIVE_ROSTER = _current(
    "live/roster",
    "user_id",
    """user_id STRING, name STRING, email STRING, contact_number STRING, status STRING,
    first_received_at TIMESTAMP, last_received_at TIMESTAMP""",
)
LIVE_SESSION_ATTENDANCE = _current(
    "live/session_attendance",
    "batch_id attendance_id",
    """batch_id BIGINT, attendance_id BIGINT, present_count BIGINT, absent_count BIGINT,
    late_count BIGINT, total_marked BIGINT, session_attendance_percentage DOUBLE""",
)
LIVE_STUDENT_STATUSES = TableSpec(
    "live/student_statuses",
    """batch_id BIGINT, session_id BIGINT, student_id BIGINT, is_present BOOLEAN,
    is_absent BOOLEAN, is_late BOOLEAN, is_marked BOOLEAN""",
    key=("batch_id", "session_id", "student_id"),
    looked_up_by=("batch_id", "session_id"),
)
LIVE_EVENT_COUNTS = _current(
    "live/hourly_event_counts",
    "hour_start event_name",
    "hour_start TIMESTAMP, event_name STRING, event_count BIGINT, late_count BIGINT",
)

# Requests for the fetcher

REPORT_CHUNKS = _history_spec(
    "system/report_chunks",
    "window_id chunk_number",
    "window_id BIGINT, chunk_number INT, org_id BIGINT, chunk_start DATE, chunk_end DATE",
)
ATTENDANCE_DAYS = _history_spec(
    "system/attendance_days",
    "window_id report_day",
    "window_id BIGINT, report_day DATE, org_id BIGINT, start_epoch BIGINT, end_epoch BIGINT",
)

# Predictions

DROPOUT_RISK = _current(
    "models/dropout_risk",
    "batch_id student_id",
    """batch_id BIGINT, student_id BIGINT, early_present INT, dropped BOOLEAN, is_test BOOLEAN,
    risk DOUBLE""",
)
TURNOUT_FORECAST = _current(
    "models/turnout_forecast",
    "batch_id session_id",
    """batch_id STRING, session_id STRING, class_date DATE, actual_present BIGINT,
    baseline_present DOUBLE, predicted_present DOUBLE""",
)
RECOMMENDATIONS = _current(
    "models/course_recommendations",
    "user_id rank",
    """user_id STRING, rank INT, bundle_id STRING, course_name STRING, score DOUBLE,
    because_of STRING""",
)

TABLES = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
