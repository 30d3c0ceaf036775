"""DuckDB reference SQL for the course, batch, class and session queries."""

from cohortlake.queries.terms_sql import (
    LATEST_RECORD_ORDER,
    canonical_id,
    clean,
    clean_columns,
    epoch_to_timestamp,
    connected_components,
    to_integer,
    cast_columns_to_int,
    number,
    unnest_objects,
    ok_responses,
    records,
    with_ctes,
    extract_text,
    extract_text_columns,
    qualify_first_row,
    trim,
)

_PROFILE_COLUMNS = """course_name tutors tutor_ids course_ids subject level language examination course_type
    course_division certificate course_sponsor course_title_sanskrit"""
_OFFER_COLUMNS = """number_of_lectures duration personas computer_based_assessment product_id sss_category
    viniyoga adhyayanam_category term_of_course position_in_funnel division"""

# Catalogue source fields whose names differ from the title-cased column name.
_IRREGULAR_FIELDS = {
    "bundle_id": "Bundle id",
    "tutor_ids": "Tutord Ids",
    "course_type": "Type",
    "catalogue_raw_status": "Status",
    "number_of_lectures": "Number of Lectures",
    "product_id": "Product ID",
    "sss_category": "SSS Category",
    "term_of_course": "Term of Course",
    "position_in_funnel": "Position in Funnel",
}


def _catalogue_field(column: str) -> str:
    field_name = _IRREGULAR_FIELDS.get(column, column.replace("_", " ").title())
    return extract_text("record", f'"{field_name}"') + f" AS {column}"


def _integer_field(json_expr: str, field_name: str) -> str:
    return to_integer(extract_text(json_expr, field_name))


LISTED_BATCHES = f"""
    SELECT response_id, position AS record_position, place::INT - 1 AS batch_position,
        {extract_text_columns("record", "bundle_id")},
        coalesce({trim(extract_text("record", "bundle_name"))}, '') AS bundle_name,
        {extract_text("batch", "class_id")} AS batch_id,
        coalesce({trim(extract_text("batch", "class_name"))}, '') AS batch_name,
        CASE right(request_key, 2) WHEN ':0' THEN 'Active' WHEN ':1' THEN 'Archived'
            WHEN ':3' THEN 'Completed' END AS batch_status,
        {_integer_field("batch", "start_date")} AS start_epoch,
        ({epoch_to_timestamp("start_epoch")})::DATE AS start_date,
        ({epoch_to_timestamp(_integer_field("batch", "end_date"))})::DATE AS end_date,
        {extract_text_columns("batch", "tutor_name tutor_id")},
        coalesce({_integer_field("batch", "admitted_students")}, 0) AS batch_enrollment_count
    FROM (SELECT *, unnest(batches) AS batch, generate_subscripts(batches, 1) AS place
          FROM (SELECT *, CASE WHEN json_type(record, '$.batch') = 'ARRAY'
                    THEN json_extract(record, '$.batch[*]') ELSE ['null'::JSON] END AS batches
                FROM ({records("batches")})))
    WHERE batch_status IS NOT NULL"""

_COURSE_COLUMNS = (
    f"bundle_id {_PROFILE_COLUMNS} catalogue_raw_status {_OFFER_COLUMNS}".split()
)
_COURSES = f"""
    SELECT {", ".join(map(_catalogue_field, _COURSE_COLUMNS))}, true AS is_catalogue_match
    FROM ({records("catalogue")}) WHERE bundle_id IS NOT NULL {qualify_first_row("bundle_id", LATEST_RECORD_ORDER)}"""

_LATEST_FIRST_ORDER = "response_id DESC, record_position DESC, batch_position DESC"


def _build_catalogue_sql(batch_filter: str, course_filter: str) -> str:
    status = trim("catalogue_raw_status")
    return with_ctes(
        f"""
        SELECT * EXCLUDE (response_id, record_position, batch_position, start_epoch)
        FROM (FROM listed UNION ALL BY NAME FROM unlisted)
        {qualify_first_row("batch_id, bundle_id", _LATEST_FIRST_ORDER)}""",
        courses=_COURSES,
        batches=f"SELECT * FROM ({LISTED_BATCHES}) WHERE {batch_filter}",
        joined=f"""
            SELECT * REPLACE (coalesce(is_catalogue_match, false) AS is_catalogue_match),
                CASE WHEN bundle_id IS NOT NULL THEN sum(batch_enrollment_count)
                    OVER (PARTITION BY bundle_id) END::BIGINT AS bundle_enrollment_count,
                bundle_id IS NULL OR row_number() OVER (PARTITION BY bundle_id ORDER BY
                    coalesce(start_epoch, 0) DESC, {number("batch_id")} DESC NULLS LAST,
                    {_LATEST_FIRST_ORDER}) = 1 AS is_latest_batch
            FROM batches LEFT JOIN courses USING (bundle_id)""",
        listed=f"""
            SELECT *, true AS has_batch, catalogue_raw_status AS catalogue_status,
                CASE WHEN NOT is_latest_batch THEN 'Completed'
                    WHEN {status} IN ('Completed', 'Ongoing', 'Upcoming') THEN {status}
                    ELSE '' END AS final_status
            FROM joined WHERE {course_filter}""",
        unlisted="""
            SELECT *, false AS has_batch, true AS is_latest_batch, 0 AS bundle_enrollment_count,
                course_name AS bundle_name, catalogue_raw_status AS catalogue_status,
                catalogue_raw_status AS final_status
            FROM courses ANTI JOIN listed USING (bundle_id)""",
    )


CATALOGUE_FILTERED_BY_NAME = _build_catalogue_sql(
    "batch_name NOT ILIKE '%test batch%'",
    "is_catalogue_match OR NOT regexp_matches(bundle_name, '(?i)test|demo|dummy|sample|smoke')",
)
CATALOGUE_FILTERED_BY_ID = _build_catalogue_sql(
    f"""batch_status IN ('Active', 'Completed') AND NOT coalesce({to_integer("batch_id")}
        IN (SELECT e.batch_id FROM excluded_batches e), false)""",
    "true",
)

BUILD_DIFFERENCES = f"""
    WITH c AS ({CATALOGUE_FILTERED_BY_ID}), m AS ({CATALOGUE_FILTERED_BY_NAME})
    SELECT coalesce(c.batch_id, m.batch_id) AS batch_id,
        coalesce(c.bundle_id, m.bundle_id) AS bundle_id,
        CASE WHEN m.has_batch IS NULL THEN 'only_catalogue'
            WHEN c.has_batch IS NULL THEN 'only_merge' ELSE 'changed' END AS difference,
        c.is_latest_batch AS catalogue_latest, m.is_latest_batch AS merge_latest,
        c.final_status AS catalogue_final_status, m.final_status AS merge_final_status,
        c.bundle_enrollment_count AS catalogue_enrollment,
        m.bundle_enrollment_count AS merge_enrollment
    FROM c FULL JOIN m
        ON c.batch_id IS NOT DISTINCT FROM m.batch_id
        AND c.bundle_id IS NOT DISTINCT FROM m.bundle_id
    WHERE catalogue_latest IS DISTINCT FROM merge_latest
        OR catalogue_final_status IS DISTINCT FROM merge_final_status
        OR catalogue_enrollment IS DISTINCT FROM merge_enrollment"""

SILVER_COURSES = f"""
    SELECT * EXCLUDE (catalogue_raw_status) REPLACE (
        {clean_columns("bundle_id bundle_name batch_id batch_name batch_status tutor_name tutor_id")},
        {clean_columns(f"{_PROFILE_COLUMNS} {_OFFER_COLUMNS} catalogue_status final_status")},
        {cast_columns_to_int("batch_enrollment_count bundle_enrollment_count")})
    FROM (SELECT coalesce({clean("batch_id")}, 'catalogue-only:' || {clean("bundle_id")})
              AS course_key, *
          FROM ({CATALOGUE_FILTERED_BY_NAME})
          WHERE batch_status IS DISTINCT FROM 'Archived' AND course_key IS NOT NULL
          {qualify_first_row("course_key", "bundle_id NULLS LAST, batch_id NULLS LAST")})"""

_ASSOCIATED_BATCHES = "associated_masterbatches"
_HAS_ASSOCIATED_BATCHES_ARRAY = (
    f"json_type(record, '$.{_ASSOCIATED_BATCHES}') = 'ARRAY'"
)

BRONZE_CLASS_LOOKUP = with_ctes(
    f"""
    SELECT request_key AS batch_id, {extract_text_columns("record", "class_id")}, bundle_id, bundle_name,
        batch_name, {extract_text_columns("record", "tutor_name tutor_id")},
        {_integer_field("record", "total_classes")} AS total_classes,
        {_integer_field("record", "completed")} AS completed_classes,
        {_integer_field("record", "cancelled")} AS cancelled_classes,
        {_integer_field("record", "num_users")} AS num_users,
        CASE WHEN {_HAS_ASSOCIATED_BATCHES_ARRAY}
            THEN coalesce(array_to_string({extract_text("record", f"{_ASSOCIATED_BATCHES}[*]")}, ','), '')
            ELSE {extract_text("record", _ASSOCIATED_BATCHES)} END AS {_ASSOCIATED_BATCHES},
        received_at
    FROM parents JOIN answers USING (request_key)
        LEFT JOIN (SELECT request_key, position, record FROM classes) USING (request_key)
    {qualify_first_row("request_key, class_id", "position DESC")}""",
    parents=f"""
        SELECT {canonical_id("batch_id")} AS request_key, bundle_id, bundle_name, batch_name
        FROM ({CATALOGUE_FILTERED_BY_ID}) {qualify_first_row("request_key", "bundle_id, bundle_name, batch_name")}""",
    answers=f"""
        SELECT request_key, received_at FROM ({ok_responses("classes")}) WHERE page = 1
        {qualify_first_row("request_key", "response_id DESC")}""",
    classes=records("classes"),
)

SILVER_CLASS_LOOKUP = f"""
    SELECT * EXCLUDE (received_at) REPLACE (
        {trim("batch_id")} AS batch_id, {trim("class_id")} AS class_id,
        {clean_columns(f"bundle_id bundle_name batch_name tutor_name tutor_id {_ASSOCIATED_BATCHES}")},
        {cast_columns_to_int("total_classes completed_classes cancelled_classes num_users")}),
        received_at AS source_updated_at
    FROM (FROM ({BRONZE_CLASS_LOOKUP}) WHERE class_id IS NOT NULL
          {qualify_first_row(f"{trim('batch_id')}, {trim('class_id')}", "class_id DESC")})"""

_CLASS_REQUESTS = f"""
    SELECT {canonical_id("class_id")} AS request_key, bundle_id, bundle_name
    FROM ({BRONZE_CLASS_LOOKUP}) {qualify_first_row("request_key", "bundle_id, bundle_name")}"""


def _build_class_sessions_sql(requests_sql: str, records_sql: str) -> str:
    integer_fields = (
        "class_date gmt_start_time gmt_end_time total present not_marked status".split()
    )
    return f"""
    WITH wanted AS ({requests_sql}), answered AS ({records_sql})
    SELECT session_id, {canonical_id(extract_text("record", "class_id"))} AS class_id,
        {extract_text_columns("record", "class_name")}, master_batch_id,
        {trim(extract_text("record", "master_batch_name"))} AS master_batch_name, bundle_id, bundle_name,
        ({epoch_to_timestamp("s.class_date + 19800")})::DATE AS class_date,
        total AS total_enrolled_at_session, present AS present_count,
        not_marked AS not_marked_count,
        printf('%.2f', 100 * present / nullif(total, 0))::DOUBLE AS attendance_pct,
        {extract_text_columns("record", "taken_by_name individual_batch_attendance")},
        {epoch_to_timestamp("gmt_start_time + 19800")} AS session_start_ist,
        {epoch_to_timestamp("gmt_end_time + 19800")} AS session_end_ist,
        printf('%.1f', (nullif(gmt_end_time, 0) - nullif(gmt_start_time, 0)) / 60)::DOUBLE
            AS session_duration_minutes,
        coalesce(status NOT IN (2, 3), true) AS is_session_conducted,
        row_number() OVER (PARTITION BY request_key, master_batch_id
            ORDER BY gmt_start_time NULLS LAST, response_id, position)::INT AS session_number,
        received_at
    FROM (SELECT *, {canonical_id(extract_text("record", "id"))} AS session_id,
              {canonical_id(extract_text("record", "master_batch_id"))} AS master_batch_id,
              {", ".join(f"{_integer_field('record', name)} AS {name}" for name in integer_fields)}
          FROM answered JOIN wanted USING (request_key)) s
    WHERE session_id IS NOT NULL {qualify_first_row("session_id", LATEST_RECORD_ORDER)}"""


BRONZE_CLASS_SESSIONS = _build_class_sessions_sql(_CLASS_REQUESTS, records("sessions"))

SILVER_CLASS_SESSIONS = f"""
    SELECT * EXCLUDE (received_at) REPLACE (
        {clean_columns("class_id class_name master_batch_id master_batch_name bundle_id bundle_name")},
        {clean_columns("taken_by_name individual_batch_attendance")},
        {cast_columns_to_int("total_enrolled_at_session present_count not_marked_count")}),
        received_at AS source_updated_at
    FROM ({BRONZE_CLASS_SESSIONS})"""

RESUMED_CLASS_SESSIONS = with_ctes(
    f"""
    SELECT * EXCLUDE (run) REPLACE (first(received_at) OVER runs AS received_at),
        first(run) OVER runs AS first_run
    FROM (SELECT *, 1 AS run FROM first_run UNION ALL SELECT *, 2 FROM second_run)
    WINDOW runs AS (PARTITION BY session_id ORDER BY run)
    {qualify_first_row("session_id", "run DESC")}""",
    early_pages="FROM api_pages WHERE received_at < TIMESTAMPTZ '2026-09-29 12:00:00+00'",
    all_parents=_CLASS_REQUESTS,
    first_run=_build_class_sessions_sql(
        "FROM all_parents", records("sessions").replace("api_pages", "early_pages")
    ),
    second_run=_build_class_sessions_sql(
        "FROM all_parents ANTI JOIN first_run ON request_key = class_id",
        records("sessions"),
    ),
)

CATALOGUE_VERSIONS = with_ctes(
    """
    SELECT bundle_id, row_number() OVER versions::INT AS version_number, payload_sha256,
        catalogue_status, received_at AS valid_from, lead(received_at) OVER versions AS valid_to
    FROM changes WINDOW versions AS (PARTITION BY bundle_id ORDER BY response_id)""",
    fetches=f"""
        SELECT {_catalogue_field("bundle_id")}, response_id, received_at,
            sha256(record::VARCHAR) AS payload_sha256,
            {extract_text("record", "Status")} AS catalogue_status
        FROM ({unnest_objects(ok_responses("catalogue"))}) WHERE bundle_id IS NOT NULL
        {qualify_first_row("bundle_id, response_id", "position DESC")}""",
    changes="""
        FROM fetches QUALIFY payload_sha256 IS DISTINCT FROM
            lag(payload_sha256) OVER (PARTITION BY bundle_id ORDER BY response_id)""",
)

_BATCH_LINKS = f"""
    SELECT {canonical_id("request_key")} AS a, {canonical_id("entry")} AS b
    FROM (SELECT request_key, unnest(list_append(CASE WHEN {_HAS_ASSOCIATED_BATCHES_ARRAY}
              THEN {extract_text("record", f"{_ASSOCIATED_BATCHES}[*]")}
              ELSE string_split({extract_text("record", _ASSOCIATED_BATCHES)}, ',') END, request_key)) AS entry
          FROM ({records("classes")}))"""
LINKED_BATCH_GROUPS = connected_components(
    f"SELECT DISTINCT b AS node FROM ({_BATCH_LINKS}) WHERE b IS NOT NULL",
    _BATCH_LINKS,
    "batch_id",
)

MISSING_CLASS_SESSIONS = with_ctes(
    """
    SELECT class_id, if(stored_sessions = 0, 'pending', 'partial') AS status, expected_sessions,
        stored_sessions,
        if(expected_sessions IS NULL, NULL, greatest(expected_sessions - stored_sessions, 0))
            AS missing_sessions,
        last_session_date, epoch(TIMESTAMP '2025-12-31 18:30:00')::BIGINT AS start_epoch,
        epoch(TIMESTAMP '2026-12-30 18:30:00')::BIGINT AS end_epoch
    FROM counted WHERE stored_sessions = 0 OR stored_sessions < expected_sessions""",
    announced=f"""
    SELECT {canonical_id("class_id")} AS class_id, max(total_classes) AS expected_sessions
    FROM ({BRONZE_CLASS_LOOKUP}) GROUP BY 1""",
    loaded=BRONZE_CLASS_SESSIONS,
    counted="""
    SELECT class_id, expected_sessions, count(session_id) AS stored_sessions,
        max(class_date) AS last_session_date
    FROM announced LEFT JOIN loaded USING (class_id)
    WHERE class_id IS NOT NULL GROUP BY class_id, expected_sessions""",
)
