"""DuckDB SQL for the queries over raw API responses and planned requests."""

from cohortlake.queries.courses_sql import (
    BRONZE_CLASS_LOOKUP,
    BRONZE_CLASS_SESSIONS,
    CATALOGUE_FILTERED_BY_ID,
)
from cohortlake.queries.people_sql import BRONZE_STUDENTS
from cohortlake.queries.terms_sql import (
    ALL_RESOURCES,
    ERROR_CODE,
    HAS_CODE_200,
    canonical_id,
    clean,
    complete_listing_keys,
    parse_date,
    to_integer,
    build_pagination_ctes,
    unnest_objects,
    ok_responses,
    parse_json,
    record_key,
    records,
    with_ctes,
    extract_text,
    qualify_first_row,
    trim,
    to_utc,
)

RESPONSE_VERDICTS = f"""
    SELECT response_id, resource, judged[1] AS verdict, judged[2] AS reason
    FROM (SELECT *, CASE
            WHEN http_status IS NULL THEN ['retriable', 'no_answer']
            WHEN http_status = 429 OR http_status >= 500 THEN ['retriable', 'http_status']
            WHEN http_status != 200 THEN ['fatal', 'http_status']
            WHEN doc IS NULL THEN ['retriable', 'invalid_json']
            WHEN json_type(doc) != 'OBJECT' THEN ['fatal', 'not_object']
            WHEN {ERROR_CODE} = '6001' THEN ['fatal', 'invalid_parameters']
            WHEN {ERROR_CODE} = '6002' THEN ['fatal', 'authentication_failure']
            WHEN resource = 'enrollment_reports' AND NOT {HAS_CODE_200}
                THEN ['fatal', 'unexpected_code']
            ELSE ['ok'] END AS judged
          FROM (SELECT *, {parse_json("body")} AS doc FROM api_pages))"""

REQUEST_RELIABILITY = f"""
    SELECT resource, count(*) AS requests, sum(len(verdicts))::BIGINT AS attempts,
        count(*) FILTER (verdicts[1] = 'ok') AS answered_at_once,
        count(*) FILTER (list_position(verdicts, 'ok') > 1) AS answered_on_retry,
        count(*) FILTER ('ok' NOT IN verdicts AND verdicts[-1] = 'retriable') AS worth_retrying,
        count(*) FILTER ('ok' NOT IN verdicts AND verdicts[-1] = 'fatal') AS given_up
    FROM (SELECT resource, list(verdict ORDER BY response_id) AS verdicts
          FROM (SELECT *, count(*) FILTER (verdict != 'retriable') OVER (
                    PARTITION BY resource, request_key, page ORDER BY response_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended_before
                FROM ({RESPONSE_VERDICTS}) JOIN api_pages USING (response_id, resource))
          GROUP BY resource, request_key, page, ended_before)
    GROUP BY resource"""

FIELD_INVENTORY = f"""
    SELECT resource, member.key AS field_name,
        CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_kind,
        count(*) AS record_count, min(received_at) AS first_seen_at,
        max(received_at) AS last_seen_at
    FROM ({unnest_objects(ok_responses(ALL_RESOURCES))}), json_each(record) AS member GROUP BY 1, 2, 3"""

LISTING_VERDICTS = with_ctes(
    """
    SELECT resource, request_key, status, stop_page,
        (SELECT coalesce(sum(records), 0)::BIGINT FROM judged j
         WHERE (j.resource, j.request_key) = (s.resource, s.request_key)
            AND usable AND page <= stop_page) AS record_count,
        (SELECT count(*) FROM api_pages p
         WHERE (p.resource, p.request_key) = (s.resource, s.request_key)) AS responses
    FROM stops s""",
    **build_pagination_ctes(ALL_RESOURCES),
)

DISCOVERED_RECORDS = with_ctes(
    f"""
    SELECT response_id, position, list_path,
        sha256(json_normalize(record)::VARCHAR) AS payload_sha256
    FROM ({unnest_objects("FROM chosen")}) JOIN (SELECT response_id, list_path FROM chosen)
        USING (response_id)""",
    lists=f"""
        SELECT response_id, resource, request_key, received_at, node.id AS document_order,
            replace(node.fullkey[3:], '"', '') AS list_path,
            list_position(['$.courses', '$.data', '$.records', '$.result'], node.fullkey) AS rank,
            json_extract(node.value, '$[*]') AS elements
        FROM ({ok_responses(".*")}), json_tree(body) AS node
        WHERE node.type = 'ARRAY' AND node.fullkey NOT LIKE '%[%'""",
    chosen=f"""
        FROM lists
        WHERE len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements)
            AND (rank IS NOT NULL OR len(elements) > 0)
        {qualify_first_row("response_id", "rank NULLS LAST, document_order")}""",
)


def _coalesce_fields(json_expr: str, name: str, fallback_name: str) -> str:
    primary, fallback = (
        f"nullif({extract_text(json_expr, field)}, '')"
        for field in (name, fallback_name)
    )
    return f"coalesce({primary}, {fallback}) AS {name}"


RAW_BATCHES = f"""
    SELECT * EXCLUDE (raw_payload),
        {record_key("[bundle_id, master_batch_id, class_id]", "sha256(raw_payload)")} AS record_key,
        raw_payload
    FROM (SELECT response_id, position AS record_position, place::INT - 1 AS batch_position,
              {_coalesce_fields("record", "bundle_id", "bundleId")},
              {_coalesce_fields("record", "bundle_name", "bundleName")},
              {to_integer("regexp_extract(request_key, ':([^:]*)$', 1)")}::INT AS batch_status,
              {_coalesce_fields("batch", "class_id", "classId")},
              CASE WHEN json_type(batch, '$.classes[0]') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                  THEN {extract_text("batch", "classes[0]")}
                  ELSE {extract_text("batch", "classes[0][0]")} END AS master_batch_id,
              batch::VARCHAR AS raw_payload
          FROM (SELECT *, unnest(json_extract(record, '$.batch[*]')) AS batch,
                    generate_subscripts(json_extract(record, '$.batch[*]'), 1) AS place
                FROM ({records("batches")}))
          WHERE json_type(batch) = 'OBJECT')"""

_KEY_PARTS = f"""CASE resource
    WHEN 'catalogue' THEN [{extract_text("record", '"Bundle id"')}]
    WHEN 'batches' THEN [request_key, {extract_text("record", "bundle_id")}]
    WHEN 'sessions' THEN [{extract_text("record", "id")}]
    WHEN 'students' THEN [{extract_text("record", "user_id")}]
    WHEN 'enrollment_reports' THEN [{extract_text("record", "enrollment_id")}]
    ELSE [request_key, {extract_text("record", "class_id")}] END"""
_VERSIONS = f"""
    SELECT resource, {record_key("parts", "payload_sha256")} AS record_key, payload_sha256,
        min(response_id) AS response_id, arg_min(received_at, response_id) AS received_at,
        any_value(record) AS record
    FROM (SELECT *, {_KEY_PARTS} AS parts, sha256(record::VARCHAR) AS payload_sha256
          FROM ({unnest_objects(ok_responses(ALL_RESOURCES))}))
    GROUP BY 1, 2, 3"""

RAW_VERSIONS = f"SELECT * EXCLUDE (record) FROM ({_VERSIONS})"

FIELD_CHANGES = with_ctes(
    """
    SELECT *, CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
        ELSE 'changed' END AS change
    FROM compared WHERE old_value IS DISTINCT FROM new_value""",
    steps=f"""
    SELECT resource, record_key, response_id, received_at AS changed_at,
        lag(payload_sha256) OVER history AS old_sha256, payload_sha256 AS new_sha256,
        lag(record) OVER history AS old_record, record AS new_record
    FROM ({_VERSIONS})
    WINDOW history AS (PARTITION BY resource, record_key ORDER BY response_id, payload_sha256)
    QUALIFY old_sha256 IS NOT NULL""",
    named="""
    SELECT *, '/' || replace(replace(field_name, '~', '~0'), '/', '~1') AS pointer
    FROM steps, unnest(list_distinct(json_keys(old_record) || json_keys(new_record)))
        AS fields(field_name)""",
    compared="""
    SELECT * EXCLUDE (old_record, new_record, pointer),
        json_extract(old_record, pointer)::VARCHAR AS old_value,
        json_extract(new_record, pointer)::VARCHAR AS new_value
    FROM named""",
)

VERSION_GROWTH = f"""
    SELECT resource, count(*) AS bronze_versions, count(DISTINCT record_key) AS record_keys,
        max(received_at) AS latest_collection
    FROM ({RAW_VERSIONS}) GROUP BY resource"""

_NATURAL_KEY = f"{record_key(_KEY_PARTS, 'NULL')} AS record_key"
VANISHED_RECORDS = with_ctes(
    """
    SELECT resource, record_key, request_key,
        CASE WHEN status != 'complete' THEN 'unconfirmed'
            WHEN EXISTS (FROM judged j WHERE j.resource = gone.resource
                AND j.request_key = gone.request_key AND j.page <= stop_page
                AND j.response_id > last_response_id) THEN 'removed'
            ELSE 'ignored' END AS status,
        responses, first_seen_at, last_seen_at, last_response_id
    FROM gone JOIN stops USING (resource, request_key)""",
    **build_pagination_ctes(ALL_RESOURCES),
    ever=f"SELECT *, {_NATURAL_KEY} FROM ({unnest_objects(ok_responses(ALL_RESOURCES))})",
    listed=f"SELECT resource, {_NATURAL_KEY} FROM ({records(ALL_RESOURCES)})",
    gone="""
    SELECT resource, record_key, arg_max(request_key, response_id) AS request_key,
        count(DISTINCT response_id) AS responses, max(response_id) AS last_response_id,
        arg_min(received_at, response_id) AS first_seen_at,
        arg_max(received_at, response_id) AS last_seen_at
    FROM ever ANTI JOIN listed USING (resource, record_key)
    WHERE record_key IS NOT NULL GROUP BY resource, record_key""",
)

PENDING_REQUESTS = with_ctes(
    """
    SELECT resource, request_key, count(response_id) AS responses
    FROM pending LEFT JOIN api_pages USING (resource, request_key)
    WHERE request_key IS NOT NULL GROUP BY 1, 2""",
    lookup=BRONZE_CLASS_LOOKUP,
    batches_left=f"""SELECT {canonical_id("batch_id")} AS request_key FROM ({CATALOGUE_FILTERED_BY_ID})
        EXCEPT SELECT batch_id FROM lookup""",
    classes_left=f"""SELECT {canonical_id("class_id")} AS request_key FROM lookup
        EXCEPT SELECT class_id FROM ({BRONZE_CLASS_SESSIONS})""",
    students_left=f"""SELECT user_id AS request_key FROM ({BRONZE_STUDENTS}) WHERE user_id != 'NA'
        EXCEPT FROM ({complete_listing_keys("course_enrollments")})""",
    pending="""SELECT 'classes' AS resource, * FROM batches_left
        UNION ALL SELECT 'sessions', * FROM classes_left
        UNION ALL SELECT 'course_enrollments', * FROM students_left""",
)


def _parse_report_date(column: str) -> str:
    return parse_date(trim(column), r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y")


def _parse_attendance_date(column: str) -> str:
    return parse_date(clean(column), r"\d{4}-\d\d-\d\d", "%Y-%m-%d")


REPORT_CHUNKS = f"""
    SELECT window_id, ((day - first_day) // days + 1)::INT AS chunk_number, org_id,
        min(day) AS chunk_start, max(day) AS chunk_end
    FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
          FROM (SELECT *, {_parse_report_date("start_date")} AS first_day,
                    {_parse_report_date("end_date")} AS last_day, coalesce(chunk_days, 30) AS days
                FROM collection_windows WHERE job_name = 'enrollment_reports' AND days >= 1))
    GROUP BY 1, 2, 3"""

ATTENDANCE_DAYS = f"""
    SELECT window_id, day::DATE AS report_day, org_id, epoch(day)::BIGINT - 19800 AS start_epoch,
        start_epoch + 86399 AS end_epoch
    FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day
          FROM (SELECT *,
                    CASE WHEN {clean("end_date")} IS NOT NULL THEN {_parse_attendance_date("end_date")}
                        ELSE ({to_utc("requested_at")} + INTERVAL 330 MINUTE)::DATE - 1
                        END AS last_day,
                    CASE WHEN {clean("start_date")} IS NOT NULL THEN {_parse_attendance_date("start_date")}
                        WHEN coalesce(lookback_days, 1) BETWEEN 1 AND 3650
                        THEN last_day - (coalesce(lookback_days, 1) - 1) END AS first_day
                FROM collection_windows WHERE job_name = 'attendance'))"""

_REQUEST_KEY_PART_TEMPLATE = (
    r"regexp_extract(request_key, '^([^:]*):(.*)\.\.(.*)$', {})"
)
_FIRST_COVERED, _LAST_COVERED = (
    parse_date(_REQUEST_KEY_PART_TEMPLATE.format(group), r"\d\d-\d\d-\d{4}", "%d-%m-%Y")
    for group in (2, 3)
)
MISSING_CHUNKS = with_ctes(
    """
    SELECT window_id, chunk_number, org_id, chunk_start, chunk_end, request_key,
        if(responses = 0, 'never_fetched', 'incomplete') AS status, responses,
        (count(*) FILTER (is_missing))::INT AS missing_days,
        min(day) FILTER (is_missing) AS first_missing_day
    FROM (SELECT *, NOT EXISTS (FROM fetched WHERE org = org_id::VARCHAR
                                    AND day BETWEEN since AND up_to) AS is_missing
          FROM days)
    GROUP BY window_id, chunk_number, org_id, chunk_start, chunk_end, request_key, responses""",
    fetched=f"""
    SELECT request_key, {_REQUEST_KEY_PART_TEMPLATE.format(1)} AS org, {_FIRST_COVERED} AS since,
        {_LAST_COVERED} AS up_to
    FROM ({complete_listing_keys("enrollment_reports")})""",
    keyed=f"""
    SELECT *, org_id || ':' || strftime(chunk_start, '%d-%m-%Y') || '..'
        || strftime(chunk_end, '%d-%m-%Y') AS request_key
    FROM ({REPORT_CHUNKS})""",
    days="""
    SELECT *, chunk_start + unnest(range(chunk_end - chunk_start + 1))::INT AS day,
        (SELECT count(*) FROM api_pages p
         WHERE p.resource = 'enrollment_reports' AND p.request_key = keyed.request_key) AS responses
    FROM keyed ANTI JOIN fetched USING (request_key)""",
)
