"""DuckDB SQL for the student and enrollment queries."""

from collections.abc import Callable

from cohortlake.queries.terms_sql import (
    LATEST_RECORD_ORDER,
    clean,
    clean_columns,
    parse_date,
    parse_day_first_date,
    epoch_to_timestamp,
    connected_components,
    to_integer,
    parse_iso_timestamp,
    cast_columns_to_int,
    number,
    unnest_objects,
    ok_responses,
    parse_json,
    phone,
    records,
    round2,
    with_ctes,
    extract_text,
    extract_text_columns,
    qualify_first_row,
    trim,
)


def _non_empty_field(path: str) -> str:
    return f"nullif({extract_text('record', path)}, '')"


def _non_empty_fields(names: str) -> str:
    return ", ".join(f"{_non_empty_field(name)} AS {name}" for name in names.split())


def _first_received_at(key: str) -> str:
    return (
        f"first(received_at) OVER (PARTITION BY {key} ORDER BY response_id, position)"
    )


def _format_columns(template: str, names: str) -> str:
    return ", ".join(f"{template.format(name)} AS {name}" for name in names.split())


BRONZE_STUDENTS = rf"""
    SELECT {_non_empty_fields("user_id name email contact_number contact_number_2")},
        {_non_empty_fields("contact_number_2_country_id contact_number_2_dial_code")},
        {_non_empty_fields("contact_number_country_id contact_number_dial_code")},
        {_non_empty_field("date")} AS registration_date,
        {_non_empty_field("formatted_date")} AS formatted_registration_date,
        CASE WHEN json_type(record, '$.is_archived') = 'BOOLEAN'
                THEN {_non_empty_field("is_archived")} = 'true'
            WHEN regexp_full_match({_non_empty_field("is_archived")}, '-?\d+')
                THEN try_cast({_non_empty_field("is_archived")} AS DOUBLE) != 0 END AS is_archived,
        {_non_empty_fields("parent_contact_number parent_contact_number_country_id")},
        {_non_empty_fields("parent_contact_number_dial_code parent_email parent_name")},
        {_non_empty_fields("registration_number role status")}, {_non_empty_field("time")} AS registration_time,
        {_non_empty_fields("user_username")},
        {_non_empty_field("customfield_data[19].field_value")} AS custom_phone_number,
        {_non_empty_field("customfield_data[9].field_value")} AS custom_age,
        {_non_empty_field("customfield_data[6].field_value")} AS custom_last_name,
        {_non_empty_field("customfield_data[0].field_value")} AS custom_user_name,
        {_first_received_at("user_id")} AS received_at
    FROM ({records("students")}) WHERE user_id IS NOT NULL {qualify_first_row("user_id", LATEST_RECORD_ORDER)}"""

_REGISTERED_AT = parse_date(
    trim("registration_date"),
    r"\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?",
    "%Y-%m-%dT%H:%M:%S",
)
SILVER_STUDENTS = f"""
    SELECT {trim("user_id")} AS user_id, {clean_columns("name")}, lower({clean("email")}) AS email,
        {phone("contact_number")} AS primary_contact_number,
        {phone("contact_number_2")} AS secondary_contact_number, {clean_columns("parent_name")},
        lower({clean("parent_email")}) AS parent_email,
        {phone("parent_contact_number")} AS parent_contact_number, {clean_columns("registration_number")},
        lower({clean("role")}) AS role, upper({clean("status")}) AS status, is_archived,
        coalesce({parse_day_first_date("registration_date")}, {_REGISTERED_AT}) AS registration_date,
        try_cast({to_integer("custom_age")} AS INT) AS age, {clean("custom_last_name")} AS last_name,
        coalesce({clean("custom_user_name")}, {clean("user_username")}) AS username,
        received_at AS source_updated_at
    FROM (FROM ({BRONZE_STUDENTS}) {qualify_first_row(trim("user_id"), "received_at DESC, user_id DESC")})"""

_VALID_STUDENT_PAGES = f"""
    FROM ({ok_responses("students")})
    WHERE len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements)"""
LIVE_ROSTER = f"""
    SELECT {_non_empty_fields("user_id name email contact_number status")},
        {_first_received_at("user_id")} AS first_received_at, received_at AS last_received_at
    FROM ({unnest_objects(_VALID_STUDENT_PAGES)})
    WHERE user_id IS NOT NULL {qualify_first_row("user_id", LATEST_RECORD_ORDER)}"""

STUDENT_GROUPS = with_ctes(
    "FROM ({})".format(
        connected_components(
            "SELECT user_id AS node FROM students",
            """SELECT x.user_id AS a, y.user_id AS b FROM students x JOIN students y USING (email)
            UNION SELECT x.user_id, y.user_id
            FROM students x JOIN students y USING (primary_contact_number)
            WHERE length(primary_contact_number) >= 7""",
            "user_id",
        )
    ),
    students=SILVER_STUDENTS,
)

_CLASS_DETAILS = """start_date end_date master_batch_id master_batch_name classusers_start_date
    classusers_end_date batch_status cu_status cu_state institution_bundle_id archived_at
    bundle_id"""
_MARK_TOTALS = ", ".join(
    f"{to_integer(extract_text('record', name))} AS {name}_count"
    for name in ("present", "absent", "late", "excused")
)
BRONZE_COURSE_ENROLLMENTS = f"""
    WITH roster AS ({BRONZE_STUDENTS})
    SELECT request_key AS user_id, {extract_text_columns("record", "class_id name email class_name")},
        {extract_text_columns("record", "tutor_name")},
        {to_integer(extract_text("record", "total_classes"))} AS total_classes, {_MARK_TOTALS},
        {extract_text_columns("record", _CLASS_DETAILS)}, received_at
    FROM ({records("course_enrollments")})
    WHERE class_id != '' AND request_key != 'NA'
        AND request_key IN (SELECT roster.user_id FROM roster)
    {qualify_first_row("request_key, class_id", LATEST_RECORD_ORDER)}"""

SILVER_COURSE_ENROLLMENTS = f"""
    SELECT * EXCLUDE (received_at) REPLACE (
        {trim("user_id")} AS user_id, {trim("class_id")} AS class_id,
        lower({clean("email")}) AS email, {clean_columns(f"name class_name tutor_name {_CLASS_DETAILS}")},
        {cast_columns_to_int("total_classes present_count absent_count late_count excused_count")}),
        received_at AS source_updated_at
    FROM (FROM ({BRONZE_COURSE_ENROLLMENTS})
          QUALIFY row_number() OVER (PARTITION BY {trim("user_id")}, {trim("class_id")}
              ORDER BY received_at DESC, user_id DESC, class_id DESC) = 1)"""

_REPORT_FIELDS = """enrollment_id enrollment_day user_id name email contact_number
    contact_number_country_id state registration_number learner_type enrollment_mode
    enrollment_status bundle_id bundle_name batch_ids batches product_type product_type_label
    platform_type enrollment_expiration_date shipping_details_json preferred_categories"""
BRONZE_ENROLLMENT_REPORTS = f"""
    SELECT {extract_text_columns("record", _REPORT_FIELDS)}, {_first_received_at("enrollment_id")} AS received_at
    FROM ({records("enrollment_reports")})
    WHERE enrollment_id IS NOT NULL {qualify_first_row("enrollment_id", LATEST_RECORD_ORDER)}"""

_CLEAN_REPORTS = f"""
    SELECT {trim("enrollment_id")} AS enrollment_id, {clean_columns("user_id name")},
        lower({clean("email")}) AS email, {phone("contact_number")} AS contact_number,
        {clean_columns("bundle_id")},
        {parse_day_first_date("enrollment_expiration_date")} AS enrollment_expiration_date,
        {parse_day_first_date("enrollment_day")} AS enrollment_day,
        {clean_columns("state registration_number learner_type enrollment_mode")},
        upper({clean("enrollment_status")}) AS enrollment_status,
        {clean_columns("bundle_name batch_ids product_type product_type_label platform_type")},
        {clean_columns("preferred_categories contact_number_country_id batches")},
        received_at AS source_updated_at
    FROM (FROM ({BRONZE_ENROLLMENT_REPORTS})
          {qualify_first_row(trim("enrollment_id"), "received_at DESC, enrollment_id DESC")})"""
SILVER_ENROLLMENT_REPORTS = (
    f"SELECT * EXCLUDE (contact_number_country_id, batches) FROM ({_CLEAN_REPORTS})"
)


def _purchase_fields(transform: Callable[[str], str], names: str) -> str:
    fields = ((name, extract_text("doc", f"payload.{name}")) for name in names.split())
    return ", ".join(f"{transform(expr)} AS {name}" for name, expr in fields)


def _positive_epoch_to_timestamp(text: str) -> str:
    return f"CASE WHEN {number(text)} > 0 THEN {epoch_to_timestamp(number(text))} END"


def _day(text: str) -> str:
    return f"({_positive_epoch_to_timestamp(text)})::DATE"


PURCHASES = f"""
    SELECT event_seq, received_at, {_purchase_fields(trim, "enrollment_id")}, {_purchase_fields(clean, "user_id name")},
        lower({clean(extract_text("doc", "payload.email"))}) AS email, {_purchase_fields(phone, "contact_number")},
        {_purchase_fields(clean, "bundle_id")}, {_purchase_fields(_day, "enrollment_expiration_date")},
        {_purchase_fields(clean, "role currency")}, {_purchase_fields(number, "discount")}, {_purchase_fields(clean, "course_name")},
        {_purchase_fields(number, "final_price")}, {_purchase_fields(clean, "portal_name")},
        {_purchase_fields(number, "original_price credits_applied")}, {_purchase_fields(_positive_epoch_to_timestamp, "enrollment_date")},
        {_purchase_fields(clean, "master_batch_id master_batch_name installment_name")},
        {_purchase_fields(number, "installment_amount")},
        {_purchase_fields(clean, "institution_bundle_id contact_number_dial_code")},
        {_purchase_fields(_day, "start_date end_date")},
        {parse_iso_timestamp(extract_text("doc", "event.event_ts"))} AS transaction_event_ts
    FROM (SELECT *, {parse_json("raw_payload")} AS doc FROM webhook_events)
    WHERE {extract_text("doc", "event.event")} = 'transaction.user_purchase_completed'
        AND enrollment_id IS NOT NULL"""

_LATEST_PURCHASES = f"""
    SELECT *, received_at AS source_updated_at FROM ({PURCHASES})
    {qualify_first_row("enrollment_id", "received_at DESC, event_seq DESC")}"""

_SHARED_COLUMNS = (
    "user_id name email contact_number bundle_id enrollment_expiration_date"
)
_REPORT_ONLY_COLUMNS = """enrollment_day state registration_number learner_type enrollment_mode
    enrollment_status bundle_name batch_ids product_type product_type_label platform_type
    preferred_categories contact_number_country_id batches"""
_PURCHASE_ONLY_COLUMNS = """role currency discount course_name final_price portal_name original_price
    credits_applied enrollment_date master_batch_id master_batch_name installment_name
    installment_amount institution_bundle_id contact_number_dial_code start_date end_date
    transaction_event_ts"""

_PREFER_PURCHASE_TEMPLATE = "if(p.event_seq IS NULL, r.{0}, p.{0})"
SILVER_ENROLLMENTS = f"""
    SELECT enrollment_id, {_format_columns(_PREFER_PURCHASE_TEMPLATE, _SHARED_COLUMNS)}, {_format_columns("r.{0}", _REPORT_ONLY_COLUMNS)},
        {_format_columns("p.{0}", _PURCHASE_ONLY_COLUMNS)}, r.enrollment_id IS NOT NULL AS has_enrollment_report,
        p.event_seq IS NOT NULL AS has_webhook_transaction,
        {_format_columns(_PREFER_PURCHASE_TEMPLATE, "source_updated_at")}
    FROM ({_CLEAN_REPORTS}) r FULL JOIN ({_LATEST_PURCHASES}) p USING (enrollment_id)"""

_MERGE_SHARED_TEMPLATE = """if(fresh.has_webhook_transaction OR stored.enrollment_id IS NULL,
    fresh.{0}, stored.{0})"""
_MERGE_FLAG_TEMPLATE = "coalesce(fresh.{0}, false) OR coalesce(stored.{0}, false)"
REFRESHED_ENROLLMENTS = with_ctes(
    f"""
    SELECT enrollment_id, {_format_columns(_MERGE_SHARED_TEMPLATE, _SHARED_COLUMNS)},
        {_format_columns("if(fresh.has_enrollment_report, fresh.{0}, stored.{0})", _REPORT_ONLY_COLUMNS)},
        {_format_columns("fresh.{0}", _PURCHASE_ONLY_COLUMNS)},
        {_format_columns(_MERGE_FLAG_TEMPLATE, "has_enrollment_report has_webhook_transaction")},
        {_format_columns(_MERGE_SHARED_TEMPLATE, "source_updated_at")}
    FROM fresh FULL JOIN stored USING (enrollment_id)""",
    early_pages="FROM api_pages WHERE received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'",
    early_events="FROM webhook_events WHERE received_at < TIMESTAMP '2026-07-01'",
    fresh=SILVER_ENROLLMENTS,
    stored=SILVER_ENROLLMENTS.replace("api_pages", "early_pages").replace(
        "webhook_events", "early_events"
    ),
)

SOURCE_CONFLICTS = with_ctes(
    " UNION ALL ".join(
        f"""SELECT enrollment_id, '{name}' AS column_name, r.{name}::VARCHAR AS report_value,
            p.{name}::VARCHAR AS purchase_value
        FROM r JOIN p USING (enrollment_id) WHERE r.{name} IS DISTINCT FROM p.{name}"""
        for name in _SHARED_COLUMNS.split()
    ),
    r=_CLEAN_REPORTS,
    p=_LATEST_PURCHASES,
)

MONTHLY_REVENUE = f"""
    SELECT date_trunc('month', enrollment_date + INTERVAL 330 MINUTE)::DATE AS month, bundle_id,
        currency, count(*) AS enrollment_count, count(DISTINCT user_id) AS student_count,
        count(*) - count(final_price) AS unpriced_count,
        coalesce(sum(final_price), 0) AS final_price_total,
        coalesce(sum(discount), 0) AS discount_total
    FROM ({_LATEST_PURCHASES}) GROUP BY 1, 2, 3"""

_PAID_AMOUNT = round2("coalesce(sum(amount), 0)")
INSTALLMENT_BALANCES = with_ctes(
    f"""
    SELECT enrollment_id, user_id, bundle_id, currency, final_price, count(*) AS installment_count,
        count(*) - count(amount) AS unpriced_count, {_PAID_AMOUNT} AS paid_amount,
        {round2(f"final_price - {_PAID_AMOUNT}")} AS balance, max(paid_at) AS last_paid_at
    FROM installments JOIN ({_LATEST_PURCHASES}) USING (enrollment_id)
    GROUP BY enrollment_id, user_id, bundle_id, currency, final_price""",
    installments=f"""
    SELECT enrollment_id, installment_amount AS amount,
        min(received_at) OVER (PARTITION BY enrollment_id, installment_name) AS paid_at
    FROM ({PURCHASES}) WHERE installment_name IS NOT NULL
    {qualify_first_row("enrollment_id, installment_name", "received_at DESC, event_seq DESC")}""",
)

DAILY_ACCESS = with_ctes(
    """
    SELECT bundle_id, day AS access_day, count(*) FILTER (today) AS student_count,
        count(*) FILTER (today AND NOT yesterday) AS gained_count,
        count(*) FILTER (yesterday AND NOT today) AS lost_count
    FROM students GROUP BY bundle_id, day""",
    kept=f"""
    SELECT bundle_id, user_id, coalesce(enrollment_day, enrollment_date::DATE) AS since,
        coalesce(enrollment_expiration_date, DATE '9999-12-31') AS expiry
    FROM ({SILVER_ENROLLMENTS})
    WHERE user_id IS NOT NULL AND bundle_id IS NOT NULL AND since IS NOT NULL
        AND enrollment_status IS DISTINCT FROM 'CANCELLED'""",
    students="""
    SELECT bundle_id, day, bool_or(day BETWEEN since AND expiry) AS today,
        bool_or(day - 1 BETWEEN since AND expiry) AS yesterday
    FROM kept, (SELECT DATE '2026-01-01' + range::INT AS day FROM range(273))
    GROUP BY bundle_id, user_id, day""",
)
