"""DuckDB SQL equivalents of the delivery, event log and retry queue queries.

Rate limiting and signature verification are omitted; their tests replay deliveries one at a time.
"""

from cohortlake.queries.terms_sql import (
    clean,
    to_integer,
    parse_iso_timestamp,
    parse_json,
    with_ctes,
    extract_text,
    trim,
    to_utc,
)


def _header(name: str) -> str:
    predicate = f"lambda h: lower(h.name) = '{name}' AND h.value IS NOT NULL"
    return f"list_filter(headers, {predicate})[1].value"


_VALIDATED_DELIVERIES = f"""
    SELECT *, CASE
        WHEN coalesce({_header("content-type")}, '') NOT ILIKE '%application/json%'
            THEN 'content_type_must_be_application_json'
        WHEN body_bytes = 0 THEN 'missing_body'
        WHEN body_bytes > 1048576 THEN 'payload_too_large'
        WHEN text IS NULL THEN 'invalid_utf8'
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN json_type(doc) != 'OBJECT' THEN 'json_body_must_be_object' END AS reason
    FROM (SELECT *, coalesce(octet_length(body), 0) AS body_bytes, try(decode(body)) AS text,
              {parse_json("text")} AS doc
          FROM webhook_deliveries)"""

DELIVERY_CHECKS = f"""
    SELECT request_id, reason IS NULL AS is_accepted,
        CASE WHEN reason IS NULL THEN 200 WHEN reason LIKE 'content_type%' THEN 415
            WHEN reason = 'payload_too_large' THEN 413 ELSE 400 END AS status_code,
        reason, body_bytes
    FROM ({_VALIDATED_DELIVERIES})"""


def _string_field(path: str) -> str:
    return f"if(json_type(doc, '$.{path}') = 'VARCHAR', {clean(extract_text('doc', path))}, NULL)"


def _first_valid_value(paths: str) -> str:
    candidate_exprs = (f"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')
                THEN {extract_text("doc", path)}
            WHEN json_type(doc, '$.{path}') = 'BOOLEAN'
                THEN if({extract_text("doc", path)} = 'true', 'True', 'False')
            ELSE {_string_field(path)} END""" for path in paths.split())
    return f"coalesce({', '.join(candidate_exprs)})"


_IDENTIFIED_EVENTS = f"""
    SELECT request_id, received_at,
        {_first_valid_value("event.event event.event_name event.type event event_name type")}
            AS event_name,
        coalesce({_first_valid_value("event_id id transaction_id order_id")},
            {_first_valid_value("event.event_id event.id event.transaction_id event.order_id")},
            event_name || ':' || {_string_field("event.event_ts")}) AS event_id,
        sha256(json_object('event_name', event_name,
            'event_ts', json_extract(doc, '$.event.event_ts'),
            'livemode', json_extract(doc, '$.event.livemode'),
            'payload', coalesce(json_extract(doc, '$.payload'), json_extract(doc, '$.data'), doc)
        )::VARCHAR) AS content,
        coalesce(event_id, content) AS dedup_key
    FROM ({_VALIDATED_DELIVERIES}) WHERE reason IS NULL"""

EVENT_IDENTITIES = (
    f"SELECT * EXCLUDE (received_at, content) FROM ({_IDENTIFIED_EVENTS})"
)

KEY_CONFLICTS = f"""
    SELECT dedup_key, request_id, received_at, event_name,
        first(request_id) OVER arrivals AS first_request_id,
        first(received_at) OVER arrivals AS first_received_at,
        first(event_name) OVER arrivals AS first_event_name
    FROM ({_IDENTIFIED_EVENTS})
    WINDOW arrivals AS (PARTITION BY dedup_key ORDER BY received_at, request_id)
    QUALIFY content != first(content) OVER arrivals"""

_IS_REGISTERED = (
    "coalesce(dedup_key IN (SELECT e.dedup_key FROM webhook_events e), false)"
)

DEDUPLICATED_EVENTS = f"""
    SELECT request_id, dedup_key,
        if(stored_request_id = request_id, 'stored', 'duplicate') AS outcome, stored_request_id
    FROM (SELECT *, CASE WHEN NOT {_IS_REGISTERED} THEN first(request_id)
              OVER (PARTITION BY dedup_key ORDER BY received_at, request_id)
              END AS stored_request_id
          FROM ({_IDENTIFIED_EVENTS}))"""

SHARED_SECRET_CHECKS = f"""
    SELECT request_id, sent = 'example-shared-token' AS is_allowed,
        CASE WHEN sent = '' THEN 'missing_secret' WHEN NOT is_allowed THEN 'wrong_secret' END
            AS reason
    FROM (SELECT *, coalesce({_header("x-webhook-secret")}, '') AS sent FROM webhook_deliveries)"""

NONCE_REPLAYS = with_ctes(
    """SELECT request_id, nonce, is_replay FROM judged
    UNION ALL SELECT request_id, nonce, false FROM uses WHERE nonce IS NULL""",
    uses=f"""
        SELECT request_id, epoch_us(received_at) AS micros,
            nullif({_header("x-webhook-nonce")}, '') AS nonce,
            row_number() OVER (PARTITION BY nonce ORDER BY received_at, request_id) AS place
        FROM webhook_deliveries""",
    judged="""
        SELECT request_id, nonce, place, false AS is_replay, micros AS remembered FROM uses
        WHERE place = 1 AND nonce IS NOT NULL
        UNION ALL
        SELECT u.request_id, u.nonce, u.place, micros - remembered <= 300000000,
            if(micros - remembered <= 300000000, remembered, micros)
        FROM judged j JOIN uses u ON u.nonce = j.nonce AND u.place = j.place + 1""",
)

_CLIENT_ADDRESS = (
    f"coalesce({_header('x-forwarded-for')}, nullif(remote_addr, ''), 'unknown')"
)
EXACT_CLIENT_COUNTS = f"""
    SELECT {trim(f"split_part({_CLIENT_ADDRESS}, ',', 1)")} AS client, count(*) AS deliveries
    FROM webhook_deliveries GROUP BY 1"""

_TIMESTAMPED_EVENTS = f"""
    SELECT *, {parse_iso_timestamp(extract_text("doc", "event.event_ts"))} AS happened_at
    FROM (SELECT *, {parse_json("raw_payload")} AS doc FROM webhook_events)"""

HOURLY_EVENT_COUNTS = f"""
    SELECT date_trunc('hour', coalesce(happened_at, received_at)) AS hour_start,
        coalesce({", ".join(map(_string_field, ["event.event", "event", "event_name", "type"]))},
            'unknown') AS event_name,
        count(*) AS event_count,
        count(*) FILTER (received_at > happened_at + INTERVAL 3600 SECOND) AS late_count
    FROM ({_TIMESTAMPED_EVENTS}) GROUP BY 1, 2"""

EXACT_EVENT_LAGS = f"""
    SELECT {extract_text("doc", "event.event")} AS event_name,
        date_trunc('month', received_at)::DATE AS month,
        list_sort(list((epoch_us(received_at) - epoch_us(happened_at)) / 1000000)) AS lags
    FROM ({_TIMESTAMPED_EVENTS}) WHERE event_name IS NOT NULL AND happened_at IS NOT NULL GROUP BY 1, 2"""

BACKFILLED_LOG = """
    SELECT event_seq, legacy_source_database, legacy_source_id, source, received_at, raw_payload,
        false AS is_new
    FROM webhook_events
    UNION ALL
    SELECT NULL, source_database, legacy_id, source, received_at, raw_payload, true
    FROM legacy_events ANTI JOIN webhook_events
        ON source_database = legacy_source_database AND legacy_id = legacy_source_id"""

_QUEUE_RECORDS = f"""
    SELECT *, octet_length(content) AS size_bytes,
        CASE WHEN size_bytes = 0 THEN 'empty_queue_file'
            WHEN line IS NULL THEN 'invalid_queue_encoding'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid_queue_json' END AS damage,
        coalesce({to_integer(extract_text("doc", "attempts"))}, 0)::INT AS tried,
        {extract_text("doc", "dedup_key")} AS dedup_key,
        dedup_key IS NOT NULL AND {extract_text("doc", "raw_payload")} IS NOT NULL
            AND {parse_iso_timestamp(extract_text("doc", "received_at"))} IS NOT NULL AS is_whole
    FROM (SELECT *, string_split(try(decode(content)), chr(10))[1] AS line, {parse_json("line")} AS doc
          FROM retry_queue)"""
_WITH_NEXT_STATE = """
    SELECT file_name, outcome, reason, attempts, CASE outcome WHEN 'dead_lettered' THEN 'failed'
        WHEN 'retry' THEN 'pending' ELSE 'archived' END AS next_state, size_bytes"""

REPLAY_OUTCOMES = f"""{_WITH_NEXT_STATE}
    FROM (SELECT *, CASE WHEN damage IS NULL THEN tried + (NOT is_whole)::INT END AS attempts,
              coalesce(damage, CASE WHEN NOT is_whole THEN 'database_insert_failed' END) AS reason,
              CASE WHEN damage IS NOT NULL OR NOT is_whole AND attempts >= 10 THEN 'dead_lettered'
                  WHEN NOT is_whole THEN 'retry'
                  WHEN {_IS_REGISTERED}
                      OR file_name > min(file_name) OVER (PARTITION BY is_whole, dedup_key)
                  THEN 'duplicate' ELSE 'stored' END AS outcome
          FROM ({_QUEUE_RECORDS})
          WHERE state = 'pending'
              OR state = 'processing' AND modified_at < TIMESTAMPTZ '2026-09-30 23:55:00+00')"""

OUTAGE_OUTCOMES = f"""{_WITH_NEXT_STATE}
    FROM (SELECT *, coalesce(damage, 'database_insert_failed') AS reason,
              if(damage IS NULL, greatest(tried + 1, least(tried + 3, 10)), NULL) AS attempts,
              if(attempts < 10, 'retry', 'dead_lettered') AS outcome
          FROM ({_QUEUE_RECORDS}) WHERE state = 'pending')"""

BACKLOG = """
    SELECT count(*) FILTER (state = 'pending') AS pending_files,
        count(*) FILTER (state = 'processing') AS processing_files,
        count(*) FILTER (state = 'failed') AS failed_files,
        count(*) FILTER (state = 'archived') AS archive_files,
        coalesce(sum(octet_length(content)) FILTER (state = 'pending'), 0)::BIGINT AS buffer_bytes
    FROM retry_queue"""

OLDEST_PENDING = f"""
    SELECT file_name, row_number() OVER (ORDER BY file_name)::INT AS position,
        octet_length(content) AS size_bytes, {to_utc("modified_at")} AS modified_at
    FROM retry_queue WHERE state = 'pending' QUALIFY position <= 100"""


def _content_hash(payload: str) -> str:
    return f"sha256(coalesce({parse_json(payload)}::VARCHAR, {payload}))"


LEGACY_PAYLOAD_CHANGES = f"""
    SELECT DISTINCT legacy_source_database, legacy_source_id,
        {_content_hash("stored.raw_payload")} AS stored_sha256,
        {_content_hash("legacy.raw_payload")} AS legacy_sha256
    FROM webhook_events stored JOIN legacy_events legacy
        ON source_database = legacy_source_database AND legacy_id = legacy_source_id
    WHERE stored_sha256 IS DISTINCT FROM legacy_sha256"""
