"""DuckDB SQL equivalents of the run ledger reports."""

from cohortlake.queries.terms_sql import (
    parse_json,
    with_ctes,
    extract_text,
    qualify_first_row,
    to_utc,
)

_RUNS = f"""SELECT DISTINCT * REPLACE ({to_utc("started_at")} AS started_at,
    {to_utc("finished_at")} AS finished_at) FROM job_runs"""
_SUMMARY_COLUMNS = """pipeline_name, run_id, status, started_at, finished_at, rows_read, rows_written,
    rows_rejected, error_category"""

STATUS_COUNTS = f"SELECT status, count(*) AS run_count FROM ({_RUNS}) GROUP BY status"

LATEST_RUNS = f"""
    SELECT {_SUMMARY_COLUMNS} FROM ({_RUNS}) {qualify_first_row("pipeline_name", "started_at DESC, run_id DESC")}"""

RECENT_RUNS = f"""
    SELECT {_SUMMARY_COLUMNS}, row_number() OVER (ORDER BY started_at DESC, run_id)::INT AS position
    FROM ({_RUNS}) QUALIFY position <= 50"""

CURRENT_CHECKPOINTS = f"""
    SELECT *, row_number() OVER (ORDER BY updated_at, job_name, partition_key) AS position
    FROM (SELECT component AS job_name,
              coalesce({extract_text(parse_json("details"), "partition_key")}, 'default') AS partition_key,
              {extract_text(parse_json("details"), "checkpoint")} AS checkpoint,
              {to_utc("occurred_at")} AS updated_at, run_id AS last_committed_run_id
          FROM run_events WHERE event_type = 'checkpoint_committed'
          {qualify_first_row("job_name, partition_key", "occurred_at DESC, audit_id DESC")})"""

_RUN_RULES = {
    "duplicate_key": "run_id IN (SELECT run_id FROM job_runs GROUP BY 1 HAVING count(*) > 1)",
    "missing_value": """run_type IS NULL OR rows_read IS NULL OR rows_written IS NULL
        OR rows_rejected IS NULL""",
    "negative_count": "rows_read < 0 OR rows_written < 0 OR rows_rejected < 0",
    "bad_status": "status NOT IN ('SCHEDULED', 'RUNNING', 'SUCCESS', 'FAILED', 'CANCELLED')",
    "bad_lifecycle": """status IN ('SCHEDULED', 'RUNNING') AND finished_at IS NOT NULL
        OR status IN ('SUCCESS', 'FAILED', 'CANCELLED') AND finished_at IS NULL""",
    "bad_hash": f"length({extract_text(parse_json('checkpoint_after'), 'file_sha256')}) != 64",
}
_EVENT_RULES = {
    "unknown_run": "run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM job_runs)",
    "bad_status": "status NOT IN ('INFO', 'SUCCESS', 'WARNING', 'FAILED')",
    "negative_count": "row_count < 0 OR duration_ms < 0",
}
_CHECKS = (("job_runs", "run_id", _RUN_RULES), ("run_events", "audit_id", _EVENT_RULES))
LEDGER_VIOLATIONS = " UNION ".join(
    f"""SELECT '{table}' AS table_name, {key}::VARCHAR AS row_key, '{rule}' AS rule
    FROM {table} WHERE {condition}"""
    for table, key, rules in _CHECKS
    for rule, condition in rules.items()
)

RECONCILED_COUNTS = f"""
    SELECT * EXCLUDE (finishes), CASE WHEN finishes = 0 THEN 'no_finish_event'
        WHEN reported_rows IS DISTINCT FROM rows_written THEN 'finish_mismatch'
        WHEN commit_count > 0 AND committed_rows IS DISTINCT FROM rows_written
            THEN 'commit_mismatch'
        ELSE 'ok' END AS verdict
    FROM (SELECT run_id, pipeline_name, rows_written,
              count(*) FILTER (event_type = 'checkpoint_committed') AS commit_count,
              coalesce(sum(row_count) FILTER (event_type = 'checkpoint_committed'), 0)::BIGINT
                  AS committed_rows,
              last(row_count ORDER BY audit_id) FILTER (event_type = 'job_finished')
                  AS reported_rows,
              count(*) FILTER (event_type = 'job_finished') AS finishes
          FROM ({_RUNS}) runs LEFT JOIN run_events USING (run_id)
          WHERE runs.status = 'SUCCESS' GROUP BY 1, 2, 3)"""

CONSECUTIVE_FAILURES = with_ctes(
    """
    SELECT arg_min(run_id, place) AS first_run_id, pipeline_name,
        min(started_at) AS first_failed_at, count(*) AS failed_runs,
        last(next_start ORDER BY place) AS recovered_at
    FROM ordered WHERE status = 'FAILED' GROUP BY pipeline_name, place - place_in_status""",
    ordered=f"""
        SELECT *, row_number() OVER job AS place, lead(started_at) OVER job AS next_start,
            row_number() OVER (PARTITION BY pipeline_name, status ORDER BY started_at, run_id)
                AS place_in_status
        FROM ({_RUNS}) WHERE status IN ('SUCCESS', 'FAILED')
        WINDOW job AS (PARTITION BY pipeline_name ORDER BY started_at, run_id)""",
)

REJECTED_ROWS_TREND = f"""
    SELECT *, rows_rejected / nullif(rows_read, 0) AS rejected_share,
        sum(rows_rejected) OVER (PARTITION BY pipeline_name ORDER BY run_day)::BIGINT
            AS rejected_to_date
    FROM (SELECT pipeline_name, started_at::DATE AS run_day, count(*) AS run_count,
              sum(if(rows_read > 0, rows_read, 0))::BIGINT AS rows_read,
              sum(if(rows_rejected > 0, rows_rejected, 0))::BIGINT AS rows_rejected
          FROM ({_RUNS}) GROUP BY 1, 2)"""

ABANDONED_RUNS = f"""
    SELECT run_id, pipeline_name, status, started_at,
        max(started_at) FILTER (status IN ('SUCCESS', 'FAILED', 'CANCELLED'))
            OVER (PARTITION BY pipeline_name) AS last_ended_run_started_at
    FROM ({_RUNS})
    QUALIFY status IN ('SCHEDULED', 'RUNNING') AND started_at < last_ended_run_started_at"""
