"""DuckDB SQL equivalents of the queries that combine multiple Silver tables."""

from cohortlake.queries.attendance_sql import (
    BRONZE_BATCHES,
    BRONZE_SESSIONS,
    USABLE_MARKS_IN_WINDOW,
    SILVER_BATCHES,
    SILVER_SESSIONS,
)
from cohortlake.queries.courses_sql import (
    SILVER_CLASS_LOOKUP,
    SILVER_CLASS_SESSIONS,
    SILVER_COURSES,
)
from cohortlake.queries.people_sql import (
    SILVER_COURSE_ENROLLMENTS,
    SILVER_ENROLLMENTS,
    SILVER_STUDENTS,
)
from cohortlake.queries.terms_sql import with_ctes

_FOREIGN_KEYS = (
    ("enrollment_user", "enrollments", "user_id", "students"),
    ("enrollment_bundle", "enrollments", "bundle_id", "silver_courses"),
    ("student_class", "class_totals", "class_id", "lookup"),
    ("session_batch", "silver_sessions", "batch_id", "silver_courses"),
)
DANGLING_REFERENCES = with_ctes(
    " UNION ALL ".join(
        f"""SELECT '{relation}' AS relation, {column} AS missing_id, count(*) AS row_count
        FROM {source} ANTI JOIN {target} USING ({column}) WHERE {column} IS NOT NULL GROUP BY 2"""
        for relation, source, column, target in _FOREIGN_KEYS
    ),
    enrollments=SILVER_ENROLLMENTS,
    students=SILVER_STUDENTS,
    silver_courses=SILVER_COURSES,
    class_totals=SILVER_COURSE_ENROLLMENTS,
    lookup=SILVER_CLASS_LOOKUP,
    silver_sessions=SILVER_SESSIONS,
)

ATTENDANCE_CROSSCHECK = f"""
    WITH m AS ({SILVER_SESSIONS}), t AS ({SILVER_CLASS_SESSIONS})
    SELECT coalesce(m.batch_id, t.master_batch_id) AS batch_id,
        coalesce(m.session_id, t.session_id) AS session_id, m.present_count AS marks_present,
        t.present_count AS totals_present, totals_present::BIGINT - marks_present AS present_gap,
        CASE WHEN t.session_id IS NULL THEN 'marks_only' WHEN m.session_id IS NULL
            THEN 'totals_only' WHEN present_gap = 0 THEN 'agree' ELSE 'differ' END AS verdict
    FROM m FULL JOIN t ON m.session_id = t.session_id AND m.batch_id = t.master_batch_id"""

BUNDLE_SCORECARD = with_ctes(
    """
    SELECT *,
        (SELECT count(*) FROM e WHERE e.bundle_id = b.bundle_id) AS enrollment_count,
        (SELECT count(*) FROM e WHERE e.bundle_id = b.bundle_id AND has_webhook_transaction)
            AS purchase_count,
        (SELECT coalesce(sum(total_present_marks), 0)::BIGINT FROM a
         WHERE a.bundle_id = b.bundle_id) AS present_marks,
        (SELECT coalesce(sum(total_absent_marks), 0)::BIGINT FROM a
         WHERE a.bundle_id = b.bundle_id) AS absent_marks,
        (SELECT avg(retention_percentage) FROM a WHERE a.bundle_id = b.bundle_id) AS mean_retention
    FROM b""",
    b=f"""SELECT bundle_id, min(bundle_name) AS bundle_name, count(batch_id) AS batch_count
        FROM ({SILVER_COURSES}) WHERE bundle_id IS NOT NULL GROUP BY bundle_id""",
    e=SILVER_ENROLLMENTS,
    a=SILVER_BATCHES,
)

STUDENT_OVERVIEW = with_ctes(
    """
    SELECT user_id, name, email, enrolled.*, attended.*
    FROM s,
        (SELECT count(*) AS enrollment_count,
             count(*) FILTER (has_webhook_transaction) AS purchase_count,
             count(DISTINCT bundle_id) AS bundle_count,
             min(coalesce(enrollment_day, enrollment_date::DATE)) AS first_enrolled_on
         FROM e WHERE e.user_id = s.user_id) enrolled,
        (SELECT count(*) AS class_count, coalesce(sum(present_count), 0)::BIGINT AS present_count,
             coalesce(sum(absent_count), 0)::BIGINT AS absent_count
         FROM c WHERE c.user_id = s.user_id) attended""",
    s=SILVER_STUDENTS,
    e=SILVER_ENROLLMENTS,
    c=SILVER_COURSE_ENROLLMENTS,
)

ATTENDANCE_WITHOUT_ENROLLMENT = with_ctes(
    """
    SELECT batch_id, student_id, bundle_id, max(held) AS enrollment_count,
        count(*) AS attended_sessions, count(*) FILTER (covering = 0) AS uncovered_sessions,
        min(class_date) FILTER (covering = 0) AS first_uncovered_on,
        max(class_date) FILTER (covering = 0) AS last_uncovered_on
    FROM checked GROUP BY batch_id, student_id, bundle_id HAVING uncovered_sessions > 0""",
    visits=f"""
    SELECT DISTINCT batch_id::VARCHAR AS batch_id, attendance_id::VARCHAR AS session_id,
        student_id::VARCHAR AS student_id
    FROM ({USABLE_MARKS_IN_WINDOW}) WHERE attendance_status IN ('P', 'L')""",
    held_sessions=f"""
    SELECT batch_id, session_id, class_date, bundle_id
    FROM ({BRONZE_SESSIONS}) JOIN ({BRONZE_BATCHES}) USING (batch_id)
    WHERE is_session_conducted AND bundle_id IS NOT NULL""",
    enrolled=f"""
    SELECT user_id AS student_id, bundle_id, enrollment_id, enrollment_status,
        coalesce(enrollment_day, enrollment_date::DATE) AS since,
        coalesce(enrollment_expiration_date, DATE '9999-12-31') AS expiry
    FROM ({SILVER_ENROLLMENTS})""",
    checked="""
    SELECT batch_id, student_id, bundle_id, session_id, class_date, count(enrollment_id) AS held,
        count(*) FILTER (class_date BETWEEN since AND expiry
            AND enrollment_status IS DISTINCT FROM 'CANCELLED') AS covering
    FROM visits JOIN held_sessions USING (batch_id, session_id)
        LEFT JOIN enrolled USING (student_id, bundle_id)
    GROUP BY batch_id, student_id, bundle_id, session_id, class_date""",
)
