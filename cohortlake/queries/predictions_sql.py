"""DuckDB SQL for the prediction query columns that can be computed exactly, without a model."""

from cohortlake.queries.attendance_sql import BRONZE_SESSIONS, NUMBERED_MARKS
from cohortlake.queries.terms_sql import with_ctes

DROPOUT_EXAMPLES = with_ctes(
    """
    SELECT batch_id, student_id,
        count(DISTINCT rank) FILTER (rank <= 5 AND attendance_status = 'P')::INT AS early_present,
        count(*) FILTER (rank > total - 3 AND attendance_status IN ('P', 'L')) = 0 AS dropped,
        student_id % 5 = 0 AS is_test
    FROM marks LEFT JOIN held USING (batch_id, session_number)
    WHERE batch_id IN (SELECT batch_id FROM held WHERE total >= 10)
    GROUP BY batch_id, student_id""",
    marks=NUMBERED_MARKS,
    held="""
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY session_number) AS rank,
            count(*) OVER (PARTITION BY batch_id) AS total
        FROM (SELECT DISTINCT batch_id, session_number FROM marks
              WHERE is_session_conducted AND total_marked > 0)""",
)

SESSIONS_TO_FORECAST = with_ctes(
    """
    SELECT batch_id, session_id, class_date,
        CASE WHEN total_marked > 0 THEN present_count END AS actual_present, baseline_present
    FROM sessions JOIN history USING (batch_id) WHERE class_date > '2026-07-31'""",
    sessions=BRONZE_SESSIONS,
    history="""
        SELECT batch_id, avg(present_count) AS baseline_present FROM sessions
        WHERE class_date <= '2026-07-31' AND total_marked > 0 GROUP BY 1 HAVING count(*) >= 3""",
)
