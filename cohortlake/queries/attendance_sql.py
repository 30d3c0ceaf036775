"""DuckDB reference SQL for the attendance queries."""

from cohortlake.queries.terms_sql import (
    clean_columns,
    parse_date,
    cast_columns_to_int,
    number,
    percentage,
    round2,
    text_if_matches,
    with_ctes,
    qualify_first_row,
    trim,
)

_DAY = parse_date("class_date", r"\d\d? [A-Za-z]{3} \d{4}", "%d %b %Y")
_START_TIME = f"""coalesce(try_strptime({text_if_matches("start_time", r"(0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]")},
    '%I:%M %p')::TIME, TIME '00:00')"""
_CONTENT_COLUMNS = """batch_id, student_id, attendance_id, class_id, class_day, start_time,
    attendance_status, student_batch_status, student_name, student_rating, batch_name, course_id,
    course_name, bundle_id, bundle_name, teacher_id, teacher_name, remarks"""
_HAS_KEYS = (
    "batch_id IS NOT NULL AND student_id IS NOT NULL AND attendance_id IS NOT NULL"
)
_IS_ACTIVE = f"coalesce({trim('student_batch_status')} = 'Active', false)"
_IS_MARKED = "attendance_status IN ('P', 'A', 'L', 'E', 'OL', 'NA')"
_COUNTS = f"""
    count(DISTINCT student_id) FILTER (attendance_status = 'P') AS present_count,
    count(DISTINCT student_id) FILTER (attendance_status = 'A') AS absent_count,
    count(DISTINCT student_id) FILTER (attendance_status = 'L') AS late_count,
    count(DISTINCT student_id) FILTER ({_IS_MARKED}) AS total_marked"""
_ATTENDANCE_PERCENTAGE = (
    f"{percentage('present_count', 'total_marked')} AS session_attendance_percentage"
)

_DATED_MARKS = f"SELECT *, {_DAY} AS class_day FROM attendance_marks"
_USABLE_MARKS = f"SELECT * FROM ({_DATED_MARKS}) WHERE class_day IS NOT NULL AND {_HAS_KEYS} AND {_IS_ACTIVE}"


def _filter_date_range(
    marks_sql: str, start: str = "2026-01-01", end: str = "2026-12-31"
) -> str:
    return f"SELECT * FROM ({marks_sql}) WHERE report_day BETWEEN '{start}' AND '{end}'"


def _first_value_exprs(columns: str) -> str:
    template = "first({0} ORDER BY mark_seq) FILTER ({0} IS NOT NULL)::VARCHAR AS {0}"
    return ", ".join(template.format(column) for column in columns.split())


def build_sessions_sql(marks_sql: str) -> str:
    """Build the SQL that aggregates usable marks into one row per batch and session."""
    return f"""
    SELECT batch_id::VARCHAR AS batch_id, attendance_id::VARCHAR AS session_id, batch_name,
        course_id, course_name,
        row_number() OVER (PARTITION BY batch_id ORDER BY starts, attendance_id)::INT
            AS session_number,
        class_date, class_date <= '2026-09-30' AS is_session_conducted,
        present_count, absent_count, late_count, total_marked, {_ATTENDANCE_PERCENTAGE}
    FROM (SELECT batch_id, attendance_id, {_first_value_exprs("batch_name course_id course_name")},
              first(class_day ORDER BY mark_seq) AS class_date, min(class_day + {_START_TIME}) AS starts,
              {_COUNTS}
          FROM ({marks_sql}) GROUP BY batch_id, attendance_id)"""


USABLE_MARKS_IN_WINDOW = _filter_date_range(_USABLE_MARKS)
BRONZE_SESSIONS = build_sessions_sql(USABLE_MARKS_IN_WINDOW)

BRONZE_BATCHES = with_ctes(
    f"""
    SELECT batch_id, DATE '2026-01-01' AS summary_window_start,
        DATE '2026-12-31' AS summary_window_end, rosters.* EXCLUDE (batch_id),
        first_class_date, last_class_date, first_class_attendance, last_class_attendance,
        coalesce(present, 0)::BIGINT AS total_present_marks,
        coalesce(absent, 0)::BIGINT AS total_absent_marks,
        {percentage("mean_present", "total_students_enrolled")} AS attendance_percentage,
        average_class_attendance, highest_class_attendance, lowest_class_attendance, average_rating,
        {percentage("last_class_attendance", "first_class_attendance")} AS retention_percentage,
        first_class_attendance - last_class_attendance AS attendance_drop
    FROM rosters JOIN planned USING (batch_id) LEFT JOIN conducted USING (batch_id)
        LEFT JOIN ratings USING (batch_id)""",
    kept=USABLE_MARKS_IN_WINDOW,
    sessions=build_sessions_sql("FROM kept"),
    rosters=f"""
        SELECT batch_id::VARCHAR AS batch_id, {_first_value_exprs("batch_name bundle_id bundle_name")},
            {_first_value_exprs("course_id course_name teacher_id teacher_name")},
            count(DISTINCT student_id) AS total_students_enrolled
        FROM kept GROUP BY batch_id""",
    planned="""
        SELECT batch_id, min(class_date) AS first_class_date, avg(present_count) AS mean_present,
            max(present_count) FILTER (session_number = 1) AS first_class_attendance
        FROM sessions GROUP BY batch_id""",
    conducted=f"""
        SELECT batch_id, max(class_date) AS last_class_date,
            arg_max(present_count, session_number) AS last_class_attendance,
            sum(present_count) AS present, sum(absent_count) AS absent,
            {round2("avg(present_count)")} AS average_class_attendance,
            max(present_count) AS highest_class_attendance,
            min(present_count) AS lowest_class_attendance
        FROM sessions WHERE is_session_conducted GROUP BY batch_id""",
    ratings=f"""
        SELECT batch_id::VARCHAR AS batch_id,
            {round2(f"avg(nullif({number('student_rating')}, 0))")} AS average_rating
        FROM (SELECT DISTINCT {_CONTENT_COLUMNS} FROM kept) GROUP BY batch_id""",
)

SILVER_SESSIONS = f"""
    SELECT * REPLACE ({clean_columns("batch_name course_id course_name")},
        {cast_columns_to_int("present_count absent_count late_count total_marked")})
    FROM ({BRONZE_SESSIONS})"""

SILVER_BATCHES = f"""
    SELECT * REPLACE (
        {clean_columns("batch_name bundle_id bundle_name course_id course_name teacher_id teacher_name")},
        {cast_columns_to_int("total_students_enrolled first_class_attendance last_class_attendance")},
        {cast_columns_to_int("total_present_marks total_absent_marks attendance_drop")},
        {cast_columns_to_int("highest_class_attendance lowest_class_attendance")})
    FROM ({BRONZE_BATCHES})"""

SESSIONS_AFTER_RERUN = f"""
    SELECT * EXCLUDE (run), min(run) OVER (PARTITION BY batch_id, session_id) AS first_run
    FROM (SELECT *, 1 AS run FROM ({build_sessions_sql(_filter_date_range(_USABLE_MARKS, end="2026-06-30"))})
          UNION ALL SELECT *, 2 FROM ({build_sessions_sql(_filter_date_range(_USABLE_MARKS, start="2026-04-01"))}))
    {qualify_first_row("batch_id, session_id", "run DESC")}"""

DROPPED_MARKS = f"""
    SELECT mark_seq, report_day, batch_id, student_id, attendance_id,
        CASE WHEN class_day IS NULL THEN 'bad_class_date'
            WHEN mark_seq > min(mark_seq) OVER (PARTITION BY {_CONTENT_COLUMNS}) THEN 'duplicate'
            WHEN NOT ({_HAS_KEYS}) THEN 'missing_key'
            WHEN NOT {_IS_ACTIVE} THEN 'inactive_student' END AS reason_code
    FROM ({_DATED_MARKS}) QUALIFY reason_code IS NOT NULL"""

_CODES = "coalesce(list_sort(list_distinct(list(attendance_status))), [])"

MARK_CONFLICTS = f"""
    SELECT student_id, attendance_id, count(*) AS mark_count, {_CODES} AS statuses
    FROM (SELECT DISTINCT {_CONTENT_COLUMNS} FROM ({_DATED_MARKS}) WHERE class_day IS NOT NULL AND {_HAS_KEYS})
    GROUP BY student_id, attendance_id HAVING count(*) > 1"""

CODE_GUARD = f"""
    SELECT *, CASE WHEN marks_read = 0 THEN 'empty' WHEN list_contains(codes_seen, 'P') THEN 'pass'
        ELSE 'fail' END AS verdict
    FROM (SELECT (SELECT count(*) FROM attendance_marks) AS marks_read, count(*) AS marks_kept,
              {_CODES} AS codes_seen
          FROM attendance_marks ANTI JOIN ({DROPPED_MARKS}) USING (mark_seq))"""

BATCH_PROGRESS = f"""
    SELECT batch_id, count(*) AS sessions_planned,
        count(*) FILTER (held_on <= '2026-09-30') AS sessions_conducted,
        sessions_planned - sessions_conducted AS sessions_remaining
    FROM (SELECT batch_id, arg_min(class_day, mark_seq) AS held_on FROM ({_USABLE_MARKS})
          GROUP BY batch_id, attendance_id)
    GROUP BY batch_id"""

LIVE_SESSION_COUNTS = f"""
    SELECT *, {_ATTENDANCE_PERCENTAGE}
    FROM (SELECT batch_id, attendance_id, {_COUNTS} FROM ({_USABLE_MARKS}) GROUP BY ALL)"""

NUMBERED_MARKS = with_ctes(
    """SELECT kept.batch_id, student_id, attendance_status, session_number, sessions.class_date,
        is_session_conducted, total_marked
    FROM kept JOIN sessions
        ON kept.batch_id::VARCHAR = sessions.batch_id AND attendance_id::VARCHAR = session_id""",
    kept=USABLE_MARKS_IN_WINDOW,
    sessions=build_sessions_sql("FROM kept"),
)

STUDENT_PROFILES = with_ctes(
    f"""
    SELECT batch_id, student_id, count(place) AS marked_sessions,
        count(*) FILTER (present) AS present_sessions,
        {percentage("present_sessions", "marked_sessions")} AS attendance_percentage,
        max(class_date) FILTER (present) AS last_present_date,
        coalesce(max(streak), 0) AS longest_absence_streak,
        coalesce(arg_max(streak, place), 0) AS current_absence_streak
    FROM (SELECT DISTINCT batch_id, student_id FROM marks)
        LEFT JOIN streaks USING (batch_id, student_id)
    GROUP BY batch_id, student_id""",
    marks=NUMBERED_MARKS,
    visits=f"""
        SELECT batch_id, student_id, class_date, bool_or(attendance_status = 'P') AS present,
            bool_or(attendance_status = 'A') AND NOT bool_or(attendance_status IN ('P', 'L'))
                AS missed,
            row_number() OVER (PARTITION BY batch_id, student_id ORDER BY session_number) AS place
        FROM marks WHERE is_session_conducted AND {_IS_MARKED}
        GROUP BY batch_id, student_id, session_number, class_date""",
    streaks="""
        SELECT *, place - max(if(missed, 0, place))
            OVER (PARTITION BY batch_id, student_id ORDER BY place) AS streak
        FROM visits""",
)

RETENTION_CURVE = with_ctes(
    f"""
    SELECT s.batch_id, s.session_number, s.class_date, s.present_count,
        {percentage("s.present_count", "opening.present_count")} AS retention_percentage,
        (SELECT count(DISTINCT student_id) FROM marks m
         WHERE m.batch_id::VARCHAR = s.batch_id AND m.session_number >= s.session_number
            AND m.is_session_conducted AND attendance_status = 'P') AS still_attending
    FROM sessions s JOIN sessions opening
        ON opening.batch_id = s.batch_id AND opening.session_number = 1
    WHERE s.is_session_conducted""",
    marks=NUMBERED_MARKS,
    sessions=BRONZE_SESSIONS,
)

EXACT_ACTIVE_STUDENTS = f"""
    SELECT bundle_id, date_trunc('month', class_day)::DATE AS month,
        count(DISTINCT student_id) AS active_students
    FROM ({_USABLE_MARKS}) WHERE bundle_id IS NOT NULL AND attendance_status IN ('P', 'L')
    GROUP BY CUBE (1, 2) HAVING count(*) > 0"""

TEACHER_LOAD = with_ctes(
    f"""
    SELECT teacher_id, month, count(*) AS session_count,
        count(*) FILTER (total_marked = 0) AS unmarked_sessions,
        count(DISTINCT batch_id) AS batch_count,
        len(list_distinct(flatten(list(attendees)))) AS students_reached,
        {percentage("sum(present_count)", "sum(total_marked)")} AS attendance_percentage,
        list_avg(flatten(list(ratings))) AS average_rating
    FROM sessions WHERE day <= '2026-09-30' GROUP BY teacher_id, month""",
    marks=f"SELECT {_CONTENT_COLUMNS}, min(mark_seq) AS mark_seq FROM ({USABLE_MARKS_IN_WINDOW}) GROUP BY ALL",
    sessions=f"""
    SELECT *, date_trunc('month', day)::DATE AS month
    FROM (SELECT batch_id, first(class_day ORDER BY mark_seq) AS day, {_COUNTS},
              first(teacher_id ORDER BY mark_seq) FILTER (teacher_id IS NOT NULL) AS teacher_id,
              list(if(attendance_status IN ('P', 'L'), student_id, NULL)) AS attendees,
              list(nullif({number("student_rating")}, 0)) AS ratings
          FROM marks GROUP BY batch_id, attendance_id)""",
)
