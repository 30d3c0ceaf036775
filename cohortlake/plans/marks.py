"""Validate and deduplicate attendance marks. A mark is one student's status in one session."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cohortlake.functions.keys import fingerprint
from cohortlake.functions.sql import first_matching_label, is_in, literal
from cohortlake.functions.text import trim
from cohortlake.functions.times import parse_date
from cohortlake.operators.frames import aggregate, checkpoint, project, union_all
from cohortlake.operators.joins import join_skewed_lookup, join, flag_candidate_rows

CLASS_DAY = parse_date("class_date", "d MMM yyyy")

# Ingestion metadata, which differs between duplicates of the same mark.
_LANDING_COLUMNS = ("mark_seq", "report_day", "received_at")

_FINGERPRINT_COLUMNS = ["_left", "_right"]


@dataclass(frozen=True)
class AttendanceRules:
    """Attendance report settings: status codes, student and rating filters, and the session key."""

    present: str = "P"
    absent: str = "A"
    late: str = "L"
    other_marked: tuple[str, ...] = ("E", "OL", "NA")
    active_statuses: tuple[str, ...] = ("Active",)
    zero_rating_is_missing: bool = True
    session_column: str = "attendance_id"

    def status_tests(self) -> dict[str, str]:
        """Return a SQL predicate per attendance category. Late counts as marked but not present."""
        codes = {
            "present": [self.present],
            "absent": [self.absent],
            "late": [self.late],
        }
        codes["marked"] = [self.present, self.absent, self.late, *self.other_marked]
        return {
            name: is_in("attendance_status", values) for name, values in codes.items()
        }


DEFAULT_RULES = AttendanceRules()


def filter_date_range(marks: DataFrame, start: date, end: date) -> DataFrame:
    """Return marks whose ``report_day`` is between ``start`` and ``end``, inclusive."""
    return marks.filter(f"report_day BETWEEN {literal(start)} AND {literal(end)}")


def describe_fallbacks(
    marks: DataFrame, rules: AttendanceRules = DEFAULT_RULES
) -> list[str]:
    """List the fallbacks for columns missing from the schema. Null values trigger no fallback."""
    fallbacks = {
        rules.session_column: "classes_stand_in_for_sessions",
        "student_batch_status": "all_students_count_as_active",
    }
    return [
        fallback
        for column, fallback in fallbacks.items()
        if column not in marks.columns
    ]


def _session_column(marks: DataFrame, rules: AttendanceRules) -> str:
    return rules.session_column if rules.session_column in marks.columns else "class_id"


def _rejection_conditions(marks: DataFrame, rules: AttendanceRules) -> dict[str, str]:
    """Map each row-level rejection reason to its SQL predicate, in order of precedence."""
    keys = ("batch_id", "student_id", _session_column(marks, rules))
    conditions = {
        "bad_class_date": f"{CLASS_DAY} IS NULL",
        "missing_key": " OR ".join(f"{key} IS NULL" for key in keys),
    }
    if "student_batch_status" in marks.columns:
        # Check the raw value first, since most statuses match without trimming.
        status_exprs = ("student_batch_status", trim("student_batch_status"))
        is_active = " OR ".join(
            is_in(status, rules.active_statuses) for status in status_exprs
        )
        conditions["inactive_student"] = f"NOT ({is_active})"
    return conditions


def _is_valid_expr(rejections: dict[str, str]) -> str:
    return " AND ".join(
        f"NOT ({condition})" for condition in reversed(rejections.values())
    )


def usable_marks(marks: DataFrame, rules: AttendanceRules = DEFAULT_RULES) -> DataFrame:
    """Return active students' marks with a valid date and non-null keys, adding ``session_id``.

    Duplicates are retained: nearly every metric counts distinct students, so deduplicating first
    would shuffle full rows unnecessarily.
    """
    valid_marks = marks.filter(_is_valid_expr(_rejection_conditions(marks, rules)))
    return project(valid_marks, "*", session_id=_session_column(marks, rules))


def find_unusable_marks(
    marks: DataFrame, rules: AttendanceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the marks rejected by :func:`usable_marks`, each with a ``reason_code``."""
    rejections = _rejection_conditions(marks, rules)
    return project(
        marks.filter(f"NOT ({_is_valid_expr(rejections)})"),
        "*",
        reason_code=first_matching_label(rejections),
    )


def with_parsed_date(marks: DataFrame) -> DataFrame:
    """Parse ``class_date`` from a string to a date."""
    return project(marks, "* EXCEPT (class_date)", class_date=CLASS_DAY)


def content_hashes(marks: DataFrame) -> dict[str, str]:
    """Return fingerprint expressions to apply after ``class_date`` has been parsed.

    Comparing fingerprints avoids shuffling names and remarks.
    """
    content_columns = (name for name in marks.columns if name not in _LANDING_COLUMNS)
    return dict(zip(_FINGERPRINT_COLUMNS, fingerprint(content_columns)))


def deduplicate_marks(marks: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and the lowest ``mark_seq`` for each distinct mark."""
    hashed = project(
        with_parsed_date(marks), "mark_seq", *columns, **content_hashes(marks)
    )
    deduplicated = aggregate(
        hashed, [*_FINGERPRINT_COLUMNS, *columns], mark_seq="min(mark_seq)"
    )
    return deduplicated.drop(*_FINGERPRINT_COLUMNS)


def _find_duplicate_marks(marks: DataFrame) -> DataFrame:
    """Return the ``mark_seq`` of every duplicate mark, excluding the first occurrence."""
    hashed = checkpoint(
        project(with_parsed_date(marks), "mark_seq", **content_hashes(marks))
    )
    groups = aggregate(
        hashed, _FINGERPRINT_COLUMNS, first="min(mark_seq)", copies="count(*)"
    )
    duplicates = join_skewed_lookup(
        hashed, groups.filter("copies > 1"), _FINGERPRINT_COLUMNS, "inner"
    )
    return project(duplicates.filter("mark_seq != first"), "mark_seq", is_repeat="true")


def split_marks(
    marks: DataFrame, rules: AttendanceRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split marks into valid, deduplicated rows and rejected rows with a ``reason_code``.

    Duplicates are detected by fingerprint. Only candidate duplicates are joined, on their unique
    ``mark_seq``. All other rows go from the scan to their output table without a shuffle.
    """
    rejections = _rejection_conditions(marks, rules)
    duplicates = checkpoint(_find_duplicate_marks(marks))
    flagged = flag_candidate_rows(marks, duplicates, "mark_seq")
    is_known_valid = f"NOT is_suspect AND {_is_valid_expr(rejections)}"
    reject_candidates = checkpoint(flagged.filter(f"NOT ({is_known_valid})"))
    duplicate_checked = join(
        reject_candidates.filter("is_suspect"), duplicates, "mark_seq", "left"
    )
    date_rejection, *other_rejections = rejections.items()
    classified = project(
        union_all([duplicate_checked, reject_candidates.filter("NOT is_suspect")]),
        *marks.columns,
        reason_code=first_matching_label(
            dict([date_rejection, ("duplicate", "is_repeat"), *other_rejections])
        ),
    )
    valid_marks = union_all(
        [flagged.filter(is_known_valid), classified.filter("reason_code IS NULL")]
    )
    return valid_marks.select(*marks.columns), classified.filter(
        "reason_code IS NOT NULL"
    )


def mark_conflicts(
    marks: DataFrame, rules: AttendanceRules = DEFAULT_RULES
) -> DataFrame:
    """Find students, active or not, with multiple distinct marks in the same session."""
    rejections = _rejection_conditions(marks.drop("student_batch_status"), rules)
    keys = ["student_id", _session_column(marks, rules)]
    status_counts = aggregate(
        deduplicate_marks(
            marks.filter(_is_valid_expr(rejections)), *keys, "attendance_status"
        ),
        [*keys, "attendance_status"],
        marks="count(*)",
    )
    # Each window partition has one row per status. Filtering on its total avoids collect_list
    # for the many student-session pairs without a conflict.
    total = f"sum(marks) OVER (PARTITION BY {', '.join(keys)})"
    conflicting = project(status_counts, "*", mark_count=total).filter("mark_count > 1")
    statuses = "sort_array(collect_list(attendance_status))"
    return aggregate(conflicting, [*keys, "mark_count"], statuses=statuses)


def code_guard(marks: DataFrame, rules: AttendanceRules = DEFAULT_RULES) -> DataFrame:
    """Return one row listing the status codes in valid marks and whether the present code occurs.

    Without this check, every session would silently score zero if the platform renamed its codes.
    """
    valid_marks = deduplicate_marks(usable_marks(marks, rules), "attendance_status")
    counts = aggregate(valid_marks, ["attendance_status"], kept="count(*)").unionByName(
        aggregate(marks, [], read="count(*)"), allowMissingColumns=True
    )
    totals = aggregate(
        counts,
        [],
        marks_read="sum(read)",
        marks_kept="coalesce(sum(kept), 0)",
        codes_seen="sort_array(collect_set(attendance_status))",
    )
    has_present = f"array_contains(codes_seen, {literal(rules.present)})"
    verdict = first_matching_label(
        {"empty": "marks_read = 0", "pass": has_present}, otherwise="fail"
    )
    return project(totals, "*", verdict=verdict)
