"""Data quality checks for referential integrity, key uniqueness and cross-table reconciliation."""

from pyspark.sql import DataFrame

from cohortlake.functions.sql import first_matching_label, literal
from cohortlake.operators.frames import aggregate, project, union_all
from cohortlake.operators.joins import join
from cohortlake.warehouse.table import TableSpec


def _find_dangling_references(
    relation: str, references: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the non-null ids in ``references`` that are missing from ``targets``, with row counts.

    Both inputs must have a single column. References are aggregated before the anti join.
    """
    id_counts = aggregate(
        references.toDF("missing_id").dropna(), ["missing_id"], row_count="count(*)"
    )
    missing = join(
        id_counts, targets.toDF("missing_id").distinct(), "missing_id", "left_anti"
    )
    return project(missing, f"{literal(relation)} AS relation", "*")


def dangling_references(
    enrollments: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    course_enrollments: DataFrame,
    class_lookup: DataFrame,
    session_attendance: DataFrame,
) -> DataFrame:
    """Find foreign keys in Silver tables with no matching student, course, class or batch."""
    relations = {
        "enrollment_user": (enrollments, "user_id", students),
        "enrollment_bundle": (enrollments, "bundle_id", courses),
        "student_class": (course_enrollments, "class_id", class_lookup),
        "session_batch": (session_attendance, "batch_id", courses),
    }
    return union_all(
        _find_dangling_references(
            relation, source.select(column), target.select(column)
        )
        for relation, (source, column, target) in relations.items()
    )


def attendance_crosscheck(
    session_attendance: DataFrame, class_sessions: DataFrame
) -> DataFrame:
    """Reconcile each session's present count from the marks with the platform's reported total."""
    join_keys = ["batch_id", "session_id"]
    mark_totals = project(
        session_attendance, *join_keys, marks_present="present_count", in_marks="true"
    )
    platform_totals = project(
        class_sessions,
        "master_batch_id AS batch_id",
        "session_id",
        totals_present="present_count",
        in_totals="true",
    )
    verdict_conditions = {
        "marks_only": "in_totals IS NULL",
        "totals_only": "in_marks IS NULL",
        "agree": "marks_present = totals_present",
    }
    return project(
        join(mark_totals, platform_totals, join_keys, "full"),
        *join_keys,
        "marks_present",
        "totals_present",
        present_gap="CAST(totals_present AS BIGINT) - marks_present",
        verdict=first_matching_label(verdict_conditions, otherwise="differ"),
    )


def check_table_integrity(df: DataFrame, spec: TableSpec, runs: DataFrame) -> DataFrame:
    """Return one row counting a table's rows, duplicate keys and rows from unknown runs."""
    key_counts = aggregate(df, spec.key, copies="count(*)")
    metrics = [
        project(
            key_counts, stored="copies", repeated="if(copies > 1, 1, 0)", orphaned="0L"
        )
    ]
    if "pipeline_run_id" in spec.types:
        orphans = _find_dangling_references(
            spec.name, df.select("pipeline_run_id"), runs.select("run_id")
        )
        metrics.append(project(orphans, orphaned="row_count"))
    totals = aggregate(
        union_all(metrics),
        [],
        table_rows="coalesce(sum(stored), 0)",
        repeated_keys="coalesce(sum(repeated), 0)",
        rows_of_unknown_runs="coalesce(sum(orphaned), 0)",
    )
    return project(totals, f"{literal(spec.name)} AS table_name", "*")
