"""Course-level and student-level summaries built from multiple Silver tables.

Each source is aggregated to the target grain before the join, which prevents double counting and
keeps popular courses from becoming hot keys.
"""

from pyspark.sql import DataFrame

from cohortlake.functions.times import timestamp_to_date
from cohortlake.operators.frames import aggregate
from cohortlake.operators.joins import join

_ENROLLMENT_COUNTS = {
    "enrollment_count": "count(*)",
    "purchase_count": "count_if(has_webhook_transaction)",
}


def _join_summaries(base: DataFrame, join_key: str, *summaries: DataFrame) -> DataFrame:
    """Left-join summaries to ``base`` and fill null bigint counts and sums with zero."""
    for summary in summaries:
        base = join(base, summary, join_key, "left")
    return base.fillna(0, [name for name, dtype in base.dtypes if dtype == "bigint"])


def bundle_scorecard(
    courses: DataFrame, enrollments: DataFrame, batch_attendance: DataFrame
) -> DataFrame:
    """Summarize batches, enrollments, purchases, attendance marks and mean retention per course."""
    bundles = aggregate(
        courses.filter("bundle_id IS NOT NULL"),
        ["bundle_id"],
        bundle_name="min(bundle_name)",
        batch_count="count(batch_id)",
    )
    attendance_summary = aggregate(
        batch_attendance,
        ["bundle_id"],
        present_marks="sum(total_present_marks)",
        absent_marks="sum(total_absent_marks)",
        mean_retention="avg(retention_percentage)",
    )
    enrollment_summary = aggregate(enrollments, ["bundle_id"], **_ENROLLMENT_COUNTS)
    return _join_summaries(bundles, "bundle_id", enrollment_summary, attendance_summary)


def student_overview(
    students: DataFrame, enrollments: DataFrame, course_enrollments: DataFrame
) -> DataFrame:
    """Summarize enrollments, purchases and attendance per student."""
    enrollment_summary = aggregate(
        enrollments,
        ["user_id"],
        **_ENROLLMENT_COUNTS,
        bundle_count="count(DISTINCT bundle_id)",
        first_enrolled_on=f"min(coalesce(enrollment_day, {timestamp_to_date('enrollment_date')}))",
    )
    attendance_summary = aggregate(
        course_enrollments,
        ["user_id"],
        class_count="count(*)",
        present_count="sum(present_count)",
        absent_count="sum(absent_count)",
    )
    return _join_summaries(
        students.select("user_id", "name", "email"),
        "user_id",
        enrollment_summary,
        attendance_summary,
    )
