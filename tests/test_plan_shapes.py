"""Tests for query plan efficiency: pushdown, pruning, one-time parsing and broadcast size checks."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cohortlake.jobs import collect
from cohortlake.jobs.attendance import summarize_extract
from cohortlake.operators import joins
from cohortlake.operators.frames import rewritten, spread
from cohortlake.plans import (
    attendance,
    enrollments,
    marks,
    raw,
    traffic,
)
from cohortlake.sources import listings, responses
from cohortlake.sources.listings import scan_listings
from cohortlake.sources.resources import STUDENTS
from cohortlake.sources.responses import classify_responses
from cohortlake.streaming.live import live_roster
from cohortlake.warehouse import catalog
from tests.builders import course, attendance_mark, api_response


def _executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def _whole_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "9999",
            "spark.sql.debug.maxToStringFields": "999",
        }
    )


def test_date_filter_is_pushed_down_and_unused_columns_are_pruned(lake):
    marks_df = lake.land("attendance_marks", [attendance_mark(1)])
    valid_df = marks.usable_marks(
        marks.filter_date_range(marks_df, date(2026, 7, 1), date(2026, 7, 2))
    )
    plan = _executed_plan(attendance.build_student_statuses(valid_df))
    assert "GreaterThanOrEqual(report_day,2026-07-01)" in plan
    assert "remarks" not in plan and "batch_name" not in plan


@pytest.mark.parametrize(
    ("name", "plan"),
    [
        ("api_pages", classify_responses),
        ("api_pages", raw.record_sightings),
        ("webhook_events", enrollments.purchase_events),
        ("webhook_events", traffic.arrival_lag),
    ],
)
def test_json_is_parsed_once_and_only_failures_fall_back_to_python(lake, name, plan):
    plan_text = _executed_plan(plan(lake.land(name, [])))
    assert plan_text.count("parseJson") == 1
    (python_step,) = re.findall(".*(?:Python|Arrow).*", plan_text)
    assert "parse_refused(if (isnull(_first" in python_step


def _shuffled_columns(node):
    """Return the names of all shuffled columns in a physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return _shuffled_columns(node.initialPlan())
    children = node.children()
    child_cols = (
        _shuffled_columns(children.apply(index)) for index in range(children.size())
    )
    return set(
        node.schema().fieldNames() if node.nodeName() == "Exchange" else ()
    ).union(*child_cols)


def test_api_bodies_are_not_shuffled_at_scale(lake, as_if_large):
    pages_df = lake.land("api_pages", [api_response("students", "1", [{"user_id": 7}])])
    records_df = scan_listings(pages_df, STUDENTS).records(STUDENTS)
    shuffled_cols = _shuffled_columns(records_df._jdf.queryExecution().executedPlan())
    assert "listed" in shuffled_cols and not shuffled_cols & {"body", "document"}
    assert records_df.count() == 1


def test_pending_bodies_are_parsed_once_and_skipped_on_resume(spark, lake, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    with_document = responses.with_document

    def count_rows(batches):
        for batch in batches:
            parse_count.add(len(batch))
            yield batch

    def with_document_spy(pages_df, *args):
        return with_document(pages_df.mapInArrow(count_rows, pages_df.schema), *args)

    def count_parsed_bodies(job):
        initial_count = parse_count.value
        job(lake.context)
        return parse_count.value - initial_count

    monkeypatch.setattr(responses, "with_document", with_document_spy)
    lake.land("excluded_batches", [])
    pages = [
        api_response("catalogue", "1", [{"Bundle id": 5}]),
        api_response("batches", "1:0", [course(5, "B", {"class_id": 7})]),
        *(
            api_response("classes", batch, [{"class_id": 70}])
            for batch in ("7", "unlisted")
        ),
        *(
            api_response("sessions", class_id, [{"id": 700, "class_id": 70}])
            for class_id in ("70", "unlisted")
        ),
    ]
    lake.land("api_pages", pages)
    jobs = [collect.collect_class_lookup, collect.collect_class_sessions]
    assert count_parsed_bodies(collect.collect_course_catalogue) == 2
    assert list(map(count_parsed_bodies, jobs * 2)) == [1, 1, 0, 0]
    assert lake.stored(catalog.BRONZE_CLASS_SESSIONS, "session_id") == [("700",)]


def test_unique_marks_are_not_shuffled(lake, as_if_large):
    marks_df = lake.land(
        "attendance_marks",
        [
            attendance_mark(1),
            attendance_mark(2),
            attendance_mark(1),
            attendance_mark(None),
        ],
    )
    valid_df, rejected_df = marks.split_marks(marks_df)
    unique_branch, *other_branches = re.split(r"\n   [:+]- ", _executed_plan(valid_df))[
        1:
    ]
    assert "attendance_marks" in unique_branch and "attendance_marks" not in "".join(
        other_branches
    )
    assert "Exchange" not in unique_branch.partition("attendance_marks")[0]
    assert (valid_df.count(), rejected_df.count()) == (2, 2)


def test_attendance_job_scans_marks_three_times(spark, lake):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    marks_df = lake.land(
        "attendance_marks",
        [attendance_mark(1, student_rating="4"), attendance_mark(None)],
    )
    with lake.warehouse.ledger.run("job", "manual") as run:
        summarize_extract(
            lake.context, run, marks_df.mapInArrow(count_rows, marks_df.schema)
        )
    assert rows_scanned.value == 3 * 2


def test_broadcast_uses_runtime_size_instead_of_estimate(spark, configure):
    def get_join_plans():
        small_df = spark.range(10**6).filter(F.hash("id") % 10**5 == 0)
        joined_df = joins.join(spark.range(10**5), small_df, "id", "left")
        initial_plan = _executed_plan(joined_df)
        joined_df.collect()
        return initial_plan, _executed_plan(joined_df).partition("Initial Plan")[0]

    initial_plan, final_plan = get_join_plans()
    assert "Broadcast" not in initial_plan and "BroadcastHashJoin" in final_plan
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    assert "Broadcast" not in get_join_plans()[0]


def test_landing_zone_partitioned_by_resource_supports_pruning_and_streaming(
    spark, lake
):
    pages = [
        api_response("students", "1", [{"user_id": 7}]),
        api_response("catalogue", "1"),
    ]
    schema = """resource STRING, request_key STRING, page INT, http_status INT, body STRING,
        received_at TIMESTAMP"""
    pages_df = spark.createDataFrame(pages, schema).selectExpr(
        "*", "xxhash64(body) AS response_id"
    )
    pages_df.write.partitionBy("resource").parquet(
        f"{lake.landing.root}/api_pages.parquet"
    )

    with patch.object(listings, "rewritten", wraps=rewritten) as mock_rewritten:
        scan_listings(lake.landing.read("api_pages"), STUDENTS)
    assert re.search(
        r"PartitionFilters: \[[^\]]*= students",
        _executed_plan(*mock_rewritten.call_args.args),
    )
    live_roster(lake.context).awaitTermination()
    assert lake.stored(catalog.LIVE_ROSTER, "user_id") == [("7",)]


def test_repartitions_only_scans_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in _executed_plan(
        spread(spark.range(0, 99, numPartitions=cores))
    )
    assert (
        spread(spark.range(0, 99, numPartitions=1)).rdd.getNumPartitions() >= cores / 2
    )
