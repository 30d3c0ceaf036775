"""Tests for key lookup results, scan size and shuffle size on tables much larger than a batch."""

from collections import Counter
from unittest.mock import patch

import pytest

from cohortlake.operators import joins, lookup
from cohortlake.operators.frames import project
from cohortlake.plans import enrollments
from cohortlake.streaming import live
from cohortlake.warehouse import catalog
from tests.builders import Lake, purchase_event
from tests.compare import values

ROW_COUNT = 200_000

# A lookup reads one Parquet page per key, plus pages that span the gap between two hash ranges.
PAGE_ROWS, SLICES = 100, 128


def _walk_plan(node):
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    children = node.children()
    for index in range(children.size()):
        yield from _walk_plan(children.apply(index))


def _collect_with_metrics(df) -> tuple[list, Counter, str]:
    """Collect a DataFrame and return its rows, scan and shuffle metrics, and final plan."""
    result = df.collect()
    metrics = Counter()
    plan = df._jdf.queryExecution().executedPlan()
    for node in _walk_plan(plan):
        if node.nodeName() == "Exchange":
            metrics["shuffled"] += node.metrics().apply("shuffleRecordsWritten").value()
        elif node.nodeName().startswith("Scan") and node.metrics().contains(
            "numPartitions"
        ):
            metrics["read"] += node.metrics().apply("numOutputRows").value()
            metrics["files"] += node.metrics().apply("numFiles").value()
    return result, metrics, plan.toString()


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("large"))
    df = project(
        spark.range(ROW_COUNT),
        **dict.fromkeys(
            ["dedup_key", "request_id", "enrollment_id", "record_key"], "string(id)"
        ),
        state="'stored'",
    )
    for spec in (
        catalog.WEBHOOK_EVENTS,
        catalog.SILVER_ENROLLMENTS,
        catalog.RAW_RECORDS,
    ):
        lake.warehouse.table(spec).append(df)
    return lake


def _make_keys_df(spark, column, keys):
    return spark.createDataFrame([(str(key),) for key in keys], f"{column} STRING")


def test_batch_lookup_reads_about_one_page_per_key(spark, large):
    keys = range(0, ROW_COUNT + 10_000, 700)
    registered_df = large.context.event_log.registered_keys(
        _make_keys_df(spark, "dedup_key", keys)
    )
    result, metrics, _ = _collect_with_metrics(registered_df)
    assert sorted(map(tuple, result)) == sorted(
        (f"{n}", f"{n}") for n in keys if n < ROW_COUNT
    )
    assert metrics["read"] <= PAGE_ROWS * (len(keys) + SLICES) < ROW_COUNT / 4


def test_bloom_filters_skip_all_rows_for_new_keys(spark, large):
    keys_df = _make_keys_df(spark, "dedup_key", ["new", "newer"])
    result, metrics, _ = _collect_with_metrics(
        large.context.event_log.registered_keys(keys_df)
    )
    assert (result, metrics["read"]) == ([], 0)


def test_purchase_batch_avoids_full_scan_and_shuffle_of_silver(large):
    events = [
        purchase_event(number, final_price=5)
        for number in range(0, ROW_COUNT + 1, 2_000)
    ]
    purchases_df = enrollments.purchase_events(large.land("webhook_events", events))
    with patch.object(live, "store_silver") as mock_store:
        with large.warehouse.ledger.run("job", "manual") as run:
            live._apply_purchases(large.context, run, purchases_df)
    result, metrics, plan = _collect_with_metrics(mock_store.call_args.args[3])
    merged_counts = Counter((row.state, row.final_price) for row in result)
    assert merged_counts == {("stored", 5): 100, (None, 5): 1}
    assert (
        metrics["read"] <= PAGE_ROWS * (len(events) + SLICES)
        and "dynamicpruning" in plan
    )
    assert metrics["shuffled"] <= 20 * len(events)


def test_lookup_prunes_files_by_key_range_after_compaction(spark, lake, monkeypatch):
    monkeypatch.setattr(lookup, "RANGE_BYTES", 40_000)
    table = lake.warehouse.table(catalog.LIVE_STUDENT_STATUSES)
    statuses_df = project(
        spark.range(40_000), batch_id="1", session_id="id DIV 2", student_id="id"
    )
    table.upsert(statuses_df)
    table.compact()
    file_count = len(table.read().inputFiles())
    updates_df = project(statuses_df.filter("student_id = 7"), "*", is_late="true")
    table.upsert(updates_df)
    result, metrics, _ = _collect_with_metrics(table.lookup(table.keys_of(updates_df)))
    assert sorted((row.student_id, row.is_late) for row in result) == [
        (6, None),
        (7, True),
    ]
    assert metrics["files"] <= 1 + file_count / 8


def test_small_batch_does_not_shuffle_unmatched_history(spark, large):
    table = large.warehouse.table(catalog.RAW_RECORDS)
    versions_df = table._conformed(_make_keys_df(spark, "record_key", [5, ROW_COUNT]))
    result, metrics, _ = _collect_with_metrics(table.unseen(versions_df))
    assert [row.record_key for row in result] == [f"{ROW_COUNT}"] and metrics[
        "shuffled"
    ] <= 4


def test_runtime_filter_prunes_history_when_keys_exceed_broadcast_limit(
    spark, large, configure, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1k"
        }
    )
    table = large.warehouse.table(catalog.RAW_RECORDS)
    versions_df = table._conformed(
        _make_keys_df(spark, "record_key", range(ROW_COUNT - 500, ROW_COUNT + 500))
    )
    result, metrics, plan = _collect_with_metrics(table.unseen(versions_df))
    assert (
        len(result) == 500 and metrics["shuffled"] <= 4_000 and "might_contain" in plan
    )


def test_null_key_lookup_returns_no_rows(spark, large):
    keys_df = spark.sql("SELECT string(NULL) AS dedup_key")
    assert values(large.context.event_log.registered_keys(keys_df)) == []
