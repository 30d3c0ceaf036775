"""Tests for queries with no SQL equivalent, using row-by-row references or error bounds."""

import json
import math
from statistics import mean

import pytest

from cohortlake.queries import (
    attendance,
    attendance_sql,
    events,
    events_sql,
    files,
    responses,
)
from cohortlake.queries.terms_sql import ok_responses
from tests import by_hand
from tests.compare import assert_same_rows, read_landed_rows, rows, run_sql, values


@pytest.fixture(scope="module")
def deliveries(tables):
    return by_hand.sort_by_arrival(read_landed_rows(tables, "webhook_deliveries"))


@pytest.fixture(scope="module")
def faults(tables):
    checks = rows(run_sql(events_sql.DELIVERY_CHECKS, tables))
    return {check["request_id"]: check["reason"] for check in checks}


@pytest.fixture(scope="module")
def outcomes(tables, deliveries, faults):
    identities = rows(run_sql(events_sql.EVENT_IDENTITIES, tables))
    dedup_keys = {event["request_id"]: event["dedup_key"] for event in identities}
    registered_keys = {
        event["dedup_key"] for event in read_landed_rows(tables, "webhook_events")
    }
    return by_hand.expected_delivery_outcomes(
        deliveries, faults, dedup_keys, registered_keys
    )


def test_signatures(spark, tables, deliveries):
    nonce_limiter = by_hand.ReferenceRateLimiter(1, 300)
    reasons = [
        (row["request_id"], by_hand.get_signature_error(row, nonce_limiter))
        for row in deliveries
    ]
    expected = [(request_id, reason is None, reason) for request_id, reason in reasons]
    assert values(events.verify_signatures(spark, tables)) == sorted(expected)


def test_ingest_metrics(spark, tables, deliveries, outcomes):
    count_outcome = [outcome["outcome"] for outcome in outcomes].count
    received = (
        row for row, outcome in zip(deliveries, outcomes) if outcome["dedup_key"]
    )
    latencies = [
        row["latency_ms"] / 1000 for row in received if row["latency_ms"] is not None
    ]
    assert values(events.webhook_ingest_metrics(spark, tables)) == [
        (
            *map(count_outcome, ("rate_limited", "unauthorized", "invalid")),
            count_outcome("stored") + count_outcome("duplicate"),
            *map(count_outcome, ("stored", "duplicate")),
            pytest.approx(mean(latencies[-1000:])),
        )
    ]


def test_file_imports(spark, tables):
    uploads = read_landed_rows(tables, "import_files")
    expected_ledger, expected_rows = by_hand.expected_imports(uploads)
    xlsx_ids = {
        file["file_id"]
        for file in uploads
        if file["file_name"].lower().endswith(".xlsx")
    }
    assert_same_rows(rows(files.import_file_ledger(spark, tables)), expected_ledger)
    assert_same_rows(
        rows(files.import_workbook_rows(spark, tables)),
        [row for row in expected_rows if row["file_id"] in xlsx_ids],
    )
    assert_same_rows(
        rows(files.import_delimited_rows(spark, tables)),
        [row for row in expected_rows if row["file_id"] not in xlsx_ids],
    )


def test_enrollment_export(spark, tables):
    expected = by_hand.expected_exported_reports(
        read_landed_rows(tables, "import_files")
    )
    assert_same_rows(rows(files.load_enrollment_export(spark, tables)), expected)


def test_raw_catalogue(spark, tables):
    expected = by_hand.expected_raw_catalogue(
        rows(run_sql(ok_responses("catalogue"), tables))
    )
    assert_same_rows(rows(responses.collect_raw_catalogue(spark, tables)), expected)


def test_active_students_are_within_five_percent(spark, tables):
    exact = rows(run_sql(attendance_sql.EXACT_ACTIVE_STUDENTS, tables))
    estimates = values(attendance.approx_active_students(spark, tables))
    assert {(bundle, month): count for bundle, month, count in estimates} == {
        (row["bundle_id"], row["month"]): pytest.approx(
            row["active_students"], rel=0.05
        )
        for row in exact
    }


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, tables):
    exact = rows(run_sql(events_sql.EXACT_EVENT_LAGS, tables))
    lags = {(row["event_name"], row["month"]): row["lags"] for row in exact}
    summaries = values(events.approx_event_lag(spark, tables))
    assert [row[:2] for row in summaries] == sorted(lags)
    for event_name, month, count, max_lag, *percentiles in summaries:
        sorted_lags = lags[event_name, month]
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert sorted_lags[min_rank - 1] <= estimate <= sorted_lags[max_rank - 1]


def test_top_clients_include_heavy_hitters_and_exclude_low_volume_clients(
    spark, tables
):
    counts = rows(run_sql(events_sql.EXACT_CLIENT_COUNTS, tables))
    exact = {row["client"]: row["deliveries"] for row in counts}
    total = sum(exact.values())
    estimates = dict(values(events.approx_top_clients(spark, tables)))
    assert {client for client, count in exact.items() if count >= 0.01 * total} <= set(
        estimates
    )
    for client, estimate in estimates.items():
        assert exact[client] >= 0.005 * total
        assert abs(estimate - exact[client]) <= 0.005 * total
