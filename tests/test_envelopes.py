"""Tests for Python memory usage during record list discovery, using synthetic API responses."""

import json
import tracemalloc

import pyarrow as pa
import pytest

from cohortlake.jobs.responses import discover_records
from cohortlake.sources import envelopes
from tests.builders import Lake, api_response

MIB = 1024 * 1024


def _records(number):
    return [{"id": number, "note": "x" * 10_000} for _ in range(10)]


@pytest.mark.parametrize(
    "find", [envelopes._find_best_lists, envelopes._find_flat_records]
)
def test_large_arrow_batch_is_not_fully_materialized_as_python_objects(find):
    bodies = pa.array(json.dumps({"data": _records(number)}) for number in range(200))
    assert len(find(bodies[:0])) == 0
    tracemalloc.start()
    try:
        result, (_, peak_bytes) = find(bodies), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < bodies.nbytes / 5
    record_lists = (
        result.field("records") if pa.types.is_struct(result.type) else result
    )
    assert [[*map(json.loads, records)] for records in record_lists.to_pylist()] == [
        *map(_records, range(200))
    ]


def test_discovery_limits_arrow_batch_size_under_default_spark_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    original_find = envelopes._find_best_lists
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    oversized_batch_count = spark.sparkContext.accumulator(0)

    def spy_find_best_lists(bodies: pa.Array) -> pa.Array:
        oversized_batch_count.add(bodies.nbytes > 5 * MIB)
        return original_find(bodies)

    monkeypatch.setattr(envelopes, "_find_best_lists", spy_find_best_lists)
    monkeypatch.setattr("cohortlake.jobs.responses.spread", lambda pages_df: pages_df)
    lake = Lake(session, tmp_path)
    lake.land(
        "api_pages", [api_response("batches", f"{n}", _records(n)) for n in range(120)]
    )
    assert discover_records(lake.context).rows_written == 1_200
    assert oversized_batch_count.value == 0
