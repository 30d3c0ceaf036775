"""Tests for compaction and warehouse read cost after long-running streams."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from cohortlake.cli import main
from cohortlake.errors import ConfigurationError
from cohortlake.jobs.maintenance import compact_tables
from cohortlake.settings import Settings
from cohortlake.sources.folder import Folder
from cohortlake.streaming import live
from cohortlake.warehouse import catalog
from tests.builders import purchase_event
from tests.compare import values

EVENTS = catalog.WEBHOOK_EVENTS
ENROLLMENTS = catalog.SILVER_ENROLLMENTS


def _event(spark, key):
    return spark.sql(f"SELECT '{key}' AS dedup_key, 'request {key}' AS request_id")


def test_compaction_respects_write_threshold_and_preserves_keys(spark, lake):
    context = lake.context.with_settings(compact_after_writes=3)
    lake.land("webhook_events", [{"dedup_key": "historic"}])
    for key in "abc":
        context.event_log.append(_event(spark, key))
    lake.warehouse.table(ENROLLMENTS).upsert(spark.sql("SELECT '1' AS enrollment_id"))

    run = compact_tables(context)
    rerun = compact_tables(context)
    assert run.notes == {"compacted": [catalog.WEBHOOK_HISTORY.name, EVENTS.name]}
    assert (run.rows_written, rerun.rows_written, rerun.notes) == (
        4,
        0,
        {"compacted": []},
    )

    keys_df = spark.sql("SELECT explode(array('b', 'historic', 'new')) AS dedup_key")
    with patch.object(
        Folder, "size", autospec=True, side_effect=Folder.size
    ) as mock_size:
        registered_df = context.event_log.registered_keys(keys_df)
    assert values(registered_df, "dedup_key") == [("b",), ("historic",)]
    assert all(
        call.args[1].startswith("write_kind=snapshot")
        for call in mock_size.call_args_list
    )
    assert mock_size.called and not any(
        "write_kind=change" in path for path in registered_df.inputFiles()
    )


def test_stream_resumes_after_compaction(lake):
    def ingest_purchases(*purchases):
        lake.land("webhook_events", list(purchases))
        live.live_enrollments(lake.context).awaitTermination()

    ingest_purchases(purchase_event(1, final_price=5), purchase_event(2, final_price=6))
    path_args = ["--landing", lake.landing.root, "--warehouse", lake.warehouse.root]
    assert (
        main(["run", "compact_tables", "--compact-after-writes", "2", *path_args]) == 0
    )
    assert lake.warehouse.table(ENROLLMENTS).writes_since_snapshot() == 0
    ingest_purchases(purchase_event(2, final_price=7), purchase_event(3, final_price=8))
    stored = lake.stored(ENROLLMENTS, "enrollment_id", "final_price")
    assert stored == [("1", 5), ("2", 7), ("3", 8)]


def test_zero_compaction_threshold_is_rejected():
    with pytest.raises(ConfigurationError):
        Settings(compact_after_writes=0)


def test_run_report_reads_one_file_per_requested_day_after_ledger_rollup(lake):
    yesterday = datetime.now(UTC).replace(hour=0, minute=0) - timedelta(days=1)
    days = [yesterday - timedelta(days=days_ago) for days_ago in range(365, 0, -1)]
    minutes = [days[-1] + timedelta(minutes=minute) for minute in range(1, 24 * 60)]
    for run_id, timestamp in enumerate([*days, *minutes]):
        entry = {"run_id": f"{run_id}", "audit_id": run_id, "pipeline_name": "stream"}
        entry |= dict.fromkeys(["started_at", "occurred_at"], timestamp.isoformat())
        path = Path(
            lake.warehouse.root,
            f"audit/runs/stream/{timestamp:%Y-%m-%d/%H}/{run_id}.json",
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(entry))

    ledger = lake.warehouse.ledger
    ledger.roll()
    last_week_df = ledger.runs(since=days[-7].date())
    assert (len(last_week_df.inputFiles()), last_week_df.count()) == (
        7,
        7 + len(minutes),
    )
    assert len(ledger.superseded()) == len(days) - 1
