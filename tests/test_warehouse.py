"""Test warehouse tables, the run ledger and the shared folder."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest

from cohortlake.errors import ConcurrentWrite, ConfigurationError, IncompleteListing
from cohortlake.session import get_shared_folder
from cohortlake.sources.folder import Folder
from cohortlake.warehouse import ledger as ledger_module
from cohortlake.warehouse.catalog import REJECTED_RECORDS
from cohortlake.warehouse.table import TableSpec
from tests.by_hand import sha256
from tests.compare import values

NOTES_SPEC = TableSpec(
    "notes", "id INT, note STRING", "run INT", key=("id",), keep_first=("run",)
)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES_SPEC.schema)


def test_missing_table_reads_as_empty_with_expected_columns(lake):
    table = lake.warehouse.table(NOTES_SPEC)
    assert not table.exists()
    assert (table.read().columns, table.read().count()) == (["id", "note", "run"], 0)


def test_compaction_preserves_upsert_results(lake, notes):
    table = lake.warehouse.table(NOTES_SPEC)
    assert table.upsert(notes((1, "a", 1), (None, "b", 1))) == 2
    first_version_df = table.read()
    assert table.upsert(notes((None, None, 2), (3, "c", 2))) == 2
    expected = [(1, "a", 1), (3, "c", 2), (None, None, 1)]
    assert values(table.read()) == expected
    assert values(table.lookup(table.keys_of(notes((None, "", 0))))) == expected[2:]
    assert table.superseded() == []

    table.compact()
    assert values(table.read()) == expected
    assert values(first_version_df) == [(1, "a", 1), (None, "b", 1)]
    assert [Path(folder).is_dir() for folder in table.superseded()] == [True, True]


def test_upsert_overwrites_with_nulls_and_never_deletes(lake, notes):
    table = lake.warehouse.table(NOTES_SPEC)
    table.upsert(notes((1, "old", 1), (2, "old", 1), (None, "old", 1)))
    table.upsert(notes((1, None, 2), (3, "new", 2), (None, "new", 2)))
    assert values(table.read()) == [
        (1, None, 1),
        (2, "old", 1),
        (3, "new", 2),
        (None, "new", 1),
    ]


def test_table_is_readable_as_plain_parquet_with_write_number(spark, lake, notes):
    table = lake.warehouse.table(NOTES_SPEC)
    table.upsert(notes((1, "v1", 1), (2, "untouched", 1)))
    initial_files = set(table.read().inputFiles())
    table.upsert(notes((1, "v2", 2)))
    assert initial_files < set(table.read().inputFiles())
    parquet_df = spark.read.parquet(f"{lake.warehouse.root}/notes")
    assert values(parquet_df, "write_number", "note") == [
        (1, "untouched"),
        (1, "v1"),
        (2, "v2"),
    ]
    assert values(table.read()) == [(1, "v2", 1), (2, "untouched", 1)]


def test_compaction_preserves_concurrent_write(lake, notes):
    table = lake.warehouse.table(NOTES_SPEC)
    original_publish = Folder.publish
    table.upsert(notes((1, "old", 1), (2, "old", 1)))

    def publish_after_concurrent_write(folder, staging_path, name):
        if "snapshot" in name:
            table.upsert(notes((1, "new", 2)))
        return original_publish(folder, staging_path, name)

    with patch.object(Folder, "publish", publish_after_concurrent_write):
        table.compact()
    assert values(table.read()) == [(1, "new", 1), (2, "old", 1)]
    assert len(table.superseded()) == 1


def test_upsert_rejects_stale_table_version(lake, notes):
    table = lake.warehouse.table(NOTES_SPEC)
    table.upsert(notes((1, "first", 1)), after=0)
    with pytest.raises(ConcurrentWrite):
        table.upsert(notes((1, "second", 2)), after=0)
    assert (table.version(), values(table.data())) == (1, [(1, "first")])


def test_exactly_one_concurrent_publish_succeeds(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for writer in range(8):
        folder.write_text(f"_drafts/_{writer}/rows", f"{writer}")
    with ThreadPoolExecutor(8) as pool:
        published = list(
            pool.map(lambda writer: folder.publish(f"_drafts/_{writer}", "1"), range(8))
        )
    assert (
        published.count(True) == 1
        and folder.read_text("1/rows") == f"{published.index(True)}"
    )
    assert [folder.exists(f"_drafts/_{writer}/rows") for writer in range(8)] == [
        not ok for ok in published
    ]


def test_upsert_changes_skips_unchanged_rows_and_preserves_keep_columns(lake, notes):
    table = lake.warehouse.table(NOTES_SPEC)
    assert table.upsert_changes(notes((1, None, 1), (None, "same", 1))) == 2
    assert table.upsert_changes(notes((1, "new", 2), (2, "new", 2)), keep=["note"]) == 1
    assert table.upsert_changes(notes((2, None, 3), (None, "same", 3))) == 1
    assert values(table.read()) == [(1, None, 1), (2, None, 2), (None, "same", 1)]


def test_uncommitted_write_is_not_visible(lake, notes):
    table = lake.warehouse.table(replace(NOTES_SPEC, append_only=True))
    with patch.object(Folder, "publish", side_effect=OSError), pytest.raises(OSError):
        table.append(notes((1, "lost", 1)))
    assert not table.exists()

    assert table.append(notes((1, "kept", 1))) == 1
    assert table.insert_new(notes((1, "known", 2), (2, "new", 2))) == 1
    assert values(table.data()) == [(1, "kept"), (2, "new")]


def test_replayed_run_is_idempotent_after_compaction(lake, notes):
    for run_id, rows in [
        ("a", [(1, "x", 0)]),
        ("a", [(2, "y", 0)] * 2),
        ("b", [(3, "z", 0)]),
    ]:
        with lake.warehouse.ledger.run("job", "streaming", run_id) as run:
            assert (
                lake.warehouse.quarantine(run, notes(*rows), "id", "note", are_new=True)
                == 1
            )
        lake.warehouse.parts(REJECTED_RECORDS)[0].compact()
    assert lake.stored(REJECTED_RECORDS, "reason_code") == [("x",), ("z",)]


def test_ledger_reads_one_file_per_completed_day_and_prunes_by_date(lake, monkeypatch):
    ledger = lake.warehouse.ledger
    start = datetime(2026, 1, 1, tzinfo=UTC)
    for batch in range(20):
        monkeypatch.setattr(
            ledger_module, "_now", lambda: start + timedelta(hours=4 * batch)
        )
        with ledger.run("stream", "streaming") as run:
            assert run.checkpoint.get("batches", 0) == batch
            run.commit(batch, batches=batch + 1)

    def get_input_suffixes(df):
        return sorted(Path(file).suffix for file in df.inputFiles())

    today_suffixes = [".json"] * 6
    assert get_input_suffixes(ledger.runs()) == [
        *today_suffixes,
        ".parquet",
        ".parquet",
        ".parquet",
    ]
    assert values(ledger.runs(), "rows_written", "status") == [
        (n, "SUCCESS") for n in range(20)
    ]
    recent_df = ledger.events(since=date(2026, 1, 3))
    assert (get_input_suffixes(recent_df), recent_df.count()) == (
        [*today_suffixes, ".parquet"],
        3 * 8,
    )
    assert [folder[-2:] for folder in ledger.superseded()] == ["01", "02", "03"]


def test_ledger_tracks_run_status_and_restores_checkpoint(lake):
    ledger = lake.warehouse.ledger
    with ledger.run("job", "manual") as run:
        assert lake.runs("status", "finished_at") == [("RUNNING", None)]
        run.rows_read = 5
        run.commit(3, position=7)
    with ledger.run("job", "scheduled") as run:
        assert run.checkpoint == {"position": 7}
        run.fail(IncompleteListing)
    assert lake.runs(
        "run_type", "status", "rows_read", "rows_written", "error_category"
    ) == [
        ("manual", "SUCCESS", 5, 3, None),
        ("scheduled", "FAILED", 0, 0, "IncompleteListing"),
    ]
    events = values(ledger.events(), "audit_id", "event_type", "row_count")
    assert [event[1:] for event in events] == [
        ("job_started", None),
        ("checkpoint_committed", 3),
        ("job_finished", 3),
        ("job_started", None),
        ("job_failed", 0),
    ]


def test_failed_run_records_exception_type_but_not_message(lake):
    with pytest.raises(KeyError), lake.warehouse.ledger.run("job", "manual"):
        raise KeyError("someone@private.example")
    assert lake.runs("status", "error_category", "checkpoint_after") == [
        ("FAILED", "KeyError", "{}")
    ]
    entries = [path.read_text() for path in Path(lake.warehouse.root).rglob("*.json")]
    assert len(entries) == 2 and "private" not in json.dumps(entries)


def test_quarantine_deduplicates_per_job_and_counts_rejections_per_run(lake, notes):
    for job, rows in [
        ("a", [(1, "x", 0)]),
        ("a", [(1, "x", 0), (2, None, 0)]),
        ("b", [(1, "x", 0)]),
    ]:
        with lake.warehouse.ledger.run(job, "manual") as run:
            lake.warehouse.quarantine(run, notes(*rows), "id", "'odd'", payload="note")
    assert lake.stored(REJECTED_RECORDS) == [
        ("a", "1", "odd", sha256("x"), b"x"),
        ("a", "2", "odd", None, None),
        ("b", "1", "odd", sha256("x"), b"x"),
    ]
    assert lake.runs("rows_rejected") == [(1,), (2,), (1,)]


def test_folder_lists_visible_entries_with_special_characters_in_path(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "a, b"))
    assert folder.names() == []
    for name in ("z", "x,y", "_hidden", "inner/file"):
        folder.write_text(name, "é")
    assert (folder.names(), folder.read_text("z")) == (["inner", "x,y", "z"], "é")


def test_cluster_requires_configured_shared_folder():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(ConfigurationError):
        get_shared_folder(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///shared"
    get_shared_folder(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
