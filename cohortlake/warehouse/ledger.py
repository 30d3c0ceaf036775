"""The run ledger: an audit log of job runs, their row counts and their checkpoints.

The ledger is append-only. Each entry stores one audit event together with the state of its run at
that moment, so runs and events are always consistent. Entries record only counts and error
classes, never payloads, error messages or secrets.

Each entry is first written as a small JSON file, so writing or looking it up needs no Spark job.
After a day ends, the job's next run compacts that day's entries into one Parquet file. A report
therefore reads one file per job and requested day, plus the JSON entries of each job's latest day.
"""

import json
import logging
import socket
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortlake.functions.sql import literal
from cohortlake.functions.times import timestamp_to_date
from cohortlake.operators.frames import project, union_all
from cohortlake.operators.keyed import last_per_key
from cohortlake.sources.folder import Folder
from cohortlake.warehouse.table import Table, TableSpec

_log = logging.getLogger(__name__)

_LEDGER_ENTRIES = TableSpec(
    "audit/item_runs",
    """run_id STRING, pipeline_name STRING, run_type STRING, status STRING, started_at TIMESTAMP,
    finished_at TIMESTAMP, rows_read BIGINT, rows_written BIGINT, rows_rejected BIGINT,
    checkpoint_before STRING, checkpoint_after STRING, error_category STRING, host_name STRING,
    metadata STRING""",
    """audit_id BIGINT, step INT, event_type STRING, occurred_at TIMESTAMP, row_count BIGINT,
    duration_ms BIGINT, details STRING""",
    append_only=True,
)

# How long to wait after a day ends before compacting it, so in-flight writes can finish.
_GRACE_PERIOD = timedelta(hours=1)


def _now() -> datetime:
    return datetime.now(UTC)


def _to_json(value: dict[str, Any]) -> str:
    return json.dumps(
        value, sort_keys=True, separators=(",", ":"), default=lambda v: v.isoformat()
    )


@dataclass
class Run:
    """The state of one job run. The job updates the counts and notes, and commits its writes."""

    ledger: "Ledger"
    job: str
    run_type: str
    checkpoint_before: dict[str, Any]
    checkpoint: dict[str, Any]
    id: str
    started_at: datetime
    is_repeat: bool = False
    status: str = "RUNNING"
    rows_read: int = 0
    rows_written: int = 0
    rows_rejected: int = 0
    error_category: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    steps: int = 0

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add lineage columns with this run's ID and start time."""
        return project(
            rows,
            "*",
            pipeline_run_id=literal(self.id),
            created_at=literal(self.started_at),
        )

    def stored_before(self, table: Table) -> DataFrame | None:
        """Return the rows a previous attempt of this run wrote to ``table``, or None."""
        if not self.is_repeat:
            return None
        written_df = table.written_by(self.id)
        return None if written_df.isEmpty() else written_df

    def commit(self, rows_written: int, **checkpoint: Any) -> None:
        """Record a completed write and advance the checkpoint to cover it."""
        self.rows_written += rows_written
        self.checkpoint = self.checkpoint | checkpoint
        details = {"partition_key": "default", "checkpoint": self.checkpoint}
        self.ledger.record(self, "checkpoint_committed", rows_written, details)

    def fail(self, error_type: type[BaseException]) -> None:
        """Record an error so the run ends as FAILED, without interrupting it."""
        self.error_category = error_type.__name__

    def summary(self) -> str:
        """Return a one-line summary of the run's outcome, row counts and notes."""
        outcome = (
            f"{self.status} ({self.error_category})"
            if self.error_category
            else self.status
        )
        counts = f"{self.rows_read} read, {self.rows_written} written, {self.rows_rejected} rejected"
        return f"{self.job} {outcome}: {counts}; run {self.id} {_to_json(self.notes)}"


class Ledger:
    """The append-only audit log of a warehouse's job runs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._recent = Folder(spark, f"{root}/audit/runs")
        self._rolled = Folder(spark, f"{root}/audit/run_days")
        self._items = Table(spark, f"{root}/{_LEDGER_ENTRIES.name}", _LEDGER_ENTRIES)

    @contextmanager
    def run(self, job: str, run_type: str, run_id: str | None = None) -> Iterator[Run]:
        """Record a run as RUNNING on entry, and as SUCCESS or FAILED on exit.

        Passing the ID of the job's latest run retries that run and completes its record.
        """
        self.roll(job)
        last_entry = self._last_entry(job)
        checkpoint = json.loads(last_entry.get("checkpoint_after", "{}"))
        run = Run(
            self,
            job,
            run_type,
            checkpoint,
            checkpoint,
            run_id or str(uuid.uuid4()),
            _now(),
        )
        run.is_repeat = run.id == last_entry.get("run_id")
        self.record(run, "job_started")
        try:
            yield run
        except BaseException as error:
            run.fail(type(error))
            raise
        finally:
            run.status = "FAILED" if run.error_category else "SUCCESS"
            event_type = "job_failed" if run.error_category else "job_finished"
            self.record(run, event_type, run.rows_written, run.notes)
            _log.info(run.summary())

    def record(
        self,
        run: Run,
        event_type: str,
        row_count: int | None = None,
        details: dict[str, Any] | None = None,
    ) -> None:
        """Append an audit event along with the run's current state."""
        audit_id = time.time_ns()
        now = _now()
        has_ended = run.status != "RUNNING"
        run.steps += 1
        entry = {
            "run_id": run.id,
            "pipeline_name": run.job,
            "run_type": run.run_type,
            "status": run.status,
            "started_at": run.started_at,
            "finished_at": now if has_ended else None,
            "rows_read": run.rows_read,
            "rows_written": run.rows_written,
            "rows_rejected": run.rows_rejected,
            "checkpoint_before": _to_json(run.checkpoint_before),
            "checkpoint_after": _to_json(run.checkpoint),
            "error_category": run.error_category,
            "host_name": socket.gethostname(),
            "metadata": _to_json(run.notes),
            "audit_id": audit_id,
            "step": run.steps,
            "event_type": event_type,
            "occurred_at": now,
            "row_count": row_count,
            "duration_ms": (now - run.started_at) // timedelta(milliseconds=1),
            "details": _to_json(details or {}),
        }
        entry_path = f"{run.job}/{now:%Y-%m-%d/%H}/{audit_id}-{run.id}.json"
        self._recent.write_text(entry_path, _to_json(entry))

    def record_items(self, parent: Run, items: DataFrame) -> None:
        """Bulk-record a completed child run for each item (e.g. a file) that ``parent`` processed.

        ``items`` must have the columns ``item`` (unique), ``pipeline_name``, ``rows_read``,
        ``rows_written``, ``checkpoint_after`` and ``error_category`` (null on success).
        """
        now = literal(_now())
        run_id = f"concat({literal(parent.id)}, ':', item)"
        entries_df = project(
            items,
            "*",
            run_id=run_id,
            run_type=literal(parent.run_type),
            status="if(error_category IS NULL, 'SUCCESS', 'FAILED')",
            started_at=literal(parent.started_at),
            finished_at=now,
            rows_rejected="0",
            checkpoint_before="'{}'",
            host_name=literal(socket.gethostname()),
            metadata=literal(_to_json({"parent_run_id": parent.id})),
            audit_id=f"shiftrightunsigned(xxhash64({run_id}), 1)",
            step="1",
            event_type="if(error_category IS NULL, 'job_finished', 'job_failed')",
            occurred_at=now,
            row_count="rows_written",
            details="'{}'",
        )
        self._items.append(entries_df)

    def roll(self, *jobs: str) -> None:
        """Compact each completed day into one Parquet file, for the given jobs (default: all)."""
        cutoff_day = (_now() - _GRACE_PERIOD).date().isoformat()
        for job in jobs or self._recent.names():
            if days := [day for day in self._days(job)[1] if day < cutoff_day]:
                entries_df = self._read_json([f"{job}/{day}" for day in days])
                by_day_df = project(
                    entries_df, "*", _day=timestamp_to_date("occurred_at")
                ).repartition("_day")
                staging_dir = f"_drafts/{uuid.uuid4().hex}"
                by_day_df.write.parquet(
                    f"{self._rolled.path}/{staging_dir}", partitionBy="_day"
                )
                for day in days:
                    if self._rolled.exists(f"{staging_dir}/_day={day}"):
                        self._rolled.publish(
                            f"{staging_dir}/_day={day}", f"{job}/{day}"
                        )

    def superseded(self) -> list[str]:
        """List the already compacted JSON directories, which a retention policy may delete.

        Each job's latest day is excluded because it holds the job's checkpoint.
        """
        return [
            f"{self._recent.path}/{job}/{day}"
            for job in self._recent.names()
            for day in sorted(
                set(self._recent.names(job)[:-1]) & set(self._rolled.names(job))
            )
        ]

    def runs(self, since: date | None = None) -> DataFrame:
        """Return the latest state of each run started on or after ``since`` (default: all runs)."""
        latest_df = last_per_key(self._entries(since), ["run_id"], ["audit_id"])
        return project(latest_df, *_LEDGER_ENTRIES.columns)

    def events(self, since: date | None = None) -> DataFrame:
        """Return the audit events for :meth:`runs`, deduplicating steps repeated by a retry."""
        events_df = last_per_key(
            self._entries(since), ["run_id", "step", "event_type"], ["audit_id"]
        )
        return project(
            events_df,
            "audit_id",
            "run_id",
            "pipeline_name AS component",
            "event_type",
            "if(status = 'RUNNING', 'INFO', status) AS status",
            "occurred_at",
            "row_count",
            "duration_ms",
            "details",
        )

    def _last_entry(self, job: str) -> dict[str, Any]:
        for day in reversed(self._recent.names(job)):
            for hour in reversed(self._recent.names(f"{job}/{day}")):
                if filenames := self._recent.names(f"{job}/{day}/{hour}"):
                    return json.loads(
                        self._recent.read_text(f"{job}/{day}/{hour}/{filenames[-1]}")
                    )
        return {}

    def _days(self, job: str) -> tuple[list[str], list[str]]:
        """Return a job's days as ``(compacted, uncompacted)``."""
        json_days = self._recent.names(job)
        compacted_days = self._rolled.names(job)
        return compacted_days, sorted(set(json_days).difference(compacted_days))

    def _read_json(self, days: list[str]) -> DataFrame:
        paths = [f"{self._recent.path}/{day}" for day in days]
        return self._spark.read.json(
            paths, _LEDGER_ENTRIES.schema, recursiveFileLookup=True
        )

    def _entries(self, since: date | None) -> DataFrame:
        """Read ledger entries, pruning by day so Spark never lists directories before ``since``."""
        start_day = (since or date.min).isoformat()
        parquet_dirs = []
        json_dirs = []
        for job in self._recent.names():
            for selected_dirs, days in zip((parquet_dirs, json_dirs), self._days(job)):
                selected_dirs += [f"{job}/{day}" for day in days if day >= start_day]
        dfs = (
            [self._items.read(), self._read_json(json_dirs)]
            if json_dirs
            else [self._items.read()]
        )
        if parquet_dirs:
            paths = (f"{self._rolled.path}/{day_dir}" for day_dir in parquet_dirs)
            dfs.append(self._spark.read.schema(_LEDGER_ENTRIES.schema).parquet(*paths))
        start_timestamp = literal(datetime.fromisoformat(start_day))
        return union_all(dfs).filter(
            f"started_at >= {start_timestamp}" if since else "true"
        )
