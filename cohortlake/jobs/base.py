"""Job definitions and dependency-ordered execution."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cohortlake.settings import Settings
from cohortlake.sources.landing import Landing
from cohortlake.warehouse.catalog import WEBHOOK_EVENTS, WEBHOOK_HISTORY
from cohortlake.warehouse.event_log import EventLog
from cohortlake.warehouse.ledger import Run
from cohortlake.warehouse.store import Warehouse


@dataclass(frozen=True)
class Context:
    """A job's execution context: landing zone, warehouse and settings."""

    landing: Landing
    warehouse: Warehouse
    settings: Settings = field(default_factory=Settings)

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    @property
    def event_log(self) -> EventLog:
        """A new view of the warehouse's event log, including the landed history."""
        history_table, events_table = map(
            self.warehouse.table, (WEBHOOK_HISTORY, WEBHOOK_EVENTS)
        )
        return EventLog(
            self.landing, history_table, events_table, self.settings.log_is_open
        )

    def with_settings(self, **changes: Any) -> "Context":
        """Return a copy of this context with the given settings overridden."""
        return replace(self, settings=replace(self.settings, **changes))


JobFunction = Callable[[Context, Run], None]


@dataclass(frozen=True)
class Job:
    """A named job function and its upstream dependencies."""

    name: str
    work: JobFunction
    after: tuple["Job", ...] = ()
    run_type: str | None = None

    def __call__(self, context: Context) -> Run:
        """Run this job without its dependencies and return the completed ledger record."""
        run_type = self.run_type or context.settings.run_type
        with context.warehouse.ledger.run(self.name, run_type) as run:
            self.work(context, run)
        return run


def job(
    *dependencies: Job, run_type: str | None = None
) -> Callable[[JobFunction], Job]:
    """Decorate a function as a job of the same name with the given upstream dependencies."""
    return lambda job_fn: Job(job_fn.__name__, job_fn, dependencies, run_type)


def with_upstream(jobs: Iterable[Job]) -> list[Job]:
    """Return the jobs and their transitive dependencies, deduplicated, in topological order."""
    ordered_jobs = (
        node for root in jobs for node in (*with_upstream(root.after), root)
    )
    return list(dict.fromkeys(ordered_jobs))


def run_jobs(context: Context, jobs: Iterable[Job]) -> list[Run]:
    """Run jobs and their upstream dependencies, executing independent jobs concurrently.

    A job that raises blocks only its downstream jobs; the exception is re-raised once all other
    jobs finish. A job that writes partial results and ends as FAILED does not block any others.
    """
    ordered_jobs = with_upstream(jobs)
    futures: dict[Job, Future[Run]] = {}

    def run_when_ready(pending_job: Job) -> Run:
        for upstream in pending_job.after:
            futures[upstream].result()
        return pending_job(context)

    with ThreadPoolExecutor(max_workers=len(ordered_jobs)) as pool:
        for next_job in ordered_jobs:
            target = inheritable_thread_target(context.spark)(run_when_ready)
            futures[next_job] = pool.submit(target, next_job)
    return [future.result() for future in futures.values()]
