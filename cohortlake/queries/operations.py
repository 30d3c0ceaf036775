"""Operational queries: the full warehouse refresh and run ledger reports."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs.registry import refresh, count_table_rows
from cohortlake.plans import audit
from cohortlake.queries.scratch import create_context
from cohortlake.sources.landing import Landing


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("job_runs")


def _read_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("run_events")


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all Bronze and Silver tables and return their row counts."""
    context = create_context(spark, data_dir)
    refresh(context)
    return count_table_rows(context.warehouse)


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs by status."""
    return audit.status_counts(_read_runs(spark, data_dir))


def latest_run_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently started run of each job."""
    return audit.latest_runs(_read_runs(spark, data_dir))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent runs with their row counts and error category."""
    return audit.recent_runs(_read_runs(spark, data_dir))


def abandoned_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that are still unfinished although a later run of the same job has ended."""
    return audit.abandoned_runs(_read_runs(spark, data_dir))


def stale_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest checkpoint per job and partition, oldest first, to help detect stalls."""
    return audit.current_checkpoints(_read_run_events(spark, data_dir))


def check_ledger_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows that violate uniqueness, foreign key, allowed-value or lifecycle constraints."""
    return audit.ledger_violations(
        _read_runs(spark, data_dir), _read_run_events(spark, data_dir)
    )


def reconcile_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each successful run's row count with its commits and finish event."""
    return audit.reconcile_counts(
        _read_runs(spark, data_dir), _read_run_events(spark, data_dir)
    )


def job_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence of consecutive failed runs per job and when the job recovered."""
    return audit.failure_streaks(_read_runs(spark, data_dir))


def rejected_record_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per job and day, with a running total."""
    return audit.rejected_growth(_read_runs(spark, data_dir))
