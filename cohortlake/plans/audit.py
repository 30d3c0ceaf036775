"""Operational reports on the run ledger and its audit trail.

They accept either the live ledger or an export, which may contain duplicate runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.payloads import parse_json
from cohortlake.functions.sql import (
    all_matching_labels,
    first_matching_label,
    is_in,
    literal,
)
from cohortlake.functions.times import timestamp_to_date
from cohortlake.operators.frames import aggregate, evaluate_once, project, union_all
from cohortlake.operators.joins import join_skewed_lookup, join
from cohortlake.operators.keyed import last_per_key
from cohortlake.operators.running import with_row_number, with_sum_before

OPEN_STATUSES = ("SCHEDULED", "RUNNING")
TERMINAL_STATUSES = ("SUCCESS", "FAILED", "CANCELLED")
EVENT_STATUSES = ("INFO", "SUCCESS", "WARNING", "FAILED")

_COUNT_COLUMNS = ("rows_read", "rows_written", "rows_rejected")
_SUMMARY_COLUMNS = """
    pipeline_name run_id status started_at finished_at rows_read rows_written rows_rejected
    error_category""".split()
_IS_COMMIT = "event_type = 'checkpoint_committed'"
_IS_FINISH = "event_type = 'job_finished'"


def status_counts(runs: DataFrame) -> DataFrame:
    """Count the distinct runs per raw status value."""
    return aggregate(runs, ["status"], run_count="count(DISTINCT run_id)")


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently started run of each job."""
    return last_per_key(
        project(runs, *_SUMMARY_COLUMNS), ["pipeline_name"], ["started_at", "run_id"]
    )


def recent_runs(runs: DataFrame, count: int = 50) -> DataFrame:
    """Return the ``count`` most recent runs across all jobs, numbered from 1."""
    summaries = project(runs, *_SUMMARY_COLUMNS).distinct()
    recent_summaries = summaries.orderBy(F.desc("started_at"), "run_id").limit(count)
    return project(
        recent_summaries,
        "*",
        position="row_number() OVER (ORDER BY started_at DESC, run_id)",
    )


def current_checkpoints(events: DataFrame) -> DataFrame:
    """Return the last committed checkpoint of each job and partition, numbered oldest first."""
    details = parse_json("details", "STRUCT<partition_key STRING, checkpoint STRING>")
    commits = project(
        evaluate_once(events.filter(_IS_COMMIT), parsed=details),
        job_name="component",
        partition_key="coalesce(parsed.partition_key, 'default')",
        checkpoint="parsed.checkpoint",
        updated_at="occurred_at",
        last_committed_run_id="run_id",
        audit_id="audit_id",
    )
    partition_keys = ["job_name", "partition_key"]
    latest_commits = last_per_key(
        commits, partition_keys, ["updated_at", "audit_id"]
    ).drop("audit_id")
    return with_row_number(
        latest_commits, [], ["updated_at", *partition_keys], "position"
    )


def find_violations(
    df: DataFrame, table_name: str, row_key: str, rules: dict[str, str]
) -> DataFrame:
    """Return one row per input row and violated rule; ``rules`` maps names to failure conditions."""
    return project(
        df,
        table_name=literal(table_name),
        row_key=f"CAST({row_key} AS STRING)",
        rule=f"explode({all_matching_labels(rules)})",
    )


def ledger_violations(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Find ledger rows that violate uniqueness, foreign key, value or lifecycle constraints.

    A database would enforce these constraints on write; file storage does not.
    """
    file_hash = (
        f"{parse_json('checkpoint_after', 'STRUCT<file_sha256 STRING>')}.file_sha256"
    )
    run_rules = {
        "missing_value": " OR ".join(
            f"{name} IS NULL" for name in ("run_type", *_COUNT_COLUMNS)
        ),
        "negative_count": f"least({', '.join(_COUNT_COLUMNS)}) < 0",
        "bad_status": f"NOT {is_in('status', OPEN_STATUSES + TERMINAL_STATUSES)}",
        "bad_lifecycle": f"""if(finished_at IS NULL,
            {is_in("status", TERMINAL_STATUSES)}, {is_in("status", OPEN_STATUSES)})""",
        "bad_hash": f"length({file_hash}) != 64",
    }
    event_rules = {
        "bad_status": f"NOT {is_in('status', EVENT_STATUSES)}",
        "negative_count": "least(row_count, duration_ms) < 0",
    }
    flags = {name: f"bool_or({rule})" for name, rule in run_rules.items()}
    flags["duplicate_key"] = "count(*) > 1"
    checked_runs = aggregate(runs, ["run_id"], **flags)
    run_ids = runs.select("run_id").distinct()
    orphan_events = join_skewed_lookup(
        events.filter("run_id IS NOT NULL"), run_ids, ["run_id"], "left_anti"
    )
    return union_all(
        [
            find_violations(
                checked_runs, "job_runs", "run_id", {name: name for name in flags}
            ),
            find_violations(events, "run_events", "audit_id", event_rules),
            find_violations(
                orphan_events, "run_events", "audit_id", {"unknown_run": "true"}
            ),
        ]
    )


def reconcile_counts(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile each successful run's ``rows_written`` with its commit and finish events."""
    event_totals = aggregate(
        events.filter(f"{_IS_COMMIT} OR {_IS_FINISH}"),
        ["run_id"],
        commits=f"count_if({_IS_COMMIT})",
        committed=f"try_sum(if({_IS_COMMIT}, coalesce(row_count, 0), 0))",
        has_finished=f"bool_or({_IS_FINISH})",
        reported_rows=f"max_by(row_count, if({_IS_FINISH}, audit_id, NULL))",
    )
    successful_runs = runs.filter("status = 'SUCCESS'").select(
        "run_id", "pipeline_name", "rows_written"
    )
    mismatch_rules = {
        "no_finish_event": "has_finished IS NOT TRUE",
        "finish_mismatch": "NOT reported_rows <=> rows_written",
        "commit_mismatch": "commits > 0 AND NOT committed <=> rows_written",
    }
    return project(
        join(successful_runs.distinct(), event_totals, "run_id", "left"),
        *successful_runs.columns,
        commit_count="coalesce(commits, 0)",
        committed_rows="if(commits IS NULL, 0, committed)",
        reported_rows="reported_rows",
        verdict=first_matching_label(mismatch_rules, otherwise="ok"),
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Find each job's streaks of consecutive failures and when the next successful run started.

    Grouping runs by their number of prior successes puts a streak with the success that ended it.
    """
    finished_runs = project(
        runs.filter("status IN ('SUCCESS', 'FAILED')"),
        "pipeline_name",
        "started_at",
        "run_id",
        has_failed="status = 'FAILED'",
    ).distinct()
    runs_with_success_count = with_sum_before(
        finished_runs,
        ["pipeline_name"],
        ["started_at", "run_id"],
        "if(has_failed, 0, 1)",
        "successes",
    )
    streaks = aggregate(
        runs_with_success_count,
        ["pipeline_name", "successes"],
        opening="min(struct(started_at, run_id))",
        failed_runs="count_if(has_failed)",
        recovered_at="max(if(has_failed, NULL, started_at))",
    )
    return project(
        streaks.filter("failed_runs > 0"),
        "opening.run_id AS first_run_id",
        "pipeline_name",
        "opening.started_at AS first_failed_at",
        "failed_runs",
        "recovered_at",
    )


def rejected_growth(runs: DataFrame) -> DataFrame:
    """Sum the rows read and rejected per job and UTC day, with a running total of rejections."""
    distinct_runs = project(
        runs,
        "run_id",
        "pipeline_name",
        run_day=timestamp_to_date("started_at"),
        read="greatest(rows_read, 0)",
        rejected="greatest(rows_rejected, 0)",
    ).distinct()
    daily_totals = aggregate(
        distinct_runs,
        ["pipeline_name", "run_day"],
        run_count="count(*)",
        rows_read="try_sum(read)",
        rows_rejected="try_sum(rejected)",
    )
    # Each window partition has one row per day, regardless of how often the job runs.
    window_spec = "PARTITION BY pipeline_name ORDER BY run_day"
    return project(
        daily_totals,
        "*",
        rejected_share="try_divide(rows_rejected, rows_read)",
        rejected_to_date=f"try_sum(rows_rejected) OVER ({window_spec})",
    )


def abandoned_runs(runs: DataFrame) -> DataFrame:
    """Find unfinished runs whose process must have died, since a later run of the job has ended."""
    finished_runs = runs.filter(is_in("status", TERMINAL_STATUSES))
    latest_finished = aggregate(
        finished_runs, ["pipeline_name"], last_ended_run_started_at="max(started_at)"
    )
    unfinished_runs = runs.filter(is_in("status", OPEN_STATUSES))
    candidates = unfinished_runs.select(
        "run_id", "pipeline_name", "status", "started_at"
    ).distinct()
    joined = join_skewed_lookup(candidates, latest_finished, ["pipeline_name"], "inner")
    return joined.filter("started_at < last_ended_run_started_at")
