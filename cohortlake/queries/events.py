"""Batch queries over webhook deliveries, the event log and the retry queue."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs import events
from cohortlake.operators.frames import checkpoint, project, union_all
from cohortlake.plans import (
    admission,
    backfill,
    deliveries,
    enrollments,
    retries,
    revisions,
    traffic,
)
from cohortlake.queries.scratch import create_context, run_job_and_read_table
from cohortlake.settings import AuthMode, WebhookSettings, secret_from_environment
from cohortlake.sources.landing import Landing
from cohortlake.streaming.catch_up import consolidate_events
from cohortlake.warehouse import catalog

# Dummy secrets for running the queries on sample deliveries. Jobs and streams have no default.
_EXAMPLE_SECRETS = {
    "hmac": "example-signing-key",
    "shared_secret": "example-shared-token",
}


def get_auth_settings(auth_mode: AuthMode) -> dict[str, str]:
    """Return auth settings using the environment's secret, falling back to the example secret."""
    return {
        "auth": auth_mode,
        "secret": secret_from_environment(auth_mode) or _EXAMPLE_SECRETS[auth_mode],
    }


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("webhook_deliveries")


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's content type, size, encoding and JSON structure."""
    return run_job_and_read_table(
        spark, data_dir, events.screen_deliveries, catalog.DELIVERY_CHECKS
    )


def identify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, ID and deduplication key of each valid event."""
    validated_df = deliveries.validate(
        _read_deliveries(spark, data_dir), WebhookSettings()
    )
    identified_df = deliveries.identify(validated_df.filter("body_fault IS NULL"))
    return identified_df.select("request_id", "event_name", "event_id", "dedup_key")


def dedup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that deduplication would drop but that differ from the first with that key."""
    return revisions.key_conflicts(_read_deliveries(spark, data_dir), WebhookSettings())


def verify_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery for a recent timestamp, an unused nonce and a valid HMAC signature."""
    settings = WebhookSettings(**get_auth_settings("hmac"))
    return admission.authenticate(_read_deliveries(spark, data_dir), settings)


def verify_shared_secret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery for the correct shared secret."""
    settings = WebhookSettings(**get_auth_settings("shared_secret"))
    return admission.authenticate(_read_deliveries(spark, data_dir), settings)


def webhook_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery counts per outcome and recent write latency, with all checks enabled."""
    context = create_context(
        spark, data_dir, deduplicate=True, **get_auth_settings("hmac")
    )
    registered_keys = context.event_log.registered_keys
    outcomes_df = admission.decide(
        _read_deliveries(spark, data_dir), context.settings.webhook, registered_keys
    )
    return traffic.ingest_metrics(checkpoint(outcomes_df))


def approx_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which clients send at least 1% of all deliveries, for rate limit tuning."""
    return traffic.top_clients(_read_deliveries(spark, data_dir))


def approx_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate arrival lag percentiles per event name and month."""
    return traffic.arrival_lag(Landing(spark, data_dir).read("webhook_events"))


def backfill_legacy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill legacy events and return the event log, flagging backfilled rows with ``is_new``."""
    context = create_context(spark, data_dir)
    events.backfill_legacy_events(context)
    columns = "event_seq legacy_source_database legacy_source_id source received_at raw_payload"
    existing_df = context.landing.read("webhook_events")
    backfilled_df = context.event_log.appended.read()
    dfs_by_flag = {"false": existing_df, "true": backfilled_df}
    return union_all(
        project(df, *columns.split(), is_new=flag) for flag, df in dfs_by_flag.items()
    )


def legacy_payload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backfilled events whose source payload has since changed. Backfills do not detect this."""
    landing = Landing(spark, data_dir)
    legacy_df = landing.read("legacy_events")
    event_log_df = landing.read("webhook_events")
    return backfill.changed_since_copy(legacy_df, event_log_df)


def replay_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one replay pass and return the outcome of each pending or abandoned queue file."""
    return run_job_and_read_table(
        spark, data_dir, events.replay_retry_queue, catalog.QUEUE_STATES
    )


def replay_during_outage(
    spark: SparkSession, data_dir: str, num_passes: int = 3
) -> DataFrame:
    """Return each pending queue file's state after ``num_passes`` replays in an event log outage."""
    context = create_context(spark, data_dir, log_is_writable=False, claim_timeout=None)
    for _ in range(num_passes):
        events.replay_retry_queue(context)
    return context.warehouse.table(catalog.QUEUE_STATES).data()


def retry_backlog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the retry backlog by state."""
    return retries.backlog(Landing(spark, data_dir).read("retry_queue"))


def retry_oldest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 oldest pending events in the retry queue."""
    return retries.oldest_pending(Landing(spark, data_dir).read("retry_queue"))


def consolidate_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate stored, legacy, delivered and queued events, flagging purchases used in Silver."""
    context = create_context(
        spark, data_dir, deduplicate=True, **get_auth_settings("hmac")
    )
    consolidate_events(context)
    table = context.warehouse.table(catalog.SILVER_ENROLLMENTS)
    enrollments_df = table.read("has_webhook_transaction", *enrollments.INGESTION_ORDER)
    return enrollments.build_event_lineage(context.event_log.read(), enrollments_df)
