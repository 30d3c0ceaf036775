"""End-to-end event job: load all event sources into one ordered log, then update Silver from it."""

from cohortlake.jobs.base import Context
from cohortlake.jobs.collect import collect_enrollment_reports
from cohortlake.jobs.events import backfill_legacy_events, replay_retry_queue
from cohortlake.session import meanwhile
from cohortlake.streaming.live import start_purchase_stream, merge_stored_reports
from cohortlake.streaming.webhooks import ingest_webhooks
from cohortlake.warehouse.ledger import Run


def _merge_reports_into_silver(context: Context) -> Run:
    run = collect_enrollment_reports(context)
    merge_stored_reports(context)
    return run


def consolidate_events(context: Context) -> list[Run]:
    """Run the backfill, webhook ingestion and retry replay, then update Silver enrollments.

    Each step resumes where it stopped, so a rerun neither duplicates events nor changes any
    ``event_seq``. Returns the batch job runs; the streams record their own runs.
    """
    with meanwhile(
        context.spark, _merge_reports_into_silver, context
    ) as reports_future:
        runs = (
            [backfill_legacy_events(context)]
            if context.landing.has("legacy_events")
            else []
        )
        ingest_webhooks(context).awaitTermination()
        runs.append(replay_retry_queue(context))
    start_purchase_stream(context).awaitTermination()
    return [*runs, reports_future.result()]
