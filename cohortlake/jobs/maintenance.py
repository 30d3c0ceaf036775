"""Table maintenance that keeps reads and lookups fast as streaming writes accumulate."""

from cohortlake.jobs.base import Context, job
from cohortlake.warehouse.catalog import TABLES, WEBHOOK_HISTORY
from cohortlake.warehouse.ledger import Run


@job()
def compact_tables(context: Context, run: Run) -> None:
    """Compact each table with at least ``compact_after_writes`` writes since its last snapshot.

    Also sort the landed event history by key if needed, and roll up the ledger's completed days.
    No rows are changed and nothing is deleted, so jobs and streams can run concurrently.
    Compacted tables are listed under ``compacted`` in the run's notes.
    """
    warehouse = context.warehouse
    compacted_tables = run.notes["compacted"] = []

    def record_compaction(table_name: str, row_count: int) -> None:
        compacted_tables.append(table_name)
        run.rows_read += row_count
        run.commit(row_count)

    if event_count := context.event_log.sort_history():
        record_compaction(WEBHOOK_HISTORY.name, event_count)
    for spec in TABLES.values():
        for part in warehouse.parts(spec):
            if part.writes_since_snapshot() >= context.settings.compact_after_writes:
                record_compaction(spec.name, part.compact())
    warehouse.ledger.roll()
