"""Jobs that load uploaded files."""

from pyspark.sql import DataFrame

from cohortlake.errors import RefusedFile
from cohortlake.jobs.base import Context, job
from cohortlake.operators.frames import checkpoint_with_metrics, project, spread
from cohortlake.operators.joins import NARROW_ROW_BYTES, broadcast_if_small, join
from cohortlake.plans import imports
from cohortlake.session import meanwhile
from cohortlake.warehouse import catalog
from cohortlake.warehouse.ledger import Run


def import_uploads(
    context: Context, run: Run, files: DataFrame, records: DataFrame | None = None
) -> None:
    """Validate files, load each one atomically, and record the outcome in the import ledger.

    Either ``files`` has a ``content`` column, or ``records`` is supplied from ``read_uploads``.
    Rows are written before the ledger. If the run is interrupted between the two writes, the next
    run skips the existing rows and only updates the ledger.
    """
    ledger_table = context.warehouse.table(catalog.IMPORT_LEDGER)
    rows_table = context.warehouse.table(catalog.IMPORTED_ROWS)
    loaded_df = ledger_table.read().filter("status = 'LOADED'")
    if ledger_table.exists():
        loaded_ids_df = broadcast_if_small(
            loaded_df.select("file_id"), loaded_df.count() * NARROW_ROW_BYTES
        )
        files = join(files, loaded_ids_df, "file_id", "left_anti")
    is_landed = records is None
    metadata_df = imports.describe_files(
        imports.with_file_metadata(files) if is_landed else files
    )
    records = imports.read_records(metadata_df, records)
    validated_df = imports.validate_files(
        metadata_df, records, loaded_df.select("import_id")
    )
    rows_written = rows_table.insert_new(
        run.stamp(imports.build_imported_rows(validated_df, records))
    )

    entries_df, metrics = checkpoint_with_metrics(
        imports.build_import_ledger(validated_df, rows_table.read()),
        rows_read="coalesce(sum(rows_read), 0)",
        refused="count(reason)",
    )
    item_runs_df = project(
        entries_df,
        "rows_read",
        item="file_id",
        pipeline_name="concat_ws(':', 'manual_import', source_name)",
        rows_written="rows_loaded",
        checkpoint_after="to_json(struct(file_sha256))",
        error_category="reason",
    )
    context.warehouse.ledger.record_items(run, item_runs_df)
    ledger_table.upsert(run.stamp(entries_df))
    run.rows_read = metrics["rows_read"]
    run.notes["refused_files"] = metrics["refused"]
    if metrics["refused"]:
        run.fail(RefusedFile)
    run.commit(rows_written)


@job()
def import_files(context: Context, run: Run) -> None:
    """Incrementally load CSV, TSV and XLSX uploads from the landing zone."""
    import_uploads(context, run, spread(context.landing.read("import_files")))


def load_exports(
    context: Context, run: Run, files: DataFrame, records: DataFrame | None = None
) -> None:
    """Upsert CSV exports of the enrollment report into Bronze, keeping the latest records."""
    payload_column = "content" if records is None else "file_name"
    exports_df, records = imports.read_exports(files, records)
    table = context.warehouse.table(catalog.BRONZE_ENROLLMENT_REPORTS)
    reports_df = run.stamp(imports.get_latest_export_records(records))
    with meanwhile(context.spark, table.upsert_changes, reports_df) as upsert_future:
        context.warehouse.quarantine(run, exports_df, "file_id", payload=payload_column)
        run.rows_read = records.count()
    run.commit(upsert_future.result())


@job(run_type="backfill")
def load_enrollment_export(context: Context, run: Run) -> None:
    """Load enrollment report exports from the uploads in the landing zone."""
    load_exports(context, run, context.landing.read("import_files"))
