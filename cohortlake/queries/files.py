"""Queries over uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs import imports
from cohortlake.operators.joins import join
from cohortlake.queries.scratch import create_context, run_job_and_read_table
from cohortlake.warehouse import catalog


def import_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's import status, with row counts if loaded or a reason if rejected."""
    ledger_df = run_job_and_read_table(
        spark, data_dir, imports.import_files, catalog.IMPORT_LEDGER
    )
    return ledger_df.drop("import_id", "file_name")


def _import_rows_by_suffix(
    spark: SparkSession, data_dir: str, suffix_pattern: str
) -> DataFrame:
    context = create_context(spark, data_dir)
    imports.import_files(context)
    ledger_df = context.warehouse.read(catalog.IMPORT_LEDGER)
    matching_files_df = ledger_df.filter(
        rf"file_name RLIKE r'(?i)\.({suffix_pattern})\z'"
    )
    imported_df = context.warehouse.table(catalog.IMPORTED_ROWS).data()
    return join(imported_df, matching_files_df, "file_id", "left_semi").drop(
        "import_id"
    )


def import_delimited_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV and TSV records into Bronze as JSON, with hashes and record numbers."""
    return _import_rows_by_suffix(spark, data_dir, "csv|tsv")


def import_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load XLSX rows into Bronze as JSON with hashes, preserving cell types."""
    return _import_rows_by_suffix(spark, data_dir, "xlsx")


def load_enrollment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enrollment log into Bronze from its CSV exports."""
    job = imports.load_enrollment_export
    return run_job_and_read_table(
        spark, data_dir, job, catalog.BRONZE_ENROLLMENT_REPORTS
    )
