"""The landing zone: one Parquet file or folder per input, read with an explicit schema."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortlake.functions.sql import literal
from cohortlake.functions.times import timestamp_to_utc_ntz
from cohortlake.sources.folder import Folder

SCHEMAS = {
    "attendance_marks": """
        mark_seq BIGINT, report_day DATE, received_at TIMESTAMP, batch_id BIGINT,
        student_id BIGINT, attendance_id BIGINT, class_id BIGINT, class_date STRING,
        start_time STRING, attendance_status STRING, student_batch_status STRING,
        student_name STRING, student_rating STRING, batch_name STRING, course_id BIGINT,
        course_name STRING, bundle_id BIGINT, bundle_name STRING, teacher_id BIGINT,
        teacher_name STRING, remarks STRING""",
    "api_pages": """
        response_id BIGINT, resource STRING, request_key STRING, page INT, per_page INT,
        http_status INT, body STRING, received_at TIMESTAMP""",
    "excluded_batches": "batch_id BIGINT, reason STRING",
    "webhook_deliveries": """
        request_id STRING, received_at TIMESTAMP, remote_addr STRING,
        headers ARRAY<STRUCT<name: STRING, value: STRING>>, body BINARY, latency_ms DOUBLE""",
    "webhook_events": """
        event_seq BIGINT, source STRING, received_at TIMESTAMP_NTZ, raw_payload STRING,
        legacy_source_database STRING, legacy_source_id BIGINT, dedup_key STRING""",
    "legacy_events": """
        legacy_id BIGINT, source_database STRING, source STRING, received_at TIMESTAMP_NTZ,
        raw_payload STRING""",
    "retry_queue": "file_name STRING, state STRING, content BINARY, modified_at TIMESTAMP",
    "import_files": """
        file_id BIGINT, source_name STRING, file_name STRING, sheet_name STRING,
        required_columns ARRAY<STRING>, content BINARY, uploaded_at TIMESTAMP""",
    "collection_windows": """
        window_id BIGINT, org_id BIGINT, job_name STRING, start_date STRING, end_date STRING,
        lookback_days INT, chunk_days INT, requested_at TIMESTAMP""",
    "job_runs": """
        run_id STRING, pipeline_name STRING, run_type STRING, status STRING,
        scheduled_for TIMESTAMP, started_at TIMESTAMP, finished_at TIMESTAMP, rows_read BIGINT,
        rows_written BIGINT, rows_rejected BIGINT, checkpoint_before STRING,
        checkpoint_after STRING, error_category STRING, error_message STRING, host_name STRING,
        metadata STRING""",
    "run_events": """
        audit_id BIGINT, run_id STRING, component STRING, event_type STRING, status STRING,
        occurred_at TIMESTAMP, row_count BIGINT, duration_ms BIGINT, details STRING""",
}

# Columns that older attendance extracts do not have.
OPTIONAL_MARK_COLUMNS = ("attendance_id", "student_batch_status")


@dataclass(frozen=True)
class Landing:
    """Read-only access to the input datasets under ``root``."""

    spark: SparkSession
    root: str
    cutoff: datetime | None = None

    def before(self, cutoff: datetime) -> "Landing":
        """Return a view of the landing zone before ``cutoff``, for point-in-time rebuilds."""
        return replace(self, cutoff=cutoff)

    def has(self, name: str) -> bool:
        """Return whether the input exists in the landing zone."""
        return Folder(self.spark, self._path(name)).exists()

    def size(self, name: str) -> int:
        """Return the size of the input in bytes."""
        return Folder(self.spark, self._path(name)).size()

    def read(self, name: str) -> DataFrame:
        """Read an input as a batch DataFrame."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        return self._up_to_cutoff(df)

    def stream(
        self,
        name: str,
        max_bytes_per_batch: int | None = None,
        is_optional: bool = False,
    ) -> DataFrame:
        """Read an input as a file stream. An optional input does not have to exist yet."""
        # By default Spark would skip a file that lands with a modification time a week old.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        path = self._path(name)
        if Folder(self.spark, path).is_file() or (is_optional and not self.has(name)):
            # A file stream source requires either a glob or the path of an existing folder.
            path = f"{self.root}/{{{name}.parquet}}"
        return self._up_to_cutoff(reader.parquet(path))

    def marks(self) -> DataFrame:
        """Read the attendance marks, dropping optional columns that are absent from every file.

        With the explicit schema alone, a missing column would be read as all nulls.
        """
        path = self._path("attendance_marks")
        missing_columns = set(OPTIONAL_MARK_COLUMNS) - set(
            self.spark.read.parquet(path).columns
        )
        if missing_columns:
            missing_columns -= set(
                self.spark.read.parquet(path, mergeSchema=True).columns
            )
        return self.read("attendance_marks").drop(*missing_columns)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _up_to_cutoff(self, df: DataFrame) -> DataFrame:
        if self.cutoff is None or "received_at" not in df.columns:
            return df
        cutoff = literal(self.cutoff)
        has_timezone = dict(df.dtypes)["received_at"] == "timestamp"
        return df.filter(
            f"received_at < {cutoff if has_timezone else timestamp_to_utc_ntz(cutoff)}"
        )
