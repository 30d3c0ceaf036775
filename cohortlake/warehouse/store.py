"""Access to the tables and run ledger under a warehouse's root directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlake.functions.payloads import sha256
from cohortlake.functions.sql import literal
from cohortlake.operators.frames import checkpoint_with_metrics, project, union_all
from cohortlake.session import get_shared_folder
from cohortlake.sources.folder import Folder
from cohortlake.warehouse.catalog import REJECTED_RECORDS
from cohortlake.warehouse.ledger import Ledger, Run
from cohortlake.warehouse.table import Table, TableSpec


class Warehouse:
    """The tables and run ledger that jobs read and write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.ledger = Ledger(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared checkpoint directory."""
        return cls(spark, f"{get_shared_folder(spark)}/warehouse-{uuid.uuid4().hex}")

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist yet."""
        return union_all(table.read() for table in self.parts(spec))

    def parts(self, spec: TableSpec) -> list[Table]:
        """Return the physical tables for ``spec``: one per job for the quarantine, else one."""
        jobs = (
            Folder(self.spark, self.root).names(spec.name)
            if spec == REJECTED_RECORDS
            else []
        )
        return [self._rejected_by(job) for job in jobs] or [self.table(spec)]

    def _rejected_by(self, job: str) -> Table:
        """Return a job's quarantine table, kept separate so jobs never scan each other's rows."""
        return Table(
            self.spark, f"{self.root}/{REJECTED_RECORDS.name}/{job}", REJECTED_RECORDS
        )

    def quarantine(
        self,
        run: Run,
        df: DataFrame,
        id_expr: str,
        reason: str = "reason",
        payload: str = "to_json(struct(*))",
        are_new: bool = False,
    ) -> int:
        """Quarantine invalid rows and count them as rejected, including any already stored.

        ``id_expr``, ``reason`` and ``payload`` are SQL expressions for a row's identifier,
        rejection reason and raw content. Rows with a null reason are skipped. Rejections the job
        has already stored are not written again. Streaming jobs, whose rows are known to be new,
        can set ``are_new`` to skip that lookup.
        """
        rejected_df = project(
            df,
            source_name=literal(run.job),
            source_reference=f"CAST({id_expr} AS STRING)",
            reason_code=reason,
            raw_payload=f"CAST({payload} AS BINARY)",
        ).filter("reason_code IS NOT NULL")
        rejected_df = run.stamp(
            project(rejected_df, "*", payload_sha256=sha256("raw_payload"))
        )
        table = self._rejected_by(run.job)
        if (previous_attempt_df := run.stored_before(table)) is not None:
            rejected_count = previous_attempt_df.count()
        elif are_new or not table.exists():
            rejected_count = table.append(rejected_df)
        else:
            rejected_df, metrics = checkpoint_with_metrics(rejected_df, rows="count(*)")
            rejected_count = metrics["rows"]
            table.append(table.unseen(rejected_df))
        run.rows_rejected += rejected_count
        return rejected_count
