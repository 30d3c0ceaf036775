"""Merge-on-read tables stored as append-only, partitioned Parquet.

Each write creates one partition, ``write_kind=change/write_number=N``, and the current row for a
key is the one with the highest write number. Compaction is a regular job that rewrites the current
rows as ``write_kind=snapshot/write_number=N``, after which readers skip the writes it replaces.

Writes are staged and then renamed into place, so partial writes are never visible and concurrent
writers cannot commit the same version. This requires a file system with atomic directory renames.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlake.errors import ConcurrentWrite
from cohortlake.functions.keys import fingerprint
from cohortlake.functions.sql import literal, struct
from cohortlake.operators import lookup
from cohortlake.operators.frames import checkpoint, observe_metrics, project
from cohortlake.operators.joins import join_skewed_lookup
from cohortlake.operators.keyed import last_per_key
from cohortlake.operators.lookup import KEY_HASH, KEY_RANGE, KeySet
from cohortlake.sources.folder import Folder

_CHANGE = "write_kind=change"
_SNAPSHOT = "write_kind=snapshot"
_WRITE_NUMBER_COLUMN = "write_number"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage settings.

    Attributes:
        name: The path relative to the warehouse root, such as ``bronze/students``.
        data: The DDL of the data columns.
        lineage: The DDL of the lineage columns.
        key: The primary key columns, compared with null-safe equality.
        keep_first: The columns that retain their original values on upsert.
        append_only: Whether stored rows are immutable.
        is_streamed: Whether the table is a streaming source, and so must retain its change
            partitions after a snapshot.
        looked_up_by: The lookup key columns. Files are sorted by their hash for data skipping.
    """

    name: str
    data: str
    lineage: str = ""
    key: tuple[str, ...] = ()
    keep_first: tuple[str, ...] = ()
    append_only: bool = False
    is_streamed: bool = False
    looked_up_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The names of the data columns."""
        return [column_def.split()[0] for column_def in self.data.split(",")]

    @cached_property
    def types(self) -> dict[str, str]:
        """A mapping from column name to SQL type, for both data and lineage columns."""
        column_defs = f"{self.data},{self.lineage}".split(",")
        return dict(column_def.split() for column_def in column_defs if column_def)

    @property
    def schema(self) -> str:
        """The full table schema as a DDL string."""
        return ", ".join(
            f"{name} {column_type}" for name, column_type in self.types.items()
        )


def _partition_path(write_kind: str, version: int) -> str:
    return f"{write_kind}/{_WRITE_NUMBER_COLUMN}={version}"


class Table:
    """A versioned Parquet table. Write methods return the number of rows written.

    Batch reads reflect the table at the time of the call and are unaffected by later writes.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.spec = spec

    def version(self) -> int:
        """Return the latest write number, or 0 if the table has never been written to."""
        return max([0, *self._numbers(_CHANGE), *self._numbers(_SNAPSHOT)])

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self.version() > 0

    def writes_since_snapshot(self) -> int:
        """Count the change partitions a reader must scan in addition to the latest snapshot."""
        return sum(partition.startswith(_CHANGE) for partition in self._live())

    def read(self, *columns: str) -> DataFrame:
        """Read the current rows. Given ``columns``, only those and the key are read and shuffled."""
        partitions = self._live()
        return self._current(self._scan(partitions), len(partitions), columns)

    def data(self) -> DataFrame:
        """Read the current rows without their lineage columns."""
        return project(self.read(), *self.spec.columns)

    def keys_of(self, rows: DataFrame) -> KeySet:
        """Extract this table's lookup keys from ``rows``."""
        return KeySet.of(self._conformed(rows), self.spec.looked_up_by or self.spec.key)

    def lookup(self, keys: KeySet) -> DataFrame:
        """Return the rows matching ``keys``.

        Other rows are never shuffled, and most are not read at all if the files are sorted.
        """
        partitions = self._live()
        if not partitions:
            return self.read()
        if self.spec.looked_up_by:
            matched_df = keys.among_sorted(
                self._scan(partitions), map(self._folder.size, partitions)
            )
        else:
            matched_df = keys.among(self._scan(partitions))
        return self._current(matched_df, len(partitions))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table. ``rows`` is evaluated twice."""
        existing_keys_df = (
            self.lookup(self.keys_of(rows)).select(*self.spec.key).distinct()
        )
        return join_skewed_lookup(rows, existing_keys_df, self.spec.key, "left_anti")

    def appended_at(self, version: int) -> DataFrame:
        """Return the rows appended in the given version."""
        return self._current(self._scan([_partition_path(_CHANGE, version)]), 1)

    def written_by(self, run_id: str) -> DataFrame:
        """Return the rows whose ``pipeline_run_id`` equals ``run_id``."""
        df = self._scan(self._live()).filter(f"pipeline_run_id = {literal(run_id)}")
        return self._current(df, 1)

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the appended rows as a streaming DataFrame."""
        reader = self._spark.readStream.schema(self.spec.schema).option(
            "recursiveFileLookup", True
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(f"{self._folder.path}/{_CHANGE}/*")

    def append(self, rows: DataFrame, after: int | None = None) -> int:
        """Append rows, filling missing columns with nulls and dropping those not in the schema.

        For optimistic concurrency control, set ``after`` to the :meth:`version` the rows were
        derived from. If another job has written since, nothing is appended and ``ConcurrentWrite``
        is raised.
        """
        return self._write(rows, _CHANGE, None if after is None else after + 1)

    def insert_new(self, rows: DataFrame) -> int:
        """Insert only the rows whose key is not yet in the table."""
        version = self.version()
        return self.append(self.unseen(checkpoint(rows)) if version else rows, version)

    def upsert(self, rows: DataFrame, after: int | None = None) -> int:
        """Insert new keys and overwrite existing ones. Keys must be unique within ``rows``."""
        return self.append(rows, after)

    def upsert_changes(self, rows: DataFrame, keep: Sequence[str] = ()) -> int:
        """:meth:`upsert` only new or changed rows.

        ``keep`` lists columns whose existing values are preserved, in addition to ``keep_first``.
        """
        if version := self.version():
            spec, rows = self.spec, self._conformed(rows)
            compare_columns = [
                name for name in spec.types if name not in (*spec.keep_first, *keep)
            ]
            fingerprint_expr = f"{struct(fingerprint(compare_columns))} AS _content"
            existing_df = project(
                self.read(), *spec.key, _stored=struct([fingerprint_expr, *keep])
            )
            joined_df = join_skewed_lookup(
                project(rows, "*", fingerprint_expr), existing_df, spec.key
            )
            keep_exprs = {
                name: f"if(_stored IS NULL, {name}, _stored.{name})" for name in keep
            }
            select_exprs = {name: keep_exprs.get(name, name) for name in spec.types}
            rows = project(
                joined_df.filter("NOT _content <=> _stored._content"), **select_exprs
            )
        return self.upsert(rows, version)

    def replace(self, rows: DataFrame, expected_bytes: int = 0) -> int:
        """Overwrite the table. ``expected_bytes`` determines the number of key range partitions."""
        return self._write(rows, _SNAPSHOT, None, expected_bytes)

    def compact(self) -> int:
        """Rewrite the current rows as a snapshot. Safe to run alongside concurrent writers."""
        partitions = self._live()
        if not partitions or partitions[-1].startswith(_SNAPSHOT):
            return 0
        current_df = self._current(self._scan(partitions), len(partitions))
        latest_version = int(partitions[-1].rpartition("=")[2])
        return self._write(
            current_df,
            _SNAPSHOT,
            latest_version,
            sum(map(self._folder.size, partitions)),
        )

    def superseded(self) -> list[str]:
        """List the partition paths replaced by a snapshot, which a retention policy may delete."""
        write_kinds = [_SNAPSHOT] if self.spec.is_streamed else [_SNAPSHOT, _CHANGE]
        partitions = [
            _partition_path(kind, version)
            for kind in write_kinds
            for version in self._numbers(kind)
        ]
        live = set(self._live())
        return [
            f"{self._folder.path}/{partition}"
            for partition in partitions
            if partition not in live
        ]

    def _numbers(self, write_kind: str) -> list[int]:
        return sorted(
            int(name.removeprefix(f"{_WRITE_NUMBER_COLUMN}="))
            for name in self._folder.names(write_kind)
        )

    def _live(self) -> list[str]:
        """List the latest snapshot partition and all later change partitions, oldest first."""
        snapshot_version = max(self._numbers(_SNAPSHOT), default=0)
        changes = [
            _partition_path(_CHANGE, version)
            for version in self._numbers(_CHANGE)
            if version > snapshot_version
        ]
        return (
            [_partition_path(_SNAPSHOT, snapshot_version), *changes]
            if snapshot_version
            else changes
        )

    def _scan(self, partitions: list[str]) -> DataFrame:
        if not partitions:
            return self._conformed(self._spark.range(0).filter("false").drop("id"))
        internal_columns = (
            [_WRITE_NUMBER_COLUMN, KEY_RANGE, KEY_HASH]
            if self.spec.looked_up_by
            else [_WRITE_NUMBER_COLUMN]
        )
        schema = ", ".join(
            [self.spec.schema, *(f"{name} BIGINT" for name in internal_columns)]
        )
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(
            *(f"{self._folder.path}/{partition}" for partition in partitions)
        )

    def _current(
        self, rows: DataFrame, num_writes: int, columns: Sequence[str] = ()
    ) -> DataFrame:
        spec, columns = self.spec, columns or list(self.spec.types)
        if num_writes > 1 and not spec.append_only:
            required_columns = [
                name for name in spec.types if name in (*spec.key, *columns)
            ]
            keep_first = [name for name in spec.keep_first if name in required_columns]
            rows = last_per_key(
                project(rows, *required_columns, _WRITE_NUMBER_COLUMN),
                spec.key,
                [_WRITE_NUMBER_COLUMN],
                keep_first,
            )
        return project(rows, *columns)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        input_columns = set(rows.columns)
        cast_exprs = {
            name: f"CAST({name if name in input_columns else 'NULL'} AS {column_type})"
            for name, column_type in self.spec.types.items()
        }
        return project(rows, **cast_exprs)

    def _write(
        self,
        rows: DataFrame,
        write_kind: str,
        version: int | None,
        expected_bytes: int = 0,
    ) -> int:
        """Stage and commit a partition as ``version``, or as the next available version if None."""
        output_df = self._conformed(rows)
        options = {}
        partition_by = None
        if lookup_columns := self.spec.looked_up_by:
            output_df = project(
                output_df, "*", **{KEY_HASH: lookup.key_hash(lookup_columns)}
            )
            partition_by = KEY_RANGE
            if set(lookup_columns).isdisjoint(rows.columns):
                output_df = project(output_df, "*", **{KEY_RANGE: "1L"})
            else:
                output_df = lookup.cluster_by_key_hash(output_df, expected_bytes)
                options = lookup.PARQUET_OPTIONS
        observed_df, observation = observe_metrics(output_df, rows="count(*)")
        staging_dir = f"_drafts/_{uuid.uuid4().hex}"
        writer = observed_df.write.options(**options)
        writer.parquet(f"{self._folder.path}/{staging_dir}", partitionBy=partition_by)
        while not self._folder.publish(
            staging_dir, _partition_path(write_kind, version or self.version() + 1)
        ):
            if version:
                raise ConcurrentWrite(
                    f"another job has written {self.spec.name} meanwhile"
                )
        return observation.get["rows"]
