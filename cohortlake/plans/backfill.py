"""Backfill the event log from legacy event stores."""

from pyspark.sql import DataFrame

from cohortlake.functions.payloads import sha256
from cohortlake.operators.frames import aggregate, project
from cohortlake.operators.joins import join
from cohortlake.sources.documents import with_payload_hash

_STORE = "legacy_source_database"
_ID = "legacy_source_id"
_LOG_COLUMN_MAPPING = {"source_database": _STORE, "legacy_id": _ID}


def find_missing_events(legacy: DataFrame, log: DataFrame) -> DataFrame:
    """Return the legacy rows that are not yet in the log, tagged with their source store and id.

    Store and id are the only join keys, so an event whose payload has changed is not copied again.
    """
    renamed = legacy.withColumnsRenamed(_LOG_COLUMN_MAPPING)
    return join(
        renamed, log.select(_STORE, _ID).dropna().distinct(), [_STORE, _ID], "left_anti"
    )


def summarise_stores(legacy: DataFrame, copied: DataFrame) -> DataFrame:
    """Return the read count, copied count and highest id for each legacy store."""
    read_stats = aggregate(
        legacy, ["source_database"], rows_read="count(*)", highest_id="max(legacy_id)"
    )
    write_stats = aggregate(
        project(copied, source_database=_STORE), ["source_database"], n="count(*)"
    )
    joined = join(read_stats, write_stats, "source_database", "left")
    return project(joined, "* EXCEPT (n)", rows_written="coalesce(n, 0)")


def changed_since_copy(legacy: DataFrame, log: DataFrame) -> DataFrame:
    """Find copied events whose payload in the legacy store now differs from the one in the log.

    JSON payloads are compared by content, and all others as text.
    """

    def hash_payloads(events: DataFrame, hash_column: str) -> DataFrame:
        hash_exprs = {hash_column: f"coalesce(of_json, {sha256('raw_payload')})"}
        return project(
            with_payload_hash(events, "of_json", "raw_payload"),
            _STORE,
            _ID,
            **hash_exprs,
        )

    stored_hashes = hash_payloads(log.dropna(subset=[_STORE, _ID]), "stored_sha256")
    legacy_hashes = hash_payloads(
        legacy.withColumnsRenamed(_LOG_COLUMN_MAPPING), "legacy_sha256"
    )
    joined = join(stored_hashes.distinct(), legacy_hashes, [_STORE, _ID])
    return joined.filter("NOT stored_sha256 <=> legacy_sha256")
