"""The append-only log of webhook events."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cohortlake.errors import ConcurrentWrite, EventLogUnavailable
from cohortlake.operators.frames import aggregate, project, union_all
from cohortlake.operators.joins import join
from cohortlake.sources.folder import is_storage_failure
from cohortlake.sources.landing import Landing
from cohortlake.warehouse.table import Table

_HISTORY = "webhook_events"


@contextmanager
def _raise_outage_on_write_failure() -> Iterator[None]:
    """Wrap write conflicts and storage failures in ``EventLogUnavailable``.

    Other errors, such as a cancelled job or an invalid plan, are not outages and must propagate.
    """
    try:
        yield
    except Exception as error:
        if isinstance(error, ConcurrentWrite) or is_storage_failure(error):
            raise EventLogUnavailable("the write to the event log failed") from error
        raise


class EventLog:
    """A combined view of historical events that predate the warehouse and those appended since.

    Each deduplication key is stored on its event's row, so the two are committed atomically. Files
    are sorted by the hash of that key, so lookups need no separate index. Historical events are
    read from the landing zone until :meth:`sort_history` rewrites them in the same order, and must
    not change once new events have been appended.

    Each instance serves one writer and uses optimistic concurrency control: :meth:`append` fails
    if another writer has appended since the instance was created. This prevents concurrent writers
    from storing duplicate keys or ``event_seq`` values.
    """

    def __init__(
        self, landing: Landing, history: Table, appended: Table, is_open: bool
    ) -> None:
        self._landing = landing
        self._sorted_history = history
        self._tables = [appended, history] if history.exists() else [appended]
        self._version = appended.version()
        self._is_open = is_open
        self.appended = appended

    def read(self) -> DataFrame:
        """Return all historical and appended events."""
        return union_all(
            [*(table.data() for table in self._tables), *self._landed_history()]
        )

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of all existing and future events."""
        has_history = self._landing.has(_HISTORY)
        history_dfs = (
            [self._landing.stream(_HISTORY, max_bytes_per_batch)] if has_history else []
        )
        return union_all([self.appended.stream(max_bytes_per_batch), *history_dfs])

    def registered_keys(self, candidates_df: DataFrame) -> DataFrame:
        """Return the ``dedup_key`` values in ``candidates_df`` that already exist in the log.

        The result may also contain a few stored keys that were not requested. Each row includes
        the ``request_id`` that stored the key, if known.
        """
        keys = self.appended.keys_of(candidates_df.filter("dedup_key IS NOT NULL"))
        table_dfs = [
            table.lookup(keys).select("dedup_key", "request_id")
            for table in self._tables
        ]
        landing_dfs = [
            keys.among(df.select("dedup_key").dropna()) for df in self._landed_history()
        ]
        return union_all([*table_dfs, *landing_dfs])

    def unregistered(self, events_df: DataFrame) -> DataFrame:
        """Return the events whose ``dedup_key`` is not yet in the log.

        Every event must have a non-null key. ``events_df`` is evaluated twice.
        """
        existing_keys_df = (
            self.registered_keys(events_df).select("dedup_key").distinct()
        )
        return join(events_df, existing_keys_df, "dedup_key", "left_anti")

    def require_writable(self) -> None:
        """Raise if the log is closed for maintenance."""
        if not self._is_open:
            raise EventLogUnavailable("the event log is closed for writes")

    def append(self, events_df: DataFrame) -> int:
        """Append the events atomically and return the number of rows written.

        If a 1-based ``place`` column is present, ``event_seq`` is assigned in that order,
        continuing from the current maximum.
        """
        self.require_writable()
        with _raise_outage_on_write_failure():
            if "place" in events_df.columns:
                events_df = project(
                    events_df, "*", event_seq=f"{self._highest_seq()}L + place"
                )
            rows_written = self.appended.append(events_df, after=self._version)
        self._version += 1
        return rows_written

    def last_appended(self) -> DataFrame:
        """Return the events from the latest commit known to this instance."""
        return self.appended.appended_at(self._version)

    def compact(self) -> None:
        """Compact the appended events and sort the history by key if it is not already sorted."""
        self.appended.compact()
        self.sort_history()

    def sort_history(self) -> int:
        """Rewrite the landed history sorted by key and return its row count (0 if already done)."""
        unsorted_dfs = self._landed_history()
        table = self._sorted_history
        return sum(
            table.replace(df, self._landing.size(_HISTORY)) for df in unsorted_dfs
        )

    def _highest_seq(self) -> int:
        """Return the maximum ``event_seq``, checking the latest commit first.

        Backfilled events have no sequence number, so fall back to a full scan if none is found.
        """
        agg_exprs = {"highest": "max(event_seq)"}
        last_seq = (
            self._version
            and aggregate(self.last_appended(), [], **agg_exprs).first().highest
        )
        return last_seq or max(
            aggregate(self.read(), [], **agg_exprs).first().highest or 0, 0
        )

    def _landed_history(self) -> list[DataFrame]:
        use_landing = (
            self._landing.has(_HISTORY) and self._sorted_history not in self._tables
        )
        return [self._landing.read(_HISTORY)] if use_landing else []
