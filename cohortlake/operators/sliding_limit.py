"""An exact per-key sliding-window rate limiter in which rejected arrivals do not count.

Each decision depends on earlier decisions, so no window function can express it. Three steps keep
a hot key from overloading a single task:

1. The dependency ends wherever a key stays under its limit for one window. Counting arrivals per
   window finds those boundaries and the bursts between them. Arrivals outside a burst are admitted
   without further checks, and the bursts of one key are processed in parallel.
2. A burst's arrivals are counted per timestamp, sorted and packed into one row per second, all in
   parallel. The task that scans the burst only binary-searches those arrays from one admission to
   the next, so its iterations are bounded by the limit and the time span, not by traffic volume.
3. A very large burst is processed in sequential chunks (``legs``). Only the last ``limit``
   admissions are carried over from one chunk to the next.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlake.errors import ConfigurationError
from cohortlake.operators.frames import (
    aggregate,
    checkpoint_with_metrics,
    project,
    rewritten,
    union_all,
)
from cohortlake.operators.joins import (
    join_skewed_lookup,
    broadcast_if_small,
    join,
    broadcast_size_expr,
)

_SLOT_WINDOW = "OVER (PARTITION BY key ORDER BY slot)"
_ARRIVALS_PER_LEG = 20_000_000


@dataclass(frozen=True)
class SlidingWindowRateLimiter:
    """Admit an arrival if its key had fewer than ``limit`` admissions in the last ``seconds``.

    Both window bounds are inclusive. Arrivals have the columns ``key``, ``received_at`` and a
    unique ``request_id``, which breaks ties between equal timestamps.
    """

    limit: int
    seconds: int

    def __post_init__(self) -> None:
        if self.limit < 1 or self.seconds < 1:
            raise ConfigurationError(
                "a sliding limit needs a positive limit and window"
            )

    @property
    def micros(self) -> int:
        """The length of the window in microseconds."""
        return self.seconds * 1_000_000

    def refused(
        self, arrivals: DataFrame, settled: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``request_id`` of each rejected arrival. ``arrivals`` is read several times.

        ``settled`` holds previously admitted arrivals. They stay admitted even if they are later
        than a new one, which is then admitted only if no window around it would exceed the limit.
        """
        micros = "unix_micros(received_at)"
        slot = f"({micros} - pmod({micros}, {self.micros})) div {self.micros}"
        slotted_arrivals = union_all(
            project(df, "key", "request_id", micros=micros, slot=slot, is_settled=flag)
            for flag, df in {"false": arrivals, "true": settled}.items()
            if df is not None
        )
        bursts, metrics = checkpoint_with_metrics(
            self._bursts(slotted_arrivals),
            bytes=broadcast_size_expr("key"),
            legs="collect_set(leg)",
        )
        if not metrics["bytes"]:
            return slotted_arrivals.select("request_id").filter("false")
        bursts = broadcast_if_small(bursts, metrics["bytes"])
        burst_arrivals = join_skewed_lookup(
            slotted_arrivals, bursts, ["key", "slot"], "inner"
        )
        quotas = self._quotas(burst_arrivals, sorted(metrics["legs"]))
        candidates = burst_arrivals.filter("NOT is_settled")
        row_number = (
            "row_number() OVER (PARTITION BY burst, micros ORDER BY request_id)"
        )
        ranked = project(
            join_skewed_lookup(candidates, quotas, ["burst", "micros"], "inner"),
            "*",
            place=row_number,
        )
        # The constant bound lets Spark keep only the top N rows per timestamp before the shuffle.
        admitted = ranked.filter(f"place <= {self.limit} AND place <= quota").select(
            "request_id"
        )
        return join(
            candidates.select("request_id"), admitted, "request_id", "left_anti"
        )

    def _quotas(self, burst_arrivals: DataFrame, legs: list[int]) -> DataFrame:
        """Compute how many arrivals to admit at each timestamp of each burst."""
        group_keys = ["burst", "leg", "is_settled"]
        timestamp_counts = aggregate(
            burst_arrivals, [*group_keys, "micros"], arrivals="count(*)"
        )
        seconds = aggregate(
            project(timestamp_counts, "*", second="micros div 1000000"),
            [*group_keys, "second"],
            instants="sort_array(collect_list(struct(micros, arrivals)))",
        )
        if len(legs) == 1:
            return self._walked(seconds)
        seconds = rewritten(seconds, partition_by="leg")
        settled = rewritten(seconds.filter("is_settled"))
        quotas = []
        carryover = []
        recency = "row_number() OVER (PARTITION BY burst ORDER BY instants DESC)"
        for leg in legs:
            chunk = seconds.filter(f"leg = {leg} AND NOT is_settled")
            quotas.append(
                rewritten(self._walked(union_all([chunk, settled, *carryover])))
            )
            instants_expr = "array(struct(micros, quota AS arrivals))"
            admitted = project(
                quotas[-1], "burst", is_settled="true", instants=instants_expr
            )
            ranked = project(union_all([admitted, *carryover]), "*", recency=recency)
            carryover = [
                rewritten(ranked.filter(f"recency <= {self.limit}").drop("recency"))
            ]
        return union_all(quotas)

    def _walked(self, seconds: DataFrame) -> DataFrame:
        ordered = seconds.repartition("burst").sortWithinPartitions(
            "burst", "is_settled", "second", ascending=[True, False, True]
        )
        assign_quotas = partial(
            _assign_burst_quotas, limit=self.limit, window=self.micros
        )
        return ordered.mapInArrow(
            assign_quotas, "burst BIGINT, micros BIGINT, quota BIGINT"
        )

    def _bursts(self, slotted_arrivals: DataFrame) -> DataFrame:
        """Assign a burst id to each run of window-sized slots in which a key may be rate limited.

        A slot ``is_crowded`` if its arrivals plus the previous slot's exceed the limit. A burst is
        a run of such slots plus the slot directly before it. The result has at most one row per
        key and slot, regardless of the number of arrivals.
        """
        slots = aggregate(slotted_arrivals, ["key", "slot"], arrivals="count(*)")
        is_consecutive = f"(lag(slot) {_SLOT_WINDOW} <=> slot - 1)"
        slots = project(
            slots,
            "key",
            "slot",
            "arrivals",
            follows=is_consecutive,
            is_crowded=f"arrivals + if({is_consecutive}, lag(arrivals) {_SLOT_WINDOW}, 0) > {self.limit}",
        )
        slots = project(
            slots,
            "*",
            continues="follows AND is_crowded",
            serial="monotonically_increasing_id()",
        )
        slots = project(
            slots,
            "key",
            "slot",
            "arrivals",
            burst=f"last(if(continues, NULL, serial), true) {_SLOT_WINDOW}",
            is_contested=f"is_crowded OR lead(continues, 1, false) {_SLOT_WINDOW}",
        )
        prior_arrivals = (
            "sum(arrivals) OVER (PARTITION BY key, burst ORDER BY slot) - arrivals"
        )
        leg = f"({prior_arrivals}) div {_ARRIVALS_PER_LEG}"
        return project(slots.filter("is_contested"), "key", "slot", "burst", leg=leg)


def _find_peak_window(admitted_times: list[int], now: int, window: int) -> range:
    """Return the index range in ``admitted_times`` of the busiest window containing ``now``."""
    window_ends = [
        now,
        *admitted_times[
            bisect_right(admitted_times, now) : bisect_right(
                admitted_times, now + window
            )
        ],
    ]
    index_ranges = (
        range(
            bisect_left(admitted_times, end - window), bisect_right(admitted_times, end)
        )
        for end in window_ends
    )
    return max(index_ranges, key=len)


def _assign_burst_quotas(
    batches: Iterator[pa.RecordBatch], limit: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a ``quota`` per timestamp with spare capacity. A burst's settled rows must come first."""
    admitted_times: list[int] = []
    current_burst = None
    for batch in batches:
        instants = batch["instants"]
        burst_ids, is_settled = (
            batch[name]
            .take(instants.value_parent_indices())
            .to_numpy(zero_copy_only=False)
            for name in ("burst", "is_settled")
        )
        timestamps, arrival_counts = (
            column.to_numpy() for column in instants.flatten().flatten()
        )
        quotas = np.zeros_like(arrival_counts)
        index = 0
        while index < len(timestamps):
            if burst_ids[index] != current_burst:
                current_burst = burst_ids[index]
                admitted_times.clear()
            now = int(timestamps[index])
            quota = arrival_counts[index]
            if not is_settled[index]:
                del admitted_times[: bisect_left(admitted_times, now - window)]
                peak_window = _find_peak_window(admitted_times, now, window)
                quota = min(quota, limit - len(peak_window))
            if quota > 0:
                insert_at = bisect_right(admitted_times, now)
                admitted_times[insert_at:insert_at], quotas[index] = [
                    now
                ] * quota, quota
                index += 1
            else:
                burst_end = bisect_right(burst_ids, current_burst, index)
                index = bisect_right(
                    timestamps,
                    admitted_times[peak_window.start] + window,
                    index,
                    burst_end,
                )
        quota_batch = pa.record_batch(
            {"burst": burst_ids, "micros": timestamps, "quota": quotas}
        )
        yield quota_batch.filter((quotas > 0) & ~is_settled)
