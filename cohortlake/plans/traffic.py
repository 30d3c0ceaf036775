"""Monitoring metrics for webhook traffic and stored events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.payloads import as_text, field, is_string
from cohortlake.functions.text import clean
from cohortlake.functions.times import (
    truncate_to_hour,
    parse_iso_timestamp,
    utc_ntz_to_timestamp,
)
from cohortlake.operators.frames import aggregate, evaluate_once, project, union_all
from cohortlake.plans.deliveries import client
from cohortlake.sources.documents import with_json

LATE_AFTER_SECONDS = 3_600

# This sketch size keeps each client's count error below 0.03% of all deliveries.
_MAX_TRACKED_CLIENTS = 10_000
_PERCENTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}


def ingest_metrics(outcomes: DataFrame, latency_window: int = 1_000) -> DataFrame:
    """Return one row of delivery counts by outcome and mean latency of recent store attempts."""
    is_received = "outcome IN ('stored', 'duplicate', 'queued')"
    with_latency = outcomes.filter(f"{is_received} AND latency_ms IS NOT NULL")
    latest = with_latency.orderBy(F.desc("received_at"), F.desc("request_id")).limit(
        latency_window
    )
    metric_inputs = [
        aggregate(outcomes, ["outcome"], deliveries="count(*)"),
        latest.select("latency_ms"),
    ]
    conditions = {
        "rate_limited_requests": "outcome = 'rate_limited'",
        "authentication_failures": "outcome = 'unauthorized'",
        "invalid_requests": "outcome = 'invalid'",
        "received_events": is_received,
        "stored_events": "outcome = 'stored'",
        "duplicates": "outcome = 'duplicate'",
    }
    return aggregate(
        union_all(metric_inputs),
        [],
        **{
            name: f"coalesce(sum(if({condition}, deliveries, 0)), 0)"
            for name, condition in conditions.items()
        },
        average_latency_seconds="coalesce(avg(latency_ms / 1000), 0)",
    )


def top_clients(deliveries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return approximate counts for clients that send at least ``min_share`` of all deliveries.

    A frequent-items sketch finds them in one pass without shuffling by client. The threshold is
    lowered by 25% so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    sketch = aggregate(
        deliveries,
        [],
        total="count(*)",
        heaviest=f"approx_top_k({client()}, {int(1 / threshold) + 1}, {_MAX_TRACKED_CLIENTS})",
    )
    heavy_hitters = f"filter(heaviest, entry -> entry.count >= {threshold} * total)"
    return project(sketch, f"inline({heavy_hitters}) AS (client, approx_deliveries)")


def _with_event_timestamps(events: DataFrame) -> DataFrame:
    """Add the parsed ``document``, arrival time ``arrived_at`` and event time ``happened_at``."""
    parsed = with_json(events, "document", "raw_payload")
    return evaluate_once(
        parsed,
        arrived_at=utc_ntz_to_timestamp("received_at"),
        happened_at=parse_iso_timestamp(field("document", ".event.event_ts")),
    )


def count_hourly_events(events: DataFrame) -> DataFrame:
    """Count events and late arrivals by event name and UTC event-time hour."""
    paths = (".event.event", ".event", ".event_name", ".type")
    name_fields = (field("document", path, "VARIANT") for path in paths)
    name_exprs = ", ".join(
        f"if({is_string(value)}, {clean(as_text(value))}, NULL)"
        for value in name_fields
    )
    hourly_events = project(
        _with_event_timestamps(events),
        hour_start=truncate_to_hour("coalesce(happened_at, arrived_at)"),
        event_name=f"coalesce({name_exprs}, 'unknown')",
        lag_micros="unix_micros(arrived_at) - unix_micros(happened_at)",
    )
    return aggregate(
        hourly_events,
        ["hour_start", "event_name"],
        event_count="count(*)",
        late_count=f"count_if(lag_micros > {LATE_AFTER_SECONDS * 1_000_000})",
    )


def arrival_lag(events: DataFrame) -> DataFrame:
    """Compute percentiles of event-time-to-arrival lag, in seconds, by event name and month."""
    lags = project(
        _with_event_timestamps(events),
        event_name=field("document", ".event.event"),
        month="trunc(CAST(received_at AS DATE), 'month')",
        lag="(unix_micros(arrived_at) - unix_micros(happened_at)) / 1000000",
    ).filter("event_name IS NOT NULL AND lag IS NOT NULL")
    quantiles = ", ".join(map(str, _PERCENTILES.values()))
    summary = aggregate(
        lags,
        ["event_name", "month"],
        event_count="count(*)",
        max_lag="max(lag)",
        percentiles=f"percentile_approx(lag, array({quantiles}))",
    )
    columns = {name: f"percentiles[{index}]" for index, name in enumerate(_PERCENTILES)}
    return project(summary, "* EXCEPT (percentiles)", **columns)
