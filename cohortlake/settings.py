"""Job configuration. Jobs read the current time from here, never from the system clock."""

import os
import re
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta, timezone
from typing import Literal, get_args

from cohortlake.errors import ConfigurationError
from cohortlake.functions.times import IST_OFFSET_SECONDS
from cohortlake.operators.sliding_limit import SlidingWindowRateLimiter
from cohortlake.plans.marks import AttendanceRules

AuthMode = Literal["disabled", "shared_secret", "hmac"]

# The environment variable that holds the secret for each authentication mode.
SECRET_ENV_VARS = {
    "shared_secret": "COHORTLAKE_SHARED_SECRET",
    "hmac": "COHORTLAKE_SIGNING_KEY",
}

DEFAULT_LOOKBACK_DAYS = 1
MAX_LOOKBACK_DAYS = 3_650

_IST = timezone(timedelta(seconds=IST_OFFSET_SECONDS))


def secret_from_environment(auth_mode: AuthMode) -> str:
    """Return the secret for an authentication mode, or an empty string if unset or not required."""
    return (
        os.environ.get(SECRET_ENV_VARS[auth_mode], "")
        if auth_mode in SECRET_ENV_VARS
        else ""
    )


@dataclass(frozen=True)
class EventFormat:
    """Webhook header names and candidate fields for the event name and ID, in priority order."""

    name_fields: tuple[str, ...] = ("event", "event_name", "type")
    id_fields: tuple[str, ...] = ("event_id", "id", "transaction_id", "order_id")
    signature_header: str = "X-Webhook-Signature"
    timestamp_header: str = "X-Webhook-Timestamp"
    nonce_header: str = "X-Webhook-Nonce"
    secret_header: str = "X-Webhook-Secret"

    def __post_init__(self) -> None:
        for names in (self.name_fields, self.id_fields):
            if not names or not all(re.fullmatch(r"[\w-]+", name) for name in names):
                raise ConfigurationError(
                    "event fields need names of letters, digits, _ and -"
                )


@dataclass(frozen=True)
class WebhookSettings:
    """Validation and retry queue settings for the webhook stream.

    Attributes:
        source: The source name under which events are stored.
        rate_limit: The per-client rate limit; ``None`` disables it.
        auth: How deliveries are authenticated.
        secret: The shared secret or signing key.
        tolerance_seconds: The maximum skew between a signed timestamp and the arrival time.
        nonce_seconds: The TTL of a signed delivery's nonce.
        lateness_seconds: How long validation state is retained, relative to the latest delivery.
            Deliveries delayed further are still evaluated exactly, using all stored decisions.
        event_format: The fields and headers that hold event metadata and credentials.
        max_body_bytes: The maximum accepted body size.
        deduplicate: Whether to drop duplicate events. Disabled by default, since events without
            an ID are treated as duplicates if they share a name and timestamp.
        log_is_writable: Set to false during maintenance to queue accepted events.
        maintenance: The start and end of a planned outage. Deliveries in this window are queued
            without claiming their keys, and replay is paused until it ends.
        max_attempts: The number of failed attempts after which a queued event is dead-lettered.
        claim_timeout: How long until a claim on a queue file expires; ``None`` disables expiry.
    """

    source: str = "lms"
    rate_limit: SlidingWindowRateLimiter | None = SlidingWindowRateLimiter(
        limit=120, seconds=60
    )
    auth: AuthMode = "disabled"
    secret: str = field(default="", repr=False)
    tolerance_seconds: int = 300
    nonce_seconds: int = 300
    lateness_seconds: int = 600
    event_format: EventFormat = EventFormat()
    max_body_bytes: int = 1_048_576
    deduplicate: bool = False
    log_is_writable: bool = True
    maintenance: tuple[datetime, datetime] | None = None
    max_attempts: int = 10
    claim_timeout: timedelta | None = timedelta(minutes=5)

    def __post_init__(self) -> None:
        if self.auth not in get_args(AuthMode):
            raise ConfigurationError(
                f"auth must be one of {', '.join(get_args(AuthMode))}"
            )
        if self.auth != "disabled" and not self.secret:
            raise ConfigurationError(
                f"{self.auth} needs a secret in {SECRET_ENV_VARS[self.auth]}"
            )
        if self.maintenance and not all(
            timestamp.tzinfo for timestamp in self.maintenance
        ):
            raise ConfigurationError("the times of a maintenance window need a zone")

    @property
    def nonce_limit(self) -> SlidingWindowRateLimiter | None:
        """A limiter that allows each nonce once per TTL, or ``None`` unless using HMAC auth."""
        return (
            SlidingWindowRateLimiter(1, self.nonce_seconds)
            if self.auth == "hmac"
            else None
        )


@dataclass(frozen=True)
class Settings:
    """Settings for a single invocation.

    Attributes:
        now: The timestamp that jobs use as the current time.
        as_of: The last day whose sessions count as conducted; defaults to the IST date of ``now``.
        window_start: The start date for the attendance job and session requests.
        window_end: The inclusive end date. The attendance job defaults to yesterday in IST.
        lookback_days: The length of the attendance window if no start date is given.
        marks_from_reports: Whether to read marks from the daily API reports stored by
            ``land_attendance_reports`` instead of the marks landing table.
        run_type: The label for batch runs in the ledger.
        runs_since: The earliest run date included in ledger reports; defaults to all runs.
        compact_after_writes: The number of writes at which ``compact_tables`` compacts a table.
        attendance: The attendance codes and rules.
        webhook: The webhook validation and retry settings.
    """

    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    as_of: date | None = None
    window_start: date | None = None
    window_end: date | None = None
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    marks_from_reports: bool = False
    run_type: str = "manual"
    runs_since: date | None = None
    compact_after_writes: int = 60
    attendance: AttendanceRules = AttendanceRules()
    webhook: WebhookSettings = WebhookSettings()

    def __post_init__(self) -> None:
        if not 1 <= self.lookback_days <= MAX_LOOKBACK_DAYS:
            raise ConfigurationError(
                f"lookback_days must be from 1 to {MAX_LOOKBACK_DAYS}"
            )
        if self.compact_after_writes < 1:
            raise ConfigurationError("compact_after_writes must be at least 1")

    @property
    def log_is_open(self) -> bool:
        """Whether the event log is currently writable."""
        start, end = self.webhook.maintenance or (self.now, self.now)
        return self.webhook.log_is_writable and not start <= self.now < end

    @property
    def today(self) -> date:
        """The as-of date: the last day whose sessions count as conducted."""
        return self.as_of or self.now.astimezone(_IST).date()

    @property
    def window(self) -> tuple[date, date]:
        """The inclusive report date range for the attendance job."""
        end = self.window_end or self.today - timedelta(days=1)
        return self.window_start or end - timedelta(days=self.lookback_days - 1), end

    @property
    def stated_window(self) -> tuple[date, date]:
        """The validated date range for jobs that require explicit start and end dates."""
        start, end = self.window_start, self.window_end
        if not (isinstance(start, date) and isinstance(end, date) and start <= end):
            raise ConfigurationError(
                "a start date and an end date, in this order, are required"
            )
        return start, end
