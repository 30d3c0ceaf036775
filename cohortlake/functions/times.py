"""Date and timestamp parsing and conversion. Timestamps are UTC; platform dates are in IST."""

import re

from cohortlake.functions.sql import literal
from cohortlake.functions.text import full_match_or_null, trim

IST_OFFSET_SECONDS = 19_800
SECONDS_PER_DAY = 86_400

# Date formats used by the platform. Ambiguous dates are day-first.
DAY_FIRST_FORMATS = ("d-M-yyyy", "yyyy-M-d", "d/M/yyyy")

# Epoch seconds at the start of year 1 and the end of year 9999.
_CALENDAR_START = -62_135_596_800
_CALENDAR_END = 253_402_300_800
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_ISO_TIME = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d:\d\d)?)?"
# Defaults for optional ISO 8601 components, applied in order: time, seconds and time zone.
_ISO_DEFAULTS = (
    (r"^.{10}$", "$0T00:00"),
    (r"^.{16}(?!:)", "$0:00"),
    (r"^.{19}[.\d]*$", "$0Z"),
)
_TWELVE_HOUR_CLOCK = r"(?:0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]"
_FIELD_PATTERNS = {1: r"\d{1,2}", 2: r"\d{2}", 3: "[A-Za-z]{3}", 4: r"(?!0000)\d{4}"}


def _format_to_regex(date_format: str) -> str:
    """Build a regex that enforces the format's field widths, since Spark's parser does not."""
    pattern = re.sub(
        r"([yMdHms])\1*", lambda match: _FIELD_PATTERNS[len(match[0])], date_format
    )
    return pattern.replace("'", "")


def parse_date(column: str, *formats: str) -> str:
    """Parse a date using the first format that matches the entire string, or return null."""
    candidates = (
        f"try_to_date({full_match_or_null(column, _format_to_regex(f))}, {literal(f)})"
        for f in formats
    )
    return f"coalesce({', '.join(candidates)})"


def parse_day_first_date(column: str) -> str:
    """Trim and parse a date using :data:`DAY_FIRST_FORMATS`, so '01-02-2026' is 1 February."""
    return parse_date(trim(column), *DAY_FIRST_FORMATS)


def second_of_day(column: str) -> str:
    """Convert a 12-hour time such as '06:30 PM' to seconds since midnight, or null if invalid."""
    parsed_time = (
        f"to_timestamp_ntz({full_match_or_null(column, _TWELVE_HOUR_CLOCK)}, 'h:mm a')"
    )
    return f"CAST({parsed_time} - {_EPOCH} AS BIGINT)"


def _in_supported_range(seconds: str) -> str:
    return f"({seconds} >= {_CALENDAR_START} AND {seconds} < {_CALENDAR_END})"


def parse_iso_timestamp(column: str) -> str:
    """Parse an ISO 8601 date with optional time and offset (default UTC), or return null."""
    text = full_match_or_null(column, _ISO_TIME)
    for pattern, replacement in _ISO_DEFAULTS:
        text = f"regexp_replace({text}, r'{pattern}', '{replacement}')"
    candidates = f"array(try_cast({text} AS TIMESTAMP))"
    return f"get(filter({candidates}, instant -> {_in_supported_range('unix_seconds(instant)')}), 0)"


def positive_epoch_to_timestamp(seconds: str) -> str:
    """Convert epoch seconds to a timestamp, treating zero and negative values as null."""
    micros = (
        f"floor({seconds}) * 1000000 + CAST(rint({seconds} % 1 * 1000000) AS BIGINT)"
    )
    return f"if({seconds} > 0 AND {seconds} < {_CALENDAR_END}, timestamp_micros({micros}), NULL)"


def epoch_to_timestamp_ntz(seconds: str, offset: int = 0) -> str:
    """Convert integer epoch seconds to TIMESTAMP_NTZ at UTC + ``offset`` seconds. Zero is valid."""
    local_seconds = f"try_add({seconds}, {offset})"
    return f"if({_in_supported_range(local_seconds)}, {_EPOCH} + {local_seconds} * INTERVAL '1' SECOND, NULL)"


def epoch_to_date(seconds: str, offset: int = 0) -> str:
    """Return the date part of :func:`epoch_to_timestamp_ntz`."""
    return f"CAST({epoch_to_timestamp_ntz(seconds, offset)} AS DATE)"


def timestamp_to_date(timestamp: str, offset: int = 0) -> str:
    """Return the date of a timestamp at UTC + ``offset`` seconds."""
    return epoch_to_date(f"unix_seconds({timestamp})", offset)


def ist_midnight_epoch(day: str) -> str:
    """Return the epoch seconds of midnight IST at the start of the given date."""
    return f"(unix_date({day}) * {SECONDS_PER_DAY}L - {IST_OFFSET_SECONDS})"


def timestamp_to_utc_ntz(timestamp: str) -> str:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC."""
    return f"({_EPOCH} + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND)"


def utc_ntz_to_timestamp(timestamp_ntz: str) -> str:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    return f"timestamp_seconds(CAST({timestamp_ntz} - {_EPOCH} AS DECIMAL(20, 6)))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"
