"""Identifiers and keys."""

from collections.abc import Iterable

from cohortlake.functions.numbers import to_integer
from cohortlake.functions.text import clean


def normalize_id(column: str) -> str:
    """Clean an ID and normalize numeric values to integers: '007' and '7.0' both become '7'."""
    return f"coalesce(CAST({to_integer(column, 'DECIMAL(38, 0)')} AS STRING), {clean(column)})"


def record_key(parts: Iterable[str], content_hash: str) -> str:
    """Build a stable composite key from the non-blank parts, falling back to the content hash.

    Each part is length-prefixed, so ('ab', 'c') and ('a', 'bc') get different keys.
    """
    prefixed_parts = ", ".join(
        f"concat(length({part}), ':', {part})" for part in map(clean, parts)
    )
    return f"coalesce(nullif(concat_ws('|', {prefixed_parts}), ''), concat('sha256:', {content_hash}))"


def course_key(batch_id: str, bundle_id: str) -> str:
    """Return the batch ID, or a prefixed bundle ID for a course that has no batch."""
    return f"coalesce({clean(batch_id)}, concat('catalogue-only:', {clean(bundle_id)}))"


def fingerprint(columns: Iterable[str]) -> list[str]:
    """Return two 64-bit hashes of the columns, for comparing wide rows.

    Spark's hash skips nulls, so each column's null flag is hashed too.
    """
    hash_inputs = ", ".join(f"isnull({column}), {column}" for column in columns)
    return [f"xxhash64({seed}, {hash_inputs})" for seed in (1, 2)]
