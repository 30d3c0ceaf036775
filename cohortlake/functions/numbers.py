"""Numeric parsing, and NumPy-style and Python-style rounding."""

from cohortlake.functions.text import full_match_or_null, trim

# Decimal or scientific notation only. A plain cast would also accept '1d', 'NaN' and '0x1p3'.
_NUMBER = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PART = r"^[+-]?\d++(?=(?:\.\d*+)?\z)"


def _as_double(column: str) -> str:
    return f"try_cast({full_match_or_null(trim(column), _NUMBER)} AS DOUBLE)"


def number(column: str) -> str:
    """Parse a finite double, returning null for invalid input such as '1,200'."""
    value = _as_double(column)
    return f"nanvl({value} + 0 * {value}, NULL)"


def to_integer(column: str, data_type: str = "BIGINT") -> str:
    """Parse a number and truncate it toward zero, returning null on invalid input or overflow.

    The digits are never converted through a double, so long IDs do not lose precision.
    """
    integer_part = (
        f"try_cast(regexp_substr({trim(column)}, r'{_INTEGER_PART}') AS {data_type})"
    )
    exponent = (
        rf"coalesce(try_cast(regexp_extract({column}, r'[eE]([+-]?\d+)') AS INT), 0)"
    )
    decimal_pos = rf"length(regexp_extract({column}, r'^[^\d.]*+(\d*)')) + {exponent}"
    digits = rf"rpad(regexp_replace({column}, r'[eE].*|\D', ''), {decimal_pos}, '0')"
    signed_digits = (
        rf"concat(regexp_extract({column}, r'^[^\d.-]*+(-?)'), '0', {digits})"
    )
    magnitude = f"abs({_as_double(column)})"
    truncated = f"CASE WHEN {magnitude} < 0.5 THEN '0' WHEN {magnitude} < 1e39 THEN {signed_digits} END"
    return f"coalesce({integer_part}, try_cast({truncated} AS {data_type}))"


def narrow(column: str) -> str:
    """Downcast a count to a 32-bit integer, returning null on overflow."""
    return f"try_cast({column} AS INT)"


def round2(value: str) -> str:
    """Round to two decimal places as NumPy does: scale, round half to even, scale back."""
    return f"(rint(({value}) * 100) / 100)"


def percentage(numerator: str, denominator: str) -> str:
    """Compute a percentage rounded with :func:`round2`, or null if the denominator is zero."""
    return round2(f"try_divide({numerator}, {denominator}) * 100")


def round_exact(value: str, decimals: int) -> str:
    """Round the exact binary value of a double, ties to even, matching Python's ``round``.

    ``bround`` rounds the shortest decimal representation instead, so 0.45 becomes 0.4, not 0.5.
    """
    return f"try_cast(format_number({value}, '0.{'0' * decimals}') AS DOUBLE)"
