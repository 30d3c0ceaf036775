"""Cleaning functions for free text, emails and phone numbers."""

# Unicode whitespace, including no-break spaces, plus the four ASCII separator control characters.
_WHITE_SPACE = (
    r" \t\n\u000B\u000C\r\u001C\u001D\u001E\u001F\u0085\u00A0\u1680"
    r"\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A"
    r"\u2028\u2029\u202F\u205F\u3000"
)


def trim(column: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` strips only spaces."""
    return f"btrim({column}, '{_WHITE_SPACE}')"


def non_empty(column: str) -> str:
    """Convert empty strings to null."""
    return f"nullif({column}, '')"


def clean(column: str) -> str:
    """Trim whitespace, then convert empty strings to null."""
    return non_empty(trim(column))


def clean_lower(column: str) -> str:
    """Clean and lowercase a string, such as an email address."""
    return f"lower({clean(column)})"


def clean_upper(column: str) -> str:
    """Clean and uppercase a string, such as a status value."""
    return f"upper({clean(column)})"


def phone(column: str) -> str:
    """Keep only digits and plus signs, returning null if none remain."""
    return non_empty(f"regexp_replace({column}, '[^0-9+]+', '')")


def first_non_empty(*columns: str) -> str:
    """Return the first non-null, non-empty value. Whitespace-only strings count as non-empty."""
    return f"coalesce({', '.join(map(non_empty, columns))})"


def full_match_or_null(column: str, pattern: str) -> str:
    """Return the string if it fully matches the regex, otherwise null."""
    return rf"regexp_substr({column}, r'^(?:{pattern})\z')"
