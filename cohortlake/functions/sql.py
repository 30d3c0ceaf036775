"""Helpers for building SQL literals and expressions."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

Value = str | int | float | date | None


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal. Naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        timestamp = value if value.tzinfo else value.replace(tzinfo=UTC)
        return f"TIMESTAMP '{timestamp.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return repr(value)


def is_in(column: str, values: Iterable[Value]) -> str:
    """Build a null-safe IN predicate that evaluates to false when the column is null."""
    literals = ", ".join(map(literal, values))
    return f"coalesce({column} IN ({literals}), false)" if literals else "false"


def struct(columns: Iterable[str]) -> str:
    """Build a struct, which compares field by field with nulls first."""
    return f"struct({', '.join(columns)})"


def case(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def first_matching_label(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """Return the label of the first matching rule, in mapping order."""
    return case(
        ((rule, literal(label)) for label, rule in rules.items()), literal(otherwise)
    )


def all_matching_labels(rules: Mapping[str, str]) -> str:
    """Return an array with the labels of all matching rules."""
    labels = ", ".join(
        f"if({rule}, {literal(label)}, NULL)" for label, rule in rules.items()
    )
    return f"array_compact(array({labels}))"


def translate(
    column: str, mapping: Mapping[Value, Value], otherwise: Value = None
) -> str:
    """Map column values using a small static lookup table."""
    branches = (
        (f"{column} = {literal(key)}", literal(value)) for key, value in mapping.items()
    )
    return case(branches, literal(otherwise))


def nulls_last(*columns: str) -> list[str]:
    """Return sort keys that order the columns ascending with nulls last."""
    return [key for column in columns for key in (f"isnull({column})", column)]
