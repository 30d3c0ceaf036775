"""Strict JSON parsing, canonical JSON and content hashing, built on Spark's variant type."""

import secrets

from cohortlake.functions.sql import case, is_in

_SENTINEL = secrets.randbits(62)


def parse_json(column: str, data_type: str = "VARIANT") -> str:
    """Parse exactly one JSON value as the given type, returning null for any other input.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array that ends with a random sentinel. The sentinel is the second element only
    if the first element consumed the entire input.
    """
    wrapped = f"try_parse_json(concat('[', {column}, ',{_SENTINEL}]'))"
    validated = f"filter(array({wrapped}), pair -> {field('pair', '[1]', 'BIGINT')} = {_SENTINEL})"
    return field(f"get({validated}, 0)", "[0]", data_type)


def field(value: str, path: str, data_type: str = "STRING") -> str:
    """Extract the value at a JSON path such as ``.event.id`` or ``[0]``, or null if missing."""
    return f"try_variant_get({value}, '${path}', '{data_type}')"


def as_text(value: str) -> str:
    """Return JSON strings unquoted, JSON null as null, and other values as canonical JSON."""
    return f"CAST({value} AS STRING)"


def canonical_json(value: str) -> str:
    """Serialize to compact JSON with non-ASCII text unescaped. Variant object keys are sorted.

    Spark escapes control characters with uppercase hex digits. They are lowercased to match
    Python and JavaScript, so hashes can be verified outside Spark.
    """
    tokens = r"regexp_extract_all(json, r'\\u00..|\\.|[^\\]+', 0)"
    lowercased = rf"transform({tokens}, piece -> if(startswith(piece, r'\u'), lower(piece), piece))"
    normalized = rf"if(contains(json, r'\u00'), array_join({lowercased}, ''), json)"
    return f"transform(array(to_json({value})), json -> {normalized})[0]"


def sha256(column: str) -> str:
    """Return the lowercase SHA-256 hex digest of bytes or UTF-8 text."""
    return f"sha2({column}, 256)"


def is_object(value: str) -> str:
    """Check whether a JSON value is an object."""
    return f"isnotnull(try_cast({value} AS STRUCT<>))"


def is_string(value: str) -> str:
    """Check whether a JSON value is a string."""
    return f"(schema_of_variant({value}) = 'STRING')"


def is_integer(value: str) -> str:
    """Check whether a JSON value is an integer literal, including one too large for BIGINT."""
    return rf"(schema_of_variant({value}) RLIKE r'^(BIGINT|DECIMAL\((19|[23]\d),0\))$')"


def json_kind(value: str) -> str:
    """Return the JSON type: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    type_name = f"regexp_substr(schema_of_variant({value}), '[A-Z]+')"
    type_map = "map('VOID', 'null', 'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number')"
    return f"coalesce(try_element_at({type_map}, {type_name}), lower({type_name}))"


def equals_number(value: str, expected: int) -> str:
    """Check whether a JSON value equals the expected number. Numeric strings do not match."""
    return is_in(f"to_json({value})", (f"{expected}", f"{expected}.0"))


def is_unset(value: str) -> str:
    """Check whether a JSON value is missing, null, false, zero or the empty string."""
    serialized = f"coalesce(to_json({value}), 'null')"
    return is_in(serialized, ("null", "false", "0", "0.0", "-0.0", '""'))


def to_boolean(value: str) -> str:
    """Cast a JSON boolean, integer or integer string to boolean (nonzero is true), else null."""
    serialized = f"to_json({value})"
    return case(
        [
            (f"{serialized} IN ('true', 'false')", f"{serialized} = 'true'"),
            (rf"""{serialized} RLIKE r'^"?-?\d+"?$'""", f"{serialized} RLIKE '[1-9]'"),
        ]
    )
