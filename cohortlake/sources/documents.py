"""Lossless JSON parsing and field extraction at any nesting depth or numeric precision.

Spark's parser rejects valid JSON that is nested a thousand levels deep or has a very long token,
and rounds numbers with an exponent or more than 38 digits. Documents are parsed in the JVM, with a
Python fallback only for those Spark would reject or round. A :class:`JsonProjection` specifies what
to extract from a document and gives the same result with either parser.
"""

import hashlib
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.payloads import (
    canonical_json,
    field,
    is_object,
    parse_json,
    sha256,
)
from cohortlake.functions.sql import literal
from cohortlake.operators.frames import evaluate_once, project
from cohortlake.sources.exact_json import (
    EXACT_DIGITS,
    MAX_LAYER_DEPTH,
    RawJson,
    to_canonical_json,
    read_with,
)

# A shape defines how a value is read. TEXT returns strings unquoted and other values as canonical
# JSON, JSON always returns canonical JSON, and VARIANT preserves the type. ``[shape]`` reads an
# array and ``{name: shape}`` an object; both return null on a type mismatch.
TEXT, JSON, VARIANT = "STRING", "JSON", "VARIANT"
Shape = str | list | dict

# Shape for an object with dynamic keys: maps each key to the canonical JSON of its value.
MEMBERS = f"MAP<STRING, {JSON}>"

# Reserved field name in an object shape that selects the entire object.
WHOLE_VALUE_FIELD = "_itself"

# May also match inside a string; a false positive only routes the document to the slower parser.
_LOSSY_NUMBER_PATTERN = rf"\d(?:[\d.]{{{EXACT_DIGITS}}}|[eE][-+]?\d++\s*+(?![^,}}\]]))"
_MAX_NAME_LENGTH = 24_000
_UNLIMITED_STRING_OPTIONS = f"map('maxStringLen', '{2**31 - 1}')"


def text_shape(names: Iterable[str]) -> dict[str, Shape]:
    """Build an object shape that reads the given fields as text."""
    return dict.fromkeys(names, TEXT)


def _shape_to_ddl(shape: Shape, json_type: str = TEXT) -> str:
    if isinstance(shape, dict):
        fields = (
            f"`{name}` {_shape_to_ddl(field_shape, json_type)}"
            for name, field_shape in shape.items()
        )
        return f"STRUCT<{', '.join(fields)}>"
    if isinstance(shape, list):
        return f"ARRAY<{_shape_to_ddl(shape[0], json_type)}>"
    return shape.replace(JSON, json_type)


def _from_variant(value: str, path: str, shape: Shape, depth: int = 0) -> str:
    """Build SQL that casts a variant to a shape, recursing only where canonical JSON is needed."""
    if _shape_to_ddl(shape, JSON) == _shape_to_ddl(shape):
        return field(value, path, _shape_to_ddl(shape))
    if isinstance(shape, list):
        element = f"element{depth}"
        element_expr = _from_variant(element, "", shape[0], depth + 1)
        return f"transform({field(value, path, 'ARRAY<VARIANT>')}, {element} -> {element_expr})"
    if shape == MEMBERS:
        map_expr = field(value, path, "MAP<STRING, VARIANT>")
        return f"transform_values({map_expr}, (name, member) -> {canonical_json('member')})"
    variant_expr = field(value, path, VARIANT) if path else value
    if shape == JSON:
        return canonical_json(variant_expr)
    paths = {
        name: path if name == WHOLE_VALUE_FIELD else f'{path}["{name}"]'
        for name in shape
    }
    fields = (
        f"{_from_variant(value, paths[name], field_shape, depth)} AS `{name}`"
        for name, field_shape in shape.items()
    )
    return f"if({is_object(variant_expr)}, struct({', '.join(fields)}), NULL)"


def _from_python(value: Any, shape: Shape) -> Any:
    if shape == MEMBERS:
        if not isinstance(value, dict):
            return None
        return {
            _shorten_name(name): to_canonical_json(child)
            for name, child in value.items()
        }
    if isinstance(shape, str):
        is_plain_text = shape == TEXT and (value is None or isinstance(value, str))
        return (
            _to_variant_compatible(value)
            if shape == VARIANT
            else value if is_plain_text else to_canonical_json(value)
        )
    if type(value) is not type(shape):
        return None
    if isinstance(shape, list):
        return [_from_python(element, shape[0]) for element in value]
    fields = value | {WHOLE_VALUE_FIELD: value}
    return {
        name: _from_python(fields[name], shape[name])
        for name in shape
        if name in fields
    }


def _to_variant_compatible(value: Any, depth: int = 0) -> Any:
    """Convert a value to its closest variant-compatible representation.

    High-precision decimals are rounded and oversized keys shortened. Large integers and deeply
    nested subtrees are serialized to JSON strings, so they are unchanged when read as text.
    """
    if isinstance(value, dict | list) and depth == MAX_LAYER_DEPTH:
        return to_canonical_json(value)
    if isinstance(value, dict):
        return {
            _shorten_name(name): _to_variant_compatible(child, depth + 1)
            for name, child in value.items()
        }
    if isinstance(value, list):
        return [_to_variant_compatible(element, depth + 1) for element in value]
    if not isinstance(value, RawJson):
        return value
    if not value.is_fraction:
        return value.text
    if len(value.text) > EXACT_DIGITS:
        return RawJson(f"{float(value.text):.17e}".replace("inf", "1e999"))
    return RawJson(f"{value.text}.0") if value.text.lstrip("-").isdigit() else value


def _shorten_name(name: str) -> str:
    if len(name) <= _MAX_NAME_LENGTH:
        return name
    return (
        name[:_MAX_NAME_LENGTH]
        + hashlib.sha256(name.encode(errors="replace")).hexdigest()
    )


@dataclass(frozen=True)
class JsonProjection:
    """A dotted JSON ``path``, such as ``.event.id``, and the ``shape`` used to read its value."""

    path: str
    shape: Shape

    @property
    def name(self) -> str:
        """The field name of this projection in the Python parser's output."""
        return f"part{zlib.crc32(repr(self).encode())}"

    @property
    def sql(self) -> str:
        """The SQL expression for this projection, valid once passed to :func:`with_document`."""
        native_expr = _from_variant("document", self.path, self.shape)
        return f"if(exact_parts IS NULL, {native_expr}, exact_parts.{self.name})"

    def taken_from(self, value: Any) -> dict[str, Any]:
        """Return the extracted value keyed by ``name``, or an empty dict if the path is missing."""
        for name in self.path.split(".")[1:]:
            if not isinstance(value, dict) or name not in value:
                return {}
            value = value[name]
        return {self.name: _from_python(value, self.shape)}


def _parse_with_fallback(
    df: DataFrame, text: str, native_expr: str, *parts: JsonProjection
) -> tuple[DataFrame, str]:
    """Add the JVM result as ``_first`` and return a fallback expression for when it is null."""

    def apply_projections(document: Any) -> str:
        results = (projection.taken_from(document) for projection in parts)
        return to_canonical_json(
            {name: value for result in results for name, value in result.items()}
        )

    def try_parse(json_text: str | None) -> str | None:
        try:
            return (
                None if json_text is None else read_with(apply_projections, json_text)
            )
        except ValueError:
            return None

    def parse_batch(json_texts: pa.Array) -> pa.Array:
        return pa.array(map(try_parse, json_texts.to_pylist()), pa.string())

    native_df = evaluate_once(
        df, _first=f"if({text} RLIKE r'{_LOSSY_NUMBER_PATTERN}', NULL, {native_expr})"
    )
    fallback_input = F.expr(f"if(_first IS NULL, try_validate_utf8({text}), NULL)")
    parsed_df = native_df.withColumn(
        "_second", F.arrow_udf(parse_batch, TEXT)(fallback_input)
    )
    schema = _shape_to_ddl({projection.name: projection.shape for projection in parts})
    return (
        parsed_df,
        f"from_json(_second, {literal(schema)}, {_UNLIMITED_STRING_OPTIONS})",
    )


def with_json(
    df: DataFrame, output_column: str, text: str, shape: Shape = VARIANT
) -> DataFrame:
    """Add a column with ``text`` parsed into ``shape``; null unless it is a single JSON value."""
    root = JsonProjection("", shape)
    is_single_cast = _shape_to_ddl(shape, JSON) == _shape_to_ddl(shape)
    cast_expr = parse_json(text, _shape_to_ddl(shape))
    native_expr = (
        cast_expr if is_single_cast else _from_variant(parse_json(text), "", shape)
    )
    parsed_df, fallback_expr = _parse_with_fallback(df, text, native_expr, root)
    result_expr = f"coalesce(_first, {fallback_expr}.{root.name})"
    return evaluate_once(parsed_df, **{output_column: result_expr}).drop(
        "_first", "_second"
    )


def with_document(df: DataFrame, text: str, *parts: JsonProjection) -> DataFrame:
    """Parse ``text`` as a single JSON value, adding the variant ``document`` and ``exact_parts``.

    Use the variant for type checks. Any value that is stored, hashed or used as a key should be
    included in ``parts`` and read through :attr:`JsonProjection.sql`.
    """
    root = JsonProjection("", VARIANT)
    parsed_df, fallback_expr = _parse_with_fallback(
        df, text, parse_json(text), root, *parts
    )
    return project(
        evaluate_once(parsed_df, exact_parts=fallback_expr),
        "* EXCEPT (_first, _second)",
        document=f"coalesce(_first, exact_parts.{root.name})",
    )


def with_payload_hash(df: DataFrame, output_column: str, text: str) -> DataFrame:
    """Add a JSON content hash that ignores key order and whitespace; null for invalid JSON."""
    return with_json(df, output_column, text, JSON).withColumn(
        output_column, F.expr(sha256(output_column))
    )
