"""Parse and serialize JSON at any nesting depth without losing numeric precision."""

import json
import re
import secrets
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from itertools import chain, zip_longest
from typing import Any

# Spark's maximum decimal precision, and the nesting depth at which subtrees become raw JSON.
EXACT_DIGITS = 38
MAX_LAYER_DEPTH = 100

_PLACEHOLDER = secrets.token_hex(16)
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)


@dataclass(frozen=True)
class RawJson:
    """JSON text serialized verbatim: an exact number or a deeply nested subtree."""

    text: str
    is_fraction: bool = False


FractionParser = Callable[[str], float | RawJson]


def dump(value: Any, **options: Any) -> str:
    """Serialize a value like ``json.dumps``, with support for :class:`RawJson` fragments."""
    raw_fragments = []

    def replace_with_placeholder(fragment: RawJson) -> str:
        raw_fragments.append(fragment.text)
        return _PLACEHOLDER

    segments = json.dumps(value, default=replace_with_placeholder, **options).split(
        f'"{_PLACEHOLDER}"'
    )
    return "".join(
        chain.from_iterable(zip_longest(segments, raw_fragments, fillvalue=""))
    )


def to_canonical_json(value: Any) -> str:
    """Serialize a value as canonical JSON, replacing lone surrogates with ``?`` as Spark does."""
    text = dump(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return text.encode(errors="replace").decode()


def _parse_integer(text: str) -> int | RawJson:
    return int(text) if len(text.lstrip("-")) <= EXACT_DIGITS else RawJson(text)


def as_in_python(text: str) -> float | RawJson:
    """Parse a decimal as a float, or keep it as raw JSON if conversion would change its value."""
    value = float(text)
    is_lossless = 0 < abs(value) < float("inf") and Decimal(repr(value)) == Decimal(
        text
    )
    return (
        value
        if is_lossless or not text.strip("-.0")
        else RawJson(text, is_fraction=True)
    )


def as_in_spark(text: str) -> float | RawJson:
    """Parse a decimal, stripping trailing zeros to match the output of Spark's parser."""
    if "e" in text.lower():
        return as_in_python(text)
    digits = text.rstrip("0").removesuffix(".")
    return RawJson("0" if digits == "-0" else digits, is_fraction=True)


def _load_layer(text: str, fraction: FractionParser, *subtrees: RawJson) -> Any:
    """Parse strict JSON, replacing each NaN placeholder with the next subtree."""
    pending_subtrees = list(reversed(subtrees))

    def pop_subtree(constant: str) -> RawJson:
        if not pending_subtrees:
            raise ValueError(f"{constant} is not JSON")
        return pending_subtrees.pop()

    return json.loads(
        text, parse_int=_parse_integer, parse_float=fraction, parse_constant=pop_subtree
    )


def load(text: str, fraction: FractionParser = as_in_spark) -> Any:
    """Parse strict JSON of any depth, keeping subtrees at ``MAX_LAYER_DEPTH`` as canonical text."""
    layers: list[tuple[list[str], list[RawJson]]] = [([], [])]
    depth = start = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        depth += (is_opening := token[0] in "[{")
        if token[0][0] != '"' and depth > 0 and depth % MAX_LAYER_DEPTH == 0:
            end = token.start() if is_opening else token.end()
            layers[-1][0].append(text[start:end])
            start = end
            if is_opening:
                layers.append(([], []))
            else:
                segments, subtrees = layers.pop()
                subtree = _load_layer("".join(segments), fraction, *subtrees)
                layers[-1][0].append(" NaN ")
                layers[-1][1].append(RawJson(to_canonical_json(subtree)))
        depth -= token[0] in "]}"
    if depth:
        raise ValueError("the brackets do not match")
    segments, subtrees = layers[0]
    return _load_layer("".join([*segments, text[start:]]), fraction, *subtrees)


def read_with[T](
    func: Callable[[Any], T], text: str, fraction: FractionParser = as_in_spark
) -> T:
    """Parse JSON and apply ``func``, falling back to layered parsing on ``RecursionError``."""
    try:
        return func(_load_layer(text, fraction))
    except RecursionError:
        return func(load(text, fraction))
