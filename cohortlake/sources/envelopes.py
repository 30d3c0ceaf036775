"""Extract records from API responses with an unknown envelope schema.

The search follows document order to any depth. Spark's JSON types sort or flatten fields, so
this step runs in Python, one response at a time.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.sources.exact_json import as_in_python, dump, read_with
from cohortlake.sources.responses import parse_responses

# Top-level fields to check first, in priority order.
PREFERRED_MEMBERS = ("courses", "data", "records", "result")

_BODY_SLICE_BYTES = 256 * 1024

_RECORD_LIST_TYPE = pa.struct(
    [("list_path", pa.string()), ("records", pa.list_(pa.string()))]
)


def _iter_leaves(document: dict[str, Any]) -> Iterator[tuple[str, Any]]:
    """Yield each non-object value with its dotted path, in depth-first order."""
    stack = list(reversed(document.items()))
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                (f"{path}.{name}", child) for name, child in reversed(value.items())
            ]
        else:
            yield path, value


def _is_record_list(value: Any) -> bool:
    return isinstance(value, list) and set(map(type, value)) <= {dict}


def _select_record_list(document: dict[str, Any]) -> tuple[str, list[str]] | None:
    candidates = [(name, document.get(name)) for name in PREFERRED_MEMBERS]
    candidates += [(path, value) for path, value in _iter_leaves(document) if value]
    for path, value in candidates:
        if _is_record_list(value):
            return path.encode(errors="replace").decode(), [
                dump(record) for record in value
            ]
    return None


def _to_flat_json(record: dict[str, Any]) -> str:
    # Sort to resolve collisions between a dotted key and a nested path deterministically.
    leaves = sorted(_iter_leaves(record), key=lambda leaf: leaf[0])
    if len(dict(leaves)) < len(leaves):
        leaves.sort(key=lambda leaf: dump(leaf, sort_keys=True))
    return dump(dict(leaves), sort_keys=True)


def _flatten_document(document: dict[str, Any]) -> list[str]:
    record_lists = (
        value for _, value in _iter_leaves(document) if _is_record_list(value)
    )
    return [_to_flat_json(record) for record in next(record_lists, [document])]


def _map_bodies(
    bodies: pa.Array, read: Callable[[str], Any], kind: pa.DataType
) -> pa.Array:
    """Apply ``read`` to each body, materializing only one slice at a time as Python objects."""
    end_offsets = np.cumsum(pc.binary_length(bodies).to_numpy(), dtype=np.int64)
    boundaries = (
        np.flatnonzero(np.diff(end_offsets // _BODY_SLICE_BYTES)) + 1
    ).tolist()
    slices = (
        bodies[start:end] for start, end in pairwise([0, *boundaries, len(bodies)])
    )
    return pa.concat_arrays(
        [pa.array(map(read, body_slice.to_pylist()), kind) for body_slice in slices]
    )


def _find_best_lists(bodies: pa.Array) -> pa.Array:
    return _map_bodies(
        bodies, partial(read_with, _select_record_list), _RECORD_LIST_TYPE
    )


def _find_flat_records(bodies: pa.Array) -> pa.Array:
    parse_body = partial(read_with, _flatten_document, fraction=as_in_python)
    return _map_bodies(bodies, parse_body, pa.list_(pa.string()))


def with_record_list(pages_df: DataFrame) -> DataFrame:
    """Return successful responses with their record list's ``list_path`` and JSON ``records``.

    A list in a preferred field takes precedence even if empty. Otherwise the first non-empty list
    of objects is used, and both columns are null if there is none.
    """
    extract_udf = F.arrow_udf(
        _find_best_lists, "list_path STRING, records ARRAY<STRING>"
    )
    responses_df = parse_responses(pages_df).filter("is_ok")
    return responses_df.withColumn("found", extract_udf("body")).select(
        *pages_df.columns, "found.*"
    )


def extract_flat_records(pages_df: DataFrame) -> DataFrame:
    """Return one ``raw_payload`` per record in successful responses, flattened to dotted keys.

    Records come from the first list of objects, even if empty, falling back to the body itself.
    """
    extract_udf = F.arrow_udf(_find_flat_records, "ARRAY<STRING>")
    responses_df = parse_responses(pages_df).filter("is_ok")
    payloads = F.explode(extract_udf("body")).alias("raw_payload")
    return responses_df.select("response_id", "received_at", payloads)
