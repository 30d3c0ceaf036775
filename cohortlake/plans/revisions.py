"""Detect field changes between raw record versions and conflicts between events that share a key.

Both checks first compare hashes of canonical JSON, so they ignore field order and whitespace but
still detect a change in the last digit of a long number.
"""

from pyspark.sql import DataFrame

from cohortlake.functions.sql import first_matching_label
from cohortlake.operators.frames import aggregate, checkpoint, project
from cohortlake.operators.joins import join_skewed_lookup, join
from cohortlake.operators.lookup import KeySet
from cohortlake.operators.running import with_previous
from cohortlake.plans import deliveries
from cohortlake.settings import WebhookSettings
from cohortlake.sources.documents import MEMBERS, with_json

_RECORD_KEYS = ["resource", "record_key"]
_VERSION_KEYS = [*_RECORD_KEYS, "payload_sha256"]
_TRANSITION_COLUMNS = [
    *_RECORD_KEYS,
    "response_id",
    "changed_at",
    "old_sha256",
    "new_sha256",
]


def _build_version_transitions(versions: DataFrame) -> DataFrame:
    """Pair each version with its predecessor. Skewed record keys are sorted across many tasks."""
    version_hashes = project(
        versions,
        *_RECORD_KEYS,
        "response_id",
        changed_at="received_at",
        new_sha256="payload_sha256",
    )
    order_by = ["response_id", "new_sha256"]
    lagged = with_previous(
        version_hashes, _RECORD_KEYS, order_by, "new_sha256", "old_sha256"
    )
    return checkpoint(lagged.filter("old_sha256 IS NOT NULL"))


def field_changes(versions: DataFrame) -> DataFrame:
    """Return one row per top-level field that differs between consecutive versions of a record.

    ``change`` is 'added', 'removed' or 'changed'. ``old_value`` and ``new_value`` are canonical
    JSON, so a value becoming null or a number becoming a string counts as 'changed'.

    Versions are ordered by the first response that contained them, then by hash. The history
    stores each payload once, so reverting to an earlier version is not reported. The stored
    ``versions`` are read twice, but payloads are parsed only for records with multiple versions.
    """
    unpivot_expr = (
        "stack(2, false, old_sha256, true, new_sha256) AS (is_new, payload_sha256)"
    )
    unpivoted = project(
        _build_version_transitions(versions), *_TRANSITION_COLUMNS, unpivot_expr
    )
    payloads = KeySet.of(unpivoted, _VERSION_KEYS).among(
        versions.select(*_VERSION_KEYS, "raw_payload")
    )
    version_pairs = aggregate(
        with_json(
            join(unpivoted, payloads, _VERSION_KEYS), "members", "raw_payload", MEMBERS
        ),
        _TRANSITION_COLUMNS,
        old="any_value(if(is_new, NULL, members), true)",
        new="any_value(if(is_new, members, NULL), true)",
    )
    field_struct = (
        "named_struct('field_name', name, 'old_value', before, 'new_value', after)"
    )
    fields = f"inline(map_values(map_zip_with(old, new, (name, before, after) -> {field_struct})))"
    change_conditions = {"added": "old_value IS NULL", "removed": "new_value IS NULL"}
    changed_fields = project(version_pairs, *_TRANSITION_COLUMNS, fields).filter(
        "NOT old_value <=> new_value"
    )
    return project(
        changed_fields,
        "*",
        change=first_matching_label(change_conditions, otherwise="changed"),
    )


def key_conflicts(landed: DataFrame, settings: WebhookSettings) -> DataFrame:
    """Find valid deliveries that deduplication would drop even though their content differs.

    Events without an id share a key if their name and time match, and a sender may reuse an id.
    Each delivery's name, time, mode and payload are compared with those of the first delivery for
    its key, ordered by arrival time and then request id. Bodies are parsed once, and only keys and
    hashes are shuffled.
    """
    valid = deliveries.validate(landed, settings).filter("body_fault IS NULL")
    # Keys that are themselves content hashes cannot conflict.
    identified = deliveries.identify(valid, settings.event_format).filter(
        "event_id IS NOT NULL"
    )
    metadata_columns = ["request_id", "received_at", "event_name"]
    events = checkpoint(
        project(
            identified,
            "dedup_key",
            *metadata_columns,
            content=deliveries.content_hash(),
        )
    )
    earliest = "min(struct(received_at, request_id, event_name, content))"
    key_summary = aggregate(
        events, ["dedup_key"], first=earliest, varies="min(content) < max(content)"
    )
    candidates = join_skewed_lookup(
        events, key_summary.filter("varies"), ["dedup_key"], "inner"
    )
    return project(
        candidates.filter("content != first.content"),
        "dedup_key",
        *metadata_columns,
        **{f"first_{name}": f"first.{name}" for name in metadata_columns},
    )
