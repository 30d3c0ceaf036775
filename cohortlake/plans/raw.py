"""Preserve raw API records as JSON with a content hash so that history can be reprocessed."""

from pyspark.sql import DataFrame

from cohortlake.functions.keys import record_key
from cohortlake.functions.numbers import to_integer
from cohortlake.functions.payloads import as_text, field, is_integer, is_string, sha256
from cohortlake.functions.sql import first_matching_label
from cohortlake.functions.text import first_non_empty
from cohortlake.operators.frames import aggregate, project
from cohortlake.operators.joins import join_skewed_lookup
from cohortlake.operators.keyed import first_per_key
from cohortlake.plans.catalogue import REQUESTED_STATUS
from cohortlake.sources.documents import (
    WHOLE_VALUE_FIELD,
    JSON,
    TEXT,
    VARIANT,
    text_shape,
    with_json,
)
from cohortlake.sources.envelopes import extract_flat_records
from cohortlake.sources.listings import scan_listings
from cohortlake.sources.resources import BATCHES, CATALOGUE, RESOURCES, Resource
from cohortlake.sources.responses import (
    extract_all_records,
    filter_pages_by_resource,
    case_by_resource,
)

# The fields that may hold a catalogue record's id, in order of preference.
CATALOGUE_ID_FIELDS = ("Bundle id", "bundle_id", "_id", "id")

_RAW_BATCHES_RESOURCE = BATCHES.read_as(
    text_shape(["bundle_id", "bundleId", "bundle_name", "bundleName"])
    | {
        "batch": [
            {
                "class_id": TEXT,
                "classId": TEXT,
                "classes": VARIANT,
                WHOLE_VALUE_FIELD: JSON,
            }
        ]
    }
)


def _key_parts_expr(resource: Resource) -> str:
    parts = (
        name if name == "request_key" else f"record.`{name}`" for name in resource.key
    )
    return f"array({', '.join(parts)})"


def _record_key_expr(key_parts: str, content_hash: str) -> str:
    max_key_parts = max(len(resource.key) for resource in RESOURCES)
    return record_key(
        [f"get({key_parts}, {index})" for index in range(max_key_parts)], content_hash
    )


def record_sightings(pages: DataFrame) -> DataFrame:
    """Extract every record from successful responses, with its key, payload and payload hash."""
    records = extract_all_records(
        pages,
        *(
            resource.read_as(resource.key_fields | {WHOLE_VALUE_FIELD: JSON})
            for resource in RESOURCES
        ),
        unify=lambda resource: f"struct({_key_parts_expr(resource)} AS parts, record.{WHOLE_VALUE_FIELD} AS raw_payload)",
    )
    return project(
        project(records, "*", "record.*", payload_sha256=sha256("record.raw_payload")),
        "response_id",
        "resource",
        "received_at",
        "raw_payload",
        "payload_sha256",
        record_key=_record_key_expr("parts", "payload_sha256"),
        request_context="to_json(struct(request_key, page))",
    )


def deduplicate_versions(records: DataFrame) -> DataFrame:
    """Deduplicate by resource, record key and payload hash, keeping the earliest response's row."""
    return first_per_key(
        records, ["resource", "record_key", "payload_sha256"], ["response_id"]
    )


def version_growth(versions: DataFrame) -> DataFrame:
    """Return the version count, distinct record count and latest arrival time per resource."""
    return aggregate(
        versions,
        ["resource"],
        bronze_versions="count(*)",
        record_keys="count(DISTINCT record_key)",
        latest_collection="max(received_at)",
    )


def extract_catalogue_records(pages: DataFrame) -> DataFrame:
    """Flatten and deduplicate all fetched catalogue records, regardless of envelope or schema."""
    records = extract_flat_records(filter_pages_by_resource(pages, CATALOGUE))
    hashed = project(records, "*", row_sha256=sha256("raw_payload"))
    deduplicated = first_per_key(hashed, ["row_sha256"], ["response_id"])
    id_columns = ", ".join(f"record.`{name}`" for name in CATALOGUE_ID_FIELDS)
    parsed = with_json(
        deduplicated, "record", "raw_payload", text_shape(CATALOGUE_ID_FIELDS)
    )
    return project(parsed, "* EXCEPT (record)", bundle_id=f"coalesce({id_columns})")


def extract_discovered_records(responses: DataFrame) -> DataFrame:
    """Explode the record arrays discovered in responses into one row per element."""
    explode_expr = "posexplode(records) AS (position, record)"
    records = project(responses, "response_id", "list_path", explode_expr)
    payloads = with_json(records, "raw_payload", "record", JSON).drop("record")
    return project(payloads, "*", payload_sha256=sha256("raw_payload"))


def extract_raw_batches(pages: DataFrame) -> DataFrame:
    """Extract each listed batch's raw payload, with its course, status and a stable key."""
    exploded = project(
        scan_listings(pages, _RAW_BATCHES_RESOURCE).records(BATCHES),
        "response_id",
        "position AS record_position",
        "posexplode(record.batch) AS (batch_position, batch)",
        bundle_id=first_non_empty("record.bundle_id", "record.bundleId"),
        bundle_name=first_non_empty("record.bundle_name", "record.bundleName"),
        batch_status=to_integer(REQUESTED_STATUS, "INT"),
    )
    first_class = field("batch.classes", "[0]", VARIANT)
    is_scalar_id = f"{is_string(first_class)} OR {is_integer(first_class)}"
    batches = project(
        exploded.filter("batch IS NOT NULL"),
        "* EXCEPT (batch)",
        class_id=first_non_empty("batch.class_id", "batch.classId"),
        master_batch_id=f"if({is_scalar_id}, {as_text(first_class)}, {field(first_class, '[0]')})",
        raw_payload=f"batch.{WHOLE_VALUE_FIELD}",
    )
    key = record_key(
        ["bundle_id", "master_batch_id", "class_id"], sha256("raw_payload")
    )
    return project(
        batches, "* EXCEPT (raw_payload)", record_key=key, raw_payload="raw_payload"
    )


def vanished_records(pages: DataFrame) -> DataFrame:
    """Find keys previously returned by the API that are missing from all current listings.

    Rows are never deleted from the tables, so these records would otherwise go undetected.
    ``status`` is derived from the last listing that contained the key: 'unconfirmed' if it is
    incomplete, since a failed fetch does not prove a deletion; 'removed' if one of its pages was
    fetched later; otherwise 'ignored', for example on a page past the end of the listing.
    """
    listings = scan_listings(
        pages, *(resource.read_as(resource.key_fields) for resource in RESOURCES)
    )
    build_transform_expr = "transform(array_compact({}), record -> {})".format
    key_parts = case_by_resource(
        {
            resource: build_transform_expr(resource.name, _key_parts_expr(resource))
            for resource in RESOURCES
        }
    )
    keys = f"array_distinct(array_compact(transform({key_parts}, parts -> {_record_key_expr('parts', 'NULL')})))"
    key_history = aggregate(
        project(listings.judged_responses(), "*", record_key=f"explode({keys})"),
        ["resource", "record_key"],
        is_current="bool_or(is_counted)",
        request_key="max_by(request_key, response_id)",
        responses="count(*)",
        first_seen_at="min_by(received_at, response_id)",
        last_seen_at="max_by(received_at, response_id)",
        last_response_id="max(response_id)",
    )
    status_conditions = {
        "unconfirmed": "status != 'complete'",
        "removed": "last_counted_id > last_response_id",
    }
    return project(
        join_skewed_lookup(
            key_history.filter("NOT is_current"),
            listings.freshness(),
            ["resource", "request_key"],
        ),
        "resource",
        "record_key",
        "request_key",
        f"{first_matching_label(status_conditions, otherwise='ignored')} AS status",
        "responses",
        "first_seen_at",
        "last_seen_at",
        "last_response_id",
    )
