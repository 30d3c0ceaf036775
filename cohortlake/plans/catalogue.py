"""Merge the course catalogue with the batch listings.

A bundle is a course, and its batches are its cohorts. There are two builds with the same schema:
one drops test entries by name, the other drops Archived batches and a deny-list of ids. Both read
the listed batches more than once, so callers should checkpoint them first.
"""

from pyspark.sql import DataFrame

from cohortlake.functions.numbers import to_integer, number
from cohortlake.functions.payloads import sha256
from cohortlake.functions.sql import (
    case,
    first_matching_label,
    is_in,
    struct,
    translate,
)
from cohortlake.functions.text import trim
from cohortlake.functions.times import epoch_to_date
from cohortlake.operators.frames import aggregate, checkpoint, project, union_all
from cohortlake.operators.joins import join_skewed_lookup, join
from cohortlake.operators.keyed import last_per_key
from cohortlake.operators.running import with_previous, with_row_number
from cohortlake.sources.documents import WHOLE_VALUE_FIELD, JSON, TEXT
from cohortlake.sources.listings import RECORD_ORDER, Listings
from cohortlake.sources.resources import BATCHES, CATALOGUE, CATALOGUE_FIELDS
from cohortlake.sources.responses import extract_all_records

# The requested batch status is the last segment of a listing's request key.
REQUESTED_STATUS = r"regexp_substr(request_key, r'(?<=:)[^:]*\z')"
BATCH_STATUSES = {"0": "Active", "1": "Archived", "3": "Completed"}
COURSE_STATUSES = ("Completed", "Ongoing", "Upcoming")

# Name substrings that identify a batch, or a course missing from the catalogue, as a test entry.
TEST_BATCH_PHRASE = "test batch"
TEST_COURSE_WORDS = ("test", "demo", "dummy", "sample", "smoke")

_BATCH_KEYS = ["batch_id", "bundle_id"]
_IS_MATCH = "catalogued_at IS NOT NULL"
_LISTING_ORDER = ("response_id", "record_position", "batch_position")


def listed_batches(listings: Listings) -> DataFrame:
    """Flatten the listings to one row per course and batch, including duplicates.

    A course with a missing batch list yields one row with a null batch; an empty list yields none.
    The batch id comes from the listing's ``class_id`` field.
    """
    batches = project(
        listings.records(BATCHES).filter(is_in(REQUESTED_STATUS, BATCH_STATUSES)),
        "response_id",
        "request_key",
        "received_at",
        "position",
        "record.bundle_id",
        "record.bundle_name",
        "posexplode(coalesce(record.batch, array(NULL))) AS (batch_position, batch)",
    )
    batches_with_epochs = project(
        batches,
        "*",
        start_epoch=to_integer("batch.start_date"),
        end_epoch=to_integer("batch.end_date"),
    )
    return project(
        batches_with_epochs,
        "response_id",
        "position AS record_position",
        "batch_position",
        "bundle_id",
        bundle_name=f"coalesce({trim('bundle_name')}, '')",
        batch_id="batch.class_id",
        batch_name=f"coalesce({trim('batch.class_name')}, '')",
        batch_status=translate(REQUESTED_STATUS, BATCH_STATUSES),
        start_epoch="start_epoch",
        start_date=epoch_to_date("start_epoch"),
        end_date=epoch_to_date("end_epoch"),
        tutor_name="batch.tutor_name",
        tutor_id="batch.tutor_id",
        batch_enrollment_count=f"coalesce({to_integer('batch.admitted_students')}, 0)",
        received_at="received_at",
    )


def get_latest_courses(listings: Listings) -> DataFrame:
    """Return the latest catalogue record for each course."""
    records = listings.records(CATALOGUE)
    columns = {column: f"record.`{name}`" for column, name in CATALOGUE_FIELDS.items()}
    courses = project(records, *RECORD_ORDER, catalogued_at="received_at", **columns)
    valid_courses = courses.filter("bundle_id IS NOT NULL")
    return last_per_key(valid_courses, ["bundle_id"], RECORD_ORDER).drop(*RECORD_ORDER)


def build_by_name(batches: DataFrame, courses: DataFrame) -> DataFrame:
    """Merge batches of every status with the catalogue, excluding test entries.

    Test keywords are matched as plain substrings, so catalogued courses are exempt to avoid false
    positives.
    """
    non_test_batches = batches.filter(
        f"NOT contains(lower(batch_name), '{TEST_BATCH_PHRASE}')"
    )
    has_test_word = f"lower(bundle_name) RLIKE '{'|'.join(TEST_COURSE_WORDS)}'"
    return _merge_batches_with_courses(
        non_test_batches, courses, keep=f"{_IS_MATCH} OR NOT {has_test_word}"
    )


def build_by_id(
    batches: DataFrame, courses: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Merge Active and Completed batches with the catalogue, dropping the ``excluded`` ids."""
    unarchived_batches = project(
        batches.filter("batch_status != 'Archived'"), "*", id=to_integer("batch_id")
    )
    allowed_batches = unarchived_batches.join(
        project(excluded, id="batch_id"), "id", "left_anti"
    )
    return _merge_batches_with_courses(allowed_batches.drop("id"), courses)


def _merge_batches_with_courses(
    batches: DataFrame, courses: DataFrame, keep: str = "true"
) -> DataFrame:
    """Return one row per batch and bundle, plus one per catalogue course that has no batch.

    A bundle's total and latest batch are aggregated and joined back rather than computed with a
    window, because batches may be heavily skewed by bundle. Both are computed before applying the
    ``keep`` filter and deduplicating to the last record of each batch.
    """
    batches = project(batches, "*", place=struct(_LISTING_ORDER))
    recency = struct(["coalesce(start_epoch, 0)", number("batch_id"), "place"])
    totals = aggregate(
        batches.filter("bundle_id IS NOT NULL"),
        ["bundle_id"],
        bundle_enrollment_count="try_sum(batch_enrollment_count)",
        latest_place=f"max_by(place, {recency})",
    )
    bundles = checkpoint(join(totals, courses, "bundle_id", "full"))
    enriched_batches = project(
        last_per_key(
            join_skewed_lookup(batches, bundles, ["bundle_id"]).filter(keep),
            _BATCH_KEYS,
            ["place"],
        ),
        "*",
        has_batch="true",
        is_latest_batch="bundle_id IS NULL OR place = latest_place",
    )
    courses_without_batches = project(
        bundles.filter("latest_place IS NULL"),
        "* EXCEPT (bundle_enrollment_count)",
        bundle_enrollment_count="0L",
        bundle_name="course_name",
        has_batch="false",
        is_latest_batch="true",
        received_at="catalogued_at",
    )
    status = trim("catalogue_raw_status")
    final_status_cases = [
        ("NOT has_batch", "catalogue_raw_status"),
        ("NOT is_latest_batch", "'Completed'"),
        (is_in(status, COURSE_STATUSES), status),
    ]
    return project(
        union_all([enriched_batches, courses_without_batches]),
        f"* EXCEPT ({', '.join(_LISTING_ORDER)}, place, latest_place, start_epoch, catalogued_at)",
        is_catalogue_match=_IS_MATCH,
        catalogue_status="catalogue_raw_status",
        final_status=case(final_status_cases, otherwise="''"),
    )


def build_differences(by_id: DataFrame, by_name: DataFrame) -> DataFrame:
    """Return the batches that differ between the two builds or appear in only one of them."""
    compared_columns = {
        "latest": "is_latest_batch",
        "final_status": "final_status",
        "enrollment": "bundle_enrollment_count",
    }
    comparison_struct = struct(compared_columns.values())
    builds = [
        project(by_id, *_BATCH_KEYS, catalogue=comparison_struct),
        project(by_name, *_BATCH_KEYS, merge=comparison_struct),
    ]
    pairs = aggregate(
        union_all(builds), _BATCH_KEYS, catalogue="max(catalogue)", merge="max(`merge`)"
    )
    unmatched_rules = {
        "only_catalogue": "`merge` IS NULL",
        "only_merge": "catalogue IS NULL",
    }
    return project(
        pairs.filter("NOT catalogue <=> `merge`"),
        *_BATCH_KEYS,
        difference=first_matching_label(unmatched_rules, otherwise="changed"),
        **{
            f"{side}_{name}": f"`{side}`.{column}"
            for name, column in compared_columns.items()
            for side in ("catalogue", "merge")
        },
    )


def change_history(pages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each course across all catalogue fetches.

    Reverting to earlier content starts a new version. A course's absence from a fetch does not
    close its current version.
    """
    course_records = project(
        extract_all_records(
            pages,
            CATALOGUE.read_as(
                {"Bundle id": TEXT, "Status": TEXT, WHOLE_VALUE_FIELD: JSON}
            ),
        ),
        *RECORD_ORDER,
        bundle_id="record.`Bundle id`",
        payload_sha256=sha256(f"record.{WHOLE_VALUE_FIELD}"),
        catalogue_status="record.Status",
        valid_from="received_at",
    ).filter("bundle_id IS NOT NULL")
    snapshots = last_per_key(course_records, ["bundle_id", "response_id"], ["position"])
    snapshots_with_previous = with_previous(
        snapshots, ["bundle_id"], ["response_id"], "payload_sha256", "before"
    )
    changes = snapshots_with_previous.filter("NOT payload_sha256 <=> before")
    versions = with_row_number(changes, ["bundle_id"], ["response_id"], "version")
    version_ends = project(
        versions, "bundle_id", version="version - 1", valid_to="valid_from"
    )
    return project(
        join(versions, version_ends, ["bundle_id", "version"], "left"),
        "bundle_id",
        "CAST(version AS INT) AS version_number",
        "payload_sha256",
        "catalogue_status",
        "valid_from",
        "valid_to",
    )
