"""Plans for reconciling the enrollment table from historical reports and live purchase events.

Each source populates its own columns. For the shared identity columns, a purchase takes precedence
even where its value is null, and a report only sets them on the initial insert.
"""

from pyspark.sql import DataFrame

from cohortlake.functions.numbers import number
from cohortlake.functions.sql import case, literal, struct
from cohortlake.functions.text import clean, clean_lower, phone, trim
from cohortlake.functions.times import (
    IST_OFFSET_SECONDS,
    timestamp_to_date,
    parse_iso_timestamp,
    positive_epoch_to_timestamp,
    utc_ntz_to_timestamp,
)
from cohortlake.operators.frames import aggregate, project
from cohortlake.operators.joins import join_skewed_lookup, join
from cohortlake.operators.keyed import last_per_key
from cohortlake.sources.documents import text_shape, with_json
from cohortlake.warehouse.catalog import SILVER_ENROLLMENTS

PURCHASE_EVENT = "transaction.user_purchase_completed"

IDENTITY_COLUMNS = (
    "user_id name email contact_number bundle_id enrollment_expiration_date".split()
)
REPORT_COLUMNS = """
    enrollment_day state registration_number learner_type enrollment_mode enrollment_status
    bundle_name batch_ids product_type product_type_label platform_type preferred_categories
    contact_number_country_id batches""".split()
_PAYLOAD_COLUMNS = """
    role currency discount course_name final_price portal_name original_price credits_applied
    enrollment_date master_batch_id master_batch_name installment_name installment_amount
    institution_bundle_id contact_number_dial_code start_date end_date""".split()

# Tie-breakers for events with the same timestamp. Copied legacy events have a null event_seq,
# which sorts first, so they have the lowest precedence.
LEGACY_SOURCE_COLUMNS = ["legacy_source_database", "legacy_source_id"]
INGESTION_ORDER = ["event_seq", *LEGACY_SOURCE_COLUMNS]
PURCHASE_COLUMNS = [*_PAYLOAD_COLUMNS, "transaction_event_ts", *INGESTION_ORDER]

_AMOUNT_COLUMNS = (
    "discount",
    "final_price",
    "original_price",
    "credits_applied",
    "installment_amount",
)
_EPOCH_DATE_COLUMNS = ("enrollment_expiration_date", "start_date", "end_date")
_KEY = "enrollment_id"


def _parse_purchase_events(
    events: DataFrame, event_fields: list[str], payload_fields: list[str]
) -> DataFrame:
    """Return completed purchases, parsing the enrollment id and given fields into ``body``."""
    schema = {
        "event": text_shape(["event", *event_fields]),
        "payload": text_shape([_KEY, *payload_fields]),
    }
    # Prefilter to avoid parsing most other events. Payloads with Unicode escapes are kept, since
    # only an escaped event name could be missed by the substring search.
    prefilter = (
        rf"contains(raw_payload, '{PURCHASE_EVENT}') OR contains(raw_payload, r'\u')"
    )
    return with_json(events.filter(prefilter), "body", "raw_payload", schema).filter(
        f"body.event.event = '{PURCHASE_EVENT}' AND body.payload.{_KEY} IS NOT NULL"
    )


def purchase_events(events: DataFrame) -> DataFrame:
    """Return a typed row for each completed purchase event, keeping duplicates and installments."""
    fields = [_KEY, *IDENTITY_COLUMNS, *_PAYLOAD_COLUMNS]
    parsed_events = _parse_purchase_events(events, ["event_ts"], fields)
    numeric_fields = (*_AMOUNT_COLUMNS, *_EPOCH_DATE_COLUMNS, "enrollment_date")
    parsers = dict.fromkeys(fields, clean) | dict.fromkeys(numeric_fields, number)
    parsers |= {_KEY: trim, "email": clean_lower, "contact_number": phone}
    purchases = project(
        parsed_events,
        *INGESTION_ORDER,
        received_at=utc_ntz_to_timestamp("received_at"),
        **{name: parse(f"body.payload.{name}") for name, parse in parsers.items()},
        transaction_event_ts=parse_iso_timestamp("body.event.event_ts"),
    )
    datetime_exprs = {
        name: timestamp_to_date(positive_epoch_to_timestamp(name))
        for name in _EPOCH_DATE_COLUMNS
    }
    datetime_exprs["enrollment_date"] = positive_epoch_to_timestamp("enrollment_date")
    return project(
        purchases,
        **{name: datetime_exprs.get(name, name) for name in purchases.columns},
    )


def latest_purchases(purchases: DataFrame) -> DataFrame:
    """Return the latest purchase for each enrollment by arrival time.

    Event time is ignored, and amounts are not summed.
    """
    return last_per_key(purchases, [_KEY], ["received_at", *INGESTION_ORDER])


def _pack_into_struct(df: DataFrame, struct_name: str) -> DataFrame:
    """Pack the non-key columns into a struct, which is null only on an unmatched outer join side."""
    return project(df, _KEY, **{struct_name: f"struct(* EXCEPT ({_KEY}))"})


def _select_by_precedence(
    *sources: tuple[str, str], columns: list[str]
) -> dict[str, str]:
    """Build expressions that read each column from the first matching ``(condition, struct)``."""
    return {
        name: case((condition, f"{source}.{name}") for condition, source in sources)
        for name in columns
    }


def reconcile(reports: DataFrame, purchases: DataFrame) -> DataFrame:
    """Merge cleaned reports and latest purchases into one row per enrollment in either source."""
    purchases = purchases.withColumnRenamed("received_at", "source_updated_at")
    joined_df = join(
        _pack_into_struct(reports, "report"),
        _pack_into_struct(purchases, "purchase"),
        _KEY,
        "full",
    )
    return project(
        joined_df,
        _KEY,
        *(f"report.{name}" for name in REPORT_COLUMNS),
        *(f"purchase.{name}" for name in PURCHASE_COLUMNS),
        **_select_by_precedence(
            ("purchase IS NOT NULL", "purchase"),
            ("true", "report"),
            columns=[*IDENTITY_COLUMNS, "source_updated_at"],
        ),
        has_enrollment_report="report IS NOT NULL",
        has_webhook_transaction="purchase IS NOT NULL",
    )


def _with_missing_source_columns(
    df: DataFrame, missing_columns: list[str], has_report: bool
) -> DataFrame:
    column_types = SILVER_ENROLLMENTS.types
    return project(
        df,
        "*",
        **{name: f"CAST(NULL AS {column_types[name]})" for name in missing_columns},
        has_enrollment_report=literal(has_report),
        has_webhook_transaction=literal(not has_report),
    )


def from_reports(reports: DataFrame) -> DataFrame:
    """Build enrollments from cleaned reports alone, with null purchase columns."""
    return _with_missing_source_columns(reports, PURCHASE_COLUMNS, has_report=True)


def from_purchases(purchases: DataFrame) -> DataFrame:
    """Build enrollments from latest purchases alone, with null report columns."""
    renamed_df = purchases.withColumnRenamed("received_at", "source_updated_at")
    return _with_missing_source_columns(renamed_df, REPORT_COLUMNS, has_report=False)


def upsert_enrollments(updates: DataFrame, stored_enrollments: DataFrame) -> DataFrame:
    """Return the rows to upsert, merging each incoming enrollment with its stored row, if any.

    A purchase that arrived before the stored one is ignored, so late, out-of-order and duplicate
    events are safe to process. Neither source flag is ever reset.
    """
    joined_df = join(
        _pack_into_struct(updates, "new"),
        _pack_into_struct(stored_enrollments, "old"),
        _KEY,
        "left",
    )
    arrival_key_template = struct(
        f"{{0}}.{name}" for name in ("source_updated_at", *INGESTION_ORDER)
    )
    is_latest_purchase = f"""new.has_webhook_transaction AND (old.has_webhook_transaction IS NOT TRUE
        OR {arrival_key_template.format("new")} >= {arrival_key_template.format("old")})"""
    return project(
        project(joined_df, "*", purchase_wins=is_latest_purchase),
        _KEY,
        **_select_by_precedence(
            ("new.has_enrollment_report", "new"),
            ("true", "old"),
            columns=REPORT_COLUMNS,
        ),
        **_select_by_precedence(
            ("purchase_wins", "new"), ("true", "old"), columns=PURCHASE_COLUMNS
        ),
        **_select_by_precedence(
            ("purchase_wins OR old IS NULL", "new"),
            ("true", "old"),
            columns=[*IDENTITY_COLUMNS, "source_updated_at"],
        ),
        **{
            flag: f"new.{flag} OR old.{flag} IS TRUE"
            for flag in ("has_enrollment_report", "has_webhook_transaction")
        },
    )


def build_event_lineage(events: DataFrame, stored_enrollments: DataFrame) -> DataFrame:
    """Return each event's origin and enrollment, flagging events the stored rows derive from."""
    origins = {
        "legacy": (
            "event_seq IS NULL",
            "concat(legacy_source_database, ':', legacy_source_id)",
        ),
        "queue": ("file_name IS NOT NULL", "file_name"),
        "delivery": ("request_id IS NOT NULL", "request_id"),
        "log": ("true", "string(event_seq)"),
    }
    # Request no extra fields: Spark converts every field of a parsed body, even unused ones, and
    # the conversion costs more than the parsing.
    parsed_events = _parse_purchase_events(events, [], [])
    purchases = project(
        parsed_events, *INGESTION_ORDER, enrollment_id=trim(f"body.payload.{_KEY}")
    )
    current_event_keys = project(
        stored_enrollments.filter("has_webhook_transaction"),
        *INGESTION_ORDER,
        is_used="true",
    )
    return project(
        join_skewed_lookup(
            events,
            join_skewed_lookup(purchases, current_event_keys, INGESTION_ORDER),
            INGESTION_ORDER,
        ),
        origin=case(
            (condition, literal(name)) for name, (condition, _) in origins.items()
        ),
        origin_id=case(origins.values()),
        **{name: name for name in ("event_seq", "received_at", _KEY)},
        is_current="is_used IS NOT NULL",
    )


def source_conflicts(reports: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per enrollment and identity column where report and latest purchase differ."""
    joined_df = join(
        _pack_into_struct(reports, "report"),
        _pack_into_struct(purchases, "purchase"),
        _KEY,
    )
    comparison_exprs = (
        struct(
            [
                f"'{name}' AS column_name",
                f"CAST(report.{name} AS STRING) AS report_value",
                f"CAST(purchase.{name} AS STRING) AS purchase_value",
            ]
        )
        for name in IDENTITY_COLUMNS
    )
    comparisons = project(
        joined_df, _KEY, f"inline(array({', '.join(comparison_exprs)}))"
    )
    return comparisons.filter("NOT report_value <=> purchase_value")


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Aggregate enrollments and revenue from latest purchases by IST month, course and currency."""
    month_expr = (
        f"trunc({timestamp_to_date('enrollment_date', IST_OFFSET_SECONDS)}, 'month')"
    )
    return aggregate(
        project(purchases, "*", month=month_expr),
        ["month", "bundle_id", "currency"],
        enrollment_count="count(*)",
        student_count="count(DISTINCT user_id)",
        unpriced_count="count_if(final_price IS NULL)",
        final_price_total="coalesce(sum(final_price), 0)",
        discount_total="coalesce(sum(discount), 0)",
    )
