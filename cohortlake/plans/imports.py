"""Plans for validating uploaded files and converting their records to Bronze rows."""

from pyspark.sql import DataFrame

from cohortlake.functions.payloads import canonical_json, sha256
from cohortlake.functions.sql import first_matching_label, is_in, literal
from cohortlake.functions.text import clean, full_match_or_null, trim
from cohortlake.operators.frames import aggregate, checkpoint, project, union_all
from cohortlake.operators.joins import (
    join_skewed_lookup,
    join,
    checkpoint_and_broadcast_if_small,
)
from cohortlake.operators.keyed import first_per_key, last_per_key
from cohortlake.sources.resources import REPORT_FIELDS
from cohortlake.sources.uploads import FORMATS, extract_file_extension, split_records

SOURCE_NAME_PATTERN = "[a-z][a-z0-9_]{1,62}"
EXPORT_SOURCE = "enrollment_export"

_IS_DATA = "number > 1 AND NOT is_blank"


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Add format, hash and size columns to landed files that include their ``content``."""
    return project(
        files,
        "*",
        file_format=extract_file_extension("file_name"),
        file_sha256=sha256("content"),
        file_size_bytes="CAST(octet_length(content) AS BIGINT)",
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Add each file's ``import_id``, and an ``early_reason`` if it is rejected before parsing."""
    rules = {
        "bad_source_name": f"{full_match_or_null('source_name', SOURCE_NAME_PATTERN)} IS NULL",
        "unsupported_type": f"NOT {is_in('file_format', FORMATS)}",
    }
    import_id_expr = "concat(source_name, ':', file_sha256)"
    return project(
        files, "*", import_id=import_id_expr, early_reason=first_matching_label(rules)
    )


def _get_or_parse_records(
    files: DataFrame, parsed_records: DataFrame | None
) -> DataFrame:
    """Return checkpointed records, parsing the file content unless ``parsed_records`` is given."""
    return checkpoint(
        split_records(files) if parsed_records is None else parsed_records
    )


def read_records(
    described_files: DataFrame, parsed_records: DataFrame | None = None
) -> DataFrame:
    """Read the records of files with no ``early_reason``, adding ``width`` and ``is_blank``.

    A spreadsheet row ends at its last non-empty cell, and whitespace counts as non-empty. A
    delimited record's width is its field count, and it is blank if it holds only whitespace.
    """
    non_empty_positions_expr = (
        "transform(texts, (text, index) -> if(text != '', index + 1, 0))"
    )
    return project(
        _get_or_parse_records(
            described_files.filter("early_reason IS NULL"), parsed_records
        ),
        "*",
        width=f"if(is_sheet, coalesce(array_max({non_empty_positions_expr}), 0), array_size(texts))",
        is_blank=f"forall(texts, text -> coalesce(if(is_sheet, text, {trim('text')}), '') = '')",
    )


def validate_files(
    described_files: DataFrame, records: DataFrame, previous_imports: DataFrame
) -> DataFrame:
    """Return one row per file with its ``headers`` and rejection ``reason``, if any.

    ``previous_imports`` holds the ``import_id`` of earlier imports. A file is a duplicate only if
    identical content from the same source was loaded; a rejected file may be uploaded again.
    """
    headers = project(
        records.filter("number = 1"),
        "file_id",
        headers=f"transform(slice(texts, 1, width), text -> coalesce({trim('text')}, ''))",
    )
    file_stats = aggregate(
        records,
        ["file_id"],
        is_unreadable="bool_or(failure = 'unreadable')",
        lacks_sheet="bool_or(failure = 'missing_sheet')",
        data_records=f"count_if({_IS_DATA})",
        widest=f"max(if({_IS_DATA}, width, NULL))",
        narrowest=f"min(if({_IS_DATA} AND NOT is_sheet, width, NULL))",
    )
    files = join(described_files.drop("content"), file_stats, "file_id", "left")
    files = join(files, headers, "file_id", "left")
    has_blank_header = "coalesce(array_min(headers), '') = ''"
    distinct_headers_expr = (
        "array_distinct(transform(headers, header -> upper(header)))"
    )
    rules = {
        "unreadable": "is_unreadable",
        "missing_sheet": "lacks_sheet",
        "empty_file": "data_records IS NULL",
        "bad_headers": f"{has_blank_header} OR size({distinct_headers_expr}) < size(headers)",
        "missing_columns": "exists(required_columns, name -> NOT array_contains(headers, name))",
        "wrong_width": "widest > size(headers) OR narrowest < size(headers)",
    }
    checked_files = checkpoint(
        project(
            files, "*", flaw=f"coalesce(early_reason, {first_matching_label(rules)})"
        )
    )
    candidate_imports = [
        checked_files.filter("flaw IS NULL").select("import_id", "file_id"),
        previous_imports,
    ]
    # Previous imports have a null file_id here, so they sort first and take precedence.
    first_imports = first_per_key(
        union_all(candidate_imports), ["import_id"], ["file_id"]
    )
    return project(
        join(
            checked_files,
            project(first_imports, "file_id", is_first="true"),
            "file_id",
            "left",
        ),
        "* EXCEPT (is_first)",
        reason="coalesce(flaw, if(is_first, NULL, 'duplicate_file'))",
    )


def _payload_json_expr() -> str:
    """Return a SQL expression that serializes a record as canonical JSON.

    The expression only writes JSON and never parses it, so values have no length limit.
    """

    def quote_json_string(expr: str) -> str:
        strip_brackets_lambda = "listed -> substring(listed, 2, length(listed) - 2)"
        return f"transform(array({canonical_json(f'array({expr})')}), {strip_brackets_lambda})[0]"

    delimited_json_expr = canonical_json(
        "map_from_entries(sort_array(arrays_zip(headers, texts)))"
    )
    cells_expr = (
        "sort_array(slice(arrays_zip(headers, texts, is_text), 1, size(headers)))"
    )
    value_expr = f"if(cell.is_text, {quote_json_string('cell.texts')}, coalesce(cell.texts, 'null'))"
    members_expr = f"transform({cells_expr}, cell -> concat({quote_json_string('cell.headers')}, ':', {value_expr}))"
    return f"if(is_sheet, concat('{{', array_join({members_expr}, ','), '}}'), {delimited_json_expr})"


def build_imported_rows(validated_files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the rows of each accepted file as JSON payloads with their hashes.

    Rows are deduplicated within each file, keeping the lowest record number.
    """
    lineage_columns = ["file_id", "import_id", "source_name"]
    accepted_files = validated_files.filter("reason IS NULL").select(
        *lineage_columns, "headers"
    )
    # Broadcast if possible: shuffling by file would put all records of a large file into one task.
    file_lookup = checkpoint_and_broadcast_if_small(
        accepted_files, "octet_length(to_json(struct(import_id, source_name, headers)))"
    )
    data_records = join_skewed_lookup(
        records.filter(_IS_DATA), file_lookup, ["file_id"], "inner"
    )
    payloads = project(
        data_records, *lineage_columns, "number", raw_payload=_payload_json_expr()
    )
    distinct_rows = aggregate(
        payloads, [*lineage_columns, "raw_payload"], source_row_number="min(number)"
    )
    return project(distinct_rows, "*", row_sha256=sha256("raw_payload"))


def build_import_ledger(
    validated_files: DataFrame, stored_rows: DataFrame
) -> DataFrame:
    """Return each file's import status with its counts of rows read and loaded."""
    loaded_counts = aggregate(stored_rows, ["import_id"], stored="count(*)")
    return project(
        join_skewed_lookup(validated_files, loaded_counts, ["import_id"]),
        "*",
        status="if(reason IS NULL, 'LOADED', 'FAILED')",
        rows_read="if(reason IS NULL, data_records, 0)",
        rows_loaded="if(reason IS NULL, coalesce(stored, 0), 0)",
    )


def read_exports(
    files: DataFrame, parsed_records: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the enrollment exports with any rejection ``reason``, and the accepted files' records.

    Exports are parsed more leniently than other imports: columns are matched by name in any order,
    and a record may have fewer or more fields than the header.
    """
    exports = files.filter(f"source_name = {literal(EXPORT_SOURCE)}")
    records = _get_or_parse_records(
        project(exports, "*", file_format="'csv'"), parsed_records
    )
    required_fields_expr = f"array({', '.join(map(literal, REPORT_FIELDS))})"
    column_positions = aggregate(
        records.filter("number = 1 OR failure IS NOT NULL"),
        ["file_id"],
        is_unreadable="count(failure) > 0",
        places=f"max(transform({required_fields_expr}, name -> CAST(array_position(texts, name) AS INT) - 1))",
    )
    has_missing_columns = "coalesce(array_min(places), -1) < 0"
    rules = {"unreadable": "is_unreadable", "missing_columns": has_missing_columns}
    validated_files = project(
        join(exports, column_positions, "file_id", "left"),
        "*",
        reason=first_matching_label(rules),
    )
    accepted_files = validated_files.filter("reason IS NULL").select(
        "file_id", "uploaded_at", "places"
    )
    field_exprs = {
        name: clean(f"get(texts, places[{i}])") for i, name in enumerate(REPORT_FIELDS)
    }
    data_records = join_skewed_lookup(
        records.filter("number > 1 AND size(texts) > 0"),
        accepted_files,
        ["file_id"],
        "inner",
    )
    return validated_files, project(
        data_records, "file_id", "number", received_at="uploaded_at", **field_exprs
    )


def get_latest_export_records(records: DataFrame) -> DataFrame:
    """Return each enrollment's last record from the latest export that contains it."""
    valid_records = records.filter("enrollment_id IS NOT NULL")
    return last_per_key(valid_records, ["enrollment_id"], ["file_id", "number"]).drop(
        "file_id", "number"
    )
