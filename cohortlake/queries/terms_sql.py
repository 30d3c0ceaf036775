"""DuckDB SQL builders for common warehouse logic, shared by the ``*_sql`` modules.

These reference queries favor readability, using windows and self-joins, and share no code with the
Spark plans they are compared against.
"""


def with_ctes(select: str, **named: str) -> str:
    """Build a query with one materialized CTE per keyword argument."""
    ctes = ", ".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in named.items())
    return f"WITH RECURSIVE {ctes} {select}"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    whitespace = r"[\s\p{Z}\x0b\x1c-\x1f\x85]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def clean(text: str) -> str:
    """Trim text and convert blank strings to null."""
    return f"nullif({trim(text)}, '')"


def clean_columns(names: str) -> str:
    """Build a select list that cleans each of the space-separated columns."""
    return ", ".join(f"{clean(name)} AS {name}" for name in names.split())


def cast_columns_to_int(names: str) -> str:
    """Build a select list that casts each of the space-separated columns to a 32-bit integer."""
    return ", ".join(f"try_cast({name} AS INT) AS {name}" for name in names.split())


def phone(text: str) -> str:
    """Normalize a phone number to digits and plus signs, or null if none remain."""
    return f"nullif(regexp_replace({text}, '[^0-9+]', '', 'g'), '')"


def text_if_matches(text: str, pattern: str) -> str:
    """Return the text if it fully matches the pattern, otherwise null."""
    return f"nullif(regexp_extract({text}, '^(?:{pattern})$'), '')"


def _numeric_text(text: str) -> str:
    return text_if_matches(trim(text), r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def number(text: str) -> str:
    """Parse text in decimal or scientific notation as a double."""
    return f"try_cast({_numeric_text(text)} AS DOUBLE)"


def to_integer(text: str) -> str:
    """Parse numeric text as an integer, truncating toward zero."""
    return (
        f"try_cast(trunc(try_cast({_numeric_text(text)} AS DECIMAL(38, 12))) AS BIGINT)"
    )


def canonical_id(text: str) -> str:
    """Normalize an ID to an integer string if it is numeric, otherwise to cleaned text."""
    return f"coalesce({to_integer(text)}::VARCHAR, {clean(text)})"


def round2(value: str) -> str:
    """Round to two decimal places by scaling and rounding half to even."""
    return f"(round_even(({value})::DOUBLE * 100, 0) / 100)"


def percentage(numerator: str, denominator: str) -> str:
    """Compute a percentage rounded to two decimal places."""
    return round2(f"{numerator}::DOUBLE / nullif({denominator}, 0) * 100")


def parse_date(text: str, pattern: str, date_format: str) -> str:
    """Parse text as a date in ``date_format`` if it fully matches ``pattern``."""
    return f"try_strptime({text_if_matches(text, pattern)}, '{date_format}')::DATE"


def parse_day_first_date(text: str) -> str:
    """Parse trimmed text as a day-first or ISO date."""
    formats = {
        r"\d\d?-\d\d?-\d{4}": "%d-%m-%Y",
        r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
        r"\d\d?/\d\d?/\d{4}": "%d/%m/%Y",
    }
    return f"coalesce({', '.join(parse_date(trim(text), *fmt) for fmt in formats.items())})"


def parse_iso_timestamp(text: str) -> str:
    """Parse ISO 8601 text as a naive UTC timestamp."""
    iso = text_if_matches(
        text, r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?"
    )
    local_ts = (
        rf"try_cast(regexp_replace({iso}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    offset = (
        rf"ltrim(nullif(regexp_extract({iso}, '[+-]\d\d:\d\d$'), ''), '+') || ':00'"
    )
    return f"({local_ts} - coalesce({offset}, '00:00:00')::INTERVAL)"


def epoch_to_timestamp(seconds: str) -> str:
    """Convert epoch seconds to a naive UTC timestamp, or null outside the years 1 to 9999."""
    timestamp = f"make_timestamp((({seconds}) * 1000000)::BIGINT)"
    return f"CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799 THEN {timestamp} END"


def to_utc(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_json(text: str) -> str:
    """Parse text as JSON with sorted keys, returning null if it is invalid."""
    return f"json_normalize(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def extract_text(value: str, path: str) -> str:
    """Extract a JSON field as text."""
    return f"json_extract_string({value}, '$.{path}')"


def extract_text_columns(value: str, names: str) -> str:
    """Build a select list that extracts JSON fields into text columns of the same name."""
    return ", ".join(f"{extract_text(value, name)} AS {name}" for name in names.split())


def is_unset(value: str, path: str) -> str:
    """Check whether a JSON field is missing, null, false, zero or an empty string."""
    json_text = f"coalesce(json_extract({value}, '$.{path}')::VARCHAR, 'null')"
    return f"""{json_text} IN ('null', 'false', '0', '0.0', '""')"""


def record_key(key_parts: str, content_hash: str) -> str:
    """Build a composite key from the non-blank parts, falling back to the content hash."""
    cleaned = f"list_transform({key_parts}, lambda p: {clean('p')})"
    non_null = f"list_filter({cleaned}, lambda p: p IS NOT NULL)"
    joined = f"array_to_string(list_transform({non_null}, lambda p: length(p) || ':' || p), '|')"
    return f"coalesce(nullif({joined}, ''), 'sha256:' || {content_hash})"


def qualify_first_row(partition_by: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row of each partition."""
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def connected_components(nodes: str, edges: str, node_column: str) -> str:
    """Find connected components by label propagation. ``edges`` has columns ``a`` and ``b``."""
    return with_ctes(
        f"""SELECT node AS {node_column}, min(seen) AS group_id,
            count(*) OVER (PARTITION BY min(seen)) AS group_size
        FROM reach GROUP BY node""",
        nodes=nodes,
        edges=edges,
        both_ways="SELECT a, b FROM edges UNION SELECT b, a FROM edges",
        reach="""SELECT node, node AS seen FROM nodes
            UNION SELECT b, seen FROM reach JOIN both_ways ON node = a WHERE seen < b""",
    )


LATEST_RECORD_ORDER = "response_id DESC, position DESC"

ERROR_CODE = trim(
    f"""CASE WHEN {is_unset("doc", "error_code")} THEN {extract_text("doc", "code")}
        ELSE {extract_text("doc", "error_code")} END"""
)
HAS_CODE_200 = (
    "coalesce(json_extract(doc, '$.code')::VARCHAR IN ('200', '200.0'), false)"
)

_RECORD_LIST = """json_extract(doc, CASE resource
    WHEN 'catalogue' THEN '$.response' WHEN 'batches' THEN '$.courses'
    WHEN 'classes' THEN '$.class.courses_array' WHEN 'sessions' THEN '$.classes'
    WHEN 'students' THEN '$.students' WHEN 'course_enrollments' THEN '$.classes'
    WHEN 'enrollment_reports' THEN '$.result.studentlist' END)"""

ALL_RESOURCES = (
    "catalogue|batches|classes|sessions|students|course_enrollments|enrollment_reports"
)


def ok_responses(resource_pattern: str) -> str:
    """Select successful responses for the matching resources, with their ``elements``."""
    return f"""
    SELECT *, CASE WHEN json_type({_RECORD_LIST}) = 'ARRAY'
        THEN json_extract({_RECORD_LIST}, '$[*]') END AS elements
    FROM (SELECT * REPLACE ({to_utc("received_at")} AS received_at), {parse_json("body")} AS doc
          FROM api_pages WHERE http_status = 200 AND regexp_full_match(resource, '{resource_pattern}'))
    WHERE json_type(doc) = 'OBJECT' AND coalesce({ERROR_CODE}, '') NOT IN ('6001', '6002')"""


def unnest_objects(responses: str) -> str:
    """Unnest each response's ``elements``, keeping only JSON objects."""
    return f"""
    SELECT * FROM (
        SELECT response_id, resource, request_key, received_at, unnest(elements) AS record,
            generate_subscripts(elements, 1)::INT - 1 AS position
        FROM ({responses}))
    WHERE json_type(record) = 'OBJECT'"""


def build_pagination_ctes(resource_pattern: str) -> dict[str, str]:
    """Build CTEs that traverse each listing's pages; ``stops`` holds its stop page and status."""
    return {
        "last_ok": f"""
            SELECT *, len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) AS found,
                {HAS_CODE_200} AS has_code
            FROM ({ok_responses(resource_pattern)}) WHERE page >= 1
            {qualify_first_row("resource, request_key, page", "response_id DESC")}""",
        "judged": f"""
            SELECT *,
                CASE WHEN resource = 'sessions' AND NOT has_code THEN 0
                    ELSE coalesce(found, 0) END AS records,
                resource IN ('classes', 'sessions') OR coalesce(found = len(elements), false)
                    AND (has_code OR resource != 'enrollment_reports') AS usable,
                CASE resource WHEN 'batches' THEN found < coalesce(per_page, 1000)
                    WHEN 'students' THEN found = 0
                    WHEN 'enrollment_reports' THEN {is_unset("doc", "page_context.has_more_page")}
                    ELSE true END AS is_final
            FROM last_ok""",
        "visited": f"""
            SELECT DISTINCT resource, request_key, 1 AS page FROM api_pages
            WHERE regexp_full_match(resource, '{resource_pattern}')
            UNION ALL
            SELECT resource, request_key, page + 1
            FROM visited JOIN judged USING (resource, request_key, page)
            WHERE usable AND NOT is_final""",
        "stops": f"""
            SELECT resource, request_key, page AS stop_page,
                CASE WHEN usable IS NULL THEN 'missing_page' WHEN usable THEN 'complete'
                    ELSE 'bad_page' END AS status
            FROM visited LEFT JOIN judged USING (resource, request_key, page)
            {qualify_first_row("resource, request_key", "page DESC")}""",
    }


def complete_listing_keys(resource: str) -> str:
    """Select the request keys of a resource's complete listings."""
    select = "SELECT request_key FROM stops WHERE status = 'complete'"
    return with_ctes(select, **build_pagination_ctes(resource))


def records(resource: str) -> str:
    """Select records from usable pages. Listings must be complete, except for ``students``."""
    valid_pages = """
        SELECT * FROM judged JOIN stops USING (resource, request_key)
        WHERE page <= stop_page AND usable AND records > 0
            AND (status = 'complete' OR resource = 'students')"""
    return with_ctes(unnest_objects(valid_pages), **build_pagination_ctes(resource))
