"""Shared CTEs for the DuckDB reference SQL that defines each query's expected result.

The reference SQL favours readability over performance and shares no logic with the Spark code; the
tests compare the two. It reads the dataset's tables as views and returns naive UTC timestamps.
"""

_DETAIL_COLUMNS = "complaint_type, descriptor, borough, latitude, longitude"
VALUE_COLUMNS = f"created_at, closed_at, {_DETAIL_COLUMNS}"
COLUMNS = f"unique_key, {VALUE_COLUMNS}"
RAW_COLUMNS = f"unique_key, created_date, closed_date, {_DETAIL_COLUMNS}"
RAW_COLUMN_NAMES = RAW_COLUMNS.split(", ")

BOROUGHS = "('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')"
IN_BOUNDING_BOX = (
    "(latitude BETWEEN 40.4 AND 41.2 AND longitude BETWEEN -74.3 AND -73.4)"
)
RESOLUTION_HOURS = "((epoch_us(closed_at) - epoch_us(created_at)) / 1e6 / 3600)"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

VIOLATION_PREDICATES = {
    "nonpositive_key": "unique_key <= 0",
    "bad_borough": f"borough IS NOT NULL AND borough NOT IN {BOROUGHS}",
    "out_of_bounds": f"latitude IS NOT NULL AND longitude IS NOT NULL AND NOT {IN_BOUNDING_BOX}",
    "closed_before_created": "closed_at IS NOT NULL AND closed_at < created_at",
    "blank_type": "complaint_type = ''",
}


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _parse_timestamp(expr: str, strict: bool) -> str:
    time_pattern = r"(\d\d?):(\d\d?):(\d\d?)"
    iso_pattern = (
        rf"^(\d{{4}})-(\d\d?)-(\d\d?)(?:[ T]{time_pattern}){'' if strict else '?'}()$"
    )
    us_pattern = rf"^(\d\d?)/(\d\d?)/(\d{{4}}) {time_pattern} ([AaPp])[Mm]$"
    max_am_hour, min_pm_hour = (11, 12) if strict else (12, 1)
    return f"""(
        SELECT CASE WHEN y > 0 AND h < 24 AND mi < 60 AND s < 60
                     AND (half <> 'A' OR h <= {max_am_hour})
                     AND (half <> 'P' OR h >= {min_pm_hour})
               THEN try_cast(printf('%04d-%02d-%02d', y, mo, d) AS DATE)::TIMESTAMP + to_seconds(
                   CASE half WHEN 'A' THEN h % 12 WHEN 'P' THEN h % 12 + 12 ELSE h END * 3600
                   + mi * 60 + s) END
        FROM (
            SELECT ('0' || i.y || u.y)::INT AS y, ('0' || i.mo || u.mo)::INT AS mo,
                   ('0' || i.d || u.d)::INT AS d, ('0' || i.h || u.h)::INT AS h,
                   ('0' || i.mi || u.mi)::INT AS mi, ('0' || i.s || u.s)::INT AS s,
                   upper(u.half) AS half
            FROM (SELECT
                regexp_extract({expr}, '{iso_pattern}', ['y', 'mo', 'd', 'h', 'mi', 's', 'half']) AS i,
                regexp_extract({expr}, '{us_pattern}', ['mo', 'd', 'y', 'h', 'mi', 's', 'half']) AS u)))"""


def _parse_number(expr: str) -> str:
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)"
    return f"if(regexp_full_match({expr}, '{pattern}', 'i'), try_cast({expr} AS DOUBLE), NULL)"


def typed(source: str, legacy: bool = False) -> str:
    """Build the ``typed`` CTE: parsed ``source`` rows with ``parse_fault`` and ``fault``."""
    trimmed_columns = ", ".join(
        trim(f"nullif({name}, '')") + f" AS {name}" for name in RAW_COLUMN_NAMES
    )
    violation_cases = " ".join(
        f"WHEN {predicate} THEN '{name}'"
        for name, predicate in VIOLATION_PREDICATES.items()
        if not (legacy and name == "blank_type")
    )
    return f"""
    trimmed AS (SELECT * REPLACE ({trimmed_columns}) FROM {source}),
    parsed AS (
        SELECT * REPLACE (
                   CASE WHEN regexp_full_match(unique_key, '[+-]?[0-9]+')
                        THEN try_cast(unique_key AS BIGINT) END AS unique_key,
                   coalesce(complaint_type, '') AS complaint_type, upper(borough) AS borough,
                   {_parse_number("latitude")} AS latitude, {_parse_number("longitude")} AS longitude),
               {_parse_timestamp("created_date", legacy)} AS created_at,
               {_parse_timestamp("closed_date", legacy)} AS closed_at
        FROM trimmed),
    typed AS MATERIALIZED (
        SELECT *, CASE WHEN unique_key IS NULL THEN 'bad_key'
                       WHEN created_at IS NULL THEN 'bad_created'
                       WHEN closed_at IS NULL AND closed_date <> '' THEN 'bad_closed'
                  END AS parse_fault,
               coalesce(parse_fault, CASE {violation_cases} END) AS fault
        FROM parsed)"""


def labelled(dedup_scope: str = "") -> str:
    """Build the ``labelled`` CTE (typed rows with an ``outcome``) and ``clean`` (its ok rows)."""
    return f"""
    labelled AS (
        SELECT *, CASE WHEN parse_fault IS NOT NULL THEN parse_fault
                       WHEN row_number() OVER (
                           PARTITION BY {dedup_scope and dedup_scope + ","} unique_key, parse_fault
                           ORDER BY source_pos) > 1 THEN 'duplicate'
                       ELSE coalesce(fault, 'ok') END AS outcome
        FROM typed),
    clean AS (SELECT * FROM labelled WHERE outcome = 'ok')"""


def batched_cte(batch_size: int) -> str:
    """Build the ``batched`` CTE: successfully parsed rows with their ``batch_no``.

    ``is_first`` flags the first occurrence of each key within a batch.
    """
    return f"""
    numbered AS (
        SELECT *, (row_number() OVER (ORDER BY source_pos) - 1) // {batch_size} + 1 AS batch_no
        FROM typed WHERE parse_fault IS NULL),
    batched AS (
        SELECT *, source_pos = min(source_pos) OVER (PARTITION BY batch_no, unique_key) AS is_first
        FROM numbered)"""


def _to_utc(*columns: str) -> str:
    return ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in columns
    )


STORED_CTE = f"""
    stored AS (
        SELECT * REPLACE ({_to_utc("created_at", "closed_at", "ingested_at")})
        FROM service_requests),
    located AS (
        SELECT *, floor(latitude * 200)::INT AS cell_row, floor(longitude * 200)::INT AS cell_col
        FROM stored WHERE {IN_BOUNDING_BOX})"""

RUNS_CTE = f"""
    runs AS (
        SELECT * REPLACE ({_to_utc("last_created_at", "started_at", "completed_at")})
        FROM etl_watermarks),
    bookmark AS (
        SELECT last_created_at AS created_at, last_unique_key AS unique_key FROM runs
        WHERE status = 'completed' AND last_created_at IS NOT NULL AND last_unique_key IS NOT NULL
        ORDER BY started_at DESC, id DESC LIMIT 1)"""

FEED_CTES = f"{typed('raw_requests')}, {labelled()}"
FEED_BY_DELIVERY_CTES = f"{typed('raw_requests')}, {labelled('delivered_on')}"
NEW_ROWS_CTE = "fresh AS (SELECT * FROM clean ANTI JOIN stored USING (unique_key))"

_RAW_FIELD_PROJECTION = ", ".join(
    f"nullif(fields[list_position(names, '{n}')], '') AS {n}" for n in RAW_COLUMN_NAMES
)

EXPORT_RECORDS_CTES = f"""
    split AS (
        SELECT *, record_id = min(record_id) OVER (PARTITION BY file_name) AS is_header,
               [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
               ] AS fields
        FROM export_records WHERE record_text <> ''),
    headers AS (
        SELECT file_name, fields AS names,
               list_has_all(fields, ['unique_key', 'created_date', 'complaint_type'])
               AND len([f FOR f IN fields IF f IN {RAW_COLUMN_NAMES}])
                   = len(list_intersect(fields, {RAW_COLUMN_NAMES})) AS accepted
        FROM split WHERE is_header),
    records AS (
        SELECT *, CASE WHEN NOT accepted THEN 'refused_header'
                       WHEN len(fields) < len(names) THEN 'too_few_fields'
                       WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
        FROM split JOIN headers USING (file_name) WHERE NOT is_header),
    exported AS (
        SELECT file_name, row_number() OVER (ORDER BY file_name, record_id) AS source_pos,
               {_RAW_FIELD_PROJECTION}
        FROM records WHERE reason IS NULL)"""
EXPORTS_CTES = f"{EXPORT_RECORDS_CTES}, {typed('exported')}, {labelled()}"
