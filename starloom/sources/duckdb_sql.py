"""DuckDB reference queries that tests compare staging and input inspection results against."""

from starloom.plans.duckdb_sql import WAREHOUSE_EVENTS, count_if_sql

# The fields of a raw record in schema order, with their DuckDB types.
LOG_FIELDS = {
    "artist": "VARCHAR",
    "auth": "VARCHAR",
    "firstName": "VARCHAR",
    "gender": "VARCHAR",
    "itemInSession": "INTEGER",
    "lastName": "VARCHAR",
    "length": "DECIMAL(18, 0)",
    "level": "VARCHAR",
    "location": "VARCHAR",
    "method": "VARCHAR",
    "page": "VARCHAR",
    "registration": "DECIMAL(18, 0)",
    "sessionId": "BIGINT",
    "song": "VARCHAR",
    "status": "INTEGER",
    "ts": "BIGINT",
    "userAgent": "VARCHAR",
    "userId": "BIGINT",
}
SONG_FIELDS = {
    "num_songs": "INTEGER",
    "artist_id": "VARCHAR",
    "artist_name": "VARCHAR",
    "artist_latitude": "DECIMAL(18, 0)",
    "artist_longitude": "DECIMAL(18, 0)",
    "artist_location": "VARCHAR",
    "song_id": "VARCHAR",
    "title": "VARCHAR",
    "duration": "DECIMAL(18, 0)",
    "year": "INTEGER",
}


def with_json_doc_sql(table: str, text_column: str) -> str:
    """Build a subquery adding `doc`: `text_column` if it is exactly one JSON object, else null."""
    is_object = f"CASE WHEN json_valid({text_column}) THEN json_type({text_column}) = 'OBJECT' END"
    return (
        f"(SELECT *, CASE WHEN {is_object} THEN {text_column} END AS doc FROM {table})"
    )


def json_text_sql(key: str) -> str:
    """Build SQL that extracts `key` from `doc` as text."""
    return f"json_extract_string(doc, '$.{key}')"


def json_string_sql(key: str) -> str:
    """Build SQL that extracts `key` from `doc` if its value is a JSON string, else null."""
    return (
        f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN {json_text_sql(key)} END"
    )


def is_plain_decimal_sql(expr: str) -> str:
    """Build a predicate matching an optional minus sign, digits and an optional fraction."""
    return rf"regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?')"


def is_json_numeric_sql(key: str) -> str:
    """Build a predicate that checks whether `key` in `doc` is a number or plain decimal string."""
    return f"(json_type(doc, '$.{key}') = 'DOUBLE' OR {is_plain_decimal_sql(json_text_sql(key))})"


def parse_number_sql(expr: str, sql_type: str) -> str:
    """Build a cast to `sql_type`; null if out of range, or fractional for an integer type."""
    decimal_value = f"TRY_CAST({expr} AS DECIMAL(38, 18))"
    has_valid_scale = (
        "true" if sql_type.startswith("DECIMAL") else f"{decimal_value} % 1 = 0"
    )
    return f"CASE WHEN {has_valid_scale} THEN TRY_CAST(round({decimal_value}) AS {sql_type}) END"


def field_error_sql(expr: str, is_string: str, is_number: str, sql_type: str) -> str:
    """Build SQL that returns a raw value's validation error, or null if it is valid."""
    if sql_type == "VARCHAR":
        return f"""CASE WHEN {expr} IS NULL THEN NULL WHEN NOT ({is_string}) THEN 'wrong_type'
            WHEN strlen({expr}) > 256 THEN 'too_long' END"""
    return f"""CASE WHEN coalesce({expr}, '') = '' THEN NULL WHEN NOT {is_number} THEN 'wrong_type'
        WHEN {parse_number_sql(expr, sql_type)} IS NULL THEN 'bad_number' END"""


def json_field_error_sql(key: str, sql_type: str) -> str:
    """Build SQL that returns the validation error for `key` in `doc`, or null if it is valid."""
    return field_error_sql(
        json_text_sql(key),
        f"{json_string_sql(key)} IS NOT NULL",
        is_json_numeric_sql(key),
        sql_type,
    )


STAGE_LOG_CLEANSED = f"SELECT * EXCLUDE (log_file) FROM {WAREHOUSE_EVENTS}"

INFER_LOG_SCHEMA = f"""
WITH members AS (
    SELECT key AS field, CASE
        WHEN type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
        WHEN type = 'OBJECT' THEN 'struct'
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type <> 'NULL' THEN lower(type)
    END AS kind
    FROM {with_json_doc_sql("log_lines", "line_text")}, json_each(doc)
)
SELECT field, CASE
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS records, count(kind) AS non_null
FROM members GROUP BY field
"""

SELECT_INPUT_FILES = r"""
SELECT selector, file_path, strlen(file_text) AS size_bytes
FROM song_files JOIN (VALUES
    ('song_data', '(?s)song_data.*'),
    ('song_data/A/A/A', '(?s)song_data/A/A/A.*'),
    ('song_data/*/*/*/*.json', 'song_data/[^/]*/[^/]*/[^/]*/[^/]*\.json'),
    ('song_data/A/A/*/*.json', 'song_data/A/A/[^/]*/[^/]*\.json')
) selectors(selector, regex) ON regexp_full_match(file_path, regex)
"""

RUN_SLICE_SIZES = f"""
WITH runs AS (
    SELECT run_id, strftime(execution_date, 'log_data/%Y/%m') AS input_key FROM scheduled_runs
),
slices AS (
    SELECT input_key, count(DISTINCT log_file) AS files, count(log_file) AS events,
        {count_if_sql("page = 'NextSong'")} AS plays
    FROM (SELECT DISTINCT input_key FROM runs)
    LEFT JOIN activity_log ON starts_with(log_file, input_key)
    GROUP BY input_key
)
SELECT run_id, input_key, files, events, plays FROM runs JOIN slices USING (input_key)
"""
