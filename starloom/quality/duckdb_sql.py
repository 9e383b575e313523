"""DuckDB reference queries that give tests the expected results of the checks and audits."""

from starloom.jobs.duckdb_sql import (
    WAREHOUSE_ARTISTS,
    WAREHOUSE_SONGS,
    WAREHOUSE_TIME,
    WAREHOUSE_USERS,
)
from starloom.plans.duckdb_sql import (
    FULL_MATCH,
    GATED_CATALOG,
    GATED_PLAYS,
    LAKE_ARTIST_ROWS,
    LAKE_USER_ROWS,
    LISTENER_ROWS,
    LOG_TEXT_COLUMNS,
    NAME_MATCH,
    PLAYS,
    blank,
    day,
    parse_user_id_sql,
    to_timestamp_sql,
    count_if_sql,
    warehouse_facts,
)
from starloom.sources.duckdb_sql import (
    LOG_FIELDS,
    SONG_FIELDS,
    json_field_error_sql,
    with_json_doc_sql,
)

_COLUMNS = {
    "activity_log": ["log_file", *map(str.lower, LOG_FIELDS)],
    "song_catalog": ["song_file", *SONG_FIELDS],
}


def _all_metrics_sql() -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS of_table, '{column}' AS of_column, count(*) AS size,
            count(*) - count({column}) AS absent, count(DISTINCT {column}) AS different
            FROM {table}""" for table, columns in _COLUMNS.items() for column in columns
    )


def _violations_sql(
    table: str, column: str, source_sql: str, file_column: str, condition: str
) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked,
        {count_if_sql(condition)} AS violations, count(DISTINCT {file_column}) FILTER (WHERE {condition}) AS bad_files,
        min({file_column}) FILTER (WHERE {condition}) AS first_file FROM {source_sql}"""


def _column_profile_sql(column: str) -> str:
    text_metrics = ["CAST(NULL AS BIGINT)"] * 3
    if column in ("log_file", *LOG_TEXT_COLUMNS):
        text_metrics = [
            count_if_sql(blank(column)),
            count_if_sql(f"strlen({column}) > 256"),
            f"max(strlen({column}))",
        ]
    return f"""SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values,
        {text_metrics[0]} AS blanks, {text_metrics[1]} AS overlong, {text_metrics[2]} AS max_bytes
        FROM activity_log"""


def _reference_audit_sql(key: str, dimension_sql: str) -> str:
    return f"""SELECT '{key}' AS column_name, count(*) AS fact_rows,
        count(*) - count({key}) AS null_keys, {count_if_sql("targets = 0")} - null_keys AS orphans,
        {count_if_sql("targets > 1")} AS ambiguous,
        CAST(coalesce(sum(targets), 0) AS BIGINT) AS joined_rows
        FROM (
            SELECT {key}, (SELECT count(*) FROM ({dimension_sql}) d WHERE d.{key} = f.{key}) AS targets
            FROM facts f
        )"""


CHECK_SUITES = f"""
WITH measures AS ({_all_metrics_sql()}),
judged AS (
    SELECT check_id, suite, (
        SELECT max(CASE metric
            WHEN 'rows' THEN size WHEN 'nulls' THEN absent WHEN 'distinct' THEN different END)
        FROM measures
        WHERE of_table = target_table AND (metric = 'rows' OR of_column = target_column)
            AND comparison IN ('gt', 'gte', 'lt', 'lte', 'eq') AND threshold IS NOT NULL
    ) AS observed, comparison, threshold
    FROM quality_checks
),
outcomes AS (
    SELECT check_id, suite, observed, coalesce(CASE comparison
        WHEN 'gt' THEN observed > threshold WHEN 'gte' THEN observed >= threshold
        WHEN 'lt' THEN observed < threshold WHEN 'lte' THEN observed <= threshold
        WHEN 'eq' THEN observed = threshold END, false) AS passed
    FROM judged
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM outcomes earlier
    WHERE earlier.suite = o.suite AND earlier.check_id < o.check_id AND NOT earlier.passed
) AS reached
FROM outcomes o
"""

REQUIRED_FIELD_VIOLATIONS = " UNION ALL ".join(
    [
        _violations_sql(
            "songplays", "playid", PLAYS, "log_file", "sessionid IS NULL OR ts IS NULL"
        ),
        _violations_sql("songplays", "start_time", PLAYS, "log_file", "ts IS NULL"),
        _violations_sql(
            "songplays",
            "userid",
            PLAYS,
            "log_file",
            f"{parse_user_id_sql('userid')} IS NULL",
        ),
        _violations_sql(
            "users",
            "userid",
            PLAYS,
            "log_file",
            f"{parse_user_id_sql('userid')} IS NULL",
        ),
        _violations_sql(
            "songs", "songid", "song_catalog", "song_file", "song_id IS NULL"
        ),
        _violations_sql(
            "artists", "artistid", "song_catalog", "song_file", "artist_id IS NULL"
        ),
    ]
)

DIMENSION_KEY_AUDIT = f"""
SELECT * FROM (
    SELECT 'users' AS table_name, user_id AS key_value, count(*) AS row_count, count(*) AS variants
    FROM {LAKE_USER_ROWS} GROUP BY user_id
    UNION ALL
    SELECT 'songs', song_id, count(*), count(DISTINCT (title, artist_id, year, duration))
    FROM song_catalog GROUP BY song_id
    UNION ALL
    SELECT 'artists', artist_id, count(*), count(*) FROM {LAKE_ARTIST_ROWS} GROUP BY artist_id
) WHERE row_count > 1 OR key_value IS NULL
"""

FACT_REFERENCE_AUDIT = f"""
WITH facts AS {warehouse_facts()}
{_reference_audit_sql("user_id", WAREHOUSE_USERS)}
UNION ALL {_reference_audit_sql("song_id", WAREHOUSE_SONGS)}
UNION ALL {_reference_audit_sql("artist_id", WAREHOUSE_ARTISTS)}
UNION ALL {_reference_audit_sql("start_time", WAREHOUSE_TIME)}
"""

ORPHAN_USER_AUDIT = f"""
SELECT user_id, count(*) AS plays,
    {to_timestamp_sql("min(ts)")} AS first_play, {to_timestamp_sql("max(ts)")} AS last_play
FROM {LISTENER_ROWS} e
WHERE page = 'NextSong'
    AND NOT EXISTS (SELECT 1 FROM prior_users p WHERE {parse_user_id_sql("p.user_id")} = e.user_id)
GROUP BY user_id
"""

PLAYID_COLLISIONS = f"""
SELECT playid, count(*) AS fact_rows, count(DISTINCT play_no) AS plays,
    count(DISTINCT (artist, song)) AS songs
FROM (SELECT *, row_number() OVER () AS play_no FROM {GATED_PLAYS}) e
LEFT JOIN {GATED_CATALOG} c ON {FULL_MATCH}
GROUP BY playid HAVING count(*) > 1
"""

MATCH_RULE_RECONCILIATION = f"""
SELECT day, count(*) AS plays, CAST(sum(by_name) AS BIGINT) AS name_rows,
    CAST(sum(in_full) AS BIGINT) AS full_rows, full_rows + {count_if_sql("in_full = 0")} AS kept_rows,
    {count_if_sql("in_full = 0")} AS unmatched_plays, {count_if_sql("in_full > 1")} AS multi_match_plays
FROM (
    SELECT {day("ts")} AS day,
        (SELECT count(*) FROM song_catalog c WHERE {NAME_MATCH}) AS by_name,
        (SELECT count(*) FROM song_catalog c WHERE {FULL_MATCH}) AS in_full
    FROM {PLAYS} e
) GROUP BY day
"""

UNMATCHED_PLAYS_DIAGNOSIS = f"""
SELECT artist, song, CASE
        WHEN artist IS NULL OR song IS NULL THEN 'missing_name'
        WHEN NOT EXISTS (SELECT 1 FROM song_catalog WHERE artist_name = artist)
            THEN 'unknown_artist'
        WHEN NOT EXISTS (SELECT 1 FROM song_catalog c WHERE {NAME_MATCH}) THEN 'unknown_title'
        ELSE 'length_differs'
    END AS reason,
    count(*) AS plays
FROM {PLAYS} e
WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE {FULL_MATCH})
GROUP BY 1, 2, 3
"""

LOG_COLUMN_PROFILE = " UNION ALL ".join(
    map(_column_profile_sql, _COLUMNS["activity_log"])
)

LOG_LOAD_ERRORS = f"""
WITH checked AS (
    SELECT *, [{", ".join(json_field_error_sql(*field) for field in LOG_FIELDS.items())}] AS faults
    FROM {with_json_doc_sql("log_lines", "line_text")}
),
located AS (
    SELECT *, list_position(list_transform(faults, lambda f: f IS NOT NULL), true) AS first_unfit
    FROM checked
)
SELECT file_path, line_no, CASE
        WHEN {blank("line_text")} THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        ELSE faults[first_unfit]
    END AS reason,
    {list(LOG_FIELDS)}[first_unfit] AS field
FROM located WHERE reason IS NOT NULL
"""

LATE_ARRIVAL_AUDIT = rf"""
WITH events AS (
    SELECT * EXCLUDE (log_file), list(log_file ORDER BY log_file) AS files
    FROM activity_log GROUP BY ALL
),
deliveries AS (
    SELECT ts, unnest(files) AS log_file, generate_subscripts(files, 1) AS nth FROM events
)
SELECT TRY_CAST(regexp_extract(log_file, '(^|/)(\d{{4}}-\d\d-\d\d)[^/]*$', 2) AS DATE) AS file_day,
    {day("ts")} AS event_day, CAST(file_day - event_day AS INTEGER) AS days_late,
    count(*) AS row_count, {count_if_sql("nth = 1")} AS new_events, {count_if_sql("nth > 1")} AS repeats
FROM deliveries GROUP BY 1, 2
"""

LOST_EVENT_AUDIT = """
SELECT sessionid, gap_start, iteminsession - 1 AS gap_end, iteminsession - gap_start AS missing
FROM (
    SELECT *, lag(iteminsession, 1, -1) OVER (PARTITION BY sessionid ORDER BY iteminsession) + 1
        AS gap_start
    FROM (
        SELECT DISTINCT sessionid, iteminsession FROM activity_log
        WHERE sessionid IS NOT NULL AND iteminsession >= 0
    )
) WHERE gap_start < iteminsession
"""
