"""DuckDB reference queries that give the expected merge results for tests."""

from starloom.plans.duckdb_sql import (
    FULL_MATCH,
    LAKE_FACTS,
    LAKE_USER_ROWS,
    LISTENER_ROWS,
    PLAYS,
    blank,
    parse_user_id_sql,
    to_timestamp_sql,
    round_to_decimal_sql,
)
from starloom.sources.duckdb_sql import (
    is_json_numeric_sql,
    parse_number_sql,
    json_string_sql,
    json_text_sql,
    with_json_doc_sql,
)

LATEST_USERS_SUBQUERY = f"""(
    SELECT user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM {LISTENER_ROWS} WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC, level DESC NULLS LAST, lastname DESC NULLS LAST,
            firstname DESC NULLS LAST, gender DESC NULLS LAST
    ) = 1
)"""

_INCOMING_SONGS = f"""(
    SELECT file_path, modified_at, {json_string_sql("song_id")} AS song_id, {json_string_sql("title")} AS title,
        {json_string_sql("artist_id")} AS artist_id, {json_string_sql("artist_name")} AS artist_name,
        CASE WHEN {is_json_numeric_sql("year")} THEN {parse_number_sql(json_text_sql("year"), "BIGINT")} END AS year,
        CASE WHEN {is_json_numeric_sql("duration")} THEN CAST({json_text_sql("duration")} AS DOUBLE) END
            AS duration
    FROM {with_json_doc_sql("song_files", "file_text")}
    WHERE starts_with(file_path, 'song_data')
)"""


def _most_frequent(columns: str, condition: str) -> str:
    return f"""(
        SELECT artist_id, {columns} FROM song_catalog WHERE {condition} GROUP BY artist_id, {columns}
        QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, {columns}) = 1
    )"""


def deduplicate_recordings_sql(relation: str, path_column: str) -> str:
    """Build SQL that keeps the row with the smallest path per title, artist and rounded duration."""
    return f"""(
        SELECT * FROM {relation} QUALIFY row_number() OVER (
            PARTITION BY title, artist_name, {round_to_decimal_sql("duration")} ORDER BY {path_column}
        ) = 1
    )"""


USERS_UPSERT = f"""
WITH stored AS (SELECT * REPLACE ({parse_user_id_sql("user_id")} AS user_id) FROM prior_users),
latest AS {LATEST_USERS_SUBQUERY}
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM stored) THEN 'updated' ELSE 'inserted' END
    AS action
FROM latest
UNION ALL
SELECT *, 'kept' FROM stored
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM latest)
"""

USER_LEVEL_HISTORY = f"""
WITH instants AS (
    SELECT user_id, ts, max(level) AS level FROM {LISTENER_ROWS}
    WHERE ts IS NOT NULL AND level IN ('free', 'paid') GROUP BY user_id, ts
),
changes AS (
    SELECT * FROM instants
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, CAST(row_number() OVER timeline AS INTEGER) AS version, level,
    {to_timestamp_sql("ts")} AS valid_from, {to_timestamp_sql("lead(ts) OVER timeline")} AS valid_to,
    valid_to IS NULL AS is_current
FROM changes WINDOW timeline AS (PARTITION BY user_id ORDER BY ts)
"""

CATALOG_UPSERT = f"""
WITH stored AS (
    SELECT song_id, title, artist_id, year, duration, song_file AS source_file
    FROM song_catalog WHERE song_id <> ''
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY song_file) = 1
),
winners AS (
    SELECT song_id, title, artist_id, year, duration, file_path AS source_file
    FROM {_INCOMING_SONGS} WHERE song_id <> ''
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, file_path DESC) = 1
)
SELECT *, CASE WHEN song_id IN (SELECT song_id FROM stored) THEN 'updated' ELSE 'inserted' END
    AS action
FROM winners
UNION ALL
SELECT *, 'kept' FROM stored WHERE song_id NOT IN (SELECT song_id FROM winners)
"""

_HAS_VALID_COORDINATES = (
    "artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180"
)

ARTISTS_ONE_ROW_PER_ID = f"""
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
    artist_longitude AS longitude, records
FROM (
    SELECT artist_id, count(*) AS records FROM song_catalog
    WHERE NOT {blank("artist_id")} GROUP BY artist_id
)
LEFT JOIN {_most_frequent("artist_name", "NOT " + blank("artist_name"))} USING (artist_id)
LEFT JOIN {_most_frequent("artist_location", "NOT " + blank("artist_location"))} USING (artist_id)
LEFT JOIN {_most_frequent("artist_latitude, artist_longitude", _HAS_VALID_COORDINATES)} USING (artist_id)
"""

REMATCH_LATE_CATALOG = f"""
WITH stored AS (
    SELECT sessionid, ts, artist, song, length, song_id, artist_id, song_file
    FROM {PLAYS} e LEFT JOIN {deduplicate_recordings_sql("song_catalog", "song_file")} c ON {FULL_MATCH}
)
SELECT sessionid, ts, artist, song, song_id, artist_id, 'catalog' AS source
FROM stored WHERE song_file IS NOT NULL
UNION ALL
SELECT sessionid, ts, artist, song, c.song_id, c.artist_id,
    CASE WHEN file_path IS NULL THEN 'none' ELSE 'late' END
FROM stored e LEFT JOIN {deduplicate_recordings_sql(_INCOMING_SONGS, "file_path")} c ON {FULL_MATCH}
WHERE song_file IS NULL
"""

ERASE_LISTENERS = f"""
SELECT table_name, user_id, count(*) AS rows_before,
    CASE WHEN {parse_user_id_sql("stored.user_id")} IN (
        SELECT user_id FROM {LISTENER_ROWS} WHERE page = 'Cancel'
    ) THEN 0 ELSE count(*) END AS rows_after
FROM (
    SELECT 'songplays' AS table_name, user_id FROM {LAKE_FACTS}
    UNION ALL SELECT 'users', user_id FROM {LAKE_USER_ROWS}
) stored
GROUP BY table_name, user_id
"""
