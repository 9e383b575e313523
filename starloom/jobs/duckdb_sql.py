"""DuckDB reference queries that give tests the expected results of the built-in loads."""

from collections.abc import Sequence

from starloom.plans.duckdb_sql import (
    CATALOG_TEXT_COLUMNS,
    FULL_MATCH,
    GATED_CATALOG,
    GATED_EVENTS,
    GATED_FACTS,
    LAKE_ARTIST_ROWS,
    LAKE_USER_ROWS,
    LOG_TEXT_COLUMNS,
    PLAYS,
    WAREHOUSE_CATALOG,
    WAREHOUSE_EVENTS,
    calendar_columns_sql,
    day,
    to_timestamp_sql,
    round_to_decimal_sql,
    count_if_sql,
    warehouse_facts,
)


def _first_overlong_column_sql(columns: Sequence[str]) -> str:
    cases = " ".join(
        f"WHEN strlen({column}) > 256 THEN '{column}'" for column in columns
    )
    return f"CASE {cases} END"


RESET_STAR_TABLES = """
SELECT phase, table_name, column_count, CASE WHEN is_loaded THEN size ELSE 0 END AS row_count
FROM (VALUES ('created', false), ('staged', true), ('created_again', true), ('reset', false))
    phases(phase, is_loaded),
(VALUES
    ('staging_events', 18, (SELECT count(*) FROM activity_log)),
    ('staging_songs', 10, (SELECT count(*) FROM song_catalog)),
    ('songplays', 9, 0), ('users', 5, 0), ('songs', 5, 0), ('artists', 5, 0), ('time', 7, 0)
) declared(table_name, column_count, size)
"""

WAREHOUSE_SECOND_RUN_WITHOUT_KEY = f"""
SELECT run_no, start_time, user_id, song_id, artist_id, session_id FROM (
    SELECT 1 AS run_no, * FROM {warehouse_facts("starts_with(log_file, 'log_data/2018/')")}
    UNION ALL
    SELECT 2, * FROM {warehouse_facts()}
)
"""

WAREHOUSE_USERS = f"""
SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM {WAREHOUSE_EVENTS} WHERE userid IS NOT NULL
"""

WAREHOUSE_SONGS = f"""
SELECT DISTINCT song_id, title, artist_id, CAST(year AS DECIMAL(18, 0)) AS year, duration
FROM {WAREHOUSE_CATALOG} WHERE song_id IS NOT NULL
"""

WAREHOUSE_ARTISTS = f"""
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM {WAREHOUSE_CATALOG} WHERE artist_id IS NOT NULL
"""

WAREHOUSE_TIME = f"""
SELECT {calendar_columns_sql(sunday=0)}
FROM (SELECT DISTINCT {to_timestamp_sql("ts")} AS start_time FROM activity_log WHERE ts IS NOT NULL)
"""

LAKE_ARTISTS = f"SELECT * FROM {LAKE_ARTIST_ROWS}"

LAKE_USERS = f"SELECT * FROM {LAKE_USER_ROWS}"

LAKE_TIME = f"SELECT {calendar_columns_sql(sunday=1)} FROM (SELECT {to_timestamp_sql('ts')} AS start_time FROM {PLAYS})"

GATED_ETL_FAILED_GATE = f"""
WITH fact AS (
    SELECT count(*) AS size, {count_if_sql("ts IS NULL")} AS no_time, {count_if_sql("userid IS NULL")} AS no_user,
        CASE WHEN size = 0 THEN 2 WHEN no_time > 0 THEN 3 WHEN no_user > 0 THEN 4 ELSE 6 END AS stop
    FROM {GATED_EVENTS} e LEFT JOIN {GATED_CATALOG} c ON {FULL_MATCH}
    WHERE page = 'NextSong'
)
SELECT step_no, step,
    CASE WHEN step_no < stop THEN 'ok' WHEN step_no = stop THEN 'failed' ELSE 'skipped' END
        AS status,
    CASE WHEN step_no <= stop THEN [size, size, no_time, no_user, NULL][step_no] END AS observed
FROM fact, (VALUES
    (1, 'load_fact'), (2, 'has_rows'), (3, 'null_start_time'), (4, 'null_userid'),
    (5, 'load_dimensions')
) steps(step_no, step)
"""

LOAD_OUTCOME_SUMMARY = f"""
WITH played AS (SELECT * FROM {GATED_EVENTS} WHERE page = 'NextSong'),
offered(table_name, field) AS (
    SELECT 'staging_events', {_first_overlong_column_sql(LOG_TEXT_COLUMNS)} FROM activity_log
    UNION ALL
    SELECT 'staging_songs', {_first_overlong_column_sql(CATALOG_TEXT_COLUMNS)} FROM song_catalog
    UNION ALL
    SELECT 'songplays',
        CASE WHEN sessionid IS NULL OR ts IS NULL THEN 'playid'
            WHEN userid IS NULL THEN 'userid' END
    FROM played e LEFT JOIN {GATED_CATALOG} c ON {FULL_MATCH}
    UNION ALL
    SELECT 'users', CASE WHEN userid IS NULL THEN 'userid' END
    FROM played GROUP BY userid, firstname, lastname, gender, level
    UNION ALL
    SELECT 'songs', CASE WHEN song_id IS NULL THEN 'songid' END FROM {GATED_CATALOG}
    GROUP BY song_id, title, artist_id, TRY_CAST(year AS INTEGER), {round_to_decimal_sql("duration")}
    UNION ALL
    SELECT 'artists', CASE WHEN artist_id IS NULL THEN 'artistid' END FROM {GATED_CATALOG}
    GROUP BY artist_id, artist_name, artist_location,
        {round_to_decimal_sql("artist_latitude")}, {round_to_decimal_sql("artist_longitude")}
    UNION ALL
    SELECT 'time', NULL FROM {GATED_FACTS}
)
SELECT table_name, CASE
        WHEN field IS NULL THEN 'stored'
        WHEN starts_with(table_name, 'staging') THEN 'too_long'
        ELSE 'missing'
    END AS outcome,
    field, count(*) AS row_count
FROM offered GROUP BY table_name, field
"""

CHECKED_USERS_LOAD = f"""
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
FROM {GATED_EVENTS} WHERE page = 'NextSong' AND userid IS NOT NULL
"""

REPLACE_SONGS_LOAD = f"""
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, TRY_CAST(year AS INTEGER) AS year,
    {round_to_decimal_sql("duration")} AS duration
FROM {GATED_CATALOG} WHERE song_id IS NOT NULL
"""

APPEND_ARTISTS_LOAD = f"""
SELECT * EXCLUDE (prefix) FROM (
    SELECT DISTINCT prefix, artist_id AS artistid, artist_name AS name, artist_location AS location,
        {round_to_decimal_sql("artist_latitude")} AS lattitude, {round_to_decimal_sql("artist_longitude")} AS longitude
    FROM {GATED_CATALOG}
    JOIN (VALUES ('song_data/A/A/A'), ('')) loads(prefix) ON starts_with(song_file, prefix)
    WHERE artist_id IS NOT NULL
)
"""

TIME_FROM_STORED_FACT = (
    f"SELECT {calendar_columns_sql(sunday=0, label_type='VARCHAR')} FROM {GATED_FACTS}"
)

DAILY_ARTIST_PLAYS = f"""
SELECT {day("ts")} AS day, artist_id AS artistid, count(*) AS plays,
    TRY_CAST(sum(c.duration) AS DECIMAL(18, 0)) AS seconds
FROM {GATED_EVENTS} e JOIN (
    SELECT DISTINCT title, artist_name, {round_to_decimal_sql("duration")} AS duration, artist_id
    FROM {GATED_CATALOG}
) c ON {FULL_MATCH}
WHERE page = 'NextSong' AND ts IS NOT NULL AND artist_id IS NOT NULL
GROUP BY 1, 2 HAVING seconds IS NOT NULL
"""

PLAY_TIMESTAMPS = f"""
SELECT sessionid, ts, {to_timestamp_sql("ts")} AS start_time, {to_timestamp_sql("ts // 1000 * 1000")} AS start_second,
    replace(strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_text
FROM {PLAYS}
"""

STAR_GATE_USER_CHECKS = f"""
WITH facts AS (SELECT * FROM {GATED_FACTS}),
measured AS (
    SELECT run_no, size, [
        listeners, 100 * matched // nullif(size, 0), 100 * plays // nullif(run_no * size, 0),
        run_no * longest
    ] AS seen,
    CASE WHEN seen[1] = 0 THEN 1 WHEN seen[2] < 25 THEN 2 WHEN seen[3] <= 60 THEN 3
        WHEN seen[4] >= 100000 THEN 4 ELSE 5 END AS stop
    FROM (VALUES (1), (2)) runs(run_no), (
        SELECT count(*) AS size, count(DISTINCT userid) AS listeners, count(songid) AS matched,
            count(DISTINCT (sessionid, start_time)) AS plays
        FROM facts
    ), (SELECT max(n) AS longest FROM (SELECT count(*) AS n FROM facts GROUP BY sessionid))
),
timed AS (
    SELECT *, sum(IF(stop = 5, run_no * size, 0)) OVER (ORDER BY run_no) AS time_rows FROM measured
)
SELECT run_no, check_no, CASE WHEN check_no <= stop THEN seen[check_no] END AS observed,
    CASE WHEN check_no < stop THEN 'ok' WHEN check_no = stop THEN 'failed' ELSE 'skipped' END
        AS status,
    CAST(time_rows AS BIGINT) AS time_rows
FROM timed, (VALUES (1), (2), (3), (4)) checks(check_no)
"""

_RUN = "IF(starts_with(log_file, 'log_data/2018/'), 1, 2)"
STAR_LOAD_MODES = f"""
WITH users AS (
    SELECT DISTINCT {_RUN} AS run, userid, firstname, lastname, gender, level
    FROM {GATED_EVENTS} WHERE page = 'NextSong' AND userid IS NOT NULL
),
artists AS (
    SELECT DISTINCT artist_id, artist_name, artist_location,
        {round_to_decimal_sql("artist_latitude")}, {round_to_decimal_sql("artist_longitude")}
    FROM {GATED_CATALOG} WHERE artist_id IS NOT NULL
)
SELECT run_no, unnest(['users', 'songs', 'artists', 'time']) AS table_name, unnest([
    (SELECT count(*) FROM users WHERE run <= run_no),
    (SELECT count(*) FROM ({REPLACE_SONGS_LOAD})),
    (SELECT count(*) FROM artists) * run_no,
    (SELECT count(*) FROM {GATED_FACTS} WHERE {_RUN} <= run_no)
]) AS row_count
FROM (VALUES (1), (2)) runs(run_no)
"""
