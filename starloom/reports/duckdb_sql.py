"""DuckDB reference queries that tests compare the reports against."""

from starloom.jobs.duckdb_sql import LAKE_TIME, WAREHOUSE_TIME, WAREHOUSE_USERS
from starloom.maintenance.duckdb_sql import deduplicate_recordings_sql
from starloom.plans.duckdb_sql import (
    FULL_MATCH,
    LAKE_FACTS,
    LAKE_USER_ROWS,
    PLAYS,
    blank,
    parse_user_id_sql,
    mobile,
    to_timestamp_sql,
    period_start_sql,
    round_to_decimal_sql,
    count_if_sql,
    warehouse_facts,
)

PLAYS_BY_WEEKDAY_HOUR_GENDER = f"""
SELECT weekday, hour, gender, count(*) AS count
FROM {warehouse_facts()}
JOIN ({WAREHOUSE_USERS}) USING (user_id)
JOIN ({WAREHOUSE_TIME}) USING (start_time)
GROUP BY weekday, hour, gender ORDER BY weekday, hour, gender NULLS LAST LIMIT 10
"""

PLAYS_BY_HOUR_GENDER = f"""
SELECT hour, gender, count(*) AS count
FROM {LAKE_FACTS} JOIN {LAKE_USER_ROWS} USING (user_id) JOIN ({LAKE_TIME}) USING (start_time)
GROUP BY hour, gender
"""

PLAYS_BY_DEVICE = f"""
SELECT {mobile("user_agent")} AS is_mobile, count(*) AS count FROM {LAKE_FACTS} GROUP BY 1
"""

LAKE_MONTH_ARTIST_PLAYS = f"""
SELECT artist_id, count(*) AS plays, {count_if_sql("level = 'paid'")} AS paid_plays,
    count(DISTINCT session_id) AS sessions
FROM {LAKE_FACTS} WHERE year = 2018 AND month = 12 GROUP BY artist_id
"""

SONGPLAYS_WIDE_EXPORT = f"""
SELECT {to_timestamp_sql("ts")} AS start_time, CAST(hour(start_time) AS INTEGER) AS hour,
    CAST(dayofweek(start_time) AS INTEGER) AS weekday, {parse_user_id_sql("userid")} AS user_id, sessionid,
    level, gender, {mobile("useragent")} AS is_mobile, artist, song, song_id, artist_id,
    artist_location, nullif(year, 0) AS release_year
FROM {PLAYS} e LEFT JOIN {deduplicate_recordings_sql("song_catalog", "song_file")} c ON {FULL_MATCH}
"""

PLAYS_CUBE = f"""
SELECT CAST(grouping(month, level, gender, is_mobile) AS INTEGER) AS rolled_up,
    month, level, gender, is_mobile, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (
    SELECT {period_start_sql("month", "ts")} AS month, level, gender, {mobile("useragent")} AS is_mobile,
        {parse_user_id_sql("userid")} AS user_id
    FROM {PLAYS}
)
GROUP BY CUBE (month, level, gender, is_mobile) HAVING count(*) > 0
"""

WEEKLY_SONG_CHART = f"""
WITH weekly AS (
    SELECT {period_start_sql("week", "ts")} AS week_start, artist, song, count(*) AS plays,
        count(DISTINCT {parse_user_id_sql("userid")}) AS listeners
    FROM {PLAYS} WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, CAST(
        row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, song) AS INTEGER
    ) AS place
    FROM weekly
)
SELECT r.week_start, r.place, r.artist, r.song, r.plays, r.listeners, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.week_start = r.week_start - 7 AND p.artist = r.artist AND p.song = r.song
WHERE r.place <= 20
"""

TOP_ARTISTS_BY_LOCATION = f"""
SELECT location,
    CAST(row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id) AS INTEGER)
        AS place,
    artist_id, count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM {PLAYS} e JOIN (
    SELECT DISTINCT title, artist_name, {round_to_decimal_sql("duration")} AS duration, artist_id
    FROM song_catalog
) c ON {FULL_MATCH}
WHERE NOT {blank("location")} AND artist_id IS NOT NULL
GROUP BY location, artist_id QUALIFY place <= 5
"""

CATALOG_REACH_BY_DECADE = f"""
SELECT CASE WHEN year > 0 THEN year // 10 * 10 END AS decade, count(DISTINCT song_id) AS songs,
    {count_if_sql("page IS NULL")} AS unplayed_songs, count(page) AS plays
FROM (
    SELECT * FROM song_catalog WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY song_file) = 1
) c LEFT JOIN {PLAYS} e ON {FULL_MATCH}
GROUP BY 1
"""
