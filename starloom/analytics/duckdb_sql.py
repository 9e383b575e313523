"""DuckDB reference queries that produce the expected results for the analytics tests.

Queries prefixed with `EXACT_` provide the ground truth for the approximate metrics.
"""

from starloom.plans.duckdb_sql import (
    LISTENER_PLAYS,
    LISTENER_ROWS,
    PLAYS,
    blank,
    day,
    parse_user_id_sql,
    mobile,
    to_timestamp_sql,
    period_start_sql,
    count_if_sql,
)

_IN_SESSION = "sessionid IS NOT NULL AND ts IS NOT NULL"
_HAS_ARTIST_AND_SONG = "artist IS NOT NULL AND song IS NOT NULL"

ACTIVE_LISTENERS = f"""
WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, {day("ts")} AS day FROM {LISTENER_PLAYS})
)
SELECT d.day, {count_if_sql("a.day = d.day")} AS daily,
    count(DISTINCT user_id) FILTER (WHERE a.day > d.day - 7) AS last_7_days,
    count(DISTINCT user_id) AS last_28_days, {count_if_sql("first_day = d.day")} AS new_listeners
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
"""

COHORT_RETENTION = f"""
WITH weeks AS (SELECT DISTINCT user_id, {period_start_sql("week", "ts")} AS week FROM {LISTENER_PLAYS}),
members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS active,
    cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN members USING (user_id) GROUP BY cohort_week, weeks_later, cohort_size
"""

FREE_TO_PAID_CONVERSION = f"""
WITH timeline AS (
    SELECT *, min(ts) FILTER (WHERE level = 'paid') OVER (PARTITION BY user_id) AS paid_ts,
        coalesce(ts < paid_ts, true) AS is_before
    FROM {LISTENER_ROWS} WHERE ts IS NOT NULL AND level IN ('free', 'paid')
)
SELECT user_id, {to_timestamp_sql("min(ts)")} AS first_seen, {to_timestamp_sql("min(paid_ts)")} AS converted_at,
    {to_timestamp_sql("min(ts) FILTER (WHERE level = 'free' AND ts > paid_ts)")} AS reverted_at,
    {count_if_sql("is_before AND page = 'NextSong'")} AS free_plays,
    {count_if_sql("is_before AND page = 'Advert'")} AS adverts
FROM timeline GROUP BY user_id HAVING bool_or(is_before)
"""

LISTENER_PROFILES = f"""
WITH heard AS (SELECT *, {day("ts")} AS day FROM {LISTENER_PLAYS}),
streaks AS (
    SELECT user_id, count(DISTINCT day) AS length FROM (
        SELECT *,
            day - CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run
        FROM heard
    ) GROUP BY user_id, run
),
favourites AS (
    SELECT user_id, artist AS top_artist FROM heard WHERE artist IS NOT NULL
    GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
)
SELECT user_id, count(*) AS plays, count(DISTINCT sessionid) AS sessions,
    count(DISTINCT artist) AS artists, CAST(count(DISTINCT day) AS INTEGER) AS active_days,
    (SELECT CAST(max(length) AS INTEGER) FROM streaks s WHERE s.user_id = heard.user_id)
        AS longest_streak,
    top_artist, {count_if_sql(mobile("useragent"))} / count(*) AS mobile_share,
    {count_if_sql("level = 'paid'")} / count(*) AS paid_share
FROM heard LEFT JOIN favourites USING (user_id) GROUP BY heard.user_id, top_artist
"""

SESSION_SUMMARY = f"""
SELECT sessionid, min({parse_user_id_sql("userid")}) AS user_id, {to_timestamp_sql("min(ts)")} AS started_at,
    {to_timestamp_sql("max(ts)")} AS ended_at, count(*) AS events, {count_if_sql("page = 'NextSong'")} AS plays,
    count(DISTINCT artist) FILTER (WHERE page = 'NextSong') AS artists,
    first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
    last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM (SELECT DISTINCT * EXCLUDE (log_file) FROM activity_log WHERE {_IN_SESSION})
GROUP BY sessionid
"""

SONG_SKIP_RATES = f"""
WITH heard AS (SELECT DISTINCT sessionid, ts, artist, song, length FROM {PLAYS} WHERE {_IN_SESSION})
SELECT artist, song, count(*) AS judged, {count_if_sql("next_ts - ts < length * 500")} AS skips,
    skips / judged AS skip_rate
FROM heard ASOF JOIN (SELECT sessionid, ts AS next_ts FROM heard) later
    ON heard.sessionid = later.sessionid AND ts < next_ts
WHERE {_HAS_ARTIST_AND_SONG} AND length BETWEEN 1 AND 86400
GROUP BY artist, song
"""

SONG_FEEDBACK = f"""
WITH reactions AS (
    SELECT DISTINCT sessionid, ts, page FROM activity_log
    WHERE {_IN_SESSION} AND page IN ('Like', 'Dislike', 'SaveSong')
),
heard AS (
    SELECT sessionid, ts, artist, song FROM {PLAYS} WHERE {_IN_SESSION} AND {_HAS_ARTIST_AND_SONG}
    QUALIFY row_number() OVER (PARTITION BY sessionid, ts ORDER BY artist, song) = 1
)
SELECT artist, song, {count_if_sql("page = 'Like'")} AS likes, {count_if_sql("page = 'Dislike'")} AS dislikes,
    {count_if_sql("page = 'SaveSong'")} AS saves
FROM reactions r ASOF JOIN heard h ON r.sessionid = h.sessionid AND r.ts >= h.ts
GROUP BY artist, song
"""

NEXT_SONG_TRANSITIONS = f"""
WITH neighbours AS (
    SELECT artist, song,
        lead(artist) OVER timeline AS next_artist, lead(song) OVER timeline AS next_song
    FROM (SELECT DISTINCT sessionid, ts, artist, song FROM {PLAYS} WHERE {_IN_SESSION} AND {_HAS_ARTIST_AND_SONG})
    WINDOW timeline AS (PARTITION BY sessionid ORDER BY ts, artist, song)
)
SELECT artist, song,
    CAST(row_number() OVER (
        PARTITION BY artist, song ORDER BY count(*) DESC, next_artist, next_song
    ) AS INTEGER) AS place,
    next_artist, next_song, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS share
FROM neighbours WHERE next_song IS NOT NULL
GROUP BY artist, song, next_artist, next_song QUALIFY place <= 3
"""

PEAK_CONCURRENT_PLAYS = f"""
WITH spans AS (
    SELECT ts, ts + CAST(floor(length) AS BIGINT) * 1000 AS stop FROM (
        SELECT DISTINCT sessionid, ts, length FROM {PLAYS}
        WHERE ts IS NOT NULL AND length BETWEEN 1 AND 86400
    )
),
instants AS (
    SELECT instant, count(*) AS running, {count_if_sql("ts = instant")} AS starts
    FROM (SELECT DISTINCT ts AS instant FROM spans) JOIN spans ON ts <= instant AND instant < stop
    GROUP BY instant
)
SELECT {day("instant")} AS day, CAST(sum(starts) AS BIGINT) AS plays, max(running) AS peak,
    {to_timestamp_sql("first(instant ORDER BY running DESC, instant)")} AS peak_at
FROM instants GROUP BY 1
"""

SIMILAR_ARTISTS = f"""
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS size FROM (
        SELECT DISTINCT artist, user_id FROM {LISTENER_ROWS}
        WHERE page = 'NextSong' AND artist IS NOT NULL
    )
),
pairs AS (
    SELECT a.artist, b.artist AS other_artist, count(*) AS shared,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.size, b.size HAVING count(*) >= 3
)
SELECT artist,
    CAST(row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, other_artist) AS INTEGER)
        AS place,
    other_artist, shared, similarity
FROM pairs QUALIFY place <= 10
"""

ARTIST_IDENTITY_GROUPS = f"""
WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, artist_name FROM song_catalog WHERE NOT {blank("artist_id")}
),
links AS (
    SELECT DISTINCT a.artist_id AS near, b.artist_id AS far
    FROM credits a JOIN credits b USING (artist_name) WHERE NOT {blank("artist_name")}
),
reach AS (
    SELECT artist_id, artist_id AS member FROM credits
    UNION
    SELECT artist_id, far FROM reach JOIN links ON member = near
)
SELECT artist_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY artist_id
"""

EXACT_ARTIST_LISTENERS = f"""
SELECT artist, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM {LISTENER_ROWS} WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist
"""

EXACT_LISTENER_ROLLUP = f"""
SELECT grain, period_start, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (
    SELECT user_id, unnest(['day', 'week', 'month', 'all']) AS grain,
        unnest([{day("ts")}, {period_start_sql("week", "ts")}, {period_start_sql("month", "ts")}, NULL]) AS period_start
    FROM {LISTENER_PLAYS}
) GROUP BY grain, period_start
"""

EXACT_SESSION_LENGTHS = f"""
SELECT week_start, list(length) AS lengths FROM (
    SELECT {period_start_sql("week", "min(ts)")} AS week_start, max(ts) - min(ts) AS length
    FROM activity_log WHERE {_IN_SESSION} GROUP BY sessionid
) GROUP BY week_start
"""

EXACT_SONG_PLAYS = f"""
SELECT artist, song, count(*) AS plays FROM {PLAYS} WHERE {_HAS_ARTIST_AND_SONG} GROUP BY artist, song
"""
