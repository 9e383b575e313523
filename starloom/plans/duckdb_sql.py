"""SQL helpers for the DuckDB reference queries that tests compare Spark results against.

Each package reimplements its queries in a module of this name, using the simplest SQL that gives
the expected result, without regard for scale. Datasets are registered as views of the same name.
"""

LOG_TEXT_COLUMNS = (
    "artist, auth, firstname, gender, lastname, level, location, method, page, song, "
    "useragent, userid"
).split(", ")
CATALOG_TEXT_COLUMNS = (
    "artist_id",
    "artist_name",
    "artist_location",
    "song_id",
    "title",
)


def blank(expr: str) -> str:
    """Return SQL that tests for an empty or ASCII-whitespace-only string. Null yields null."""
    return rf"regexp_full_match({expr}, '[ \t\n\v\f\r]*')"


def parse_user_id_sql(expr: str) -> str:
    """Return SQL that casts a string of 1-18 digits to BIGINT and anything else to null."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN CAST({expr} AS BIGINT) END"


def round_to_decimal_sql(expr: str) -> str:
    """Return SQL that rounds a double half away from zero to decimal(18,0), or null on failure."""
    return f"TRY_CAST(round({expr}) AS DECIMAL(18, 0))"


def to_timestamp_sql(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC timestamp."""
    return f"make_timestamp(CAST(({epoch_ms}) * 1000 AS BIGINT))"


def day(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"CAST({to_timestamp_sql(epoch_ms)} AS DATE)"


def period_start_sql(unit: str, epoch_ms: str) -> str:
    """Return SQL that truncates epoch milliseconds to the first date of the UTC week or month."""
    return f"CAST(date_trunc('{unit}', {to_timestamp_sql(epoch_ms)}) AS DATE)"


def mobile(expr: str) -> str:
    """Return SQL that tests whether a string contains "mobile", ignoring ASCII case."""
    return f"contains(translate({expr}, 'MOBILE', 'mobile'), 'mobile')"


def count_if_sql(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def cleanse_text_sql(column: str, max_bytes: int = 256) -> str:
    """Return SQL that nulls blank values and truncates to `max_bytes` on a character boundary."""
    valid_lengths = f"list_filter(range({max_bytes + 1}), lambda n: strlen(left({column}, n)) <= {max_bytes})"
    return f"""CASE
        WHEN {blank(column)} THEN NULL
        WHEN strlen({column}) > {max_bytes} THEN left({column}, list_max({valid_lengths}))
        ELSE {column}
    END AS {column}"""


def calendar_columns_sql(sunday: int, label_type: str = "INTEGER") -> str:
    """Return SQL for start_time and its date parts, casting month and weekday to `label_type`."""
    return f"""start_time,
        CAST(hour(start_time) AS INTEGER) AS hour,
        CAST(day(start_time) AS INTEGER) AS day,
        CAST(week(start_time) AS INTEGER) AS week,
        CAST(month(start_time) AS {label_type}) AS month,
        CAST(year(start_time) AS INTEGER) AS year,
        CAST(dayofweek(start_time) + {sunday} AS {label_type}) AS weekday"""


PLAYS = "(SELECT * FROM activity_log WHERE page = 'NextSong')"
LISTENER_ROWS = f"""(
    SELECT *, {parse_user_id_sql("userid")} AS user_id FROM activity_log WHERE user_id IS NOT NULL
)"""
LISTENER_PLAYS = (
    f"(SELECT * FROM {LISTENER_ROWS} WHERE page = 'NextSong' AND ts IS NOT NULL)"
)

# Join conditions between events `e` and catalog rows `c`.
NAME_MATCH = "e.song = c.title AND e.artist = c.artist_name"
FULL_MATCH = f"{NAME_MATCH} AND {round_to_decimal_sql('e.length')} = {round_to_decimal_sql('c.duration')}"

WAREHOUSE_EVENTS = f"""(
    SELECT log_file, {cleanse_text_sql("artist")}, {cleanse_text_sql("auth")}, {cleanse_text_sql("firstname")},
        {cleanse_text_sql("gender", 1)}, TRY_CAST(iteminsession AS INTEGER) AS iteminsession,
        {cleanse_text_sql("lastname")}, {round_to_decimal_sql("length")} AS length, {cleanse_text_sql("level")},
        {cleanse_text_sql("location")}, {cleanse_text_sql("method")}, {cleanse_text_sql("page")}, registration, sessionid,
        {cleanse_text_sql("song")}, TRY_CAST(status AS INTEGER) AS status, {to_timestamp_sql("ts")} AS ts,
        {cleanse_text_sql("useragent")}, {parse_user_id_sql("userid")} AS userid
    FROM activity_log
)"""
WAREHOUSE_CATALOG = f"""(
    SELECT {cleanse_text_sql("song_id", 18)}, {cleanse_text_sql("title")}, {cleanse_text_sql("artist_id")},
        {cleanse_text_sql("artist_name")}, {cleanse_text_sql("artist_location")},
        {round_to_decimal_sql("artist_latitude")} AS artist_latitude,
        {round_to_decimal_sql("artist_longitude")} AS artist_longitude,
        TRY_CAST(year AS INTEGER) AS year, {round_to_decimal_sql("duration")} AS duration
    FROM song_catalog
)"""


def warehouse_facts(condition: str = "true") -> str:
    """Return SQL for the warehouse facts of events matching `condition`, with no surrogate key."""
    return f"""(
        SELECT DISTINCT ts AS start_time, userid AS user_id, level, song_id, artist_id,
            sessionid AS session_id, artist_location AS location, useragent AS user_agent
        FROM {WAREHOUSE_EVENTS} e JOIN {WAREHOUSE_CATALOG} c ON {FULL_MATCH}
        WHERE userid IS NOT NULL AND {condition}
    )"""


LAKE_FACTS = f"""(
    SELECT {to_timestamp_sql("ts")} AS start_time, userid AS user_id, level, artist_id,
        sessionid AS session_id, location, useragent AS user_agent,
        CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
    FROM {PLAYS} e JOIN song_catalog c ON {NAME_MATCH}
)"""
LAKE_USER_ROWS = f"""(
    SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, level, gender
    FROM {PLAYS}
)"""
LAKE_ARTIST_ROWS = """(
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
        artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog
)"""

GATED_EVENTS = f"""(
    SELECT * REPLACE ({parse_user_id_sql("userid")} AS userid) FROM activity_log
    WHERE greatest(0, {", ".join(f"strlen({column})" for column in LOG_TEXT_COLUMNS)}) <= 256
)"""
GATED_CATALOG = f"""(
    SELECT * FROM song_catalog
    WHERE greatest(0, {", ".join(f"strlen({column})" for column in CATALOG_TEXT_COLUMNS)}) <= 256
)"""
GATED_PLAYS = f"""(
    SELECT *, {to_timestamp_sql("ts // 1000 * 1000")} AS start_time,
        md5(sessionid || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS playid
    FROM {GATED_EVENTS}
    WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionid IS NOT NULL AND userid IS NOT NULL
)"""
GATED_FACTS = f"""(
    SELECT playid, start_time, userid, level, song_id AS songid, artist_id AS artistid, sessionid,
        location, useragent AS user_agent, log_file
    FROM {GATED_PLAYS} e LEFT JOIN {GATED_CATALOG} c ON {FULL_MATCH}
)"""
