"""Audience analytics: active listeners, retention, conversion and listener profiles.

Window functions run over each listener's days or weeks rather than raw events, so partition size
is bounded by the date range even for very active accounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import is_mobile
from starloom.functions.times import (
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    epoch_ms_to_week,
)
from starloom.operators.joins import salted_join
from starloom.plans.events import (
    IS_PLAY,
    filter_timed_listener_events,
    filter_timed_listener_plays,
    filter_valid_level,
)


def count_active_listeners(log: DataFrame) -> DataFrame:
    """Return exact daily, rolling 7-day, rolling 28-day and new listener counts per day with plays.

    Each active day covers an interval up to the listener's next active day. The intervals do not
    overlap, so sums count each listener once, avoiding a distinct count over 28 copies of the data.
    """
    days = filter_timed_listener_plays(log).select(
        "user_id", epoch_ms_to_date("ts").alias("day")
    )
    listener_window = "OVER (PARTITION BY user_id ORDER BY day)"
    intervals = days.distinct().selectExpr(
        "day",
        f"least(datediff(lead(day) {listener_window}, day), 28) AS stands_for",
        f"lag(day) {listener_window} IS NULL AS is_first",
    )
    exploded_days = (
        intervals.groupBy("day", "stands_for", "is_first")
        .count()
        .withColumn("age", F.expr("explode(sequence(0, stands_for - 1))"))
    )
    totals = exploded_days.groupBy(F.expr("date_add(day, age) AS day")).agg(
        F.expr("sum(IF(age = 0, count, 0)) AS daily"),
        F.expr("sum(IF(age < 7, count, 0)) AS last_7_days"),
        F.expr("sum(count) AS last_28_days"),
        F.expr("sum(IF(age = 0 AND is_first, count, 0)) AS new_listeners"),
    )
    return totals.filter("daily > 0")


def compute_cohort_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each listener's first play."""
    weeks = filter_timed_listener_plays(log).select(
        "user_id", epoch_ms_to_week("ts").alias("week")
    )
    with_cohort = weeks.distinct().selectExpr(
        "week", "min(week) OVER (PARTITION BY user_id) AS cohort_week"
    )
    active_counts = with_cohort.groupBy(
        "cohort_week", F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later")
    ).agg(F.expr("count(*) AS active"))
    # Every member is active in week 0, so the maximum active count is the cohort size.
    with_size = active_counts.selectExpr(
        "*", "max(active) OVER (PARTITION BY cohort_week) AS cohort_size"
    )
    return with_size.selectExpr("*", "active / cohort_size AS retention")


def compute_free_to_paid_conversion(log: DataFrame) -> DataFrame:
    """Return upgrade and downgrade times and pre-upgrade activity for initially free listeners."""
    events = filter_valid_level(filter_timed_listener_events(log))
    first_timestamps = events.groupBy("user_id").agg(
        F.expr("min(ts) AS first_ts"),
        F.expr("min(IF(level = 'paid', ts, NULL)) AS paid_ts"),
    )
    initially_free_users = first_timestamps.filter(
        "paid_ts IS NULL OR first_ts < paid_ts"
    )
    is_pre_conversion = "(paid_ts IS NULL OR ts < paid_ts)"
    downgrade_ts = "min(IF(level = 'free' AND ts > paid_ts, ts, NULL))"
    return (
        salted_join(events, initially_free_users, ["user_id"])
        .groupBy("user_id")
        .agg(
            epoch_ms_to_timestamp("min(first_ts)").alias("first_seen"),
            epoch_ms_to_timestamp("min(paid_ts)").alias("converted_at"),
            epoch_ms_to_timestamp(downgrade_ts).alias("reverted_at"),
            F.expr(f"count_if({IS_PLAY} AND {is_pre_conversion}) AS free_plays"),
            F.expr(f"count_if(page = 'Advert' AND {is_pre_conversion}) AS adverts"),
        )
    )


def build_listener_profiles(log: DataFrame) -> DataFrame:
    """Return each listener's activity counts, longest streak, top artist and mobile/paid shares."""
    listener_plays = filter_timed_listener_plays(log)
    sessions = listener_plays.groupBy("user_id").agg(
        F.expr("count(DISTINCT sessionid) AS sessions")
    )
    per_artist = (
        listener_plays.filter("artist IS NOT NULL").groupBy("user_id", "artist").count()
    )
    artist_stats = per_artist.groupBy("user_id").agg(
        F.expr("count(*) AS artists"),
        F.expr("min(struct(-count, artist)).artist AS top_artist"),
    )
    return (
        _aggregate_daily_activity(listener_plays)
        .join(sessions, "user_id")
        .join(artist_stats, "user_id", "left")
        .selectExpr(
            "user_id",
            "plays",
            "sessions",
            "coalesce(artists, 0) AS artists",
            "active_days",
            "longest_streak",
            "top_artist",
            "mobile / plays AS mobile_share",
            "paid / plays AS paid_share",
        )
    )


def _aggregate_daily_activity(listener_plays: DataFrame) -> DataFrame:
    daily_counts = listener_plays.groupBy(
        "user_id", epoch_ms_to_date("ts").alias("day")
    ).agg(
        F.expr("count(*) AS plays"),
        F.count_if(is_mobile("useragent")).alias("mobile"),
        F.expr("count_if(level = 'paid') AS paid"),
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = F.expr(
        "date_sub(day, row_number() OVER (PARTITION BY user_id ORDER BY day))"
    )
    sums = [F.expr(f"sum({name}) AS {name}") for name in ("plays", "mobile", "paid")]
    streaks = daily_counts.withColumn("streak", streak_key).groupBy("user_id", "streak")
    return (
        streaks.agg(F.expr("count(*) AS days"), *sums)
        .groupBy("user_id")
        .agg(
            F.expr("int(sum(days)) AS active_days"),
            F.expr("int(max(days)) AS longest_streak"),
            *sums,
        )
    )
