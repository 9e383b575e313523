"""Predefined listening analytics queries over the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import artists, audience, sessions, sketches
from starloom.sources.datasets import activity_log, song_catalog
from starloom.storage.table import create_scratch_table


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling 7-day and rolling 28-day active listeners and new listeners per day."""
    return audience.count_active_listeners(activity_log(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each weekly cohort in subsequent weeks."""
    return audience.compute_cohort_retention(activity_log(spark, data_dir))


def free_to_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each listener who started on the free plan converted to paid."""
    return audience.compute_free_to_paid_conversion(activity_log(spark, data_dir))


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of engagement metrics per listener."""
    return audience.build_listener_profiles(activity_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's user, start and end times, counts, and entry and exit pages."""
    return sessions.summarize_sessions(activity_log(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip rate for each song."""
    return sessions.compute_song_skip_rates(activity_log(spark, data_dir))


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes, dislikes and saves attributed to each song."""
    return sessions.aggregate_song_feedback(activity_log(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent next songs for each song."""
    return sessions.compute_next_song_transitions(activity_log(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per day."""
    return sessions.compute_peak_concurrent_plays(activity_log(spark, data_dir))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by audience overlap."""
    return artists.find_similar_artists(activity_log(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists by shared listeners as a proxy for genre, which the catalog lacks."""
    return artists.detect_artist_communities(activity_log(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist transitions within sessions."""
    return artists.compute_artist_pagerank(activity_log(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids that are linked by shared artist names."""
    return artists.resolve_artist_identities(song_catalog(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct listener count for each artist."""
    return sketches.estimate_artist_listeners(activity_log(spark, data_dir))


def approx_listener_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one listener sketch per day and roll the sketches up into longer periods."""
    summary_table = create_scratch_table(spark, sketches.DAILY_AUDIENCE)
    summary_table.replace(sketches.daily_audience(activity_log(spark, data_dir)))
    return sketches.roll_up_listeners(summary_table.read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session length for each week."""
    return sketches.estimate_session_length_quantiles(activity_log(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter songs, whose large share of all plays skews the catalog join."""
    return sketches.find_heavy_hitter_songs(activity_log(spark, data_dir))
