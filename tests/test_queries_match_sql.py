"""Tests that every query expressible in SQL matches its DuckDB reference statement."""

import pytest

from starloom.analytics import duckdb_sql as analytics_sql
from starloom.analytics import queries as analytics
from starloom.jobs import duckdb_sql as jobs_sql
from starloom.jobs import queries as jobs
from starloom.maintenance import duckdb_sql as maintenance_sql
from starloom.maintenance import queries as maintenance
from starloom.quality import duckdb_sql as quality_sql
from starloom.quality import queries as quality
from starloom.quality.checks import CheckFailed
from starloom.reports import duckdb_sql as reports_sql
from starloom.reports import queries as reports
from starloom.sources import duckdb_sql as sources_sql
from starloom.sources import queries as sources
from tests.compare import assert_matches_sql

STATEMENTS = {
    analytics.active_listeners: analytics_sql.ACTIVE_LISTENERS,
    analytics.session_summary: analytics_sql.SESSION_SUMMARY,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.free_to_paid_conversion: analytics_sql.FREE_TO_PAID_CONVERSION,
    analytics.song_skip_rates: analytics_sql.SONG_SKIP_RATES,
    analytics.song_feedback: analytics_sql.SONG_FEEDBACK,
    analytics.next_song_transitions: analytics_sql.NEXT_SONG_TRANSITIONS,
    analytics.listener_profiles: analytics_sql.LISTENER_PROFILES,
    analytics.peak_concurrent_plays: analytics_sql.PEAK_CONCURRENT_PLAYS,
    analytics.similar_artists: analytics_sql.SIMILAR_ARTISTS,
    analytics.artist_identity_groups: analytics_sql.ARTIST_IDENTITY_GROUPS,
    jobs.reset_star_tables: jobs_sql.RESET_STAR_TABLES,
    jobs.gated_etl_failed_gate: jobs_sql.GATED_ETL_FAILED_GATE,
    jobs.star_gate_user_checks: jobs_sql.STAR_GATE_USER_CHECKS,
    jobs.star_load_modes: jobs_sql.STAR_LOAD_MODES,
    jobs.warehouse_users: jobs_sql.WAREHOUSE_USERS,
    jobs.warehouse_songs: jobs_sql.WAREHOUSE_SONGS,
    jobs.warehouse_artists: jobs_sql.WAREHOUSE_ARTISTS,
    jobs.warehouse_time: jobs_sql.WAREHOUSE_TIME,
    jobs.lake_artists: jobs_sql.LAKE_ARTISTS,
    jobs.lake_users: jobs_sql.LAKE_USERS,
    jobs.lake_time: jobs_sql.LAKE_TIME,
    jobs.load_outcome_summary: jobs_sql.LOAD_OUTCOME_SUMMARY,
    jobs.checked_users_load: jobs_sql.CHECKED_USERS_LOAD,
    jobs.replace_songs_load: jobs_sql.REPLACE_SONGS_LOAD,
    jobs.append_artists_load: jobs_sql.APPEND_ARTISTS_LOAD,
    jobs.time_from_stored_fact: jobs_sql.TIME_FROM_STORED_FACT,
    jobs.play_timestamps: jobs_sql.PLAY_TIMESTAMPS,
    jobs.load_table_from_user_sql: jobs_sql.DAILY_ARTIST_PLAYS,
    maintenance.erase_listeners: maintenance_sql.ERASE_LISTENERS,
    maintenance.users_upsert: maintenance_sql.USERS_UPSERT,
    maintenance.user_level_history: maintenance_sql.USER_LEVEL_HISTORY,
    maintenance.catalog_upsert: maintenance_sql.CATALOG_UPSERT,
    maintenance.artists_one_row_per_id: maintenance_sql.ARTISTS_ONE_ROW_PER_ID,
    maintenance.rematch_late_catalog: maintenance_sql.REMATCH_LATE_CATALOG,
    quality.log_load_errors: quality_sql.LOG_LOAD_ERRORS,
    quality.check_suites: quality_sql.CHECK_SUITES,
    quality.required_field_violations: quality_sql.REQUIRED_FIELD_VIOLATIONS,
    quality.dimension_key_audit: quality_sql.DIMENSION_KEY_AUDIT,
    quality.fact_reference_audit: quality_sql.FACT_REFERENCE_AUDIT,
    quality.orphan_user_audit: quality_sql.ORPHAN_USER_AUDIT,
    quality.playid_collisions: quality_sql.PLAYID_COLLISIONS,
    quality.match_rule_reconciliation: quality_sql.MATCH_RULE_RECONCILIATION,
    quality.unmatched_plays_diagnosis: quality_sql.UNMATCHED_PLAYS_DIAGNOSIS,
    quality.log_column_profile: quality_sql.LOG_COLUMN_PROFILE,
    quality.late_arrival_audit: quality_sql.LATE_ARRIVAL_AUDIT,
    quality.lost_event_audit: quality_sql.LOST_EVENT_AUDIT,
    reports.plays_by_weekday_hour_gender: reports_sql.PLAYS_BY_WEEKDAY_HOUR_GENDER,
    reports.plays_by_hour_gender: reports_sql.PLAYS_BY_HOUR_GENDER,
    reports.plays_by_device: reports_sql.PLAYS_BY_DEVICE,
    reports.lake_month_artist_plays: reports_sql.LAKE_MONTH_ARTIST_PLAYS,
    reports.songplays_wide_export: reports_sql.SONGPLAYS_WIDE_EXPORT,
    reports.plays_cube: reports_sql.PLAYS_CUBE,
    reports.weekly_song_chart: reports_sql.WEEKLY_SONG_CHART,
    reports.top_artists_by_location: reports_sql.TOP_ARTISTS_BY_LOCATION,
    reports.catalog_reach_by_decade: reports_sql.CATALOG_REACH_BY_DECADE,
    sources.stage_log_cleansed: sources_sql.STAGE_LOG_CLEANSED,
    sources.infer_log_schema: sources_sql.INFER_LOG_SCHEMA,
    sources.select_input_files: sources_sql.SELECT_INPUT_FILES,
    sources.run_slice_sizes: sources_sql.RUN_SLICE_SIZES,
}
QUERIES_REQUIRING_ROWS = (
    jobs.checked_users_load,
    jobs.load_outcome_summary,
    jobs.time_from_stored_fact,
)

parametrize_queries = pytest.mark.parametrize(
    "query", STATEMENTS, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, STATEMENTS[query])


@parametrize_queries
def test_query_handles_empty_input(spark, empty_dir, query):
    if query in QUERIES_REQUIRING_ROWS:
        with pytest.raises(CheckFailed, match="has_rows"):
            query(spark, empty_dir)
    else:
        assert_matches_sql(query(spark, empty_dir), empty_dir, STATEMENTS[query])


def test_second_warehouse_run_appends_and_continues_surrogate_key_sequence(
    spark, data_dir
):
    facts_df = jobs.warehouse_second_run(spark, data_dir)
    statement = jobs_sql.WAREHOUSE_SECOND_RUN_WITHOUT_KEY
    assert_matches_sql(facts_df.drop("songplay_id"), data_dir, statement)
    keys = [
        row.songplay_id for row in facts_df.orderBy("run_no", "songplay_id").collect()
    ]
    assert keys == list(range(len(keys)))
