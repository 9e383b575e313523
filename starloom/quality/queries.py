"""Predefined data quality checks and audits over the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import gated, warehouse
from starloom.quality import deliveries, keys, matches
from starloom.quality.profile import profile_columns
from starloom.quality.suites import evaluate_suites
from starloom.sources.datasets import (
    activity_log,
    log_lines,
    prior_users,
    quality_checks,
    song_catalog,
)
from starloom.storage.table import create_scratch_table


def check_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user-defined check's result and whether its suite reaches it before stopping."""
    tables = {
        "activity_log": activity_log(spark, data_dir),
        "song_catalog": song_catalog(spark, data_dir),
    }
    return evaluate_suites(quality_checks(spark, data_dir), tables)


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows that would violate each NOT NULL constraint, before loading."""
    log = activity_log(spark, data_dir)
    catalog = song_catalog(spark, data_dir)
    return keys.required_field_violations(log, catalog)


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null dimension keys."""
    return keys.dimension_key_audit(
        activity_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def fact_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse fact rows that each dimension join would drop or duplicate."""
    events = warehouse.staged_events(activity_log(spark, data_dir))
    return keys.audit_warehouse_foreign_keys(
        events, warehouse.staged_songs(song_catalog(spark, data_dir))
    )


def orphan_user_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who have plays but no row in the stored users dimension."""
    return keys.find_orphan_users(
        activity_log(spark, data_dir), prior_users(spark, data_dir)
    )


def playid_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashed keys shared by multiple fact rows, with the plays and songs involved."""
    events = gated.staged_events(activity_log(spark, data_dir))
    return keys.playid_collisions(
        events, gated.conform_staging_songs(song_catalog(spark, data_dir))
    )


def match_rule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily fact row counts of the three matching rules on the same plays."""
    log = activity_log(spark, data_dir)
    catalog = song_catalog(spark, data_dir)
    return matches.match_rule_reconciliation(log, catalog)


def unmatched_plays_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs that have no catalog match, with the reason."""
    return matches.unmatched_plays(
        activity_log(spark, data_dir), song_catalog(spark, data_dir)
    )


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and text widths for every log column."""
    return profile_columns(activity_log(spark, data_dir))


def log_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw log lines that would fail a strict load; return each location and reason."""
    quarantine = create_scratch_table(spark, deliveries.LOAD_ERRORS)
    quarantine.replace(deliveries.find_load_errors(log_lines(spark, data_dir)))
    return quarantine.read().drop("line_text")


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event arrival delays and redeliveries, to decide what to backfill."""
    return deliveries.audit_late_arrivals(activity_log(spark, data_dir))


def lost_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events from gaps in each session's sequence numbers."""
    return deliveries.find_sequence_gaps(activity_log(spark, data_dir))
