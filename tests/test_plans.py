"""Tests for query plan properties that determine whether a job scales to 1000x the data."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.analytics import queries as analytics
from starloom.models import queries as models
from starloom.operators.joins import lookup, salted_join
from starloom.operators.ranking import top_with_share
from starloom.operators.sequences import with_next
from starloom.quality import queries as quality
from starloom.reports import queries as reports
from starloom.reports import star
from starloom.reports.export import export_in_time_order
from starloom.session import scoped_settings
from tests.samples import get_executed_plan

# Make Spark plan small datasets the way it plans large ones by default.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def as_if_large(spark):
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one row per minute, where a third of the rows have key 0."""
    df = spark.range(0, 90_000, numPartitions=8)
    return df.selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) key", "id * 60000 ts", "md5(string(id)) v"
    )


def get_max_partition_size(df):
    sizes_df = df.groupBy(F.spark_partition_id()).agg(F.count(df.columns[-1]))
    return max(size for _, size in sizes_df.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(
    as_if_large, skewed, how
):
    joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"], how)
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("v"), F.max("count"))
    )


@pytest.mark.parametrize("skewed_table", [False, True])
def test_salted_join_distributes_duplicate_rows_on_either_side(
    as_if_large, skewed, skewed_table
):
    duplicates_df = skewed.selectExpr("key", "1 AS one")
    unique_df = skewed.groupBy("key").count()
    join_inputs = (
        (unique_df, duplicates_df) if skewed_table else (duplicates_df, unique_df)
    )
    with scoped_settings(skewed.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_size(
                salted_join(*join_inputs, ["key"], "left", skewed_table)
            )
            < 10_000
        )


def test_lookup_broadcasts_right_side_even_if_left_is_estimated_smaller(spark, skewed):
    plan = get_executed_plan(
        lookup(spark.range(3).toDF("key"), skewed.groupBy("key").count(), ["key"])
    )
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_with_next_distributes_hot_key_across_partitions(as_if_large, skewed):
    assert (
        get_max_partition_size(with_next(skewed, ["key"], ["ts"], F.col("v"), "next"))
        < 3000
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_with_share(skewed, ["key"], "ts", ["v"], 3))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_simultaneous_plays_are_counted_without_join_explosion(spark):
    duplicates_df = spark.range(1_000_000).selectExpr(
        "1 user_id", "2 start_time", "3 hour", "'F' gender"
    )
    assert star.plays_by_hour_gender(
        duplicates_df, duplicates_df, duplicates_df
    ).collect() == [(3, "F", 10**18)]


def test_export_sorts_by_time_and_distributes_nulls_across_files(
    as_if_large, skewed, tmp_path
):
    export_in_time_order(
        skewed.selectExpr("IF(key = 0, NULL, key) start_time"), f"{tmp_path}/out"
    )
    files = sorted((tmp_path / "out").glob("part-*"))
    parts = [pq.read_table(file)["start_time"].to_pylist() for file in files]
    times = [time for part in parts for time in part]
    assert len(times) == 90_000
    assert times == sorted(times, key=lambda time: (time is None, time))
    assert max(map(len, parts)) < 6000


def test_recommendations_avoid_cross_join(spark, sample_dir):
    plan = get_executed_plan(models.recommend_artists(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop", plan)


def test_monthly_report_uses_partition_pruning(spark, sample_dir):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.lake_month_artist_plays(spark, sample_dir))
    assert re.search(
        r"PartitionFilters: \[[^]]*\(year#\d+ = 2018\), \(month#\d+ = 12\)", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.active_listeners,
        analytics.listener_profiles,
        analytics.next_song_transitions,
        analytics.peak_concurrent_plays,
        analytics.song_skip_rates,
        quality.match_rule_reconciliation,
        quality.unmatched_plays_diagnosis,
        reports.plays_cube,
        reports.top_artists_by_location,
        reports.weekly_song_chart,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_pushes_down_filter_prunes_columns_and_avoids_bottlenecks(
    spark, sample_dir, query
):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(query(spark, sample_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert not re.search("firstname|Python|Cartesian|NestedLoop|SinglePartition", plan)
