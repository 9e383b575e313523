"""Predefined model queries over a data directory's log. Features exclude data after the cutoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.models import forecast, lapse, recommendations, segments
from starloom.sources.datasets import activity_log


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: date = date(2019, 1, 1)
) -> DataFrame:
    """Recommend ten unplayed artists to each listener, based on plays before `cutoff`."""
    return recommendations.recommend_artists(activity_log(spark, data_dir), cutoff)


def predict_lapsed_listeners(
    spark: SparkSession, data_dir: str, cutoff: date = date(2019, 1, 1)
) -> DataFrame:
    """Return each listener's predicted churn risk as of `cutoff`, with the actual outcome."""
    return lapse.predict_lapsed_listeners(activity_log(spark, data_dir), cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into five segments by the time of day at which they listen."""
    return segments.listener_segments(activity_log(spark, data_dir))


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: date = date(2019, 1, 14)
) -> DataFrame:
    """Return forecast and actual hourly plays for the two weeks starting at `cutoff`."""
    return forecast.forecast_hourly_plays(activity_log(spark, data_dir), cutoff)
