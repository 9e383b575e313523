"""Forecast hourly plays from the weekly seasonality of recent activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import HOUR_MS, epoch_ms_to_timestamp, start_of_day_ms
from starloom.plans.events import plays

_HOURS_PER_WEEK = 7 * 24
_HALF_LIFE_WEEKS = 3
# Weight of an hour's own average when blended with the smoothed estimate, which distributes the
# day's total according to the average hour-of-day profile.
_OWN_WEIGHT = 0.25


def forecast_hourly_plays(
    log: DataFrame, cutoff: date, hours: int = 2 * _HOURS_PER_WEEK
) -> DataFrame:
    """Return hour_start with actual and forecast plays for `hours` hours starting at `cutoff`.

    The forecast uses only plays before the cutoff. It is an exponentially weighted average of the
    same hour in all earlier weeks, smoothed towards the average hour-of-day profile.
    """
    spark = log.sparkSession
    cutoff_hour = start_of_day_ms(cutoff) // HOUR_MS
    timed_plays = plays(log).filter("ts IS NOT NULL")
    hourly = timed_plays.groupBy(F.expr(f"ts DIV {HOUR_MS} AS hour")).agg(
        F.expr("count(*) AS plays")
    )
    # Zero-fill hours with no plays, except those before the start of the log.
    (first_hour,) = hourly.selectExpr(f"least(min(hour), {cutoff_hour})").first()
    calendar = spark.range(first_hour, cutoff_hour + hours)
    series = (
        calendar.selectExpr("id AS hour", f"pmod(id, {_HOURS_PER_WEEK}) AS slot")
        .join(hourly, "hour", "left")
        .fillna(0, ["plays"])
    )
    rates = _estimate_hour_of_week_rates(
        series.filter(f"hour < {cutoff_hour}"), cutoff_hour
    )
    return (
        series.filter(f"hour >= {cutoff_hour}")
        .join(rates, "slot", "left")
        .select(
            epoch_ms_to_timestamp(f"hour * {HOUR_MS}").alias("hour_start"),
            F.expr("plays AS actual"),
            F.expr("coalesce(rate, 0) AS forecast"),
        )
    )


def _estimate_hour_of_week_rates(history: DataFrame, cutoff_hour: int) -> DataFrame:
    """Estimate the expected play count for each of the 168 hours of the week."""
    weight = f"pow(0.5, ({cutoff_hour} - hour) / {_HALF_LIFE_WEEKS * _HOURS_PER_WEEK})"
    slot_means = history.groupBy("slot").agg(
        F.expr(f"sum(plays * {weight}) / sum({weight}) AS own")
    )
    with_profile = slot_means.selectExpr(
        "*", "avg(own) OVER (PARTITION BY slot % 24) AS usual"
    )
    day_window = "OVER (PARTITION BY slot DIV 24)"
    smoothed = f"usual * try_divide(sum(own) {day_window}, sum(usual) {day_window})"
    return with_profile.selectExpr(
        "slot", f"{_OWN_WEIGHT} * own + {1 - _OWN_WEIGHT} * {smoothed} AS rate"
    )
