"""Expressions that convert epoch milliseconds to UTC timestamps, dates and calendar parts."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first and last millisecond of the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def floor_to_sql(ms: str, step: int) -> str:
    """Round `ms` down to a multiple of `step`."""
    return f"(({ms}) - pmod({ms}, {step}))"


def floor_to(ms: str, step: int) -> Column:
    """Round `ms` down to a multiple of `step`."""
    return F.expr(floor_to_sql(ms, step))


def epoch_ms_to_timestamp_sql(ms: str) -> str:
    """Convert to a TIMESTAMP_NTZ in UTC with millisecond precision."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({ms}) * INTERVAL '0.001' SECOND)"


def epoch_ms_to_timestamp(ms: str, zone: str = "UTC") -> Column:
    """Convert to a TIMESTAMP_NTZ in the given time zone with millisecond precision."""
    utc_timestamp = F.expr(epoch_ms_to_timestamp_sql(ms))
    return (
        utc_timestamp
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)
    )


def epoch_ms_to_second(ms: str) -> Column:
    """Convert to a UTC timestamp truncated to the second; null outside the years 1 to 9999."""
    timestamp_sql = epoch_ms_to_timestamp_sql(floor_to_sql(ms, SECOND_MS))
    return F.expr(
        f"IF({ms} >= {MIN_EPOCH_MS} AND {ms} <= {MAX_EPOCH_MS}, {timestamp_sql}, NULL)"
    )


def epoch_ms_to_iso(ms: str) -> Column:
    """Format as ISO 8601 without a time zone: six fractional digits, or none on a whole second."""
    timestamp_sql = (
        f"CAST({epoch_ms_to_timestamp_sql(floor_to_sql(ms, SECOND_MS))} AS STRING)"
    )
    millis = f"pmod({ms}, {SECOND_MS})"
    fraction = f"IF({millis} = 0, '', concat('.', lpad(CAST({millis} AS STRING), 3, '0'), '000'))"
    return F.expr(f"concat(replace({timestamp_sql}, ' ', 'T'), {fraction})")


def epoch_ms_to_date(ms: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.expr(
        f"date_from_unix_date(CAST({floor_to_sql(ms, DAY_MS)} DIV {DAY_MS} AS INT))"
    )


def epoch_ms_to_week(ms: str) -> Column:
    """Return the start date (Monday) of the UTC week."""
    return F.trunc(epoch_ms_to_date(ms), "week")


def weekday(timestamp: str, sunday: int = 0) -> Column:
    """Return the day of the week, numbered from `sunday` for Sunday."""
    return F.expr(f"dayofweek({timestamp}) - {1 - sunday}")


def calendar_parts(timestamp: str, sunday: int = 0) -> list[Column]:
    """Extract hour, day (of the month), week (ISO), month, year (calendar) and weekday columns."""
    timestamp_col = F.expr(timestamp)
    return [
        F.hour(timestamp_col).alias("hour"),
        F.dayofmonth(timestamp_col).alias("day"),
        F.weekofyear(timestamp_col).alias("week"),
        F.month(timestamp_col).alias("month"),
        F.year(timestamp_col).alias("year"),
        weekday(timestamp, sunday).alias("weekday"),
    ]


def start_of_day_ms(day: date) -> int:
    """Return the epoch milliseconds of midnight UTC on `day` as a Python int."""
    return (day - date(1970, 1, 1)).days * DAY_MS
