"""A denormalized export, one row per play, for tools that cannot safely join the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import parse_digits
from starloom.functions.text import is_mobile
from starloom.functions.times import epoch_ms_to_timestamp, weekday
from starloom.plans.events import plays
from starloom.plans.matching import round_to_seconds, with_first_match
from starloom.storage.filesystem import escape_glob
from starloom.storage.writing import write_parquet


def denormalize_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich each play with its hour, weekday and the attributes of its first catalog match."""
    enriched_plays = with_first_match(
        round_to_seconds(plays(log), "length"),
        round_to_seconds(catalog, "duration"),
        order_by="song_file",
        columns=["song_id", "artist_id", "artist_location", "year"],
    )
    return enriched_plays.withColumn("start_time", epoch_ms_to_timestamp("ts")).select(
        "start_time",
        F.hour("start_time").alias("hour"),
        weekday("start_time").alias("weekday"),
        parse_digits("userid").alias("user_id"),
        "sessionid",
        "level",
        "gender",
        is_mobile("useragent").alias("is_mobile"),
        "artist",
        "song",
        "song_id",
        "artist_id",
        "artist_location",
        F.expr("nullif(year, 0) AS release_year"),
    )


def export_in_time_order(df: DataFrame, location: str) -> DataFrame:
    """Write `df` to a new Parquet directory and return a DataFrame that reads it back.

    Read in file name order, the rows are sorted by start_time ascending, with nulls last.
    """
    # The secondary sort key lets Spark split a skewed start_time, including null, across files.
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    sorted_df = with_partition_id.orderBy(
        F.asc_nulls_last("start_time"), "_origin"
    ).drop("_origin")
    write_parquet(sorted_df, location)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(location))
