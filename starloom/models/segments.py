"""Segment listeners by the time of day at which they listen, using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import DAY_MS
from starloom.plans.events import filter_timed_listener_plays
from starloom.storage.scratch import materialize

# Four equal parts of the UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def listener_segments(
    events_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each listener's share of plays per day part and their assigned segment."""
    day_part_sql = f"pmod(ts, {DAY_MS}) DIV {DAY_MS // len(DAY_PARTS)}"
    share_exprs = (
        F.expr(f"count_if({day_part_sql} = {i}) / count(*) AS {name}")
        for i, name in enumerate(DAY_PARTS)
    )
    listeners_df = materialize(
        filter_timed_listener_plays(events_df).groupBy("user_id").agg(*share_exprs)
    )
    # Spark's k-means fails unless it can initialize from k distinct points, and requires k > 1.
    k = listeners_df.select(*DAY_PARTS).distinct().limit(num_segments).count()
    if k < 2:
        return listeners_df.withColumn("segment", F.lit(0))
    features_df = listeners_df.withColumn(
        "features", array_to_vector(F.array(*DAY_PARTS))
    )
    kmeans = KMeans(
        k=k, initSteps=k, seed=seed, maxIter=200, tol=5e-4, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
