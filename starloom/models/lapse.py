"""Predict listener churn with logistic regression on past activity."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import DAY_MS, start_of_day_ms
from starloom.plans.events import IS_PLAY, filter_timed_listener_events
from starloom.storage.scratch import materialize

_HOLDOUT_MODULUS = 5
_REGULARISATION = 0.01

# Predicates for the events counted per listener and day.
_SIGNALS = {
    "plays": IS_PLAY,
    "paid": "level = 'paid'",
    "pleased": "page IN ('Like', 'SaveSong')",
    "annoyed": "page IN ('Dislike', 'Error', 'Advert')",
    "downgrades": "page = 'Downgrade'",
    "cancels": "page = 'Cancel'",
}
# Aggregates over a listener's active days before the cutoff. The day before the cutoff has age 0.
_FEATURES = (
    "log1p(min(age))",
    "log1p(max(age))",
    "log1p(count(age))",
    "log1p(count_if(age < 7))",
    "log1p(count_if(age < 28))",
    "log1p(min(age) * count(age) / (max(age) - min(age) + 7))",
    "log1p(sum(plays))",
    "sum(paid) / sum(events)",
    "sum(pleased) / sum(events)",
    "sum(annoyed) / sum(events)",
    "signum(sum(downgrades))",
    "signum(sum(cancels))",
)


def predict_lapsed_listeners(log: DataFrame, cutoff: date) -> DataFrame:
    """Return user_id, held_out, lapsed and churn risk for each listener seen before `cutoff`.

    A listener has lapsed if they have no events on or after the cutoff. Features use only earlier
    events, and one fifth of listeners are held out of training for evaluation.
    """
    listeners = materialize(_build_examples(log, start_of_day_ms(cutoff)))
    listeners = listeners.withColumn("features", array_to_vector(F.col("features")))
    training = listeners.filter("NOT held_out").withColumn(
        "label", F.expr("double(lapsed)")
    )
    example_count, lapsed_count = training.selectExpr(
        "count(*)", "count_if(lapsed)"
    ).first()
    if 0 < lapsed_count < example_count:
        model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(training)
        listeners = model.transform(listeners)
        risk = vector_to_array(F.col("probability"))[1]
    else:
        risk = F.lit((lapsed_count + 1) / (example_count + 2))
    return listeners.select("user_id", "held_out", "lapsed", risk.alias("risk"))


def _build_examples(log: DataFrame, cutoff_ms: int) -> DataFrame:
    # A listener's events on or after the cutoff collapse into one row with null age and zero counts.
    before_cutoff = f"ts < {cutoff_ms}"
    age = F.expr(
        f"IF({before_cutoff}, ({cutoff_ms} - 1 - ts) DIV {DAY_MS}, NULL) AS age"
    )
    signal_counts = (
        F.expr(f"count_if({before_cutoff} AND {condition}) AS {name}")
        for name, condition in _SIGNALS.items()
    )
    daily_events = filter_timed_listener_events(log).groupBy("user_id", age)
    listeners = (
        daily_events.agg(F.expr(f"count_if({before_cutoff}) AS events"), *signal_counts)
        .groupBy("user_id")
        .agg(
            F.expr("every(age IS NOT NULL) AS lapsed"),
            F.expr(
                f"IF(count(age) > 0, array({', '.join(_FEATURES)}), NULL) AS features"
            ),
        )
    )
    is_held_out = F.expr(f"user_id % {_HOLDOUT_MODULUS} = 0")
    return listeners.filter("features IS NOT NULL").withColumn("held_out", is_held_out)
