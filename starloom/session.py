"""SparkSession creation, temporary configuration overrides and concurrent actions."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_THREADS = 16

_scope_lock = threading.Lock()
_scope_ref_counts: Counter[tuple] = Counter()
_saved_settings: dict[tuple, dict[str, str | None]] = {}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `settings`, applying recommended values to unset keys."""
    merged_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    _apply_settings(
        spark,
        {
            key: spark.conf.get(key, value)
            for key, value in RECOMMENDED_SETTINGS.items()
        },
    )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces any."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on file sizes for stored data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcast_sized(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus `settings`, without affecting other threads."""
    clone = spark.newSession()
    _apply_settings(
        clone,
        dict({**spark.conf.getAll, **settings}.items() - clone.conf.getAll.items()),
    )
    return clone


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, str], unless_set: bool = False
) -> Iterator[None]:
    """Override the session's SQL settings for the duration of a `with` block.

    With `unless_set`, keys that are already set keep their values. Threads may apply the same
    settings concurrently; the last to exit restores the previous values.
    """
    scope_key = (id(spark), frozenset(settings.items()))
    with _scope_lock:
        if not _scope_ref_counts[scope_key]:
            previous_values = {key: spark.conf.get(key, None) for key in settings}
            override_keys = [
                key
                for key in settings
                if previous_values[key] is None or not unless_set
            ]
            _saved_settings[scope_key] = {
                key: previous_values[key] for key in override_keys
            }
            _apply_settings(spark, {key: settings[key] for key in override_keys})
        _scope_ref_counts[scope_key] += 1
    try:
        yield
    finally:
        with _scope_lock:
            _scope_ref_counts[scope_key] -= 1
            if not _scope_ref_counts[scope_key]:
                del _scope_ref_counts[scope_key]
                _apply_settings(spark, _saved_settings.pop(scope_key))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that a small load does not leave the cluster idle.

    Waits for all actions to finish. If any fail, raises the first error in argument order.
    """
    with ThreadPoolExecutor(max_workers=_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
