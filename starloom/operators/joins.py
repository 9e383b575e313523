"""Joins that stay parallel when the join key is heavily skewed.

Two techniques work together. `salted_join` detects the hottest keys by row count and salts them.
Adaptive query execution (AQE) splits any remaining oversized partitions by byte size. AQE alone
would miss large numbers of identical rows, which compress to almost nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce
from math import ceil
from operator import and_, or_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import floor_to, floor_to_sql
from starloom.schema import quoted
from starloom.session import (
    estimate_size_bytes,
    is_broadcast_sized,
    run_concurrently,
    get_shuffle_partitions,
)
from starloom.storage.buckets import MOST_BUCKETS, bucketed
from starloom.storage.scratch import ScratchDirectory

# A key is hot if it holds more than 1/N of the rows, so there are always fewer than N hot keys.
_MAX_HOT_KEYS = 100
_MAX_SALTS = 1000
# Sampling only determines which keys to salt. It does not affect the join result.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 8
# On-disk size. A task holds its bucket of the table in memory, where it is several times larger.
_BUCKET_BYTES = 32 << 20


class Joiner(Protocol):
    """A callable that joins batches of rows to a fixed table."""

    def __call__(
        self, rows: DataFrame, scratch: ScratchDirectory | None = None
    ) -> DataFrame:
        """Join one batch of rows. See `salted_join` for `scratch`."""


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `rows.join(table, keys, how)` for many distinct rows and a table with few rows per key.

    Spark splits a skewed join partition only when both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. That fails when the table was just
    aggregated by the keys, or the result is aggregated by them next, leaving one task with the
    entire hot key. Adding a hash of the keys to the join key gives the join its own shuffles, and
    lets its sorts compare one number instead of strings.

    `table` is broadcast only if Spark estimates it is small enough. `rows` is never broadcast.
    """
    # Equal values of different types hash differently.
    same_type_cols = {name for name, _ in set(rows.dtypes) & set(table.dtypes)}
    key_hash = f"xxhash64({', '.join(['0', *(quoted(key) for key in keys if key in same_type_cols)])})"
    left_df, right_df = (
        df.selectExpr("*", f"{key_hash} AS _hash") for df in (rows, table)
    )
    if how != "inner":
        return left_df.join(right_df, ["_hash", *keys], how).drop("_hash")
    # A true inner join would let Spark broadcast `rows` based on its compressed size.
    flagged_df = right_df.selectExpr("*", "_hash AS _found")
    joined_df = left_df.dropna(subset=list(keys)).join(
        flagged_df, ["_hash", *keys], "left"
    )
    return joined_df.filter("_found <=> _hash").drop("_hash", "_found")


def bucketed_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Run `lookup` as a bucketed join in `scratch`, without shuffling or sorting the rows.

    A bucket cannot be split, so hot keys must already be salted. Falls back to shuffling both
    sides if the cluster's core count or the table's size requires more than `MOST_BUCKETS`.
    """
    spark = rows.sparkSession
    table_bytes = estimate_size_bytes(table)
    num_cores = spark.sparkContext.defaultParallelism
    if num_cores > MOST_BUCKETS or table_bytes > MOST_BUCKETS * _BUCKET_BYTES:
        return lookup(rows, table, keys, how)
    if how == "inner":
        rows = rows.dropna(subset=list(keys))
    size_bytes = min(
        estimate_size_bytes(rows) + table_bytes, MOST_BUCKETS * _BUCKET_BYTES
    )
    num_buckets = min(
        num_cores * max(ceil(size_bytes / _BUCKET_BYTES / num_cores), 1), MOST_BUCKETS
    )
    left_df, right_df = run_concurrently(
        spark,
        *(partial(bucketed, df, keys, num_buckets, scratch) for df in (rows, table)),
    )
    return left_df.join(right_df.hint("shuffle_hash"), list(keys), how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_table: bool = False,
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Run `rows.join(table, keys, how)` where one key or duplicated row may be a third of `rows`.

    A table that Spark will broadcast needs no salting. Otherwise the keys of `rows` are scanned
    once to detect hot keys. Rows with those keys are salted across many tasks, and only the
    matching table rows are replicated to each task.

    With `skewed_table`, the table's hot keys are salted too (inner and left joins only).

    With `scratch`, inputs that would be shuffled are eagerly written there in buckets, which uses
    far less disk when string values repeat. The result is valid while `scratch` is open.
    """
    return build_salted_joiner(table, keys, how, skewed_table)(rows, scratch)


def build_salted_joiner(
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_table: bool = False,
) -> Joiner:
    """Build a `salted_join` for many batches, computing the table's size and hot keys once."""
    if skewed_table and how not in ("inner", "left"):
        raise ValueError(f"The table of a {how} join should be made distinct instead")
    if is_broadcast_sized(table):
        return lambda rows, scratch=None: lookup(rows, table, keys, how)
    table = table.dropna(subset=list(keys))
    return partial(
        _join_salted, table, keys, how, _is_hot(table, keys) if skewed_table else None
    )


def _join_salted(
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_in_table: Column | None,
    rows: DataFrame,
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    join_fn = lookup if scratch is None else partial(bucketed_lookup, scratch=scratch)
    hot_in_rows = _is_hot(rows, keys)
    if hot_in_rows is not None:
        rows, table = _salt(rows, table, hot_in_rows, "_salt")
        keys = [*keys, "_salt"]
    if hot_in_table is None:
        return join_fn(rows, table, keys, how).drop("_salt")

    table, rows = _salt(
        table.selectExpr("*", "true AS _matched"), rows, hot_in_table, "_share"
    )
    joined_df = join_fn(rows, table, [*keys, "_share"], how)
    # A replicated row matches under some salt, so drop its replicas that found no match.
    return joined_df.filter(F.col("_matched") | ~hot_in_table).drop(
        "_salt", "_share", "_matched"
    )


def null_safe_anti_join(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `existing_df` on all its columns. Nulls compare equal."""
    join_condition = " AND ".join(
        f"new.{name} <=> known.{name}" for name in map(quoted, existing_df.columns)
    )
    return rows.alias("new").join(
        existing_df.alias("known"), F.expr(join_condition), "left_anti"
    )


def distinct_anti_join(
    rows: DataFrame, existing_df: DataFrame, along: str
) -> DataFrame:
    """Compute `null_safe_anti_join(rows.distinct(), existing_df)` in one shuffle.

    Range-partitions by `along`, then by row hash to split skewed values. Identical rows cannot be
    split this way, so heavily duplicated rows are deduplicated first.
    """
    columns = [quoted(name) for name in rows.columns]
    row_hash = F.xxhash64(*columns).alias("_hash")

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("_hash", *columns).agg(F.expr("any(_known) AS _known"))

    new_df = rows.select(row_hash, *columns, F.expr("false AS _known"))
    is_hot = _is_hot(new_df, ["_hash"])
    if is_hot is not None:
        new_df = new_df.filter(~is_hot).union(deduplicate(new_df.filter(is_hot)))
    combined_df = new_df.union(existing_df.select(row_hash, *columns, F.lit(True)))
    return (
        deduplicate(combined_df.repartitionByRange(along, "_hash"))
        .filter("NOT _known")
        .select(*columns)
    )


def interval_join(
    earlier_df: DataFrame,
    later_df: DataFrame,
    keys: Sequence[str],
    earlier_time: str,
    later_time: str,
    max_gap: int,
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Join rows with equal keys where the later time is 0 to `max_gap` after the earlier time.

    Time is split into bins of width `max_gap`. A row can only match its own bin or the previous
    one, so the bin is added to the join key and even a very long session is compared bin by bin.

    `later_df` is broadcast if it is small enough. See `salted_join` for `scratch`.
    """
    bin_sql = floor_to_sql(later_time, max_gap)
    binned_df = earlier_df.withColumn("_slot", floor_to(earlier_time, max_gap))
    probe_df = later_df.withColumn(
        "_slot", F.explode(F.expr(f"array({bin_sql} - {max_gap}, {bin_sql})"))
    )
    in_interval = f"{later_time} - {earlier_time} BETWEEN 0 AND {max_gap}"
    if is_broadcast_sized(probe_df):
        # Columns added by `lookup` could raise the size estimate and trigger an unsalted shuffle.
        probe_df = F.broadcast(probe_df)
    pairs_df = salted_join(
        binned_df, probe_df, [*keys, "_slot"], skewed_table=True, scratch=scratch
    )
    return pairs_df.filter(in_interval).drop("_slot")


def _is_hot(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching exactly the hot keys of `rows`, or None if there are none."""
    sample_df = rows.select(F.struct(*keys).alias("key")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    # The rollup adds the total sample size under a null key.
    top_keys_df = (
        sample_df.rollup("key").count().orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    )
    # Cast to string so that keys of any type round-trip through Python unchanged.
    string_keys_sql = ", ".join(f"CAST(key.{quoted(key)} AS STRING)" for key in keys)
    counts = dict(
        top_keys_df.selectExpr(
            f"IF(key IS NULL, NULL, struct({string_keys_sql}))", "count"
        ).collect()
    )
    threshold = max(counts.pop(None, 0) / _MAX_HOT_KEYS, _MIN_SAMPLED_ROWS)
    dtypes = dict(rows.dtypes)

    def matches_key(key_strings: Sequence[str | None]) -> Column:
        values = (F.lit(text).cast(dtypes[key]) for key, text in zip(keys, key_strings))
        return reduce(and_, map(F.equal_null, keys, values))

    predicates = [
        matches_key(key_strings)
        for key_strings, count in counts.items()
        if count > threshold
    ]
    return reduce(or_, predicates) if predicates else None


def _salt(
    skewed_df: DataFrame, other_df: DataFrame, is_hot: Column, name: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of `skewed_df` and replicate the matching `other_df` rows for every salt.

    The salt hashes the row's values and partition ID, both stable across retries. The values spread
    a key that is read by a single task, and the partition ID spreads identical rows.
    """
    num_salts = min(get_shuffle_partitions(skewed_df.sparkSession), _MAX_SALTS)
    hashable_cols = [
        quoted(name)
        for name, dtype in skewed_df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols), F.lit(num_salts)
    ).cast("int")
    row_salt = F.when(is_hot, salt).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return skewed_df.withColumn(name, row_salt), other_df.withColumn(name, all_salts)
