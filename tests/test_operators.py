"""Tests comparing generic operators to brute force on small inputs with ties, nulls and skew."""

import random
from datetime import datetime
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from starloom.functions.times import DAY_MS
from starloom.operators import joins, similarity
from starloom.operators.edit_distance import edit_distance_join
from starloom.operators.joins import (
    interval_join,
    lookup,
    null_safe_anti_join,
    salted_join,
)
from starloom.operators.literals import create_literal_df
from starloom.operators.narrowing import prune_stored_rows
from starloom.operators.numbering import number_rows
from starloom.operators.sequences import with_next, with_row_number, with_previous
from starloom.session import scoped_settings
from starloom.storage.scratch import ScratchDirectory
from tests.brute_force import edit_distance
from tests.compare import assert_same_rows


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_lookup_matches_standard_join(spark, how):
    left_df = create_literal_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, l string"
    )
    right_df = create_literal_df(
        spark, [(1, "x"), (1, "y"), (None, "z")], "k bigint, r string"
    )
    assert_same_rows(
        lookup(left_df, right_df, ["k"], how), left_df.join(right_df, "k", how)
    )


@pytest.mark.parametrize(
    ("how", "skewed_table"),
    [
        ("inner", False),
        ("left", False),
        ("left_anti", False),
        ("inner", True),
        ("left", True),
    ],
)
def test_salted_join_matches_standard_join(spark, monkeypatch, how, skewed_table):
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)

    def make_skewed_df(value_col, key_counts):
        dst_gap_time = datetime(2019, 3, 10, 2, 30, 0, 1000)
        rows = [
            (key, dst_gap_time, n % 7)
            for key, size in key_counts.items()
            for n in range(size)
        ]
        return create_literal_df(
            spark, rows, f"k string, t timestamp_ntz, {value_col} int"
        )

    left_df = make_skewed_df(
        "l", {"both": 30, "it's ${x}": 60, None: 20, "right": 2, "lone": 9, "cold": 1}
    )
    right_df = make_skewed_df(
        "r", {"both": 20, "it's ${x}": 1, None: 20, "right": 60, "unused": 9, "cold": 1}
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(left_df, right_df, ["k", "t"], how, skewed_table)
        assert_same_rows(joined_df, left_df.join(right_df, ["k", "t"], how))


def test_salted_join_distributes_hot_key_from_single_input_partition(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "IF(id < 30000, -1, id) AS k", "id"
    )
    lookup_df = spark.range(-1, 90_000).toDF("k")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with scoped_settings(spark, settings):
        partition_sizes = (
            salted_join(skewed_df, lookup_df, ["k"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 24_000


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    df = create_literal_df(spark, [(None, 1), ("", 2), ("a", 3)], "k string, v int")
    assert_same_rows(
        null_safe_anti_join(df, df.filter("v <> 2").select("k")), [("", 2)]
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_pruning_retains_all_rows_relevant_to_incoming_batch(spark, dice, threshold):
    days = [day * day for day in range(30)]
    incoming = [
        (None, None),
        *((dice.choice([1, None]), day * DAY_MS + 2) for day in days),
    ]
    timestamps = [
        None,
        *(day * DAY_MS + offset for day in range(900) for offset in (-4, -3, 7)),
    ]
    stored = list(product([1, 2, None], timestamps))
    dfs = (
        create_literal_df(spark, rows, "k int, ts bigint")
        for rows in (stored, incoming)
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        retained = set(prune_stored_rows(*dfs, ["k"], margin=5).collect())
    required = {(k, ts + offset) for k, ts in incoming[1:] for offset in (-5, 5)} | {
        (None, None)
    }
    assert required <= retained
    assert len(retained) < len(stored) / 3


def test_interval_join_bounds_are_inclusive_across_buckets(spark, dice):
    earlier, later = (
        [(dice.randrange(2), dice.randrange(-20, 40)) for _ in range(60)] for _ in "ab"
    )
    dfs = create_literal_df(spark, earlier, "k int, a int"), create_literal_df(
        spark, later, "k int, b int"
    )
    expected = [
        (k, a, b) for k, a in earlier for j, b in later if k == j and 0 <= b - a <= 7
    ]
    assert_same_rows(interval_join(*dfs, ["k"], "a", "b", 7), expected)


def test_previous_and_next_span_buckets_and_skip_nulls_and_ties(spark, dice):
    events = [(dice.choice("aaab"), dice.randrange(-50, 400)) for _ in range(200)]
    data = [(key, time, time if time % 9 == 0 else None) for key, time in events]
    df = create_literal_df(spark, data, "key string, time bigint, value bigint")
    value_col = F.col("value")
    df = with_previous(df, ["key"], ["time"], value_col, "previous", span=10)
    df = with_next(df, ["key"], ["time"], value_col, "next", span=10)
    expected = []
    for key, time, current_value in data:
        values = [v for k, _, v in data if k == key and v is not None]
        previous_value = max((v for v in values if v < time), default=None)
        next_value = min((v for v in values if v > time), default=None)
        expected.append((key, time, current_value, previous_value, next_value))
    assert_same_rows(df, expected)


def test_secondary_sort_columns_break_ties(spark, dice):
    data = sorted({("k", dice.randrange(40), dice.choice("xyz")) for _ in range(60)})
    df = create_literal_df(spark, data, "key string, time bigint, tie string")
    order_cols = ["time", "tie"]
    df = with_next(df, ["key"], order_cols, F.col("tie"), "next", span=4)
    df = with_row_number(df, ["key"], order_cols, "position", span=4)
    next_values = [row[2] for row in data[1:]] + [None]
    assert_same_rows(df, [(*row, next_values[i], i + 1) for i, row in enumerate(data)])


def test_number_rows_preserves_sort_order(spark):
    df = (
        spark.range(1000)
        .repartitionByRange(6, F.desc("id"))
        .sortWithinPartitions(F.desc("id"))
    )
    with ScratchDirectory(spark) as scratch:
        numbered_df = number_rows(df, "n", scratch, start=5, step=2)
        assert_same_rows(numbered_df, [(999 - i, 5 + 2 * i) for i in range(1000)])


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, dice, max_edits):
    short_words = {
        "".join(letters) for size in range(5) for letters in product("a😀", repeat=size)
    }
    words = short_words | {
        "".join(dice.choices("ab😀", k=dice.randrange(5, 11))) for _ in range(120)
    }
    probes_df, targets_df = (
        create_literal_df(spark, zip(words), f"{name} string") for name in "pt"
    )
    pairs = [(p, t, edit_distance(p, t)) for p in words for t in words]
    actual_df = edit_distance_join(probes_df, targets_df, [], "p", "t", max_edits)
    assert_same_rows(actual_df, [pair for pair in pairs if pair[2] <= max_edits])


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_set_overlaps_are_exact_with_high_frequency_members(
    spark, dice, monkeypatch, min_shared
):
    monkeypatch.setattr(similarity, "_SETS_PER_TILE", 4)
    probabilities = [1.0, 0.9, 0.8, 0.7] + [0.15] * 25
    sets = {
        f"s{n}": {m for m, p in enumerate(probabilities) if dice.random() < p}
        for n in range(30)
    }
    rows = [(name, member) for name, members in sets.items() for member in members]
    memberships_df = create_literal_df(
        spark, [*rows, *rows[:9], (None, 1), ("s1", None)], "s string, m int"
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in permutations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    with ScratchDirectory(spark) as scratch:
        actual_df = similarity.find_overlapping_sets(
            memberships_df, "s", "m", min_shared, scratch
        )
        assert_same_rows(actual_df, expected)
