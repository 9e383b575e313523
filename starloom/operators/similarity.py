"""Compute exact overlaps between sets, such as artist audiences, without a quadratic hot spot.

A self-join on member is infeasible when a member appears in nearly every set. Prefix filtering
(Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids this without missing any pairs: order members by
frequency and exclude each set's `min_shared - 1` most frequent ones (its suffix) from its prefix.
Two sets that share `min_shared` members must then share a prefix member, which makes them a
candidate pair. The overlap between their suffixes is added afterwards by comparing two tiny arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import unique_row_id
from starloom.operators.joins import lookup
from starloom.operators.ranking import top_per_group
from starloom.session import get_shuffle_partitions
from starloom.storage.scratch import ScratchDirectory

# Pair generation is split into multiple tiles for a member that appears in more sets than this.
_SETS_PER_TILE = 500


def find_overlapping_sets(
    memberships_df: DataFrame,
    set_col: str,
    member_col: str,
    min_shared: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find all pairs of sets that share at least `min_shared` members, once in each direction.

    Returns name, other_name, shared and similarity (the Jaccard index).
    Duplicate memberships count once, and those containing a null are ignored.
    """
    if min_shared < 2:
        raise ValueError(
            "With min_shared below 2, one widespread member would pair all sets"
        )
    suffix_size = min_shared - 1
    edges_df = memberships_df.selectExpr(
        f"{set_col} AS name", f"{member_col} AS member"
    )
    edges_df = edges_df.dropna().distinct()
    frequencies_df = edges_df.groupBy("member").agg(F.expr("count(*) AS spread"))
    edges_df = scratch.materialize(lookup(edges_df, frequencies_df, ["member"]))
    sets_df = scratch.materialize(_build_set_metadata(edges_df, suffix_size))

    entries_df = lookup(edges_df, sets_df, ["name"]).selectExpr(
        "member",
        "id",
        "held_back",
        "array_contains(held_back, member) AS is_held_back",
        f"spread DIV {_SETS_PER_TILE} + 1 AS tiles",
    )
    pairs_df = _count_shared_members(entries_df, suffix_size).filter(
        f"shared >= {min_shared}"
    )
    for col_prefix in ("", "other_"):
        aliased_df = sets_df.selectExpr(
            *(f"{name} AS {col_prefix}{name}" for name in ("id", "name", "size"))
        )
        pairs_df = lookup(pairs_df, aliased_df, [f"{col_prefix}id"])
    return pairs_df.selectExpr(
        "stack(2, name, other_name, other_name, name) AS (name, other_name)",
        "shared",
        "shared / (size + other_size - shared) AS similarity",
    )


def _build_set_metadata(edges_df: DataFrame, suffix_size: int) -> DataFrame:
    """Return the name, size, suffix and a compact ID of each set larger than `suffix_size`."""
    sizes_df = (
        edges_df.groupBy("name")
        .agg(F.expr("count(*) AS size"))
        .filter(f"size > {suffix_size}")
    )
    most_frequent_df = top_per_group(
        edges_df, ["name"], [F.desc("spread"), "member"], suffix_size
    )
    suffixes_df = most_frequent_df.groupBy("name").agg(
        F.expr("collect_list(member) AS held_back")
    )
    return sizes_df.join(suffixes_df, "name").withColumn("id", unique_row_id())


def _count_shared_members(entries_df: DataFrame, suffix_size: int) -> DataFrame:
    """Count the `shared` members of each pair of sets with a common member in either prefix."""
    # The join output is far larger than its input, so parallelism must not be based on input size.
    num_partitions = get_shuffle_partitions(entries_df.sparkSession)
    probe_df = entries_df.filter("NOT is_held_back").selectExpr(
        "member", "id", "held_back", "explode(sequence(0L, tiles - 1)) AS tile"
    )
    target_df = entries_df.selectExpr(
        "member",
        "id AS other_id",
        "held_back AS other_held_back",
        "is_held_back",
        "pmod(xxhash64(id), tiles) AS tile",
    )
    # Unrolled because array_intersect would build a hash set for every candidate pair.
    suffix_overlap_terms = (
        f"int(array_contains(held_back, other_held_back[{i}]))"
        for i in range(suffix_size)
    )
    return (
        probe_df.repartition(num_partitions, "member", "tile")
        .join(
            target_df.repartition(num_partitions, "member", "tile"), ["member", "tile"]
        )
        .filter("is_held_back OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            f"{' + '.join(suffix_overlap_terms)} AS both_hold",
        )
        .groupBy("id", "other_id")
        .agg(F.expr("count(*) + max(both_hold) AS shared"))
    )
