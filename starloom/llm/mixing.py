"""Sample sources according to target weights and distribute the mix across shuffled shards.

Hashing document ids gives each source a deterministic random order, which is divided into blocks
of equal key range. A source's quota includes every block once per full epoch, plus enough blocks
to reach its target. A binary tree splits the quotas across shards: each node samples its left
child's allocation from the multivariate hypergeometric distribution. This is equivalent to a
global shuffle of the blocks while meeting the quotas exactly. Each node has its own seed, so a
task traverses only the paths its rows need, and no block or shard table is ever materialized.
The texts are shuffled only once, into their shards.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import to_list_array, segment_positions
from starloom.llm.execution import (
    Columns,
    checkpoint_to_scratch,
    text_or_empty,
    unpack_row,
    pack_row,
    with_computed_columns,
)
from starloom.operators.literals import create_literal_df
from starloom.session import get_shuffle_partitions
from starloom.storage.scratch import ScratchDirectory

Source = str | None
Weights = Mapping[Source, float]

# Limit the plan's size, since it has one entry per source and is sent to every task.
MAX_SOURCES = 1_000_000
_KEY_BITS = 62
_RADIX_BITS = 8
# NumPy's hypergeometric sampler needs a population under one billion, so the block size is
# increased to keep the block count below that limit.
_MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class Quota:
    """Sampling quota for a source: `epochs` full passes, plus documents with keys below `cut`."""

    source: Source
    size: int
    target: float
    blocks: int
    epochs: int
    cut: int

    @property
    def block_keys(self) -> int:
        """The width of each block's key range."""
        return -(-(1 << _KEY_BITS) // self.blocks)

    @property
    def draws(self) -> int:
        """The number of blocks sampled, including repeats."""
        return self.epochs * self.blocks + -(-self.cut // self.block_keys)


@dataclass(frozen=True)
class MixPlan:
    """Per-source quotas, sorted by source name in code point order with null last."""

    quotas: tuple[Quota, ...]
    seed: int


def word_count() -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def repeating_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that weights sources, in plan order, by cycling through `pattern`."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    scale: float = 1.0,
    most_epochs: float = 2.0,
    size: Column | None = None,
    block_size: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of `scale` times the total size of `docs` across sources by weight.

    Each target is capped at `most_epochs` times its source's size, and the excess is redistributed
    to the other sources. Documents are never split, so a source deviates from its target by at
    most half a document. `size` defaults to the word count.

    Null is treated as a regular source, and sources with no weight or zero size are not sampled.
    Null text has size 0. Rows within a source that share an id, including a null id, are sampled
    as one document. Empty input produces an empty plan.
    """
    size = F.coalesce(word_count() if size is None else size, F.lit(0)).alias("size")
    with ScratchDirectory(docs.sparkSession) as scratch:
        doc_sizes = checkpoint_to_scratch(
            docs.select(_source(), _sampling_key(seed), size), scratch
        )
        source_sizes = _collect_source_sizes(doc_sizes)
        weights = weights(list(source_sizes)) if callable(weights) else weights
        budget = Fraction(scale) * sum(source_sizes.values())
        targets = allocate_capped_targets(source_sizes, weights, budget, most_epochs)
        epochs = {
            source: divmod(targets[source], size or 1)
            for source, size in source_sizes.items()
        }
        cutoffs = _find_key_cutoffs(
            doc_sizes,
            {source: round(remainder) for source, (_, remainder) in epochs.items()},
        )

    block_size = max(block_size, math.ceil(budget / _MAX_BLOCKS))
    quotas = (
        Quota(
            name,
            size,
            float(targets[name]),
            size // block_size + 1,
            epochs[name][0],
            cutoffs[name],
        )
        for name, size in source_sizes.items()
    )
    return MixPlan(tuple(quotas), seed)


def sample_mix(docs: DataFrame, plan: MixPlan, shards: int | None = None) -> DataFrame:
    """Return one row per sampled occurrence of a document, with its `epoch` and `shard`.

    Each shard is one partition with a reproducible random row order. `shards` defaults to the
    session's shuffle partition count and does not affect which documents are sampled. All input
    columns are preserved, except that existing `epoch` and `shard` columns are overwritten.
    """
    shards = shards or get_shuffle_partitions(docs.sparkSession)
    keyed = docs.select(pack_row(), _source(), _sampling_key(plan.seed))
    inputs = {name: F.col(name) for name in ("source", "key")}
    routed = with_computed_columns(
        keyed, inputs, partial(_route_to_shards, plan, shards), "shards array<int>"
    )
    # A non-outer explode would make Spark add a filter on `shards`, evaluating the column twice.
    sampled = routed.select(
        "row", "key", F.posexplode_outer("shards").alias("epoch", "shard")
    )
    sampled = sampled.dropna(subset="shard")
    sharded = sampled.repartitionById(shards, "shard").sortWithinPartitions(
        F.xxhash64("key", "epoch")
    )
    return unpack_row(sharded, "epoch", "shard")


def allocate_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: Fraction, most_epochs: float
) -> dict[Source, Fraction]:
    """Allocate `budget` by weight, capping each source at `most_epochs` times its size."""
    if min([budget, most_epochs, *weights.values()]) < 0:
        raise ValueError(
            "Weights, the scale and the number of epochs must not be negative"
        )
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_weight = sum(active_weights.values())
    # Sort by size-to-weight ratio: once a source is under its cap, all later sources are too.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        uncapped_target = budget * active_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(most_epochs) * sizes[source])
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def assign_shards(
    source_ids: np.ndarray,
    positions: np.ndarray,
    quotas: np.ndarray,
    shards: int,
    seed: int,
) -> np.ndarray:
    """Traverse the split tree to find each block's shard from its position in its source's quota."""
    shard_ids = np.zeros(len(positions), np.int32)
    stack = [(0, shards, quotas, np.arange(len(positions)), positions)]
    while stack:
        low, high, quota, rows, node_positions = stack.pop()
        if high - low == 1 or not len(rows):
            shard_ids[rows] = low
            continue
        middle = (low + high) // 2
        left_size = int(quota.sum()) * (middle - low) // (high - low)
        left_quota = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quota, left_size)
        right_positions = node_positions - left_quota[source_ids[rows]]
        stack.append(
            (
                low,
                middle,
                left_quota,
                rows[right_positions < 0],
                node_positions[right_positions < 0],
            )
        )
        stack.append(
            (
                middle,
                high,
                quota - left_quota,
                rows[right_positions >= 0],
                right_positions[right_positions >= 0],
            )
        )
    return shard_ids


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _sampling_key(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    return F.shiftrightunsigned(hashed, 64 - _KEY_BITS).alias("key")


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    source_sizes = (
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources")
    return dict(sorted(source_sizes, key=lambda row: (row.source is None, row.source)))


def _find_key_cutoffs(
    doc_sizes: DataFrame, target_sizes: Mapping[Source, int]
) -> dict[Source, int]:
    """Find the exclusive key cutoff that brings each source's sample closest to its target size.

    Radix selection narrows the key range until few keys remain, so no task sorts an entire source.
    """
    cutoffs = {
        source: 1 << _KEY_BITS if size else 0 for source, size in target_sizes.items()
    }
    prefixes = [(source, 0, size, 0) for source, size in target_sizes.items() if size]
    prefix_lengths = range(0, max(doc_sizes.count().bit_length(), 1), _RADIX_BITS)
    for shift, next_shift in pairwise(
        [*(_KEY_BITS - length for length in prefix_lengths), 0]
    ):
        prefixes = _refine_key_prefixes(
            doc_sizes, [row[:3] for row in prefixes], shift, next_shift
        )
    return cutoffs | {
        source: key + (2 * remaining >= size)
        for source, key, remaining, size in prefixes
    }


def _refine_key_prefixes(
    doc_sizes: DataFrame, prefixes: Sequence[tuple], shift: int, next_shift: int
) -> list[Row]:
    """Extend each source's key prefix to the range where its cumulative size exceeds the target."""
    prefix_df = create_literal_df(
        doc_sizes.sparkSession, prefixes, "name string, prefix long, wanted long"
    )
    join_condition = F.expr(f"source <=> name AND shiftright(key, {shift}) = prefix")
    buckets = (
        doc_sizes.join(F.broadcast(prefix_df), join_condition)
        .groupBy("source", "wanted", F.shiftright("key", next_shift).alias("part"))
        .agg(F.sum("size").alias("size"))
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("part")
    ) - F.col("size")
    remainders = buckets.select(
        "source", "part", (F.col("wanted") - preceding_size).alias("lacking"), "size"
    )
    return remainders.filter("lacking >= 0 AND lacking < size").collect()


def _route_to_shards(plan: MixPlan, shards: int, batch: pa.RecordBatch) -> Columns:
    """Return a list of shard ids for each document, one per sampled occurrence."""
    source_names = pa.array(
        [quota.source for quota in plan.quotas], batch["source"].type
    )
    # A final sentinel row gives a zero quota to sources missing from the plan.
    quota_rows = [
        (q.blocks, q.block_keys, q.epochs, q.cut, q.draws) for q in plan.quotas
    ]
    blocks, block_keys, epochs, cutoffs, quotas = np.array(
        [*quota_rows, (1, 1, 0, 0, 0)], np.int64
    ).T
    source_ids = (
        pc.index_in(batch["source"], source_names)
        .fill_null(len(source_names))
        .to_numpy()
    )
    keys = batch["key"].to_numpy()

    copies = epochs[source_ids] + (keys < cutoffs[source_ids])
    source_ids = np.repeat(source_ids, copies)
    keys = np.repeat(keys, copies)
    draw_indices = (
        segment_positions(copies) * blocks[source_ids] + keys // block_keys[source_ids]
    )
    strides = np.array([_permutation_stride(quota) for quota in quotas.tolist()])
    positions = draw_indices * strides[source_ids] % quotas[source_ids]
    return {
        "shards": to_list_array(
            assign_shards(source_ids, positions, quotas, shards, plan.seed), copies
        )
    }


def _permutation_stride(quota: int) -> int:
    """Return a stride coprime with `quota` that permutes its blocks and spreads out each epoch."""
    golden_section = int(quota * (math.sqrt(5) - 1) / 2)
    return next(
        stride for stride in count(golden_section) if math.gcd(stride, quota) == 1
    )
