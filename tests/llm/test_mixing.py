"""Tests for source mixing: target allocation, shard assignment and sampling."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import datasets, queries
from starloom.llm.mixing import (
    allocate_capped_targets,
    sample_mix,
    plan_mix,
    repeating_weights,
    assign_shards,
)
from tests.llm.corpus import WORD_PATTERN, make_df

SOURCED_DOCUMENTS_DDL = "doc_id long, source string, text string"


def reference_redistributed_targets(sizes, weights, total):
    capped = set()
    while True:
        remaining = total - sum(2 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: 2 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 2 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.mark.parametrize("seed", range(20))
def test_capped_targets_match_iterative_redistribution(seed):
    rng = np.random.default_rng(seed)
    sizes = dict(enumerate((rng.integers(0, 30, 8) ** 2).tolist()))
    weights = repeating_weights(5, 2, 1)(sizes)
    total = Fraction(3, 2) * sum(sizes.values())
    assert allocate_capped_targets(
        sizes, weights, total, 2
    ) == reference_redistributed_targets(sizes, weights, total)


def test_shards_are_balanced_with_hypergeometric_source_counts():
    quotas = np.array([30_000, 0, 60_000, 10_000])
    num_shards = 500
    sources = np.repeat(np.arange(4), quotas)
    positions = np.concatenate([np.arange(quota) for quota in quotas])
    shard_ids = assign_shards(sources, positions, quotas, num_shards, seed=3)
    assert set(np.bincount(shard_ids)) == {200}
    assert np.bincount(shard_ids[sources == 0]).var() == pytest.approx(
        200 * 0.3 * 0.7, rel=0.2
    )
    assert (
        assign_shards(sources[::997], positions[::997], quotas, num_shards, seed=3)
        == shard_ids[::997]
    ).all()


def test_sources_reach_targets_regardless_of_partitioning(spark):
    sources = ["hot", "hot", "hot", "a", "é", "Z", None]
    rows = [(n, sources[n % 7], "w " * (n % 41)) for n in range(3000)]
    docs = make_df(spark, rows, SOURCED_DOCUMENTS_DDL)
    plan = plan_mix(docs, repeating_weights(5, 2, 1), scale=1.5, block_size=100)
    assert [quota.source for quota in plan.quotas] == ["Z", "a", "hot", "é", None]

    mixed = (
        sample_mix(docs, plan, 5).withColumn("task", F.spark_partition_id()).collect()
    )
    for quota in plan.quotas:
        sampled_words = sum(
            len(row.text) // 2 for row in mixed if row.source == quota.source
        )
        assert abs(sampled_words - quota.target) <= 21
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    assert {row.epoch for row in mixed} == {0, 1}
    assert all(row.shard == row.task for row in mixed)
    assert max(Counter(row.shard for row in mixed).values()) < 1.2 * len(mixed) / 5
    repartitioned = sample_mix(
        make_df(spark, rows[::-1], SOURCED_DOCUMENTS_DDL, 7), plan, 5
    ).collect()
    assert [row.doc_id for row in repartitioned] == [row.doc_id for row in mixed]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_row = (None, "a", "w " * 300_000, "mine", "old")
    rows = [
        long_row,
        long_row,
        (1, "empty", None, "mine", "old"),
        (2, "unweighted", "w", "mine", "old"),
    ]
    docs = make_df(spark, rows, f"{SOURCED_DOCUMENTS_DDL}, key string, shard string")
    mixed = sample_mix(docs, plan_mix(docs, {"a": 1, "empty": 1}, scale=3), 1)
    assert mixed.columns == ["doc_id", "source", "text", "key", "epoch", "shard"]
    assert [tuple(row) for row in mixed.select("source", "key").collect()] == [
        ("a", "mine")
    ] * 4


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], SOURCED_DOCUMENTS_DDL)
    assert sample_mix(docs, plan_mix(docs, {})).collect() == []


def test_report_accounts_for_every_document(spark, sample_dir):
    docs = datasets.documents(spark, sample_dir).collect()
    sizes = {doc.doc_id: len(WORD_PATTERN.findall(doc.text)) for doc in docs}
    report = queries.source_mix(spark, sample_dir).collect()
    by_source = defaultdict(list)
    assert {row.doc_id: row.size for row in report} == sizes
    for row in report:
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[row.source].append(row)
    targets = [rows[0].target for rows in by_source.values()]
    assert sum(targets) == pytest.approx(1.5 * sum(sizes.values()))
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        deviation = abs(sum(row.taken for row in rows) - rows[0].target)
        assert deviation <= max(row.size for row in rows) / 2 + 1
